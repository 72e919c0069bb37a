"""Token counts of whole texts under a public tokenizer.

Python tasks get Arrow batches and return lengths only.  Texts are encoded in
batches of about equal bytes, whatever their number of rows.  A long text is
split first, at blanks that no token can span, so its pieces give exactly the
tokens of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.words import text_bytes
from fieldtally.session import ship_package

#: Bytes of text encoded by one call, and characters of one piece of a text.
BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 14

#: A blank between two other characters; the tokenizer writes blanks as U+2581.
_BOUNDARY = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)


def pieces_of(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of ``size`` characters, or
    more where there is no boundary.  The blank at a cut is left out: the
    tokenizer puts one before every piece, as it does before a text."""
    at = 0
    while len(text) - at > size and (cut := _BOUNDARY.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def _sentencepiece(model: bytes) -> tuple[Callable, bool]:
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = (encoder.id_to_piece(i) for i in range(encoder.vocab_size()))
    spans = any(re.search("[^▁]▁", name) for name in names)
    prefixed = encoder.encode("a", out_type=str)[0].startswith("▁")
    return (lambda texts: [len(x) for x in encoder.encode(texts, num_threads=1)]), prefixed and not spans


def _tokenizers(model: bytes) -> tuple[Callable, bool]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(model.decode())
    encoder.no_truncation()
    encoder.no_padding()
    return (lambda texts: [len(x) for x in encoder.encode_batch(texts, add_special_tokens=False)]), False


def _counter(model: bytes, load: Callable):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, can_split = load(model)
        for batch in batches:
            _, bounds = text_bytes(batch["text"])
            counts = np.zeros(batch.num_rows, np.int64)
            pieces, owners, held = [], [], 0

            def flush(pieces=pieces, owners=owners, counts=counts):
                np.add.at(counts, owners, encode(pieces))
                pieces.clear()
                owners.clear()

            for row in range(batch.num_rows):
                text = batch["text"][row].as_py()
                for piece in pieces_of(text) if can_split and text else [text or ""]:
                    pieces.append(piece)
                    owners.append(row)
                    held += len(piece)
                    if held >= BATCH_BYTES:
                        flush()
                        held = 0
            if pieces:
                flush()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return count


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit), one per input row.

    ``tokenizer`` is a file: ``.model`` for sentencepiece, ``.json`` for
    tokenizers; its content is sent to the tasks.  No begin, end or other
    special tokens are added and nothing is cut or padded.  A null text counts
    as an empty one, which has no tokens; rows that repeat are all returned.
    """
    ship_package(documents.sparkSession)
    load = _tokenizers if tokenizer.endswith(".json") else _sentencepiece
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = docs.mapInArrow(_counter(Path(tokenizer).read_bytes(), load), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of ``documents``; the tokenizer files lie in the folder
    that the environment variable TOKENIZER_DIR names."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
