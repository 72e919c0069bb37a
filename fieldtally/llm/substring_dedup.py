"""Repeated passages across documents, by suffix trees split by prefix.

Every word begins a suffix.  Suffixes are dealt out by their first word, or by
their first 2, 4 or 8 words where fewer would make a group too large for a
task, so suffixes that begin alike meet in one group.  A group is a subtree of
the suffix tree, kept down to 20 words: suffixes that share a node there begin
with the same 20 words, and runs of such suffixes are the maximal repeats.
Edges are hashes, since 20 words for each suffix would be 100 times the text.

Documents stay in blocks ordered by doc_id.  A block sends each group its
distinct 20-word paths as Golomb-coded hashes and is told which of them an
earlier block has too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.exchange import MESSAGE, golomb_decode, golomb_encode, messages, pack
from fieldtally.llm.words import Words, blocks, mix, runs_of, whole_runs, words_of
from fieldtally.session import release_with, ship_package

#: Words of a passage that counts as repeated.
WINDOW = 20
#: Lengths of the prefixes that deal out suffixes, shortest first.
PREFIXES = (1, 2, 4, 8)
#: Prefixes are told apart by this many bits of their hash.
PREFIX_BITS = 12
#: Suffixes that a group may hold before a longer prefix splits it.
GROUP_SUFFIXES = 1 << 21
#: Bytes of text in one block.
BLOCK_BYTES = 6 << 20
_PATH_BITS = 60


def _suffixes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words as they are, and those that begin a suffix of 20 words or more."""
    words = words_of(texts, lower=False)
    return words, np.flatnonzero(whole_runs(words, WINDOW))


def _prefix(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    return (runs_of(words.hashes, length)[starts] >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of suffixes by length and hash of their prefix."""
    sums = np.zeros((len(PREFIXES), 1 << PREFIX_BITS), np.int64)
    for batch in blocks(batches, "text"):
        words, starts = _suffixes(batch["text"])
        for k, length in enumerate(PREFIXES):
            sums[k] += np.bincount(_prefix(words, starts, length), minlength=1 << PREFIX_BITS)
    level, prefix = np.nonzero(sums)
    columns = [pa.array(level.astype(np.int32)), pa.array(prefix.astype(np.int32)), pa.array(sums[level, prefix])]
    yield pa.RecordBatch.from_arrays(columns, names=["level", "prefix", "n"])


def _groups(words: Words, starts: np.ndarray, large: np.ndarray) -> np.ndarray:
    """Group of each suffix: its shortest prefix that is not too frequent."""
    group = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for k, length in enumerate(PREFIXES):
        prefix = _prefix(words, starts[open_], length)
        group[open_] = (k << PREFIX_BITS) + prefix
        open_ = open_[large[k, prefix]]
    # What even the longest prefix leaves together is dealt out by the whole path.
    group[open_] = (len(PREFIXES) << PREFIX_BITS) + _prefix(words, starts[open_], WINDOW)
    return group


def _paths(texts: pa.Array, large: np.ndarray, tables: int):
    """Suffix starts, the distinct 20-word paths ordered by table, each
    suffix's path, the first suffix of each, and where each table begins."""
    words, starts = _suffixes(texts)
    path = (runs_of(words.hashes, WINDOW)[starts] >> np.uint64(64 - _PATH_BITS)).astype(np.int64)
    found, one, place = np.unique(path, return_index=True, return_inverse=True)
    table = (mix(_groups(words, starts[one], large).astype(np.uint64)) % np.uint64(tables)).astype(np.int64)
    order = np.argsort(table, kind="stable")
    return words, starts, found[order], np.argsort(order)[place], one[order], np.searchsorted(table[order], np.arange(tables + 1))


def _send(large: np.ndarray, tables: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(blocks(batches, "text", BLOCK_BYTES)):
            name = (TaskContext.get().partitionId() << 32) + n
            _, _, found, _, _, cuts = _paths(batch["text"], large, tables)
            rows = [("text", name, 0, None, pack(pa.table(batch)))]
            used = np.flatnonzero(np.diff(cuts)).tolist()
            rows += [("path", name, k, golomb_encode(found[cuts[k] : cuts[k + 1]]), None) for k in used]
            yield from messages(rows).to_batches()

    return send


def _repeats(table: pa.Table) -> pa.Table:
    """Tell each block which of its paths pass through a node that an earlier
    block's suffixes reach too."""
    table = table.sort_by("block")
    keys = [golomb_decode(k.as_py()) for k in table["keys"]]
    later = np.ones(sum(map(len, keys)), bool)
    later[np.unique(np.concatenate(keys), return_index=True)[1]] = False
    ends = np.cumsum([len(k) for k in keys])
    bits = [np.packbits(later[to - len(k) : to]).tobytes() for k, to in zip(keys, ends, strict=True)]
    named = zip(table["block"].to_pylist(), table["part"].to_pylist(), bits, strict=True)
    return messages([("earlier", block, part, None, data) for block, part, data in named])


def _remove(large: np.ndarray, tables: int):
    def remove(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        packed = next(r["data"] for r in rows if r["kind"] == "text")
        docs = pa.ipc.open_stream(packed).read_all().combine_chunks()
        words, starts, found, place, one, cuts = _paths(docs["text"].combine_chunks(), large, tables)
        earlier = np.zeros(len(found), bool)
        for r in rows:
            if r["kind"] == "earlier":
                low, high = cuts[r["part"]], cuts[r["part"] + 1]
                earlier[low:high] = np.unpackbits(np.frombuffer(r["data"], np.uint8), count=high - low)
        repeated = earlier[place]
        repeated |= one[place] != np.arange(len(place))
        edges = np.zeros(len(words.hashes) + 1, np.int32)
        edges[starts[repeated]] += 1
        edges[starts[repeated] + WINDOW] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        removed = np.append(0, np.cumsum(~kept))[words.first]
        texts = []
        for i, (low, high) in enumerate(zip(words.text_starts[:-1], words.text_starts[1:], strict=True)):
            own = words.data[low:high].tobytes().split()
            if removed[i + 1] > removed[i]:
                own = compress(own, kept[words.first[i] : words.first[i + 1]].tolist())
            texts.append(b" ".join(own))
        return pa.table({
            "doc_id": docs["doc_id"], "n_words": words.counts(), "n_removed": np.diff(removed),
            "kept_sha256": [sha256(t).hexdigest() for t in texts], "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    return remove


def without_repeats(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept_sha256, kept_text), one per input row.

    Every word inside 20 consecutive words that also begin earlier, in a
    smaller doc_id or before in the same document, is removed; the kept words
    are joined by one blank.  A null text has no words.  Rows without doc_id
    come before all others, and rows that repeat a doc_id follow each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tables = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = docs.mapInArrow(_count, "level int, prefix int, n long").groupBy("level", "prefix").agg(F.sum("n").alias("n"))
    large = np.zeros((len(PREFIXES), 1 << PREFIX_BITS), bool)
    for row in counts.where(F.col("n") > GROUP_SUFFIXES).collect():
        large[row["level"], row["prefix"]] = True
    ordered = docs.repartitionByRange(tables, "doc_id").sortWithinPartitions("doc_id", "text")
    sent = ordered.mapInArrow(_send(large, tables), MESSAGE).persist()
    answers = sent.where("kind = 'path'").groupBy("part").applyInArrow(_repeats, MESSAGE)
    kept = answers.unionAll(sent.where("kind = 'text'")).groupBy("block").applyInArrow(
        _remove(large, tables), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
    return release_with(kept, sent)


def without_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated passages of 20 words from ``documents``."""
    kept = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return release_with(kept.drop("kept_text"), kept)
