"""Katz backoff language model over all documents, counted and applied in place.

A word's probability after the two before it is its Good-Turing discounted
count there; what the discounts free goes to words not seen there, in
proportion to their probability after one word, which is found in the same way
from single words.  So every context adds up to exactly 1.

Counts are tables split by the n-gram's hash.  Documents stay in blocks: a
block sends each table its distinct n-grams as Golomb-coded hashes with the
counts from its training documents, and gets the total counts back in the same
order.  So the exchange moves about five bytes per distinct n-gram of a block
instead of a row per token, and no count table has to fit into one task.  Only
contexts that occur in held-out texts need a backoff weight, since a text that
was learned from has no unseen n-grams.  Each exchange ends in files under the
shared folder, so the shuffled data of two exchanges never takes disk at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.exchange import MESSAGE, deflate, expand, golomb_decode, golomb_encode, inflate, messages, pack, squeeze
from fieldtally.llm.words import blocks, mix, words_of
from fieldtally.session import run_folder, ship_package, stored_step

#: Words of the longest n-grams.
ORDER = 3
#: Bytes of text in one block.
BLOCK_BYTES = 5 << 20
#: Compression level of texts; they are shuffled once.
TEXT_LEVEL = 6
#: Count tables for each shuffle partition, at least.
TABLES_PER_PARTITION = 3
#: Bytes of text for each count table, at most; bounds the memory of a task.
TABLE_BYTES = 16 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
_START, _END = mix(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class Tables:
    """Tables that n-grams are dealt out to by ``bits`` of their hash."""

    number: int
    bits: int

    @classmethod
    def of_size(cls, text_bytes: int, partitions: int) -> Tables:
        """Hashes grow with the text, so that a new n-gram is taken for a
        counted one with a chance of a few millionths at every size."""
        number = max(TABLES_PER_PARTITION * partitions, -(-text_bytes // TABLE_BYTES))
        return cls(number, min(62, max(40, text_bytes.bit_length() + 15)))

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each table that has some of the sorted keys, and where they are."""
        cuts = np.searchsorted(keys, np.arange(self.number + 1) * -(-(1 << self.bits) // self.number))
        return ((int(k), slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts)))


@dataclass
class Grams:
    """Distinct n-grams of one length in a block.

    ``keys``: their sorted hashes; ``one``: a token that ends each; ``place``:
    the n-gram that each token ends; ``context``: the shorter n-gram before
    each token.  Both are -1 where the text has too few words before.
    """

    keys: np.ndarray
    one: np.ndarray
    place: np.ndarray
    context: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the tokens' weights by n-gram."""
        inside = self.place >= 0
        return np.bincount(self.place[inside], weights[inside], minlength=len(self.keys))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``np.unique`` with the first place of each value and each value's
    index, in half the memory."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], order[new], place


class Block:
    """Tokens of a run of documents, each text closed by an end token, and the
    block's distinct n-grams of 1 to ``ORDER`` words."""

    def __init__(self, texts: pa.Array, bits: int):
        words = words_of(texts)
        self.first = words.first + np.arange(len(words.first))
        tokens = np.full(self.first[-1], _END, np.uint64)
        tokens[np.arange(len(words.hashes)) + words.text_of_word()] = words.hashes
        del words
        before = np.arange(len(tokens), dtype=np.int32) - np.repeat(self.first[:-1].astype(np.int32), np.diff(self.first))
        shift = np.uint64(64 - bits)
        hashes, context = tokens, np.full(len(tokens), -1, np.int32)
        self.grams: list[Grams] = []
        for n in range(1, ORDER + 1):
            if n > 1:
                hashes, context = np.append(_START, hashes[:-1]), np.append(np.int32(-1), self.grams[-1].place[:-1])
            if n == 2:
                # A text's first word follows the start, which is counted as often as the end.
                hashes[self.first[:-1]] = _START
                context[self.first[:-1]] = np.searchsorted(self.grams[0].keys, int(_END >> shift))
            if n > 1:
                hashes = mix(hashes + mix(tokens))
            inside = np.flatnonzero(before >= n - 2).astype(np.int32)
            keys, one, place = _distinct((hashes[inside] >> shift).view(np.int64))
            if len(inside) < len(tokens):
                found, place = place, np.full(len(tokens), -1, np.int32)
                place[inside] = found
                context[before < n - 2] = -1
            self.grams.append(Grams(keys, inside[one], place, context))


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks, compressed."""
    for number, batch in enumerate(blocks(batches, "text", BLOCK_BYTES)):
        name = (TaskContext.get().partitionId() << 32) + number
        yield from messages([("text", name, 0, None, pack(pa.table(batch), TEXT_LEVEL))]).to_batches()


def _send(tables: Tables):
    """The n-grams of blocks with training counts and a mark for those in
    held-out texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, packed in ((n.as_py(), d.as_py()) for b in batches for n, d in zip(b["block"], b["data"], strict=True)):
            docs = pa.ipc.open_stream(packed).read_all()
            block = Block(docs["text"].combine_chunks(), tables.bits)
            learn = np.repeat(docs["learn"].to_numpy(), np.diff(block.first))
            del docs
            for n, grams in enumerate(block.grams, 1):
                marked = 2 * grams.sums(learn).astype(np.int64) + (grams.sums(~learn) > 0)
                rows = [(str(n), name, k, golomb_encode(grams.keys[p]), squeeze(marked[p])) for k, p in tables.split(grams.keys)]
                yield from messages(rows).to_batches()

    return send


def _merge(table: pa.Table) -> pa.Table:
    """Total counts of one table, sent back to each block in its own order; an
    n-gram's first block learns that it is to report it.  Block -1 gets the
    number of n-grams that occur once, twice and so on, all, and their sum."""
    table = table.sort_by("block")
    keys = [golomb_decode(k.as_py()) for k in table["keys"]]
    marked = np.concatenate([expand(c.as_py()) for c in table["data"]])
    found, one, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(place, marked >> 1).astype(np.int64)
    answers = (2 * totals + (np.bincount(place, marked & 1) > 0))[place]
    reporting = np.zeros(len(place), bool)
    reporting[one] = True
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    sums = np.append(np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3), [(totals > 0).sum(), totals.sum()])
    rows, at = [(kind, -1, part, None, squeeze(sums))], 0
    for block, own in zip(table["block"].to_pylist(), keys, strict=True):
        to = at + len(own)
        rows.append((kind, block, part, np.packbits(reporting[at:to]).tobytes(), squeeze(answers[at:to])))
        at = to
    return messages(rows)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discount of counts 0, 1, ..., from the numbers of n-grams
    ``seen`` that often; larger counts share the last value, 1.  Where the
    numbers give no discount between 0 and 1, one half a count is taken off."""
    out = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / max(1, seen[1])
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * seen[r + 1] / (r * max(1, seen[r]))
        value = (ratio - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return out


class Model:
    """What all blocks need to know: discounts by n-gram length, and totals
    over all training tokens."""

    def __init__(self, seen: list[np.ndarray]):
        words = seen[0]
        self.types, self.tokens = int(words[-2]), int(words[-1])
        self.discounts = [discounts(s) for s in seen]
        counts = np.arange(1, DISCOUNTED + 1) * words[1 : DISCOUNTED + 1]
        freed = (counts * (1 - self.discounts[0][1 : DISCOUNTED + 1])).sum()
        #: One more count is shared out, so that unknown words never have probability 0.
        self.unknown = (freed + 1) / (self.tokens + 1)

    def kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Counts of n-grams of ``n`` words after the discount."""
        return self.discounts[n - 1][np.minimum(counts, DISCOUNTED + 1)] * counts


def _answers(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Total counts of a block's n-grams, which of them held-out texts have,
    and which this block is to report."""
    rows = table.filter(pa.compute.equal(table["kind"], str(n))).sort_by("part").to_pylist()
    counts = [expand(r["data"]) for r in rows]
    marks = [np.unpackbits(np.frombuffer(r["keys"], np.uint8), count=len(c)) for r, c in zip(rows, counts, strict=True)]
    marked = np.concatenate([np.zeros(0, np.int64), *counts])
    return marked >> 1, (marked & 1).astype(bool), np.concatenate([np.zeros(0, np.uint8), *marks]).astype(bool)


def _apply(model: Model, tables: Tables):
    """Score each document but for its contexts' backoff weights, and report
    what this block's n-grams add to those."""

    def apply(table: pa.Table) -> pa.Table:
        text = table.filter(pa.compute.equal(table["kind"], "text"))
        name, packed = text["block"][0].as_py(), text["data"][0].as_py()
        docs = pa.ipc.open_stream(packed).read_all().combine_chunks()
        block = Block(docs["text"].combine_chunks(), tables.bits)
        docs = docs.drop_columns("text")
        del text, packed
        at, words = block.first[:-1], block.grams[0]
        totals, held, _ = _answers(table, 1)
        chance = np.where(totals > 0, model.kept(1, totals) / (model.tokens + 1), model.unknown)
        logs, count = np.log10(chance)[words.place], totals[words.place]
        known = np.add.reduceat((count > 0).astype(np.int64), at)
        base = np.add.reduceat(np.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1))), at)
        del count
        rows, texts, contexts, asked_before = [], [], [], 0
        for n in range(2, ORDER + 1):
            shorter, grams = block.grams[n - 2 : n]
            # The last entry stands for n-grams that would begin before the text.
            before = np.append(totals, 0)
            totals, held_now, reporting = _answers(table, n)
            kept = model.kept(n, totals)
            context = grams.context[grams.one]
            told = reporting & (totals > 0) & held[context]
            freed = np.bincount(context[told], (totals - kept)[told], minlength=len(held))
            covered = np.bincount(context[told], chance[shorter.place[grams.one]][told], minlength=len(held))
            seen = np.append(totals > 0, False)[grams.place]
            found = np.append(np.log10(np.maximum(kept, 1e-300)), 0)[grams.place]
            in_context = before[grams.context]
            logs = np.where(seen, found, logs) - np.log10(in_context + 1.0)
            waiting = np.flatnonzero((in_context > 0) & ~seen)
            asked = np.zeros(len(held), bool)
            asked[grams.context[waiting]] = True
            used = asked | (covered > 0)
            texts.append(np.searchsorted(block.first, waiting, "right") - 1)
            contexts.append(asked_before + (np.cumsum(used) - 1)[grams.context[waiting]])
            asked_before += int(used.sum())
            keys, sums = shorter.keys[used], np.stack([freed[used], covered[used], asked[used]])
            for k, p in tables.split(keys):
                rows.append((f"after {n - 1}", name, k, golomb_encode(keys[p]), deflate(sums[:, p].astype("<f8").tobytes())))
            chance, held = kept / (before[context] + 1), held_now
        scored = pa.table({
            "doc_id": docs["doc_id"], "held_out": pa.array(~docs["learn"].to_numpy()),
            "n_tokens": np.diff(block.first), "n_known": known,
            "base_score": base, "score": np.add.reduceat(logs, at),
        })
        pending = pa.table({"text": np.concatenate(texts).astype(np.int32), "context": np.concatenate(contexts).astype(np.int32)})
        return messages([("scored", name, 0, pack(pending), pack(scored)), *rows])

    return apply


def _weigh(table: pa.Table) -> pa.Table:
    """Backoff weights of one table's contexts: the freed counts, over the
    chance of all words that were not seen there.  Blocks that only report on
    a context get a zero."""
    table = table.sort_by("block")
    keys = [golomb_decode(k.as_py()) for k in table["keys"]]
    sums = np.concatenate([np.frombuffer(inflate(d.as_py()), "<f8").reshape(3, -1) for d in table["data"]], axis=1)
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    freed, covered = (np.bincount(place, s) for s in sums[:2])
    weights = np.log10((freed + 1) / np.maximum(1 - covered, 1e-12))[place] * sums[2]
    ends = np.cumsum([len(k) for k in keys])
    parts = [deflate(weights[to - len(k) : to].astype("<f8").tobytes()) for k, to in zip(keys, ends, strict=True)]
    named = zip(table["kind"].to_pylist(), table["block"].to_pylist(), table["part"].to_pylist(), parts, strict=True)
    return messages([(kind, block, part, None, data) for kind, block, part, data in named])


def _finish(table: pa.Table) -> pa.Table:
    """Add the backoff weights of unseen n-grams to their documents' scores."""
    *weights, last = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["part"]))
    scored = pa.ipc.open_stream(last["data"]).read_all()
    pending = pa.ipc.open_stream(last["keys"]).read_all()
    score = scored["score"].to_numpy().copy()
    if len(pending):
        found = np.concatenate([np.frombuffer(inflate(r["data"]), "<f8") for r in weights])
        score += np.bincount(pending["text"].to_numpy(), found[pending["context"].to_numpy()], minlength=len(score))
    return scored.set_column(scored.schema.get_field_index("score"), "score", pa.array(score))


def katz_scores(documents: DataFrame, held_out) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one per input row.

    ``held_out`` is a condition on documents that the model does not learn
    from.  Tokens are the words of the text, A-Z lower-cased, and one end.
    ``score`` is the log10 probability of the text, all unknown words being one
    token; ``base_score`` that of single words with half a count added to each.
    A null text counts as an empty one.  Rows that repeat are all counted and
    returned; if nothing is left to learn from, every token is unknown.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    tables = Tables.of_size(size, int(spark.conf.get("spark.sql.shuffle.partitions")))
    learn = ~F.coalesce(held_out, F.lit(False))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), learn.alias("learn"))
    folder = run_folder(spark, "katz")
    stored = docs.mapInArrow(_store, MESSAGE).persist()
    try:
        sent = stored.mapInArrow(_send(tables), MESSAGE)
        merged = stored_step(sent.groupBy("kind", "part").applyInArrow(_merge, MESSAGE), f"{folder}/counts")
        seen = [np.zeros(DISCOUNTED + 5, np.int64) for _ in range(ORDER)]
        for row in merged.where("block = -1").select("kind", "data").toLocalIterator():
            seen[int(row["kind"]) - 1] += expand(row["data"])
        model = Model(seen)
        replies = merged.where("block >= 0").unionAll(stored)
        applied = stored_step(replies.groupBy("block").applyInArrow(_apply(model, tables), MESSAGE), f"{folder}/applied")
    finally:
        stored.unpersist()
    # The counts make room before the contexts' weights are exchanged.
    spark.createDataFrame([], MESSAGE).write.mode("overwrite").parquet(f"{folder}/counts")
    asked = applied.where("kind like 'after %'")
    weights = stored_step(asked.groupBy("kind", "part").applyInArrow(_weigh, MESSAGE), f"{folder}/weights")
    scores = applied.where("kind = 'scored'").unionAll(weights).groupBy("block").applyInArrow(
        _finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def katz_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score ``documents`` by a model of four fifths of them, chosen by a
    checksum of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return katz_scores(spark.read.parquet(f"{base_dir}/documents.parquet"), held_out)
