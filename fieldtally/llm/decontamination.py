"""Benchmark passages in training texts, by a distributed positional index.

``token_index`` turns documents into an inverted index: each row covers a run
of documents and holds, for every term, the sorted places where it stands.  It
can be written and searched again.  ``search_index`` looks up each window of
consecutive benchmark words: it starts from the window's rarest term, shifts
that term's places to where the window would begin, and intersects them with
the shifted places of the other terms, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.words import NOT_ALPHANUMERIC, blocks, words_of
from fieldtally.session import ship_package

INDEX_SCHEMA = "doc_ids array<long>, first binary, terms binary, ends binary, places binary"
_MATCH = "block long, row int, doc_id long, n_words long, items array<string>, starts array<int>, ends array<int>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        words = words_of(batch["text"], NOT_ALPHANUMERIC)
        order = np.argsort(words.hashes, kind="stable")
        ordered = words.hashes[order]
        ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)[: len(ordered)]) + 1
        parts = [
            words.first.astype(np.int32), ordered[ends - 1], ends.astype(np.int32), order.astype(np.int32)
        ]
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc_id"])
        yield pa.RecordBatch.from_arrays(
            [ids, *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
            names=["doc_ids", "first", "terms", "ends", "places"],
        )


def token_index(documents: DataFrame) -> DataFrame:
    """The positional index of all words of all documents.  Words are runs of
    digits, letters a-z after lower-casing A-Z, and non-ASCII characters."""
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_index, INDEX_SCHEMA)


class Postings:
    """One row of the index, opened for look-ups."""

    def __init__(self, first: bytes, terms: bytes, ends: bytes, places: bytes):
        self.first = np.frombuffer(first, np.int32)
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.frombuffer(ends, np.int32)
        self.places = np.frombuffer(places, np.int32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each word's places; equal where the word is missing."""
        if not len(self.terms):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        high = self.ends[at].astype(np.int64)
        low = np.where(at > 0, self.ends[at - 1], 0)
        return np.where(self.terms[at] == words, low, high), high

    def text_ends(self, starts: np.ndarray) -> np.ndarray:
        """The end of the text that holds each of these places."""
        return self.first[np.searchsorted(self.first, starts, "right")].astype(np.int64)

    def phrase(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words whose places have these bounds stand in a row in
        one text: starts and ends."""
        order = np.argsort(high - low)
        starts = self.places[low[order[0]] : high[order[0]]].astype(np.int64) - order[0]
        starts = starts[starts >= 0]
        for k in order[1:]:
            if not len(starts):
                break
            places = self.places[low[k] : high[k]]
            at = np.minimum(np.searchsorted(places, starts + k), len(places) - 1)
            starts = starts[places[at] == starts + k]
        starts = starts[starts + len(low) <= self.text_ends(starts)]
        return starts, starts + len(low)

    def near(self, low: np.ndarray, high: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Passages of at most ``reach`` words of one text that hold all these
        words in any order and begin with one of them: starts and ends."""
        order = np.argsort(high - low)
        rarest = self.places[low[order[0]] : high[order[0]]].astype(np.int64)
        starts = np.unique((rarest[:, None] - np.arange(reach)).ravel())
        starts = starts[starts >= 0]
        limits = np.minimum(starts + reach, self.text_ends(starts))
        ends, leading = starts, np.zeros(len(starts), bool)
        for k in order:
            places = np.append(self.places[low[k] : high[k]], np.iinfo(np.int32).max)
            following = places[np.searchsorted(places, starts)].astype(np.int64)
            inside = following < limits
            starts, limits, leading = starts[inside], limits[inside], (leading | (following == starts))[inside]
            ends = np.maximum(ends, following + 1)[inside]
        return starts[leading], ends[leading]


def _spans(postings: Postings, words: np.ndarray, window: int, slack: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Merged bounds of all passages that match windows of an item's words."""
    length = min(window, len(words))
    low, high = postings.find(words)
    present = np.append(0, np.cumsum(high > low))
    possible = np.flatnonzero(present[length:] - present[: len(present) - length] == length) if length else []
    parts = [(low[i : i + length], high[i : i + length]) for i in possible]
    found = [postings.phrase(*p) if slack is None else postings.near(*p, length + slack) for p in parts]
    if not sum(len(starts) for starts, _ in found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ends, starts))
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, (starts[1:] > ends[:-1]) | (postings.text_ends(starts[1:]) != postings.text_ends(starts[:-1])))
    return starts[new], ends[np.append(new[1:], True)]


def _search(window: int, slack: int | None):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row["first"], row["terms"], row["ends"], row["places"])
                items = words_of(pa.array(row["item_texts"], pa.string()), NOT_ALPHANUMERIC)
                found: list[tuple] = []
                for k, item in enumerate(row["item_ids"]):
                    spans = _spans(postings, items.hashes[items.first[k] : items.first[k + 1]], window, slack)
                    for start, end in zip(*spans, strict=True):
                        text = int(np.searchsorted(postings.first, start, "right")) - 1
                        found.append((text, item, start - postings.first[text], end - postings.first[text]))
                found.sort(key=lambda hit: hit[0])
                n = len(row["doc_ids"])
                ends = np.searchsorted([hit[0] for hit in found], np.arange(n + 1)).astype(np.int32)
                columns = [pa.array([hit[k] for hit in found], kind) for k, kind in ((1, pa.string()), (2, pa.int32()), (3, pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * n, pa.int64()),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.diff(postings.first).astype(np.int64)),
                        *[pa.ListArray.from_arrays(pa.array(ends), c) for c in columns],
                    ],
                    names=["block", "row", "doc_id", "n_words", "items", "starts", "ends"],
                )

    return search


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slack: int | None = None, block_items: int = 10000
) -> DataFrame:
    """Rows (doc_id, n_words, matches), one per document of the index.

    ``matches`` lists (item_id, start, end): word bounds of passages that hold
    a window of ``window`` consecutive words of a benchmark item; a shorter
    item is one window, one without words matches nothing.  With ``slack``,
    the window's words may stand in any order, with that many others among
    them, and words that repeat in the window need to occur once.  The
    benchmark meets every index row in blocks of about ``block_items`` items.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct()
    parts = 1 + items.count() // block_items
    none = items.sparkSession.createDataFrame([("", "")], items.schema)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    queries = items.withColumn("part", part).unionAll(none.withColumn("part", F.lit(0).cast("long"))).groupBy("part").agg(
        F.collect_list("item").alias("item_ids"), F.collect_list("text").alias("item_texts")
    )
    blocks_of_both = index.withColumn("block", F.monotonically_increasing_id()).crossJoin(queries.drop("part"))
    found = blocks_of_both.mapInArrow(_search(window, slack), _MATCH)
    hits = F.arrays_zip(F.col("items").alias("item_id"), F.col("starts").alias("start"), F.col("ends").alias("end"))
    return (
        found.withColumn("hits", hits)
        .groupBy("block", "row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("matches"))
        .select("doc_id", "n_words", "matches")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows (doc_id, n_words, n_hit, n_items, items_sha256, contaminated), one
    per input row.

    ``n_hit`` counts the words inside any benchmark passage of ``window``
    words, ``n_items`` the items that such passages come from.  Null texts have
    no words.  Rows that repeat or have no doc_id are judged on their own; items
    that share an id count once, and ones without an id share an empty one.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))

    def cover(done, m):
        fresh = F.greatest(F.lit(0), m["end"] - F.greatest(done["upto"], m["start"]))
        return F.struct(F.greatest(done["upto"], m["end"]).alias("upto"), (done["n"] + fresh).alias("n"))

    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return search_index(token_index(documents), benchmark, window).select(
        "doc_id",
        "n_words",
        F.aggregate(spans, nothing, cover)["n"].cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return contamination(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
