"""Near-duplicate documents by MinHash with tensored bands.

Each document is its set of 5-word shingles.  Ten small hashes of two MinHash
values each are computed per document; every pair of small hashes forms one
table key, so 20 MinHash values give 45 keys of four values.  Two documents
with a Jaccard similarity of 0.85 share a key with a chance of 0.9999.

Documents that share keys, directly or through others, form a candidate group:
each key ties its documents to the first of them, which leaves few distinct ties.
Groups are then compared on the full shingle sets, so every link is exact.  A
large group is dealt out as pairs of blocks, each small enough for one task;
a task returns the components it finds, never the pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.words import blocks, mix, runs_of, whole_runs, words_of
from fieldtally.operators.components import component_labels
from fieldtally.session import release_with, ship_package

SHINGLE_WORDS = 5
SMALL_HASHES = 10
VALUES_PER_HASH = 2
#: Shingles that one block of a candidate group may hold.
BLOCK_SHINGLES = 1 << 20

_SEEDS = mix(np.arange(1, SMALL_HASHES * VALUES_PER_HASH + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each set begins.
    A text of one to four words is one shingle; one without words has none."""
    words = words_of(texts)
    starts = np.zeros(len(words.hashes), np.uint64)
    shingles = runs_of(words.hashes, SHINGLE_WORDS)
    starts[: len(shingles)] = shingles
    whole = np.zeros(len(words.hashes), bool)
    whole[: len(shingles)] = whole_runs(words, SHINGLE_WORDS)
    counts = words.counts()
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        first, last = words.first[i], words.first[i + 1]
        starts[first] = runs_of(words.hashes[first:last], last - first)[0] ^ np.uint64(last - first)
        whole[first] = True
    values = starts[whole]
    first = np.append(0, np.cumsum(whole))[words.first]
    for low, high in zip(first[:-1], first[1:], strict=True):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    return values[new], np.append(0, np.cumsum(new))[first]


def _sketches(batches):
    pairs = list(combinations(range(SMALL_HASHES), 2))
    for batch in blocks(batches, "text"):
        values, first = shingle_sets(batch["text"])
        sizes = np.diff(first)
        full = sizes > 0
        at = first[:-1][full]
        checks = np.zeros((2, len(sizes)), np.uint64)
        keys = np.zeros((len(at), len(pairs)), np.uint64)
        if len(at):
            small = np.zeros((SMALL_HASHES, len(at)), np.uint64)
            for k, seed in enumerate(_SEEDS):
                lowest = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), at)
                small[k // VALUES_PER_HASH] = mix(small[k // VALUES_PER_HASH] + lowest)
            for k, (a, b) in enumerate(pairs):
                keys[:, k] = mix(small[a] + mix(small[b] + np.uint64(k + 1)))
            checks[0, full] = np.add.reduceat(values, at)
            checks[1, full] = np.add.reduceat(mix(values ^ _SEEDS[0]), at)
        ends = np.append(0, np.cumsum(full * len(pairs))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes.astype(np.int64)),
                pa.array(checks[0].view(np.int64)),
                pa.array(checks[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
            ],
            names=["doc_id", "n_shingles", "check_a", "check_b", "keys"],
        )


def linked_components(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Label sets by connected component, where two sets are linked if their
    intersection is at least ``percent`` % of their union.

    The set that shares most with all others is compared first; then only sets
    outside its component are compared with the rest.
    """
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    _, ids, seen = np.unique(values, return_inverse=True, return_counts=True)
    holders = owner[np.argsort(ids, kind="stable")]
    ends = np.cumsum(seen)
    labels, shared = np.arange(n), np.bincount(owner, seen[ids], minlength=n) / np.maximum(sizes, 1)
    centre = int(np.argmax(shared))
    for v in [centre, *np.delete(np.arange(n), centre)]:
        if v != centre and labels[v] == labels[centre]:
            continue
        own = ids[first[v] : first[v + 1]]
        own = own[seen[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([holders[ends[i] - seen[i] : ends[i]] for i in own]), minlength=n)
        linked = 100 * common >= percent * (sizes + sizes[v] - common)
        linked[v] = True
        found = np.unique(labels[linked])
        if len(found) > 1:
            labels[np.isin(labels, found)] = found[0]
    return labels


def _compare(percent: int):
    def components(table: pa.Table) -> pa.Table:
        values, first = shingle_sets(table["text"].combine_chunks())
        ids = table["doc_id"].to_numpy()
        labels = linked_components(values, first, percent)
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, labels, ids)
        return pa.table({"doc_id": ids, "lead": lowest[labels]})

    return components


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per input row.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` % of the union; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks the document that bears it.  Texts
    that are null or have no words are linked with nothing.  A row without
    doc_id is linked with nothing and kept.  Rows that repeat a doc_id with an
    equal text count as one document and are all returned.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, check_a long, check_b long, keys array<long>"
    ).persist()
    same = ["n_shingles", "check_a", "check_b"]
    named = sketches.where("doc_id is not null and n_shingles > 0")
    leads = named.groupBy(*same).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("first_id"))
    entries = leads.select("first_id", F.explode("keys").alias("key"))
    hubs = entries.groupBy("key").agg(F.min("first_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spokes = entries.join(hubs, "key").select("first_id", "hub")
    groups = component_labels(spokes, "first_id", "hub").select(
        F.col("first_id").alias("doc_id"), F.col("component").alias("group")
    )
    members = groups.join(named.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id").persist()
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    dealt = (
        members.join(sizes, "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("doc_id", "group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    )
    found = (
        dealt.join(docs, "doc_id")
        .select("group", "a", "b", "doc_id", "text")
        .groupBy("group", "a", "b")
        .applyInArrow(_compare(percent), "doc_id long, lead long")
    )
    components = component_labels(found, "doc_id", "lead").select(
        F.col("doc_id").alias("first_id"), F.col("component").alias("component_id")
    )
    reached = leads.select(*same, "first_id").join(components, "first_id", "left").select(
        *same, F.coalesce("component_id", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    found = sketches.select("doc_id", *same).join(reached, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(component).cast("long").alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )
    return release_with(found, sketches, members)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), percent=85)
