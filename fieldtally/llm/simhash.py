"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every 4-word shingle of a document votes on the 64 bits of its fingerprint.
Documents are linked if their fingerprints differ in at most four bits.

The distinct fingerprints are dealt into shards so that two linked ones meet
in at least one: with the 64 bits cut into six bands, four changed bits leave
two bands alone, so each pair of bands makes a shard key.  A shard is searched
through a BK-tree, in which the children of a fingerprint are keyed by their
Hamming distance to it: a search follows only the edges that lie within the
radius of its own distance.  Many small shards share a task and one pass.

A shard of any size is cut into trees of bounded size.  Each tree finds its own
links first.  What lies outside the shard's largest component then searches
the shard's other trees; fingerprints inside it are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtally.llm.words import SPACES, blocks, whole_runs, words_of
from fieldtally.operators.components import component_labels
from fieldtally.session import run_folder, ship_package

SHINGLE_WORDS = 4
HASH_SEED = 42
BANDS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Fingerprints in one tree, about.
TREE_SIZE = 2048
#: Rows of small shards that share a task, about.
TASK_ROWS = 200_000
#: Steps of a search that are held at once; bounds the memory of a task.
_STEPS = 1 << 20

#: For each byte value, its eight bits as the eight bytes of a number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in over half of them."""
    out = np.zeros(len(first) - 1, np.uint64)
    if not len(hashes):
        return out
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - first[owner]
    cuts = np.flatnonzero(place % 255 == 0)  # a byte counts to 255
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        votes = np.add.reduceat(_SPREAD[octets[:, k]], cuts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        totals = np.zeros((len(sizes), 8), np.int64)
        np.add.at(totals, owner[cuts], votes)
        bits = np.packbits(2 * totals > sizes[:, None], axis=1, bitorder="little")[:, 0]
        out |= bits.astype(np.uint64) << np.uint64(8 * k)
    return out


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The SimHash fingerprint of each text; 0 for one without words."""
    words = words_of(texts)
    inside = ~SPACES[words.data]
    kept = inside.copy()
    kept[words.ends[words.ends < len(kept)]] = True  # one separator after each word
    places = np.append(0, np.cumsum(kept))
    line = words.data[kept].tobytes().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     "))
    counts = words.counts()
    begins = np.zeros(len(words.hashes), bool)
    full = whole_runs(words, SHINGLE_WORDS)
    begins[: len(full)] = full
    begins[words.first[:-1][counts > 0]] = True
    at = np.flatnonzero(begins)
    last = np.minimum(at + SHINGLE_WORDS, np.repeat(words.first[1:], counts)[at]) - 1
    bounds = zip(places[words.starts[at]].tolist(), places[words.ends[last]].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in bounds), np.uint64, len(at))
    return _majority_bits(hashes, np.searchsorted(at, words.first))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        found = fingerprints(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "bits"])


class BkTrees:
    """BK-trees over several groups of distinct fingerprints, one tree a group.

    All trees grow a level at a time: the first fingerprint that reaches a
    place becomes a node, the others go on to the child keyed by their Hamming
    distance to it.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        waiting, places = np.arange(len(values)), groups.astype(np.int64)
        edges, children = [], []
        self.roots: dict[int, int] = {}
        while len(waiting):
            found, first, which = np.unique(places, return_index=True, return_inverse=True)
            nodes = waiting[first]
            if not edges and not self.roots:
                self.roots = dict(zip(found.tolist(), nodes.tolist(), strict=True))
            else:
                edges.append(found)
                children.append(nodes)
            parents = nodes[which]
            rest = waiting != parents
            waiting, parents = waiting[rest], parents[rest]
            places = parents * 65 + np.bitwise_count(values[waiting] ^ values[parents]).astype(np.int64)
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = np.concatenate(children)[order] if children else edges

    def search(self, queries: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, fingerprint) of one group at most ``radius`` bits apart, by index."""
        known = np.isin(groups, list(self.roots))
        asked = np.flatnonzero(known)
        found, which = np.unique(groups[known], return_inverse=True)
        roots = np.array([self.roots[g] for g in found.tolist()], np.int64)
        ahead = [(asked, roots[which])]
        while ahead:
            asked, nodes = ahead.pop()
            if len(asked) > _STEPS:
                half = len(asked) // 2
                ahead += [(asked[:half], nodes[:half]), (asked[half:], nodes[half:])]
                continue
            apart = np.bitwise_count(queries[asked] ^ self.values[nodes]).astype(np.int64)
            near = apart <= radius
            yield asked[near], nodes[near]
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(apart + radius, 64), "right")
            fan = high - low
            if fan.any():
                steps = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
                ahead.append((np.repeat(asked, fan), self.children[np.repeat(low, fan) + steps]))


def _links_within(radius: int):
    """Ties every fingerprint to the first of its component, tree by tree.  Rows
    marked ``planted`` are in the tree, rows marked ``asks`` search it."""

    def link(table: pa.Table) -> pa.Table:
        ids, values = table["first_id"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
        tree = np.stack([table[c].to_numpy() for c in ("shard", "tree", "part")])
        groups = np.unique(tree, axis=1, return_inverse=True)[1].ravel()
        planted, asks = (np.flatnonzero(table[c].to_numpy()) for c in ("planted", "asks"))
        labels = np.arange(len(ids))
        for one, other in BkTrees(values[planted], groups[planted]).search(values[asks], groups[asks], radius):
            one, other = asks[one], planted[other]
            while len(one := one[apart := labels[one] != labels[other]]):
                other = other[apart]
                low = np.minimum(labels[one], labels[other])
                np.minimum.at(labels, np.maximum(labels[one], labels[other]), low)
                while (labels[labels] != labels).any():
                    labels = labels[labels]
        tied = np.bincount(labels, minlength=len(ids))[labels] > 1
        return pa.table({"first_id": ids[tied], "lead": ids[labels[tied]]})

    return link


def _ties(members: DataFrame, radius: int) -> DataFrame:
    """Search all trees, about ``TASK_ROWS`` rows at a time."""
    tasks = 1 + members.count() // TASK_ROWS
    dealt = members.withColumn("task", F.pmod(F.xxhash64("shard", "tree", "part"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(_links_within(radius), "first_id long, lead long")


def _shards(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under every pair of its bands, where others share them."""

    def band(k: int):
        start, width = BANDS[k]
        return F.shiftrightunsigned("bits", start).bitwiseAND((1 << width) - 1)

    keys = [
        F.lit(n << 22) + F.shiftleft(band(a), 11) + band(b) for n, (a, b) in enumerate(combinations(range(len(BANDS)), 2))
    ]
    members = distinct.select("first_id", "bits", F.explode(F.array(*keys)).alias("shard"))
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    trees = F.ceil(F.col("size") / TREE_SIZE)
    return members.join(sizes, "shard").select(
        "shard", "first_id", "bits", trees.alias("trees"), F.pmod(F.xxhash64("first_id"), trees).alias("tree")
    )


def _between_trees(members: DataFrame, labels: DataFrame) -> DataFrame:
    """For shards of several trees: all trees, and the fingerprints outside the
    shard's largest component, which search each of them."""
    known = members.where("trees > 1").join(labels, "first_id", "left").withColumn(
        "component", F.coalesce("component", "first_id")
    )
    sizes = known.groupBy("shard", "component").agg(F.count(F.lit(1)).alias("size"))
    shards = sizes.groupBy("shard").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / TREE_SIZE).alias("parts"),
    ).where("parts > 0")
    known = known.join(shards, "shard")
    columns = ["shard", "tree", "part", "first_id", "bits"]
    planted = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = (
        known.where("component <> largest")
        .withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("parts")))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    )
    return planted.select(*columns, F.lit(True).alias("planted"), F.lit(False).alias("asks")).unionAll(
        asking.select(*columns, F.lit(False).alias("planted"), F.lit(True).alias("asks"))
    )


def simhash_components(documents: DataFrame, radius: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per input row.

    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest
    doc_id reachable over links of at most ``radius`` (up to 4) differing bits.
    Texts that are null or have no words share the fingerprint zero and are
    linked like any others.  A row without doc_id gets a fingerprint but no
    component, and links nothing.  Rows that repeat a doc_id are each returned.
    """
    if not 0 <= radius <= 4:
        raise ValueError("fingerprints that differ in more than 4 bits may share no pair of bands")
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "simhash")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(docs.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = stored(_shards(distinct), "shards")
    whole = members.select("*", F.lit(0).alias("part"), F.lit(True).alias("planted"), F.lit(True).alias("asks"))
    ties = stored(_ties(whole, radius), "ties")
    labels = component_labels(ties, "first_id", "lead")
    between = stored(_between_trees(members, labels), "between-trees")
    if not between.isEmpty():
        more = stored(_ties(between, radius), "ties-between-trees")
        labels = component_labels(ties.unionAll(more), "first_id", "lead")
    named = distinct.join(labels, "first_id", "left").select("bits", F.coalesce("component", "first_id").alias("component"))
    return prints.join(named, "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def simhash_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` by SimHash."""
    return simhash_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
