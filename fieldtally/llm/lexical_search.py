"""The documents that match each query text best, by weighted common terms.

A document's score for a query is the inner product of two vectors: how much
each term matters in the document (its impact), and how often the query holds
the term, times the term's weight.  Only terms that some query holds are kept
of a document, so documents become short vectors after one pass.

Vectors are ordered by length and cut into buckets, longest first.  By the
Cauchy-Schwarz inequality no score exceeds the product of both lengths, so a
query stops at the first bucket that cannot reach its tenth-best score so far.
Inside a bucket, the largest impact of each term bounds what that term can add:
documents are drawn from the terms without which the score can't be reached,
and dropped once what is missing can't make up for it.  Those left are scored
in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.marks import mark_table, marks_of
from fieldtally.llm.words import NOT_ALPHANUMERIC, blocks, words_of
from fieldtally.operators.topk import top_n_per_group
from fieldtally.session import run_folder, ship_package

#: Vectors in one bucket.
BUCKET = 1024
#: Query terms that are handed to every task at once, about.
BLOCK_TERMS = 200_000


def _term_counts(batch: pa.RecordBatch, table: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Words of each text, and its distinct terms (those marked in ``table``)
    with the number of times it holds each: text, term, times."""
    words = words_of(batch["text"], NOT_ALPHANUMERIC)
    text, terms = words.text_of_word(), words.hashes
    if table is not None:
        marked = marks_of(table, terms) > 0
        text, terms = text[marked], terms[marked]
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return words.counts(), text[at], terms[at], np.diff(np.append(at, len(terms)))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        _, text, terms, times = _term_counts(batch, None)
        yield pa.RecordBatch.from_arrays(
            [batch["query"].take(pa.array(text)), pa.array(terms.view(np.int64)), pa.array(times.astype(np.int64))],
            names=["query", "term", "times"],
        )


def _vectors(table: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            n_terms, text, terms, times = _term_counts(batch, table)
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(n_terms.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64))),
                ],
                names=["doc_id", "n_terms", "terms", "times"],
            )

    return count


class Queries:
    """A block of queries with the weights of their terms, and for each query
    the best documents seen so far."""

    def __init__(self, rows: pa.Table, top: int):
        self.ids, owner = np.unique(rows["query"].to_numpy(), return_inverse=True)
        self.terms, at, column = np.unique(
            rows["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True
        )
        self.weights = rows["weight"].to_numpy()[at]
        times = rows["times"].to_numpy()
        self.columns = [column[owner == i] for i in range(len(self.ids))]
        self.factors = [times[owner == i] * self.weights[c] for i, c in enumerate(self.columns)]
        self.lengths = np.sqrt(np.bincount(owner, self.weights[column] * times.astype(float) ** 2))
        self.top = top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.ids]
        self.least = np.ones(len(self.ids), np.int64)

    def offer(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best ``top`` documents of query ``i``, equal scores by id."""
        scores, ids = np.append(self.best[i][0], scores), np.append(self.best[i][1], ids)
        order = np.lexsort((ids, -scores))[: self.top]
        self.best[i] = scores[order], ids[order]
        if len(order) == self.top:
            self.least[i] = max(1, scores[order[-1]])

    def search(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Look through the vectors of a batch, given as (owner, term, impact)."""
        if not len(self.terms):
            return
        column = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        asked = self.terms[column] == terms
        owner, column, impacts = owner[asked], column[asked], impacts[asked]
        lengths = np.sqrt(np.bincount(owner, self.weights[column] * impacts.astype(float) ** 2, len(ids)))
        by_length = np.argsort(-lengths, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_length] = np.arange(len(ids))
        place = place[owner]
        order = np.lexsort((place, column, place // BUCKET))
        place, column, impacts = place[order], column[order], impacts[order]
        cuts = np.searchsorted(place // BUCKET, np.arange(-(-len(ids) // BUCKET) + 1))
        open_queries = np.arange(len(self.ids))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            reach = self.lengths[open_queries] * lengths[by_length[k * BUCKET]] * (1 + 1e-9)
            open_queries = open_queries[reach >= self.least[open_queries]]
            if a == b or not len(open_queries):
                break
            members = by_length[k * BUCKET : (k + 1) * BUCKET]
            self._bucket(open_queries, ids[members], place[a:b] - k * BUCKET, column[a:b], impacts[a:b])

    def _bucket(self, asking, ids, place, column, impacts) -> None:
        first = np.searchsorted(column, np.arange(len(self.terms) + 1))
        held = np.flatnonzero(first[1:] > first[:-1])
        largest = np.zeros(len(self.terms), np.int64)
        largest[held] = np.maximum.reduceat(impacts, first[held])
        keys = column * BUCKET + place
        for i in asking:
            columns, factors = self.columns[i], self.factors[i]
            most = factors * largest[columns]
            order = np.argsort(-most)
            after = most.sum() - np.cumsum(most[order])  # what the terms after each one can add
            if most.sum() < self.least[i]:
                continue
            needed = order[: int(np.argmax(after < self.least[i])) + 1]
            parts = [slice(first[columns[c]], first[columns[c] + 1]) for c in needed]
            partial = np.bincount(
                np.concatenate([place[p] for p in parts]),
                np.concatenate([impacts[p] * float(factors[c]) for p, c in zip(parts, needed, strict=True)]),
                len(ids),
            )
            left = np.flatnonzero((partial > 0) & (partial + float(after[len(needed) - 1]) >= self.least[i] - 0.5))
            wanted = columns[:, None] * BUCKET + left
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores = (np.where(keys[at] == wanted, impacts[at], 0) * factors[:, None]).sum(axis=0)
            good = scores >= self.least[i]
            self.offer(i, scores[good], ids[left[good]])


def _search(queries: pa.Table, documents: int, terms: int, top: int):
    """Search batches of vectors and return each query's best documents among them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Queries(queries, top)
        for batch in batches:
            held = batch["terms"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))
            times = batch["times"].flatten().to_numpy()
            share = 25 + 75 * batch["n_terms"].to_numpy() * documents // terms
            impacts = 1_000_000_000 * times // (1000 * times + 8 * share[owner])
            block.search(batch["doc_id"].to_numpy(), owner, held.flatten().to_numpy().view(np.uint64), impacts)
        sizes = [len(scores) for scores, _ in block.best]
        columns = [
            np.repeat(block.ids, sizes), *[np.concatenate([b[k] for b in block.best] or [[]]).astype(np.int64) for k in (1, 0)]
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return search


def best_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``top`` documents for each item.

    Terms are runs of ASCII letters and digits and non-ASCII characters, A-Z in
    lower case.  Only scores above 0 count; equal ones rank by doc_id.  Items
    that repeat a whole row are searched once, ones that share only the id each
    on their own.  Null texts have no terms.  Documents that repeat a doc_id are
    ranked one by one; those without a doc_id count in the statistics but are
    not returned.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "lexical_search")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked = stored(
        items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .distinct().withColumn("query", F.monotonically_increasing_id()),
        "queries",
    )
    held = stored(asked.select("query", "text").mapInArrow(_query_terms, "query long, term long, times long"), "query-terms")
    table = mark_table(held.select(F.col("term").alias("key"), F.lit(1).alias("marks")))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vectors = stored(
        docs.mapInArrow(_vectors(table), "doc_id long, n_terms long, terms array<long>, times array<long>"), "vectors"
    )
    totals = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.floor(1000 * F.log((2 * F.lit(totals.documents) + 2) / (2 * F.col("holders") + 1))).alias("weight")
    blocks_of = 1 + held.count() // BLOCK_TERMS
    weighted = stored(
        held.join(holders, "term").select(
            "query", "term", "times", rarity, F.pmod(F.xxhash64("query"), F.lit(blocks_of)).alias("block")
        ),
        "weighted-terms",
    )
    named = vectors.where("doc_id is not null and size(terms) > 0")
    found = [
        named.mapInArrow(
            _search(weighted.where(F.col("block") == k).toArrow(), totals.documents, max(1, totals.terms or 0), top),
            "query long, doc_id long, score long",
        )
        for k in range(blocks_of)
    ]
    ranked = top_n_per_group(
        reduce(DataFrame.unionAll, found), ["query"], [F.desc("score"), F.asc("doc_id")], top, "rank"
    )
    return asked.join(ranked, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def best_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    return best_documents(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
