"""Prepare a corpus for training a language model.

Five stages, each on what the one before it kept: toxic documents go, one
document of each group of near duplicates stays, documents that hold benchmark
passages go, sources are mixed to their weights, and the rest is dealt out to
shards of equal bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.llm.decontamination import contamination
from fieldtally.llm.mixing import take_mix
from fieldtally.llm.near_dedup import near_duplicates
from fieldtally.llm.sharding import balanced_shards
from fieldtally.llm.toxicity import toxicity
from fieldtally.session import release_with, run_folder

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't rejected; ones without doc_id stay.  Of rows
    that share a doc_id, all go if one is rejected."""
    left = docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])
    return release_with(left, rejected)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on ``labels`` doesn't find toxic."""
    scores = toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where(scores.score >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    found = near_duplicates(docs, percent=80)
    return _without(docs, release_with(found.where("not kept"), found))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a ``benchmark`` item."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed by source; one that the mix takes twice is there twice."""
    return take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, as the struct ``document``, with its shard and its slot
    there, which also tell copies apart."""
    return balanced_shards(docs, with_rows=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the
    session's shared folder and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
