"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place between 0 and 2^60.  A source
gives all documents below its threshold once more than the rest, so a larger
budget only ever adds documents.  Thresholds come from histograms: words are
summed by source and leading hash bits, the bucket in which the budget runs
out is found, and only that bucket is split by further bits, down to a single
document.  Nothing is sorted and no document list leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.session import release_with

#: Bits of the document's place that each round of histograms resolves.
ROUNDS = (12, 24, 24)
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one per source.

    Weights go to the sources by code point, null last, and repeat.  Targets
    share ``share`` times all words by weight; none exceeds ``most`` times its
    source, and what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0.0))

    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    staged = sizes.withColumns({"number": number, "weight": weight, "cap": cap}).withColumns(
        {"budget": budget, "all_weight": F.sum("weight").over(everything)}
    )
    full = (F.col("budget") - before("cap")) * F.col("weight") >= F.col("cap") * (F.col("all_weight") - before("weight"))
    staged = staged.withColumn("full", full)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("weight") / open_weight)
    return staged.select("source", "source_size", target.alias("target"))


def _place(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - sum(ROUNDS))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        _place(seed).alias("place"),
    )


def _limits(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: how often all its documents are taken (``whole``),
    and below which place they are taken once more (``threshold``)."""
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long")).persist()
    cuts = sources.select(
        "source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("left")
    )
    bits, cached = sum(ROUNDS), [sources]
    inside = sized.select("source", "size", "place", F.lit(0).cast("long").alias("bucket"))
    for step in ROUNDS:
        bits -= step
        inside = _same_bucket(inside, cuts).withColumn("bucket", F.shiftright("place", bits))
        sums = inside.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = sums.withColumn("upto", upto).where(F.col("upto") > F.col("left"))
        first = F.min_by(F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words"), "bucket")
        cuts = crossing.groupBy("source").agg(first.alias("cut")).select("source", "cut.*").persist()
        cached.append(cuts)
        inside = inside.select("source", "size", "place", "bucket")
    last = cuts.select(
        F.col("source").alias("cut_source"),
        (F.col("bucket") + (F.col("left") * 2 >= F.col("words")).cast("long")).alias("threshold"),
    )
    limits = sources.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "whole", "threshold"
    )
    return release_with(limits, *cached)


def _copies() -> Column:
    more = F.col("target") > F.col("whole") * F.col("source_size")
    below = F.coalesce(F.col("place") < F.col("threshold"), F.lit(True))
    return (F.col("whole") + (more & below).cast("long")).cast("int")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Rows (doc_id, size, source_size, target, taken, copies), one per input row.

    ``size`` counts the words of the text (null: 0), ``copies`` says how often
    the mix takes the document and ``taken`` how many words that makes.  Each
    source's taken words differ from its target by less than one document.
    The choice depends on doc_id and ``seed`` alone.  Rows without a source
    form a source of their own; rows without doc_id or that repeat one share a
    place and are taken together.
    """
    sized = _sized(documents, seed).persist()
    limits = _limits(sized, weights, share, most)
    mixed = (
        sized.join(limits, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", _copies())
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )
    return release_with(mixed, sized, limits)


def take_mix(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """The documents that ``mix_sources`` takes, with all their columns; one
    that is taken twice is there twice."""
    sized = _sized(documents, seed).persist()
    limits = _limits(sized, weights, share, most)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    staged = documents.select(row, _place(seed).alias("place"), F.col("source").cast("string").alias("source"))
    joined = staged.join(limits, F.col("source").eqNullSafe(F.col("of_source")))
    taken = joined.select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*")
    return release_with(taken, sized, limits)


def _same_bucket(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows that lie in their source's boundary bucket, with what is left of
    the budget there."""
    named = cuts.select(F.col("source").alias("cut_source"), F.col("bucket").alias("cut_bucket"), "left")
    same = F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bucket") == F.col("cut_bucket"))
    return rows.join(named, same).drop("cut_source", "cut_bucket")


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix ``documents`` by source with weights 3, 1, 2 to 150 % of their words."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
