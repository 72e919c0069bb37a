"""Territories with even numbers of visits: one rep for every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.visits import reconstruct_visits
from fieldtally.session import run_folder
from fieldtally.sources import load_entries

RID, CID = "SALES_REP_ID", "CUSTOMER_ID"
#: A customer changes hands only if its rep then still has this many times the
#: visits of the rep who takes it over.
TOLERANCE = 1.05


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write and reread: ends the plan of earlier rounds and tells Spark the size."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _known_customers(entries: DataFrame, hub_reps: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Customers with their visits and usual rep, and all their (customer, rep) pairs."""
    visits = reconstruct_visits(entries).where(F.col(CID).isNotNull() & F.col(RID).isNotNull())
    pairs = _stored(visits.groupBy(CID, RID).agg(F.count(F.lit(1)).alias("n")), f"{folder}/pairs")
    customers = (
        pairs.groupBy(CID)
        .agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("_reps"), F.min(F.struct(-F.col("n"), RID))[RID].alias("rep_before"))
        .where(F.col("_reps") <= hub_reps)
        .drop("_reps")
    )
    return customers, pairs.select(CID, F.col(RID).alias("other"))


def _wanted_moves(assigned: DataFrame, knows: DataFrame) -> DataFrame:
    """For every customer whose rep has too many visits compared with another
    one who knows it: the least busy of those, and both reps' loads."""
    taken = assigned.groupBy(F.col("rep_after").alias("other")).agg(F.sum("visits").alias("load"))
    choices = (
        knows.join(assigned.select(CID, "visits", "rep_after"), CID).where("other <> rep_after")
        .join(taken, "other", "left").withColumn("to_load", F.coalesce("load", F.lit(0))).drop("load")
        .join(taken.select(F.col("other").alias("rep_after"), F.col("load").alias("from_load")), "rep_after")
        .where(F.col("from_load") > TOLERANCE * (F.col("to_load") + F.col("visits")))
    )
    least = F.min(F.struct("to_load", "other")).alias("to")
    return choices.groupBy(CID, "visits", "rep_after", "from_load").agg(least).select(
        CID, "visits", "rep_after", "from_load", "to.to_load", "to.other"
    )


def _with_sums(moves: DataFrame, leaving: str, arriving: str) -> DataFrame:
    """Add the visits that all ``moves`` take from each rep and bring to each."""
    for rep, name in (("rep_after", leaving), ("other", arriving)):
        moves = moves.join(moves.groupBy(rep).agg(F.sum("visits").alias(name)), rep)
    return moves


def _agreed_moves(wanted: DataFrame, round_no: int) -> DataFrame:
    """Moves that can be made together: each would still even out its two reps
    if all others were made first."""
    gap = F.col("from_load") - F.col("to_load")
    draw = F.pmod(F.xxhash64(CID, F.lit(round_no)), F.lit(1 << 20)) / (1 << 20)
    drawn = (
        _with_sums(wanted, "_leaving", "_arriving")
        .where(draw < gap / (2 * F.greatest("_leaving", "_arriving")))
        .select(*wanted.columns)
    )
    return _with_sums(drawn, "_out", "_in").where(
        F.col("from_load") - F.col("_out") + F.col("visits") > F.col("to_load") + F.col("_in")
    ).select(CID, "other")


def territory_rebalance(entries: DataFrame, hub_reps: int = 50) -> DataFrame:
    """Give each customer to one of the reps who have visited it, so that no
    other of them has clearly fewer visits.

    Everybody starts with their usual rep (most visits, then the smaller id) and
    only moves that even out two reps are made, many at a time; each lowers the
    sum of squared loads, so the rounds end.  Customers that more than
    ``hub_reps`` reps visit stay shared and are left out.
    """
    folder, round_no = run_folder(entries.sparkSession, "territories"), 0
    customers, knows = _known_customers(entries, hub_reps, folder)
    assigned = _stored(customers.withColumn("rep_after", F.col("rep_before")), f"{folder}/start")
    while True:
        wanted = _stored(_wanted_moves(assigned, knows), f"{folder}/wanted-{round_no}")
        if wanted.isEmpty():
            return assigned.select(CID, "visits", "rep_before", "rep_after")
        moved = assigned.join(_agreed_moves(wanted, round_no), CID, "left")
        moved = moved.withColumn("rep_after", F.coalesce("other", "rep_after")).drop("other")
        assigned, round_no = _stored(moved, f"{folder}/assigned-{round_no}"), round_no + 1


def territory_rebalance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return territory_rebalance(load_entries(spark, base_dir))
