"""Products that a customer has not bought yet but is likely to.

Two SKUs are alike if the same customers buy them (the cosine of their sets of
buyers).  A SKU's score for a customer adds up how alike it is to each SKU the
customer buys, and the share of all customers who buy it, which decides where
little is known.

Customers are scored in groups.  A group meets the table of alike SKUs a block
at a time and returns only its best ones, so the scores of all customers and
SKUs are never rows of a table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.functions.canonical import canonical_name
from fieldtally.session import checkpoint_root, ship_package
from fieldtally.sources import load_entries

CID = "CUSTOMER_ID"
#: Purchases in one group of customers, and SKUs in one block, about.
GROUP_PURCHASES, BLOCK_SKUS = 500_000, 1000
#: Scores that a task holds at once.
CELLS = 4_000_000


def first_purchases(entries: DataFrame) -> DataFrame:
    """Rows (CUSTOMER_ID, sku, since): the day each customer first bought each
    SKU, all spellings of its name together."""
    sold = entries.where(
        F.col(CID).isNotNull()
        & F.col("SKU_NAME").isNotNull()
        & F.col("CHECKIN_TIME").isNotNull()
        & (F.col("TOTAL_VALUE_SOLD") > 0)
    )
    day = F.to_date(parse_visit_time("CHECKIN_TIME"))
    per_name = sold.groupBy(CID, "SKU_NAME").agg(F.min(day).alias("since"))
    names = sold.select("SKU_NAME").distinct().withColumn("sku", canonical_name("SKU_NAME"))
    return per_name.join(names, "SKU_NAME").groupBy(CID, "sku").agg(F.min("since").alias("since"))


def _likeliest(n: int):
    """Scores a group's customers for a block of SKUs; returns each one's best ``n``."""

    def pick(key: tuple, bought: pa.Table, alike: pa.Table) -> pa.Table:
        others = pc.unique(alike["other"])
        skus = pc.unique(alike["sku"])
        skus = skus.take(pc.sort_indices(skus))
        weights = np.zeros((len(others), len(skus)))
        of_other, of_sku = (pc.index_in(alike[c], v).to_numpy() for c, v in (("other", others), ("sku", skus)))
        weights[of_other, of_sku] = alike["score"].to_numpy()
        customers, row = np.unique(bought[CID].to_numpy(), return_inverse=True)
        order = np.argsort(row, kind="stable")
        row = row[order]
        has, own = (pc.fill_null(pc.index_in(bought["sku"], v), -1).to_numpy()[order] for v in (others, skus))
        everyone = pc.index_in(pa.scalar(None, others.type), others).as_py()
        found = []
        step = max(1, CELLS // max(1, *weights.shape))
        for first in range(0, len(customers) if len(skus) else 0, step):
            size = min(step, len(customers) - first)
            part = slice(*np.searchsorted(row, [first, first + size]))
            at, buys, known = row[part] - first, has[part], own[part]
            basket = np.zeros((size, len(others)))
            basket[at[buys >= 0], buys[buys >= 0]] = 1
            basket[:, everyone] = 1
            scores = np.round(basket @ weights, 9)
            scores[at[known >= 0], known[known >= 0]] = -1
            best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            top = np.take_along_axis(scores, best, axis=1)
            who, _ = np.nonzero(top >= 0)
            found.append((customers[first + who], best[top >= 0], top[top >= 0]))
        who, what, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (customers[:0], row[:0], np.zeros(0))
        date = pa.array([key[0].as_py()] * len(who), pa.date32())
        return pa.table({"scored_on": date, CID: pa.array(who, pa.int64()), "sku": skus.take(pa.array(what)), "score": score})

    return pick


def customer_sku_suggestions(entries: DataFrame, n: int = 5, check_days: int = 14) -> DataFrame:
    """Rows (scored_on, CUSTOMER_ID, position, sku): up to ``n`` SKUs for each
    customer, likeliest first.

    Suggestions are made as of the latest check-in date, for use, and as of
    ``check_days`` earlier, to compare with what was bought since.  Those of a
    date rest only on purchases up to that date.
    """
    checkpoint_root(entries.sparkSession)
    ship_package(entries.sparkSession)
    day = F.to_date(parse_visit_time("CHECKIN_TIME"))
    as_of = entries.where(F.col("CHECKIN_TIME").isNotNull()).agg(F.max(day)).first()[0]
    dates = F.array(F.lit(as_of), F.date_sub(F.lit(as_of), check_days))
    bought = (
        first_purchases(entries)
        .withColumn("scored_on", F.explode(dates))
        .where(F.col("since") <= F.col("scored_on"))
        .select("scored_on", CID, "sku")
        .checkpoint()
    )
    buyers = bought.groupBy("scored_on", "sku").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.groupBy("scored_on").agg(F.count_distinct(CID).alias("customers"))

    # A customer buys each SKU once here, so its pairs are bounded by the product list.
    other = bought.withColumnRenamed("sku", "other")
    together = (
        bought.join(other, ["scored_on", CID]).where("sku <> other")
        .groupBy("scored_on", "sku", "other").agg(F.count(F.lit(1)).alias("both"))
    )
    alike = (
        together.join(buyers, ["scored_on", "sku"])
        .join(buyers.select("scored_on", F.col("sku").alias("other"), F.col("buyers").alias("other_buyers")), ["scored_on", "other"])
        .select("scored_on", "sku", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("score"))
    )
    popular = buyers.join(everyone, "scored_on").select(
        "scored_on", "sku", (F.col("buyers") / F.col("customers")).alias("score")
    )
    # Everyone counts as a buyer of the SKU NULL, which stands for how popular the others are.
    alike = alike.unionByName(popular.withColumn("other", F.lit(None).cast("string")))
    purchases, skus = bought.agg(F.count(F.lit(1)), F.count_distinct("sku")).first()
    groups, blocks = purchases // GROUP_PURCHASES + 1, skus // BLOCK_SKUS + 1

    def each(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    # Fresh column identities, since both sides descend from the purchases.
    by_group = bought.select(F.col("scored_on").alias("scored_on"), F.col(CID).alias(CID), F.col("sku").alias("sku"))
    by_group = by_group.withColumn("group", F.pmod(F.xxhash64(CID), F.lit(groups))).withColumn("block", each(blocks))
    by_block = alike.withColumn("block", F.pmod(F.xxhash64("sku"), F.lit(blocks))).withColumn("group", each(groups))
    keys = ["scored_on", *[F.col(c).cast("int") for c in ("group", "block")]]
    scores = by_group.groupBy(*keys).cogroup(by_block.groupBy(*keys)).applyInArrow(
        _likeliest(n), f"scored_on date, {CID} long, sku string, score double"
    )
    likeliest = Window.partitionBy("scored_on", CID).orderBy(F.desc("score"), F.asc("sku"))
    return (
        scores.withColumn("position", F.row_number().over(likeliest))
        .where(F.col("position") <= n)
        .select("scored_on", CID, "position", "sku")
    )


def customer_sku_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_sku_suggestions(load_entries(spark, base_dir))
