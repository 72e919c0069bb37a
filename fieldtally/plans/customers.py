"""Customer analytics: RFM scores, first and last visits, dormancy, baskets,
code conflicts, new customers per rep, shared customers and territories.

Customer-level results are grouped aggregates keyed by customer id.  Global
orderings (RFM quintiles) use the range-split running count of
``prefix_over_order`` instead of a single-task window.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.operators.components import bipartite_components
from fieldtally.operators.pairs import pairs_within_groups
from fieldtally.operators.prefix import number_by_ranges, prefix_over_order
from fieldtally.operators.visits import reconstruct_visits
from fieldtally.session import release_with
from fieldtally.sources import load_entries

CID, RID = "CUSTOMER_ID", "SALES_REP_ID"


def _latest_checkin_date(entries: DataFrame):
    """The latest check-in date in the table (one value)."""
    timed = with_visit_times(entries.where(F.col("CHECKIN_TIME").isNotNull()).select("CHECKIN_TIME", "CHECKOUT_TIME"))
    return timed.agg(F.max("checkin_date")).first()[0]


def _quintile(df: DataFrame, primary: str, descending: bool, name: str, n: int) -> DataFrame:
    """Add the quintile (1-5) of each of the ``n`` customers in the order of
    ``primary``, ties by id.

    Each customer is compared with the first one of quintiles 2 to 5.  Only
    customers whose value is that of such a first one are put in order of id.
    """
    begins = [i for i in (-(-k * n // 5) + 1 for k in range(1, 5)) if i <= n]
    if not begins:
        return df.withColumn(name, F.lit(1))
    value = F.col(primary)
    counts = df.groupBy(primary).agg(F.count(F.lit(1)).alias("_n"))
    counts = prefix_over_order(counts, primary, descending, sums={"_upto": F.col("_n")})
    counts = counts.select(primary, (F.col("_upto") - F.col("_n")).alias("before"), "_upto")
    holds = [(F.col("before") < i) & (F.col("_upto") >= i) for i in begins]
    holders = counts.where(reduce(or_, holds)).collect()
    at = F.coalesce(*[F.when(value.eqNullSafe(F.lit(h[primary])), F.lit(k)) for k, h in enumerate(holders)])
    tied = number_by_ranges(df.select(CID, at.alias("at")).where("at is not null"), ["at"], CID, "i")
    firsts = [(F.col("at") == k) & F.col("i").isin([i - h.before for i in begins]) for k, h in enumerate(holders)]
    score = F.lit(1)
    for first in tied.where(reduce(or_, firsts)).collect():
        holder = holders[first["at"]]
        edge = holder[primary]
        beyond = F.lit(False)
        if edge is not None:
            beyond = F.coalesce(value < edge if descending else value > edge, F.lit(True))
        reached = beyond | (value.eqNullSafe(F.lit(edge)) & (F.col(CID) >= first[CID]))
        score = score + reached.cast("int") * begins.count(holder.before + first["i"])
    return df.withColumn(name, score.cast("int"))


def customer_rfm(entries: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5, 5 best) of every
    customer, from its visits."""
    as_of = _latest_checkin_date(entries)
    visits = reconstruct_visits(entries.where(F.col(CID).isNotNull()))
    per_customer = visits.groupBy(CID).agg(
        F.max("checkin_date").alias("last_visit"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("monetary"),
    )
    per_customer = per_customer.withColumn(
        "recency_days", F.datediff(F.lit(as_of), F.col("last_visit")).cast("int")
    ).cache()
    n = per_customer.count()
    if n == 0:
        per_customer.unpersist()
        return per_customer.select(
            CID, "last_visit", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")]
        )
    scored = _quintile(per_customer, "recency_days", True, "r_score", n)
    scored = _quintile(scored, "frequency", False, "f_score", n)
    scored = _quintile(scored, "monetary", False, "m_score", n)
    scored = scored.select(CID, "last_visit", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    return release_with(scored, per_customer)


def customer_first_last_visit(entries: DataFrame) -> DataFrame:
    """Each customer's first and last visit, first buying visit, number of
    reps and the rep that sold it the most."""
    timed = with_visit_times(entries.where(F.col(CID).isNotNull() & F.col("CHECKIN_TIME").isNotNull()))
    stats = timed.groupBy(CID).agg(
        F.min("checkin_ts").alias("first_visit"),
        F.max("checkin_ts").alias("last_visit"),
        F.min(F.when(F.col("TOTAL_VALUE_SOLD") > 0, F.col("checkin_ts"))).alias("first_purchase"),
        F.count_distinct(RID).alias("reps"),
    )
    per_rep = (
        timed.where(F.col(RID).isNotNull())
        .groupBy(CID, RID)
        .agg(F.sum("TOTAL_VALUE_SOLD").alias("v"))
        .where(F.col("v").isNotNull())
    )
    top = per_rep.groupBy(CID).agg(
        F.max_by(RID, F.struct(F.col("v"), -F.col(RID))).alias("top_rep")
    )
    return stats.join(top, CID, "left").select(
        CID, "first_visit", "last_visit", "first_purchase", "reps", "top_rep"
    )


def customer_dormant(entries: DataFrame, d: int = 30) -> DataFrame:
    """Customers who bought before but not in the last ``d`` days of the data."""
    as_of = _latest_checkin_date(entries)
    timed = with_visit_times(entries.where(F.col(CID).isNotNull() & F.col("CHECKIN_TIME").isNotNull()))
    buying = F.col("TOTAL_VALUE_SOLD") > 0
    rep_rank = F.coalesce(-F.col(RID), F.lit(float("-inf")))
    per_customer = timed.groupBy(CID).agg(
        F.max(F.when(buying, F.col("checkin_date"))).alias("last_purchase"),
        F.sum("TOTAL_VALUE_SOLD").alias("lifetime_value"),
        F.max_by(
            F.when(buying, F.col(RID)),
            F.when(buying, F.struct(F.col("checkin_ts"), F.col("TOTAL_VALUE_SOLD"), rep_rank)),
        ).alias("last_rep"),
    )
    if as_of is None:
        return per_customer.where(F.lit(False)).select(
            CID, "last_purchase", F.lit(None).cast("int").alias("days_since"), "lifetime_value", "last_rep"
        )
    cutoff = F.date_sub(F.lit(as_of), d)
    return per_customer.where(F.col("last_purchase") < cutoff).select(
        CID,
        "last_purchase",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("days_since"),
        "lifetime_value",
        "last_rep",
    )


def customer_basket_size(entries: DataFrame) -> DataFrame:
    """Per customer: visits received, mean lines and value per visit, reps seen."""
    visits = reconstruct_visits(entries.where(F.col(CID).isNotNull()))
    return visits.groupBy(CID).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("lines").alias("avg_lines"),
        F.avg("value").alias("avg_value"),
        F.count_distinct(RID).alias("reps"),
    )


def customer_code_conflicts(entries: DataFrame) -> DataFrame:
    """Customers recorded with more than one code or name."""
    rows = entries.where(F.col(CID).isNotNull())
    per_customer = rows.groupBy(CID).agg(
        F.array_sort(F.collect_set("CUSTOMER_CODE")).alias("codes"),
        F.array_sort(F.collect_set("CUSTOMER_NAME")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("CUSTOMER_CODE").isNull(), F.lit(1))).alias("null_codes"),
    )
    return per_customer.where((F.size("codes") >= 2) | (F.size("names") >= 2)).select(
        CID, "codes", "names", "rows", "null_codes"
    )


def rep_new_customers_by_month(entries: DataFrame) -> DataFrame:
    """Per rep and month: customers served for the first time by that rep, and
    how many of them bought from it in that month."""
    timed = with_visit_times(
        entries.where(F.col(RID).isNotNull() & F.col(CID).isNotNull() & F.col("CHECKIN_TIME").isNotNull())
    )
    monthly = timed.groupBy(RID, CID, F.trunc("checkin_date", "month").alias("month")).agg(
        F.min("checkin_ts").alias("first_ts"),
        F.coalesce(F.max(F.col("TOTAL_VALUE_SOLD") > 0), F.lit(False)).alias("bought"),
    )
    first = monthly.groupBy(RID, CID).agg(
        F.min_by(F.struct("month", "bought"), F.col("first_ts")).alias("f")
    )
    return first.groupBy(RID, F.col("f.month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count(F.when(F.col("f.bought"), F.lit(1))).alias("new_buyers"),
    )


def shared_customers_between_reps(entries: DataFrame, m: int = 2) -> DataFrame:
    """Pairs of reps serving at least ``m`` common customers, with Jaccard overlap."""
    served = (
        entries.where(F.col(RID).isNotNull() & F.col(CID).isNotNull()).select(RID, CID).distinct()
    ).cache()
    counts = served.groupBy(RID).agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs_within_groups(served, CID, RID, "rep_a", "rep_b")
    shared = pairs.groupBy("rep_a", "rep_b").agg(F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") >= m
    )
    a = counts.select(F.col(RID).alias("rep_a"), F.col("n").alias("customers_a"))
    b = counts.select(F.col(RID).alias("rep_b"), F.col("n").alias("customers_b"))
    overlap = (
        shared.join(a, "rep_a")
        .join(b, "rep_b")
        .select(
            "rep_a",
            "rep_b",
            "shared",
            "customers_a",
            "customers_b",
            (F.col("shared") / (F.col("customers_a") + F.col("customers_b") - F.col("shared"))).alias("jaccard"),
        )
    )
    return release_with(overlap, served)


def customer_territory_components(entries: DataFrame, min_visits: int = 3, hub_reps: int = 50) -> DataFrame:
    """Territories: connected groups of reps and customers linked by at least
    ``min_visits`` visits, leaving out hub customers served by more than
    ``hub_reps`` reps."""
    visits = reconstruct_visits(entries.where(F.col(RID).isNotNull() & F.col(CID).isNotNull()))
    per_pair = visits.groupBy(RID, CID).agg(F.count(F.lit(1)).alias("visits"))
    hubs = per_pair.groupBy(CID).agg(F.count(F.lit(1)).alias("reps")).where(F.col("reps") > hub_reps)
    links = per_pair.where(F.col("visits") >= min_visits).join(hubs, CID, "left_anti")
    comps = bipartite_components(links, CID, RID)
    return comps.select(
        CID,
        F.col("component").cast("long").alias("component"),
        F.col("component_right").alias("component_reps"),
        F.col("component_left").alias("component_customers"),
    )


def customer_visit_regularity(entries: DataFrame) -> DataFrame:
    """How regularly each customer is visited: visits, visit days, weeks with
    a visit out of the weeks from its first visit to the end of the data,
    and the mean and longest gap in days between visit days.

    Gaps are taken over one row per customer and day, so a depot visited by
    every rep is still a short window.
    """
    last_week = F.lit(_latest_checkin_date(entries))
    visits = reconstruct_visits(entries.where(F.col(CID).isNotNull()))
    days = visits.groupBy(CID, "checkin_date").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy(CID).orderBy("checkin_date")
    gaps = days.withColumn("gap", F.datediff("checkin_date", F.lag("checkin_date").over(by_day)))
    week = F.date_trunc("week", F.col("checkin_date")).cast("date")
    per_customer = gaps.groupBy(CID).agg(
        F.sum("n").alias("visits"),
        F.count(F.lit(1)).alias("visit_days"),
        F.count_distinct(week).alias("weeks_with_visit"),
        F.min(week).alias("_first_week"),
        F.avg("gap").alias("mean_days_between"),
        F.max("gap").alias("max_days_between"),
    )
    span = (F.datediff(F.date_trunc("week", last_week).cast("date"), "_first_week") / 7 + 1).cast("long")
    return per_customer.select(
        CID,
        "visits",
        "visit_days",
        "weeks_with_visit",
        span.alias("span_weeks"),
        (F.col("weeks_with_visit") / span).alias("week_coverage"),
        "mean_days_between",
        F.col("max_days_between").cast("int").alias("max_days_between"),
    )


def customer_visit_regularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_visit_regularity(load_entries(spark, base_dir))


def customer_rfm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rfm(load_entries(spark, base_dir))


def customer_first_last_visit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_first_last_visit(load_entries(spark, base_dir))


def customer_dormant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_dormant(load_entries(spark, base_dir))


def customer_basket_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_basket_size(load_entries(spark, base_dir))


def customer_code_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_code_conflicts(load_entries(spark, base_dir))


def rep_new_customers_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_new_customers_by_month(load_entries(spark, base_dir))


def shared_customers_between_reps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_customers_between_reps(load_entries(spark, base_dir))


def customer_territory_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_territory_components(load_entries(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``field_entries``.
_VISITS = """
visits AS (
  SELECT SALES_REP_ID, CUSTOMER_ID, tin, tout, COUNT(*) AS lines, SUM(UNIT_SOLD) AS units,
         SUM(TOTAL_VALUE_SOLD) AS value, COUNT(DISTINCT SKU_NAME) AS skus,
         (EPOCH(tout) - EPOCH(tin)) / 60.0 AS duration_minutes,
         COALESCE(bool_or(TOTAL_VALUE_SOLD > 0), false) AS converted
  FROM (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin,
               strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M') AS tout
        FROM field_entries WHERE CHECKIN_TIME IS NOT NULL)
  GROUP BY SALES_REP_ID, CUSTOMER_ID, tin, tout)
"""

CUSTOMER_RFM_SQL = f"""
WITH {_VISITS},
as_of_d AS (SELECT MAX(CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE)) AS d FROM field_entries),
c AS (SELECT CUSTOMER_ID, MAX(CAST(tin AS DATE)) AS last_visit, COUNT(*) AS frequency,
             COALESCE(SUM(value), 0) AS monetary
      FROM visits WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1),
r AS (SELECT c.*, CAST((SELECT d FROM as_of_d) - last_visit AS INTEGER) AS recency_days, COUNT(*) OVER () AS n FROM c)
SELECT CUSTOMER_ID, last_visit, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, CUSTOMER_ID) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY frequency, CUSTOMER_ID) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY monetary, CUSTOMER_ID) - 1) / n) AS INTEGER) AS m_score
FROM r
"""

CUSTOMER_FIRST_LAST_VISIT_SQL = """
WITH t AS (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin FROM field_entries
           WHERE CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL),
s AS (SELECT CUSTOMER_ID, MIN(tin) AS first_visit, MAX(tin) AS last_visit,
             MIN(tin) FILTER (WHERE TOTAL_VALUE_SOLD > 0) AS first_purchase,
             COUNT(DISTINCT SALES_REP_ID) AS reps FROM t GROUP BY 1),
p AS (SELECT CUSTOMER_ID, SALES_REP_ID, SUM(TOTAL_VALUE_SOLD) AS v FROM t
      WHERE SALES_REP_ID IS NOT NULL GROUP BY 1, 2 HAVING SUM(TOTAL_VALUE_SOLD) IS NOT NULL),
top AS (SELECT CUSTOMER_ID, SALES_REP_ID AS top_rep FROM p
        QUALIFY ROW_NUMBER() OVER (PARTITION BY CUSTOMER_ID ORDER BY v DESC, SALES_REP_ID) = 1)
SELECT s.CUSTOMER_ID, first_visit, last_visit, first_purchase, reps, top_rep
FROM s LEFT JOIN top USING (CUSTOMER_ID)
"""

CUSTOMER_DORMANT_SQL = """
WITH t AS (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin FROM field_entries
           WHERE CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL),
as_of_d AS (SELECT MAX(CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE)) AS d FROM field_entries),
c AS (SELECT CUSTOMER_ID, MAX(CAST(tin AS DATE)) FILTER (WHERE TOTAL_VALUE_SOLD > 0) AS last_purchase,
             SUM(TOTAL_VALUE_SOLD) AS lifetime_value FROM t GROUP BY 1),
lr AS (SELECT CUSTOMER_ID, SALES_REP_ID AS last_rep FROM t WHERE TOTAL_VALUE_SOLD > 0
       QUALIFY ROW_NUMBER() OVER (PARTITION BY CUSTOMER_ID ORDER BY tin DESC, TOTAL_VALUE_SOLD DESC,
                                  SALES_REP_ID ASC NULLS LAST) = 1)
SELECT c.CUSTOMER_ID, last_purchase, CAST((SELECT d FROM as_of_d) - last_purchase AS INTEGER) AS days_since,
       lifetime_value, last_rep
FROM c JOIN lr USING (CUSTOMER_ID)
WHERE last_purchase < (SELECT d FROM as_of_d) - 30
"""

CUSTOMER_BASKET_SIZE_SQL = f"""
WITH {_VISITS}
SELECT CUSTOMER_ID, COUNT(*) AS visits, AVG(lines) AS avg_lines, AVG(value) AS avg_value,
       COUNT(DISTINCT SALES_REP_ID) AS reps
FROM visits WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1
"""

CUSTOMER_CODE_CONFLICTS_SQL = """
SELECT CUSTOMER_ID, list_sort(list_distinct(list(CUSTOMER_CODE))) AS codes,
       list_sort(list_distinct(list(CUSTOMER_NAME))) AS names, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CUSTOMER_CODE IS NULL) AS null_codes
FROM field_entries WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT CUSTOMER_CODE) >= 2 OR COUNT(DISTINCT CUSTOMER_NAME) >= 2
"""

REP_NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH t AS (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin FROM field_entries
           WHERE SALES_REP_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL),
f AS (SELECT SALES_REP_ID, CUSTOMER_ID, CAST(date_trunc('month', MIN(tin)) AS DATE) AS month FROM t GROUP BY 1, 2),
b AS (SELECT DISTINCT SALES_REP_ID, CUSTOMER_ID, CAST(date_trunc('month', tin) AS DATE) AS month FROM t
      WHERE TOTAL_VALUE_SOLD > 0)
SELECT f.SALES_REP_ID, f.month, COUNT(*) AS new_customers, COUNT(b.CUSTOMER_ID) AS new_buyers
FROM f LEFT JOIN b USING (SALES_REP_ID, CUSTOMER_ID, month) GROUP BY 1, 2
"""

SHARED_CUSTOMERS_BETWEEN_REPS_SQL = """
WITH s AS (SELECT DISTINCT SALES_REP_ID, CUSTOMER_ID FROM field_entries
           WHERE SALES_REP_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL),
n AS (SELECT SALES_REP_ID, COUNT(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.SALES_REP_ID AS rep_a, b.SALES_REP_ID AS rep_b, COUNT(*) AS shared
      FROM s a JOIN s b ON a.CUSTOMER_ID = b.CUSTOMER_ID AND a.SALES_REP_ID < b.SALES_REP_ID
      GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT rep_a, rep_b, shared, na.n AS customers_a, nb.n AS customers_b,
       shared / (na.n + nb.n - shared) AS jaccard
FROM p JOIN n na ON na.SALES_REP_ID = rep_a JOIN n nb ON nb.SALES_REP_ID = rep_b
"""

CUSTOMER_VISIT_REGULARITY_SQL = f"""
WITH {_VISITS},
last AS (SELECT MAX(CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE)) AS d FROM field_entries),
days AS (SELECT CUSTOMER_ID, CAST(tin AS DATE) AS d, COUNT(*) AS n FROM visits
         WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, d - LAG(d) OVER (PARTITION BY CUSTOMER_ID ORDER BY d) AS gap,
             CAST(date_trunc('week', d) AS DATE) AS wk FROM days),
c AS (SELECT CUSTOMER_ID, SUM(n) AS visits, COUNT(*) AS visit_days, COUNT(DISTINCT wk) AS weeks_with_visit,
             MIN(wk) AS fw, AVG(gap) AS mean_days_between, MAX(gap) AS max_days_between FROM g GROUP BY 1)
SELECT CUSTOMER_ID, CAST(visits AS BIGINT) AS visits, visit_days, weeks_with_visit,
       CAST((CAST(date_trunc('week', (SELECT d FROM last)) AS DATE) - fw) / 7 + 1 AS BIGINT) AS span_weeks,
       weeks_with_visit / ((CAST(date_trunc('week', (SELECT d FROM last)) AS DATE) - fw) / 7 + 1) AS week_coverage,
       mean_days_between, CAST(max_days_between AS INTEGER) AS max_days_between
FROM c
"""
