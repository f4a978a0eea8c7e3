"""Credit-bureau roll-ups: credits reported by other lenders and their monthly statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.impute import group_fills
from riskframe.operators.rollup import (
    category_counts_long, first_last, fit_domain, flagged_recency, numeric_profile, segment_counts,
)
from riskframe.sources.tables import read_table

CREDIT_STATUSES = {"closed": "Closed", "active": "Active", "sold": "Sold", "bad_debt": "Bad debt"}
DEFAULT_TIER = ["1", "2", "3", "4", "5"]
SEVERE_TIER = ["4", "5"]
MONTH_WINDOWS = [3, 6, 9, 12, 15]
MISSING_COLUMNS = ["days_credit_enddate", "days_enddate_fact", "amt_credit_max_overdue",
                   "amt_credit_sum_debt", "amt_credit_sum_limit", "amt_annuity"]


def bureau_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: credit count and six statistics of credit amount and debt."""
    b = read_table(spark, base_dir, "bureau_credit")
    return numeric_profile(b, "sk_id_curr", ["amt_credit_sum", "amt_credit_sum_debt"],
                           count_col=("sk_id_bureau", "credit_count"))


BUREAU_NUMERIC_PROFILE_SQL = """
SELECT sk_id_curr, count(sk_id_bureau) AS credit_count,
  coalesce(sum(amt_credit_sum), 0)::DOUBLE AS amt_credit_sum_sum, avg(amt_credit_sum) AS amt_credit_sum_mean,
  median(amt_credit_sum) AS amt_credit_sum_median, min(amt_credit_sum) AS amt_credit_sum_min,
  max(amt_credit_sum) AS amt_credit_sum_max, stddev_samp(amt_credit_sum) AS amt_credit_sum_std,
  coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS amt_credit_sum_debt_sum,
  avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean, median(amt_credit_sum_debt) AS amt_credit_sum_debt_median,
  min(amt_credit_sum_debt) AS amt_credit_sum_debt_min, max(amt_credit_sum_debt) AS amt_credit_sum_debt_max,
  stddev_samp(amt_credit_sum_debt) AS amt_credit_sum_debt_std
FROM bureau_credit GROUP BY sk_id_curr
"""


def bureau_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form counts per applicant of each credit status, currency and type value."""
    b = read_table(spark, base_dir, "bureau_credit")
    cols = ["credit_active", "credit_currency", "credit_type"]
    return category_counts_long(b, "sk_id_curr", fit_domain(b, cols))


BUREAU_CATEGORY_COUNTS_SQL = """
WITH long AS (
  SELECT sk_id_curr, 'credit_active' AS column_name, credit_active AS value FROM bureau_credit
  UNION ALL SELECT sk_id_curr, 'credit_currency', credit_currency FROM bureau_credit
  UNION ALL SELECT sk_id_curr, 'credit_type', credit_type FROM bureau_credit),
dom AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL),
ents AS (SELECT sk_id_curr, column_name, count(value) AS nn FROM long GROUP BY ALL),
obs AS (SELECT sk_id_curr, column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT e.sk_id_curr, e.column_name, d.value,
  CASE WHEN e.nn = 0 THEN NULL ELSE coalesce(o.c, 0) END::BIGINT AS rows
FROM ents e JOIN dom d ON e.column_name = d.column_name
LEFT JOIN obs o ON o.sk_id_curr = e.sk_id_curr AND o.column_name = e.column_name AND o.value = d.value
"""


def bureau_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: credits per credit status; a status the applicant lacks stays null."""
    b = read_table(spark, base_dir, "bureau_credit")
    return segment_counts(b, "sk_id_curr", "credit_active", CREDIT_STATUSES)


BUREAU_SEGMENT_COUNTS_SQL = """
SELECT sk_id_curr,
  nullif(count(*) FILTER (WHERE credit_active = 'Closed'), 0) AS closed,
  nullif(count(*) FILTER (WHERE credit_active = 'Active'), 0) AS active,
  nullif(count(*) FILTER (WHERE credit_active = 'Sold'), 0) AS sold,
  nullif(count(*) FILTER (WHERE credit_active = 'Bad debt'), 0) AS bad_debt
FROM bureau_credit GROUP BY sk_id_curr
"""


def bureau_first_last_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: status, type and currency of the earliest and latest credit."""
    b = read_table(spark, base_dir, "bureau_credit")
    return first_last(b, "sk_id_curr", "days_credit", "sk_id_bureau",
                      {"active": "credit_active", "type": "credit_type", "currency": "credit_currency"})


BUREAU_FIRST_LAST_STATE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit, sk_id_bureau) AS fo,
            row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC, sk_id_bureau) AS lo
  FROM bureau_credit)
SELECT f.sk_id_curr, f.credit_active AS first_active, f.credit_type AS first_type,
  f.credit_currency AS first_currency, l.credit_active AS last_active, l.credit_type AS last_type,
  l.credit_currency AS last_currency
FROM (SELECT * FROM r WHERE fo = 1) f JOIN (SELECT * FROM r WHERE lo = 1) l USING (sk_id_curr)
"""


def bureau_prolong_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: days since the latest and earliest prolonged credit started (0 if none)."""
    b = read_table(spark, base_dir, "bureau_credit")
    out = flagged_recency(b, "sk_id_curr", "cnt_credit_prolong", "days_credit")
    return out.select("sk_id_curr", F.col("latest_days").cast("int"), F.col("earliest_days").cast("int"))


BUREAU_PROLONG_RECENCY_SQL = """
SELECT sk_id_curr,
  coalesce(min(abs(days_credit)) FILTER (WHERE cnt_credit_prolong <> 0), 0)::INTEGER AS latest_days,
  coalesce(max(abs(days_credit)) FILTER (WHERE cnt_credit_prolong <> 0), 0)::INTEGER AS earliest_days
FROM bureau_credit GROUP BY sk_id_curr
"""


def month_rows_by_applicant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statuses reached through the credit table (two hops: month, credit, applicant)."""
    months = read_table(spark, base_dir, "bureau_month")
    pairs = read_table(spark, base_dir, "bureau_credit").select("sk_id_bureau", "sk_id_curr").distinct()
    return months.join(pairs, "sk_id_bureau", "inner")


def bureau_status_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: rows, credits and month span of the default (1-5) and severe (4-5) tiers."""
    rows = month_rows_by_applicant(spark, base_dir)
    status = F.trim(F.col("status"))
    aggs = [F.count(F.lit(1)).alias("months_rows")]
    for tier, codes in (("default", DEFAULT_TIER), ("severe", SEVERE_TIER)):
        inside = status.isin(codes)
        aggs += [
            F.count_if(inside).alias(f"{tier}_rows"),
            F.count_distinct(F.when(inside, F.col("sk_id_bureau"))).alias(f"{tier}_credits"),
            F.min(F.when(inside, F.col("months_balance"))).alias(f"{tier}_first"),
            F.max(F.when(inside, F.col("months_balance"))).alias(f"{tier}_last"),
        ]
    wide = rows.groupBy("sk_id_curr").agg(*aggs)
    cols = ["sk_id_curr", "months_rows"]
    for tier in ("default", "severe"):
        has = F.col(f"{tier}_rows") > 0
        for part in ("rows", "credits", "first", "last"):
            cols.append(F.when(has, F.col(f"{tier}_{part}")).alias(f"{tier}_{part}"))
    return wide.select(*cols)


BUREAU_STATUS_TIERS_SQL = """
WITH r AS (
  SELECT m.sk_id_bureau, m.months_balance, trim(m.status) AS s, p.sk_id_curr
  FROM bureau_month m JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau_credit) p USING (sk_id_bureau)),
a AS (
  SELECT sk_id_curr, count(*) AS months_rows,
    count(*) FILTER (WHERE s IN ('1','2','3','4','5')) AS dr,
    count(DISTINCT sk_id_bureau) FILTER (WHERE s IN ('1','2','3','4','5')) AS dc,
    min(months_balance) FILTER (WHERE s IN ('1','2','3','4','5')) AS df,
    max(months_balance) FILTER (WHERE s IN ('1','2','3','4','5')) AS dl,
    count(*) FILTER (WHERE s IN ('4','5')) AS sr,
    count(DISTINCT sk_id_bureau) FILTER (WHERE s IN ('4','5')) AS sc,
    min(months_balance) FILTER (WHERE s IN ('4','5')) AS sf,
    max(months_balance) FILTER (WHERE s IN ('4','5')) AS sl
  FROM r GROUP BY sk_id_curr)
SELECT sk_id_curr, months_rows,
  CASE WHEN dr > 0 THEN dr END AS default_rows, CASE WHEN dr > 0 THEN dc END AS default_credits,
  CASE WHEN dr > 0 THEN df END AS default_first, CASE WHEN dr > 0 THEN dl END AS default_last,
  CASE WHEN sr > 0 THEN sr END AS severe_rows, CASE WHEN sr > 0 THEN sc END AS severe_credits,
  CASE WHEN sr > 0 THEN sf END AS severe_first, CASE WHEN sr > 0 THEN sl END AS severe_last
FROM a
"""


def month_window_counts(months: DataFrame, windows=MONTH_WINDOWS) -> DataFrame:
    """Per credit and window n (``months_balance > -(n + 1)``): rows, months and status counts.

    Rows are first collapsed per credit and month (a map-side partial
    aggregate), so each window's distinct months is a plain conditional count.
    """
    s = F.trim(F.col("status"))
    per_month = months.groupBy("sk_id_bureau", "months_balance").agg(
        F.count(F.lit(1)).alias("r"), F.count_if(s == "C").alias("c"), F.count_if(s == "X").alias("x"),
        F.count_if(s == "0").alias("o"), F.count_if(s.isin(DEFAULT_TIER)).alias("l"))
    aggs, entries = [], []
    for n in windows:
        inside = F.col("months_balance") > F.lit(-(n + 1))
        names = {"rows": "r", "months": None, "closed": "c", "unknown": "x", "on_time": "o", "late": "l"}
        fields = []
        for out, src in names.items():
            alias = f"_{out}_{n}"
            if src is None:
                aggs.append(F.count_if(inside).alias(alias))
            else:
                aggs.append(F.coalesce(F.sum(F.when(inside, F.col(src))), F.lit(0)).alias(alias))
            fields.append(F.col(alias).cast("long").alias(out))
        entries.append(F.struct(F.lit(n).alias("n"), *fields))
    wide = per_month.groupBy("sk_id_bureau").agg(*aggs)
    return wide.select("sk_id_bureau", F.inline(F.array(*entries))).filter(F.col("rows") > 0)


def bureau_month_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credit: month rows, distinct months and status counts over the last 3..15 months."""
    return month_window_counts(read_table(spark, base_dir, "bureau_month"))


BUREAU_MONTH_WINDOWS_SQL = """
WITH w AS (SELECT unnest([3, 6, 9, 12, 15]) AS n),
r AS (SELECT m.*, trim(m.status) AS s, w.n FROM bureau_month m, w WHERE m.months_balance > -(w.n + 1))
SELECT sk_id_bureau, n::INTEGER AS n, count(*) AS rows, count(DISTINCT months_balance) AS months,
  count(*) FILTER (WHERE s = 'C') AS closed, count(*) FILTER (WHERE s = 'X') AS unknown,
  count(*) FILTER (WHERE s = '0') AS on_time, count(*) FILTER (WHERE s IN ('1','2','3','4','5')) AS late
FROM r GROUP BY sk_id_bureau, n
"""


def row_missing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credit row: how many of six cells are null or hold the missing code -1."""
    b = read_table(spark, base_dir, "bureau_credit")
    cells = F.array(*[F.col(c).cast("double") for c in MISSING_COLUMNS])
    missing = F.size(F.filter(cells, lambda x: x.isNull() | (x == F.lit(-1.0))))
    return b.select("sk_id_bureau", missing.cast("int").alias("missing"))


ROW_MISSING_COUNT_SQL = """
SELECT sk_id_bureau, (""" + " + ".join(
    f"(CASE WHEN {c} IS NULL OR {c} = -1 THEN 1 ELSE 0 END)" for c in MISSING_COLUMNS) + """)::INTEGER AS missing
FROM bureau_credit
"""


def bureau_group_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debt filled from the applicant's other credits: half minimum, mean, median; else the table mean."""
    b = read_table(spark, base_dir, "bureau_credit")
    return group_fills(b, "amt_credit_sum_debt", "sk_id_curr").select(
        "sk_id_bureau", "sk_id_curr", "half_min", "group_mean", "group_median")


GROUP_FILLS_SQL = """
WITH g AS (SELECT sk_id_curr, min(amt_credit_sum_debt) AS mn, avg(amt_credit_sum_debt) AS mu,
                  median(amt_credit_sum_debt) AS md FROM bureau_credit GROUP BY sk_id_curr),
t AS (SELECT avg(amt_credit_sum_debt) AS m FROM bureau_credit)
SELECT b.sk_id_bureau, b.sk_id_curr,
  coalesce(b.amt_credit_sum_debt, 0.5 * g.mn, t.m) AS half_min,
  coalesce(b.amt_credit_sum_debt, g.mu, t.m) AS group_mean,
  coalesce(b.amt_credit_sum_debt, g.md, t.m) AS group_median
FROM bureau_credit b JOIN g USING (sk_id_curr), t
"""


def arrears_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often credits move from one monthly status to each other one in the following month, and from what share.

    Copies of a month count once and gaps between months give no step.
    """
    months = read_table(spark, base_dir, "bureau_month").groupBy("sk_id_bureau", "months_balance").agg(F.min("status").alias("status"))
    line = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    steps = months.select("sk_id_bureau", F.col("status").alias("from_status"), F.lead("status").over(line).alias("to_status"),
                          (F.lead("months_balance").over(line) - F.col("months_balance")).alias("gap")).where("gap = 1")
    per_credit = steps.groupBy("from_status", "to_status", "sk_id_bureau").agg(F.count(F.lit(1)).alias("n"))
    rates = per_credit.groupBy("from_status", "to_status").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("credits"))
    # At most one row per pair of statuses.
    return rates.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_status")))


ARREARS_ROLL_RATES_SQL = """
WITH m AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_month),
s AS (SELECT a.sk_id_bureau, a.status AS from_status, b.status AS to_status
      FROM m a JOIN m b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1)
SELECT from_status, to_status, count(*) AS steps, count(DISTINCT sk_id_bureau) AS credits,
  count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM s GROUP BY from_status, to_status
"""
