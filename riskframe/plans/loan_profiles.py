"""Long-form profiles of an applicant's loan history: monthly loan states and pairs of application categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_div
from riskframe.operators.rollup import nonzero_stats, stat_columns
from riskframe.plans.recipes import POS_WINDOWS, PRIOR_CATEGORIES
from riskframe.sources.tables import read_table

KEY = "sk_id_curr"
TERM_MEASURES = ["cnt_instalment", "cnt_instalment_future", "term_ratio", "term_done"]
TERM_STATISTICS = ["sum", "mean", "median", "min", "max", "std"]


def pos_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms and days past due of point-of-sale months per applicant, block of months and contract status.

    Blocks are all months and the last 3, 6, .. 24; status ``all`` covers every
    row, also those without a status. Terms are small whole numbers, so a
    group's median needs few distinct values however many rows it has.
    """
    months = read_table(spark, base_dir, "pos_cash_month").withColumns({
        "term_ratio": safe_div("cnt_instalment", "cnt_instalment_future"),
        "term_done": F.col("cnt_instalment") - F.col("cnt_instalment_future")})
    recent = [F.when(F.col("months_balance") > -(n + 1), F.lit(f"last_{n}m")) for n in POS_WINDOWS]
    copies = (months.withColumn("block", F.explode(F.array_compact(F.array(F.lit("all"), *recent))))
              .withColumn("status", F.explode(F.array_compact(F.array(F.lit("all"), "name_contract_status")))))
    return copies.groupBy(KEY, "block", "status").agg(
        F.count(F.lit(1)).alias("months"), *nonzero_stats("sk_dpd"), *nonzero_stats("sk_dpd_def"),
        *stat_columns(TERM_MEASURES, TERM_STATISTICS))


POS_MONTH_PROFILE_SQL = """
WITH m AS (SELECT *, cnt_instalment / nullif(cnt_instalment_future, 0) AS term_ratio,
             cnt_instalment - cnt_instalment_future AS term_done FROM pos_cash_month),
b AS (SELECT 'all' AS block, NULL AS n UNION ALL SELECT 'last_' || n || 'm', n FROM range(3, 25, 3) t(n)),
x AS (SELECT m.*, b.block FROM m JOIN b ON b.n IS NULL OR m.months_balance > -(b.n + 1)),
s AS (SELECT *, 'all' AS status FROM x
      UNION ALL SELECT *, name_contract_status FROM x WHERE name_contract_status IS NOT NULL)
SELECT sk_id_curr, block, status, count(*) AS months, """ + ", ".join(
    f"nullif(count(*) FILTER ({d} <> 0), 0) AS {d}_count, max({d}) FILTER ({d} <> 0) AS {d}_max, "
    f"min({d}) FILTER ({d} <> 0) AS {d}_min" for d in ("sk_dpd", "sk_dpd_def")) + ", " + ", ".join(
    f"coalesce(sum({m}), 0) AS {m}_sum, avg({m}) AS {m}_mean, median({m}) AS {m}_median, min({m}) AS {m}_min, "
    f"max({m}) AS {m}_max, stddev_samp({m}) AS {m}_std" for m in TERM_MEASURES) + """
FROM s GROUP BY sk_id_curr, block, status
"""


#: Applications whose pairs one task counts in memory.
PAIRED_ROWS = 1 << 13


def prior_category_crosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier applications per applicant and pair of category values, for every pair of categories.

    The category whose name comes first in the alphabet is ``category_a``; a
    missing value counts as ``0``. Equal applications of an applicant are counted
    first; then its rows meet in one task, which makes and counts the pairs, so no pair is shuffled.
    """
    prior = read_table(spark, base_dir, "prior_application")
    types = dict(prior.dtypes)
    cells = []
    for c in sorted(PRIOR_CATEGORIES):
        value = F.col(c) if types[c] == "string" else F.col(c).cast("int").cast("string")
        cells.append(F.struct(F.lit(c).alias("category"), F.coalesce(value, F.lit("0")).alias("value")))
    alike = prior.select(KEY, F.array(*cells).alias("cells")).groupBy(KEY, "cells").agg(F.count(F.lit(1)).alias("n"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-prior.count() // PAIRED_ROWS))
    first = alike.repartition(tasks, KEY).select(KEY, "n", "cells", F.posexplode("cells").alias("i", "a"))
    later = F.slice("cells", F.col("i") + 2, F.lit(len(cells)))
    return (first.select(KEY, "n", "a", F.explode(later).alias("b"))
            .groupBy(KEY, F.col("a.category").alias("category_a"), F.col("a.value").alias("value_a"),
                     F.col("b.category").alias("category_b"), F.col("b.value").alias("value_b"))
            .agg(F.sum("n").alias("applications")))


PRIOR_CATEGORY_CROSSES_SQL = """
WITH r AS (SELECT row_number() OVER () AS i, * FROM prior_application),
u AS (""" + " UNION ALL ".join(
    f"SELECT i, sk_id_curr, '{c}' AS c, coalesce({f'{c}::INTEGER::VARCHAR' if c.startswith('nflag') else c}, '0') AS v FROM r"
    for c in PRIOR_CATEGORIES) + """)
SELECT a.sk_id_curr, a.c AS category_a, a.v AS value_a, b.c AS category_b, b.v AS value_b, count(*) AS applications
FROM u a JOIN u b ON a.i = b.i AND a.c < b.c GROUP BY ALL
"""
