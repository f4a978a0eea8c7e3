"""Monitoring of the scoring service's input: do requests still resemble those the model was released on?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges, safe_div
from riskframe.operators.binning import equal_frequency_edges
from riskframe.session import cut_lineage
from riskframe.sources.tables import read_table
from riskframe.streaming.scoring import GUEST_FEATURES, is_json

DRIFT_BINS = 6
#: An empty bin counts as half a request, which keeps the index finite.
EMPTY_BIN = 0.5


def request_features(calls: DataFrame) -> DataFrame:
    """One row per readable request: the date it was sent and its features x0 to x9.

    The first receipt speaks for a request. A feature is null unless the payload
    holds a JSON number under its exact name. Payloads are read before the
    shuffle, so only the numbers move. Requests without a date are left out.
    """
    body = F.try_parse_json("payload")

    def number(name: str):
        path = f"$.body.featureData.{name}"
        kind = F.schema_of_variant(F.try_variant_get(body, path, "variant"))
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(body, path, "double"))

    facts = F.struct(is_json(F.col("payload")).alias("readable"), F.to_date("sent_at").alias("sent"),
                     *[number(x).alias(x) for x in GUEST_FEATURES])
    # A missing time of receipt comes last; copies with one time of receipt are told apart by their content.
    first = F.min(F.struct(F.col("received_at").isNull(), "received_at", facts.alias("facts")))
    return calls.groupBy("request_id").agg(first.alias("call")).select("call.facts.*").where("readable and sent is not null").drop("readable")


def drift(requests: DataFrame, features: list[str], date_col: str = "sent", bins: int = DRIFT_BINS) -> DataFrame:
    """Per week and feature: rows, nulls, mean and the stability index against the first week.

    The first week's quantiles cut each feature into ``bins`` bins, and nulls are
    one more. The index is the sum of (p - q) ln(p / q) over the bins in use, p and
    q being a bin's share of this week and of the first: 0 without any change,
    and by custom a reason to look closer from 0.1 and to refit from 0.25. An
    empty table gives no rows.
    """
    start = requests.agg(F.min(date_col)).first()[0]
    weeks = requests.withColumn("week", F.floor(F.date_diff(date_col, F.lit(start)) / 7).cast("int"))
    edges = equal_frequency_edges(weeks.where("week = 0"), features, bins)
    cells = F.array(*[F.struct(F.lit(x).alias("feature"), F.col(x).cast("double").alias("x"), bin_by_edges(x, edges[x]).alias("bin"))
                      for x in features])
    counts = weeks.select("week", F.inline(cells)).groupBy("week", "feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"))
    # From here on there is one row per week, feature and bin.
    null_rows = F.sum(F.when(F.col("bin") == 0, F.col("n")).otherwise(0))
    profile = counts.groupBy("week", "feature").agg(
        F.sum("n").alias("requests"), null_rows.alias("nulls"), F.sum("total").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("held"))
    first = profile.where("week = 0").select("feature", F.col("requests").alias("first_requests"), F.col("held").alias("first_held"))

    def change(at):
        p = F.greatest(F.coalesce(F.col("held")[at], F.lit(0)), F.lit(EMPTY_BIN)) / F.col("requests")
        q = F.greatest(F.coalesce(F.col("first_held")[at], F.lit(0)), F.lit(EMPTY_BIN)) / F.col("first_requests")
        return (p - q) * F.log(p / q)

    used = F.array_sort(F.array_union(F.map_keys("held"), F.map_keys("first_held")))
    index = F.aggregate(F.transform(used, change), F.lit(0.0), lambda total, x: total + x)
    return profile.join(F.broadcast(first), "feature").select(
        "week", "feature", "requests", "nulls", safe_div("total", F.col("requests") - F.col("nulls")).alias("mean"), index.alias("psi"))


def request_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the scoring requests' features per week since the first logged one."""
    return drift(cut_lineage(request_features(read_table(spark, base_dir, "score_request"))), GUEST_FEATURES)


REQUEST_DRIFT_SQL = """
WITH r AS (SELECT * FROM score_request QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
v AS (SELECT sent_at::DATE AS sent, CASE WHEN json_valid(payload) THEN payload END AS p FROM r),
f AS (SELECT ((sent - (SELECT min(sent) FROM v WHERE p IS NOT NULL)) // 7)::INTEGER AS week, 'x' || i AS feature,
        CASE WHEN json_type(p, '$.body.featureData.x' || i) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
          THEN json_extract_string(p, '$.body.featureData.x' || i)::DOUBLE END AS x
      FROM v, range(10) AS t(i) WHERE p IS NOT NULL),
e AS (SELECT feature, list_distinct(quantile_cont(x, [1/6, 2/6, 3/6, 4/6, 5/6])) AS edges FROM f WHERE week = 0 GROUP BY feature),
b AS (SELECT week, feature, CASE WHEN x IS NULL THEN 0 ELSE 1 + len([g FOR g IN edges IF g < x]) END AS bin, count(*) AS n, sum(x) AS total
      FROM f JOIN e USING (feature) GROUP BY ALL),
w AS (SELECT week, feature, sum(n)::BIGINT AS requests, coalesce(sum(n) FILTER (bin = 0), 0)::BIGINT AS nulls, sum(total) AS total
      FROM b GROUP BY ALL),
u AS (SELECT DISTINCT w.week, w.feature, b.bin FROM w JOIN b ON b.feature = w.feature AND b.week IN (0, w.week)),
s AS (SELECT u.week, u.feature, greatest(coalesce(b.n, 0), 0.5) / w.requests AS p, greatest(coalesce(b0.n, 0), 0.5) / w0.requests AS q
      FROM u JOIN w USING (week, feature) JOIN w w0 ON w0.week = 0 AND w0.feature = u.feature
      LEFT JOIN b ON b.week = u.week AND b.feature = u.feature AND b.bin = u.bin
      LEFT JOIN b b0 ON b0.week = 0 AND b0.feature = u.feature AND b0.bin = u.bin)
SELECT w.week, w.feature, requests, nulls, CASE WHEN requests > nulls THEN total / (requests - nulls) END AS mean, sum((p - q) * ln(p / q)) AS psi
FROM w JOIN s ON s.week = w.week AND s.feature = w.feature GROUP BY ALL
"""
