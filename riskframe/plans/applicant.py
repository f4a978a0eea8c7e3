"""Applicant-level jobs: encoding, profiling, fills, binning and simple scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges
from riskframe.operators.binning import (
    best_bins, chimerge_edges, chimerge_intervals, equal_frequency_edges, equal_width_edges, woe_iv,
)
from riskframe.operators.autoimpute import AutoImputer, choices_frame
from riskframe.operators.encode import OneHotEncoding, ordinal_code
from riskframe.operators.impute import kmeans_fill, knn_fill, simple_fills
from riskframe.operators.profiling import (
    class_histogram, label_correlation, label_distribution, null_report, numeric_columns,
)
from riskframe.operators.sampling import shuffle_rows, train_test_split, undersample_majority
from riskframe.sources.catalog import write_table
from riskframe.sources.tables import read_table

NAMESPACE = "riskframe"
KEY, LABEL = "sk_id_curr", "target"

# Ordinal codes of the education level and of the weekday of application.
EDUCATION_CODES = {
    "Secondary / secondary special": 0,
    "Lower secondary": 1,
    "Incomplete higher": 2,
    "Higher education": 3,
    "Academic degree": 4,
}
WEEKDAY_CODES = {"MONDAY": 1, "TUESDAY": 2, "WEDNESDAY": 3, "THURSDAY": 4, "FRIDAY": 5, "SATURDAY": 6, "SUNDAY": 7}

ONE_HOT_COLUMNS = [
    "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty", "name_type_suite",
    "name_income_type", "name_family_status", "name_housing_type", "occupation_type", "organization_type",
    "fondkapremont_mode", "housetype_mode", "wallsmaterial_mode", "emergencystate_mode",
]


def applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applicant")


def encode_applicants(df: DataFrame, encoding: OneHotEncoding | None = None) -> tuple[DataFrame, OneHotEncoding]:
    """Ordinal codes, the car-age rule and one-hot columns; the fitted domains are returned."""
    encoding = encoding or OneHotEncoding.fit(df, ONE_HOT_COLUMNS, trim=True)
    car_age = F.when(F.col("own_car_age").isNull() & (F.col("flag_own_car") == "N"), F.lit(0.0)).otherwise(
        F.col("own_car_age"))
    coded = df.withColumns({
        "name_education_type": ordinal_code("name_education_type", EDUCATION_CODES),
        "weekday_appr_process_start": ordinal_code("weekday_appr_process_start", WEEKDAY_CODES),
        "own_car_age": car_age,
    }).withColumnsRenamed({"name_education_type": "edu_code", "weekday_appr_process_start": "weekday_code"})
    return encoding.transform(coded), encoding


def application_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant attributes as model inputs; the fitted category domains are saved as a table."""
    encoded, encoding = encode_applicants(applicants(spark, base_dir))
    write_table(encoding.domain_table(spark), NAMESPACE, "applicant_category_domains")
    return encoded


def outlier_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employment days of 365243 (not employed) become null, with a flag for replaced cells."""
    a = applicants(spark, base_dir)
    hit = F.col("days_employed").isin(365243)
    return a.select(KEY, F.when(hit, F.lit(None)).otherwise(F.col("days_employed")).cast("int").alias("days_employed"),
                    F.coalesce(hit, F.lit(False)).cast("int").alias("replaced"))


OUTLIER_REPLACE_SQL = """
SELECT sk_id_curr, (CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END)::INTEGER AS days_employed,
  (CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END)::INTEGER AS replaced
FROM applicant
"""


def applicant_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant columns with nulls: count and share, by share descending."""
    return null_report(applicants(spark, base_dir))


def applicant_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of each default label value."""
    return label_distribution(applicants(spark, base_dir), LABEL)


LABEL_DISTRIBUTION_SQL = """
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM applicant GROUP BY target
"""


def income_class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of log income per default class on a shared range (20 bins)."""
    return class_histogram(applicants(spark, base_dir), "amt_income_total", LABEL, bins=20)


CLASS_HISTOGRAM_SQL = """
WITH v AS (SELECT target, ln(amt_income_total) AS v FROM applicant WHERE amt_income_total > 0),
b AS (SELECT min(lo) AS lo, min(hi) AS hi FROM (SELECT target, min(v) AS lo, max(v) AS hi FROM v GROUP BY target)),
x AS (SELECT v.target, least(floor((v.v - b.lo) / ((b.hi - b.lo) / 20))::INTEGER + 1, 20) AS bin, b.lo,
             (b.hi - b.lo) / 20 AS w
      FROM v, b WHERE v.v >= b.lo AND v.v <= b.hi)
SELECT target, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS rows
FROM x GROUP BY target, bin, lo, w
"""


def applicant_features(df: DataFrame) -> list[str]:
    return numeric_columns(df, [KEY, LABEL])


def applicant_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every numeric applicant column with the default label."""
    a = applicants(spark, base_dir)
    return label_correlation(a, LABEL, applicant_features(a))


def _corr_sql(table: str, features: list[str]) -> str:
    parts = []
    for f in features:
        parts.append(
            f"SELECT '{f}' AS feature, CASE WHEN regr_count({LABEL}, {f}) >= 2 AND regr_sxx({LABEL}, {f}) > 0 "
            f"AND regr_syy({LABEL}, {f}) > 0 THEN regr_sxy({LABEL}, {f}) / sqrt(regr_sxx({LABEL}, {f}) * "
            f"regr_syy({LABEL}, {f})) END AS r FROM {table}")
    return " UNION ALL ".join(parts)


APPLICANT_NUMERIC = [
    "cnt_children", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
    "days_employed", "own_car_age", "hour_appr_process_start", "ext_source_1", "ext_source_2", "ext_source_3",
]

LABEL_CORRELATION_SQL = f"""
WITH c AS ({_corr_sql('applicant', APPLICANT_NUMERIC)})
SELECT feature, r, abs(r) AS magnitude, coalesce(sign(r), 0)::INTEGER AS sign FROM c
"""


def select_by_correlation(spark: SparkSession, base_dir: str, threshold: float = 0.03) -> DataFrame:
    """Features with |r| above the threshold; the narrowed applicant table is written."""
    a = applicants(spark, base_dir)
    corr = label_correlation(a, LABEL, applicant_features(a))
    report = corr.select("feature", "r", F.coalesce(F.abs("r") > threshold, F.lit(False)).cast("int").alias("kept"))
    stored = write_table(report, NAMESPACE, "applicant_correlation_screen")
    kept = [r["feature"] for r in stored.filter("kept = 1").select("feature").collect()]
    write_table(a.select(KEY, LABEL, *kept), NAMESPACE, "applicant_screened")
    return stored


SELECT_BY_CORRELATION_SQL = f"""
WITH c AS ({_corr_sql('applicant', APPLICANT_NUMERIC)})
SELECT feature, r, (CASE WHEN abs(r) > 0.03 THEN 1 ELSE 0 END)::INTEGER AS kept FROM c
"""


def applicant_simple_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third external score with nulls filled by zero, half minimum, mean and exact median."""
    a = applicants(spark, base_dir)
    fills = simple_fills(a, "ext_source_3")
    return a.select(KEY, *[v.alias(k) for k, v in fills.items()])


SIMPLE_FILLS_SQL = """
WITH s AS (SELECT min(ext_source_3) AS mn, avg(ext_source_3) AS mu, median(ext_source_3) AS md FROM applicant)
SELECT sk_id_curr, coalesce(ext_source_3, 0) AS fill_zero, coalesce(ext_source_3, 0.5 * mn) AS fill_half_min,
  coalesce(ext_source_3, mu) AS fill_mean, coalesce(ext_source_3, md) AS fill_median
FROM applicant, s
"""

KNN_PREDICTORS = ["amt_income_total", "amt_credit", "days_birth", "cnt_children", "hour_appr_process_start"]
KMEANS_PREDICTORS = ["amt_income_total", "amt_credit", "days_birth", "cnt_children"]


def applicant_fill_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third external score filled from the 6 nearest of 10,000 donor applicants."""
    a = applicants(spark, base_dir)
    return knn_fill(a, KEY, ["ext_source_3"], KNN_PREDICTORS, k=6, donor_rows=10000)


def applicant_fill_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first external score filled with its mean in the applicant's k-means cluster (k = 6)."""
    a = applicants(spark, base_dir)
    out = kmeans_fill(a.select(KEY, "ext_source_1", *KMEANS_PREDICTORS), ["ext_source_1"], KMEANS_PREDICTORS,
                      k=6, seed=7)
    return out.select(KEY, "cluster", "ext_source_1")


def applicant_shuffle_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded permutation of applicants with positions 1..n."""
    return shuffle_rows(applicants(spark, base_dir).select(KEY, LABEL), seed=2024)


def applicant_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 90/10 split of applicants; the test side holds ceil(10%)."""
    return train_test_split(applicants(spark, base_dir).select(KEY, LABEL), seed=2024, test_share=0.1)


def applicant_undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """All defaulters plus int(1.5 x defaulters) seeded non-defaulters."""
    a = applicants(spark, base_dir).select(KEY, LABEL).filter(F.col(LABEL).isNotNull())
    return undersample_majority(a, LABEL, seed=2024, ratio=1.5)


def bin_equal_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annuity in six equal-width right-closed bins."""
    a = applicants(spark, base_dir)
    edges = equal_width_edges(a, ["amt_annuity"], 6)["amt_annuity"]
    return a.select(KEY, bin_by_edges("amt_annuity", edges).alias("bin"))


BIN_EQUAL_WIDTH_SQL = """
WITH s AS (SELECT min(amt_annuity) AS mn, max(amt_annuity) AS mx FROM applicant)
SELECT sk_id_curr, (CASE WHEN amt_annuity IS NULL THEN 0 WHEN mx = mn THEN 1 ELSE 1
  + (CASE WHEN amt_annuity > mn + 1 * (mx - mn) / 6 THEN 1 ELSE 0 END)
  + (CASE WHEN amt_annuity > mn + 2 * (mx - mn) / 6 THEN 1 ELSE 0 END)
  + (CASE WHEN amt_annuity > mn + 3 * (mx - mn) / 6 THEN 1 ELSE 0 END)
  + (CASE WHEN amt_annuity > mn + 4 * (mx - mn) / 6 THEN 1 ELSE 0 END)
  + (CASE WHEN amt_annuity > mn + 5 * (mx - mn) / 6 THEN 1 ELSE 0 END) END)::INTEGER AS bin
FROM applicant, s
"""


def bin_equal_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third external score in six equal-frequency bins at exact quantiles."""
    a = applicants(spark, base_dir)
    edges = equal_frequency_edges(a, ["ext_source_3"], 6)["ext_source_3"]
    return a.select(KEY, bin_by_edges("ext_source_3", edges).alias("bin"))


BIN_EQUAL_FREQUENCY_SQL = """
WITH q AS (SELECT DISTINCT unnest(quantile_cont(ext_source_3, [1/6, 2/6, 3/6, 4/6, 5/6])) AS e FROM applicant)
SELECT sk_id_curr, (CASE WHEN ext_source_3 IS NULL THEN 0
  ELSE 1 + (SELECT count(*) FROM q WHERE q.e < a.ext_source_3) END)::INTEGER AS bin
FROM applicant a
"""


def income_chimerge_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised intervals of income against the default label (threshold 3.841, at most 10)."""
    a = applicants(spark, base_dir)
    return chimerge_intervals(a, ["amt_income_total"], LABEL, 3.841, 10).select(
        "lower", "upper", "flag_0", "flag_1")


def bin_chimerge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit amount binned at supervised merge edges (threshold 10.645, six intervals)."""
    a = applicants(spark, base_dir)
    edges = chimerge_edges(a, ["amt_credit"], LABEL, 10.645, 6)["amt_credit"]
    return a.select(KEY, bin_by_edges("amt_credit", edges).alias("bin"))


def annuity_woe_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence and information value of equal-width annuity bins."""
    a = applicants(spark, base_dir)
    edges = equal_width_edges(a, ["amt_annuity"], 6)["amt_annuity"]
    binned = a.select(LABEL, bin_by_edges("amt_annuity", edges).alias("amt_annuity"))
    return woe_iv(binned, ["amt_annuity"], LABEL)


WOE_IV_SQL = BIN_EQUAL_WIDTH_SQL.replace("SELECT sk_id_curr, (CASE", "SELECT target, (CASE", 1)
WOE_IV_SQL = f"""
WITH b AS ({WOE_IV_SQL}),
c AS (SELECT bin, count(*) FILTER (WHERE target = 1) AS events, count(*) FILTER (WHERE target = 0) AS non_events
      FROM b GROUP BY bin),
r AS (SELECT *, greatest(events, 0.5) / sum(events) OVER () AS e, greatest(non_events, 0.5) / sum(non_events) OVER () AS n
      FROM c)
SELECT 'amt_annuity' AS feature, bin, events, non_events, ln(e / n) AS woe, sum(ln(e / n) * (e - n)) OVER () AS iv FROM r
"""

BEST_BIN_FEATURES = ["amt_annuity", "amt_credit", "ext_source_3"]


def bin_best(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the binning method (equal width, equal frequency, supervised) with the highest IV."""
    a = applicants(spark, base_dir)
    best = best_bins(a, BEST_BIN_FEATURES, LABEL, bins=6)
    rows = [(f, m, float(iv)) for f, (m, iv, _) in best.items()]
    return spark.createDataFrame(rows, "feature string, method string, iv double")


APPLICANT_COLUMNS = [
    "sk_id_curr", "target", "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty",
    "cnt_children", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "name_type_suite",
    "name_income_type", "name_education_type", "name_family_status", "name_housing_type", "days_birth",
    "days_employed", "own_car_age", "occupation_type", "weekday_appr_process_start", "hour_appr_process_start",
    "organization_type", "ext_source_1", "ext_source_2", "ext_source_3", "fondkapremont_mode",
    "housetype_mode", "wallsmaterial_mode", "emergencystate_mode",
]

NULL_REPORT_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS n FROM applicant"
    for c in APPLICANT_COLUMNS) + ") SELECT column_name, nulls, nulls / n AS share FROM c WHERE nulls > 0"


def applicant_fill_best(spark: SparkSession, base_dir: str, column: str = "ext_source_3") -> DataFrame:
    """One column treated by the automatic policy: the chosen treatment and method beside each value."""
    a = applicants(spark, base_dir)
    treated, choices = AutoImputer(KEY, LABEL, columns=[column]).fit_transform(a)
    ch = choices[0]
    value = F.col(column).cast("double") if column in treated.columns else F.lit(None).cast("double")
    return treated.select(KEY, value.alias("value"), F.lit(ch.share).alias("null_share"),
                          F.lit(ch.treatment).alias("treatment"), F.lit(ch.method).cast("string").alias("method"))


def applicant_auto_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applicant column with nulls dropped, binned or filled by the policy; decisions written."""
    treated, choices = AutoImputer(KEY, LABEL, neighbours=True).fit_transform(applicants(spark, base_dir))
    write_table(choices_frame(spark, choices), NAMESPACE, "applicant_impute_choices")
    return treated


def impute_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the automatic policy decides for each applicant column with nulls: treatment, method and its score."""
    _, choices = AutoImputer(KEY, LABEL, neighbours=True).fit_transform(applicants(spark, base_dir))
    return choices_frame(spark, [c for c in choices if c.share > 0])


def application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded applicant attributes with the car-age rule, then every null column treated by the policy."""
    encoded, encoding = encode_applicants(applicants(spark, base_dir))
    write_table(encoding.domain_table(spark), NAMESPACE, "applicant_category_domains")
    numeric = [n for n, t in encoded.dtypes if t in ("int", "bigint", "double")]
    treated, choices = AutoImputer(KEY, LABEL).fit_transform(encoded.select(*numeric))
    write_table(choices_frame(spark, choices), NAMESPACE, "application_impute_choices")
    return write_table(treated, NAMESPACE, "application_features")


FILL_KNN_SQL = """
WITH s AS (SELECT """ + ", ".join(f"min({p}) AS lo_{p}, max({p}) AS hi_{p}" for p in KNN_PREDICTORS) + """
           FROM applicant),
a AS (SELECT sk_id_curr, ext_source_3, """ + ", ".join(
    f"CASE WHEN hi_{p} = lo_{p} THEN 0.0 ELSE ({p} - lo_{p}) / (hi_{p} - lo_{p}) END AS {p}"
    for p in KNN_PREDICTORS) + """ FROM applicant, s),
d AS (SELECT * FROM a WHERE ext_source_3 IS NOT NULL ORDER BY sk_id_curr LIMIT 10000),
m AS (SELECT * FROM a WHERE ext_source_3 IS NULL),
pairs AS (SELECT m.sk_id_curr, d.sk_id_curr AS donor, d.ext_source_3 AS v, sqrt(""" + " + ".join(
    f"(m.{p} - d.{p}) * (m.{p} - d.{p})" for p in KNN_PREDICTORS) + """) AS dist FROM m, d),
top AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY dist, donor) <= 6),
f AS (SELECT sk_id_curr, CASE WHEN count(*) FILTER (WHERE dist = 0) > 0 THEN avg(v) FILTER (WHERE dist = 0)
             ELSE sum(v / dist) / sum(1 / dist) END AS filled FROM top GROUP BY sk_id_curr)
SELECT a.sk_id_curr, coalesce(a.ext_source_3, f.filled) AS ext_source_3 FROM a LEFT JOIN f USING (sk_id_curr)
"""
