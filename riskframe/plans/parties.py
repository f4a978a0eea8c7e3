"""Jobs over tables split by columns between two data owners.

The guest holds applicant attributes and the default label; the host holds
per-applicant roll-ups of credit history. Both are outer-merged on the
applicant key, then binned, screened and modelled on the joined columns. The
join is a plain Spark join on the pooled tables: it gives no privacy
guarantee between the owners.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges, finite_or_null
from riskframe.operators.binning import equal_frequency_edges, woe_iv
from riskframe.operators.impute import mean_fills
from riskframe.operators.metrics import roc_auc
from riskframe.operators.models import fit_chain, gbt, logistic, positive_probability, positive_weight
from riskframe.operators.profiling import numeric_columns
from riskframe.operators.sampling import train_test_split
from riskframe.plans.applicant import encode_applicants
from riskframe.session import fresh_path
from riskframe.sources.catalog import write_table
from riskframe.sources.models import save_model
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

NAMESPACE = "riskframe"
KEY, LABEL = "sk_id_curr", "target"
GUEST_FEATURES = ["amt_income_total", "amt_credit", "ext_source_2"]
HOST_FEATURES = ["bureau_count", "debt_sum"]
SPLIT_SEED = 1000
IV_THRESHOLD = 0.02


def _party_of(feature: str) -> str:
    return "guest" if feature in GUEST_FEATURES else "host"


def host_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host side: per applicant in the credit bureau, credit rows and summed debt (0 if all null)."""
    b = read_table(spark, base_dir, "bureau_credit")
    return b.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bureau_count"),
        F.coalesce(F.sum("amt_credit_sum_debt"), F.lit(0.0)).cast("double").alias("debt_sum"))


def column_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guest and host blocks outer-merged on the applicant key (nulls where a block lacks a key)."""
    guest = read_table(spark, base_dir, "applicant").select(KEY, LABEL, *GUEST_FEATURES)
    return guest.join(host_block(spark, base_dir), KEY, "full").select(KEY, LABEL, *GUEST_FEATURES,
                                                                         *HOST_FEATURES)


def split_parties_by_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged party table; the guest and host tables are written from its two column sets."""
    merged = write_table(column_parties(spark, base_dir), NAMESPACE, "column_parties")
    write_table(merged.filter(F.col(LABEL).isNotNull()).select(KEY, LABEL, *GUEST_FEATURES), NAMESPACE,
                "credit_guest")
    write_table(merged.filter(F.col("bureau_count").isNotNull()).select(KEY, *HOST_FEATURES), NAMESPACE,
                "credit_host")
    return merged


SPLIT_PARTIES_BY_COLUMNS_SQL = """
WITH h AS (SELECT sk_id_curr, count(*) AS bureau_count, coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS debt_sum
           FROM bureau_credit GROUP BY sk_id_curr)
SELECT coalesce(a.sk_id_curr, h.sk_id_curr) AS sk_id_curr, a.target, a.amt_income_total, a.amt_credit,
  a.ext_source_2, h.bureau_count, h.debt_sum
FROM applicant a FULL JOIN h ON a.sk_id_curr = h.sk_id_curr
"""


def labelled_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_parties(spark, base_dir).filter(F.col(LABEL).isNotNull())


def bin_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both parties' features in six equal-frequency bins against the guest label: counts, WOE, IV.

    The fitted edges are written as a table (feature, party, edges).
    """
    rows = labelled_parties(spark, base_dir).cache()
    features = GUEST_FEATURES + HOST_FEATURES
    edges = equal_frequency_edges(rows, features, 6)
    write_table(spark.createDataFrame([(f, _party_of(f), [float(e) for e in edges[f]]) for f in features],
                                      "feature string, party string, edges array<double>"),
                NAMESPACE, "bin_edges")
    binned = rows.select(LABEL, *[bin_by_edges(f, edges[f]).alias(f) for f in features])
    scored = woe_iv(binned, features, LABEL)
    party = F.when(F.col("feature").isin(GUEST_FEATURES), "guest").otherwise("host")
    return scored.select("feature", party.alias("party"), "bin", "events", "non_events", "woe", "iv")


def _bin_table_sql() -> str:
    features = GUEST_FEATURES + HOST_FEATURES
    edge_ctes = ",\n".join(
        f"e_{f} AS (SELECT DISTINCT unnest(quantile_cont({f}::DOUBLE, [1/6, 2/6, 3/6, 4/6, 5/6])) AS e FROM r)"
        for f in features)
    bins = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, '{_party_of(f)}' AS party, target, CASE WHEN {f} IS NULL THEN 0 "
        f"ELSE 1 + (SELECT count(*) FROM e_{f} WHERE e < r.{f}) END AS bin FROM r"
        for f in features)
    return f"""
WITH h AS (SELECT sk_id_curr, count(*) AS bureau_count, coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS debt_sum
           FROM bureau_credit GROUP BY sk_id_curr),
r AS (SELECT a.target, a.amt_income_total, a.amt_credit, a.ext_source_2, h.bureau_count, h.debt_sum
      FROM applicant a LEFT JOIN h ON a.sk_id_curr = h.sk_id_curr WHERE a.target IS NOT NULL),
{edge_ctes},
b AS ({bins}),
c AS (SELECT feature, party, bin::INTEGER AS bin, count(*) FILTER (WHERE target = 1) AS events,
             count(*) FILTER (WHERE target = 0) AS non_events FROM b GROUP BY ALL),
w AS (SELECT *, greatest(events, 0.5) / sum(events) OVER (PARTITION BY feature) AS e,
             greatest(non_events, 0.5) / sum(non_events) OVER (PARTITION BY feature) AS n FROM c)
SELECT feature, party, bin, events, non_events, ln(e / n) AS woe,
  sum(ln(e / n) * (e - n)) OVER (PARTITION BY feature) AS iv
FROM w
"""


BIN_TABLE_SQL = _bin_table_sql()


def select_by_iv(spark: SparkSession, base_dir: str, threshold: float = IV_THRESHOLD) -> DataFrame:
    """Per feature of either party: its information value and whether it reaches the threshold."""
    ivs = bin_table(spark, base_dir).groupBy("feature", "party").agg(F.first("iv").alias("iv"))
    finite = F.col("iv").isNotNull() & ~F.isnan("iv") & (F.abs(F.col("iv")) != F.lit(float("inf")))
    kept = F.when(finite & (F.col("iv") >= F.lit(threshold)), 1).otherwise(0)
    return ivs.select("feature", "party", "iv", kept.alias("kept"))


SELECT_BY_IV_SQL = f"""
WITH t AS ({BIN_TABLE_SQL})
SELECT feature, party, any_value(iv) AS iv,
  (CASE WHEN isfinite(any_value(iv)) AND any_value(iv) >= {IV_THRESHOLD} THEN 1 ELSE 0 END)::INTEGER AS kept
FROM t GROUP BY feature, party
"""


def aligned_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants present in both blocks, label known, feature nulls filled with 0."""
    merged = column_parties(spark, base_dir).filter(F.col(LABEL).isNotNull() & F.col("bureau_count").isNotNull())
    return merged.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0))
                               for f in GUEST_FEATURES + HOST_FEATURES})


def _save(spark: SparkSession, model, model_id: str) -> str:
    return save_model(spark, model, model_id, fresh_path(spark, "v").rsplit("/", 1)[-1])


def logistic_joined_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression over both parties' columns; one coefficient row per feature and the intercept."""
    features = GUEST_FEATURES + HOST_FEATURES
    data = aligned_parties(spark, base_dir).cache()
    model = fit_chain(data, features, logistic(LABEL, reg=0.01, max_iter=10, tol=1e-4))
    _save(spark, model, "joined_columns_lr")
    lr = model.stages[-1]
    rows = [(f, _party_of(f), float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    rows.append(("intercept", "none", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, party string, coefficient double")


def _split_auc(scored: DataFrame, sides=("train", "test")) -> DataFrame:
    out = None
    for side in sides:
        part = roc_auc(scored.filter(F.col("side") == side), "prob", LABEL).select(
            F.lit(side).alias("split"), "rows", "auc")
        out = part if out is None else out.unionByName(part)
    return out


def gbt_joined_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five depth-5 boosted trees on the joined columns; AUC on the training and test sides."""
    features = GUEST_FEATURES + HOST_FEATURES
    data = train_test_split(aligned_parties(spark, base_dir), SPLIT_SEED, 0.1, order_cols=[KEY]).cache()
    est = gbt(LABEL, max_iter=5, max_depth=5, step=0.01, max_bins=50, feature_subset="0.6", seed=SPLIT_SEED)
    model = fit_chain(data.filter(F.col("side") == "train"), features, est)
    _save(spark, model, "joined_columns_gbt")
    scored = positive_probability(model.transform(data))
    return _split_auc(scored)


# Boosted-tree settings of the party comparison (rounds are a fixed budget).
COMPARE_PARAMS = dict(max_depth=8, step=0.03, subsample=0.7, seed=1000, min_instances=3)
COMPARE_ROUNDS = 30


def guest_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant numeric columns and encoded attributes, with the label."""
    encoded, _ = encode_applicants(read_table(spark, base_dir, "applicant"))
    numeric = numeric_columns(encoded, [KEY, LABEL])
    return encoded.select(KEY, LABEL, *numeric)


def loan_history_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: counts, sums and means of bureau amounts, earlier-application amounts and payments.

    NaN counts as missing, so one such cell doesn't spoil its applicant's sums.
    """
    def block(table: DataFrame, name: str) -> DataFrame:
        amounts = [c for c in table.columns if c.startswith("amt_") or c == "late_days"]
        table = table.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in amounts})
        return table.groupBy(KEY).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{name}_{c}_sum") for c in amounts],
            *[F.avg(c).alias(f"{name}_{c}_mean") for c in amounts])

    bureau = block(read_table(spark, base_dir, "bureau_credit"), "bureau")
    prior = block(read_table(spark, base_dir, "prior_application"), "prior")
    late = F.col("days_entry_payment") - F.col("days_instalment")
    pay = block(read_table(spark, base_dir, "instalment_payment").withColumn("late_days", late), "payment")
    return bureau.join(prior, KEY, "full").join(pay, KEY, "full")


def _fill_with_train_means(data: DataFrame, features: list[str]) -> DataFrame:
    return data.withColumns(mean_fills(data.filter(F.col("side") == "train"), features))


def compare_column_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC of boosted models on guest columns, host columns and both, over one shared split."""
    guest = guest_block(spark, base_dir)
    host = loan_history_block(spark, base_dir)
    gf = [c for c in guest.columns if c not in (KEY, LABEL)]
    hf = [c for c in host.columns if c != KEY]
    joined = guest.join(host, KEY, "inner").filter(F.col(LABEL).isNotNull())
    split = train_test_split(joined, SPLIT_SEED, 0.1, order_cols=[KEY])
    data = _fill_with_train_means(split, gf + hf).withColumn("_w", positive_weight(LABEL, 1 / 10))
    data = write_table(data, NAMESPACE, "column_party_training")
    write_table(data.select(KEY, LABEL, "side", *gf), NAMESPACE, "column_party_guest")
    write_table(data.select(KEY, "side", *hf), NAMESPACE, "column_party_host")
    train, test = data.filter(F.col("side") == "train"), data.filter(F.col("side") == "test")
    counts = data.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                      F.count_if(F.col("side") == "test").alias("n_test")).first()
    rows = []
    for name, feats in (("guest", gf), ("host", hf), ("joined", gf + hf)):
        model = fit_chain(train, feats, gbt(LABEL, "_w", max_iter=COMPARE_ROUNDS, **COMPARE_PARAMS))
        auc = roc_auc(positive_probability(model.transform(test)), "prob", LABEL).first()["auc"]
        log.info("column parties: %s model test AUC %s", name, auc)
        rows.append((name, counts["n_train"], counts["n_test"], auc))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, auc double")


def neutral_names(columns: list[str]) -> dict[str, str]:
    """Real column names to neutral ones: ``id``, ``y`` and ``x_<position>``."""
    return {c: {KEY: "id", LABEL: "y"}.get(c, f"x_{i}") for i, c in enumerate(columns)}


def rename_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The applicant table under neutral column names, as handed to another party; the map back is a table of its own."""
    a = read_table(spark, base_dir, "applicant")
    names = neutral_names(a.columns)
    write_table(spark.createDataFrame([(new, old) for old, new in names.items()], "name string, column_name string"),
                NAMESPACE, "applicant_column_names")
    return a.withColumnsRenamed(names)
