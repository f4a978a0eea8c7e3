"""Applicant models: scaling, fixed and fitted scorers, metrics, validation and boosted trees."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.impute import mean_fills
from riskframe.operators.boosting import Trees, areas_by_round, length_by_area, margins_by_round
from riskframe.operators.metrics import classification_metrics, loss_metrics, roc_auc
from riskframe.operators.models import (
    StandardScaling, assemble, boost_with_patience, first_trees, fit_chain, gbt, logistic, positive_probability,
    positive_weight, split_counts,
)
from riskframe.operators.profiling import numeric_columns
from riskframe.operators.sampling import kfold_assign, train_test_split
from riskframe.session import cut_lineage, fresh_path, storage_root
from riskframe.sources.catalog import register_table, write_table
from riskframe.sources.csv import csv_scan_typed, csv_sink
from riskframe.sources.models import load_model, save_model
from riskframe.sources.schemas import APPLICANT
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

NAMESPACE = "riskframe"
KEY, LABEL = "sk_id_curr", "target"
SPLIT_SEED = 1000
# Boosted-tree settings of the applicant default model.
TREE_PARAMS = dict(max_depth=8, step=0.03, subsample=0.7, seed=1000, min_instances=3)
POSITIVE_WEIGHT = 1 / 10


def applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applicant")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of four amounts fitted on training rows (here all rows); the statistics are saved."""
    cols = ["amt_income_total", "amt_credit", "amt_annuity", "ext_source_2"]
    a = applicants(spark, base_dir).withColumn("_train", F.lit(True))
    scaler = StandardScaling.fit(a.filter("_train"), cols)
    scaler.save(spark, f"{storage_root(spark)}/scalers/applicant_amounts")
    return scaler.transform(a).select(KEY, *cols)


STANDARD_SCALE_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop({c}) FROM applicant) = 0 THEN 0.0 "
    f"ELSE ({c} - (SELECT avg({c}) FROM applicant)) / (SELECT stddev_pop({c}) FROM applicant) END AS {c}"
    for c in ["amt_income_total", "amt_credit", "amt_annuity", "ext_source_2"]) + " FROM applicant"

# A fixed logistic scorer: weights of the three external scores and the credit amount, and the intercept.
FIXED_WEIGHTS = {"ext_source_1": -2.0, "ext_source_2": -3.0, "ext_source_3": -3.0, "amt_credit": 1e-7}
FIXED_INTERCEPT = 1.0


def linear_probability(weights: dict[str, float], intercept: float):
    z = F.lit(intercept)
    for c, w in weights.items():
        z = z + F.lit(w) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every applicant with the fixed logistic model; scores are written as a table."""
    a = applicants(spark, base_dir)
    prob = linear_probability(FIXED_WEIGHTS, FIXED_INTERCEPT)
    scored = a.select(KEY, prob.alias("prob")).withColumn("label", (F.col("prob") >= 0.5).cast("int"))
    return write_table(scored, NAMESPACE, "applicant_scores")


BATCH_SCORE_SQL = """
WITH z AS (SELECT sk_id_curr, 1.0 - 2 * coalesce(ext_source_1, 0) - 3 * coalesce(ext_source_2, 0)
  - 3 * coalesce(ext_source_3, 0) + 1e-7 * coalesce(amt_credit, 0) AS z FROM applicant)
SELECT sk_id_curr, 1 / (1 + exp(-z)) AS prob, (CASE WHEN 1 / (1 + exp(-z)) >= 0.5 THEN 1 ELSE 0 END)::INTEGER AS label
FROM z
"""

ROUNDTRIP_FEATURES = ["ext_source_2", "amt_credit", "amt_income_total"]


def _zero_filled(a: DataFrame, cols) -> DataFrame:
    return a.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit scaling plus logistic regression, save it by id and version, reload it and score both ways."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler

    a = _zero_filled(applicants(spark, base_dir), ROUNDTRIP_FEATURES)
    chain = Pipeline(stages=[
        assemble(ROUNDTRIP_FEATURES, "raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        logistic(LABEL, reg=0.01, max_iter=20),
    ]).fit(a)
    version = fresh_path(spark, "v").rsplit("/", 1)[-1]
    save_model(spark, chain, "applicant_default_lr", version)
    reloaded = load_model(spark, "applicant_default_lr", version)
    produced = ["raw", "features", "rawPrediction", "probability", "prediction"]
    before = positive_probability(chain.transform(a), output="prob_before").drop(*produced)
    after = positive_probability(reloaded.transform(before), output="prob_after")
    return after.select(KEY, "prob_before", "prob_after")


def register_party_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the applicant table as ``party_guest.applicant`` in 10 buckets of its key and read it back.

    The raw file is read with the declared applicant schema, so a delivery
    with a changed column type fails here instead of in a later job.
    """
    raw = read_table(spark, base_dir, "applicant", APPLICANT)
    stored = register_table(spark, raw, "party_guest", "applicant", partitions=10, key=KEY)
    return stored.select(KEY, LABEL, "amt_income_total", "amt_credit")


REGISTER_PARTY_TABLE_SQL = "SELECT sk_id_curr, target, amt_income_total, amt_credit FROM applicant"


def applicant_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the negated second external score against default (ties count half)."""
    a = applicants(spark, base_dir)
    return roc_auc(a, -F.col("ext_source_2"), F.col(LABEL))


ROC_AUC_SQL = """
WITH u AS (SELECT -ext_source_2 AS s, target AS y FROM applicant WHERE ext_source_2 IS NOT NULL AND target IS NOT NULL),
c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM u),
r AS (SELECT y, rank() OVER (ORDER BY s) AS lo, count(*) OVER (PARTITION BY s) AS k FROM u)
SELECT rows, p AS positives, n AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN ((SELECT sum(lo + (k - 1) / 2.0) FROM r WHERE y = 1) - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM c
"""


def applicant_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and metrics of the rule 'second external score below 0.3 predicts default'."""
    a = applicants(spark, base_dir).filter(F.col("ext_source_2").isNotNull())
    pred = (F.col("ext_source_2") < 0.3).cast("int")
    return classification_metrics(a, pred, F.col(LABEL))


CLASSIFICATION_METRICS_SQL = """
WITH u AS (SELECT (CASE WHEN ext_source_2 < 0.3 THEN 1 ELSE 0 END) AS p, target AS y FROM applicant
           WHERE ext_source_2 IS NOT NULL AND target IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE p = 0 AND y = 0) AS tn, count(*) FILTER (WHERE p = 0 AND y = 1) AS fn,
             count(*) AS n FROM u)
SELECT tp, fp, tn, fn, (tp + tn)::DOUBLE / nullif(n, 0) AS accuracy, tp::DOUBLE / nullif(tp + fp, 0) AS precision,
  tp::DOUBLE / nullif(tp + fn, 0) AS recall,
  (tp::DOUBLE / nullif(tp + fn, 0) + tn::DOUBLE / nullif(tn + fp, 0)) / 2 AS auc
FROM c
"""


def applicant_loss_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log loss and hinge loss of ``1 - ext_source_2`` as a default probability."""
    a = applicants(spark, base_dir)
    return loss_metrics(a, 1 - F.col("ext_source_2"), F.col(LABEL))


LOSS_METRICS_SQL = """
WITH u AS (SELECT least(greatest(1 - ext_source_2, 1e-15), 1 - 1e-15) AS p, target AS y FROM applicant
           WHERE ext_source_2 IS NOT NULL AND target IS NOT NULL)
SELECT count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
  avg(greatest(0, 1 - (2 * y - 1) * p)) AS hinge FROM u
"""

CV_FEATURES = ["ext_source_2", "amt_credit", "amt_income_total"]


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """K-fold validation of logistic regression: held-out AUC per fold."""
    a = _zero_filled(applicants(spark, base_dir), CV_FEATURES).filter(F.col(LABEL).isNotNull())
    folded = kfold_assign(a.select(KEY, LABEL, *CV_FEATURES), k, seed).cache()
    parts = []
    for fold in range(k):
        model = fit_chain(folded.filter(F.col("fold") != fold), CV_FEATURES, logistic(LABEL, 0.01, 20))
        scored = positive_probability(model.transform(folded.filter(F.col("fold") == fold)))
        parts.append(roc_auc(scored, "prob", LABEL).select(F.lit(fold).alias("fold"), "rows", "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_table(out, NAMESPACE, "applicant_cv_folds")


def imputed_applicants(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Numeric applicant features with nulls replaced by training-side means, plus the 90/10 split."""
    a = applicants(spark, base_dir).filter(F.col(LABEL).isNotNull())
    feats = numeric_columns(a, [KEY, LABEL])
    split = train_test_split(a, SPLIT_SEED, 0.1, order_cols=[KEY])
    filled = split.withColumns(mean_fills(split.filter(F.col("side") == "train"), feats))
    filled = filled.withColumn("_w", positive_weight(LABEL, POSITIVE_WEIGHT))
    return filled, feats


def _save(spark: SparkSession, model: PipelineModel, model_id: str) -> str:
    version = fresh_path(spark, "v").rsplit("/", 1)[-1]
    return save_model(spark, model, model_id, version)


def content_version(df: DataFrame) -> str:
    """A name for the rows of a table that changes with them, whatever their order."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 31))).alias("h")).first()
    return f"{row['n']}-{row['h']}"


_FITTED: dict[tuple, tuple] = {}


def _train_with_patience(spark, base_dir, patience=50, max_rounds=500):
    """The early-stopped default model; fitted once per application and content of the table, then reused."""
    memo = (spark.sparkContext.applicationId, content_version(applicants(spark, base_dir)), patience, max_rounds)
    if memo not in _FITTED:
        data, feats = imputed_applicants(spark, base_dir)
        data = data.cache()
        train, test = data.filter(F.col("side") == "train"), data.filter(F.col("side") == "test")
        model, tr, va, r = boost_with_patience(train, test, feats, LABEL, "_w", patience=patience,
                                               max_rounds=max_rounds, first_chunk=patience + patience // 2, **TREE_PARAMS)
        path = _save(spark, model, "applicant_default_gbt")
        log.info("default model: %d rounds, saved at %s", r, path)
        _FITTED[memo] = (data, feats, train, test, model, tr, va, r, path)
    return _FITTED[memo]


def gbt_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree default model with early stopping on the held-out side; the model is saved."""
    data, feats, train, test, model, tr, va, r, _ = _train_with_patience(spark, base_dir)
    scored = positive_probability(model.transform(test))
    auc = roc_auc(scored, "prob", LABEL)
    counts = data.agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                      F.count_if(F.col("side") == "test").alias("test_rows"))
    c = counts.first()
    a = auc.first()["auc"]
    return spark.createDataFrame([(c["train_rows"], c["test_rows"], r, a)],
                                 "train_rows bigint, test_rows bigint, trees int, auc double")


def gbt_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation log loss per boosting round, stopping 50 rounds after the best."""
    *_, tr, va, r, _ = _train_with_patience(spark, base_dir)
    rows = [(i + 1, float(tr[i]), float(va[i])) for i in range(r)]
    return spark.createDataFrame(rows, "round int, train_loss double, valid_loss double")


def _importance_model(spark, base_dir, max_rounds=300):
    """Split counts of the default model's first ``max_rounds`` trees (the model trained that long)."""
    data, feats, train, test, model, tr, va, r, path = _train_with_patience(spark, base_dir)
    booster_dir = f"{path}/stages/1_{model.stages[-1].uid}"
    return data, feats, split_counts(spark, booster_dir, feats, max_trees=max_rounds)


def split_count_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tree splits per applicant feature in the boosted default model."""
    _, _, counts = _importance_model(spark, base_dir)
    return counts


def select_by_importance(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """Key, label and the k features split on most often (ties by name)."""
    _, feats, counts = _importance_model(spark, base_dir)
    top = [r["feature"] for r in counts.orderBy(F.desc("splits"), F.asc("feature")).limit(k).collect()]
    return applicants(spark, base_dir).select(KEY, LABEL, *top)


def train_until_auc_stalls(spark: SparkSession, base_dir: str, patience: int = 50, max_rounds: int = 500,
                           first_rounds: int = 100) -> DataFrame:
    """Training and validation ROC area after every boosting round, until the validation area is ``patience`` rounds past its best.

    The model cut after its best round is saved, and the features it splits on
    are written as ``riskframe.applicant_feature_splits``, most splits first. Rounds
    repeat when a fit is longer, so a short fit comes first and is only
    extended if the area still grew at its end.
    """
    data, feats = imputed_applicants(spark, base_dir)
    data = cut_lineage(data)
    train = data.filter(F.col("side") == "train")
    rounds = min(first_rounds, max_rounds)
    while True:
        model = fit_chain(train, feats, gbt(LABEL, "_w", max_iter=rounds, **TREE_PARAMS))
        folder = _save(spark, model, "applicant_default_gbt_curve")
        trees = Trees.read(spark, f"{folder}/stages/1_{model.stages[-1].uid}", model.stages[-1].treeWeights, TREE_PARAMS["max_depth"])
        areas = areas_by_round(margins_by_round(model.stages[0].transform(data), trees, ["side"], LABEL), ["side"])
        found = {(r["side"], r["round"]): r["auc"] for r in areas.collect()}
        best, last = length_by_area([found.get(("test", i + 1)) for i in range(rounds)], patience, max_rounds)
        if last <= rounds:
            break
        rounds = max_rounds
    kept = first_trees(model, best)
    folder = _save(spark, kept, "applicant_default_gbt_best")
    splits = split_counts(spark, f"{folder}/stages/1_{kept.stages[-1].uid}", feats)
    write_table(splits.orderBy(F.desc("splits"), "feature"), NAMESPACE, "applicant_feature_splits")
    rows = [(i, found.get(("train", i)), found.get(("test", i)), int(i == best)) for i in range(1, last + 1)]
    return spark.createDataFrame(rows, "round int, train_auc double, valid_auc double, best int")


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The applicant table written as headed CSV and read back with its declared types.

    The read fails on any malformed row, so a changed delivery is caught
    before use; the rows read back equal the rows written.
    """
    a = applicants(spark, base_dir)
    path = fresh_path(spark, "csv")
    csv_sink(a, path)
    return csv_scan_typed(spark, path, a.schema)


CSV_ROUNDTRIP_SQL = "SELECT * FROM applicant"
