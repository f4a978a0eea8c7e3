"""Credit scores in use: risk bands of a score, a scorecard on both parties' bins, and the choice of tree settings."""

from __future__ import annotations

import logging
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges, safe_div
from riskframe.operators.binning import equal_frequency_edges, woe_iv
from riskframe.operators.metrics import clipped, roc_auc
from riskframe.operators.models import assemble, gbt, logistic, positive_probability, right_sized
from riskframe.operators.ordering import running_sum
from riskframe.operators.profiling import numeric_columns
from riskframe.operators.sampling import kfold_assign, train_test_split
from riskframe.plans.scoring import BATCH_SCORE_SQL, FIXED_INTERCEPT, FIXED_WEIGHTS, linear_probability
from riskframe.session import cut_lineage, fresh_path
from riskframe.sources.catalog import write_table
from riskframe.sources.models import save_model
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

NAMESPACE = "riskframe"
KEY, LABEL = "sk_id_curr", "target"
BANDS = 10


def score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate, lift, captured defaults and class separation per tenth of the applicants, riskiest first.

    Equal scores share a band. Rows are counted per score before they are
    ordered, and only the bands, ten rows at most, are summed up in one task.
    """
    scored = read_table(spark, base_dir, "applicant").select(
        linear_probability(FIXED_WEIGHTS, FIXED_INTERCEPT).alias("prob"), LABEL)
    per = cut_lineage(scored.groupBy((-F.col("prob")).alias("risk")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("bad"),
        F.count_if(F.col(LABEL) == 0).alias("good")))
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "bad", "good")]).first()
    band = F.lit(1) + F.floor(F.lit(BANDS) * F.col("rows_before") / F.lit(total["rows"]))
    bands = running_sum(per, "risk", ["rows"]).groupBy(band.cast("int").alias("band")).agg(
        F.sum("rows").alias("applicants"), F.sum("bad").alias("defaults"), F.sum("good").alias("_goods"),
        F.min(-F.col("risk")).alias("min_prob"), F.max(-F.col("risk")).alias("max_prob"))
    riskier = Window.orderBy("band")
    rate = safe_div("defaults", "applicants")
    return bands.select(
        "band", "applicants", "defaults", rate.alias("default_rate"), "min_prob", "max_prob",
        safe_div(F.sum("defaults").over(riskier), F.lit(total["bad"])).alias("cum_defaults"),
        safe_div(F.sum("_goods").over(riskier), F.lit(total["good"])).alias("cum_goods"),
    ).withColumns({"ks": F.abs(F.col("cum_defaults") - F.col("cum_goods")),
                   "lift": safe_div("default_rate", safe_div(F.lit(total["bad"]), F.lit(total["rows"])))})


SCORE_BANDS_SQL = f"""
WITH s AS (SELECT p.prob, a.target FROM ({BATCH_SCORE_SQL}) p
           JOIN (SELECT sk_id_curr, target FROM applicant) a USING (sk_id_curr)),
r AS (SELECT *, 1 + (10 * (rank() OVER (ORDER BY prob DESC) - 1)) // count(*) OVER () AS band FROM s),
t AS (SELECT count(*) AS n, count(*) FILTER (target = 1) AS bad, count(*) FILTER (target = 0) AS good FROM s),
b AS (SELECT band::INTEGER AS band, count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
             count(*) FILTER (target = 0) AS goods, min(prob) AS min_prob, max(prob) AS max_prob FROM r GROUP BY band),
c AS (SELECT b.*, defaults / applicants AS default_rate, sum(defaults) OVER (ORDER BY band) / nullif(bad, 0) AS cum_defaults,
             sum(goods) OVER (ORDER BY band) / nullif(good, 0) AS cum_goods, bad / n AS overall FROM b, t)
SELECT band, applicants, defaults, default_rate, min_prob, max_prob, cum_defaults, cum_goods,
  abs(cum_defaults - cum_goods) AS ks, default_rate / nullif(overall, 0) AS lift FROM c
"""


def _save(spark: SparkSession, model, model_id: str) -> str:
    return save_model(spark, model, model_id, fresh_path(spark, "v").rsplit("/", 1)[-1])


TREE_COUNTS, TREE_DEPTHS = (3, 5), (3, 5)


def _mean_fills(train: DataFrame, features: list[str]) -> SQLTransformer:
    """A pipeline stage that replaces nulls by the means of ``train`` (0 for a column without values)."""
    means = train.agg(*[F.avg(f).alias(f) for f in features]).first()
    fills = ", ".join(f"coalesce(double({f}), {float(means[f] or 0.0)!r}D) AS {f}_filled" for f in features)
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


def ranked_areas(scored: DataFrame, keys: list[str], score: str) -> DataFrame:
    """ROC area per group (``auc``; ties count half) for scores with few distinct values, such as those of small trees."""
    per = scored.groupBy(*keys, score).agg(F.count_if(F.col(LABEL) == 1).alias("_bad"), F.count_if(F.col(LABEL) == 0).alias("_good"))
    below = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_bad") * (F.coalesce(F.sum("_good").over(below), F.lit(0)) + F.col("_good") / 2)
    return per.withColumn("_won", won).groupBy(*keys).agg(
        safe_div(F.sum("_won"), F.sum("_bad") * F.sum("_good")).alias("auc"))


def tune_boosted_trees(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = 11) -> DataFrame:
    """Held-out ROC area of four boosted-tree settings over the same folds; the best is trained on all rows and saved.

    Null replacements are learned without the held-out fold. A fold that lacks
    a class can't be ranked and is left out; of equal settings the smallest
    wins. Boosting adds trees one by one, so one fit scores every tree count.
    """
    a = read_table(spark, base_dir, "applicant")
    features = numeric_columns(a, [KEY, LABEL])
    rows = write_table(kfold_assign(a.select(KEY, LABEL, *features), folds, seed), NAMESPACE, "applicant_folds")
    rows = rows.filter(F.col(LABEL).isNotNull())
    counts = {r["fold"]: (r["bad"], r["n"] - r["bad"]) for r in rows.groupBy("fold").agg(
        F.count_if(F.col(LABEL) == 1).alias("bad"), F.count(F.lit(1)).alias("n")).collect()}
    total = [sum(c[i] for c in counts.values()) for i in (0, 1)]
    # Rankable folds whose training rows hold both classes too.
    usable = sorted(f for f, c in counts.items() if min(c) > 0 and c[0] < total[0] and c[1] < total[1])
    def chain(train: DataFrame, trees: int, depth: int):
        model = gbt(LABEL, max_iter=trees, max_depth=depth, step=0.01, max_bins=50, feature_subset="0.6", seed=seed)
        return Pipeline(stages=[_mean_fills(train, features), assemble([f"{f}_filled" for f in features]), model]).fit(
            right_sized(train, len(features)))

    def held_out(job: tuple[int, int]) -> DataFrame:
        """Margins of the held-out rows for every tree count."""
        fold, depth = job
        fitted = chain(rows.filter(F.col("fold") != fold), max(TREE_COUNTS), depth)
        booster, held = fitted.stages[-1], fitted.transform(rows.filter(F.col("fold") == fold))
        for i, tree in enumerate(booster.trees):
            held = tree.setPredictionCol(f"tree_{i}").transform(held)
        margins = [F.struct(F.lit(n).alias("trees"), sum(F.col(f"tree_{i}") * booster.treeWeights[i] for i in range(n))
                            .alias("margin")) for n in TREE_COUNTS]
        return held.select("fold", LABEL, F.lit(depth).alias("max_depth"), F.inline(F.array(*margins)))

    aucs: dict[tuple[int, int], float | None] = {(t, d): None for t in TREE_COUNTS for d in TREE_DEPTHS}
    if usable:
        with ThreadPool(4) as pool:
            scored = reduce(DataFrame.unionByName, pool.map(held_out, [(f, d) for f in usable for d in TREE_DEPTHS]))
        per_fold = ranked_areas(scored, ["trees", "max_depth", "fold"], "margin")
        for r in per_fold.groupBy("trees", "max_depth").agg(F.avg("auc").alias("auc")).collect():
            aucs[r["trees"], r["max_depth"]] = r["auc"]
    best = max(aucs, key=lambda s: -1.0 if aucs[s] is None else aucs[s])
    if min(total) > 0:
        log.info("best boosted trees %s saved at %s", best, _save(spark, chain(rows, *best), "applicant_tuned_gbt"))
    return spark.createDataFrame([(*s, aucs[s], int(s == best)) for s in aucs],
                                 "trees int, max_depth int, auc double, best int")


SCORECARD_IV = 0.02


def applicant_scorecard(spark: SparkSession, base_dir: str, seed: int = 1000) -> DataFrame:
    """Default probability of every applicant known to both parties, from the bins of their informative features.

    Bins, information values and weights are learned from the training rows;
    features below an information value of 0.02 are left out. Writes the kept
    features, their edges, the model and its ROC area on both parts. Without an
    informative feature everyone gets the training default rate.
    """
    applicant, credits = read_table(spark, base_dir, "applicant"), read_table(spark, base_dir, "bureau_credit")
    guest = numeric_columns(applicant, [KEY, LABEL])
    amounts = [c for c in credits.columns if c.startswith("amt_")]
    host = ["bureau_rows", *[f"bureau_{c}" for c in amounts]]
    history = credits.groupBy(KEY).agg(F.count(F.lit(1)).alias(host[0]), *[
        F.coalesce(F.sum(c), F.lit(0.0)).alias(h) for c, h in zip(amounts, host[1:])])
    one_each = applicant.groupBy(KEY).agg(F.min(F.struct(LABEL, *guest)).alias("_a")).select(KEY, "_a.*")
    split = train_test_split(one_each.join(history, KEY), seed, 0.1, side_col="part", order_cols=[KEY])
    rows = write_table(split, NAMESPACE, "scorecard_rows")
    train = rows.filter((F.col("part") == "train") & F.col(LABEL).isNotNull())

    edges = equal_frequency_edges(train, guest + host, 6)
    binned = rows.select(KEY, LABEL, "part", *[bin_by_edges(f, edges[f]).alias(f) for f in guest + host])
    learn = binned.filter((F.col("part") == "train") & F.col(LABEL).isNotNull())
    values = {r["feature"]: r["iv"] for r in
              woe_iv(learn, guest + host, LABEL).groupBy("feature").agg(F.first("iv").alias("iv")).collect()}
    kept = [f for f in guest + host if values.get(f) is not None and values[f] >= SCORECARD_IV]
    write_table(spark.createDataFrame(
        [(f, "guest" if f in guest else "host", values[f], [float(e) for e in edges[f]]) for f in kept],
        "feature string, party string, iv double, edges array<double>"), NAMESPACE, "scorecard_features")
    if kept:
        codes = [f"{f}_bin" for f in kept]
        chain = Pipeline(stages=[OneHotEncoder(inputCols=kept, outputCols=codes, handleInvalid="keep"), assemble(codes),
                                 logistic(LABEL, reg=0.01, max_iter=100)]).fit(learn)
        _save(spark, chain, "applicant_scorecard")
        scored = positive_probability(chain.transform(binned))
    else:
        scored = binned.withColumn("prob", F.lit(train.agg(F.avg(LABEL)).first()[0] or 0.5))
    scored = write_table(scored.select(KEY, LABEL, "part", clipped("prob").alias("prob")), NAMESPACE, "scorecard_scores")
    areas = [roc_auc(scored.filter(F.col("part") == p), "prob", LABEL).withColumn("part", F.lit(p)) for p in ("train", "test")]
    write_table(reduce(DataFrame.unionByName, areas), NAMESPACE, "scorecard_areas")
    return scored
