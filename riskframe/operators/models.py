"""Model training with Spark ML: scaling, logistic regression, boosted trees, a small network.

Features are assembled into one vector column; fitted chains are
``PipelineModel`` objects that can be saved and reloaded by id and version.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import count

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class StandardScaling:
    """Z-scores with mean and population deviation fitted on training rows.

    Nulls stay null; a zero deviation maps every non-null value to 0. The
    fitted statistics are a few numbers per column, saved as JSON.
    """

    def __init__(self, stats: dict[str, tuple[float | None, float | None]]):
        self.stats = stats

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "StandardScaling":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in columns],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in columns]).first()
        return cls({c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns})

    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, (m, s) in self.stats.items():
            x = F.col(c).cast("double")
            if m is None:
                out[c] = x
            elif not s:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(m)) / F.lit(s)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.stats),)], "stats string").coalesce(1).write.mode(
            "overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardScaling":
        text = spark.read.json(path).first()["stats"]
        return cls({k: tuple(v) for k, v in json.loads(text).items()})


def assemble(features: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def positive_probability(df: DataFrame, column: str = "probability", output: str = "prob") -> DataFrame:
    return df.withColumn(output, vector_to_array(F.col(column))[1])


def gbt(label: str, weight: str | None = None, max_iter: int = 20, max_depth: int = 5, step: float = 0.1,
        subsample: float = 1.0, max_bins: int = 32, feature_subset: str = "all", seed: int = 1000,
        min_instances: int = 1, validation: str | None = None) -> GBTClassifier:
    est = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, subsamplingRate=subsample, maxBins=max_bins,
                        featureSubsetStrategy=feature_subset, seed=seed, minInstancesPerNode=min_instances,
                        lossType="logistic")
    if weight:
        est.setWeightCol(weight)
    if validation:
        est.setValidationIndicatorCol(validation)
    return est


def logistic(label: str, reg: float = 0.01, max_iter: int = 20, tol: float = 1e-4) -> LogisticRegression:
    return LogisticRegression(labelCol=label, featuresCol="features", regParam=reg, elasticNetParam=0.0,
                              maxIter=max_iter, tol=tol, family="binomial")


def mlp(label: str, inputs: int, hidden: int = 32, max_iter: int = 20, step: float = 0.01,
        seed: int = 1000) -> MultilayerPerceptronClassifier:
    """One hidden layer; full-batch gradient descent (``solver='gd'`` uses all rows each step)."""
    return MultilayerPerceptronClassifier(labelCol=label, featuresCol="features", layers=[inputs, hidden, 2],
                                          maxIter=max_iter, stepSize=step, solver="gd", seed=seed,
                                          blockSize=128)


#: A fit runs several small jobs per tree or step: tasks with fewer rows cost more than they do, and every task sends on statistics of its own.
TASK_ROWS, FIT_TASKS = 1 << 14, 12
#: Feature values that a task can hold.
TASK_VALUES = 1 << 28


def fit_tasks(rows: int, features: int) -> int:
    """In how many tasks to fit a model on a table of this size."""
    return max(1, min(FIT_TASKS, -(-rows // TASK_ROWS)), -(-rows * features // TASK_VALUES))


def right_sized(df: DataFrame, features: int) -> DataFrame:
    """The rows in as many equal partitions as a fit on ``features`` numbers per row needs.

    Rows are dealt and sorted by their content, so a seeded fit doesn't depend on
    how the table was stored. They are counted first; keep a table that is costly to compute.
    """
    tasks = fit_tasks(df.count(), features)
    if tasks == 1:
        return df.coalesce(1)
    content = F.xxhash64(*df.columns)
    return df.withColumn("_content", content).repartition(tasks, "_content").sortWithinPartitions("_content").drop("_content")


def fit_chain(df: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    """Assemble the feature vector and fit ``estimator`` on right-sized partitions.

    Fits read their rows several times, so the vectors are assembled once and kept until the end.
    """
    assembler = assemble(features)
    used = [estimator.getOrDefault(p) for p in estimator.params if p.name in ("labelCol", "weightCol", "validationIndicatorCol") and estimator.isDefined(p)]
    vectors = assembler.transform(df).select("features", *used).persist()
    try:
        return PipelineModel([assembler, estimator.fit(right_sized(vectors, len(features)))])
    finally:
        vectors.unpersist()


def first_trees(model: PipelineModel, rounds: int) -> PipelineModel:
    """The boosted model of a fitted chain cut after ``rounds`` trees, which is what so many rounds of training give."""
    whole = model.stages[-1]
    if rounds >= whole.getNumTrees:
        return model
    spark = SparkSession.active()
    gateway, ml = spark.sparkContext._gateway, spark._jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    grown = whole._java_obj.trees()
    for i in range(rounds):
        trees[i], weights[i] = grown[i], float(whole.treeWeights[i])
    cut = GBTClassificationModel(ml.classification.GBTClassificationModel(whole.uid, trees, weights))
    return PipelineModel([*model.stages[:-1], cut])


def positive_weight(label: str, weight: float) -> Column:
    """Sample weight: ``weight`` for positives, 1 for negatives (scale of the positive class)."""
    return F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0))


def split_counts(spark: SparkSession, model_dir: str, features: Sequence[str],
                 max_trees: int | None = None) -> DataFrame:
    """Internal nodes per feature in a saved tree-ensemble model (read from its node Parquet).

    With ``max_trees`` only the first trees count, which is the split count of
    the same ensemble trained with that many rounds.
    """
    nodes = spark.read.parquet(f"{model_dir.rstrip('/')}/data")
    internal = nodes.filter(F.col("nodeData.leftChild") >= 0)
    if max_trees is not None:
        internal = internal.filter(F.col("treeID") < max_trees)
    counted = internal.groupBy(F.col("nodeData.split.featureIndex").alias("_i")).agg(
        F.count(F.lit(1)).alias("splits"))
    names = F.create_map(*[e for i, f in enumerate(features) for e in (F.lit(i), F.lit(f))])
    return counted.select(F.element_at(names, F.col("_i")).alias("feature"), F.col("splits").cast("long"))


def stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """First round at which the best loss so far is ``patience`` rounds old; None if there is none."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return i + 1
    return None


def boost_with_patience(train: DataFrame, valid: DataFrame, features: Sequence[str], label: str,
                        weight: str | None, patience: int = 50, max_rounds: int = 500,
                        first_chunk: int | None = None,
                        **params) -> tuple[PipelineModel, list[float], list[float], int]:
    """Boosted trees that stop at the first round whose best validation loss is ``patience`` rounds old.

    Most models stop soon, so ``first_chunk`` rounds (default twice the patience) are
    fitted first. If the stopping round is not reached by then, the model is refitted
    longer; its first trees are the same. A loss that has not fallen for half the patience
    mostly doesn't fall again, so that fit ends where patience would; any other
    has ``max_rounds``.
    Trees after the stopping round are cut off. Returns the model, per-round train and
    validation loss (mean log loss, every row counting the same), and the stopping round R.
    """
    if weight:
        even = {weight: F.lit(1.0)}
        judged = [df.withColumns(even) for df in (train, valid)]
    else:
        judged = [train, valid]
    rounds = min(first_chunk or 2 * patience, max_rounds)
    for fits in count(1):
        model = fit_chain(train, features, gbt(label, weight, max_iter=rounds, **params))
        booster, vec = model.stages[-1], model.stages[0]
        # Spark's logistic loss is twice the mean log loss.
        tr, va = ([x / 2 for x in booster.evaluateEachIteration(vec.transform(df))] for df in judged)
        stop = stopping_round(va, patience) or max_rounds
        if stop <= len(va):
            return first_trees(model, stop), tr[:stop], va[:stop], stop
        best = va.index(min(va)) + 1
        rounds = min(best + patience, max_rounds) if fits == 1 and 2 * (rounds - best) >= patience else max_rounds
