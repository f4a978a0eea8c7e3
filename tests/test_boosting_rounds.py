"""Boosted models judged round by round."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.operators import models
from riskframe.operators.models import boost_with_patience, first_trees, fit_chain, fit_tasks, gbt, right_sized
from riskframe.plans import scoring


@pytest.fixture(scope="module")
def rows(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(300, 3)).round(1)
    y = (x[:, 0] + r.normal(size=300) > 0.8).astype(int)
    side = np.where(np.arange(300) % 3 == 0, "test", "train")
    return spark.createDataFrame([(*map(float, v), int(t), str(s), 0.1 if t else 1.0) for v, t, s in zip(x, y, side)],
                                 "a double, b double, c double, target int, side string, w double").cache()


def test_training_stops_when_the_area_stalls(spark, data_root):
    got = scoring.train_until_auc_stalls(spark, f"{data_root}/sf0.001", patience=3, max_rounds=12, first_rounds=4).orderBy("round").collect()
    areas = [r["valid_auc"] for r in got]
    best = [r["round"] for r in got if r["best"]]
    assert [r["round"] for r in got] == list(range(1, len(got) + 1)) and len(best) == 1
    assert len(got) == min(12, best[0] + 3)
    if areas[0] is not None:
        assert areas.index(max(areas)) + 1 == best[0]
    splits = [r["splits"] for r in spark.table("riskframe.applicant_feature_splits").collect()]
    assert splits and min(splits) > 0


def test_fits_on_many_rows_use_several_tasks(spark):
    assert [fit_tasks(*n) for n in ((0, 5), (9000, 12), (64000, 12), (10**6, 12), (4 * 10**6, 1000))] == [1, 1, 4, 12, 15]
    df = spark.range(40000, numPartitions=1).withColumn("x", F.col("id") % 7)
    dealt = [[sorted(p) for p in right_sized(d, 2).rdd.map(tuple).glom().collect()] for d in (df, df.repartition(5))]
    assert dealt[0] == dealt[1] and min(map(len, dealt[0])) > 12000


def test_a_fit_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(x):
        seen.add(1)
        return float(x)

    rows = spark.range(200).select((F.col("id") % 2).cast("int").alias("y"), F.udf(counted, "double")("id").alias("a"))
    model = fit_chain(rows, ["a"], gbt("y", max_iter=2, max_depth=2))
    assert seen.value == 200
    assert model.transform(rows).count() == 200


def test_a_model_that_stops_early_is_not_trained_to_full_length(monkeypatch, rows):
    fitted, fit = [], models.fit_chain
    monkeypatch.setattr(models, "fit_chain", lambda df, features, est: fitted.append(est.getMaxIter()) or fit(df, features, est))
    train = rows.where("side = 'train'")
    against = train.withColumn("target", 1 - F.col("target"))  # the better the fit, the worse this side
    how = {"patience": 2, "max_depth": 2}
    _, _, valid_losses, last = boost_with_patience(train, against, ["a", "b", "c"], "target", None, max_rounds=12, **how)
    assert (fitted, last, valid_losses) == ([4], 3, sorted(valid_losses))
    # A side that keeps getting better is followed to the last round.
    assert boost_with_patience(train, train, ["a", "b", "c"], "target", None, max_rounds=12, **how)[3] == 12
    assert fitted == [4, 4, 12]


def test_a_stalled_loss_is_followed_only_as_far_as_patience_goes(monkeypatch, rows):
    """The loss is best after round 3 of 6, so with a patience of 5 the second fit has 8 rounds and not all 40."""
    fitted, losses = [], [0.9, 0.8, 0.7, *[0.75] * 37]

    class Booster:
        def __init__(self, rounds):
            self.rounds = rounds

        def transform(self, df):
            return df

        def evaluateEachIteration(self, df):
            return [2 * x for x in losses[:self.rounds]]

    def fit(df, features, estimator):
        fitted.append(estimator.getMaxIter())
        return PipelineModel([Booster(fitted[-1])] * 2)

    monkeypatch.setattr(models, "fit_chain", fit)
    monkeypatch.setattr(models, "first_trees", lambda model, rounds: model)
    how = {"patience": 5, "max_rounds": 40, "first_chunk": 6}
    *_, valid_losses, last = boost_with_patience(rows, rows, ["a"], "target", None, **how)
    assert (fitted, last, valid_losses) == ([6, 8], 8, losses[:8])
    losses[6:] = [0.6, *[0.65] * 33]  # a better round after all
    assert boost_with_patience(rows, rows, ["a"], "target", None, **how)[3] == 12
    assert fitted == [6, 8, 6, 8, 40]
