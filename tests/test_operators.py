"""Hand-sized cases for the operators: ties, bin edges, fills, merging, sampling and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges
from riskframe.operators.binning import chimerge, equal_width_edges, woe_iv
from riskframe.operators.impute import _knn_values, mean_fills, ordered_fills
from riskframe.operators.rollup import first_last, flagged_recency
from riskframe.operators.sampling import shuffle_rows, train_test_split, undersample_majority


def test_quartiles_and_deviations(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 4, 10)], "k int, x double")
    r = df.groupBy("k").agg(F.percentile("x", F.lit([0.25, 0.5, 0.75])).alias("q"),
                            F.stddev_pop("x").alias("sp"), F.stddev_samp("x").alias("ss")).first()
    assert r["q"] == pytest.approx([1.75, 3.0, 5.5])
    assert r["sp"] == pytest.approx(3.491060, abs=1e-6)
    assert r["ss"] == pytest.approx(4.031129, abs=1e-6)


def test_first_last_ties_take_smallest_order_key(spark):
    df = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 5, 3, "c"), (1, 5, 4, "d")],
                               "k int, t int, o int, v string")
    r = first_last(df, "k", "t", "o", {"v": "v"}).first()
    assert (r["first_v"], r["last_v"]) == ("a", "c")


def test_flagged_recency(spark):
    df = spark.createDataFrame([(1, -100, 1), (1, -40, 2), (1, -5, 0), (2, -7, 0)], "k int, d int, f int")
    got = {r["k"]: (r["latest_days"], r["earliest_days"]) for r in flagged_recency(df, "k", "f", "d").collect()}
    assert got == {1: (40, 100), 2: (0, 0)}


def test_ordered_fills(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "k int, t int, x double")
    rows = ordered_fills(df, "x", ["k"], ["t"]).orderBy("t").collect()
    assert [r["forward"] for r in rows] == [None, 1, 1, 1, 7, 7]
    assert [r["backward"] for r in rows] == [1, 1, 7, 7, 7, None]
    assert [r["interpolated"] for r in rows] == [None, 1, 3, 5, 7, 7]


def test_mean_fills_read_their_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(x):
        read.add(1)
        return x

    df = spark.createDataFrame([(1.0, None), (None, None), (4.0, None)], "x double, y int")
    fills = mean_fills(df.withColumn("x", F.udf(counted, "double")("x")), ["x", "y"])
    assert read.value == 3
    assert [tuple(r) for r in df.withColumns(fills).collect()] == [(1.0, 0.0), (2.5, 0.0), (4.0, 0.0)]


def test_fills_do_not_cross_entities(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (2, 0, None)], "k int, t int, x double")
    rows = {r["k"]: r["forward"] for r in ordered_fills(df, "x", ["k"], ["t"]).collect()}
    assert rows[2] is None


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 3.0, 6.0, None)], "x double")
    edges = equal_width_edges(df, ["x"], 6)["x"]
    got = [r["b"] for r in df.select(bin_by_edges("x", edges).alias("b")).collect()]
    assert got == [1, 1, 2, 3, 6, 0]


def test_chimerge_two_intervals():
    out = chimerge(np.array([1.0, 2.0, 3.0, 4.0]), np.array([10, 10, 0, 0]), np.array([0, 0, 10, 10]),
                   3.841, 10)
    assert [u for u, _, _ in out] == [2.0, 4.0]


def test_woe_and_iv(spark):
    rows = [(1, 1)] + [(1, 0)] * 3 + [(2, 1)] * 3 + [(2, 0)]
    df = spark.createDataFrame(rows, "b int, y int")
    got = {r["bin"]: (r["woe"], r["iv"]) for r in woe_iv(df, ["b"], "y").collect()}
    assert got[1][0] == pytest.approx(-1.098612, abs=1e-6)
    assert got[2][0] == pytest.approx(1.098612, abs=1e-6)
    assert got[1][1] == pytest.approx(1.098612, abs=1e-6)


def test_knn_inverse_distance():
    dist = np.array([[1.0, 3.0]])
    assert _knn_values(dist, np.array([10.0, 50.0]), np.array([1, 2]), 2)[0] == pytest.approx(20.0)


def test_undersample_counts(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(23)], "k int, y int")
    out = undersample_majority(df, "y", seed=5)
    assert out.filter("y = 1").count() == 3 and out.filter("y = 0").count() == 4


def test_split_is_seeded_and_exact(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(101)], "k int, y int").repartition(7)
    a = {r["k"]: r["side"] for r in train_test_split(df, 3).collect()}
    b = {r["k"]: r["side"] for r in train_test_split(df.repartition(2), 3).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == math.ceil(10.1)


def test_shuffle_positions_are_a_permutation_with_copies(spark):
    # Made-up rows with exact copies, which must get distinct positions.
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (3,)], "k int")
    pos = sorted(r["position"] for r in shuffle_rows(df, 9).collect())
    assert pos == list(range(1, 7))


def test_exact_quantiles_bracketed_path_matches_numpy(spark):
    from riskframe.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(3)
    # Made-up values with many ties and a few nulls, to exercise the bracket search.
    vals = np.round(rng.normal(size=30000) * 10, 1)
    rows = [(float(v),) for v in vals] + [(None,)] * 5
    df = spark.createDataFrame(rows, "x double").repartition(6)
    probs = [0.0, 1 / 6, 0.5, 5 / 6, 1.0]
    got = exact_quantiles(df, ["x"], probs, small_group=100)["x"]
    assert got == pytest.approx(list(np.quantile(vals, probs)), abs=1e-9)
    assert exact_quantiles(df, ["x"], probs)["x"] == got


def test_sliced_profile_leaves_absent_slices_out(spark):
    from riskframe.operators.rollup import sliced_profile

    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 4.0), (1, "b", None), (2, "b", 7.0)], "k int, s string, x double")
    got = {(r["k"], r["slice"]): r for r in sliced_profile(
        df, "k", {"all": F.lit(True), "a": F.col("s") == "a", "b": F.col("s") == "b"}, ["x"]).collect()}
    assert got.keys() == {(1, "all"), (1, "a"), (1, "b"), (2, "all"), (2, "b")}
    assert got[1, "a"].asDict() == {"k": 1, "slice": "a", "rows": 2, "x_sum": 5, "x_mean": 2.5, "x_min": 1, "x_max": 4,
                                    "x_std": pytest.approx(4.5 ** 0.5), "x_median": 2.5}
    assert (got[1, "b"]["rows"], got[1, "b"]["x_sum"], got[1, "b"]["x_median"]) == (1, 0, None)


def test_quantiles_of_few_values_by_search(spark):
    from riskframe.operators.quantiles import grouped_exact_quantiles

    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    groups = {n: [float((7 * i) % n) for i in range(n)] for n in range(1, 12)} | {None: [3.0, 3.0, 8.0]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, x double")
    got = {r["k"]: r["q"] for r in grouped_exact_quantiles(df, ["k"], "x", probs, small_group=0).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert got[k] == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)


def test_grouped_quantiles_large_group_path(spark):
    from riskframe.operators.quantiles import grouped_exact_quantiles

    rng = np.random.default_rng(5)
    # A made-up hot group of 20,000 values with ties beside small groups.
    hot = np.round(rng.exponential(size=20000) * 100, 0)
    rows = [(0, float(v)) for v in hot] + [(g, float(g * 10 + j)) for g in range(1, 6) for j in range(g + 1)]
    rows += [(6, None)]
    df = spark.createDataFrame(rows, "k int, x double").repartition(5)
    probs = [0.25, 0.5, 0.75]
    got = {r["k"]: r["q"] for r in grouped_exact_quantiles(df, ["k"], "x", probs, small_group=1000).collect()}
    assert 6 not in got
    assert got[0] == pytest.approx(list(np.quantile(hot, probs)), abs=1e-9)
    for g in range(1, 6):
        assert got[g] == pytest.approx(list(np.quantile([g * 10 + j for j in range(g + 1)], probs)), abs=1e-9)


def test_chimerge_over_ranges_equals_one_merge(spark):
    from riskframe.operators.binning import chimerge_intervals

    rng = np.random.default_rng(11)
    # Made-up amounts with a label that depends on them, with ties and long runs of one class.
    x = np.round(rng.uniform(0, 1000, size=3000), 1)
    y = ((rng.uniform(size=3000) < x / 1000) & (x > 200)).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y int").withColumn("z", -F.col("x"))
    got = chimerge_intervals(df, ["x", "z"], "y").collect()
    for name, sign in (("x", 1), ("z", -1)):
        values = np.unique(sign * x)
        neg, pos = (np.array([np.sum((sign * x == v) & (y == c)) for v in values]) for c in (0, 1))
        rows = sorted((r["upper"], r["flag_0"], r["flag_1"]) for r in got if r["feature"] == name)
        assert rows == chimerge(values, neg, pos, 3.841, 10)


def test_typed_csv_read_fails_on_malformed_rows(spark, tmp_path):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from riskframe.sources.csv import csv_scan_typed

    path = tmp_path / "bad.csv"
    # Made-up rows; the second amount is not a number.
    path.write_text("uid,amount\n1,2.5\n2,abc\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_scan_typed(spark, str(path), "uid long, amount double").collect()


def test_positional_read_rejects_changed_types(spark, tmp_path):
    from riskframe.sources.schemas import BROWSE_HISTORY
    from riskframe.sources.tables import read_positional

    path = str(tmp_path / "browse")
    spark.createDataFrame([(1, 2, "x", 3)], "a long, b long, c string, d int").write.parquet(path)
    with pytest.raises(ValueError):
        read_positional(spark, path, BROWSE_HISTORY)
