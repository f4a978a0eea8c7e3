"""Bucketed joins, groups larger than a task, typed file deliveries and totals that grow with each delivery."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators.impute import ordered_fills
from riskframe.operators.quantiles import column_group_quantiles
from riskframe.plans.deliveries import LOAN_TABLES, import_file, import_loan_files
from riskframe.sources.catalog import register_table
from riskframe.sources.csv import csv_sink
from riskframe.streaming.browsing import browse_day_totals


def test_registered_tables_join_without_a_shuffle(spark):
    left = register_table(spark, spark.range(1000).withColumn("a", F.col("id") * 2), "bucket_test", "left", partitions=6, key="id")
    right = register_table(spark, spark.range(0, 2000, 2).withColumn("b", F.col("id") + 1), "bucket_test", "right", partitions=6, key="id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = right.groupBy("id").agg(F.sum("b").alias("b"))
        joined = left.join(totals, "id", "full")
        assert joined.count() == 1500 and joined.where("a = 2 * id and b = id + 1").count() == 500
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(left.inputFiles()) == 6


def test_large_entities_are_filled_in_segments(spark):
    r = np.random.default_rng(6)
    rows = [(k, int(t), u, None if r.random() < gaps else float(r.integers(0, 99))) for k, n, gaps in (
        (1, 400, 0.7), (2, 90, 0.97), (3, 5, 0.5), (None, 60, 0.5), (5, 70, 1.0)) for u, t in enumerate(np.sort(r.integers(-50, 50, n)))]
    df = spark.createDataFrame(rows, "k int, t int, u int, x double").repartition(5)

    def filled(segment_rows: int) -> list:
        out = ordered_fills(df, "x", ["k"], ["t", "u"], segment_rows=segment_rows)
        return out.orderBy("k", "t", "u").collect()

    assert filled(20) == filled(1 << 20)


def test_quantiles_of_several_columns(spark):
    r = np.random.default_rng(7)
    data = {k: r.normal(size=(n, 2)).round(1) for k, n in (("a", 300), ("b", 7), ("c", 1))}
    rows = [(k, float(x), float(y)) for k, v in data.items() for x, y in v] + [("a", None, float("nan")), ("d", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    for small in (5, 1 << 17):
        got = {q["k"]: q["q"] for q in column_group_quantiles(df, ["k"], ["x", "y"], [0.25, 0.5], small_group=small).collect()}
        for k, v in data.items():
            assert np.allclose(got[k], np.quantile(v, [0.25, 0.5], axis=0).T)
        assert got["d"] == [None, [1.0, 1.0]]


def test_types_of_a_delivered_file(spark, tmp_path):
    # Made-up cells with quotes, commas, line breaks and numbers at the edge of 64 bits.
    rows = [("1", "9223372036854775807", "1.5", 'say "no", then\nleave\\', None, "7"),
            ("-20", "9223372036854775808", "-2E-3", "x,y", None, ""), (None, "3", "4", "", None, "8d")]
    csv_sink(spark.createDataFrame(rows, "a string, `b c` string, d string, e string, f string, g string").coalesce(1), str(tmp_path / "in"))
    got = {r["column_name"]: (r["position"], r["type"], r["filled"], r["missing"]) for r in import_file(spark, str(tmp_path / "in"), "sample").collect()}
    assert got == {"a": (0, "bigint", 2, 1), "b c": (1, "double", 3, 0), "d": (2, "double", 3, 0), "e": (3, "string", 2, 1),
                   "f": (4, "string", 0, 3), "g": (5, "string", 2, 1)}
    stored = spark.table("riskframe.imported_sample")
    assert [t for _, t in stored.dtypes] == ["bigint", "double", "double", "string", "string", "string"]
    assert {r["e"] for r in stored.collect()} >= {rows[0][3], "x,y"}


def test_delivered_loan_tables_keep_their_rows(spark, data_root):
    found = import_loan_files(spark, f"{data_root}/odd").collect()
    for name in LOAN_TABLES:
        raw = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        own = sorted((r for r in found if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["column_name"] for r in own] == raw.columns
        assert {r["filled"] + r["missing"] for r in own} == {raw.count()}
        kinds = {"int": "bigint", "bigint": "bigint", "double": "double", "string": "string"}
        assert all(r["type"] == kinds[t] or not r["filled"] for r, (_, t) in zip(own, raw.dtypes))
        assert spark.table(f"riskframe.imported_{name}").count() == raw.count()


def test_day_totals_add_new_deliveries_only(spark, tmp_path):
    # Made-up events; the second delivery has a late one for an earlier day.
    def deliver(name: str, rows: list) -> None:
        spark.createDataFrame(rows, "uid long, time long, scan_record long, sub_scan_record int").coalesce(1).toPandas().astype(
            {"sub_scan_record": "int32"}).to_parquet(tmp_path / f"browse_history{name}.parquet")

    deliver("1", [(1, 10, 5, 1), (1, 20, 5, 1), (1, 86400, 7, 2)])
    assert browse_day_totals(spark, str(tmp_path), "growing_test").count() == 2
    deliver("2", [(1, 30, 9, 12)])
    (tmp_path / "browse_history1.parquet").write_bytes(b"no longer readable")
    got = {(r["uid"], r["day"]): r for r in browse_day_totals(spark, str(tmp_path), "growing_test").collect()}
    first = got[1, 0]
    assert (first["n_rows"], first["scan_sum"], first["scan_min"], first["scan_max"], first["scan_squares"]) == (3, 19, 5, 9, 131)
    assert (first["sub_1"], first["sub_2"], got[1, 1]["sub_2"], len(got)) == (2, 0, 1, 2)
