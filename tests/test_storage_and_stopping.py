"""Tables replaced across sessions, stopping rounds, ties in quantiles, metrics without rows, payload checks, column names."""

from __future__ import annotations

import numpy as np
import pytest
from riskframe.operators.models import stopping_round
from riskframe.operators.quantiles import exact_quantiles
from riskframe.plans.parties import rename_features
from riskframe.sources.catalog import write_table
from riskframe.streaming.scoring import score_requests


def test_table_is_replaced_when_the_catalog_forgot_it(spark):
    write_table(spark.range(3), "storage_test", "numbers")
    # What a new session with a fresh catalog finds: the files, but no table.
    spark.sql("DROP TABLE storage_test.numbers")
    again = write_table(spark.range(5), "storage_test", "numbers")
    assert again.count() == 5


@pytest.mark.parametrize("losses, patience, expected", [
    ([3, 1, 2, 2, 2, 0], 3, 5),  # a later, lower loss doesn't count any more
    ([3, 2, 1], 3, None),
    ([], 3, None),
])
def test_stops_at_first_gap(losses, patience, expected):
    assert stopping_round(losses, patience) == expected


def test_quantiles_with_many_ties(spark):
    values = [0.0] * 600 + [float(i) for i in range(1, 401)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.3, 0.5995, 0.6, 0.9, 1.0]
    got = exact_quantiles(df, ["v"], probs, small_group=10)["v"]
    assert np.allclose(got, np.quantile(values, probs))


def test_payload_must_parse_as_a_whole(spark):
    # Made-up requests: text after the object, an array, a cut object, and an id without an applicant.
    rows = [(1, '{"body": {}} x'), (2, "[1]"), (3, '{"body":'), (4, '{"body": {}}, {}'), (5, None)]
    requests = spark.createDataFrame(rows, "request_id long, payload string").selectExpr(
        "request_id", "timestamp_ntz'2026-11-01' AS received_at", "payload")
    host = spark.createDataFrame([(7, 0.5)], "sk_id_curr long, ext_source_2 double")
    got = {r["request_id"]: r["retcode"] for r in score_requests(requests, host).collect()}
    assert got == {1: 100, 2: 104, 3: 100, 4: 100, 5: 100}


def test_neutral_names_lead_back(spark, data_root):
    base = f"{data_root}/sf0.001"
    renamed = rename_features(spark, base)
    assert renamed.columns[:3] == ["id", "y", "x_2"] and renamed.columns[-1] == "x_29"
    names = {r["name"]: r["column_name"] for r in spark.table("riskframe.applicant_column_names").collect()}
    original = spark.read.parquet(f"{base}/applicant.parquet")
    assert renamed.withColumnsRenamed(names).exceptAll(original).count() == 0


def test_replaced_table_stays_readable(spark):
    before = write_table(spark.range(3), "storage_test", "replaced")
    after = write_table(spark.range(5), "storage_test", "replaced")
    assert (before.count(), after.count(), spark.table("storage_test.replaced").count()) == (3, 5, 5)
