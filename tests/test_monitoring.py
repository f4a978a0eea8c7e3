"""Drift of scoring requests against their first week, on small made-up requests."""

from __future__ import annotations

import math

import pytest

from riskframe.plans.monitoring import drift, request_features

CALLS = "request_id long, sent_at string, received_at string, payload string"


def calls(spark, rows):
    return spark.createDataFrame(rows, CALLS).selectExpr(
        "request_id", "cast(sent_at AS timestamp_ntz) sent_at", "cast(received_at AS timestamp_ntz) received_at", "payload")


def body(features: str) -> str:
    return '{"body": {"featureData": {%s}}}' % features


def test_only_numbers_of_the_first_receipt_count(spark):
    # Made-up requests: a retry, text in place of a number, another case, and a truncated payload.
    rows = [(1, "2026-11-01", "2026-11-03", body('"x0": 9')), (1, "2026-11-01", "2026-11-02", body('"x0": 1, "x1": "5", "X2": 3, "x3": null')),
            (2, "2026-11-02", "2026-11-02", body('"x0": 2.5, "x1": true')), (3, "2026-11-02", "2026-11-02", '{"body": {"feat')]
    got = {r["x0"]: (r["x1"], r["x2"], r["x3"]) for r in request_features(calls(spark, rows)).collect()}
    assert got == {1.0: (None, None, None), 2.5: (None, None, None)}


def test_drift_against_the_first_week(spark):
    rows = [(f"2026-11-0{1 + i % 7}", float(i)) for i in range(12)] + [("2026-11-08", 100.0)] * 3 + [("2026-11-09", None)]
    days = spark.createDataFrame(rows, "sent string, x double").selectExpr("date(sent) sent", "x")
    first, second = drift(days, ["x"], bins=2).orderBy("week").collect()
    assert (first["week"], first["requests"], first["nulls"], first["mean"], first["psi"]) == (0, 12, 0, 5.5, 0.0)
    shares = [(0.5 / 4, 6 / 12), (3 / 4, 6 / 12), (1 / 4, 0.5 / 12)]
    assert second["psi"] == pytest.approx(sum((p - q) * math.log(p / q) for p, q in shares))
    assert (second["week"], second["requests"], second["nulls"], second["mean"]) == (1, 4, 1, 100.0)


def test_drift_without_requests(spark):
    assert drift(spark.createDataFrame([], "sent date, x double"), ["x"]).count() == 0
