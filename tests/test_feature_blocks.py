"""Feature blocks and stored results on small hand-made tables."""

from __future__ import annotations

import threading
import uuid

import numpy as np
import pandas as pd
import pytest
from riskframe.operators.rollup import group_medians
from riskframe.streaming.scoring import stream_score


def brute_fill(x: pd.Series, y: pd.Series) -> pd.Series | None:
    """The treatment of one statistic's nulls, written out over all rows."""
    share = x.isna().mean()
    if share > 0.8:
        return None
    if share > 0.5:
        best = None
        low, high = x.min(), x.max()
        for edges in ([low + k * (high - low) / 6 for k in range(1, 6)], sorted({x.quantile(k / 6) for k in range(1, 6)})):
            bins = x.map(lambda v, e=edges: 0 if np.isnan(v) else 1 + sum(v > q for q in e))
            e, n = (pd.Series({b: max(((bins == b) & (y == v)).sum(), 0.5) for b in set(bins)}) / (y == v).sum() for v in (1, 0))
            value = (np.log(e / n) * (e - n)).sum()
            if best is None or value > best[0]:
                best = (value, bins)
        return best[1].astype(float)
    fills = [0.0, x.min() / 2, *([x.mean(), x.median()] if share <= 0.2 else [])]
    scores = [round(abs(np.corrcoef(x.fillna(v), y)[0, 1]), 12) if x.isna().any() else 0 for v in fills]
    return x.fillna(fills[int(np.argmax(scores))])


def test_named_stream_job_scores_only_new_files(spark, tmp_path):
    # Made-up requests arriving in two files, the second with a retry of the first request.
    def arrive(name: str, ids: list[int], day: str = "2026-11-05") -> None:
        rows = [(i, '{"body": {"sendToRemoteFeatureData": {"id": "7"}}}') for i in ids]
        spark.createDataFrame(rows, "request_id long, payload string").selectExpr(
            "request_id", f"timestamp_ntz'{day}' AS received_at", "payload").coalesce(1).toPandas().to_parquet(
            tmp_path / f"score_request{name}.parquet", coerce_timestamps="us")

    spark.createDataFrame([(7, 0.05)], "sk_id_curr long, ext_source_2 double").write.parquet(str(tmp_path / "applicant.parquet"))
    job = uuid.uuid4().hex
    arrive("1", [1, 2])
    assert stream_score(spark, str(tmp_path), job).count() == 2
    arrive("2", [2, 3])
    got = stream_score(spark, str(tmp_path), job)
    assert {r["request_id"]: r["prob"] for r in got.collect()} == pytest.approx({1: 0.5, 2: 0.5, 3: 0.5})
    assert spark.table(f"riskframe.scored_requests_{job}").count() == 4
    # An earlier receipt that arrives last still wins, a later one doesn't, and results come without grouping them again.
    arrive("3", [1], "2026-11-02")
    arrive("4", [2], "2026-11-09")
    got = stream_score(spark, str(tmp_path), job)
    assert {r["request_id"]: r["received_at"].day for r in got.collect()} == {1: 2, 2: 5, 3: 5}
    assert "Exchange" not in got._jdf.queryExecution().toString()


def test_medians_shuffle_no_copies_of_rows(spark):
    """A group's values travel in one row, not in one per measure."""
    rows = spark.createDataFrame([(1, 1.0, None), (1, 4.0, 2.0), (2, float("nan"), None), (3, -0.0, 1.0)], "k long, a double, b double")
    made = group_medians(rows, ["k"], ["a", "b"])
    assert "Generate" not in made._jdf.queryExecution().optimizedPlan().toString()
    assert {r["k"]: (r["a_median"], r["b_median"]) for r in made.collect()} == {1: (2.5, 2.0), 2: (None, None), 3: (0.0, 1.0)}
    assert str(made.where("k = 3").first()["a_median"]) == "0.0"
