"""Scorecard, tree settings, imputation decisions and service traffic: laws and hand-sized cases."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from riskframe.functions.expressions import bin_by_edges
from riskframe.operators.binning import woe_iv
from riskframe.operators.impute import similar_rows_fill
from riskframe.plans import applicant, loan_profiles, scorecards
from riskframe.streaming.traffic import scoring_traffic


def test_similar_rows_fill_takes_the_nearest_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.random((60, 2))
    values = [None if i % 4 == 0 else float(i) for i in range(60)]
    rows = [(i, float(a), float(b), v) for i, ((a, b), v) in enumerate(zip(x, values))]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, v double").coalesce(1)
    got = {r["id"]: r["v_near"] for r in similar_rows_fill(df, ["v"], ["a", "b"], 6, suffix="_near").collect()}
    scaled = (x - x.min(axis=0)) / (x.max(axis=0) - x.min(axis=0))
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is None:
            dist = {j: float(np.linalg.norm(scaled[i] - scaled[j])) for j in known}
            near = sorted(known, key=dist.get)[:6]
            v = sum(values[j] / dist[j] for j in near) / sum(1 / dist[j] for j in near)
        assert math.isclose(got[i], v, rel_tol=1e-6)


def test_impute_choices_score_no_less_than_simple_fills(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    table = pd.read_parquet(os.path.join(base, "applicant.parquet"))
    choices = {r["column_name"]: r for r in applicant.impute_choices(spark, base).collect()}
    assert set(choices) == {c for c in table if table[c].isna().any()}
    for c, r in choices.items():
        share = table[c].isna().mean()
        assert math.isclose(r["null_share"], share)
        assert r["treatment"] == ("drop" if share > 0.8 else "bin" if share > 0.5 else "fill")
        if r["treatment"] == "fill" and pd.api.types.is_numeric_dtype(table[c]):
            fills = {"zero": 0, "half_min": table[c].min() / 2}
            if share <= 0.2:
                fills |= {"mean": table[c].mean(), "median": table[c].median()}
            scores = {m: abs(table[c].fillna(v).corr(table["target"])) for m, v in fills.items()}
            assert r["score"] >= max(scores.values()) - 1e-9
            if r["method"] in scores:
                assert math.isclose(r["score"], scores[r["method"]], abs_tol=1e-9)


def test_scorecard_gives_equal_bins_equal_scores(spark, data_root):
    scored = scorecards.applicant_scorecard(spark, os.path.join(data_root, "odd"))
    rows = spark.table("riskframe.scorecard_rows").join(scored.select("sk_id_curr", "prob"), "sk_id_curr")
    kept = spark.table("riskframe.scorecard_features").collect()
    assert kept and all(r["iv"] >= 0.02 for r in kept)
    got = rows.select("sk_id_curr", "part", "prob", *[bin_by_edges(r["feature"], r["edges"]).alias(r["feature"]) for r in kept]).toPandas()
    assert got["sk_id_curr"].is_unique and got["prob"].between(0, 1, inclusive="neither").all()
    assert (got["part"] == "test").sum() == math.ceil(len(got) / 10)
    spread = got.groupby([r["feature"] for r in kept])["prob"].agg(lambda p: p.max() - p.min())
    assert spread.max() < 1e-12


def test_ranked_areas_match_pairs(spark):
    rows = [(g, y, s) for g, cases in {"a": [(1, 0.3), (0, 0.3), (1, 0.9), (0, 0.1)], "b": [(1, 0.1), (0, 0.2)],
                                       "c": [(0, 0.5)]}.items() for y, s in cases]
    got = scorecards.ranked_areas(spark.createDataFrame(rows, "g string, target int, s double"), ["g"], "s").collect()
    assert {r["g"]: r["auc"] for r in got} == {"a": 0.875, "b": 0.0, "c": None}


def test_information_value_needs_both_classes(spark):
    got = woe_iv(spark.createDataFrame([(0, 1), (0, 2)], "target int, f int"), ["f"], "target").collect()
    assert len(got) == 2 and all(r["woe"] is None and r["iv"] is None for r in got)


def test_tuning_marks_the_best_setting(spark, data_root):
    rows = scorecards.tune_boosted_trees(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted((r["trees"], r["max_depth"]) for r in rows) == [(3, 3), (3, 5), (5, 3), (5, 5)]
    best = min(rows, key=lambda r: (-(r["auc"] or 0), r["trees"], r["max_depth"]))
    assert [r for r in rows if r["best"] == 1] == [best]


def test_traffic_continues_where_it_stopped(spark, tmp_path):
    # Calls made up for this test.
    sent = datetime(2026, 11, 3, 9, 59, 30)
    good, other = '{"head": {"serviceId": "s1"}}', '{"head": {}}'
    schema = "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, payload string"

    def arrive(name: str, rows: list) -> None:
        spark.createDataFrame([(i, sent, sent + timedelta(seconds=s), p) for i, s, p in rows], schema).toPandas().to_parquet(
            tmp_path / f"score_request_{name}.parquet", coerce_timestamps="us")

    def run() -> dict:
        return {r["service"]: tuple(r)[2:] for r in scoring_traffic(spark, str(tmp_path), "restart-test").collect()}

    arrive("1", [(1, 5.5, good), (1, 5.5, good), (2, 7200, good), (3, 1, '{"head"')])
    assert run() == {"s1": (2, 2, 0, 1, 7200.0), None: (1, 1, 1, 0, 1.0)}
    # A repeated call, an earlier first attempt that arrives late, and a service without a name.
    arrive("2", [(1, 5.5, good), (2, 2, good), (4, 0, other)])
    assert run() == {"s1": (2, 3, 0, 0, 5.5), None: (2, 2, 1, 0, 1.0)}


def test_category_pairs_are_not_shuffled(spark, data_root):
    plan = loan_profiles.prior_category_crosses(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
