"""Laws of encodings, binnings, automatic fills and model jobs, each through its job function on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from riskframe.plans import applicant, parties, scoring


@pytest.fixture(scope="module")
def base(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def applicants(base) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/applicant.parquet").set_index("sk_id_curr")


@pytest.fixture(scope="module")
def users(base) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/user_info.parquet")


def by_key(df) -> pd.DataFrame:
    return df.toPandas().set_index("sk_id_curr")


def test_supervised_bins_follow_the_value(spark, base, applicants):
    bins = by_key(applicant.bin_chimerge(spark, base))["bin"]
    spans = applicants["amt_credit"].groupby(bins).agg(["min", "max"]).sort_index()
    assert 1 <= len(spans) <= 6 and list(spans.index) == list(range(1, len(spans) + 1))
    assert (spans["max"].to_numpy()[:-1] < spans["min"].to_numpy()[1:]).all()


def test_best_bins_have_the_highest_information(spark, base, applicants):
    jobs = {"amt_annuity": "equal_width", "ext_source_3": "equal_frequency"}
    best = {r["feature"]: (r["method"], r["iv"]) for r in applicant.bin_best(spark, base).collect()}
    assert set(best) == set(applicant.BEST_BIN_FEATURES)
    for feature, method in jobs.items():
        bins = by_key((applicant.bin_equal_width if method == "equal_width" else applicant.bin_equal_frequency)(spark, base))["bin"]
        bad, good = (applicants["target"][lambda y, v=v: y == v].index for v in (1, 0))
        e, n = (bins.loc[rows].value_counts().reindex(bins.unique(), fill_value=0).clip(lower=0.5) / len(rows) for rows in (bad, good))
        iv = (np.log(e / n) * (e - n)).sum()
        assert best[feature][1] >= iv - 1e-9 and (best[feature][0] != method or best[feature][1] == pytest.approx(iv))


def test_applicant_encoding(spark, base, applicants):
    got = by_key(applicant.application_encoding(spark, base)).loc[applicants.index]
    levels = ["secondary / secondary special", "lower secondary", "incomplete higher", "higher education", "academic degree"]
    assert (got["edu_code"] == applicants["name_education_type"].str.strip().str.lower().map(levels.index)).all()
    assert set(got["weekday_code"]) <= set(range(1, 8))
    age = applicants["own_car_age"].mask(applicants["own_car_age"].isna() & (applicants["flag_own_car"] == "N"), 0.0)
    assert np.array_equal(got["own_car_age"], age, equal_nan=True)
    flags = got[[c for c in got.columns if c.startswith("occupation_type_")]].sum(axis=1)
    assert (flags == applicants["occupation_type"].notna()).all()


def test_automatic_fills_leave_known_values(spark, base, applicants):
    one = by_key(applicant.applicant_fill_best(spark, base)).loc[applicants.index]
    known = applicants["ext_source_3"].notna()
    assert one["treatment"].unique().tolist() == ["fill"] and one["value"].notna().all()
    assert (one["value"][known] == applicants["ext_source_3"][known]).all()
    whole = by_key(applicant.applicant_auto_impute(spark, base)).loc[applicants.index]
    shares = applicants.isna().mean()
    assert set(whole.columns) == set(shares[shares <= 0.8].index) and not whole.isna().any().any()
    filled = [c for c in shares[(shares > 0) & (shares <= 0.5)].index]
    assert all((whole[c][applicants[c].notna()] == applicants[c].dropna()).all() for c in filled)
    features = by_key(applicant.application_features(spark, base))
    assert len(features) == len(applicants) and not features.isna().any().any()


def test_folds_cover_every_row_once(spark, base, applicants):
    folds = scoring.cross_validate(spark, base).toPandas().sort_values("fold")
    assert folds["fold"].tolist() == [0, 1, 2, 3, 4] and folds["rows"].sum() == len(applicants)
    assert folds["rows"].max() - folds["rows"].min() <= 1 and folds["auc"].dropna().between(0, 1).all()


def test_default_model_and_its_reports_agree(spark, base, applicants, monkeypatch):
    monkeypatch.setattr(scoring._train_with_patience, "__defaults__", (3, 8))
    trained = scoring.gbt_train(spark, base).first()
    curve = scoring.gbt_learning_curve(spark, base).toPandas()
    assert trained["test_rows"] == math.ceil(0.1 * len(applicants)) == len(applicants) - trained["train_rows"]
    assert curve["round"].tolist() == list(range(1, trained["trees"] + 1))
    assert curve["train_loss"].diff().max() <= 1e-6 and curve["valid_loss"].gt(0).all()
    splits = scoring.split_count_importance(spark, base).toPandas()
    assert splits["splits"].min() >= 1 and splits["feature"].is_unique
    ranked = splits.sort_values(["splits", "feature"], ascending=[False, True])["feature"].tolist()
    chosen = by_key(scoring.select_by_importance(spark, base, k=4)).loc[applicants.index]
    assert chosen.columns.tolist() == ["target", *ranked[:4]]
    assert all(np.array_equal(chosen[c], applicants[c], equal_nan=True) for c in ranked[:4])


def test_joined_columns(spark, base):
    weights = {r["feature"]: r["party"] for r in parties.logistic_joined_columns(spark, base).collect()}
    owners = {"amt_income_total": "guest", "amt_credit": "guest", "ext_source_2": "guest", "bureau_count": "host", "debt_sum": "host"}
    assert {k: v for k, v in weights.items() if v != "none"} == owners and len(weights) == 6
    report = {r["split"]: r for r in parties.gbt_joined_columns(spark, base).collect()}
    total = report["train"]["rows"] + report["test"]["rows"]
    assert report["test"]["rows"] == math.ceil(0.1 * total) and all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in report.values())


def test_amounts_that_are_no_number_count_as_missing(spark, tmp_path):
    # Made-up rows: one payment day is NaN.
    base, nan = str(tmp_path), float("nan")
    spark.createDataFrame([(1, 5.0)], "sk_id_curr long, amt_credit_sum double").write.parquet(f"{base}/bureau_credit.parquet")
    spark.createDataFrame([(1, nan), (1, 2.0)], "sk_id_curr long, amt_credit double").write.parquet(f"{base}/prior_application.parquet")
    spark.createDataFrame([(1, nan, -9, 3.0), (1, -5.0, -9, 4.0)], "sk_id_curr long, days_entry_payment double, days_instalment int, amt_payment double"
                          ).write.parquet(f"{base}/instalment_payment.parquet")
    (row,) = parties.loan_history_block(spark, base).collect()
    assert (row["payment_rows"], row["payment_late_days_sum"], row["payment_late_days_mean"], row["payment_amt_payment_sum"]) == (2, 4, 4, 7)
    assert (row["prior_amt_credit_sum"], row["prior_amt_credit_mean"], row["bureau_amt_credit_sum_sum"]) == (2, 2, 5)
