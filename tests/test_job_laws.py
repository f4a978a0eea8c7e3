"""Laws of the jobs whose exact rows are open: counts, permutations, rank bounds, round trips."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from riskframe.operators.binning import chi_square
from riskframe.plans import applicant, scoring
from riskframe.streaming import scoring as stream_scoring

DATASETS = ["sf0.001", "odd"]


def _duck(base, sql):
    con = duckdb.connect()
    for t in ("applicant", "instalment_payment", "user_info", "score_request"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", DATASETS)
def test_shuffle_split_and_undersample(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    n = _duck(base, "SELECT count(*) FROM applicant")[0][0]
    pos = sorted(r["position"] for r in applicant.applicant_shuffle_rows(spark, base).collect())
    assert pos == list(range(1, n + 1))
    sides = applicant.applicant_train_test_split(spark, base).groupBy("side").count().collect()
    assert {r["side"]: r["count"] for r in sides}["test"] == math.ceil(0.1 * n)
    p, neg = _duck(base, "SELECT count(*) FILTER (WHERE target = 1), count(*) FILTER (WHERE target = 0) "
                         "FROM applicant")[0]
    out = applicant.applicant_undersample(spark, base)
    assert out.filter("target = 1").count() == p
    assert out.filter("target = 0").count() == min(int(1.5 * p), neg)


def _naive_chimerge(values, neg, pos, threshold, max_intervals):
    iv = [[v, a, b] for v, a, b in zip(values, neg, pos)]
    i = 0
    while i < len(iv) - 1:
        if (iv[i][2] == 0 and iv[i + 1][2] == 0) or (iv[i][1] == 0 and iv[i + 1][1] == 0):
            iv[i] = [iv[i + 1][0], iv[i][1] + iv[i + 1][1], iv[i][2] + iv[i + 1][2]]
            del iv[i + 1]
        else:
            i += 1
    while len(iv) > 1:
        scores = [chi_square(iv[j][1], iv[j][2], iv[j + 1][1], iv[j + 1][2]) for j in range(len(iv) - 1)]
        if len(iv) <= max_intervals and min(scores) >= threshold:
            break
        j = scores.index(min(scores))
        iv[j] = [iv[j + 1][0], iv[j][1] + iv[j + 1][1], iv[j][2] + iv[j + 1][2]]
        del iv[j + 1]
    return [tuple(x) for x in iv]


@pytest.mark.parametrize("dataset", DATASETS)
def test_chimerge_matches_naive_merge(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    counts = _duck(base, "SELECT amt_income_total, count(*) FILTER (WHERE target = 0), "
                         "count(*) FILTER (WHERE target = 1) FROM applicant "
                         "WHERE amt_income_total IS NOT NULL AND target IN (0, 1) GROUP BY 1 ORDER BY 1")
    want = _naive_chimerge([c[0] for c in counts], [c[1] for c in counts], [c[2] for c in counts], 3.841, 10)
    got = sorted((r["upper"], r["flag_0"], r["flag_1"])
                 for r in applicant.income_chimerge_intervals(spark, base).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_kmeans_fill_laws(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    pdf = applicant.applicant_fill_kmeans(spark, base).toPandas()
    raw = spark.read.parquet(f"{base}/applicant.parquet").select("sk_id_curr", "ext_source_1").toPandas()
    merged = pdf.merge(raw, on="sk_id_curr", suffixes=("", "_raw"))
    observed = merged["ext_source_1_raw"].notna()
    assert (merged.loc[observed, "ext_source_1"] == merged.loc[observed, "ext_source_1_raw"]).all()
    filled = merged[~observed]
    assert (filled.groupby("cluster")["ext_source_1"].nunique(dropna=False) <= 1).all()
    assert set(pdf["cluster"]) <= set(range(6))


@pytest.mark.parametrize("dataset", DATASETS)
def test_model_roundtrip_equal_scores(spark, data_root, dataset):
    rows = scoring.model_roundtrip(spark, os.path.join(data_root, dataset)).collect()
    assert rows and all(r["prob_before"] == pytest.approx(r["prob_after"], abs=1e-12) for r in rows)


def test_stream_restart_does_not_double_output(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    host = spark.read.parquet(f"{base}/applicant.parquet")
    out, ck, q = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "q")
    stream_scoring.run_stream(spark, base, host, out, ck, q, file_pattern="score_request*.parquet")
    first = spark.read.parquet(out).count()
    stream_scoring.run_stream(spark, base, host, out, ck, q, file_pattern="score_request*.parquet")
    assert spark.read.parquet(out).count() == first
    assert spark.read.parquet(q).filter("retcode <> 100 or payload is null").count() == 0
