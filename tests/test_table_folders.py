"""Stream jobs over tables that are stored as folders of part files, with later deliveries beside them."""

from __future__ import annotations

import uuid

import pytest

from riskframe.streaming.browsing import browse_day_totals
from riskframe.streaming.scoring import stream_score
from riskframe.streaming.traffic import scoring_traffic


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up requests and events, each table a folder with two part files."""
    base = str(tmp_path_factory.mktemp("folders"))
    payload = '{"head": {"serviceId": "s"}, "body": {"sendToRemoteFeatureData": {"id": "7"}}}'
    spark.range(6, numPartitions=2).selectExpr(
        "id AS request_id", "timestamp_ntz'2026-11-05 10:20:00' AS sent_at", "timestamp_ntz'2026-11-05 10:20:01' AS received_at",
        f"'{payload}' AS payload").write.parquet(f"{base}/score_request.parquet")
    spark.range(6, numPartitions=2).selectExpr(
        "id % 2 AS uid", "86400 * 3 + id AS time", "id AS scan_record", "1 AS sub_scan_record").write.parquet(f"{base}/browse_history.parquet")
    spark.createDataFrame([(7, 0.05)], "sk_id_curr long, ext_source_2 double").write.parquet(f"{base}/applicant.parquet")
    return base


def test_day_totals_of_a_folder_and_a_later_one(spark, folder):
    job = uuid.uuid4().hex
    got = {(r["uid"], r["day"]): (r["n_rows"], r["scan_sum"]) for r in browse_day_totals(spark, folder, job).collect()}
    assert got == {(0, 3): (3, 6), (1, 3): (3, 9)}
    spark.read.parquet(f"{folder}/browse_history.parquet").where("uid = 1").write.parquet(f"{folder}/browse_history_2.parquet")
    got = {r["uid"]: (r["n_rows"], r["scan_sum"]) for r in browse_day_totals(spark, folder, job).collect()}
    assert got == {0: (3, 6), 1: (6, 18)}


def test_traffic_of_a_folder(spark, folder):
    (row,) = scoring_traffic(spark, folder).collect()
    assert (row["service"], row["requests"], row["attempts"], row["max_delay"]) == ("s", 6, 6, 1.0)


def test_scores_of_a_folder(spark, folder):
    got = {r["request_id"]: r["prob"] for r in stream_score(spark, folder).collect()}
    assert got == pytest.approx({i: 0.5 for i in range(6)})
