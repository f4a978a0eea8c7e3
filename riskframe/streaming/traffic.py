"""Traffic of the scoring service per hour and service, from the stream of logged calls.

Each micro-batch reduces its calls to distinct attempts and writes them to a
folder of its own, so a batch that is repeated after a restart replaces its
output. Attempts of one request may arrive days apart; they meet when the
folders are read together, hence no call is too late to count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import storage_root
from riskframe.sources.schemas import SCORE_REQUEST
from riskframe.sources.tables import stream_table
from riskframe.streaming.scoring import is_json

LATE_SECONDS = 3600


def attempts(calls: DataFrame) -> DataFrame:
    """Distinct attempts, one for each request id and time of receipt, with hour, service, readability and delay."""
    valid = is_json(F.col("payload"))
    service = F.when(valid, F.try_variant_get(F.try_parse_json("payload"), "$.head.serviceId", "string"))
    seconds = F.expr("cast(cast(received_at - sent_at as interval second) as decimal(18, 6))").cast("double")
    hour = F.expr("sent_at - make_dt_interval(0, 0, minute(sent_at), extract(second from sent_at))")
    facts = F.struct(hour.alias("hour"), service.alias("service"), valid.alias("valid"), seconds.alias("delay"))
    return calls.groupBy("request_id", "received_at").agg(F.min(facts).alias("call"))


def traffic(calls: DataFrame) -> DataFrame:
    """Requests, attempts, unreadable payloads and delays per hour and service of a request's first attempt."""
    distinct = calls.groupBy("request_id", "received_at").agg(F.min("call").alias("call"))
    # A missing time of receipt comes last.
    order = F.struct(F.col("received_at").isNull(), F.col("received_at"))
    requests = distinct.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"), F.min_by("call", order).alias("call"))
    return requests.groupBy("call.hour", "call.service").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("n").alias("attempts"),
        F.count_if(~F.col("call.valid")).alias("unreadable"), F.count_if(F.col("call.delay") >= LATE_SECONDS).alias("late"),
        F.max("call.delay").alias("max_delay"))


def scoring_traffic(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Stream the call log and return its traffic table.

    A named ``job`` keeps its checkpoint and attempts, so the next call reads
    only files that have arrived since; without a name all files are read.
    """
    root = f"{storage_root(spark)}/traffic_jobs/{job or uuid.uuid4().hex}"
    stream = stream_table(spark, base_dir, "score_request*.parquet", SCORE_REQUEST)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempts(batch).write.mode("overwrite").parquet(f"{root}/attempts/batch={batch_id}")

    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return traffic(spark.read.parquet(f"{root}/attempts"))


SCORING_TRAFFIC_SQL = """
WITH d AS (SELECT * FROM score_request QUALIFY row_number() OVER (PARTITION BY request_id, received_at) = 1),
f AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS n, json_valid(payload) AS ok,
        epoch_us(received_at) / 1e6 - epoch_us(sent_at) / 1e6 AS delay
      FROM d QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
SELECT date_trunc('hour', sent_at) AS hour,
  CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN payload END, '$.head.serviceId') END AS service,
  count(*) AS requests, sum(n)::BIGINT AS attempts, count(*) FILTER (NOT ok) AS unreadable,
  count(*) FILTER (delay >= 3600) AS late, max(delay) AS max_delay
FROM f GROUP BY ALL
"""
