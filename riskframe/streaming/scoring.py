"""Online scoring of logged requests with Structured Streaming.

A request carries the guest's ten features and the applicant id under which
the host holds its own feature. Each micro-batch parses the JSON, looks the
id up in the host table (a stream-static join) and scores with a fixed logistic
model. The earliest receipt of a request is the stream's state, kept by request
in the checkpoint: a batch updates the requests it holds and no others,
and the results are read from the state without grouping anything again.

What a batch changed is also appended to a result folder, one sub-folder per
batch id. A replayed batch after a restart rewrites its own sub-folder, so
output is never doubled. Unparsable payloads are copied to a quarantine folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from riskframe.session import storage_root
from riskframe.sources.schemas import SCORE_REQUEST
from riskframe.sources.tables import read_table, stream_table

NAMESPACE = "riskframe"
# The fixed scorer: intercept, weight of each guest feature x0..x9, weight of the host feature.
INTERCEPT = 0.1
GUEST_WEIGHT = 0.2
HOST_WEIGHT = -2.0
GUEST_FEATURES = [f"x{i}" for i in range(10)]
RET_OK, RET_BAD_JSON, RET_NO_HOST = 0, 100, 104
RESULT_COLUMNS = ["request_id", "received_at", "prob", "retcode"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PAYLOAD = StructType([
    StructField("head", StructType([StructField("serviceId", StringType())])),
    StructField("body", StructType([
        StructField("featureData", MapType(StringType(), StringType())),
        StructField("sendToRemoteFeatureData", StructType([StructField("id", StringType())])),
    ])),
])


def _parsed(payload: Column) -> Column:
    return F.from_json(payload, PAYLOAD, {"mode": "PERMISSIVE"})


def is_json(payload: Column) -> Column:
    """Whether the whole text is one JSON value."""
    # Inside brackets, text after the first value is a parse error or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    return F.coalesce(F.size(F.try_variant_get(whole, "$", "array<variant>")) == 1, F.lit(False))


def score_requests(requests: DataFrame, host: DataFrame, host_key: str = "sk_id_curr",
                   host_feature: str = "ext_source_2", keep_unreadable: bool = False) -> DataFrame:
    """Score request rows (batch or streaming): ``request_id, received_at, prob, retcode``.

    A payload that is not valid JSON gets retcode 100; a missing, non-numeric
    or unknown id, or a null host feature, gets 104; both with a null score.
    With ``keep_unreadable`` the text of invalid payloads follows in a column ``unreadable``.
    """
    valid = is_json(F.col("payload"))
    p = _parsed(F.col("payload"))
    feats = p["body"]["featureData"]
    guest = sum((F.coalesce(feats[x].try_cast("double"), F.lit(0.0)) for x in GUEST_FEATURES), F.lit(0.0))
    rows = requests.select(
        "request_id", "received_at", valid.alias("_valid"),
        p["body"]["sendToRemoteFeatureData"]["id"].try_cast("bigint").alias("_hid"),
        guest.alias("_g"), F.when(~valid, F.col("payload")).alias("unreadable"))
    lookup = host.select(F.col(host_key).alias("_hid"), F.col(host_feature).cast("double").alias("_h"))
    joined = rows.join(lookup, "_hid", "left")
    z = F.lit(INTERCEPT) + F.lit(GUEST_WEIGHT) * F.col("_g") + F.lit(HOST_WEIGHT) * F.col("_h")
    ok = F.col("_valid") & F.col("_h").isNotNull()
    retcode = F.when(~F.col("_valid"), RET_BAD_JSON).when(F.col("_h").isNull(), RET_NO_HOST).otherwise(RET_OK)
    return joined.select("request_id", "received_at",
                         F.when(ok, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("prob"),
                         retcode.cast("int").alias("retcode"), *["unreadable"] * keep_unreadable)


def earliest_receipt() -> Column:
    """Aggregate: the result of a request's earliest receipt, one without a time coming last."""
    return F.min(F.struct(F.col("received_at").isNull().alias("untimed"), "received_at", "prob", "retcode", "unreadable"))


def run_stream(spark: SparkSession, source_dir: str, host: DataFrame, output: str, checkpoint: str,
               quarantine: str, file_pattern: str = "*.parquet") -> None:
    """Score every request file in ``source_dir`` (matching ``file_pattern``) not scored yet, then stop."""
    scored = score_requests(stream_table(spark, source_dir, file_pattern, SCORE_REQUEST), host, keep_unreadable=True)
    results = scored.groupBy("request_id").agg(earliest_receipt().alias("first"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("request_id", "first.*").persist()
        batch.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        batch.filter(F.col("retcode") == RET_BAD_JSON).select(*RESULT_COLUMNS, F.col("unreadable").alias("payload")).write.mode(
            "overwrite").parquet(f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    # State on the executors' disks may outgrow their memory; the checkpoint keeps the copy that counts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        query = (results.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def current_results(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per request scored so far, from the state of the stream."""
    state = spark.read.format("statestore").load(checkpoint)
    (first,) = state.schema["value"].dataType.names
    return state.select("key.request_id", F.col("value")[first].alias("first")).select("request_id", *[f"first.{c}" for c in RESULT_COLUMNS[1:]])


def stream_score(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Stream the request log through the scorer and return one result row per request.

    A named ``job`` keeps its checkpoint and results: the next call scores only
    request files that have arrived since. Without a name all files are scored.
    Results are appended to the table ``riskframe.scored_requests_<job>`` batch by batch.
    """
    job = job or uuid.uuid4().hex
    host = read_table(spark, base_dir, "applicant")
    root = f"{storage_root(spark)}/stream_jobs/{job}"
    run_stream(spark, base_dir, host, f"{root}/results", f"{root}/checkpoint", f"{root}/quarantine",
               file_pattern="score_request*.parquet")
    results_table(spark, f"scored_requests_{job}", f"{root}/results")
    return current_results(spark, f"{root}/checkpoint")


def results_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The catalog table over a job's result folder, with every batch written so far."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{NAMESPACE}`")
    table = f"`{NAMESPACE}`.`{name}`"
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=folder, source="parquet")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


STREAM_SCORE_SQL = """
WITH r AS (SELECT * FROM score_request QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
p AS (SELECT request_id, received_at, json_valid(payload) AS ok,
        TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END,
                 '$.body.sendToRemoteFeatureData.id') AS BIGINT) AS hid,
        """ + " + ".join(
    f"coalesce(TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, "
    f"'$.body.featureData.{x}') AS DOUBLE), 0)"
    for x in GUEST_FEATURES) + """ AS g
      FROM r),
s AS (SELECT p.*, a.ext_source_2 AS h FROM p LEFT JOIN applicant a ON a.sk_id_curr = p.hid)
SELECT request_id, received_at,
  CASE WHEN ok AND h IS NOT NULL THEN 1 / (1 + exp(-(0.1 + 0.2 * g - 2 * h))) END AS prob,
  (CASE WHEN NOT ok THEN 100 WHEN h IS NULL THEN 104 ELSE 0 END)::INTEGER AS retcode
FROM s
"""
