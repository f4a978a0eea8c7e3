"""Daily browsing totals per user, kept current as events arrive.

Counts, sums, extremes and sums of squares can be added up, so a delivery only
needs its own events: each micro-batch writes its partial totals to a folder of
its own, and a batch that is repeated after a restart replaces its output.
Features over any days are sums over these totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import storage_root
from riskframe.sources.schemas import BROWSE_HISTORY
from riskframe.sources.tables import stream_table

SUB_CODES = range(1, 12)
SUMS = ["n_rows", "scan_sum", "scan_squares", *[f"sub_{i}" for i in SUB_CODES]]


def day_totals(events: DataFrame) -> DataFrame:
    """Totals per user and day of the events."""
    scan = F.col("scan_record")
    return events.groupBy("uid", F.floor(F.col("time") / 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(scan).alias("scan_sum"), F.min(scan).alias("scan_min"), F.max(scan).alias("scan_max"),
        F.sum(scan.cast("double") * scan.cast("double")).alias("scan_squares"),
        *[F.count_if(F.col("sub_scan_record") == i).alias(f"sub_{i}") for i in SUB_CODES])


def added_up(totals: DataFrame) -> DataFrame:
    """One row per user and day from partial totals."""
    order = [c for c in totals.columns if c != "batch"]
    return totals.groupBy("uid", "day").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.min("scan_min").alias("scan_min"), F.max("scan_max").alias("scan_max")).select(*order)


def browse_day_totals(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Stream the browsing events and return the totals per user and day.

    A named ``job`` keeps its checkpoint and totals, so the next call reads only
    files that have arrived since; without a name all files are read. Late
    events count in their own day, however late they are.
    """
    root = f"{storage_root(spark)}/browse_jobs/{job or uuid.uuid4().hex}"
    stream = stream_table(spark, base_dir, "browse_history*.parquet", BROWSE_HISTORY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day_totals(batch).write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")

    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return added_up(spark.read.parquet(f"{root}/totals"))


BROWSE_DAY_TOTALS_SQL = f"""
SELECT uid, floor(time / 86400)::BIGINT AS day, count(*) AS n_rows, sum(scan_record)::BIGINT AS scan_sum,
  min(scan_record) AS scan_min, max(scan_record) AS scan_max, sum(scan_record::DOUBLE * scan_record::DOUBLE) AS scan_squares,
  {", ".join(f"count(*) FILTER (sub_scan_record = {i}) AS sub_{i}" for i in SUB_CODES)}
FROM browse_history GROUP BY ALL
"""
