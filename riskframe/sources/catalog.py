"""Catalog tables: named party tables in a namespace, stored in buckets of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import fresh_path


def write_table(df: DataFrame, namespace: str, name: str, partitions: int | None = None,
                partition_by: str | None = None, key: str | None = None, dealt: bool = False) -> DataFrame:
    """Write ``df`` as ``namespace.name`` (replacing it) and return the stored table.

    Returning the stored table cuts the lineage: later steps read the written
    files instead of recomputing the plan. Each call writes a new folder outside
    the database's, so jobs that still read the replaced table, also those of other
    sessions that share the storage, keep their files.

    With a ``key`` the rows are stored sorted in ``partitions`` buckets of it
    (by default as many as the session's shuffle partitions). Joins and roll-ups
    on the key of tables with equally many buckets then need no shuffle. ``dealt``
    says that the rows come from such tables and still lie by that key, so they
    are written where they are.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    buckets = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if key is not None and not dealt:
        # Dealt like the buckets, so each task writes one file.
        df = df.repartition(buckets, key)
    elif key is None and partitions is not None:
        df = df.repartition(partitions)
    writer = df.write.mode("overwrite").format("parquet").option("path", fresh_path(spark, f"tables/{namespace}/{name}"))
    if key is not None:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`")


def register_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
                   partitions: int = 10, key: str | None = None) -> DataFrame:
    """Register a party's raw table under ``namespace.name`` in ``partitions`` files, or buckets if it has a key."""
    return write_table(df, namespace, name, partitions=partitions, key=key)
