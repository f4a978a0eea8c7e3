"""Parquet table loading.

A dataset folder holds one ``<name>.parquet`` per table. Readers only declare
the columns they need; Catalyst prunes the scan to them and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.sources.schemas import DECLARED


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; with a schema, types are enforced on read."""
    reader = spark.read
    if schema is None:
        schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, pattern: str, schema: StructType) -> DataFrame:
    """Stream what lies in ``base_dir`` under names like ``pattern``: single files, and folders of part files."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    return reader.parquet(f"{base_dir.rstrip('/')}/{pattern}")


def read_positional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file whose columns must match ``schema`` by position and type.

    The names in the file are ignored and replaced by the declared ones, so a
    file written with other headers still loads, while a file with a column
    missing, an extra column or a changed type fails the job before any work.
    """
    raw = spark.read.parquet(path)
    found = [(f.name, f.dataType) for f in raw.schema.fields]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if len(found) != len(wanted):
        raise ValueError(f"{path}: expected {len(wanted)} columns, found {len(found)}")
    for pos, ((fname, ftype), (wname, wtype)) in enumerate(zip(found, wanted)):
        if ftype != wtype:
            raise ValueError(
                f"{path}: column {pos} ({fname}) has type {ftype.simpleString()}, "
                f"expected {wtype.simpleString()} for {wname}"
            )
    return raw.toDF(*[f.name for f in schema.fields])
