"""CSV sources and sinks (headed files; between stages prefer Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Quotes inside a quoted cell are doubled, as spreadsheets and databases write them.
QUOTING = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WHOLE_NUMBER, NUMBER = r"^-?[0-9]+$", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_scan(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files, as text or with a type per column; cells may hold line breaks.

    A file with line breaks in its cells can't be cut, so each file is one task.
    """
    rows = spark.read.options(**QUOTING, multiLine=True).csv(path)
    return rows if types is None else rows.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])


def column_types(cells: DataFrame) -> DataFrame:
    """The narrowest type that fits every cell of each text column: (position, column_name, type, filled, missing).

    ``bigint``, ``double`` or ``string``; a column without filled cells is
    ``string``. Null and empty cells are missing. Every cell of the table counts, in one pass.
    """
    entries = F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("x")) for c in cells.columns]))
    long = cells.select(entries.alias("position", "_e")).select("position", "_e.*")
    filled = F.col("x") != ""
    whole = F.col("x").rlike(WHOLE_NUMBER) & F.expr("try_cast(x as bigint)").isNotNull()
    found = long.groupBy("position", "column_name").agg(
        F.count_if(filled).alias("filled"), F.count("*").alias("rows"), F.count_if(filled & whole).alias("whole"),
        F.count_if(filled & F.col("x").rlike(NUMBER)).alias("number"))
    kind = (F.when(F.col("filled") == 0, "string").when(F.col("whole") == F.col("filled"), "bigint")
            .when(F.col("number") == F.col("filled"), "double").otherwise("string"))
    return found.select("position", "column_name", kind.alias("type"), "filled", (F.col("rows") - F.col("filled")).alias("missing"))


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV by position with declared types; a malformed row fails the job."""
    return spark.read.schema(schema).options(**QUOTING, enforceSchema=True, mode="FAILFAST").csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing earlier output.

    Leading and trailing white space is kept, nulls are written as empty
    fields and empty strings as ``""``, so a typed read returns the same rows.
    """
    df.write.mode("overwrite").options(**QUOTING).csv(path)
