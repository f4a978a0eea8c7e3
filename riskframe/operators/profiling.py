"""Data profiling: null shares, label balance, class histograms and label correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from riskframe.functions.expressions import safe_corr


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def null_counts(df: DataFrame, nan_is_null: bool = False) -> DataFrame:
    """One row per column: ``column_name, nulls, rows`` (one aggregate job over the table)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        miss = F.col(c).isNull()
        if nan_is_null and _is_float(df, c):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*entries)), F.col("__rows").alias("rows"))


def null_report(df: DataFrame) -> DataFrame:
    """Columns with nulls: count and share, sorted by share descending then name."""
    counts = null_counts(df).filter(F.col("nulls") > 0)
    return (counts.select("column_name", "nulls", (F.col("nulls") / F.col("rows")).alias("share"))
            .orderBy(F.desc("share"), F.asc("column_name")))


def drop_null_columns_report(df: DataFrame) -> DataFrame:
    """For modes 'any' and 'all': whether each column survives dropping null columns (NaN counts as null)."""
    counts = null_counts(df, nan_is_null=True)
    modes = F.explode(F.array(F.lit("any"), F.lit("all"))).alias("mode")
    out = counts.select("column_name", "nulls", "rows", modes)
    kept = F.when(F.col("mode") == "any", F.col("nulls") == 0).otherwise(F.col("nulls") < F.col("rows"))
    return out.select("column_name", "mode", "nulls", kept.cast("int").alias("kept"))


def drop_null_columns(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop columns with any null (``how='any'``) or with only nulls (``how='all'``)."""
    kept = [r["column_name"] for r in drop_null_columns_report(df).filter(
        (F.col("mode") == how) & (F.col("kept") == 1)).collect()]
    return df.select(*[c for c in df.columns if c in kept])


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each label value (null is its own class)."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # A handful of classes: the total is a window over the tiny grouped table.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.select(label, "rows", (F.col("rows") / total).alias("share"))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def label_correlation(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Pearson r with the label over pairwise non-null rows, with magnitude and sign (one job)."""
    wide = df.agg(*[safe_corr(f, label).alias(f"_r{i}") for i, f in enumerate(features)])
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r")) for i, f in enumerate(features)]
    out = wide.select(F.inline(F.array(*entries)))
    return out.select("feature", "r", F.abs("r").alias("magnitude"),
                      F.coalesce(F.signum("r").cast("int"), F.lit(0)).alias("sign"))


def correlations_with(df: DataFrame, label: str, features: Sequence[str]) -> dict[str, float | None]:
    """Pearson r of every feature with the label, computed in long form.

    Rows are unpivoted to (feature, value, label) and aggregated per feature,
    so the plan stays small however wide the table is, and the partial
    aggregates (a handful of sums per feature and task) are all that is
    shuffled. Returns feature -> r (None when undefined).
    """
    if not features:
        return {}
    y = F.col(label).cast("double").alias("_y")
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                for f in features])).alias("_e")
    long = df.select(y, cells).select("_y", "_e.feature", "_e.x")
    rows = long.groupBy("feature").agg(safe_corr(F.col("x"), F.col("_y")).alias("r")).collect()
    found = {r["feature"]: r["r"] for r in rows}
    return {f: found.get(f) for f in features}


def class_histogram(df: DataFrame, feature: str, label: str, bins: int = 20) -> DataFrame:
    """Histogram of ``ln(x)`` per class over the shared range [min of class minima, min of class maxima]."""
    v = F.when(F.col(feature) > 0, F.log(F.col(feature).cast("double")))
    logged = df.select(F.col(label).alias(label), v.alias("_v")).filter(F.col("_v").isNotNull())
    bounds = logged.groupBy(label).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()
    if not bounds:
        return logged.select(F.col(label), F.lit(0).alias("bin"), F.lit(0.0).alias("lower"),
                             F.lit(0.0).alias("upper"), F.lit(0).cast("long").alias("rows")).limit(0)
    lo = min(r["lo"] for r in bounds)
    hi = min(r["hi"] for r in bounds)
    width = (hi - lo) / bins
    inside = logged.filter((F.col("_v") >= F.lit(lo)) & (F.col("_v") <= F.lit(hi)))
    raw = F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).cast("int") + 1 if width > 0 else F.lit(1)
    b = F.least(raw, F.lit(bins)).cast("int")
    counted = inside.groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(label, "bin",
                          (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                          (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"), "rows")
