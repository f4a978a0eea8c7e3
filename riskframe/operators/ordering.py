"""Table-wide order without a single-partition window.

``seeded_positions`` numbers the rows of a table 1..n in a seeded pseudo-random
order that depends only on the seed and the row values. The plan is:

1. collapse exact copies with a map-side partial aggregate, so a hot group of
   copies travels through the shuffle as one row per task;
2. hash each distinct row and cut the 64-bit hash range into fixed buckets,
   which are uniform whatever the data, so the per-bucket window is balanced;
3. sum row counts per bucket (a bucket-sized table), turn them into offsets and
   broadcast them back;
4. expand each distinct row into its copies; copy groups larger than a chunk
   are first split into chunk rows and spread over tasks.

Every step is deterministic, so a lost task recomputes the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import seeded_hash

BUCKET_BITS = 12
MAX_BUCKET_BITS = 20
BUCKET_BYTES = 64 << 20
CHUNK_ROWS = 1 << 20


def bucket_bits_for(df: DataFrame, minimum: int = BUCKET_BITS, maximum: int = MAX_BUCKET_BITS) -> int:
    """Hash-bucket bits so one bucket holds about ``BUCKET_BYTES`` of input, by the plan's size estimate.

    The estimate comes from the optimizer's statistics (file sizes), so no job
    runs. 4,096 buckets cover inputs up to 256 GiB; larger inputs get more
    buckets (at most about a million), keeping each bucket's sort within one task's memory
    while the broadcast offset table stays a few megabytes.
    """
    import math

    try:
        raw = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        size = raw if isinstance(raw, int) else int(raw.toString())
    except Exception:
        return minimum
    need = math.ceil(math.log2(max(size, 1) / BUCKET_BYTES)) if size > BUCKET_BYTES else 0
    return max(minimum, min(maximum, need))


def seeded_positions(df: DataFrame, seed: int, order_cols: Sequence[str] | None = None,
                     position_col: str = "position", total_col: str | None = None,
                     bucket_bits: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``position`` (1..n, each once) in a seeded order of the row values.

    ``order_cols`` are hashed with the seed and break hash ties; they default to
    all columns. With ``total_col`` the row count ``n`` is added as a column.
    """
    cols = list(df.columns)
    order_cols = list(order_cols or cols)
    if bucket_bits is None:
        bucket_bits = bucket_bits_for(df)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    h = seeded_hash(seed, order_cols)
    keyed = grouped.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bucket_bits) + F.lit(1 << (bucket_bits - 1))
    )
    in_bucket = Window.partitionBy("_b").orderBy("_h", *order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = keyed.withColumn("_before", F.coalesce(F.sum("_m").over(in_bucket), F.lit(0)))
    totals = keyed.groupBy("_b").agg(F.sum("_m").alias("_bm"))
    # One row per bucket (at most 2^bucket_bits): ordered once in a single task, then broadcast.
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bm").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    placed = local.join(F.broadcast(offsets), "_b").withColumn(
        "_start", F.col("_off") + F.col("_before"))
    single = placed.filter(F.col("_m") <= chunk_rows).withColumn(
        position_col, F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_m"))))
    hot = (
        placed.filter(F.col("_m") > chunk_rows)
        .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"),
                                               F.floor((F.col("_m") - 1) / F.lit(chunk_rows)).cast("long"))))
        .repartition("_h", "_c")
        .withColumn(position_col, F.explode(F.sequence(
            F.col("_start") + F.col("_c") * chunk_rows + 1,
            F.least(F.col("_start") + F.col("_m"), F.col("_start") + (F.col("_c") + 1) * chunk_rows))))
        .drop("_c")
    )
    out = single.unionByName(hot)
    keep = cols + [position_col] + ([total_col] if total_col else [])
    if total_col:
        out = out.withColumnRenamed("_n", total_col)
    return out.select(*keep)


def running_sum(df: DataFrame, order_col: str, value_cols: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Running sums of ``value_cols`` in ascending ``order_col`` order, excluding the current row.

    ``df`` must hold one row per distinct, non-null ``order_col`` value
    (aggregate first). Rows are placed in range buckets cut at approximate
    quantiles of the order column (a binary search per row), summed per bucket,
    and the bucket totals become broadcast offsets; the sums stay exact.
    Adds ``<value>_before`` columns.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(float(e) for e in df.approxQuantile(order_col, probs, 1.0 / buckets)))
    # The bucketizer needs one edge, also when there are no rows.
    splits = [float("-inf")] + (edges or [0.0]) + [float("inf")]
    keyed = Bucketizer(splits=splits, inputCol=order_col, outputCol="_b").transform(df)
    w = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_{c}_in") for c in value_cols])
    totals = keyed.groupBy("_b").agg(*[F.sum(c).alias(f"_{c}_bt") for c in value_cols])
    # One row per bucket: ordered in a single task, then broadcast.
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_{c}_bt").over(ordered), F.lit(0)).alias(f"_{c}_off")
                                    for c in value_cols])
    out = local.join(F.broadcast(offsets), "_b")
    return out.select(*df.columns, *[(F.col(f"_{c}_off") + F.col(f"_{c}_in")).alias(f"{c}_before")
                                     for c in value_cols])
