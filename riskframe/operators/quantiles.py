"""Exact quantiles without holding a whole column or a hot group in one task.

An exact percentile aggregate keeps every distinct value of its group in one
buffer. That suits small groups; a group with more than ``small_group`` values
is searched instead:

1. its rows are counted per distinct value, so ties cost one entry;
2. a mergeable sketch brackets the wanted ranks of each probability;
3. the entries below each bracket are summed, and only those inside it (and
   the nearest one on either side) are listed, from which the exact order
   statistics are read.

Both ways return the linearly interpolated quantile, to the last bit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_SMALL = 1 << 20
#: Rows of a group whose values are listed column by column.
LISTED_ROWS = 1 << 17
BRACKET_VALUES = 1 << 17
MIN_ACCURACY = 10000


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    small_group: int = GROUP_SMALL) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles of each column at ``probs``; None for a column with no values."""
    columns = list(columns)
    if not columns:
        return {}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                                for c in columns])).alias("_e")
    long = df.select(cells).select("_e.feature", "_e.x")
    rows = grouped_exact_quantiles(long, ["feature"], "x", probs, small_group=small_group).collect()
    found = {r["feature"]: list(r["q"]) for r in rows}
    return {c: found.get(c) for c in columns}


def grouped_exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                            output: str = "q", small_group: int = GROUP_SMALL) -> DataFrame:
    """Per group, the linearly interpolated quantiles of ``value`` at ``probs`` (an array column).

    Groups are counted with partial aggregation and the large ones, at most
    rows / ``small_group`` of them, are fetched; when there are none, one exact
    aggregate is all that runs. Groups with no non-null value are absent.
    """
    keys, probs = list(keys), [float(p) for p in probs]
    rows = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(
        F.col("_x").isNotNull() & ~F.isnan("_x"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.filter(F.col("_rows") > small_group).collect()
    exact = F.percentile("_x", F.lit(probs)).alias(output)
    if not found:
        return rows.groupBy(*keys).agg(exact)
    large_keys = F.broadcast(df.sparkSession.createDataFrame(found, counts.schema))
    same = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_l.{k}")) for k in keys]
    small = rows.alias("_s").join(large_keys.alias("_l"), same, "left_anti").groupBy(*keys).agg(exact)
    large = rows.alias("_s").join(large_keys.alias("_l"), same).select("_s.*", "_l._rows")
    return small.unionByName(_large_group_quantiles(large, keys, probs, output, max(r["_rows"] for r in found)))


def _at_rank(values: Column, p: float) -> Column:
    """The interpolated value at rank ``(n - 1) * p`` of a sorted array."""
    rank = (F.size(values) - 1) * F.lit(float(p))
    low, high = F.floor(rank).cast("int"), F.ceil(rank).cast("int")
    a, b = F.get(values, low), F.get(values, high)
    return F.when(a == b, a).otherwise((high - rank) * a + (rank - low) * b)


def column_group_quantiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str], probs: Sequence[float],
                           output: str = "q", small_group: int = LISTED_ROWS) -> DataFrame:
    """Per group, an array with the interpolated quantiles (an array, or null without values) of each column.

    As :func:`grouped_exact_quantiles`, but the values of small groups are
    listed and sorted; only the rows of large groups are copied once per column.
    """
    keys = list(keys)
    rows = df.select(*keys, *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns])
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.filter(F.col("_rows") > small_group).collect()

    def listed(part: DataFrame) -> DataFrame:
        lists = part.groupBy(*keys).agg(F.array(*[F.sort_array(F.collect_list(c)) for c in columns]).alias(output))
        return lists.withColumn(output, F.transform(output, lambda v: F.when(F.size(v) > 0, F.array(*[_at_rank(v, p) for p in probs]))))

    if not found:
        return listed(rows)
    large_keys = F.broadcast(df.sparkSession.createDataFrame(found, counts.schema))
    same = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_l.{k}")) for k in keys]
    small = listed(rows.alias("_s").join(large_keys.alias("_l"), same, "left_anti"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).alias("_v")) for c in columns]))
    long = rows.alias("_s").join(large_keys.alias("_l"), same, "left_semi").select(*keys, cells)
    large = grouped_exact_quantiles(long, [*keys, "_c"], "_v", probs, small_group=small_group)
    return small.unionByName(large.groupBy(*keys).agg(F.array(*[F.max(F.when(F.col("_c") == c, F.col("q"))) for c in columns]).alias(output)))


def _large_group_quantiles(rows: DataFrame, keys: list[str], probs: list[float], output: str,
                           most: int) -> DataFrame:
    """Quantiles of groups too large for one buffer; ``most`` is the size of the largest."""
    accuracy = max(MIN_ACCURACY, math.ceil(4 * most / BRACKET_VALUES))
    delta = 2.0 / accuracy
    edges = [e for p in probs for e in (max(0.0, p - delta), min(1.0, p + delta))]
    # One row per large group.
    brackets = rows.groupBy(*keys).agg(F.percentile_approx("_x", edges, accuracy).alias("_b"))
    values = rows.groupBy(*keys, "_rows", "_x").agg(F.count(F.lit(1)).alias("_n"))
    same = [F.col(f"_v.{k}").eqNullSafe(F.col(f"_k.{k}")) for k in keys]
    joined = values.alias("_v").join(F.broadcast(brackets.alias("_k")), same).select("_v.*", "_k._b")
    entry = F.struct("_x", "_n")
    aggs = []
    for i in range(len(probs)):
        below, above = F.col("_x") < F.col("_b")[2 * i], F.col("_x") > F.col("_b")[2 * i + 1]
        aggs += [F.coalesce(F.sum(F.when(below, F.col("_n"))), F.lit(0)).alias(f"_below{i}"),
                 F.max(F.when(below, entry)).alias(f"_before{i}"), F.min(F.when(above, entry)).alias(f"_after{i}"),
                 F.array_sort(F.collect_list(F.when(~below & ~above, entry))).alias(f"_inside{i}")]
    found = joined.groupBy(*keys, "_rows").agg(*aggs)
    return found.select(*keys, F.array(*[_interpolated(i, p) for i, p in enumerate(probs)]).alias(output))


def _interpolated(i: int, p: float) -> Column:
    """The value at rank ``(rows - 1) * p`` of the listed (value, count) entries of bracket ``i``."""
    before = F.col(f"_before{i}")
    entries = F.array_compact(F.concat(F.array(before), F.col(f"_inside{i}"), F.array(F.col(f"_after{i}"))))
    start = F.col(f"_below{i}") - F.coalesce(before["_n"], F.lit(0))
    rank = (F.col("_rows") - 1) * F.lit(p)
    low, high = F.floor(rank), F.ceil(rank)

    def step(seen: Column, e: Column) -> Column:
        end = seen["end"] + e["_n"]
        return F.struct(end.alias("end"),
                        F.when((seen["end"] <= low) & (low < end), e["_x"]).otherwise(seen["a"]).alias("a"),
                        F.when((seen["end"] <= high) & (high < end), e["_x"]).otherwise(seen["b"]).alias("b"))

    none = F.lit(None).cast("double")
    got = F.aggregate(entries, F.struct(start.alias("end"), none.alias("a"), none.alias("b")), step)
    value = F.when(got["a"] == got["b"], got["a"]).otherwise((high - rank) * got["a"] + (rank - low) * got["b"])
    return F.coalesce(value, F.raise_error(F.lit("a quantile bracket missed its ranks")).cast("double"))
