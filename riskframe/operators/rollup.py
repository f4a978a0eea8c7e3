"""Roll-ups of child tables to one row per entity (or entity and slice).

Every roll-up is a single ``groupBy(...).agg(...)``: slices and windows are
conditional aggregates (``f(when(pred, x))``) over one scan, so adding a slice
adds columns, not passes or shuffles. Partial aggregation runs before the
shuffle, which keeps a hot entity from flooding one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import column_group_quantiles


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zero_sum(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0)).cast("double")


# Statistic name -> aggregate over one measure. Nulls are ignored; an all-null
# sum is 0 and a sample deviation of fewer than two values is null.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "count": lambda x: F.count(x),
    "sum": _zero_sum,
    "mean": lambda x: F.avg(x),
    "median": lambda x: F.median(x),
    "min": lambda x: F.min(x),
    "max": lambda x: F.max(x),
    "std": lambda x: F.stddev_samp(x),
    "std_pop": lambda x: F.stddev_pop(x),
    "var": lambda x: F.var_samp(x),
    "nunique": lambda x: F.count_distinct(x),
}


def stat_columns(measures: Sequence[str] | Mapping[str, Column], stats: Sequence[str],
                 where: Column | None = None, name: Callable[[str, str], str] = lambda m, s: f"{m}_{s}",
                 custom: Mapping[str, Callable[[Column], Column]] | None = None) -> list[Column]:
    """Aggregate columns ``name(measure, stat)`` for every measure and statistic.

    ``measures`` is a list of column names or a mapping from name to
    expression; ``where`` restricts every aggregate to the rows of one slice;
    ``custom`` adds or overrides statistics (``Column -> Column``).
    """
    table = dict(STATISTICS)
    table.update(custom or {})
    items = measures.items() if isinstance(measures, Mapping) else [(m, F.col(m)) for m in measures]
    out = []
    for m, expr in items:
        x = expr if where is None else F.when(where, expr)
        for s in stats:
            out.append(table[s](x).alias(name(m, s)))
    return out


def group_medians(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  name: Callable[[str], str] = lambda m: f"{m}_median") -> DataFrame:
    """Exact median of each measure per group, null for a measure without values.

    The values of a group are listed column by column, so no row is copied per
    measure; :func:`riskframe.operators.quantiles.column_group_quantiles` never
    holds a hot group's values in one task.
    """
    q = column_group_quantiles(df, keys, measures, [0.5])
    # Adding 0.0 turns a listed -0.0 into 0.0.
    return q.select(*keys, *[(F.col("q")[i][0] + F.lit(0.0)).alias(name(m)) for i, m in enumerate(measures)])


def most_frequent(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  name: Callable[[str], str] = lambda c: c) -> DataFrame:
    """Most frequent non-null value of each text column per group (of equally frequent ones the greatest)."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).alias("_v")) for c in columns])).alias("_e")
    counts = (df.select(*keys, cells).select(*keys, "_e._c", "_e._v").filter(F.col("_v").isNotNull())
              .groupBy(*keys, "_c", "_v").agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys).agg(*[
        F.max_by("_v", F.when(F.col("_c") == c, F.struct("_n", "_v"))).alias(name(c)) for c in columns])


def sliced_profile(df: DataFrame, key: str, slices: Mapping[str, Column], measures: Sequence[str],
                   extra: Sequence[Column] = (), slice_col: str = "slice") -> DataFrame:
    """One row per entity and slice with rows in it: row count, six statistics per measure and ``extra`` aggregates.

    A row is copied into each slice whose condition it meets, so the plan has
    one set of aggregates however many slices there are, and an entity
    without rows in a slice has no statistics there.
    """
    names = F.array_compact(F.array(*[F.when(cond, F.lit(s)) for s, cond in slices.items()]))
    copies = df.withColumn(slice_col, F.explode(names))
    keys = [key, slice_col]
    out = copies.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        *stat_columns(measures, ["sum", "mean", "min", "max", "std"]), *extra)
    return out.join(group_medians(copies, keys, measures), keys, "left") if measures else out


def numeric_profile(df: DataFrame, key: str | Sequence[str], measures: Sequence[str],
                    stats: Sequence[str] = ("sum", "mean", "median", "min", "max", "std"),
                    count_col: tuple[str, str] | None = None) -> DataFrame:
    """Per-entity statistics of numeric measures, named ``<measure>_<stat>``.

    Medians come from :func:`group_medians` and are joined back on the key
    (one row per key on both sides); the other statistics are one partial
    aggregate.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    if count_col:
        aggs.append(F.count(count_col[0]).alias(count_col[1]))
    aggs += stat_columns(measures, [s for s in stats if s != "median"])
    out = df.groupBy(*keys).agg(*aggs)
    if "median" in stats:
        out = out.join(group_medians(df, keys, measures), keys, "left")
    order = list(keys)
    if count_col:
        order.append(count_col[1])
    order += [f"{m}_{s}" for m in measures for s in stats]
    return out.select(*order)


def fit_domain(df: DataFrame, columns: Sequence[str], trim: bool = False) -> dict[str, list]:
    """Distinct non-null values per column, sorted (one pass, aggregated per column)."""
    if not columns:
        return {}
    exprs = []
    for c in columns:
        x = F.trim(F.col(c)) if trim else F.col(c)
        exprs.append(F.array_sort(F.collect_set(x)).alias(c))
    row = df.agg(*exprs).first()
    return {c: list(row[c]) for c in columns}


def category_counts(df: DataFrame, key: str, domains: Mapping[str, Sequence],
                    name: Callable[[str, object], str] = lambda c, v: f"{c}_{v}_count") -> DataFrame:
    """Wide per-entity counts of each domain value; null for an entity with only nulls in the column."""
    aggs = []
    for c, values in domains.items():
        present = F.count(F.col(c)) > 0
        for v in values:
            aggs.append(F.when(present, F.count_if(F.col(c) == F.lit(v))).alias(name(c, v)))
    return df.groupBy(key).agg(*aggs)


def category_counts_long(df: DataFrame, key: str, domains: Mapping[str, Sequence],
                         column_col: str = "column_name", value_col: str = "value",
                         rows_col: str = "rows") -> DataFrame:
    """Long form of :func:`category_counts`: one row per entity, column and domain value."""
    entries = []
    aggs = []
    for ci, (c, values) in enumerate(domains.items()):
        present = F.count(F.col(c)) > 0
        for vi, v in enumerate(values):
            alias = f"_c{ci}_{vi}"
            aggs.append(F.when(present, F.count_if(F.col(c) == F.lit(v))).alias(alias))
            entries.append(F.struct(F.lit(c).alias(column_col), F.lit(v).cast("string").alias(value_col),
                                    F.col(alias).cast("long").alias(rows_col)))
    wide = df.groupBy(key).agg(*aggs)
    return wide.select(key, F.inline(F.array(*entries)))


def segment_counts(df: DataFrame, key: str, segment: str, values: Mapping[str, str]) -> DataFrame:
    """Rows per entity and segment value as columns; an absent segment stays null."""
    aggs = [F.nullif(F.count_if(F.col(segment) == F.lit(v)), F.lit(0)).alias(out) for out, v in values.items()]
    return df.groupBy(key).agg(*aggs)


def first_last(df: DataFrame, key: str, order: str, tiebreak: str, values: Mapping[str, str],
               first_prefix: str = "first_", last_prefix: str = "last_") -> DataFrame:
    """Values at each entity's earliest and latest ``order``; the smallest ``tiebreak`` wins at both ends."""
    row = F.struct(*[F.col(c).alias(n) for n, c in values.items()])
    first = F.min_by(row, F.struct(F.col(order), F.col(tiebreak)))
    last = F.max_by(row, F.struct(F.col(order), -F.col(tiebreak)))
    agg = df.groupBy(key).agg(first.alias("_f"), last.alias("_l"))
    cols = [key]
    for n in values:
        cols.append(F.col(f"_f.{n}").alias(f"{first_prefix}{n}"))
    for n in values:
        cols.append(F.col(f"_l.{n}").alias(f"{last_prefix}{n}"))
    return agg.select(*cols)


def flagged_recency(df: DataFrame, key: str, flag: str, days: str, latest: str = "latest_days",
                    earliest: str = "earliest_days") -> DataFrame:
    """Over rows with a non-zero flag: ``min(|days|)`` is the latest, ``max(|days|)`` the earliest; else 0."""
    sel = F.when(F.col(flag).isNotNull() & (F.col(flag) != 0), F.abs(F.col(days)))
    return df.groupBy(key).agg(
        F.coalesce(F.min(sel), F.lit(0)).alias(latest),
        F.coalesce(F.max(sel), F.lit(0)).alias(earliest),
    )


def nonzero_stats(measure: str, where: Column | None = None, prefix: str | None = None) -> list[Column]:
    """Count, max and min over non-null, non-zero values; all three null when there are none."""
    x = F.nullif(F.col(measure), F.lit(0))
    if where is not None:
        x = F.when(where, x)
    p = prefix or measure
    n = F.count(x)
    return [F.nullif(n, F.lit(0)).alias(f"{p}_count"), F.max(x).alias(f"{p}_max"), F.min(x).alias(f"{p}_min")]


def stack_slices(wide: DataFrame, keys: Sequence[str], slices: Mapping[str, Mapping[str, str]],
                 slice_col: str = "slice") -> DataFrame:
    """Turn per-slice column groups of a wide roll-up into one row per key and slice.

    ``slices`` maps slice name -> {output column: wide column}; every slice must
    list the same output columns.
    """
    entries = []
    for sname, mapping in slices.items():
        entries.append(F.struct(F.lit(sname).alias(slice_col),
                                *[F.col(src).alias(out) for out, src in mapping.items()]))
    return wide.select(*keys, F.inline(F.array(*entries)))
