"""Missing-value treatments.

Column statistics (minimum, mean, median) are fitted with one aggregate job
and applied as literals. Per-entity statistics are a ``groupBy`` joined back
on the entity key, which lets adaptive execution split a hot entity's rows
(skew join) instead of sorting them all in one window task. Ordered fills are
windows partitioned by the entity, never table-wide.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskframe.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from riskframe.session import ship_package


def column_stats(df: DataFrame, columns: Sequence[str], exact_median: bool = True) -> dict[str, dict]:
    """Minimum, mean and median of each column over its non-null values.

    Minimum and mean are one aggregate job; the exact median comes from
    :func:`riskframe.operators.quantiles.exact_quantiles`, which never holds a
    whole column in one task.
    """
    if not columns:
        return {}
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean")]
        if not exact_median:
            aggs.append(F.percentile_approx(x, 0.5, 10000).alias(f"{c}__median"))
    row = df.agg(*aggs).first()
    medians = exact_quantiles(df, columns, [0.5]) if exact_median else {}
    out = {}
    for c in columns:
        med = (medians[c] or [None])[0] if exact_median else row[f"{c}__median"]
        out[c] = {"min": row[f"{c}__min"], "mean": row[f"{c}__mean"], "median": med}
    return out


def _fill(c: str, value) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(value).cast("double"))


def mean_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Each column with nulls replaced by its mean over ``df`` (0 if it has no values), as expressions; one aggregate job."""
    if not columns:
        return {}
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in columns]).first()
    return {c: _fill(c, mean or 0.0) for c, mean in zip(columns, means)}


def simple_fills(df: DataFrame, column: str) -> dict[str, Column]:
    """Zero, half-minimum, mean and exact-median fills of one column, as expressions."""
    st = column_stats(df, [column])[column]
    half_min = None if st["min"] is None else 0.5 * st["min"]
    return {
        "fill_zero": _fill(column, 0.0),
        "fill_half_min": _fill(column, half_min),
        "fill_mean": _fill(column, st["mean"]),
        "fill_median": _fill(column, st["median"]),
    }


def approx_median_fill(df: DataFrame, column: str, rank_error: float = 0.001) -> tuple[Column, float | None]:
    """Fill with an approximate median: a column value whose rank is within ``rank_error * n`` of n/2."""
    accuracy = int(np.ceil(4.0 / rank_error))
    q = df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias("q")).first()["q"]
    return _fill(column, q), q


def group_fills(df: DataFrame, column: str, group: str) -> DataFrame:
    """Add ``half_min``, ``group_mean`` and ``group_median``: the group's statistic, else the table mean."""
    x = F.col(column).cast("double")
    stats = df.groupBy(group).agg(F.min(x).alias("_gmin"), F.avg(x).alias("_gmean")).join(
        grouped_exact_quantiles(df, [group], column, [0.5]).select(group, F.col("q")[0].alias("_gmed")),
        group, "left")
    table_mean = df.agg(F.avg(x)).first()[0]
    m = F.lit(table_mean).cast("double")
    out = df.join(stats, group, "left")
    return out.select(
        *df.columns,
        F.coalesce(x, 0.5 * F.col("_gmin"), m).alias("half_min"),
        F.coalesce(x, F.col("_gmean"), m).alias("group_mean"),
        F.coalesce(x, F.col("_gmed"), m).alias("group_median"),
    )


#: An entity with more rows is cut into segments of about this many.
SEGMENT_ROWS = 1 << 20


def _nearest_known(df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add the row's position ``_p`` and the nearest known cells before (``_a``) and after (``_b``), itself included."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    placed = df.withColumn("_p", F.row_number().over(window).cast("long"))
    known = F.when(F.col(column).isNotNull(), F.struct(F.col(column).cast("double").alias("x"), F.col("_p").alias("p")))
    return placed.select("*", F.last(known, True).over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("_a"),
                         F.first(known, True).over(window.rowsBetween(0, Window.unboundedFollowing)).alias("_b"))


def _with_facts(df: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a small table of facts per key, null being a key like any other."""
    facts = F.broadcast(facts.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)}))
    return df.join(facts, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]).drop(*[f"_k{i}" for i in range(len(keys))])


def _nearest_known_in_segments(df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str],
                               segment_rows: int) -> DataFrame:
    """As :func:`_nearest_known`, with every entity cut into ranges of its order that different tasks work on.

    Each range reports its length and its outermost known cells; these few rows
    give every range what lies before and after it.
    """
    at = F.col(order_by[0]).cast("double")
    most = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    probs = [i / (most // segment_rows + 1) for i in range(1, most // segment_rows + 1)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(at, probs, 10000).alias("_edges"))
    # One row per large entity.
    cut = _with_facts(df, edges, keys).withColumn("_s", F.size(F.filter("_edges", lambda e: e < at))).drop("_edges")
    segment = [*keys, "_s"]
    local = _nearest_known(cut, column, segment, order_by)
    ends = local.groupBy(*segment).agg(F.count(F.lit(1)).alias("_n"), F.max_by("_a", "_p").alias("_last"), F.min_by("_b", "_p").alias("_first"))
    order = Window.partitionBy(*keys).orderBy("_s")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def moved(cell: Column, by: Column) -> Column:
        return F.when(cell.isNotNull(), F.struct(cell["x"].alias("x"), (cell["p"] + by).alias("p")))

    ends = ends.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ends = ends.select(*segment, "_off", moved(F.col("_last"), F.col("_off")).alias("_last"), moved(F.col("_first"), F.col("_off")).alias("_first"))
    ends = ends.select(*segment, "_off", F.last("_last", True).over(before).alias("_before"), F.first("_first", True).over(after).alias("_after"))
    joined = _with_facts(local, ends, segment)
    return joined.select(*df.columns, (F.col("_p") + F.col("_off")).alias("_p"),
                         F.coalesce(moved(F.col("_a"), F.col("_off")), "_before").alias("_a"),
                         F.coalesce(moved(F.col("_b"), F.col("_off")), "_after").alias("_b"))


def ordered_fills(df: DataFrame, column: str, partition_by: Sequence[str], order_by: Sequence[str],
                  segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``forward``, ``backward`` and ``interpolated`` fills along an ordered entity series.

    Interpolation is linear in row position within the entity; leading nulls
    stay null and trailing nulls take the last non-null value. An entity with
    more than ``segment_rows`` rows is filled by several tasks; its first order
    column must then be a number or a time without nulls.
    """
    keys = list(partition_by)
    # At most rows / segment_rows entities.
    large = df.groupBy(*keys).count().where(F.col("count") > segment_rows).select(*keys)
    found = large.collect()
    if found:
        hot = F.broadcast(df.sparkSession.createDataFrame(found, large.schema).alias("_l"))
        same = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_l.{k}")) for k in keys]
        small = _nearest_known(df.alias("_r").join(hot, same, "left_anti"), column, keys, order_by)
        staged = small.unionByName(_nearest_known_in_segments(
            df.alias("_r").join(hot, same, "left_semi"), column, keys, order_by, segment_rows))
    else:
        staged = _nearest_known(df, column, keys, order_by)
    a, b = F.col("_a"), F.col("_b")
    interp = (F.when(F.col(column).isNotNull(), F.col(column).cast("double"))
              .when(a.isNull() | b.isNull(), a["x"])
              .otherwise(a["x"] + (b["x"] - a["x"]) * (F.col("_p") - a["p"]) / F.nullif(b["p"] - a["p"], F.lit(0))))
    return staged.select(*df.columns, a["x"].alias("forward"), b["x"].alias("backward"), interp.alias("interpolated"))


def minmax_scale_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """``(x - min) / (max - min)`` per column over the whole table; a constant column gives 0."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
    return out


def _knn_values(dist: np.ndarray, values: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Inverse-distance weighted mean of the k nearest donors; ties go to the smaller key.

    ``dist`` is rows x donors; donors are sorted by key, so a stable sort on
    distance breaks ties by key.
    """
    order = np.argsort(dist, axis=1, kind="stable")[:, :k]
    d = np.take_along_axis(dist, order, axis=1)
    v = values[order]
    out = np.empty(d.shape[0])
    zero = d == 0
    has_zero = zero.any(axis=1)
    if has_zero.any():
        out[has_zero] = np.where(zero[has_zero], v[has_zero], 0).sum(axis=1) / zero[has_zero].sum(axis=1)
    rest = ~has_zero
    if rest.any():
        w = 1.0 / d[rest]
        out[rest] = (w * v[rest]).sum(axis=1) / w.sum(axis=1)
    return out


def knn_fill(df: DataFrame, key: str, targets: Sequence[str], predictors: Sequence[str], k: int = 6,
             donor_rows: int = 10000, block_rows: int = 2048, suffix: str = "") -> DataFrame:
    """Fill each target column from the k nearest donors on min-max scaled predictors.

    Donors for a column are its ``donor_rows`` non-null rows with the smallest
    keys: a bounded top-n per column (at most ``donor_rows`` x columns values),
    broadcast to every task. Rows are processed in Arrow batches and, inside a
    batch, in blocks of ``block_rows`` so the distance matrix stays small.
    Observed values are left untouched and results are in original units.
    """
    spark = df.sparkSession
    ship_package(spark)
    scaled = minmax_scale_exprs(df, predictors)
    feats = df.select(key, *[F.col(t).cast("double").alias(t) for t in targets],
                      *[scaled[p].alias(f"_x{i}") for i, p in enumerate(predictors)])
    donors = {}
    for t in targets:
        pdf = (feats.filter(F.col(t).isNotNull()).orderBy(key).limit(donor_rows)
               .select(key, t, *[f"_x{i}" for i in range(len(predictors))]).toPandas())
        donors[t] = (pdf[[f"_x{i}" for i in range(len(predictors))]].to_numpy(dtype=float),
                     pdf[t].to_numpy(dtype=float), pdf[key].to_numpy())
    shared = spark.sparkContext.broadcast(donors)
    xcols = [f"_x{i}" for i in range(len(predictors))]
    out_schema = StructType([f for f in feats.schema.fields if f.name in [key]]
                            + [StructField(f"{t}{suffix}", DoubleType(), True) for t in targets])

    def fill(batches):
        table = shared.value
        for pdf in batches:
            x = pdf[xcols].to_numpy(dtype=float)
            res = pd.DataFrame({key: pdf[key]})
            for t in targets:
                vals = pdf[t].to_numpy(dtype=float).copy()
                miss = np.isnan(vals)
                dx, dv, dk = table[t]
                if miss.any() and len(dv):
                    idx = np.flatnonzero(miss)
                    for s in range(0, len(idx), block_rows):
                        part = idx[s:s + block_rows]
                        # One predictor at a time: memory is rows x donors, whatever the number of predictors.
                        dist = np.zeros((len(part), len(dx)))
                        for column in range(dx.shape[1]):
                            diff = np.subtract.outer(x[part, column], dx[:, column])
                            dist += np.multiply(diff, diff, out=diff)
                        np.sqrt(dist, out=dist)
                        vals[part] = _knn_values(dist, dv, dk, min(k, len(dv)))
                res[f"{t}{suffix}"] = vals
            yield res

    return feats.mapInPandas(fill, out_schema)


def similar_rows_fill(df: DataFrame, targets: Sequence[str], predictors: Sequence[str], k: int = 6,
                      block_rows: int = 1024, suffix: str = "") -> DataFrame:
    """Fill each target from the k nearest rows among those next to the row in predictor order.

    Rows are sorted by their scaled predictors and searched in Arrow batches:
    every row with a value can be a neighbour, and memory is bounded by the
    batch size. A table of one batch gives the exact nearest rows; across
    batches the search is approximate. Without a value in its batch a row
    keeps its null.
    """
    ship_package(df.sparkSession)
    scaled = minmax_scale_exprs(df, predictors)
    xcols = [f"_x{i}" for i in range(len(predictors))]
    order = [F.round(sum(F.col(x) for x in xcols), 1), *xcols, F.xxhash64(*df.columns)]
    placed = df.withColumns({x: scaled[p] for x, p in zip(xcols, predictors)}).withColumns(
        {f"{t}{suffix}": F.col(t).cast("double") for t in targets})
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def fill(batches):
        for pdf in batches:
            x = pdf[xcols].to_numpy(dtype=float)
            norms = (x * x).sum(axis=1)
            for t in targets:
                values = pdf[f"{t}{suffix}"].to_numpy(dtype=float).copy()
                missing, known = np.flatnonzero(np.isnan(values)), np.flatnonzero(~np.isnan(values))
                for s in range(0, len(missing) if len(known) else 0, block_rows):
                    part = missing[s:s + block_rows]
                    squares = norms[part, None] + norms[known] - 2 * (x[part] @ x[known].T)
                    # Rounding leaves equal rows a tiny distance apart.
                    dist = np.sqrt(np.where(squares < 1e-12, 0.0, squares))
                    values[part] = _knn_values(dist, values[known], known, min(k, len(known)))
                pdf[f"{t}{suffix}"] = values
            yield pdf

    return placed.mapInPandas(fill, placed.schema).drop(*xcols)


def kmeans_clusters(df: DataFrame, predictors: Sequence[str], k: int = 6, seed: int = 1,
                    cluster_col: str = "cluster", max_iter: int = 100) -> DataFrame:
    """Assign each row to one of k clusters by seeded k-means on unscaled predictors.

    Iterated until centres stop moving, so every row sits in the cluster with
    the nearest centre and each centre is the mean of its members.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(predictors), outputCol="_kv", handleInvalid="keep")
    data = vec.transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="_kv", predictionCol=cluster_col, maxIter=max_iter,
                   tol=0.0).fit(data)
    return model.transform(data).drop("_kv").withColumn(cluster_col, F.col(cluster_col).cast("int"))


def kmeans_fill(df: DataFrame, targets: Sequence[str], predictors: Sequence[str], k: int = 6, seed: int = 1,
                cluster_col: str = "cluster", suffix: str = "") -> DataFrame:
    """A null becomes the mean of the column in the row's cluster (null if the cluster has none)."""
    clustered = kmeans_clusters(df, predictors, k, seed, cluster_col)
    means = clustered.groupBy(cluster_col).agg(*[F.avg(F.col(t).cast("double")).alias(f"_m_{t}") for t in targets])
    # One row per cluster: at most k rows, broadcast.
    joined = clustered.join(F.broadcast(means), cluster_col, "left")
    keep = [c for c in clustered.columns if suffix or c not in targets]
    return joined.select(*keep, *[F.coalesce(F.col(t).cast("double"), F.col(f"_m_{t}")).alias(f"{t}{suffix}")
                                  for t in targets])
