"""Binning and weight of evidence.

Bins are right-closed and numbered from 1; null gets bin 0. Edges are fitted
with one aggregate (or, for supervised merging, from per-value class counts
aggregated in Spark) and applied as a literal array, so applying them is a
narrow projection.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskframe.functions.expressions import bin_by_edges, safe_div
from riskframe.operators.quantiles import exact_quantiles
from riskframe.session import ship_package


def equal_width_edges(df: DataFrame, columns: Sequence[str], bins: int = 6) -> dict[str, list[float]]:
    """Inner edges ``min + k (max - min) / bins``, k = 1..bins-1; none for a constant column."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in columns]).first()
    out = {}
    for c in columns:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        if lo is None or hi is None or hi == lo:
            out[c] = []
        else:
            out[c] = [lo + k * (hi - lo) / bins for k in range(1, bins)]
    return out


def equal_frequency_edges(df: DataFrame, columns: Sequence[str], bins: int = 6) -> dict[str, list[float]]:
    """Exact interpolated quantiles at 1/bins .. (bins-1)/bins; repeated edges kept once."""
    probs = [k / bins for k in range(1, bins)]
    qs = exact_quantiles(df, columns, probs)
    return {c: sorted(set(qs[c] or [])) for c in columns}


def approx_frequency_edges(df: DataFrame, columns: Sequence[str], bins: int = 10,
                           rank_error: float = 0.001) -> dict[str, list[float]]:
    """Quantile edges from a mergeable sketch: each edge's rank is within ``rank_error * n``."""
    probs = [k / bins for k in range(1, bins)]
    accuracy = int(math.ceil(4.0 / rank_error))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]).first()
    return {c: sorted(set(row[c] or [])) for c in columns}


def apply_bins(df: DataFrame, edges: Mapping[str, Sequence[float]], suffix: str = "") -> DataFrame:
    """Replace (or, with a suffix, add) each column by its bin number."""
    return df.withColumns({f"{c}{suffix}": bin_by_edges(c, e) for c, e in edges.items()})


# ---------------------------------------------------------------------------
# Supervised merging (ChiMerge)


def chi_square(a: float, b: float, c: float, d: float) -> float:
    """Chi-square of the 2x2 table ((a, b), (c, d)); 0 when a margin is empty."""
    den = (a + b) * (c + d) * (a + c) * (b + d)
    if den == 0:
        return 0.0
    return (a * d - b * c) ** 2 * (a + b + c + d) / den


def chimerge(values: np.ndarray, neg: np.ndarray, pos: np.ndarray, threshold: float,
             max_intervals: int) -> list[tuple[float, int, int]]:
    """Merge ascending value counts into intervals; returns (upper, negatives, positives).

    First neighbours that both lack positives or both lack negatives merge.
    Then the leftmost lowest-scoring neighbour pair merges until at most
    ``max_intervals`` remain and every score reaches ``threshold``, or one
    interval is left. A heap with lazy deletion makes this O(k log k).
    """
    iv = []
    for v, n, p in zip(values.tolist(), neg.tolist(), pos.tolist()):
        if iv and ((iv[-1][2] == 0 and p == 0) or (iv[-1][1] == 0 and n == 0)):
            iv[-1] = [v, iv[-1][1] + n, iv[-1][2] + p]
        else:
            iv.append([v, n, p])
    size = len(iv)
    if size <= 1:
        return [tuple(x) for x in iv]
    nxt = list(range(1, size)) + [-1]
    prv = [-1] + list(range(size - 1))
    alive = [True] * size
    version = [0] * size
    heap = []

    def push(i):
        j = nxt[i]
        if j != -1:
            heapq.heappush(heap, (chi_square(iv[i][1], iv[i][2], iv[j][1], iv[j][2]), i, version[i], version[j]))

    for i in range(size - 1):
        push(i)
    count = size
    while count > 1 and heap:
        score, i, vi, vj = heap[0]
        j = nxt[i] if alive[i] else -1
        if not alive[i] or j == -1 or version[i] != vi or version[j] != vj:
            heapq.heappop(heap)
            continue
        if count <= max_intervals and score >= threshold:
            break
        heapq.heappop(heap)
        iv[i] = [iv[j][0], iv[i][1] + iv[j][1], iv[i][2] + iv[j][2]]
        alive[j] = False
        nxt[i] = nxt[j]
        if nxt[j] != -1:
            prv[nxt[j]] = i
        version[i] += 1
        count -= 1
        push(i)
        if prv[i] != -1:
            push(prv[i])
    return [tuple(iv[i]) for i in range(size) if alive[i]]


_INTERVALS = StructType([
    StructField("feature", StringType()), StructField("lower", DoubleType()), StructField("upper", DoubleType()),
    StructField("flag_0", LongType()), StructField("flag_1", LongType()),
])


def _merge_pure_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring values of one feature that all lack positives, or all lack negatives."""
    for pdf in batches:
        feature, n0, n1 = pdf["feature"], pdf["n0"], pdf["n1"]
        joins = feature.eq(feature.shift()) & ((n0.eq(0) & n0.shift().eq(0)) | (n1.eq(0) & n1.shift().eq(0)))
        run = (~joins).cumsum()
        yield pdf.groupby(run, sort=False).agg({"feature": "first", "v": "last", "n0": "sum", "n1": "sum"})


def chimerge_intervals(df: DataFrame, features: Sequence[str], label: str, threshold: float = 3.841,
                       max_intervals: int = 10) -> DataFrame:
    """Supervised intervals per feature: ``feature, lower (exclusive), upper (inclusive), flag_0, flag_1``.

    Spark counts classes per (feature, distinct value) and merges runs of
    single-class values within sorted ranges. What is left, one entry per
    change of class, is merged in one task per feature; the result is that of
    merging every value there. To merge a continuous feature of very many
    mixed values at a coarser resolution, round it before the call.
    """
    ship_package(df.sparkSession)
    long = df.select(F.col(label).cast("int").alias("_y"),
                     F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                         for f in features])).alias("_e"))
    counts = (long.select("_y", "_e.feature", "_e.v").filter(F.col("v").isNotNull() & F.col("_y").isin(0, 1))
              .groupBy("feature", "v").agg(F.count_if(F.col("_y") == 0).alias("n0"),
                                          F.count_if(F.col("_y") == 1).alias("n1")))
    runs = (counts.repartitionByRange("feature", "v").sortWithinPartitions("feature", "v")
            .mapInPandas(_merge_pure_runs, counts.schema))

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v", kind="stable")
        out = chimerge(pdf["v"].to_numpy(float), pdf["n0"].to_numpy(np.int64), pdf["n1"].to_numpy(np.int64),
                       threshold, max_intervals)
        uppers = [u for u, _, _ in out]
        return pd.DataFrame({
            "feature": pdf["feature"].iloc[0] if len(pdf) else None,
            "lower": [None] + uppers[:-1],
            "upper": uppers,
            "flag_0": [n for _, n, _ in out],
            "flag_1": [p for _, _, p in out],
        }, columns=["feature", "lower", "upper", "flag_0", "flag_1"])

    return runs.groupBy("feature").applyInPandas(merge, _INTERVALS)


def chimerge_edges(df: DataFrame, features: Sequence[str], label: str, threshold: float = 10.645,
                   max_intervals: int = 6) -> dict[str, list[float]]:
    """Inner edges (uppers of all intervals but the last); the outer edges are unbounded."""
    rows = chimerge_intervals(df, features, label, threshold, max_intervals).collect()
    uppers: dict[str, list[float]] = {f: [] for f in features}
    for r in rows:
        uppers[r["feature"]].append(r["upper"])
    return {f: sorted(u)[:-1] for f, u in uppers.items()}


# ---------------------------------------------------------------------------
# Weight of evidence


def woe_iv(binned: DataFrame, features: Sequence[str], label: str, floor: float = 0.5) -> DataFrame:
    """Per feature and bin: events, non-events, WOE and the feature's IV (repeated per bin).

    ``e = max(events, floor) / all events``, ``n`` likewise for non-events,
    ``woe = ln(e / n)``, ``iv = sum(woe * (e - n))``; all null when a class has no
    rows. The per-bin table is tiny;
    the per-feature totals are a window over it.
    """
    long = binned.select(F.col(label).cast("int").alias("_y"),
                         F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("bin"))
                                             for f in features])).alias("_e"))
    per_bin = (long.select("_y", "_e.feature", "_e.bin").groupBy("feature", "bin")
               .agg(F.count_if(F.col("_y") == 1).alias("events"), F.count_if(F.col("_y") == 0).alias("non_events")))
    by_feature = Window.partitionBy("feature")
    e = safe_div(F.greatest(F.col("events").cast("double"), F.lit(floor)), F.sum("events").over(by_feature))
    n = safe_div(F.greatest(F.col("non_events").cast("double"), F.lit(floor)), F.sum("non_events").over(by_feature))
    with_rates = per_bin.select("*", e.alias("_e"), n.alias("_n"))
    woe = F.log(F.try_divide(F.col("_e"), F.col("_n")))
    with_woe = with_rates.withColumn("woe", woe)
    iv = F.sum(F.col("woe") * (F.col("_e") - F.col("_n"))).over(by_feature)
    return with_woe.select("feature", "bin", "events", "non_events", "woe", iv.alias("iv"))


BIN_METHODS = ("equal_width", "equal_frequency", "chimerge")


def fit_bins(df: DataFrame, features: Sequence[str], label: str, method: str, bins: int = 6) -> dict[str, list[float]]:
    if method == "equal_width":
        return equal_width_edges(df, features, bins)
    if method == "equal_frequency":
        return equal_frequency_edges(df, features, bins)
    if method == "chimerge":
        return chimerge_edges(df, features, label, 10.645, bins)
    raise ValueError(f"unknown binning method {method}")


def best_bins(df: DataFrame, features: Sequence[str], label: str, bins: int = 6,
              methods: Sequence[str] = BIN_METHODS) -> dict[str, tuple[str, float, list[float]]]:
    """Per feature, the binning with the highest IV (ties in ``methods`` order).

    All methods' codes are scored in one WOE job.
    """
    fitted = {m: fit_bins(df, features, label, m, bins) for m in methods}
    codes = {f"{f}__{m}": bin_by_edges(f, fitted[m][f]) for m in methods for f in features}
    scored = woe_iv(df.select(label, *[v.alias(k) for k, v in codes.items()]), list(codes), label)
    ivs = {r["feature"]: r["iv"] for r in scored.select("feature", "iv").distinct().collect()}
    out = {}
    for f in features:
        best = None
        for m in methods:
            iv = ivs.get(f"{f}__{m}")
            iv = float("-inf") if iv is None or (isinstance(iv, float) and math.isnan(iv)) else iv
            if best is None or iv > best[1]:
                best = (m, iv, fitted[m][f])
        out[f] = best
    return out
