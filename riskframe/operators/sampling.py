"""Seeded sampling and splitting with exact counts.

All choices come from :func:`seeded_positions`, so the same seed and input
give the same result whatever the row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import seeded_hash
from riskframe.operators.ordering import seeded_positions


def shuffle_rows(df: DataFrame, seed: int, order_cols: Sequence[str] | None = None,
                 position_col: str = "position") -> DataFrame:
    """A seeded permutation: every row gets a distinct position 1..n."""
    return seeded_positions(df, seed, order_cols, position_col=position_col)


def train_test_split(df: DataFrame, seed: int, test_share: float = 0.1, side_col: str = "side",
                     order_cols: Sequence[str] | None = None) -> DataFrame:
    """Unstratified split: ``ceil(test_share * n)`` rows get side 'test', the rest 'train'."""
    placed = seeded_positions(df, seed, order_cols, position_col="_pos", total_col="_n")
    cut = F.ceil(F.col("_n") * F.lit(test_share) - F.lit(1e-9))
    return placed.withColumn(side_col, F.when(F.col("_pos") <= cut, "test").otherwise("train")).drop("_pos", "_n")


def split_parties_by_rows(df: DataFrame, seed: int, test_share: float = 0.1, host_rows: int = 20000,
                          party_col: str = "party", order_cols: Sequence[str] | None = None) -> DataFrame:
    """Test gets ``ceil(test_share * n)`` rows, host the next ``host_rows`` (or all left), guest the rest."""
    placed = seeded_positions(df, seed, order_cols, position_col="_pos", total_col="_n")
    cut = F.ceil(F.col("_n") * F.lit(test_share) - F.lit(1e-9))
    party = (F.when(F.col("_pos") <= cut, "test")
             .when(F.col("_pos") <= cut + F.lit(host_rows), "host")
             .otherwise("guest"))
    return placed.withColumn(party_col, party).drop("_pos", "_n")


def undersample_majority(df: DataFrame, label: str, seed: int, ratio: float = 1.5,
                         order_cols: Sequence[str] | None = None) -> DataFrame:
    """All positives plus ``min(int(ratio * positives), negatives)`` seeded negatives."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p")).first()
    keep = int(math.floor(ratio * counts["p"] + 1e-9))
    positives = df.filter(F.col(label) == 1)
    negatives = seeded_positions(df.filter(F.col(label) == 0), seed, order_cols, position_col="_pos")
    return positives.unionByName(negatives.filter(F.col("_pos") <= keep).drop("_pos"))


def bounded_sample(df: DataFrame, n: int, seed: int, order_cols: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` seeded rows; copies of a row are separate rows.

    A top-n by seeded hash: each task keeps its n best rows and one task merges
    them, so the work is bounded by ``n`` times the task count.
    """
    cols = list(order_cols or df.columns)
    ranked = df.withColumn("_h", seeded_hash(seed, cols))
    return ranked.orderBy("_h", *cols).limit(n).drop("_h")


def kfold_assign(df: DataFrame, k: int, seed: int, fold_col: str = "fold",
                 order_cols: Sequence[str] | None = None) -> DataFrame:
    """Folds 0..k-1 of sizes differing by at most one: position modulo k."""
    placed = seeded_positions(df, seed, order_cols, position_col="_pos")
    return placed.withColumn(fold_col, F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_pos")
