"""Exact search for the rows with the largest inner product, by KD-trees.

Every task cuts its rows into shards and builds a KD-tree over each: median
splits along the widest dimension and a tight bounding box per leaf. No row of
a box can score more with a query than the box's best corner, so a query visits
leaves in the order of that bound and stops where the bound falls below the
score of its k-th best row so far. That score is carried from shard to shard,
and from a first search over the queries themselves to the search over all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.vectors import MATRIX_ENTRIES, matrices, width
from riskframe.session import checkpoint_root, ship_package

LEAF_ROWS = 512
#: Queries that a task searches for at once.
QUERY_ROWS = 2048
#: Bytes of query vectors sent to the tasks at once; more queries take more passes over the rows.
BLOCK_BYTES = 64 << 20
LOWEST = -(1 << 62)


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(x * scale)


class Tree:
    """A KD-tree with its rows in leaf order."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, leaf_rows: int = LEAF_ROWS):
        parts, order = [np.arange(len(x))], []
        while parts:
            rows = parts.pop()
            if len(rows) <= leaf_rows:
                order.append(rows)
                continue
            dimension = np.argmax(np.ptp(x[rows], axis=0))
            half = len(rows) // 2
            rows = rows[np.argpartition(x[rows, dimension], half)]
            parts += [rows[half:], rows[:half]]
        rows = np.concatenate(order)
        self.ids, self.x = ids[rows], x[rows]
        self.ends = np.cumsum([0] + [len(rows) for rows in order])
        self.low = np.minimum.reduceat(self.x, self.ends[:-1])
        self.high = np.maximum.reduceat(self.x, self.ends[:-1])

    def bounds(self, q: np.ndarray) -> np.ndarray:
        """The best score that each query can reach in each leaf's box."""
        return np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T


class Best:
    """The k best rows of each query so far: scores descending, ids ascending among equal ones."""

    def __init__(self, least: np.ndarray, k: int):
        self.k = k
        self.least = least.copy()
        self.scores = np.full((len(least), k), LOWEST)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer found rows (three arrays of one length) to their queries."""
        touched, at = np.unique(queries, return_inverse=True)
        owner = np.concatenate([at, np.repeat(np.arange(len(touched)), self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, owner))
        firsts = np.searchsorted(owner[order], np.arange(len(touched)))
        best = order[firsts[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]
        self.least[touched] = np.maximum(self.least[touched], self.scores[touched, -1])


def search(tree: Tree, q: np.ndarray, own: np.ndarray, best: Best, first: int) -> None:
    """Best-first search for queries ``first`` onwards of ``best``; a row with a query's own id isn't found."""
    bounds = tree.bounds(q)
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(q))
    for step in range(order.shape[1]):
        leaf = order[active, step]
        open_ = bounds[active, leaf] >= best.least[first + active]
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            return
        by_leaf = np.argsort(leaf, kind="stable")
        found = []
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            queries, at = active[group], leaf[group[0]]
            rows = slice(tree.ends[at], tree.ends[at + 1])
            scores = (q[queries] @ tree.x[rows].T).astype(np.int64)
            scores[own[queries][:, None] == tree.ids[rows]] = LOWEST
            least = np.maximum(best.least[first + queries], LOWEST + 1)
            if scores.shape[1] > best.k:
                least = np.maximum(least, np.partition(scores, -best.k, axis=1)[:, -best.k])
            query, row = np.nonzero(scores >= least[:, None])
            found.append((first + queries[query], scores[query, row], tree.ids[rows][row]))
        best.add(*(np.concatenate(part) for part in zip(*found)))


def _search_rows(rows: DataFrame, block, size: int, k: int, scale: int) -> DataFrame:
    """(query, query_id, id, score, rank): the k best rows of each query of the block, all tasks together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, q, least = block.value
        best, held, count = Best(least, k), [], 0

        def shard() -> None:
            x = np.concatenate([x for _, x in held])
            # Doubles hold whole numbers up to 2 ** 53; larger products are summed as integers.
            exact = size * np.abs(x).max() * np.abs(q).max(initial=1) < 2.0 ** 53
            kind = np.float64 if exact else np.int64
            tree = Tree(np.concatenate([i for i, _ in held]), x.astype(kind))
            for first in range(0, len(q), QUERY_ROWS):
                part = slice(first, first + QUERY_ROWS)
                search(tree, q[part].astype(kind), own[part], best, first)

        for ids, x in matrices(batches, size):
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            held.append((ids.filter(pa.array(known)).cast(pa.int64()).to_numpy(), whole_numbers(x[known], scale)))
            count += known.sum()
            if count * size >= MATRIX_ENTRIES:
                shard()
                held, count = [], 0
        if count:
            shard()
        query, at = np.nonzero(best.scores > LOWEST)
        for first in range(0, len(query), 1 << 16):
            part = (query[first:first + (1 << 16)], at[first:first + (1 << 16)])
            columns = [part[0], own[part[0]], best.ids[part], best.scores[part]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "query_id", "id", "score"])

    found = rows.mapInArrow(run, "query long, query_id long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k)


def top_k(rows: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(query_id, rank, id, score): the k rows with the largest inner product with each query row.

    Vectors are rounded down to multiples of ``1 / scale`` and scores are exact
    whole numbers. Ties go to the smaller id, and rows with the query's own id
    are left out. Fewer than k other rows are all returned. Null ids, null
    vectors, vectors with null or non-finite numbers and vectors of another
    length than most take no part. A repeated query row gets its own results.

    Queries are sent to the tasks in blocks of about ``block_bytes``; the rows are
    read once for each block and never shuffled.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows, queries = rows.select(id_col, vector_col), queries.select(id_col, vector_col).where(F.col(id_col).isNotNull())
    size = width(rows, vector_col)
    parts = max(1, -(-queries.count() * max(size, 1) * 8 // block_bytes))
    folder = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    kind = rows.schema[id_col].dataType.simpleString()
    for part in range(parts):
        mine = queries.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) == part)
        held = list(matrices(mine.toArrow().to_batches(), size)) if size else []
        own = np.concatenate([np.zeros(0, np.int64), *(ids.cast(pa.int64()).to_numpy() for ids, _ in held)])
        q = np.concatenate([np.zeros((0, size)), *(whole_numbers(x, scale) for _, x in held)])
        block = spark.sparkContext.broadcast((own, q, np.full(len(q), LOWEST)))
        # The k-th best of the queries alone is a lower bound for all rows.
        least = np.full(len(q), LOWEST)
        for r in _search_rows(mine, block, size, k, scale).where(F.col("rank") == k).collect():
            least[r["query"]] = r["score"]
        block.unpersist()
        block = spark.sparkContext.broadcast((own, q, least))
        found = _search_rows(rows, block, size, k, scale)
        (found.select(F.col("query_id").cast(kind), "rank", F.col("id").cast(kind).alias(id_col), "score")
         .write.mode("append").parquet(folder))
        block.unpersist()
    return spark.read.parquet(folder)
