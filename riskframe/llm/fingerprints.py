"""Quartile bucket digests: short locality-sensitive fingerprints of documents.

Every three neighbouring bytes are hashed to a bucket. A bucket's code says in
which quartile its count lies among the counts of the document, so the digest
depends on the shape of the text and little on its length, which is kept in a
first byte on a logarithmic scale. Digests are compared by a difference score:
buckets differ by 0, 1, 2 or 6 points, lengths by their distance, and the sum
is bounded, which gives a likeness from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.textbytes import blocks, utf8
from riskframe.session import ship_package

BUCKETS = 512
#: Points for buckets whose quartiles are 0, 1, 2 or 3 apart.
QUARTILE_POINTS = np.array([0, 1, 2, 6])
#: Points a bucket has on average between unrelated random digests; the difference is cut there.
BOUND = int(BUCKETS * 1.625)


def digests(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """One row of bytes per document: length byte, then four bucket codes a byte."""
    out = np.zeros((len(offsets) - 1, 1 + buckets // 4), np.uint8)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for first, end, part, at in blocks(data, offsets):
        n = end - first
        lengths = np.diff(at)
        out[first:end, 0] = np.rint(8 * np.log2(lengths + 1.0)).clip(0, 255)
        if len(part) < 3:
            continue
        x = part.astype(np.uint32)
        triple = x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)
        bucket = ((triple ^ (triple >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> shift).astype(np.int64)
        doc = np.repeat(np.arange(n), lengths)
        whole = doc[:-2] == doc[2:]
        counts = np.bincount((doc[:-2] * buckets + bucket)[whole], minlength=n * buckets).reshape(n, buckets)
        ranked = np.sort(counts, axis=1)
        code = sum((counts > ranked[:, [buckets * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
        out[first:end, 1:] = code[:, 0::4] | code[:, 1::4] << 2 | code[:, 2::4] << 4 | code[:, 3::4] << 6
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 - bounded difference of digests, row by row."""
    points = np.zeros(len(a), np.int64)
    for shift in (0, 2, 4, 6):
        apart = np.abs((a[:, 1:] >> shift & 3).astype(np.int8) - (b[:, 1:] >> shift & 3).astype(np.int8))
        points += QUARTILE_POINTS[apart].sum(axis=1)
    points += np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return 1 - np.minimum(points, BOUND) / BOUND


def hexed(digest: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in digest], pa.string())


def fingerprint(docs: DataFrame, text_cols: list[str], pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace each text column by its fingerprint in hexadecimal.

    ``pairs`` names further columns with the likeness of two of them. Null text
    counts as empty; equal texts have equal fingerprints. Other columns pass
    through; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    pairs = pairs or {}
    fields = [f"`{c}` {'string' if c in text_cols else t}" for c, t in docs.dtypes] + [f"`{c}` double" for c in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {c: digests(*utf8(batch.column(c))) for c in text_cols}
            columns = [hexed(made[c]) if c in made else batch.column(c) for c in batch.schema.names]
            scores = [pa.array(likeness(made[a], made[b]), pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays(columns + scores, batch.schema.names + list(pairs))

    return docs.mapInArrow(run, ", ".join(fields))


def with_next_text(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", out: str = "next_text",
                   partitions: int | None = None) -> DataFrame:
    """Add the text of the document that follows in descending id order; after the last comes the first.

    The ids are cut into ranges of about equal size and each range is ordered
    on its own. The range before gets a copy of the range's first document, so
    no task sees more than one range. Rows of one id follow each other by the
    hash of their text; null ids come last; null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Several ranges a task even out how many of them meet in one.
    n = partitions or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    low = docs.agg(F.min(id_col)).first()[0]
    key = F.coalesce(F.col(id_col), F.lit((low or 0) - 1))
    docs = docs.withColumn("_key", key)
    bounds = np.unique(docs.select("_key").approxQuantile("_key", [i / n for i in range(1, n)], 0.1 / n)) if n > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    # One first id a range: as many rows as partitions.
    firsts = sorted(docs.select("_key").groupBy(range_of("_key").alias("r")).agg(F.max("_key")).collect())
    docs = docs.withColumn("_range", range_of("_key")).withColumn("_copy", F.lit(False))
    if not firsts:
        return docs.withColumn(out, F.lit("")).drop("_key", "_range", "_copy")
    before = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    place: Column = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_key")]
    copies = docs.where(F.col("_key").isin(list(before))).withColumn("_range", place).withColumn("_copy", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_key"), F.xxhash64(text_col))
    return (docs.unionByName(copies).withColumn(out, F.lead(text_col).over(order)).where(~F.col("_copy"))
            .drop("_key", "_range", "_copy"))
