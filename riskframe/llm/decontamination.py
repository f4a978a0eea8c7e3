"""Benchmark decontamination as a prefix-filtered set join, in DataFrame functions only.

A benchmark item is cut into windows of consecutive words. A document can
only hold a window if it holds the window's rarest word, so rarity over the
whole corpus picks one prefix word per window, and only document words equal to
a prefix word become candidates. Position and length bounds discard windows
that would stick out of the document; what is left is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

#: Everything in ASCII but digits and letters ends a word.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A benchmark whose windows take more bytes than this is joined by a shuffle in place of a broadcast.
BROADCAST_BYTES = 64 << 20


def words(text: Column | str) -> Column:
    """Words in their own case; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(text, WORD_BREAKS, -1), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, *, item_col: str, text_col: str, window: int) -> DataFrame:
    """(window, size, items): every distinct word window of the benchmark, with the items that hold it."""
    items = benchmark.select(F.col(item_col).alias("item"), words(lower_ascii(F.col(text_col))).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("size", F.least(F.size("w"), F.lit(window)))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)))
    return (starts.select("item", F.slice("w", F.col("start"), F.col("size")).alias("window"), "size")
            .groupBy("window", "size").agg(F.collect_set("item").alias("items")))


def prefix_windows(docs: DataFrame, windows: DataFrame, *, text_col: str, small: bool) -> DataFrame:
    """Add each window's rarest word over all documents (``prefix``) and its place in the window (``at``)."""
    def hint(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    vocabulary = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    counts = (docs.select(F.explode(words(text_col)).alias("word")).select(F.lower("word").alias("word"))
              .join(hint(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    ranked = (windows.select("window", F.posexplode("window").alias("at", "word")).withColumn("word", F.lower("word"))
              .join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("best")))
    return (windows.join(ranked, "window").where(F.col("best.n") > 0)
            .select(F.array_join("window", " ").alias("window"), "size", "items",
                    F.col("best.word").alias("prefix"), F.col("best.at").alias("at")))


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside an occurring window, and the ``items`` hit.

    Items of fewer words than ``window`` are one window of their own; items
    without words match nothing. Rows with null ids and repeated rows each get
    their own result; null text has no words. An empty benchmark hits nothing.
    Only the named columns are read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t"))
    windows = cut_lineage(benchmark_windows(benchmark, item_col=item_col, text_col=item_text_col, window=window))
    size = windows.agg(F.sum(F.length(F.array_join("window", " ")) + 16 * F.size("items"))).first()[0] or 0
    small = size <= BROADCAST_BYTES
    prefixes = cut_lineage(prefix_windows(docs, windows, text_col="t", small=small))
    placed = (docs.select("id", F.xxhash64("t").alias("key"), words("t").alias("w"))
              .select("id", "key", "w", F.posexplode("w").alias("pos", "word")))
    first = F.col("pos") - F.col("at")
    hits = (placed.join(F.broadcast(prefixes) if small else prefixes, F.lower("word") == F.col("prefix"))
            .where((first >= 0) & (first + F.col("size") <= F.size("w")))
            .where(lower_ascii(F.array_join(F.slice("w", first + 1, F.col("size")), " ")) == F.col("window"))
            .select("id", "key", first.alias("first"), "size", "items"))
    spans = F.collect_set(F.struct("first", "size"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["first"] + s["size"] - 1)))
    found = hits.groupBy("id", "key").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                                          F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    rows = docs.select("id", F.xxhash64("t").alias("key"), F.size(words("t")).cast("long").alias("n_words")).alias("d")
    found = found.alias("f")
    return rows.join(found, F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.key") == F.col("f.key")), "left").select(
        F.col("d.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"))
