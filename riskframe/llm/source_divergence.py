"""Source divergence audit: which words a source uses more than its language does, and how far sources lie apart.

A word's share in a source is compared with its share in the whole language, or
in another source, by the triangular discrimination ``(p - q)² / (p + q)``. Shares
are whole billionths, so every result is exact.

Most words occur a few times, so they share few pairs of counts. All words of a
source with one pair (count in the source, count in the language) form a cell
that is evaluated once. Cells are ranked by value until the words in them make up
the wanted number; only the words of those cells are then sorted by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage, ship_package

#: Letters of lower-cased UTF-8 text: a to z and every byte outside ASCII.
WORD = re.compile(rb"[a-z\x80-\xff]+")
#: Different (source, word) pairs that a task counts before it hands them on.
HELD_WORDS = 1 << 20
SHARES = 1_000_000_000


def word_counts(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, word, n, docs): occurrences of each word and documents that hold it.

    Every group also has a row for the empty word, without occurrences. Null
    text, languages and sources count as empty ones.
    """
    ship_package(docs.sparkSession)

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in groups.items():
            words = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                 pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                 pa.array([holders[w] for w in words], pa.int64())], ["lang", "source", "word", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = {}, 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.large_binary())):
                counts, holders = groups.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                held -= len(counts)
                words = WORD.findall(text.as_py().lower())
                counts.update(words)
                holders.update(set(words))
                held += len(counts)
                if held > HELD_WORDS:
                    yield from rows(groups)
                    groups, held = {}, 0
        yield from rows(groups)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    parts = texts.mapInArrow(run, "lang string, source string, word string, n long, docs long")
    # One shuffle by language and word also serves whoever sums over the sources.
    return parts.repartition("lang", "word").groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: Column | str, words: Column | str) -> Column:
    """Billionths of ``total`` occurrences, smoothed as if each of ``words`` words occurred twice more; at least 1.

    Calculated as decimals, whose digits suffice for any count.
    """
    n = (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")
    whole = F.col(total).cast("decimal(19,0)") + 2 * F.col(words).cast("decimal(18,0)")
    top = (n + F.lit(2).cast("decimal(1,0)")) * F.lit(SHARES).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, whole)


def discrimination(p: str, q: str) -> Column:
    """floor((p - q)² / (p + q)) of two shares."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def leading_words(kept: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the ``top`` words of each group that lie furthest above their language.

    ``kept`` has a row for each group and word: ``n`` and ``lang_n``, the counts, and the totals behind their shares.
    """
    group = ["lang", "source"]
    cells = (kept.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("words"), *[F.first(c).alias(c) for c in ("total", "lang_total", "vocabulary")])
             .withColumns({"p": share("n", "total", "vocabulary"), "q": share("lang_n", "lang_total", "vocabulary")})
             .where("p > q").select(*group, "n", "lang_n", "words", discrimination("p", "q").alias("value")))
    # Cells of one value are one tier. Each has a word at least, so no tier after the first `top` counts.
    tiers = cells.groupBy(*group, "value").agg(F.sum("words").alias("words"))
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    tiers = tiers.withColumn("tier", F.row_number().over(best)).where(F.col("tier") <= top)
    tiers = tiers.withColumn("before", F.sum("words").over(best.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    wanted = cells.drop("words").join(tiers.where(F.col("before") < top).select(*group, "value"), [*group, "value"])
    return kept.join(wanted, [*group, "n", "lang_n"]).select(*group, F.col("word").alias("item"), "value")


def distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed discrimination of every two sources of a language.

    A word that neither source has adds the same amount each time, and one that
    only one of them has an amount that depends on its count there. So those
    are evaluated per count, and only words that both have per pair of counts.
    """
    zero = groups.withColumn("p0", share(F.lit(0), "total", "vocabulary")).where("vocabulary > 0")
    pairs = zero.select("lang", "source", "p0", "vocabulary").join(
        zero.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0")), "lang").where("source != item")
    neither = discrimination("p0", "q0")
    cells = (kept.groupBy("lang", "source", "n").agg(F.count("*").alias("words"), F.first("total").alias("total"),
                                                     F.first("vocabulary").alias("vocabulary"))
             .select("lang", "source", "words", share("n", "total", "vocabulary").alias("p")))
    one = cells.join(pairs, ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("words") * (discrimination("p", "q0") - neither)).alias("one"))
    shares = kept.select("lang", "source", "word", "p0", share("n", "total", "vocabulary").alias("p"))
    other = shares.select("lang", "word", F.col("source").alias("item"), F.col("p0").alias("q0"), F.col("p").alias("q"))
    both = shares.join(other, ["lang", "word"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(discrimination("p", "q") - discrimination("p", "q0") - discrimination("p0", "q") + neither).alias("both"))
    back = [F.col("source").alias("item"), F.col("item").alias("source")]
    parts = (pairs.select("lang", "source", "item", (F.col("vocabulary") * neither).alias("value"))
             .unionByName(one.withColumnRenamed("one", "value"))
             .unionByName(one.select("lang", *back, F.col("one").alias("value")))
             .unionByName(both.withColumnRenamed("both", "value"))
             .unionByName(both.select("lang", *back, F.col("both").alias("value"))))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 10,
          top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of a language and a source.

    Part ``term`` has up to ``top`` words whose share in the source is above that
    in the language, part ``pair`` the distance to every other source of the
    language, 0 if the language has no words. Only words in at least ``min_docs``
    documents of the language count. Null text, languages and sources count as
    empty; ties go in UTF-8 order. An empty table has no rows.
    """
    counted = word_counts(docs, text_col=text_col, lang_col=lang_col, source_col=source_col)
    same = Window.partitionBy("lang", "word")
    counted = cut_lineage(counted.withColumns({"lang_n": F.sum("n").over(same), "docs": F.sum("docs").over(same)})
                          .where((F.col("docs") >= min_docs) | (F.col("word") == "")).drop("docs"))
    kept = counted.where("word != ''")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (kept.select("lang", "word", "lang_n").distinct().groupBy("lang")
             .agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total")))
    groups = (counted.where("word = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "vocabulary", "lang_total"]))
    groups = cut_lineage(groups)
    p0 = groups.where("vocabulary > 0").withColumn("p0", share(F.lit(0), "total", "vocabulary"))
    kept = cut_lineage(kept.join(p0, ["lang", "source"]))
    names = groups.select("lang", "source")
    pairs = (names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(distances(kept, groups), ["lang", "source", "item"], "left").fillna(0, ["value"]))
    found = (leading_words(kept, top).withColumn("part", F.lit("term"))
             .unionByName(pairs.withColumn("part", F.lit("pair"))))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
