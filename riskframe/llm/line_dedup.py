"""Removal of boilerplate lines by their frequency within a site.

For every host, the share of its different pages that contain a line is the
line's site-relative frequency. Lines above a given share are boilerplate
there and leave all pages of that host; the same line may stay elsewhere.
Copies and near copies of a page are one page, so a text does not become
boilerplate by being published often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.near_duplicates import near_duplicates
from riskframe.session import cut_lineage

#: Boilerplate of more bytes than this is joined by a shuffle in place of a broadcast.
BROADCAST_BYTES = 64 << 20


def boilerplate_lines(docs: DataFrame, *, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                      min_pages: int = 3) -> DataFrame:
    """(host, lines): hashes of the lines on more than ``ratio`` of the host's different pages.

    A group of near duplicates counts as one page with the lines of all its
    members, and so do all pages without words. A line must stand on at least
    ``min_pages`` pages to count as repeated; above that the ratio decides. A
    host has at most 1/``ratio`` times its mean lines a page in this table.
    """
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(host_col, F.lit("")).alias("host"), F.xxhash64(id_col, text_col).alias("page"), F.col(text_col).alias("t"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.lit(0))
    copies = near_duplicates(pages, id_col="page", text_col="t").select("page", group.alias("group")).where("group != page").distinct()
    hashes = F.transform(F.filter(F.split("t", "\n", -1), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line))
    pages = cut_lineage(pages.select("host", "page", F.array_distinct(hashes).alias("lines")).join(copies, "page", "left")
                        .select("host", F.coalesce("group", "page").alias("page"), "lines"))
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    on = (pages.select("host", "page", F.explode("lines").alias("line")).distinct()
          .groupBy("host", "line").agg(F.count("*").alias("on")).where(F.col("on") >= min_pages))
    often = on.join(totals, "host").where(F.col("on") > ratio * F.col("pages"))
    return often.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate_lines(docs: DataFrame, *, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                           min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines removed from the text, and ``n_lines`` and ``n_dropped`` added.

    Every row stays, repeated rows included; rows with a null host form one
    host. Null text stays null with 0 lines; blank lines are never removed.
    Other columns pass through; columns that already bear one of the two added
    names are replaced.
    """
    found = cut_lineage(boilerplate_lines(docs, id_col=id_col, host_col=host_col, text_col=text_col, ratio=ratio, min_pages=min_pages))
    size = found.agg(F.sum(8 * F.size("lines") + F.length("host"))).first()[0] or 0
    found = F.broadcast(found) if size <= BROADCAST_BYTES else found
    all_lines = F.split(text_col, "\n", -1)
    kept = F.filter("_all", lambda line: ~F.array_contains("_lines", F.xxhash64(line)))
    joined = (docs.withColumn("_host", F.coalesce(host_col, F.lit("")))
              .join(found.select(F.col("host").alias("_host"), F.col("lines").alias("_lines")), "_host", "left"))
    return (joined.withColumn("_all", all_lines)
            .withColumn("_kept", F.when(F.col("_lines").isNull(), F.col("_all")).otherwise(kept))
            .withColumn(text_col, F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")))
            .withColumn("n_lines", F.coalesce(F.size("_all"), F.lit(0)).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.coalesce(F.size("_kept"), F.lit(0)))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))
