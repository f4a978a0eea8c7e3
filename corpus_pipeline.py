"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage gets the documents that the one
before it kept, and its result is written as Parquet and read again, so a
lost executor costs at most one stage's running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, line_dedup, near_duplicates, packing, queries, toxicity
from riskframe.session import checkpoint_root, cut_lineage
from riskframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a toxicity below 0.7."""
    model = queries.toxicity_model(spark, docs.select("doc_id", "text"), base)
    return toxicity.score(docs, model, out="_toxicity").where("_toxicity < 0.7").select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that repeat over the pages of their source."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of its own for every row; of rows with equal id and text one stays.

    That is the id where only one row has it. Rows with a null or repeated id
    get a larger number from id and text, so decisions about one of them leave
    the others alone.
    """
    shared = cut_lineage(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id")))
    if shared.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.col("doc_id").isNull()), 2) + F.lit(1 << 62)
    several = docs.join(shared, same, "left_semi").withColumn("_row", own).dropDuplicates(["_row"])
    return docs.join(shared, same, "left_anti").withColumn("_row", F.col("doc_id")).unionByName(several)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    rows = with_row_keys(docs)
    groups = near_duplicates.near_duplicates(rows, id_col="_row")
    return rows.join(groups.where(~F.col("kept")).select("_row"), "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without notable overlap with the benchmark."""
    rows = with_row_keys(docs)
    found = decontamination.contamination(rows, read_table(spark, base, "benchmark"), id_col="_row")
    return rows.join(found.where(queries.is_contaminated()).select("_row"), "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents in sequences of 1024."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
