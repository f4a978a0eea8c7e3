"""Jobs over the tables of a dataset folder, one function of (spark, dataset_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (decontamination, exact_search, fingerprints, html_text, languages, line_dedup, near_duplicates, packing,
                           quality, source_divergence, suffix_dedup, toxicity, whitening)
from riskframe.sources.tables import read_table


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    docs = fingerprints.with_next_text(docs)
    half = F.expr("cast(length(text) div 2 as int)")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.col("text").alias("fingerprint"),
                       edited.alias("edited_fingerprint"), "next_text")
    docs = docs.withColumn("edited_sha256", F.sha2("edited_fingerprint", 256))
    made = fingerprints.fingerprint(docs, ["fingerprint", "edited_fingerprint", "next_text"], {
        "near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "next_text")})
    return made.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def site_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that repeat over the pages of their source."""
    kept = line_dedup.drop_boilerplate_lines(read_table(spark, base, "documents"))
    return kept.select("doc_id", "text", "n_lines", "n_dropped")


def is_contaminated() -> Column:
    """At least a twentieth of the words, and at least one, lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    found = decontamination.contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def repeated_strings_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes from earlier documents."""
    kept = suffix_dedup.remove_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fold(parts: int) -> Column:
    """Stable part of a document, from 0 on, that decides what a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.Model:
    """Markers learned from two thirds of the labelled documents."""
    labels = read_table(spark, base, "labels").where(fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(docs, labels)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a score of 0.7 or more is predicted toxic."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, base))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from trusted and unlabelled ones; 0.7 or more is predicted good."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    trusted = read_table(spark, base, "labels").where((fold(4) != 2) & (F.col("quality") == 1)).select("doc_id")
    scored = quality.score(docs, quality.fit(docs.where(fold(4) != 2), trusted))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, base, "documents")
    model = languages.fit(docs.where(fold(3) != 1))
    found = languages.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_text(read_table(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_word_audit(spark: SparkSession, base: str) -> DataFrame:
    """Words that a source uses more than its language does, and the distances between the sources of a language."""
    return source_divergence.audit(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten embeddings with the largest inner product, for every hundredth embedding."""
    rows = read_table(spark, base, "embeddings")
    return exact_search.top_k(rows, rows.where("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the eight leading components, each with unit deviation, and how well that worked."""
    rows, how = read_table(spark, base, "embeddings"), {"scale": 1024, "offset": 100_000}
    model = whitening.fit(rows, **how)
    error = whitening.identity_error(rows, model, **how)
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    made = whitening.whiten(rows, model, **how).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return made.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))
