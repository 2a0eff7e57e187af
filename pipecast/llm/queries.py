"""The text operations applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole Parquet tables there and returns
one row per document, page or piece: ids, digests of the output and its measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm import alignment, decontamination, divergence, licenses, near_duplicates, packing, quality, repeats, toxicity, wrappers


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with a score of how sure the best notice is."""
    found = licenses.scan_licences(read(spark, data_dir, "documents").select("doc_id", "text"))
    start, bases = F.col("phrases.start"), F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).cast("long").alias("first_word"), F.array_max(start).cast("long").alias("last_word"),
        _joined(bases).alias("base_labels"), _joined(F.concat(bases, F.col("notices.label"))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.certainty"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.6).otherwise(0.0)).alias("score"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, in windows of 13 words."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_words(docs, read(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document by both views and together."""
    scored = quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", "text_score", "page_score", "score", "keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels, by a hash of doc_id, is never learnt from."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = wrappers.extract_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that earlier documents hold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups of every document under two tokenizers, and how usual their links are."""
    aligned = alignment.align_tokens(read(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def text_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain measures of every document, its distance from its language, and whether it is kept."""
    return divergence.judge_texts(read(spark, data_dir, "documents"))
