"""Ready-made jobs over landed corpus tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import benchmark_matches
from sensorlake.llm.lexical_search import search_documents
from sensorlake.llm.licenses import fit_license_model, license_notices
from sensorlake.llm.line_templates import drop_template_lines
from sensorlake.llm.near_duplicates import near_duplicate_groups
from sensorlake.llm.quality_model import fit_quality_model, quality_score
from sensorlake.llm.quality_rules import judge_documents
from sensorlake.llm.repeated_passages import drop_repeated_passages
from sensorlake.llm.sentencepiece_scan import decoded, encode_documents
from sensorlake.llm.target_sampling import draw_like_target
from sensorlake.llm.vector_search import nearest_vectors
from sensorlake.llm.warc import archive_pages, archived_pages
from sensorlake.session import new_work_dir
from sensorlake.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, to keep evaluations honest."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the chance that its text is good, and whether to keep it."""
    documents = read_table(spark, tables_dir, "documents")
    scored = documents.select("doc_id", quality_score(fit_quality_model(documents), "text").alias("quality"))
    return scored.selectExpr("doc_id", "quality", "coalesce(quality >= 0.5, false) as kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near-copies and whether it stands for the group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.selectExpr("doc_id", "group_id", "copies", "doc_id = group_id as kept")


def license_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that states a licence, and which, to respect its terms."""
    documents = read_table(spark, tables_dir, "documents")
    return license_notices(documents, fit_license_model(documents))


def lines_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat a template across documents."""
    return drop_template_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def document_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts over its text and whether they are normal for its kind."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left once 13-word passages of earlier documents go."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def archived_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, equal ones once, and list what was archived."""
    path = f"{new_work_dir(spark, 'archives')}/pages"
    archive_pages(read_table(spark, tables_dir, "pages"), path)
    return archived_pages(spark, path)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece token ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), model)
    again = encoded.withColumn("again", decoded("token_ids", "part", model))
    return again.selectExpr("doc_id", "part", "size(token_ids) as n_tokens", "token_ids", "again = text as restored")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, the likelier the more they resemble the benchmark."""
    return draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest vectors of every fiftieth one, as ground truth for approximate search."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, vector="embedding")
