"""Turn raw documents into token ids for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written
as Parquet and read back as the next stage's ``docs``, so a lost executor costs
one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.decontamination import drop_contaminated
from sensorlake.llm.line_templates import drop_template_lines
from sensorlake.llm.near_duplicates import keep_one_of_each_group
from sensorlake.llm.quality_model import keep_good_documents
from sensorlake.llm.sentencepiece_scan import encode_documents
from sensorlake.llm.tables import saved
from sensorlake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out junk, as judged by a model trained on the documents themselves."""
    return keep_good_documents(docs)


def without_template_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out boilerplate lines that recur across documents."""
    return drop_template_lines(docs).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, in parts: doc_id, part, text, token_ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("lines", without_template_lines),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("tokens", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
