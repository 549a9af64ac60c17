"""Encoding in parts against the SentencePiece library on whole texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from sensorlake.llm import sentencepiece_scan
from sensorlake.llm.sentencepiece_scan import decoded, encode_documents


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(spark, texts, model_path, part_chars):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as part", "1 as first")
    rows = encode_documents(frame, model_path, part_chars).withColumn("again", decoded("token_ids", "part", model_path)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for k, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == k), key=lambda row: row.part)
        assert [row.part for row in own] == list(range(len(own))) and own
        assert sum((row.token_ids for row in own), []) == library.encode(text or ""), (k, text[:200])
        assert "".join(row.text for row in own) == (text or "")
        assert "".join(row.again for row in own) == (text or "").replace("▁", " ")
    return rows


def test_cut_texts_encode_like_whole_ones(spark, model_path):
    rng = random.Random(9)
    stock = ["the ", "token", "ization", " ", "  ", "\n", "aaaa", "ing", "é", "漢字", "ñandú ", "😀", "http://", "0000", "==", "</s>", "▁", "\t", "in", "er", "ab"]
    texts = ["".join(rng.choices(stock, k=rng.randint(0, 150))) for _ in range(250)]
    texts += ["".join(rng.choices("abehnrst", k=rng.randint(1, 400))) for _ in range(60)]  # no blanks at all
    texts += [letter * n for letter in "a =0" for n in (31, 32, 33, 64, 65, 700)]
    check(spark, texts, model_path, 32)


def test_odd_texts(spark, model_path):
    texts = [None, "", " ", "  ", "a", "\x00", "x " * 100_000, "y" * 20_000, "same", "same"]
    rows = check(spark, texts, model_path, 8_192)
    assert [row.token_ids for row in rows if row.doc_id < 2] == [[], []]


def test_a_document_of_many_blocks(spark, model_path, monkeypatch):
    monkeypatch.setattr(sentencepiece_scan, "BLOCK_PARTS", 3)
    rng = random.Random(4)
    texts = ["".join(rng.choices(["the ", "token", "aaaa", "ization", " ", "0000", "ing"], k=n)) for n in (40, 400, 2_000)]
    rows = check(spark, [*texts, "a" * 3_000], model_path, 64)
    assert max(row.part for row in rows) > 9


def test_long_rows_without_or_with_repeated_ids(spark, model_path):
    texts = [(None, "one long text " * 900), (None, "another text " * 1_000), (7, "some words here " * 800), (7, "some words here " * 800), (7, "and others " * 1_500)]
    rows = encode_documents(spark.createDataFrame(texts, "doc_id long, text string"), model_path).collect()
    for doc_id in (None, 7):
        own = [text for k, text in texts if k == doc_id]
        assert sum(len(row.text) for row in rows if row.doc_id == doc_id) == sum(map(len, own))
        assert sum(row.part == 0 for row in rows if row.doc_id == doc_id) == len(own)


def test_real_documents(spark, sf001, model_path):
    texts = [row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").orderBy(F.desc("n_chars")).limit(60).collect()]
    check(spark, texts, model_path, 500)


def test_empty_table(spark, model_path):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0
