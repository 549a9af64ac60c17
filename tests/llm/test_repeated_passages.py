"""Passage removal against a word-by-word brute force."""

import hashlib
import random
import re

from sensorlake.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, size):
    """What each document keeps, by looking every window up in a dictionary."""
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, ws in words:
        for at in range(len(ws) - size + 1):
            window = tuple(ws[at : at + size])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, ws in words:
        gone = set()
        for at in range(len(ws) - size + 1):
            if first[tuple(ws[at : at + size])] < doc_id:
                gone.update(range(at, at + size))
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out.append((doc_id, len(ws), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def run(spark, rows, size, extra=""):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    if extra:
        frame = frame.selectExpr("*", extra)
    return sorted(tuple(row) for row in drop_repeated_passages(frame, size).collect())


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    stock = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(3, 40))) for _ in range(12)]
    rows = [(k, rng.choice(["\n", "  ", "\t"]).join(rng.choices(stock, k=rng.randint(0, 4)))) for k in range(150)]
    for size in (5, 13):
        assert run(spark, rows, size) == brute_force(rows, size)


def test_rows_without_an_id_come_last(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    frame = spark.createDataFrame([(None, f"one {passage}"), (None, "y " * 20), (5, passage)], "doc_id long, text string")
    got = sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in drop_repeated_passages(frame).collect())
    assert got == [(0, 14, 13), (0, 20, 0), (5, 13, 0)]


def test_odd_texts(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [
        (7, None),
        (8, ""),
        (9, " \n\t "),
        (10, passage),
        (3, f"start {passage}\nend"),
        (11, f"{passage} {passage}"),
        (12, " ".join(passage.split()[:12])),
        (13, "x" * 200_000 + " " + passage),
        (13, "x" * 200_000 + " " + passage),
        (14, "nbsp joins words " + passage.upper()),
    ]
    got = run(spark, rows, 13, "0L as n_words")
    assert got == brute_force(rows, 13)
    assert (10, 13, 13, "", hashlib.sha256(b"").hexdigest()) in got


def test_repeats_within_one_document_stay(spark):
    text = " ".join(["one two three four five six seven eight nine ten eleven twelve thirteen"] * 3)
    assert run(spark, [(1, text)], 13) == brute_force([(1, text)], 13)
    assert run(spark, [(1, text)], 13)[0][2] == 0


def test_one_passage_in_most_documents(spark):
    passage = " ".join(f"common{k}" for k in range(20))
    rows = [(k, f"own{k} {passage} tail{k}") for k in range(2_000)]
    got = run(spark, rows, 13)
    assert got == brute_force(rows, 13)
    assert sum(row[2] for row in got) == 1_999 * 20


def test_empty_table(spark):
    assert run(spark, [], 13) == []
