"""Benchmark matches against a brute force over all windows."""

import random
import re
from collections import Counter

from sensorlake.llm.decontamination import benchmark_matches, drop_contaminated


def brute_force(documents, items, threshold=0.8):
    """Best weighted Jaccard similarity over all item-sized windows."""

    def shingles(words, size):
        return Counter(tuple(words[k : k + size]) for k in range(len(words) - size + 1))

    found = {}
    for doc_id, text in documents:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item in items:
            own = re.findall(r"[^\W_]+", (item or "").lower())
            if not own:
                continue
            size = min(5, len(own))
            target = shingles(own, size)
            for at in range(len(words) - len(own) + 1):
                window = shingles(words[at : at + len(own)], size)
                alike = sum((window & target).values()) / sum((window | target).values())
                if alike >= threshold:
                    found[doc_id, item_id] = max(round(alike, 9), found.get((doc_id, item_id), 0))
    return found


def run(spark, documents, items):
    rows = benchmark_matches(
        spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' as item_id"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 as doc_id"),
    ).collect()
    assert len(rows) == len({(row.doc_id, row.item_id) for row in rows})
    return {(row.doc_id, row.item_id): round(row.similarity, 9) for row in rows}


def test_exact_and_edited_passages(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(8, 70)))) for k in range(15)]
    documents = []
    for k in range(120):
        around = " ".join(rng.choices(words, k=rng.randint(0, 90)))
        passage = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):  # change words at the ends, where few shingles hold them
            passage[rng.choice([0, -1])] = "changed"
        documents.append((k, f"{around} {'. '.join(passage).upper() if k % 3 else ''} {around}"))
    got, want = run(spark, documents, items), brute_force(documents, items)
    assert got == want
    assert 0.8 <= min(got.values()) < 1 and max(got.values()) == 1


def test_odd_rows(spark):
    passage = "the quick brown fox jumps over the lazy dog"
    documents = [(1, None), (2, ""), (3, passage), (4, f"{passage} {passage}"), (5, "Élan vital deux"), (6, "word " * 50_000 + passage), (7, "fox")]
    items = [(1, passage), (2, passage), (3, None), (4, ""), (5, "élan vital"), (6, "!!!"), (7, passage)]
    got = run(spark, documents, items)
    assert got == {(doc, item): 1.0 for doc in (3, 4, 6) for item in (1, 2, 7)} | {(5, 5): 1.0}


def test_documents_shorter_than_an_item(spark):
    words = [f"w{k}" for k in range(59)]
    documents = [(1, " ".join(words[:-1])), (2, " ".join(words[3:])), (3, " ".join(words[:40]))]
    assert run(spark, documents, [(1, " ".join(words))]) == {(1, 1): round(54 / 55, 9), (2, 1): round(52 / 55, 9)}


def test_typographic_marks_and_scripts_without_blanks(spark):
    words = [f"w{k}" for k in range(37)]
    straight = " ".join([*words[:18], "don't", *words[18:]])
    chinese = "今天天气很好我们一起去公园散步吧"
    documents = [(1, straight.replace("'", "\u2019").replace("w5 w6", "w5\u2014w6")), (2, f"他说{chinese}。然后走了")]
    assert run(spark, documents, [(1, straight), (2, chinese)]) == {(1, 1): 1.0, (2, 2): 1.0}


def test_contaminated_documents_go_and_columns_stay(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g", "s"), (2, "other words here", None)], "doc_id long, text string, source string")
    items = spark.createDataFrame([(9, "b c d e f")], "item_id long, text string")
    left = drop_contaminated(documents, items)
    assert left.columns == documents.columns
    assert [row.doc_id for row in left.collect()] == [2]


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a b c")]) == {}
    assert run(spark, [(1, "a b c")], []) == {}
