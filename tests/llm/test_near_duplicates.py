"""Near-duplicate groups against a brute force over all pairs."""

import random
import re
from collections import Counter

import numpy as np

from sensorlake.llm.dart_minhash import signatures, unit_cells
from sensorlake.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, threshold=0.8):
    """Connected components of all pairs with enough weighted Jaccard similarity."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets[doc_id] = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4)) if len(words) > 4 else Counter([tuple(words)] if words else [])
    group = {doc_id: doc_id for doc_id in sets}
    for one in sorted(sets):
        for other in sorted(sets):
            if one < other and sets[one] and sets[other]:
                alike = sum((sets[one] & sets[other]).values()) / sum((sets[one] | sets[other]).values())
                if alike >= threshold and group[one] != group[other]:
                    low, high = sorted((group[one], group[other]))
                    group = {doc_id: low if old == high else old for doc_id, old in group.items()}
    return group


def run(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).selectExpr("*", "1 as group_id", "'x' as bands")
    return {row.doc_id: row.group_id for row in near_duplicate_groups(frame).collect()}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(11)
    originals = [" ".join(f"v{rng.randrange(300)}" for _ in range(rng.randint(120, 300))) for _ in range(12)]
    rows = [(k, edited(rng, rng.choice(originals), rng.choice([0, 1, 2, 12]))) for k in range(90)]
    assert run(spark, rows) == brute_force(rows)


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, "..."), (4, "two words"), (5, "Two, words!"), (6, "two other words"),
        (7, "a a a a a a a a"), (8, "a a a a a a a a"), (9, "a a a a a"), (10, "long " * 60_000), (11, "long " * 60_000),
    ]
    assert run(spark, rows) == brute_force(rows)


def test_one_large_group_of_near_copies(spark):
    rng = random.Random(2)
    text = " ".join(f"v{k}" for k in range(400))
    rows = [(k, edited(rng, text, 1)) for k in range(1_500)] + [(5_000 + k, f"other{k} text with enough words for shingles {k}") for k in range(30)]
    got = run(spark, rows)
    assert {got[k] for k in range(1_500)} == {0}
    assert all(got[5_000 + k] == 5_000 + k for k in range(30))


def test_links_between_edited_copies_that_miss_the_bucket_center(spark):
    """Made-up family tree: children far from the root, each with a close copy of its own."""
    rng = random.Random(5)
    root = " ".join(f"v{k}" for k in range(200))
    children = [edited(rng, root, rng.choice([6, 9, 12])) for _ in range(60)]
    texts = [root, *children, *(edited(rng, child, rng.choice([1, 3])) for child in children)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert run(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert run(spark, []) == {}


def test_signatures_estimate_weighted_similarity():
    left, right = [1] * 5 + [2] * 3 + list(range(10, 40)), [1] * 2 + [2] * 6 + list(range(20, 50))
    elements = np.array(left + right, np.uint64)
    owners = np.repeat([0, 1], [len(left), len(right)])
    one, other = signatures(unit_cells(elements, owners), owners, 2, 2_000)
    a, b = Counter(left), Counter(right)
    assert abs((one == other).mean() - sum((a & b).values()) / sum((a | b).values())) < 0.04


def test_one_document_of_each_group_stays(spark):
    from sensorlake.llm.near_duplicates import keep_one_of_each_group

    rows = [(3, "one two three four five six", "a"), (1, "One two three, four five six", "b"), (2, "something else entirely is written here", None), (4, None, "c"), (None, "no number here at all today", "d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    left = keep_one_of_each_group(frame)
    assert left.columns == frame.columns
    assert {row.group_id for row in left.collect()} == {"b", None, "c", "d"}
