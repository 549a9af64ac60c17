"""Text counts against plain Python, and the outlier verdict on made-up groups."""

import random
import re
from collections import Counter

from sensorlake.llm.quality_rules import judge_documents, text_statistics


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts = [
        None, "", " \t\n", "one", "a b c", "a b c d", "a a a", "a a a a", "x\n\nx\n \nx", "tab\tand\x0bvertical\x0cfeed\r\n",
        "é ü 漢字 😀 # | <b>", "no break", "word " * 30_000, "a b c " * 5 + "d",
    ] + ["".join(rng.choices(["a ", "b ", "c ", "\n", "# ", "é", "  "], k=rng.randint(0, 80))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as words", "'l' as lines")
    got = {row.doc_id: tuple(row)[1:] for row in text_statistics(frame).collect()}
    assert got == {k: counted(text) for k, text in enumerate(texts)}


def test_outliers_are_rejected_within_their_group(spark):
    rng = random.Random(8)

    def text(mark):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(60, 400)))

    rows = [(k, text(""), "en", "web") for k in range(300)]
    rows += [(1_000 + k, text("%%"), "en", "web") for k in range(40)]
    rows += [(2_000 + k, text("%%"), None, None) for k in range(120)]  # usual for this group
    rows += [(3_000, text("%%"), "fr", "rare"), (3_001, None, "en", "web"), (3_002, "same words here " * 40, "en", "web")]
    got = {row.doc_id: row for row in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert sum(got[k].kept for k in range(300)) >= 298
    assert not any(got[1_000 + k].kept for k in range(40))
    assert all(got[2_000 + k].kept for k in range(120))
    assert got[3_000].distance is not None  # the only one in its language: judged by all documents
    assert got[3_001].base_failed and not got[3_001].kept
    assert got[3_002].base_failed and got[3_002].n_repeat_words == 120


def test_small_sources_and_languages_are_judged_by_larger_groups(spark):
    rng = random.Random(9)

    def text(mark):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(60, 400)))

    rows = [(k, text(""), "en", f"site {k % 60}") for k in range(300)]
    rows += [(1_000 + k, text("%%"), "en", f"site {k}") for k in range(20)]
    rows += [(2_000 + k, text("%%" if k % 2 else ""), f"rare language {k}", None) for k in range(10)] * 2  # each row twice
    got = {row.doc_id: row for row in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows) - 10
    assert all(row.distance is not None for row in got.values())
    assert all(got[2_000 + k].kept == (k % 2 == 0) for k in range(10))
    assert sum(got[k].kept for k in range(300)) >= 298
    assert not any(got[1_000 + k].kept for k in range(20))


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_no_python_in_the_plan(spark):
    frame = text_statistics(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()
