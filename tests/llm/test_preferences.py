"""Preference pairs against a plain walk over the turns.  All turns are made up."""

import random

from sensorlake.llm.preferences import preference_pairs


def render(turns):
    text, mask = "", []
    for role, words in turns:
        text += f"<|im_start|>{role}\n"
        start = len(text)
        text += f"{words}<|im_end|>\n"
        if role == "assistant":
            mask.append((start, len(text)))
    return text, mask


def expected(chosen, rejected):
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1
    if chosen == rejected:
        shared = max([k for k, (role, _) in enumerate(chosen) if role == "assistant"], default=0)
    (good, good_mask), (bad, bad_mask) = render(chosen[shared:]), render(rejected[shared:])
    return shared, render(chosen[:shared])[0], good, bad, good_mask, bad_mask, chosen == rejected


def run(spark, chosen, rejected):
    schema = "conv_id long, turn long, role string, text string"
    frames = [spark.createDataFrame(rows, schema).selectExpr("*", "'x' as tie", "1 as shared").repartition(3) for rows in (chosen, rejected)]
    rows = preference_pairs(*frames).collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: (*row[1:5], [tuple(s) for s in row[5]], [tuple(s) for s in row[6]], row[7]) for row in rows}


def test_matches_a_plain_walk(spark):
    rng = random.Random(12)
    both = {}
    for conv_id in range(80):
        turns = [(rng.choice(["system", "user", "assistant"]), rng.choice(["hi", "é 漢字 😀", "", "a\nb"])) for _ in range(rng.randint(1, 7))]
        other = turns[: rng.randint(1, len(turns))] + [("assistant", "worse")] * rng.randint(0, 2)
        both[conv_id] = (turns, other)
    rows = [[(c, k, *turn) for c, pair in both.items() for k, turn in enumerate(pair[side])] for side in (0, 1)]
    assert run(spark, *rows) == {c: expected(*pair) for c, pair in both.items()}


def test_odd_rows(spark):
    long = "w " * 200_000
    chosen = [(1, None, "user", "first"), (1, 0, None, None), (1, 1, "assistant", long), (1, 1, "assistant", long), (2, 0, "user", "alone"), (3, 0, "user", "only")]
    rejected = [(1, 0, "user", ""), (1, None, "user", "first"), (1, 1, "assistant", "short"), (3, 0, "user", "only"), (4, 0, "user", "x")]
    got = run(spark, chosen, rejected)
    assert got == {
        1: expected([("user", "first"), ("user", ""), ("assistant", long)], [("user", "first"), ("user", ""), ("assistant", "short")]),
        3: expected([("user", "only")], [("user", "only")]),
    }


def test_empty_tables(spark):
    assert run(spark, [], [(1, 0, "user", "x")]) == {}
