"""Recurring line templates on made-up documents."""

from sensorlake.llm.line_templates import drop_template_lines, template_lines


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "1 as leaf", "'t' as tokens")


def test_variable_fields_are_generalised(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]
    rows = [(k, f"{name} wrote {'very ' * k}much of this\nPosted on day {k} by {name} today\n\nlast{k}") for k, name in enumerate(names)]
    found = template_lines(documents(spark, rows)).collect()
    assert {(row.doc_id, row.line) for row in found} == {(k, 1) for k in range(8)}
    assert {row.template for row in found} == {"Posted on day <*> by <*> today"}
    kept = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in drop_template_lines(documents(spark, rows)).collect()}
    assert kept[0] == (rows[0][1], 4, 0)
    assert kept[3] == ("Di wrote very very very much of this\n\nlast3", 4, 1)


def test_rare_short_and_repeated_lines_stay(spark):
    rows = [(k, "Too short line" if k < 20 else f"only five documents say this {'x' * k}") for k in range(25)]
    rows.append((99, "\n".join(["one document repeats this line often"] * 50)))
    frame = documents(spark, rows)
    assert template_lines(frame).count() == 0
    assert {(row.doc_id, row.text) for row in drop_template_lines(frame).collect()} == set(rows)


def test_sentences_with_a_common_opening_stay(spark):
    ends = ["good example.", "bad idea.", "fine day.", "long story.", "new car.", "red house.", "tall tree.", "calm sea."]
    rows = [(k, f"This is a {end}\nThis is a {end.split()[0]}") for k, end in enumerate(ends)]
    assert template_lines(documents(spark, rows)).count() == 0


def test_sentences_that_differ_in_one_word_stay_and_templates_go(spark):
    """Against a plain rule: lines equal but for numbers, and for words beside a number."""
    things = ["people.", "music.", "snow.", "work.", "fruit.", "noise.", "traffic.", "hope."]
    lines = [
        lambda k, thing: f"There is a lot of {thing}",
        lambda k, thing: f"She told me that the {thing[:-1]} was gone by then",
        lambda k, thing: f"Moved to the shelf {thing[:-1]} on day {k}",
        lambda k, thing: "Sign up for our free weekly letter",
        lambda k, thing: f"Page {k} of {k + 9} in this issue",
    ]
    rows = [(k, "\n".join(line(k, thing) for line in lines)) for k, thing in enumerate(things)]
    found = {(row.doc_id, row.line) for row in template_lines(documents(spark, rows)).collect()}
    assert found == {(k, line) for k in range(8) for line in (2, 3, 4)}


def test_templates_are_found_among_other_lines_of_their_leaf(spark):
    rows = [(k, "Read more about our terms of use") for k in range(8)]
    rows += [(10 + k, f"Read more about {name} and {name} stories") for k, name in enumerate("abcdefgh")]
    rows += [(100 + k, f"Read more about w{'x' * k} p{'y' * k} q{'z' * k} r{'v' * k}") for k in range(60)]
    found = template_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.template for row in found} == {k: "Read more about our terms of use" for k in range(8)}


def test_short_and_numeric_lines_count_if_equal(spark):
    rows = [(k, f"All rights reserved.\n}}\n\nTel 030 123 456\nTel 030 123 {k}") for k in range(40)]
    found = template_lines(documents(spark, rows)).collect()
    assert {(row.doc_id, row.line) for row in found} == {(k, line) for k in range(40) for line in (0, 3)}
    assert {row.first_id for row in found} == {0}


def test_odd_texts_and_columns(spark):
    line = "this very line stands in all of them"
    rows = [(1, None), (2, ""), (3, "\n\n")] + [(k, f"{line}\r\n{'y ' * 40_000}") for k in range(10, 18)]
    frame = documents(spark, rows).selectExpr("*", "7 as n_lines")
    left = drop_template_lines(frame)
    assert left.columns == [*documents(spark, rows).columns, "n_lines", "n_dropped"]
    got = {row.doc_id: row for row in left.collect()}
    assert len(got) == len(rows)
    assert got[1].text is None and got[2].text == "" and got[3].text == "\n\n"
    assert got[10].text == rows[3][1]


def test_empty_table(spark):
    assert drop_template_lines(documents(spark, [])).count() == 0
