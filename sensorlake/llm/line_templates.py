"""Drop lines that repeat one template across documents.

Lines are first parted into leaves by their number of tokens and their leading
tokens, where tokens with a digit count as variable.  Within a leaf, the tokens of
a line are ranked by how many lines have them at the same place.  The fixed tokens
of a template are in all of its lines, so they come before the values of its
variable fields, and the lines of "Posted by * on *" agree in the first of them.
A leaf can hold any number of templates, and the other lines in it hide none.
Words count as variable fields only in lines that also hold a number, such as a date
or a count: "There is a lot of * here" is how people write, not a template.

Short lines, and lines with little besides numbers, are compared as they stand.

Everything is column expressions, joins and grouped counts.  Only hashes of the
lines are shuffled to find busy leaves, and tokens only of lines in such leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import saved

VARIABLE = "<*>"


def template_lines(
    documents: DataFrame, min_documents: int = 6, min_tokens: int = 4, depth: int = 3, agreement: float = 0.6, min_short_documents: int = 30
) -> DataFrame:
    """The lines that follow a template of ``min_documents`` documents or more.

    Columns: doc_id, line (its number from 0), template, first_id (the least
    doc_id with the template).  ``agreement`` is the least share of fixed tokens,
    both in the whole line and among the tokens without a digit after the first
    ``depth``.  Lines of fewer than ``min_tokens`` tokens recur by chance sooner:
    they must be equal in ``min_short_documents`` documents and have a letter, so
    brackets and rules stay.  A line repeated within one document counts once.
    """
    texts = documents.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "value"))
    texts = texts.where(F.col("value").rlike(r"\p{L}") | F.col("value").rlike(rf"(\S+\s+){{{min_tokens - 1}}}\S"))
    # Only lines with a digit or the mark itself have anything to generalise.
    variable = F.col("value").rlike(r"[0-9]|<\*>")
    general = F.when(variable, _general_words("value")).otherwise(F.col("words"))
    size = F.size("words")
    fixed = (_fixed(F.col("general")) >= agreement * size) & (_fixed(F.slice("general", depth + 1, size)) > 0)
    has_fields = (size >= min_tokens) & F.when(variable, fixed).otherwise(size > depth)
    leading = [F.get(F.col("general"), F.lit(k)) for k in range(depth)]
    lines = (
        texts.withColumn("words", _words("value")).withColumn("general", general)
        .select("doc_id", "line", "value", "words", "general", has_fields.alias("has_fields"), (size < min_tokens).alias("short"))
        .select("doc_id", "line", "value", "has_fields", "short", F.when(F.col("has_fields"), F.xxhash64(size, *leading)).otherwise(F.xxhash64("words")).alias("leaf"))
    )
    enough = F.when(F.col("short"), min_short_documents).otherwise(min_documents)
    busy = saved(
        lines.select("leaf", "short", "doc_id").distinct()
        .groupBy("leaf", "short").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
        .where(F.col("documents") >= enough).select("leaf", "first_id"),
        "busy-leaves",
    )
    tokens = F.when(F.col("has_fields"), _general_words("value")).otherwise(_words("value"))
    inside = lines.join(busy, "leaf").select("doc_id", "line", "leaf", "has_fields", "first_id", tokens.alias("tokens"))
    inside = saved(inside.withColumn("form", F.xxhash64("tokens")), "leaf-lines")
    equal = inside.where("not has_fields").select("doc_id", "line", F.array_join("tokens", " ").alias("template"), "first_id")
    fielded = inside.where("has_fields").drop("first_id")
    templates = _templates(fielded, min_documents, depth, agreement)
    return equal.union(fielded.join(templates, "form").select("doc_id", "line", "template", "first_id"))


def _templates(lines: DataFrame, min_documents: int, depth: int, agreement: float) -> DataFrame:
    """Per form of a line, the template with most fixed tokens: form, template, first_id."""
    forms = lines.groupBy("leaf", "form").agg(F.first("tokens").alias("tokens"), F.count("*").alias("lines"))
    forms = saved(forms, "line-forms")
    places = forms.select("leaf", "form", "lines", F.posexplode("tokens").alias("place", "token")).where(F.col("place") >= depth)
    common = (
        places.where(F.col("token") != VARIABLE)
        .groupBy("leaf", "place", "token").agg(F.sum("lines").alias("often")).where(F.col("often") >= min_documents)
    )
    ranked = (
        places.drop("lines").join(common, ["leaf", "place", "token"], "left")
        .groupBy("form").agg(F.array_sort(F.collect_list(F.struct("place", "token", F.coalesce("often", F.lit(0)).alias("often")))).alias("rest"))
    )

    # A candidate keeps the tokens that are in at least ``level`` lines of the leaf.
    levels = F.array_distinct(F.filter(F.col("rest.often"), lambda often: often > 0))
    template = F.concat(F.slice("tokens", 1, depth), F.transform("rest", lambda at: F.when(at.often >= F.col("level"), at.token).otherwise(VARIABLE)))
    leading, after = _fixed(F.slice("tokens", 1, depth)), _fixed(F.col("tokens")) - _fixed(F.slice("tokens", 1, depth))
    kept = F.size(F.filter("rest", lambda at: at.often >= F.col("level")))
    candidates = saved(
        forms.join(ranked, "form").select("form", "tokens", "rest", F.explode(levels).alias("level"))
        .withColumn("kept", kept)
        .where((F.col("kept") >= agreement * after) & (F.col("kept") + leading >= agreement * F.size("tokens")))
        # Words alone vary in any prose; next to a number they are fields of a template.
        .where((F.col("kept") == after) | F.array_contains("tokens", VARIABLE))
        .select("form", "kept", template.alias("template"))
        .withColumn("key", F.xxhash64("template")),
        "line-templates",
    )

    # A form's least documents tell whether there are enough, and which is first.
    place = F.row_number().over(Window.partitionBy("form").orderBy("doc_id"))
    least = lines.select("form", "doc_id").distinct().withColumn("number", place).where(F.col("number") <= min_documents)
    shared = (
        candidates.select("form", "key").join(least, "form").select("key", "doc_id").distinct()
        .groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
        .where(F.col("documents") >= min_documents)
    )
    best = F.max_by(F.struct(F.array_join("template", " ").alias("template"), "first_id"), "kept").alias("best")
    return candidates.join(shared, "key").groupBy("form").agg(best).select("form", "best.template", "best.first_id")


def drop_template_lines(documents: DataFrame, min_documents: int = 6, **options) -> DataFrame:
    """``documents`` without recurring lines, plus n_lines and n_dropped.

    ``documents`` needs a unique doc_id and text; all its columns are returned,
    the text without the dropped lines.  The document with the least doc_id
    keeps its lines, so no content is lost from the corpus.  Null and empty
    texts stay as they are.  Columns already called n_lines or n_dropped are
    replaced.
    """
    found = template_lines(documents.select("doc_id", "text"), min_documents, **options)
    dropped = found.where("doc_id != first_id").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_dropped"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, k: ~F.array_contains("_dropped", k))
    joined = documents.join(dropped, F.col("doc_id") == F.col("_id"), "left")
    return joined.select(
        *(F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if name == "text" else F.col(name)
          for name in documents.columns if name not in ("n_lines", "n_dropped")),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"),
    )


def _words(line):
    return F.split(F.btrim(line, F.lit(" \t\r\x0b\x0c")), r"\s+")


def _general_words(line: str):
    """The words, those that hold a digit replaced by the variable mark."""
    return _words(F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE))


def _fixed(tokens):
    """How many of the tokens are not variable."""
    return F.size(F.array_remove(tokens, VARIABLE))
