"""Reject documents whose text statistics are outliers for their kind.

For each language and source, the minimum-covariance-determinant estimate gives
the centre and covariance of the most typical three quarters of its documents,
so junk does not shift them.  A document is rejected when its Mahalanobis
distance from that centre is beyond what normal documents reach.  Sources with few
documents are judged by the estimate for all documents of their language.

Everything is column expressions and grouped sums: a source that holds a third
of all documents is summed up within each task first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
_POSITION_BITS = 26
_GROUP = ("lang", "source")

#: Transformed statistics and the least spread taken for each, in its own unit.
STATISTICS = {
    "log_words": ("log1p(n_words)", 0.5),
    "word_length": ("log(word_chars / nullif(n_words, 0))", 0.05),
    "symbols": ("sqrt(n_symbols / nullif(word_chars, 0))", 0.04),
    "repeats": ("sqrt(n_repeat_words / nullif(n_words, 0))", 0.12),
}


def text_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns in ``keep`` and counts over each whole text.

    n_words: what stands between blanks; word_chars: their characters;
    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words in three-word windows that
    occur twice or more in the text.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    split = documents.select(
        "doc_id", *keep, F.array_remove(F.split(text, BLANKS), "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    return split.select(
        "doc_id",
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").cast("long").alias("n_repeat_words"),
    )


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: str) -> Column:
    """Words covered by three-word windows that occur more than once.

    Windows are sorted by a hash with the position in its low bits, so equal
    ones become neighbours; neighbours are then compared word by word.
    """

    def count(word: Column) -> Column:
        window = F.sequence(F.lit(0), F.size(word) - 3)
        keys = F.transform(
            window, lambda k: F.shiftleft(F.xxhash64(F.get(word, k), F.get(word, k + 1), F.get(word, k + 2)), _POSITION_BITS).bitwiseOR(k.cast("long"))
        )
        return _with(F.sort_array(keys), lambda ordered: covered(word, ordered))

    def covered(word: Column, ordered: Column) -> Column:
        def place(key: Column) -> Column:
            return key.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")

        def equal(one: Column, other: Column) -> Column:
            same = F.shiftright(one, _POSITION_BITS) == F.shiftright(other, _POSITION_BITS)
            for k in range(3):
                same = same & (F.get(word, place(one) + k) == F.get(word, place(other) + k))
            return F.coalesce(same, F.lit(False))

        repeated = F.filter(ordered, lambda key, k: equal(key, F.get(ordered, k + 1)) | equal(key, F.get(ordered, k - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda key: F.sequence(place(key), place(key) + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(_with(F.col(words), count))


def judge_documents(documents: DataFrame, trimmed: float = 0.25, false_rejects: float = 1e-5, least_group: int = 50, steps: int = 4) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, distance and kept.

    ``documents`` needs doc_id, text, lang and source; other columns are
    ignored, and null languages and sources form groups of their own.
    ``base_failed``: under 50 words, or over half of the words in repeated
    windows; such documents are never kept and take no part in the estimates.
    Normal documents exceed the distance with a chance of ``false_rejects``.
    Groups of fewer than ``least_group`` documents are judged by the estimate of
    their language, and those of a language with fewer than that by the estimate of
    all documents.  Only a table that is smaller as a whole has null distances, and
    keeps what has not failed.
    """
    counts = text_statistics(documents.select("doc_id", "text", *_GROUP), *_GROUP)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = saved(counts.withColumn("base_failed", failed), "text-statistics")
    typical = rows.where("not base_failed").select(*_GROUP, *(F.expr(value).alias(name) for name, (value, _) in STATISTICS.items()))
    limit = _chi_square(len(STATISTICS), false_rejects)
    shapes = _robust_shapes(typical, trimmed, least_group, steps)
    small = _joined(typical.select(*_GROUP).distinct(), shapes.select(*_GROUP), "left_anti")
    languages = _robust_shapes(typical.withColumn("source", F.lit(None).cast("string")), trimmed, least_group, steps)
    languages = languages.drop("source").withColumnRenamed("lang", "of_lang")
    same_language = F.col("lang").eqNullSafe(F.col("of_lang"))
    shapes = shapes.unionByName(small.join(languages, same_language).drop("of_lang"))
    rare = saved(small.join(languages, same_language, "left_anti"), "rare-languages")
    if not rare.isEmpty():
        whole = _robust_shapes(typical.withColumns({name: F.lit(None).cast("string") for name in _GROUP}), trimmed, least_group, steps)
        whole = whole.drop(*_GROUP).withColumn("of_all", F.lit(True))  # one row
        shapes = shapes.unionByName(rare.withColumn("of_all", F.lit(True)).join(whole, "of_all").drop("of_all"))
    judged = _distances(rows.withColumns({name: F.expr(value) for name, (value, _) in STATISTICS.items()}), shapes, "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.sqrt("squared")).alias("distance"),
        (~F.col("base_failed") & F.coalesce(F.col("squared") <= limit, F.lit(True))).alias("kept"),
    )


def _chi_square(dimensions: int, tail: float) -> float:
    """The value a chi-square variable of even dimension exceeds with chance ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** k / math.factorial(k) for k in range(dimensions // 2))
        low, high = (middle, high) if above > tail else (low, middle)
    return low


def _robust_shapes(rows: DataFrame, trimmed: float, least_group: int, steps: int) -> DataFrame:
    """Per group, centre and covariance of its most typical rows.

    It starts from medians and spreads around them.  Each step keeps the rows
    nearest to the last estimate and estimates anew, which never raises the
    determinant of the covariance.
    """
    names = list(STATISTICS)
    middle = saved(
        rows.groupBy(*_GROUP)
        .agg(F.count("*").alias("rows"), *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in names))
        .where(F.col("rows") >= least_group),
        "shapes",
    )
    start = {f"m_{a}": F.col(a)[1] for a in names}
    for a in names:
        for b in names[: names.index(a) + 1]:
            start[f"c_{a}_{b}"] = F.pow((F.col(a)[2] - F.col(a)[0]) / 1.35, 2) if a == b else F.lit(0.0)
    shapes = _factored(middle.select(*_GROUP, *(value.alias(name) for name, value in start.items())))
    for _ in range(steps):
        near = _distances(rows, shapes, "inner")
        edge = near.groupBy(*_GROUP).agg(F.percentile_approx("squared", 1 - trimmed, 1000).alias("edge"), F.percentile_approx("squared", 0.5, 1000).alias("half"))
        inside = _joined(near.select(*_GROUP, *names, "squared"), edge, "inner").where("squared <= edge")
        moments = [F.avg(a).alias(f"m_{a}") for a in names]
        for a in names:
            for b in names[: names.index(a) + 1]:
                moments.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
        shapes = saved(_factored(inside.groupBy(*_GROUP).agg(*moments)), "shapes")
    # Trimming shrinks the covariance: scale it so that half of the rows of a
    # normal group are within the median distance.
    half = _distances(rows, shapes, "inner").groupBy(*_GROUP).agg(F.percentile_approx("squared", 0.5, 1000).alias("half"))
    scaled = _joined(shapes, half, "inner")
    scale = F.greatest(F.lit(1.0), F.sqrt(F.col("half") / _chi_square(len(names), 0.5)))
    factors = [name for name in shapes.columns if name.startswith("l_")]
    return saved(scaled.select(*_GROUP, *(f"m_{a}" for a in names), *((F.col(name) * scale).alias(name) for name in factors)), "shapes")


def _factored(shapes: DataFrame) -> DataFrame:
    """Replace the covariance c by its Cholesky factor l, with a least spread per statistic."""
    names = list(STATISTICS)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            least = STATISTICS[a][1] ** 2
            shapes = shapes.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if a == b else rest / F.col(f"l_{b}_{b}"))
    return shapes.drop(*(name for name in shapes.columns if name.startswith("c_")))


def _joined(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join on the group columns, nulls being equal."""
    renamed = groups.withColumnsRenamed({name: f"of_{name}" for name in _GROUP})
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in _GROUP]
    return rows.join(renamed, same, how).drop(*(f"of_{name}" for name in _GROUP))


def _distances(rows: DataFrame, shapes: DataFrame, how: str) -> DataFrame:
    """Add ``squared``, the squared Mahalanobis distance from the group's centre."""
    names = list(STATISTICS)
    out = _joined(rows, shapes, how)
    for i, a in enumerate(names):
        value = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            value = value - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", value / F.col(f"l_{a}_{a}"))
    return out.withColumn("squared", sum((F.pow(f"z_{a}", F.lit(2)) for a in names), F.lit(0.0)))
