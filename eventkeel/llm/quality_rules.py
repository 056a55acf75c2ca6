"""Rule-based quality filter whose limits follow each language and source.

Fixed rules reject what is too short or repeats itself too much.  For the rest,
quantile sketches of a few ratios are built per language and source; a document
is rejected where a ratio lies far outside the middle half of its own group.
Sketches merge, so every group's limits lean on those of its whole language, the
more the smaller the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventkeel.llm.tables import materialise, read

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Distance from the middle half of a group, in its widths, that is still accepted.
FENCE = 4.0
# Documents with which a group's own limits count as much as those of its language.
HALF_OWN = 10
# Ratio: (numerator, denominator, distance accepted even where all documents are alike, whether low values are also rejected).
RATIOS = {
    "word_length": ("word_chars", "n_words", 2.0, True),
    "symbols": ("n_symbols", "n_words", 0.1, False),
    "repeated_words": ("n_repeat_words", "n_words", 0.35, False),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.25, False),
}


def word_statistics(docs: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space.  Words are
    repeated if a window of three words that holds them occurs twice or more.
    Null and empty texts count 0 everywhere.  lang and source are kept, other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"))
    rows = rows.select(
        "doc_id", "lang", "source", F.array_remove(F.split("text", r"\s+"), "").alias("words"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"))
    n_words = F.size("words").cast("long")
    rows = rows.select(
        "doc_id", "lang", "source", n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))),
                1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))).alias("windows"))
    counts = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Most texts repeat no window: only those that do pay for sorting windows with their places.
    rows = rows.select(*counts, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))).alias("sorted"))
    same = lambda code, k: F.coalesce(F.get("sorted", k)["code"] == code, F.lit(False))
    rows = rows.select(*counts, F.filter(
        "sorted", lambda one, k: same(one["code"], k - 1) | same(one["code"], k + 1))["at"].alias("repeated"))
    covered = F.flatten(F.transform("repeated", lambda at: F.array(*(at + k for k in range(WINDOW)))))
    return rows.select(*counts, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))


def _limits(sketch: str, name: str) -> tuple[Column, Column]:
    """Lower and upper limit of a ratio from its sketch."""
    _, _, least, low = RATIOS[name]
    first, third = (F.kll_sketch_get_quantile_double(f"{sketch}.{name}", F.lit(q)) for q in (0.25, 0.75))
    distance = F.greatest(FENCE * (third - first), F.lit(least))
    return first - distance if low else F.lit(float("-inf")), third + distance


def thresholds(measured: DataFrame) -> DataFrame:
    """Limits of every ratio per lang and source, from sketches over all rows of ``measured``."""
    names = list(RATIOS)
    groups = materialise(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in names)), "sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(name) for name in names))
    both = groups.alias("own").join(languages.alias("language"), F.col("own.lang").eqNullSafe(F.col("language.lang")))
    share = F.col("n") / (F.col("n") + HALF_OWN)
    limits = []
    for name in names:
        for bound, own, language in zip(("least", "most"), _limits("own", name), _limits("language", name)):
            limits.append((share * own + (1 - share) * language).alias(f"{bound}_{name}"))
    return both.select("own.lang", "own.source", *limits)


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than 50 words, or more than half of the words repeated.
    ``kept``: not ``base_failed`` and all ratios within the limits of the
    document's language and source.  A null language or source is a group of its
    own.  Limits come from documents that pass the fixed rules; repeated rows
    count each time.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = materialise(word_statistics(docs).withColumn("base_failed", failed), "statistics")
    ratio = {name: F.col(part) / F.greatest(F.col(whole), F.lit(1)) for name, (part, whole, *_) in RATIOS.items()}
    # One line may return, such as a heading: in a short text it would be a large share.
    ratio["repeated_lines"] = F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest(F.col("n_lines"), F.lit(1))
    rows = rows.withColumns(ratio)
    limits = thresholds(rows.filter("not base_failed"))
    rows, limits = rows.alias("r"), limits.alias("t")
    joined = rows.join(limits, F.col("r.lang").eqNullSafe(F.col("t.lang"))
                       & F.col("r.source").eqNullSafe(F.col("t.source")), "left")
    within = ~F.col("base_failed")
    for name in RATIOS:
        within &= F.coalesce(F.col(name).between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(False))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", within.alias("kept"))


def judged_documents(spark, folder: str) -> DataFrame:
    """Verdicts for the ``documents`` table."""
    return judge(read(spark, folder, "documents"))
