"""Filter texts by rules whose limits come from the corpus itself.

A fixed cutoff that suits English news is wrong for German forum posts.  Here every
measure gets its limits from quantiles of the documents of the same language and source.
The quantiles come from mergeable sketches: one pass builds a sketch per language and
source, the quantiles of small groups lean on those of their whole language, and the
limits are joined back to the documents.

Everything runs as built-in SQL functions; no document leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Documents that the quantiles of the whole language weigh as much as, next to a source's own documents.
LANGUAGE_WEIGHT = 200
#: A limit lies this many times the distance from median to quartile beyond the quartile.
REACH = 6.0
#: Measures with the least distance from the quartile to a limit, for groups whose texts hardly differ.
MEASURES = {"symbol_share": 0.05, "word_length": 2.0, "dup_line_share": 0.2, "repeat_share": 0.15}
WHITE_SPACE = "\t\n\x0b\x0c\r"


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, given the hash of each window in order.

    Sorting the windows by hash brings equal ones together, so the cost stays near linear.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(windows: Column) -> Column:
        n = F.size(windows) - 1
        equal = F.zip_with(
            F.slice(windows, 1, n), F.slice(windows, 2, n), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.expr("array()"))
        )
        starts = F.sort_array(F.array_distinct(F.flatten(equal)))

        def length(at: Column) -> Column:
            following = F.concat(F.slice(at, 2, F.size(at)), F.array(F.element_at(at, -1) + WINDOW_WORDS))
            steps = F.zip_with(at, following, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.transform(F.array(starts), length)[0]

    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, F.transform(F.array(placed), covered)[0]).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of ``text``; a NULL text has none of them."""
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(F.translate(line, WHITE_SPACE, " " * len(WHITE_SPACE))) != "")
    words = F.array_remove(F.split(plain, " ", -1), "")

    def window(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)).otherwise(F.expr("array()"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    staged = docs.withColumns({"_words": F.transform(words, lambda word: F.xxhash64(word)), "_lines": lines, "_text": text})
    staged = staged.withColumns(
        {
            "_windows": F.transform(F.array("_words"), window)[0],
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.translate("_text", " " + WHITE_SPACE, "")).cast("long"),
            "n_symbols": (F.char_length("_text") - F.char_length(F.translate("_text", "#*$%&|<>", ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return staged.withColumn("n_repeat_words", repeated_words(F.col("_windows"))).drop("_words", "_lines", "_text", "_windows")


def with_measures(counts: DataFrame) -> DataFrame:
    """Add the four measures that limits apply to; NULL for texts without words."""
    return counts.withColumns(
        {
            "symbol_share": F.try_divide("n_symbols", "word_chars"),
            "word_length": F.try_divide("word_chars", "n_words"),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        }
    )


def group_limits(measures: DataFrame) -> DataFrame:
    """Lower and upper limit of every measure for each ``lang`` and ``source``."""
    sketches = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in MEASURES)
    )
    by_language = sketches.groupBy(F.col("lang").alias("any_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    joined = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("any_lang")))

    def blended(m: str, q: float) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for sketch in (m, f"all_{m}"))
        return (F.col("n") * own + LANGUAGE_WEIGHT * whole) / (F.col("n") + LANGUAGE_WEIGHT)

    limits = []
    for m, least in MEASURES.items():
        low, middle, high = (blended(m, q) for q in (0.25, 0.5, 0.75))
        limits += [
            (low - F.greatest(REACH * (middle - low), F.lit(least))).alias(f"{m}_low"),
            (high + F.greatest(REACH * (high - middle), F.lit(least))).alias(f"{m}_high"),
        ]
    return joined.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts of every document and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    NULL is a language and a source of its own.  ``base_failed`` marks texts of fewer than ten
    words, or with more than a fifth of their words in repeated five-word windows; NULL and
    empty texts are among them.  ``kept`` is true for the others if every measure lies within
    the limits of their language and source.
    """
    checkpoint_root(docs.sparkSession)
    counts = measured(docs.select("doc_id", "text", "lang", "source")).drop("text")
    measures = with_measures(counts).checkpoint()
    limits = group_limits(measures)
    joined = measures.join(
        limits, F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source")), "left"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all ``documents`` by the limits of their language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
