"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs misjudge texts of a language with long words or a source full of
tables.  Here every measure is summarised in one mergeable quantile sketch per
language and source; a document is rejected when a measure lies far outside
the spread of its own group.  A group's limits are blended with those of its
language, and these with those of all documents, by numbers of documents, so a
small group is judged mostly by the larger one and no size makes a jump.  All
limits are merged from the same sketches.

Measures count code points and words, runs without white space.  A word is
repeated when it lies in a window of eight words that occurs twice or more in
the text.  A null or empty text has no words and fails the base rule.  Null
languages and sources are groups of their own.  Repeated rows are judged each.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.storage import NOT_SPACE, SPACE, read_documents, stored, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Documents at which a group's own limits count as much as those of the group around it.
EVEN_GROUP = 200
#: A measure is far out when it is this many times the spread above the median.
SPREADS = 6.0
#: The spread is the width of the narrowest range that holds half of a group, sought between quantiles this many to
#: the whole.  Up to half of a group may be junk without widening it.
RANKS = 40
#: The least spread of each measure that counts, so that groups without any variation reject nothing by chance.
RATIOS = {"mean_word": 1.0, "symbol_share": 0.02, "dup_line_share": 0.05, "repeat_share": 0.04}


def _with_windows(df: DataFrame) -> DataFrame:
    """Add ``windows``, a 64-bit hash of each window of eight words, from ``words``.

    Hashes of windows of one, two and four words are joined with those that
    follow them.  Each doubling is a column of its own, so that it is computed
    once although the next one reads it twice.
    """
    df = df.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):
        next_ones = F.slice("windows", width + 1, 1 << 30)
        joined = F.zip_with("windows", next_ones, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        df = df.withColumn("windows", joined)
    return df.withColumn("windows", F.array_compact("windows"))


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words covered by windows that occur more than once.

    Sorting (hash, place) brings equal windows together.  Each window of a
    sorted list of repeated places covers the words up to the next one, eight
    at most.
    """
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("placed", F.when(repeats, placed))
    equal = F.zip_with(
        "placed",
        F.slice("placed", 2, 1 << 30),
        lambda a, b: F.when(a["hash"] == b["hash"], F.struct(a["at"].alias("a"), b["at"].alias("b"))),
    )
    df = df.withColumn("equal", F.array_compact(equal))
    places = F.array_sort(F.array_union("equal.a", "equal.b"))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda s, at: F.struct(
            at.alias("last"), (s["words"] + F.least(at - s["last"], F.lit(WINDOW_WORDS))).alias("words")
        ),
        lambda s: s["words"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def measure(docs: DataFrame) -> DataFrame:
    """The measures of every text, with its doc_id, language and source."""
    text = text_or_empty()
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), words.alias("words"), lines.alias("lines"))
    return _with_repeats(_with_windows(split)).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        "n_repeat_words",
    )


def with_ratios(measured: DataFrame) -> DataFrame:
    """Measures relative to the size of the text, and the base rule."""
    words = F.greatest("n_words", F.lit(1))
    return measured.withColumns(
        {
            "mean_word": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words,
            "base_failed": (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        }
    )


def _limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Upper limits per group from merged sketches, and the number of documents behind them."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)
    )

    def limit(ratio: str) -> Column:
        half = RANKS // 2
        ranks = F.array(*(F.lit(k / RANKS) for k in range(RANKS + 1)))
        quantiles = F.kll_sketch_get_quantile_double(ratio, ranks)
        widths = F.zip_with(F.slice(quantiles, 1, half + 1), F.slice(quantiles, half + 1, half + 1), lambda a, b: b - a)
        return quantiles[half] + SPREADS * F.greatest(F.array_min(widths), F.lit(RATIOS[ratio]))

    return merged.where("n > 0").select(
        *(F.col(k).alias(f"{name}_{k}") for k in keys),
        F.struct("n", *(limit(r).alias(r) for r in RATIOS)).alias(name),
    )


def _blended(own: str, around: Callable[[str], Column]) -> Callable[[str], Column]:
    """A group's limits, leaning on those of the group around it the fewer documents it has."""
    n = F.col(own)["n"]
    return lambda ratio: (n * F.col(own)[ratio] + EVEN_GROUP * around(ratio)) / (n + EVEN_GROUP)


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document, ``base_failed`` and the verdict ``kept``."""
    measured = with_ratios(stored(measure(docs), "quality-measures"))
    sketches = stored(
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)),
        "quality-sketches",
    )
    own = _limits(sketches, ["lang", "source"], "own")
    language = _limits(sketches, ["lang"], "language")
    overall = _limits(sketches, [], "overall")  # one row at most
    limits = _blended("own", _blended("language", lambda ratio: F.col("overall")[ratio]))
    groups = (
        sketches.select("lang", "source")
        .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
        .join(language, F.col("lang").eqNullSafe(F.col("language_lang")), "left")
        .join(overall, F.lit(True), "left")
        .select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            F.struct(*(limits(r).alias(r) for r in RATIOS)).alias("limits"),
        )
    )
    here = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for ratio in RATIOS:
        within = within & (F.col(ratio) <= F.col("limits")[ratio])
    return (
        measured.join(groups, here, "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("of_lang", "of_source")
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict per document."""
    return judge(read_documents(spark, folder, "doc_id", "text", "lang", "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *RATIOS,
        "limits",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass."""
    judged = judge(docs)
    # Verdicts hold for a doc_id and the size of its text, should an id be used twice.
    kept = (
        judged.where("kept")
        .select(F.col("doc_id").alias("kept_id"), F.col("word_chars").alias("kept_chars"))
        .distinct()
    )
    chars = F.length(F.regexp_replace(text_or_empty(), f"{SPACE}+", ""))
    return docs.join(
        kept.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(kept["kept_id"]) & (chars == kept["kept_chars"]), "left_semi"
    )
