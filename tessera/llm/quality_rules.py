"""Quality rules: a table of thresholds compiled into one projection over every whole text.

Lengths, symbols, stop words and repeated lines and phrases are measured with Spark's own
functions; each rule of the table then bounds one measure. No user function runs and no row leaves
its task, so the job is a single scan whatever the size or skew of the table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "for", "was", "on", "with", "as",
    "be", "by", "this", "are", "from", "or", "an", "not", "at", "have",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "ein", "eine", "nicht", "für", "auf",
    "sich", "im", "dem", "zu", "des", "auch", "wie",
    "le", "la", "les", "et", "de", "du", "un", "une", "que", "qui", "dans", "pour", "est", "pas",
    "au", "sur", "ne", "se", "ce", "par",
    "el", "los", "las", "y", "en", "por", "con", "no", "una", "su", "para", "es", "lo", "como",
    "del", "al", "más", "o",
)


class Rule(NamedTuple):
    """A text fails the rule when ``measure`` lies below ``low`` or above ``high``."""
    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.05, None),
    Rule("repeated_lines", "dup_line_share", None, 0.5),
)


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a row of measures fails, in the order of the table."""
    checks = []
    for r in rules:
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (F.col(r.measure) < r.low)
        if r.high is not None:
            bad = bad | (F.col(r.measure) > r.high)
        checks.append(F.when(bad, F.lit(r.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def _words(text: Column) -> Column:
    """The runs of characters between white space. Plain replacements and a one-character split are
    much faster than a regular expression."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _phrases(words: str) -> Column:
    """All three-word windows with their positions, sorted so that equal windows are neighbours."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    return F.sort_array(F.arrays_zip(
        F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"),
        F.slice(words, 3, n).alias("c"),
        F.slice(F.sequence(F.lit(0), F.size(words)), 1, n).alias("i")))


def _repeated(phrases: str) -> Column:
    """Sorted positions of the windows that occur more than once in the text."""
    n = F.size(phrases)
    pairs = F.arrays_zip(F.slice(phrases, 1, F.greatest(n - 1, F.lit(0))).alias("p"),
                         F.slice(phrases, 2, n).alias("q"))
    equal = F.filter(pairs, lambda x: (x["p"]["a"] == x["q"]["a"]) & (x["p"]["b"] == x["q"]["b"])
                     & (x["p"]["c"] == x["q"]["c"]))
    return F.sort_array(F.array_distinct(F.flatten(F.transform(
        equal, lambda x: F.array(x["p"]["i"], x["q"]["i"])))))


def _covered(starts: Column, width: int) -> Column:
    """Number of words covered by windows of ``width`` words that begin at the sorted ``starts``."""
    seen = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(width), x - a["last"])).alias("n"),
                              x.alias("last")))
    return seen["n"].cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """One row per document with its counts and the ratios that rules can bound.

    A null or empty text has no words: its counts are 0 and so are its ratios."""
    known = list(dict.fromkeys([*stop_words, *(w.capitalize() for w in stop_words)]))
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col), text.alias("text"), _words(text).alias("w"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        F.col(id_col), _phrases("w").alias("phrases"),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("w", lambda w: w.isin(known))).alias("n_stop"))
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return counted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _covered(_repeated("phrases"), 3).alias("n_repeat_words"),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                text_col: str = "text", min_words: int = 50,
                max_repeat_percent: int = 50) -> DataFrame:
    """Measures every text and judges it.

    ``base_failed`` marks texts with fewer than ``min_words`` words (so also empty and null ones)
    or mostly made of repeated three-word phrases; ``failed_rules`` names the rules of the table
    that a text fails; ``kept`` is true if neither holds. Repeated rows are judged one by one."""
    measured = text_measures(docs, id_col, text_col)
    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return measured.select("*", base.alias("base_failed"), failed_rules(rules).alias("failed_rules")
                           ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    judged = apply_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "failed_rules")
