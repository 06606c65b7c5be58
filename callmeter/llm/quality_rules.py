"""Rule-based text quality: a threshold table compiled into column expressions.

Every measure and every rule is a built-in Spark expression, so documents are
judged in the scan's own projection: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = r"[\x20\x09-\x0D]+"
LETTER_OR_SIGN = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Common short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that was for on are as with be this at by from or an a "
    "der die das und ist von mit den für auf ein eine zu im nicht des dem sich auch es "
    "le la les de du et un une est que qui pour dans par sur pas au avec "
    "el los las y en por con para del se no su al lo"
).split()


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; an absent bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Ratios of a text, see ``_ratios``.  Prose stays far inside these bounds.
RULES = (
    Rule("mean_word_chars", low=1.5, high=20),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.05),
    Rule("dup_line_share", high=0.4),
)


def _counts(docs: DataFrame, carried: Column) -> DataFrame:
    """Words, symbols, repeated lines and repeated three-word windows of each text, beside a ``carried`` column."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(LETTER_OR_SIGN))
    words = docs.select(carried.alias("carried"), F.array_remove(F.split(text, BLANKS), "").alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    counted = words.select(
        "carried", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
        F.expr("transform(arrays_zip(slice(words, 1, greatest(size(words) - 2, 0)), "
               "slice(words, 2, greatest(size(words) - 2, 0)), "
               "slice(words, 3, greatest(size(words) - 2, 0))), x -> xxhash64(x))").alias("windows"))
    # Most texts repeat no window.  For the others, a window's hash and position
    # share one number, the position in as many low bits as the text needs, and
    # sorting brings equal windows together.
    low_bits = "(shiftleft(1L, cast(ceil(log2(n_words + 1)) as int)) - 1L)"
    marked = counted.withColumn("low_bits", F.expr(low_bits)).withColumn("windows", F.expr(
        "case when size(array_distinct(windows)) < size(windows) "
        "then sort_array(transform(windows, (x, i) -> (x & ~low_bits) | i)) else array() end"))
    found = marked.withColumn("equal", F.expr(
        "filter(arrays_zip(windows, slice(windows, 2, size(windows))), x -> (x.windows ^ x.`1`) between 0 and low_bits)"))
    found = found.withColumn("repeated", F.expr(
        "sort_array(array_distinct(flatten(transform(equal, x -> array(x.windows & low_bits, x.`1` & low_bits)))))"))
    return found.withColumn("n_repeat_words", F.expr(
        "aggregate(repeated, named_struct('n', 0L, 'at', -3L), "
        "(a, x) -> named_struct('n', a.n + least(3L, x - a.at), 'at', x), a -> a.n)")
    ).drop("windows", "low_bits", "equal", "repeated")


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def _passes(rules: Sequence[Rule]) -> Column:
    ratios = _ratios()
    bounds = [ratios[rule.measure] >= rule.low for rule in rules if rule.low is not None]
    bounds += [ratios[rule.measure] <= rule.high for rule in rules if rule.high is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def _judged(docs: DataFrame, carried: Column, rules: Sequence[Rule], min_words: int, max_repeat_pct: int) -> DataFrame:
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    judged = _counts(docs, carried).withColumn("base_failed", failed).withColumn("kept", ~failed & _passes(rules))
    # The one-row generator keeps later filters from being rewritten into the
    # measures, which would count every text again for each of their parts.
    return judged.select(F.explode(F.array(F.struct(*judged.columns))).alias("judged")).select("judged.*")


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50,
                  max_repeat_pct: int = 50) -> DataFrame:
    """Judge every document of ``docs(doc_id, text, ...)`` by its text alone.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept``.  ``base_failed`` marks
    texts with fewer than ``min_words`` words or with more than
    ``max_repeat_pct`` per cent of their words in repeated three-word windows;
    ``kept`` marks the others that pass every rule.  A null text counts as an
    empty one and fails.  Other columns are ignored; an empty table gives an
    empty result.
    """
    return _judged(docs, F.col("doc_id"), rules, min_words, max_repeat_pct).select(
        F.col("carried").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def passing(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, max_repeat_pct: int = 50) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(docs, F.struct("*"), rules, min_words, max_repeat_pct).filter("kept").select("carried.*")
