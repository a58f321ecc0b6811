"""Threshold-based quality rules, compiled into a single projection of built-in expressions.

No shuffle or UDF is needed. Each rule bounds a metric or the ratio of two metrics, so adding a rule only takes a new
``QualityRule`` entry. The default rules follow those published for MassiveWeb (Rae et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.frames import expand_struct
from tillwise.llm.texts import WORD_PATTERN, null_to_empty


class QualityRule(NamedTuple):
    """A document passes if ``at_least <= measure / per <= at_most``. Without ``per``, ``measure`` itself is bounded."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.3),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "dup_line_chars", "n_text_chars", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was on as with be by are this at from have "
    "der die und den von das zu mit sich des auf für ist nicht im dem eine ein als "
    "de la le et les en un du une que pour est par dans qui pas sur au avec "
    "el y los del se las por su con no una para es al lo"
).split()

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics for ``text``, the violated rules as ``failed_rules``, and ``kept`` (true if all rules pass).

    The metrics are ``n_text_chars``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_stop_words``
    (exact whole-word matches), ``n_repeat_words`` (words covered by an 8-gram that occurs more than once), ``n_lines``
    (non-blank lines), ``n_dup_lines`` and ``dup_line_chars`` (duplicates of an earlier line), ``n_bullet_lines`` and
    ``n_ellipsis_lines``.

    Each row is evaluated independently on its full text, so duplicate rows get identical results and empty input gives
    empty output. Null text is treated as empty, with all metrics 0. Thresholds are inclusive, and a 0/0 ratio passes.
    Other columns are preserved unless an output column has the same name.
    """

    def evaluate_rules(metrics: Column) -> Column:
        failed = array_compact(
            array(*[when(_violates_rule(rule, metrics), rule.name) for rule in rules])
        )
        return metrics.withField(
            "failed_rules", failed.cast("array<string>")
        ).withField("kept", size(failed) == 0)

    return expand_struct(
        docs,
        _let(_compute_text_metrics(null_to_empty("text"), stop_words), evaluate_rules),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _violates_rule(rule: QualityRule, metrics: Column) -> Column:
    """Check whether the metrics violate the rule, using integer arithmetic to avoid rounding errors at thresholds."""

    def compare_to(threshold: float) -> Column:
        bound = Fraction(str(threshold)).limit_denominator()
        divisor = metrics[rule.per] if rule.per else lit(1)
        return metrics[rule.measure] * bound.denominator - divisor * bound.numerator

    too_low = lit(False) if rule.at_least is None else compare_to(rule.at_least) < 0
    too_high = lit(False) if rule.at_most is None else compare_to(rule.at_most) > 0
    return too_low | too_high


def _compute_text_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    def count_chars(values: Column) -> Column:
        return length(concat_ws("", values))

    def ends_with_ellipsis(line: Column) -> Column:
        return exists(
            lit(list(_ELLIPSES)),
            lambda ellipsis: rtrim(line, lit(" \t\r")).endswith(ellipsis),
        )

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_text_chars": length(text),
            "n_words": size(words),
            "word_chars": count_chars(words),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_matching(
                words, lambda word: word.isin(list(stop_words))
            ),
            "n_repeat_words": _let(
                _hash_ngrams(words, REPEAT_WINDOW), _count_repeated_ngram_words
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(_BULLET_PATTERN)
            ),
            "n_ellipsis_lines": count_matching(lines, ends_with_ellipsis),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _hash_ngrams(words: Column, n: int) -> Column:
    """Return a 64-bit hash of each word n-gram by combining the hashes of its halves. ``n`` must be a power of two."""
    if n == 1:
        return words
    half = n // 2

    def combine_halves(half_hashes: Column) -> Column:
        num_ngrams = greatest(size(half_hashes) - half, lit(0))
        left_halves = F.slice(half_hashes, 1, num_ngrams)
        right_halves = F.slice(half_hashes, half + 1, num_ngrams)
        return zip_with(
            left_halves, right_halves, lambda left, right: xxhash64(left, right)
        )

    return _let(_hash_ngrams(words, half), combine_halves)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort that makes duplicates adjacent is rarely needed."""

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.hash.isin(
                get(ngrams, index - 1).hash, get(ngrams, index + 1).hash
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    ngrams = sort_array(
        transform(
            windows, lambda h, start: struct(h.alias("hash"), start.alias("start"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, _let(_let(ngrams, find_repeat_starts), count_covered_words)
    ).otherwise(0)
