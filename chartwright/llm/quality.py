"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

A *word* is a run of anything but ASCII whitespace. A *line* ends at a line feed and counts only
if it contains a word. Metrics are computed per row on the full text, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)


class QualityRule(NamedTuple):
    """A document fails if ``measure`` is outside the inclusive bounds. None means unbounded."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("capital_ratio", at_most=0.6),
    QualityRule("stop_word_ratio", at_least=0.04),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.6),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.5),
)

# The most common function words of each language, in alphabetical order.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les par pas pour que qui sur un une",
}

# Maps each ratio to its (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_COUNTS = tuple(
    dict.fromkeys(count for pair in _RATIOS.values() for count in reversed(pair))
)
_WINDOW_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = None,
) -> DataFrame:
    """Return the id, all counts and ratios, ``failed_rules`` and ``kept`` for each input row.

    Null text is treated as empty: its counts are 0 and its ratios null. A null metric never fails
    a rule. Duplicate rows and null ids are evaluated as usual. Other columns are ignored, and
    empty input returns no rows. The cost is O(n log n) for a text of n words.
    """
    result = build_quality_result(
        col(text_col), rules, col(lang_col) if lang_col else None
    )
    evaluated = docs.select(col(id_col).alias("id"), result.alias("verdict"))
    return evaluated.select(col("id").alias(id_col), "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_col: str = "text",
    lang_col: str | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    result = build_quality_result(
        col(text_col), rules, col(lang_col) if lang_col else None
    )
    return docs.filter(result["kept"])


def build_quality_result(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    lang: Column | None = None,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> Column:
    """Build a struct column of all metrics, ``failed_rules`` and ``kept``.

    Stop words from all listed languages count, since texts can be multilingual or mislabelled. If
    ``lang`` has no stop word list, the stop word count is null and its rule is skipped.
    """
    unknown = {rule.measure for rule in rules} - {*_COUNTS, *_RATIOS}
    if unknown:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    has_stop_list = (
        lit(True) if lang is None else lang.isNull() | lang.isin(*stop_words)
    )

    def apply_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in _COUNTS}
        metrics["n_stop_words"] = when(has_stop_list, metrics["n_stop_words"])
        for name, (numerator, denominator) in _RATIOS.items():
            metrics[name] = try_divide(metrics[numerator], metrics[denominator])
        failures = (
            when(_fails_rule(rule, metrics[rule.measure]), rule.measure)
            for rule in rules
        )
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return _struct(
            **metrics, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    vocabulary = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    return _let(
        _compute_counts(coalesce(text.cast("string"), lit("")), vocabulary), apply_rules
    )


def _fails_rule(rule: QualityRule, value: Column) -> Column:
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _compute_counts(text: Column, stop_words: list[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        stop_word_variants = [*stop_words, *map(str.capitalize, stop_words)]
        return _struct(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            n_stop_words=_count_if(words, lambda word: word.isin(stop_word_variants)),
            n_repeat_words=_count_repeat_words(words),
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            n_bullet_lines=_count_if(
                lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s")
            ),
            n_ellipsis_lines=_count_if(lines, _ends_in_ellipsis),
        )

    # Java's \s matches exactly the ASCII whitespace characters.
    words = array_remove(split(text, r"\s"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(_struct(words=words, lines=lines), build_counts)


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once.

    Sorting makes duplicates adjacent. Integers sort fastest, so a first pass sorts hashes with the
    position packed into the low 32 bits. Only the resulting candidates are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def resolve_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        return _struct(window=concat_ws(" ", *get_ngram(start)), start=start)

    def get_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + offset for offset in range(_WINDOW_WORDS)))

    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    candidates = _filter_repeated(
        transform(first_words, pack_hash), lambda x: shiftright(x, 32)
    )
    duplicates = _filter_repeated(
        transform(candidates, resolve_ngram), lambda x: x["window"]
    )
    return size(array_distinct(flatten(transform(duplicates, get_positions))))


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must order them by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return _let(sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. The optimizer may inline a plain alias into a per-element lambda."""
    return transform(array(value), body)[0]


def _count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
