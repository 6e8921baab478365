"""Tests that quality metrics match a Python reference and that rules reject low-quality text."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import count

from chartwright.llm import queries
from chartwright.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "ab",
        "#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "go " * 30_000,
        *random_texts,
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, texts, clashing="id verdict kept n_words")
    )
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(quality_df, "doc_id", *COUNT_COLUMNS) == expected


def test_each_rule_rejects_text_that_violates_it(spark):
    clean = generate_prose(200)
    words, lines = clean.split(), clean.split("\n")
    cases = [
        (clean, []),
        (generate_prose(50), []),
        (generate_prose(49), ["n_words"]),
        (None, ["n_words"]),
        (f"{clean} {'x' * 2000}", ["mean_word_length"]),
        (clean.replace(" ", "# ", 30), ["symbols_per_word"]),
        (
            " ".join(word.upper() if len(word) > 3 else word for word in words),
            ["capital_ratio"],
        ),
        (" ".join(word for word in words if len(word) > 5), ["stop_word_ratio"]),
        (" ".join(words * 2), ["repeat_word_ratio"]),
        (clean + "\nHome" * 20, ["dup_line_ratio"]),
        ("\n".join(f" - {line}" for line in lines), ["bullet_line_ratio"]),
        ("\n".join(f"{line}… " for line in lines), ["ellipsis_line_ratio"]),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, [text for text, _ in cases]))
    expected = [
        (n, failed_rules, not failed_rules) for n, (_, failed_rules) in enumerate(cases)
    ]
    assert collect_sorted_rows(quality_df, "doc_id", "failed_rules", "kept") == expected


def test_skips_stop_word_rule_for_language_without_stop_word_list(spark):
    text = " ".join(word for word in generate_prose(200).split() if len(word) > 5)
    docs = spark.createDataFrame(
        [(text, lang) for lang in ("en", "fi", None)], ["text", "lang"]
    )
    assert collect_sorted_rows(filter_by_quality(docs, lang_col="lang"), "lang") == [
        ("fi",)
    ]


def test_custom_rules_filter_rows_without_modifying_them(spark):
    docs = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a b c"), (2, "a")], clashing="kept"
    )
    filtered_df = filter_by_quality(docs, [QualityRule("n_words", 2, 3)])
    assert collect_sorted_rows(filtered_df) == [
        (None, "a b c", "clash"),
        *[(1, "a b", "clash")] * 2,
    ]
    assert filter_by_quality(docs, []).count() == 4
    assert evaluate_quality(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(docs, [QualityRule("beauty", 1)])


def test_report_is_single_native_projection_and_matches_labels(
    spark, sample_dir, capsys
):
    report = queries.document_quality(spark, sample_dir)
    report.explain()
    assert not re.search("Python|Arrow|Exchange|Generate", capsys.readouterr().out)
    rows = report.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0


def test_filter_computes_metrics_once_per_text(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    plan = (
        filter_by_quality(docs).select(count("*"))._jdf.queryExecution().optimizedPlan()
    )
    assert plan.toString().count("xxhash64") == 1
