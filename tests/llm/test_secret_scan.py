"""Tests for secret detection by regex pattern and learned format. All credentials are fake."""

import hashlib
import re
from itertools import product
from random import Random
from string import ascii_letters, ascii_uppercase, digits
from unittest.mock import Mock

import pyarrow as pa
import pytest

from chartwright.llm import queries, secret_scan
from chartwright.llm.automata import infer_automaton
from chartwright.llm.secret_scan import (
    ORDINARY_LABEL,
    SecretModel,
    find_secrets,
    label_examples,
    learn_formats,
    redact_secrets,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

# Synthetic formats, as (prefix, body alphabet, body length).
SECRET_FORMATS = {
    "service": ("demo_", ascii_letters + digits, 30),
    "account": ("TEST", ascii_uppercase + digits, 20),
    "session": ("s-", "0123456789abcdef", 24),
}


def generate_fake_secrets(prefix, alphabet, length, count, seed):
    rng = Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def find_secrets_by_regex(text, with_names=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    matches = [
        (match.start(0 if with_names else group), order, kind, match.end(group))
        for order, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference_regex(spark):
    rng = Random(2)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "PASSWD",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "7" * 6,
        "ab" * 8,
    ]
    fragments += ["😀", "\n", "x"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} 😀 token = '{'ab' * 16}'"]
    result_df = find_secrets(
        make_documents_df(spark, texts, clashing="spans"), SecretModel()
    )
    assert collect_sorted_rows(result_df) == [
        (n, find_secrets_by_regex(text)) for n, text in enumerate(texts)
    ]


def test_automaton_models_fixed_prefix_as_chain_and_random_body_as_loop():
    automaton = infer_automaton(
        generate_fake_secrets(*SECRET_FORMATS["service"], count=300, seed=1)
    )
    (unseen,) = generate_fake_secrets(*SECRET_FORMATS["service"], count=1, seed=2)
    assert 6 <= len(automaton.steps) <= 12
    assert automaton.bits(unseen) == pytest.approx(30 * 5.95, abs=12)
    assert automaton.bits(f"omed_{unseen[5:]}") > automaton.bits(unseen) + 25


def test_automaton_defines_probability_distribution():
    automaton = infer_automaton(["ab" * (1 + n % 3) for n in range(300)])
    strings = ("".join(x) for size in range(11) for x in product("ab", repeat=size))
    assert 0.9 < sum(2 ** -automaton.bits(text) for text in strings) <= 1


def test_detects_held_out_credentials_and_rejects_lookalikes(spark):
    rows = [
        (name, x)
        for name, fmt in SECRET_FORMATS.items()
        for x in generate_fake_secrets(*fmt, count=600, seed=1)
    ]
    rows += [(ORDINARY_LABEL, word) for word in generate_prose(500).split()] + [
        (None, "x"),
        ("rare", "x1" * 9),
    ]
    model = learn_formats(spark.createDataFrame(rows, "label string, example string"))
    assert {fmt.label for fmt in model.formats} == set(SECRET_FORMATS)
    for fmt in SECRET_FORMATS.values():
        assert (
            sum(
                map(model.is_credential, generate_fake_secrets(*fmt, count=500, seed=2))
            )
            >= 490
        )
    lookalikes = [
        *generate_fake_secrets("", ascii_letters + digits, 35, count=300, seed=3),
        *generate_fake_secrets("demo_", "/.x1", 30, count=100, seed=3),
        *generate_fake_secrets("", digits, 24, count=100, seed=3),
        *(generate_prose(12, n).title().replace(" ", "")[:35] for n in range(500)),
    ]
    assert sum(map(model.is_credential, lookalikes)) <= 10


def test_format_learned_from_assignments_detects_standalone_secrets(spark):
    *assigned_keys, standalone_key = generate_fake_secrets(
        *SECRET_FORMATS["service"], count=80, seed=4
    )
    texts = [
        f"{generate_prose(30, key)} api_key={key} {generate_prose(9)}"
        for key in assigned_keys
    ]
    dots = "." * 1_000_000
    docs = make_documents_df(
        spark,
        [
            f"é use {standalone_key}.",
            f"see host/v1/{standalone_key}/x",
            dots,
            *EDGE_CASE_TEXTS,
            *texts,
        ],
    )
    spans_by_doc = dict(
        collect_sorted_rows(find_secrets(docs, learn_formats(label_examples(docs))))
    )
    assert (spans_by_doc.pop(0), spans_by_doc.pop(1)) == (
        [("format", 6, 41)],
        [("format", 12, 47)],
    )
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == {
        "assign"
    }


def test_long_word_does_not_trigger_pattern_scan(monkeypatch):
    *training_keys, standalone_key = generate_fake_secrets(
        "k9", ascii_letters + digits, 14, count=200, seed=5
    )
    model = SecretModel((secret_scan._learn_format("short", training_keys),))
    pattern_spy = Mock(wraps=secret_scan._pattern_spans)
    monkeypatch.setattr(secret_scan, "_pattern_spans", pattern_spy)
    spans = model.scan(
        pa.array(
            ["a counterrevolutionary act", f"😀é {standalone_key}..", "token=12345678"]
        )
    )
    assert spans == [[], [("format", 3, 19)], [("assign", 6, 14)]]
    assert [call.args[0] for call in pattern_spy.call_args_list] == ["token=12345678"]


def test_long_tokens_match_reference_regex():
    rng = Random(6)
    for _ in range(2000):
        text = "".join(
            rng.choices(["a1_B" * 2, "x", "." * 5, ".", " ", "é", "😀", "?"], k=12)
        )
        expected = [token.span() for token in secret_scan._TOKEN.finditer(text)]
        assert [
            token.span() for token in secret_scan._iter_long_tokens(text)
        ] == expected


def test_redaction_changes_only_secrets(spark):
    text_with_secrets = f'😀 token = "{"ab" * 20}" and AKIA{"Q7" * 8}.'
    docs = make_documents_df(
        spark,
        [(1, text_with_secrets), (1, text_with_secrets), (None, "clean"), (2, None)],
        clashing="spans",
    )
    assert collect_sorted_rows(redact_secrets(docs, SecretModel())) == [
        (None, "clean", "clash"),
        *[(1, '😀 token = "[REDACTED]" and [REDACTED].', "clash")] * 2,
        (2, None, "clash"),
    ]


def test_empty_input_returns_no_formats_and_no_rows(spark):
    docs = make_documents_df(spark, [])
    model = learn_formats(label_examples(docs))
    assert model == SecretModel() and find_secrets(docs, model).count() == 0


def test_report_lists_pattern_matches_and_does_not_flag_clean_texts(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = queries.document_secrets(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.spans for row in rows)
    for row in rows:
        spans = find_secrets_by_regex(row.text, with_names=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😀 Token = "{"ab" * 16}" and passwd=1234567']
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:43,hex:11:43",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
