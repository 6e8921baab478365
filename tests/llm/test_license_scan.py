"""Test that license detection finds the same notices as a brute-force search."""

import re
from random import Random

import pytest

from chartwright.llm import queries
from chartwright.llm.license_scan import LicenseIndex, find_licenses
from chartwright.llm.license_templates import TEMPLATES
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def best_containment(template, text):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(words, words[1:], words[2:]))

    template_shingles = get_shingles(template)
    text_shingles = get_shingles(text)
    windows = (
        text_shingles[start : start + int(1.25 * len(template_shingles))]
        for start in range(len(text_shingles))
    )
    return max(len(set(template_shingles) & set(window)) for window in windows) / len(
        set(template_shingles)
    )


def test_each_template_matches_only_its_license_at_any_offset():
    index = LicenseIndex()
    for n_prefix_words, (license_id, template) in enumerate(TEMPLATES):
        prefix = generate_prose(n_prefix_words)
        notice = template.upper().replace(" ", "\n * ", 3)
        (match,) = index.find(f"{prefix} {notice} {generate_prose(n_prefix_words % 7)}")
        end = len(prefix) + 1 + len(notice.rstrip(".:"))
        assert match == (license_id, len(prefix) + 1, end, 1.0)


@pytest.mark.parametrize("band_rows", [1, 2])
def test_modified_notices_match_iff_containment_meets_threshold(band_rows):
    rng, outcomes = Random(band_rows), set()
    for trial in range(150):
        template = generate_prose(rng.randint(8, 120), ("template", trial))
        words = template.split()
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["altered"] * rng.randint(
                0, 2
            )
        text = f"{generate_prose(rng.randint(0, 300), trial)} {' '.join(words)} {generate_prose(40)}"
        matches = LicenseIndex([("own", template)], band_rows=band_rows).find(text)
        expected = best_containment(template, text)
        assert [match.containment for match in matches] == [expected] * (
            expected >= 0.8
        )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_finds_notice_across_segment_boundary():
    index, (license_id, template) = LicenseIndex(), max(
        TEMPLATES, key=lambda pair: len(pair[1])
    )
    for n_prefix_words in range(4030, 4110, 4):
        assert [
            match.license
            for match in index.find(f"{generate_prose(n_prefix_words)} {template}")
        ] == [license_id]


def test_handles_edge_cases_and_multiple_notices(spark):
    multi_notice_text = (
        "İ😀 All rights reserved. Released under the MIT License. All rights reserved"
    )
    rows = [
        *EDGE_CASE_TEXTS,
        (None, multi_notice_text),
        (None, multi_notice_text),
        f"{EDGE_CASE_TEXTS[-1]} Licensed under CC0 1.0",
    ]
    docs = make_documents_df(spark, rows, clashing="matches")
    first, second, *unmatched, last = (
        matches for _, matches in collect_sorted_rows(find_licenses(docs))
    )
    assert first == second and not any(unmatched) and last[0].license == "CC0-1.0"
    assert [
        multi_notice_text[match.start : match.end] for match in first
    ] == multi_notice_text[3:].split(". ")
    assert find_licenses(docs.limit(0)).count() == 0


def test_index_allows_empty_template_list_and_rejects_short_templates():
    assert LicenseIndex([]).find(generate_prose(20)) == []
    with pytest.raises(ValueError, match="shorter"):
        LicenseIndex([("MIT", "MIT License")])


def test_report_finds_sample_notices_without_false_positives(spark, sample_dir):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = queries.document_licenses(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.licenses for row in rows)
    for row in rows:
        normalized_text = " ".join(re.findall(r"[^\W_]+", row.text.lower()))
        assert row.licenses == ",".join(
            license_id
            for license_id, phrase in phrases.items()
            if phrase in normalized_text
        )


@pytest.mark.parametrize(
    ("version", "expected"), [("2.1", "LGPL-2.1"), ("3", "LGPL-3.0")]
)
def test_distinguishes_license_versions(version, expected):
    notice = f"Licensed under the GNU Lesser General Public License, version {version}."
    assert [match.license for match in LicenseIndex().find(notice)] == [expected]
