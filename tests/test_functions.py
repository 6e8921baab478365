"""Tests for the text, date and score functions against hand-computed examples."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, explode, lit

from chartwright.functions import cleanup, credits, dates, scores, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``transform`` maps each key of ``examples`` to its value."""

    def assert_outputs(transform, examples):
        inputs = spark.range(1).select(explode(lit(list(examples))).alias("given"))
        assert (
            dict(inputs.select("given", transform(col("given"))).collect()) == examples
        )

    return assert_outputs


def test_credits_split_into_names(check):
    check(
        credits.credit_names,
        {
            "Amy Featuring Bob": ["Amy", "Bob"],
            "Amy A Duet With Bob": ["Amy", "Bob"],
            "Amy (Feat. Bob)": ["Amy", "Bob"],
            "Amy (DUET WITH Bob)": ["Amy", "Bob"],
            "Amy (A Duet With Bob)": ["Amy (A", "Bob)"],
            "Amy Duet With Bob\nDuet With Cy": ["Amy", "Bob\nDuet", "Cy"],
            "Amy (With Bob)\nLive": ["Amy (With Bob)\nLive"],
            "Amy (With Bob)\rLive": ["Amy", "Bob\rLive"],
            "Amy, And Bob": ["Amy", "And Bob"],
            "Amy X & Bob": ["Amy", "", "Bob"],
            "Amy\u00a0x\u3000Bob": ["Amy", "Bob"],
            "Amy Ft. Bob": ["Amy Ft. Bob"],
            "Amy---Bob/": ["Amy", "-Bob", ""],
            "": [""],
            None: None,
        },
    )


def test_credit_keys_ignore_order(check):
    check(
        credits.credit_key,
        {
            "Bob & Amy Featuring Dee x Cy": "Amy!-!Bob!~!Cy!-!Dee",
            "Zed Featuring Amy": "Amy!~!Zed",
            "Amy And Bob": "Amy And Bob",
        },
    )
    check(
        lambda credit: credits.credit_key(credit, keep_backing_band=True),
        {"Zed & The Owls & Her Band": "Her Band!-!Zed and The Owls"},
    )


def test_credits_split_into_main_and_featured_names(check):
    def extract_roles(credit):
        tiers = credits.parse_credit_tiers(credit)
        return array(credits.main_names(tiers), credits.featured_names(tiers))

    check(
        extract_roles,
        {"Zed Featuring Cy With Bob": [["Zed"], ["Cy", "Bob"]], "Amy": [["Amy"], None]},
    )


def test_split_names_and_separators_handles_edge_cases(check):
    check(
        lambda credit: credits.split_names_and_separators(credit)[0],
        {
            "Amy (A Duet With Bob)": ["Amy", "Bob"],
            "Amy, And Bob": ["Amy", "Bob"],
            "Amy X & Bob": ["Amy X", "Bob"],
            "Amy X Featuring Bob": ["Amy X", "Bob"],
            " Amy\tFt.  Bob": ["Amy", "Bob"],
            "SandyAnd Andy": ["Sandy", "Andy"],
        },
    )


def test_clean_title_strips_badges_in_legacy_and_default_modes(check):
    check(
        lambda title: array(
            cleanup.clean_title(title, legacy=True), cleanup.clean_title(title)
        ),
        {
            "NEWBlue Sky": ["Blue Sky", "Blue Sky"],
            "RE-\nENTRY Blue Sky": [" Blue Sky", "Blue Sky"],
            "NEW DAY": [" DAY", "NEW DAY"],
            "RENEW": ["RE", "RENEW"],
            "NRE-\nENTRYEW": ["", "NRE-\nENTRYEW"],
            "New Day": ["New Day", "New Day"],
        },
    )


def test_repair_credit_inserts_missing_space_in_legacy_and_default_modes(check):
    check(
        lambda raw: array(
            cleanup.repair_credit(raw, legacy=True), cleanup.repair_credit(raw)
        ),
        {
            "AmyAnd Bob": ["Amy And Bob", "Amy And Bob"],
            "Amyand Bob": ["Amy And Bob", "Amyand Bob"],
            "Amy and Bob": ["Amy and Bob", "Amy and Bob"],
            "Sandy": ["S Andy", "Sandy"],
            "Andy": [" Andy", "Andy"],
        },
    )


def test_fold_normalizes_case_unicode_and_whitespace(check):
    check(
        text.fold, {"\tZOE\u0308 \u00a0Q ": "zoë q", "Amy": "amy", " ": "", None: None}
    )


def test_chart_week_floor_and_ceil_return_saturdays(check):
    friday, saturday, sunday = (date(2024, 1, day) for day in (5, 6, 7))
    check(
        lambda day: array(
            dates.floor_to_chart_week(day), dates.ceil_to_chart_week(day)
        ),
        {
            friday: [date(2023, 12, 30), saturday],
            saturday: [saturday, saturday],
            sunday: [saturday, date(2024, 1, 13)],
        },
    )


def test_parse_request_date(check):
    today = date(2026, 1, 7)
    valid = {"OLDEST": date(1958, 8, 2), "TODAY": today, "2024-1-6": date(2024, 1, 6)}
    invalid = [
        "oldest",
        "1958-08-01",
        "2026-01-08",
        "2024-02-30",
        "2024-01-06\n",
        "2024",
        None,
    ]
    check(
        lambda raw: dates.parse_request_date(raw, today), valid | dict.fromkeys(invalid)
    )


def test_decade_label_in_legacy_and_default_modes(check):
    check(
        lambda day: array(
            dates.decade_label(day, legacy=True), dates.decade_label(day)
        ),
        {
            date(1958, 8, 2): ["1960s", "1950s"],
            date(1969, 12, 31): ["1960s", "1960s"],
            date(1970, 1, 1): ["1970s", "1970s"],
            date(2031, 1, 1): ["2020s", "2030s"],
        },
    )


def test_sum_scores(spark):
    entries = spark.createDataFrame(
        [(1, 100), (2, 100), (100, 100)], ["position", "chart_length"]
    )
    assert entries.agg(*scores.sum_scores()).first() == pytest.approx(
        (1.51, 2, 7.438482)
    )
