"""Tests for the weekly aggregation of artist points and its shuffle volume."""

from datetime import date, timedelta

import pytest

from chartwright import schemas
from chartwright.operators.artists import weekly_artist_chart
from chartwright.operators.history import dedup_history
from tests.helpers import measure_work, collect_sorted_rows, saturday


def collect_artist_chart(spark, rows, length, top=100):
    charts = [("top", length), ("soul", length)]
    catalog_df = spark.createDataFrame(charts, "chart_name string, chart_length int")
    history_df = dedup_history(
        spark.createDataFrame(rows, schemas.HISTORY), catalog_df.hint("broadcast")
    )
    return collect_sorted_rows(weekly_artist_chart(history_df, top))


def test_quarterly_aggregation_and_ranking_limit_shuffled_rows(spark, as_if_large):
    rows = [
        (
            "top",
            saturday(week),
            position,
            "Song",
            f"Singer {position} & Guest {position}",
        )
        for week in range(104)
        for position in range(1, 51)
    ]
    with measure_work(spark) as metrics:
        assert len(collect_artist_chart(spark, rows, length=50, top=5)) == 104 * 5
    # Deduplicating the history already shuffles each input row once.
    assert metrics.rows_shuffled < 1.5 * len(rows)


@pytest.mark.parametrize("first_day", [date(1969, 7, 1), date(2023, 4, 1)])
def test_each_date_is_aggregated_into_its_chart_week(spark, as_if_large, first_day):
    # Both date ranges cross a year boundary; the second includes a quarter with 14 Saturdays.
    days = [first_day + timedelta(n) for n in range(400)]
    weeks = [day - timedelta((day.weekday() + 2) % 7) for day in days]
    expected = [(week, 1, "Amy", weeks.count(week), 1) for week in sorted(set(weeks))]
    assert (
        collect_artist_chart(
            spark, [("top", day, 1, "Song", "Amy") for day in days], length=1
        )
        == expected
    )


def test_allocates_points_for_edge_case_rows_and_credits(spark, as_if_large):
    # Synthetic entries covering duplicates, position conflicts, nulls and malformed credits.
    week = date(2023, 12, 30)
    next_year_date = date(2024, 1, 2)
    rows = [
        *[("top", week, 1, "Sky", "Amy & Amy & Bob &")] * 2,
        ("top", week, 1, "Zero", "Rival"),
        ("top", week, 2, "Sea", ""),
        ("top", next_year_date, 3, "Sun", "Amy"),
        ("soul", week, 4, "Sun", "Bob"),
        ("soul", week, 5, "Sun", "Too Low"),
        ("folk", week, 1, "Sun", "Unknown Chart"),
        (None, week, 1, "Sun", "Amy"),
        ("soul", None, 1, "Sun", "Amy"),
        ("soul", week, None, "Sun", "Amy"),
        ("soul", week, 1, None, "Amy"),
        ("soul", week, 1, "Sun", None),
    ]
    assert collect_artist_chart(spark, rows, length=4) == [
        (week, 1, "Amy", 1.0, 1),
        (week, 2, "Bob", 0.5, 2),
    ]
