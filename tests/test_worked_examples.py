"""Tests on small synthetic chart histories with hand-computed expected results."""

from datetime import timedelta

import pytest

from chartwright.plans import artists, songs, store
from tests import odd_rows
from tests.helpers import collect_sorted_rows, saturday


@pytest.fixture
def folder_with(tmp_path):
    """Return a function that writes the input tables for a three-position chart.

    It takes each week's entries as (title, credit) pairs or plain titles.
    """

    def write_chart_tables(songs_by_week: dict[int, list]) -> str:
        history_rows = [
            (
                "top",
                saturday(week),
                position,
                *((song, "Amy") if isinstance(song, str) else song),
            )
            for week, week_songs in songs_by_week.items()
            for position, song in enumerate(week_songs, 1)
        ]
        tables = {"chart_catalog": [(1, "top", 3, [])], "chart_history": history_rows}
        return odd_rows.write_tables(tmp_path, tables)

    return write_chart_tables


# Week 2 has no edition. Song b appears twice in week 3, and x's position exceeds the chart length.
FOUR_EDITIONS = {0: list("abc"), 1: list("badx"), 3: list("bbc"), 4: list("cab")}


def test_artists_always_credited_together_are_grouped_into_one_act(spark, folder_with):
    songs_by_week = {
        0: [("One", "Salt & Pepper")],
        1: [("Two", "Salt & Pepper Featuring Amy")],
    }
    folder = folder_with(songs_by_week | {2: [("Three", "Amy")]})
    assert collect_sorted_rows(artists.act_table(spark, folder)) == [
        ("top", "Amy", "Amy", ["Amy"], [1, 2], saturday(1)),
        ("top", "Salt", "Salt and Pepper", ["Salt", "Pepper"], [0, 1], saturday(0)),
    ]


def test_songs_are_deduplicated_by_title_and_ordered_artist_names(spark, folder_with):
    first_week_songs = [("Sky", "B & A"), ("Sky", "A & B"), ("Sky", "A")]
    folder = folder_with(
        {0: first_week_songs, 1: [("Sky", "A Featuring B"), ("Air", "a")]}
    )
    assert collect_sorted_rows(songs.song_base(spark, folder)) == [
        ("top", 0, "Sky", ["A"], saturday(0)),
        ("top", 1, "Sky", ["A", "B"], saturday(0)),
        ("top", 2, "Sky", ["B", "A"], saturday(0)),
        ("top", 3, "Air", ["a"], saturday(1)),
    ]


def test_movement_is_measured_against_previous_edition(spark, folder_with):
    movement_df = songs.weekly_movement(spark, folder_with(FOUR_EDITIONS)).drop(
        "chart_name", "artist"
    )
    assert collect_sorted_rows(movement_df) == [
        (saturday(0), "a", 1, None, 1, 1, "new"),
        (saturday(0), "b", 2, None, 2, 1, "new"),
        (saturday(0), "c", 3, None, 3, 1, "new"),
        (saturday(1), "a", 2, 1, 1, 2, "down"),
        (saturday(1), "b", 1, 2, 1, 2, "up"),
        (saturday(1), "d", 3, None, 3, 1, "new"),
        (saturday(3), "b", 1, 1, 1, 3, "same"),
        (saturday(3), "c", 3, None, 3, 2, "re_entry"),
        (saturday(4), "a", 2, None, 1, 3, "re_entry"),
        (saturday(4), "b", 3, 1, 1, 4, "down"),
        (saturday(4), "c", 1, 3, 1, 3, "up"),
    ]


def test_chart_run_ends_at_first_edition_without_song(spark, folder_with):
    runs_df = songs.song_chart_runs(spark, folder_with(FOUR_EDITIONS)).drop(
        "chart_name", "artist"
    )
    assert collect_sorted_rows(runs_df) == [
        ("a", 1, saturday(0), saturday(1), 2, 1, 2, 1, saturday(0), False),
        ("a", 2, saturday(4), saturday(4), 1, 2, 2, 2, saturday(4), True),
        ("b", 1, saturday(0), saturday(4), 4, 2, 3, 1, saturday(1), True),
        ("c", 1, saturday(0), saturday(0), 1, 3, 3, 3, saturday(0), False),
        ("c", 2, saturday(3), saturday(4), 2, 3, 1, 1, saturday(4), True),
        ("d", 1, saturday(1), saturday(1), 1, 3, 3, 3, saturday(1), False),
    ]


def test_store_gaps_reports_missing_saturdays_between_stored_dates(spark, tmp_path):
    monday = saturday(5) + timedelta(days=2)
    stored_weeks = [("top", day) for day in [*map(saturday, (0, 1, 3, 8)), monday]]
    stored_weeks += [("TOP", saturday(2)), ("late", monday), ("late", saturday(7))]
    folder = odd_rows.write_tables(
        tmp_path,
        {
            "charts": [
                (chart_id, *week_key) for chart_id, week_key in enumerate(stored_weeks)
            ]
        },
    )
    assert collect_sorted_rows(store.store_gaps(spark, folder)) == [
        ("late", saturday(6), saturday(6), 1),
        ("top", saturday(2), saturday(2), 1),
        ("top", saturday(4), saturday(7), 4),
    ]
