"""Tests for the number of times each query shuffles the history rows."""

import re
from datetime import date

import pytest

from chartwright import schemas
from chartwright.operators.acts import merge_acts
from chartwright.operators.crossovers import song_crossovers
from chartwright.operators.history import dedup_history
from chartwright.plans import all_queries
from tests.helpers import measure_work, collect_sorted_rows, saturday

QUERIES = all_queries()
N_WEEKS, LENGTH, WEEKS_PER_SONG = 200, 50, 20


@pytest.fixture(scope="module")
def shuffles_per_row(spark, tmp_path_factory):
    """Return a helper that measures a query's shuffled rows per input row.

    Queries run on a single chart of long-running songs, with AQE partition coalescing disabled.
    """
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("lasting")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    rows = [
        (
            "top",
            saturday(week),
            position,
            f"Song {week // WEEKS_PER_SONG}",
            f"Singer {position}",
        )
        for week in range(N_WEEKS)
        for position in range(1, LENGTH + 1)
    ]
    session.createDataFrame(rows, schemas.HISTORY).write.parquet(
        f"{folder}/chart_history.parquet"
    )
    catalog = session.createDataFrame(
        [("top", LENGTH)], "chart_name string, chart_length int"
    )
    catalog.write.parquet(f"{folder}/chart_catalog.parquet")

    def measure(query_name):
        with measure_work(session) as metrics:
            assert QUERIES[query_name](session, str(folder)).collect()
        return metrics.rows_shuffled / len(rows)

    return measure


@pytest.mark.parametrize(
    "name",
    [
        "act_leaderboard",
        "artist_careers",
        "act_table",
        "song_table",
        "artist_songs",
        "song_base",
        "best_songs_by_decade",
        "year_end_charts",
        "debut_cohort_retention",
    ],
)
def test_songs_are_aggregated_before_second_shuffle(shuffles_per_row, name):
    assert shuffles_per_row(name) < 1.6


def count_column_shuffles(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*[\[ ]{column}#", plan))


@pytest.mark.parametrize("name", ["weekly_turnover", "weekly_movement"])
def test_adding_editions_does_not_reshuffle_history(
    spark, odd_dir, as_if_large, plan_of, name
):
    dedup_shuffles = count_column_shuffles(
        "position", plan_of(QUERIES["history_dedup"](spark, odd_dir))
    )
    # The only additional shuffle partitions the rows by song.
    assert (
        count_column_shuffles("position", plan_of(QUERIES[name](spark, odd_dir)))
        == dedup_shuffles + 1
    )


def test_artist_names_shuffle_once_for_aggregation_and_once_for_ranking(
    spark, odd_dir, plan_of
):
    assert (
        count_column_shuffles(
            "artist_name", plan_of(QUERIES["weekly_artist_chart"](spark, odd_dir))
        )
        == 2
    )


def test_merge_acts_groups_by_song_ids_without_sha2(spark, plan_of):
    song_ids_by_artist = {
        "Salt": [0, 1],
        "Pepper": [0, 1],
        "Amy": [0, 1, 1],
        "Bob": [0],
    }
    artists = spark.createDataFrame(
        [
            ("top", *entry, saturday(0), billing)
            for billing, entry in enumerate(song_ids_by_artist.items())
        ],
        "chart_name string, artist_name string, song_ids array<bigint>, debut date, billing int",
    )
    acts = merge_acts(artists)
    assert "sha2" not in plan_of(acts)
    assert collect_sorted_rows(acts, "act_name") == [
        ("Amy",),
        ("Bob",),
        ("Salt and Pepper",),
    ]


@pytest.mark.parametrize(("name", "steps"), [("artist_songs", 3), ("song_base", 2)])
def test_credits_are_merged_and_aggregated_in_one_shuffle(
    shuffles_per_row, name, steps
):
    # Songs spanning a year boundary and the per-debut counts add fewer rows than an extra shuffle.
    assert (shuffles_per_row(name) - 1) * WEEKS_PER_SONG < steps + 1


def test_crossover_uses_best_position_of_latest_week_across_years(spark):
    entries = [
        ("top", date(1969, 12, 20), 1),
        ("top", date(1969, 12, 27), 9),
        ("top", date(1969, 12, 27), 4),
        ("top", date(1970, 1, 10), 2**31 - 1),
        ("top", date(1970, 1, 11), 2),
        ("folk", date(1970, 1, 3), 7),
        ("soul", date(1970, 1, 10), 8),
    ]
    history = spark.createDataFrame(
        [(*entry, "Sky", "Amy") for entry in entries], schemas.HISTORY
    )
    actual = collect_sorted_rows(
        song_crossovers(history), "chart_name", "lag_days", "origin_position"
    )
    assert actual == [("folk", 14, 4), ("soul", 21, 2**31 - 1)]


def test_crossovers_aggregate_weeks_per_song_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chart_name_expr = "string(id % 2) AS chart_name"
    history = session.range(2000).selectExpr(
        chart_name_expr,
        "date_add(DATE '2024-01-06', int(id / 100) * 7) AS chart_date",
        "int(id % 100 / 2) + 1 AS position",
        "string(position) AS song_title",
        "concat('Singer ', position) AS artist",
    )
    catalog = session.range(2).selectExpr(chart_name_expr, "50 AS chart_length")
    with measure_work(session) as metrics:
        assert len(song_crossovers(dedup_history(history, catalog)).collect()) == 50
    assert metrics.rows_shuffled < 2000 * 1.1
