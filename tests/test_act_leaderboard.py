"""Tests for act leaderboard point allocation and shuffle volume."""

from math import log

from chartwright import schemas
from chartwright.operators.acts import act_leaderboard
from chartwright.operators.history import dedup_history
from chartwright.operators.numbering import rank_scores
from chartwright.operators.songs import song_base
from tests.helpers import assert_same_table, measure_work, collect_sorted_rows, saturday

LEADERBOARD_SCHEMA = (
    "chart_name string, first_name string, act_name string, "
    "n_songs bigint, n_entries bigint, points double, act_rank int"
)


def test_solos_and_duets_are_aggregated_before_shuffle(spark):
    songs = spark.range(0, 4000, 1, 2).selectExpr(
        "'top' AS chart_name",
        "string(id) AS song_title",
        "if(id % 2 = 0, array('Amy'), array('Salt', 'Pepper')) AS artists",
        "DATE '2024-01-06' AS debut",
        "3L AS n_entries",
        "double(1 + id % 2) AS overall_score",
        "id AS song_id",
    )
    with measure_work(spark) as metrics:
        acts = collect_sorted_rows(act_leaderboard(songs))
    assert acts == [
        ("top", "Amy", "Amy", 2000, 6000, 2000.0, 2),
        ("top", "Salt", "Salt and Pepper", 2000, 6000, 4000.0, 1),
    ]
    assert metrics.rows_shuffled < 100


def test_band_gets_one_share_of_points_regardless_of_credit(spark, as_if_large):
    # Synthetic entries, including duplicates, position conflicts, nulls and edge-case credits.
    credits = ["Salt & Pepper", "Salt & Pepper Feat. Amy", "Amy & Bob", "Bob & Bob"]
    credits += ["Red, Green & Blue", "", None]
    rows = [
        ("top", saturday(n), 1, f"Song {n}", credit) for n, credit in enumerate(credits)
    ]
    rows += [
        rows[1],
        ("top", saturday(0), 1, "Zero", "Rival"),
        ("top", saturday(0), 3, "A", "Low"),
    ]
    rows += [(None, saturday(9), 1, "A", "Amy"), ("top", None, 1, "A", "Amy")]
    rows += [
        ("top", saturday(9), None, "A", "Amy"),
        ("top", saturday(9), 1, None, "Amy"),
    ]
    catalog = spark.createDataFrame(
        [("top", 3)] * 2, "chart_name string, chart_length int"
    )
    history = dedup_history(spark.createDataFrame(rows, schemas.HISTORY), catalog)
    expected = [
        ("top", "Salt", "Salt and Pepper", 2, 2, 1.5 * log(2), 1),
        ("top", "Bob", "Bob", 2, 2, 1.5 * log(2), 1),
        ("top", "Amy", "Amy", 2, 2, log(2), 3),
        ("top", "Red", "Red and Green and Blue", 1, 1, log(2), 3),
        ("top", "", "", 1, 1, log(2), 3),
        ("top", "Low", "Low", 1, 1, 0.0, 6),
    ]
    leaderboard = act_leaderboard(song_base(history))
    assert_same_table(leaderboard, spark.createDataFrame(expected, LEADERBOARD_SCHEMA))


def test_rank_scores_with_keep_columns_matches_join(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id % 1500 AS id",
        "nullif(id % 3, 2) AS chart",
        "nullif(pow(id % 211, 2) / 10000, 1) AS score",
    )
    joined = df.join(rank_scores(df, "chart", "score", "rank"), ["chart", "score"])
    assert collect_sorted_rows(
        rank_scores(df, "chart", "score", "rank", keep=["id"])
    ) == collect_sorted_rows(joined)
