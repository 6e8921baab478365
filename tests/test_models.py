"""Tests for models and estimates: held-out accuracy, data leakage and determinism."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, datediff, lit, when

from chartwright import schemas
from chartwright.models import bands, directory, forecasts, recommendations
from chartwright.models.neighbours import nearest_neighbours
from chartwright.plans import history, models, songs, sql
from chartwright.plans.inputs import CUTOFF, load_deduplicated_history
from chartwright.schemas import CHART_SONG_KEY
from chartwright.sources.scratch import materialize
from chartwright.sources.tables import Tables
from tests.helpers import (
    assert_same_table,
    database,
    measure_work,
    collect_sorted_rows,
    saturday,
)


def query_history(data_dir, query):
    """Run a SQL query with the deduplicated, scored history available as the ``history`` CTE."""
    return database(data_dir).sql(
        f"WITH history AS ({sql.build_statement('scored_history')}) {query}"
    )


def load_trajectories(data_dir, min_dates=1):
    song_histories = query_history(
        data_dir,
        "SELECT chart_name, song_title, artist, min(chart_date), "
        "list((chart_date, longevity_score)) "
        f"FROM history GROUP BY ALL HAVING count(DISTINCT chart_date) >= {min_dates}",
    )
    return {
        tuple(song): np.array(
            [
                max(
                    [
                        0,
                        *(
                            score
                            for day, score in rows
                            if (day - debut).days // 7 == week
                        ),
                    ]
                )
                for week in range(20)
            ]
        )
        for *song, debut, rows in song_histories.fetchall()
    }


def test_band_classifier_balanced_accuracy(spark, sample_dir):
    actual = models.band_credit_classifier(spark, sample_dir).collect()
    recalls = [
        np.mean(
            [
                row.predicted == label
                for row in actual
                if row.held_out and row.label is label
            ]
        )
        for label in (True, False)
    ]
    assert np.mean(recalls) >= 0.9


def test_band_classifier_ignores_held_out_labels(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    actual = bands.classify_credits(tables.history(), tables.credit_labels())
    expected = database(odd_dir).sql(
        "SELECT artist, nullif(avg(is_one_act::INT), 0.5) > 0.5 AS label, "
        "length(artist) % 5 = 0 AS held_out "
        "FROM (FROM credit_labels UNION ALL BY NAME FROM chart_history) "
        "WHERE artist IS NOT NULL GROUP BY artist"
    )
    assert_same_table(actual.select(expected.columns), expected.to_arrow_table())
    assert all(0 <= row.p_one_act <= 1 for row in actual.collect())
    flip_expr = col("is_one_act") != (F.length("artist") % 5 == 0)
    flipped_labels = tables.credit_labels().withColumn("is_one_act", flip_expr)
    flipped_result = bands.classify_credits(tables.history(), flipped_labels)
    assert_same_table(flipped_result.drop("label"), actual.drop("label"))


def test_directory_merges_spelling_variants_without_splitting_bands(spark, sample_dir):
    # Add synthetic credits, some deliberately misspelled, to the sample that trains the classifier.
    titles_by_credit = {
        "Saltwater & Peppercorn": ["One", "Two", "Three", "Four", "Five"],
        "SALTWATER  And PEPPERCORN": ["One"],
        "Saltwater & Pepercorn": ["Two"],
        "Marianne Oak": ["Six", "Seven", "Eight"],
        "Mariane Oak": ["Six"],
        "Marianna Oak": ["Unrelated"],
        "Marianne Oak (Feat. Saltwater & Peppercorn)": ["Nine"],
        "Quentin Elm & His Lanterns Ft. Marianne Oak": ["Ten"],
    }
    rows = [
        ("top", saturday(0), 1, title, credit)
        for credit in titles_by_credit
        for title in titles_by_credit[credit]
    ]
    tables = Tables(spark, sample_dir)
    raw_history = tables.history().union(spark.createDataFrame(rows, schemas.HISTORY))
    acts = defaultdict(list)
    for credit, _, _, act in collect_sorted_rows(
        directory.credit_acts(raw_history, tables.credit_labels())
    ):
        acts[credit].append(act)
    band = "Saltwater & Peppercorn"
    singer = "Marianne Oak"
    assert [acts[credit] for credit in titles_by_credit] == [
        *[[band]] * 3,
        *[[singer]] * 2,
        ["Marianna Oak"],
        [singer, band],
        ["Quentin Elm & His Lanterns", singer],
    ]
    credits_with_letters = (
        raw_history.filter(col("artist").rlike(r"\p{L}")).select("artist").distinct()
    )
    assert {row.artist for row in credits_with_letters.collect()} <= set(acts)


def test_directory_compares_all_titles_of_similar_names(spark):
    # Synthetic name pairs at edit distance 1, each sharing only one of their many titles.
    names = [
        (f"Marianne {surname}", f"Mariane {surname}")
        for surname in ("Oak", "Birch", "Spruce")
    ]
    rows = [
        ("top", saturday(0), 1, title, name)
        for pair in names
        for name in pair
        for title in [
            f"Shared by {pair[0]}",
            *(f"{name} {n}" for n in range(len(name) * 3)),
        ]
    ]
    rows += [("top", saturday(0), 1, title, "Rosalind Elm") for title in "23456"]
    rows += [("top", saturday(0), 1, title, "Rosalynd Elm") for title in "13456"]
    labels = spark.createDataFrame([], schemas.CREDIT_LABELS)
    acts = directory.artist_directory(
        spark.createDataFrame(rows, schemas.HISTORY), labels
    )
    pairs = [*names, ("Rosalind Elm", "Rosalynd Elm")]
    assert collect_sorted_rows(acts, "act_name", "spelling") == sorted(
        (p[0], x) for p in pairs for x in p
    )


def test_directory_maps_each_spelling_once_to_most_frequent_variant(spark, odd_dir):
    actual = models.canonical_artist_directory(spark, odd_dir).collect()
    assert len({row.spelling for row in actual}) == len(actual) > 0
    for row in actual:
        variants = [other for other in actual if other.act_name == row.act_name]
        assert (
            row.act_name
            == min(variants, key=lambda other: (-other.n_rows, other.spelling)).spelling
        )
        assert (row.act_spellings, row.act_rows) == (
            len(variants),
            sum(other.n_rows for other in variants),
        )


def test_top_ten_examples_and_labels_match_sql(spark, data_dir):
    expected = query_history(
        data_dir,
        "SELECT chart_name, song_title, artist, debut, "
        "bool_or(position <= 10 AND chart_date <= debut + 182) AS label, "
        "length(song_title) % 5 = 0 AS held_out FROM (SELECT *, min(chart_date) OVER "
        "(PARTITION BY chart_name, song_title, artist) AS debut FROM history) "
        "GROUP BY ALL HAVING min(position) FILTER (chart_date <= debut + 14) > 10",
    )
    actual = models.top_ten_prediction(spark, data_dir)
    assert_same_table(actual.drop("p_top_ten"), expected.to_arrow_table())
    assert all(0 <= row.p_top_ten <= 1 for row in actual.collect())


def test_top_ten_prediction_held_out_auc(spark, sample_dir):
    held_out_rows = (
        models.top_ten_prediction(spark, sample_dir).filter("held_out").collect()
    )
    positive_scores = np.array([row.p_top_ten for row in held_out_rows if row.label])
    negative_scores = np.array(
        [row.p_top_ten for row in held_out_rows if not row.label]
    )
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.8


def test_top_ten_prediction_does_not_leak_future_weeks_or_held_out_labels(
    spark, sample_dir
):
    debut = F.min("chart_date").over(Window.partitionBy(*CHART_SONG_KEY))
    history_df = materialize(
        load_deduplicated_history(spark, sample_dir).withColumn(
            "age", datediff("chart_date", debut)
        )
    )
    # Perturb positions in all later weeks, but cross the label threshold only for held-out songs.
    position = col("position")
    held_out = F.length("song_title") % 5 == 0
    new_position = when((position <= 10) != held_out, 1).otherwise(25)
    perturbed_history = history_df.withColumn(
        "position", when(col("age") > 14, new_position).otherwise(position)
    )
    baseline, perturbed = map(
        forecasts.top_ten_prediction, (history_df, perturbed_history)
    )
    assert collect_sorted_rows(
        baseline, *CHART_SONG_KEY, "label"
    ) != collect_sorted_rows(perturbed, *CHART_SONG_KEY, "label")
    probabilities = [
        [row[-1] for row in collect_sorted_rows(df, *CHART_SONG_KEY, "p_top_ten")]
        for df in (baseline, perturbed)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-4)


def test_forecast_rows_and_targets_match_sql(spark, data_dir):
    expected = database(data_dir).sql(
        f"WITH weeks AS ({sql.build_statement('song_editions')}) "
        "SELECT chart_name, chart_date, song_title, artist, position, "
        "if(is_last, NULL, coalesce(later, chart_length + 1)) AS next_position "
        "FROM weeks JOIN chart_catalog USING (chart_name) LEFT JOIN (SELECT chart_name, "
        "song_title, artist, edition - 1 AS edition, position AS later FROM weeks) "
        f"USING (chart_name, song_title, artist, edition) WHERE chart_date >= '{CUTOFF}'"
    )
    actual = models.next_position_forecast(spark, data_dir)
    assert_same_table(actual.drop("forecast"), expected.to_arrow_table())
    rows = actual.join(Tables(spark, data_dir).catalog(), "chart_name").collect()
    assert all(1 <= row.forecast <= row.chart_length + 1 for row in rows)


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir):
    history_df = load_deduplicated_history(spark, sample_dir)
    actual = forecasts.next_position_forecast(history_df, CUTOFF)
    mse_exprs = [
        avg(F.pow(col("next_position") - col(c), 2)) for c in ("forecast", "position")
    ]
    model_mse, naive_mse = actual.agg(*mse_exprs).first()
    assert (model_mse / naive_mse) ** 0.5 <= 0.95
    date_filter = col("chart_date") < date_add(lit(CUTOFF), 30)
    truncated_result = forecasts.next_position_forecast(
        history_df.filter(date_filter), CUTOFF
    )
    assert_same_table(
        truncated_result.drop("next_position"),
        actual.filter(date_filter).drop("next_position"),
    )


def test_recommendations_are_ranked_candidates(spark, data_dir, sample_dir):
    query = f"SELECT chart_name, artist, chart_date < '{CUTOFF}' FROM history"
    entries = query_history(data_dir, query).fetchall()
    row_counts = Counter(artist for _, artist, is_past in entries if is_past)
    by_popularity, entries = sorted(
        row_counts, key=lambda artist: (-row_counts[artist], artist)
    ), set(entries)
    actual = sorted(models.crossover_recommendations(spark, data_dir).collect())
    baseline_hits = 0
    for chart in {chart for chart, _, is_past in entries if is_past}:
        candidates = [
            artist for artist in by_popularity if (chart, artist, True) not in entries
        ]
        picks = [row for row in actual if row.chart_name == chart]
        assert [row.pick_rank for row in picks] == list(
            range(1, min(20, len(candidates)) + 1)
        )
        assert len({row.artist for row in picks} & set(candidates)) == len(picks)
        assert picks == sorted(picks, key=lambda row: -row.score)
        assert all(row.hit == ((chart, row.artist, False) in entries) for row in picks)
        baseline_hits += sum(
            (chart, artist, False) in entries for artist in candidates[:20]
        )
    if data_dir == sample_dir:
        assert sum(row.hit for row in actual) > 2 * baseline_hits


def test_recommendations_ignore_future_rows_and_pad_with_remaining_candidates(
    spark, odd_dir
):
    history_df = load_deduplicated_history(spark, odd_dir)
    train_df = history_df.filter(col("chart_date") < CUTOFF)
    actual = recommendations.crossover_recommendations(history_df, CUTOFF, n_picks=500)
    truncated_result = recommendations.crossover_recommendations(
        train_df, CUTOFF, n_picks=500
    )
    assert_same_table(actual.drop("hit"), truncated_result.drop("hit"))
    seen_pairs = set(collect_sorted_rows(train_df, "chart_name", "artist"))
    all_pairs = {(chart, artist) for chart, _ in seen_pairs for _, artist in seen_pairs}
    assert collect_sorted_rows(actual, "chart_name", "artist") == sorted(
        all_pairs - seen_pairs
    )


def test_crossover_scores_are_positive_for_songs_of_any_age(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CREDITS_PER_LANE", 1)
    debuts = [
        ("feeder", 400, "Crossed"),
        ("top", 393, "Crossed"),
        ("feeder", 7, "Recent"),
    ]
    debuts += [("feeder", 200, "Old"), ("feeder", 24_000, "Ancient")]
    rows = [
        (chart, CUTOFF - timedelta(age), 1, "Song", credit)
        for chart, age, credit in debuts
    ]
    history_df = spark.createDataFrame(rows, schemas.HISTORY)
    picks = collect_sorted_rows(
        recommendations.crossover_recommendations(history_df, CUTOFF)
    )
    assert [pick[:3] for pick in picks] == [
        ("top", rank, credit)
        for rank, credit in enumerate(["Recent", "Old", "Ancient"], 1)
    ]
    assert all(score > 0 for *_, score, _ in picks)


def test_recommendations_are_exact_without_scoring_every_credit_for_every_chart(spark):
    n_charts, n_credits = 150, 4000
    debuts = [("feeder", 1 + n // 2, f"Credit {n:04}") for n in range(n_credits)]
    debuts += [("feeder", 400, "Crossed")] + [
        (f"c{n}", 393, "Crossed") for n in range(n_charts)
    ]
    # This chart already has all the top-scoring credits, so trial scoring yields no pruning threshold.
    debuts += [("c0", 1 + n // 2, f"Credit {n:04}") for n in range(100)]
    rows = [
        (
            chart,
            CUTOFF - timedelta(age),
            1,
            "Song" if credit == "Crossed" else chart,
            credit,
        )
        for chart, age, credit in debuts
    ]
    with measure_work(spark) as metrics:
        history_df = spark.createDataFrame(rows, schemas.HISTORY)
        picks = collect_sorted_rows(
            recommendations.crossover_recommendations(history_df, CUTOFF, n_picks=3)
        )
    assert [pick[:3] for pick in picks] == sorted(
        (f"c{n}", rank + 1, f"Credit {rank if n else 100 + rank:04}")
        for n in range(n_charts)
        for rank in range(3)
    )
    assert metrics.rows_shuffled < n_charts * n_credits / 4


def test_trajectory_clusters(spark, data_dir, sample_dir):
    vectors = load_trajectories(data_dir)
    actual = models.trajectory_clusters(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(vectors)
    points = np.array([vectors[row[:3]] for row in actual])
    labels = np.array([row.cluster_no for row in actual])
    distances = [row.distance for row in actual]
    sizes = list(np.bincount(labels))
    assert len(sizes) <= 6 and sizes == sorted(sizes, reverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(sizes))]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-7
    )
    if data_dir == sample_dir:
        assert (
            np.square(distances).sum()
            <= 0.28 * np.square(points - points.mean(axis=0)).sum()
        )


def test_trajectory_clusters_do_not_depend_on_partitioning(spark, odd_dir, request):
    expected = models.trajectory_clusters(spark, odd_dir).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_table(models.trajectory_clusters(spark, odd_dir), expected)


def test_similar_trajectories_approximate_exact_search(spark, data_dir):
    vectors = load_trajectories(data_dir, min_dates=10)
    points = np.array(list(vectors.values()))
    neighbours = defaultdict(list)
    for row in collect_sorted_rows(models.similar_song_trajectories(spark, data_dir)):
        neighbours[row[: len(CHART_SONG_KEY)]].append((row[3], row[4:7], row[7]))
    assert set(neighbours) == set(vectors)
    k = min(5, len(vectors) - 1)
    n_within_tolerance = 0
    for song, matches in neighbours.items():
        ranks, neighbour_keys, distances = zip(*matches)
        assert (
            ranks == tuple(range(1, k + 1)) and len(set(neighbour_keys) - {song}) == k
        )
        true_distances = [
            np.linalg.norm(vectors[song] - vectors[key]) for key in neighbour_keys
        ]
        assert (
            sorted(distances)
            == list(distances)
            == pytest.approx(true_distances, abs=1e-9)
        )
        exact_kth_distance = np.sort(np.linalg.norm(points - vectors[song], axis=1))[k]
        n_within_tolerance += distances[-1] <= 1.25 * exact_kth_distance + 1e-9
    assert n_within_tolerance >= 0.97 * len(vectors)


def test_neighbours_with_duplicate_vectors_and_skewed_cells(spark, as_if_large):
    points = np.random.default_rng(0).random((300, 3))
    points[:100] = points[0]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, k=3, n_probes=99, tile_rows=10)
    )
    exact = np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1:4]
    assert [row[3] for row in actual] == pytest.approx(exact.ravel(), abs=1e-12)
    assert all(row[0] != row[2] for row in actual)


def test_neighbours_with_multiple_pivot_levels(spark):
    points = np.random.default_rng(1).random((3000, 3))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    actual = collect_sorted_rows(nearest_neighbours(vectors_df, k=3, cell_rows=6))
    exact = np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1:4]
    assert np.isclose([row[3] for row in actual], exact.ravel()).mean() > 0.97


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    points = np.random.default_rng(2).random((2000, 3))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    with measure_work(spark) as metrics:
        actual = collect_sorted_rows(
            nearest_neighbours(vectors_df, k=3, n_probes=32, cell_rows=20)
        )
    exact = np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1:4]
    assert [row[3] for row in actual] == pytest.approx(exact.ravel(), abs=1e-12)
    assert metrics.rows_shuffled < 32 * len(points)


def test_distinct_song_estimates(spark, data_dir):
    exact = database(data_dir).sql(
        "SELECT chart_name, year(chart_date) AS chart_year, count(*), "
        "count(DISTINCT (song_title, artist)), count(DISTINCT artist) FROM chart_history "
        "WHERE COLUMNS(* EXCLUDE (position)) IS NOT NULL GROUP BY CUBE (chart_name, chart_year)"
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = history.approx_distinct_songs(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row.n_rows == expected[row[:2]][0]
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_longevity_quantiles(spark, data_dir):
    song_longevity = query_history(
        data_dir,
        "SELECT chart_length, year(min(chart_date)) // 10 * 10, count(DISTINCT chart_date) "
        "FROM history GROUP BY chart_name, song_title, artist, chart_length",
    )
    groups = defaultdict(list)
    for length, decade, weeks in song_longevity.fetchall():
        groups[length, decade].append(weeks)
    actual = songs.approx_longevity_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(groups)
    for row in actual:
        weeks = np.array(groups[row[:2]])
        assert row.n_cases == len(weeks) and row.weeks in weeks
        assert 100 * np.mean(weeks <= row.weeks) >= row.percentile - 0.5
        assert 100 * np.mean(weeks < row.weeks) <= row.percentile + 0.5
