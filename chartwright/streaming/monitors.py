"""Streaming aggregations for song scores, fetch progress and new artists.

Running aggregates live in Spark's state store. Each micro-batch appends the aggregates of its
updated keys to the stream's Parquet output, so the latest row for a key is always current.
"""

from collections.abc import Callable, Iterator
from operator import add
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    window,
    year,
)

from chartwright.functions.credits import distinct_names
from chartwright.functions.scores import SCORES, sum_scores_over_positions
from chartwright.operators.pages import (
    MAX_ATTEMPTS,
    filter_eligible_responses,
    is_success,
)
from chartwright.operators.snapshots import valid_messages
from chartwright.schemas import CHART_SONG_KEY, PAGE_KEY, RESPONSE_KEY, WEEK_KEY
from chartwright.sources.scratch import materialize, scratch_scope
from chartwright.streaming.output import StreamOutput
from chartwright.streaming.state import get_latest_changes, apply_with_state

# Salt each key into this many buckets, each with a partial aggregate, to reduce hot-key skew.
_NUM_SALT_BUCKETS = 64


class _Aggregator(NamedTuple):
    """A pairwise reducer for values within a salt bucket and a final aggregate across buckets."""

    pairwise: Callable[[Any, Any], Any]
    aggregate: Callable[[str], Column]


def _sort_key(value: Any) -> Any:
    return list(value.values()) if isinstance(value, dict) else value


_SUM = _Aggregator(add, F.sum)
_MIN = _Aggregator(lambda a, b: min(a, b, key=_sort_key), F.min)
_MAX = _Aggregator(lambda a, b: max(a, b, key=_sort_key), F.max)


def score_songs(feed: DataFrame, catalog: DataFrame, output: StreamOutput) -> DataFrame:
    """Stream each song's yearly scores to ``output`` and return its totals across all years.

    Each week is deduplicated to its valid message with the lowest id. State holds those messages
    per chart and year, so a late message with a lower id recomputes only that year's affected songs.
    """
    in_range_entries = F.filter(
        "entries", lambda entry: entry.position.between(1, col("chart_length"))
    )
    messages = (
        valid_messages(feed)
        .join(catalog.select("chart_name", "chart_length"), "chart_name")
        .select(
            *WEEK_KEY, "chart_length", "message_id", in_range_entries.alias("entries")
        )
        .withColumn("year", year("chart_date"))
    )
    schema = "song_title string, artist string, debut date, positions array<int>"
    songs = apply_with_state(
        messages,
        ["chart_name", "chart_length", "year"],
        _recompute_changed_songs,
        schema,
    )
    n_entries = size("positions").cast("bigint").alias("n_entries")
    scores = sum_scores_over_positions(col("positions"))
    changelog = output.run(
        songs.select(*CHART_SONG_KEY, "year", "batch", "debut", n_entries, *scores)
    )
    return (
        get_latest_changes(changelog, [*CHART_SONG_KEY, "year"])
        .filter("n_entries > 0")
        .groupBy(*CHART_SONG_KEY)
        .agg(
            F.min("debut").alias("debut"),
            *[F.sum(c).alias(c) for c in ["n_entries", *SCORES]],
        )
    )


def track_progress(responses: DataFrame, output: StreamOutput) -> DataFrame:
    """Stream response counts per run and 15-second window to ``output``; return the final counts."""
    events = (
        responses.select(*RESPONSE_KEY, "status", "fetched_at")
        .dropDuplicates(RESPONSE_KEY)
        .select(
            "run_id",
            window("fetched_at", "15 seconds").getField("start").alias("window_start"),
            _salt_bucket("chart_name"),
            lit(1).cast("bigint").alias("n_responses"),
            is_success().cast("bigint").alias("n_ok"),
        )
    )
    window_counts = _aggregate_with_state(
        events, ["run_id", "window_start"], output, n_responses=_SUM, n_ok=_SUM
    )
    # Partitions stay small: one row per 15 seconds of a run, regardless of its page count.
    cumulative_window = Window.partitionBy("run_id").orderBy("window_start")
    return window_counts.withColumns(
        {
            "n_failed": col("n_responses") - col("n_ok"),
            "ok_so_far": F.sum("n_ok").over(cumulative_window),
        }
    )


def track_fetch_state(responses: DataFrame, output: StreamOutput) -> DataFrame:
    """Stream fetch statistics per requested week to ``output``; return them with ``fetch_state``.

    A week is ``fetched`` after any success, ``given_up`` if its latest run has exhausted all
    attempts, and ``retrying`` otherwise.
    """
    eligible_responses = filter_eligible_responses(responses.drop("html"))
    one = lit(1).cast("bigint")
    response_events = eligible_responses.dropDuplicates(RESPONSE_KEY).select(
        *WEEK_KEY,
        _salt_bucket("run_id"),
        one.alias("n_responses"),
        when(col("accepted"), col("fetched_at")).alias("first_ok_at"),
        struct("run_id", "attempt", "status").alias("last"),
    )
    distinct_pages = eligible_responses.select(PAGE_KEY).dropDuplicates()
    run_events = distinct_pages.select(
        *WEEK_KEY, _salt_bucket("run_id"), one.alias("n_runs")
    )
    fetch_state = (
        when(col("first_ok_at").isNotNull(), "fetched")
        .when(col("last.attempt") == MAX_ATTEMPTS, "given_up")
        .otherwise("retrying")
    )
    events = response_events.unionByName(run_events, allowMissingColumns=True)
    aggregators = {
        "n_runs": _SUM,
        "n_responses": _SUM,
        "first_ok_at": _MIN,
        "last": _MAX,
    }
    weeks = _aggregate_with_state(events, WEEK_KEY, output, **aggregators)
    weeks_with_state = weeks.withColumns(
        {"last_status": col("last.status"), "fetch_state": fetch_state}
    )
    return weeks_with_state.drop("last")


def detect_new_artists(
    feed: DataFrame, entries: DataFrame, output: StreamOutput
) -> DataFrame:
    """Stream to ``output`` and return the earliest entry of each artist absent from ``entries``."""
    artist_name = explode(distinct_names(col("artist"))).alias("artist_name")
    first_entry = struct("chart_date", "position", "chart_name", "song_title").alias(
        "first"
    )
    with scratch_scope(feed.sparkSession):
        # Materialize once to avoid rescanning the store and splitting credits in every micro-batch.
        known_credits = materialize(entries.select("artist").distinct())
        known_names = materialize(known_credits.select(artist_name).distinct())
        new_artist_entries = (
            valid_messages(feed)
            .select(*WEEK_KEY, inline("entries"))
            .join(known_credits, "artist", "left_anti")
            .select(artist_name, _salt_bucket("chart_name", "song_title"), first_entry)
            .join(known_names, "artist_name", "left_anti")
        )
        earliest_entries = _aggregate_with_state(
            new_artist_entries, ["artist_name"], output, first=_MIN
        )
    return earliest_entries.select("artist_name", "first.*")


def _salt_bucket(*columns: str) -> Column:
    return pmod(F.hash(*columns), _NUM_SALT_BUCKETS).alias("lane")


def _aggregate_with_state(
    events: DataFrame, keys: list[str], output: StreamOutput, **aggregators: _Aggregator
) -> DataFrame:
    """Aggregate non-null values per key and salt bucket, then per key once the stream ends."""
    reducers = {name: aggregator.pairwise for name, aggregator in aggregators.items()}

    def update_state(state: dict, batch_events: Iterator[dict]) -> list[dict]:
        previous_state = dict(state)
        for name, value in (field for event in batch_events for field in event.items()):
            if value is not None:
                state[name] = (
                    reducers[name](state[name], value) if name in state else value
                )
        return [state] if state != previous_state else []

    salted_keys = [*keys, "lane"]
    changelog = output.run(
        apply_with_state(
            events, salted_keys, update_state, events.drop(*salted_keys).schema.toDDL()
        )
    )
    agg_exprs = [
        aggregator.aggregate(name).alias(name)
        for name, aggregator in aggregators.items()
    ]
    return get_latest_changes(changelog, salted_keys).groupBy(*keys).agg(*agg_exprs)


def _recompute_changed_songs(weeks: dict, messages: Iterator[dict]) -> list[dict]:
    """Update ``weeks``; return the year's debut and positions for songs in new or replaced weeks."""
    changed_songs = {}
    for message in messages:
        existing = weeks.get(message["chart_date"])
        if not existing or message["message_id"] < existing["message_id"]:
            weeks[message["chart_date"]] = message
            for entry in message["entries"] + (existing["entries"] if existing else []):
                changed_songs[entry["song_title"], entry["artist"]] = {"positions": []}
    for chart_date, week in sorted(weeks.items()):
        for entry in week["entries"]:
            if song := changed_songs.get((entry["song_title"], entry["artist"])):
                song.setdefault("debut", chart_date)
                song["positions"].append(entry["position"])
    return [
        {"song_title": title, "artist": artist, **song}
        for (title, artist), song in changed_songs.items()
    ]
