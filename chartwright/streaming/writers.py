"""Streaming store writers. Results are independent of arrival order, batching and restarts."""

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, to_json

from chartwright.jobs.updates import overwrite_from_feed
from chartwright.operators import pages
from chartwright.operators.snapshots import (
    first_versions,
    invalid_messages,
    valid_messages,
)
from chartwright.schemas import ENTRY_LIST, WEEK_KEY
from chartwright.session import run_concurrently
from chartwright.sources.quarantine import Quarantine
from chartwright.sources.scratch import materialize
from chartwright.sources.store import ChartStore
from chartwright.streaming.journal import follow
from chartwright.streaming.output import StreamOutput
from chartwright.streaming.state import get_latest_changes, apply_with_state

_PAGE_CHANGE_SCHEMA = "run_id bigint, attempt int, status int, outcome string, n_entries bigint, entries string"


def ingest_pages(
    responses: DataFrame,
    catalog: DataFrame,
    store: ChartStore,
    quarantine: Quarantine,
    output: StreamOutput,
    legacy: bool = True,
) -> None:
    """Parse incoming responses and upsert each week from the earliest run with a complete page.

    A late response can change which attempt or run is selected, so the stream keeps one page per
    week and run in state and emits only changes. Weeks stored by other writers are not modified.
    A rejected page is quarantined when it becomes the selected response for its run.
    """

    def merge_batch(changes: DataFrame, stream_id: str) -> None:
        week_changes = changes.filter("outcome IS NULL OR outcome = 'complete'")
        weeks = get_latest_changes(week_changes, WEEK_KEY).withColumn(
            "stream_id", lit(stream_id)
        )
        outcomes = weeks.select(*WEEK_KEY, "outcome")
        stored_charts = materialize(
            store.charts_around(week_changes).join(outcomes, WEEK_KEY)
        )
        is_from_this_stream = col("stream_id").eqNullSafe(stream_id)
        upserts = weeks.dropna(subset="outcome").join(
            stored_charts.filter(~is_from_this_stream), WEEK_KEY, "left_anti"
        )
        run_concurrently(
            store.spark,
            partial(quarantine.set_aside, bad_pages=pages.find_rejected_pages(changes)),
            partial(store.upsert, upserts, stored=stored_charts),
        )
        store.delete(
            stored_charts.filter(is_from_this_stream & col("outcome").isNull())
        )

    classified_responses = pages.classify_responses(
        responses, catalog, legacy
    ).withColumns(
        {"preference": pages.response_priority(), "entries": to_json("entries")}
    )
    changes = apply_with_state(
        classified_responses, WEEK_KEY, _update_week_state, _PAGE_CHANGE_SCHEMA
    )
    follow(
        changes.withColumn("entries", from_json("entries", ENTRY_LIST)),
        output,
        store,
        merge_batch,
    )


def write_snapshots(
    feed: DataFrame,
    store: ChartStore,
    quarantine: Quarantine,
    output: StreamOutput,
    weeks_per_commit: int | None = None,
) -> None:
    """Insert each week missing from the store, using its valid message with the lowest id.

    A stored week is updated only if this stream wrote it and a message with a lower id arrives late.
    """

    def merge_batch(messages: DataFrame, stream_id: str) -> None:
        stored_charts = store.charts_around(messages)
        stored_versions = stored_charts.select(
            *WEEK_KEY,
            col("stream_id").eqNullSafe(stream_id).alias("ours"),
            col("message_id").alias("held_id"),
        )
        upserts = (
            first_versions(valid_messages(messages))
            .join(stored_versions, WEEK_KEY, "left")
            .filter("ours IS NULL OR (ours AND message_id < held_id)")
            .withColumn("stream_id", lit(stream_id))
        )
        invalid = invalid_messages(messages.drop("batch"))
        run_concurrently(
            store.spark,
            partial(quarantine.set_aside, invalid_messages=invalid),
            partial(store.upsert, upserts, weeks_per_commit, stored_charts),
        )

    follow(feed, output, store, merge_batch)


def upsert_snapshots(
    feed: DataFrame, store: ChartStore, quarantine: Quarantine, output: StreamOutput
) -> None:
    """Upsert the latest valid version of each week, ignoring late-arriving older versions."""

    def merge_batch(messages: DataFrame, stream_id: str) -> None:
        overwrite_from_feed(messages.drop("batch"), store, quarantine)

    follow(feed, output, store, merge_batch)


def _update_week_state(by_run: dict, responses: Iterator[dict]) -> Iterator[dict]:
    """Yield a week's newly rejected pages, then its selected page if changed (empty if none remains)."""
    previous_page = _get_first_complete_page(by_run)
    updated_pages = {}
    for response in responses:
        run_id = str(response["run_id"])
        if (
            run_id not in by_run
            or response["preference"] < by_run[run_id]["preference"]
        ):
            by_run[run_id] = updated_pages[run_id] = response
    yield from (
        page for page in updated_pages.values() if page["outcome"] != "complete"
    )
    if (selected_page := _get_first_complete_page(by_run)) is not previous_page:
        yield selected_page or {}


def _get_first_complete_page(by_run: dict) -> dict | None:
    complete_pages = (page for page in by_run.values() if page["outcome"] == "complete")
    return min(complete_pages, key=itemgetter("run_id"), default=None)
