"""Parse landed HTTP responses into ranked chart entries.

A page is one run's fetch of one chart week, with one response per attempt. Bodies are parsed
map-side, before a response is selected. Nearly all pages have exactly one successful response, so
little work is wasted, and only the parsed lists are shuffled, at a tenth of the size of the HTML.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    nullifzero,
    struct,
    transform,
    unix_micros,
    when,
)

from chartwright.functions.cleanup import clean_title, repair_credit
from chartwright.functions.markup import ChartRowParser
from chartwright.schemas import PAGE_KEY, RESPONSE_KEY, WEEK_KEY

MAX_ATTEMPTS = 5
# Ads also occupy slots, so a list may exceed the chart length by this many slots.
SPARE_SLOTS = 50

# Slots use far more memory as Python objects than in Arrow, so they are yielded in small chunks.
_MAX_CHUNK_BYTES = 1 << 20
_TEXT_FIELDS = ["position_text", "title_text", "artist_text"]
_SLOTS_SCHEMA = "array<struct<slot: int, position_text: string, title_text: string, artist_text: string>>"


def is_success() -> Column:
    """Return whether the HTTP status is below 400. A null status counts as a failure."""
    return coalesce(col("status") < 400, lit(False))


def filter_eligible_responses(responses: DataFrame) -> DataFrame:
    """Keep responses within the attempt limit and flag successful ones as ``accepted``."""
    eligible = responses.filter(col("attempt").between(1, MAX_ATTEMPTS))
    return eligible.withColumn("accepted", is_success())


def response_priority() -> Column:
    """Return a sort key that is lowest for a page's first accepted attempt, or else its last one."""
    attempt = col("attempt")
    return when(col("accepted"), attempt).otherwise(2 * MAX_ATTEMPTS + 1 - attempt)


def select_best_responses(eligible: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each page's best response, as ranked by ``response_priority``."""
    best_response = min_by(struct(*columns), response_priority()).alias("chosen")
    return eligible.groupBy(*PAGE_KEY).agg(best_response).select(*PAGE_KEY, "chosen.*")


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the best response for each page, with its body length."""
    eligible = filter_eligible_responses(responses).withColumn(
        "html_chars", length("html").cast("bigint")
    )
    return select_best_responses(
        eligible, "accepted", "attempt", "status", "html_chars"
    )


def extract_slots(
    responses: DataFrame, catalog: DataFrame, legacy: bool = True
) -> DataFrame:
    """Replace each eligible response's body with ``slots``, the raw text of its list rows.

    Failed responses and unknown charts are not parsed. ``legacy`` concatenates a field's text
    nodes with no separator; otherwise they are joined with a space.
    """
    slots_type = pa.list_(
        pa.struct([("slot", pa.int32()), *[(n, pa.string()) for n in _TEXT_FIELDS]])
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = ChartRowParser(separator="" if legacy else " ")
        for chunk in chain.from_iterable(map(_split_batch, batches)):
            slots = [
                (
                    parser.find(html.as_py(), chart_length + SPARE_SLOTS)
                    if html.is_valid
                    else []
                )
                for html, chart_length in zip(
                    chunk["html"], chunk["chart_length"].to_pylist()
                )
            ]
            yield chunk.drop_columns("html").append_column(
                "slots", pa.array(slots, slots_type)
            )

    should_parse = col("accepted") & col("chart_length").isNotNull()
    bodies = (
        filter_eligible_responses(responses)
        .join(catalog.select("chart_name", "chart_length"), "chart_name", "left")
        .withColumn("html", when(should_parse, col("html")))
        .select(*RESPONSE_KEY, "status", "accepted", "chart_length", "html")
    )
    schema = (
        bodies.drop("html").withColumn("slots", lit(None).cast(_SLOTS_SCHEMA)).schema
    )
    return bodies.mapInArrow(parse_batches, schema)


def page_slots(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per slot of each accepted page."""
    pages = select_best_responses(extract_slots(responses, catalog), "slots")
    return pages.select(*PAGE_KEY, inline("slots"))


def classify_responses(
    responses: DataFrame, catalog: DataFrame, legacy: bool = True
) -> DataFrame:
    """Assign each eligible response an ``outcome`` and, if it is ``complete``, its ``entries``.

    Entries are the slots with all three fields, read until the chart's last position or the chart
    length is reached. A page whose slots end earlier is classified as ``shell``. ``legacy`` cleans
    titles and credits using the rules that existing stores were written with.
    """
    chart_length = col("chart_length")
    populated = F.filter(
        "slots", lambda slot: concat(*[slot[name] for name in _TEXT_FIELDS]).isNotNull()
    )
    rows = transform(
        populated, lambda slot: slot.withField("position", _parse_position(slot))
    )
    last_position_index = nullifzero(array_position(col("rows.position"), chart_length))
    outcome = (
        when(chart_length.isNull(), "unknown_chart")
        .when(~col("accepted"), "http_error")
        .when(exists("kept", lambda row: row["position"].isNull()), "bad_position")
        .when(F.size("kept") < greatest("stop", lit(1)), "shell")
        .otherwise("complete")
    )
    entries = transform(
        "kept",
        lambda row: struct(
            row["slot"].alias("slot"),
            row["position"].alias("position"),
            clean_title(row["title_text"], legacy).alias("song_title"),
            repair_credit(row["artist_text"], legacy).alias("artist"),
        ),
    )
    is_complete = col("outcome") == "complete"
    return (
        extract_slots(responses, catalog, legacy)
        .withColumn("rows", rows)
        .withColumn(
            "stop",
            greatest(least(last_position_index.cast("int"), chart_length), lit(0)),
        )
        .withColumn("kept", F.slice("rows", 1, col("stop")))
        .withColumn("outcome", outcome)
        .select(
            *RESPONSE_KEY,
            "status",
            "accepted",
            "outcome",
            when(is_complete, F.size("kept"))
            .otherwise(0)
            .cast("bigint")
            .alias("n_entries"),
            when(is_complete, entries).alias("entries"),
        )
    )


def page_status(classified: DataFrame) -> DataFrame:
    """Return each page's outcome and entry count."""
    return select_best_responses(classified, "outcome", "n_entries")


def select_page_outcomes(classified: DataFrame) -> DataFrame:
    """Return the attempt, status, outcome and entries of each page's best response."""
    return select_best_responses(
        classified, "attempt", "status", "outcome", "n_entries", "entries"
    )


def page_entries(classified: DataFrame) -> DataFrame:
    """Return one row per entry of each complete page."""
    return select_best_responses(classified, "entries").select(
        *PAGE_KEY, inline("entries")
    )


def find_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the response key, status and outcome of classified pages that must not be stored."""
    return pages.filter(col("outcome") != "complete").select(
        *RESPONSE_KEY, "status", "outcome"
    )


def page_snapshots(pages: DataFrame, prefer_latest: Column | None = None) -> DataFrame:
    """Return each week's earliest complete page by run, or its latest where ``prefer_latest``."""
    sort_key = col("run_id")
    if prefer_latest is not None:
        sort_key = when(prefer_latest, bitwise_not(sort_key)).otherwise(sort_key)
    # Aggregate each column separately so column pruning can skip the entries in key-only queries.
    aggregates = [
        min_by(c, sort_key).alias(c)
        for c in ["run_id", "attempt", "n_entries", "entries"]
    ]
    return (
        pages.filter(col("outcome") == "complete").groupBy(*WEEK_KEY).agg(*aggregates)
    )


def add_week_results(weeks: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each week's ``result`` (loaded, failed or absent) and, unless loaded, the ``reason``."""
    fetched = pages.groupBy(*WEEK_KEY).agg(
        bool_or(col("outcome") == "complete").alias("loaded"),
        max_by("outcome", "run_id").alias("last_outcome"),
    )
    is_loaded = col("loaded")
    return weeks.join(fetched, WEEK_KEY, "left").select(
        *weeks.columns,
        when(is_loaded, "loaded")
        .when(~is_loaded, "failed")
        .otherwise("absent")
        .alias("result"),
        when(is_loaded.isNull(), "no_page")
        .when(~is_loaded, col("last_outcome"))
        .alias("reason"),
    )


def get_latest_bodies(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest non-empty HTTP 200 body for each week of a known chart."""
    return (
        responses.filter((col("status") == 200) & (col("html") != ""))
        .join(catalog, "chart_name", "left_semi")
        .groupBy(*WEEK_KEY)
        .agg(max_by("html", struct("run_id", "attempt")).alias("html"))
    )


def fetch_run_report(responses: DataFrame, statuses: DataFrame) -> DataFrame:
    """Report request metrics over all attempts and ``page_status`` counts, per run and chart."""
    run_keys = ["run_id", "chart_name"]
    elapsed_micros = unix_micros(F.max("fetched_at")) - unix_micros(F.min("fetched_at"))
    request_stats = (
        responses.select(*RESPONSE_KEY, "status", "fetched_at")
        .distinct()
        .groupBy(*run_keys)
        .agg(
            count("*").alias("n_responses"),
            count_if(col("attempt") > 1).alias("n_retries"),
            count_if(col("status") == 429).alias("n_throttled"),
            (elapsed_micros / 1e6).alias("elapsed_seconds"),
        )
    )
    outcomes = statuses.groupBy(*run_keys).agg(
        count("*").alias("n_pages"),
        *[
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in ["complete", "shell", "http_error"]
        ],
        F.sum("n_entries").alias("n_entries"),
    )
    return request_stats.join(outcomes, run_keys, "left").fillna(
        0, outcomes.columns[len(run_keys) :]
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries, ending a chunk once its HTML reaches ``_MAX_CHUNK_BYTES``."""
    start = n_bytes = 0
    for end, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), start=1):
        n_bytes += size or 0
        if n_bytes >= _MAX_CHUNK_BYTES or end == len(batch):
            yield batch.slice(start, end - start)
            start, n_bytes = end, 0


def _parse_position(slot: Column) -> Column:
    text = slot["position_text"]
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
