"""Explicit schemas and key columns for the input tables.

Schemas are never inferred: a missing column is read as null and a type mismatch fails the read.
"""

ENTRY_LIST = "array<struct<position: int, song_title: string, artist: string>>"

CATALOG = "chart_no bigint, chart_name string, chart_length int, aliases array<string>"
REQUESTS = (
    "request_id bigint, chart string, mode string, "
    "start_date string, end_date string, single_date string"
)
RAW_PAGES = (
    "run_id bigint, chart_name string, chart_date date, "
    "attempt int, status int, fetched_at timestamp, html string"
)
SNAPSHOTS = f"chart_name string, chart_date date, entries {ENTRY_LIST}"
SNAPSHOT_FEED = (
    "message_id bigint, chart_name string, chart_date date, "
    f"sent_at timestamp, entries {ENTRY_LIST}"
)
CHARTS = "chart_id bigint, chart_name string, chart_date date"
ENTRIES = (
    "entry_id bigint, chart_id bigint, position int, song_title string, artist string"
)
HISTORY = (
    "chart_name string, chart_date date, position int, song_title string, artist string"
)
SINGLE_CHART_HISTORY = "position int, date date, song string, artist string"
WEEKS = "chart_name string, chart_date date"
CREDIT_LABELS = "artist string, is_one_act boolean"

WEEK_KEY = ["chart_name", "chart_date"]
POSITION_KEY = [*WEEK_KEY, "position"]
PAGE_KEY = ["run_id", *WEEK_KEY]
RESPONSE_KEY = [*PAGE_KEY, "attempt"]
SONG_KEY = ["song_title", "artist"]
CHART_SONG_KEY = ["chart_name", *SONG_KEY]
ENTRY_COLUMNS = ["position", *SONG_KEY]
HISTORY_COLUMNS = [*WEEK_KEY, *ENTRY_COLUMNS]
