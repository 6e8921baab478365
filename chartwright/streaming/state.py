"""Per-key state in Spark's state store, with changes emitted as an append-only stream.

Spark's built-in aggregations require a watermark to write to a file sink. Backfilled data is
decades late by design, so these streams use no watermark and never drop late rows.
"""

import json
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, max_by, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Updates a key's state in place from a micro-batch's events and yields output rows.
StateUpdateFunction = Callable[[dict, Iterator[dict]], Iterable[dict]]

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_batch_id() -> int:
    """Return the micro-batch id from within a task. A replayed batch keeps the same id."""
    return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))


def apply_with_state(
    events: DataFrame, keys: list[str], update_fn: StateUpdateFunction, schema: str
) -> DataFrame:
    """Apply ``update_fn`` per key; return its rows of ``schema`` with ``keys`` and ``batch`` added.

    Rows are passed to ``update_fn`` as JSON values, which unlike pandas columns preserve nulls,
    large integers and nesting exactly. Dates and timestamps are strings that sort chronologically.
    """

    def process_group(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ):
        state = json.loads(group_state.get[0]) if group_state.exists else {}
        batch_events = (json.loads(event) for pdf in pdf_iter for event in pdf["event"])
        changes = [json.dumps(change) for change in update_fn(state, batch_events)]
        group_state.update((json.dumps(state),))
        if changes:
            yield pd.DataFrame(
                {"key": key[0], "change": changes, "batch": get_batch_id()}
            )

    serialized_events = events.select(
        to_json(struct(*keys), _JSON_OPTIONS).alias("key"),
        to_json(struct(*events.drop(*keys).columns), _JSON_OPTIONS).alias("event"),
    )
    changes = serialized_events.groupBy("key").applyInPandasWithState(
        process_group,
        "key string, change string, batch bigint",
        "state string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        from_json("key", events.select(keys).schema, _JSON_OPTIONS).alias("key"),
        from_json("change", schema, _JSON_OPTIONS | {"mode": "FAILFAST"}).alias(
            "change"
        ),
        "batch",
    ).select("key.*", "change.*", "batch")


def get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row for each key by batch id. Assumes at most one row per key per batch."""
    agg_exprs = [
        max_by(name, "batch").alias(name)
        for name in changes.drop("batch", *keys).columns
    ]
    return changes.groupBy(*keys).agg(*agg_exprs)
