"""The chart store: a table of weeks and a table of their entries, joined on ``chart_id``.

Every change is a single commit, so a week and its entries are written atomically. IDs are never
reused, so replacing or deleting a week only adds a tombstone to the ``retired`` table. Write cost
scales with the size of the change rather than the store. ``compact`` rewrites the live rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartwright import schemas
from chartwright.schemas import WEEK_KEY
from chartwright.session import run_concurrently
from chartwright.sources.commits import CommitLog
from chartwright.sources.files import HadoopPath
from chartwright.sources.layout import (
    PARTITION_COLUMNS,
    PARTITION_SCHEMA,
    PartitionLayout,
    rebalance_for_write,
)
from chartwright.sources.numbered_weeks import NumberedWeeks
from chartwright.sources.scratch import materialize, scratch_scope
from chartwright.sources.tables import checksum, empty_table

# Each week records its source response or feed message, and the stream that wrote it.
_PROVENANCE_SCHEMA = (
    "run_id bigint, attempt int, message_id bigint, sent_at timestamp, stream_id string"
)
_SCHEMAS = {
    "charts": f"{schemas.CHARTS}, {_PROVENANCE_SCHEMA}, {PARTITION_SCHEMA}",
    "entries": f"{schemas.ENTRIES}, {PARTITION_SCHEMA}",
    "retired": "chart_id bigint",
}
# Compact weeks more often than entries: every write looks them up, and they are cheap to rewrite.
_PILE_SIZES = {"charts": 4, "entries": 32, "retired": 4}


class ChartStore:
    """A chart store at ``path``, created with the given ``layout`` on the first write.

    Write methods take snapshots: one row per week with ``chart_name``, ``chart_date``, an
    ``entries`` array and optional provenance (``run_id``, ``attempt``, ``message_id``, ``sent_at``).
    The snapshots are scanned twice, first for the week keys and then for the entries.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.log = CommitLog(spark, path, PARTITION_COLUMNS)
        saved_layout = self.log.notes.get("layout")
        self.layout = (
            PartitionLayout(*saved_layout)
            if saved_layout
            else layout or PartitionLayout()
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, path: str, charts_path: str, entries_path: str
    ) -> "ChartStore":
        """Create a store as a shallow clone of two Parquet tables, which are never modified."""
        store = cls(spark, path)
        if store.version:
            raise FileExistsError(f"There is a store in {path} already.")
        sources = {"charts": charts_path, "entries": entries_path}
        store.log.commit(
            {
                name: src
                for name, src in sources.items()
                if HadoopPath(spark, src).exists()
            }
        )
        return store

    @property
    def version(self) -> int:
        """The number of commits so far. Pass it as ``since`` for incremental reads."""
        return self.log.version

    def charts(self, since: int = 0) -> DataFrame:
        """Return the stored weeks with their provenance columns."""
        return self._live("charts", since)

    def charts_around(self, weeks_df: DataFrame) -> DataFrame:
        """Return the stored weeks, pruned to the partitions that ``weeks_df`` maps to."""
        is_partitioned = "layout" in self.log.notes
        return self._live(
            "charts", 0, self.layout.holding_weeks(weeks_df) if is_partitioned else None
        )

    def entries(self, since: int = 0) -> DataFrame:
        """Return the stored entries, which reference their week by ``chart_id``."""
        return self._live("entries", since)

    def history(self, since: int = 0) -> DataFrame:
        """Return the entries joined to their weeks."""
        return self.entries(since).join(self.charts(since), "chart_id")

    def chart_history(self, chart_name: str, year: int | None = None) -> DataFrame:
        """Return one chart's ``history``, optionally for a single year, using partition pruning."""
        partition_filter = self.layout.holding_chart(chart_name, year)
        weeks_df = self._live("charts", 0, partition_filter).filter(
            col("chart_name") == chart_name
        )
        if year is not None:
            weeks_df = weeks_df.filter(F.year("chart_date") == year)
        return self._live("entries", 0, partition_filter).join(weeks_df, "chart_id")

    def append(
        self, snapshots_df: DataFrame, weeks_per_commit: int | None = None
    ) -> int:
        """Insert the weeks that are not already stored and return the number inserted."""
        with scratch_scope(self.spark):
            return sum(self.append_stepwise(snapshots_df, weeks_per_commit))

    def append_stepwise(
        self, snapshots_df: DataFrame, weeks_per_commit: int | None
    ) -> Iterator[int]:
        """Like ``append``, but yield the number of weeks written after each commit."""
        new_weeks_df = snapshots_df.join(self.charts(), WEEK_KEY, "left_anti")
        yield from self._write(new_weeks_df, weeks_per_commit, find_replaced=None)

    def upsert(
        self,
        snapshots_df: DataFrame,
        weeks_per_commit: int | None = None,
        stored: DataFrame | None = None,
    ) -> int:
        """Upsert the weeks, replacing any matching stored week and all of its entries.

        If these weeks were already looked up in ``charts``, pass the result as ``stored``.
        """
        lookup = self.charts_around if stored is None else lambda _: stored
        has_weeks = bool(self.log.folders("charts"))
        with scratch_scope(self.spark):
            return sum(
                self._write(
                    snapshots_df, weeks_per_commit, lookup if has_weeks else None
                )
            )

    def delete(self, chart_ids_df: DataFrame) -> None:
        """Soft-delete the weeks and entries with the given existing ``chart_id`` values."""
        with scratch_scope(self.spark):
            tombstones_df = materialize(chart_ids_df.select("chart_id").distinct())
            if not tombstones_df.isEmpty():
                self.log.commit({"retired": tombstones_df})

    def compact(self, layout: PartitionLayout | None = None) -> None:
        """Rewrite the live weeks and their entries in one commit, optionally with a new ``layout``.

        Orphaned entries are dropped. The commit is published only if the new files have
        the same row counts and checksums as the rows they replace.
        """
        layout = layout or self.layout
        charts_df = self.charts()
        partitioned_df = charts_df.withColumns(layout.columns())
        entries_df = self.entries().join(
            partitioned_df.select("chart_id", *PARTITION_COLUMNS), "chart_id"
        )
        live_dfs = {
            "charts": _select_table_columns("charts", partitioned_df),
            "entries": _select_table_columns("entries", entries_df),
        }

        def verify_checksums(folders: dict[str, str]) -> None:
            for name, source_df in live_dfs.items():
                compacted_df = self.log.read_folders(
                    name, _SCHEMAS[name], [folders[name]]
                )
                actions = (
                    df.agg(checksum(*source_df.columns)).first
                    for df in (source_df, compacted_df)
                )
                expected, actual = run_concurrently(self.spark, *actions)
                if expected != actual:
                    raise RuntimeError(f"Compacting would change the table {name}.")

        tables = {
            "charts": rebalance_for_write(live_dfs["charts"], "chart_id"),
            "entries": rebalance_for_write(live_dfs["entries"], "chart_id", "entry_id"),
            "retired": empty_table(self.spark, _SCHEMAS["retired"]),
        }
        metadata = {"next_ids": self._next_ids(), "layout": astuple(layout)}
        self.log.commit(tables, replace_since=0, notes=metadata, check=verify_checksums)
        self.layout = layout

    def merge_small_commits(self, since: int = 0) -> None:
        """Compact small commits to limit the file count. Merged rows count as newly committed."""

        def rewrite(table: str, df: DataFrame) -> DataFrame:
            retained_df = df if table == "retired" else self._not_retired(df)
            return rebalance_for_write(retained_df, "chart_id")

        for table, merge_factor in _PILE_SIZES.items():
            self.log.merge_piles(
                table, _SCHEMAS[table], partial(rewrite, table), since, merge_factor
            )

    def _live(
        self, table: str, since: int, partition_filter: Column | None = None
    ) -> DataFrame:
        df = self.log.read(table, _SCHEMAS[table], since)
        df = df if partition_filter is None else df.filter(partition_filter)
        return self._not_retired(df.drop(*PARTITION_COLUMNS), since)

    def _not_retired(self, df: DataFrame, since: int = 0) -> DataFrame:
        tombstones_df = self.log.read("retired", _SCHEMAS["retired"], since)
        return df.join(tombstones_df, "chart_id", "left_anti").select(df.columns)

    def _write(
        self,
        snapshots_df: DataFrame,
        weeks_per_commit: int | None,
        find_replaced: Callable[[DataFrame], DataFrame] | None,
    ) -> Iterator[int]:
        """Index the weeks by date, derive all IDs from that index, and commit oldest first."""
        if weeks_per_commit is not None and weeks_per_commit < 1:
            raise ValueError("weeks_per_commit must be at least 1.")
        provenance_df = empty_table(self.spark, _PROVENANCE_SCHEMA)
        index_weeks = partial(
            NumberedWeeks.of,
            snapshots_df.unionByName(provenance_df, allowMissingColumns=True),
        )
        weeks, (first_chart_id, first_entry_id) = run_concurrently(
            self.spark, index_weeks, self._next_ids
        )
        if not weeks.count:
            return
        batch_size = weeks_per_commit or weeks.count
        if batch_size < weeks.count:
            weeks = weeks.for_many_commits()
        existing_df = find_replaced(weeks.keys) if find_replaced else None
        for start in range(0, weeks.count, batch_size):
            end = min(start + batch_size, weeks.count)
            batch = weeks.stretch(start, end)
            partitioned = replace(
                batch, keys=self._place(batch.keys), lists=self._place(batch.lists)
            )
            tables = {
                "charts": _select_table_columns(
                    "charts", partitioned.charts(first_chart_id)
                ),
                "entries": _select_table_columns(
                    "entries", partitioned.entries(first_chart_id, first_entry_id)
                ),
            }
            if find_replaced:
                tables["retired"] = existing_df.join(
                    batch.keys, WEEK_KEY, "left_semi"
                ).select("chart_id")
            next_ids = [first_chart_id + end, first_entry_id + end * weeks.longest]
            self.log.commit(
                tables, notes={"next_ids": next_ids, "layout": astuple(self.layout)}
            )
            committed_version = self.version
            yield batch.count
            if self.version != committed_version and end < weeks.count:
                raise RuntimeError(
                    "The store changed while this write was paused; start it again."
                )

    def _place(self, weeks_df: DataFrame) -> DataFrame:
        return rebalance_for_write(
            weeks_df.withColumns(self.layout.columns()), "week_no"
        )

    def _next_ids(self) -> list[int]:
        """Return the next available chart_id and entry_id. Linked tables are scanned only once."""
        if "next_ids" in self.log.notes:
            return self.log.notes["next_ids"]
        used_ids_df = self.log.read(
            "entries", "chart_id bigint, entry_id bigint"
        ).unionByName(
            self.log.read("charts", "chart_id bigint"), allowMissingColumns=True
        )
        max_ids = used_ids_df.agg(F.max("chart_id"), F.max("entry_id")).first()
        return [(max_id or 0) + 1 for max_id in max_ids]


def _select_table_columns(table: str, df: DataFrame) -> DataFrame:
    return df.select(StructType.fromDDL(_SCHEMAS[table]).names)
