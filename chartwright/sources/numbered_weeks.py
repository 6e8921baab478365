"""Normalize snapshots into week and entry rows, linked by surrogate keys assigned in date order."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from chartwright.operators.numbering import add_row_index
from chartwright.schemas import ENTRY_COLUMNS, WEEK_KEY
from chartwright.sources.scratch import materialize


@dataclass(frozen=True)
class NumberedWeeks:
    """A set of ``count`` weeks indexed by a zero-based ``week_no``.

    ``keys`` holds the weeks without their entry arrays, and ``lists`` holds the arrays.
    """

    keys: DataFrame
    lists: DataFrame
    count: int
    longest: int

    @classmethod
    def of(cls, snapshots_df: DataFrame) -> "NumberedWeeks":
        """Index the weeks using only their keys. An ``n_entries`` column avoids reading the arrays."""
        if "n_entries" not in snapshots_df.columns:
            snapshots_df = snapshots_df.withColumn("n_entries", size("entries"))
        keys_df = add_row_index(
            snapshots_df.drop("entries"), ["chart_date", "chart_name"], "week_no"
        )
        week_count, max_entries = keys_df.agg(F.count("*"), F.max("n_entries")).first()
        lists_df = snapshots_df.select(*WEEK_KEY, "entries").join(
            keys_df.select(*WEEK_KEY, "week_no"), WEEK_KEY
        )
        return cls(keys_df, lists_df, week_count, max_entries or 0)

    def for_many_commits(self) -> "NumberedWeeks":
        """Materialize the weeks, sorting ``lists`` so each ``stretch`` can skip unrelated files."""
        sorted_df = self.lists.repartitionByRange("week_no").sortWithinPartitions(
            "week_no"
        )
        return replace(self, keys=materialize(self.keys), lists=materialize(sorted_df))

    def stretch(self, start: int, end: int) -> "NumberedWeeks":
        """Return the weeks with ``start <= week_no < end``."""
        in_range = col("week_no").between(start, end - 1)
        keys_df = self.keys.filter(in_range)
        lists_df = self.lists.filter(in_range)
        return replace(self, keys=keys_df, lists=lists_df, count=end - start)

    def charts(self, first_chart_id: int) -> DataFrame:
        """Return the week keys with a ``chart_id`` assigned to each."""
        return self.keys.withColumn("chart_id", first_chart_id + col("week_no"))

    def entries(self, first_chart_id: int, first_entry_id: int) -> DataFrame:
        """Explode the entries and assign both IDs. Each week reserves ``longest`` entry IDs."""
        week_no = col("week_no")
        exploded_df = self.lists.select(
            "*", posexplode("entries").alias("index", "entry")
        )
        return exploded_df.select(
            (first_entry_id + week_no * self.longest + col("index")).alias("entry_id"),
            (first_chart_id + week_no).alias("chart_id"),
            *[f"entry.{name}" for name in ENTRY_COLUMNS],
            *self.lists.drop("entries").columns,
        )
