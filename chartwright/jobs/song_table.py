"""A persisted song table, updated incrementally by merging in new weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chartwright import schemas
from chartwright.functions.scores import SCORES
from chartwright.operators.songs import song_totals
from chartwright.schemas import CHART_SONG_KEY, WEEK_KEY
from chartwright.sources.commits import CommitLog
from chartwright.sources.scratch import materialize, scratch_scope

_SCHEMA = (
    "chart_name string, song_title string, artist string, debut date, last_date date, "
    "n_entries bigint, position_score double, longevity_score double, overall_score double, "
    "inserted int, updated int"
)
_TOTAL_AGGREGATES = {
    "debut": F.min,
    "last_date": F.max,
    "n_entries": F.sum,
    **dict.fromkeys(SCORES, F.sum),
}
_VERSION_AGGREGATES = {"inserted": F.min, "updated": F.max}


class SavedSongTable:
    """The output of ``song_totals``, persisted at ``path`` along with the weeks it covers.

    Each merge writes partial totals for the new weeks only, so its cost scales with the new data.
    The few partial totals per song are aggregated on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = CommitLog(spark, path)

    def read(self, since: int = 0) -> DataFrame:
        """Return song totals, with ``merge_action`` marking changes after version ``since``."""
        action = (
            when(col("inserted") > since, "inserted")
            .when(col("updated") > since, "updated")
            .otherwise("unchanged")
        )
        songs = _merge_partial_totals(self.log.read("partial_totals", _SCHEMA))
        return songs.select(
            *CHART_SONG_KEY, *_TOTAL_AGGREGATES, action.alias("merge_action")
        )

    def merge(self, history: DataFrame) -> None:
        """Merge new weeks from ``history``, skipping weeks that are already included."""
        new_rows = history.join(
            self.log.read("counted_weeks", schemas.WEEKS), WEEK_KEY, "left_anti"
        )
        version_columns = dict.fromkeys(_VERSION_AGGREGATES, lit(self.log.version + 1))
        with scratch_scope(self.log.spark):
            new_weeks = materialize(new_rows.select(WEEK_KEY).distinct())
            if not new_weeks.isEmpty():
                totals = song_totals(new_rows).withColumns(version_columns)
                self.log.commit({"partial_totals": totals, "counted_weeks": new_weeks})
        self.log.merge_piles("partial_totals", _SCHEMA, _merge_partial_totals)
        self.log.merge_piles(
            "counted_weeks", schemas.WEEKS, lambda df: df.hint("rebalance")
        )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    aggregates = (
        agg_fn(name).alias(name)
        for name, agg_fn in (_TOTAL_AGGREGATES | _VERSION_AGGREGATES).items()
    )
    return partial_totals.groupBy(*CHART_SONG_KEY).agg(*aggregates)
