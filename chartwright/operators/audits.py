"""Data quality checks that identify what to fetch or correct in the store and the history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartwright.functions.dates import (
    next_chart_week,
    previous_chart_week,
    floor_to_chart_week,
    weeks_between,
)
from chartwright.operators.history import (
    group_by_position,
    dedup_history,
    filter_valid_rows,
)
from chartwright.operators.numbering import add_row_index
from chartwright.operators.snapshots import has_null_entry
from chartwright.operators.weeks import keep_weeks
from chartwright.schemas import ENTRY_COLUMNS, POSITION_KEY, SONG_KEY, WEEK_KEY
from chartwright.sources.scratch import materialize


def find_missing_weeks(charts: DataFrame) -> DataFrame:
    """Find ranges of missing Saturdays between each chart's earliest and latest stored dates."""
    chart_date = col("chart_date")
    gap_start = col("first_missing")
    gap_end = col("last_missing")
    date_window = Window.partitionBy("chart_name").orderBy(chart_date)
    # A non-Saturday date can bound the stored range, but it cannot split a gap.
    is_boundary = (
        lag(chart_date).over(date_window).isNull()
        | lead(chart_date).over(date_window).isNull()
    )
    return (
        charts.withColumn("is_bound", is_boundary)
        .filter(col("is_bound") | (chart_date == floor_to_chart_week(chart_date)))
        .select(
            "chart_name",
            next_chart_week(lag(chart_date).over(date_window)).alias("first_missing"),
            previous_chart_week(chart_date).alias("last_missing"),
        )
        .filter(gap_start <= gap_end)
        .withColumn("n_weeks", weeks_between(gap_start, gap_end) + 1)
    )


def find_incomplete_weeks(
    charts: DataFrame, entries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find stored weeks of catalog charts with missing, duplicate or out-of-range positions."""
    positions_by_week = (
        entries.groupBy("chart_id", "position")
        .count()
        .groupBy("chart_id")
        .agg(
            F.sum("count").alias("n_entries"),
            collect_list("position").alias("held"),
            collect_list(when(col("count") > 1, col("position"))).alias("held_twice"),
        )
    )
    expected = sequence(lit(1), col("chart_length"))
    actual = coalesce("held", array())
    duplicates = coalesce("held_twice", array())
    position_errors = {
        "missing_positions": array_except(expected, actual),
        "repeated_positions": array_intersect(expected, duplicates),
        "stray_positions": sort_array(array_except(actual, expected)),
    }
    return (
        charts.join(catalog.select("chart_name", "chart_length"), "chart_name")
        .join(positions_by_week, "chart_id", "left")
        .filter((sort_array(actual) != expected) | (size(duplicates) > 0))
        .withColumns(position_errors)
        .select(
            *WEEK_KEY,
            coalesce("n_entries", lit(0)).alias("n_entries"),
            *position_errors,
        )
    )


def build_repair_requests(gaps: DataFrame, incomplete_weeks: DataFrame) -> DataFrame:
    """Build load requests from the results of ``find_missing_weeks`` and ``find_incomplete_weeks``.

    Requests are numbered from 1. They only accept Saturdays, so incomplete weeks with any other
    date are skipped.
    """
    chart_date = col("chart_date")
    backfills = gaps.select(
        "chart_name", lit("missing"), "first_missing", "last_missing"
    )
    reloads = incomplete_weeks.filter(
        chart_date == floor_to_chart_week(chart_date)
    ).select("chart_name", lit("all"), chart_date, chart_date)
    requests = backfills.union(reloads).toDF("chart", "mode", "start_date", "end_date")
    return add_row_index(requests, ["chart", "start_date"], "number").select(
        (col("number") + 1).alias("request_id"),
        *[col(name).cast("string") for name in requests.columns],
        lit(None).cast("string").alias("single_date"),
    )


def find_duplicate_weeks(raw_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find weeks whose deduplicated entries exactly match an earlier date of the same chart.

    A per-week checksum identifies candidates; only their entries are collected and fully compared.
    """
    checksum = bit_xor(xxhash64(*ENTRY_COLUMNS)).alias("checksum")
    checksums = dedup_history(raw_history, catalog).groupBy(*WEEK_KEY).agg(checksum)
    n_matches = count("*").over(Window.partitionBy("checksum", "chart_name"))
    candidates = checksums.withColumn("n_alike", n_matches).filter(col("n_alike") > 1)
    original_date = F.min("chart_date").over(
        Window.partitionBy("chart_name", "entries")
    )
    return (
        dedup_history(keep_weeks(raw_history, candidates), catalog)
        .groupBy(*WEEK_KEY)
        .agg(sort_array(collect_list(struct(*ENTRY_COLUMNS))).alias("entries"))
        .withColumn("original_date", original_date)
        .filter(col("chart_date") > col("original_date"))
        .select(
            *WEEK_KEY,
            "original_date",
            size("entries").cast("bigint").alias("n_entries"),
        )
    )


def reconcile_store_with_history(
    charts: DataFrame, entries: DataFrame, raw_history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare the store with valid history rows, returning position counts and a verdict per week.

    A single aggregation over the union aligns both sides and picks each side's minimum song key
    per position.
    """
    song = struct(*SONG_KEY)
    store_entries = entries.join(charts, "chart_id").select(
        *POSITION_KEY, song.alias("stored")
    )
    history_entries = filter_valid_rows(raw_history, catalog).select(
        *POSITION_KEY, song.alias("archived")
    )
    stored = col("stored")
    archived = col("archived")
    verdict = (
        when(count(stored) == 0, "history_only")
        .when(count(archived) == 0, "store_only")
        .when(bool_and(stored.eqNullSafe(archived)), "same")
        .otherwise("differs")
    )
    return (
        group_by_position(
            store_entries.unionByName(history_entries, allowMissingColumns=True)
        )
        .agg(F.min(stored).alias("stored"), F.min(archived).alias("archived"))
        .groupBy(*WEEK_KEY)
        .agg(
            count_if(stored == archived).alias("n_equal"),
            count_if(stored != archived).alias("n_different"),
            count_if(archived.isNull()).alias("n_store_only"),
            count_if(stored.isNull()).alias("n_history_only"),
            verdict.alias("verdict"),
        )
    )


def find_constraint_violations(
    charts: DataFrame, entries: DataFrame, feed: DataFrame
) -> DataFrame:
    """Find rows that violate key or not-null constraints, which Parquet does not enforce.

    A message violates ``unique_week`` if its week is already stored or appears in another message.
    """
    charts = charts.select("chart_id", *WEEK_KEY)
    all_weeks = charts.unionByName(
        feed.select("message_id", *WEEK_KEY), allowMissingColumns=True
    )
    duplicate_in_store = F.min("chart_id") != F.max("chart_id")
    duplicate_in_feed = F.min("message_id") != F.max("message_id")
    in_store_and_feed = bool_or(col("message_id").isNull()) & (count("message_id") > 0)
    conflicting_weeks = materialize(
        all_weeks.groupBy(*WEEK_KEY)
        .agg(
            duplicate_in_store.alias("in_store"),
            (duplicate_in_feed | in_store_and_feed).alias("in_feed"),
        )
        .filter(col("in_store") | col("in_feed"))
    )
    parent_keys = materialize(
        charts.select("chart_id", lit(True).alias("has_week")).distinct()
    )
    violations = [
        _find_rule_violations(
            "charts",
            charts.join(conflicting_weeks, WEEK_KEY, "left"),
            "chart_id",
            not_null=_has_any_null(charts),
            unique_week=col("in_store"),
        ),
        _find_rule_violations(
            "entries",
            entries.join(parent_keys, "chart_id", "left"),
            "entry_id",
            not_null=_has_any_null(entries),
            foreign_key=col("has_week").isNull(),
        ),
        _find_rule_violations(
            "snapshot_feed",
            feed.withColumn("has_null", _has_any_null(feed) | has_null_entry()).join(
                conflicting_weeks, WEEK_KEY, "left"
            ),
            "message_id",
            not_null=col("has_null"),
            unique_week=col("in_feed"),
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _has_any_null(df: DataFrame) -> Column:
    return reduce(or_, [col(name).isNull() for name in df.columns])


def _find_rule_violations(
    table_name: str, df: DataFrame, primary_key: str, **rules: Column
) -> DataFrame:
    """Return one row per key and violated rule, including primary key uniqueness."""
    violated_rules = array(
        when(count("*") > 1, "primary_key"),
        *[when(bool_or(is_violated), rule) for rule, is_violated in rules.items()],
    )
    rules_by_key = df.groupBy(col(primary_key).alias("row_id")).agg(
        violated_rules.alias("rules")
    )
    violations = rules_by_key.withColumn("rule", explode("rules")).dropna(subset="rule")
    return violations.select(lit(table_name).alias("table_name"), "rule", "row_id")
