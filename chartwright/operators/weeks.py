"""Operators for exploding, merging and counting weeks in chart date spans.

A span is a row with ``chart_name`` and the Saturday bounds ``first_week`` and ``last_week``; it is
empty if the bounds are reversed or null. A span can cover thousands of weeks, and many spans can
reference the same chart. Unless one row per week is required, the calendar is therefore split into
fixed-size blocks, and each span or set of weeks is encoded as one bitmask per block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    explode,
    explode_outer,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from chartwright.functions.dates import (
    FIRST_CHART_DATE,
    floor_to_chart_week,
    weeks_between,
)
from chartwright.sources.scratch import materialize

_WEEKS_PER_BLOCK = 60
_BLOCK_KEY = ["chart_name", "_block"]


def span_length() -> Column:
    """Return the number of Saturdays in a span."""
    return greatest(weeks_between(col("first_week"), col("last_week")) + 1, lit(0))


def week_spine(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per Saturday, with the date in ``chart_date``."""
    first = col("first_week")
    last = col("last_week")
    saturdays = when(first <= last, sequence(first, last, expr("INTERVAL 7 DAYS")))
    return spans.withColumn("chart_date", explode(saturdays))


def covered_weeks(spans: DataFrame, **flags: Column) -> DataFrame:
    """Return the distinct chart weeks covered by at least one span.

    Each keyword argument adds a boolean column that is true if any span covering the week
    satisfies its condition.
    """
    masks = [
        bit_or(when(cond, col("_span"))).alias(name) for name, cond in flags.items()
    ]
    blocks = (
        _split_spans_into_blocks(spans)
        .groupBy(*_BLOCK_KEY)
        .agg(bit_or("_span").alias("_span"), *masks)
    )
    day_offset = ((col("_block") * _WEEKS_PER_BLOCK + col("_bit")) * 7).cast("int")
    return (
        blocks.withColumn("_bit", explode(sequence(lit(0), lit(_WEEKS_PER_BLOCK - 1))))
        .filter(getbit("_span", "_bit") == 1)
        .select(
            "chart_name",
            date_add(lit(FIRST_CHART_DATE), day_offset).alias("chart_date"),
            *[getbit(name, "_bit").eqNullSafe(1).alias(name) for name in flags],
        )
    )


def count_weeks_in_spans(
    spans: DataFrame, weeks: DataFrame, **counts: Column
) -> DataFrame:
    """Count the ``weeks`` in each span, adding one count column per keyword condition.

    The rows of ``spans`` must be distinct.
    """
    chart_date = col("chart_date")
    masks = [
        bit_or(when(cond, col("_week"))).alias(name) for name, cond in counts.items()
    ]
    blocks = (
        weeks.filter(chart_date == floor_to_chart_week(chart_date))
        .withColumn("_block", floor(_week_index(chart_date) / _WEEKS_PER_BLOCK))
        .withColumn(
            "_week",
            _bit_mask(_week_index(chart_date) - col("_block") * _WEEKS_PER_BLOCK),
        )
        .groupBy(*_BLOCK_KEY)
        .agg(*masks)
    )
    count_aggs = [
        F.sum(coalesce(bit_count(col(name).bitwiseAND(col("_span"))), lit(0))).alias(
            name
        )
        for name in counts
    ]
    # AQE can split a skewed block only if neither side of the join is still partitioned by block.
    joined = _split_spans_into_blocks(spans).join(
        blocks.hint("rebalance"), _BLOCK_KEY, "left"
    )
    return joined.groupBy(*spans.columns).agg(*count_aggs)


def keep_weeks(df: DataFrame, weeks: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``weeks`` on chart and date, for inputs too expensive to shuffle."""
    return _join_week_bitmasks(df, weeks, "left_semi")


def drop_weeks(df: DataFrame, weeks: DataFrame) -> DataFrame:
    """Anti-join ``df`` to ``weeks`` on chart and date (the complement of ``keep_weeks``)."""
    return _join_week_bitmasks(df, weeks, "left_anti")


def flag_weeks(df: DataFrame, weeks: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's chart and date are in ``weeks``."""
    joined = _join_week_bitmasks(df, weeks, "left")
    return joined.select(*df.columns, col("_weeks").isNotNull().alias(flag_col))


def stored_bounds(charts: DataFrame) -> DataFrame:
    """Return the ``oldest`` and ``newest`` stored dates and ``stored_weeks`` count per chart."""
    return charts.groupBy("chart_name").agg(
        F.min("chart_date").alias("oldest"),
        F.max("chart_date").alias("newest"),
        count("*").alias("stored_weeks"),
    )


def catalog_bounds(catalog: DataFrame, charts: DataFrame) -> DataFrame:
    """Return ``stored_bounds`` for every catalog chart, including those with no stored weeks."""
    bounds = catalog.select("chart_name").join(
        stored_bounds(charts), "chart_name", "left"
    )
    return bounds.fillna(0, ["stored_weeks"])


def _join_week_bitmasks(df: DataFrame, weeks: DataFrame, how: str) -> DataFrame:
    """Join ``df`` on chart and date to a bitmask encoding of ``weeks``.

    The bitmasks stay under Spark's broadcast threshold even for all weeks of thousands of charts.
    The block key includes the day of the week, so the dates need not be Saturdays.
    """
    chart_date = col("chart_date")
    block_key = struct(
        "chart_name",
        floor(_week_index(chart_date) / _WEEKS_PER_BLOCK),
        dayofweek(chart_date),
    )
    bit_index = pmod(_week_index(chart_date), _WEEKS_PER_BLOCK).cast("int")
    masks = weeks.groupBy(block_key.alias("_block")).agg(
        bit_or(_bit_mask(bit_index)).alias("_weeks")
    )
    join_condition = (block_key == col("_block")) & (getbit("_weeks", bit_index) == 1)
    return df.join(materialize(masks), join_condition, how)


def _split_spans_into_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per block, encoding its weeks in the ``_span`` bitmask.

    An empty span produces a single row with null ``_block`` and ``_span``.
    """
    first = _week_index(col("first_week"))
    last = _week_index(col("last_week"))
    blocks = sequence(floor(first / _WEEKS_PER_BLOCK), floor(last / _WEEKS_PER_BLOCK))
    block_start = col("_block") * _WEEKS_PER_BLOCK
    low_bit = greatest(first - block_start, lit(0))
    high_bit = least(last - block_start, lit(_WEEKS_PER_BLOCK - 1))
    mask = when(col("_block").isNotNull(), _bit_mask(high_bit + 1) - _bit_mask(low_bit))
    exploded = spans.withColumn("_block", explode_outer(when(first <= last, blocks)))
    return exploded.withColumn("_span", mask)


def _week_index(chart_date: Column) -> Column:
    return weeks_between(lit(FIRST_CHART_DATE), chart_date)


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
