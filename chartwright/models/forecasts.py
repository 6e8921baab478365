"""Forecast a song's performance on a chart from its history on that chart."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    when,
)

from chartwright.models.linear import fit_logistic_regression, fit_ridge_regression
from chartwright.operators.movement import song_date_window, song_weeks, weekly_movement
from chartwright.schemas import CHART_SONG_KEY, SONG_KEY, WEEK_KEY
from chartwright.sources.scratch import materialize

OPENING_DAYS = 14
HORIZON_DAYS = 182


def top_ten_prediction(history: DataFrame) -> DataFrame:
    """Predict the probability that a song opening outside the top ten reaches it within six months.

    Features use only the song's positions in its first three weeks. Songs whose title length is
    divisible by five are marked ``held_out`` and excluded from training for use in evaluation.
    """
    age_days = datediff("chart_date", "debut")
    position = col("position")
    off_chart_position = col("chart_length") + 1
    opening_position = when(age_days <= OPENING_DAYS, position)
    weeks = {
        f"week_{n}": when(floor(age_days / 7) == n, opening_position) for n in range(3)
    }
    examples = materialize(
        song_weeks(history)
        .groupBy(*CHART_SONG_KEY, "chart_length", "debut")
        .agg(
            bool_or((position <= 10) & (age_days <= HORIZON_DAYS)).alias("label"),
            F.min(opening_position).alias("best"),
            *[F.min(week).alias(name) for name, week in weeks.items()],
        )
        .filter(col("best") > 10)
        .withColumn("held_out", length("song_title") % 5 == 0)
    )
    features = [
        log("best"),
        log("chart_length"),
        *[log(coalesce(name, off_chart_position)) for name in weeks],
        col("week_1").isNull(),
        col("week_2").isNull(),
    ]
    prob = fit_logistic_regression(
        examples.filter(~col("held_out")), features, col("label")
    )
    return examples.select(
        *CHART_SONG_KEY, "debut", "label", "held_out", prob.alias("p_top_ten")
    )


def next_position_forecast(history: DataFrame, cutoff: date) -> DataFrame:
    """Return each song's forecast and actual position in the next edition, from ``cutoff`` onward.

    A song that drops out is assigned position ``chart_length + 1``. The target is the position
    change normalized by chart length, and training uses only changes completed before ``cutoff``.
    """
    position = col("position")
    off_chart_position = col("chart_length") + 1
    stays_on_chart = lead("chart_date").over(song_date_window()) == col("next_date")
    next_position = when(stays_on_chart, lead(position).over(song_date_window())).when(
        col("next_date").isNotNull(), off_chart_position
    )
    movement = weekly_movement(history).drop(
        "move", "edition", "debut", "previous_date"
    )
    examples = materialize(movement.withColumn("next_position", next_position))
    relative_position = position / off_chart_position
    is_entry = col("last_position").isNull().cast("double")
    last_change = coalesce(position - col("last_position"), lit(0)) / off_chart_position
    gap_to_peak = (position - col("peak_position")) / off_chart_position
    base_features = [
        relative_position,
        is_entry,
        last_change,
        gap_to_peak,
        log("weeks_on_chart"),
    ]
    delta = fit_ridge_regression(
        examples.filter(col("next_date") < cutoff),
        features=[
            *base_features,
            *[x * relative_position for x in base_features],
            F.abs(last_change),
        ],
        target=(col("next_position") - position) / off_chart_position,
        weight=F.pow(off_chart_position, 2),
    )
    forecast = least(
        greatest(position + delta * off_chart_position, lit(1.0)), off_chart_position
    )
    return examples.filter(col("chart_date") >= cutoff).select(
        *WEEK_KEY, *SONG_KEY, "position", "next_position", forecast.alias("forecast")
    )
