"""Weekly scores for a chart position. The chart size comes from the ``chart_length`` column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, log

SCORES = ["position_score", "longevity_score", "overall_score"]


def inverse_position(position: Column | str = "position") -> Column:
    """Return integer points, from ``chart_length`` for first place down to 1 for last."""
    return col("chart_length") + 1 - _to_column(position)


def position_score(position: Column | str = "position") -> Column:
    """Return the reciprocal rank, which rewards peaks: one week at first equals ten at tenth."""
    return 1 / _to_column(position)


def longevity_score(position: Column | str = "position") -> Column:
    """Return a score that rewards long runs, decreasing linearly from 1 to almost 0."""
    return inverse_position(position) / col("chart_length")


def overall_score(position: Column | str = "position") -> Column:
    """Return a score that balances peaks and longevity, decreasing logarithmically to 0."""
    return log(col("chart_length") + 1) - log(_to_column(position) + 1)


_SCORE_FUNCTIONS = dict(zip(SCORES, [position_score, longevity_score, overall_score]))


def sum_scores() -> list[Column]:
    """Return a sum aggregate for each score, aliased to its name in ``SCORES``."""
    return [
        F.sum(score_fn()).alias(name) for name, score_fn in _SCORE_FUNCTIONS.items()
    ]


def sum_scores_over_positions(positions: Column) -> list[Column]:
    """Sum each score over an array of positions, aliased to its name in ``SCORES``."""

    def sum_score(score_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            positions, lit(0.0), lambda acc, position: acc + score_fn(position)
        )

    return [
        sum_score(score_fn).alias(name) for name, score_fn in _SCORE_FUNCTIONS.items()
    ]


def _to_column(position: Column | str) -> Column:
    return col(position) if isinstance(position, str) else position
