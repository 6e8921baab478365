"""Recommend artist credits that are likely to cross over to a chart from other charts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    first,
    floor,
    lit,
    log2,
    median,
    pmod,
    sequence,
    when,
    xxhash64,
)

from chartwright.operators.numbering import add_row_index
from chartwright.schemas import CHART_SONG_KEY, SONG_KEY
from chartwright.sources.scratch import materialize

# Songs cross over soon after they debut or not at all, while crossover rates change slowly.
_RECENCY_DECAY_DAYS = 21
_CROSSOVER_DECAY_DAYS = 365
# Smoothing prior added to each chart's song count to discount crossovers seen only once or twice.
_PRIOR_SONGS = 10
CREDITS_PER_LANE = 10_000
# Sample sizes for estimating each chart's score threshold. They affect performance, not results.
_TRIAL_ROUTES, _TRIAL_CREDITS_PER_PICK = 8, 10

_CREDIT_KEY = ["chart_name", "artist"]


def crossover_recommendations(
    history: DataFrame, cutoff: date, n_picks: int = 20
) -> DataFrame:
    """Recommend ``n_picks`` credits per chart that were only on other charts before ``cutoff``.

    A credit's score is the sum, over its songs, of the recency weight times the crossover rate
    from the song's debut chart. If too few credits have a score, fall back to those with the most
    entries, using negative scores. Rows on or after ``cutoff`` only determine the ``hit`` label.
    """
    is_before_cutoff = col("chart_date") < cutoff
    songs = materialize(
        history.groupBy(*CHART_SONG_KEY).agg(
            datediff(lit(cutoff), F.min("chart_date")).alias("age"),
            count_if(is_before_cutoff).alias("n_rows"),
        )
    )
    credits = materialize(
        songs.groupBy(*_CREDIT_KEY).agg(F.sum("n_rows").alias("n_rows"))
    )
    known_credits = credits.filter(col("n_rows") > 0)
    rates, recency = _compute_crossover_rates_and_recency(
        songs.filter(col("n_rows") > 0)
    )
    thresholds = _compute_score_thresholds(rates, recency, known_credits, n_picks)
    candidates = _generate_candidates(rates, recency, thresholds).join(
        known_credits, _CREDIT_KEY, "left_anti"
    )
    score_terms = candidates.join(recency, "artist").join(
        rates, ["origin", "chart_name"]
    )
    picks = materialize(_select_top_recommendations(_scores(score_terms), n_picks))
    underfilled = known_credits.join(
        picks.filter(col("pick_rank") == n_picks), "chart_name", "left_anti"
    )
    if not underfilled.isEmpty():
        fallbacks = _popular_fallback_candidates(
            underfilled, known_credits, n_picks
        ).join(picks, _CREDIT_KEY, "left_anti")
        picks = _select_top_recommendations(
            picks.drop("pick_rank").unionByName(fallbacks), n_picks
        )
    # Recommended credits were not on the chart before the cutoff, so any match is a later entry.
    return picks.join(credits, _CREDIT_KEY, "left").select(
        "chart_name",
        "pick_rank",
        "artist",
        "score",
        col("n_rows").isNotNull().alias("hit"),
    )


def _compute_crossover_rates_and_recency(
    songs: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return crossover rates (``share``) and credit recency weights (``heat``) per ``origin``.

    A credit's score for a chart is the sum of ``heat * share`` over all origin charts.
    """
    age = col("age")
    # Each window partition here has at most one row per catalog chart.
    debut_window = Window.partitionBy(*SONG_KEY).orderBy(age.desc(), "chart_name")
    first_chart = first("chart_name").over(debut_window)
    songs = materialize(
        songs.withColumn("origin", first_chart).select("origin", *_CREDIT_KEY, "age")
    )
    is_origin = col("chart_name") == col("origin")
    weighted_debuts = F.sum(when(is_origin, col("traffic"))).over(
        Window.partitionBy("origin")
    )
    rates = materialize(
        songs.groupBy("origin", "chart_name")
        .agg(F.sum(exp(-age / _CROSSOVER_DECAY_DAYS)).alias("traffic"))
        .withColumn("share", col("traffic") / (weighted_debuts + _PRIOR_SONGS))
        .filter(~is_origin)
    )
    # Approximates exponential decay at first, but keeps a positive weight for the oldest songs.
    recency_weight = F.pow(1 + age / (8 * _RECENCY_DECAY_DAYS), -8)
    recency = materialize(
        songs.filter(is_origin)
        .groupBy("origin", "artist")
        .agg(F.sum(recency_weight).alias("heat"))
    )
    return rates, recency


def _compute_score_thresholds(
    rates: DataFrame, recency: DataFrame, known_credits: DataFrame, n_picks: int
) -> DataFrame:
    """Compute a lower bound (``bar``) on the scores of each chart's top ``n_picks`` credits.

    Score a sample of the highest-weighted credits from each chart's most promising origins. The
    omitted terms are non-negative, so sample scores never exceed the true scores. Charts with too
    few sampled credits get no row.
    """
    top_credits = materialize(
        _top_n_per_group(
            recency, "origin", col("heat"), _TRIAL_CREDITS_PER_PICK * n_picks
        )
    )
    median_weights = top_credits.groupBy("origin").agg(
        median("heat").alias("typical_heat")
    )
    estimated_score = col("share") * col("typical_heat")
    top_origins = _top_n_per_group(
        rates.join(median_weights, "origin"),
        "chart_name",
        estimated_score,
        _TRIAL_ROUTES,
    )
    scored = _scores(top_origins.join(top_credits, "origin")).join(
        known_credits, _CREDIT_KEY, "left_anti"
    )
    # The tolerance keeps every credit whose score may round to the same single-precision value.
    threshold = (col("score") * (1 - 1e-6) - 2.0**-148).alias("bar")
    return (
        _select_top_recommendations(scored, n_picks)
        .filter(col("pick_rank") == n_picks)
        .select("chart_name", threshold)
    )


def _generate_candidates(
    rates: DataFrame, recency: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return every (chart, credit) pair whose score could reach the chart's threshold.

    A score is at most the credit's total recency weight times its highest crossover rate. Credits
    are bucketed by that total, and large buckets are salted to limit skew. Each rate is joined
    only to the buckets that could reach the threshold.
    """
    total_weight = col("total_heat")
    # Each window partition has at most one row per catalog chart.
    bucketed_credits = materialize(
        recency.withColumn(
            "total_heat", F.sum("heat").over(Window.partitionBy("artist"))
        )
        .withColumn("band", floor(log2(total_weight)))
        .drop("heat")
    )
    bucket_key = ["origin", "band"]
    n_salts = ceil(count("*") / CREDITS_PER_LANE).alias("n_lanes")
    bucket_stats = materialize(
        bucketed_credits.groupBy(*bucket_key).agg(
            n_salts, F.max(total_weight).alias("most_heat")
        )
    )
    salted_rates = (
        rates.join(thresholds, "chart_name", "left")
        .fillna(0.0, ["bar"])
        .join(bucket_stats, "origin")
        .filter(col("most_heat") * col("share") >= col("bar"))
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    )
    return (
        bucketed_credits.join(bucket_stats, bucket_key)
        .withColumn("lane", pmod(xxhash64("artist"), "n_lanes"))
        .join(materialize(salted_rates), [*bucket_key, "lane"])
        .filter(total_weight * col("share") >= col("bar"))
        .select(_CREDIT_KEY)
        .distinct()
    )


def _scores(score_terms: DataFrame) -> DataFrame:
    # Round to single precision to mask floating-point differences caused by summation order.
    score = F.sum(col("heat") * col("share")).cast("float").cast("double")
    return score_terms.groupBy(*_CREDIT_KEY).agg(score.alias("score"))


def _top_n_per_group(
    df: DataFrame, group_col: str, order_col: Column, n_rows: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(order_col.desc())
    )
    return (
        df.withColumn("place", row_number).filter(col("place") <= n_rows).drop("place")
    )


def _popular_fallback_candidates(
    underfilled: DataFrame, known_credits: DataFrame, n_picks: int
) -> DataFrame:
    """Return at least the top ``n_picks`` candidates by entry count for each underfilled chart.

    ``underfilled`` holds the existing credits of charts with too few recommendations. A chart with
    n existing credits only needs the first n + ``n_picks`` rows of the global ranking.
    """
    entry_counts = known_credits.groupBy("artist").agg(F.sum("n_rows").alias("n_rows"))
    ranking = add_row_index(entry_counts, [desc("n_rows"), "artist"], "place")
    return (
        underfilled.groupBy("chart_name")
        .agg(count("*").alias("n_own"))
        .withColumn("place", explode(sequence(lit(0), col("n_own") + n_picks - 1)))
        # Force a sort-merge join: Spark would estimate one row per chart and broadcast this side.
        .hint("merge")
        .join(ranking, "place")
        .join(underfilled, _CREDIT_KEY, "left_anti")
        .select(*_CREDIT_KEY, (-1.0 - col("place")).alias("score"))
    )


def _select_top_recommendations(scored: DataFrame, n_picks: int) -> DataFrame:
    # Filtering directly on the rank lets Spark prune each input partition before the shuffle.
    score_window = Window.partitionBy("chart_name").orderBy(desc("score"), "artist")
    ranked = scored.withColumn("pick_rank", F.row_number().over(score_window))
    return ranked.filter(col("pick_rank") <= n_picks)
