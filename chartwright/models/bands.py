"""Classify artist credits as a single act, such as ``Salt & Pepper``, or a collaboration.

The credit text is a useful signal, but the strongest is co-occurrence in the chart history: the
parts of a band's name rarely chart separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    min_by,
    nullifzero,
    posexplode,
    size,
    when,
)

from chartwright.functions.credits import normalize_names, split_names_and_separators
from chartwright.models.linear import fit_logistic_regression
from chartwright.sources.scratch import materialize

_CREDIT_PATTERNS = [
    r"\b(feat|ft\.|vs\.|duet)",
    r"\bwith\b",
    r"\sx\s",
    r"\sand\s",
    r"(&|and)\sthe\s",
    r"(&|and)\s(his|her|their|original|co\.)",
    r"^the\s",
    "/",
    r"\+",
    ",",
]


def classify_credits(
    raw_history: DataFrame, labels: DataFrame, hold_out: bool = True
) -> DataFrame:
    """Return each credit with the editors' majority ``label`` and its single-act probability.

    With ``hold_out``, credits whose length is divisible by five are excluded from training.
    """
    credits = _summarize_credits(raw_history, labels)
    examples = materialize(
        credits.join(_compute_cohesion(credits), "artist", "left")
        .withColumn("held_out", lit(hold_out) & (length("artist") % 5 == 0))
        .withColumn(
            "wordings",
            array([col("artist").rlike(f"(?iU){p}") for p in _CREDIT_PATTERNS]),
        )
        .withColumn("n_names", size("names"))
        .drop("names")
        .fillna(0)
    )
    n_names = col("n_names")
    features = [
        col("share_of_busier"),
        col("share_of_rarer"),
        col("share_of_leader"),
        log1p("songs_together"),
        log1p("n_songs"),
        n_names == 3,
        n_names > 3,
        *[col("wordings")[index] for index in range(len(_CREDIT_PATTERNS))],
    ]
    train_df = examples.filter(col("label").isNotNull() & ~col("held_out"))
    model_probability = fit_logistic_regression(
        train_df, features, col("label"), balanced=True
    )
    # Editors label only credits with separators; a single name is one act by definition.
    probability = when(n_names <= 1, 1.0).otherwise(F.round(model_probability, 6))
    scored = examples.select(
        "artist", "label", "held_out", probability.alias("p_one_act")
    )
    return scored.withColumn("predicted", col("p_one_act") >= 0.5)


def _summarize_credits(raw_history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``n_songs``, ``label`` and normalized ``names`` per charted or labelled credit."""
    names, _ = split_names_and_separators(col("artist"))
    vote_margin = F.sum(col("is_one_act").cast("int") * 2 - 1)
    return materialize(
        raw_history.select("artist", "song_title")
        .unionByName(labels, allowMissingColumns=True)
        .dropna(subset="artist")
        .groupBy("artist")
        .agg(
            count_distinct("song_title").alias("n_songs"),
            (nullifzero(vote_margin) > 0).alias("label"),
        )
        .withColumn("names", array_remove(normalize_names(names), ""))
    )


def _compute_cohesion(credits: DataFrame) -> DataFrame:
    """Compute co-occurrence features over all songs for each credit's weakest adjacent name pair."""
    exploded = credits.select(explode(array_distinct("names")).alias("name"), "n_songs")
    song_counts = materialize(
        exploded.groupBy("name").agg(greatest(F.sum("n_songs"), lit(1)))
    )
    adjacent_names = (
        credits.select("*", posexplode("names").alias("index", "left"))
        .withColumn("right", get("names", col("index") + 1))
        .dropna(subset="right")
    )
    pair_counts = materialize(
        adjacent_names.groupBy("left", "right")
        .agg(F.sum("n_songs").alias("together"))
        .join(song_counts.toDF("left", "left_songs"), "left")
        .join(song_counts.toDF("right", "right_songs"), "right")
    )
    n_shared = least("together", "left_songs", "right_songs")
    return (
        adjacent_names.join(pair_counts, ["left", "right"])
        .groupBy("artist")
        .agg(
            F.min(n_shared / greatest("left_songs", "right_songs")).alias(
                "share_of_busier"
            ),
            F.min(n_shared / least("left_songs", "right_songs")).alias(
                "share_of_rarer"
            ),
            min_by(n_shared / col("left_songs"), "index").alias("share_of_leader"),
            F.min(n_shared).alias("songs_together"),
        )
    )
