"""Build a directory of distinct acts by entity resolution over the credits on all charts.

1. Split each credit into names.
2. Merge names that have the same normalized form, or are one edit apart and share a song title.
3. Link names that are adjacent in a credit classified as a single act. Links also apply in longer
   credits, so a band is not split when it appears with a featured artist.
4. Treat each run of linked names as an act, with its most frequent spelling as the canonical name.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartwright.functions.credits import split_names_and_separators
from chartwright.functions.text import fold
from chartwright.models.bands import classify_credits
from chartwright.operators.graphs import connected_components
from chartwright.operators.identities import find_pairs_one_edit_apart
from chartwright.operators.numbering import with_group_totals
from chartwright.schemas import SONG_KEY
from chartwright.session import run_concurrently
from chartwright.sources.scratch import materialize

# Error rate of editor labels. The model overrides a label only if its confidence exceeds 1 - rate.
_LABEL_ERROR_RATE = 0.03
# Backing group names that match this pattern always belong to the preceding name.
_BACKING_NAME = r"^(his|her|their|original) |^co\.$"
# These separators introduce a featured artist, regardless of how often the names co-occur.
_FEATURED_SEPARATOR = r"(?i)feat|ft\.|vs\.|duet"


def credit_acts(raw_history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each credit's acts with ``billing`` order, credited ``spelling`` and ``act_name``."""
    billed_acts = _billed_acts(raw_history, labels)
    names = _build_directory(billed_acts).select("spelling", "act_name")
    return billed_acts.join(names, "spelling").select(
        "artist", "billing", "spelling", "act_name"
    )


def artist_directory(raw_history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per act and spelling, with per-spelling counts and per-act totals."""
    return _build_directory(_billed_acts(raw_history, labels))


def _build_directory(billed_acts: DataFrame) -> DataFrame:
    spellings = materialize(
        billed_acts.groupBy("spelling").agg(
            F.min("members").alias("members"),
            count("*").alias("n_credits"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_date").alias("first_use"),
            F.max("last_date").alias("last_use"),
        )
    )
    totals = {
        "act_spellings": count("*"),
        "act_rows": F.sum("n_rows"),
        "first_date": F.min("first_use"),
        "last_date": F.max("last_use"),
    }
    act_name = min_by("spelling", struct(-col("n_rows"), "spelling")).alias("act_name")
    acts = with_group_totals(
        spellings,
        ["members"],
        act_name,
        *[total.alias(name) for name, total in totals.items()]
    )
    is_band = (size("members") > 1).alias("has_joined_name")
    return acts.select("act_name", "spelling", is_band, "n_credits", "n_rows", *totals)


def _billed_acts(raw_history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per credit and act, with acts keyed by their sorted ``members`` array."""
    credits = (
        raw_history.dropna(subset="artist")
        .groupBy("artist")
        .agg(
            count("*").alias("n_rows"),
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
        )
    )
    names, separators = split_names_and_separators(col("artist"))
    parts = materialize(
        credits.withColumn("joiners", separators)
        .select("*", posexplode(names).alias("index", "name"))
        .withColumns(
            {"joiner": get("joiners", col("index") - 1), "form": fold(col("name"))}
        )
        .drop("joiners")
    ).filter(col("form") != "")
    misspellings, single_act_credits = run_concurrently(
        raw_history.sparkSession,
        partial(_find_misspellings, parts, raw_history),
        partial(_single_act_credits, raw_history, labels),
    )
    window = Window.partitionBy("artist").orderBy("index")
    parts = materialize(
        parts.join(misspellings, "form", "left")
        .withColumn("member", coalesce("label", "form"))
        .withColumn(
            "neighbours", sort_array(array(lag("member").over(window), "member"))
        )
    )
    linked_pairs = (
        parts.filter(col("neighbours")[0].isNotNull())
        .join(single_act_credits, "artist", "left_semi")
        .select("neighbours", lit(True).alias("bonded"))
        .distinct()
    )
    continues_act = col("bonded").isNotNull() | col("form").rlike(_BACKING_NAME)
    is_featured = col("joiner").rlike(_FEATURED_SEPARATOR)
    starts_act = col("neighbours")[0].isNull() | is_featured | ~continues_act
    text = (
        when(starts_act, col("name")).otherwise(concat("joiner", "name")).alias("text")
    )
    spelling = array_join(sort_array(collect_list(struct("index", text)))["text"], "")
    return materialize(
        parts.join(materialize(linked_pairs), "neighbours", "left")
        .withColumn("billing", count_if(starts_act).over(window).cast("int"))
        .groupBy(*credits.columns, "billing")
        .agg(
            spelling.alias("spelling"),
            sort_array(collect_list("member")).alias("members"),
        )
    )


def _find_misspellings(parts: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Assign a shared ``label`` to normalized names (``form``) that are spelling variants.

    For each candidate pair, the titles of the name with fewer titles are semi-joined against those
    of the other. This avoids duplicating a prolific artist's titles for every misspelling.
    """
    title_hash = xxhash64("song_title").alias("title")
    songs = raw_history.dropna(subset=SONG_KEY).select("artist", title_hash)
    titles = materialize(
        parts.join(songs.distinct(), "artist").select("form", "title").distinct()
    )
    title_counts = titles.groupBy("form").count()
    node = struct(col("count"), col("form"))
    other_node = struct(
        col("other_count").alias("count"), col("other_form").alias("form")
    )
    edges = (
        find_pairs_one_edit_apart(parts.select("form").distinct())
        .join(title_counts, "form")
        .join(title_counts.toDF("other_form", "other_count"), "other_form")
        .select(least(node, other_node)["form"], greatest(node, other_node)["form"])
        .toDF("source", "target")
        .join(titles.toDF("source", "title"), "source")
        .join(titles.toDF("target", "title"), ["target", "title"], "left_semi")
    )
    return connected_components(edges).withColumnRenamed("node", "form")


def _single_act_credits(raw_history: DataFrame, labels: DataFrame) -> DataFrame:
    label = col("label")
    threshold = (
        when(label, _LABEL_ERROR_RATE)
        .when(~label, 1 - _LABEL_ERROR_RATE)
        .otherwise(0.5)
    )
    return classify_credits(raw_history, labels, hold_out=False).filter(
        col("p_one_act") >= threshold
    )
