"""Entity resolution for artists and songs that appear under multiple spellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    xxhash64,
)

from chartwright.functions.credits import credit_names, normalize_names
from chartwright.functions.text import fold
from chartwright.operators.credits import count_distinct_values
from chartwright.operators.graphs import connected_components
from chartwright.operators.numbering import with_group_totals
from chartwright.schemas import SONG_KEY
from chartwright.sources.scratch import materialize

# Shorter names that are one edit apart are too often different people.
MIN_TYPO_LENGTH = 8


def find_pairs_one_edit_apart(forms: DataFrame) -> DataFrame:
    """Return each unordered pair of ``form`` values with a Levenshtein distance of 1.

    Uses symmetric deletion: two such strings are equal once the edited character is deleted from
    the longer one or from both, so they are joined on hashes of their deletion variants. The only
    false positives are hash collisions, which the final distance check removes.
    """
    form, char_pos = col("form"), col("at")
    eligible_forms = forms.filter(length(form) >= MIN_TYPO_LENGTH)
    hashed = eligible_forms.select(xxhash64(form).alias("id"), form)
    deletion_variant = concat(left(form, char_pos - 1), substr(form, char_pos + 1))
    deletions = hashed.withColumn("at", explode(sequence(lit(1), length(form)))).select(
        xxhash64(deletion_variant).alias("rest"), char_pos, "id"
    )
    # Spark greatly underestimates the exploded size, so force a sort-merge join over a broadcast.
    deletions = deletions.hint("merge")
    substitution_pairs = (
        deletions.join(deletions.withColumnRenamed("id", "other_id"), ["rest", "at"])
        .filter(col("id") < col("other_id"))
        .select("id", "other_id")
    )
    deletion_pairs = deletions.select("id", col("rest").alias("other_id"))
    return (
        substitution_pairs.union(deletion_pairs)
        .join(hashed.toDF("other_id", "other_form"), "other_id")
        .join(hashed, "id")
        .select(form, "other_form")
        .distinct()
        .filter(levenshtein(form, "other_form", 1) == 1)
    )


def name_variants(raw_history: DataFrame) -> DataFrame:
    """Return pairs of artist names whose normalized forms have an edit ``distance`` of 0 or 1."""
    names = materialize(
        count_distinct_values(raw_history, "artist")
        .select(explode(credit_names(col("artist"))).alias("name"))
        .distinct()
        .withColumn("form", fold(col("name")))
    ).filter(col("form") != "")
    forms = names.select("form").distinct()
    exact_matches = forms.select(
        "form", col("form").alias("other_form"), lit(0).alias("distance")
    )
    name = col("name")
    other_name = col("other_name")
    return (
        exact_matches.union(
            find_pairs_one_edit_apart(forms).withColumn("distance", lit(1))
        )
        .join(names, "form")
        .join(names.toDF("other_name", "other_form"), "other_form")
        .filter((col("distance") == 1) | (name < other_name))
        .select(least(name, other_name), greatest(name, other_name), "distance")
        .toDF("name_a", "name_b", "distance")
    )


def song_identity_clusters(raw_history: DataFrame) -> DataFrame:
    """Transitively cluster songs that share a normalized title and a normalized artist name.

    Each graph node is a (title, name) combination, and each song connects its own nodes. Songs are
    never compared pairwise, so the cost stays linear even for very common titles.
    """
    normalized = count_distinct_values(raw_history, *SONG_KEY).withColumns(
        {
            "title": fold(col("song_title")),
            "names": normalize_names(credit_names(col("artist"))),
        }
    )
    # Newline is a safe delimiter: neither normalized text nor the JSON fallback key contains one.
    nodes = transform(
        array_remove("names", ""), lambda name: concat_ws("\n", "title", name)
    )
    songs = materialize(
        normalized.select(*SONG_KEY, "n_rows", sort_array(nodes).alias("nodes"))
    )
    songs = songs.withColumn(
        "node", coalesce(get("nodes", 0), to_json(struct(*SONG_KEY)))
    )
    edges = songs.select(explode("nodes").alias("source"), col("node").alias("target"))
    labels = connected_components(edges.filter(col("source") != col("target")))
    labelled = materialize(
        songs.join(labels, "node", "left").select(
            *SONG_KEY, "n_rows", coalesce("label", "node").alias("label")
        )
    )
    canonical = min_by(struct(*SONG_KEY), struct(-col("n_rows"), *SONG_KEY)).alias(
        "canonical"
    )
    cluster_size = count("*").alias("cluster_size")
    return with_group_totals(labelled, ["label"], canonical, cluster_size).select(
        *SONG_KEY,
        col("canonical.song_title").alias("canonical_title"),
        col("canonical.artist").alias("canonical_artist"),
        "cluster_size",
    )
