"""Lookup tables that map the history's titles and credits to their cleaned and parsed forms.

Rows are aggregated first, so each text rule runs once per distinct value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from chartwright.functions.cleanup import clean_title, repair_credit
from chartwright.functions.credits import (
    credit_key,
    credit_names,
    parse_credit_tiers,
    featured_names,
    sort_tiers_by_key,
    main_names,
    normalize_credit,
)
from chartwright.operators.numbering import with_group_totals
from chartwright.schemas import SONG_KEY
from chartwright.sources.scratch import materialize


def count_distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-null values of ``columns`` with their row counts (``n_rows``)."""
    return df.dropna(subset=columns).groupBy(*columns).agg(count("*").alias("n_rows"))


def credit_split(raw_history: DataFrame) -> DataFrame:
    """Normalize each credit and split it into artist names."""
    credit = col("artist")
    return count_distinct_values(raw_history, "artist").withColumns(
        {"normalized": normalize_credit(credit), "names": credit_names(credit)}
    )


def credit_keys(raw_history: DataFrame) -> DataFrame:
    """Build each credit's order-independent key, both without and with its backing band."""
    credit = col("artist")
    return count_distinct_values(raw_history, "artist").select(
        "artist",
        credit_key(credit).alias("credit_key"),
        credit_key(credit, keep_backing_band=True).alias("band_key"),
    )


def credit_roles(raw_history: DataFrame) -> DataFrame:
    """Extract main and featured artists, both as billed and from the credit key's first two tiers."""
    billed_tiers = col("billed")
    sorted_tiers = col("keyed")
    return (
        count_distinct_values(raw_history, "artist")
        .withColumn("billed", parse_credit_tiers(col("artist")))
        .withColumn("keyed", F.slice(sort_tiers_by_key(billed_tiers), 1, 2))
        .select(
            "artist",
            main_names(billed_tiers).alias("main"),
            featured_names(billed_tiers).alias("featuring"),
            main_names(sorted_tiers).alias("sorted_main"),
            featured_names(sorted_tiers).alias("sorted_featuring"),
        )
    )


def title_cleanup(raw_history: DataFrame) -> DataFrame:
    """Compare the legacy and current badge removal rules for each title."""
    title = col("song_title")
    cleaned_cols = {
        "legacy_title": clean_title(title, legacy=True),
        "clean_title": clean_title(title),
    }
    cleaned = count_distinct_values(raw_history, "song_title").withColumns(cleaned_cols)
    return cleaned.withColumn("differs", col("legacy_title") != col("clean_title"))


def credit_repair(raw_history: DataFrame) -> DataFrame:
    """Compare the legacy and current fixes for missing whitespace around ``And`` in each credit."""
    credit = col("artist")
    repaired_cols = {
        "legacy_artist": repair_credit(credit, legacy=True),
        "clean_artist": repair_credit(credit),
    }
    repaired = count_distinct_values(raw_history, "artist").withColumns(repaired_cols)
    return repaired.withColumn("differs", col("legacy_artist") != col("clean_artist"))


def credit_variants(raw_history: DataFrame) -> DataFrame:
    """Find songs with multiple credit variants for one key, and each song's most frequent variant."""
    variant_counts = materialize(
        count_distinct_values(raw_history, *SONG_KEY).withColumn(
            "credit_key", credit_key(col("artist"))
        )
    )
    variants = with_group_totals(
        variant_counts,
        ["song_title", "credit_key"],
        count("*").alias("n_variants"),
        min_by("artist", struct(-col("n_rows"), "artist")).alias("preferred_artist"),
    )
    return variants.filter(col("n_variants") > 1).select(
        *SONG_KEY, "credit_key", "n_rows", "n_variants", "preferred_artist"
    )
