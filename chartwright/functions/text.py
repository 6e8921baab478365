"""Unicode-aware trimming and normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def strip_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def fold(text: Column) -> Column:
    """Normalize text for comparison: apply NFC, lowercase, and collapse and trim whitespace.

    Spark has no Unicode normalization, so a pandas UDF is used, for non-ASCII values only.
    """
    non_ascii = when(octet_length(text) != length(text), text)
    normalized = coalesce(_normalize_nfc(non_ascii), text)
    return trim(regexp_replace(lower(normalized), r"(?U)\s+", " "))
