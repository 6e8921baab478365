"""Parse a credit (the artist string of a chart entry) into individual artist names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from chartwright.functions.cleanup import repair_credit
from chartwright.functions.text import fold, strip_space

# Patterns for duets, parenthesized featured artists, backing bands and name separators.
DUET = r"(?:\sa\s)?duet\swith"
PARENTHESIZED_FEATURED_ARTIST = r"\((feat\.*[a-z]*|&|with)(.*?)\)(.*\z)"
BACKING_BAND = r"&\s(the|his|her|original|co\.)"
NAME_SEPARATOR = r"\sfeat\.*[a-z]*\s|\swith\s|\s*[&/+,]\s*|\sx\s|\sand\s"
TIER_SEPARATOR = r"\sfeat\.*[a-z]*\s|\swith\s"
MEMBER_SEPARATOR = r"\s*[&/+,]\s*|\sx\s"

# Delimiters for the names in a split credit, and for the members and tiers in a credit key.
NAME_MARKER = "--"
MEMBER_MARKER = "!-!"
TIER_MARKER = "!~!"

# Case-insensitive; \s matches Unicode whitespace; a dot matches anything except a line feed.
_REGEX_FLAGS = "(?iUd)"
# Spark replaces every match, so capture the rest of the string to replace only the first.
_REMAINDER_GROUP = "((?s:.*))"


def normalize_credit(credit: Column) -> Column:
    """Replace the first ``Duet With`` with ``&`` and unwrap the first parenthesized artist."""
    without_duet = regexp_replace(credit, _REGEX_FLAGS + DUET + _REMAINDER_GROUP, "&$1")
    unwrapped = regexp_replace(
        without_duet, _REGEX_FLAGS + PARENTHESIZED_FEATURED_ARTIST, "$1$2$3"
    )
    # Few credits contain either pattern, and this check is much cheaper than the two replacements.
    return when(credit.contains("(") | credit.rlike("(?i)duet"), unwrapped).otherwise(
        credit
    )


def credit_names(credit: Column) -> Column:
    """Split a credit into untrimmed names in billing order, keeping empty and duplicate names."""
    # No separator starts with a letter, so the lookahead avoids trying each one at every letter.
    separator = f"(?=[^A-z]){_REGEX_FLAGS}(?:{NAME_SEPARATOR})"
    return split(
        regexp_replace(normalize_credit(credit), separator, NAME_MARKER), NAME_MARKER
    )


def distinct_names(credit: Column) -> Column:
    """Return the sorted, distinct, non-empty names in a credit."""
    return sort_array(array_distinct(array_remove(credit_names(credit), "")))


def normalize_names(names: Column) -> Column:
    """Normalize a split credit in one ``fold`` call. Relies on split names having no commas."""
    return split(fold(array_join(names, ",")), " ?, ?")


def split_names_and_separators(credit: Column) -> tuple[Column, Column]:
    """Return a credit's names and separators, from which any span can be reconstructed.

    Unlike ``credit_names``, this normalizes whitespace, handles ``Ft.``, ``Vs.`` and ``, And``,
    unwraps every parenthesized artist and treats the X in ``Amy X & Bob`` as part of the name.
    """
    keyword = r"(?:(?:a )?duet with|feat(?:uring|\.)?|ft\.|vs\.|with|and) "
    normalized = trim(regexp_replace(repair_credit(credit), r"(?U)\s+", " "))
    text = regexp_replace(normalized, rf"(?i)\(((?:{keyword}|& )[^)]*)\)", "$1")
    separator = rf"(?i) ?[&/+,] ?(?:{keyword})?|{NAME_MARKER}| {keyword}| x (?!{keyword}|[&/+,]|x )"
    return split(text, separator), regexp_extract_all(text, lit(separator), 0)


def parse_credit_tiers(credit: Column, keep_backing_band: bool = False) -> Column:
    """Split a credit into tiers in billing order (leads first), each a sorted array of members.

    The word "and" is never a member separator. ``keep_backing_band`` relies on this to keep the
    first ``& The ...`` or ``& His ...`` attached to its lead artist.
    """
    text = normalize_credit(credit)
    if keep_backing_band:
        text = regexp_replace(
            text, _REGEX_FLAGS + BACKING_BAND + _REMAINDER_GROUP, "and $1$2"
        )
    return transform(
        split(text, f"{_REGEX_FLAGS}{TIER_SEPARATOR}|{MEMBER_MARKER}"),
        lambda tier: sort_array(
            split(strip_space(tier), _REGEX_FLAGS + MEMBER_SEPARATOR)
        ),
    )


def credit_key(credit: Column, keep_backing_band: bool = False) -> Column:
    """Build a canonical key that does not depend on the order of tiers or their members."""
    tier_keys = transform(
        parse_credit_tiers(credit, keep_backing_band), _join_tier_members
    )
    return array_join(sort_array(tier_keys), TIER_MARKER)


def sort_tiers_by_key(tiers: Column) -> Column:
    """Sort tiers into the order used in the credit key."""
    keyed_tiers = transform(
        tiers,
        lambda tier: struct(
            _join_tier_members(tier).alias("text"), tier.alias("members")
        ),
    )
    return sort_array(keyed_tiers).getField("members")


def main_names(tiers: Column) -> Column:
    """Return the trimmed members of the first tier."""
    return transform(tiers[0], strip_space)


def featured_names(tiers: Column) -> Column:
    """Return the trimmed members of all tiers after the first, or null for a single tier."""
    featured = flatten(F.slice(tiers, 2, size(tiers)))
    return when(size(tiers) > 1, transform(featured, strip_space))


def _join_tier_members(members: Column) -> Column:
    return array_join(members, MEMBER_MARKER)
