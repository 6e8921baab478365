"""Remove HTML markup artefacts from titles and credits.

Each function has two modes. Legacy mode is aggressive and corrupts some valid text, but existing
stores were written with it. The default mode only changes text that is very likely an artefact.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

# Badges that chart pages render inside the title heading.
RE_ENTRY_BADGE = "RE-\nENTRY"
NEW_BADGE = "NEW"

# Legacy and default patterns for an "and" that lost its leading space after a link.
LEGACY_UNSPACED_AND = r"(?<! )[aA]nd"
UNSPACED_AND = r"(?U)(?<=\S)And(?=\s)"


def clean_title(title: Column, legacy: bool = False) -> Column:
    """Remove one leading badge, treating ``NEW`` before two capitals as part of the title.

    Legacy mode removes badges anywhere in the title, so ``RENEW`` becomes ``RE``.
    """
    if legacy:
        return replace(replace(title, lit(RE_ENTRY_BADGE)), lit(NEW_BADGE))
    leading_badge = rf"(?U)\A(?:{RE_ENTRY_BADGE}|{NEW_BADGE}(?!\s*[A-Z][A-Z]))\s*"
    return regexp_replace(title, leading_badge, "")


def repair_credit(credit: Column, legacy: bool = False) -> Column:
    """Restore the space in ``AmyAnd Bob``. Legacy mode also turns ``Sandy`` into ``S Andy``."""
    return regexp_replace(
        credit, LEGACY_UNSPACED_AND if legacy else UNSPACED_AND, " And"
    )
