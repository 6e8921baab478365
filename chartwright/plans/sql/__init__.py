"""DuckDB reference implementations for verifying query results, one SQL file per query.

They favor readability over performance. A ``$name`` placeholder expands to the statement ``name``.
Files not named after a query contain shared subqueries.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent
# Match Unicode whitespace; DuckDB's \s matches ASCII only.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Render self-contained SQL for ``name`` that reads views named after the input tables."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {
        key: f"({build_statement(key)})"
        for key in template.get_identifiers()
        if key != "space"
    }
    return template.substitute(subqueries, space=_WHITESPACE_PATTERN)


def needs_parsed_pages(name: str) -> bool:
    """Return whether the statement reads ``parsed_slots``, the page rows SQL cannot extract."""
    return "parsed_slots" in build_statement(name)
