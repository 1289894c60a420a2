"""Helpers for rendering Python values as Spark SQL literals and expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return as_utc(timestamp).date()


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return a SQL array of string literals."""
    return f"array({', '.join(map(text_literal, values))})"


def double_literal(number: float) -> str:
    """Return a full-precision SQL double literal. Infinities are supported."""
    return f"CAST('{float(number)!r}' AS DOUBLE)"


def date_literal(day: date) -> str:
    """Return a SQL date literal."""
    return f"DATE'{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL ``TIMESTAMP_LTZ`` literal."""
    return f"TIMESTAMP_LTZ'{as_utc(timestamp).isoformat()}'"


def iso_string_literal(timestamp: datetime) -> str:
    """Return a string literal in the timestamp format of documents and logs: ISO 8601 in UTC, without an offset."""
    return text_literal(as_utc(timestamp).replace(tzinfo=None).isoformat())


def build_named_struct(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from field names and expressions. Names may contain dots."""
    pairs = ", ".join(
        f"{text_literal(name)}, {expression}" for name, expression in fields.items()
    )
    return f"named_struct({pairs})"


def build_lookup_expr(
    key: str, cases: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that maps the string value of ``key`` to its expression in ``cases``."""
    branches = " ".join(
        f"WHEN {text_literal(name)} THEN {expression}"
        for name, expression in cases.items()
    )
    return f"CASE {key} {branches} ELSE {otherwise} END"
