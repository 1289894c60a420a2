"""SQL expressions for parsing and formatting the feed's timestamps and dates.

Spark's casts are too lenient here: they parse ``16:42`` as a time today and ``2024`` as January 1.
A regex therefore validates the format, and the cast validates the calendar date.
"""

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _parse_general_timestamp(text: str) -> str:
    accepted_patterns = [
        rf"{_LOCAL_DATETIME_PATTERN}(?=(?:Z|{_UTC_OFFSET_PATTERN})?{_WHITESPACE_PATTERN}\z)",
        rf"{_DATE_PATTERN}(?={_WHITESPACE_PATTERN}\z)",
        rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?=\.)",
    ]
    local_part = f"regexp_extract({text}, r'^{_WHITESPACE_PATTERN}({'|'.join(accepted_patterns)})')"
    local_datetime = f"regexp_replace({local_part}, '^.{{10}}$', '$0T00:00:00')"
    offset = rf"regexp_extract({text}, r'^{_WHITESPACE_PATTERN}{_LOCAL_DATETIME_PATTERN}({_UTC_OFFSET_PATTERN}){_WHITESPACE_PATTERN}\z')"
    offset_interval = (
        f"CAST(regexp_replace({offset}, '^$', '00:00') AS INTERVAL HOUR TO MINUTE)"
    )
    return (
        f"try_cast(concat({local_datetime}, 'Z') AS TIMESTAMP_LTZ) - {offset_interval}"
    )


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or return null if it is invalid.

    Surrounding whitespace is ignored and fractional seconds are truncated to microseconds. A missing
    offset defaults to UTC, and a missing time to midnight. If only the fraction is malformed, the
    value is parsed to the whole second. The feed's standard format takes a fast path.
    """
    is_standard_format = _full_match(text, rf" ?{_DATE_PATTERN}T{_TIME_PATTERN}\.\d+Z")
    return f"IF({is_standard_format}, try_cast({text} AS TIMESTAMP_LTZ), {_parse_general_timestamp(text)})"


def parse_iso_date(text: str) -> str:
    """Strictly parse a yyyy-MM-dd date, or return null if it is invalid."""
    return f"IF({_full_match(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_file_date(text: str) -> str:
    """Strictly parse a dd-MM-yyyy date (the daily file format), or return null if it is invalid."""
    matches_format = _full_match(text, rf"\d\d-\d\d-{_YEAR_PATTERN}")
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return f"IF({matches_format}, try_cast({iso_date} AS DATE), NULL)"


def format_file_date(day: str) -> str:
    """Format a date as dd-MM-yyyy."""
    return f"date_format({day}, 'dd-MM-yyyy')"


def utc_day(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / 86400) AS INT))"


def utc_midnight(day: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def second_of_day(ts: str) -> str:
    """Return the number of whole seconds since midnight UTC."""
    return f"pmod(unix_seconds({ts}), 86400)"


def format_utc_timestamp(ts: str) -> str:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in UTC, truncating fractional seconds."""
    timestamp_ntz = f"CAST({utc_day(ts)} AS TIMESTAMP_NTZ) + {second_of_day(ts)} * INTERVAL 1 SECOND"
    return f"replace(CAST({timestamp_ntz} AS STRING), ' ', 'T')"
