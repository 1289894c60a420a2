"""Shared CTEs and expression builders for the DuckDB reference queries.

The queries define each plan's expected result as directly as possible, without optimising for scale,
and share no logic with the operators. They require the input tables as views and a UTC session time zone.
"""

from motecast.measures import MEASURE_ATTRIBUTES, GASES, MEASURES

RUN_DAY = "DATE '2024-03-06'"
RUN_TIME = "TIMESTAMP '2024-03-06 12:00:00'"
MEASURE_LIST = ", ".join(MEASURES)
STATION_NAME = "coalesce(station_name, 'Station-' || device_id)"


def expand_template(template: str, names=MEASURES, joiner: str = ", ") -> str:
    """Substitute each name for ``#`` in ``template`` and join the results."""
    return joiner.join(template.replace("#", name) for name in names)


def parse_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid or not finite."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if it is invalid."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"(?:[01]\d|2[0-3]):[0-5]\d"
    timestamp_pattern = (
        rf"{date_pattern}([T ]{time_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{time_pattern})?)?"
    )
    truncated = rf"regexp_replace({trimmed}, '(\.\d{{6}})\d+', '\1')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '{timestamp_pattern}') THEN try_cast({truncated} AS TIMESTAMPTZ)::TIMESTAMP
        WHEN regexp_matches({trimmed}, '^{date_pattern}T{time_pattern}:[0-5]\d\.') THEN try_cast(left({trimmed}, 19) AS TIMESTAMP)
    END"""


def parse_file_date(expr: str) -> str:
    """Return SQL that strictly parses a dd-MM-yyyy date, or null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d-\d\d-\d{{4}}') THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"


def parse_iso_date(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd date, or null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def round_half_even(expr: str) -> str:
    """Return SQL that rounds to two decimal places using half-even (banker's) rounding."""
    floored = f"floor({expr} * 100)"
    return f"""CASE WHEN abs({expr} - ({floored} + 0.5) / 100) <= 1e-9
        THEN ({floored} + abs({floored} % 2)) / 100 ELSE round({expr} * 100) / 100 END"""


def clip_to_limits(expr: str) -> str:
    """Return SQL that clips a value to the ``lo`` and ``hi`` columns of a joined limits row."""
    return f"CASE WHEN {expr} < lo THEN lo WHEN {expr} > hi THEN hi ELSE {expr} END"


def parse_json_object(expr: str) -> str:
    """Return SQL that casts a string to JSON, or null if it is not a single JSON object."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


DAILY_MEANS = (
    expand_template(round_half_even("avg(#)") + " AS #") + ", count(*) AS sample_count"
)
CLIPPED_MEASURES = expand_template(
    "CASE WHEN # < #_lo THEN #_lo WHEN # > #_hi THEN #_hi ELSE # END AS #"
)
N_OUT_OF_RANGE = expand_template(
    "coalesce(# < #_lo OR # > #_hi, false)::INT", joiner=" + "
)
HAS_INVALID_NUMBER = expand_template(
    "(#_text IS NOT NULL AND #_sent IS NULL)", joiner=" OR "
)

# Pivot the limits into a single row with <measure>_lo and <measure>_hi columns.
WIDE_LIMITS_CTE = f"""wide_limits AS (
    SELECT {expand_template("max(lo) FILTER (measure = '#') AS #_lo, max(hi) FILTER (measure = '#') AS #_hi")}
    FROM measure_limits
)"""

GASES_AND_STEPS_CTE = f"""gases AS (SELECT unnest([{expand_template("'#'", GASES)}]) AS gas),
steps AS (SELECT unnest([1, 2, 3, 4]) AS step)"""

READINGS_CTE = f"""item_texts AS (
    SELECT *, {parse_timestamp("received_at")} AS ts,
        {", ".join(f"payload.m.{attribute}.n AS {measure}_text" for measure, attribute in MEASURE_ATTRIBUTES.items())}
    FROM raw_readings
),
item_numbers AS (SELECT *, ts::DATE AS day, {expand_template(parse_number("#_text") + " AS #_sent")} FROM item_texts),
items AS (
    SELECT *, CASE
        WHEN payload.m IS NULL THEN 'no_payload'
        WHEN coalesce(received_at, '') = '' THEN 'no_time'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'
        ELSE 'valid' END AS outcome
    FROM item_numbers
),
readings AS (SELECT *, {expand_template("coalesce(#_sent, 0) AS #")} FROM items WHERE outcome = 'valid'),
reading_values AS (
    {expand_template("SELECT device_id, day, '#' AS measure, # AS value, #_sent AS sent FROM readings", joiner=" UNION ALL ")}
),
averages AS (SELECT device_id, day, {DAILY_MEANS} FROM readings GROUP BY device_id, day)"""

STORED_DAYS_CTE = f"""dated_lines AS (SELECT *, {parse_file_date("date_text")} AS day FROM daily_history),
stored AS (
    SELECT device_id, day, {expand_template("CASE WHEN isfinite(#) THEN # END AS #")}, sample_count
    FROM dated_lines WHERE day IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY device_id, day)
)"""


def build_series_cte(source_table: str) -> str:
    """Build the ``series`` CTE: clipped gas values from ``source_table``, one row per device, gas and day."""
    unpivot_sql = expand_template(
        f"SELECT device_id, '#' AS gas, day, # AS raw, sample_count FROM {source_table}",
        GASES,
        " UNION ALL ",
    )
    return f"""series AS (
    SELECT device_id, gas, day, row_number() OVER (PARTITION BY device_id, gas ORDER BY day)::INT AS position,
        count(*) OVER (PARTITION BY device_id, gas)::INT AS n_days, {clip_to_limits("raw")} AS value, sample_count
    FROM ({unpivot_sql}) LEFT JOIN measure_limits ON measure = gas
)"""


SERIES_CTE = f"{STORED_DAYS_CTE}, {build_series_cte('stored')}"

LAST_TRAINED_CTE = f"""trainings AS (
    SELECT device_id, max({parse_timestamp("trained_at")}) AS last_trained FROM training_log GROUP BY device_id
)"""
