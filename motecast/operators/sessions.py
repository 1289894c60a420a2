"""Sessionisation of device readings. A gap of more than five minutes starts a new session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from motecast.operators.frames import aggregate, with_columns

SESSION_GAP_SECONDS = 300


def build_partial_sessions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings into one partial session per device and five-minute tumbling window.

    No gap within a window is long enough to end a session, and even the busiest device produces at
    most 288 partial sessions a day.
    """
    partial_sessions_df = aggregate(
        readings,
        [
            "device_id",
            "day",
            f"floor(unix_seconds(ts) / {SESSION_GAP_SECONDS}) AS slot",
        ],
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "count(*) AS n_readings",
        "sum(pm25) AS pm25_sum",
    )
    return partial_sessions_df.drop("slot")


def merge_sessions(
    pieces: DataFrame, within: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Merge partial or previously merged sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    window_spec = f"PARTITION BY {', '.join(within)} ORDER BY first_ts, last_ts"
    max_previous_end = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts_session = f"unix_micros(first_ts) - unix_micros({max_previous_end}) > {SESSION_GAP_SECONDS} * 1000000"
    flagged_df = with_columns(pieces, starts_session=starts_session)
    sessions_df = aggregate(
        with_columns(
            flagged_df, session=f"count_if(starts_session) OVER ({window_spec})"
        ),
        [*within, "session"],
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "sum(n_readings) AS n_readings",
        "sum(pm25_sum) AS pm25_sum",
    )
    return sessions_df.drop("session")
