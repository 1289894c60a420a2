"""Diagnostic jobs for inspecting the feed. Results are saved as reports in the store."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from motecast.functions.literals import (
    as_utc,
    string_array_literal,
    text_literal,
    timestamp_literal,
)
from motecast.jobs.store import Store
from motecast.measures import DAILY_FILE_LAYOUT
from motecast.operators import particles
from motecast.operators.archive import compare_with_daily_layout
from motecast.operators.feed_quality import to_daily_file_rows, missing_fields
from motecast.operators.readings import (
    filter_received_from_day,
    filter_received_since,
    get_valid_readings,
)
from motecast.session import cached, run_concurrently
from motecast.sinks.exports import read_csv_header, write_unsorted_csv
from motecast.sinks.scratch import checkpoint

INSPECTION_WINDOW = timedelta(hours=24)


def diagnose_particles(
    items_df: DataFrame,
    store: Store,
    device_id: str | None = None,
    start_day: date | None = None,
) -> DataFrame:
    """Write the five particle reports, optionally filtered by device or start day, and return the statistics."""
    if device_id is not None:
        items_df = items_df.where(f"device_id = {text_literal(device_id)}")
    readings_df = get_valid_readings(
        filter_received_from_day(items_df, start_day) if start_day else items_df
    )
    with cached(
        readings_df.selectExpr("device_id", "ts", "pm25", "pm10", "temperature")
    ) as particles_df:
        # Three reports share this aggregation, which also populates the cache for the medians and the two listings.
        stats_df = checkpoint(particles.compute_particle_stats(particles_df))
        reports = {
            "particle_statistics": particles.particle_statistics(
                particles_df, stats_df
            ),
            "pm25_bands": particles.compute_band_histogram(particles_df, stats_df),
            "pm_ratios": particles.check_pm_ratio(particles_df, stats_df),
            "first_last_readings": particles.get_first_and_last_readings(particles_df),
            "pm25_outliers": particles.list_outliers(particles_df),
        }
        return run_concurrently(
            store.spark,
            *[partial(store.save_report, *report) for report in reports.items()],
        )[0]


def _export_and_check_layout(rows: DataFrame, store: Store) -> None:
    layout = DAILY_FILE_LAYOUT | {"payload_day": "timestamp"}
    export = store.inspection_csv.add(
        "replace", partial(write_unsorted_csv, rows, layout=layout)
    )
    header_df = store.spark.sql(
        f"SELECT {string_array_literal(read_csv_header(store.spark, export.path))} AS header"
    )
    store.save_report("inspection_layout", compare_with_daily_layout(header_df))


def inspect_feed(items_df: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Convert the last 24 hours of items to the daily file layout, export them as CSV, and return them.

    Also saves two reports: the items in that window by missing fields, and the differences between
    the exported header and the daily layout.
    """
    window_start = as_utc(run_time) - INSPECTION_WINDOW
    recent_df = checkpoint(
        filter_received_since(items_df, window_start).where(
            f"ts > {timestamp_literal(window_start)}"
        )
    )
    export_df = to_daily_file_rows(recent_df)
    run_concurrently(
        store.spark,
        partial(
            store.save_report, "inspection_missing_fields", missing_fields(recent_df)
        ),
        partial(_export_and_check_layout, export_df, store),
    )
    return export_df
