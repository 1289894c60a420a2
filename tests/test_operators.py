"""Unit tests for the main operators, using inputs small enough to verify by hand."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from motecast import schemas
from motecast.forecasting.trend import forecast_trend
from motecast.functions.limits import STANDARD_LIMITS
from motecast.operators import archive, daily, documents, features, history, series
from motecast.operators.dumps import parse_dump_lines
from motecast.operators.particles import compute_band_histogram, check_pm_ratio
from tests.builders import (
    RUN_DAY,
    RUN_TIME,
    make_daily_rows,
    days_of,
    make_devices_df,
    make_df,
    item,
    make_items_df,
    make_readings_df,
    generate_gas_series,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_flattening_defaults_missing_measures_to_zero():
    raw_item = item(
        "n",
        " 2025-05-01T00:02:17.400955285Z",
        pm25="28.6",
        pm10="31.5",
        co=None,
        temp="-2e1",
        aqi="85",
    )
    ts = datetime(2025, 5, 1, 0, 2, 17, 400_955, UTC)
    assert_same_rows(
        make_readings_df(raw_item),
        [("n", ts, ts.date(), 28.6, 31.5, 0, 0, 0, 0, 0, -20, 0, 0, 85)],
    )


def test_item_outcome_is_first_validation_failure():
    items = make_items_df(
        {"device_id": "no_payload"},
        item("no_time", "", pm25="x"),
        item("bad_time", " ", pm25="x"),
        item("bad_number", RUN_TIME, pm25="1", aqi="3 ppb"),
        item("valid", RUN_TIME),
    )
    assert [
        row.outcome == row.device_id
        for row in items.select("outcome", "device_id").collect()
    ] == [True] * 5


def test_partially_parsable_dump_line_is_marked_corrupt():
    valid = '{"device_id":{"S":"n"},"received_at":{"S":"2024-02-20"},"payload":{"M":{"pm25":{"N":"4"}}}}'
    # A valid line followed by synthetically corrupted variants.
    texts = [
        valid,
        valid[:-1],
        valid + " and more",
        valid.replace('"4"', "NaN"),
        valid.replace("}}}}", "},}}}"),
    ]
    lines = make_df(
        "export_lines",
        [{"file_path": "f", "line_no": i, "line_text": x} for i, x in enumerate(texts)],
    )
    expected = [
        (0, "valid", 4.0, None),
        *[(i, "corrupt", None, texts[i]) for i in range(1, 5)],
    ]
    assert_same_rows(
        parse_dump_lines(lines).select("line_no", "outcome", "pm25", "line_text"),
        expected,
    )


def test_daily_averages_group_by_utc_day_and_treat_missing_measures_as_zero():
    readings = make_readings_df(
        item("n", "2024-03-05T23:59:59.999999999Z", pm25=10),
        item("n", "2024-03-06T01:00:00+02:00"),
        item("n", "2024-03-06T00:00:00Z", pm25=1.015, date="01:01:1970"),
    )
    averages = daily.daily_averages(readings).select("day", "pm25", "sample_count")
    assert_same_rows(
        averages, [(date(2024, 3, 5), 5.0, 2), (date(2024, 3, 6), 1.02, 1)]
    )


def test_rejected_item_on_run_day_prevents_lookback():
    earlier = [
        item(device, RUN_TIME - timedelta(days=days))
        for device in ("noisy", "quiet")
        for days in (6, 7)
    ]
    items = make_items_df(
        item("noisy", "2024-03-06 at noon"), item("unregistered", RUN_TIME), *earlier
    )
    scanned = daily.scan_run_day(items, make_devices_df("noisy", "quiet"), RUN_DAY)
    expected = [
        ("noisy", RUN_DAY, "run_day", 1, 0),
        ("quiet", date(2024, 2, 29), "look_back", 1, 1),
    ]
    assert_same_rows(
        scanned.select("device_id", "day", "source", "n_items", "sample_count"),
        expected,
    )


@pytest.mark.parametrize(
    ("registered", "outcome"),
    [(["n"], "all"), (["n", "mute"], "partial"), (["mute"], "none")],
)
def test_run_outcome(registered, outcome):
    devices = make_devices_df(*registered)
    stored = days_of()
    flagged = daily.flag_new_days(
        daily.scan_run_day(make_items_df(item("n", RUN_TIME)), devices, RUN_DAY), stored
    )
    assert {
        row.run_outcome
        for row in daily.build_update_report(flagged, devices, stored).collect()
    } == {outcome}


def test_clipping_is_idempotent():
    days = days_of(
        make_daily_rows(
            "n", pm25=[-1.0, 500.0, 900.0, None], pressure=[0.0, 1000.0, None, None]
        )
    )
    clipped = history.clip_and_count(days, STANDARD_LIMITS)
    expected = [(0.0, 900.0, 2), (500.0, 1000.0, 0), (500.0, None, 1), (None, None, 0)]
    assert_same_rows(clipped.select("pm25", "pressure", "n_clipped"), expected)
    assert (
        history.clip_and_count(clipped, STANDARD_LIMITS)
        .where("n_clipped > 0")
        .isEmpty()
    )


def test_fallback_uses_only_latest_archive_file_with_valid_date():
    bodies = [
        "DATE,PM2.5\n01-01-2024,1\n05-01-2024,1",
        "PM2.5,DATE\n2,01-01-2024\n3,01-01-2024",
        "DATE\nnever",
    ]
    files = [
        {
            "file_path": f"{9 - i}.csv",
            "device_id": "n",
            "modified_at": RUN_TIME + timedelta(i),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    archived = archive.parse_archive_files(make_df("history_files", files))
    loaded = archive.select_history_with_fallback(
        days_of(), archived, make_devices_df("n")
    )
    assert_same_rows(loaded.select("file_path", "pm25"), [("8.csv", 2.0)])
    merged = archive.merge_archive(days_of(), archived)
    assert_same_rows(
        merged.select("file_path", "pm25"), [("8.csv", 2.0), ("9.csv", 1.0)]
    )


def test_histogram_bands_include_lower_bound_and_exclude_negatives():
    histogram = compute_band_histogram(
        make_readings_df(
            *[item("n", RUN_TIME, pm25=value) for value in (-1, 0, 24.9, 25, 300)]
        )
    )
    expected = [
        (0, 2, 40.0),
        (25, 1, 20.0),
        (50, 0, 0.0),
        (100, 0, 0.0),
        (200, 0, 0.0),
        (300, 1, 20.0),
    ]
    assert_same_rows(histogram.select("lower_bound", "n_readings", "percent"), expected)


def test_pm_ratio_warns_only_above_20_percent_of_readings():
    rows = [
        item(str(n), RUN_TIME, pm25=2, pm10=1 if i == 0 else 2)
        for n in (4, 5)
        for i in range(n)
    ]
    assert_same_rows(
        check_pm_ratio(make_readings_df(*rows)).select("device_id", "warning"),
        [("4", True), ("5", False)],
    )


def test_centred_means_match_pandas():
    widths = {1: [], 2: [1], 3: [2], 5: [3], 7: [3], 8: [3, 4], 12: [3, 6], 30: [3, 7]}
    values = [None if i % 5 == 1 else float(i * i % 17) for i in range(30)]
    days = days_of(*[make_daily_rows(str(n), pm25=values[:n]) for n in widths])
    days_pdf = days.toPandas()
    expected = [
        (str(n), day, width, None if mean != mean else mean)
        for n in widths
        for width in widths[n]
        for rows in [days_pdf[days_pdf.device_id == str(n)]]
        for day, mean in zip(
            rows.day, rows.pm25.rolling(width, min_periods=1, center=True).mean()
        )
    ]
    assert_same_rows(
        series.compute_centred_means(days).where("gas = 'pm25'").drop("gas"), expected
    )


def test_window_and_holdout_sizes():
    splits = features.compute_holdout_split(
        days_of(
            *[make_daily_rows(str(n), pm25=[None] * n) for n in (13, 14, 30, 96, 400)]
        )
    )
    expected = [(14, 4, 10, 2), (30, 10, 20, 4), (96, 30, 66, 7), (400, 30, 370, 37)]
    assert_same_rows(
        splits.select("n_days", "window_rows", "n_samples", "n_test"), expected
    )


def test_json_document_contains_forecast_and_escapes_special_characters():
    name = 'Quay "7", prøve\\\n'
    devices = make_df(
        "devices", [{"device_id": "n", "station_name": name}, {"device_id": "new"}]
    )
    days = days_of(
        make_daily_rows("n", date(2023, 12, 29), pm25=[0.1, 0.1]),
        make_daily_rows("stranger", **generate_gas_series(3, 0)),
    )
    forecasts = forecast_trend(
        series.collect_series_arrays(days, devices=devices), STANDARD_LIMITS, RUN_DAY
    )
    documents_df = documents.with_json_documents(
        documents.build_forecast_sheets(forecasts, devices), RUN_TIME
    )
    existing_doc, new_doc = [
        json.loads(row.document) for row in documents_df.orderBy("device_id").collect()
    ]
    labels = ["SO2", "PM2.5", "PM10", "NO2", "NH3", "CO", "O3"]
    assert existing_doc == {
        "device_id": "n",
        "station_name": name,
        "updated_at": "2024-03-06T12:00:00",
        "forecast_days": 4,
        "historical_data_days": 2,
        "gases": {
            label: {"values": [0.1 if label == "PM2.5" else 0.0] * 4, "unit": "μg/m³"}
            for label in labels
        },
        "dates": ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-02"],
    }
    assert (
        new_doc["station_name"],
        new_doc["historical_data_days"],
        new_doc["dates"][0],
    ) == ("Station-new", 0, "2024-03-07")
    assert [new_doc["gases"][label]["values"][3] for label in labels] == [
        100,
        50,
        60,
        50,
        5,
        0.5,
        30,
    ]


def test_upsert_days_replaces_entire_row():
    upserted = history.upsert_days(
        days_of(make_daily_rows("n", pm25=[None])),
        days_of(make_daily_rows("n", pm25=[1.0, 2.0])),
    )
    assert upserted.columns == make_df(schemas.DAILY_SCHEMA, []).columns
    assert_same_rows(
        upserted.select("day", "pm25"),
        [(date(2024, 3, 4), 1.0), (date(2024, 3, 5), None)],
    )
