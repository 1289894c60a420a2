"""Tests for the output of the ingest, history, publishing and diagnostic jobs, including after crashes and reruns."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest
from motecast.jobs.ingest import ingest_items
from motecast.operators.daily import scan_last_week
from motecast.plans import daily, diagnostics, feed, publishing
from tests.builders import RUN_DAY, RUN_TIME, days_of, make_df, item, write_input_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    get_reference_sql,
)


def read_report(store, name: str):
    return store.spark.read.parquet(
        str(max(Path(store.root, "reports", name).iterdir()))
    )


def test_ingest_stores_every_item_exactly_once(spark, awkward, store):
    for _ in range(2):
        valid_df = feed.readings_ingest(spark, str(awkward), output=store.root)
    raw_df = spark.read.parquet(str(awkward / "raw_readings.parquet"))
    rejected_df = store.items.read().where("outcome != 'valid'")
    assert valid_df.count() + rejected_df.count() == raw_df.count()
    assert rejected_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
    reasons = {row.outcome for row in rejected_df.select("outcome").collect()}
    assert reasons == {"no_payload", "no_time", "bad_time", "bad_number"}


def test_named_batches_are_appended_idempotently(store):
    for batch_name in ("monday", "tuesday", "monday"):
        ingest_items(
            make_df("raw_readings", [item(batch_name, RUN_TIME)]), store, batch_name
        )
    assert_same_rows(
        store.items.read().select("device_id"), [("monday",), ("tuesday",)]
    )


def test_dump_ingest_preserves_raw_text_of_invalid_lines(spark, awkward, store):
    for _ in range(2):
        feed.export_ingest(spark, str(awkward), output=store.root)
    lines_df = spark.read.parquet(str(awkward / "export_lines.parquet"))
    stored_df = store.dump_lines.read()
    assert stored_df.count() == lines_df.count()
    assert (
        stored_df.where("outcome != 'valid'")
        .select(*lines_df.columns)
        .exceptAll(lines_df)
        .isEmpty()
    )


@pytest.mark.parametrize("plan", [daily.daily_update_job, daily.recent_refresh_job])
def test_ingested_items_give_same_result_as_raw_feed(spark, awkward, store, plan):
    with pytest.raises(FileNotFoundError):
        plan(spark, str(awkward), output=store.root, ingested=True)
    feed.readings_ingest(spark, str(awkward), output=store.root)
    result_df = plan(spark, str(awkward), output=store.root, ingested=True)
    assert_matches_sql(result_df.toArrow(), get_reference_sql(plan.__name__), awkward)


def test_publishes_same_values_as_csv_and_json_to_both_destinations(
    spark, awkward, store
):
    publishing.forecast_republish_job(spark, str(awkward), output=store.root)
    lines_df = publishing.forecast_publish_job(spark, str(awkward), output=store.root)
    assert_matches_sql(
        lines_df.toArrow(), get_reference_sql("forecast_publish_job"), awkward
    )
    documents_df = publishing.device_documents_build(spark, str(awkward)).select(
        "device_id", "document"
    )
    for publication in store.publications:
        assert rows_of(publication.lines().select(*lines_df.columns)) == rows_of(
            lines_df
        )
        assert rows_of(publication.documents().drop("modified_at")) == rows_of(
            documents_df
        )
    assert [
        row.device_id for row in store.publications[1].documents("a_1").collect()
    ] == ["a_1"]

    documents = {
        device_id: json.loads(text) for device_id, text in rows_of(documents_df)
    }
    for path in Path(store.publications[1].commits.newest().path).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            for i, record in enumerate(csv.DictReader(csv_file)):
                document = documents[record.pop("device_id")]
                assert record.pop("Date") == document["dates"][i % 4]
                expected = [
                    (f"Forecasted_{label}", gas["values"][i % 4])
                    for label, gas in document["gases"].items()
                ]
                assert [
                    (column, float(value)) for column, value in record.items()
                ] == expected


def test_new_dashboard_overwrites_previous(spark, awkward, store):
    for run_time in (RUN_TIME - timedelta(days=1), RUN_TIME):
        stations_df = publishing.station_dashboard_job(
            spark, str(awkward), run_time=run_time, output=store.root
        )
    (page_row,) = publishing.fleet_dashboard_pages(spark, str(awkward)).collect()
    stored_stations = {
        row.device_id: json.loads(row.body)
        for row in store.dashboard.stations().collect()
    }
    page = json.loads(page_row.document)
    assert (
        json.loads(store.dashboard.summary().first().body)
        | {"page": 0, "pages": 1, "stations": stored_stations}
        == page
    )
    assert (page["updated_at"], page["format_version"]) == ("2024-03-06T12:00:00", "1")
    statuses = [
        (device_id, station["status"])
        for device_id, station in page["stations"].items()
    ]
    assert statuses == rows_of(stations_df.select("device_id", "status"))


@pytest.mark.parametrize("n_stations", [3, 1200])
def test_dashboard_keeps_layout_and_supports_station_lookup_at_any_scale(
    spark, tmp_path, store, n_stations
):
    data_dir = write_input_tables(
        tmp_path / "fleet", devices=[{"device_id": f"n{n}"} for n in range(n_stations)]
    )
    publishing.station_dashboard_job(spark, str(data_dir), output=store.root)
    assert (
        json.loads(store.dashboard.summary().first().body)["total_stations"]
        == n_stations
    )
    assert store.dashboard.stations().count() == n_stations
    (station,) = (
        store.dashboard.stations("n2")
        .selectExpr("body", "input_file_name() AS file")
        .collect()
    )
    assert (
        json.loads(station.body)["station_name"] == "Station-n2"
        and "/stations/buckets=" in station.file
    )


def test_pm_diagnostics_filter_by_device_and_start_day(spark, awkward, store):
    filters = {"device_id": "silent", "start_day": RUN_DAY - timedelta(days=4)}
    result_df = diagnostics.pm_diagnostics_job(
        spark, str(awkward), output=store.root, **filters
    )
    assert_same_rows(
        result_df.select("device_id", "n_readings", "pm25_median"), [("silent", 3, 3.0)]
    )
    expected_counts = {
        "pm25_bands": 6,
        "first_last_readings": 3,
        "pm25_outliers": 0,
        "pm_ratios": 1,
    }
    assert {
        name: read_report(store, name).count() for name in expected_counts
    } == expected_counts


def test_inspection_reports_missing_fields_and_extra_columns(spark, awkward, store):
    result_df = feed.feed_inspection_job(spark, str(awkward), output=store.root)
    written_df = spark.read.options(header=True, multiLine=True, escape='"').csv(
        store.inspection_csv.newest().path
    )
    assert written_df.count() == result_df.count()
    missing_payload_df = read_report(store, "inspection_missing_fields").where(
        "missing_fields = 'payload'"
    )
    assert_same_rows(missing_payload_df, [("hollow", "payload", 2)])
    schema_report = read_report(store, "inspection_layout").first()
    assert (schema_report.missing_columns, schema_report.extra_columns) == (
        [],
        ["device_id", "timestamp"],
    )
