"""Tests that plans return the same results after ingested feed files expire, and scan only the day partitions they need."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from motecast.plans import diagnostics, feed
from motecast.plans.catalog import PLANS
from tests.awkward_fleet import build_edge_case_tables
from tests.builders import RUN_DAY, RUN_TIME, add_parquet_file, item, write_input_tables
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.scans import corrupt_files

RAW_ITEM_PLANS = [
    "reading_outcome_counts",
    "required_fields_check",
    "payload_date_check",
    "dead_channel_check",
    "daily_averages_skip_missing",
    "feed_inspection_job",
    "pm_diagnostics_job",
    "device_health_report",
    "history_rebuild_job",
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the plans on the edge-case dataset, with two thirds of the feed ingested and expired and one third pending."""
    tables = build_edge_case_tables()
    items = tables["raw_readings"]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("expired"),
        **tables | {"raw_readings": items[0::3] + items[1::3]}
    )
    feed.readings_ingest(spark, str(data_dir), output=str(data_dir))
    add_parquet_file(data_dir, "raw_readings", items[2::3]).with_name(
        "part-0.parquet"
    ).unlink()

    def run_plan(name: str):
        return PLANS[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_plan, name) for name in RAW_ITEM_PLANS}


@pytest.mark.parametrize("name", RAW_ITEM_PLANS)
def test_plan_matches_reference_sql_over_full_feed(results, awkward, name):
    assert_matches_sql(results[name].result(), get_reference_sql(name), awkward)


def test_distinguishes_explicit_zero_wrong_type_and_missing_attribute(spark, tmp_path):
    payloads = [{"pm25": 0, "date": "06:03:2024"}, {"pm25": None, "date": ""}, {}]
    data_dir = str(
        write_input_tables(
            tmp_path,
            raw_readings=[item("n", RUN_TIME, **attributes) for attributes in payloads],
        )
    )
    feed.readings_ingest(spark, data_dir, output=data_dir)
    corrupt_files(*tmp_path.glob("raw_readings.parquet/*"))

    channel_df = feed.dead_channel_check(spark, data_dir).where("measure = 'pm25'")
    assert_same_rows(channel_df.select("n_sent", "n_missing", "n_zero"), [(1, 2, 1)])
    missing_fields_df = feed.required_fields_check(spark, data_dir).selectExpr(
        "substring_index(missing_fields, ',', 2)", "n_items"
    )
    assert dict(missing_fields_df.collect()) == {"pm10,o3": 2, "date,pm25": 1}
    assert_same_rows(
        feed.payload_date_check(spark, data_dir).select("no_date", "same_day"), [(2, 1)]
    )


def test_inspection_and_diagnostics_prune_earlier_partitions(spark, tmp_path):
    items = [
        item(
            "n",
            RUN_TIME - timedelta(hours=hours_ago),
            pm25=hours_ago,
            date="06:03:2024",
        )
        for hours_ago in (1, 23, 25, 720)
    ]
    data_dir = str(
        write_input_tables(tmp_path, devices=[{"device_id": "n"}], raw_readings=items)
    )
    feed.readings_ingest(spark, data_dir, output=data_dir)
    corrupt_files(
        *tmp_path.glob("raw_readings.parquet/*"),
        *tmp_path.glob("items/*/day=2024-02-*/*/*.parquet")
    )

    assert_same_rows(
        feed.feed_inspection_job(spark, data_dir).select("pm25"), [(1.0,), (23.0,)]
    )
    corrupt_files(add_parquet_file(tmp_path, "raw_readings", items))
    stats_df = diagnostics.pm_diagnostics_job(
        spark, data_dir, start_day=RUN_DAY - timedelta(days=1), ingested=True
    )
    assert_same_rows(stats_df.select("n_readings"), [(3,)])
