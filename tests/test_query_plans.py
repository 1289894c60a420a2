"""Test the physical plan properties that determine how the jobs scale on a large cluster."""

import re

import pytest
from motecast.jobs.ingest import ingest_items
from motecast.operators.daily import scan_last_week, scan_run_day
from motecast.operators.particles import compute_particle_stats, particle_statistics
from motecast.plans.catalog import PLANS
from motecast.plans.inputs import FleetInputs
from motecast.session import cached
from motecast.sinks.scratch import checkpoint
from tests.builders import RUN_DAY, RUN_TIME

# Maximum number of shuffles allowed per plan when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "receipt_time_parse": 0,
    "daily_averages": 1,
    "dead_channel_check": 1,
    "daily_coverage": 2,
    "first_last_readings": 2,
    "fleet_measure_statistics": 7,
    "device_health_report": 4,
    "history_gaps": 3,
    "lag_windows": 1,
    "trend_forecast": 2,
    "trend_backtest": 1,
    "ar1_holdout_metrics": 1,
    "saved_model_forecast": 2,
    "forecast_fallback_cascade": 4,
    "device_documents_build": 3,
}


@pytest.fixture(scope="module")
def large(spark):
    """A session with AQE and automatic broadcast joins disabled, so queries are planned as if all tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_bounded_shuffles_and_no_bottlenecks(
    large, awkward, capsys, name
):
    plan = get_query_plan(PLANS[name](large, str(awkward)), capsys)
    assert len(re.findall(r"- Exchange ", plan)) <= EXPECTED_SHUFFLES[name]
    assert (
        plan.count("raw_readings.parquet") <= 1
        and plan.count("daily_history.parquet") <= 1
    )
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_items_are_parsed_once(large, awkward, capsys):
    fleet = FleetInputs(large, str(awkward))
    plan = get_query_plan(scan_last_week(fleet.items, fleet.devices, RUN_TIME), capsys)
    assert plan.count("interval hour to minute") == 1
    assert len(re.findall(r"try_cast\(pm25_text", plan)) == 1


def test_scans_prune_unused_columns(large, awkward, capsys):
    def get_read_schema(name: str) -> str:
        return re.search(
            "ReadSchema: (.*)", get_query_plan(PLANS[name](large, str(awkward)), capsys)
        )[1]

    assert "struct<s:string>" not in get_read_schema("daily_averages")
    assert "humidity" not in get_read_schema("gas_series")


def test_duplicate_lines_are_dropped_before_shuffle(large, awkward, capsys):
    plan = get_query_plan(FleetInputs(large, str(awkward)).days, capsys)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_daily_run_prunes_item_partitions_to_last_week(spark, awkward, store, capsys):
    fleet = FleetInputs(spark, str(awkward))
    ingest_items(fleet.table("raw_readings"), store)
    items = store.items.read()
    for scan in (
        scan_run_day(items, fleet.devices, RUN_DAY),
        scan_last_week(items, fleet.devices, RUN_TIME),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*day#\d+ >= 2024-02-2[89]",
            get_query_plan(scan, capsys),
        )


def test_first_last_readings_apply_group_limit_before_shuffle(large, awkward, capsys):
    plan = get_query_plan(PLANS["first_last_readings"](large, str(awkward)), capsys)
    assert re.match(
        r".*\n.*WindowGroupLimit .* 10, Partial", plan.rpartition("- Exchange ")[2]
    )


def test_medians_use_two_passes_only_for_hot_devices(large, capsys):
    device_id_expr = "IF(id < 2000, 'hot', concat('n', id % 1000)) AS device_id"
    with cached(
        large.range(4000).selectExpr(device_id_expr, "id / 7 AS pm25", "id / 3 AS pm10")
    ) as readings:
        plan = get_query_plan(
            particle_statistics(readings, checkpoint(compute_particle_stats(readings))),
            capsys,
        )
    assert plan.count("InMemoryTableScan") == 2 and re.search(
        r"Filter .* IN.*hot.*\n.*Expand ", plan
    )
    assert not re.search("SortMergeJoin .*bucket", plan)


def test_old_readings_are_filtered_before_measures_are_shuffled(large, awkward, capsys):
    plan = get_query_plan(
        PLANS["newest_readings_per_device"](large, str(awkward)), capsys
    )
    assert (
        ">= cut_off"
        in plan.partition("raw_readings.parquet")[0].rpartition("- Exchange ")[2]
    )
