"""Compare plans with their reference SQL on the sample and edge-case fleets, and run every plan on empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from motecast.plans.catalog import PLANS
from tests.builders import write_input_tables
from tests.comparison import assert_matches_sql, get_reference_sql

PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
CASES = [
    (name, fleet) for fleet in ("sample", "awkward") for name in PLANS_WITH_SQL
] + [(name, "empty") for name in PLANS]


@pytest.fixture(scope="module")
def folders(request, awkward, tmp_path_factory):
    empty_dir = write_input_tables(tmp_path_factory.mktemp("empty"), measure_limits=[])
    sample_dirs = (
        {"sample": request.getfixturevalue("sample_data") / "sf0.01"}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {"awkward": awkward, "empty": empty_dir, **sample_dirs}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Futures for the selected cases, run concurrently because query planning dominates the runtime on small data."""

    def run_plan(name: str, fleet: str):
        return PLANS[name](spark, str(folders[fleet])).toArrow()

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_plan, **case)
        for case in selected
        if case["fleet"] in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "fleet"), CASES)
def test_plan(results, folders, name, fleet):
    if fleet not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    result = results[name, fleet].result()
    if fleet != "empty":
        assert_matches_sql(result, get_reference_sql(name), folders[fleet])
    else:
        # An empty fleet still produces one dashboard page, stating that there are no stations.
        assert result.num_rows == (1 if name == "fleet_dashboard_pages" else 0)
