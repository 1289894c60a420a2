"""Tests that streaming and batch jobs count each item exactly once, regardless of feed file names and directory layout."""

import pyarrow.parquet as pq
import pytest

from motecast.plans import daily, feed, streams
from tests.builders import RUN_TIME, make_arrow_table, item
from tests.comparison import assert_same_rows


def write_feed_files(folder, *paths: str, without: tuple[str, ...] = ()) -> None:
    """Write a single-item Parquet file at each path under the feed directory."""
    for path in paths:
        (file := folder / "raw_readings.parquet" / path).parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(
            make_arrow_table(
                "raw_readings", [item("n", RUN_TIME, pm25=1)]
            ).drop_columns(list(without)),
            file,
        )


@pytest.mark.parametrize(
    ("first", "later"),
    [
        (["plain", "copy[1]", "{a,b}"], ["what?", "*"]),
        (["top", "2024/03/05/a", "2024/03/06/a"], ["2024/03/06/b", "gateway=7/a"]),
    ],
    ids=["pattern characters", "nested folders"],
)
def test_each_file_is_processed_exactly_once(spark, tmp_path, store, first, later):
    write_feed_files(tmp_path, "_staging/unfinished", ".draft")
    for paths, expected_count in [(first, 3), (later, 5)]:
        write_feed_files(tmp_path, *paths)
        streamed_df = streams.stream_daily_averages(
            spark, str(tmp_path), output=store.root
        )
        assert_same_rows(streamed_df.select("sample_count"), [(expected_count,)])
    assert_same_rows(daily.daily_averages(spark, str(tmp_path)), streamed_df)
    assert feed.readings_ingest(spark, str(tmp_path), output=store.root).count() == 5


def test_stream_discovers_partition_column_from_directory_names(spark, tmp_path):
    write_feed_files(
        tmp_path,
        "device_id=a/plain",
        "device_id=a/copy[1]",
        "device_id=b/plain",
        without=("device_id",),
    )
    for plan in (streams.stream_daily_averages, daily.daily_averages):
        assert_same_rows(
            plan(spark, str(tmp_path)).select("device_id", "sample_count"),
            [("a", 2), ("b", 1)],
        )
