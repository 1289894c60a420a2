"""Test table sinks, exports and scratch directories."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from motecast import filesystem
from motecast.operators.frames import aggregate
from motecast.sinks import exports, scratch
from motecast.sinks.batch_folders import BatchFolderTable
from motecast.sinks.whole_files import resolve_filesystem, replacing
from tests.awkward_fleet import EDGE_CASE_IDS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.stops import stopped_while_writing

SCHEMA = "key string, part int, value double"


def rows(*records):
    return make_df(
        SCHEMA, [dict(zip(("key", "part", "value"), record)) for record in records]
    )


@pytest.fixture
def table(store):
    return store.table("things", SCHEMA, key=["key"], partition_by=["part"])


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().isEmpty() and table.read().dtypes == rows().dtypes


def test_upsert_replaces_all_rows_for_key_and_preserves_earlier_snapshots(table):
    table.replace(rows(("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 1.0)))
    snapshot = table.read()
    table.append(rows(("c", None, 1.0)))
    table.upsert(rows(("a", 3, 2.0), ("c", 1, 2.0)))
    table.upsert(rows())
    table.upsert(rows(("c", 1, 3.0), ("c", 2, 3.0)))
    assert_same_rows(
        table.read(), [("a", 3, 2.0), ("b", 1, 1.0), ("c", 1, 3.0), ("c", 2, 3.0)]
    )
    assert snapshot.count() == 3


def test_writes_are_atomic_and_tagged_writes_are_idempotent(table):
    table.append(rows(("a", 1, 1.0)), tag="first")
    with stopped_while_writing("things"):
        table.replace(rows(("lost", 1, 1.0)))
    with stopped_while_writing("things"):
        table.append(rows(("b", 1, 1.0)), tag="second")
    assert_same_rows(table.read(), [("a", 1, 1.0)])
    table.append(rows(("b", 1, 2.0)), tag="second")
    assert_same_rows(table.append(rows(("b", 1, 3.0)), tag="second"), [("b", 1, 2.0)])
    assert_same_rows(table.read(), [("a", 1, 1.0), ("b", 1, 2.0)])


def test_compact_merges_upserts_without_deleting_superseded_commits(table):
    for batch_id in range(3):
        table.upsert(
            rows(("a", 1, batch_id), (f"k{batch_id}", 1, 0)), tag=f"batch-{batch_id}"
        )
    table.compact()
    assert [commit.mode for commit in table.commits.live()] == ["replace"]
    assert [Path(commit.path).exists() for commit in table.commits.superseded()] == [
        True
    ] * 3
    assert table.has("batch-2")
    assert_same_rows(
        table.read().drop("part"), [("a", 2.0), ("k0", 0.0), ("k1", 0.0), ("k2", 0.0)]
    )


def test_batch_reads_only_earlier_batches_and_overwrites_own_output(spark, tmp_path):
    batch_table = BatchFolderTable(
        spark,
        str(tmp_path),
        "device_id string, part int, value double",
        ["device_id"],
        "part",
    )
    batches = [
        (0, [("a", 1, 0.0), ("b", 1, 0.0), ("c", 2, 0.0)]),
        (1, [("a", 1, 1.0)]),
        (7, [("lost", 1, 7.0)]),
    ]
    for batch_id, updates in [*batches, (7, [("b", 1, 7.0)])]:
        batch_table.upsert(
            rows(*updates).withColumnRenamed("key", "device_id"), batch_id
        )
    assert_same_rows(
        batch_table.latest(), [("a", 1, 1.0), ("b", 1, 7.0), ("c", 2, 0.0)]
    )
    assert_same_rows(
        batch_table.latest(["1", "9"], before=7), [("a", 1, 1.0), ("b", 1, 0.0)]
    )
    assert_same_rows(batch_table.changes(["1", "2"], after=1), [("b", 1, 7.0)])
    assert batch_table.superseded() == []


def test_aggregating_batch_can_be_replayed_after_superseded_folders_expire(
    spark, tmp_path
):
    batch_table = BatchFolderTable(
        spark, str(tmp_path), "device_id string, value double", ["device_id"]
    )
    n_expired, device_ids = 0, EDGE_CASE_IDS[:3]

    def upsert_increment(batch_id: int) -> None:
        updates = make_df(
            "device_id string, value double",
            [{"device_id": device_ids[batch_id % 3], "value": 1.0}],
        )
        batch_table.upsert(
            updates,
            batch_id,
            lambda df: aggregate(df, ["device_id"], "sum(value) AS value"),
        )

    for batch_id in range(7):
        upsert_increment(batch_id)
        for path in batch_table.superseded():
            shutil.rmtree(path)
            n_expired += 1
        upsert_increment(batch_id)
    assert_same_rows(batch_table.latest(), list(zip(device_ids, [3.0, 2.0, 2.0])))
    assert n_expired >= 3 and len(batch_table.live_folders("")) <= 4


def test_interrupted_write_leaves_existing_file_unchanged(tmp_path):
    (tmp_path / "file").write_bytes(b"old")
    fs, root = resolve_filesystem(f"file:{tmp_path}")
    with pytest.raises(OSError, match="made-up stop"), replacing(
        fs, f"{root}/file"
    ) as file:
        file.write(b"half")
        raise OSError("made-up stop")
    assert (tmp_path / "file").read_bytes() == b"old"


def test_tag_with_path_traversal_is_rejected(table):
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), tag="../elsewhere")


def test_csv_round_trip_is_lossless_and_keeps_each_device_in_one_file(spark, tmp_path):
    device_ids = [
        *EDGE_CASE_IDS,
        "tab\there",
        "return\r",
        "both\r\nends",
        "\ufeffmark",
        '"',
        ",",
    ]
    expected = [
        (device, part, value)
        for device in device_ids
        for part, value in enumerate([0.1 + 0.2, None, -6e-05])
    ]
    path = str(tmp_path / "csv")
    layout = {"part": "Part", "value": "PM2.5"}
    schema = "part int, value double"
    df = rows(*reversed(expected)).withColumnRenamed("key", "device_id")
    exports.write_csv(df, path, layout, order_by="part")

    actual = exports.read_csv(spark, path, [path], layout, schema)
    assert_same_rows(actual.select(*df.columns), expected, tolerance=0)
    for device in ("a-1", "", 'say "hi", it\'s\\'):
        device_rows = (
            exports.read_csv(spark, path, [path], layout, schema, device)
            .orderBy("line_no")
            .collect()
        )
        assert [(row.device_id, row.part) for row in device_rows] == [
            (device, 0),
            (device, 1),
            (device, 2),
        ]

    seen_ids = []
    for file in Path(path).rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *records = csv.reader(handle)
        assert (
            header
            == ["Part", "PM2.5", "device_id"]
            == exports.read_csv_header(spark, path)
        )
        assert [record[1] for record in records if record[0] == "1"] == [""] * (
            len(records) // 3
        )
        seen_ids += {record[2] for record in records}
    assert sorted(seen_ids) == sorted(device_ids)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: f"file:{path}")
    # Stub the session with only the attributes that the check reads.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
