"""Ingest raw items and dump files into tables partitioned by day and outcome."""

from pyspark.sql import DataFrame

from motecast.functions.literals import text_literal
from motecast.jobs.store import Store
from motecast.operators.dumps import parse_dump_lines
from motecast.operators.frames import with_columns
from motecast.operators.readings import parse_items
from motecast.operators.sketches import build_daily_particle_sketches
from motecast.operators.stored_items import to_stored_schema
from motecast.schemas import INPUT_SCHEMAS
from motecast.sources.tables import list_files, read_listed_files, stream_file_listing

_RAW_ITEMS_SCHEMA = INPUT_SCHEMAS["raw_readings"]


def _is_batch_committed(store: Store, batch_id: int) -> bool:
    return bool(store.items.commits.tags(prefix=f"feed-{batch_id}-"))


def ingest_items(raw_df: DataFrame, store: Store, tag: str = "") -> None:
    """Append all raw items: valid ones as flattened readings, rejected ones unchanged with their rejection reason.

    Passing a commit ``tag`` makes the append idempotent. No shuffle is required.
    """
    store.items.append(to_stored_schema(parse_items(raw_df)), tag)


def load_new_files(feed_dir: str, store: Store, run_tag: str = "ingest") -> None:
    """Incrementally ingest the files under ``feed_dir`` that aren't loaded yet, attributing them to ``run_tag``.

    Spark's streaming file source discovers the files. Its checkpoint is stored inside the table directory,
    so the two are always moved or lost together. Loaded files are never reopened and can be expired.
    An interrupted batch is replayed with the same batch ID, and each batch ID is committed only once.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(store, batch_id):
            # Deduplicate: the file source repeats a batch's files if any file name contains a glob character.
            batch_files_df = with_columns(
                files_df.distinct(),
                batch_no=f"{batch_id}L",
                found_by=text_literal(run_tag),
            )
            recorded_files_df = store.feed_files.append(
                batch_files_df, f"feed-{batch_id}"
            )
            ingest_items(
                read_listed_files(recorded_files_df, _RAW_ITEMS_SCHEMA),
                store,
                f"feed-{batch_id}-{run_tag}",
            )

    writer = (
        stream_file_listing(store.spark, feed_dir)
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{store.items.commits.path}/_feed"
    ).awaitTermination()


def get_feed_file_status(feed_dir: str, store: Store) -> DataFrame:
    """List every file under ``feed_dir`` or previously loaded, with its ``status`` and the run it was ``found_by``.

    ``waiting``  the file's items are not in the table yet.
    ``loaded``   its items are in the table, so the file can be expired.
    ``expired``  its items are in the table, and the file has been deleted.
    ``changed``  the file was modified after it was loaded. It won't be read again unless it is renamed.
    """
    loaded_df = store.feed_files.read()
    # A batch records its files before its items, so the last batch's items may not be committed yet.
    (last_batch_id,) = loaded_df.selectExpr("coalesce(max(batch_no), 0)").first()
    if not _is_batch_committed(store, last_batch_id):
        loaded_df = loaded_df.where(f"batch_no < {last_batch_id}")
    current_df = list_files(store.spark, feed_dir).selectExpr(
        "path", "struct(size, modified_at) AS present"
    )
    joined_df = current_df.join(
        loaded_df.selectExpr("path", "struct(size, modified_at) AS noted", "found_by"),
        "path",
        "full",
    )
    status_expr = """CASE
        WHEN noted IS NULL THEN 'waiting'
        WHEN present IS NULL THEN 'expired'
        WHEN present = noted THEN 'loaded'
        ELSE 'changed'
    END AS status"""
    files_df = with_columns(joined_df, file="coalesce(present, noted)")
    return files_df.selectExpr("path", status_expr, "file.*", "found_by")


def read_pending_items(feed_dir: str, store: Store) -> DataFrame:
    """Return the parsed items that ``load_new_files`` would ingest, without writing or opening any loaded file."""
    return parse_items(
        read_listed_files(
            get_feed_file_status(feed_dir, store).where("status = 'waiting'"),
            _RAW_ITEMS_SCHEMA,
        )
    )


def read_items_for_run(run_tag: str, store: Store) -> DataFrame:
    """Return the items that ``load_new_files`` ingested for ``run_tag``, across all attempts."""
    return store.items.written(*store.items.commits.tags("feed-", f"-{run_tag}"))


def ingest_dump_lines(lines_df: DataFrame, store: Store, tag: str = "") -> None:
    """Store all dump lines: valid ones as flattened readings, rejected ones with their location, text and reason.

    Overwrites the table by default. With a commit ``tag``, the lines are appended idempotently instead.
    """
    write_fn = store.dump_lines.append if tag else store.dump_lines.replace
    write_fn(parse_dump_lines(lines_df), tag)


def summarise_particles(readings_df: DataFrame, store: Store) -> DataFrame:
    """Upsert daily particle sketches and return the full sketch table. ``readings_df`` must contain complete days."""
    store.sketches.upsert(build_daily_particle_sketches(readings_df))
    return store.sketches.read()
