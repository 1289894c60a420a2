"""Skew-resistant DataFrame utilities. None of them runs Python code on executors."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from motecast import filesystem
from motecast.session import get_shuffle_partitions
from motecast.sinks.scratch import new_scratch_path

MAX_BROADCAST_ROWS = 1_000_000

# Spark config overrides applied while writing an intermediate table.
_WRITE_SPARK_CONF = {
    # The table survives executor loss, so its upstream shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are allocated off-heap, and both the JVM and Python retain the memory of their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


@contextmanager
def working_tables() -> Iterator[ExitStack]:
    """Track the tables that ``materialize`` writes within the block.

    Closing the yielded ``ExitStack``, during or after the block, deletes them.
    """
    token = _cleanup_stack.set(cleanup_stack := ExitStack())
    try:
        yield cleanup_stack
    finally:
        _cleanup_stack.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch directory and read it back.

    The table is deleted when the application ends.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    original_conf = {name: spark.conf.get(name) for name in _WRITE_SPARK_CONF}
    cleanup = filesystem.create_temporary_folder(spark, scratch_dir)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(cleanup)
    try:
        for name, value in _WRITE_SPARK_CONF.items():
            spark.conf.set(name, value)
        df.write.parquet(f"{scratch_dir}/rows", compression="zstd")
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    Triggers a count and assumes narrow rows.
    """
    return broadcast(df) if df.count() <= max_rows else df


def with_salt(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``hash_cols``, that distributes each key's rows across all shuffle partitions."""
    return df.withColumn(
        "salt",
        pmod(xxhash64(*hash_cols), get_shuffle_partitions(df.sparkSession)).cast("int"),
    )


def salts() -> Column:
    """Return an aggregate that collects a group's distinct salts (see ``with_salt``), at most one per shuffle partition."""
    return collect_set("salt").alias("salts")


def join_salted(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the output of ``with_salt`` to ``groups_df``, replicating each group's row once per value in its ``salts``."""
    replicated_df = groups_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], hash_col: str, *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but without shuffling a whole group to one task.

    Rows are salted by ``hash_col``. Keys must not be null; wrap a nullable key in a struct to
    treat null as a regular value. ``df`` is scanned twice.
    """
    salted_df = with_salt(df, hash_col)
    return join_salted(
        salted_df, salted_df.groupBy(*keys).agg(salts(), *aggregates), keys
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast join up to ``max_rows`` rows and a salted join above that.

    Salting prevents skew from hot keys. Keys must not be null.
    """
    if lookup_df.count() <= max_rows:
        return df.join(broadcast(lookup_df), list(keys), how)
    salted_df = materialize(with_salt(df, monotonically_increasing_id()), "lookups")
    return join_salted(
        salted_df,
        salted_df.groupBy(*keys).agg(salts()).join(lookup_df, list(keys), how),
        keys,
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, n_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep the rows whose 64-bit hash ``key`` is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a blocked Bloom filter of ``n_words`` 64-bit words, in which each key sets three bits
    of one word. With five keys per word, the false positive rate is about 1 in 60.
    """
    word_index = f"pmod(shiftright({key}, 18), {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = lookup_df.groupBy(expr(f"{word_index} AS bloom_cell")).agg(
        expr(f"bit_or({mask}) AS bloom_bits")
    )
    might_contain = expr(f"bloom_cell = {word_index} AND (~bloom_bits & ({mask})) = 0")
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def with_cumulative_offsets(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``size`` in each ``within`` group, ordered by ``order_by``.

    Rows are range-partitioned, so a large group is summed by many tasks and only one subtotal
    per partition and group is accumulated sequentially. ``order_by`` must have no ties, the
    ``within`` columns must not be null, and ``df`` is scanned twice.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *within, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range_no", spark_partition_id()), "ranges"
    )
    range_keys = [*within, "range_no"]

    def exclusive_prefix_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    range_totals = partitioned_df.groupBy(*range_keys).agg(
        F.sum(size).alias("range_size")
    )
    range_offsets = range_totals.select(
        *range_keys,
        exclusive_prefix_sum(col("range_size"), within, ["range_no"]).alias(
            "range_start"
        ),
    )
    joined_df = partitioned_df.join(range_offsets, range_keys)
    return joined_df.select(
        *df.columns,
        (col("range_start") + exclusive_prefix_sum(size, range_keys, order_by)).alias(
            output_col
        ),
    )
