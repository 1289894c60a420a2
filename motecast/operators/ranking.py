"""Exact, skew-tolerant ranking within groups that never shuffles a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from motecast.operators.frames import aggregate, with_columns
from motecast.session import get_shuffle_partitions


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    within each input partition, so skewed groups are reduced before the shuffle.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order_by``."""
    return top_n_per_group(rows, keys, order_by, 1, "place_in_group").drop(
        "place_in_group"
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: str, block: str, name: str
) -> DataFrame:
    """Add the column ``name`` with each row's 1-based row number within its group.

    ``block`` is an expression that splits a group into consecutive ranges of bounded size, each sorted
    by ``order_by``. Blocks are numbered independently, then offset by the row count of the preceding
    blocks. Keys and blocks must not be null.
    """
    group_cols = ", ".join(keys)
    # Apply the null filter the join would infer for one side to both sides, so they reuse any upstream shuffle.
    blocks = with_columns(rows, block=block).where(
        " AND ".join(f"{key} IS NOT NULL" for key in [*keys, "block"])
    )
    offsets = (
        aggregate(blocks, [*keys, "block"], "count(*) AS n")
        .selectExpr(
            *keys,
            "block",
            f"sum(n) OVER (PARTITION BY {group_cols} ORDER BY block) - n AS rows_before",
        )
        .where("rows_before > 0")
    )
    numbered = with_columns(
        blocks,
        **{
            name: f"row_number() OVER (PARTITION BY {group_cols}, block ORDER BY {order_by})"
        },
    )
    return numbered.join(offsets, [*keys, "block"], "left").selectExpr(
        *rows.columns, f"{name} + coalesce(rows_before, 0) AS {name}"
    )


def head_and_tail_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first and last ``limit`` rows of each group, with their ``position`` and the group size ``n_rows``.

    ``order_by`` is a list of columns separated by ``", "``, all sorted ascending.
    Each group is first split by input partition, which also splits up duplicate rows. The group's head and
    tail are a subset of the per-partition heads and tails, which Spark computes before any shuffle.
    Sorted rows get consecutive IDs, so a group's first and last ID in a partition also give its row count there.
    """
    group_cols = ", ".join(keys)
    partition_cols = ", ".join([*keys, "part"])
    sorted_rows = rows.sortWithinPartitions(*keys, *order_by.split(", "))
    numbered = with_columns(
        sorted_rows, part="spark_partition_id()", number="monotonically_increasing_id()"
    )
    with_direction = with_columns(numbered, direction="explode(array(1, -1))")
    candidates = (
        top_n_per_group(
            with_direction,
            [*keys, "part", "direction"],
            "number * direction",
            limit,
            "from_end",
        )
        .repartition(*keys)
        .selectExpr(
            "*",
            f"max(number) OVER (PARTITION BY {partition_cols}) - min(number) OVER (PARTITION BY {partition_cols}) + 1 AS size",
        )
        .where(f"direction = 1 OR from_end <= size - {limit}")
    )
    head_and_tail = candidates.selectExpr(
        *rows.columns,
        f"row_number() OVER (PARTITION BY {group_cols} ORDER BY {order_by}) AS among_ends",
        f"count(*) OVER (PARTITION BY {group_cols}) AS n_ends",
        f"sum(IF(direction = 1 AND from_end = 1, size, 0)) OVER (PARTITION BY {group_cols}) AS n_rows",
    ).where(f"among_ends <= {limit} OR among_ends > n_ends - {limit}")
    position_expr = (
        f"IF(among_ends <= {limit}, among_ends, n_rows - n_ends + among_ends)"
    )
    return head_and_tail.selectExpr(
        *rows.columns, f"{position_expr} AS position", "n_rows"
    )


def get_values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_expr: str,
    first_rank: str,
    last_rank: str,
    large_group_predicate: str | None = None,
) -> DataFrame:
    """Return each group's distinct values at ranks ``first_rank`` through ``last_rank``, inclusive.

    ``counts`` has one row per group and ``value_col``, with its frequency ``n``. Ranks are 1-based and
    ascending, given as SQL expressions over ``total``, the group size. ``bucket_expr`` maps values to narrow,
    ordered ranges. Cumulative counts over a group's buckets locate the target ranks, and only the values
    in those buckets are sorted, each bucket independently.

    Locating the buckets takes a second pass over the counts. If only a bounded number of groups need it,
    select them with ``large_group_predicate``, a condition on the keys. Their target buckets are then
    broadcast, and every other group is sorted as a single bucket.

    Returns the matching rows of ``counts`` with ``total`` and ``below``, the number of smaller values.
    """
    group_cols = ", ".join(keys)
    is_large = large_group_predicate or "true"
    overlaps_rank_range = f"below < {last_rank} AND below + n >= {first_rank}"
    # A non-nullable join key avoids an inferred null filter, so both uses of the counts share one shuffle.
    bucketed = with_columns(
        counts, bucket=f"IF({is_large}, coalesce({bucket_expr}, 0), 0)"
    )
    target_buckets = (
        aggregate(bucketed.where(is_large), [*keys, "bucket"], "sum(n) AS n")
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {group_cols} ORDER BY bucket ROWS UNBOUNDED PRECEDING) - n AS below",
            f"sum(n) OVER (PARTITION BY {group_cols}) AS total",
        )
        .where(overlaps_rank_range)
        .selectExpr(*keys, "bucket", "total", "below AS below_bucket")
    )
    if large_group_predicate:
        # Repartition explicitly; AQE would coalesce these highly compressed partitions into larger sorts.
        candidates = (
            bucketed.join(broadcast(target_buckets), [*keys, "bucket"], "left")
            .where(f"below_bucket IS NOT NULL OR NOT ({is_large})")
            .repartition(get_shuffle_partitions(counts.sparkSession), *keys, "bucket")
        )
    else:
        candidates = bucketed.join(target_buckets, [*keys, "bucket"])
    bucket_window_prefix = f"PARTITION BY {group_cols}, bucket ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    return candidates.selectExpr(
        *keys,
        value_col,
        "n",
        f"IF({is_large}, total, sum(n) OVER ({bucket_window_prefix} AND UNBOUNDED FOLLOWING)) AS total",
        f"coalesce(below_bucket, 0) + sum(n) OVER ({bucket_window_prefix} AND CURRENT ROW) - n AS below",
    ).where(overlaps_rank_range)
