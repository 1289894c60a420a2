"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from motecast.functions.literals import text_literal
from motecast.measures import GASES, MEASURES
from motecast.session import get_shuffle_partitions

# Takes a measure name and returns its output columns as column name -> SQL expression.
ColumnExprBuilder = Callable[[str], Mapping[str, str]]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and aggregate. Keys and aggregates are SQL expressions with an optional ``AS name``."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def with_pushdown_barrier(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that later filters reuse its value.

    The optimizer pushes a filter below a projection by inlining the column's expression, which
    would parse every row twice. Filters on a generator's output are not pushed down.
    """
    return with_columns(
        with_columns(rows, **{name: expression}), **{name: f"explode(array({name}))"}
    )


def repartition_by_device(rows: DataFrame) -> DataFrame:
    """Repartition by device across all shuffle partitions, for compute-heavy work on small inputs.

    Adaptive query execution (AQE) coalesces partitions by byte size and would leave most cores idle.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), "device_id")


def filter_registered_devices(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Keep only the rows whose ``device_id`` appears in ``devices``."""
    return rows.join(devices.select("device_id"), "device_id", "left_semi")


def skew_join(
    rows: DataFrame, lookup: DataFrame, key_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys across all partitions.

    ``key_counts`` holds each key's row count as ``n``. AQE detects skew by byte size and misses
    duplicate rows, which compress extremely well. A key is hot if its row count exceeds the average
    per partition, so the number of broadcast keys is less than the number of partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_key_threshold = key_counts.selectExpr(f"sum(n) / {num_partitions}").scalar()
    hot_keys = broadcast(
        key_counts.where(col("n") > hot_key_threshold).selectExpr(
            *keys, f"{num_partitions} AS n_salts"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )

    salted_rows = add_salt(rows, "pmod(spark_partition_id(), coalesce(n_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(n_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"]).drop("salt")


def _build_wide_exprs(
    measures: Sequence[str], build_exprs: ColumnExprBuilder
) -> list[str]:
    return [
        f"{expression} AS {measure}__{name}"
        for measure in measures
        for name, expression in build_exprs(measure).items()
    ]


def _build_stack_expr(
    measures: Sequence[str], label_col: str, build_exprs: ColumnExprBuilder
) -> str:
    column_names = list(build_exprs(measures[0]))
    rows = [
        ", ".join(
            [text_literal(measure), *(f"{measure}__{name}" for name in column_names)]
        )
        for measure in measures
    ]
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({label_col}, {', '.join(column_names)})"


def unpivot_by_gas(
    rows: DataFrame, id_cols: Sequence[str], build_exprs: ColumnExprBuilder
) -> DataFrame:
    """Unpivot each wide row into one row per gas.

    The expressions are evaluated before unpivoting, so the window functions of all gases share one sort.
    """
    wide = rows.selectExpr(*id_cols, *_build_wide_exprs(GASES, build_exprs))
    return wide.selectExpr(*id_cols, _build_stack_expr(GASES, "gas", build_exprs))


def aggregate_by_measure(
    rows: DataFrame,
    keys: Sequence[str],
    build_exprs: ColumnExprBuilder,
    measures: Sequence[str] = MEASURES,
    label_col: str = "measure",
) -> DataFrame:
    """Aggregate wide rows to one row per group and measure. Only the aggregated rows are unpivoted."""
    wide = aggregate(rows, keys, *_build_wide_exprs(measures, build_exprs))
    return wide.selectExpr(*keys, _build_stack_expr(measures, label_col, build_exprs))


def aggregate_by_gas(
    rows: DataFrame, keys: Sequence[str], build_exprs: ColumnExprBuilder
) -> DataFrame:
    """Aggregate wide rows to one row per group and gas."""
    return aggregate_by_measure(rows, keys, build_exprs, GASES, "gas")
