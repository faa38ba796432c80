"""Distributed row numbering, offset and lag that avoid moving a table or hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.operators.skew import find_hot_keys
from viewmeter.sources.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def _range_partition_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_run`` and row index ``_place``.

    Spark samples the range boundaries, so they can differ between evaluations. Materializing the
    result keeps them stable.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() as _run",
            f"monotonically_increasing_id() % {1 << _ROW_INDEX_BITS} as _place",
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add a global row number starting at ``first``, in ascending order with nulls first."""
    partitioned = _range_partition_rows(df, order_by)
    partition_sizes = dict(partitioned.groupBy("_run").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_run] + _place"
    )
    return partitioned.select(row_number.alias(output_column), *df.columns)


def apply_offset(
    df: DataFrame, order_by: Sequence[str], offset: int, num_skipped: int = 0
) -> DataFrame:
    """Apply SQL ``OFFSET`` without a single-task bottleneck, adding each row's ``position``.

    ``num_skipped`` is the number of leading rows already removed from ``df``.
    """
    return with_row_number(df, order_by, "position", first=num_skipped + 1).filter(
        f"position > {offset}"
    )


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value_column`` within each ``key``, or null for a key's first row.

    Regular keys use a standard window. Hot keys are range-partitioned and processed per partition,
    with each partition's first row taking the last value of the previous partition.
    """

    def lag_within(*columns: str):
        return F.lag(value_column).over(Window.partitionBy(*columns).orderBy(*order_by))

    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(output_column, lag_within(key))
    regular_rows = df.filter(~hot_keys.matches).withColumn(
        output_column, lag_within(key)
    )

    partitioned = _range_partition_rows(
        df.filter(hot_keys.matches), [key, *order_by]
    ).withColumn("_key", F.struct(key))
    # One row per hot key and range partition it spans: at most three per shuffle partition.
    boundary_values = (
        partitioned.groupBy("_key", "_run")
        .agg(F.max_by(value_column, "_place").alias("_last"))
        .selectExpr(
            "_key",
            "_run",
            "lag(_last) over (partition by _key order by _run) as _handed",
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("_key", "_run").orderBy(*order_by)
    )
    previous_value = F.when(row_number == 1, F.col("_handed")).otherwise(
        lag_within("_key", "_run")
    )
    hot_rows = partitioned.join(boundary_values, ["_key", "_run"])
    return regular_rows.unionByName(
        hot_rows.select(*df.columns, previous_value.alias(output_column))
    )
