"""Hot key detection and skew-aware joins.

Aggregations need no skew handling because they partially aggregate before the shuffle. Neither do
joins with a base table, where Spark broadcasts or splits skewed partitions automatically. It can do
neither when the other side is derived, such as a per-session aggregate: its size is unknown until
the large side has been shuffled, and a side already partitioned by the join key prevents splitting.
:func:`lookup_join` handles this case by broadcasting or salting explicitly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.sources.scratch import materialize

# Session config defaults. Keys and inputs below these thresholds are not worth salting.
DEFAULT_SETTINGS = {
    "spark.viewmeter.skew.minKeyRows": 20_000,
    "spark.viewmeter.skew.minInputBytes": 8 << 20,
}
_SAMPLED_ROWS_PER_HOT_KEY = 50
_INPUT_BYTES_PER_FILE = 4 << 20
# Limit partitions per task, since some operators hold each partition's buffers until the task ends.
_PARTITIONS_PER_FILE = 16


def get_setting(rows: DataFrame, name: str) -> int:
    key = f"spark.viewmeter.skew.{name}"
    return int(rows.sparkSession.conf.get(key, str(DEFAULT_SETTINGS[key])))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the estimated sizes of the plan's leaf nodes. Spark treats unknown sizes as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total input size of ``table`` is within the broadcast threshold."""
    return _estimate_input_bytes(table) <= _get_broadcast_threshold(table)


def in_few_files(rows: DataFrame) -> DataFrame:
    """Coalesce partitions before a write, based on input size, to avoid small files.

    Each file needs writer buffers and a commit, and on a local or mounted disk Hadoop forks
    processes from the executor to set its permissions. Coalescing avoids a shuffle, and the target
    partition count is never below the default parallelism.
    """
    num_partitions = get_shuffle_partitions(rows)
    num_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(_estimate_input_bytes(rows) / _INPUT_BYTES_PER_FILE),
        math.ceil(num_partitions / _PARTITIONS_PER_FILE),
    )
    return rows.coalesce(num_files) if num_files < num_partitions else rows


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a column's hot keys. Null is treated like any other key."""

    column: str
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        return F.xxhash64(self.column).isin(*self.hashes)


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys:
    """Find keys whose row count exceeds half that of an average shuffle partition.

    There can be at most two per shuffle partition, which bounds the result collected to the driver.
    Counts are sampled; they only affect partitioning, never query results.
    """
    if _estimate_input_bytes(rows) < get_setting(rows, "minInputBytes"):
        return HotKeys(column)
    min_key_rows = get_setting(rows, "minKeyRows")
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_key_rows)
    counts = dict(
        rows.selectExpr(f"xxhash64({column}) as key")
        .sample(fraction=fraction, seed=0)
        .rollup("key")
        .count()
        .filter(f"count >= {min_key_rows * fraction}")
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    return HotKeys(
        column,
        tuple(key for key, count in counts.items() if count * max_hot_keys > total),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``hot_keys.column``, salting hot keys to distribute their left rows across tasks.

    Right rows with a hot key are replicated for every salt value. The salt is a hash of the left
    column ``salt_by``, so partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched right rows"
        )
    if not hot_keys:
        return left.join(right, hot_keys.column, how)
    num_salts = (
        F.when(hot_keys.matches, 4 * get_shuffle_partitions(left))
        .otherwise(1)
        .cast("long")
    )
    left = left.withColumn("_share", F.pmod(F.xxhash64(salt_by), num_salts))
    right = right.withColumn("_share", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [hot_keys.column, "_share"], how).drop("_share")


def ensure_size_stats(table: DataFrame) -> DataFrame:
    """Materialize a derived table if needed so that :func:`lookup_join` can estimate its size."""
    return (
        materialize(table)
        if 0 <= _get_broadcast_threshold(table) < _estimate_input_bytes(table)
        else table
    )


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table using a broadcast or salted join.

    Assumes ``lookup_table`` is no larger than its inputs. If those are within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling ``rows``. Otherwise
    both sides are shuffled, with hot keys salted. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``sample_from``.
    """
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), join_key, how)
    hot_keys = find_hot_keys(rows if sample_from is None else sample_from, join_key)
    return salted_join(rows, lookup_table, hot_keys, salt_by, how)


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Compute aggregates per non-null ``key`` and join them back to each row.

    Replaces an unbounded window, which would send each whole group to a single task. ``rows``
    is read more than once, so it should be cheap to evaluate.
    """
    return lookup_join(
        rows, ensure_size_stats(rows.groupBy(key).agg(*aggregates)), key, salt_by
    )
