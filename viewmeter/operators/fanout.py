"""Salted many-to-many joins for skewed keys, such as a session shared by many users.

A key's join cost is the product of its row counts on the two sides. It can dominate the join even
when its input is small, so neither adaptive query execution, which detects skew by size in bytes,
nor sampling one side would catch it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.sessions import SESSION
from viewmeter.operators.skew import fits_broadcast, get_setting, get_shuffle_partitions
from viewmeter.sources.recency import stored_between
from viewmeter.sources.scratch import materialize

_CELLS_PER_PARTITION = 4


def _compute_salt_grids(
    row_counts: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute the ``_height`` and ``_width`` of the salt grid for each skewed key.

    A skewed key accounts for over half of an average partition's work, so there are at most two
    per partition. The grid's aspect ratio follows the two row counts to minimize replication.
    """
    num_partitions = get_shuffle_partitions(right_df)
    key_costs = (
        row_counts.unionByName(
            right_df.selectExpr(join_key, "1L as matches"), allowMissingColumns=True
        )
        .groupBy(join_key)
        .agg(
            F.expr("double(sum(rows)) as rows"),
            F.expr("greatest(sum(matches), 1) as matches"),
        )
        .withColumn("work", F.expr("rows * matches"))
    )
    load_ratio = num_partitions * F.col("work") / key_costs.agg(F.sum("work")).scalar()
    return (
        key_costs.filter(F.col("work") >= get_setting(right_df, "minKeyRows"))
        .withColumn(
            "cells", F.when(load_ratio > 0.5, F.ceil(_CELLS_PER_PARTITION * load_ratio))
        )
        .filter("cells is not null")
        .withColumn(
            "_width",
            F.expr("least(ceil(sqrt(cells * matches / rows)), cells, matches)"),
        )
        .selectExpr(
            f"struct({join_key}) as _key", "ceil(cells / _width) as _height", "_width"
        )
    )


def fanout_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str,
    row_counts: DataFrame,
) -> DataFrame:
    """Run an inner or left join, salting high fan-out keys to distribute the output evenly.

    ``row_counts`` holds the approximate number of ``rows`` per key in ``left_df``. ``right_df``
    should come from ``ensure_size_stats`` and is broadcast if small enough. Otherwise, for each
    skewed key, left records are hashed to one row of a salt grid and right records to one column,
    so every matching pair is joined in exactly one cell.
    """
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), join_key, how)
    skewed_keys = _compute_salt_grids(row_counts, right_df, join_key)
    if not (skewed_key_rows := skewed_keys.collect()):
        return left_df.join(right_df, join_key, how)
    salt_grids = F.broadcast(
        left_df.sparkSession.createDataFrame(skewed_key_rows, skewed_keys.schema)
    )

    def add_salt(
        df: DataFrame, hash_cols: list[str], hash_dim: str, replicate_dim: str
    ) -> DataFrame:
        return (
            df.withColumn("_key", F.struct(join_key))
            .join(salt_grids, "_key", "left")
            .fillna(1, [hash_dim, replicate_dim])
            .withColumn(f"{hash_dim}_at", F.pmod(F.xxhash64(*hash_cols), hash_dim))
            .withColumn(
                f"{replicate_dim}_at",
                F.expr(f"explode(sequence(0L, {replicate_dim} - 1))"),
            )
            # An explicit count stops AQE from coalescing partitions that are small before fan-out.
            .repartition(get_shuffle_partitions(left_df), *salted_keys)
        )

    salted_keys = [join_key, "_height_at", "_width_at"]
    salted_left = add_salt(left_df, [salt_by], "_height", "_width")
    salted_right = add_salt(right_df, right_df.columns, "_width", "_height").drop(
        "_key", "_height", "_width"
    )
    return (
        salted_left.join(
            salted_right.withColumn("_matched", F.lit(True)), salted_keys, how
        )
        # Drop replicas sent to empty grid columns. Only keys with matches have _width > 1.
        .filter("_matched or _width = 1").drop(
            "_key", "_height", "_width", "_height_at", "_width_at", "_matched"
        )
    )


class RequestKeyStats:
    """Session membership and request counts per session and view URL, computed in one scan.

    Only requests that satisfy the ``joined`` predicate are counted.
    """

    def __init__(self, requests: DataFrame, joined: Column):
        session_keys = [SESSION, "user_id", "day"]
        sheet_keys = ["currentsheet", "day"]
        stored_at_aggs = [F.expr("min(stored_at) as stored_at")] * (
            "stored_at" in requests.columns
        )
        self._counts = materialize(
            requests.withColumns({"day": F.to_date("created_at"), "joined": joined})
            .groupingSets([session_keys, sheet_keys], "currentsheet", *session_keys)
            .agg(
                F.expr("grouping(currentsheet) = 1 as by_session"),
                F.expr("count_if(joined) as rows"),
                F.expr("min(created_at) as start_at"),
                F.expr("max(completed_at) as end_at"),
                *stored_at_aggs,
            )
        )

    def visitors(self, stored_until: datetime | None = None) -> DataFrame:
        """Return ``start_at`` and ``end_at`` per session, ``user_id`` and day."""
        session_stats = self._counts.filter(f"by_session and {SESSION} is not null")
        return stored_between(session_stats, None, stored_until)

    def row_counts(self, join_key: str, since: datetime | None = None) -> DataFrame:
        """Return request counts by session or view URL for :func:`fanout_join`.

        If ``since`` is given, only days on or after its date are included.
        """
        counts = self._counts.filter(F.col("by_session") == (join_key == SESSION))
        return (
            counts.filter(F.col("day") >= since.date()) if since else counts
        ).select(join_key, "rows")
