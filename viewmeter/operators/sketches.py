"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    HOUR,
    PERIODS,
    SECOND,
    earliest_period_start,
    timestamp_literal,
    period_first_day,
    period_starts,
    time_slot_start,
    time_slot_index,
)
from viewmeter.operators.audience import unpivot_current_periods
from viewmeter.operators.content import SHEET
from viewmeter.operators.fanout import fanout_join
from viewmeter.operators.hits import ACTOR, NameTables, id_column, with_labels
from viewmeter.operators.loads import filter_finished_view_requests
from viewmeter.operators.skew import ensure_size_stats
from viewmeter.sources.recency import filter_created_since

# 2^14 HyperLogLog registers: 0.8% standard error in at most 16 KiB (far less at low cardinality).
_REGISTER_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Per-task sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.expr(f"hll_sketch_estimate(hll_union_agg({sketch_column}))")


def estimate_period_users(
    events: DataFrame, name_tables: NameTables, as_of: datetime | None
) -> DataFrame:
    """Return ``approx_users`` per label set for the month, week, day and hour of ``as_of``."""
    created_at = F.col("created_at")
    sketches = [
        F.hll_sketch_agg(
            F.when(created_at >= timestamp_literal(start), F.col(ACTOR)), _REGISTER_BITS
        ).alias(period)
        for period, start in period_starts(as_of).items()
    ]
    sketches_by_id = (
        filter_created_since(events, earliest_period_start(as_of))
        .groupBy(*map(id_column, name_tables))
        .agg(F.max(created_at).alias("last_seen"), *sketches)
    )
    wide_estimates = (
        with_labels(sketches_by_id, name_tables)
        .groupBy(*name_tables)
        .agg(
            F.expr("max(last_seen) as last_seen"),
            *(_estimate_distinct_count(period).alias(period) for period in PERIODS),
        )
    )
    return unpivot_current_periods(
        wide_estimates, list(name_tables), as_of, "approx_users"
    ).drop("period_start")


def build_hourly_user_sketches(events: DataFrame, name_tables: NameTables) -> DataFrame:
    """Return exact ``hits`` and a HyperLogLog sketch of ``users`` per label set and clock hour."""
    sketches_by_id = events.groupBy(
        *map(id_column, name_tables), time_slot_index("created_at", HOUR).alias("hour")
    ).agg(
        F.expr("count(*) as hits"),
        F.hll_sketch_agg(ACTOR, _REGISTER_BITS).alias("users"),
    )
    return (
        with_labels(sketches_by_id, name_tables)
        .groupBy(*name_tables, time_slot_start("hour", HOUR).alias("hour_start"))
        .agg(F.expr("sum(hits) as hits"), F.expr("hll_union_agg(users) as users"))
    )


def combine_user_sketches(
    hourly_sketches: DataFrame,
    keys: Sequence[str],
    periods: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Roll up :func:`build_hourly_user_sketches` into hits and estimated users per calendar period."""
    period_structs = [
        F.struct(
            F.lit(period).alias("period"),
            period_first_day(period, "day").alias("period_start"),
        )
        for period in periods
    ]
    return (
        hourly_sketches.withColumn("day", F.to_date("hour_start"))
        .select(*keys, F.inline(F.array(*period_structs)), "hits", "users")
        .groupBy(*keys, "period", "period_start")
        .agg(
            F.expr("sum(hits) as hits"),
            _estimate_distinct_count("users").alias("approx_users"),
        )
    )


def estimate_percentiles(
    requests: DataFrame,
    sheets: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact ``loads`` count and approximate load-time percentiles in seconds per key."""
    finished_requests = filter_finished_view_requests(requests).filter(
        f"{SHEET} is not null"
    )
    quantiles = F.percentile_approx(
        "micros", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    sheet_weights = finished_requests.selectExpr(SHEET, "1L as rows")
    return (
        fanout_join(
            finished_requests,
            ensure_size_stats(sheets.select(SHEET, *keys)),
            SHEET,
            "id",
            "inner",
            sheet_weights,
        )
        .groupBy(*keys)
        .agg(F.expr("count(*) as loads"), quantiles.alias("micros"))
        .selectExpr(
            *keys,
            "loads",
            *(f"micros[{i}] / {SECOND} as p{p}" for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the frequent non-null values of ``column``, each with an ``estimate`` of its count.

    Includes every value with a relative frequency of at least ``min_support``, and none below half
    of that. A frequent-items sketch tracking ``m`` values has an error of less than 3 / ``m`` of
    the total row count, which here is a fifth of ``min_support``.
    """
    max_items_tracked = math.ceil(15 / min_support)
    top_k = math.ceil(2 / min_support)
    return (
        df.filter(f"{column} is not null")
        .selectExpr(column, f"spark_partition_id() % {_MERGE_GROUPS} as merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) as size"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) as sketch"),
        )
        # Group by a constant so empty input returns no rows; a global aggregate would fail on it.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(size) as size"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
        )
        .selectExpr("size", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"count >= {0.75 * min_support}d * size")
        .selectExpr(f"item as {column}", "count as estimate")
    )
