"""Cumulative histograms of durations.

Until the final step, a histogram is stored as sparse *bucket counts*: rows of ``bucket``, ``count``
and ``micros`` for non-empty buckets. Bucket counts are additive, so they can be partially
aggregated before each shuffle and merged across batches. A negative count retracts an observation.

``micros`` stores whole microseconds as a double. It is exact for sums up to 285 years and, unlike
a bigint, does not overflow on larger sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.buckets import Buckets
from viewmeter.functions.clock import SECOND
from viewmeter.functions.labels import rollup_level


def to_bucket_counts(durations: DataFrame, buckets: Buckets) -> DataFrame:
    """Assign each row with a non-null ``micros`` duration to a bucket, with a count of one."""
    return durations.filter("micros is not null").withColumns(
        {
            "bucket": buckets.index("micros"),
            "count": F.expr("1L"),
            "micros": F.expr("double(micros)"),
        }
    )


def scale_bucket_counts(bucket_counts: DataFrame, factor: str | int) -> DataFrame:
    """Multiply ``count`` and ``micros`` by ``factor``, a column name or a number."""
    return bucket_counts.withColumns(
        {name: F.expr(f"{name} * {factor}") for name in ("count", "micros")}
    )


def merge_bucket_counts(bucket_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum bucket counts into one row per key and bucket."""
    return bucket_counts.groupBy(*keys, "bucket").agg(
        F.expr("sum(count) as count"), F.expr("sum(micros) as micros")
    )


def cumulative_columns(num_buckets: int) -> list[Column]:
    """Return aggregates for cumulative ``bucket_counts``, ``total_count`` and ``sum_seconds``."""
    counts_sql = ", ".join(
        f"coalesce(sum(if(bucket <= {i}, count, 0)), 0)" for i in range(num_buckets)
    )
    return [
        F.expr(f"array({counts_sql}) as bucket_counts"),
        F.expr("coalesce(sum(count), 0) as total_count"),
        F.expr(f"coalesce(sum(micros), 0) / {SECOND} as sum_seconds"),
    ]


def build_cumulative_histograms(
    bucket_counts: DataFrame, keys: Sequence[str], buckets: Buckets
) -> DataFrame:
    """Build one cumulative histogram per key. With no keys, return one even for empty input."""
    return bucket_counts.groupBy(*keys).agg(*cumulative_columns(len(buckets)))


def rollup_histograms(
    bucket_counts: DataFrame, labels: Sequence[str], buckets: Buckets
) -> DataFrame:
    """Build cumulative histograms for the server and each level of the ``labels`` hierarchy."""
    return (
        bucket_counts.rollup(*labels)
        .agg(rollup_level(labels), *cumulative_columns(len(buckets)))
        .fillna("", list(labels))
    )


def explode_buckets(
    histograms: DataFrame, keys: Sequence[str], buckets: Buckets
) -> DataFrame:
    """Explode each histogram into one row per upper bound ``le``."""
    pairs_sql = ", ".join(
        f"('{le}', bucket_counts[{i}])" for i, le in enumerate(buckets.names)
    )
    return histograms.selectExpr(
        *keys,
        f"inline(array({pairs_sql})) as (le, bucket_count)",
        "total_count",
        "sum_seconds",
    )


def bucket_quantile(percentile: int, buckets: Buckets) -> Column:
    """Estimate a percentile from ``bucket_counts`` by linear interpolation, as dashboards do.

    Ranks are scaled by 100 and compared as integers, so rounding cannot select a neighbouring
    bucket. Results beyond the last bound are clamped to that bound.
    """
    scaled_rank = f"{percentile} * total_count"
    branches = []
    for i, upper in enumerate(buckets.bounds):
        lower = buckets.bounds[i - 1] if i else 0
        count_below = f"bucket_counts[{i - 1}]" if i else "0"
        fraction = f"({scaled_rank} - 100 * {count_below}) / (100 * (bucket_counts[{i}] - {count_below}))"
        branches.append(
            f"when 100 * bucket_counts[{i}] >= {scaled_rank}"
            f" then {lower}d + {upper - lower}d * {fraction}"
        )
    return F.expr(f"case {' '.join(branches)} else {buckets.bounds[-1]}d end")
