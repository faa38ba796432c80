"""Helpers for partition sizing, salting, sampling and materializing expensive results."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.skew import in_few_files, lookup_join
from viewmeter.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITION_FRACTION = 1 / 64


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    Shuffle files can be larger than the corpus, and Spark would otherwise keep them until garbage
    collection finds that they are no longer referenced.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(in_few_files(rows))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_partition_count(
    rows: DataFrame, total_size: int, partition_size: int
) -> int:
    """Return enough partitions to hold ``total_size`` at ``partition_size`` each.

    The count is raised towards ``spark.sql.shuffle.partitions`` as long as partitions do not become
    too small.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required = total_size / partition_size
    return max(
        1,
        math.ceil(required),
        min(shuffle_partitions, int(required / _MIN_PARTITION_FRACTION)),
    )


def salt_groups(
    rows: DataFrame, key: str, salt_by: str, weight: Column, bucket_capacity: float
) -> DataFrame:
    """Salt each ``key`` group into buckets with a total ``weight`` of about ``bucket_capacity``.

    Adds the group's bucket count as ``parts`` and the row's bucket index as ``part``.
    """
    bucket_counts = stored(
        rows.groupBy(key).agg(F.ceil(F.sum(weight) / bucket_capacity).alias("parts"))
    )
    joined = lookup_join(rows, bucket_counts, key, salt_by)
    return joined.withColumn("part", F.pmod(F.xxhash64(key, salt_by), "parts"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), deterministic across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, max_rows: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by row hash, per ``stratum`` if given.

    Rows are prefiltered within their partitions, so only slightly more than requested are shuffled.
    """
    hashed = rows.withColumn("_draw", uniform(*rows.columns))
    if stratum is not None:
        hashed = hashed.withColumn("_stratum", F.struct(stratum))

    def apply_threshold(threshold: Column, candidates: DataFrame) -> DataFrame:
        if stratum is None:
            return candidates.filter(
                F.col("_draw") <= candidates.agg(threshold).first()[0]
            )
        thresholds = stored(
            candidates.groupBy("_stratum").agg(threshold.alias("_limit"))
        )
        joined = lookup_join(candidates, thresholds, "_stratum", "_draw")
        return joined.filter("_draw <= _limit").drop("_limit")

    prefiltered = stored(
        apply_threshold(
            F.try_divide(F.lit(1.2 * max_rows + 100), F.count("*")), hashed
        ).distinct()
    )
    lowest_draws = F.slice(F.sort_array(F.collect_list("_draw")), 1, max_rows)
    return apply_threshold(F.array_max(lowest_draws), prefiltered).select(rows.columns)
