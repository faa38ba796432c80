"""Gauge semantics: the latest value of a series overwrites earlier values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import timestamp_literal


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("newest"))
        .select(*keys, "newest.*")
    )


def mark_stale(gauges: DataFrame, latest_poll: datetime | None) -> DataFrame:
    """Add a ``stale`` flag for series that were last updated before the latest poll."""
    return gauges.withColumn(
        "stale", F.col("updated_at") < timestamp_literal(latest_poll)
    )
