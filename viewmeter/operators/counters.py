"""Monotonic counters computed from polled readings, with reset handling.

A decrease means the count was reset at its source, for instance by a purge, and restarted from
zero. The entire new reading is then used as the delta, so the counter never decreases. Its total
equals the latest reading plus the pre-reset readings (``peaks``), which avoids summing deltas.

``readings`` has one row per series and poll. Readings are sorted within each hour, and the hourly
summaries are then sorted per series, so no task ever holds all the readings of a series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.clock import HOUR, SECOND, time_slot_start, time_slot_index

END_OF_TIME = 1 << 62


def compare_counts(
    previous: DataFrame, current: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the reset-aware change in ``value_col`` between two polls.

    Returns ``previous_<value_col>`` (0 for a new series), ``<value_col>`` (null for a series
    missing from ``current``), ``is_reset``, ``delta`` and the counter's new ``total``.
    """
    previous_col = f"previous_{value_col}"
    return (
        previous.selectExpr(*keys, f"{value_col} as {previous_col}")
        .join(current.select(*keys, value_col), list(keys), "full")
        .fillna(0, previous_col)
        .selectExpr("*", f"coalesce({value_col} < {previous_col}, false) as is_reset")
        .selectExpr(
            "*",
            f"coalesce(if(is_reset, {value_col}, {value_col} - {previous_col}), 0) as delta",
        )
        .selectExpr("*", f"{previous_col} + delta as total")
    )


def _with_hourly_window_stats(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``hour``, plus the ``previous`` reading and cumulative ``peaks`` within that hour."""
    hour_window = Window.partitionBy(*keys, "hour").orderBy("polled_at")
    return (
        readings.select(
            *keys,
            "polled_at",
            "reading",
            time_slot_index("polled_at", HOUR).alias("hour"),
        )
        .withColumn("previous", F.lag("reading").over(hour_window))
        .withColumn(
            "peaks",
            F.expr("sum(if(reading < previous, previous, 0))").over(hour_window),
        )
    )


def summarize_hourly_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate readings per series and ``hour`` into the statistics needed for counter totals."""
    return (
        _with_hourly_window_stats(readings, keys)
        .groupBy(*keys, "hour")
        .agg(
            F.expr("min_by(reading, polled_at) as first_reading"),
            F.expr("max_by(reading, polled_at) as last_reading"),
            F.expr("max(polled_at) as last_polled_at"),
            F.expr("max_by(peaks, polled_at) as peaks"),
            F.expr("count_if(reading < previous) as resets"),
        )
    )


def _with_previous_hour_reading(
    hourly_summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the last reading ``before`` each hour and ``fell``, which flags a reset between hours."""
    previous_reading = F.lag("last_reading").over(
        Window.partitionBy(*keys).orderBy("hour")
    )
    return hourly_summaries.withColumn("before", previous_reading).selectExpr(
        "*", "first_reading < before as fell"
    )


def compute_counter_totals(
    hourly_summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each counter's final total from :func:`summarize_hourly_readings` output."""
    last_reading_sql = "max_by(last_reading, hour)"
    return (
        _with_previous_hour_reading(hourly_summaries, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(peaks + if(fell, before, 0)) + {last_reading_sql} as total"),
            F.expr("sum(resets) + count_if(fell) as resets"),
            F.expr(f"{last_reading_sql} as last_reading"),
            F.expr("max(last_polled_at) as last_polled_at"),
        )
    )


def standings(
    hourly_summaries: DataFrame, keys: Sequence[str], initial_states: DataFrame | None
) -> DataFrame:
    """Return each counter's state at the start of each summarized ``hour`` and at ``END_OF_TIME``.

    A state holds the cumulative ``peaks`` and ``resets`` and the ``last_reading``. For series with
    earlier history, ``initial_states`` supplies the state before the first summarized hour.
    """
    sentinel_rows = (
        hourly_summaries.select(*keys).distinct().withColumn("hour", F.lit(END_OF_TIME))
    )
    timeline = hourly_summaries.unionByName(sentinel_rows, allowMissingColumns=True)
    if initial_states is not None:
        initial_rows = initial_states.selectExpr(
            *keys, "-1L as hour", "peaks", "resets", "last_reading"
        )
        timeline = timeline.unionByName(initial_rows, allowMissingColumns=True)
    series_window = Window.partitionBy(*keys).orderBy("hour")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_exprs = {
        "peaks": "sum(peaks + if(fell, before, 0))",
        "resets": "sum(resets + if(fell, 1, 0))",
    }
    return (
        _with_previous_hour_reading(timeline, keys)
        .select(
            *keys,
            "hour",
            *(
                F.zeroifnull(F.expr(sum_exprs[name]).over(preceding_window)).alias(name)
                for name in sum_exprs
            ),
            F.col("before").alias("last_reading"),
            F.lag("last_polled_at").over(series_window).alias("last_polled_at"),
        )
        .filter("hour >= 0")
    )


def with_counter_deltas(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous`` (initially null), ``is_reset``, ``delta`` and ``total`` to each reading."""
    series_window = Window.partitionBy(*keys).orderBy("hour")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_offsets = _with_previous_hour_reading(
        summarize_hourly_readings(readings, keys), keys
    ).select(
        *keys,
        "hour",
        "before",
        F.expr("sum(if(fell, before, 0))").over(series_window).alias("peaks_between"),
        F.sum("peaks").over(preceding_window).alias("peaks_before"),
    )
    return (
        _with_hourly_window_stats(readings, keys)
        .join(hourly_offsets, [*keys, "hour"], "left")
        .withColumn("previous", F.coalesce("previous", "before"))
        .selectExpr(
            *keys,
            "polled_at",
            "reading",
            "previous",
            "coalesce(reading < previous, false) as is_reset",
            "if(reading < previous, reading, reading - coalesce(previous, 0)) as delta",
            "reading + peaks + peaks_between + coalesce(peaks_before, 0) as total",
        )
    )


def get_counter_changes(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the polls at which a reading changed, assuming every series starts at 0."""
    return (
        with_counter_deltas(readings, keys)
        .fillna(0, "previous")
        .filter("reading != previous")
        .selectExpr(
            *keys,
            "polled_at",
            "reading",
            "previous",
            "delta",
            "reading < previous as is_reset",
            "total",
        )
    )


def compute_counter_rates(
    readings: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Compute each series' increase, rate and reset count in tumbling windows of ``seconds``.

    A series' first reading is excluded because it is unknown when that count accumulated.
    """
    step_micros = seconds * SECOND
    return (
        with_counter_deltas(readings, keys)
        .filter("previous is not null")
        .withColumn("slot", time_slot_index("polled_at", step_micros))
        .groupBy(*keys, time_slot_start("slot", step_micros).alias("slot_start"))
        .agg(
            F.expr("sum(delta) as increase"),
            F.expr(f"sum(delta) / {seconds} as per_second"),
            F.expr("count_if(is_reset) as resets"),
        )
    )
