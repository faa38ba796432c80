"""Detect load time anomalies and attribute each slowdown to a worker or view.

Log load time is modelled as a baseline for the sheet and action, plus a worker baseline, plus
noise. Baselines and noise are estimated with medians, which are robust to the slowdowns themselves.
A slowdown is a run of clearly slower hours that is statistically significant as a whole.

A slow worker affects every view it serves, and a slow popular view affects every worker. To
separate the two, each worker-hour is scored with one observation per sheet, and each view-hour is
scored after subtracting the effect of slow workers. A load without a sheet counts as a separate
observation and is not attributed to any view.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import HOUR, SECOND, time_slot_start, time_slot_index
from viewmeter.functions.labels import LABELS, label
from viewmeter.operators.content import SHEET
from viewmeter.operators.loads import filter_finished_view_requests
from viewmeter.operators.skew import with_group_aggregates
from viewmeter.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
_MIN_NOISE = 0.05
# Lower bound on durations, since clock inaccuracies can produce zero or negative values.
_MIN_MICROS = 1000
# In a slowdown's means, fast outliers are clipped to this many standard deviations below baseline.
_NUM_FASTEST = 3


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a slowdown."""

    # Minimum ratio of observed to baseline load time for every hour of a slowdown.
    slowdown: float = 2.0
    # Approximate accepted probability of any false positive under log-normal noise alone.
    false_alarm: float = 0.05
    # Minimum observations (loads for a view, sheet-hours for a worker), to ignore isolated outliers.
    votes: int = 5
    # Maximum gap within a slowdown, in hours without loads.
    quiet_hours: int = 8
    # Load count at which a sheet and action's own baseline has the same weight as the action's.
    history: int = 5


def _median_sql(expr: str) -> str:
    return f"percentile_approx({expr}, 0.5, 200)"


def _with_median_level(loads: DataFrame, key: str) -> DataFrame:
    """Add the median ``excess`` per ``key`` as ``level``, and the load count as ``seen``."""
    aggregates = F.expr(f"{_median_sql('excess')} as level"), F.expr("count(*) as seen")
    return with_group_aggregates(loads.drop("level", "seen"), key, "id", *aggregates)


def compute_residuals(
    requests: DataFrame, prior_loads: int = AnomalyThresholds.history
) -> DataFrame:
    """Return each finished view request with its ``log_seconds`` and two residuals.

    ``own_excess`` is the residual against the sheet's own baseline. ``excess`` shrinks that
    baseline towards the action's, more strongly for sheets with few loads, so a slow worker is
    detectable even on sheets that are only loaded during its slowdown. Worker baselines are
    subtracted both before and after sheet baselines because the two effects confound each other.
    """
    loads = materialize(
        filter_finished_view_requests(requests).select(
            "id",
            SHEET,
            "action",
            label("worker"),
            time_slot_index("created_at", HOUR).alias("hour"),
            F.expr(f"ln(greatest(micros, {_MIN_MICROS}) / {SECOND}) as log_seconds"),
        )
    )
    loads = loads.selectExpr(
        "*", "log_seconds as excess", "concat(action, ' ', worker) as setup"
    )
    loads = _with_median_level(loads, "setup").withColumn(
        "excess", F.expr("excess - level")
    )
    loads = _with_median_level(
        loads.withColumn("task", F.concat_ws(" ", "action", SHEET)), "task"
    )
    loads = loads.selectExpr(
        *("id", SHEET, "worker", "hour", "log_seconds"),
        f"excess - level * seen / (seen + {prior_loads}) as excess",
        "excess - level as own_excess",
    )
    centered_cols = {
        name: F.expr(f"{name} - level") for name in ("excess", "own_excess")
    }
    return (
        _with_median_level(materialize(loads), "worker")
        .withColumns(centered_cols)
        .drop("level", "seen")
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("loads", "log_seconds", "excess")]


def _find_slowdown_hours(
    hourly_stats: DataFrame,
    key: str,
    noise_std: float,
    min_score: float,
    thresholds: AnomalyThresholds,
) -> DataFrame:
    """Return the hours that belong to a slowdown, identified per ``key`` by ``spell``.

    Each input row has the hour's average residual (``shift``) and observation count (``votes``).
    ``score`` is the z-score of the whole slowdown: its distance above baseline in standard errors.
    """
    ordered_window = f"over (partition by {key} order by hour)"
    slowdown_window = f"over (partition by {key}, spell)"
    return (
        hourly_stats.selectExpr(
            "*",
            f"shift >= {math.log(thresholds.slowdown)} as slower",
            f"hour - lag(hour) {ordered_window} - 1 > {thresholds.quiet_hours} as after_silence",
        )
        .selectExpr(
            "*", f"count_if(not slower or after_silence) {ordered_window} as spell"
        )
        .filter("slower")
        .selectExpr(
            "*",
            f"sum(votes) {slowdown_window} as all_votes",
            f"sum(shift * votes) {slowdown_window} / sqrt(sum(votes) {slowdown_window}) / {noise_std} as score",
        )
        .filter(f"all_votes >= {thresholds.votes} and score >= {min_score}")
    )


def _aggregate_slowdowns(slowdown_hours: DataFrame, key: str) -> DataFrame:
    return (
        slowdown_hours.groupBy(key, "spell")
        .agg(
            time_slot_start("min(hour)", HOUR).alias("start_at"),
            time_slot_start("(max(hour) + 1)", HOUR).alias("end_at"),
            F.expr("sum(loads) as loads"),
            F.expr("exp(sum(log_seconds - excess) / sum(loads)) as expected_seconds"),
            F.expr("exp(sum(log_seconds) / sum(loads)) as observed_seconds"),
            F.expr("exp(sum(excess) / sum(loads)) as slowdown"),
            F.expr("max(score) as score"),
        )
        .drop("spell")
    )


def detect_slowdowns(
    requests: DataFrame,
    sheets: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return one row per slowdown and ``cause``: a 'worker', or each 'view' at the affected URL.

    ``expected_seconds`` and ``observed_seconds`` are geometric means over the slowdown's loads.
    """
    loads = compute_residuals(requests, thresholds.history)
    mad, load_count = loads.selectExpr(_median_sql("abs(excess)"), "count(*)").first()
    noise_std = max((mad or 0) / _NORMAL_MAD, _MIN_NOISE)
    min_score = math.sqrt(2 * math.log(max(load_count, 1) / thresholds.false_alarm))
    clip_offset = F.expr(f"greatest({-_NUM_FASTEST * noise_std}d - own_excess, 0)")
    clipped_cols = {
        name: F.col(name) + clip_offset
        for name in ("log_seconds", "excess", "own_excess")
    }
    loads = loads.withColumns({**clipped_cols, "loads": F.lit(1)})
    fallback_key = F.expr(f"if({SHEET} is null, id, null) as voter")
    observations = loads.groupBy("worker", SHEET, "hour", fallback_key).agg(
        *_sum_aggregates()
    )

    worker_hours = observations.groupBy("worker", "hour").agg(
        *_sum_aggregates(),
        F.expr("count(*) as votes"),
        F.expr(f"{_median_sql('excess / loads')} as shift"),
    )
    # The standard error of a median is sqrt(pi / 2) times that of a mean.
    median_noise_std = noise_std * math.sqrt(math.pi / 2)
    slow_worker_hours = materialize(
        _find_slowdown_hours(
            worker_hours, "worker", median_noise_std, min_score, thresholds
        )
    )

    sheet_hours = (
        loads.filter(f"{SHEET} is not null")
        .join(
            slow_worker_hours.select("worker", "hour", "shift"),
            ["worker", "hour"],
            "left",
        )
        .withColumn("excess", F.expr("own_excess - coalesce(shift, 0)"))
        .groupBy(SHEET, "hour")
        .agg(
            *_sum_aggregates(),
            F.expr("count(*) as votes"),
            F.expr(f"{_median_sql('excess')} as shift"),
        )
    )
    slow_sheet_hours = _find_slowdown_hours(
        sheet_hours, SHEET, median_noise_std, min_score, thresholds
    )
    sheet_slowdowns = _aggregate_slowdowns(slow_sheet_hours, SHEET)
    view_slowdowns = sheet_slowdowns.join(
        sheets.drop("view_id").distinct(), SHEET, "left"
    )
    worker_slowdowns = _aggregate_slowdowns(slow_worker_hours, "worker")
    return (
        worker_slowdowns.withColumn("cause", F.lit("worker"))
        .unionByName(
            view_slowdowns.withColumn("cause", F.lit("view")), allowMissingColumns=True
        )
        .select("cause", "worker", SHEET, *LABELS, *worker_slowdowns.columns[1:])
    )
