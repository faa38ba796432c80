"""Predict whether a view request will be slow, using features available when it starts.

Load times are roughly log-normal, with a separate baseline for each sheet and worker. Baselines are
estimated by aggregation (target encoding), which scales to any number of sheets. A logistic
regression on a small set of dense features converts them to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.clock import SECOND
from viewmeter.operators.content import SHEET, build_view_catalog
from viewmeter.operators.loads import SLOW_MICROS, filter_finished_view_requests
from viewmeter.operators.skew import lookup_join
from viewmeter.session import run_concurrently
from viewmeter.sources.scratch import materialize

_LEVELS = (SHEET, "worker")
# A baseline from n loads has weight n / (n + _PRIOR_LOADS); workbook size gets the remaining weight.
_PRIOR_LOADS = 2
_PRIOR_WEIGHT = f"({_PRIOR_LOADS} / ({SHEET}_loads + {_PRIOR_LOADS}))"
_FEATURES = (
    *(f"{level}_excess / ({level}_loads + {_PRIOR_LOADS})" for level in _LEVELS),
    _PRIOR_WEIGHT,
    f"{_PRIOR_WEIGHT} * coalesce(log_size, 0)",
    f"{_PRIOR_WEIGHT} * int(log_size is null)",
    "int(action = 'bootstrapSession')",
    "int(weekday(to_date(created_at)) >= 5)",
    "sin(hour(created_at) * pi() / 12)",
    "cos(hour(created_at) * pi() / 12)",
)


def label_slow_requests(requests: DataFrame) -> DataFrame:
    """Return finished view requests with a boolean ``slow`` label."""
    return filter_finished_view_requests(requests).withColumn(
        "slow", F.col("micros") > SLOW_MICROS
    )


def compute_sheet_sizes(views: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Compute the mean log workbook size for each view URL."""
    return (
        build_view_catalog(views, workbooks)
        .filter("workbook_size >= 0")
        .groupBy(F.col("view_url").alias(SHEET))
        .agg(F.expr("avg(log1p(workbook_size)) as log_size"))
    )


def _aggregate_load_totals(history: DataFrame, level: str) -> DataFrame:
    return history.groupBy(level).agg(
        F.expr("count(*) as loads"),
        F.expr("count_if(slow) as slow"),
        F.expr("sum(log_seconds) as log_seconds"),
    )


def _compute_level_stats(
    totals: DataFrame, level: str, global_mean: float
) -> DataFrame:
    """Compute each sheet's or worker's load count and sum of residuals from ``global_mean``."""
    residual_sum = F.col("log_seconds") - F.col("loads") * global_mean
    return totals.withColumns(
        {f"{level}_loads": F.col("loads"), f"{level}_excess": residual_sum}
    ).drop("loads", "slow", "log_seconds")


def _join_level_stats(
    df: DataFrame, sheets: DataFrame, workers: DataFrame
) -> DataFrame:
    stat_cols = [f"{level}_{stat}" for level in _LEVELS for stat in ("loads", "excess")]
    with_sheet_stats = lookup_join(df, sheets, SHEET, "id", "left")
    return lookup_join(
        with_sheet_stats, workers, "worker", "id", "left", sample_from=df
    ).fillna(0, stat_cols)


def _build_training_set(history: DataFrame, global_mean: float) -> DataFrame:
    """Build training rows with leave-one-out statistics to avoid target leakage."""
    leave_one_out_cols = {}
    for level in _LEVELS:
        row_count = F.col(level).isNotNull().cast("int")
        row_residual = row_count * (F.col("log_seconds") - global_mean)
        leave_one_out_cols[f"{level}_loads"] = F.col(f"{level}_loads") - row_count
        leave_one_out_cols[f"{level}_excess"] = F.col(f"{level}_excess") - row_residual
    features_sql = f"cast(array({', '.join(_FEATURES)}) as array<double>) as features"
    training_set = materialize(
        history.withColumns(leave_one_out_cols).selectExpr(
            "double(slow) as label", features_sql
        )
    )
    return training_set.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class SlowLoadModel:
    """Fitted per-sheet and per-worker statistics and logistic regression weights."""

    sheets: DataFrame
    workers: DataFrame
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, history: DataFrame, sheet_sizes: DataFrame) -> SlowLoadModel:
        """Fit the model on the output of :func:`label_slow_requests`.

        Falls back to a smoothed base rate unless both classes are present.
        """
        required_cols = ("id", "action", "created_at", *_LEVELS, "slow")
        history = materialize(
            history.selectExpr(
                *required_cols, f"ln(greatest(micros / {SECOND}, 0.01d)) as log_seconds"
            )
        )
        sheets, workers = run_concurrently(
            history.sparkSession,
            lambda: materialize(
                _aggregate_load_totals(history, SHEET).join(sheet_sizes, SHEET, "full")
            ),
            lambda: materialize(_aggregate_load_totals(history, "worker")),
        )
        load_count, slow_count, total_log_seconds = (
            total or 0
            for total in workers.groupBy().sum("loads", "slow", "log_seconds").first()
        )
        global_mean = total_log_seconds / max(load_count, 1)
        sheets, workers = _compute_level_stats(
            sheets, SHEET, global_mean
        ), _compute_level_stats(workers, "worker", global_mean)
        if slow_count in (0, load_count):
            odds = (slow_count + 1) / (load_count - slow_count + 1)
            return cls(sheets, workers, math.log(odds), (0.0,) * len(_FEATURES))
        training_set = _build_training_set(
            _join_level_stats(history, sheets, workers), global_mean
        )
        lr_model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(
            training_set
        )
        return cls(sheets, workers, lr_model.intercept, tuple(lr_model.coefficients))

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the ``probability`` of a slow load, using only sheet, worker, action and start time."""
        terms = (
            f"{w:.17e}d * ({feature})"
            for w, feature in zip(self.coefficients, _FEATURES)
        )
        margin_sql = f"{self.intercept:.17e}d + {' + '.join(terms)}"
        return _join_level_stats(requests, self.sheets, self.workers).selectExpr(
            *requests.columns, f"1 / (1 + exp(-({margin_sql}))) as probability"
        )
