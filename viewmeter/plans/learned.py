"""Machine learning reports. Predictive models hold out the last week for evaluation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.functions.clock import (
    subtract_interval,
    timestamp_literal,
    period_starts,
)
from viewmeter.models.anomalies import detect_slowdowns
from viewmeter.models.forecast import forecast_week, count_hourly_hits
from viewmeter.models.recommendations import recommend_workbooks, count_workbook_hits
from viewmeter.models.segments import segment_users
from viewmeter.models.slow_loads import (
    SlowLoadModel,
    label_slow_requests,
    compute_sheet_sizes,
)
from viewmeter.operators.content import get_sheet_labels
from viewmeter.sources.recency import latest
from viewmeter.sources.repository import Repository

HELD_OUT = timedelta(days=7)


def slow_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each view request in the last week takes over five seconds."""
    tables = Repository.from_folder(spark, folder)
    is_holdout = F.col("created_at") >= timestamp_literal(
        subtract_interval(latest(tables.requests), HELD_OUT)
    )
    requests = label_slow_requests(tables.requests)
    sheet_sizes = compute_sheet_sizes(tables.views, tables.workbooks)
    model = SlowLoadModel.fit(requests.filter(~is_holdout), sheet_sizes)
    predictions = model.predict(requests.filter(is_holdout))
    return predictions.selectExpr("id as request_id", "slow", "probability")


def hourly_hits_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's actual and forecast hourly hits per project, for capacity planning."""
    tables = Repository.from_folder(spark, folder)
    holdout_start = subtract_interval(
        period_starts(latest(tables.events))["hour"], HELD_OUT
    )
    return forecast_week(
        count_hourly_hits(tables.events, tables.names("project")), holdout_start
    )


def workbook_recommendations(
    spark: SparkSession, folder: str, places: int = 5
) -> DataFrame:
    """Recommend workbooks each user had not opened as of a week ago, based on similar users."""
    tables = Repository.from_folder(spark, folder)
    holdout_start = timestamp_literal(
        subtract_interval(latest(tables.events), HELD_OUT)
    )
    training_events = tables.events.filter(F.col("created_at") < holdout_start)
    return recommend_workbooks(
        count_workbook_hits(training_events, tables.names("workbook")), places
    )


def user_segments(spark: SparkSession, folder: str, segments: int = 4) -> DataFrame:
    """Cluster users by time-of-day activity, for scheduling maintenance and refreshes."""
    return segment_users(Repository.from_folder(spark, folder).events, segments)


def response_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of unusually slow loads and attribute each to a worker or view."""
    tables = Repository.from_folder(spark, folder)
    return detect_slowdowns(
        tables.requests, get_sheet_labels(tables.views, tables.workbooks)
    )
