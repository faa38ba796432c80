"""Compare view load times before and after each workbook's latest update."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.clock import SECOND
from viewmeter.operators.content import SHEET
from viewmeter.operators.fanout import fanout_join
from viewmeter.operators.loads import duration_bin, filter_finished_view_requests
from viewmeter.operators.skew import ensure_size_stats
from viewmeter.sources.scratch import materialize

_SIDES = ("before", "after")


def _count_requests_by_duration(
    requests: DataFrame, views: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Count requests ``before`` and ``after`` the update, per workbook and duration."""
    view_urls = (
        views.selectExpr("workbook_id", f"view_url as {SHEET}").dropna().distinct()
    )
    update_times = workbooks.select("workbook_id", "updated_at")
    view_urls = ensure_size_stats(view_urls.join(update_times, "workbook_id"))
    finished_requests = (
        filter_finished_view_requests(requests)
        .select("id", SHEET, "created_at", "micros")
        .dropna()
    )
    sheet_weights = finished_requests.selectExpr(SHEET, "1L as rows")
    return (
        fanout_join(finished_requests, view_urls, SHEET, "id", "inner", sheet_weights)
        .groupBy("workbook_id", duration_bin(), "micros")
        .agg(
            F.expr("count_if(created_at < updated_at) as before"),
            F.expr("count_if(created_at >= updated_at) as after"),
        )
    )


def compute_update_impact(
    requests: DataFrame, views: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Compute exact median load times before and after each workbook's update.

    Also returns ``slower_share``, the normalized Mann-Whitney U statistic: the fraction of
    (before, after) request pairs in which the later request is slower, with ties counting as half.
    It is derived from cumulative counts, which avoids a cross join. Counts are accumulated within
    quarter-second bins and then across bins, so no single task sorts all of a workbook's rows.
    """
    updated_workbooks = workbooks.filter("updated_at is not null").selectExpr(
        "id as workbook_id", "name", "owner_name", "updated_at"
    )
    duration_counts = materialize(
        _count_requests_by_duration(requests, views, updated_workbooks)
    )
    workbook_window = Window.partitionBy("workbook_id")
    totals = (F.sum(side).alias(side) for side in _SIDES)
    bin_counts = duration_counts.groupBy("workbook_id", "bin").agg(*totals)
    bin_counts = bin_counts.select(
        "workbook_id",
        "bin",
        *(
            F.sum(side).over(workbook_window).alias(f"requests_{side}")
            for side in _SIDES
        ),
        *(
            (F.sum(side).over(workbook_window.orderBy("bin")) - F.col(side)).alias(
                f"below_{side}"
            )
            for side in _SIDES
        ),
    ).filter("requests_before > 0 and requests_after > 0")
    bin_window = Window.partitionBy("workbook_id", "bin").orderBy("micros")
    ranks = {
        f"rank_{side}": F.col(f"below_{side}") + F.sum(side).over(bin_window)
        for side in _SIDES
    }
    median_exprs = (
        f"min(if(2 * rank_{side} >= requests_{side}, micros, null)) / {SECOND} as median_{side}"
        for side in _SIDES
    )
    slower_share_expr = (
        "sum(after * (rank_before - before / 2)) / requests_before / requests_after"
    )
    return updated_workbooks.join(
        duration_counts.join(bin_counts, ["workbook_id", "bin"])
        .withColumns(ranks)
        .groupBy("workbook_id", "requests_before", "requests_after")
        .agg(
            *map(F.expr, median_exprs), F.expr(f"{slower_share_expr} as slower_share")
        ),
        "workbook_id",
    )
