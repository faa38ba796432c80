"""View load time metrics.

A *load* pairs a finished request to open a view with each view at the requested URL. The response
histogram records a load once for every known user of its session. When only totals are needed, the
user count is applied as a weight, so a session shared by thousands causes no join fan-out.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.buckets import RESPONSE_BUCKETS
from viewmeter.functions.clock import SECOND, micros_between
from viewmeter.functions.labels import LABELS
from viewmeter.operators.content import SHEET
from viewmeter.operators.fanout import RequestKeyStats, fanout_join
from viewmeter.operators.histograms import (
    merge_bucket_counts,
    to_bucket_counts,
    scale_bucket_counts,
)
from viewmeter.operators.ordering import apply_offset
from viewmeter.operators.sessions import SESSION, shared_sessions, get_session_accounts
from viewmeter.operators.sieve import apply_bloom_filter
from viewmeter.operators.skew import lookup_join, ensure_size_stats
from viewmeter.sources.recency import filter_created_since, stored_between
from viewmeter.sources.scratch import materialize

# The request actions that open a view.
VIEW_ACTIONS = ("bootstrapSession", "show")

SLOW_MICROS = 5 * SECOND

# Bin width in microseconds, used to narrow the search for exact percentiles.
_BIN_MICROS = 250_000


def filter_view_requests(requests: DataFrame) -> DataFrame:
    """Return requests that open a view, with their duration in ``micros`` (null if unfinished)."""
    return requests.filter(F.col("action").isin(*VIEW_ACTIONS)).withColumn(
        "micros", micros_between("created_at", "completed_at")
    )


def filter_finished_view_requests(requests: DataFrame) -> DataFrame:
    """Apply :func:`filter_view_requests` to finished requests only."""
    return filter_view_requests(requests.filter("completed_at is not null"))


def build_request_bucket_counts(requests: DataFrame) -> DataFrame:
    """Build one bucket count row for each finished view request."""
    return to_bucket_counts(filter_finished_view_requests(requests), RESPONSE_BUCKETS)


def with_session_weight(
    df: DataFrame, sessions: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Add ``weight``, the number of ``users`` in the row's session, with a minimum of 1.

    Only the few sessions with multiple users are included in the join.
    """
    session_weights = sessions.filter("users > 1").selectExpr(
        SESSION, "users as weight"
    )
    return lookup_join(df, session_weights, SESSION, spread_by, "left").fillna(
        1, "weight"
    )


def build_weighted_bucket_counts(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Weight :func:`build_request_bucket_counts` by the user counts in ``sessions``."""
    return scale_bucket_counts(
        with_session_weight(build_request_bucket_counts(requests), sessions), "weight"
    )


def label_bucket_counts(bucket_counts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Pre-aggregate counts per URL and bucket, then join the labels of each matching view."""
    return (
        merge_bucket_counts(bucket_counts, [SHEET])
        .join(sheets, SHEET)
        .select(*LABELS, "bucket", "count", "micros")
    )


class Observations:
    """One row per view request, matching view and session user, including unfinished requests."""

    def __init__(self, requests: DataFrame, users: DataFrame, sheets: DataFrame):
        is_view_request = F.col("action").isin(*VIEW_ACTIONS) & F.isnotnull(SHEET)
        self._census = RequestKeyStats(requests, is_view_request)
        self._opened = (
            filter_view_requests(requests).filter(is_view_request).drop("user_id")
        )
        self._users = users.select("id")
        self._sheets = ensure_size_stats(sheets)

    def _members(self, stored_until: datetime | None = None) -> DataFrame:
        return get_session_accounts(self._census.visitors(stored_until), self._users)

    def rows(self, since: datetime | None = None) -> DataFrame:
        """Return all observations, or only those created from ``since`` onwards.

        Older requests are still used to determine each session's users.
        """
        df = (
            self._opened if since is None else filter_created_since(self._opened, since)
        )
        joins = (
            (SHEET, self._sheets, "inner"),
            (SESSION, ensure_size_stats(self._members()), "left"),
        )
        for join_key, table, how in joins:
            df = fanout_join(
                df, table, join_key, "id", how, self._census.row_counts(join_key, since)
            )
        return df.selectExpr(
            "id as request_id",
            "user_id",
            "view_id",
            *LABELS,
            "created_at",
            f"micros / {SECOND} as duration_seconds",
        )

    def per_day(self, stored_until: datetime | None = None) -> dict[date, int]:
        """Count observations per day without expanding them, optionally as of ``stored_until``."""
        weights = (
            self._members(stored_until)
            .groupBy(SESSION)
            .agg(F.expr("count(*) as weight"))
        )
        view_requests = stored_between(self._opened, None, stored_until)
        shared_weights = ensure_size_stats(weights.filter("weight > 1"))
        row_counts = self._census.row_counts(SESSION)
        return dict(
            fanout_join(
                view_requests, shared_weights, SESSION, "id", "left", row_counts
            )
            .groupBy(SHEET, F.expr("to_date(created_at) as day"))
            .agg(F.expr("sum(coalesce(weight, 1)) as observations"))
            .join(self._sheets.groupBy(SHEET).count(), SHEET)
            .groupBy("day")
            .agg(F.expr("sum(observations * count) as observations"))
            .collect()
        )

    def after(self, offset: int) -> DataFrame:
        """Return observations after the first ``offset`` in time order, with their ``position``.

        Daily counts locate the day containing the offset, so only observations from that day
        onwards are expanded and sorted.
        """
        since, num_skipped, running_total = None, 0, 0
        for day, count in sorted(self.per_day().items()):
            if running_total > offset:
                break
            since = datetime.combine(day, time.min)
            num_skipped = running_total
            running_total += count
        order_by = ("created_at", "request_id", "user_id", "view_id")
        return apply_offset(self.rows(since), order_by, offset, num_skipped)


def measure_fanout(
    requests: DataFrame, users: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Count requests, loads (after fan-out from shared URLs) and observations per label set."""
    per_sheet = (
        with_session_weight(
            filter_finished_view_requests(requests), shared_sessions(requests, users)
        )
        .groupBy(SHEET)
        .agg(F.expr("count(*) as requests"), F.expr("sum(weight) as observations"))
    )
    view_counts = sheets.groupBy(SHEET, *LABELS).agg(
        F.expr("count(*) as views"), F.expr("min(view_id) as view_id")
    )
    shared_flags = view_counts.groupBy(SHEET).agg(F.expr("count(*) > 1 as shared"))
    return (
        lookup_join(view_counts, per_sheet.join(shared_flags, SHEET), SHEET, "view_id")
        .groupBy(*LABELS)
        .agg(
            F.expr("sum(requests) as requests"),
            F.expr("sum(requests * views) as loads"),
            F.expr("sum(observations * views) as observations"),
            F.expr("sum(if(shared, requests, 0)) as shared_requests"),
        )
        .selectExpr("*", "observations / requests as inflation")
    )


def duration_bin() -> Column:
    """Round ``micros`` down to the start of its quarter-second ``bin``."""
    return F.expr(f"micros - pmod(micros, {_BIN_MICROS}) as bin")


def _find_percentile_bins(
    durations: DataFrame, sheets: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Find each percentile's ``bin`` and its ``rank`` within that bin, per label set."""
    series_window = Window.partitionBy(*LABELS)
    return (
        durations.groupBy(SHEET, "bin")
        .agg(F.expr("count(*) as size"), F.expr("max(micros) as longest"))
        .join(sheets, SHEET)
        .groupBy(*LABELS, "bin")
        .agg(F.expr("sum(size) as size"), F.expr("max(longest) as longest"))
        .withColumns(
            {
                "loads": F.sum("size").over(series_window),
                "longest": F.max("longest").over(series_window),
                "below": F.sum("size").over(series_window.orderBy("bin"))
                - F.col("size"),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .selectExpr("*", "(percent * loads + 99) div 100 - below as rank")
        .filter("rank between 1 and size")
    )


def compute_exact_percentiles(
    requests: DataFrame, sheets: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum load time per label set, in seconds.

    Avoids a full sort of each label set. Counts per quarter-second bin locate the bin containing
    each rank, and only the distinct durations in those bins (at most 250,000 each) are sorted.
    """
    durations = filter_finished_view_requests(requests).select(
        SHEET, "micros", duration_bin()
    )
    percentile_bins = materialize(
        _find_percentile_bins(durations, sheets, percentiles).join(sheets, list(LABELS))
    )
    bin_hash = F.xxhash64(SHEET, "bin")
    group_keys = (*LABELS, "percent", "rank", "loads", "longest")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*LABELS, "percent").orderBy("micros")
    )
    return (
        apply_bloom_filter(durations, bin_hash, percentile_bins.select(bin_hash))
        .groupBy(SHEET, "bin", "micros")
        .count()
        .join(percentile_bins, [SHEET, "bin"])
        .groupBy(*group_keys, "micros")
        .agg(F.expr("sum(count) as count"))
        .withColumn("reached", cumulative_count)
        .filter("reached >= rank")
        .groupBy(*LABELS, "loads")
        .agg(
            *(
                F.expr(f"min(if(percent = {p}, micros, null)) / {SECOND} as p{p}")
                for p in percentiles
            ),
            F.expr(f"max(longest) / {SECOND} as max_seconds"),
        )
    )
