"""The seven built-in metric families and their shared samples table.

All families use the same schema of per-bucket aggregates (see ``histograms``): a counter or gauge
series is an aggregate in bucket 0 whose ``count`` is its value.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.functions.buckets import RESPONSE_BUCKETS, SESSION_BUCKETS, Buckets
from viewmeter.functions.clock import timestamp_literal
from viewmeter.functions.labels import LABELS
from viewmeter.functions.text import label_pair
from viewmeter.operators.audience import latest_sightings, count_period_users
from viewmeter.operators.histograms import cumulative_columns
from viewmeter.operators.sessions import SESSION

KINDS = ("counter", "gauge", "histogram")
# A histogram reserves its base name and its three suffixed sample names.
HISTOGRAM_SUFFIXES = ("", "_bucket", "_sum", "_count")

# All labels used by built-in families; a label is '' in families that do not use it.
SAMPLE_LABELS = ("period", *LABELS)
SERIES = ("metric", *SAMPLE_LABELS)


@dataclass(frozen=True)
class MetricFamily:
    """A built-in metric and the labels of its series."""

    name: str
    kind: str
    help_text: str
    labels: tuple[str, ...] = ()
    buckets: Buckets | None = None

    def tallies(self, df: DataFrame, value_col: str = "count") -> DataFrame:
        """Project this family's rows onto the shared schema; rows are summed per series later."""
        return df.selectExpr(
            f"'{self.name}' as metric",
            *(
                name if name in self.labels else f"'' as {name}"
                for name in SAMPLE_LABELS
            ),
            f"{value_col} as count",
            *(
                ("bucket", "micros")
                if self.buckets
                else ("0 as bucket", "0d as micros")
            ),
        )


SERVER_HITS = MetricFamily("server_hits_total", "counter", "Hits on the whole server.")
SERVER_SESSIONS = MetricFamily(
    "server_sessions_total", "counter", "Requests made within a session."
)
SERVER_USERS = MetricFamily(
    "server_users_count", "gauge", "Distinct users since the period began.", ("period",)
)
SESSION_DURATION = MetricFamily(
    "session_duration_seconds",
    "histogram",
    "Length of closed sessions.",
    (),
    SESSION_BUCKETS,
)
VIEW_HITS = MetricFamily("hits_total", "counter", "Hits on each view.", LABELS)
VIEW_USERS = MetricFamily(
    "users_count",
    "gauge",
    "Distinct users of each view since the period began.",
    SAMPLE_LABELS,
)
RESPONSE_TIME = MetricFamily(
    "response_time_seconds",
    "histogram",
    "Loading time of each view.",
    LABELS,
    RESPONSE_BUCKETS,
)
FAMILIES = (
    SERVER_HITS,
    SERVER_SESSIONS,
    SERVER_USERS,
    SESSION_DURATION,
    VIEW_HITS,
    VIEW_USERS,
    RESPONSE_TIME,
)
RESERVED_METRIC_NAMES = tuple(
    family.name + suffix
    for family in FAMILIES
    for suffix in (HISTOGRAM_SUFFIXES if family.buckets else ("",))
)


def union(*aggregates: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, aggregates)


def build_family_table(spark: SparkSession) -> DataFrame:
    """Return the ``metric``, ``kind`` and ``help_text`` of each built-in family."""
    values_sql = ", ".join(
        f"('{family.name}', '{family.kind}', '{family.help_text}')"
        for family in FAMILIES
    )
    return spark.sql(
        f"select * from values {values_sql} as families(metric, kind, help_text)"
    )


def family_kind() -> Column:
    """Map the ``metric`` column to its family's kind."""
    when_clauses = " ".join(
        f"when '{family.name}' then '{family.kind}'" for family in FAMILIES
    )
    return F.expr(f"case metric {when_clauses} end")


def build_zero_aggregates(spark: SparkSession) -> DataFrame:
    """Build a zero aggregate for each unlabeled family, so its single series always exists."""
    metric_names_sql = ", ".join(
        f"'{family.name}'" for family in FAMILIES if not family.labels
    )
    empty_labels_sql = ", ".join(f"'' as {name}" for name in SAMPLE_LABELS)
    zero_values_sql = "0L as count, 0 as bucket, 0d as micros"
    return spark.sql(
        f"select explode(array({metric_names_sql})) as metric, {empty_labels_sql}, {zero_values_sql}"
    )


def build_hit_aggregates(view_hits: DataFrame) -> DataFrame:
    """Build the server and per-view hit counter aggregates from ``hits`` per label set."""
    return union(
        SERVER_HITS.tallies(view_hits, "hits"), VIEW_HITS.tallies(view_hits, "hits")
    )


def build_session_request_aggregates(
    sessions: DataFrame, request_count_col: str
) -> DataFrame:
    """Build the sessions counter aggregates from each session's request count."""
    return SERVER_SESSIONS.tallies(
        sessions.filter(f"{SESSION} is not null"), request_count_col
    )


def build_user_aggregates(last_seen_df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build the server and per-view user gauges from the latest hit per actor and label set."""
    return union(
        SERVER_USERS.tallies(
            count_period_users(latest_sightings(last_seen_df, ()), (), as_of), "users"
        ),
        VIEW_USERS.tallies(count_period_users(last_seen_df, LABELS, as_of), "users"),
    )


def to_samples(aggregates: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return one row per sample: a counter or gauge value, or a histogram bucket, sum or count."""
    histograms = [family for family in FAMILIES if family.buckets]
    when_clauses = []
    for family in histograms:
        samples = [
            f"('_bucket', '{name}', double(bucket_counts[{index}]))"
            for index, name in enumerate(family.buckets.names)
        ]
        samples += [
            "('_sum', '', double(sum_seconds))",
            "('_count', '', double(total_count))",
        ]
        when_clauses.append(f"when '{family.name}' then array({', '.join(samples)})")
    samples_sql = f"case metric {' '.join(when_clauses)} else array(('', '', double(total_count))) end"
    return (
        aggregates.groupBy(*SERIES)
        .agg(*cumulative_columns(max(len(family.buckets) for family in histograms)))
        .withColumns({"kind": family_kind(), "as_of": timestamp_literal(as_of)})
        .selectExpr("*", f"inline({samples_sql}) as (suffix, le, value)")
        .selectExpr("metric", "kind", "suffix", *SAMPLE_LABELS, "le", "value", "as_of")
    )


def format_label_pairs() -> Column:
    """Format a sample's labels in alphabetical order, with null for labels its family lacks."""
    pairs = []
    for name in sorted(SAMPLE_LABELS):
        metric_names_sql = ", ".join(
            f"'{family.name}'" for family in FAMILIES if name in family.labels
        )
        pairs.append(
            F.when(
                F.expr(f"metric in ({metric_names_sql})"),
                label_pair(F.lit(name), F.col(name)),
            )
        )
    return F.array(*pairs)
