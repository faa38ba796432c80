"""Custom metrics: validate raw polled rows against their specs and convert them to samples.

A series is identified by its metric and its array of label values. The array itself is the key,
so label values that contain a separator cannot cause key collisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmeter.functions.text import (
    label_pair,
    format_double,
    sanitize_label_names,
    sanitize_name,
    disambiguate_name,
)
from viewmeter.operators.counters import (
    compute_counter_totals,
    summarize_hourly_readings,
)
from viewmeter.operators.exposition import format_sample_line
from viewmeter.operators.families import HISTOGRAM_SUFFIXES
from viewmeter.operators.gauges import newest

SERIES = ("metric", "label_values")

# The result is non-nullable, so joins on it infer no null filter that would prevent two branches
# of a plan from reusing the same scan.
_BLANK_NULL_LABELS = (
    "transform(coalesce(label_values, array()), value -> coalesce(value, ''))"
)
# NaN sorts above infinity in Spark, so one comparison excludes both.
_FINITE_BOUNDS = """array_sort(array_distinct(transform(
    filter(coalesce(bucket_bounds, array()), bound -> abs(bound) < double('inf')),
    bound -> bound + 0d)))"""
_STATUS = """case
    when label_count is null then 'unknown_metric'
    when label_values is null or array_size(label_values) != label_count then 'label_count'
    when reading is null or abs(reading) >= double('inf') then 'no_number'
    else 'ok' end"""


def _normalize_specs(specs: DataFrame) -> DataFrame:
    return specs.selectExpr(
        "metric",
        "kind",
        "array_size(label_names) as label_count",
        f"{_FINITE_BOUNDS} as bounds",
    )


def validate_poll_rows(poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Deduplicate polled rows, adding a validation ``status`` and a count of ``deliveries``."""
    return (
        poll_rows.join(_normalize_specs(specs), "metric", "left")
        .withColumn("status", F.expr(_STATUS))
        .groupBy(*poll_rows.columns, "status")
        .agg(F.expr("count(*) as deliveries"))
    )


def fill_null_labels(df: DataFrame) -> DataFrame:
    """Replace null label values with ``''``."""
    return df.withColumn("label_values", F.expr(_BLANK_NULL_LABELS))


def filter_valid_rows(poll_rows: DataFrame, specs: DataFrame, kind: str) -> DataFrame:
    """Return the valid rows for metrics of the given kind. Duplicate deliveries are not removed."""
    matching_specs = _normalize_specs(specs).filter(F.col("kind") == kind)
    valid_rows = poll_rows.join(matching_specs, "metric").filter(f"{_STATUS} = 'ok'")
    return fill_null_labels(valid_rows.select(*poll_rows.columns))


def deduplicate_readings(df: DataFrame) -> DataFrame:
    """Keep the last row per series and poll, which also removes duplicate deliveries."""
    return df.groupBy(*SERIES, "polled_at").agg(
        F.expr("max(row_id) as row_id"), F.expr("max_by(reading, row_id) as reading")
    )


def get_counter_readings(poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one reading per counter series and poll."""
    return deduplicate_readings(filter_valid_rows(poll_rows, specs, "counter"))


def newest_gauge_values(values: DataFrame) -> DataFrame:
    """Return each series' latest value by ``updated_at``, breaking ties by highest ``row_id``."""
    return newest(values, SERIES, ["updated_at", "row_id"])


def get_latest_gauge_values(poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the current ``value`` of each gauge series, with its poll time and row ID."""
    valid_rows = filter_valid_rows(poll_rows, specs, "gauge")
    return newest_gauge_values(
        valid_rows.selectExpr(
            *SERIES, "reading as value", "polled_at as updated_at", "row_id"
        )
    )


def build_histograms(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Build a cumulative histogram of each series' readings using its metric's bucket bounds.

    Readings are pre-aggregated by bucket, so each series collects at most one entry per bucket.
    """
    cumulative_sql = """transform(sequence(0, last_bucket), upper ->
        aggregate(tallies, 0L, (total, tally) -> total + if(tally.bucket <= upper, tally.n, 0)))"""
    return (
        readings.join(_normalize_specs(specs), "metric")
        .groupBy(
            *SERIES,
            F.expr("array_size(bounds) as last_bucket"),
            F.expr("array_size(filter(bounds, bound -> bound < reading)) as bucket"),
        )
        .agg(F.expr("count(*) as n"), F.expr("sum(reading) as reading_sum"))
        .groupBy(*SERIES, "last_bucket")
        .agg(
            F.expr("collect_list(struct(bucket, n)) as tallies"),
            F.expr("sum(n) as observations"),
            F.expr("sum(reading_sum) as reading_sum"),
        )
        .selectExpr(
            *SERIES, f"{cumulative_sql} as bucket_counts", "observations", "reading_sum"
        )
    )


def build_polled_histograms(poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Apply :func:`build_histograms` to valid polled rows after removing duplicate deliveries."""
    valid_rows = filter_valid_rows(poll_rows, specs, "histogram")
    return build_histograms(
        valid_rows.select("row_id", *SERIES, "reading").distinct(), specs
    )


def build_value_samples(series: DataFrame, value_col: str) -> DataFrame:
    """Build one sample per gauge or counter series."""
    return series.selectExpr(
        *SERIES, "'' as suffix", "0 as bucket", f"{value_col} as value"
    )


def build_histogram_samples(histograms: DataFrame) -> DataFrame:
    """Explode :func:`build_histograms` rows into samples; ``bucket`` is the 1-based bound index."""
    return histograms.selectExpr(
        *SERIES,
        """inline(concat(
            transform(bucket_counts, (n, i) -> ('_bucket', i + 1, double(n))),
            array(('_sum', 0, double(reading_sum)), ('_count', 0, double(observations)))
        )) as (suffix, bucket, value)""",
    )


def build_polled_samples(poll_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Build the final samples for all gauge, counter and histogram metrics."""
    counters = compute_counter_totals(
        summarize_hourly_readings(get_counter_readings(poll_rows, specs), SERIES),
        SERIES,
    )
    return (
        build_value_samples(get_latest_gauge_values(poll_rows, specs), "value")
        .unionByName(build_value_samples(counters, "total"))
        .unionByName(build_histogram_samples(build_polled_histograms(poll_rows, specs)))
    )


def sanitize_specs(specs: DataFrame, taken: Sequence[str] = ()) -> DataFrame:
    """Return the specs with a ``name`` and ``label_names`` that are valid in the exposition format.

    Metrics whose sample names collide with each other or with a name in ``taken`` get a suffix.
    When metrics collide with each other, one keeps its name, preferably one that was already valid.
    """
    name = sanitize_name(F.col("metric"))
    is_histogram = F.col("kind") == "histogram"
    disambiguated_name = disambiguate_name(name, F.col("metric"))
    suffixes = F.when(is_histogram, F.lit(list(HISTOGRAM_SUFFIXES))).otherwise(
        F.lit([""])
    )
    sample_name = F.concat(name, "suffix")
    collision_window = Window.partitionBy(sample_name).orderBy(
        name != F.col("metric"), "metric"
    )
    needs_rename = (F.row_number().over(collision_window) > 1) | sample_name.isin(
        list(taken)
    )
    return (
        specs.withColumn("suffix", F.explode(suffixes))
        .withColumn("yields", needs_rename)
        .groupBy(*specs.columns)
        .agg(F.when(F.max("yields"), disambiguated_name).otherwise(name).alias("name"))
        .withColumn(
            "label_names", sanitize_label_names(F.col("label_names"), is_histogram)
        )
    )


def with_exposition_lines(
    samples: DataFrame, sanitized_specs: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add each sample's ``name`` from :func:`sanitize_specs`, its ``le`` and its ``line``."""
    upper_bound = F.expr("coalesce(get(bounds, bucket - 1), double('inf'))")
    line = format_sample_line(
        F.zip_with("label_names", "label_values", label_pair), prefix
    )
    return (
        samples.join(
            sanitized_specs.withColumn("bounds", F.expr(_FINITE_BOUNDS)), "metric"
        )
        .withColumn(
            "le", F.when(F.col("bucket") > 0, format_double(upper_bound)).otherwise("")
        )
        .select(*samples.columns, "name", "le", line.alias("line"))
    )
