"""Format and parse samples in the Prometheus text exposition format."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.functions.text import escape_help, format_double
from viewmeter.operators.families import KINDS


def _prefixed_metric_name(prefix: str) -> Column:
    if not re.fullmatch(r"([a-zA-Z_:][a-zA-Z0-9_:]*)?", prefix):
        raise ValueError(f"{prefix!r} cannot begin a metric name")
    return F.concat(F.lit(prefix), "name")


def format_sample_line(label_pairs: Column, prefix: str = "") -> Column:
    """Format a sample line from the family ``name``, ``suffix``, ``le`` and ``value`` columns.

    ``label_pairs`` is an array of formatted labels, excluding ``le``, which is appended last.
    """
    pairs = F.concat_ws(
        ",", label_pairs, F.expr("""concat('le="', nullif(le, ''), '"')""")
    )
    label_block = F.concat(F.lit("{"), F.nullif(pairs, F.lit("")), F.lit("}"))
    value = format_double(F.col("value"))
    return F.concat_ws(
        "", _prefixed_metric_name(prefix), "suffix", label_block, F.lit(" "), value
    )


def build_export_lines(
    samples: DataFrame,
    label_cols: Sequence[str],
    line: Column,
    families: DataFrame,
    prefix: str = "",
) -> DataFrame:
    """Build the export: each family's HELP and TYPE lines, then its samples ordered by series.

    The sort uses range partitioning, so reading the output files in name order gives one ordered
    export. ``line`` is evaluated after the sort to keep the formatted text out of the shuffle.
    """
    name = _prefixed_metric_name(prefix)
    header = F.format_string(
        "# HELP %s %s\n# TYPE %s %s",
        name,
        escape_help(F.col("help_text")),
        name,
        "kind",
    )
    headers = families.filter(F.col("kind").isin(*KINDS)).select(
        "name", header.alias("header")
    )
    return (
        headers.unionByName(samples, allowMissingColumns=True)
        .orderBy(
            "name",
            F.expr("header is null"),
            *label_cols,
            F.expr("case suffix when '_sum' then 1 when '_count' then 2 else 0 end"),
            F.expr("double(nullif(le, ''))"),
        )
        .select(F.coalesce("header", line).alias("line"))
    )


def parse_lines(lines: DataFrame, histogram_names: list[str]) -> DataFrame:
    """Parse ``metric``, ``series`` and ``value`` from each sample ``line``, skipping comments.

    ``histogram_names`` lists the families whose sample names have a suffix.
    """
    base_name = F.expr(
        "left(name, length(name) - length(substring_index(name, '_', -1)) - 1)"
    )
    return (
        lines.filter("not startswith(line, '#')")
        .selectExpr("line", "substring_index(line, ' ', -1) as number")
        .selectExpr("*", "left(line, length(line) - length(number) - 1) as series")
        .selectExpr("*", "substring_index(series, '{', 1) as name")
        .select(
            F.when(base_name.isin(histogram_names), base_name)
            .otherwise(F.col("name"))
            .alias("metric"),
            "series",
            F.expr("double(number) as value"),
            "line",
        )
    )
