"""Tests that validate the text export with an independent parser."""

import math
import re
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, sql
from tests.tables import NOW, repository, spec
from viewmeter import Store
from viewmeter.functions.text import format_double
from viewmeter.jobs.custom import ACCEPTED, QUARANTINE, export_polled
from viewmeter.jobs.snapshot import export_text, list_text_files
from viewmeter.plans.custom import custom_metrics_export, poll_rows_validation
from viewmeter.plans.custom_sql import CUSTOM_SAMPLES, POLL_ROWS_VALIDATION
from viewmeter.plans.exporter import metrics_text_export
from viewmeter.plans.exporter_sql import METRICS_POLL_RUN

LABEL_PAIR_PATTERN = r'(\w+)="((?:[^"\\]|\\[\\"n])*)"'
SAMPLE_PATTERN = re.compile(
    rf"(?P<name>\w+)(?:\{{(?P<pairs>{LABEL_PAIR_PATTERN}(?:,{LABEL_PAIR_PATTERN})*)\}})? (?P<value>\S+)"
)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), text)


def parse(line: str) -> tuple[str, tuple[tuple[str, str], ...], float]:
    sample = SAMPLE_PATTERN.fullmatch(line)
    pairs = tuple(
        (name, unescape(text))
        for name, text in re.findall(LABEL_PAIR_PATTERN, sample["pairs"] or "")
    )
    return sample["name"], pairs, float(sample["value"])


def read_exported_lines(store: Store) -> list[str]:
    files = list_text_files(Store(store.spark, store.root))
    return b"".join(Path(file).read_bytes() for file in files).decode().split("\n")[:-1]


def check_layout(lines: list[str]) -> list[str]:
    """Assert that families and series are contiguous and ordered; return the sample lines."""
    families, samples = [], []
    for index, line in enumerate(lines):
        if line.startswith("# HELP "):
            families.append(line.split(" ")[2])
            assert lines[index + 1].startswith(f"# TYPE {families[-1]} ")
        elif not line.startswith("# TYPE "):
            assert parse(line)[0].removeprefix(families[-1]) in (
                "",
                "_bucket",
                "_sum",
                "_count",
            )
            samples.append(line)
    assert len(set(families)) == len(families) == (len(lines) - len(samples)) / 2

    buckets = [
        sample for sample in map(parse, samples) if sample[0].endswith("_bucket")
    ]
    for _, series in groupby(buckets, key=lambda sample: (sample[0], sample[1][:-1])):
        bounds = [float(pairs[-1][1]) for _, pairs, _ in series]
        assert bounds == sorted(set(bounds)) and bounds[-1] == math.inf
    return samples


def test_built_in_samples_round_trip_across_multiple_files(
    spark, awkward, store, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exported_rows = metrics_text_export(
        spark, awkward, store.root, prefix="x_"
    ).collect()
    assert len(list_text_files(Store(spark, store.root))) > 1
    assert sorted(check_layout(read_exported_lines(store))) == sorted(
        row.line for row in exported_rows
    )

    expected = {}
    for row in sql(awkward, METRICS_POLL_RUN).fetchall():
        metric, _, suffix, period, project, workbook, view, le, value, _ = row
        pairs = [("period", period)] if period else []
        if metric in ("hits_total", "users_count", "response_time_seconds"):
            pairs += [("project", project), ("view", view), ("workbook", workbook)]
        pairs += [("le", le)] if le else []
        expected[f"x_{metric}", f"x_{metric}{suffix}", tuple(pairs)] = value
    assert len(exported_rows) == len(expected)
    assert {
        (row.metric, *parse(row.line)[:2]): row.value for row in exported_rows
    } == expected
    assert all(row.line.rpartition(" ")[0] == row.series for row in exported_rows)


def test_custom_samples_match_sql_and_exported_lines(spark, awkward, store):
    samples = custom_metrics_export(spark, awkward, store.root)
    assert_matches_sql(samples.drop("line"), awkward, CUSTOM_SAMPLES)
    lines = read_exported_lines(store)
    rows = samples.collect()
    assert sorted(check_layout(lines)) == sorted(row.line for row in rows)
    assert r'# HELP level Two\nlines, "quoted" \\ slashed.' in lines
    for row in rows:
        name, pairs, value = parse(row.line)
        assert (name, value) == (row.metric + row.suffix, row.value)
        assert [text for label, text in pairs if label != "le"] == row.label_values

    invalid_rows_sql = (
        f"select row_id, status from ({POLL_ROWS_VALIDATION}) where status != 'ok'"
    )
    quarantined = Store(spark, store.root).read(QUARANTINE).select("row_id", "status")
    assert_matches_sql(quarantined, awkward, invalid_rows_sql)


def test_accepted_rows_have_no_null_labels(spark, awkward, store):
    poll_rows_validation(spark, awkward, store.root)
    accepted = Store(spark, store.root).read(ACCEPTED).collect()
    assert accepted and all(
        row.status == "ok" and None not in row.label_values for row in accepted
    )


def test_sanitizes_invalid_metric_and_label_names(spark, store):
    tables = repository(
        spark,
        metric_specs=[spec("9 a\nb", "gauge", ['x"y'])],
        poll_rows=[
            {
                "polled_at": NOW,
                "metric": "9 a\nb",
                "label_values": ["v"],
                "reading": 1.0,
            }
        ],
    )
    export_polled(tables["poll_rows"], tables["metric_specs"], store)
    assert check_layout(read_exported_lines(store)) == ['_9_a_b{x_y="v"} 1']


def test_disambiguates_colliding_names(spark, store):
    labels = ["le", "x:y", "x-y", "__name__"]
    kinds = {
        "a-b": "gauge",
        "a.b": "gauge",
        "a_b": "gauge",
        "h": "histogram",
        "h_sum": "gauge",
    }
    row = {"polled_at": NOW, "label_values": list("1234")}
    tables = repository(
        spark,
        metric_specs=[spec(name, kind, labels) for name, kind in kinds.items()],
        poll_rows=[
            row | {"metric": name, "reading": float(n)} for n, name in enumerate(kinds)
        ],
    )
    export_polled(tables["poll_rows"], tables["metric_specs"], store)
    samples = list(map(parse, check_layout(read_exported_lines(store))))
    values = {name: value for name, _, value in samples}
    assert len(values) == len(samples) == 7 and (values["a_b"], values["h_sum"]) == (
        2,
        3,
    )
    for name, pairs, _ in samples:
        assert len(dict(pairs)) == len(pairs) and "__name__" not in dict(pairs)
        assert name != "h_bucket" or dict(pairs)["le"] == "+Inf"


def test_failed_export_preserves_previous_export(spark, store):
    empty_columns = ", ".join(
        f"'' as {name}" for name in "suffix period project workbook view le".split()
    )
    sample = spark.sql(
        f"select 'server_hits_total' as metric, {empty_columns}, 7d as value"
    )
    export_text(sample, store)
    with pytest.raises(ValueError, match="metric name"):
        export_text(sample.withColumn("value", F.lit(8.0)), store, prefix="no good")
    assert check_layout(read_exported_lines(store)) == ["bi_server_hits_total 7"]


def test_format_double_round_trips(spark):
    texts = [
        "0",
        "-3",
        "12345678901",
        "0.1",
        "1.0E-7",
        "1.0E300",
        "+Inf",
        "-Inf",
        "NaN",
    ]
    numbers = spark.range(1).select(F.explode(F.lit(texts)).alias("text"))
    assert_rows_equal(
        numbers.select(format_double(F.col("text").cast("double"))), zip(texts)
    )
