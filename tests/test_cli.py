from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.tables import NOW, SITE_TABLES, ago, make_hit, make_request, write_tables
from viewmeter import cli
from viewmeter.cli import main
from viewmeter.plans.catalog import REPORTS

HITS_SERIES = 'bi_hits_total{project="Sales",view="Map",workbook="Orders"}'


@pytest.fixture
def source(spark, tmp_path):
    events = [make_hit(ago(days=1)), make_hit(NOW)]
    requests = [make_request(NOW, 2)]
    return write_tables(
        tmp_path / "in", historical_events=events, http_requests=requests, **SITE_TABLES
    )


@pytest.fixture
def publish(source, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns the published lines."""

    def run_command(*args) -> list[str]:
        output_args = ["--output", str(tmp_path / "out")]
        assert main([*map(str, args), "--source", source, *output_args]) == 0
        capsys.readouterr()
        assert main(["text", *output_args]) == 0
        files = capsys.readouterr().out.split()
        return "".join(Path(file).read_text() for file in files).splitlines()

    return run_command


def test_poll_accepts_timezone_aware_as_of(publish):
    assert f"{HITS_SERIES} 1" in publish("poll", "--as-of", "2024-05-02T16:00+02:00")


def test_watch(publish):
    assert f"{HITS_SERIES} 2" in publish("watch", "--polls", 1)


def test_stream(publish, source):
    input_args = [
        "--events",
        f"{source}/historical_events*",
        "--requests",
        f"{source}/http_*",
    ]
    assert f"{HITS_SERIES} 2" in publish("stream", "--once", *input_args)


def test_statements(publish, tmp_path):
    (tmp_path / "metrics.toml").write_text("""[ids]
           kind = "histogram"
           statement = "select action, id from http_requests"
           label_names = ["action"]
           bucket_bounds = [0.5, 2]""")
    assert publish("statements", tmp_path / "metrics.toml")[1:] == [
        "# TYPE bi_ids histogram",
        'bi_ids_bucket{action="show",le="0.5"} 0',
        'bi_ids_bucket{action="show",le="2"} 1',
        'bi_ids_bucket{action="show",le="+Inf"} 1',
        'bi_ids_sum{action="show"} 1',
        'bi_ids_count{action="show"} 1',
    ]


def test_watch_with_statements(publish, tmp_path):
    metrics_path = tmp_path / "metrics.toml"
    metrics_path.write_text('[answer]\nkind = "gauge"\nstatement = "select 42; -- ?"')
    lines = publish("watch", "--polls", 1, "--statements", metrics_path)
    assert f"{HITS_SERIES} 2" in lines and lines[-1] == "bi_answer 42"


def test_text_lists_export_files_without_spark(publish, tmp_path, monkeypatch, capsys):
    publish("poll")
    monkeypatch.delattr(cli, "SparkSession")
    assert main(["text", "--output", str(tmp_path / "out")]) == 0
    assert all(Path(file).is_file() for file in capsys.readouterr().out.split())


def test_report_runs_on_load_output(spark, source, tmp_path):
    load_dir = str(tmp_path / "copy")
    report_dir = str(tmp_path / "report")
    assert main(["load", "--source", source, "--output", load_dir]) == 0
    assert (
        main(
            ["report", "view_hits_total", "--source", load_dir, "--output", report_dir]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(report_dir), [("Sales", "Orders", "Map", 2)])


def test_missing_source_exits_with_clear_error(spark, tmp_path, capsys):
    assert (
        main(["poll", "--source", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "historical_events is missing" in capsys.readouterr().err


def test_all_reports_are_listed_and_documented_in_readme(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in REPORTS if f"`{name}`" not in readme] == []
