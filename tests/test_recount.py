"""Polling a source in the server's own schema: no ingestion times, native names, mutable rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.tables import NOW, SITE_TABLES, ago, to_arrow_table, make_hit, make_request
from tests.test_exporter import values
from viewmeter import Repository, Store
from viewmeter.cli import main
from viewmeter.jobs.exporter import Exporter
from viewmeter.jobs.recount import RecountExporter
from viewmeter.sources.schemas import NATIVE_COLUMNS, NATIVE_TABLES, SERVER_TABLES
from viewmeter.sources.store import list_published_files


def write_native_tables(
    base_dir: Path, events: list[dict], requests: list[dict]
) -> str:
    tables = SITE_TABLES | {"historical_events": events, "http_requests": requests}
    for table_name in SERVER_TABLES:
        arrow_table = to_arrow_table(table_name, tables[table_name])
        columns = [name for name in arrow_table.column_names if name != "stored_at"]
        arrow_table = arrow_table.select(columns).rename_columns(
            [NATIVE_COLUMNS.get(name, name) for name in columns]
        )
        table_dir = base_dir / f"{NATIVE_TABLES.get(table_name, table_name)}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(arrow_table, table_dir / "rows.parquet")
    return str(base_dir)


def test_recount_handles_late_hits_purges_and_in_flight_requests(
    spark, store, tmp_path
):
    def poll(poll_time, events, requests):
        source_dir = write_native_tables(
            tmp_path / str(poll_time.hour), events, requests
        )
        tables = Repository.from_folder(spark, source_dir)
        exporter = RecountExporter(lambda: tables, Store(spark, store.root))
        exporter.run(interval_seconds=0, times=[poll_time, poll_time])
        return values(exporter.samples())

    old_hit = make_hit(ago(hours=9))
    late_hit = make_hit(ago(hours=10), actor=2)
    old_request = make_request(ago(hours=9), 1, "old", id=1)
    in_flight = make_request(ago(hours=5), None, id=2)
    metrics = poll(ago(hours=4), [old_hit, old_hit], [old_request, in_flight])
    assert metrics["hits_total"] == metrics["server_sessions_total"] == 2
    assert "response_time_seconds_count" not in metrics

    completed = make_request(ago(hours=5), 7200, id=2)
    metrics = poll(ago(hours=2), [old_hit, old_hit, late_hit], [old_request, completed])
    assert (
        metrics["hits_total"],
        metrics["server_sessions_total"],
        metrics["users_count day"],
    ) == (3, 2, 2)
    assert (
        metrics["response_time_seconds_count"],
        metrics["response_time_seconds_sum"],
    ) == (1, 7200)
    assert metrics["session_duration_seconds_sum"] == 1

    metrics = poll(
        NOW,
        [make_hit(NOW)],
        [completed, make_request(NOW, 0, None, id=3, action="ping")],
    )
    assert (
        metrics["hits_total"] == metrics["server_hits_total"] == 4
        and metrics["users_count day"] == 1
    )
    assert (
        metrics["response_time_seconds_count"],
        metrics["session_duration_seconds_sum"],
    ) == (1, 7201)
    with pytest.raises(ValueError, match="other way of polling"):
        Exporter(lambda: None, Store(spark, store.root))


@pytest.mark.parametrize(
    "command", [["poll"], ["watch", "--polls", "2", "--interval", "0"]]
)
def test_cli_needs_no_schema_mapping_and_accepts_port_setting(
    spark, tmp_path, caplog, command
):
    source_dir = write_native_tables(
        tmp_path / "in", [make_hit(NOW)] * 2, [make_request(NOW)]
    )
    settings_path = tmp_path / "site.toml"
    output_dir = tmp_path / "out"
    settings_path.write_text("scrapeIntervalSeconds = 5\nport = 9000")
    args = [
        "--settings",
        settings_path,
        *command,
        "--source",
        source_dir,
        "--output",
        output_dir,
    ]
    assert main(list(map(str, args))) == 0
    text = "".join(
        file.read_text() for file in list_published_files(output_dir, "text")
    )
    assert "bi_server_hits_total 2\n" in text and "'port' is not used" in caplog.text


def test_load_job_reports_missing_stored_at_column(spark, tmp_path, capsys):
    source_dir = write_native_tables(tmp_path / "in", [make_hit(NOW)], [])
    assert (
        main(["load", "--source", source_dir, "--output", str(tmp_path / "out")]) == 1
    )
    assert "needs the column stored_at" in capsys.readouterr().err


def test_reads_latest_contents_of_underscore_prefixed_file(spark, tmp_path):
    for count in (1, 2):
        pq.write_table(
            to_arrow_table("site_users", [{}] * count), tmp_path / "_users.parquet"
        )
        assert Repository.from_folder(spark, str(tmp_path)).users.count() == count
