"""Incremental update cost must scale with the new data, not with the size of the history."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.probes import sum_plan_metric
from tests.tables import NOW, MICROSECOND, ago, make_hit, repository, make_request, spec
from tests.test_exporter import values
from tests.test_streaming import LandingZone
from viewmeter import Store
from viewmeter.jobs import increments, ledger
from viewmeter.jobs.exporter import Exporter
from viewmeter.jobs.keyed import KeyedTable
from viewmeter.jobs.snapshot import TEXT
from viewmeter.sources.schemas import FACT_TABLES
from viewmeter.streaming import counters


def test_idle_poll_reads_no_session_or_user_state(spark, store, monkeypatch):
    event_time = ago(minutes=9)
    tables = repository(
        spark,
        historical_events=[make_hit(event_time)],
        http_requests=[make_request(event_time)],
    )
    exporter = Exporter(lambda: tables, store, text_prefix="")
    exporter.poll(ago(minutes=5))
    baseline = values(exporter.samples())
    text_folders = store.folders(TEXT)
    tables_read = set()
    original_read = Store._read

    def spy_read(self, table, *args):
        tables_read.add(getattr(table, "name", table))
        return original_read(self, table, *args)

    monkeypatch.setattr(Store, "_read", spy_read)
    exporter.poll(NOW)
    ingestion_tables = {
        name for table in FACT_TABLES for name in (f"new_{table}", f"{table}_taken")
    }
    assert tables_read == {"samples", *ingestion_tables}
    assert (
        values(exporter.samples()) == baseline and store.folders(TEXT) == text_folders
    )
    assert_rows_equal(exporter.samples().select("as_of").distinct(), [(NOW,)])

    exporter.poll(NOW + timedelta(hours=1))
    assert values(exporter.samples()) == baseline | {"server_users_count hour": 0}
    assert ledger.MEMBERS.name not in tables_read


def test_small_batch_scans_small_fraction_of_history(spark, store, monkeypatch):
    history_size = 300_000
    lookups = {}
    original_parts_of = KeyedTable.parts_of
    seed_tables = repository(
        spark,
        historical_events=[make_hit(ago(hours=5))],
        http_requests=[make_request(ago(hours=5), 2)],
    )
    generated_id = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(history_size)))
    history = seed_tables.replacing(
        "historical_events",
        seed_tables.events.withColumn("hist_actor_user_id", generated_id),
    ).replacing(
        "http_requests",
        seed_tables.requests.withColumn("id", generated_id).withColumn(
            "vizql_session", F.expr("string(id)")
        ),
    )
    Exporter(lambda: history, store).poll(ago(minutes=5))

    def spy_parts_of(self, state, affected_keys):
        lookups[self.name] = original_parts_of(self, state, affected_keys)
        return lookups[self.name]

    monkeypatch.setattr(KeyedTable, "parts_of", spy_parts_of)
    late_request = make_request(ago(hours=6), 1, "7", user_id=2, stored_at=NOW)
    new_batch = repository(
        spark,
        historical_events=[make_hit(NOW, actor=7), make_hit(NOW, actor=0)],
        http_requests=[late_request, make_request(NOW, 0, None, action="ping")],
    )
    Exporter(lambda: new_batch, store).poll(NOW)
    for table in (ledger.MEMBERS, increments.LAST_SEEN):
        assert (
            0
            < sum_plan_metric(lookups[table.name], "Scan parquet", "numOutputRows")
            < history_size / 20
        )
    sample_values = values(store.read("samples"))
    assert (
        sample_values["users_count day"],
        sample_values["server_users_count hour"],
    ) == (history_size + 1, 2)
    assert sample_values["session_duration_seconds_sum"] == 2 * history_size + 3600
    assert sample_values["response_time_seconds_count"] == 2


def test_only_sessions_with_new_loads_are_regrouped(spark, store, monkeypatch):
    rows = [make_request(ago(days=2), 1, str(n), user_id=2) for n in range(200)] + [
        make_request(NOW, 1, "7")
    ]
    regrouped_sessions = []
    original_shared_sessions = increments.shared_sessions

    def spy_shared_sessions(requests, users):
        regrouped_sessions.extend(row.vizql_session for row in requests.collect())
        return original_shared_sessions(requests, users)

    monkeypatch.setattr(increments, "shared_sessions", spy_shared_sessions)
    appended = increments.append_response_histograms(
        store, repository(spark, http_requests=rows), ago(days=1)
    )
    assert regrouped_sessions == ["7", "7"]
    assert_rows_equal(appended.select("total_count"), [(2,)])


def test_recomputes_only_affected_counters_from_earliest_change(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, "poll_rows")
    specs = repository(spark, metric_specs=[spec("m", "counter", ["x"])])[
        "metric_specs"
    ]

    def process_batch(*readings):
        landing.add(
            [
                {
                    "metric": "m",
                    "label_values": [series],
                    "polled_at": polled_at,
                    "reading": float(value),
                }
                for series, polled_at, value in readings
            ]
        )
        counters.start_counter_totals(
            landing.stream, specs, store, None
        ).awaitTermination()
        totals = counters.current_counters(store).collect()
        return {row.label_values[0]: (row.total, row.resets) for row in totals}

    def get_rewritten_series():
        latest_part = spark.read.parquet(
            store.folders(counters.HOURLY_COUNTER_SNAPSHOTS.name)[-1]
        )
        return [row.label_values[0] for row in latest_part.collect()]

    history = [(name, ago(hours=9 - n), n % 5 * 10) for name in "ab" for n in range(10)]
    assert process_batch(*history) == {"a": (80, 1), "b": (80, 1)}
    assert process_batch(("a", ago(hours=1) + MICROSECOND, 45)) == {
        "a": (125, 2),
        "b": (80, 1),
    }
    assert get_rewritten_series() == ["a"] * 3
    assert process_batch(("b", ago(hours=20), 7), ("a", ago(hours=-3), 41)) == {
        "a": (126, 2),
        "b": (87, 2),
    }
    assert get_rewritten_series().count("a") == 2


@pytest.mark.parametrize("touched", [[], [None, "3"], list(map(str, range(6000)))])
def test_keyed_table_lookup_returns_exactly_the_requested_keys(spark, store, touched):
    table = KeyedTable("t", key="key")
    with store.commit() as commit:
        commit.merge(
            table, spark.range(-1, 9000).selectExpr("string(nullif(id, -1)) as key")
        )
    keys = spark.createDataFrame(list(zip(touched)), "key string")
    assert_rows_equal(table.parts_of(store, keys), zip(touched))
