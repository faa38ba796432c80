"""The command line: ``python -m viewmeter COMMAND``."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import islice
from pathlib import Path

from pyspark.sql import SparkSession

from viewmeter.jobs import copies, snapshot
from viewmeter.jobs.arrivals import DEFAULT_OVERLAP
from viewmeter.jobs.custom import export_statements
from viewmeter.jobs.exporter import Exporter, RunLog, generate_poll_times
from viewmeter.jobs.recount import RecountExporter
from viewmeter.operators.statements import StatementMetric
from viewmeter.plans.catalog import REPORTS
from viewmeter.session import build_session
from viewmeter.settings import Settings, load_settings
from viewmeter.sources.database import Database
from viewmeter.sources.landing import read_stream
from viewmeter.sources.repository import Repository
from viewmeter.sources.schemas import SourceError
from viewmeter.sources.store import Store, list_published_files
from viewmeter.streaming.exporter import start_exporter


class Commands:
    """One method per command; the first line of its docstring is its help text."""

    def __init__(
        self, spark: SparkSession, settings: Settings, options: argparse.Namespace
    ):
        self.spark = spark
        self.settings = settings
        self.options = options

    def _source(self) -> Repository:
        if self.options.source is None:
            return Database(self.spark, self.settings.database).repository()
        return Repository.from_folder(self.spark, self.options.source)

    def _output(self) -> Store:
        return Store(self.spark, self.options.output)

    def _interval(self) -> float:
        given = self.options.interval
        return self.settings.scrape_interval_seconds if given is None else given

    def poll(self) -> None:
        """Compute all seven metric families once; keep them as a snapshot and as text."""
        store = self._output()
        samples = snapshot.take_snapshot(self._source(), store, self.options.as_of)
        with store.commit() as commit:
            snapshot.write_text(commit, samples, self.settings.metric_prefix)

    def watch(self) -> None:
        """Keep the seven families, and any metrics of your own, current by polling."""
        log = RunLog(Store(self.spark, self.options.log)) if self.options.log else None
        recount = self.options.recount or not self._source().records_arrivals
        exporter = (RecountExporter if recount else Exporter)(
            self._source,
            self._output(),
            log,
            self.settings.metric_prefix,
            statements=(
                _read_metrics(self.options.statements)
                if self.options.statements
                else ()
            ),
            overlap=self.options.overlap,
        )
        times = islice(generate_poll_times(self.options.lag), self.options.polls)
        exporter.run(self._interval(), times)

    def stream(self) -> None:
        """Keep the seven families current from files of events and requests as they land."""
        start_exporter(
            read_stream(self.spark, self.options.events, "historical_events"),
            read_stream(self.spark, self.options.requests, "http_requests"),
            self._source(),
            self._output(),
            interval_seconds=None if self.options.once else self._interval(),
            text_prefix=self.settings.metric_prefix,
        ).awaitTermination()

    def statements(self) -> None:
        """Publish, once, the metrics that a TOML file defines by SQL statements."""
        metrics = _read_metrics(self.options.metrics)
        export_statements(
            self._source(), metrics, self._output(), self.settings.metric_prefix
        )

    def text(self) -> None:
        """List the files of the latest text export, in the order in which to serve them."""
        print(*snapshot.list_text_files(self._output()), sep="\n")

    def extract(self) -> None:
        """Copy the eight tables out of the database and reconcile the copy."""
        copy = copies.extract(
            Database(self.spark, self.settings.database), self._output()
        )
        copies.fingerprints(copy).show(truncate=False)

    def load(self) -> None:
        """Add newly stored events and requests to a copy kept by day."""
        source, store = self._source(), self._output()
        copies.refresh_dimensions(source, store)
        copies.load_increment(source, store, self.options.until, self.options.overlap)

    def report(self) -> None:
        """Run one report; show its first rows, or write all of them to a new folder."""
        result = REPORTS[self.options.name](self.spark, self.options.source)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)


def _read_metrics(path: Path) -> list[StatementMetric]:
    defined = tomllib.loads(path.read_text(encoding="utf-8"))
    try:
        return [StatementMetric(name, **fields) for name, fields in defined.items()]
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from None


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_doc_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _utc(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmeter", description="Usage metrics of a BI server."
    )
    parser.add_argument("--settings", type=Path, help="a TOML or YAML file of settings")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def command(method, source: bool = True) -> argparse.ArgumentParser:
        added = subparsers.add_parser(method.__name__, help=_get_doc_summary(method))
        added.add_argument(
            "--output", required=True, help="the folder of this job's store"
        )
        if source:
            added.add_argument(
                "--source", help="a folder of tables (default: the database)"
            )
        return added

    command(Commands.poll).add_argument(
        "--as-of", type=_utc, help="poll as at this UTC time"
    )

    watch = command(Commands.watch)
    stream = command(Commands.stream)
    for repeating in (watch, stream):
        repeating.add_argument("--interval", type=float, help="seconds between updates")
    watch.add_argument("--polls", type=int, help="stop after this many polls")
    watch.add_argument(
        "--lag", type=_seconds, default="0", help="seconds to stay behind the clock"
    )
    watch.add_argument("--log", help="the folder of a run log")
    watch.add_argument(
        "--statements", type=Path, help="a TOML file of metrics to poll as well"
    )
    watch.add_argument(
        "--recount",
        action="store_true",
        help="count all rows at each poll, even with stored_at",
    )
    stream.add_argument("--events", required=True, help="the landing folder of events")
    stream.add_argument(
        "--requests", required=True, help="the landing folder of requests"
    )
    stream.add_argument(
        "--once", action="store_true", help="take in what has landed, then stop"
    )

    command(Commands.statements).add_argument("metrics", type=Path)
    command(Commands.text, source=False)
    command(Commands.extract, source=False)
    load = command(Commands.load)
    load.add_argument("--until", type=_utc, help="load up to this UTC time")
    for marking in (watch, load):
        marking.add_argument(
            "--overlap",
            type=_seconds,
            default=DEFAULT_OVERLAP,
            help="seconds to look back",
        )

    report = subparsers.add_parser("report", help=_get_doc_summary(Commands.report))
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument("--source", required=True, help="a folder of tables")
    report.add_argument("--output", help="a folder that does not exist yet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:30}{_get_doc_summary(report)}")
        return 0
    # On a mounted file system, finding the export needs no Spark.
    if options.command == "text" and (
        files := list_published_files(options.output, snapshot.TEXT)
    ):
        print(*files, sep="\n")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewmeter").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings)
        spark = SparkSession.getActiveSession() or build_session()
        getattr(Commands(spark, settings, options), options.command)()
    except (SourceError, ValueError, OSError) as error:
        print(f"viewmeter: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
