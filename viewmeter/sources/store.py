"""Transactional storage for a job's output tables and watermarks, which are committed atomically.

Spark writes every change to a new folder, ``<root>/<table>/write=<id>``. A small JSON manifest,
``<root>/commits/<n>.json``, then lists the folders that make up each table. Changes become visible
only when the manifest is published, so a failed job leaves the last committed state intact and a
watermark never advances past its data. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewmeter.sources.paths import SharedPath

Watermark = datetime | int | None

_ROWS_PER_SORTED_GROUP = 4096


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table, updated by appending partial results that ``fold`` combines per key.

    Each update writes only its own rows, and the parts are merged at read time. To limit their
    number, every eight parts of similar age (``spark.viewmeter.store.fanIn``) are compacted
    into one.

    Parts are partitioned by the ``partition_by`` column. If the SQL expression ``slot`` is set,
    rows are sorted by it and written in small row groups to enable data skipping.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    slot: str | None = None
    partition_by: str | None = None


def _as_merge_table(table: str | MergeTable) -> MergeTable:
    return MergeTable(table) if isinstance(table, str) else table


def _count_parts_to_compact(merge_count: int, fan_in: int) -> int:
    """Return how many of the newest parts to compact after ``merge_count`` merges.

    Compaction is tiered: it includes one more tier for each power of ``fan_in`` that divides
    ``merge_count``. A result of 1 means that no compaction is due.
    """
    if merge_count == 0 or merge_count % fan_in:
        return 1
    return fan_in - 1 + _count_parts_to_compact(merge_count // fan_in, fan_in)


class Store:
    """The latest committed state under ``root``; a missing folder is treated as an empty store.

    Files that this instance wrote and later replaced are deleted after the ``grace`` period, so
    in-flight reads can finish. No other files are ever deleted; see :meth:`unused_folders`.
    """

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = timedelta(hours=1)
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._grace = grace.total_seconds()
        self._own_last_used: dict[str, float | None] = {}
        commits = self._path("commits").children()
        manifest = (
            json.loads(self._path(f"commits/{commits[-1]}").read_text())
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, Watermark] = {
            name: datetime.fromisoformat(value) if isinstance(value, str) else value
            for name, value in manifest.get("marks", {}).items()
        }

    @staticmethod
    def is_at(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed under ``root``."""
        return SharedPath(spark, f"{root}/commits").exists()

    def __contains__(self, table: str | MergeTable) -> bool:
        return _as_merge_table(table).name in self._tables

    def has_reached(self, watermark_name: str, value: Watermark) -> bool:
        """Return whether the committed watermark has reached ``value``, so reruns can skip work."""
        watermark = self.marks.get(watermark_name)
        return watermark is not None and (value is None or value <= watermark)

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")

    def _parts(self, table: str) -> list[str]:
        return self._tables[table]["parts"] if table in self else []

    def _read(
        self,
        table: str | MergeTable,
        tables: dict[str, dict],
        slot_filter: str | None = None,
    ) -> DataFrame:
        name = _as_merge_table(table).name
        if name not in tables:
            raise KeyError(f"{self.root} holds no table {name}")
        entry = tables[name]
        reader = self.spark.read.schema(entry["schema"]).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*(f"{self.root}/{part}" for part in entry["parts"]))
        df = (df.filter(slot_filter) if slot_filter else df).selectExpr(
            *entry["columns"]
        )
        return _as_merge_table(table).fold(df) if len(entry["parts"]) > 1 else df

    def read(
        self, table: str | MergeTable, slot_filter: str | None = None
    ) -> DataFrame:
        """Read a table. Pass a :class:`MergeTable` for merged rows, or its name for unmerged rows.

        ``slot_filter`` is a SQL predicate on the ``slot`` column, for tables sorted by slot.
        """
        return self._read(table, self._tables, slot_filter)

    def folders(self, table: str) -> list[str]:
        """Return the folders containing a table's data files, for external readers."""
        return [f"{self.root}/{part}" for part in self._parts(table)]

    def _used_writes(self) -> set[str]:
        return {
            _get_write_dir(part)
            for table in self._tables
            for part in self._parts(table)
        }

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for manual cleanup between runs."""
        write_dirs = {
            f"{table}/{name}"
            for table in self._tables
            for name in self._path(table).children()
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(write_dirs - self._used_writes())
        ]

    @contextmanager
    def commit(self, **marks: Watermark) -> Iterator[Commit]:
        """Stage writes and commit them with the given watermarks if the block succeeds."""
        commit = Commit(self, marks)
        yield commit
        state = {
            "version": self.version + 1,
            "marks": self.marks | commit.marks,
            "tables": self._tables | commit.tables,
        }
        manifest_path = f"commits/{state['version']:012d}.json"
        self._path(manifest_path).publish_text(
            json.dumps(state, indent=1, default=datetime.isoformat)
        )
        self.version, self.marks, self._tables = (
            state["version"],
            state["marks"],
            state["tables"],
        )
        self._own_last_used[manifest_path] = None
        self._remove_own_leftovers(in_use=self._used_writes() | {manifest_path})

    def _new_folder(self, table: str) -> str:
        folder = f"{table}/write=v{self.version + 1}-{uuid4().hex[:12]}"
        self._own_last_used[folder] = None
        return folder

    def _remove_own_leftovers(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for path in self._own_last_used.keys() - in_use:
            last_used = self._own_last_used[path] = self._own_last_used[path] or now
            if now - last_used >= self._grace:
                self._path(path).remove()
                del self._own_last_used[path]


class Commit:
    """Pending changes to a :class:`Store`.

    Changes are not visible in the store until the commit is published. Each write returns a
    DataFrame backed by the written files, so downstream steps avoid recomputation.
    """

    def __init__(self, store: Store, marks: dict[str, Watermark]):
        self.store = store
        self.version = store.version + 1
        self.marks = marks
        self.tables: dict[str, dict] = {}

    def read(
        self, table: str | MergeTable, slot_filter: str | None = None
    ) -> DataFrame:
        """Read a table, including this commit's pending changes."""
        return self.store._read(table, self.store._tables | self.tables, slot_filter)

    def advance(self, watermark_name: str, value: Watermark) -> Watermark:
        """Advance a watermark to the greater of ``value`` and its committed value; return it."""
        candidates = [
            x for x in (self.store.marks.get(watermark_name), value) if x is not None
        ]
        self.marks[watermark_name] = max(candidates, default=None)
        return self.marks[watermark_name]

    def replace(self, table: str | MergeTable, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(_as_merge_table(table), df, keep=[])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self.merge(MergeTable(table), df)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        written_df = self.replace(MergeTable(table, partition_by=partition_by), df)
        parts = self.tables[table]["parts"]
        overwritten = {_get_partition(part) for part in parts}
        parts.extend(
            part
            for part in self.store._parts(table)
            if _get_partition(part) not in overwritten
        )
        return written_df

    def merge(self, table: MergeTable, df: DataFrame) -> DataFrame:
        """Merge ``df``, which must have one row per key, into the table."""
        entry = (self.store._tables | self.tables).get(table.name, {"parts": []})
        parts, merge_count = entry["parts"], entry.get("merges", 0)
        fan_in = max(
            2, int(self.store.spark.conf.get("spark.viewmeter.store.fanIn", "8"))
        )
        if (
            num_to_compact := _count_parts_to_compact(merge_count, fan_in)
        ) > 1 and not entry.get("folded"):
            dirs_to_compact = list(dict.fromkeys(map(_get_write_dir, parts)))[
                -num_to_compact:
            ]
            older_parts = [
                part for part in parts if _get_write_dir(part) not in dirs_to_compact
            ]
            compacted_df = self.store._read(
                table, {table.name: entry | {"parts": parts[len(older_parts) :]}}
            )
            self._write(table, compacted_df, keep=older_parts)
            parts = self.tables[table.name]["parts"]
        written_df = self._write(table, df, keep=parts)
        # An empty write to a partitioned table adds no parts, so there is nothing new to compact.
        has_new_parts = len(self.tables[table.name]["parts"]) > len(parts)
        self.tables[table.name] |= {
            "merges": merge_count + has_new_parts,
            "folded": not has_new_parts,
        }
        return written_df

    def replace_text(self, table: str, lines_df: DataFrame) -> None:
        """Overwrite the table with a single-column DataFrame, written as UTF-8 text files."""
        folder = self.store._new_folder(table)
        lines_df.write.text(f"{self.store.root}/{folder}", lineSep="\n")
        self.tables[table] = {"parts": [folder]}

    def _write(self, table: MergeTable, df: DataFrame, keep: list[str]) -> DataFrame:
        store = self.store
        columns = df.columns
        options = {}
        if table.slot:
            df = df.selectExpr("*", f"{table.slot} as slot")
            df = df.hint("rebalance", "slot").sortWithinPartitions("slot")
            options = {"parquet.block.row.count.limit": _ROWS_PER_SORTED_GROUP}
        folder = store._new_folder(table.name)
        writer = df.write.options(**options)
        writer.parquet(f"{store.root}/{folder}", partitionBy=table.partition_by)
        parts = [folder]
        if table.partition_by:
            parts = [f"{folder}/{name}" for name in store._path(folder).children()]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        entry = {"schema": schema, "columns": columns}
        self.tables[table.name] = entry | {"parts": keep + parts}
        return store._read(table, {table.name: entry | {"parts": [folder]}})


def _get_write_dir(part: str) -> str:
    return "/".join(part.split("/")[:2])


def _get_partition(part: str) -> str:
    return part.rpartition("/")[2]


def list_published_files(root: str | Path, table: str) -> list[Path]:
    """List a table's committed files in order, without Spark. Requires a mounted file system."""
    latest_manifest = max(Path(root, "commits").glob("[0-9]*.json"), default=None)
    tables = (
        json.loads(latest_manifest.read_text())["tables"] if latest_manifest else {}
    )
    parts = tables.get(table, {}).get("parts", [])
    return [file for part in parts for file in sorted(Path(root, part).glob("[!._]*"))]
