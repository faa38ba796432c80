"""Access to the server's tables as a consistent set of DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from viewmeter.functions.labels import LABELS
from viewmeter.sources.paths import SharedPath
from viewmeter.sources.recency import stored_between
from viewmeter.sources.schemas import (
    DATE_COLUMNS,
    FACT_TABLES,
    NATIVE_TABLES,
    SCHEMAS,
    SERVER_TABLES,
    SourceError,
    require_columns,
)
from viewmeter.sources.scratch import create_scratch_folder
from viewmeter.sources.store import Store


@cache
def _copy_to_readable_path(
    spark: SparkSession, file: str, version: tuple[int, int]
) -> SharedPath:
    """Copy a file to scratch space once per version, as Spark skips names starting with ``_``."""
    target_path = (
        SharedPath(spark, create_scratch_folder(spark, "table")) / "rows.parquet"
    )
    SharedPath(spark, file).copy_to(target_path)
    return target_path


def _resolve_table_path(spark: SparkSession, folder: str, table: str) -> SharedPath:
    for name in (table, NATIVE_TABLES.get(table, table)):
        path = SharedPath(spark, f"{folder}/{name}.parquet")
        if path.exists():
            if name.startswith("_") and not path.is_folder():
                return _copy_to_readable_path(
                    spark, str(path), (path.modified(), path.size())
                )
            return path
    raise SourceError(f"table {table} is missing from {folder}")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema, failing on a schema mismatch."""
    path = _resolve_table_path(spark, folder, table)
    source_columns = path.parquet_columns()
    column_map = require_columns(table, source_columns)
    date_columns = [name for name in DATE_COLUMNS.values() if name in source_columns]
    fields = [
        f"{source_name} {SCHEMAS[table][name]}"
        for name, source_name in column_map.items()
    ]
    schema = ", ".join([*fields, *(f"{name} date" for name in date_columns)])
    return spark.read.schema(schema).parquet(str(path)).toDF(*column_map, *date_columns)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Rename and cast source columns to match the table's declared schema."""
    column_map = require_columns(table, df.columns)
    dtypes = SCHEMAS[table]
    return df.selectExpr(
        *(f"cast({column_map[c]} as {dtypes[c]}) as {c}" for c in column_map)
    )


def _read_stored_table(store: Store, table: str) -> DataFrame:
    if table not in store:
        raise SourceError(f"table {table} is missing from {store.root}")
    df = store.read(table)
    date_columns = sorted(set(DATE_COLUMNS.values()) & set(df.columns))
    return df.select(*require_columns(table, df.columns), *date_columns)


class Repository:
    """Opens each table lazily and only once, so all downstream queries read the same files."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._lock = Lock()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Repository:
        """Create a repository from ``<folder>/<table>.parquet`` files or a store at ``folder``."""
        if Store.is_at(spark, folder):
            return cls.from_store(Store(spark, folder))
        return cls(lambda table: read_table(spark, folder, table))

    @classmethod
    def from_store(cls, store: Store) -> Repository:
        """Create a repository from a store populated by an extract or incremental loads."""
        return cls(lambda table: _read_stored_table(store, table))

    def __getitem__(self, table: str) -> DataFrame:
        with self._lock:
            if table not in self._tables:
                self._tables[table] = self._open_table(table)
            return self._tables[table]

    def opened(self) -> Repository:
        """Eagerly open all eight server tables to fail fast if any is invalid."""
        for table in SERVER_TABLES:
            self[table]
        return self

    def replacing(self, table: str, df: DataFrame) -> Repository:
        """Return a new repository with ``table`` replaced by ``df``."""
        return Repository(lambda name: df if name == table else self[name])

    @property
    def records_arrivals(self) -> bool:
        """Whether events and requests have ``stored_at``, which jobs use to detect new rows."""
        return all("stored_at" in self[table].columns for table in FACT_TABLES)

    def stored_after(self, table: str, after: datetime) -> DataFrame:
        """Return the rows of a fact table with ``stored_at > after``."""
        return stored_between(self[table], after, None)

    def stored_between(
        self, after: datetime | None, until: datetime | None
    ) -> Repository:
        """Return a new repository with fact tables filtered to ``after < stored_at <= until``."""
        return Repository(
            lambda table: (
                stored_between(self[table], after, until)
                if table in FACT_TABLES
                else self[table]
            )
        )

    def names(self, *labels: str) -> dict[str, DataFrame]:
        """Return the id-to-name lookup table for each event label (all three by default)."""
        return {label: self[f"hist_{label}s"] for label in labels or LABELS}

    @property
    def events(self) -> DataFrame:
        return self["historical_events"]

    @property
    def requests(self) -> DataFrame:
        return self["http_requests"]

    @property
    def users(self) -> DataFrame:
        return self["site_users"]

    @property
    def views(self) -> DataFrame:
        return self["site_views"]

    @property
    def workbooks(self) -> DataFrame:
        return self["site_workbooks"]
