"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viewmeter.sources.paths import SharedPath
from viewmeter.sources.store import Store

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all nodes share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewmeter-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the Spark application exits."""
    return str(SharedPath(spark, get_shared_root(spark)).new_session_folder(prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, truncating its lineage.

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`; they must not be read again."""
    for df in dfs:
        SharedPath(df.sparkSession, _MATERIALIZED_FOLDERS.pop(df)).remove()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` wrapper whose tables are deleted when the context exits."""
    materialized_dfs = []

    def materialize_temporary(df: DataFrame) -> DataFrame:
        materialized_dfs.append(temp_df := materialize(df))
        return temp_df

    try:
        yield materialize_temporary
    finally:
        release_materialized(*materialized_dfs)


def open_output_store(spark: SparkSession, output_path: str | None = None) -> Store:
    """Open the store at ``output_path``, or create one in scratch space if no path is given."""
    return Store(spark, output_path or create_scratch_folder(spark, "store"))
