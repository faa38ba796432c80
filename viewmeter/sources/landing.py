"""Streaming file sources for landing folders, and replay of stored tables as streams."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmeter.sources.paths import SharedPath
from viewmeter.sources.schemas import get_schema_ddl
from viewmeter.sources.scratch import create_scratch_folder


def read_stream(
    spark: SparkSession,
    landing_path: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_path`` using the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_path)


def build_range_predicates(
    df: DataFrame, order_col: Column, num_ranges: int
) -> list[Column]:
    """Build predicates that split the integer ``order_col`` into disjoint, exhaustive ranges."""
    first, last = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [
        first + (last - first + 1) * i // num_ranges for i in range(num_ranges + 1)
    ]
    return [order_col.between(low, high - 1) for low, high in pairwise(boundaries)]


class Replay:
    """Replays a stored table as a stream, in batches ordered by ``order_col``.

    Used to backfill a streaming job or to test it before deployment.
    """

    def __init__(self, df: DataFrame, table: str, order_col: Column, num_batches: int):
        spark = df.sparkSession
        self._folder = SharedPath(
            spark, create_scratch_folder(spark, f"replay-{table}")
        )
        self._landing = self._folder.new_session_folder("landing")
        predicates = build_range_predicates(df, order_col, num_batches)
        batched_df = df.withColumn(
            "delivery", F.array_position(F.array(*predicates), True) - 1
        )
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        self.stream = read_stream(spark, str(self._landing), table)

    def deliver(self, batch_index: int) -> None:
        """Move one batch's files into the landing folder with a single rename."""
        staging_path = self._folder / f"waiting/delivery={batch_index}"
        if not staging_path.exists():
            empty_df = self.stream.sparkSession.read.schema(
                self.stream.schema
            ).parquet()
            empty_df.write.parquet(str(staging_path))
        staging_path.move_to(self._landing / str(batch_index))

    def close(self) -> None:
        """Delete this replay's temporary copy of the table."""
        self._folder.remove()
