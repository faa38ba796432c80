import random

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import documents, random_words
from viewmeter.llm.jaccard_join import drop_near_duplicates
from viewmeter.llm.work import stored

PARTITIONS_PER_CORE = 5


@pytest.fixture
def cores(spark, settings):
    """Configure several shuffle partitions per core and return the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    settings(
        {
            "spark.sql.shuffle.partitions": PARTITIONS_PER_CORE * num_cores,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return num_cores


def test_small_table_is_stored_in_one_file_per_core_without_data_loss(spark, cores):
    df = stored(
        spark.range(10_000).selectExpr("id % 5000 as key").groupBy("key").count()
    )
    assert sorted(map(tuple, df.collect())) == [(key, 2) for key in range(5000)]
    assert len(df.inputFiles()) == cores


def test_large_input_keeps_one_task_per_partition(spark, cores):
    num_partitions = PARTITIONS_PER_CORE * cores
    df = stored(
        spark.range(num_partitions << 20).selectExpr("id % 5000 as key").distinct()
    )
    assert len(df.inputFiles()) == num_partitions


def test_near_duplicate_removal_writes_at_most_one_file_per_core(
    spark, cores, tmp_path, monkeypatch
):
    rng = random.Random(0)
    path = str(tmp_path / "documents")
    passages = [random_words(rng, 60) for _ in range(3)]
    documents(
        spark, [" ".join([*passages[n % 3], f"end{n}"]) for n in range(300)]
    ).write.save(path)
    original_write = DataFrameWriter.parquet
    file_counts = []

    def write_and_count_files(writer, folder):
        original_write(writer, folder)
        file_counts.append(
            len(spark.read.format("binaryFile").load(folder).inputFiles())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    deduplicated = drop_near_duplicates(spark.read.load(path)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 1, 2]
    assert max(file_counts) <= cores
