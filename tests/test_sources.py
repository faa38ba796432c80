from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.tables import to_arrow_table, repository
from viewmeter.plans.hits import view_hits_total
from viewmeter.sources.paths import SharedPath
from viewmeter.sources.repository import read_table
from viewmeter.sources.schemas import SourceError
from viewmeter.sources.scratch import release_materialized, materialize, get_shared_root


def test_missing_table_or_column_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="hist_views is missing"):
        read_table(spark, str(tmp_path), "hist_views")
    pq.write_table(
        to_arrow_table("hist_views", [{}]).drop(["name"]),
        tmp_path / "hist_views.parquet",
    )
    with pytest.raises(SourceError, match="lacks the columns name"):
        read_table(spark, str(tmp_path), "hist_views")


def test_reads_partitioned_table(spark, tmp_path):
    views_df = repository(spark)["hist_views"].selectExpr("*", "0 as unrelated")
    views_df.write.partitionBy("name").parquet(str(tmp_path / "hist_views.parquet"))
    assert_rows_equal(read_table(spark, str(tmp_path), "hist_views"), [(1, "Map")])


def test_materialize_truncates_lineage_using_shared_directory(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_shared_root(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_only_materialized_dataframes_can_be_released(spark, awkward):
    df = materialize(spark.range(3))
    materialized_path = SharedPath(spark, df.inputFiles()[0])
    release_materialized(df)
    assert not materialized_path.exists()
    with pytest.raises(KeyError):
        release_materialized(read_table(spark, awkward, "hist_views"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
