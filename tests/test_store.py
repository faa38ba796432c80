from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.tables import NOW, MICROSECOND
from viewmeter import Store
from viewmeter.sources.store import MergeTable


def pairs(spark, values_sql: str):
    return spark.sql(f"from values {values_sql} as t(key, n)").coalesce(1)


def test_tables_and_watermarks_are_committed_atomically(spark, store):
    with store.commit(time=NOW + MICROSECOND, count=0) as commit:
        commit.replace("t", pairs(spark, "('a', 1)"))
        assert "t" not in Store(spark, store.root)
    reopened = Store(spark, store.root)
    assert reopened.marks == {"time": NOW + MICROSECOND, "count": 0}
    assert reopened.has_reached("count", 0) and not reopened.has_reached("count", 1)
    assert_rows_equal(reopened.read("t"), [("a", 1)])


def test_failed_commit_preserves_last_committed_state(spark, store):
    with store.commit(step=1) as commit:
        commit.replace("t", pairs(spark, "('a', 1)"))
    with pytest.raises(ZeroDivisionError), store.commit(step=2) as commit:
        commit.replace("t", pairs(spark, "('b', 2)"))
        raise ZeroDivisionError
    for reader in (store, Store(spark, store.root)):
        assert reader.marks == {"step": 1}
        assert_rows_equal(reader.read("t"), [("a", 1)])


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    with store.commit(step=1):
        pass
    with pytest.raises(FileExistsError), concurrent_writer.commit(step=2):
        pass


def test_overwrites_only_partitions_present_in_input(spark, store):
    for values_sql in ("('a', 1), ('b/=*', 2)", "('b/=*', 3), ('c', 4)"):
        with store.commit() as commit:
            commit.replace_partitions("t", pairs(spark, values_sql), "key")
    assert_rows_equal(store.read("t"), [("a", 1), ("b/=*", 3), ("c", 4)])


def test_merge_compacts_parts_and_preserves_totals(spark, store, settings):
    settings({"spark.viewmeter.store.fanIn": "2"})
    totals_table = MergeTable(
        "t", lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    part_counts = []
    for step in range(7):
        with Store(spark, store.root).commit() as commit:
            assert (
                commit.merge(
                    totals_table, pairs(spark, f"('all', 1L), ('{step}', 1L)")
                ).count()
                == 2
            )
        part_counts.append(len(commit.store.folders("t")))
    assert part_counts == [1, 2, 2, 3, 2, 3, 3]
    assert_rows_equal(
        commit.store.read(totals_table),
        [("all", 7), *((str(step), 1) for step in range(7))],
    )


def test_writer_deletes_only_its_own_files_after_grace_period(spark, store):
    def overwrite_table(writer: Store) -> Path:
        with writer.commit() as commit:
            commit.replace("t", pairs(spark, "('a', 1)"))
        return Path(writer.folders("t")[0])

    previous_run_dirs = [overwrite_table(store), overwrite_table(store)]
    no_grace_store = Store(spark, store.root, grace=timedelta(0))
    replaced_dir = overwrite_table(no_grace_store)
    current_dir = overwrite_table(no_grace_store)
    assert current_dir.exists() and not replaced_dir.exists()
    assert no_grace_store.unused_folders() == [str(path) for path in previous_run_dirs]
