"""Skew handling must distribute hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from viewmeter.operators.ordering import with_row_number, apply_offset, with_lag
from viewmeter.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    ensure_size_stats,
    salted_join,
    with_group_aggregates,
)
from viewmeter.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed rows (1/3 with one hot key, 1/3 with a null key) with tied times and some null values."""
    return spark.range(3000).selectExpr(
        "id",
        "case id % 3 when 0 then 'hot' when 1 then null else string(id % 200) end as key",
        "id % 2 as time",
        "nullif(id % 7, 0) as value",
    )


@pytest.fixture
def table(spark):
    return spark.sql(
        "from values ('hot', 1), ('hot', 2), (null, 3), ('5', 4) as t(key, n)"
    )


def test_detects_only_keys_above_skew_thresholds(rows, settings):
    hot_keys = find_hot_keys(rows, "key")
    assert_rows_equal(
        rows.filter(hot_keys.matches).select("key").distinct(), [("hot",), (None,)]
    )
    settings({"spark.viewmeter.skew.minKeyRows": "500"})
    assert set(find_hot_keys(rows, "key").hashes) == set(hot_keys.hashes)
    settings({"spark.viewmeter.skew.minInputBytes": str(1 << 30)})
    assert not find_hot_keys(rows, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, how):
    salted_df = salted_join(rows, table, find_hot_keys(rows, "key"), "id", how)
    assert_rows_equal(salted_df, rows.join(table, "key", how).collect())


def test_salted_join_balances_partitions(rows, table, settings):
    settings({"spark.sql.adaptive.enabled": "false"})

    def get_max_partition_share(hot_keys) -> float:
        joined_df = salted_join(rows, table, hot_keys, "id", "left")
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert get_max_partition_share(HotKeys("key")) > 0.45
    assert get_max_partition_share(find_hot_keys(rows, "key")) < 0.25


def test_lookup_table_is_broadcast_only_if_known_to_be_small(spark, rows, settings):
    def is_broadcast(lookup_df) -> bool:
        joined_df = lookup_join(materialize(rows), lookup_df, "time", "id", "left")
        return (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().sparkPlan().toString()
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "5000"})
    small_df, large_df = (
        spark.range(50_000).selectExpr(f"id % {n} as time").distinct()
        for n in (2, 9999)
    )
    assert is_broadcast(ensure_size_stats(small_df))
    assert not is_broadcast(small_df) and not is_broadcast(ensure_size_stats(large_df))


def test_salted_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, table, HotKeys("key"), "id", "full")


def test_group_aggregates_match_window_aggregates(rows):
    keyed_df = rows.filter("key is not null")
    result_df = with_group_aggregates(
        keyed_df, "key", "id", F.sum("value").alias("total")
    )
    expected_df = keyed_df.select("id", F.sum("value").over(Window.partitionBy("key")))
    assert_rows_equal(result_df.select("id", "total"), expected_df.collect())


def test_lag_is_correct_across_partition_boundaries(rows):
    expected_lag = F.lag("value").over(Window.partitionBy("key").orderBy("time", "id"))
    result_df = with_lag(rows, "key", ["time", "id"], "value", "before")
    assert len(result_df.inputFiles()) > 2
    assert_rows_equal(result_df, rows.select("*", expected_lag).collect())


def test_row_numbers_and_offsets_are_global_across_partitions(rows):
    order_by = ["key", "time", "id"]
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(rows.orderBy(*order_by).collect(), 1)
    ]
    numbered_df = with_row_number(rows, order_by, "position")
    assert len(numbered_df.inputFiles()) > 2
    assert_rows_equal(numbered_df, expected)
    assert_rows_equal(apply_offset(rows, order_by, 2990), expected[2990:])
    assert_rows_equal(apply_offset(rows.filter("false"), order_by, 0), [])
