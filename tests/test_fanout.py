"""Join keys skewed only by their fan-out, tested with the query plans used for large tables."""

import pytest

from tests.compare import assert_rows_equal
from tests.probes import largest_task_share
from viewmeter import Repository
from viewmeter.operators.content import enrich_requests, get_sheet_labels
from viewmeter.operators.fanout import fanout_join
from viewmeter.operators.loads import Observations

pytestmark = pytest.mark.usefixtures("as_if_large")


def shared(df, column: str, every: int):
    skewed_expr = f"if(id % {every} = 0, 'shared', {column}) as {column}"
    return df.selectExpr(
        *(skewed_expr if name == column else name for name in df.columns)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_matches_regular_join(spark, how):
    key_cases = "case when id < 3 then 'wide' when id < 60 then 'square' when id < 500 then 'unmatched'"
    left_df = spark.range(1100).selectExpr(
        "id", f"{key_cases} when id < 600 then string(id) end as key"
    )
    # Identical rows for a key all land in one grid column, leaving the other grid columns empty.
    right_df = spark.range(560).selectExpr(
        "case when id < 10 then 'square' when id < 200 then 'wide' when id > 210 then string(id)"
        " end as key",
        "greatest(id, 10) as n",
    )
    joined_df = fanout_join(
        left_df, right_df, "key", "id", how, left_df.selectExpr("key", "1L as rows")
    )
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize("column", ["vizql_session", "currentsheet"])
def test_skewed_session_or_view_url_is_balanced_across_tasks(
    spark, data_dir, settings, column
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        }
    )
    tables = Repository.from_folder(spark, str(data_dir / "sf0.01"))
    requests_df = shared(tables.requests, column, every=30)
    views_df = (
        shared(tables.views, "view_url", every=2)
        if column == "currentsheet"
        else tables.views
    )
    enriched_df = enrich_requests(requests_df, tables.users, views_df, tables.workbooks)
    assert enriched_df.filter(f"{column} = 'shared'").count() > enriched_df.count() / 2
    assert largest_task_share(enriched_df) < 0.15
    observations = Observations(
        requests_df, tables.users, get_sheet_labels(views_df, tables.workbooks)
    )
    assert largest_task_share(observations.rows()) < 0.15
