"""Test the full-table queries against their reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from viewmeter.llm import queries, queries_sql

TABLES = ("documents", "benchmark", "embeddings", "pages", "labels")
STATEMENTS = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.line_dedup: queries_sql.LINE_DEDUP,
}
QUERIES_WITHOUT_SQL = (
    queries.personal_data,
    queries.language_id,
    queries.source_mix,
    queries.warc_round_trip,
    queries.document_quality,
)


@pytest.fixture(scope="module")
def no_rows(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    for table in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(query(spark, folder), folder, STATEMENTS[query])


@pytest.mark.parametrize("query", [*STATEMENTS, *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_empty_result(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
