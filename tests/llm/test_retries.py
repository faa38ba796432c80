"""Test that retrying partially completed tasks does not affect results."""

import random

import pytest
from pyspark import TaskContext

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, apply_random_edits, random_words
from viewmeter.llm.jaccard_join import near_duplicate_groups
from viewmeter.llm.substring_dedup import remove_repeated_spans
from viewmeter.llm.warc import restore_pages, write_warc


@pytest.fixture
def docs(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(0)
    passage = random_words(rng, 120)
    return documents(
        spark, [" ".join(apply_random_edits(rng, passage, n % 5)) for n in range(60)]
    )


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("operator", [remove_repeated_spans, near_duplicate_groups])
def test_dedup_result_is_unchanged_by_task_retry(docs, operator):
    assert_rows_equal(operator(inject_task_failure(docs)), operator(docs).collect())


def test_pages_are_archived_exactly_once_after_task_retry(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html")
    folder = str(tmp_path / "archives")
    write_warc(inject_task_failure(pages), folder, archive_bytes=1000)
    assert_rows_equal(
        restore_pages(spark, folder).select(pages.columns), pages.collect()
    )
