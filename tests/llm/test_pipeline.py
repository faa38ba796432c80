import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import random_words, with_colliding_columns
from viewmeter.llm.work import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a test corpus and benchmark, and return their directory and the expected clean texts.

    Documents 0 to 11 are valid. Each id from 20 onward covers one drop reason or edge case.
    """
    rng = random.Random(0)
    sf_dir = tmp_path_factory.mktemp("planted")
    clean_texts = [" ".join(random_words(rng, 100)) for _ in range(12)]
    question, long_text, null_id_text = (
        " ".join(random_words(rng, length)) for length in (12, 50_000, 20)
    )
    texts = {n: f"{text}\nAll rights reserved" for n, text in enumerate(clean_texts)}
    texts |= {
        20: None,
        21: "",
        22: "1 2 3",
        23: "ALL RIGHTS RESERVED",
        24: clean_texts[0],
    }
    texts |= {
        25: f"{clean_texts[1]} and more",
        26: f"Answer this: {question}",
        27: long_text,
        None: null_id_text,
    }
    rows = [
        (n, text, "en", "ab"[(n or 0) % 2], len(text or ""))
        for n, text in texts.items()
    ]
    rows += [
        rows[2],
        (28, "w1 w2 w3", None, None, None),
        (29, "Этот язык не учили", None, "a", 18),
    ]
    with_colliding_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "kept_text"
    ).write.parquet(str(sf_dir / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark.write.parquet(str(sf_dir / "benchmark.parquet"))
    return str(sf_dir), clean_texts


def test_each_stage_drops_exactly_the_expected_documents(spark, planted):
    sf_dir, clean_texts = planted
    docs, dropped_by_stage = spark.read.parquet(f"{sf_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_rows, docs = docs.collect(), stored(
            stage(spark, with_colliding_columns(docs), sf_dir)
        )
        assert docs.columns == corpus_pipeline.COLUMNS
        dropped = Counter(row.doc_id for row in input_rows) - Counter(
            row.doc_id for row in docs.collect()
        )
        dropped_by_stage[name] = sorted(dropped.elements())
    assert dropped_by_stage == {
        "language_id": [20, 21, 22, 29],
        "line_dedup": [23],
        "jaccard_join": [2, 24, 25],
        "decontamination": [26],
    }
    output_rows = docs.filter("doc_id < 12").orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in output_rows] == [
        (text, len(text)) for text in clean_texts
    ]


def test_end_to_end_run_mixes_retained_documents(spark, planted):
    copies = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, planted[0]).collect()
    )
    assert set(copies) == {*range(12), 27, 28, None}
    assert (
        all(copies[doc_id] == 2 for doc_id in (0, 2, 4, 28, None))
        and max(copies.values()) == 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, planted, name, stage):
    rows = [(None,) * 5, (1, "", None, None, 0), (2, "a", None, None, 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert stage(spark, docs.limit(0), planted[0]).collect() == []
    expected_ids = {2} if name in ("language_id", "mixing") else {None, 1, 2}
    assert {
        row.doc_id for row in stage(spark, docs, planted[0]).collect()
    } == expected_ids
