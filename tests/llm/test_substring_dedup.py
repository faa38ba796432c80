import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    sort_rows,
    documents,
    apply_random_edits,
    random_words,
    with_colliding_columns,
)
from viewmeter.llm import substring_dedup
from viewmeter.llm.substring_dedup import (
    remove_spans,
    find_junctions,
    remove_repeated_spans,
)


def brute_force(ids, texts, k):
    tokenized = [(text or "").encode().split() for text in texts]
    min_doc_ids = {}
    for doc_id, words in zip(ids, tokenized):
        for pos in range(len(words) - k + 1 if doc_id is not None else 0):
            ngram = tuple(words[pos : pos + k])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in zip(ids, tokenized):
        removed = set()
        for pos in range(len(words) - k + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[pos : pos + k])] < doc_id:
                removed.update(range(pos, pos + k))
        yield doc_id, len(words), len(removed), [
            w for pos, w in enumerate(words) if pos not in removed
        ]


def normalize_results(rows):
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text.encode().split()) for r in rows
    )


@pytest.mark.parametrize(("k", "vocabulary"), [(13, 5000), (6, 4)])
def test_branching_repeats_match_brute_force(
    spark_as_if_large, monkeypatch, k, vocabulary
):
    monkeypatch.setattr(substring_dedup, "_EDGES_AT_ONCE", 50)
    rng = random.Random(k)
    passages = [random_words(rng, 60, vocabulary) for _ in range(3)]
    variants = [apply_random_edits(rng, rng.choice(passages), n % 4) for n in range(90)]
    texts = [
        " ".join(random_words(rng, rng.randrange(30), vocabulary) + variant)
        for variant in variants
    ]
    texts += [" ".join(random_words(rng, n, vocabulary)) for n in range(30)] + [
        "a b " * 40,
        "b a " * 30,
    ]
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(texts))
    docs = documents(spark_as_if_large, texts, ids)
    result = remove_repeated_spans(docs, k, bucket_bytes=10_000).collect()
    assert normalize_results(result) == sort_rows(brute_force(ids, texts, k))


def test_edge_arrays_are_partitioned_into_thousands_of_buckets_in_one_shuffle(
    spark, settings, monkeypatch
):
    plans = []
    original_stored = substring_dedup.stored

    def record_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(substring_dedup, "stored", record_plan_and_store)
    monkeypatch.setattr(substring_dedup, "_EDGES_AT_ONCE", 0)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(2)
    passage = random_words(rng, 40)
    texts = [" ".join(apply_random_edits(rng, passage, n % 2)) for n in range(24)]
    ids = range(24, 0, -1)
    assert sum(map(len, texts)) > 5000
    result = remove_repeated_spans(
        documents(spark, texts, ids), 5, bucket_bytes=1
    ).collect()
    assert normalize_results(result) == sort_rows(brute_force(ids, texts, 5))
    assert plans[0].count("Exchange") == 1 and "hash#" in plans[0]


def test_path_is_split_only_where_a_walk_enters_or_exits(spark):
    full_walk = [(2, pos + 7, 1, pos) for pos in range(100)]
    partial_walk = [(3, pos - 40, 1, pos) for pos in range(40, 60)]
    steps = spark.createDataFrame(
        full_walk + partial_walk, "doc long, at long, source long, source_at long"
    )
    assert_rows_equal(find_junctions(steps), [(1, 0), (1, 40), (1, 60), (1, 100)])


def test_span_is_not_removed_on_digest_mismatch():
    assert remove_spans(b" a b c ", [(0, 3, bytes(16))]) == (3, 0, b" a b c ")


def test_preserves_whitespace_around_removed_span(spark):
    docs = documents(spark, [" a b c\n", "Title\n\nsee a\tb  c and\tmore"])
    result = remove_repeated_spans(docs, k=3).select("doc_id", "kept_text")
    assert_rows_equal(result, [(0, " a b c\n"), (1, "Title\n\nsee and\tmore")])


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    shared, other, long_text = (
        " ".join(random_words(rng, length)) for length in (30, 30, 120_000)
    )
    ids = [None, 1, 1, 2, 2, 2, 3, 4, 5, 6, None, 7]
    texts = [
        other,
        shared,
        shared,
        shared,
        f"é é {shared[:120]} {other}",
        other,
        None,
        " ",
    ]
    texts += [long_text, f"x {long_text} y", shared, shared.upper()]
    rows = remove_repeated_spans(
        with_colliding_columns(documents(spark, texts, ids), "n_words")
    ).collect()
    assert normalize_results(rows) == sort_rows(brute_force(ids, texts, 13))
    assert_colliding_columns_preserved(rows)
