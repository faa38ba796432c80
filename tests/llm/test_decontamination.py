import random
import re

import pytest

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    sort_rows,
    documents,
    random_words,
    with_colliding_columns,
)
from viewmeter.llm.decontamination import find_contamination, winnow

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force(doc_id, text, benchmark, window):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        size = min(len(item), window)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("shortest", "gram", "max_broadcast_bytes"),
    [(3, 5, 1 << 20), (7, 2, 0), (10, 10, 1 << 20)],
)
def test_contamination_matches_brute_force(
    spark_as_if_large, shortest, gram, max_broadcast_bytes
):
    # A two-word vocabulary produces frequent hash ties and near matches.
    rng = random.Random(shortest)
    spark = spark_as_if_large
    benchmark = [
        (n, " ".join(random_words(rng, shortest + 2 * n, 2))) for n in range(8)
    ]
    texts = [" ".join(random_words(rng, rng.randrange(80), 2)) for _ in range(60)]
    texts += [text for _, text in benchmark]
    result = find_contamination(
        documents(spark, texts), items(spark, benchmark), 10, gram, max_broadcast_bytes
    )
    expected = [brute_force(n, text, benchmark, 10) for n, text in enumerate(texts)]
    assert sort_rows(result.select(*RESULT_COLUMNS).collect()) == sort_rows(expected)


def test_winnowing_is_sparse_and_covers_every_window(spark):
    words = spark.createDataFrame(
        [(random_words(random.Random(0), 3000),)], "words array<string>"
    )
    positions = sorted(
        row.position for row in winnow(words, 5, 10).select("position").collect()
    )
    assert all(
        0 < curr - prev <= 6 for prev, curr in zip([-1, *positions], [*positions, 2996])
    )
    assert len(positions) == pytest.approx(3000 * 2 / 7, rel=0.1)


def test_handles_edge_case_rows(spark):
    question = "What is the capital of the land of Öz, and why?"
    benchmark = [
        (2, question),
        (10, question),
        (10, question),
        (3, None),
        (4, "?!"),
        (None, "x"),
    ]
    long_text = " ".join([*random_words(random.Random(1), 150_000), question])
    ids = [1, 1, None, 2, 3, 4, 5, 5]
    texts = ["X", "X", question.upper(), None, "", long_text]
    texts += [question.lower(), question.replace(" ", "_")]
    docs = with_colliding_columns(documents(spark, texts, ids), "contaminated")
    rows = find_contamination(
        docs, with_colliding_columns(items(spark, benchmark), "phrase")
    ).collect()
    expected = [brute_force(*row, benchmark, 10) for row in zip(ids, texts)]
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in rows
    ) == sort_rows(expected)
    assert_colliding_columns_preserved(rows)


def test_repeated_phrase_shared_by_many_items_avoids_join_explosion(spark):
    # Joining every occurrence to every item would produce four billion rows.
    benchmark = spark.range(20_000).selectExpr(
        "id as item_id", "repeat('no ', 10) as text"
    )
    (row,) = find_contamination(
        documents(spark, ["no " * 200_000]), benchmark
    ).collect()
    assert (row.hit_words, row.item_ids) == ([*range(200_000)], [*range(20_000)])


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(documents(spark, ["some words"]), items(spark, []))
    assert sort_rows(result.select(*RESULT_COLUMNS).collect()) == [
        (0, 2, [], [], False)
    ]
