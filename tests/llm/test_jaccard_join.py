import random
from itertools import combinations

import numpy as np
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
from viewmeter.llm import parcels
from viewmeter.llm.divide_skip import InvertedIndex
from viewmeter.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups


def brute_force(texts, shingle_size, threshold_pct):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        }
        - {()}
        for tokens in tokenized
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), map(len, shingles), component_ids, link_counts))


@pytest.fixture(scope="module")
def families():
    """Return texts with near-duplicates, a chain of edits, exact duplicates, and boilerplate.

    About a third are near-duplicates close to the similarity threshold.
    """
    rng = random.Random(3)
    base = random_words(rng, 90)
    boilerplate = random_words(rng, 60)
    chain = [random_words(rng, 80)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        chain
        + [apply_random_edits(rng, base, n % 5) for n in range(70)]
        + [chain[3]] * 10
    )
    texts += [boilerplate + random_words(rng, n % 12, 3) for n in range(50)]
    texts += [random_words(rng, n % 9, 2) for n in range(45)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 2**63, 60).astype(np.uint64)
    token_probs = rng.random(60) ** 2
    sets = [np.sort(tokens[rng.random(60) < token_probs]) for _ in range(300)]
    index = InvertedIndex(sets[:200])
    for query in sets[150:]:
        min_overlaps = rng.integers(0, 3, 200) + rng.integers(1, 18)
        candidate_mask = rng.random(200) < 0.7
        overlaps = np.array(
            [len(np.intersect1d(query, indexed_set)) for indexed_set in sets[:200]]
        )
        expected = np.flatnonzero(candidate_mask & (overlaps >= min_overlaps)).tolist()
        assert (
            list(index.search(query, min_overlaps, bytearray(candidate_mask)))
            == expected
        )


def test_finds_components_across_small_shards(spark_as_if_large, families, monkeypatch):
    monkeypatch.setattr(parcels, "_FAN_OUT", 4)
    docs = documents(spark_as_if_large, families)
    result = near_duplicate_groups(docs, 4, 0.85, shard_shingles=500, group_bytes=8000)
    expected = [row[:3] for row in brute_force(families, 4, 85)]
    assert_rows_equal(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_counts_each_link_once(spark, families):
    docs = documents(spark, families)
    result = near_duplicate_groups(docs, count_links=True, shard_shingles=1500)
    assert_rows_equal(result.drop("text"), brute_force(families, 5, 80))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]).upper(), " ".join(words[4:])]
    result = near_duplicate_groups(documents(spark, texts), words=1, similarity=0.85)
    assert_rows_equal(result.drop("text"), [(0, 20, 0), (1, 17, 0), (2, 16, 2)])


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(60_000))
    ids = [None, 5, 5, 6, 7, 8, 8, 9, 10, None]
    texts = [
        "a B",
        "A b",
        "A b",
        None,
        "",
        "É",
        "é",
        long_text,
        f"{long_text} end",
        "alone",
    ]
    docs = with_colliding_columns(documents(spark, texts, ids), "component_id")
    rows = near_duplicate_groups(docs).collect()
    shingle_counts = [1, 1, 1, 0, 0, 1, 1, 59_996, 59_997, 1]
    component_ids = [5, 5, 5, 6, 7, 8, 8, 9, 9, None]
    actual = sort_rows((row.doc_id, row.n_shingles, row.component_id) for row in rows)
    assert actual == sort_rows(zip(ids, shingle_counts, component_ids))
    deduped = drop_near_duplicates(docs).collect()
    assert sort_rows([row.doc_id] for row in deduped) == sort_rows(
        zip([5, 6, 7, 8, 8, 9, None])
    )
    assert_colliding_columns_preserved(rows + deduped)
