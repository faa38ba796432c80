import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_colliding_columns
from viewmeter.llm.top_k import ImpactIndex, quantize_embeddings, top_k

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("spread", ["normal", "heavy", "tied"])
def test_pruning_never_excludes_a_top_k_vector(spread):
    rng = np.random.default_rng(0)
    vectors = {
        "normal": rng.normal(0, 128, (3000, 32)),
        "heavy": 100 * rng.standard_cauchy((3000, 32)),
        "tied": rng.integers(-1, 2, (3000, 32)),
    }[spread].astype(np.int64)
    index, candidate_counts = ImpactIndex(vectors), []
    for query in vectors[:40]:
        scores = vectors @ query
        candidates = index.possible_members(query, 10)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(candidates)
        candidate_counts.append(len(candidates))
    assert spread == "heavy" or np.mean(candidate_counts) < 300


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (600, 8))
    vectors[::3] = vectors[0]
    vectors[10] = 0
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.astype(float).tolist())), SCHEMA
    )
    quantized = quantize_embeddings(embeddings, scale=1)
    expected = []
    for query_id in range(0, 600, 10):
        ranked = sorted(
            (-int(vectors[n] @ vectors[query_id]), n)
            for n in range(600)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:7], 1)
        ]
    actual = top_k(
        quantized,
        quantized.filter("vec_id % 10 = 0"),
        k=7,
        shard_size=200,
        block_size=25,
    )
    assert_rows_equal(actual, expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0, 9.0]),
        (4, [4e18, 0.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (9, [1e300, 1.0]),
        (None, [1.0, 1.0]),
    ]
    quantized = quantize_embeddings(
        with_colliding_columns(spark.createDataFrame(rows, SCHEMA), "vector"), scale=2
    )
    expected = [(0, 1, 4, 2**63 - 1), (0, 2, 1, 2), (0, 3, 2, 0), (0, 4, 3, 0)]
    assert_rows_equal(
        top_k(
            with_colliding_columns(quantized, "shard"), quantized.filter("vec_id = 0")
        ),
        expected,
    )
    assert_rows_equal(
        top_k(quantized.filter("vec_id = 2"), quantized.filter("vec_id = 2")), []
    )
