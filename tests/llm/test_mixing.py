import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    sort_rows,
    with_colliding_columns,
)
from viewmeter.llm import queries
from viewmeter.llm.mixing import (
    assign_cyclic_weights,
    pivotal_round,
    plan_mix,
    explode_copies,
)


def create_corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def test_pivotal_rounding_preserves_sum_and_expected_values():
    rng = random.Random(0)
    amounts = [30, 1, 5, 70, 2]
    masses = [100, 3, 10, 80, 50]
    outcomes = np.array(
        [
            pivotal_round(amounts, masses, [rng.random() for _ in masses])
            for _ in range(20_000)
        ]
    )
    assert (outcomes.sum(axis=1) == sum(amounts)).all()
    assert (((outcomes > 0) & (outcomes < masses)).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) / masses == pytest.approx(
        np.divide(amounts, masses), abs=0.015
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_corpus(
        spark, [(1, "", source) for source in ("b", None, "😀", "B", "￿", "b")]
    )
    expected = [("B", 5.0), ("b", 2.0), ("￿", 1.0), ("😀", 5.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(spark_as_if_large):
    spark = spark_as_if_large
    sources = ["tiny"] * 20 + ["small"] * 100 + ["hot"] * 480
    docs = create_corpus(
        spark, [(n, "word " * (1 + n % 4), source) for n, source in enumerate(sources)]
    )
    source_weights = weights(spark, tiny=20, small=1, hot=1)
    plan = plan_mix(docs, source_weights, fan_in=8).collect()
    # Redistributing the excess from "tiny" pushes "small" over its cap too.
    targets = {"tiny": 100, "small": 500, "hot": 1650}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            < 4
        )
    assert {row.copies for row in plan if row.source == "hot"} == {1, 2}
    assert sort_rows(
        plan_mix(docs.repartition(5), source_weights, fan_in=8).collect()
    ) == sort_rows(plan)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "a b", "unlisted"),
        (None, "c " * 200_000, "s"),
    ]
    docs = with_colliding_columns(
        create_corpus(spark, [*rows, (2, None, "s"), (3, "", None)]), "size", "copy"
    )
    plan = plan_mix(docs, weights(spark, s=1), share=3)
    expected = [(1, 2, 400_008.0, 2)] * 2 + [
        (1, 2, 0.0, 0),
        (None, 200_000, 400_008.0, 2),
    ]
    expected += [(2, 0, 400_008.0, 0), (3, 0, 0.0, 0)]
    assert_rows_equal(plan.select("doc_id", "size", "target", "copies"), expected)
    sampled = explode_copies(plan).collect()
    assert Counter((row.doc_id, row.copy) for row in sampled) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }
    assert_colliding_columns_preserved(sampled)


def test_sample_corpus_mix_is_within_one_document_of_each_source_target(
    spark, data_dir
):
    mix = queries.source_mix(spark, str(data_dir / "sf0.01")).toPandas()
    source_stats = mix.groupby(["source_size", "target"]).agg(
        {"taken": "sum", "size": "max"}
    )
    source_stats = source_stats.reset_index()
    assert len(mix) == 1000 and (mix.taken <= 2 * mix["size"]).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()
