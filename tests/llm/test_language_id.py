import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    sort_rows,
    documents,
    with_colliding_columns,
)
from viewmeter.llm import queries
from viewmeter.llm.language_id import (
    LanguageModel,
    Vocabulary,
    fit_languages,
    identify_languages,
)
from viewmeter.llm.work import bounded_sample

SMALL_VOCABULARY = Vocabulary(
    [b" a", b" ab", b"ab", b"ba", b"bab", b"abab", "é".encode()]
)
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_backward_sums_over_all_segmentations():
    probs = (
        np.random.default_rng(0).dirichlet(np.ones(len(SMALL_VOCABULARY.pieces)), 2).T
    )
    model = LanguageModel(SMALL_VOCABULARY, ("x", "y"), probs)
    # In the long words, a vocabulary piece spans every possible chunk boundary.
    words = [
        "abababa",
        "b",
        "béab",
        "c" * 29 + "ababa" + "c" * 28 + "éb",
        "c" * 30 + "éab",
    ]
    frequencies = np.arange(1, len(words) + 1)
    likelihoods, counts = [], np.zeros(len(probs))
    for word, frequency in zip(words, frequencies):
        paths = [
            (path, probs[path].prod(axis=0))
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, frequency * prob[1] / likelihoods[-1][1])
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(np.log(likelihoods))
    assert model.expected_counts("y", pa.array(words), frequencies) == pytest.approx(
        counts
    )


def test_held_out_accuracy(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    labels = queries.read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.language_id(spark, sf_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert 300 < len(rows) < 370
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows)
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    train_rows = [
        (1, "abab ab", "a"),
        (1, "abab ab", "a"),
        (None, "éé é", "e"),
        (2, "abab", None),
    ]
    train_rows += [(3, None, "null"), (4, "12 !", "digits")]
    model = fit_languages(
        with_colliding_columns(spark.createDataFrame(train_rows, LABELLED_SCHEMA)),
        SMALL_VOCABULARY,
    )
    assert model.languages == ("a", "e")
    # The last text is only classified correctly if its end is scored too.
    texts = [
        "ABAB!",
        "ABAB!",
        None,
        "",
        "1 + 2",
        "é" * 100_000,
        "ab " * 50_000 + "éé " * 100_000,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [1, 1, 2, 3, 4, None, 5]), "score", "lang"
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["a", "a", "und", "und", "und", "e", "e"]
    assert [round(row.score, 3) for row in rows] == [1, 1, 0, 0, 0, 1, 1]
    assert_colliding_columns_preserved(rows)


def test_handles_ties_empty_model_and_language_limit(spark):
    tied_docs = spark.createDataFrame([(1, "ab", "y"), (2, "ab", "x")], LABELLED_SCHEMA)
    (row,) = identify_languages(
        documents(spark, ["ab"]), fit_languages(tied_docs, SMALL_VOCABULARY)
    ).collect()
    assert row.lang_pred == "x" and row.score == pytest.approx(0.5, abs=1e-3)
    undetermined = identify_languages(
        tied_docs, fit_languages(tied_docs.limit(0), SMALL_VOCABULARY)
    )
    assert (
        sort_rows(undetermined.select("lang_pred", "score").collect())
        == [("und", 0.0)] * 2
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(tied_docs, SMALL_VOCABULARY, max_languages=1)


def test_text_in_unseen_script_scores_low(spark, data_dir):
    model = fit_languages(
        queries.read_table(spark, str(data_dir / "sf0.001"), "documents")
    )
    unseen_script = [
        "Сегодня утром шёл дождь, и мы остались дома.",
        "今天早上下雨了，所以我们留在家里看书。" * 50,
    ]
    known_script = [
        "It rained in the morning, and the children stayed at home.",
        "The word is дождь.",
    ]
    rows = identify_languages(
        documents(spark, unseen_script + known_script), model
    ).collect()
    assert [round(row.score, 2) for row in rows] == [0, 0, 1, 1]
    assert {row.lang_pred for row in rows} <= set(model.languages)


def test_sample_is_bounded_per_stratum_and_deterministic(spark):
    df = spark.range(5000).withColumn("lang", F.when(F.col("id") >= 7, "common"))

    def collect_sample(df):
        return sort_rows(bounded_sample(df, 20, F.col("lang")).collect())

    sampled = collect_sample(df)
    assert [lang for _, lang in sampled].count("common") == 20 and len(sampled) == 27
    assert collect_sample(df.repartition(3)) == sampled
    assert bounded_sample(df, 20).count() == 20
