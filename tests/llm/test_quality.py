import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
    with_colliding_columns,
)
from viewmeter.llm import queries
from viewmeter.llm.quality import (
    score_quality,
    parse_host_and_path,
    estimate_site_priors,
)
from viewmeter.llm.quality_evidence import fit_text_classifier

OBSERVED_SCHEMA = "document long, label int, host string, path string, y double"
LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (
        queries.read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    desired_labels = {"quality": True, "toxic": False}
    scored = score_quality(
        docs, labels.where("doc_id % 5 > 0"), desired_labels, docs.source, docs.lang
    )
    rows = scored.drop("text").join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    assert ((rows.quality_score >= 0.5) == rows.quality).mean() > 0.99
    assert ((rows.toxic_score > 0.5) == rows.toxic).mean() > 0.98
    assert rows.keep[(rows.quality == 1) & (rows.toxic == 0)].mean() > 0.98
    assert rows.keep[(rows.quality == 0) | (rows.toxic == 1)].mean() < 0.05


def test_detects_toxic_texts_in_every_language_despite_duplicate_groups(spark):
    # Synthetic data: a text is toxic if a marker token such as "fr3" replaces a regular word.
    rng, rows = random.Random(0), []
    sizes = {"en": 300, "fr": 60, "de": 60, "es": 60}
    for lang, size in sizes.items():
        for n in range(2 * (size + 20)):
            words = random_words(rng, 20, 200) + (
                [f"{lang}{n // 2 % 6}"] if n % 2 else random_words(rng, 1, 200)
            )
            rows.append((" ".join(words), lang, n % 2, n < 2 * size))
    for group in range(40):
        rows += [(" ".join(f"g{group}x{n}" for n in range(800)), "en", 0, True)] * 12
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, lang string, toxic int, labelled boolean",
    )
    scored = score_quality(
        docs, docs.where("labelled"), {"toxic": False}, F.lit("a"), F.lit("b")
    )
    keep_rates = (
        scored.where("not labelled").toPandas().groupby(["toxic", "lang"]).keep.mean()
    )
    assert keep_rates[1].to_dict() == pytest.approx(dict.fromkeys(sizes, 0), abs=0.05)
    assert keep_rates[0].to_dict() == pytest.approx(dict.fromkeys(sizes, 1), abs=0.05)


def predict_log_odds(spark, texts, labelled):
    rows = [(n, *row) for n, row in enumerate(labelled)]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, y double")
    log_odds = fit_text_classifier(train_df, ["y"], len(rows))
    return [row[0] for row in documents(spark, texts).select(log_odds[0]).collect()]


def test_duplicate_labelled_texts_count_once(spark):
    rng = random.Random(1)
    labelled = [
        (" ".join(random_words(rng, 12, 80)), float(n % 3 == 0)) for n in range(90)
    ]
    texts = [" ".join(random_words(rng, 12, 80)) for _ in range(10)]
    with_duplicates = predict_log_odds(spark, texts, labelled + labelled[:2] * 50)
    assert with_duplicates == pytest.approx(predict_log_odds(spark, texts, labelled))


def test_classifier_uses_words_with_document_frequency_of_two(spark):
    labelled = [(f"w{100 + n // 2} x{100 + n}", float(n // 2 % 2)) for n in range(400)]
    log_odds = predict_log_odds(
        spark, [f"w{100 + n} x999" for n in range(200)], labelled
    )
    assert sum((value > 0) == n % 2 for n, value in enumerate(log_odds)) > 180


def test_sparse_paths_shrink_to_host_prior_and_sparse_hosts_to_corpus_prior(
    spark_as_if_large,
):
    rates = {
        ("good", "a"): 0.9,
        ("good", "b"): 0.7,
        ("bad", "a"): 0.1,
        ("bad", None): 0.3,
    }
    observations = [
        (*site, float(n < 200 * rate))
        for site, rate in rates.items()
        for n in range(200)
    ]
    observations += [("good", "sparse", 0.0)] * 2 + [(None, "only", 1.0)]
    rows = [(n, 0, *row) for n, row in enumerate(observations)]
    observations_df = spark_as_if_large.createDataFrame(rows, OBSERVED_SCHEMA)
    priors = {
        (row.host, row.path): row.prior
        for row in estimate_site_priors(observations_df).collect()
    }
    assert {site: priors[site] for site in rates} == pytest.approx(rates, abs=0.02)
    assert 0.55 < priors["good", "sparse"] < 0.8
    assert priors[None, "only"] == pytest.approx(401 / 803)


def test_falls_back_to_site_prior_when_text_is_uninformative(spark):
    rng = random.Random(0)
    sites = ("a.example/news", "a.example/ads", "b.example/news", "b.example/ads")
    rows = [
        (n, " ".join(random_words(rng, 8)), f"https://{sites[n % 4]}/{n}")
        for n in range(600)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(500)], LABELS_SCHEMA)
    scored = score_quality(
        docs, labels, {"quality": True}, *parse_host_and_path(F.col("url"))
    )
    unlabelled = scored.where("doc_id >= 500").select("doc_id", "keep")
    assert_rows_equal(unlabelled, [(n, n % 2 == 0) for n in range(500, 600)])


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "http://WWW.Example.org/en/7?x=/",
        "https://example.org/page",
        "not a url",
        None,
    ]
    sites = spark.createDataFrame(list(zip(urls)), "url string").select(
        *parse_host_and_path(F.col("url"))
    )
    assert_rows_equal(
        sites, [("example.org", "en"), ("example.org", ""), (None, None), (None, None)]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (1, 1), (2, None), (None, 0), (4, 0)]]
)
def test_handles_edge_case_rows(spark, labels):
    texts = ["Fine words.", "Fine words.", None, "", "spam " * 200_000, "No id."]
    docs = with_colliding_columns(
        documents(spark, texts, [1, 1, 2, 3, 4, None]), "keep", "y", "host"
    )
    labels_df = with_colliding_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA), "text"
    )
    null_col = F.lit(None).cast("string")
    rows = score_quality(
        docs, labels_df, {"quality": True}, null_col, null_col
    ).collect()
    scores = {(row.doc_id, row.quality_score, row.keep) for row in rows}
    assert len(rows) == 6 and len(scores) == 5
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scores)
    keep_by_id = {doc_id: keep for doc_id, _, keep in scores}
    assert (keep_by_id[1], keep_by_id[4]) == (True, not labels)
    assert labels or {score for _, score, _ in scores} == {0.5}
    assert_colliding_columns_preserved(rows)
