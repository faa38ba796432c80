"""Predict document labels using logistic regression on text statistics and word features.

Word features come from a lexicon of each term's log odds ratio per label. To prevent target
leakage, texts are split into folds and each is scored with a lexicon built from the other folds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import text_or_empty
from viewmeter.llm.words import (
    TokenizedTexts,
    normalize_words,
    run_start_mask,
    hash_strings,
    text_slices,
)
from viewmeter.llm.work import bounded_sample, stored

_FOLDS = 5
# Pseudocount, in documents, that smooths each word's label rate towards the overall rate.
_PRIOR_DOCUMENTS = 3
# Log odds beyond these thresholds are summed as separate features, so that a few strongly
# predictive words can outweigh any number of weak ones.
_LOG_ODDS_THRESHOLDS = (2, 3)
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 30


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(_FOLDS))


def _hash_terms(tokens: TokenizedTexts) -> np.ndarray:
    return hash_strings(normalize_words(tokens.vocabulary)).view(np.int64)


def _deduplicate_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, value) pairs, keeping only each value's low 40 bits."""
    pairs = np.sort(text_ids << 40 | values.astype(np.int64) % (1 << 40))
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 40)


def _build_term_lists(texts: pa.Array) -> pa.Array:
    def to_term_lists(tokens: TokenizedTexts) -> pa.Array:
        return pa.ListArray.from_arrays(
            tokens.offsets, _hash_terms(tokens)[tokens.codes]
        )

    return pa.concat_arrays(
        [to_term_lists(TokenizedTexts(texts[chunk])) for chunk in text_slices(texts)]
    )


def _group_terms_by_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group terms with identical counts into one row within each batch.

    Most terms are rare, so they share a small number of distinct count vectors.
    """
    for batch in filter(len, batches):
        counts = batch["tallies"].flatten().to_numpy().reshape(len(batch), -1)
        order = np.lexsort(counts.T)
        starts = np.flatnonzero(np.diff(counts[order], axis=0, prepend=-1).any(axis=1))
        terms = pa.ListArray.from_arrays(
            np.append(starts, len(batch)), batch["term"].take(order)
        )
        yield pa.record_batch(
            {"terms": terms, "tallies": batch["tallies"].take(order[starts])}
        )


def _extract_text_features(texts: pa.Array, tokens: TokenizedTexts) -> list[np.ndarray]:
    """Compute length, word-type ratio and repetition features for each text."""
    vocabulary = tokens.vocabulary
    text_ids = tokens.owners()
    num_words = np.maximum(tokens.counts, 1)
    stripped = pc.ascii_rtrim(vocabulary, ".,")
    vocab_features = (
        pc.ln(pc.utf8_length(vocabulary)),
        pc.utf8_is_alpha(stripped),
        pc.utf8_is_numeric(stripped),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_lower(vocabulary),
        pc.ends_with(vocabulary, "."),
    )
    token_features = (
        feature.to_numpy(zero_copy_only=False)[tokens.codes]
        for feature in vocab_features
    )
    features = [
        np.bincount(text_ids, values, len(texts)) / num_words
        for values in token_features
    ]
    for ngram_size in (1, 4):
        hashes, counts = tokens.gram_hashes(ngram_size)
        ngram_text_ids, _ = _deduplicate_pairs(
            np.repeat(np.arange(len(texts)), counts), hashes
        )
        features.append(
            (counts - np.bincount(ngram_text_ids, minlength=len(texts))) / num_words
        )
    num_newlines = pc.count_substring(texts, "\n").to_numpy()
    return [
        *features,
        num_newlines / (num_words + num_newlines),
        np.log(num_words),
        1 / num_words,
    ]


@dataclass(frozen=True)
class _Lexicon:
    """Out-of-fold log odds ratios per term and label.

    ``shifts[label, fold, entries[n]]`` is the log odds ratio of ``terms[n]``. Every word in the
    sample is a term. The last entry is zero and is used for out-of-vocabulary words.
    """

    terms: pd.Index
    entries: np.ndarray
    shifts: np.ndarray

    @classmethod
    def count(cls, sample: DataFrame, label_cols: Sequence[str]) -> "_Lexicon":
        counts_expr = F.array(
            *(
                F.zeroifnull(agg_fn(F.when(F.col("fold") != fold, F.col(label)))).cast(
                    "double"
                )
                for agg_fn in (F.sum, F.count)
                for label in label_cols
                for fold in range(_FOLDS)
            )
        ).alias("tallies")
        with_folds = sample.withColumn("fold", _assign_fold())
        positives, totals = np.reshape(
            with_folds.agg(counts_expr).first()[0], (2, len(label_cols), _FOLDS, 1)
        )
        base_rate = (positives + 0.5) / (totals + 1)
        terms = F.array_distinct(F.arrow_udf(_build_term_lists, "array<long>")("text"))
        term_groups = (
            with_folds.select("fold", *label_cols, F.explode(terms).alias("term"))
            .groupBy("term")
            .agg(counts_expr)
            .mapInArrow(
                _group_terms_by_counts, "terms array<long>, tallies array<double>"
            )
            .toArrow()
        )
        counts = pc.list_flatten(term_groups["tallies"]).to_numpy()
        positives, totals = np.moveaxis(
            counts.reshape(-1, 2, len(label_cols), _FOLDS), 0, -1
        )
        rate = (positives + _PRIOR_DOCUMENTS * base_rate) / (totals + _PRIOR_DOCUMENTS)
        log_odds_ratios = np.log(rate / (1 - rate) * (1 - base_rate) / base_rate)
        group_sizes = np.append(
            pc.list_value_length(term_groups["terms"]).to_numpy(), 1
        )
        return cls(
            pd.Index(pc.list_flatten(term_groups["terms"]).to_numpy()),
            np.repeat(np.arange(len(group_sizes), dtype=np.int32), group_sizes),
            np.pad(log_odds_ratios, ((0, 0), (0, 0), (0, 1))),
        )

    def _features(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        tokens = TokenizedTexts(texts)
        text_features = _extract_text_features(texts, tokens)
        text_ids, token_ids = _deduplicate_pairs(tokens.owners(), tokens.codes)
        entries = self.entries[self.terms.get_indexer(_hash_terms(tokens))][token_ids]
        features = []
        for term_scores in self.shifts[:, folds[text_ids], entries]:
            max_score, min_score = np.zeros((2, len(texts)))
            np.maximum.at(max_score, text_ids, term_scores)
            np.minimum.at(min_score, text_ids, term_scores)
            mean_score = np.bincount(text_ids, term_scores, len(texts)) / np.maximum(
                tokens.counts, 1
            )
            excesses = (
                term_scores - term_scores.clip(-bound, bound)
                for bound in _LOG_ODDS_THRESHOLDS
            )
            excess_features = [
                np.arcsinh(np.bincount(text_ids, excess, len(texts)))
                for excess in excesses
            ]
            features.append(
                [*text_features, max_score, min_score, mean_score, *excess_features]
            )
        return np.moveaxis(np.array(features), -1, 0)

    def features(self, texts: pa.Array, folds: pa.Array) -> np.ndarray:
        """Return the regression inputs as an array of shape (texts, labels, features)."""
        chunks = text_slices(texts, 2 << 20)
        fold_ids = folds.to_numpy()
        return np.concatenate(
            [self._features(texts[chunk], fold_ids[chunk]) for chunk in chunks]
        )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method; return the weights, then the intercept."""
    if not len(targets):
        return np.zeros(features.shape[1] + 1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    coefficients = weights[:-1] / scale
    return np.append(coefficients, weights[-1] - coefficients @ mean)


def fit_text_classifier(
    labelled_docs: DataFrame, label_cols: Sequence[str], max_documents: int
) -> Column:
    """Fit the classifier and return an array column of each label's log odds given ``text``.

    ``labelled_docs`` has ``doc_id``, ``text`` and the label columns, with values in [0, 1] or null.
    At most ``max_documents`` rows are used. Texts are deduplicated and their labels averaged.
    Word counting runs in Spark; the driver collects only a hash per word, the count vectors that
    the words share, and a few dozen numbers per sampled text.
    """
    grouped_by_text = bounded_sample(labelled_docs, max_documents).groupBy(
        text_or_empty().alias("text")
    )
    sample = stored(
        grouped_by_text.agg(*(F.avg(label).alias(label) for label in label_cols))
    )
    lexicon = _Lexicon.count(sample, label_cols)
    feature_shape = lexicon.features(pa.array([""]), pa.array([0])).shape[1:]

    @F.arrow_udf("array<double>")
    def extract_flat_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(list(lexicon.features(texts, folds).reshape(len(texts), -1)))

    training_data = sample.select(
        extract_flat_features(text_or_empty(), _assign_fold()), *label_cols
    ).toArrow()
    features = pc.list_flatten(training_data[0]).to_numpy().reshape(-1, *feature_shape)
    targets = [training_data[label].to_numpy() for label in label_cols]
    weights = np.array(
        [
            _fit_logistic_regression(features[~np.isnan(y), i], y[~np.isnan(y)])
            for i, y in enumerate(targets)
        ]
    )

    @F.arrow_udf("array<double>")
    def predict_log_odds(texts: pa.Array, folds: pa.Array) -> pa.Array:
        weighted_sums = (lexicon.features(texts, folds) * weights[:, :-1]).sum(axis=2)
        return pa.array(list(weighted_sums + weights[:, -1]))

    return predict_log_odds(text_or_empty(), _assign_fold())
