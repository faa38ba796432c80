"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own distribution over the pieces of a fixed, public, byte-level vocabulary.
A text's likelihood is the product of its piece probabilities, summed over all segmentations
(Kudo, "Subword Regularization", 2018). The forward algorithm computes that sum, and
forward-backward passes give the expected piece counts used to estimate the probabilities.

Pieces never span a space, so the likelihood factorizes over words and each distinct word in a
batch is scored once. Long words, as in scripts without spaces, also factorize at every *seam*, a
boundary that no piece spans.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmeter.llm.documents import with_struct_fields, extract_words
from viewmeter.llm.words import (
    TokenizedTexts,
    normalize_words,
    concat_ranges,
    text_slices,
)
from viewmeter.llm.work import bounded_sample, stored

UNDETERMINED = "und"
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Probability mass spread uniformly over all pieces, so that no text has zero likelihood.
_SMOOTHING = 0.01
# Ratio of a piece's probability in the unknown language to that of an unseen piece in a known one.
_UNKNOWN_ADVANTAGE = 3
# Spans without a seam are split into runs of this many bytes to avoid float64 underflow.
_RUN_BYTES = 32
_MAX_RUN_LANGUAGE_PAIRS = 1 << 16
_POSITIONS_PER_BATCH = 1 << 16

Arc = tuple[int, int, np.ndarray, np.ndarray]


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


class Vocabulary:
    """A trie of subword pieces with vectorized lookup. Every single byte is a piece."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a tiktoken rank file, by default the multilingual one in TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
        return cls(
            [base64.b64decode(piece) for piece in file.read_bytes().split()[::2]]
        )

    def _matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield piece matches as (length, indices into ``starts``, piece ids), shortest first."""
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes << 8 | data[starts[active] + length]) + 1
            )
            length += 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield length, active[matched], pieces[matched]
            extendable = np.flatnonzero((nodes > 0) & (max_lengths[active] > length))
            active = active[extendable]
            nodes = nodes[extendable]

    def _seams(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the positions in these words that are boundaries in every segmentation."""
        positions = concat_ranges(starts, sizes)
        ends = np.repeat(starts + sizes, sizes)
        match_ends = positions.copy()
        for offset in range(0, len(positions), _POSITIONS_PER_BATCH):
            batch = slice(offset, offset + _POSITIONS_PER_BATCH)
            for length, matched, _ in self._matches(
                data, positions[batch], ends[batch] - positions[batch]
            ):
                match_ends[offset + matched] = positions[offset + matched] + length
        return positions[1:][np.maximum.accumulate(match_ends)[:-1] <= positions[1:]]

    def arcs(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Arc]:
        """Yield the lattice arcs of the given byte runs as ``(begin, end, runs, pieces)``."""
        for begin in range(lengths.max()):
            runs = np.flatnonzero(lengths > begin)
            matches = self._matches(data, starts[runs] + begin, lengths[runs] - begin)
            for length, matched, pieces in matches:
                yield begin, begin + length, runs[matched], pieces

    def lattices(
        self, words: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[Arc]]]:
        """Split space-prefixed words into runs and yield batches of (word ids, lengths, arcs).

        Case and surrounding punctuation are ignored because they reflect style, not language.
        """
        prefixed = pc.utf8_replace_slice(normalize_words(words), 0, 0, " ")
        sizes = pc.binary_length(prefixed).to_numpy().astype(np.int64)
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        word_starts = sizes.cumsum() - sizes
        is_long = sizes > _RUN_BYTES
        is_boundary = np.zeros(sizes.sum(), bool)
        is_boundary[word_starts] = is_boundary[
            self._seams(data, word_starts[is_long], sizes[is_long])
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        run_counts = -(-np.diff(boundaries, append=len(is_boundary)) // _RUN_BYTES)
        starts = np.repeat(boundaries, run_counts) + _RUN_BYTES * concat_ranges(
            np.zeros_like(boundaries), run_counts
        )
        lengths = np.diff(starts, append=len(is_boundary))
        word_ids = np.searchsorted(word_starts, starts, "right") - 1
        by_length = np.argsort(lengths.astype(np.uint8), kind="stable")
        by_length = by_length[sizes[word_ids[by_length]] > 1]
        for offset in range(0, len(by_length), batch_size):
            runs = by_length[offset : offset + batch_size]
            yield word_ids[runs], lengths[runs], self.arcs(
                data, starts[runs], lengths[runs]
            )


def _forward_pass(
    arcs: Iterator[Arc], lengths: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Compute ``alpha[n, run]``, the marginal probability of a run's first ``n`` bytes."""
    alpha = np.zeros((lengths.max() + 1, len(lengths), *probs.shape[1:]))
    alpha[0] = 1
    for begin, end, runs, pieces in arcs:
        contribution = alpha[begin].take(runs, axis=0) * probs.take(pieces, axis=0)
        alpha[end, runs] = alpha[end].take(runs, axis=0) + contribution
    return alpha


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models where ``chances[piece, n]`` is a piece's probability in ``languages[n]``."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    chances: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language."""
        log_probs = np.zeros((len(words), len(self.languages)))
        batch_size = _MAX_RUN_LANGUAGE_PAIRS // len(self.languages)
        for word_ids, lengths, arcs in self.vocabulary.lattices(words, batch_size):
            alpha = _forward_pass(arcs, lengths, self.chances)
            np.add.at(
                log_probs, word_ids, np.log(alpha[lengths, np.arange(len(lengths))])
            )
        return log_probs

    def expected_counts(
        self, language: str, words: pa.Array, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by ``word_counts``."""
        probs = np.ascontiguousarray(self.chances[:, self.languages.index(language)])
        counts = np.zeros(len(probs))
        for word_ids, lengths, arcs in self.vocabulary.lattices(
            words, _MAX_RUN_LANGUAGE_PAIRS
        ):
            arcs = list(arcs)
            ends = (lengths, np.arange(len(lengths)))
            alpha = _forward_pass(arcs, lengths, probs)
            beta = np.zeros_like(alpha)
            beta[ends] = word_counts[word_ids] / alpha[ends]
            for begin, end, runs, pieces in reversed(arcs):
                contribution = probs[pieces] * beta[end, runs]
                beta[begin, runs] += contribution
                np.add.at(counts, pieces, alpha[begin, runs] * contribution)
        return counts

    def _with_unknown(self) -> "LanguageModel":
        """Return a copy with an appended unknown language that scores highest on unseen pieces."""
        unknown_prob = _UNKNOWN_ADVANTAGE * _SMOOTHING / len(self.chances)
        probs = np.pad(self.chances, ((0, 0), (0, 1)), constant_values=unknown_prob)
        return replace(self, languages=(*self.languages, UNDETERMINED), chances=probs)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        letter_mask = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and letter_mask.true_count:
            words = TokenizedTexts(texts.filter(letter_mask))
            log_probs = np.array(
                [
                    np.add.reduceat(word_log_probs[words.codes], words.offsets[:-1])
                    for word_log_probs in self._with_unknown()
                    .log_likelihoods(words.vocabulary)
                    .T
                ]
            )
            likelihood_ratios = np.exp(log_probs - log_probs.max(axis=0))
            row_mask = letter_mask.to_numpy(zero_copy_only=False)
            labels[row_mask] = np.array(self.languages, object)[
                log_probs[:-1].argmax(axis=0)
            ]
            scores[row_mask] = likelihood_ratios[:-1].max(
                axis=0
            ) / likelihood_ratios.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _count_pieces(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_rows = batch.filter(pc.equal(batch["lang"], language))
            counts = model.expected_counts(
                language, lang_rows["word"], lang_rows["count"].to_numpy()
            )
            totals[language] = totals.get(language, 0) + counts
    for language, counts in totals.items():
        pieces = np.flatnonzero(counts)
        language_ids = np.full(len(pieces), model.languages.index(language))
        yield pa.record_batch(
            {"language": language_ids, "piece": pieces, "uses": counts[pieces]}
        )


def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    max_documents: int = 2000,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` by expectation-maximization.

    At most ``max_documents`` full texts per language are sampled by document hash. Rows with a null
    ``lang`` or no letters are ignored, and duplicate rows count once. Word counting and each E-step
    run in Spark. Only the counts per language and piece are collected to the driver; to bound their
    size, more than ``max_languages`` labels raises ``ValueError``.
    """
    vocabulary = vocabulary or Vocabulary.read()
    labelled_docs = docs.select("doc_id", "lang", "text").where(
        F.isnotnull("lang") & has_letter()
    )
    word_counts = stored(
        bounded_sample(labelled_docs, max_documents, F.col("lang"))
        .select("lang", F.explode(extract_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    uniform = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    model = LanguageModel(vocabulary, tuple(languages), uniform)
    for _ in range(iterations if languages else 0):
        partial_counts = word_counts.mapInArrow(
            partial(_count_pieces, model), "language long, piece long, uses double"
        )
        totals = partial_counts.groupBy("piece", "language").sum("uses")
        pieces, language_ids, counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        piece_counts = np.zeros_like(uniform)
        piece_counts[pieces, language_ids] = counts
        probs = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + _SMOOTHING * uniform
        model = replace(model, chances=probs)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

    The posterior includes an unknown language, so a text made of unseen pieces, such as one in
    another script, is still assigned the closest trained language but with a score near 0.

    Only ``text`` is read, in full and without a shuffle, so duplicate texts get the same result.
    The prior is uniform, and ties are broken by language name. A text that is null or has no
    letters gets ``und`` and 0, as does every text if the model has no languages.
    Other columns pass through unless overwritten by a result column of the same name. Empty input
    produces empty output.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        # Predict in chunks: memory for word scores scales with text size times language count.
        chunks = text_slices(texts, (12 << 20) // max(len(model.languages), 4))
        return pa.concat_arrays([model.predict(texts[chunk]) for chunk in chunks])

    return with_struct_fields(docs, predict("text"))
