"""Splitting and hashing batches of texts inside a task."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[slice]:
    """Cut a batch into slices of about ``max_bytes``, which bounds the arrays made from each."""
    ends = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    cuts = [0, *(np.flatnonzero(np.diff(ends // max_bytes)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class TokenizedTexts:
    """The words of some texts, split at ASCII white space. A null text has none.

    Text ``n`` consists of the ``vocabulary`` entries ``codes[offsets[n]:offsets[n + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = split.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = split.offsets.to_numpy().astype(np.int64)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def gram_hashes(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every run of ``size`` words in order, and how many each text has.

        With ``keep_short``, a text of fewer words, but not none, has one hash of them all.
        """
        # Zeros between the texts end the runs of short ones.
        padded = np.zeros(len(self.codes) + size * (len(self.counts) + 1), np.uint64)
        places = np.arange(len(self.codes)) + size * self.owners()
        padded[places] = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(len(padded) - size, np.uint64)
        for shift in range(size):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        counts = np.maximum(self.counts - size + 1, keep_short & (self.counts > 0))
        return (
            hashes[
                concat_ranges(self.offsets[:-1] + size * np.arange(len(counts)), counts)
            ],
            counts,
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
