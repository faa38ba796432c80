"""Generate candidate PII segments from a text and extract segment-level features."""

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np

from viewmeter.llm.pii_rules import Span

# Every PII mention contains one of these cues, so segments without one need not be scored.
CUE_PATTERN = r"[0-9@]|(?i:[\[({]at[\])}]|\bdot\b)"
MAX_TOKENS = 16
FEATURE_BITS = 18

_COMPILED_CUE_PATTERN = re.compile(CUE_PATTERN)
_TOKEN_PATTERN = re.compile(r"(?i)[\[({](?:at|dot|\.)[\])}]|\w+|\S")
_HEX_PATTERN = re.compile("[0-9a-f]+")
_SPELLED_OUT_SYMBOLS = {"at": "@", "dot": ".", ".": "."}
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_STARTS_PER_BATCH = 2048
_TOKEN_FEATURES_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("word", "shape", "sort", "cue", "digits", "letters", "large")
    ]
    + [
        (name, np.int64)
        for name in ("ats", "dots", "colons", "luhn_plain", "luhn_shifted")
    ]
)


def _extract_token_features(token: str) -> tuple:
    """Return a token's ``_TOKEN_FEATURES_DTYPE`` record.

    The ``sort`` field is the token's category, which is coarser than its ``shape``.
    """
    word = token.lower()
    is_number = word.isascii() and word.isdigit()
    normalized = _SPELLED_OUT_SYMBOLS.get(word.strip("[](){}"), word)
    if is_number:
        category, shape = "9", f"9x{min(len(word), 20)}"
    elif normalized != word:
        category = shape = word if word.isalpha() else f"[{normalized}]"
    elif word[:1].isalnum():
        category, shape = "w", (
            f"hex{min(len(word) // 5, 2)}" if _HEX_PATTERN.fullmatch(word) else "w"
        )
    else:
        category = shape = word[:1]
    digits = [int(digit) for digit in word[::-1]] if is_number else []
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits]
    return (
        *(crc32(value.encode()) for value in (word, shape, category)),
        bool(_COMPILED_CUE_PATTERN.search(token)),
        len(digits),
        category == "w",
        is_number and (len(word) > 3 or int(word) > 255),
        *(normalized == symbol for symbol in "@.:"),
        sum(digits[::2]) + sum(doubled[1::2]),
        sum(doubled[::2]) + sum(digits[1::2]),
    )


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    combined = np.zeros(1, np.uint64)
    for part in parts:
        combined = (
            combined + np.asarray(part).astype(np.uint64) + 1
        ) * _HASH_MULTIPLIER
        combined ^= combined >> 29
    return combined


class Segments:
    """Tokens from the lines containing a cue. Segment ``(i, j)`` is tokens ``i`` to ``j - 1``."""

    def __init__(self, text: str):
        # Pad each line with two empty tokens per side to provide context at its boundaries.
        token_spans, offset = [(0, 0)] * 2, 0
        for line in text.split("\n"):
            end = offset + len(line)
            if _COMPILED_CUE_PATTERN.search(line):
                token_spans += [
                    token.span() for token in _TOKEN_PATTERN.finditer(text, offset, end)
                ]
                token_spans += [(end, end)] * 2
            offset = end + 1
        vocabulary = {}
        token_ids = [
            vocabulary.setdefault(text[start:end], len(vocabulary))
            for start, end in token_spans
        ]
        self._tokens = tokens = np.array(
            [*map(_extract_token_features, vocabulary)], _TOKEN_FEATURES_DTYPE
        )[token_ids]
        self.starts, self.ends = np.array(token_spans).T
        self._spaced = np.append(True, self.starts[1:] > self.ends[:-1])

        # Whether the Luhn checksum doubles a digit depends on how many follow it in the segment.
        is_odd = tokens["digits"].cumsum() % 2 == 1
        additive_features = {
            name: tokens[name] for name in _TOKEN_FEATURES_DTYPE.names[3:]
        } | {
            "luhn_even": np.where(is_odd, tokens["luhn_shifted"], tokens["luhn_plain"]),
            "luhn_odd": np.where(is_odd, tokens["luhn_plain"], tokens["luhn_shifted"]),
            "spaces": self._spaced,
        }
        self._sums = {
            name: np.append(0, values.cumsum())
            for name, values in additive_features.items()
        }

    def tokens_of(self, span: Span) -> tuple[int, int]:
        """Return the segment covering all tokens that overlap the span."""
        return self.ends.searchsorted(span.start, "right"), self.starts.searchsorted(
            span.end
        )

    def candidates(
        self, excluded_spans: Iterable[Span] = ()
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of single-line segments that contain a cue and overlap no excluded span."""
        is_excluded = self.starts == self.ends
        for span in excluded_spans:
            is_excluded[slice(*self.tokens_of(span))] = True
        excluded_cumsum = np.append(0, is_excluded.cumsum())
        cue_cumsum = self._sums["cue"]
        cues_in_window = (
            cue_cumsum.take(np.arange(len(is_excluded)) + MAX_TOKENS, mode="clip")
            - cue_cumsum[:-1]
        )
        candidate_starts = np.flatnonzero(cues_in_window)
        for starts in np.split(
            candidate_starts,
            range(_STARTS_PER_BATCH, len(candidate_starts), _STARTS_PER_BATCH),
        ):
            i = np.repeat(starts, MAX_TOKENS)
            j = np.minimum(
                i + np.tile(np.arange(1, MAX_TOKENS + 1), len(starts)), len(is_excluded)
            )
            is_valid = (cue_cumsum[j] > cue_cumsum[i]) & (
                excluded_cumsum[j] == excluded_cumsum[i]
            )
            yield i[is_valid], j[is_valid]

    def features(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return hashed features with one row per segment and one column per feature."""
        word, shape, category = (
            self._tokens[name] for name in ("word", "shape", "sort")
        )
        space_before = self._spaced

        def segment_sum(name: str, cap: int | None = None) -> np.ndarray:
            return (self._sums[name][j] - self._sums[name][i]).clip(0, cap)

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            positions = (np.minimum(i + n, j) for n in range(1, MAX_TOKENS))
            return _combine_hashes(
                values[i],
                *((2 * values[n] + space_before[n]) * (n < j) for n in positions),
            )

        num_digits = segment_sum("digits", 24)
        has_letters = segment_sum("letters", 1)
        category_hash = hash_sequence(category)
        checksum = np.where(
            self._sums["digits"][j] % 2,
            segment_sum("luhn_odd"),
            segment_sum("luhn_even"),
        )
        is_valid_card = (checksum % 10 == 0) & (num_digits >= 12) & (num_digits <= 19)
        num_spaces = np.minimum(segment_sum("spaces") - space_before[i], 9)
        symbol_counts = (
            segment_sum("ats", 2),
            segment_sum("dots", 5),
            segment_sum("colons", 8),
        )
        features = [
            (np.zeros_like(i),),
            (hash_sequence(shape),),
            (category_hash,),
            (category_hash, segment_sum("large", 1)),
            (num_digits, has_letters),
            (num_digits >= 12, is_valid_card, has_letters),
            (category_hash, is_valid_card),
            (*symbol_counts, num_spaces),
            (*symbol_counts, j - i),
            (category[i - 1], space_before[i], category[i]),
            (category[i - 2], space_before[i - 1], category[i - 1], space_before[i]),
            (category[j - 1], space_before[j], category[j]),
            (space_before[j], category[j], space_before[j + 1], category[j + 1]),
            (word[i - 1],),
            (
                np.where(self._tokens["letters"][j - 1], word[j - 1], shape[j - 1]),
                symbol_counts[0],
            ),
        ]
        hashes = np.column_stack(
            [_combine_hashes(n, *parts) for n, parts in enumerate(features)]
        )
        return (hashes >> 64 - FEATURE_BITS).astype(np.int32)
