"""Vectorized tokenization of text batches into sequences of 64-bit word hashes.

A word is a case-insensitive sequence of letters, marks and digits. In scripts written without
spaces, each character is a word.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from slowspot.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix_keys

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
WORD = regex.compile(rf"(?V1){_UNSPACED}|[[\p{{L}}\p{{M}}\p{{N}}]--{_UNSPACED}]+")

_SEPARATOR, _LETTER, _ALONE = 0, 1, 2
_SLICE_BYTES = 2**17


class Words(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` maps to ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray


def hash_words(
    texts: pa.Array | pa.ChunkedArray, stem_length: int | None = None
) -> Words:
    """Hash each word, or its first ``stem_length`` characters, in a non-null text column."""
    hasher = _Hasher(stem_length)
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _SLICE_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    keys, counts = zip(
        *(hasher.hash(texts[a:b].to_pylist()) for a, b in pairwise(bounds))
    )
    return Words(np.concatenate(keys), lengths_to_offsets(np.concatenate(counts)))


def ngram_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for every complete n-gram of ``length`` words."""
    count = max(len(keys) - length + 1, 0)
    hashes = keys[:count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes += keys[offset : offset + count]
    return mix_keys(hashes)


def pad_words(words: Words, padding: int) -> Words:
    """Append ``padding`` zero keys to each text so that short n-grams do not span two texts."""
    keys = np.insert(words.keys, np.repeat(words.bounds[1:], padding), 0)
    return Words(keys, words.bounds + padding * np.arange(len(words.bounds)))


class _Hasher:
    """Computes polynomial word hashes from prefix sums. Lookup tables grow on demand."""

    def __init__(self, stem_length: int | None):
        self._stem_letters = stem_length
        self._kinds = self._values = self._powers = self._inverses = np.zeros(
            0, np.uint64
        )

    def hash(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = _code_points("\n".join(["", *texts, ""]))
        self._cover(int(codes.max()), len(codes))
        kinds = self._kinds.take(codes)
        is_word_start = (kinds[1:] == _ALONE) | (kinds[1:] == _LETTER) & (
            kinds[:-1] != _LETTER
        )
        starts = np.flatnonzero(is_word_start)
        prefix_sums = np.cumsum(self._values.take(codes) * self._powers[: len(codes)])
        # Separators contribute 0, so a word's sum can extend to the start of the next word.
        ends = np.append(starts, len(codes) - 1)[1:]
        if self._stem_letters:
            ends = np.minimum(ends, starts + self._stem_letters)
        keys = (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        text_bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        return mix_keys(keys), np.diff(np.searchsorted(starts, text_bounds))

    def _cover(self, max_code_point: int, length: int) -> None:
        if length > len(self._powers):
            self._powers = np.cumprod(np.full(2 * length, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(
                np.full(2 * length, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
            )
        if max_code_point >= len(self._kinds):
            codes = np.arange(min(2 * max_code_point + 1, 0x110000), dtype="<u4")
            alphabet = codes.tobytes().decode("utf-32-le", "replace")
            self._kinds = np.full(len(codes), _SEPARATOR, np.uint8)
            for kind, pattern in (
                (_LETTER, r"[\p{L}\p{M}\p{N}]+"),
                (_ALONE, _UNSPACED + "+"),
            ):
                for match in regex.finditer(pattern, alphabet):
                    self._kinds[match.start() : match.end()] = kind
            # Arrow converts case one character at a time, so code point positions are preserved.
            case_folded = _code_points(pc.utf8_lower(pc.utf8_upper(alphabet)).as_py())
            self._values = mix_keys(case_folded.astype(np.uint64)) * (
                self._kinds != _SEPARATOR
            )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
