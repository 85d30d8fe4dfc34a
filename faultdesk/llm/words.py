"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

import sys
from dataclasses import dataclass

import numpy as np
import regex

_SEPARATOR, _WORD_PART, _WHOLE_WORD = range(3)
_CHARACTER_KINDS = {
    _WORD_PART: r"[\p{L}\p{N}\p{M}]+",
    _WHOLE_WORD: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordBatch:
    """The word hashes of a batch of texts, concatenated into flat arrays.

    The words of text ``t`` span ``offsets[t]`` to ``offsets[t + 1]`` (exclusive). For each
    requested stem length, ``stems`` holds the hashes of the words truncated to that length.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    stems: list[np.ndarray]


class WordSplitter:
    """Splits text into runs of letters, digits and marks, or single Chinese/Japanese characters."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._kinds = np.full(len(code_points), _SEPARATOR, np.uint8)
        for kind, pattern in _CHARACTER_KINDS.items():
            for run in regex.finditer(pattern, characters):
                self._kinds[run.start() : run.end()] = kind

    def split(self, texts: list[str], stem_lengths: tuple[int, ...] = ()) -> WordBatch:
        """Split the texts into words and hash them case-insensitively."""
        casefolded = [text.casefold() for text in texts]
        code_points = _code_points(" ".join(casefolded))
        starts, ends = self._bounds(code_points)
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * _powers(_HASH_BASE, len(code_points)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[starts]

        def hash_spans(stops: np.ndarray) -> np.ndarray:
            return splitmix64(
                (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers
            )

        return WordBatch(
            offsets=np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in casefolded)])
            ),
            hashes=hash_spans(ends),
            stems=[
                hash_spans(np.minimum(ends, starts + length)) for length in stem_lengths
            ],
        )

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offsets of each word, in code points."""
        return self._bounds(_code_points(text))

    def _bounds(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.full(len(code_points) + 2, _SEPARATOR, np.uint8)
        kinds[1:-1] = self._kinds[code_points]
        before, after = kinds[:-1], kinds[1:]
        is_boundary = (before != _WORD_PART) | (after != _WORD_PART)
        return (
            np.flatnonzero(is_boundary & (after != _SEPARATOR)),
            np.flatnonzero(is_boundary & (before != _SEPARATOR)),
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
