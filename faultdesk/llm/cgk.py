"""Find candidate windows within a small edit distance of a passage, without pairwise comparison.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays based on a hash of the step and the word. Two
walks misaligned by an edit tend to realign, so a small edit distance maps to a small Hamming
distance. Sampling a few coordinates of the embedding gives a locality-sensitive hash (LSH), and
adding tables with independent seeds and coordinates raises recall to the desired level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A walk advances every other step on average, so at this ratio most walks stay within the window.
_STEPS_PER_WORD = 1.75
# Number of randomly edited passages used to estimate the recall of the hash tables.
_TRIALS = 2000
_KEY_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Passages:
    """Slices of a shared array of word hashes, each with its maximum allowed edit distance."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray


class HashFilter:
    """Bitmap membership filter for 64-bit hashes, with a false positive rate of up to 1 in 30."""

    def __init__(self, hashes: np.ndarray) -> None:
        hashes = np.unique(hashes)
        index_bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - index_bits)
        present = np.zeros(1 << index_bits, bool)
        present[hashes >> self._shift] = True
        self._bitmap = np.packbits(present, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the set. There are no false negatives."""
        slots = (hashes >> self._shift).view(np.int64)
        return (self._bitmap.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


class CgkHashTable:
    """A single LSH table: a CGK embedding, its sampled coordinates and the passages' hash keys."""

    def __init__(self, passages: Passages, rng: np.random.Generator) -> None:
        num_steps = math.ceil(_STEPS_PER_WORD * passages.lengths.min())
        # A word carries about eight bits of entropy, so this many words rarely collide by chance.
        num_samples = min(num_steps, 3 + int(math.log(len(passages.starts), 256)))
        strata = np.arange(num_samples + 1) * num_steps // num_samples
        coordinates = rng.integers(strata[:-1], strata[1:])
        step_seeds = rng.integers(0, 2**64, num_steps, np.uint64) | 1
        self._legs = np.split(step_seeds, coordinates)[:-1]

        positions = passages.starts
        keys = np.zeros(len(passages.starts), np.uint64)
        self._partial_keys = []
        for segment in self._legs:
            positions = _run_cgk_walk(passages.words, positions, segment)
            keys = keys * _KEY_HASH_MULTIPLIER + passages.words.take(
                positions, mode="clip"
            )
            self._partial_keys.append(HashFilter(keys))
        offsets = positions - passages.starts
        # Skip walks that overrun their passage: they embed as padding, which matches no text.
        in_bounds = np.flatnonzero(offsets < passages.lengths)
        self.indexed = in_bounds[np.argsort(keys[in_bounds], kind="stable")].astype(
            np.int32
        )
        self._keys, self._reached = keys[self.indexed], offsets[self.indexed].astype(
            np.int16
        )

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Hash the windows at ``starts`` and yield colliding passage indices stacked with their
        estimated start positions. A window is pruned once its partial key matches no passage.
        """
        positions = starts
        for seeds in np.split(self._legs[0], [2, 6, 14]):
            # Walks that reach the same position are identical from then on, so deduplicate them.
            positions = _run_cgk_walk(words, positions, seeds)
            positions = (
                positions[np.flatnonzero(np.diff(positions, prepend=-1))]
                if len(seeds)
                else positions
            )
        keys = np.zeros(len(positions), np.uint64)
        for segment, key_filter in zip([(), *self._legs[1:]], self._partial_keys):
            positions = _run_cgk_walk(words, positions, segment)
            keys = keys * _KEY_HASH_MULTIPLIER + words.take(positions, mode="clip")
            candidates = np.flatnonzero(key_filter.may_hold(keys))
            positions, keys = positions[candidates], keys[candidates]

        entries, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        while (remaining := entries < stops).any():
            positions = positions[remaining]
            entries = entries[remaining]
            stops = stops[remaining]
            yield np.stack([self.indexed[entries], positions - self._reached[entries]])
            entries += 1


def build_hash_tables(
    passages: Passages, recall: float, rng: np.random.Generator
) -> list[CgkHashTable]:
    """Build enough tables to find every exact copy and reach ``recall`` on worst-case matches.

    Recall is estimated on simulated passages with the maximum edits, surrounded by random words.
    """
    sampled_ids = rng.integers(0, len(passages.starts), _TRIALS)
    margin = int(passages.budgets.max())
    trials = rng.integers(
        0, 2**64, (_TRIALS, passages.lengths.max() + 3 * margin + 1), np.uint64
    )
    for trial, passage_id in zip(trials, sampled_ids):
        edited = _apply_random_edits(passages, passage_id, rng)
        trial[margin : margin + len(edited)] = edited
    trial_starts = np.arange(_TRIALS) * trials.shape[1] + margin

    tables, found = [], np.zeros(_TRIALS, bool)
    indexed = np.zeros(len(passages.starts), bool)
    while found.mean() < recall or not indexed.all():
        tables.append(CgkHashTable(passages, rng))
        indexed[tables[-1].indexed] = True
        for passage_ids, positions in tables[-1].collisions(
            trials.ravel(), trial_starts[~found]
        ):
            trial = np.clip(positions // trials.shape[1], 0, _TRIALS - 1)
            is_aligned = (
                abs(positions - trial_starts[trial]) <= passages.budgets[passage_ids]
            )
            found[trial[is_aligned & (passage_ids == sampled_ids[trial])]] = True
    return tables


def _run_cgk_walk(
    words: np.ndarray, positions: np.ndarray, step_seeds: np.ndarray
) -> np.ndarray:
    for seed in step_seeds:
        positions = positions + (
            (words.take(positions, mode="clip") * seed) >> 63
        ).view(np.int64)
    return positions


def _apply_random_edits(
    passages: Passages, passage_id: int, rng: np.random.Generator
) -> list[int]:
    """Return the passage with the maximum allowed deletions, substitutions and insertions."""
    words = passages.words[passages.starts[passage_id] :][
        : passages.lengths[passage_id]
    ].tolist()
    positions = np.sort(rng.permutation(len(words))[: passages.budgets[passage_id]])[
        ::-1
    ]
    for pos, new_word in zip(
        positions, rng.integers(0, 2**64, len(positions), np.uint64).tolist()
    ):
        words[pos : pos + 1] = [new_word, words[pos]][: new_word % 3]
    return words
