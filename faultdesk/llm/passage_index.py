"""An index for exact and approximate matching of benchmark items in texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from faultdesk.llm.cgk import HashFilter, Passages, build_hash_tables
from faultdesk.llm.words import WordBatch, WordSplitter

LEAK_FIELDS = ("item_id", "start", "end", "n_words", "edits")

# Geometric bucket width for passage lengths. Passages in one bucket share their hash tables.
_SIZE_GROUP_RATIO = 1.5
# Batch size for candidate verification.
_CANDIDATES_PER_STEP = 1 << 14


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks. Word comparison ignores case and punctuation.

    A text span is a leak if its word-level edit distance to an item is at most ``max_edit_share``
    times the item's length. Items longer than ``max_words`` are split into equal parts; whenever
    the whole item is within that threshold, so is at least one part. An exact match of any
    ``excerpt_words`` consecutive words of an item is also a leak. Items shorter than ``min_words``
    are ignored because they would match by chance.

    Exact matches are always found. Recall is about ``recall`` at the maximum edit distance, and
    higher for closer matches. There are no false positives.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 64
    excerpt_words: int | None = 13

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 1 / 3 and self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Expected an edit share up to a third, a recall below 1, and some words"
            )

    def passages(self, length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, edit budget) for each passage of an item of ``length`` words."""
        if length < self.min_words:
            return
        n_parts = -(-length // self.max_words)
        for start, end in pairwise(
            part * length // n_parts for part in range(n_parts + 1)
        ):
            yield start, end - start, int((end - start) * self.max_edit_share + 1e-9)
        if self.excerpt_words:
            for start in range(length - self.excerpt_words + 1):
                yield start, self.excerpt_words, 0


class PassageIndex:
    """An index of benchmark passages, bucketed by length, with hash tables for each bucket."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: LeakRule, seed: int = 0
    ) -> None:
        self._splitter = WordSplitter()
        self._item_ids = [item_id for item_id, _ in items]
        words = self._splitter.split([text for _, text in items])
        specs = [
            (item_idx, item_start + start, length, budget)
            for item_idx, (item_start, item_end) in enumerate(
                pairwise(words.offsets.tolist())
            )
            for start, length, budget in rule.passages(item_end - item_start)
        ]
        item_indices, starts, lengths, budgets = (
            np.array(specs, np.int64).reshape(-1, 4).T
        )
        group_keys = 2 * (np.log(lengths) // np.log(_SIZE_GROUP_RATIO)) + (budgets > 0)
        rng = np.random.default_rng(seed)
        self._groups = []
        for group_key in np.unique(group_keys):
            mask = group_keys == group_key
            passages = Passages(
                words.hashes, starts[mask], lengths[mask], budgets[mask]
            )
            self._groups.append(
                _SizeGroup(passages, item_indices[mask], rule.recall, rng)
            )

    def search(self, batch: pa.Array) -> pa.Array:
        """Return the leaks in each text, keeping the one with the most matching words per item."""
        texts = batch.to_pylist()
        words = self._splitter.split(texts)
        best: list[dict] = [{} for _ in texts]
        for group in self._groups:
            for text_idx, item_idx, start, end, length, edits in group.matches(words):
                match = (edits - length, edits, start, end)
                item_id = self._item_ids[item_idx]
                best[text_idx][item_id] = min(match, best[text_idx].get(item_id, match))
        leak_type = pa.struct(dict.fromkeys(LEAK_FIELDS, pa.int64()))
        return pa.array(list(map(self._located, texts, best)), pa.list_(leak_type))

    def _located(self, text: str, matches: dict) -> list[tuple]:
        if not matches:
            return []
        starts, ends = self._splitter.locate(text)
        return [
            (
                item_id,
                starts[start_word],
                ends[end_word - 1],
                edits - neg_matched,
                edits,
            )
            for item_id, (neg_matched, edits, start_word, end_word) in matches.items()
        ]


class _SizeGroup:
    """Passages of similar length, searched with a window the size of the shortest passage."""

    def __init__(
        self,
        passages: Passages,
        item_indices: np.ndarray,
        recall: float,
        rng: np.random.Generator,
    ) -> None:
        self._passages = passages
        self._items = item_indices
        self._tables = build_hash_tables(passages, recall, rng)
        offsets = np.minimum(
            np.arange(passages.lengths.max()), passages.lengths[:, None] - 1
        )
        self._vocabulary = HashFilter(
            passages.words[passages.starts[:, None] + offsets]
        )

    def matches(self, words: WordBatch) -> Iterator[list[int]]:
        """Yield verified matches as [text, item, start word, end word, passage length, edits]."""
        starts = self._window_starts(words.hashes)
        if len(starts):
            candidates = (
                pairs
                for table in self._tables
                for pairs in table.collisions(words.hashes, starts)
            )
            for passage_ids, positions in _iter_distinct_batches(candidates):
                yield from self._verify(words, passage_ids, positions).tolist()

    def _window_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Prune windows with more out-of-vocabulary words than allowed edits; no match is lost."""
        oov_cum = np.cumsum(
            np.append(False, ~self._vocabulary.may_hold(hashes)), dtype=np.int32
        )
        is_candidate = np.zeros(len(hashes), bool)
        lengths = self._passages.lengths
        budgets = self._passages.budgets
        for budget in np.unique(budgets):
            length = lengths[budgets == budget].min()
            oov_at_end = np.append(oov_cum, np.full(length, oov_cum[-1]))[length:-1]
            is_candidate |= oov_at_end - oov_cum[:-1] <= budget
        return np.flatnonzero(is_candidate)

    def _verify(
        self, words: WordBatch, passage_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        passages = self._passages
        lengths = passages.lengths[passage_ids]
        budgets = passages.budgets[passage_ids]
        midpoints = np.clip(positions + lengths // 2, 0, len(words.hashes) - 1)
        text_idx = np.searchsorted(words.offsets, midpoints, side="right") - 1
        starts = np.maximum(positions - budgets, words.offsets[text_idx])
        widths = (
            np.minimum(positions + lengths + budgets, words.offsets[text_idx + 1])
            - starts
        )
        candidates = Passages(
            passages.words, passages.starts[passage_ids], lengths, budgets
        )
        edits, start, end = align_passages(candidates, words.hashes, starts, widths)
        offset = starts - words.offsets[text_idx]
        columns = [
            text_idx,
            self._items[passage_ids],
            offset + start,
            offset + end,
            lengths,
            edits,
        ]
        return np.column_stack(columns)[edits <= budgets]


def align_passages(
    passages: Passages, words: np.ndarray, window_starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return each passage's edit distance to the closest span in its window of ``words``, and that
    span's start and end within the window. Distances are exact up to the edit budget; a larger
    value only means that the budget was exceeded.

    The dynamic programme is vectorised across passages and advances one word at a time. Each cell
    encodes ``edits * edit_cost + start_column``, where ``start_column`` is the alignment's start.
    """
    columns = np.arange(widths.max() + 1, dtype=np.int32)[:, None]
    edit_cost = len(columns)
    results = np.tile(passages.budgets + 1, (3, 1))
    active = np.arange(len(window_starts))
    windows = words.take(window_starts + columns[:-1], mode="clip")
    cells = np.repeat(columns, len(active), axis=1)
    for word_idx in range(passages.lengths.max()):
        mismatches = windows != passages.words[passages.starts[active] + word_idx]
        substitution_costs = cells[:-1] + mismatches * np.int32(edit_cost)
        cells += edit_cost
        np.minimum(cells[1:], substitution_costs, out=cells[1:])
        cells = np.minimum.accumulate(cells - columns * edit_cost) + columns * edit_cost

        complete = passages.lengths[active] == word_idx + 1
        last_row = np.where(
            columns <= widths[active[complete]], cells[:, complete], np.int32(2**31 - 1)
        )
        ends = (last_row // edit_cost).argmin(axis=0)
        results[:, active[complete]] = (
            *divmod(last_row[ends, np.arange(len(ends))], edit_cost),
            ends,
        )
        keep = np.flatnonzero(
            ~complete & (cells.min(axis=0) // edit_cost <= passages.budgets[active])
        )
        if len(keep) < len(active):
            active = active[keep]
            cells = cells.take(keep, 1)
            windows = windows.take(keep, 1)
    return results


def _iter_distinct_batches(candidates: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer candidate pairs (one per column), deduplicate each buffer and yield bounded batches."""

    def deduplicate_and_split(buffer: list[np.ndarray]) -> list[np.ndarray]:
        pairs = np.concatenate(buffer, axis=1)
        pairs = pairs[:, np.lexsort(pairs)]
        pairs = pairs[:, np.append(True, np.diff(pairs).any(axis=0))]
        return np.split(
            pairs, range(_CANDIDATES_PER_STEP, pairs.shape[1], _CANDIDATES_PER_STEP), 1
        )

    buffer, count = [], 0
    for pairs in candidates:
        buffer.append(pairs)
        count += pairs.shape[1]
        if count >= _CANDIDATES_PER_STEP:
            yield from deduplicate_and_split(buffer)
            buffer, count = [], 0
    if buffer:
        yield from deduplicate_and_split(buffer)
