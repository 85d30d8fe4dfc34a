"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Transitions are labelled with tokens. Of all tokenizations of a word, the DFA accepts only the BPE
encoding. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024),
and Cognetta and Okazaki, "Tokenization as Finite-State Transduction" (2024).
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

START_STATE = 0
_NO_TOKEN = -1


class TokenAutomaton:
    """A tokenization DFA built from base tokens and a list of merge rules.

    Construction starts with a single state that accepts any base token. Each merge of ``left`` and
    ``right`` then adds a gadget: a transition on the merged token alongside every ``left``
    transition, going to the target of ``right``, and a new target state for ``left``, which is a
    copy of the old one without its ``right`` transition.

    All transitions on a token share one target state, so the transition table stores only the
    target per token and the missing transitions per state. Columns are ordered so that the tokens
    that inherit a token's transitions immediately precede it, which lets each row store its missing
    transitions as a few ranges.
    """

    def __init__(self, base: Sequence[int], merges: Sequence[Merge]) -> None:
        expansions = _expand_to_base_tokens(base, merges)
        self._width = max(expansions) + 1
        self._lengths = [len(expansions.get(token, ())) for token in range(self._width)]
        self._columns, subtree_starts = _order_columns(base, merges, self._width)
        self._targets = dict.fromkeys(base, START_STATE)
        self._missing = {START_STATE: array("I")}
        for state, merge in enumerate(merges, START_STATE + 1):
            self._add_gadget(merge, state, subtree_starts)
        self._missing = {
            state: self._missing[state]
            for state in {START_STATE, *self._targets.values()}
        }
        self._index_labels({token: expansions[token] for token in self._targets})

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or ``None`` if there is no such transition."""
        if bisect_right(self._missing[state], self._columns[token]) % 2:
            return None
        return self._targets.get(token)

    def encode(self, word: Sequence[int]) -> list[int]:
        """Return the BPE encoding of a word, given as a sequence of base tokens.

        Uses longest-match search with backtracking. No two accepted paths cover the same prefix, so
        backtracking never reaches a position twice and the search runs in linear time.
        """
        path, states, position = [], [START_STATE], 0
        token = self._longest_label(word, position)
        while position < len(word):
            if token == _NO_TOKEN:
                states.pop()
                position -= self._lengths[path[-1]]
                token = self._shorter[path.pop()]
            elif (next_state := self.step(states[-1], token)) is None:
                token = self._shorter[token]
            else:
                path.append(token)
                states.append(next_state)
                position += self._lengths[token]
                token = self._longest_label(word, position)
        return path

    def _add_gadget(
        self, merge: Merge, new_state: int, subtree_starts: list[int]
    ) -> None:
        """Apply a merge. ``subtree_starts`` holds each token's first unmerged descendant column."""
        left, right, merged = merge
        left_target = self._targets.get(left)
        merged_target = None if left_target is None else self.step(left_target, right)
        if merged_target is not None:
            missing_range = subtree_starts[right], self._columns[right] + 1
            self._missing[new_state] = _add_range(
                self._missing[left_target], *missing_range
            )
            self._targets[merged] = merged_target
            self._targets[left] = new_state
        subtree_starts[left] = self._columns[merged] + 1

    def _index_labels(self, expansions: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of the tokens and link each token to its longest proper prefix token."""
        self._children: dict[int, int] = {}
        self._longest = [_NO_TOKEN]
        self._shorter = [_NO_TOKEN] * self._width
        for token in sorted(expansions, key=self._lengths.__getitem__):
            node = 0
            for symbol in expansions[token]:
                edge = node * self._width + symbol
                if edge not in self._children:
                    self._children[edge] = len(self._longest)
                    self._longest.append(self._longest[node])
                node = self._children[edge]
            self._shorter[token], self._longest[node] = self._longest[node], token

    def _longest_label(self, word: Sequence[int], start: int) -> int:
        node = 0
        children = self._children
        width = self._width
        for position in range(start, len(word)):
            child = children.get(node * width + word[position])
            if child is None:
                break
            node = child
        return self._longest[node]


def _expand_to_base_tokens(
    base: Sequence[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    expansions = {token: (token,) for token in base}
    for left, right, merged in merges:
        if merged in expansions or left not in expansions or right not in expansions:
            raise ValueError(
                "Every merge must make a new token out of two earlier ones"
            )
        expansions[merged] = expansions[left] + expansions[right]
    return expansions


def _order_columns(
    base: Sequence[int], merges: Sequence[Merge], width: int
) -> tuple[list[int], list[int]]:
    """Return each token's post-order column and subtree start; ``left`` is ``merged``'s parent."""
    subtree_sizes = [1] * width
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    subtree_starts, offset = [0] * width, 0
    for token in base:
        subtree_starts[token], offset = offset, offset + subtree_sizes[token]
    columns = subtree_starts.copy()
    for left, _, merged in merges:
        subtree_starts[merged] = columns[merged] = columns[left]
        columns[left] += subtree_sizes[merged]
    return columns, subtree_starts


def _add_range(bounds: array, start: int, end: int) -> array:
    """Merge ``[start, end)`` into a set of disjoint ranges, stored as a sorted array of bounds."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return bounds[:lo] + array("I", new_bounds) + bounds[hi:]
