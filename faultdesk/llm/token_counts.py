"""Count tokens under a unigram model without materializing the tokens.

Each pre-token is segmented into the pieces with the highest total log-probability (Viterbi). The
best segmentation of a prefix does not depend on the rest of the word, so the distinct pre-tokens of
a batch are stored in a trie and the forward pass runs once per node instead of once per character.
"""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.frames import (
    make_arrow_udf,
    struct_array,
    text_or_empty,
    with_struct_fields,
)

# SentencePiece's whitespace marker and its score penalty for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_PRE_TOKEN = re.compile(" *[^ \n]+| +|\n")
# Bytes of text that share one trie.
_TRIE_SLICE_SIZE = 1 << 23
# Scores are fixed-point integers (millionths), so sums do not depend on the order of addition.
_SCALE = 1_000_000


class PrefixTrie:
    """A trie of distinct, non-empty words, stored as a list of nodes in depth-first order.

    A node's parent is the closest preceding node whose depth is one less. ``terminals`` maps each
    word's final node to the index of that word in ``words``.
    """

    def __init__(self, words: Sequence[str]) -> None:
        self.depths = array("I")
        self.characters: list[str] = []
        self.terminals: dict[int, int] = {}
        previous = ""
        for word_index in sorted(range(len(words)), key=words.__getitem__):
            word, prefix_length = words[word_index], 0
            for char, previous_char in zip(word, previous):
                if char != previous_char:
                    break
                prefix_length += 1
            self.depths.extend(range(prefix_length + 1, len(word) + 1))
            self.characters.extend(word[prefix_length:])
            self.terminals[len(self.depths) - 1] = word_index
            previous = word


class UnigramModel:
    """A unigram tokenizer model. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._unknown = round(
            _SCALE * (min(scores.values(), default=0) - UNKNOWN_PENALTY)
        )
        # Vocabulary trie: character keys map to child nodes, and the empty key holds the score.
        self._pieces: dict = {}
        for piece, score in scores.items():
            node = self._pieces
            for character in piece.replace(SPACE_MARKER, " "):
                node = node.setdefault(character, {})
            node[""] = round(_SCALE * score)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each text."""
        pre_token_ids: dict[str, int] = defaultdict(count().__next__)
        ids_per_text = [
            np.array(list(map(pre_token_ids.__getitem__, pre_tokenize(text))), np.int32)
            for text in texts.to_pylist()
        ]
        trie = PrefixTrie(list(pre_token_ids))
        pre_token_stats = np.zeros((len(pre_token_ids), 2), np.int64)
        for node, best in enumerate(self._forward(trie)):
            if node in trie.terminals:
                pre_token_stats[trie.terminals[node]] = best
        totals = np.array([pre_token_stats[ids].sum(axis=0) for ids in ids_per_text])
        return struct_array(
            n_pre_tokens=np.array([len(ids) for ids in ids_per_text]),
            n_tokens=totals[:, 1],
            log_probability=totals[:, 0] / _SCALE,
        )

    def _forward(self, trie: PrefixTrie) -> Iterator[tuple[int, int]]:
        """Yield the score and token count of the best segmentation of each node's prefix.

        Each node on the current path tracks its partial piece matches, along with the best
        segmentation of the text before each match. The last entry is the empty match that starts at
        the node.
        """
        root = self._pieces
        path = [[(root, 0, 0)]]
        for depth, character in zip(trie.depths, trie.characters):
            del path[depth:]
            best_score, best_n_tokens = -math.inf, 0
            if "" not in root.get(character, ()):
                _, score, n_tokens = path[-1][-1]
                best_score = score + self._unknown
                best_n_tokens = n_tokens + len(character.encode())
            active_matches = []
            for piece_node, score, n_tokens in path[-1]:
                if character in piece_node:
                    piece_node = piece_node[character]
                    active_matches.append((piece_node, score, n_tokens))
                    if "" in piece_node:
                        total = score + piece_node[""]
                        if total > best_score or (
                            total == best_score and n_tokens < best_n_tokens
                        ):
                            best_score, best_n_tokens = total, n_tokens + 1
            active_matches.append((root, best_score, best_n_tokens))
            path.append(active_matches)
            yield best_score, best_n_tokens


def pre_tokenize(text: str) -> list[str]:
    """Prepend a space, then split the text into words (with their leading spaces) and newlines."""
    return _PRE_TOKEN.findall(" " + text.replace(SPACE_MARKER, " ")) if text else []


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the log-probability of each non-reserved piece from a local SentencePiece model file.

    Unigram models store log-probabilities directly. BPE models store integer frequency ranks, which
    are converted using Zipf's law: the piece of rank ``r`` is ``r`` times less likely than the
    first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` columns for each text.

    Ties between equally likely segmentations go to the one with fewer tokens. Null or empty texts
    yield zeros, and long texts are not truncated. No shuffle is needed: duplicate rows are kept and
    empty input yields empty output. Existing columns with the same names are overwritten.
    """
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return with_struct_fields(
        docs, make_arrow_udf(model.count, schema, _TRIE_SLICE_SIZE)(text_or_empty())
    )


def aggregate_token_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_documents`` and total ``n_tokens`` per group; null keys form their own group."""
    return counts_df.groupBy(*keys).agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
    )
