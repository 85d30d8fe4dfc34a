import math
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from faultdesk.llm import queries
from faultdesk.llm.token_counts import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    PrefixTrie,
    UnigramModel,
    count_tokens,
    pre_tokenize,
    read_piece_scores,
    aggregate_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)


def enumerate_segmentations(word, scores):
    """Return (score, negated token count) for every segmentation of the word."""
    if not word:
        return [(0, 0)]
    prefixes = [
        (n, scores[word[:n]], 1) for n in range(1, len(word) + 1) if word[:n] in scores
    ]
    if word[0] not in scores:
        prefixes.append(
            (1, min(scores.values()) - UNKNOWN_PENALTY, len(word[0].encode()))
        )
    return [
        (score + suffix_score, negated_count - token_count)
        for length, score, token_count in prefixes
        for suffix_score, negated_count in enumerate_segmentations(
            word[length:], scores
        )
    ]


def test_trie_stores_shared_prefix_once():
    trie = PrefixTrie(["tent", "tea", "ten", "a"])
    assert "".join(trie.characters) == "ateant"
    assert list(trie.depths) == [1, 1, 2, 3, 3, 4]
    assert trie.terminals == {0: 3, 3: 1, 4: 2, 5: 0}


@pytest.mark.parametrize("seed", range(10))
def test_count_uses_best_segmentation_and_breaks_ties_by_fewest_tokens(seed):
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("ab é", k=rng.randint(1, 4))) for _ in range(60)]
    scores = {piece: -rng.randint(1, 4) for piece in pieces}
    texts = ["".join(rng.choices("aabb é🙂\n", k=14)) for _ in range(80)]
    for actual, text in zip(
        UnigramModel(scores).count(pa.array(texts)).to_pylist(), texts
    ):
        best_segmentations = [
            max(enumerate_segmentations(word, scores)) for word in pre_tokenize(text)
        ]
        assert actual == {
            "n_pre_tokens": len(best_segmentations),
            "n_tokens": -sum(negated_count for _, negated_count in best_segmentations),
            "log_probability": sum(score for score, _ in best_segmentations),
        }


def test_counts_match_reference_unigram_tokenizer(spark, sample_dir):
    scores = read_piece_scores(queries.tokenizer_path(queries.SENTENCEPIECE_FILE))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    reserved_pieces = [
        (piece, -1.0)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram([*reserved_pieces, *scores.items()], 0, byte_fallback=True)
    )

    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        "indented\n        code  ",
        "ha" * 50_000,
        prose(1, 100_000),
    ]
    counts_df = count_tokens(documents(spark, texts), UnigramModel(scores))
    normalized_texts = [
        f" {text}".replace(" ", SPACE_MARKER) if text else "" for text in texts
    ]
    assert collect_sorted_by_id(counts_df, "n_tokens") == [
        len(encoding.ids) for encoding in tokenizer.encode_batch(normalized_texts)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_total_count_is_close_to_sentencepiece(spark, sample_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    totals = aggregate_token_counts(queries.token_counts(spark, sample_dir)).first()
    assert totals.n_documents == len(texts)
    assert totals.n_tokens == pytest.approx(
        sum(map(len, tokenizer.encode(texts))), rel=0.05
    )
