import hashlib
import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultdesk.llm import queries
from faultdesk.llm.bpe import Encoder, decode_documents, encode_documents
from faultdesk.llm.bpe_automaton import START_STATE, TokenAutomaton
from faultdesk.llm.tokenizer_file import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def tokenizers(request):
    path = queries.tokenizer_path(request.param)
    tokenizer_file = TokenizerFile.read(path)
    return tokenizer_file, Encoder(tokenizer_file), Tokenizer.from_file(path)


def generate_random_merges(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 9:
        pair = tuple(rng.randrange(2 + len(merges)) for _ in range(2))
        merges.setdefault(pair, 2 + len(merges))
    return [(*pair, merged) for pair, merged in merges.items()]


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for position in range(len(word)):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_accepts_only_canonical_tokenization(seed):
    merges = generate_random_merges(seed)
    automaton = TokenAutomaton([0, 1], merges)
    for word in (
        word for length in range(9) for word in product([0, 1], repeat=length)
    ):
        assert automaton.encode(word) == apply_merges_sequentially(word, merges)

    symbols_by_token = {0: [0], 1: [1]}
    for left, right, merged in merges:
        symbols_by_token[merged] = symbols_by_token[left] + symbols_by_token[right]
    for tokens in product(symbols_by_token, repeat=3):
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        word = [symbol for token in tokens for symbol in symbols_by_token[token]]
        assert (state is not None) == (
            apply_merges_sequentially(word, merges) == list(tokens)
        )


def test_rejects_merge_of_undefined_token():
    with pytest.raises(ValueError, match="two earlier ones"):
        TokenAutomaton([0, 1], [(0, 3, 2), (0, 1, 3)])


def test_rejects_tokenizer_with_unsupported_feature(tmp_path):
    with open(queries.tokenizer_path(WORD_LEVEL), encoding="utf-8") as file:
        config = json.load(file) | {"normalizer": {"type": "StripAccents"}}
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="StripAccents"):
        TokenizerFile.read(str(tmp_path / "changed.json"))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(max_size=8) | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "Σ"])
    )
)
def test_encoding_matches_hugging_face_for_arbitrary_text(tokenizers, parts):
    _, encoder, hf_tokenizer = tokenizers
    text = "".join(parts)
    expected = hf_tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_encoding_matches_hugging_face_for_basic_multilingual_plane(tokenizers):
    _, encoder, hf_tokenizer = tokenizers
    code_points = [code for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{chr(code)}!" for code in code_points[n : n + 16])
        for n in range(0, len(code_points), 16)
    ]
    expected = [
        encoding.ids
        for encoding in hf_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_matches_hugging_face_for_edge_case_and_long_texts(
    spark, tokenizers
):
    tokenizer_file, _, hf_tokenizer = tokenizers
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|><|ENDOFTEXT|> b",
        "ha" * 50_000,
        prose(1, 250_000),
    ]
    result = decode_documents(
        encode_documents(documents(spark, texts), tokenizer_file), tokenizer_file
    )
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == hf_tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded == (text or "") or not tokenizer_file.decodes_bytes
    assert get_physical_plan(result).count("ArrowEvalPython") == 2
    assert "Exchange" not in get_physical_plan(result)


def test_decoding_skips_unknown_token_ids(spark, tokenizers):
    tokenizer_file, _, hf_tokenizer = tokenizers
    rows = [(0, [500, None, -1, 10**6, 600]), (1, None), (2, []), (3, [158])]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    expected = [hf_tokenizer.decode([500, 600]), "", "", hf_tokenizer.decode([158])]
    assert (
        collect_sorted_by_id(decode_documents(encoded_df, tokenizer_file), "decoded")
        == expected
    )


def test_query_hashes_token_ids_and_decoded_text(spark, sample_dir):
    hf_tokenizer = Tokenizer.from_file(queries.tokenizer_path(WORD_LEVEL))
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    for row, text in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir)),
        texts,
        strict=True,
    ):
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )
