"""BPE encoding and decoding of documents with a tokenization automaton.

The automaton is compiled once and shipped to the tasks; its size depends only on the vocabulary.
Encoding and decoding both run within each partition and need no shuffle.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.bpe_automaton import TokenAutomaton
from faultdesk.llm.frames import (
    make_arrow_udf,
    list_array,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from faultdesk.llm.tokenizer_file import TokenizerFile, byte_alphabet

# Limits for the per-task encoding cache: number of words, and word length in characters.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize ``text``, adding the ``token_ids`` and ``n_tokens`` columns.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears in the text is encoded as that token. Null or empty text gives no ids, and long text is
    never truncated. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with the output names are overwritten.
    """
    encode_udf = make_arrow_udf(Encoder(tokenizer).encode, "array<int>")
    encoded_df = docs.withColumn("token_ids", encode_udf(text_or_empty()))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``token_ids``, including special tokens, adding or overwriting ``decoded``.

    A tokenizer with a byte-level decoder reproduces the original text. One without a decoder gives
    the vocabulary's token strings joined by spaces. Null and out-of-vocabulary ids are skipped, and
    a null list decodes to an empty string.
    """
    decode_udf = make_arrow_udf(Decoder(tokenizer).decode, "string", slice_size=1 << 18)
    return encoded_df.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task."""
    encoder = Encoder(tokenizer)
    decoder = Decoder(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        token_counts = ids.value_lengths().cast(pa.int64())
        return struct_array(
            token_ids=ids, n_tokens=token_counts, decoded=decoder.decode(ids)
        )

    return_schema = "token_ids array<int>, n_tokens long, decoded string"
    return with_struct_fields(
        docs, make_arrow_udf(round_trip, return_schema)(text_or_empty())
    )


class Encoder:
    """Encodes text as token ids."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        self._split = tokenizer.pre_tokenizer.words
        self._encodings = _WordEncodingCache(tokenizer)
        self._special_ids = tokenizer.special_tokens
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        return list_array(np.concatenate(encoded), [len(ids) for ids in encoded])

    def _encode_text(self, text: str) -> np.ndarray:
        ids = array("i")
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                ids.append(self._special_ids[segment])
            else:
                ids.frombytes(
                    b"".join(map(self._encodings.__getitem__, self._split(segment)))
                )
        return np.frombuffer(ids, np.int32)


class _WordEncodingCache(dict):
    """Maps words to packed token ids, running the automaton on a cache miss."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        vocab = tokenizer.vocabulary
        self._inner = [vocab[symbol] for symbol in byte_alphabet()]
        self._final = [vocab[symbol + tokenizer.word_end] for symbol in byte_alphabet()]
        self._automaton = TokenAutomaton(
            sorted({*self._inner, *self._final}), tokenizer.merges
        )

    def __missing__(self, word: str) -> bytes:
        *leading_bytes, last_byte = word.encode()
        symbols = [*map(self._inner.__getitem__, leading_bytes), self._final[last_byte]]
        packed_ids = array("i", self._automaton.encode(symbols)).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


class Decoder:
    """Decodes token ids to text by looking up and joining each token's bytes."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        id_to_bytes = {
            token_id: (
                bytes(map(symbol_to_byte.get, token))
                if tokenizer.decodes_bytes and symbol_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (
                tokenizer.vocabulary | tokenizer.special_tokens
            ).items()
        }
        # The last entry is a null sentinel for unknown ids.
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if tokenizer.decodes_bytes else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the text for each list of ids, replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._labels) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._labels.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        row_indices = (
            pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
        )
        token_lists = list_array(
            tokens.drop_null(), np.bincount(row_indices, minlength=len(id_lists))
        )
        byte_strings = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )
