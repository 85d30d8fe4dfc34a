"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import regex
import tokenizers

from faultdesk.llm.bpe_automaton import Merge

# The pattern that the ByteLevel pre-tokenizer splits on when "use_regex" is set.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_WORD_CHAR = regex.compile(r"[^\x00-\u021f](?<=[\p{L}\p{N}\p{M}])")
_CHARACTER_CLASS = re.compile(r"\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdD\W]")


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, otherwise one from U+0100 upward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class PreTokenizer:
    """Normalises text and splits it into words that are encoded independently."""

    def __init__(self, config: dict, library_normalizer: object | None) -> None:
        steps = _get_steps(config["normalizer"], "normalizers")
        self._normalizers = [_build_normalizer(step) for step in steps]
        self._pattern = _get_word_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._word = _compile_pattern(self._pattern)
        _require_supported(not self._word.groups, "capture groups in the word pattern")
        self._library_normalizer = library_normalizer

    def words(self, text: str) -> list[str]:
        """Return the words of the normalised text, in order.

        Python and the ``tokenizers`` library use different Unicode versions, so text containing a
        recently added letter, digit or mark falls back to the library's implementation.
        """
        if text.isascii() or not any(
            map(_is_astral_or_post_unicode_3_2, set(_NON_LATIN_WORD_CHAR.findall(text)))
        ):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._word.findall(text)
        if self._library_normalizer:
            text = self._library_normalizer.normalize_str(text)
        word_regex = tokenizers.Regex(self._pattern)
        splitter = tokenizers.pre_tokenizers.Split(word_regex, "removed", invert=True)
        return [word for word, _ in splitter.pre_tokenize_str(text)]


@dataclass(frozen=True)
class TokenizerFile:
    """The parsed contents of a tokenizer file."""

    vocabulary: dict[str, int]
    merges: list[Merge]
    special_tokens: dict[str, int]
    word_end: str
    pre_tokenizer: PreTokenizer
    decodes_bytes: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local tokenizer file, raising ``ValueError`` if it uses an unsupported feature.

        Truncation, padding and post-processor settings are ignored.
        """
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(model["type"] == "BPE", f"a {model['type']} model")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[option] for token in added_tokens),
                f"an added token with {option}",
            )
        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"a {decoder} decoder")

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            vocabulary=vocab,
            merges=[
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in pairs
            ],
            special_tokens={token["content"]: token["id"] for token in added_tokens},
            word_end=model.get("end_of_word_suffix") or "",
            pre_tokenizer=PreTokenizer(
                config, tokenizers.Tokenizer.from_str(content).normalizer
            ),
            decodes_bytes=decoder == "ByteLevel",
        )


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    step_type = step["type"]
    if step_type in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step_type)
    if step_type == "Lowercase":
        # The library lowercases each character independently, so the final-sigma rule never applies.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(step_type == "Replace", f"a {step_type} normalizer")
    pattern = _compile_pattern(
        step["pattern"].get("Regex") or re.escape(step["pattern"]["String"])
    )
    replacement = step["content"].replace("\\", "\\\\")
    return lambda text: pattern.sub(replacement, text)


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Tokenizers with this pre-tokenizer are not supported: {steps}")


def _compile_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern for the faster ``re`` engine, expanding Unicode classes into ranges.

    Assumes that every input character outside the Basic Multilingual Plane (BMP) is a symbol, such
    as an emoji.
    """
    bmp_chars = "".join(map(chr, range(0x10000)))

    def expand_class(class_match: re.Match) -> str:
        runs = regex.findall(f"{class_match[0]}+", bmp_chars)
        if regex.match(class_match[0], "\N{GRINNING FACE}"):
            runs.append("\U00010000\U0010ffff")
        return (
            "["
            + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            + "]"
        )

    return re.compile(_CHARACTER_CLASS.sub(expand_class, pattern))


def _is_astral_or_post_unicode_3_2(character: str) -> bool:
    return ord(character) > 0xFFFF or unicodedata.ucd_3_2_0.category(character) == "Cn"


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"Tokenizers with {feature} are not supported")
