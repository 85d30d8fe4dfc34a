"""Credential detection in text using only native Spark expressions.

Known secret formats are matched by regex. Other keys are detected by their sliding-window Shannon
entropy, which is higher than that of natural language.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.arrays import bind_once, prefix_scan, prefix_sum, generate_array
from faultdesk.llm.frames import text_or_empty

# Number of characters before a candidate that are checked against the allow-list.
_CONTEXT_CHARS = 40
# Entropy sums are fixed-point integers so that incremental updates accumulate no rounding error.
_SCALE = 1_000_000


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule: ``group`` of ``pattern`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: some ``window`` of an ``alphabet`` run must reach ``min_bits`` per char."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a high-entropy candidate by matching its value or preceding text."""

    values: tuple[str, ...] = (
        r"^[0-9_-]+$",  # numbers
        r"^(?:[A-Z]*+[a-z]{2,}+|[A-Z]++(?![a-z])|[/_-])++$",  # words, identifiers and paths
        r"^(?!.*([a-z][0-9]+[a-z]|[A-Z+]))([^/_-]*+[/_-]){2}",  # slugs and paths with numbers
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
        r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",  # documentation placeholders
        r"(?i)abcdefgh|01234567",  # sequential characters
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(sha-?\d+(sum)?|md5(sum)?|checksum|digest|commit|etag|integrity)\W{0,4}$",
        r";base64,$",
    )

    def clears(self, candidate: Column) -> Column:
        """Return whether any allow-list pattern matches the candidate's value or context."""
        is_allowed = F.lit(False)
        for field, patterns in (("value", self.values), ("context", self.contexts)):
            for pattern in patterns:
                is_allowed |= candidate[field].rlike(pattern)
        return is_allowed


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=26, min_bits=3.6
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add or replace the ``secrets`` column: the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code points, and ends are exclusive. Findings are sorted by start, with
    ties broken by rule order. All leftmost, non-overlapping matches of each pattern are reported.
    A high-entropy run is reported unless it is allow-listed or nested within another finding.

    A null or empty text has no findings, and long texts are not truncated. Rows are scanned
    independently, without a shuffle, so duplicate rows are preserved and empty input produces
    empty output.
    """
    rule_matches = [_find_pattern_matches(rule) for rule in patterns] + [
        _find_high_entropy_matches(rule, allowed) for rule in char_classes
    ]
    spans = F.concat(
        *(_to_spans(matches, rank) for rank, matches in enumerate(rule_matches))
    )
    kinds = F.array(*(F.lit(rule.kind) for rule in [*patterns, *char_classes]))
    findings = F.transform(
        F.sort_array(_drop_nested_spans(spans, always=len(patterns))),
        lambda span: F.struct(kinds[span.rank].alias("kind"), span.start, span.end),
    )
    return docs.withColumn(
        "secrets", findings.cast("array<struct<kind:string,start:long,end:long>>")
    )


def max_window_entropy(value: Column, rule: CharacterClass) -> Column:
    """Return the maximum window entropy of ``value`` in bits per character, or null if too short.

    With counts ``c`` in a window of size ``w``, the entropy is ``log2(w) - sum(c * log2(c)) / w``.
    Each step of the window changes two counts, so the sum is updated incrementally.
    """
    terms = [
        round(_SCALE * count * math.log2(count or 1))
        for count in range(rule.window + 2)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        return generate_array(
            F.lit(0),
            F.size(symbols),
            lambda i: F.struct(
                symbols[i].alias("entering"),
                F.coalesce(F.get(symbols, i - rule.window), F.lit(-1)).alias("leaving"),
                (i + 1 >= rule.window).alias("full"),
            ),
        )

    def slide_window(acc: Column, step: Column) -> Column:
        base_count = acc.counts[step.entering] - (step.entering == step.leaving).cast(
            "int"
        )
        decrement = F.when(
            step.leaving >= 0, deltas[acc.counts[step.leaving] - 1]
        ).otherwise(0)
        total = acc.total - decrement + deltas[base_count]
        counts = F.transform(
            acc.counts,
            lambda count, symbol: F.when(symbol == step.entering, base_count + 1)
            .when(symbol == step.leaving, count - 1)
            .otherwise(count),
        )
        return make_state(counts, total, F.least(acc.least, F.when(step.full, total)))

    symbols = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(rule.alphabet), char) - 1
    )
    zero_counts = F.array_repeat(F.lit(0), len(rule.alphabet))
    initial_state = make_state(
        zero_counts, F.lit(0).cast("long"), F.lit(None).cast("long")
    )
    min_total = F.aggregate(
        bind_once(symbols, build_steps), initial_state, slide_window
    ).least
    return math.log2(rule.window) - min_total / (_SCALE * rule.window)


def _find_pattern_matches(rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(_find_regex_matches(rule.pattern), meets_min_length)


def _find_high_entropy_matches(rule: CharacterClass, allowed: AllowList) -> Column:
    return F.filter(
        _find_regex_matches(f"[{re.escape(rule.alphabet)}]{{{rule.window},}}"),
        lambda run: ~allowed.clears(run)
        & (max_window_entropy(run.value, rule) >= rule.min_bits),
    )


def _find_regex_matches(pattern: str) -> Column:
    """Return the ``value``, ``end`` and ``context`` of each match.

    Spark's regex extraction returns no offsets, so they are computed as a prefix sum of the lengths
    of the matches and the gaps between them.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind_once(
            prefix_sum(strides),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    ends[i + 1].alias("end"),
                    F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                        "context"
                    ),
                ),
            ),
        )

    def build_matches(values: Column) -> Column:
        matches = bind_once(
            F.split(text_or_empty(), pattern), lambda gaps: add_offsets(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), build_matches
    )


def _to_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match.end - F.length(match.value)
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), match.end.alias("end")
        )

    return F.transform(matches, to_span)


def _drop_nested_spans(spans: Column, always: int) -> Column:
    """Drop spans nested within another span, except those with a rank less than ``always``."""

    def filter_nested(ordered: Column) -> Column:
        return bind_once(
            prefix_scan(ordered.end, lambda max_end, end: F.greatest(max_end, end)),
            lambda max_ends: F.filter(
                ordered, lambda span, i: (span.rank < always) | (span.end > max_ends[i])
            ),
        )

    keyed = F.transform(
        spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
    )
    return bind_once(F.sort_array(keyed).span, filter_nested)
