"""Rule-based document quality filtering using only native Spark expressions.

Two base rules reject very short and very repetitive texts. The remaining texts are scored by the
likelihood ratio of their hashed n-grams in a trusted corpus versus the raw corpus. This is the
importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), here normalised by length and compared with a threshold instead of used for resampling.
"""

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.arrays import bind_once, generate_array
from faultdesk.llm.frames import text_or_empty, with_struct_fields

# List characters individually: Java matches such a character class much faster than ranges.
_CONTROL_WHITESPACE = r"\t\n\x0B\f\r"
_PUNCTUATION = f"[{re.escape(string.punctuation)}]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
# Smoothing pseudocount, added to a bucket's trusted count and to the count expected from raw text.
_PRIOR_COUNT = 20
# Log-ratios are stored as fixed-point integers so that their sums are exact.
_SCALE = 10_000


@dataclass(frozen=True)
class NgramRatio:
    """Log-ratio of trusted to raw probability for each hash bucket of unigrams and bigrams."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 14
    ) -> "NgramRatio":
        """Fit weights from the n-gram counts of both corpora; a task shuffles one row per bucket.

        The trusted distribution is smoothed towards the raw one where its counts are small, so the
        weights shrink towards zero as the trusted corpus gets smaller.
        """
        texts = trusted.select("text", F.lit(True).alias("trusted")).unionByName(
            raw.select("text", F.lit(False).alias("trusted"))
        )
        bucket_ids = F.array(
            *_ngram_buckets(F.col("token"), F.col("successor"), buckets)
        )
        ngrams = (
            texts.select("trusted", _tokenize().alias("tokens"))
            .select("trusted", F.inline(_to_bigrams(F.col("tokens"))))
            .select("trusted", F.explode(bucket_ids).alias("bucket"))
        )
        counts = {True: [0] * buckets, False: [1] * buckets}
        for is_trusted, bucket, count in (
            ngrams.groupBy("trusted", "bucket").count().collect()
        ):
            counts[is_trusted][bucket] += count
        trusted_total = sum(counts[True])
        raw_total = sum(counts[False])
        raw_probs = [count / raw_total for count in counts[False]]
        ratios = [
            (count + _PRIOR_COUNT) / (trusted_total * prob + _PRIOR_COUNT)
            for count, prob in zip(counts[True], raw_probs)
        ]
        normalizer = sum(ratio * prob for ratio, prob in zip(ratios, raw_probs))
        return cls(
            tuple(round(_SCALE * math.log(ratio / normalizer)) for ratio in ratios)
        )

    def log_ratio(self) -> Column:
        """Return the mean n-gram weight of ``text``, or zero if it has no n-grams."""
        weights = F.from_json(
            F.lit(json.dumps(self.weights, separators=(",", ":"))), "array<long>"
        )

        def add_weights(acc: Column, pair: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                pair.token, pair.successor, len(self.weights)
            )
            return acc + weights[unigram] + weights[bigram]

        def mean_weight(tokens: Column) -> Column:
            total = F.aggregate(_to_bigrams(tokens), F.lit(0).cast("long"), add_weights)
            return total / F.greatest(2 * F.size(tokens), F.lit(1)) / _SCALE

        return bind_once(_tokenize(), mean_weight)


def apply_quality_rules(
    docs: DataFrame,
    ngram_ratio: NgramRatio,
    min_log_ratio: float = -0.1,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the ``text_statistics`` columns, plus ``log_ratio``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. Any other text is kept if its
    ``log_ratio`` is at least ``min_log_ratio`` (inclusive). The default requires a typical n-gram
    to be about 90% as likely in trusted text as in raw text.

    A null or empty text has all-zero counts and fails the base rules. Long texts are not truncated.
    Rows are evaluated independently, without a shuffle, so duplicate rows are preserved and empty
    input produces empty output. Existing columns with the same names are replaced.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        text_statistics(docs)
        .withColumn("log_ratio", ngram_ratio.log_ratio())
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns, splitting words on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in the words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {_CONTROL_WHITESPACE}]")
    )

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeats(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, bind_once(_split_words(text), compute_statistics))


def _split_words(text: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(text, f"[{_CONTROL_WHITESPACE}]", " "), " "), ""
    )


def _tokenize() -> Column:
    """Tokenize ``text``, keeping case and ASCII punctuation runs since both are quality signals."""
    return _split_words(F.regexp_replace(text_or_empty(), _PUNCTUATION, " $0 "))


def _to_bigrams(tokens: Column) -> Column:
    successors = F.slice(tokens, 2, F.size(tokens))
    return F.arrays_zip(tokens.alias("token"), successors.alias("successor"))


def _ngram_buckets(token: Column, successor: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram starting at a token. The last token's
    successor is null, which acts as an end-of-text marker.
    """
    return [
        F.pmod(F.hash(*ngram), buckets)
        for ngram in ([token], [token, successor, F.lit(2)])
    ]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash every five-word window by combining the hashes of one-, two- and four-word windows."""

    def extend(hashes: Column, offset: int, shift: int) -> Column:
        def combine(values: Column) -> Column:
            count = F.greatest(F.size(values) - offset, F.lit(0))
            left = F.slice(values, 1, count)
            right = F.slice(values, 1 + offset, count)
            return F.zip_with(
                left, right, lambda a, b: a.bitwiseXOR(F.shiftleft(b, shift))
            )

        return bind_once(hashes, combine)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return extend(extend(extend(word_hashes, 1, shift=1), 2, shift=2), 1, shift=4)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once.

    Sorting makes duplicate windows adjacent. Most texts skip the sort because their window hashes
    are all distinct.
    """

    def build_window(start: Column) -> Column:
        joined = F.concat_ws(" ", *(words[start + i] for i in range(_REPEAT_WINDOW)))
        return F.struct(joined.alias("words"), start.alias("start"))

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.words.isin(
                F.get(ordered, i - 1).words, F.get(ordered, i + 1).words
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    windows = generate_array(
        F.lit(0), F.size(words) - (_REPEAT_WINDOW - 1), build_window
    )
    count = bind_once(
        bind_once(F.sort_array(windows), find_repeat_starts), count_covered
    )
    return F.when(
        bind_once(_window_hashes(words), _count_duplicates) > 0, count
    ).otherwise(0)
