"""Learn per-word toxicity log-odds from labelled documents.

The toxic fraction of a term's documents is modelled with a mixture of two Dirichlet priors: most
terms are neutral and stay near the corpus base rate, while a few are markers that occur almost
exclusively in toxic text. A stem's posterior probability of being a marker is the prior for the
full word, which lets the model generalise to other forms of the word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.frames import make_arrow_udf, list_array
from faultdesk.llm.words import WordBatch, WordSplitter, splitmix64

STEM_LENGTHS = (4, 6)

# Mixture prior: the fraction of terms that are markers, and each component's pseudo-counts.
_MARKER_SHARE = 1e-3
_MARKER_PRIOR_COUNTS = (9.0, 1.0)
_NEUTRAL_PRIOR_WEIGHT = 50.0

# Each half of a term's hash indexes a cell of the count table, which is built in parallel blocks.
_HASH_HALF_SHIFTS = (0, 32)
_BLOCKS = 64

# Training texts are near-duplicates if they match in any LSH band (two MinHash values per band).
_LSH_BANDS = 6
_SHINGLE_SIZE = 5


@dataclass(frozen=True)
class TermCounts:
    """Approximate toxic and clean document frequencies for each term (a word or a stem).

    The table is a fixed-size sketch, similar to count-min, that covers every term in the
    vocabulary. Each term hashes to two cells, each cell stores the maximum counts of its terms, and
    a lookup takes the minimum of the two. Counts are never underestimated, and are overestimated
    only if both cells collide with more frequent terms.
    """

    table: np.ndarray
    class_sizes: np.ndarray

    @classmethod
    def gather(
        cls, sample_df: DataFrame, splitter: WordSplitter, table_bits: int
    ) -> "TermCounts":
        """Build a table of ``2 ** table_bits`` cells from the ``text`` and ``label`` columns."""
        distinct_terms_udf = make_arrow_udf(
            partial(_extract_distinct_terms, splitter), "array<long>"
        )
        class_count_aggs = [
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("clean"),
        ]
        class_sizes = np.array(sample_df.agg(*class_count_aggs).first())
        table = np.zeros((1 << table_bits, 2), np.min_scalar_type(class_sizes.max()))
        cells = [
            F.shiftright("term", shift).bitwiseAND(len(table) - 1)
            for shift in _HASH_HALF_SHIFTS
        ]
        block_shape = table[::_BLOCKS].shape
        count_dtype = table.dtype

        def build_block(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            block = np.zeros(block_shape, count_dtype)
            for batch in batches:
                counts = np.column_stack([batch["toxic"], batch["clean"]]).astype(
                    count_dtype
                )
                np.maximum.at(block, batch["cell"].to_numpy() // _BLOCKS, counts)
            yield pa.record_batch(
                {"number": [key[0].as_py()], "block": [block.tobytes()]}
            )

        blocks = (
            sample_df.select(
                "label", F.explode(distinct_terms_udf("text")).alias("term")
            )
            .groupBy("term")
            .agg(*class_count_aggs)
            .select(F.explode(F.array(*cells)).alias("cell"), "toxic", "clean")
            .groupBy(F.col("cell") % _BLOCKS)
            .applyInArrow(build_block, "number long, block binary")
            .toArrow()
        )
        for block_index, block in zip(*blocks.to_pydict().values()):
            table[block_index::_BLOCKS] = np.frombuffer(block, count_dtype).reshape(
                block_shape
            )
        return cls(table, class_sizes)

    def documents(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return one row of (toxic, clean) document counts per term hash."""
        estimates = (
            self.table[(term_hashes >> shift) & (len(self.table) - 1)]
            for shift in _HASH_HALF_SHIFTS
        )
        return np.minimum(*estimates).astype(np.int64)

    def log_odds(
        self, words: WordBatch, leave_out_label: int | None = None
    ) -> np.ndarray:
        """Return each word's contribution to the log-odds that its document is toxic.

        For training documents, pass their label as ``leave_out_label`` to use leave-one-out counts.
        """
        leave_out_counts = np.array(
            [leave_out_label == 1, leave_out_label == 0], np.int32
        )
        base_rate = (self.class_sizes[0] + 0.5) / (self.class_sizes.sum() + 1)
        neutral_prior = (
            _NEUTRAL_PRIOR_WEIGHT * base_rate,
            _NEUTRAL_PRIOR_WEIGHT * (1 - base_rate),
        )
        word_ids, vocabulary = pd.factorize(words.hashes)
        unique_indices = np.empty(len(vocabulary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))

        marker_prob = np.zeros(len(vocabulary))
        for term_hashes in get_term_hashes(words, unique_indices):
            counts = np.maximum(self.documents(term_hashes) - leave_out_counts, 0)
            prior = np.clip(marker_prob, _MARKER_SHARE, 1 - _MARKER_SHARE)
            log_bayes_factor = _log_likelihood(
                counts, _MARKER_PRIOR_COUNTS
            ) - _log_likelihood(counts, neutral_prior)
            marker_prob = np.exp(
                -np.logaddexp(0, -log_bayes_factor - np.log(prior / (1 - prior)))
            )
        marker_rate = (counts[:, 0] + _MARKER_PRIOR_COUNTS[0]) / (
            counts.sum(axis=1) + sum(_MARKER_PRIOR_COUNTS)
        )
        toxic_rate = base_rate + marker_prob * (marker_rate - base_rate)
        return (
            np.log(toxic_rate / (1 - toxic_rate))
            - math.log(base_rate / (1 - base_rate))
        )[word_ids]


def downsample_near_duplicates(
    sample_df: DataFrame, splitter: WordSplitter
) -> DataFrame:
    """Downsample a bounded training sample to about one document per near-duplicate cluster.

    Otherwise every rare word in a heavily duplicated toxic document would be mistaken for a marker.
    """
    lsh_bands_udf = make_arrow_udf(partial(_compute_lsh_bands, splitter), "array<long>")
    first_per_bucket_df = (
        sample_df.select(
            "doc_id", "label", F.explode(lsh_bands_udf("text")).alias("band")
        )
        .groupBy("label", "band")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representatives_df = (
        first_per_bucket_df.groupBy("doc_id")
        .count()
        .where(F.col("count") == _LSH_BANDS)
    )
    return sample_df.join(F.broadcast(representatives_df.select("doc_id")), "doc_id")


def get_term_hashes(
    words: WordBatch, indices: np.ndarray | slice = slice(None)
) -> list[np.ndarray]:
    """Return the term hashes of the words at ``indices``, from shortest stem to full word."""
    levels = enumerate([*words.stems, words.hashes])
    return [
        splitmix64(hashes[indices] + np.uint64(level)).view(np.int64)
        for level, hashes in levels
    ]


def _extract_distinct_terms(splitter: WordSplitter, texts: pa.Array) -> pa.Array:
    words = splitter.split(texts.to_pylist(), STEM_LENGTHS)
    terms_per_text = np.split(
        np.column_stack(get_term_hashes(words)), words.offsets[1:-1]
    )
    distinct_terms = [pd.unique(terms.ravel()) for terms in terms_per_text]
    return list_array(
        np.concatenate(distinct_terms), [len(terms) for terms in distinct_terms]
    )


def _compute_lsh_bands(splitter: WordSplitter, texts: pa.Array) -> pa.Array:
    words = splitter.split(texts.to_pylist())
    multipliers = splitmix64(np.arange(1, 2 * _LSH_BANDS + 1, dtype=np.uint64)) | 1
    bands = []
    for word_hashes in np.split(words.hashes, words.offsets[1:-1]):
        shingles = splitmix64(
            np.convolve(
                np.append(word_hashes, multipliers[0]),
                multipliers[:_SHINGLE_SIZE],
                "valid",
            )
        )
        bands.append(
            np.array([(shingles * multiplier).min() for multiplier in multipliers])
            .reshape(-1, 2)
            .sum(1)
        )
    return list_array(np.concatenate(bands).view(np.int64), [_LSH_BANDS] * len(bands))


def _log_likelihood(counts: np.ndarray, prior: tuple[float, float]) -> np.ndarray:
    """Return each row's Dirichlet-multinomial log-likelihood, without the multinomial coefficient."""

    def log_rising_factorial(start: float, steps: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(np.log(start + np.arange(steps.max(initial=0)))))[
            steps
        ]

    log_numerator = log_rising_factorial(prior[0], counts[:, 0]) + log_rising_factorial(
        prior[1], counts[:, 1]
    )
    return log_numerator - log_rising_factorial(sum(prior), counts.sum(axis=1))
