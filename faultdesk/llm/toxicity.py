"""Detect toxic passages and score documents for toxicity.

Words are scored by their log-odds, and a scan finds every maximal scoring segment. Extreme-value
statistics give each segment's significance for the length of the text, so a single insult is not
diluted by a long text, and a long text is not flagged for segments that arise by chance.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import unique_column_name
from faultdesk.llm.frames import make_arrow_udf, text_or_empty
from faultdesk.llm.labelled import sample_labelled_documents
from faultdesk.llm.segments import ExtremeValues, find_maximal_segments
from faultdesk.llm.toxic_terms import (
    STEM_LENGTHS,
    TermCounts,
    downsample_near_duplicates,
)
from faultdesk.llm.words import WordSplitter
from faultdesk.sources.scratch import materialize

# Per-word score penalty, which stops segments from extending past the toxic words.
_DRIFT = 0.05
# Segments at or below this score are discarded as background noise.
_SCORE_FLOOR = 0.25
# Word scores are fixed-point integers (thousandths), so comparisons in the scan are exact.
_SCALE = 1000

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)})
_SCAN_DDL = (
    "n_words long, passages array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class PassageScanner:
    """Finds the maximal scoring segments of texts."""

    splitter: WordSplitter
    counts: TermCounts

    def scan(self, leave_out_label: int | None = None) -> Column:
        """Return a struct of ``n_words`` and ``passages`` for the ``text`` column.

        See ``TermCounts.log_odds`` for ``leave_out_label``.
        """
        return make_arrow_udf(partial(self._scan, leave_out_label), _SCAN_DDL)(
            text_or_empty()
        )

    def _scan(self, leave_out_label: int | None, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        words = self.splitter.split(texts, STEM_LENGTHS)
        batch_scores = np.rint(
            _SCALE * (self.counts.log_odds(words, leave_out_label) - _DRIFT)
        ).astype(np.int64)
        scores_per_text = np.split(batch_scores, words.offsets[1:-1])
        return pa.array(
            [
                (len(scores), self._passages(text, scores))
                for text, scores in zip(texts, scores_per_text)
            ],
            _SCAN_TYPE,
        )

    def _passages(self, text: str, scores: np.ndarray) -> list[tuple[int, int, float]]:
        segments = [
            segment
            for segment in find_maximal_segments(scores)
            if segment[2] > _SCORE_FLOOR * _SCALE
        ]
        if not segments:
            return []
        starts, ends = self.splitter.locate(text)
        return [
            (starts[start], ends[stop - 1], score / _SCALE)
            for start, stop, score in segments
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A passage scanner, the null distribution of its scores, and a logistic calibration."""

    scanner: PassageScanner
    chance: ExtremeValues
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 30_000,
        table_bits: int = 22,
    ) -> "ToxicityModel":
        """Fit on at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

        All terms are counted in a table of ``2 ** table_bits`` cells (16 MB by default).
        Calibration uses leave-one-out counts, so each text is scored as if unseen. A model trained
        without toxic examples flags nothing as toxic.
        """
        splitter = WordSplitter()
        sample_df = materialize(
            sample_labelled_documents(docs, labels, label_col, max_rows)
        )
        sample_df = materialize(downsample_near_duplicates(sample_df, splitter))
        scanner = PassageScanner(
            splitter, TermCounts.gather(sample_df, splitter, table_bits)
        )
        clean_df, toxic_df = (
            sample_df.filter(F.col("label") == label).select(
                "label", scanner.scan(label).alias("scan")
            )
            for label in (0, 1)
        )
        scans_df = materialize(clean_df.unionByName(toxic_df))
        null_distribution = _fit_null_distribution(scans_df.filter("label = 0"))
        points = scans_df.select(
            _evidence_score(F.col("scan"), null_distribution), "label"
        ).collect()
        return cls(
            scanner,
            null_distribution,
            *_fit_logistic_calibration(np.array(sorted(points)).reshape(-1, 2)),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Add ``toxicity`` (the probability that the text is toxic) and ``toxic_passages`` columns.

    Each passage has a ``start`` and an exclusive ``end`` in code points, a ``score``, and an
    ``e_value``: the expected number of passages scoring at least as high in a clean text of the
    same length. All passages with an E-value of at most ``max_e_value`` are returned.

    Null or empty texts get no passages and the minimum probability, and long texts are not
    truncated. The result depends only on the text, so duplicate rows get identical results. No
    shuffle is needed, and empty input yields empty output. Existing columns with the same names are
    overwritten.
    """
    scan_col_name = unique_column_name(docs, "_scan")
    scan = F.col(scan_col_name)

    def with_e_value(passage: Column) -> Column:
        return passage.withField(
            "e_value", F.exp(-model.chance.surprise(passage.score, scan.n_words))
        )

    passages = F.filter(
        F.transform(scan.passages, with_e_value),
        lambda passage: passage.e_value <= max_e_value,
    )
    log_odds = model.slope * _evidence_score(scan, model.chance) + model.intercept
    return (
        docs.withColumn(scan_col_name, model.scanner.scan())
        .withColumns(
            {"toxicity": 1 / (1 + F.exp(-log_odds)), "toxic_passages": passages}
        )
        .drop(scan_col_name)
    )


def _fit_null_distribution(clean_scans_df: DataFrame) -> ExtremeValues:
    scores = F.col("scan.passages.score")
    excess = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + score - _SCORE_FLOOR
    )
    totals_df = clean_scans_df.agg(
        F.sum(F.size(scores)),
        F.sum(excess.cast("decimal(20, 3)")),
        F.sum("scan.n_words"),
    )
    return ExtremeValues.fit(
        _SCORE_FLOOR, *(float(total or 0) for total in totals_df.first())
    )


def _evidence_score(scan: Column, null_distribution: ExtremeValues) -> Column:
    """Return log1p of the summed softplus of passage surprise; insignificant passages add little."""

    def add_softplus(acc: Column, passage: Column) -> Column:
        surprise = null_distribution.surprise(passage.score, scan.n_words)
        return acc + F.greatest(surprise, F.lit(0.0)) + F.log1p(F.exp(-F.abs(surprise)))

    return F.log1p(F.aggregate(scan.passages, F.lit(0.0), add_softplus))


def _fit_logistic_calibration(points: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on evidence by Newton's method; return (slope, intercept).

    A weak prior regularises the fit when there is little or no data. The prior gives a probability
    of about 0.5 to a text with a single passage whose E-value is 0.01.
    """
    evidence, labels = points.T
    features = np.column_stack([evidence, np.ones(len(evidence))])
    prior_mean = 4 * np.array([1, -math.log1p(math.log(100))])
    l2_penalty = 0.5

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return log_loss + l2_penalty / 2 * ((weights - prior_mean) ** 2).sum()

    weights = prior_mean
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior_mean)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
    return max(float(weights[0]), 0.0), float(weights[1])
