"""Maximal scoring segments of a sequence and their statistical significance.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999),
and Karlin and Altschul, "Methods for assessing the statistical significance of molecular sequence
features by using general scoring schemes" (1990).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return the start, exclusive end and sum of each maximal segment of integer scores, in order.

    This is equivalent to extracting the shortest highest-scoring segment and recursing on both
    sides, but takes a single pass. Each positive score starts a segment, which merges with the
    nearest earlier segment that starts at a lower prefix sum, as long as that segment also ends at
    a lower prefix sum.
    """
    positive_idx = np.flatnonzero(scores > 0)
    end_sums = np.cumsum(scores, dtype=np.int64)[positive_idx]
    # Start, end, prefix sums before and after, and index of the nearest segment that starts lower.
    segments: list[tuple[int, int, int, int, int]] = []
    for start, start_sum, end_sum in zip(
        positive_idx.tolist(),
        (end_sums - scores[positive_idx]).tolist(),
        end_sums.tolist(),
    ):
        end, prev_idx = start + 1, len(segments) - 1
        while prev_idx >= 0 and segments[prev_idx][2] >= start_sum:
            prev_idx = segments[prev_idx][4]
        while prev_idx >= 0 and segments[prev_idx][3] < end_sum:
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((start, end, start_sum, end_sum, prev_idx))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul model of segment scores in background text.

    In ``n`` tokens, ``k * n * exp(-decay * s)`` segments are expected to score at least ``s``.
    """

    k: float
    decay: float

    @classmethod
    def fit(
        cls, threshold: float, n_segments: int, excess: float, n_tokens: int
    ) -> "ExtremeValues":
        """Fit by maximum likelihood to background segments that scored above ``threshold``.

        ``excess`` is their total score above the threshold. A pseudocount of one segment smooths
        the decay towards 1, its theoretical value for true log-odds scores.
        """
        decay = (n_segments + 1) / (excess + 1)
        return cls(
            k=(n_segments + 1) / (n_tokens + 1) * math.exp(decay * threshold),
            decay=decay,
        )

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log E-value of ``score`` in a text of ``n_tokens`` tokens."""
        return self.decay * score - F.log(self.k * F.greatest(n_tokens, F.lit(1)))
