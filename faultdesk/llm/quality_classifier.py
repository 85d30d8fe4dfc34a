"""Document quality scoring with a byte-level convolutional network."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultdesk.llm.byte_network import ByteNetwork, split_into_chunks, train
from faultdesk.llm.frames import make_arrow_udf, text_or_empty
from faultdesk.llm.labelled import sample_labelled_documents, sample_within_byte_limit


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 40_000_000,
) -> ByteNetwork:
    """Train on at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

    Texts are never truncated; fewer are sampled if they would exceed ``max_bytes``. The two limits
    bound the training set, since training runs in a single process. Both classes are weighted
    equally. With no labelled rows, the model scores every text 0.5.
    """
    sample = sample_within_byte_limit(
        sample_labelled_documents(docs, labels, label_col, max_rows), max_bytes
    )
    table = sample.select("label", "text").toArrow()
    table = table.sort_by([("label", "ascending"), ("text", "ascending")])
    return train(_chunk_texts(table["text"]), table["label"].to_numpy())


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace the ``quality`` column: the probability that the text is of good quality.

    Long texts are not truncated. A null or empty text is scored as one chunk of padding. The score
    depends only on the text, so duplicate rows get the same score. No shuffle is required, and
    empty input produces empty output.
    """
    return docs.withColumn(
        "quality",
        make_arrow_udf(partial(_score_texts, network), "double")(text_or_empty()),
    )


def _chunk_texts(texts: pa.Array) -> list[np.ndarray]:
    return [split_into_chunks(text) for text in texts.cast(pa.binary()).to_pylist()]


def _score_texts(network: ByteNetwork, texts: pa.Array) -> pa.Array:
    # Round because floating-point error in the matrix products varies with batch composition.
    return pa.array(network.probabilities(_chunk_texts(texts)).round(9))
