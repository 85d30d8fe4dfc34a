"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultdesk.llm.frames import text_or_empty
from faultdesk.operators.keyed import first_per_group
from faultdesk.sources.scratch import materialize


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    ``labels_df`` has a ``doc_id`` and a 0 or 1 in ``label_col``. Other values and null IDs are
    ignored. Conflicting labels are resolved by majority vote, with ties going to 1. If an ID has
    several texts, one is kept. Sampling uses a hash of the ID, so it is independent of row order
    and partitioning.

    The sampled IDs are bounded by ``max_rows`` and broadcast, so unsampled documents are not
    shuffled.
    """
    label = F.col(label_col).cast("int")
    sampled_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg(label) >= 0.5).cast("int").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return first_per_group(texts_df, ["doc_id"], "xxhash64(text)")


def sample_within_byte_limit(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Downsample the output of ``sample_labelled_documents`` to at most ``max_bytes`` of text.

    Texts are never truncated. If the limit is exceeded, longer texts are less likely to be
    selected, so that one very large document cannot displace the rest.
    """
    sample_df = materialize(sample_df)
    sizes_df = sample_df.select("doc_id", F.octet_length("text").alias("size"))
    random_weight = F.pmod(F.xxhash64("doc_id", "size"), 1 << 20) + 1
    running_total = F.sum("size").over(
        Window.orderBy(F.col("size") * random_weight, "doc_id")
    )
    selected_df = sizes_df.select("doc_id", running_total.alias("total")).filter(
        F.col("total") <= max_bytes
    )
    return sample_df.join(F.broadcast(selected_df), "doc_id", "left_semi")
