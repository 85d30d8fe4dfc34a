"""Near-duplicate detection and removal using SimHash fingerprints.

Each text is read once and reduced to an eight-byte fingerprint. Fingerprints are deduplicated
before the similarity search, so any number of copies costs the search the same as one document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.llm.frames import make_arrow_udf, row_key, text_or_empty
from faultdesk.llm.hamming_join import FINGERPRINT_BITS, build_similarity_edges
from faultdesk.operators.components import connected_components
from faultdesk.operators.keyed import join_salted, first_per_group
from faultdesk.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Null and
    empty texts have fingerprint zero and are matched like any other; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are still grouped, and a group with only null
    ids has a null ``component_id``. Other columns are not read, and empty input produces empty
    output.
    """
    grouped = materialize(
        _assign_components(docs, F.col("doc_id"), shingle_words, max_distance)
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("member").alias("component_id")
    )
    return join_salted(grouped, component_ids, ["component"]).select(
        F.col("member").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by row content, so the
    result is deterministic.
    """
    grouped = _assign_components(docs, row_key(), shingle_words, max_distance)
    min_member = F.min(F.struct(F.isnull("member.doc_id"), "member"))["member"]
    representatives = grouped.groupBy("component").agg(min_member.alias("member"))
    # The window and the join below share one shuffle of the texts, provided that the key types
    # match exactly and the join is an inner join: Spark would push a semi join below the window.
    join_key = row_key().cast(representatives.schema["member"].dataType)
    keyed = docs.select(join_key.alias("member"), F.struct("*").alias("original"))
    tiebreaker = F.to_json(F.col("original").dropFields("text"))
    deduplicated = first_per_group(
        keyed.withColumn("details", tiebreaker), ["member"], "details"
    )
    return deduplicated.join(representatives, "member").select("original.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words, or all words if there are fewer, joined by spaces. Duplicate shingles are
    counted each time.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    values = [
        compute_simhash(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _assign_components(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member`` key, ``fingerprint`` and connected ``component``."""
    simhash_udf = make_arrow_udf(partial(_compute_fingerprints, shingle_words), "long")
    fingerprints = materialize(
        docs.select(
            member_key.alias("member"),
            simhash_udf(text_or_empty()).alias("fingerprint"),
        )
    )
    edges = build_similarity_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    return join_salted(fingerprints, components, ["fingerprint"]).withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
