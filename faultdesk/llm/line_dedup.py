"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import unique_column_name
from faultdesk.llm.arrays import bind_once
from faultdesk.llm.frames import row_key, text_or_empty, with_struct_fields
from faultdesk.operators.keyed import join_salted
from faultdesk.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs_df: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are normalized by trimming ASCII whitespace and
    lowercasing A-Z. If a normalized line has at least ``min_length`` code points and appears in at
    least ``min_documents`` documents, every occurrence is removed. The remaining lines keep their
    original content and order.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Rows sharing a ``doc_id`` count as one document, however often they repeat a line. Rows with a
    null ID count as one document per distinct text. Every row is returned regardless of length,
    and empty input produces empty output. Existing columns with the output names are replaced.

    Lines are counted and joined as 128-bit hashes with their positions. Texts are shuffled at most
    once, for the join with the positions to drop.
    """
    lines_df = materialize(_hash_lines(docs_df, min_length))
    common_hashes_df = materialize(_find_common_hashes(lines_df, min_documents))
    key_col = unique_column_name(docs_df, "_row")
    positions_col = unique_column_name(docs_df, "_positions")
    dropped_df = materialize(
        join_salted(lines_df, common_hashes_df, ["line_hash"], "left_semi")
        .groupBy(F.col("identity").alias(key_col))
        .agg(F.collect_set("position").alias(positions_col))
    )
    keyed_df = docs_df.withColumn(key_col, row_key())
    joined_df = join_salted(
        keyed_df,
        dropped_df,
        [key_col],
        probe=lines_df.select(F.col("identity").alias(key_col)),
    )
    dropped_positions = F.coalesce(F.col(positions_col), F.array())
    reassembled = bind_once(
        _split_lines(), lambda lines: _reassemble(lines, dropped_positions)
    )
    return with_struct_fields(joined_df, reassembled).drop(key_col, positions_col)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    lines_df = docs_df.select(row_key().alias("identity"), "text").select(
        "identity", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    normalized = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return lines_df.filter(F.length(trimmed) >= min_length).select(
        "identity", "position", F.unhex(F.md5(normalized)).alias("line_hash")
    )


def _find_common_hashes(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the line hashes that appear in at least ``min_documents`` documents.

    Spark aggregates by line and document first, so a hot key is spread across all tasks.
    """
    doc_count = F.count_distinct(F.coalesce("identity.doc_id", "identity.text_hash"))
    counts_df = lines_df.groupBy("line_hash").agg(doc_count.alias("documents"))
    return counts_df.filter(F.col("documents") >= min_documents).select("line_hash")


def _reassemble(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.struct(
        F.array_join(F.transform(retained_positions, lambda i: lines[i]), "\n").alias(
            "text"
        ),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
