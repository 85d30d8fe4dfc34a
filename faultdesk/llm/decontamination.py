"""Detect benchmark contamination in documents.

Every window of every document is hashed with CGK embeddings (``cgk``). Windows that collide with a
benchmark item are then verified by exact edit distance (``passage_index``).
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import unique_column_name
from faultdesk.llm.frames import make_arrow_udf, text_or_empty
from faultdesk.llm.passage_index import LEAK_FIELDS, LeakRule, PassageIndex
from faultdesk.operators.keyed import join_salted
from faultdesk.sources.scratch import materialize

_LEAKS_DDL = f"array<struct<{', '.join(f'{field}: long' for field in LEAK_FIELDS)}>>"
_SEARCH_SLICE_SIZE = 1 << 21


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Add or replace ``leaks``: the best match of each benchmark item (``item_id``, ``text``).

    Each leak contains the ``item_id``, its ``start`` and exclusive ``end`` in the document in code
    points, the ``n_words`` of the matched item passage, and the edit distance ``edits``. Leaks are
    sorted by item. Ties between matches are broken by fewest edits, then by earliest position.

    Null or empty documents have no leaks, and long ones are searched in full. Items with null text
    never match. Items sharing an ID, including a null ID, are treated as one item. Duplicate
    documents are kept, empty input produces empty output, and an empty benchmark yields no leaks.

    The benchmark is indexed in blocks of about ``block_chars`` characters to bound the data sent to
    each task. A single block requires no shuffle of the documents. Each additional block adds one
    scan of the documents, and the results of those scans are merged back in a single join.
    """
    indexes = (
        PassageIndex(items, rule)
        for items in _iter_benchmark_blocks(benchmark_df, block_chars)
    )
    result_df = docs_df.withColumn("leaks", _search_index(next(indexes)))
    extra_leak_dfs = [
        materialize(_find_leaks_by_text(docs_df, index)) for index in indexes
    ]
    if extra_leak_dfs:
        result_df = _merge_leaks(result_df, extra_leak_dfs, docs_df)
    return result_df.withColumn("leaks", F.sort_array("leaks"))


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Lazily yield at least one block of items. Items sharing an ID stay in the same block."""
    items_df = benchmark_df.select("item_id", text_or_empty().alias("text")).distinct()
    block, num_chars = [], 0
    for item_id, text in items_df.orderBy("item_id", "text").toLocalIterator():
        if num_chars >= block_chars and item_id != block[-1][0]:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text) + 1
    yield block


def _search_index(index: PassageIndex) -> Column:
    return make_arrow_udf(index.search, _LEAKS_DDL, _SEARCH_SLICE_SIZE)(text_or_empty())


def _text_hash() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _find_leaks_by_text(docs_df: DataFrame, index: PassageIndex) -> DataFrame:
    leaks_df = docs_df.select(
        _text_hash().alias("digest"), _search_index(index).alias("leaks")
    )
    return leaks_df.filter(F.size("leaks") > 0).distinct()


def _merge_leaks(
    df: DataFrame, extra_leak_dfs: list[DataFrame], docs_df: DataFrame
) -> DataFrame:
    key_col = unique_column_name(docs_df, "_digest")
    extra_col = unique_column_name(docs_df, "_more")
    union_df = extra_leak_dfs[0]
    for leaks_df in extra_leak_dfs[1:]:
        union_df = union_df.unionByName(leaks_df)
    merged_df = (
        union_df.groupBy("digest")
        .agg(F.flatten(F.collect_list("leaks")))
        .toDF(key_col, extra_col)
    )
    probe_df = docs_df.select(_text_hash().alias(key_col))
    joined_df = join_salted(
        df.withColumn(key_col, _text_hash()), merged_df, [key_col], probe=probe_df
    )
    leaks = F.concat("leaks", F.coalesce(extra_col, F.array()))
    return joined_df.withColumn("leaks", leaks).drop(key_col, extra_col)
