from pyspark.sql import functions as F

from faultdesk.llm import queries
from faultdesk.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    run_reference_sql,
)
from tests.overrides import session_settings


def test_query_matches_reference_sql(spark, larger_sample_dir, tmp_path):
    texts = collect_sorted_by_id(
        queries.read_table(spark, larger_sample_dir, "documents"), "text"
    )
    long_text = "\n".join(f"line {n}\none" for n in range(50_000))
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS * 10, long_text])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(queries.common_line_removal(spark, str(tmp_path)))
    assert rows == run_reference_sql("common_line_removal", docs)
    assert rows[-1].n_dropped == 50_000


def test_dedup_key_ignores_only_ascii_case_and_surrounding_whitespace(spark):
    texts = [
        "Menu\n\nfirst\nÉ",
        " \tMENU\r\n\nsecond\né\nmenu",
        "menu",
        "\xa0menu\n\né",
        None,
    ]
    deduped_df = drop_common_lines(documents(spark, texts), min_documents=3)
    assert [row[1:] for row in collect_sorted_by_id(deduped_df)] == [
        ("\nfirst\nÉ", 4, 1),
        ("\nsecond\né", 5, 2),
        ("", 1, 1),
        ("\xa0menu\n\né", 3, 0),
        ("", 1, 0),
    ]


def test_rows_with_same_id_count_as_one_document_and_are_all_returned(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "b\nc\na"),
        (2, "a"),
        (None, "b\nd"),
        (None, "e\nb"),
    ]
    ids, texts = zip(*rows)
    deduped_df = drop_common_lines(
        documents(spark, texts, ids), min_documents=3
    ).select("text", "doc_id")
    assert sorted(deduped_df.collect()) == [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("c\na", 1),
        ("d", None),
        ("e", None),
    ]


def test_salts_skewed_line_present_in_every_document(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("footer\n"), "id").alias("text")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_common_lines(
            docs.unionAll(spark.range(20_000).select(F.lit(-1), F.lit("footer\n-1")))
        )
        assert deduped_df.filter("text = string(doc_id)").count() == 40_000
        assert "_salt" in get_physical_plan(deduped_df)
