import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from faultdesk.llm import queries
from tests.llm.corpus import collect_sorted_by_id, documents, prose
from tests.llm.test_toxicity import generate_toxic_text

CLEAN_TEXTS = [prose(n, 80) for n in range(2, 100)] + [prose(100, 5000)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Clean texts sharing a footer, plus 2 near-duplicates, a benchmark leak and 20 toxic texts."""
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = prose(-1, 30)
    texts = [f"{text}\nAll rights reserved" for text in CLEAN_TEXTS]
    texts += [
        CLEAN_TEXTS[0].upper(),
        f"{CLEAN_TEXTS[-1]} end",
        f"{prose(101, 50)} {benchmark_item}",
    ]
    toxic_texts = [generate_toxic_text(n + 0.5, 80) for n in range(20)]
    labels = list(enumerate([0] * len(texts) + [1] * 15))
    tables = {
        "documents": documents(spark, texts + toxic_texts),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, corpus_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    hf_tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))
    assert [row.doc_id for row in rows] == list(range(len(CLEAN_TEXTS)))
    assert [row.token_ids for row in rows] == [
        hf_tokenizer.encode(text).ids for text in CLEAN_TEXTS
    ]
    assert all(row.decoded == hf_tokenizer.decode(row.token_ids) for row in rows)


def test_rerun_resumes_from_failed_stage(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, _):
        return docs.filter("assert_true(doc_id != 50, 'stopped') IS NULL")

    first_stage, second_stage, *later_stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("line_dedup", failing_stage), *later_stages],
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    assert (tmp_path / "toxicity").exists() and not (tmp_path / "line_dedup").exists()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("toxicity", failing_stage), second_stage, *later_stages],
    )
    corpus_pipeline.main(["--data", corpus_dir, "--out", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        "toxicity: 102",
        "line_dedup: 102",
        "simhash_near_dedup: 100",
        "benchmark_decontamination: 99",
        "bpe_encoding_and_decoding: 99",
    ]


def test_line_removal_recomputes_n_chars(spark):
    docs = documents(spark, [f"Menu\n{n}é" for n in range(10)]).selectExpr(
        "*", "7L AS n_chars"
    )
    cleaned_df = corpus_pipeline.remove_common_lines(spark, docs, "")
    assert collect_sorted_by_id(cleaned_df) == [(n, f"{n}é", 2) for n in range(10)]
