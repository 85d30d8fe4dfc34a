"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the source table directory,
from which it reads labels or benchmark items. All stages but the last preserve the input schema and
pass extra columns through. Null text is treated as empty, duplicate rows are processed identically
until the third stage deduplicates them, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultdesk.llm.bpe import encode_and_decode
from faultdesk.llm.decontamination import find_leaks
from faultdesk.llm.line_dedup import drop_common_lines
from faultdesk.llm.queries import (
    BPE_FILE,
    read_table,
    tokenizer_path,
    train_toxicity_model,
)
from faultdesk.llm.simhash import drop_near_duplicates
from faultdesk.llm.tokenizer_file import TokenizerFile
from faultdesk.llm.toxicity import score_toxicity
from faultdesk.session import create_session_builder
from faultdesk.sources.files import Folder
from faultdesk.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher."""
    scored_df = score_toxicity(
        _pack_original_row(docs), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter("toxicity < 0.5").select("original.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, updating ``n_chars`` if the text changes."""
    # Replace the text in the packed row with a placeholder to avoid shuffling it twice.
    original = F.col("original")
    placeholder = F.when(F.isnotnull("text"), "")
    packed_df = _pack_original_row(docs).withColumn(
        "original", original.withField("text", placeholder)
    )
    restored_row = original.withField(
        "text", F.when(original.text.isNotNull(), F.col("text"))
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, text_length).otherwise(
            original.n_chars
        )
        restored_row = restored_row.withField("n_chars", n_chars)
    cleaned_df = drop_common_lines(packed_df, min_documents=10, min_length=1)
    return cleaned_df.select(restored_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ``doc_id`` in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = find_leaks(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return leaks_df.filter("size(leaks) = 0").select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the ``decoded`` text of each document."""
    tokenizer = TokenizerFile.read(tokenizer_path(BPE_FILE))
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate results are materialized as Parquet in the
    shared checkpoint directory, so losing an executor only reruns that executor's tasks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, int]:
    """Run all stages, write each output to ``<folder>/<stage name>`` and return the row counts.

    Outputs are published only once complete, and stages with existing output are skipped. An
    interrupted run therefore resumes at the unfinished stage, and new input needs a new folder.
    """
    output_dir = Folder(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        if not output_dir.contains(name):
            with output_dir.replacing(name) as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(f"{output_dir.path}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main(argv: list[str] | None = None) -> None:
    """Call ``run_pipeline`` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    for name, count in run_pipeline(spark, args.data, args.out).items():
        print(f"{name}: {count}")


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as an ``original`` struct to avoid name clashes."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


if __name__ == "__main__":
    main()
