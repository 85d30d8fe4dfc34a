"""Queries that apply each operator to a full table, replacing large outputs with digests.

Each query takes a Spark session and a directory containing the ``documents``, ``labels``,
``benchmark`` and ``conversations`` Parquet tables. Tokenizer files are read from ``TOKENIZER_DIR``.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from importlib.resources import files
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultdesk.llm.bpe import encode_and_decode
from faultdesk.llm.chat import ChatTemplate, format_conversations
from faultdesk.llm.decontamination import find_leaks
from faultdesk.llm.labelled import sample_labelled_documents
from faultdesk.llm.line_dedup import drop_common_lines
from faultdesk.llm.quality_classifier import fit_quality_network, score_quality
from faultdesk.llm.quality_rules import NgramRatio, apply_quality_rules
from faultdesk.llm.secret_scan import SECRET_PATTERNS, find_secrets
from faultdesk.llm.simhash import find_near_duplicate_groups
from faultdesk.llm.token_counts import UnigramModel, count_tokens, read_piece_scores
from faultdesk.llm.tokenizer_file import TokenizerFile
from faultdesk.llm.toxicity import ToxicityModel, score_toxicity

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_reference_sql(name: str) -> str:
    """Read an operator's DuckDB reference implementation from ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = TokenizerFile.read(tokenizer_path(BPE_FILE))
    decoded = encode_and_decode(_read_texts(spark, data_dir), tokenizer)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern matches, plus all secret spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model of the SentencePiece vocabulary."""
    model = UnigramModel(read_piece_scores(tokenizer_path(SENTENCEPIECE_FILE)))
    counts = count_tokens(_read_texts(spark, data_dir), model)
    return counts.select("doc_id", "n_tokens", "n_pre_tokens", "log_probability")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list the leaks as ``item:start:end:edits``."""
    scanned = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    formatted_leaks = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.concat_ws(",", formatted_leaks).alias("leaks"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    network = fit_quality_network(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, network), "quality", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of labels for testing."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    n_passages = F.size("toxic_passages").cast("long").alias("n_passages")
    return _select_predictions(scored, "toxicity", _in_fold(0, of=5), n_passages)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model used by ``toxicity_scores``, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return ToxicityModel.fit(_read_texts(spark, data_dir), labels)


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_trusted: int = 50_000
) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules.

    The trusted corpus is up to ``max_trusted`` documents labelled as good. The raw corpus is the
    full table.
    """
    docs = _read_texts(spark, data_dir)
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    ratio = NgramRatio.fit(
        sample_labelled_documents(docs, positive_labels, "quality", max_trusted), docs
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, ratio).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    cleaned = drop_common_lines(
        _read_texts(spark, data_dir), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss spans.

    Single-part conversations are hashed without a further shuffle. Digests of parts cannot be
    combined, so multi-part conversations are repartitioned and hashed incrementally in part order.
    """
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": template.read_turns(formatted),
            "trained": F.concat_ws(
                "", template.read_spans(formatted, F.col("loss_spans"))
            ),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "n_parts",
        "trained",
        F.concat_ws("", lines).alias("transcript"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    single_part = parts.filter("n_parts = 1").select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = parts.filter("n_parts > 1").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.union(
        sorted_parts.mapInArrow(_hash_conversation_parts, single_part.schema)
    )


def _hash_conversation_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
        digests = {"transcript": hashlib.sha256(), "trained": hashlib.sha256()}
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in parts:
            for name, digest in digests.items():
                digest.update(part[name][0].as_buffer())
            for name in totals:
                totals[name] += part[name][0].as_py()
        yield pa.record_batch(
            {
                "conv_id": conv_id,
                "n_turns": [totals["n_turns"]],
                "turns_sha256": [digests["transcript"].hexdigest()],
                "loss_chars": [totals["loss_chars"]],
                "loss_sha256": [digests["trained"].hexdigest()],
                "formatted_chars": [totals["formatted_chars"]],
            }
        )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column, *extra_cols: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= 0.5).cast("int").alias("predicted"),
        *extra_cols,
    )
