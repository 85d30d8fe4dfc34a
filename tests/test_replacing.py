"""Tests that exports and encodings are replaced atomically and without data loss."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultdesk.ml.features import Inputs
from faultdesk.plans import training
from faultdesk.schema import BRONZE
from faultdesk.sources.files import RETIRED_SUBFOLDER, Folder
from faultdesk.sources.landing import (
    read_landing_csv,
    stream_landing_csv,
    write_landing_csv,
)


def create_tickets_df(spark, value):
    return spark.range(1).select(*(F.lit(value).alias(name) for name in BRONZE))


def read_landing_ticket_ids(spark, landing_dir):
    return [row.ticket for row in read_landing_csv(spark, str(landing_dir)).collect()]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    write_landing_csv(create_tickets_df(spark, "old"), str(tmp_path))
    failing_df = create_tickets_df(spark, "new").withColumn(
        "ticket", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_landing_csv(failing_df, str(tmp_path))
    assert read_landing_ticket_ids(spark, tmp_path) == ["old"]


def test_replaced_export_is_archived_and_ignored_by_readers(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    streamed_rows = []
    for value in ("old", "new"):
        df = create_tickets_df(spark, value).withColumn("archivo", F.lit("week"))
        write_landing_csv(df, str(landing_dir), split_by="archivo")
    assert read_landing_ticket_ids(spark, landing_dir) == ["new"]
    assert any(
        '"old"' in file.read_text()
        for file in (landing_dir / RETIRED_SUBFOLDER).rglob("*.csv")
    )

    stream_writer = stream_landing_csv(spark, str(landing_dir)).writeStream.trigger(
        availableNow=True
    )
    collecting_writer = stream_writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    collecting_writer.start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert [row.ticket for row in streamed_rows] == ["new"]


def test_encoding_is_replaced_atomically(spark, lake, monkeypatch):
    def save_encoding(value):
        training.save_encoding(
            lake,
            "places",
            create_tickets_df(spark, value),
            Inputs(categories=("region",)),
        )

    def load_vocabulary():
        return [
            row.valor
            for row in training.load_encoding(lake, "places").vocabulary.collect()
        ]

    def fail_write(*_):
        raise OSError("stopped")

    save_encoding("old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", fail_write)
        save_encoding("new")
    assert load_vocabulary() == ["old"]
    save_encoding("new")
    assert load_vocabulary() == ["new"]
