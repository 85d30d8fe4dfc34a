"""Tests for landing CSV files, catalog tables and full refreshes."""

import csv
from dataclasses import replace
from itertools import product
from pathlib import Path
from uuid import uuid4

import pytest

from faultdesk.operators.layers import to_bronze
from faultdesk.queries import layers
from faultdesk.queries.crosscheck import load_sql
from faultdesk.schema import BRONZE, GOLD, SILVER
from faultdesk.sources.feeds import TICKETS
from faultdesk.sources.files import RETIRED_SUBFOLDER
from faultdesk.sources.lakehouse import TableNames
from faultdesk.sources.landing import read_landing_csv, write_landing_csv
from faultdesk.sources.tables import Table
from tests.builders import time_at, create_df, ticket, values
from tests.compare import assert_same_frames, run_sql


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def land_by_hand(landing_dir, rows, header=tuple(BRONZE), encoding="utf-8"):
    Path(landing_dir).mkdir(exist_ok=True)
    with open(
        f"{landing_dir}/{uuid4().hex}.csv", "w", newline="", encoding=encoding
    ) as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_csv_round_trip_only_converts_empty_strings_to_null(spark, awkward_dir):
    expected_df = TICKETS.read(spark, awkward_dir).replace("", None)
    assert_same_frames(layers.landing_csv_export(spark, awkward_dir), expected_df)


def test_csv_round_trip_preserves_special_characters(spark, landing):
    special_chars = ['"', "\\", ",", "\r", "\n", " ", "\0", "#", "\ufeff", "N"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    df = create_df(
        spark, [ticket(text, avances=text, accion_recomendada=text) for text in texts]
    )
    write_landing_csv(df, landing)
    assert_same_frames(to_bronze(read_landing_csv(spark, landing)), df)


def test_export_replaces_previous_export_and_preserves_other_files(spark, landing):
    land_by_hand(landing, [ticket("by hand")])
    write_landing_csv(create_df(spark, [ticket("old")]), landing)
    write_landing_csv(create_df(spark, [ticket("new", avances="x" * 50_000)]), landing)
    bronze_df = to_bronze(read_landing_csv(spark, landing))
    assert values(bronze_df, "ticket", "avances") == {
        "by hand": None,
        "new": "x" * 50_000,
    }


def test_replace_overwrites_table_schema(spark, lake):
    lake.gold.replace(spark.range(3))
    lake.gold.replace(spark.range(1).selectExpr("'x' AS other"))
    assert [row.asDict() for row in spark.table(lake.gold.name).collect()] == [
        {"other": "x"}
    ]


def test_replace_can_read_from_target_table_and_archives_old_rows(spark, lake):
    lake.gold.replace(spark.range(3))
    lake.gold.replace(lake.gold.read().filter("id > 0"))
    assert lake.gold.read().count() == 2
    archive_glob = f"{lake.namespace('gold').path}/{RETIRED_SUBFOLDER}/*/*/*.parquet"
    assert spark.read.parquet(archive_glob).count() == 3


@pytest.mark.parametrize("in_own_folder", [False, True])
def test_replace_rejects_table_owned_by_another_application(spark, lake, in_own_folder):
    if in_own_folder:
        lake.create_layers()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {lake.namespace('gold').name}")
    spark.range(3).write.saveAsTable(lake.gold.name)
    with pytest.raises(ValueError, match="another application"):
        lake.gold.replace(spark.range(1))
    assert spark.table(lake.gold.name).count() == 3


def test_read_restores_missing_catalog_entry(spark, lake):
    lake.bronze.replace(create_df(spark, [ticket()]), source="last night's export")
    spark.sql(f"DROP TABLE {lake.bronze.name}")
    assert lake.bronze.read().count() == 1
    assert "last night's export" in spark.catalog.getTable(lake.bronze.name).description


@pytest.mark.parametrize(
    "name", ["tickets", "bronze.", "a.b; DROP TABLE c", "bronze.../x"]
)
def test_rejects_invalid_table_names(lake, name):
    with pytest.raises(ValueError, match="namespace.table"):
        replace(lake, names=TableNames(bronze=name))


def test_layer_catalog_describes_every_column(spark, sample_dir):
    catalog = layers.layer_catalog(spark, sample_dir).orderBy("posicion").collect()
    valid_count = len(run_sql(load_sql("silver_tickets"), sample_dir)[1])
    expected = {
        "bronze": (BRONZE, "tickets_noc", TICKETS.read(spark, sample_dir).count()),
        "silver": (SILVER, "bronze", valid_count),
        "gold": (GOLD, "silver", valid_count),
    }
    for layer, (schema, source, row_count) in expected.items():
        rows = [row for row in catalog if row.capa == layer]
        assert [(row.posicion, row.columna, row.tipo) for row in rows] == [
            (n, name, dtype.replace("_ntz", ""))
            for n, (name, dtype) in enumerate(schema.items(), 1)
        ]
        assert all((row.origen, row.filas) == (source, row_count) for row in rows)
        assert all(source in row.descripcion for row in rows)


def test_silver_preview_returns_twenty_rows(spark, sample_dir):
    silver_rows = {
        repr(row) for row in run_sql(load_sql("silver_tickets"), sample_dir)[1]
    }
    preview = layers.silver_preview(spark, sample_dir).collect()
    assert len(preview) == 20
    assert {repr(tuple(row)) for row in preview} <= silver_rows
