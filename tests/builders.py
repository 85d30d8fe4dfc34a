"""Builders for test rows, DataFrames and source tables. All data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators.layers import to_gold, to_silver
from faultdesk.schema import BRONZE, Schema, to_ddl
from faultdesk.sources.feeds import SOURCE_TABLES, SourceTable

BASE_TIME = datetime(2025, 10, 6, 8, 0)

# Together, these signals mark a ticket as a likely power cut.
POWER_CUT_SIGNALS = {
    "fuente_voltaje": 45.0,
    "nodos_sector_en_bateria": 2,
    "correlacion_grafica_monitoreo": True,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(minutes: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def ticket(
    name: str | None = "T1", start: float = 0, end: float | None = 60, **overrides
) -> dict:
    """Build a valid, low-severity HFC ticket on mains power, with optional field overrides."""
    return {
        "ticket": name,
        "region": "SUR",
        "ciudad": "Ñapurí",
        "tecnologia": "HFC",
        "cantidad_nodos": 1,
        "cantidad_arpones": 0,
        "cmts": "CMTS_1",
        "interfaz": "GE0",
        "cable_padre": "CP_1",
        "clientes_afectados": 100,
        "nodo_vip": False,
        "impacto": "Bajo",
        "urgencia": "Baja",
        "fuente_voltaje": 54.0,
        "fuente_amperaje": 5.0,
        "nodos_sector_en_bateria": 0,
        "delta_correlacion_min": 30,
        "correlacion_grafica_monitoreo": False,
        "falla_simultanea_nodo_arpon": False,
        "restablecio_autonomo": False,
        "requiere_notificacion": False,
        "hora_caida": time_at(start),
        "hora_restablecimiento": None if end is None else time_at(end),
        **overrides,
    }


def make_change(change_id: int, operation: str, row: dict) -> dict:
    """Build a change feed record."""
    return {
        "cambio_id": change_id,
        "operacion": operation,
        "ts_cambio": BASE_TIME,
        **row,
    }


def make_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    arrow_types = {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    return pa.Table.from_pylist(rows, pa.schema(arrow_types))


def create_df(
    spark: SparkSession, rows: list[dict], schema: Schema = BRONZE
) -> DataFrame:
    """Create a DataFrame from the rows, using the bronze ticket schema by default."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def build_gold_df(spark: SparkSession, tickets: list[dict]) -> DataFrame:
    """Run bronze tickets through the silver and gold transformations."""
    return to_gold(to_silver(create_df(spark, tickets)))


def append_source_file(
    data_dir: str | Path, source_table: SourceTable, rows: list[dict]
) -> Path:
    """Append the rows to a source table as a new Parquet file and return its path."""
    file_path = Path(source_table.path(str(data_dir))) / f"{uuid4().hex}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(source_table.schema, rows), file_path)
    return file_path


def write_source_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as two Parquet files. Omitted tables are written empty."""
    for source_table in SOURCE_TABLES:
        rows = tables.get(source_table.name, [])
        append_source_file(data_dir, source_table, rows[::2])
        append_source_file(data_dir, source_table, rows[1::2])
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping the first column to the second, or to a tuple if there are more."""
    rows = df.select(*columns).collect()
    return {row[0]: row[1] if len(columns) == 2 else tuple(row[1:]) for row in rows}
