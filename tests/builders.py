"""Helpers for building small test inputs."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.schemas import INPUT_TABLE_SCHEMAS
from clicksieve.sources.tables import get_table_path

_ROW_ID_COLUMNS = ("click_id", "perf_id", "conn_id", "line_no")


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Create an input table in Arrow. Missing row ids default to the 1-based row number, other columns to null."""
    rows_with_ids = [
        {**dict.fromkeys(_ROW_ID_COLUMNS, row_id), **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(INPUT_TABLE_SCHEMAS[table])
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            get_table_path(str(folder), table),
        )
    return str(folder)
