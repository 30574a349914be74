"""Readers for input tables, each stored as ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clicksieve.schemas import INPUT_TABLE_SCHEMAS, RAW_TABLE_SCHEMAS, enforce_schema
from clicksieve.sources import files

FILES_PER_BATCH = 10_000


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_table_if_exists(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Read a table, inferring its schema if none is declared. Return None if the table does not exist."""
    path = get_table_path(data_dir, table)
    if not files.exists(spark, path):
        return None
    return (
        read_table(spark, data_dir, table)
        if table in INPUT_TABLE_SCHEMAS
        else spark.read.parquet(path)
    )


def read_validated_raw_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the four raw tables, validating that they all exist and match their declared schemas."""
    paths = {table: get_table_path(data_dir, table) for table in RAW_TABLE_SCHEMAS}
    files.require(spark, *paths.values())
    return {
        table: enforce_schema(spark.read.parquet(path), RAW_TABLE_SCHEMAS[table], table)
        for table, path in paths.items()
    }


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory using the table's declared schema."""
    files.require(spark, input_dir)
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_TABLE_SCHEMAS[table])
        .parquet(input_dir)
    )
