"""CSV and JSON exports for users and external tools. Each export supersedes the previous version."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.sources.versions import get_latest_version_path, new_version

# RFC 4180 quoting, preserving whitespace and microseconds. Null is an empty field and the empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_csv(df: DataFrame, export_dir: str, limit: int | None = None) -> str:
    """Write ``df`` as CSV, optionally capped at ``limit`` rows, and return the output directory.

    Sort order is preserved when the files are read in filename order.
    """
    with new_version(df.sparkSession, export_dir) as path:
        export_df = df if limit is None else df.limit(limit)
        export_df.write.options(timestampFormat=CSV_TIME_FORMAT, **CSV_OPTIONS).csv(
            path
        )
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, infer it with an extra pass over the data."""
    # Spark reads empty fields as nullValue, then converts nullValue to null. A sentinel that cannot
    # occur in the data keeps quoted empty strings distinct from null.
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex, **CSV_OPTIONS
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_csv_export(
    spark: SparkSession, export_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version that ``export_csv`` wrote to ``export_dir``."""
    return read_csv(spark, get_latest_version_path(spark, export_dir), schema)


def export_json(report: DataFrame, export_dir: str) -> str:
    """Write a single-row report as a nested JSON document and return the output directory."""
    with new_version(report.sparkSession, export_dir) as path:
        report.write.json(path, ignoreNullFields=False)
    return path
