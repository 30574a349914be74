"""Batch and streaming readers for CSV click logs.

Logs are read line by line and parsed with ``from_csv`` against the declared schema. Spark's CSV file
reader would silently skip whitespace-only lines and the first line regardless of its content, and could
not provide the raw text of malformed lines for quarantine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.text import parse_integer
from clicksieve.functions.times import parse_time
from clicksieve.schemas import LOG_FIELDS_SCHEMA, LONG, STRING, TIME, build_schema
from clicksieve.sources import files
from clicksieve.sources.tables import FILES_PER_BATCH, build_file_stream_reader

HEADER = ",".join(LOG_FIELDS_SCHEMA.names)

_STRING_FIELDS_DDL = build_schema(
    **dict.fromkeys(LOG_FIELDS_SCHEMA.names, STRING)
).simpleString()
_PARSERS = {LONG: parse_integer, TIME: parse_time}
# Fields are never quoted, so disable quoting by using a character that cannot appear within a line.
_UNQUOTED_CSV_OPTIONS = {"quote": "\n"}


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a log file, or all files under a directory recursively."""
    files.require(spark, path)
    return _parse_files(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))


def stream_click_log(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream parsed lines from existing and newly arriving log files in a directory."""
    files.require(spark, input_dir)
    return _parse_files(
        build_file_stream_reader(spark, files_per_batch).text(input_dir, lineSep="\n")
    )


def _parse_files(raw_lines: DataFrame) -> DataFrame:
    """Parse LF- or CRLF-terminated lines, preserving carriage returns elsewhere in a line."""
    line = F.col("value")
    line_text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return parse_lines(
        raw_lines.select(
            F.col("_metadata.file_path").alias("file_name"),
            line_text.alias("line_text"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and parse ``line_text`` in the remaining rows.

    ``written`` contains the raw string values (null if empty), and ``fields`` contains the typed values
    (null if unparseable). All values are null if ``field_count`` does not match the schema.
    """
    line = F.col("line_text")
    field_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1
    raw_fields = F.when(
        F.col("field_count") == len(LOG_FIELDS_SCHEMA),
        F.from_csv(line, _STRING_FIELDS_DDL, _UNQUOTED_CSV_OPTIONS),
    )
    typed_fields = [
        _PARSERS[field.dataType](F.col("written")[field.name]).alias(field.name)
        for field in LOG_FIELDS_SCHEMA
    ]
    return (
        lines.filter(~line.isin("", HEADER))
        .withColumn("field_count", field_count)
        # The generator blocks predicate pushdown, which would duplicate the parsing in every downstream filter.
        .withColumn("written", F.explode(F.array(raw_fields)))
        .withColumn("fields", F.struct(*typed_fields))
    )
