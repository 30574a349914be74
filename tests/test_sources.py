"""Tests for exports, click logs, stored queries and the external database."""

import csv
import itertools
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicksieve.plans import layout, loading
from clicksieve.queries.detection import TRUE_COUNT_FINDINGS_SQL
from clicksieve.queries.reports import CONVERSION_FUNNEL_SQL
from clicksieve.schemas import RAW_CLICKS_SCHEMA, RAW_TABLE_SCHEMAS, SchemaMismatchError
from clicksieve.sources.click_log import HEADER, read_click_log
from clicksieve.sources.exports import export_csv, read_csv, read_csv_export
from clicksieve.sources.stored_queries import run_query_file
from clicksieve.sources.tables import read_validated_raw_tables
from clicksieve.sources.warehouse import Warehouse
from tests.builders import at, make_df, make_input_df
from tests.comparison import assert_rows_equal

# A synthetic log with deliberately malformed lines.
VALID_LINES = ["-1,2,007,4,5,2024-01-05 10:00:00,,0"] * 2 + [
    '87540,x,"a,4,5,05/01/2024 10:00:00,,0',
    "1,,,,,,,",
]
MALFORMED_LINES = [
    " ",
    "# restarted",
    "1,2,3",
    "1,2,3,4,5,6,7,8,9",
    "1.0,2,3,4,5,6,7,8",
]


@pytest.fixture
def log_lines(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.csv").write_text(
        "\r\n".join([HEADER, *MALFORMED_LINES, "", HEADER, *VALID_LINES[1:]])
    )
    (log_dir / "without_header.csv").write_text(VALID_LINES[0] + "\n")
    return read_click_log(spark, str(log_dir))


def test_csv_round_trip_preserves_nulls_empty_strings_whitespace_and_quotes(
    spark, tmp_path
):
    fragments = ["", " ", "\t", "\n", "\r", '"', "\\", ",", "#", "é🙂", "\\N"]
    values = [None, *map("".join, itertools.product(fragments, repeat=3))]
    rows = [(value, at("2024-01-01 00:00:00.000001"), value) for value in values] + [
        (None, None, None)
    ]
    source_df = make_df(spark, "first string, time timestamp, last string", rows)
    assert_rows_equal(
        read_csv(spark, export_csv(source_df, str(tmp_path)), source_df.schema), rows
    )


def test_export_supersedes_previous_export_and_preserves_row_order(spark, tmp_path):
    export_csv(spark.range(5000), str(tmp_path), limit=10)
    assert read_csv_export(spark, str(tmp_path)).count() == 10
    export_dir = export_csv(spark.range(100).orderBy(F.desc("id")), str(tmp_path))
    readers = (
        csv.DictReader(file.read_text().splitlines())
        for file in sorted(Path(export_dir).glob("*.csv"))
    )
    assert [int(record["id"]) for record in itertools.chain(*readers)] == list(
        range(99, -1, -1)
    )
    assert read_csv_export(spark, str(tmp_path)).count() == 100


def test_load_appends_valid_lines_with_new_ids_and_quarantines_malformed_lines(
    spark, warehouse, log_lines
):
    warehouse.replace(layout.RAW_ADS, make_input_df(spark, "ads", [{"ad_id": "AD1"}]))
    warehouse.replace(
        layout.RAW_CLICKS, make_input_df(spark, "raw_clicks", [{"click_id": 41}])
    )
    assert [
        loading.load_click_log(warehouse, log_lines, "monday") for _ in range(2)
    ] == [4, 0]

    clicks_df = warehouse.read(layout.RAW_CLICKS)
    assert clicks_df.select("click_id").filter("click_id > 41").distinct().count() == 4
    assert_rows_equal(
        clicks_df.select("ad_id", "ip_address", "device_type", "click_time"),
        [
            (None, None, None, None),
            *[("AD1", "255.255.255.255", "007", at("2024-01-05 10:00"))] * 2,
            ("AD1", "0.1.85.244", '"a', None),
            ("AD1", "0.0.0.1", None, None),
        ],
    )
    reasons = ["wrong number of fields"] * 4 + ["unreadable ip"]
    assert_rows_equal(
        warehouse.read(layout.REJECTED_LINES).select("line_text", "reason"),
        zip(MALFORMED_LINES, reasons),
    )


def test_load_parses_once_and_scans_existing_ids_only_after_external_writes(
    spark, warehouse, log_lines, written_plans, monkeypatch
):
    tables_read, original_read = [], Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    warehouse.replace(layout.RAW_ADS, make_input_df(spark, "ads"))
    warehouse.replace(
        layout.RAW_CLICKS, make_input_df(spark, "raw_clicks", [{"click_id": 41}])
    )

    loading.load_click_log(warehouse, log_lines)
    assert "".join(written_plans).count("FileScan text") == 1
    loading.load_click_log(warehouse, log_lines.limit(0))
    warehouse.compact(layout.RAW_CLICKS)
    loading.load_click_log(warehouse, log_lines)
    assert tables_read.count(layout.RAW_CLICKS) == 1

    warehouse.append(
        layout.RAW_CLICKS, make_input_df(spark, "raw_clicks", [{"click_id": 10**15}])
    )
    loading.load_click_log(warehouse, log_lines)
    ids = sorted(
        click_id
        for (click_id,) in warehouse.read(layout.RAW_CLICKS)
        .select("click_id")
        .collect()
    )
    assert len(set(ids)) == 14 and (ids[0], ids[9]) == (41, 10**15)


@pytest.mark.parametrize(
    "ids, first_new, scans", [([7, 41, 41, None], 42, 0), ([None], 1, 1), ([], 1, 1)]
)
def test_load_reuses_max_id_from_bootstrap(
    spark, warehouse, log_lines, monkeypatch, ids, first_new, scans
):
    tables_read, original_read = [], Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    inputs = {table: make_input_df(spark, table) for table in RAW_TABLE_SCHEMAS}
    inputs["raw_clicks"] = make_input_df(
        spark, "raw_clicks", [{"click_id": click_id} for click_id in ids]
    )

    assert loading.bootstrap_raw_layer(warehouse, inputs)["raw_clicks"] == len(ids)
    loaded_count = loading.load_click_log(warehouse, log_lines)
    assert tables_read.count(layout.RAW_CLICKS) == scans
    loaded_df = warehouse.read(layout.RAW_CLICKS).filter("ip_address IS NOT NULL")
    assert_rows_equal(
        loaded_df.agg(F.min("click_id"), F.count("*")), [(first_new, loaded_count)]
    )


def test_enrichment_requires_all_five_numeric_fields(warehouse, log_lines):
    enriched_df = loading.enrich_click_log(warehouse, log_lines)
    assert enriched_df.columns == [*HEADER.split(","), "user_id", "device_fingerprint"]
    assert_rows_equal(
        enriched_df.select("ip", "device", "is_attributed"), [(-1, 7, 0)] * 2
    )
    assert warehouse.read(layout.UNENRICHED_LINES).count() == len(MALFORMED_LINES) + 2


def test_log_reader_handles_crlf_and_embedded_carriage_returns(spark, tmp_path):
    # Synthetic log lines; the second has a deliberately corrupted device field.
    (tmp_path / "log.csv").write_bytes(
        f"{HEADER}\r\n1,1,7,1,1,,,0\r\n\r\n2,1,a\rb,1,1,,,1\n".encode()
    )
    lines_df = read_click_log(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.select("fields.ip", "written.device", "fields.is_attributed"),
        [(1, "7", 0), (2, "a\rb", 1)],
    )


def test_missing_input_errors_include_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_click_log(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="ads.parquet.*ad_connections.parquet"):
        read_validated_raw_tables(spark, str(tmp_path))


def test_bootstrap_casts_numeric_strings(spark, warehouse):
    inputs = {table: make_input_df(spark, table, [{}]) for table in RAW_TABLE_SCHEMAS}
    string_columns = {
        "clicks": F.lit(" 7"),
        "ctr": F.lit("0.25"),
        "impressions": F.lit("n/a"),
    }
    inputs["ad_performance"] = inputs["ad_performance"].withColumns(string_columns)
    loading.bootstrap_raw_layer(warehouse, inputs)
    assert_rows_equal(
        warehouse.read("raw.ad_performance").select(*string_columns), [(7, 0.25, None)]
    )


def test_bootstrap_validates_all_schemas_before_writing(spark, warehouse):
    inputs = {table: make_input_df(spark, table) for table in RAW_TABLE_SCHEMAS}
    inputs["ad_connections"] = (
        inputs["ad_connections"].withColumn("conn_id", F.lit(1.5)).drop("email")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="conn_id should be bigint but is double; email .* is missing",
    ):
        loading.bootstrap_raw_layer(warehouse, inputs)
    assert not Path(warehouse.root).exists()


def test_stored_query_parameters_prevent_sql_injection(spark, tmp_path):
    injection = "x' OR '1' = '1 {names}"
    query_file = tmp_path / "by_name.sql"
    query_file.write_text("SELECT * FROM {names} WHERE name = :name")
    names_df = make_df(spark, "name string", [("x",), (injection,)])
    assert_rows_equal(
        run_query_file(
            spark, str(query_file), {"name": injection}, {"names": names_df}
        ),
        [(injection,)],
    )
