"""Tests that streaming results match batch results despite out-of-order rows, restarts, crashes and replayed batches."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicksieve.operators.signals import fraud_signals
from clicksieve.plans import layout
from clicksieve.queries.cleaning import STAGED_CLICKS_SQL
from clicksieve.queries.defaults import NOW
from clicksieve.queries.features import FRAUD_SIGNALS_SQL
from clicksieve.queries.reports import RAPID_IPS_SQL
from clicksieve.session import session_settings
from clicksieve.sources.click_log import HEADER, stream_click_log
from clicksieve.sources.tables import read_table, stream_table
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.deduplication import start_click_deduplication
from clicksieve.streaming.log_loading import start_log_loader, start_raw_click_loader
from clicksieve.streaming.monitors import start_burst_alerts, start_quality_monitor
from clicksieve.streaming.signals import start_signal_updates
from clicksieve.streaming.watchlists import start_ip_watchlist, start_rapid_ip_alerts
from tests import awkward_tables
from tests.builders import make_arrow_table, at, make_input_df
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.plan_checks import plan_of

pytestmark = pytest.mark.usefixtures("only_scalable_plans")

TABLES = awkward_tables.build()
CLICKS = TABLES["raw_clicks"]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a helper that crashes a stream just after a write to ``table`` completes, then restarts it."""
    original_register = Warehouse.register

    def run(run_stream, table):
        def failing_register(self, written_table):
            if written_table == table:
                raise OSError("crashed")
            original_register(self, written_table)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(Warehouse, "register", failing_register)
            run_stream()
        run_stream()

    return run


@pytest.fixture
def deliver(spark, warehouse, inbox, crash_and_resume):
    """Return a helper that writes rows to ``inbox`` and runs a stream, optionally crashing and resuming after a write."""
    file_numbers = count()

    def run(start_query, table, rows, crash_after=None):
        def run_stream():
            start_query(
                warehouse, stream_table(spark, str(inbox), table)
            ).awaitTermination()

        pq.write_table(
            make_arrow_table(table, rows), inbox / f"{next(file_numbers)}.parquet"
        )
        if crash_after:
            crash_and_resume(run_stream, crash_after)
        else:
            run_stream()

    return run


@pytest.fixture
def replay(warehouse, deliver):
    """Return a helper that streams an edge-case table in three batches, crashing and replaying the second."""

    def run(start_query, source_table, output_table, crash_after=None):
        for batch in range(3):
            deliver(
                start_query,
                source_table,
                TABLES[source_table][batch::3],
                (crash_after or output_table) if batch == 1 else None,
            )
        return warehouse.read(output_table)

    return run


def test_log_lines_load_exactly_once_regardless_of_file_age(
    spark, warehouse, inbox, crash_and_resume
):
    def run_stream():
        start_log_loader(
            warehouse, stream_click_log(spark, str(inbox))
        ).awaitTermination()

    # Synthetic log lines; one is deliberately truncated.
    log_text = "\n".join(
        [
            HEADER,
            "1,1,7,1,1,2024-01-05 10:00:00,,0",
            "1,1,7,1,1,2024-01-05 10:00:00,,0",
            "1,1,7",
        ]
    )
    (inbox / "new.csv").write_text(log_text)
    run_stream()
    (inbox / "old.csv").write_text(log_text)
    os.utime(inbox / "old.csv", (10**9, 10**9))
    crash_and_resume(run_stream, layout.LIVE_REJECTED_LINES)
    run_stream()
    assert_rows_equal(
        warehouse.read(layout.LIVE_CLICKS),
        [("0.0.0.1", "7", at("2024-01-05 10:00"))] * 4,
    )
    assert_rows_equal(
        warehouse.read(layout.LIVE_REJECTED_LINES).select("line_text"), [("1,1,7",)] * 2
    )


def test_load_is_fully_retried_after_quarantine_write_fails(
    spark, warehouse, inbox, monkeypatch
):
    def run_stream():
        start_raw_click_loader(
            warehouse, stream_click_log(spark, str(inbox))
        ).awaitTermination()

    def fail_quarantine_append(self, table, *args):
        if table == layout.REJECTED_LINES:
            raise OSError("disk full")
        return original_append(self, table, *args)

    original_append = Warehouse.append
    warehouse.replace(layout.RAW_ADS, make_input_df(spark, "ads", [{"ad_id": "AD1"}]))
    warehouse.replace(layout.RAW_CLICKS, make_input_df(spark, "raw_clicks"))
    # Synthetic log lines; one is deliberately truncated.
    (inbox / "log.csv").write_text(
        "\n".join([HEADER, "1,1,7,1,1,2024-01-05 10:00:00,,0", "1,1,7"])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Warehouse, "append", fail_quarantine_append)
        run_stream()
    run_stream()
    assert_rows_equal(
        warehouse.read(layout.RAW_CLICKS).select("ad_id", "ip_address"),
        [("AD1", "0.0.0.1")],
    )
    assert_rows_equal(
        warehouse.read(layout.REJECTED_LINES).select("line_text"), [("1,1,7",)]
    )


def test_stream_rejects_changed_checkpoint(warehouse, deliver, monkeypatch):
    deliver(start_quality_monitor, "raw_clicks", [{"click_time": NOW}])
    monkeypatch.setattr(layout, "CHECKPOINTS", "other_checkpoints")
    with pytest.raises(StreamingQueryException, match="CheckpointChanged"):
        deliver(start_quality_monitor, "raw_clicks", [{"click_time": NOW}])
    monkeypatch.undo()
    deliver(start_quality_monitor, "raw_clicks", [{"click_time": NOW}])
    assert_rows_equal(warehouse.read(layout.HOURLY_QUALITY).select("total"), [(3,)])


def test_deduplicates_clicks_by_ad_ip_and_second(replay, awkward_dir):
    deduped_df = replay(start_click_deduplication, "raw_clicks", layout.UNIQUE_CLICKS)
    sql = f"SELECT DISTINCT ad_id, ip_inet, date_trunc('second', click_ts) AS click_second FROM ({STAGED_CLICKS_SQL})"
    assert_matches_sql(deduped_df.drop("click_id"), sql, awkward_dir)


def test_burst_alerts_report_final_count_per_minute(replay):
    clicks_per_minute = Counter(
        (
            click["ad_id"],
            click["ip_address"],
            click["click_time"].replace(second=0, microsecond=0),
        )
        for click in CLICKS
        if click["click_time"]
    )
    expected = [
        (*key, click_count)
        for key, click_count in clicks_per_minute.items()
        if click_count > 5 and None not in key
    ]
    assert expected
    assert_rows_equal(
        replay(start_burst_alerts, "raw_clicks", layout.BURST_ALERTS), expected
    )


def test_hourly_quality_includes_late_very_old_and_future_clicks(replay, awkward_dir):
    sql = f"""
        SELECT date_trunc('hour', click_ts) AS click_hour, count(*) AS total,
               count(*) FILTER (invalid_ip_flag) AS invalid_ip, count(*) FILTER (missing_device_flag) AS missing_device,
               count(*) FILTER (bot_ua_flag) AS bot_ua
        FROM ({STAGED_CLICKS_SQL}) GROUP BY ALL
    """
    assert_matches_sql(
        replay(start_quality_monitor, "raw_clicks", layout.HOURLY_QUALITY),
        sql,
        awkward_dir,
    )


def test_watchlist_uses_event_time_not_arrival_order(replay):
    click_times_by_ip = defaultdict(list)
    for click in CLICKS:
        click_times_by_ip[click["ip_address"]].append(click["click_time"])
    expected = []
    for ip, click_times in click_times_by_ip.items():
        sorted_times = sorted(filter(None, click_times))
        if ip is not None and len(click_times) > 10:
            expected.append(
                (
                    ip,
                    len(click_times),
                    sorted_times[0],
                    sorted_times[-1],
                    sorted_times[10] if len(sorted_times) > 10 else None,
                )
            )
    assert_rows_equal(
        replay(start_ip_watchlist, "raw_clicks", layout.IP_WATCHLIST), expected
    )


def test_watchlist_counts_clicks_with_null_timestamps(warehouse, deliver):
    deliver(start_ip_watchlist, "raw_clicks", [{"ip_address": "a"}] * 10)
    assert_rows_equal(warehouse.read(layout.IP_WATCHLIST), [])
    deliver(start_ip_watchlist, "raw_clicks", [{"ip_address": "a"}])
    assert_rows_equal(
        warehouse.read(layout.IP_WATCHLIST), [("a", 11, None, None, None)]
    )


def test_ips_in_same_state_shard_keep_separate_totals(spark, warehouse, deliver):
    def send_clicks(offsets_by_ip):
        rows = [
            {"ip_address": ip, "click_time": times[second]}
            for ip, offsets in offsets_by_ip.items()
            for second in offsets
        ]
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
        ):
            deliver(
                partial(start_ip_watchlist, max_clicks=2, shards=1), "raw_clicks", rows
            )
        return warehouse.read(layout.IP_WATCHLIST)

    def get_files_for_ip_b(watchlist_df):
        return collect_rows(
            watchlist_df.filter("ip_address = 'b'").select("_metadata.file_path")
        )

    times = [NOW + timedelta(seconds=second) for second in range(10)]
    before_df = send_clicks({"a": [9, 5, 6, 7, 8], "b": [1, 2, 3], "c": [4]})
    after_df = send_clicks({"c": [4, 0], "d": [1], "a": [2]})
    expected = [("a", 6, 2, 9, 6), ("b", 3, 1, 3, 3), ("c", 3, 0, 4, 4)]
    assert_rows_equal(
        after_df,
        [
            (ip, total, *(times[second] for second in offsets))
            for ip, total, *offsets in expected
        ],
    )
    assert get_files_for_ip_b(before_df) == get_files_for_ip_b(after_df)


def test_rapid_alerts_match_batch_report(replay, awkward_dir):
    alerts_df = replay(start_rapid_ip_alerts, "ad_connections", layout.RAPID_IP_ALERTS)
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, RAPID_IPS_SQL, awkward_dir)


def test_rapid_alert_is_raised_updated_and_retracted(warehouse, deliver):
    def send_connections(ads, minutes):
        rows = [
            {"ad_id": ad, "connection_datetime": NOW + timedelta(minutes=minutes)}
            for ad in ads
        ]
        deliver(start_rapid_ip_alerts, "ad_connections", rows)
        return collect_rows(
            warehouse.read(layout.RAPID_IP_ALERTS).select(
                "ip_address", "ads_clicked", "minutes_span"
            )
        )

    assert send_connections("ABCD", 0) == [(None, 4, 0.0)]
    assert send_connections("AE", 9) == [(None, 5, 9.0)]
    assert send_connections("A", -1) == []


def test_rapid_alerts_rewrite_only_changed_date_partitions(warehouse, deliver):
    def send_connections(ip, time):
        rows = [
            {"ad_id": ad, "ip_address": ip, "connection_datetime": time}
            for ad in "ABCD"
        ]
        deliver(start_rapid_ip_alerts, "ad_connections", rows)
        return warehouse.read(layout.RAPID_IP_ALERTS)

    last_week = NOW - timedelta(days=7)
    before_midnight = NOW - timedelta(minutes=1)
    old_files = set(send_connections("old", last_week).inputFiles())
    send_connections("new", NOW)
    alerts_df = send_connections("new", before_midnight)
    assert old_files < set(alerts_df.inputFiles())
    assert_rows_equal(
        alerts_df.select("ip_address", "first_seen"),
        [("old", last_week), ("new", before_midnight)],
    )


def test_streaming_signals_match_batch_signals(spark, replay, awkward_dir):
    start_query = partial(
        start_signal_updates,
        performance=read_table(spark, awkward_dir, "ad_performance"),
        now=NOW,
    )
    signals_df = replay(
        start_query,
        "raw_clicks",
        layout.FRAUD_SIGNALS,
        crash_after=layout.SIGNAL_CLICKS,
    )
    assert_matches_sql(signals_df, FRAUD_SIGNALS_SQL, awkward_dir)


def test_late_click_updates_next_day_and_other_ads_for_same_ip(
    spark, warehouse, deliver
):
    now = at("2024-01-29 12:00")
    performance_df = make_input_df(spark, "ad_performance")
    events = [
        ("A", "2024-01-29 00:01"),
        ("A", "2024-01-28 23:58"),
        ("B", "2024-01-29 09:00"),
    ]
    clicks = [
        {"ad_id": ad, "ip_address": "a", "click_time": at(time)} for ad, time in events
    ]
    previous_day_files = []
    for click in clicks:
        deliver(
            partial(start_signal_updates, performance=performance_df, now=now),
            "raw_clicks",
            [click],
        )
        previous_day_files.append(
            sorted(warehouse.read(layout.FRAUD_SIGNALS, ["2024-01-28"]).inputFiles())
        )
    assert previous_day_files[0] != previous_day_files[1] == previous_day_files[2]
    signals_df = warehouse.read(layout.FRAUD_SIGNALS)
    assert_rows_equal(
        signals_df.select("ad_id", "burst_max_5min", "uniq_ads_ip_24h"),
        [("A", 1, 1), ("A", 2, 2), ("B", 1, 2)],
    )
    assert_rows_equal(
        signals_df,
        collect_rows(
            fraud_signals(
                make_input_df(spark, "raw_clicks", clicks), performance_df, now
            )
        ),
    )


def test_first_batch_is_read_once_without_copy_or_count(
    spark, warehouse, deliver, watch_writes, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", Mock(side_effect=AssertionError("counted"))
    )
    click = {"click_id": 1, "ad_id": "A", "ip_address": "a", "click_time": NOW}
    clicks = [
        click,
        click,
        *({**click, name: None} for name in ("ad_id", "ip_address", "click_time")),
    ]
    start_query = partial(
        start_signal_updates,
        performance=make_input_df(spark, "ad_performance"),
        now=NOW,
    )
    plans = watch_writes(plan_of)
    deliver(start_query, "raw_clicks", clicks)
    batch_plan, _ = (plan for plan in plans if "Scan " in plan)
    assert "ExistingRDD" in batch_plan and "".join(plans).count("Generate explode") == 1
    assert_rows_equal(
        warehouse.read(layout.FRAUD_SIGNALS).select("ad_id", "clicks_day"), [("A", 2)]
    )


def test_signals_update_after_first_batch_with_no_valid_clicks(
    spark, warehouse, deliver
):
    start_query = partial(
        start_signal_updates,
        performance=make_input_df(spark, "ad_performance"),
        now=NOW,
    )
    deliver(start_query, "raw_clicks", [{"ad_id": "A"}])
    assert warehouse.read(layout.FRAUD_SIGNALS).isEmpty()
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        deliver(
            start_query,
            "raw_clicks",
            [{"ad_id": "A", "ip_address": "a", "click_time": NOW}],
        )
    assert_rows_equal(
        warehouse.read(layout.FRAUD_SIGNALS).select("ad_id", "clicks_day"), [("A", 1)]
    )
    (parquet_file,) = Path(warehouse.path(*layout.SIGNAL_CLICKS.split("."))).glob(
        "*/part=*/*.parquet"
    )
    columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
    assert [
        column["physical_type"]
        for column in columns
        if column["path_in_schema"] == "click_time"
    ] == ["INT64"]
