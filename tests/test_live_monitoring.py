"""Tests that the alarm store and monitors produce exact results across micro-batches and after a failure."""

import pytest
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.plans import sql
from swipewatch.sources.datasets import read_history, read_card_register
from swipewatch.sources.text_tables import read_text_table
from swipewatch.streaming.alarm_tables import AlarmWindowJob, CardRiskJob, IncidentJob
from swipewatch.streaming.attribution import AlarmAttribution
from swipewatch.streaming.monitor import LiveMonitor
from swipewatch.streaming.store import AlarmStore, HistoryView
from swipewatch.streaming.totals import (
    AlarmTypeCounts,
    CustomMetrics,
    UniqueCardEstimates,
    severity_metrics,
)
from tests.support import (
    ManualStream,
    make_alarm_message,
    assert_same_rows,
    at,
    failing_commit,
    failing_publication,
    make_message,
    collect_records,
    run_duckdb_query,
    read_table_records,
    transaction,
    make_transaction_message,
)


def create_interleaved_stream(spark, directory, rows, schema=schemas.MESSAGE_SCHEMA):
    """Create a stream of three interleaved batches with overlapping time ranges."""
    return ManualStream(spark, directory, schema).deliver(
        rows[::3], rows[1::3], rows[2::3]
    )


@pytest.fixture
def alarms(spark, tmp_path, tiny_dir):
    return create_interleaved_stream(
        spark, tmp_path / "alarms", read_table_records(tiny_dir, "alarm_messages")
    )


@pytest.fixture
def transactions(spark, tmp_path, tiny_dir):
    return create_interleaved_stream(
        spark, tmp_path / "sent", read_table_records(tiny_dir, "transaction_messages")
    )


@pytest.fixture
def assert_result(tiny_dir):
    def assert_matches_duckdb(df, query_name):
        expected = run_duckdb_query(tiny_dir, sql.build_statement(query_name))
        assert_same_rows(collect_records(df.select(*expected[0])), expected)

    return assert_matches_duckdb


def run_with_failure_and_restart(make_job, *streams):
    with failing_commit():
        make_job().catch_up(*streams)
    return make_job().catch_up(*streams)


def test_alarm_store_persists_each_message_exactly_once(
    folder, alarms, assert_result, tiny_dir
):
    store = run_with_failure_and_restart(lambda: AlarmStore(folder), alarms)
    assert_result(flatten_alarms(store.history.read()), "alarm_store_stream")
    stored_df = (
        store.history.read()
        .select("alarm_id", "document")
        .union(store.skipped.read().drop("reason"))
    )
    expected_payloads = {
        row["message_id"]: row["payload"]
        for row in read_table_records(tiny_dir, "alarm_messages")
    }
    assert dict(stored_df.collect()) == expected_payloads


def test_history_view_bootstraps_from_existing_history(
    spark, folder, alarms, assert_result, tiny_dir
):
    history_df = read_history(spark, tiny_dir)
    job = run_with_failure_and_restart(lambda: HistoryView(folder, history_df), alarms)
    assert_result(job.view(), "history_dashboard_refresh")
    assert (
        job.counts.read_version(0).agg(F.sum("alarm_count")).first()[0]
        == history_df.count()
    )
    assert job.view().first().history_total == job.whole_history().count()


def test_monitor_publishes_all_views(folder, transactions, alarms, assert_result):
    assert tuple(LiveMonitor(folder).displayed().first()) == (0,) * 10 + (
        "$0.00",
        "0.00",
        "$0.00",
    )
    with failing_publication(12):
        LiveMonitor(folder).catch_up(transactions, alarms)
    monitor = LiveMonitor(folder).catch_up(transactions, alarms)
    assert_result(monitor.current(), "live_monitor_stream")
    assert_result(monitor.latest_alarms.feed.read(), "stream_latest_alarms")
    assert_result(monitor.latest_transactions.feed.read(), "stream_latest_transactions")
    assert monitor.figures.versions() == monitor.type_counts.versions() == [0, 1, 2]
    assert (
        monitor.type_counts.read().agg(F.sum("alarm_count")).first()[0]
        == monitor.current().first().alarm_count
    )
    assert read_text_table(monitor.latest_transactions.folder / "text").count() == 100


def test_type_counts(folder, alarms, assert_result):
    assert_result(
        run_with_failure_and_restart(lambda: AlarmTypeCounts(folder), alarms).current(),
        "stream_alarms_by_type",
    )


def test_custom_metrics(spark, folder, tmp_path, tiny_dir, assert_result):
    assert [
        tuple(row)[1:]
        for row in CustomMetrics(folder, severity_metrics()).current().collect()
    ] == [(0, 0)] * 4
    stream = create_interleaved_stream(
        spark,
        tmp_path / "feed",
        read_table_records(tiny_dir, "alarm_history"),
        schemas.STORED_ALARM_SCHEMA,
    )
    job = run_with_failure_and_restart(
        lambda: CustomMetrics(folder, severity_metrics()), stream
    )
    assert_result(job.current(), "custom_running_metrics")


def test_unique_card_estimates(spark, folder, tmp_path):
    assert UniqueCardEstimates(folder).current().collect() == [(0, 0, 0)]
    messages = [
        make_message(
            index, {"card_id": f"C{index % 20_000}", "user_id": f"U{index % 7}"}
        )
        for index in range(30_000)
    ]
    stream = create_interleaved_stream(
        spark,
        tmp_path / "feed",
        [*messages, make_message(-1, "{}"), make_message(-2, "[]")],
    )
    metrics = (
        run_with_failure_and_restart(lambda: UniqueCardEstimates(folder), stream)
        .current()
        .first()
    )
    assert tuple(metrics) == (30_001, pytest.approx(20_001, rel=0.05), 8)


def test_windows_accept_late_alarms_and_quarantine_out_of_range_alarms(
    folder, alarms, assert_result, tiny_dir
):
    job = run_with_failure_and_restart(lambda: AlarmWindowJob(folder), alarms)
    assert_result(job.windows.read(), "stream_alarm_windows")
    windowed_count = job.windows.read().agg(F.sum("alarm_count")).first()[0] // 4
    assert windowed_count + job.untimely.read().count() == len(
        run_duckdb_query(tiny_dir, sql.build_statement("sent_alarms"))
    )


def test_card_risk(spark, folder, alarms, assert_result, tiny_dir):
    job = run_with_failure_and_restart(
        lambda: CardRiskJob(folder, read_card_register(spark, tiny_dir)), alarms
    )
    assert_result(job.cards.read(), "stream_card_risk_upsert")


def test_late_alarm_merges_two_incidents(spark, folder, tmp_path):
    initial_batch = [
        make_alarm_message(1, 0, amount=1.5),
        make_alarm_message(2, 3600, None),
        make_alarm_message(3, 5400.000001),
    ]
    future_batch = [make_alarm_message(4, 10**7, card_id="B", delay=-(10**7))]
    late_batch = [
        make_alarm_message(5, 1800, delay=86_400, amount=2),
        make_alarm_message(6, 5000, delay=86_401),
    ]
    job = run_with_failure_and_restart(
        lambda: IncidentJob(folder),
        ManualStream(spark, tmp_path / "feed").deliver(
            initial_batch, future_batch, late_batch
        ),
    )
    assert [
        tuple(row.values())
        for row in collect_records(job.current().orderBy("first_ts"))
    ] == [
        ("A", at(0), at(3600), 3, [schemas.LIMIT_EXCEEDED, "UNKNOWN"], 3.5),
        ("A", at(5400.000001), at(5400.000001), 1, [schemas.LIMIT_EXCEEDED], 0),
        ("B", at(10**7), at(10**7), 1, [schemas.LIMIT_EXCEEDED], 0),
    ]


def test_past_incidents_are_not_rewritten_but_can_extend_across_midnight(
    spark, folder, tmp_path
):
    day = 86_400
    initial_batch = [make_alarm_message(1, 0), make_alarm_message(2, day - 600)]
    later_batches = [
        [make_alarm_message(hour, 5 * day + hour * 3600)] for hour in range(3, 8)
    ]
    stream = ManualStream(spark, tmp_path / "feed").deliver(
        initial_batch, *later_batches, [make_alarm_message(8, day + 600)]
    )
    job = IncidentJob(folder).catch_up(stream)
    assert (
        job.incidents.read_versions(range(1, 7))
        .filter(F.col("first_ts") < F.lit(at(day)))
        .isEmpty()
    )
    incidents = collect_records(job.current().orderBy("first_ts"))
    assert [row["alarm_count"] for row in incidents] == [1, 2, 1, 1, 1, 1, 1]
    assert (incidents[1]["first_ts"], incidents[1]["last_ts"]) == (
        at(day - 600),
        at(day + 600),
    )


def test_attribution_joins_transactions_received_within_one_hour_of_alarm(
    spark, folder, tmp_path
):
    def make_candidate_message(tx_id, arrival_seconds, **fields):
        return make_transaction_message(
            transaction(
                tx_id, 0, received_at=at(arrival_seconds), amount=float(tx_id), **fields
            )
        )

    transaction_stream = ManualStream(spark, tmp_path / "sent").deliver(
        [
            make_candidate_message(1, 399.999999),
            make_candidate_message(4, 400),
            make_candidate_message(2, 500, card_id="a"),
        ],
        [make_candidate_message(3, 7600)],
        [make_candidate_message(5, 7600), make_candidate_message(0, 7601)],
    )
    alarm_stream = ManualStream(spark, tmp_path / "alarms").deliver(
        [make_alarm_message(1, 0, delay=4000), make_alarm_message(2, 0, card_id=None)],
        [make_alarm_message(3, 0, delay=11_201)],
    )
    job = run_with_failure_and_restart(
        lambda: AlarmAttribution(folder), transaction_stream, alarm_stream
    )
    assert job.attributed.read().count() == 2
    attributed_df = (
        job.finish()
        .attributed.read()
        .select("alarm_id", "match_count", "tx_id", "amount")
    )
    assert sorted(attributed_df.collect()) == [
        (1, 3, 3, 3.0),
        (2, 0, None, None),
        (3, 1, 0, 0.0),
    ]
