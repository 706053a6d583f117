"""Tests that live detection produces the same alarms regardless of batch boundaries, failures and restarts."""

import json
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest

from swipewatch import schemas
from swipewatch.detection.custom import with_card_testing
from swipewatch.detection.detector import TIME_ORDER, Detector
from swipewatch.jobs.history import DailyRollup
from swipewatch.messages.transactions import check_messages
from swipewatch.operators.slicing import Slicing
from swipewatch.plans.live_detection import stream_latency_monitor
from swipewatch.settings import SLICE_ROWS_CONF, IdleExpiry
from swipewatch.sources.topics import FolderTopic
from swipewatch.streaming.detection import LiveDetector, ReorderingDetector
from swipewatch.streaming.hygiene import LateRowReport, MessageDeduplicator
from swipewatch.streaming.latency import InstrumentedDetector
from swipewatch.streaming.store import AlarmStore
from swipewatch.streaming.system import FraudSystem, MonitoredSystem
from swipewatch.streaming.tracking_job import MemoryHome
from tests import brute_force
from tests.support import (
    ManualStream,
    make_alarm_message,
    assert_same_rows,
    at,
    generate_transactions,
    failing_commit,
    failing_publication,
    create_df,
    make_message,
    collect_records,
    setting,
    make_stored_alarm,
    transaction,
    make_transaction_message,
    create_transactions_df,
)


def pieces(rows, *split_points):
    return [rows[start:stop] for start, stop in pairwise([0, *split_points, len(rows)])]


@pytest.fixture
def message_feed(spark, tmp_path):
    return ManualStream(spark, tmp_path / "feed")


@pytest.fixture
def transaction_feed(spark, tmp_path):
    return ManualStream(spark, tmp_path / "feed", schemas.TRANSACTION_SCHEMA)


@pytest.mark.parametrize("home", MemoryHome)
def test_live_detector_matches_backfill_across_failures(
    spark, folder, message_feed, home
):
    far_future_tx = transaction(
        2**60, 0, card_id="HOT", ts=datetime(9999, 1, 1, tzinfo=UTC), lon=7.0
    )
    rows = [*generate_transactions(500, seed=1), far_future_tx]
    first_batch, second_batch, third_batch = pieces(
        [make_transaction_message(row) for row in rows], 3, 260
    )
    stream = check_messages(
        message_feed.deliver([*first_batch, make_message(1, "{'a': 1}")])
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        LiveDetector(folder, home=home).catch_up(stream)
        message_feed.deliver([*second_batch, make_message(2, None)], third_batch)
        with failing_commit():
            LiveDetector(folder, home=home).catch_up(stream)
        with failing_publication(2):
            LiveDetector(folder, home=home).catch_up(stream)
        job = LiveDetector(folder, home=home).catch_up(stream)
    assert_same_rows(
        collect_records(job.alarms.read()),
        collect_records(Detector().alarms(create_transactions_df(spark, rows))),
    )
    assert sorted(job.quarantine.read().collect()) == [
        (1, "bad_json", "{'a': 1}"),
        (2, "no_payload", None),
    ]
    documents = [json.loads(row.payload) for row in job.alarms.topic.read().collect()]
    assert {
        (document["alarm_type"], *document["details"]) for document in documents
    } == {
        (schemas.LIMIT_EXCEEDED, "attempted_amount", "available_limit"),
        (
            schemas.ZSCORE_ANOMALY,
            "amount",
            "window_mean",
            "window_std",
            "z_score",
            "window_size",
        ),
        (
            schemas.IMPOSSIBLE_TRAVEL,
            "speed_kmh",
            "previous_location",
            "current_location",
        ),
        (schemas.UNUSUAL_LOCATION, "current_location", "frequent_locations", "note"),
        (schemas.HIGH_FREQUENCY, "transaction_count", "time_window_seconds"),
    }


def test_table_backed_state_recovers_from_failure_after_alarm_write(
    folder, message_feed, short_slices
):
    rows = generate_transactions(400, seed=2)
    stream = check_messages(
        message_feed.deliver(
            *pieces([make_transaction_message(row) for row in rows], 50)
        )
    )
    with failing_publication(3):
        LiveDetector(folder).catch_up(stream)
    with pytest.raises(ValueError, match="keeps its memory in the table"):
        LiveDetector(folder, home=MemoryHome.STATE_STORE).catch_up(stream)
    job = LiveDetector(folder).catch_up(stream)
    assert brute_force.raised(job.alarms.read()) == brute_force.alarms(rows)


def test_state_store_reads_each_message_once_and_rejects_oversized_batch(
    spark, folder, message_feed
):
    first_batch, oversized_batch = pieces(
        [make_transaction_message(transaction(index)) for index in range(21)], 10
    )
    with setting(spark, SLICE_ROWS_CONF, 1):
        query = LiveDetector(folder, home=MemoryHome.STATE_STORE).start(
            check_messages(message_feed.deliver(first_batch))
        )
    try:
        query.processAllAvailable()
        assert query.recentProgress[0].numInputRows == 10
        message_feed.deliver(oversized_batch)
        with pytest.raises(Exception, match="over 10 rows in one batch"):
            query.awaitTermination(60)
    finally:
        query.stop()


@pytest.mark.parametrize("home", MemoryHome)
def test_warm_start_state_is_loaded_once_and_retained_for_later_batches(
    spark, folder, transaction_feed, home
):
    historical_rows, live_rows = pieces(generate_transactions(600, seed=3), 350)
    job = LiveDetector(folder, home=home).warm_up(
        create_transactions_df(spark, historical_rows)
    )
    job.catch_up(transaction_feed.deliver(live_rows[:20]))
    restarted_job = LiveDetector(folder, home=home).warm_up(
        create_transactions_df(spark, [])
    )
    restarted_job.catch_up(transaction_feed.deliver(live_rows[20:]))
    expected = [
        alarm
        for alarm in brute_force.alarms(historical_rows + live_rows)
        if alarm[0] >= live_rows[0]["tx_id"]
    ]
    assert brute_force.raised(restarted_job.alarms.read()) == expected


def test_custom_detector_state_persists_across_slices_and_restart(
    folder, transaction_feed, short_slices
):
    pattern = [
        (0, 1.0),
        (300, 4.99),
        (500, 0.5),
        (600, 100.0),
        (601, 1.0),
        (602, 1.0),
        (603, 1.0),
        (1202, 200.0),
    ]
    charges = [
        (start + seconds, amount)
        for start in range(0, 200_000, 5000)
        for seconds, amount in pattern
    ]
    rows = [
        transaction(index, seconds, amount=amount, user_id=None)
        for index, (seconds, amount) in enumerate(charges)
    ]
    for batch in pieces(rows, 162):
        job = LiveDetector(folder, with_card_testing(Detector())).catch_up(
            transaction_feed.deliver(batch)
        )
    assert brute_force.raised(job.alarms.read()) == [
        (index, "CARD_TESTING") for index in range(3, 320, 8)
    ]


def test_idle_card_state_expires_and_is_evicted(
    spark, folder, transaction_feed, short_slices
):
    hour = 3600
    events = [
        (card_id, second, 0.0)
        for card_id in ("back in time", "too late", "gone")
        for second in (0, 60, 120)
    ]
    events += [("other", 80 * hour + minute * 60, 0.0) for minute in range(150)]
    events += [
        ("back in time", 120 + 72 * hour, 5.0),
        ("too late", 120.001 + 72 * hour, 5.0),
    ]
    events += [("other", 100 * hour, 0.0)]
    rows = [
        transaction(index, seconds, card_id=card_id, lon=lon)
        for index, (card_id, seconds, lon) in enumerate(events)
    ]
    expiry = IdleExpiry(timedelta(hours=72), disorder=timedelta(hours=12))
    historical_rows, *batches = pieces(rows, 9, 159, 161)
    LiveDetector(folder, expiry=expiry).warm_up(
        create_transactions_df(spark, historical_rows)
    )
    for batch in batches:
        job = LiveDetector(folder, expiry=expiry).catch_up(
            transaction_feed.deliver(batch)
        )
    assert brute_force.raised(job.alarms.read()) == [(159, schemas.UNUSUAL_LOCATION)]
    assert sorted(row.card_id for row in job.memory.read().collect()) == [
        "back in time",
        "other",
        "too late",
    ]


@pytest.mark.parametrize("cuts", [(), (1, 2, 3, 4)])
def test_rows_are_processed_regardless_of_arrival_time(folder, transaction_feed, cuts):
    arrivals = [
        at(0),
        at(-5 * 3600),
        at(-60 * 86_400),
        *(datetime(year, 1, 1, tzinfo=UTC) for year in (9999, 1960)),
    ]
    rows = [
        transaction(index, amount=2000.0, received_at=arrival)
        for index, arrival in enumerate(arrivals)
    ]
    job = LiveDetector(
        folder, expiry=IdleExpiry(timedelta(hours=72), disorder=timedelta(minutes=10))
    )
    job.catch_up(transaction_feed.deliver(*pieces(rows, *cuts)))
    assert brute_force.raised(job.alarms.read()) == [
        (index, schemas.LIMIT_EXCEEDED) for index in range(5)
    ]


def test_hot_card_idle_gaps_are_detected_without_reslicing(
    folder, transaction_feed, short_slices
):
    base_rows = sorted(generate_transactions(800, seed=4), key=lambda row: row["tx_id"])
    rows = [
        {**row, "received_at": at(index + index // 290 * 7200)}
        for index, row in enumerate(base_rows)
    ]
    expected = sorted(
        alarm
        for session in pieces(rows, 290, 580)
        for alarm in brute_force.alarms(session)
    )
    job = LiveDetector(folder, expiry=IdleExpiry(timedelta(hours=1)))
    with patch.object(Slicing, "plan", wraps=Slicing.plan) as plan_spy:
        job.catch_up(transaction_feed.deliver(*pieces(rows, 400)))
    assert brute_force.raised(job.alarms.read()) == expected != brute_force.alarms(rows)
    assert plan_spy.call_count == 2


def test_state_store_backend_rejects_idle_expiry(folder):
    with pytest.raises(ValueError, match="only in the table"):
        LiveDetector(
            folder, home=MemoryHome.STATE_STORE, expiry=IdleExpiry(timedelta(hours=72))
        )


def test_reordering_detector_scores_incrementally_in_event_time_order(
    folder, transaction_feed
):
    rows = generate_transactions(400, seed=4)
    on_time_rows = [
        row for row in rows if row["received_at"] - row["ts"] <= timedelta(hours=2)
    ]
    expected = brute_force.alarms(on_time_rows, order=TIME_ORDER)
    stream = transaction_feed.deliver(*pieces(rows, 170))
    job = ReorderingDetector(folder, allowance=timedelta(hours=2))
    with failing_publication(5):
        job.catch_up(stream)
    assert 0 < job.catch_up(stream).alarms.read().count() < len(expected)
    assert brute_force.raised(job.finish().finish().alarms.read()) == expected
    assert job.too_late.read().count() == len(rows) - len(on_time_rows) > 0


def test_rollup_counts_alarms_emitted_out_of_arrival_order(folder, transaction_feed):
    future_tx = transaction(1, 9000, amount=2000.0, received_at=at(0))
    rows = [future_tx, transaction(2, 0, amount=2000.0), transaction(3, 4000)]
    job = ReorderingDetector(folder)
    store = AlarmStore(folder / "store")
    rollup = DailyRollup(folder / "rollup")
    for step in (lambda: job.catch_up(transaction_feed.deliver(rows)), job.finish):
        rollup.run(store.catch_up(step().alarms.topic.stream()).history.read())
    assert [
        row.tx_id for row in store.history.read().orderBy("alarm_id").collect()
    ] == [2, 1]
    assert rollup.summary.read().first().alarm_count == 2


def test_late_rows_are_reported_once(folder, transaction_feed, short_slices):
    events = [
        ("A", 100),
        ("A", 100),
        ("B", 5),
        ("A", 99.999999),
        ("A", 200),
        ("A", -1e9),
    ]
    events += [("A", 200)] * 150 + [("A", 199)]
    rows = [
        transaction(index, seconds, card_id=card_id)
        for index, (card_id, seconds) in enumerate(events)
    ]
    stream = transaction_feed.deliver(*pieces(rows, 4))
    with failing_commit():
        LateRowReport(folder).catch_up(stream)
    late_rows = collect_records(
        LateRowReport(folder).catch_up(stream).late_rows.read().orderBy("tx_id")
    )
    assert [
        (row["tx_id"], row["newest_ts"], row["behind_seconds"]) for row in late_rows
    ] == [
        (3, at(100), 0.000001),
        (5, at(200), 1e9 + 200),
        (156, at(200), 1),
    ]


def test_each_duplicate_extends_deduplication_window(folder, message_feed):
    events = [
        ("a", 0),
        ("a", 0),
        (None, 1),
        ("a ", 2),
        ("a", 3600),
        ("b", 7000),
        ("a", 7200),
        ("a", 10_800.000001),
    ]
    stream = message_feed.deliver(
        *pieces(
            [make_message(index, *event) for index, event in enumerate(events)], 1, 6
        )
    )
    with failing_commit():
        MessageDeduplicator(folder).catch_up(stream)
    job = MessageDeduplicator(folder).catch_up(stream)
    deduplicated_df = job.topic.read().select("origin_id", "payload")
    assert sorted(deduplicated_df.collect()) == [
        (0, "a"),
        (3, "a "),
        (5, "b"),
        (7, "a"),
    ]
    assert job.recent.read().count() == 1


def test_pipeline_stages_restart_independently(folder, message_feed, short_slices):
    rows = generate_transactions(300, seed=5)
    first_batch, second_batch = pieces(
        [make_transaction_message(row) for row in rows], 120
    )
    system = FraudSystem(folder)
    system.detection.catch_up(check_messages(message_feed.deliver(first_batch)))
    with failing_commit():
        system.store.catch_up(system.detection.alarms.topic.stream())
    report_df = (
        FraudSystem(folder).catch_up(message_feed.deliver(second_batch)).report()
    )
    assert sum(row.alarm_count for row in report_df.collect()) == len(
        brute_force.alarms(rows)
    )
    stored_alarms = system.store.history.read().orderBy("alarm_id").collect()
    assert [row.tx_id for row in stored_alarms] == [
        tx_id for tx_id, _ in brute_force.alarms(rows)
    ]
    assert len({row.alarm_id for row in stored_alarms}) == len(stored_alarms)


def test_restarted_monitor_counts_from_initial_start(spark, folder):
    transaction_topic = FolderTopic(folder / "sent")
    alarm_topic = FolderTopic(folder / "raised")
    alarm_topic.publish(
        create_df(
            spark,
            [make_alarm_message(1, 5, attempted_amount=7.0)],
            schemas.MESSAGE_SCHEMA,
        ),
        "earlier",
        0,
    )
    history_df = create_df(
        spark, [make_stored_alarm(1, -9, None)], schemas.STORED_ALARM_SCHEMA
    )
    for day in (1, 2):
        system = MonitoredSystem(
            folder,
            transaction_topic,
            LiveDetector(folder / "detection", alarm_topic=alarm_topic),
            history_df,
        )
        over_limit_message = make_transaction_message(
            transaction(1, day * 86_400, amount=2000.0)
        )
        transaction_topic.publish(
            create_df(spark, [over_limit_message], schemas.MESSAGE_SCHEMA),
            f"producer-{day}",
            0,
        )
        system.catch_up(transaction_topic.stream())
    assert [
        tuple(row.values())
        for row in collect_records(system.dashboard().orderBy("row_no"))
    ] == [
        (1, None, 1, 0, 4000, 0, 2, 1, at(-9)),
        (2, schemas.LIMIT_EXCEEDED, 3, 2, 4000, 0, 2, 1, at(-9)),
    ]


def test_latency_report_accounts_for_every_message_and_alarm(
    spark, tiny_dir, short_slices
):
    batches = collect_records(
        stream_latency_monitor(spark, tiny_dir).orderBy("batch_id")
    )
    backlog = spark.read.parquet(f"{tiny_dir}/transaction_messages.parquet").count()
    for batch in batches:
        backlog -= batch["message_count"]
        assert batch["backlog_count"] == backlog
        assert batch["stored_count"] == batch["alarm_count"] > 0
        assert (
            0 < batch["delay_p50"] <= batch["delay_max"]
            and batch["messages_per_second"] > 0
        )
    assert len(batches) == 3 and backlog == 0


def test_latency_report_counts_replayed_hot_card_batch_once(
    folder, message_feed, short_slices
):
    rows = generate_transactions(300, seed=6)
    stream = message_feed.deliver(
        *pieces([make_transaction_message(row) for row in rows], 180)
    )
    with failing_commit():
        FraudSystem(
            folder, InstrumentedDetector(folder / "detection", lambda: len(rows))
        ).catch_up(stream)
    system = FraudSystem(
        folder, InstrumentedDetector(folder / "detection", lambda: len(rows))
    ).catch_up(stream)
    batches = collect_records(
        system.detection.latency_report(system.store.history.read()).orderBy("batch_id")
    )
    assert [(batch["message_count"], batch["backlog_count"]) for batch in batches] == [
        (180, 120),
        (120, 0),
    ]
    assert sum(batch["stored_count"] for batch in batches) == len(
        brute_force.alarms(rows)
    )
