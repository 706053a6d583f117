"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.detection.custom import build_sanity_rules, with_card_testing
from swipewatch.detection.detector import Detector
from swipewatch.jobs.backfill import (
    backfill,
    backfill_from_states,
    get_saved_states_table,
)
from swipewatch.jobs.exports import publish_archive, publish_history, write_alarm_report
from swipewatch.jobs.history import DailyRollup, compact_history, merge_history
from swipewatch.jobs.incremental import IncrementalDetection
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.plans import messages as message_plans
from swipewatch.plans.detection import resume_from_saved_state
from swipewatch.reports.alarm_metrics import summarize_by_day
from swipewatch.reports.listings import get_recent_alarms
from swipewatch.sources.datasets import read_archive, read_history, read_transactions
from swipewatch.sources.tables import current_version_folder
from swipewatch.sources.text_tables import read_text_table
from swipewatch.sources.topics import FolderTopic
from tests import brute_force
from tests.support import (
    make_alarm_message,
    archived,
    assert_same_rows,
    at,
    generate_transactions,
    failing_publication,
    create_df,
    make_message,
    collect_records,
    make_stored_alarm,
    read_table_records,
    transaction,
    create_transactions_df,
)


def create_archive_df(spark, rows):
    return create_df(spark, map(archived, rows), schemas.ARCHIVED_TRANSACTION_SCHEMA)


def read_origin_ids_in_order(topic):
    files = sorted(Path(topic.folder.path).rglob("part-*.parquet"))
    return [
        row["origin_id"]
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_backfill_recovers_from_failure_and_is_idempotent(spark, folder):
    rows = generate_transactions(300, seed=1)
    archive_df = create_archive_df(spark, [*rows, transaction(1, amount=math.nan)])
    with failing_publication(2):
        backfill(archive_df, folder)
    backfill(archive_df, folder)
    backfill(archive_df, folder)
    alarms_folder = current_version_folder(folder / "alarms")
    assert brute_force.raised(
        spark.read.parquet(alarms_folder.path)
    ) == brute_force.alarms(rows)
    assert "alarm_date=2025-03-01" in alarms_folder.names()
    quarantined_df = spark.read.parquet(
        current_version_folder(folder / "quarantine").path
    )
    assert quarantined_df.select("tx_id", "reason").collect() == [(1, "bad_amount")]


def test_custom_rules_add_details_without_affecting_other_alarms(
    spark, folder, short_slices
):
    amounts = [1.0, 2.0, 3.0, 900.0, 0.0] * 30
    rows = [
        transaction(index, index * 60, amount=amount)
        for index, amount in enumerate(amounts)
    ]
    detector = with_card_testing(Detector()).extended(*build_sanity_rules())
    alarms_df = backfill(create_archive_df(spark, rows), folder, detector)
    custom_alarms = [
        (index + 3, name)
        for index in range(0, 150, 5)
        for name in ("CARD_TESTING", "NEAR_LIMIT")
    ]
    custom_alarms += [(index, "NON_POSITIVE_AMOUNT") for index in range(4, 150, 5)]
    assert brute_force.raised(alarms_df) == sorted(
        brute_force.alarms(rows) + custom_alarms
    )
    assert alarms_df.filter("details.headroom = 100").select(
        "alarm_type"
    ).distinct().collect() == [("NEAR_LIMIT",)]


def test_backfill_resumes_from_saved_states(spark, folder, short_slices):
    rows = generate_transactions(700, seed=2)
    empty_states_df = create_df(spark, [], schemas.CARD_STATE_SCHEMA)
    first_df = backfill_from_states(
        create_archive_df(spark, rows[:300]), empty_states_df, folder
    )
    second_df = backfill_from_states(
        create_archive_df(spark, rows[300:]),
        get_saved_states_table(folder).read(),
        folder,
    )
    assert brute_force.raised(first_df.union(second_df)) == brute_force.alarms(rows)


def test_resume_from_saved_state_matches_brute_force(spark, small_dir):
    states = {
        state["card_id"]: state
        for state in read_table_records(small_dir, "card_states")
    }
    expected = [
        alarm
        for card_id, history in brute_force.group_by_card(
            collect_records(read_transactions(spark, small_dir))
        ).items()
        for alarm in brute_force.expected_card_alarms(
            history, state=states.get(card_id)
        )
    ]
    assert brute_force.raised(resume_from_saved_state(spark, small_dir)) == sorted(
        expected
    )


def test_backfill_sanitizes_saved_states_and_retains_idle_cards(spark, folder):
    home_place = {"lat": 0.0, "lon": 50.0, "visits": 3}
    current_place = {**home_place, "lon": 0.0}
    raw_state = {
        "amounts": [900.0, *[9.0, 11.0] * 15, None, math.inf],
        "recent_times": [at(-99), at(-4), None, at(-3), at(-2), at(-1)],
        "last_ts": at(-1),
        "last_location": {"lat": 0.0, "lon": 50.0},
        "places": [
            None,
            {**current_place, "visits": None},
            {**home_place, "lat": math.nan},
            *[home_place] * 10,
            current_place,
        ],
    }
    states = [
        {"card_id": "A", **raw_state},
        {"card_id": "idle", **raw_state},
        {
            "card_id": "B",
            "last_ts": at(-1),
            "last_location": {"lat": 40.0, "lon": None},
        },
    ]
    rows = [
        transaction(index, 0, card_id=card_id, amount=50.0)
        for index, card_id in enumerate("ABC")
    ]
    archive_df = create_archive_df(spark, rows)
    alarms_df = backfill_from_states(
        archive_df, create_df(spark, states, schemas.CARD_STATE_SCHEMA), folder
    )
    stateful_types = (
        schemas.ZSCORE_ANOMALY,
        schemas.HIGH_FREQUENCY,
        schemas.IMPOSSIBLE_TRAVEL,
        schemas.UNUSUAL_LOCATION,
    )
    assert brute_force.raised(alarms_df) == [
        (0, alarm_type) for alarm_type in stateful_types
    ]
    final_states = {
        state.pop("card_id"): state
        for state in collect_records(get_saved_states_table(folder).read())
    }
    sanitized_fields = {
        "amounts": [9.0, 11.0] * 15,
        "recent_times": [at(-4), at(-3), at(-2), at(-1)],
        "places": [home_place] * 10,
    }
    assert sorted(final_states) == ["A", "B", "C", "idle"]
    assert final_states["idle"] == raw_state | sanitized_fields


def test_failed_incremental_run_is_retried_with_same_rows(spark, folder):
    rows = generate_transactions(600, seed=3)
    job = IncrementalDetection(folder)
    assert job.run(create_transactions_df(spark, rows[:200]))
    with failing_publication(3):
        job.run(create_transactions_df(spark, rows[:400]))
    assert job.alarms.has(1) and not job.memory.has(1)
    assert IncrementalDetection(folder).run(create_transactions_df(spark, rows))
    assert not job.run(create_transactions_df(spark, rows))
    assert brute_force.raised(job.alarms.read()) == brute_force.alarms(rows)


def test_rollup_rewrites_only_affected_days(spark, folder):
    days = [0, 1, 2, None, 0, 3]
    alarms = [
        make_stored_alarm(index, day and day * 86_400, amount=1.5)
        for index, day in enumerate(days)
    ]
    history_df = create_df(spark, alarms, schemas.STORED_ALARM_SCHEMA)
    rollup = DailyRollup(folder)
    assert [
        rollup.run(history_df, up_to_id=3),
        rollup.run(history_df),
        rollup.run(history_df),
    ] == [True, True, False]
    assert sorted(
        row.alarm_date.day for row in rollup.summary.read_version(1).collect()
    ) == [1, 4]
    assert_same_rows(
        collect_records(rollup.summary.read()),
        collect_records(summarize_by_day(history_df)),
    )


def test_rollup_and_recent_alarms_prune_date_partitions(spark, folder, capsys):
    days = [0, 5, 6, 7, 8, 9, None]
    alarms = [
        make_stored_alarm(index, day and day * 86_400, f"T{index % 2}")
        for index, day in enumerate(days)
    ]
    history_df = compact_history(
        create_df(spark, alarms, schemas.STORED_ALARM_SCHEMA), folder
    )
    affected_df = DailyRollup(folder).touched_days(history_df, 5, 6)
    recent_df = get_recent_alarms(history_df, 2, "T0")
    for df, expected in [(affected_df, [5]), (recent_df, [4, 2])]:
        df.explain("formatted")
        assert re.search(
            r"PartitionFilters: \[.*unix_date\(alarm_date", capsys.readouterr().out
        )
        assert [row.alarm_id for row in df.collect()] == expected
    assert [
        row.alarm_id for row in get_recent_alarms(history_df, 9, "T0").collect()
    ] == [4, 2, 0, 6]


def test_compaction_deduplicates_on_normalized_values(spark, folder):
    alarms = [
        make_stored_alarm(1, None, None, None),
        make_stored_alarm(
            2, None, None, None, current_location={"lat": None, "lon": None}
        ),
        make_stored_alarm(3, z_score=math.nan),
        make_stored_alarm(4, z_score=math.nan),
        make_stored_alarm(5, z_score=1.0),
    ]
    compacted_df = compact_history(
        create_df(spark, alarms, schemas.STORED_ALARM_SCHEMA), folder
    )
    assert sorted(compacted_df.select("alarm_id", "copies").collect()) == [
        (1, 2),
        (3, 2),
        (5, 1),
    ]
    assert compact_history(compacted_df, folder).count() == 3


def test_merge_inserts_each_new_alarm_once(spark, folder):
    history_df = create_df(
        spark,
        [make_stored_alarm(1, amount=5.0), make_stored_alarm(2, amount=5.0)],
        schemas.STORED_ALARM_SCHEMA,
    )
    equivalent_payload = (
        '{"details": {"amount": 5e0, "new": 1}, "timestamp": "2025-03-01T02:00:00+02:00", '
        '"card_id": "\\u0041", "alarm_type": "AMOUNT_LIMIT_EXCEEDED"}'
    )
    messages = [
        make_message(1, equivalent_payload),
        make_alarm_message(3, 0, amount=6),
        make_alarm_message(2, 0, amount=6),
        make_message(4, "cut off {"),
    ]
    messages_df = create_df(spark, messages, schemas.MESSAGE_SCHEMA)
    merged_df = merge_history(history_df, messages_df, folder)
    assert sorted(merged_df.select("origin", "alarm_id").collect()) == [
        ("history", 1),
        ("history", 2),
        ("topic", 2),
    ]
    assert_same_rows(
        collect_records(merge_history(merged_df, messages_df, folder)),
        collect_records(merged_df),
    )


def test_published_transactions_round_trip(spark, tiny_dir):
    published = {
        row["tx_id"]: row
        for row in collect_records(message_plans.publish_transactions(spark, tiny_dir))
    }
    valid_rows = collect_records(read_transactions(spark, tiny_dir))
    assert len(published) == len(valid_rows)
    for row in valid_rows:
        message = published[row["tx_id"]]
        assert (message["message_key"], message["timestamp_text"]) == (
            row["card_id"],
            row["ts"].isoformat(),
        )
        assert json.loads(message["payload"]) == {
            "card_id": row["card_id"],
            "user_id": row["user_id"],
            "location": {"lat": row["lat"], "lon": row["lon"]},
            "amount": row["amount"],
            "limit": row["card_limit"],
            "timestamp": row["ts"].isoformat(),
            "is_anomaly": bool(row["is_anomaly"]),
            "anomaly_type": (
                "NONE" if row["anomaly_type"] is None else row["anomaly_type"]
            ),
        }
    key_partitions = {
        (row["message_key"], row["topic_partition"]) for row in published.values()
    }
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == {0, 1, 2}


def test_exported_alarms_round_trip(spark, small_dir, short_slices):
    def drop_null_and_non_finite(value):
        if isinstance(value, dict):
            return {
                name: drop_null_and_non_finite(inner)
                for name, inner in value.items()
                if drop_null_and_non_finite(inner) is not None
            } or None
        return None if isinstance(value, float) and not math.isfinite(value) else value

    history = read_table_records(small_dir, "alarm_history")
    history.sort(
        key=lambda alarm: (alarm["ts"] is None, alarm["ts"] or 0, alarm["alarm_id"])
    )
    exported = collect_records(
        message_plans.alarm_json_export(spark, small_dir).orderBy("row_no")
    )
    for row_no, (alarm, message) in enumerate(
        zip(history, exported, strict=True), start=1
    ):
        timestamp_text = alarm["ts"] and alarm["ts"].isoformat()
        details = drop_null_and_non_finite(alarm["details"]) or {}
        envelope = {
            "alarm_type": alarm["alarm_type"],
            "card_id": alarm["card_id"],
            "timestamp": timestamp_text,
        }
        assert json.loads(message.pop("payload")) == {**envelope, "details": details}
        assert list(message.values()) == [
            alarm["alarm_id"],
            row_no,
            timestamp_text,
            ",".join(sorted(details)),
        ]


@pytest.mark.parametrize(
    ("publish", "read"),
    [(publish_archive, read_archive), (publish_history, read_history)],
)
def test_export_is_published_exactly_once_and_in_order(
    spark, folder, tiny_dir, publish, read
):
    topic = FolderTopic(folder / "topic")
    for _ in range(2):
        publish(read(spark, tiny_dir).orderBy(F.rand(1)), topic, folder)
    ids = read_origin_ids_in_order(topic)
    assert len(ids) > 100 and ids == sorted(set(ids))


def test_report_cells_round_trip(spark, folder, small_dir):
    history_df = read_history(spark, small_dir)
    report_rows = {
        row.pop("alarm_id"): row
        for row in collect_records(write_alarm_report(history_df, folder))
    }
    assert_same_rows(
        collect_records(read_text_table(folder)), list(report_rows.values())
    )
    for alarm in collect_records(flatten_alarms(history_df)):
        row, ts = report_rows.pop(alarm.pop("alarm_id")), alarm.pop("ts")
        assert row["timestamp_text"] == (ts.isoformat() if ts else "")
        for name, value in alarm.items():
            assert (
                row[name] == ""
                if value is None
                else repr(type(value)(row[name])) == repr(value)
            )
    assert not report_rows
