"""Tests that maintenance, reports and exports preserve full alarm documents, and that retention preserves counts."""

import json
from unittest.mock import patch

from swipewatch import schemas
from swipewatch.jobs.exports import publish_history, write_document_report
from swipewatch.jobs.history import compact_history, merge_history
from swipewatch.jobs.retention import HistoryRetentionJob
from swipewatch.plans.history import alarm_document_upkeep
from swipewatch.reports import documents
from swipewatch.sources.tables import list_versions
from swipewatch.sources.text_tables import read_text_table
from swipewatch.sources.topics import FolderTopic
from tests.support import (
    make_alarm_message,
    at,
    failing_publication,
    create_df,
    make_message,
    collect_records,
    make_stored_alarm,
    write_tables,
)


def test_flattens_all_fields_of_deduplicated_alarms(spark, tmp_path):
    details = {"z_score": float("nan"), "current_location": {"lat": 0.1, "lon": None}}
    history = [make_stored_alarm(alarm_id, **details) for alarm_id in (1, 2)]
    edge_case_json = (
        '{"timestamp": {"a": 1}, "x": 1, "x": " é\\n", "X": false, "none": null, "empty": {}, "huge": 1e999, "": "", '
        '"a": {"b": {"c": {"d": {"e": {"f": {"g": {"card_id": [1, {"k": 2}]}}}}}}}, "p.q": 3, "p": {"q": 3}}'
    )
    messages = [
        make_message(7, edge_case_json),
        make_alarm_message(8, 0, amount=5, own=1),
        make_alarm_message(9, 0, amount=5, own=2),
    ]
    data_dir = write_tables(tmp_path, alarm_history=history, alarm_messages=messages)
    assert sorted(
        tuple(row.values())
        for row in collect_records(alarm_document_upkeep(spark, data_dir))
    ) == [
        ("history", 1, "details.current_location.lat", "number", 0.1, None),
        ("topic", 7, "", "string", None, ""),
        ("topic", 7, "X", "boolean", None, "false"),
        ("topic", 7, "a.b.c.d.e.f.g.card_id", "array", None, None),
        ("topic", 7, "p.q", "number", 3, None),
        ("topic", 7, "x", "string", None, " é\n"),
        ("topic", 8, "details.amount", "number", 5, None),
        ("topic", 8, "details.own", "number", 1, None),
    ]


def test_report_and_export_preserve_unknown_fields(spark, folder):
    messages = [
        make_alarm_message(1, 1, tags=["a", 1], Amount="x", amount=2.5),
        make_alarm_message(2, 2, tags=[], zone=True),
    ]
    history_df = create_df(
        spark, [make_stored_alarm(1, amount=1.0)], schemas.STORED_ALARM_SCHEMA
    )
    compacted_df = compact_history(
        merge_history(
            history_df, create_df(spark, messages, schemas.MESSAGE_SCHEMA), folder / "a"
        ),
        folder / "b",
    )
    with patch.object(documents, "MAX_FIELD_COLUMNS", 3):
        write_document_report(compacted_df, folder / "report")
    report = sorted(
        collect_records(read_text_table(folder / "report")),
        key=lambda row: row["timestamp_text"],
    )
    assert list(report[0])[3:] == [
        "details.Amount",
        "details.amount'",
        "details.tags",
        "other_fields",
    ]
    assert [list(row.values())[3:] for row in report] == [
        ["", "1", "", "{}"],
        ["x", "2.5", '["a",1]', "{}"],
        ["", "", "[]", '{"details.zone":"true"}'],
    ]
    topic = FolderTopic(folder / "topic")
    publish_history(compacted_df, topic, folder)
    first_payload, *other_payloads = (
        row["payload"] for row in collect_records(topic.read().orderBy("message_id"))
    )
    assert json.loads(first_payload)["details"] == {"amount": 1} and other_payloads == [
        row["payload"] for row in messages
    ]


def test_retention_counts_every_alarm_once_and_removes_only_its_own_versions(
    spark, folder
):
    times = [5, 10, None, 20, 1]
    alarms = [
        make_stored_alarm(index, seconds, None, amount=2.0**index)
        for index, seconds in enumerate(times)
    ]
    initial_df, updated_df = (
        create_df(spark, rows, schemas.STORED_ALARM_SCHEMA)
        for rows in (alarms[:4], alarms)
    )
    HistoryRetentionJob(folder).run(initial_df, at(10))
    job = HistoryRetentionJob(folder)
    with failing_publication(1):
        job.run(updated_df, at(20))
    for _ in range(2):
        job.run(updated_df, at(20))
    assert [tuple(row.values()) for row in collect_records(job.totals_by_type())] == [
        (1, None, 2, at(20), 3, 19)
    ]
    assert list_versions(folder) == [0, 2]
