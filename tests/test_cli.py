"""End-to-end CLI tests, from the transaction archive to alarm history storage and reporting."""

import shutil

import pytest

from swipewatch import plans
from swipewatch.cli import main
from swipewatch.jobs.history import DailyRollup
from swipewatch.jobs.incremental import IncrementalDetection
from swipewatch.settings import Thresholds
from swipewatch.sources.datasets import read_transactions
from swipewatch.sources.tables import current_version_folder
from swipewatch.sources.text_tables import read_text_table
from swipewatch.sources.topics import FolderTopic
from swipewatch.streaming.monitor import LiveMonitor
from tests import brute_force
from tests.support import collect_records, read_table_records

INPUT_TABLES = {
    "transactions": "transaction_messages",
    "alarms": "alarm_messages",
    "archive": "card_transactions",
    "history": "alarm_history",
    "cards": "cards",
}


def run(command, *flags, **options):
    cli_options = {
        name.replace("_", "-"): getattr(value, "path", value)
        for name, value in options.items()
    }
    main(
        [command, *flags, *(f"--{name}={value}" for name, value in cli_options.items())]
    )


def current(folder):
    return folder.spark.read.parquet(current_version_folder(folder).path)


def test_streaming_commands_run_end_to_end_through_topics(spark, folder, tiny_dir):
    tx_topic = folder / "sent"
    alarm_topic = folder / "raised"
    history = folder / "store" / "history"
    run(
        "publish",
        archive=f"{tiny_dir}/card_transactions.parquet",
        transactions=tx_topic,
        folder=folder / "publisher",
    )
    run(
        "detect",
        "--once",
        transactions=tx_topic,
        alarms=alarm_topic,
        folder=folder / "detector",
        max_abs_z=3,
    )
    run("store", "--once", alarms=alarm_topic, folder=folder / "store")
    run(
        "monitor",
        "--once",
        transactions=tx_topic,
        alarms=alarm_topic,
        folder=folder / "monitor",
    )
    run("report", history=history, folder=folder / "report")
    run("rollup", history=history, folder=folder / "rollup")
    transactions = collect_records(read_transactions(spark, tiny_dir))
    expected = brute_force.alarms(transactions, Thresholds(max_abs_z=3))
    archive_ids = dict(
        FolderTopic(tx_topic).read().select("message_id", "origin_id").collect()
    )
    stored_alarms = brute_force.raised(spark.read.parquet(history.path))
    assert [
        (archive_ids[tx_id], alarm_type) for tx_id, alarm_type in stored_alarms
    ] == expected
    metrics = LiveMonitor(folder / "monitor").current().first()
    assert (metrics.transaction_count, metrics.alarm_count) == (
        len(transactions),
        len(expected),
    )
    assert read_text_table(folder / "report").count() == len(expected)
    assert sum(
        day.alarm_count
        for day in DailyRollup(folder / "rollup").summary.read().collect()
    ) == len(expected)


@pytest.mark.parametrize(
    ("command", "inputs", "output"),
    [
        ("system --once", "transactions", "report"),
        ("history-view --once", "alarms history", "history"),
        ("drop-resends --once", "transactions", "kept"),
        ("detect-in-time-order --finish", "transactions", "alarms"),
        ("late-rows --once --memory=state-store", "transactions", "late_rows"),
        ("score --once", "transactions archive cards", "scores"),
        ("windows --once", "alarms", "windows"),
        ("incidents --once", "alarms", "incidents"),
        ("card-risk --once", "alarms cards", "cards"),
        ("attribute --finish", "transactions alarms", "attributed"),
        ("ingest", "transactions", "transactions"),
        ("merge", "history alarms", "history"),
        ("retain --cut-off=2025-03-01", "history", "version=0/expired"),
    ],
)
def test_command_populates_output_table(
    spark, folder, tmp_path, tiny_dir, command, inputs, output
):
    options = {name: tmp_path / name for name in inputs.split()}
    for name, directory in options.items():
        directory.mkdir()
        shutil.copy(f"{tiny_dir}/{INPUT_TABLES[name]}.parquet", directory)
    run(*command.split(), folder=folder / "job", **options)
    assert (
        not spark.read.option("recursiveFileLookup", True)
        .parquet((folder / "job" / output).path)
        .isEmpty()
    )


def test_batch_commands_apply_threshold_options(spark, folder, tiny_dir):
    options = {
        "archive": f"{tiny_dir}/card_transactions.parquet",
        "max_transactions": 2,
        "min_distance_km": 50,
    }
    run("backfill", folder=folder / "whole", **options)
    run("detect-new", folder=folder / "new", **options)
    thresholds = Thresholds(max_transactions=2, min_distance_km=50)
    expected = brute_force.alarms(
        collect_records(read_transactions(spark, tiny_dir)), thresholds
    )
    assert brute_force.raised(current(folder / "whole" / "alarms")) == expected
    assert (
        brute_force.raised(IncrementalDetection(folder / "new").alarms.read())
        == expected
    )


def test_history_commands_compact_roll_up_and_list_alarms(
    spark, folder, tiny_dir, capsys
):
    history_path = f"{tiny_dir}/alarm_history.parquet"
    stored_alarms = read_table_records(tiny_dir, "alarm_history")
    run("compact", history=history_path, folder=folder)
    run("rollup", history=history_path, folder=folder)
    run("recent", history=history_path, type="IMPOSSIBLE_TRAVEL", limit=3)
    assert sum(row.copies for row in current(folder / "history").collect()) == len(
        stored_alarms
    )
    summary = DailyRollup(folder).summary.read().collect()
    assert sum(day.alarm_count for day in summary) == sum(
        alarm["ts"] is not None for alarm in stored_alarms
    )
    assert capsys.readouterr().out.count("IMPOSSIBLE_TRAVEL") == 3


def test_plans_are_listed_and_run(spark, folder, tiny_dir, capsys):
    run("plans")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(plans.discover_plans())
    run("plan", name="alarm_overview", data=tiny_dir, folder=folder)
    assert current(folder).first().alarm_count == len(
        read_table_records(tiny_dir, "alarm_history")
    )
    with pytest.raises(SystemExit, match="no plan named"):
        run("plan", name="nothing", data=tiny_dir)
