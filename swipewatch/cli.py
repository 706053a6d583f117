"""Find suspicious payment-card activity with Spark.

A TOPIC is kafka://host:port/name or a folder. A job keeps its checkpoint and tables in its --folder; run it again
with the same folder to continue.
"""

import argparse
import dataclasses
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from swipewatch import plans, schemas
from swipewatch.detection.detector import ARRIVAL_ORDER, TIME_ORDER, Detector
from swipewatch.jobs import exports
from swipewatch.jobs.backfill import backfill, backfill_from_states
from swipewatch.jobs.history import DailyRollup, compact_history, merge_history
from swipewatch.jobs.incremental import IncrementalDetection
from swipewatch.jobs.ingest import quarantine_invalid_messages, store_transactions
from swipewatch.jobs.retention import HistoryRetentionJob
from swipewatch.messages.archive import filter_valid_transactions
from swipewatch.messages.transactions import check_messages
from swipewatch.reports.documents import pivot_document_fields
from swipewatch.reports.listings import RECENT_ALARMS_LIMIT, get_recent_alarms
from swipewatch.session import allow_duplicate_json_keys, build_session
from swipewatch.settings import IdleExpiry, Thresholds
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import save_snapshot
from swipewatch.sources.topics import Topic, open_topic
from swipewatch.streaming.alarm_tables import AlarmWindowJob, CardRiskJob, IncidentJob
from swipewatch.streaming.attribution import AlarmAttribution
from swipewatch.streaming.detection import LiveDetector, ReorderingDetector
from swipewatch.streaming.hygiene import LateRowReport, MessageDeduplicator
from swipewatch.streaming.job import StreamJob, WaitingJob
from swipewatch.streaming.monitor import LiveMonitor
from swipewatch.streaming.scoring import LiveScoring, ModelTrainer, RefreshingScoring
from swipewatch.streaming.store import AlarmStore, HistoryView
from swipewatch.streaming.system import MonitoredSystem
from swipewatch.streaming.tracking_job import MemoryHome


def _make_duration_parser(unit: str) -> Callable[[str], timedelta]:
    def duration(text: str) -> timedelta:
        return timedelta(**{unit: float(text)})

    return duration


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


_OPTIONS = {
    "folder": {"metavar": "DIR", "help": "where the job keeps its output"},
    "transactions": {"metavar": "TOPIC", "help": "the topic of transaction messages"},
    "alarms": {"metavar": "TOPIC", "help": "the topic of alarm messages"},
    "sink": {"metavar": "TOPIC", "help": "where the kept messages go"},
    "archive": {"metavar": "PARQUET", "help": "archived transactions"},
    "history": {"metavar": "PARQUET", "help": "stored alarms"},
    "cards": {"metavar": "PARQUET", "help": "the card register"},
    "states": {"metavar": "PARQUET", "help": "saved card states to start from"},
    "warm-up": {
        "metavar": "PARQUET",
        "help": "archived transactions from which the cards get their first memory",
    },
    "memory": {
        "type": MemoryHome,
        "choices": list(MemoryHome),
        "default": MemoryHome.TABLE,
        "help": "where the cards' memory lies: table for any traffic, state-store for quicker batches of light traffic",
    },
    "idle-hours": {
        "type": _make_duration_parser("hours"),
        "help": "forget a card after this long without a transaction",
    },
    "silence-minutes": {
        "type": _make_duration_parser("minutes"),
        "default": "60",
        "help": "how long a payload counts as resent",
    },
    "allowance-minutes": {
        "type": _make_duration_parser("minutes"),
        "default": "60",
        "help": "how late a message may arrive",
    },
    "disorder-minutes": {
        "type": _make_duration_parser("minutes"),
        "default": "10",
        "help": "how far partitions may drift apart",
    },
    "retrain-minutes": {
        "type": _make_duration_parser("minutes"),
        "help": "how often to try a model learnt from live labels",
    },
    "cut-off": {
        "type": _instant,
        "metavar": "TIME",
        "help": "let alarms from before this time go; UTC by default",
    },
    "start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a new job begins to read",
    },
    "every": {
        "type": _make_duration_parser("seconds"),
        "metavar": "SECONDS",
        "help": "the interval between batches",
    },
    "once": {
        "action": "store_true",
        "help": "stop when the messages that are there now are done",
    },
    "finish": {
        "action": "store_true",
        "help": "like --once, and then release the rows that still wait",
    },
    "time-order": {
        "action": "store_true",
        "help": "order each card's transactions by time instead of arrival",
    },
    "type": {"help": "only alarms of exactly this type"},
    "limit": {
        "type": int,
        "default": RECENT_ALARMS_LIMIT,
        "help": "how many rows to show",
    },
    "name": {"help": "one of the plans that the command 'plans' lists"},
    "data": {"metavar": "DIR", "help": "the folder of input tables"},
}
_STREAMING_OPTIONS = ("start", "every", "once")
_WATERMARK_OPTIONS = (*_STREAMING_OPTIONS, "disorder-minutes", "finish")


@dataclasses.dataclass(frozen=True)
class _Call:
    """The settings of one invocation, and the Spark objects that they name."""

    args: Namespace

    @property
    def spark(self) -> SparkSession:
        spark = SparkSession.getActiveSession() or build_session(
            f"swipewatch {self.args.command}", self.args.cores
        )
        allow_duplicate_json_keys(spark)
        return spark

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.args.folder)

    @property
    def detector(self) -> Detector:
        return Detector(
            Thresholds(
                *(
                    getattr(self.args, field.name)
                    for field in dataclasses.fields(Thresholds)
                )
            )
        )

    @property
    def archive(self) -> DataFrame:
        return self.table(self.args.archive, schemas.ARCHIVED_TRANSACTION_SCHEMA)

    @property
    def history(self) -> DataFrame:
        return self.table(
            self.args.history,
            f"{schemas.STORED_ALARM_SCHEMA}, tx_id bigint, document string",
        )

    @property
    def register(self) -> DataFrame:
        return self.table(self.args.cards, schemas.CARD_SCHEMA).dropDuplicates(
            ["card_id"]
        )

    def table(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def topic(self, option: str) -> Topic | None:
        address = getattr(self.args, option)
        return open_topic(self.spark, address) if address else None

    def stream(self, option: str) -> DataFrame:
        max_rows = (
            self.args.memory.max_batch_rows(self.spark)
            if "memory" in self.args
            else None
        )
        position = self.folder / f"start_of_{option}"
        return self.topic(option).stream(
            self.args.start, position, max_rows, distinct=option == "alarms"
        )

    def run(self, job: StreamJob, *streams: DataFrame) -> None:
        if isinstance(job, WaitingJob) and self.args.finish:
            job.catch_up(*streams).finish()
        elif self.args.once:
            job.catch_up(*streams)
        else:
            job.start(*streams, every=self.args.every).awaitTermination()


def _detect(call: _Call) -> None:
    """Score transaction messages as they arrive and publish the alarms."""
    expiry = (
        IdleExpiry(call.args.idle_hours, call.args.disorder_minutes)
        if call.args.idle_hours
        else None
    )
    job = LiveDetector(
        call.folder, call.detector, call.topic("alarms"), call.args.memory, expiry
    )
    if call.args.warm_up:
        job.warm_up(
            filter_valid_transactions(
                call.table(call.args.warm_up, schemas.ARCHIVED_TRANSACTION_SCHEMA)
            )
        )
    call.run(job, check_messages(call.stream("transactions")))


def _store(call: _Call) -> None:
    """Append alarm messages to a history."""
    call.run(AlarmStore(call.folder), call.stream("alarms"))


def _history_view(call: _Call) -> None:
    """Store alarm messages on top of an existing history, and keep its newest alarms and counts current."""
    call.run(
        HistoryView(call.folder, call.history, call.args.limit), call.stream("alarms")
    )


def _monitor(call: _Call) -> None:
    """Keep the figures and latest messages of both topics current."""
    call.run(
        LiveMonitor(call.folder), call.stream("transactions"), call.stream("alarms")
    )


def _system(call: _Call) -> None:
    """Run the detector, the alarm store with its view of the history, and the monitor together."""
    detection = LiveDetector(
        call.folder / "detection", call.detector, call.topic("alarms"), call.args.memory
    )
    history = call.history if call.args.history else None
    system = MonitoredSystem(
        call.folder, call.topic("transactions"), detection, history
    )
    if call.args.once:
        system.catch_up(call.stream("transactions")).report().show(truncate=False)
    else:
        system.start(call.stream("transactions"), call.args.every)
        call.spark.streams.awaitAnyTermination()


def _drop_resends(call: _Call) -> None:
    """Pass transaction messages on without those that were sent again."""
    job = MessageDeduplicator(
        call.folder,
        call.topic("sink"),
        call.args.silence_minutes,
        call.args.disorder_minutes,
    )
    call.run(job, call.stream("transactions"))


def _detect_in_time_order(call: _Call) -> None:
    """Like detect, but wait for late transactions and score each card in true time order."""
    waits = call.args.allowance_minutes, call.args.disorder_minutes
    job = ReorderingDetector(call.folder, call.detector, call.topic("alarms"), *waits)
    call.run(job, check_messages(call.stream("transactions")))


def _late_rows(call: _Call) -> None:
    """Report the transactions that arrive after a newer one of their card."""
    call.run(
        LateRowReport(call.folder, call.args.memory),
        check_messages(call.stream("transactions")),
    )


def _score(call: _Call) -> None:
    """Give transaction messages a fraud score, with a model learnt from an archive."""
    kind = RefreshingScoring if call.args.retrain_minutes else LiveScoring
    job = kind(call.folder, call.register, call.args.memory).learn_from(
        filter_valid_transactions(call.archive)
    )
    messages = check_messages(call.stream("transactions"))
    if kind is LiveScoring:
        call.run(job, messages)
    elif call.args.once:
        ModelTrainer(job).accompany(messages)
    else:
        ModelTrainer(job).start(every=call.args.retrain_minutes)
        job.start(messages, every=call.args.every)
        call.spark.streams.awaitAnyTermination()


def _windows(call: _Call) -> None:
    """Keep alarm counts and money at risk per type over a sliding hour."""
    call.run(
        AlarmWindowJob(call.folder, allowance=call.args.allowance_minutes),
        call.stream("alarms"),
    )


def _incidents(call: _Call) -> None:
    """Group each card's alarms into incidents."""
    call.run(IncidentJob(call.folder), call.stream("alarms"))


def _card_risk(call: _Call) -> None:
    """Keep one row with the current risk of every alarmed card."""
    call.run(CardRiskJob(call.folder, call.register), call.stream("alarms"))


def _attribute(call: _Call) -> None:
    """Match alarm messages to the transactions behind them."""
    job = AlarmAttribution(call.folder, disorder=call.args.disorder_minutes)
    call.run(job, call.stream("transactions"), call.stream("alarms"))


def _backfill(call: _Call) -> None:
    """Score a whole archive and write its alarms by date."""
    order = TIME_ORDER if call.args.time_order else ARRIVAL_ORDER
    if call.args.states:
        states = call.table(call.args.states, schemas.CARD_STATE_SCHEMA)
        backfill_from_states(call.archive, states, call.folder, call.detector, order)
    else:
        backfill(call.archive, call.folder, call.detector, order)


def _detect_new(call: _Call) -> None:
    """Score the archived transactions that are new since the last run."""
    IncrementalDetection(call.folder, call.detector).run(
        filter_valid_transactions(call.archive)
    )


def _ingest(call: _Call) -> None:
    """Write a topic's usable transactions to a typed table and quarantine the rest."""
    messages = call.topic("transactions").read()
    store_transactions(messages, call.folder)
    quarantine_invalid_messages(messages, call.folder)


def _publish(call: _Call) -> None:
    """Publish archived transactions as messages."""
    exports.publish_archive(call.archive, call.topic("transactions"), call.folder)


def _export(call: _Call) -> None:
    """Publish stored alarms as messages, in time order."""
    exports.publish_history(call.history, call.topic("alarms"), call.folder)


def _report(call: _Call) -> None:
    """Write stored alarms as a flat CSV table with a column for every field that they have."""
    exports.write_document_report(call.history, call.folder)


def _recent(call: _Call) -> None:
    """Show the newest stored alarms."""
    newest = get_recent_alarms(call.history, call.args.limit, call.args.type)
    pivot_document_fields(newest, ["row_no", "alarm_id"]).orderBy("row_no").show(
        call.args.limit, truncate=40
    )


def _merge(call: _Call) -> None:
    """Write a history that also has the alarms of a replayed topic, each once."""
    merge_history(call.history, call.topic("alarms").read(), call.folder)


def _compact(call: _Call) -> None:
    """Write a history without repeated alarms."""
    compact_history(call.history, call.folder)


def _rollup(call: _Call) -> None:
    """Bring the daily summary up to date with the alarms stored since the last run."""
    history = call.history
    DailyRollup(
        call.folder, "version" if "version" in history.columns else "alarm_id"
    ).run(history)


def _retain(call: _Call) -> None:
    """Keep a working copy of a history without its old alarms, and totals of those."""
    retained = HistoryRetentionJob(call.folder)
    retained.run(call.history, call.args.cut_off)
    retained.totals_by_type().show(truncate=False)


def _plans(call: _Call) -> None:
    """List the ready-made plans."""
    for name, plan in plans.discover_plans().items():
        print(f"{name}: {plan.__doc__}")


def _plan(call: _Call) -> None:
    """Run a ready-made plan on a folder of tables, and show or save its result."""
    plan = plans.discover_plans().get(call.args.name)
    if plan is None:
        raise SystemExit(
            f"There is no plan named {call.args.name}; the command 'plans' lists them"
        )
    result = plan(call.spark, call.args.data)
    if call.args.folder:
        save_snapshot(result, call.folder)
    else:
        result.show(call.args.limit, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "swipewatch",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of where spark-submit says",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable[[_Call], None],
        needs: str,
        takes: Sequence[str] = (),
        has_rules: bool = False,
    ) -> None:
        name = action.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in needs.split():
            command.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in takes:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        if has_rules:
            group = command.add_argument_group("thresholds")
            for field in dataclasses.fields(Thresholds):
                flag = "--" + field.name.replace("_", "-")
                group.add_argument(
                    flag,
                    type=field.type,
                    default=field.default,
                    help="default: %(default)s",
                )

    memory_options = ["memory", "warm-up", "idle-hours", "disorder-minutes"]
    add(
        _detect,
        "transactions folder",
        ["alarms", *memory_options, *_STREAMING_OPTIONS],
        has_rules=True,
    )
    add(_store, "alarms folder", _STREAMING_OPTIONS)
    add(_history_view, "alarms history folder", ["limit", *_STREAMING_OPTIONS])
    add(_monitor, "transactions alarms folder", _STREAMING_OPTIONS)
    add(
        _system,
        "transactions folder",
        ["alarms", "history", "memory", *_STREAMING_OPTIONS],
        has_rules=True,
    )
    add(
        _drop_resends,
        "transactions folder",
        ["sink", "silence-minutes", "disorder-minutes", *_STREAMING_OPTIONS],
    )
    add(
        _detect_in_time_order,
        "transactions folder",
        ["alarms", "allowance-minutes", *_WATERMARK_OPTIONS],
        has_rules=True,
    )
    add(_late_rows, "transactions folder", ["memory", *_STREAMING_OPTIONS])
    add(
        _score,
        "transactions archive cards folder",
        ["memory", "retrain-minutes", *_STREAMING_OPTIONS],
    )
    add(_windows, "alarms folder", ["allowance-minutes", *_STREAMING_OPTIONS])
    add(_incidents, "alarms folder", _STREAMING_OPTIONS)
    add(_card_risk, "alarms cards folder", _STREAMING_OPTIONS)
    add(_attribute, "transactions alarms folder", _WATERMARK_OPTIONS)
    add(_backfill, "archive folder", ["states", "time-order"], has_rules=True)
    add(_detect_new, "archive folder", has_rules=True)
    add(_ingest, "transactions folder")
    add(_publish, "archive transactions folder")
    add(_export, "history alarms folder")
    add(_report, "history folder")
    add(_recent, "history", ["type", "limit"])
    add(_merge, "history alarms folder")
    add(_compact, "history folder")
    add(_rollup, "history folder")
    add(_retain, "history folder cut-off")
    add(_plans, "")
    add(_plan, "name data", ["folder", "limit"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    args.action(_Call(args))
