"""Helpers for building test input and comparing results. All cards, cardholders and messages are synthetic."""

import itertools
import json
import math
import os
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch import schemas
from swipewatch.sources.datasets import TABLE_SCHEMAS
from swipewatch.sources.folders import Folder
from swipewatch.streaming.job import StreamJob

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(records, schema):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def create_df(spark, records, schema):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def collect_records(df):
    return df.toArrow().to_pylist()


def transaction(tx_id, seconds=None, **overrides):
    """Build a transaction with non-anomalous defaults. Without ``seconds``, consecutive IDs are one day apart."""
    ts = at(tx_id * 86_400 if seconds is None else seconds)
    defaults = {
        "card_id": "A",
        "user_id": "U",
        "lat": 0.0,
        "lon": 0.0,
        "amount": 10.0,
        "card_limit": 1000.0,
    }
    return {
        "tx_id": tx_id,
        **defaults,
        "ts": ts,
        "is_anomaly": False,
        "anomaly_type": "NONE",
        "received_at": ts,
        **overrides,
    }


def create_transactions_df(spark, rows):
    return create_df(spark, rows, schemas.TRANSACTION_SCHEMA)


def archived(row):
    return {**row, "location": {"lat": row["lat"], "lon": row["lon"]}}


def make_message(message_id, payload, seconds=None, **overrides):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    received_at = at(message_id if seconds is None else seconds)
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "payload": text,
        "received_at": received_at,
        **overrides,
    }


def make_transaction_message(row):
    payload = {
        "card_id": row["card_id"],
        "user_id": row["user_id"],
        "location": {"lat": row["lat"], "lon": row["lon"]},
        "amount": row["amount"],
        "limit": row["card_limit"],
        "timestamp": row["ts"].isoformat(),
        "is_anomaly": row["is_anomaly"],
        "anomaly_type": row["anomaly_type"],
    }
    return make_message(
        row["tx_id"],
        payload,
        0,
        message_key=row["card_id"],
        received_at=row["received_at"],
    )


def generate_transactions(count, seed):
    """Generate transactions in arrival order that trigger every rule, about half of them on the card HOT.

    The data covers overlapping locations, cards with more locations than the detector's state retains, payment
    bursts, and late, future-dated and duplicate events.
    """
    rng = random.Random(seed)
    rows, arrival_seconds = [], 0.0
    while len(rows) < count:
        card_id = rng.choice(
            ["HOT", "HOT", "HOT", "hot ", "Ü", f"C{rng.randrange(12)}"]
        )
        arrival_seconds += rng.choice([3, 40, 900, 7000])
        for _ in range(rng.choice([1, 1, 1, 1, 4, 7, 11])):
            arrival_seconds += rng.choice([0.001, 0.5, 2.5])
            lon = rng.choice(
                [
                    0.0,
                    0.3,
                    0.6,
                    0.9,
                    rng.random(),
                    rng.randrange(14) * 10.0,
                    rng.uniform(-181, 181),
                ]
            )
            label = rng.choice([*schemas.LABELS, "NONE", "NONE", None])
            row = transaction(
                2**55 + 7 * len(rows),
                arrival_seconds + rng.choice([0] * 12 + [-4, -5000, -300_000, 600]),
                card_id=card_id,
                user_id=rng.choice(["U1", "U1", "U2", None]),
                lat=rng.choice([0.0, 0.0, 0.1, 0.1, 0.1, 90.04]),
                lon=lon,
                amount=rng.choice(
                    [round(rng.uniform(5, 50), 2)] * 30
                    + [0.0, -20.0, 1.5, 1.5, 800.0, 90_000.0]
                ),
                is_anomaly=label and label != "NONE",
                anomaly_type=label,
                received_at=at(arrival_seconds),
            )
            is_resend = rows and rng.random() < 0.03
            rows.append(
                {**rows[-1], "tx_id": row["tx_id"], "received_at": at(arrival_seconds)}
                if is_resend
                else row
            )
    return rows[:count]


def is_close(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries match, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        exact_values = [
            str(value) for value in values if not isinstance(value, float | dict)
        ]
        return exact_values, [
            f"{value:.6g}" for value in values if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def write_tables(directory, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_table_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def make_alarm_message(
    message_id,
    seconds,
    alarm_type="AMOUNT_LIMIT_EXCEEDED",
    card_id="A",
    delay=0,
    **details,
):
    payload = {
        "alarm_type": alarm_type,
        "card_id": card_id,
        "timestamp": at(seconds).isoformat(),
        "details": details,
    }
    return make_message(message_id, payload, seconds + delay)


def make_stored_alarm(
    alarm_id, seconds=0, alarm_type="AMOUNT_LIMIT_EXCEEDED", card_id="A", **details
):
    ts = None if seconds is None else at(seconds)
    return {
        "alarm_id": alarm_id,
        "alarm_type": alarm_type,
        "card_id": card_id,
        "ts": ts,
        "details": details or None,
    }


class ManualStream:
    """A file-based streaming source for tests. Each batch passed to ``deliver`` becomes one micro-batch."""

    def __init__(self, spark, directory, schema=schemas.MESSAGE_SCHEMA):
        directory.mkdir()
        self._directory = directory
        self._schema = schema
        self._deliveries = 0
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(directory))
        )

    def deliver(self, *batches):
        for rows in batches:
            self._deliveries += 1
            path = self._directory / f"{self._deliveries}.parquet"
            pq.write_table(create_arrow_table(reversed(list(rows)), self._schema), path)
            os.utime(path, (self._deliveries, self._deliveries))
        return self.stream


class InjectedFailure(Exception):
    pass


@contextmanager
def failing_publication(fail_on_call):
    """Fail the ``fail_on_call``-th attempt to publish any table version, after its data has been written."""
    original_rename = Folder.rename_to
    call_counter = itertools.count(1)

    def publish_or_fail(staging_folder, target_folder):
        if next(call_counter) == fail_on_call:
            raise InjectedFailure("InjectedFailure")
        original_rename(staging_folder, target_folder)

    with patch.object(Folder, "rename_to", publish_or_fail), pytest.raises(
        Exception, match="InjectedFailure"
    ):
        yield


@contextmanager
def failing_commit():
    """Fail the next micro-batch after all its output is written, so that Spark replays it on restart."""
    original_run_batch = StreamJob.run_batch

    def run_and_fail(job, batch_df, batch_id):
        original_run_batch(job, batch_df, batch_id)
        raise InjectedFailure("InjectedFailure")

    with patch.object(StreamJob, "run_batch", run_and_fail), pytest.raises(
        Exception, match="InjectedFailure"
    ):
        yield
