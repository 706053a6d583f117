"""Readers for a deployment's input tables, each stored in ``data_dir`` as a ``<name>.parquet`` file or folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from swipewatch import schemas
from swipewatch.messages.archive import filter_valid_transactions
from swipewatch.messages.routing import union_topics
from swipewatch.session import allow_duplicate_json_keys

TABLE_SCHEMAS = {
    "card_transactions": schemas.ARCHIVED_TRANSACTION_SCHEMA,
    "transaction_messages": schemas.MESSAGE_SCHEMA,
    "alarm_messages": schemas.MESSAGE_SCHEMA,
    "alarm_history": schemas.STORED_ALARM_SCHEMA,
    "cards": schemas.CARD_SCHEMA,
    "card_states": schemas.CARD_STATE_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if TABLE_SCHEMAS[table_name] == schemas.MESSAGE_SCHEMA:
        allow_duplicate_json_keys(spark)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived transactions that are valid for scoring."""
    return filter_valid_transactions(read_archive(spark, data_dir))


def read_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_messages")


def read_alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_messages")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the stored messages of both topics."""
    return union_topics(
        read_transaction_messages(spark, data_dir), read_alarm_messages(spark, data_dir)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_history")


def read_card_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card register, deduplicated by ``card_id`` because the source export contains duplicates."""
    return read_table(spark, data_dir, "cards").dropDuplicates(["card_id"])


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table in place, a few files per micro-batch. Only for jobs whose result is independent of row order."""
    # The file stream source accepts a single file only when its path is given as a glob pattern.
    glob_pattern = (
        re.sub(r"([*?\[\]{}\\])", r"\\\1", data_dir) + f"/{{{table_name}.parquet}}"
    )
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )
