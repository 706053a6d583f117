"""JSON decoding, validation and encoding of transaction messages, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.geo import point
from swipewatch.functions.json_values import has_key, with_document
from swipewatch.functions.projection import with_columns_evaluated_once
from swipewatch.functions.times import format_iso_timestamp, parse_iso_timestamp
from swipewatch.messages.archive import first_failed_check, label
from swipewatch.schemas import TRANSACTION_JSON_SCHEMA

TOPIC_PARTITIONS = 3


def decode_raw_transactions(messages: DataFrame) -> DataFrame:
    """Add ``is_readable`` and the raw payload fields. A field is null if it is missing or has the wrong JSON type."""
    return with_document(messages, TRANSACTION_JSON_SCHEMA).select(
        *messages.columns,
        F.col("document").isNotNull().alias("is_readable"),
        "document.card_id",
        "document.user_id",
        "document.location.lat",
        "document.location.lon",
        "document.amount",
        F.col("document.limit").alias("card_limit"),
        F.col("document.timestamp").alias("timestamp_text"),
        "document.is_anomaly",
        "document.anomaly_type",
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages as ``schemas.TRANSACTION_SCHEMA``, with ``reason`` and ``payload`` if invalid.

    A missing amount or limit defaults to 0, and a missing label means no anomaly.
    """
    checks = {
        "no_payload": F.col("payload").isNotNull(),
        "bad_json": F.col("is_readable"),
        "bad_card": F.col("card_id").isNotNull(),
        "bad_location": F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        "bad_amount": F.col("amount").isNotNull() | ~has_key("amount"),
        "bad_limit": F.col("card_limit").isNotNull() | ~has_key("limit"),
        "bad_timestamp": F.col("ts").isNotNull(),
    }
    parsed_df = with_columns_evaluated_once(
        decode_raw_transactions(messages),
        ts=parse_iso_timestamp(F.col("timestamp_text")),
    )
    return with_columns_evaluated_once(
        parsed_df, reason=first_failed_check(checks)
    ).select(
        F.col("message_id").alias("tx_id"),
        "card_id",
        "user_id",
        "lat",
        "lon",
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("card_limit", F.lit(0.0)).alias("card_limit"),
        "ts",
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
        label(),
        "received_at",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )


def select_accepted_transactions(checked_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation, as ``schemas.TRANSACTION_SCHEMA``."""
    return checked_df.filter(F.col("reason").isNull()).drop("reason", "payload")


def select_rejected_messages(checked_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, as ``schemas.REJECTED_MESSAGE_SCHEMA``."""
    return checked_df.filter(F.col("reason").isNotNull()).select(
        F.col("tx_id").alias("message_id"), "reason", "payload"
    )


def encode_transactions(
    transactions_df: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode transactions as messages keyed and partitioned by card. Values round-trip through ``check_messages``."""
    document = F.struct(
        "card_id",
        "user_id",
        point(F.col("lat"), F.col("lon")).alias("location"),
        "amount",
        F.col("card_limit").alias("limit"),
        format_iso_timestamp("ts").alias("timestamp"),
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
        label(),
    )
    return transactions_df.select(
        F.col("tx_id").alias("message_id"),
        F.pmod(F.hash("card_id"), F.lit(num_partitions)).alias("topic_partition"),
        F.col("card_id").alias("message_key"),
        F.to_json(document, {"ignoreNullFields": "false"}).alias("payload"),
    )
