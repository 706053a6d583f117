"""A combined feed of the transaction and alarm topics. Messages are routed by topic only, never by content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.schemas import ALARM_TOPIC, TRANSACTION_TOPIC


def union_topics(
    transaction_messages_df: DataFrame, alarm_messages_df: DataFrame
) -> DataFrame:
    """Union the raw or decoded messages of both topics, adding a ``topic`` column."""
    transactions_df = transaction_messages_df.withColumn(
        "topic", F.lit(TRANSACTION_TOPIC)
    )
    return transactions_df.unionByName(
        alarm_messages_df.withColumn("topic", F.lit(ALARM_TOPIC)),
        allowMissingColumns=True,
    )


def on_topic(feed: DataFrame, topic: str) -> DataFrame:
    return feed.filter(F.col("topic") == topic)


def filter_unreadable_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages where ``is_readable`` is false, as ``schemas.REJECTED_MESSAGE_SCHEMA``."""
    reason = F.when(F.col("payload").isNull(), "no_payload").otherwise("bad_json")
    return decoded_df.filter(~F.col("is_readable")).select(
        "message_id", reason.alias("reason"), "payload"
    )
