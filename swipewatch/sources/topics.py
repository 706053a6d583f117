"""Message topics backed by Kafka or a folder. Both read and write the columns of ``schemas.MESSAGE_SCHEMA``.

A topic assigns its own ids: a delivered ``message_id`` is unique and increases in publication order (per partition on
Kafka). The producer's original id, such as that of the transaction behind an alarm, is delivered as ``origin_id``.
"""

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.session import allow_duplicate_json_keys
from swipewatch.settings import get_batch_rows
from swipewatch.sources.folders import Folder
from swipewatch.sources.replay import write_parts
from swipewatch.sources.tables import SnapshotTable, publish_version

StartPosition = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 2**16
# Maximum number of messages per key that a task sends at a time.
_KAFKA_SEND_ROWS = 1_000_000
# How long after a message its redelivery is still detected as a duplicate.
_REDELIVERY_WINDOW = "24 hours"
# A folder topic's message id is the publication number followed by this many bits for the position within it.
_POSITION_BITS = 40
# The low bits of ``monotonically_increasing_id`` hold the row number within a task.
_TASK_ROW_BITS = 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one folder per publication. Publishing a batch is idempotent.

    Messages in files added by external writers keep their existing ids.
    """

    folder: Folder

    def read(self, *extra_fields: str) -> DataFrame:
        """Return all messages published so far. ``extra_fields`` lists additional published columns to read, as DDL."""
        return self._load(self.folder.spark.read, extra_fields).drop(
            "file", "publication"
        )

    def stream(
        self,
        start: StartPosition = "earliest",
        consumer_folder: Folder | None = None,
        max_rows: int | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Stream the messages. ``latest`` skips those present at the first start, as recorded in ``consumer_folder``.

        Each micro-batch reads all new publications in full, so ordering does not depend on file modification times and
        ``max_rows`` is ignored. ``distinct`` is also ignored, since a folder topic never redelivers messages.
        """
        messages = self._load(self.folder.spark.readStream)
        if start == "latest":
            if consumer_folder is None:
                raise ValueError(
                    "Starting from the latest message needs a consumer folder to remember the position in"
                )
            start_publication = int(
                (consumer_folder / "publication").settle(str(self._next_number()))
            )
            is_external = F.col("publication") == 0
            skipped_files = SnapshotTable(consumer_folder / "files", "file string")
            skipped_files.publish(
                0,
                self._load(self.folder.spark.read)
                .filter(is_external)
                .select("file")
                .distinct(),
            )
            messages = messages.filter(
                is_external | (F.col("publication") >= start_publication)
            )
            if not skipped_files.read().isEmpty():
                messages = messages.join(skipped_files.read(), "file", "left_anti")
        return messages.drop("file", "publication")

    def publish(
        self, messages: DataFrame, producer: str, batch_id: int, ordered: bool = False
    ) -> None:
        """Publish a producer's batch. It is always ``ordered``: new ids and file names follow ``message_id`` order."""
        outbox = self.folder / "_outbox" / producer
        staged = publish_version(
            outbox,
            batch_id,
            lambda staging: _write_in_order(messages, staging / "messages"),
        )
        # The empty outbox folder remains as a marker that this batch has been published.
        if (staged / "messages").exists():
            number = self._next_number()
            while not self._ticket(number).claim():
                number += 1
            (staged / "messages").rename_to(self.folder / f"publication={number:08d}")

    def _load(self, reader, extra_fields: tuple[str, ...] = ()) -> DataFrame:
        allow_duplicate_json_keys(self.folder.spark)
        self.folder.create()
        reader = reader.schema(
            ", ".join([schemas.MESSAGE_SCHEMA, "origin_id bigint", *extra_fields])
        )
        raw_df = reader.option("recursiveFileLookup", True).parquet(self.folder.path)
        file_path = F.col("_metadata.file_path")
        number = F.coalesce(
            F.regexp_extract(file_path, r"/publication=(\d+)/[^/]*$", 1).try_cast(
                "bigint"
            ),
            F.lit(0),
        )
        tagged_df = raw_df.withColumns({"file": file_path, "publication": number})
        return tagged_df.withColumn(
            "message_id",
            F.shiftleft("publication", _POSITION_BITS) + F.col("message_id"),
        )

    def _ticket(self, number: int) -> Folder:
        return self.folder / "_tickets" / str(number)

    def _next_number(self) -> int:
        """Return the first unclaimed publication number.

        Numbers are claimed consecutively from 1, so an exponential search finds it without listing the folder.
        """
        upper = 1
        while self._ticket(upper).exists():
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not self._ticket(n).exists(),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Publishing a batch twice produces duplicates."""

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        allow_duplicate_json_keys(self.spark)
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(
        self,
        start: StartPosition = "earliest",
        consumer_folder: Folder | None = None,
        max_rows: int | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Stream the messages. If ``distinct`` is set, drop duplicates resent by a restarted producer.

        Spark stores the offsets in the query's checkpoint, so ``consumer_folder`` is unused.
        """
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(), startingOffsets=start
        )
        records = reader.option(
            "maxOffsetsPerTrigger", max_rows or get_batch_rows(self.spark)
        ).load()
        return from_kafka_records(drop_redelivered(records) if distinct else records)

    def publish(
        self, messages: DataFrame, producer: str, batch_id: int, ordered: bool = False
    ) -> None:
        """Publish a batch. If ``ordered`` is set, send each key's messages in ``message_id`` order.

        Kafka only preserves order among messages from one producer. An ordered batch is therefore sorted in parallel
        and sent in consecutive chunks, so no task handles more than one chunk's worth of a key's messages.
        """
        if not ordered:
            self._send(messages, producer)
            return
        for chunk in write_parts(
            messages, ["message_id"], messages.count(), _KAFKA_SEND_ROWS
        ):
            chunk_df = self.spark.read.schema(messages.schema).parquet(chunk.path)
            self._send(
                chunk_df.repartition("message_key").sortWithinPartitions("message_id"),
                producer,
            )

    def _send(self, messages: DataFrame, producer: str) -> None:
        writer = to_kafka_records(messages, producer).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, address))
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(spark, servers, name)


def get_producer_name(job_folder: Folder) -> str:
    """Return a producer name that is stable across restarts and unique per job, so batch ids cannot collide."""
    return (job_folder / "producer").settle(f"producer-{uuid.uuid4().hex}")


def with_topic_columns(messages: DataFrame) -> DataFrame:
    """Add null ``origin_id`` and ``broker_time`` columns if the source does not provide them."""
    types = {"origin_id": "bigint", "broker_time": "timestamp"}
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in messages.columns
    }
    return messages.withColumns(missing)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Ids increase within a partition, and therefore per key. Use ``broker_time`` to order across partitions.
    """
    return records.select(
        _kafka_message_id().alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("received_at"),
        _kafka_header("origin_id").try_cast("bigint").alias("origin_id"),
        F.col("timestamp").alias("broker_time"),
    )


def to_kafka_records(messages: DataFrame, producer: str) -> DataFrame:
    """Convert messages to Kafka records with an ``identity`` header, a deduplication key that is stable on resend."""
    dedup_key = F.sha2(F.concat_ws(" ", F.lit(producer), "message_id", "payload"), 256)
    headers = {"identity": dedup_key, "origin_id": F.col("message_id").cast("string")}
    pairs = (
        F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))
        for key, value in headers.items()
    )
    return messages.select(
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(*pairs).alias("headers"),
    )


def drop_redelivered(records: DataFrame) -> DataFrame:
    """Deduplicate a stream of Kafka records by ``identity``. The watermark uses processing time, so none is late."""
    cols = {
        "_identity": F.coalesce(
            _kafka_header("identity"), _kafka_message_id().cast("string")
        ),
        "_read_at": F.now(),
    }
    watermarked_df = records.withColumns(cols).withWatermark(
        "_read_at", _REDELIVERY_WINDOW
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["_identity"]).drop(*cols)


def _kafka_message_id() -> Column:
    return F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")


def _kafka_header(name: str) -> Column:
    return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def _write_in_order(messages: DataFrame, folder: Folder) -> None:
    """Range-partition and write the messages in parallel. Each partition gets its own block of the new ids."""
    n_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    stride = 2**_POSITION_BITS // n_partitions
    row_index = F.monotonically_increasing_id() % 2**_TASK_ROW_BITS
    sorted_df = messages.repartitionByRange(
        n_partitions, "message_id"
    ).sortWithinPartitions("message_id", "payload")
    offset = F.when(F.col("row") < stride, F.col("row")).otherwise(
        F.raise_error("Too many messages in one publication")
    )
    columns = {
        "origin_id": F.col("message_id"),
        "message_id": F.spark_partition_id().cast("bigint") * stride + offset,
    }
    if "received_at" not in messages.columns:
        columns["received_at"] = F.current_timestamp()
    sorted_df.withColumn("row", row_index).withColumns(columns).drop(
        "row"
    ).write.parquet(folder.path)
