"""Test output tables, topics and stream replay."""

import os
import re
from pathlib import Path
from unittest.mock import MagicMock, call, patch

import pytest
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.settings import (
    BATCH_ROWS_CONF,
    RETAINED_VERSIONS_CONF,
    TABLE_BUCKETS_CONF,
)
from swipewatch.sources import topics
from swipewatch.sources.datasets import stream_table
from swipewatch.sources.folders import get_checkpoint_root, new_work_folder
from swipewatch.sources.replay import replay
from swipewatch.sources.tables import (
    AppendTable,
    WatermarkedTable,
    SnapshotTable,
    UpsertTable,
    version_folder,
)
from swipewatch.sources.text_tables import read_text_table, write_text_table
from swipewatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    drop_redelivered,
    from_kafka_records,
    open_topic,
    get_producer_name,
    to_kafka_records,
)
from swipewatch.streaming.job import StreamJob
from swipewatch.streaming.monitor import LatestTransactions
from tests.support import (
    ManualStream,
    at,
    failing_publication,
    create_df,
    make_message,
    collect_records,
    setting,
)

KEY_VALUE_SCHEMA = "key string, value bigint"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


class BatchRecorder(StreamJob):
    """Streaming job that records the message IDs in each micro-batch."""

    def prepare(self, messages_df):
        self.batches = []
        return messages_df

    def handle(self, batch_df, batch_id):
        self.batches.append(sorted(row.message_id for row in batch_df.collect()))


def create_key_value_df(spark, *rows):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


def content(df):
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_and_atomic(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    assert content(table.read()) == []
    table.append(0, create_key_value_df(spark, ("a", 1)))
    table.append(0, create_key_value_df(spark, ("a", 1)))
    with failing_publication(1):
        table.append(1, create_key_value_df(spark, ("b", 2)))
    assert content(table.read()) == [("a", 1)]
    table.append(1, create_key_value_df(spark, ("b", 2)))
    assert (
        content(table.read())
        == content(spark.read.parquet(folder.path).drop("version"))
        == [("a", 1), ("b", 2)]
    )


def test_snapshot_replaces_previous_version(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    table.publish(9, create_key_value_df(spark, ("a", 1)))
    table.replace(create_key_value_df(spark, ("b", 2)))
    assert [content(table.read(before)) for before in (None, 10, 9)] == [
        [("b", 2)],
        [("a", 1)],
        [],
    ]


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["key"], merge_at=2)
    changes = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [],
        [("c", 5)],
        [("b", 6), ("b", 7)],
    ]
    for version, rows in enumerate(changes):
        table.upsert(version, create_key_value_df(spark, *rows))
    assert content(table.read()) == [("a", 4), ("b", 6), ("b", 7), ("c", 5)]
    assert content(table.read(before=4)) == [("a", 4), ("b", 3), ("c", 5)]
    assert content(
        table.read(
            before=2, keys_of=create_key_value_df(spark, ("a", 0), ("a", 0), ("z", 0))
        )
    ) == [("a", 4)]


def test_single_key_upsert_reads_and_writes_one_bucket(spark, folder):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["key"], merge_at=2)
    single_key_df = create_key_value_df(spark, ("k7", -1))
    with setting(spark, TABLE_BUCKETS_CONF, 16):
        table.upsert(
            0,
            create_key_value_df(spark, *((f"k{index}", index) for index in range(200))),
        )
    for version in (1, 2, 3):
        table.upsert(version, single_key_df)
    (bucket,) = {
        bucket_id
        for version in (1, 2, 3)
        for bucket_id in version_folder(folder, version).numbers("bucket")
    }
    scanned_partitions = sorted(
        file.split("/")[-3:-1]
        for file in table.read(keys_of=single_key_df).inputFiles()
    )
    assert scanned_partitions == [
        [f"version={version}", f"bucket={bucket}"] for version in (2, 3)
    ]
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (
        200,
        sum(range(200)) - 8,
    )


def test_job_deletes_only_its_own_superseded_versions(spark, folder):
    SnapshotTable(folder / "snapshots", KEY_VALUE_SCHEMA).publish(
        0, create_key_value_df(spark)
    )
    snapshot_table = SnapshotTable(folder / "snapshots", KEY_VALUE_SCHEMA)
    upsert_table = UpsertTable(folder / "upserts", KEY_VALUE_SCHEMA, ["key"], 1)
    with setting(spark, RETAINED_VERSIONS_CONF, 1):
        for version in range(5):
            snapshot_table.publish(version, create_key_value_df(spark, ("a", version)))
            upsert_table.upsert(
                version, create_key_value_df(spark, (f"k{version}", version))
            )
    assert (snapshot_table.versions(), upsert_table.versions()) == ([0, 3, 4], [3, 4])
    assert upsert_table.read().count() == 5


def test_watermarked_table_prunes_versions_outside_time_range(spark, folder):
    def get_versions_and_row_count(df):
        return {
            int(re.search(r"version=(\d+)", file)[1]) for file in df.inputFiles()
        }, df.count()

    table = WatermarkedTable(folder, "ts timestamp", "ts", archive=True)
    for version, watermark in enumerate([None, 15, 5]):
        timestamps_df = spark.range(10 * version, 10 * version + 10).select(
            F.timestamp_micros("id").alias("ts")
        )
        table.append(version, timestamps_df, watermark)
    assert [
        get_versions_and_row_count(table.read()),
        get_versions_and_row_count(table.read(stop=20)),
    ] == [({1, 2}, 15), ({1}, 5)]
    assert table.read(start=8, stop=12).count() == 4


def test_text_table_round_trip_preserves_values(spark, folder):
    texts = [
        "",
        " ",
        ' a,"b" ',
        "line\nbreak",
        "cr\r\nlf\r",
        "x\\",
        '\\"',
        '""',
        "#",
        "端末 💳",
        "null",
        "\t",
    ]
    texts.append("y" * 70_000)
    text_df = create_df(
        spark,
        [{"left": text, "right": text[::-1]} for text in texts],
        "`left` string, `right` string",
    )
    write_text_table(text_df, folder)
    assert content(read_text_table(folder)) == content(text_df)


def test_replay_preserves_order_and_limits_batch_size(spark, folder):
    unordered_df = spark.range(500).select(
        (F.col("id") * 7919 % 500).alias("message_id")
    )
    with setting(spark, BATCH_ROWS_CONF, 160):
        batches = (
            BatchRecorder(folder).catch_up(replay(unordered_df, "message_id")).batches
        )
    assert sum(batches, []) == list(range(500))
    assert max(map(len, batches)) <= 160


def test_stream_table_handles_glob_characters_in_path(spark, folder):
    data_dir = f"{folder.path}/a [b]"
    create_df(spark, [make_message(1, "{}")], schemas.MESSAGE_SCHEMA).write.parquet(
        f"{data_dir}/alarm_messages.parquet"
    )
    assert BatchRecorder(folder / "job").catch_up(
        stream_table(spark, data_dir, "alarm_messages")
    ).batches == [[1]]


def test_consumer_from_latest_skips_existing_messages_only_on_first_start(
    spark, folder
):
    topic = FolderTopic(folder / "topic")
    consumed_batches = []
    for batch_id in range(3):
        topic.publish(
            create_df(
                spark, [make_message(9 - batch_id, "{}")], schemas.MESSAGE_SCHEMA
            ),
            f"producer-{batch_id}",
            0,
        )
        external_df = create_df(
            spark, [make_message(batch_id, "{}")], schemas.MESSAGE_SCHEMA
        )
        external_df.write.parquet(f"{topic.folder.path}/dropped-in-{batch_id}")
        stream_df = topic.stream("latest", folder / "position").select(
            F.coalesce("origin_id", "message_id")
        )
        consumed_batches += (
            BatchRecorder(folder / "job").catch_up(stream_df.toDF("message_id")).batches
        )
    assert sum(consumed_batches, []) == [1, 8, 2, 7]


def test_topic_assigns_message_ids_in_publish_order_regardless_of_mtime(spark, folder):
    topic = FolderTopic(folder / "topic")
    for batch_id in range(5):
        messages_df = create_df(
            spark,
            [make_message(origin_id, f"{batch_id}") for origin_id in (3, 1, 3)],
            schemas.MESSAGE_SCHEMA,
        )
        if batch_id == 2:
            with failing_publication(2):
                topic.publish(messages_df, "producer-0", batch_id)
        topic.publish(messages_df, f"producer-{batch_id % 2}", batch_id)
    for age, file in enumerate(sorted(Path(topic.folder.path).rglob("part-*"))):
        os.utime(file, (1000 - age, 1000 - age))
    delivered_rows = topic.read().orderBy("message_id").collect()
    assert [(row.payload, row.origin_id) for row in delivered_rows] == [
        (f"{n}", origin_id) for n in range(5) for origin_id in (1, 3, 3)
    ]
    streamed_batches = (
        BatchRecorder(folder / "job").catch_up(topic.stream(max_rows=1)).batches
    )
    assert sum(streamed_batches, []) == sorted(
        {row.message_id for row in delivered_rows}
    )


def test_topic_reads_many_small_files_in_one_batch(spark, folder):
    topic = FolderTopic(folder / "topic")
    messages_df = create_df(
        spark,
        [make_message(index, "{}") for index in range(30)],
        schemas.MESSAGE_SCHEMA,
    )
    topic.publish(messages_df.repartition(30), "producer", 0)
    assert list(
        map(len, BatchRecorder(folder / "job").catch_up(topic.stream()).batches)
    ) == [30]


def test_producer_name_is_stable_and_unique_per_job(folder):
    assert (
        get_producer_name(folder / "a")
        == get_producer_name(folder / "a")
        != get_producer_name(folder / "b")
    )


def test_open_topic_parses_and_validates_uri(spark):
    assert open_topic(spark, "kafka://a:9092,b:9092/alarms") == KafkaTopic(
        spark, "a:9092,b:9092", "alarms"
    )
    assert isinstance(open_topic(spark, "hdfs://cluster/topics/alarms"), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:9092")


def test_kafka_stream_sets_starting_offsets_and_max_offsets_per_trigger(spark):
    mock_spark = MagicMock()
    KafkaTopic(mock_spark, "a:9092", "alarms").stream("latest", max_rows=500)
    kafka_options = {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "alarms",
        "startingOffsets": "latest",
    }
    kafka_options["includeHeaders"] = "true"
    expected = (
        call.format("kafka")
        .options(**kafka_options)
        .option("maxOffsetsPerTrigger", 500)
        .load()
    )
    mock_spark.readStream.assert_has_calls(expected.call_list())


def make_kafka_record(partition, offset, seconds=0, value="{}", headers=None):
    fields = {
        "partition": partition,
        "offset": offset,
        "timestamp": at(seconds),
        "headers": headers,
    }
    return {"key": None, "value": value.encode(), **fields}


def test_kafka_records_are_converted_to_messages(spark):
    rows = [
        make_kafka_record(partition, offset, value="é")
        for partition, offset in [(2, 0), (0, 1), (2, 1)]
    ]
    messages_df = from_kafka_records(create_df(spark, rows, KAFKA_RECORD_SCHEMA))
    ids = [row.message_id for row in messages_df.filter("payload = 'é'").collect()]
    assert (
        messages_df.drop("origin_id", "broker_time").dtypes
        == create_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    )
    assert len(ids) == 3 and ids == sorted(set(ids))


def test_redelivered_kafka_batch_is_deduplicated(spark, folder, tmp_path):
    alarms_df = create_df(
        spark,
        [make_message(7, "one type"), make_message(7, "another")],
        schemas.MESSAGE_SCHEMA,
    )
    sent_records = collect_records(to_kafka_records(alarms_df, "producer")) + [
        {"value": "foreign", "headers": None}
    ]
    rows = [
        make_kafka_record(0, n, -n * 10**6, record["value"], record["headers"])
        for n, record in enumerate(sent_records * 2)
    ]
    duplicated_df = ManualStream(
        spark, tmp_path / "kafka", KAFKA_RECORD_SCHEMA
    ).deliver(rows[:3], rows[3:])
    stream_df = from_kafka_records(drop_redelivered(duplicated_df))
    origin_ids_df = stream_df.select(
        F.coalesce("origin_id", F.lit(0)).alias("message_id")
    )
    assert sum(BatchRecorder(folder).catch_up(origin_ids_df).batches, []) == [
        0,
        7,
        7,
        0,
    ]


def test_ordered_kafka_publish_sends_bounded_chunks(spark):
    messages_df = create_df(
        spark,
        [make_message(index * 37 % 100, "{}") for index in range(100)],
        schemas.MESSAGE_SCHEMA,
    )
    chunks = []

    def record_send(topic, df, producer):
        chunks.append([row.message_id for row in df.collect()])

    with patch.object(KafkaTopic, "_send", record_send), patch.object(
        topics, "_KAFKA_SEND_ROWS", 40
    ):
        KafkaTopic(spark, "a:9092", "alarms").publish(
            messages_df, "producer", 0, ordered=True
        )
    assert sum(chunks, []) == list(range(100)) and max(map(len, chunks)) <= 40


def test_latest_transactions_include_all_kafka_partitions(spark, folder, tmp_path):
    partitions = [0, 1, 2, 0] * 50
    rows = [
        make_kafka_record(
            partition, partitions[:n].count(partition), n, f'{{"amount": {n}}}'
        )
        for n, partition in enumerate(partitions)
    ]
    stream_df = from_kafka_records(
        ManualStream(spark, tmp_path / "kafka", KAFKA_RECORD_SCHEMA).deliver(
            rows[:150], rows[150:]
        )
    )
    feed_df = LatestTransactions(folder).catch_up(stream_df).feed.read()
    assert [row.amount for row in feed_df.orderBy("row_no").collect()] == list(
        range(199, 99, -1)
    )


def test_work_folders_are_unique_and_under_checkpoint_root(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and not first.exists()
    assert os.path.dirname(first.path) == get_checkpoint_root(spark).rstrip("/")


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)
