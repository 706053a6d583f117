"""SparkSession configuration tuned for the jobs. Results are the same with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_OPTIONS = {
    _DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per column, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, each streaming query starts its own Python workers and recompiles generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs run many small plans repeatedly, so keep their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # State grows with the number of cards, so store it off-heap and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Hadoop's default implementations spawn a process for nearly every file they create or rename.
_LOCAL_OPTIONS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str,
    local_cores: int | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, otherwise on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName(app_name)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_OPTIONS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map={**_OPTIONS, **(options or {})}).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of failing to parse the message.

    Spark exposes this only as a session config, so message sources enable it, as do jobs on startup.
    """
    spark.conf.set(_DUPLICATE_JSON_KEYS_CONF, "true")
