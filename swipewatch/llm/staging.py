"""Materialization of intermediate tables in the cluster's shared workspace."""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from swipewatch.sources.folders import Folder, new_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders created by ``materialize`` during the innermost ``materialize_and_clean_up`` call.
_INTERMEDIATE_TABLES: ContextVar[list[Folder]] = ContextVar("scaffolding")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a compressed Parquet table and return a DataFrame that reads from it.

    Downstream steps benefit from column pruning and never reuse the upstream shuffles, so Spark is configured to delete
    the shuffle files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, label)
    _INTERMEDIATE_TABLES.get([]).append(folder)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(folder.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_and_clean_up(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables that ``build`` materialized."""
    intermediate_folders: list[Folder] = []
    token = _INTERMEDIATE_TABLES.set(intermediate_folders)
    try:
        df = build()
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    result = materialize(df, label)
    for folder in intermediate_folders:
        folder.remove()
    return result
