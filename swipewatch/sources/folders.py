"""Helpers for folders on any Hadoop file system and for the work folder shared across the cluster."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path that is resolved using the Hadoop configuration of a Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolved
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._resolved
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder does not exist."""
        file_system, path = self._resolved
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of the ``<partition_key>=<value>`` subfolders in ascending order."""
        split_names = (name.partition("=") for name in self.names())
        return sorted(
            int(value) for key, _, value in split_names if key == partition_key
        )

    def settle(self, default: str) -> str:
        """Return the value persisted as a subfolder name, creating it from ``default`` if absent. First write wins."""
        if not self.names():
            (self / default).create()
        return self.names()[0]

    def rename_to(self, target: "Folder") -> None:
        file_system, path = self._resolved
        if target.exists() or not file_system.rename(path, target._resolved[1]):
            raise OSError(
                f"Could not publish {self.path} as {target.path}; is another writer running?"
            )

    def read_json(self) -> Any:
        file_system, path = self._resolved
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, value: Any) -> None:
        file_system, path = self._resolved
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(value).encode())

    def claim(self) -> bool:
        """Create an empty marker file at this path if absent, and return whether this call created it."""
        file_system, path = self._resolved
        return file_system.createNewFile(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in the current run."""
        file_system, path = self._resolved
        file_system.delete(path, True)

    @cached_property
    def _resolved(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="swipewatch-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique work folder path under the shared checkpoint root."""
    return Folder(spark, get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lineage is preserved, so Spark can recompute lost partitions."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
