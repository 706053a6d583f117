"""Versioned output tables with idempotent writes, so a retry after a failure neither loses nor duplicates rows.

A table is a folder of plain ``version=N`` subfolders. Spark writes each version to a hidden staging folder, which is
committed with a single rename. Writing an existing version is a no-op, so replaying a micro-batch or rerunning a job
is safe. Data is never overwritten. A running job deletes only the versions that it wrote itself, once they have been
superseded for long enough; versions from earlier runs are left to the storage's own retention policy.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from swipewatch.settings import get_retained_versions, get_table_buckets
from swipewatch.sources.folders import Folder

MAX_TIMESTAMP_MICROS = 2**63 - 1

_VERSION, _BUCKET = "version", "bucket"
# Per-version metadata file that lists which earlier versions are still live. Parquet readers ignore it.
_METADATA_FILE = "_notes.json"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def list_versions(folder: Folder) -> list[int]:
    return folder.numbers(_VERSION)


def next_version(folder: Folder) -> int:
    return max(list_versions(folder), default=-1) + 1


def version_folder(folder: Folder, version: int) -> Folder:
    return folder / f"{_VERSION}={version}"


def publish_version(
    folder: Folder, version: int, write_fn: Callable[[Folder], None]
) -> Folder:
    """Call ``write_fn`` on a hidden staging folder and commit it as ``version``, unless that version already exists."""
    target = version_folder(folder, version)
    if not target.exists():
        staging = folder / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging)
        staging.rename_to(target)
    return target


class _Table:
    def __init__(
        self, folder: Folder, schema: str | StructType, partition_by: str | None = None
    ):
        self.folder = folder
        self.schema = _to_struct_type(schema).toNullable()
        self._partition_by = [partition_by] if partition_by else []
        # Maps each version written by this instance to the number of writes since it was last referenced.
        self._unneeded_for: dict[int, int] = {}

    def versions(self, before: int | None = None) -> list[int]:
        return [
            version
            for version in list_versions(self.folder)
            if before is None or version < before
        ]

    def has(self, version: int) -> bool:
        return version_folder(self.folder, version).exists()

    def read_version(self, version: int) -> DataFrame:
        """Return only the rows written in ``version``."""
        return self.read_versions([version])

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(
            [version_folder(self.folder, version) for version in versions]
        ).drop(_VERSION)

    def _write(self, version: int, df: DataFrame) -> None:
        df = df.select(*self.schema.names).to(self.schema)
        if any(
            isinstance(self.schema[name].dataType, DateType)
            for name in self._partition_by
        ):
            # Rebalance to avoid one small file per task and date. A skewed date is still split across many tasks.
            df = df.hint("rebalance", *self._partition_by)
        publish_version(
            self.folder,
            version,
            lambda staging: df.write.parquet(staging.path, None, self._partition_by),
        )

    def _latest(self, before: int | None) -> list[int]:
        """Return a list with the latest version, if any. A running job finds it without listing the folder."""
        recent = (
            []
            if before is None
            else (version for version in (before - 1, before - 2) if self.has(version))
        )
        return list(islice(recent, 1)) or self.versions(before)[-1:]

    def _notes(self, before: int | None) -> dict:
        latest = self._latest(before)
        return (
            (version_folder(self.folder, latest[0]) / _METADATA_FILE).read_json()
            if latest
            else {}
        )

    def _retire(self, written_version: int, needed: Iterable[int]) -> None:
        ages = {version: age + 1 for version, age in self._unneeded_for.items()}
        ages |= dict.fromkeys(ages.keys() & needed | {written_version}, 0)
        max_age = get_retained_versions(self.folder.spark)
        self._unneeded_for = {
            version: age for version, age in ages.items() if age <= max_age
        }
        for version in ages.keys() - self._unneeded_for:
            version_folder(self.folder, version).remove()

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_VERSION, "long")
        if not folders:
            return empty_dataframe(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )


class AppendTable(_Table):
    """Append-only table in which each version adds rows. Any Parquet reader can read the folder directly."""

    def append(self, version: int, df: DataFrame) -> None:
        self._write(version, df)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions(before))


class SnapshotTable(_Table):
    """Table in which each version is a full snapshot that replaces all rows."""

    def publish(self, version: int, df: DataFrame) -> None:
        if not self.has(version):
            self._write(version, df)
            self._retire(version, needed=[version])

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the rows read back from storage."""
        version = next_version(self.folder)
        self._write(version, df)
        return self.read_version(version)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self._latest(before))


class UpsertTable(_Table):
    """Hash-bucketed table in which each version upserts rows by key and writes only to the buckets of those keys.

    Key lookups read only the matching buckets. A bucket spread over ``merge_at`` versions is compacted into the next.
    For keys that go cold over time, ``period`` can supply an integer time partition derived from the key. Each period
    has its own buckets, so past periods are not read or compacted again.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | StructType,
        keys: Sequence[str],
        merge_at: int = 4,
        period: Column | int = 0,
    ):
        super().__init__(folder, schema)
        self._keys = list(keys)
        self._merge_at = merge_at
        self._period = period

    def upsert(
        self,
        version: int,
        df: DataFrame,
        purge: Column | None = None,
        **properties: int,
    ) -> None:
        """Upsert ``df`` as ``version``. If ``purge`` is given, compact all buckets and delete the rows that match it.

        ``properties`` are stored in the table metadata and persist until overwritten.
        """
        if self.has(version):
            return
        metadata = self._notes(version)
        n_buckets, layout = self._layout(metadata)
        to_compact = [
            bucket
            for bucket, vs in layout.items()
            if purge is not None or len(vs) >= self._merge_at
        ]
        df = df.select(*self.schema.names).to(self.schema)
        if to_compact:
            updates_df = df.withColumn(_VERSION, F.lit(version))
            df = self._newest(
                self._scan_buckets(layout, to_compact).unionByName(updates_df)
            )
        if purge is not None:
            df = df.filter(~purge.eqNullSafe(True))

        def write_version(staging: Folder) -> None:
            bucketed_df = df.withColumn(_BUCKET, self._bucket(n_buckets)).repartition(
                _BUCKET
            )
            bucketed_df.write.parquet(staging.path, partitionBy=_BUCKET)
            for bucket in to_compact:
                del layout[bucket]
            for bucket in staging.numbers(_BUCKET):
                layout.setdefault(bucket, []).append(version)
            (staging / _METADATA_FILE).write_json(
                metadata | properties | {"buckets": n_buckets, "layout": layout}
            )

        publish_version(self.folder, version, write_version)
        self._retire(version, needed=chain.from_iterable(layout.values()))

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, limited to the keys present in ``keys_of`` if it is given."""
        n_buckets, layout = self._layout(self._notes(before))
        if keys_of is None or not layout:
            df = self._scan_buckets(layout, layout)
        else:
            buckets = [
                bucket
                for (bucket,) in keys_of.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            ]
            df = self._scan_buckets(layout, buckets).join(
                keys_of.select(*self._keys).distinct(), self._keys, "semi"
            )
        return (
            self._newest(df)
            if any(len(vs) > 1 for vs in layout.values())
            else df.select(*self.schema.names)
        )

    def remark(self, name: str, before: int | None = None) -> int | None:
        return self._notes(before).get(name)

    def _layout(self, metadata: dict) -> tuple[int, dict[int, list[int]]]:
        """Return the bucket count per period (fixed by the first version) and the versions that hold each bucket."""
        layout = {
            int(bucket): versions
            for bucket, versions in metadata.get("layout", {}).items()
        }
        return metadata.get("buckets") or get_table_buckets(self.folder.spark), layout

    def _bucket(self, n_buckets: int) -> Column:
        key_hash = F.xxhash64(
            *(F.col(key).cast(self.schema[key].dataType) for key in self._keys)
        )
        return F.pmod(key_hash, F.lit(n_buckets)) + self._period * n_buckets

    def _scan_buckets(
        self, layout: dict[int, list[int]], buckets: Iterable[int]
    ) -> DataFrame:
        partitions = (
            (version, bucket)
            for bucket in buckets
            for version in layout.get(bucket, [])
        )
        return self._scan(
            [version_folder(self.folder, v) / f"{_BUCKET}={b}" for v, b in partitions]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(_VERSION))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .select(*self.schema.names)
        )


class WatermarkedTable(_Table):
    """Table whose rows expire once the watermark passes their ``time``. All times are in microseconds.

    Each version appends rows, which are never rewritten, and records the time range of every live version. A read
    scans only the versions that overlap the requested range. Expired versions are deleted unless ``archive`` is set,
    in which case a read can start before the watermark, at the cost of scanning all versions.
    """

    def __init__(
        self, folder: Folder, schema: str | StructType, time: str, archive: bool = False
    ):
        super().__init__(folder, schema)
        self.time = F.unix_micros(time)
        self._archive = archive

    def append(self, version: int, df: DataFrame, watermark: int | None = None) -> None:
        if self.has(version):
            return
        metadata = self._notes(version)
        watermark = self._furthest(metadata, watermark)
        time_ranges = [
            *metadata.get("spans", []),
            [version, *df.agg(F.min(self.time), F.max(self.time)).first()],
        ]
        time_ranges = [
            entry
            for entry in time_ranges
            if entry[2] is not None and entry[2] >= watermark
        ]

        def write_version(staging: Folder) -> None:
            df.select(*self.schema.names).to(self.schema).write.parquet(staging.path)
            (staging / _METADATA_FILE).write_json(
                {"horizon": watermark, "spans": time_ranges}
            )

        publish_version(self.folder, version, write_version)
        if not self._archive:
            self._retire(version, needed=[entry[0] for entry in time_ranges])

    def horizon(self, proposed: int | None, before: int | None = None) -> int:
        """Return the watermark that an append would set. It never moves backwards while the table has live rows."""
        return self._furthest(self._notes(before), proposed)

    def read(
        self,
        before: int | None = None,
        start: int | None = None,
        stop: int = MAX_TIMESTAMP_MICROS,
    ) -> DataFrame:
        """Return the rows with a time in ``[start, stop)``. ``start`` defaults to the watermark."""
        metadata = self._notes(before)
        watermark = metadata.get("horizon", -MAX_TIMESTAMP_MICROS)
        start = watermark if start is None else start
        versions = [
            version
            for version, first, last in metadata.get("spans", [])
            if first < stop and last >= start
        ]
        df = self.read_versions(
            self.versions(before) if start < watermark else versions
        )
        return df.filter((self.time >= start) & (self.time < stop))

    def _furthest(self, metadata: dict, proposed: int | None) -> int:
        current = (
            metadata["horizon"]
            if metadata and (metadata["spans"] or self._archive)
            else -MAX_TIMESTAMP_MICROS
        )
        return current if proposed is None else max(current, proposed)


def save_snapshot(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the latest snapshot in ``folder`` and return the rows read back from storage."""
    return SnapshotTable(folder, df.schema, partition_by).replace(df)


def current_version_folder(folder: Folder) -> Folder:
    """Return the subfolder that holds the latest version of a snapshot table or saved model."""
    versions = list_versions(folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder.path}")
    return version_folder(folder, versions[-1])


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
