"""Rule thresholds and session configs for sizing the workload."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

SLICE_ROWS_CONF = "spark.swipewatch.sliceRows"
BATCH_ROWS_CONF = "spark.swipewatch.batchRows"
TABLE_BUCKETS_CONF = "spark.swipewatch.tableBuckets"
RETAINED_VERSIONS_CONF = "spark.swipewatch.keptVersions"


@dataclass(frozen=True)
class Thresholds:
    """Detection thresholds for the built-in rules."""

    window_size: int = 30
    min_samples: int = 12
    max_abs_z: float = 4.0
    max_speed_kmh: float = 1000.0
    min_distance_km: float = 0.0
    place_radius_km: float = 50.0
    max_places: int = 10
    min_visits: int = 3
    burst_seconds: float = 10.0
    max_transactions: int = 4

    def __post_init__(self) -> None:
        if not 2 <= self.min_samples <= self.window_size:
            raise ValueError("min_samples must lie between 2 and window_size")
        for name in ("max_places", "min_visits", "max_transactions"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in (
            "max_abs_z",
            "max_speed_kmh",
            "min_distance_km",
            "place_radius_km",
            "burst_seconds",
        ):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must not be negative")


@dataclass(frozen=True)
class IdleExpiry:
    """State TTL: expire a card's state once ``received_at`` advances more than ``after`` past its last transaction.

    ``disorder`` is how far out of order ``received_at`` is expected to be, and eviction is delayed by that much.
    Rows that arrive later than this are still scored, starting from empty state if the card has been evicted.
    """

    after: timedelta
    disorder: timedelta = timedelta(hours=1)


def slice_rows(spark: SparkSession) -> int:
    """Return the target rows per slice of one key. A skewed key with twice as many is split across several tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "20000"))


def get_batch_rows(spark: SparkSession) -> int:
    """Return the maximum messages per micro-batch from Kafka or a replay. Defaults to 250,000 per core."""
    return int(
        spark.conf.get(BATCH_ROWS_CONF, None)
        or 250_000 * spark.sparkContext.defaultParallelism
    )


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed state table. Defaults to one per core."""
    return int(
        spark.conf.get(TABLE_BUCKETS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )


def get_retained_versions(spark: SparkSession) -> int:
    """Return the number of writes for which a running job retains a superseded table version, for slow readers."""
    return max(1, int(spark.conf.get(RETAINED_VERSIONS_CONF, "100")))
