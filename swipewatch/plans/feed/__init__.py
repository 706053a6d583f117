"""Plans that profile the feed and check its data quality."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analysis import feed_health, geography, sketches, spending
from swipewatch.reports import listings, transaction_metrics
from swipewatch.sources.datasets import (
    read_archive,
    read_feed,
    read_card_register,
    read_transaction_messages,
    read_transactions,
)
from swipewatch.sources.folders import new_work_folder
from swipewatch.sources.tables import save_snapshot


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's transaction count, distinct cards, total and mean amount, and labelled anomaly count."""
    return transaction_metrics.totals(read_archive(spark, data_dir))


def running_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative metrics as of each transaction, including an exact distinct card count."""
    return transaction_metrics.compute_running_totals(read_archive(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 archived transactions by arrival, including incomplete ones, with the location flattened."""
    return (
        listings.get_latest_rows(read_archive(spark, data_dir), "tx_id")
        .select("*", "location.*")
        .drop("location")
    )


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts for each label, in buckets of 10% of the card's limit."""
    return spending.compute_amount_histogram(read_transactions(spark, data_dir))


def location_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, cards, anomalies and amounts on a one-degree latitude/longitude grid."""
    return geography.aggregate_by_grid_cell(read_transactions(spark, data_dir))


def home_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distance between transactions and the card's registered home, by label."""
    return geography.summarize_distance_from_home(
        read_transactions(spark, data_dir), read_card_register(spark, data_dir)
    )


def card_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the card register: unused cards, unregistered cards, and holder or limit mismatches."""
    return feed_health.audit_card_register(
        read_archive(spark, data_dir), read_card_register(spark, data_dir)
    )


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by transaction volume, with their cumulative share."""
    return feed_health.rank_cards_by_volume(read_transactions(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for late and out-of-order transactions."""
    return feed_health.compute_daily_lateness(read_archive(spark, data_dir))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction deliveries and match each to its original."""
    return feed_health.resends(read_transactions(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed on the two topics."""
    return feed_health.profile_json_fields(read_feed(spark, data_dir))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose messages have a missing or incorrect key, or span multiple partitions."""
    return feed_health.find_misrouted_cards(read_transaction_messages(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per day and trailing week from persisted daily sketches."""
    sketches_df = save_snapshot(
        sketches.build_daily_card_sketches(read_archive(spark, data_dir)),
        new_work_folder(spark, "sketches"),
    )
    return sketches.estimate_active_cards(sketches_df).withColumnsRenamed(
        {"day_cards": "cards_1d", "period_cards": "cards_7d"}
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily amount percentiles for normal and anomalous transactions."""
    return sketches.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the cards with at least 0.5% of all transactions, using a fixed number of counters."""
    return sketches.find_heavy_hitter_cards(read_archive(spark, data_dir))
