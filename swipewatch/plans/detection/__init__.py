"""Plans that run the fraud rules on the transaction archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.detection import single_rules
from swipewatch.detection.custom import build_lifetime_zscore_rule, build_sanity_rules
from swipewatch.detection.detector import TIME_ORDER
from swipewatch.detection.rules import build_limit_rule, raise_alarms
from swipewatch.jobs.backfill import backfill, backfill_from_states
from swipewatch.jobs.incremental import IncrementalDetection
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.schemas import ENVELOPE_COLUMNS
from swipewatch.sources.datasets import read_archive, read_table, read_transactions
from swipewatch.sources.folders import new_work_folder


def fraud_detection_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through all five rules in arrival order, and write the alarms partitioned by date."""
    alarms_df = backfill(
        read_archive(spark, data_dir), new_work_folder(spark, "backfill")
    )
    return flatten_alarms(alarms_df.drop("alarm_date"))


def event_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive in event-time order, so that late-arriving transactions do not distort the results."""
    alarms_df = backfill(
        read_archive(spark, data_dir),
        new_work_folder(spark, "backfill"),
        order=TIME_ORDER,
    )
    return flatten_alarms(alarms_df.drop("alarm_date"))


def resume_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive starting from saved card states, and save the final states."""
    states_df = read_table(spark, data_dir, "card_states")
    return backfill_from_states(
        read_archive(spark, data_dir), states_df, new_work_folder(spark, "resume")
    ).select(*ENVELOPE_COLUMNS)


def incremental_detection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive in three incremental runs that carry state forward, and summarize each card's final state."""
    job = IncrementalDetection(new_work_folder(spark, "incremental"))
    job.run_in_steps(read_transactions(spark, data_dir), steps=3)
    return job.card_summary()


def limit_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that exceed the card's limit."""
    alarms_df = single_rules.limit_alarms(read_transactions(spark, data_dir))
    return _select_alarm_details(alarms_df, "attempted_amount", "available_limit")


def amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the count, mean and standard deviation of its card's previous 30 amounts."""
    baseline_columns = (
        F.col("baseline")[field].alias(f"window_{field}")
        for field in ("size", "mean", "std")
    )
    return single_rules.with_baseline(read_transactions(spark, data_dir)).select(
        "tx_id", "card_id", "amount", *baseline_columns
    )


def zscore_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts more than four standard deviations from the card's rolling mean."""
    alarms_df = single_rules.zscore_alarms(read_transactions(spark, data_dir))
    return _select_alarm_details(
        alarms_df, "amount", "window_mean", "window_std", "z_score", "window_size"
    )


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, elapsed time and speed between each card's consecutive transactions."""
    legs_df = single_rules.with_travel_metrics(
        read_transactions(spark, data_dir)
    ).filter(F.col("previous_tx_id").isNotNull())
    return legs_df.select(
        "tx_id",
        "card_id",
        "previous_tx_id",
        "distance_km",
        "previous.gap_seconds",
        "speed_kmh",
    )


def impossible_travel_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that imply a travel speed above 1000 km/h."""
    alarms_df = single_rules.travel_alarms(read_transactions(spark, data_dir))
    return _select_alarm_details(
        alarms_df,
        "speed_kmh",
        "previous_lat",
        "previous_lon",
        "current_lat",
        "current_lon",
    )


def burst_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every fifth transaction that a card makes within ten seconds."""
    alarms_df = single_rules.burst_alarms(read_transactions(spark, data_dir))
    return _select_alarm_details(alarms_df, "transaction_count", "time_window_seconds")


def location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's final location profile: up to ten locations with their visit counts."""
    return single_rules.build_location_profiles(read_transactions(spark, data_dir))


def unusual_location_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions more than 50 km from all of the card's frequent locations."""
    alarms_df = single_rules.unusual_location_alarms(read_transactions(spark, data_dir))
    return _select_alarm_details(
        alarms_df, "current_lat", "current_lon", "frequent_locations", "note"
    )


def custom_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the limit rule and three custom rules: near-limit amount, nothing charged, and invalid coordinates."""
    alarms_df = raise_alarms(
        read_transactions(spark, data_dir),
        [build_limit_rule(), *build_sanity_rules()],
        keep=["amount"],
    )
    return alarms_df.drop("details")


def custom_keyed_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom per-card detector for amounts more than four standard deviations from the card's lifetime mean."""
    alarms_df = build_lifetime_zscore_rule().alarms(read_transactions(spark, data_dir))
    return alarms_df.select(
        *ENVELOPE_COLUMNS, "details.history_size", "details.z_score"
    )


def _select_alarm_details(alarms_df: DataFrame, *detail_columns: str) -> DataFrame:
    return flatten_alarms(alarms_df).select(*ENVELOPE_COLUMNS, *detail_columns)
