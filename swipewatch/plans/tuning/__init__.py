"""Plans for evaluating and tuning the detection rules."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analysis import backtests, rule_quality
from swipewatch.detection.detector import Detector
from swipewatch.sources.datasets import read_history, read_transactions


def detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the labels, per rule and for all rules combined."""
    return rule_quality.compute_precision_and_recall(read_transactions(spark, data_dir))


def alarm_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which rules fire together for each label, and the amount that is double-counted as a result."""
    return rule_quality.summarize_rule_combinations(read_transactions(spark, data_dir))


def missed_amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the z-score rule missed labelled amount spikes (false negatives)."""
    return rule_quality.find_missed_spikes(read_transactions(spark, data_dir))


def late_arrival_alarm_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alarms that were raised or missed only because transactions arrived out of order."""
    return rule_quality.find_order_dependent_alarms(read_transactions(spark, data_dir))


def alarm_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with the current rules, reporting alarms kept, added and dropped per day and type."""
    recomputed_df = Detector().alarms(read_transactions(spark, data_dir))
    return rule_quality.reconcile_alarms(read_history(spark, data_dir), recomputed_df)


def zscore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the z-score rule on 20 combinations of window size and threshold."""
    return backtests.sweep_zscore(read_transactions(spark, data_dir))


def travel_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the impossible-travel rule on 16 combinations of maximum speed and minimum distance."""
    return backtests.sweep_impossible_travel(read_transactions(spark, data_dir))


def burst_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the burst rule on 12 combinations of window duration and maximum transaction count."""
    return backtests.sweep_bursts(read_transactions(spark, data_dir))


def location_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the unusual-location rule on 18 combinations of radius, maximum tracked locations and minimum visits."""
    return backtests.sweep_location_anomalies(read_transactions(spark, data_dir))


def approx_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the z-score and speed thresholds that would flag 0.5, 1 and 5 percent of the transactions."""
    return backtests.calibrate_thresholds(read_transactions(spark, data_dir))
