"""Plans that analyze card and cardholder behaviour."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analysis import clipping, geography, homes, spending
from swipewatch.sources.datasets import read_transactions


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's rolling counts and spend over the last ten seconds, hour and day."""
    return spending.compute_spending_velocity(read_transactions(spark, data_dir))


def daily_limit_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a card's total spend exceeds its limit."""
    return spending.find_daily_limit_breaches(read_transactions(spark, data_dir))


def user_cross_card_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between two cards of the same cardholder."""
    return geography.detect_cross_card_travel(read_transactions(spark, data_dir))


def clipped_amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's amount baseline by iterative sigma clipping until no outliers remain."""
    return clipping.compute_sigma_clipped_baselines(read_transactions(spark, data_dir))


def card_home_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's home location as the geometric median of its transaction locations."""
    return homes.estimate_homes(read_transactions(spark, data_dir))
