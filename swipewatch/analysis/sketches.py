"""Approximate aggregations using fixed-size mergeable sketches, which need one scan and minimal shuffling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.times import utc_date

# 2 ** 14 registers take 8 KiB and have a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first so that nulls and empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(col_name), _REGISTER_BITS)


def build_daily_card_sketches(archive: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per UTC day. Merging them estimates the distinct cards over any date range."""
    by_day = archive.dropna(subset=["card_id", "ts"]).groupBy(
        utc_date("ts").alias("activity_date")
    )
    return by_day.agg(
        F.count("*").alias("transaction_count"),
        distinct_sketch("card_id").alias("cards"),
    )


def estimate_active_cards(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``days``-day distinct cards from the output of ``build_daily_card_sketches``."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    periods = exploded.groupBy(
        F.date_add("activity_date", day_offset).alias("activity_date")
    ).agg(
        F.max(F.when(day_offset == 0, F.col("transaction_count"))).alias(
            "transaction_count"
        ),
        F.max(F.when(day_offset == 0, F.hll_sketch_estimate("cards"))).alias(
            "day_cards"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("period_cards"),
    )
    return periods.filter(F.col("transaction_count").isNotNull())


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily amount percentiles separately for normal and anomalous transactions."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    is_anomaly = F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly")
    return transactions.groupBy(utc_date("ts").alias("activity_date"), is_anomaly).agg(
        F.count("*").alias("transaction_count"),
        *(
            quantiles[index].alias(f"amount_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_cards(
    archive: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every card with at least ``min_share`` of the rows, and none below ``min_share - max_error``.

    Estimated counts are accurate to within ``max_error`` times the total row count.
    """
    # A frequent-items sketch's error is below 4 / num_counters of the row count, which here is half of max_error.
    num_counters = math.ceil(8 / max_error)
    cutoff = min_share - max_error / 2
    top_k = F.call_function(
        "approx_top_k",
        F.col("card_id"),
        F.lit(math.ceil(1 / (min_share - max_error))),
        F.lit(num_counters),
    )
    summary = archive.filter(F.col("card_id").isNotNull()).agg(
        top_k.alias("top"), F.count("*").alias("total_count")
    )
    cards = summary.select(
        F.inline("top").alias("card_id", "estimated_count"), "total_count"
    )
    return cards.filter(F.col("estimated_count") >= cutoff * F.col("total_count"))
