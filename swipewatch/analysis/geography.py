"""Geospatial analyses of transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.detector import TIME_ORDER, build_card_sequences
from swipewatch.detection.travel import location
from swipewatch.functions.geo import distance_km, speed_kmh
from swipewatch.functions.numbers import clamp, floor_double, is_finite, money_sum
from swipewatch.functions.times import seconds_between
from swipewatch.messages.archive import label
from swipewatch.operators.sequences import Sequences, running_max
from swipewatch.settings import Thresholds


def aggregate_by_grid_cell(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, distinct cards and labelled anomalies per one-degree grid cell.

    Out-of-range latitudes are clamped and out-of-range longitudes wrap around.
    """
    lat_cell = F.floor(clamp(F.col("lat"), -90, 89)).alias("lat_cell")
    degrees_east = F.pmod(floor_double(F.col("lon")), F.lit(360)).cast("bigint")
    lon_cell = ((degrees_east + 180) % 360 - 180).alias("lon_cell")
    return transactions.groupBy(lat_cell, lon_cell).agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("card_id").alias("card_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        money_sum(F.col("amount")).alias("amount_total"),
    )


def get_registered_homes(register: DataFrame) -> DataFrame:
    """Return ``card_id`` and ``home_location`` for cards whose home coordinates are both finite."""
    home = F.col("home_location")
    return register.filter(is_finite(home["lat"]) & is_finite(home["lon"])).select(
        "card_id", home
    )


def home_distance_km() -> Column:
    return distance_km(F.col("home_location"), location())


def summarize_distance_from_home(
    transactions: DataFrame,
    register: DataFrame,
    home_radius_km: float = 50,
    region_radius_km: float = 500,
) -> DataFrame:
    """Summarize transactions by label and distance band: ``home``, ``regional``, ``far`` or ``no_home`` if unknown."""
    distance = F.col("km")
    band = (
        F.when(distance.isNull(), "no_home")
        .when(distance <= home_radius_km, "home")
        .when(distance <= region_radius_km, "regional")
        .otherwise("far")
    )
    enriched = (
        build_card_sequences(transactions)
        .attach(get_registered_homes(register))
        .rows.withColumn("km", home_distance_km())
    )
    return enriched.groupBy(label(), band.alias("band")).agg(
        F.count("*").alias("transaction_count"),
        F.avg(distance).alias("mean_km"),
        F.max(distance).alias("max_km"),
    )


def detect_cross_card_travel(
    transactions: DataFrame, max_speed_kmh: float = Thresholds.max_speed_kmh
) -> DataFrame:
    """Find transactions that imply impossible travel since the holder's last transaction on a different card."""
    tx_struct = F.struct("ts", "tx_id", "card_id", "lat", "lon")
    previous_tx = F.col("before")
    other_card_tx = F.col("other")
    # The last transaction on a different card is the row just before the most recent change of card_id.
    user_sequences = (
        Sequences.of(
            transactions.filter(F.col("user_id").isNotNull()), ["user_id"], TIME_ORDER
        )
        .look_back(1, lambda window: {"before": F.lag(tx_struct).over(window)})
        .running(
            other=running_max(
                F.when(previous_tx["card_id"] != F.col("card_id"), previous_tx)
            )
        )
    )
    distance = distance_km(other_card_tx, location())
    return user_sequences.rows.select(
        "tx_id",
        "user_id",
        "card_id",
        other_card_tx["tx_id"].alias("other_tx_id"),
        other_card_tx["card_id"].alias("other_card_id"),
        distance.alias("distance_km"),
        speed_kmh(distance, seconds_between(other_card_tx["ts"], "ts")).alias(
            "speed_kmh"
        ),
    ).filter(F.col("speed_kmh") > max_speed_kmh)
