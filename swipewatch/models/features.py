"""Transaction features, derived from the row, its card's earlier rows and the card registry, but never from labels."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.analysis.geography import home_distance_km, get_registered_homes
from swipewatch.detection.amounts import z_score
from swipewatch.detection.detector import Detector
from swipewatch.detection.travel import travel_distance_km, travel_speed_kmh
from swipewatch.functions.numbers import finite_or_null
from swipewatch.operators.sequences import Sequences
from swipewatch.operators.tracking import STATE_COLUMN

LABEL_COLUMNS = ("is_anomaly", "anomaly_type", "received_at")

# Sentinel for a missing feature. It is lower than every real value, so a tree can isolate it with one split.
_MISSING_VALUE = -1000.0


def features() -> dict[str, Column]:
    """Return the feature expressions by name. They require the transaction's signals and ``home_location``."""
    amount = F.col("amount")
    return {
        "amount": amount,
        "amount_over_limit": amount - F.col("card_limit"),
        "share_of_limit": F.try_divide(amount, "card_limit"),
        "times_usual_amount": F.try_divide(amount, "baseline.mean"),
        "z_score": z_score(F.col("baseline"), min_samples=3),
        "earlier_amounts": F.col("baseline.size"),
        "km_from_previous": travel_distance_km(),
        "seconds_from_previous": F.col("previous.gap_seconds"),
        "speed_kmh": travel_speed_kmh(),
        "burst_size": F.col("burst.size"),
        "frequent_places": F.col("places.frequent"),
        "visits_nearby": F.col("places.nearby_visits"),
        "km_from_home": home_distance_km(),
    }


def with_features(signals: Sequences, registry_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector on a signed log scale (asinh), including for unregistered cards."""
    return _with_feature_vector(signals.attach(get_registered_homes(registry_df)).rows)


def missing_feature_vector() -> Column:
    """Return a feature vector in which every value is missing."""
    return array_to_vector(F.array_repeat(F.lit(_MISSING_VALUE), len(features())))


def examples(
    transactions_df: DataFrame, registry_df: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return each transaction with its labels, its ``features`` and the number of alarms the rules raise for it."""
    features_df = _with_feature_vector(
        detector.signals(
            transactions_df, keep=LABEL_COLUMNS, cards=get_registered_homes(registry_df)
        ).rows
    )
    alarm_count = sum(rule.fires.cast("bigint") for rule in detector.rules())
    return features_df.select(
        "tx_id", "card_id", *LABEL_COLUMNS, "features", alarm_count.alias("alarm_count")
    )


def build_examples_and_state(
    transactions_df: DataFrame, registry_df: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return each transaction with ``is_anomaly`` and ``features``, plus the final state on each card's last row."""
    features_df = _with_feature_vector(
        detector.signals_and_memory(
            transactions_df, ["is_anomaly"], get_registered_homes(registry_df)
        )
    )
    return features_df.select(
        "tx_id", "card_id", "is_anomaly", "features", STATE_COLUMN
    )


def _with_feature_vector(signals_df: DataFrame) -> DataFrame:
    scaled_features = {f"_{name}": F.asinh(value) for name, value in features().items()}
    vector = array_to_vector(
        F.array(
            *(
                F.coalesce(finite_or_null(F.col(name)), F.lit(_MISSING_VALUE))
                for name in scaled_features
            )
        )
    )
    return signals_df.withColumns(scaled_features).select(
        *signals_df.columns, vector.alias("features")
    )
