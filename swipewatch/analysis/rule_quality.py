"""Evaluate detection rules against the labels, each other and the stored alarm history."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.detection.amounts import baseline, is_outlier, z_score
from swipewatch.detection.detector import (
    ARRIVAL_ORDER,
    TIME_ORDER,
    Detector,
    build_card_sequences,
)
from swipewatch.functions.numbers import money_sum
from swipewatch.functions.times import utc_date
from swipewatch.messages.archive import label

# The ground-truth label that each rule is meant to detect.
TARGET_LABELS = {
    schemas.LIMIT_EXCEEDED: schemas.OVER_LIMIT_LABEL,
    schemas.ZSCORE_ANOMALY: schemas.SPIKE_LABEL,
    schemas.IMPOSSIBLE_TRAVEL: schemas.LOCATION_LABEL,
    schemas.UNUSUAL_LOCATION: schemas.LOCATION_LABEL,
    schemas.HIGH_FREQUENCY: schemas.BURST_LABEL,
}


def has_label(target_label: str) -> Column:
    return F.col("anomaly_type").eqNullSafe(target_label)


def compute_precision_and_recall(
    transactions: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Score each built-in rule against its target label, and all rules combined (``ANY``) against ``is_anomaly``."""
    predictions = {rule.alarm_type: rule.fires for rule in detector.rules()}
    outcomes = {
        name: (predictions[name], has_label(target))
        for name, target in TARGET_LABELS.items()
    }
    outcomes["ANY"] = reduce(operator.or_, predictions.values()), F.col(
        "is_anomaly"
    ).eqNullSafe(True)
    confusion_counts = (
        F.struct(
            F.lit(name).alias("alarm_type"),
            F.count_if(is_flagged & is_target).alias("true_positives"),
            F.count_if(is_flagged & ~is_target).alias("false_positives"),
            F.count_if(~is_flagged & is_target).alias("false_negatives"),
        )
        for name, (is_flagged, is_target) in outcomes.items()
    )
    scored = detector.signals(transactions, keep=["is_anomaly", "anomaly_type"]).rows
    true_positives = F.col("true_positives")
    rates = {
        "precision_rate": F.try_divide(
            true_positives, true_positives + F.col("false_positives")
        ),
        "recall_rate": F.try_divide(
            true_positives, true_positives + F.col("false_negatives")
        ),
    }
    return (
        scored.agg(F.array(*confusion_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumns(rates)
    )


def summarize_rule_combinations(
    transactions: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Aggregate transactions by label and combination of triggered rules.

    ``amount_total`` counts each transaction once; ``money_at_risk`` counts it per triggered rule that reports an amount.
    """
    rules = sorted(detector.rules(), key=lambda rule: rule.alarm_type)
    alarm_types = F.concat_ws(
        ",", *(F.when(rule.condition, rule.alarm_type) for rule in rules)
    )
    rule_amounts = (
        (rule, rule.details.get("attempted_amount", rule.details.get("amount")))
        for rule in rules
    )
    at_risk = sum(
        F.when(rule.condition, amount).otherwise(0.0)
        for rule, amount in rule_amounts
        if amount is not None
    )
    scored = detector.signals(transactions, keep=["anomaly_type"]).rows
    annotated = scored.select(
        label(), alarm_types.alias("alarm_types"), "amount", at_risk.alias("at_risk")
    )
    combinations = annotated.groupBy("anomaly_type", "alarm_types").agg(
        F.count("*").alias("transaction_count"),
        money_sum(F.col("amount")).alias("amount_total"),
        money_sum(F.col("at_risk")).alias("money_at_risk"),
    )
    return combinations.replace("", "NONE", "alarm_types")


def find_missed_spikes(
    transactions: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return the labelled amount spikes that the z-score rule misses, with the reason for each false negative."""
    thresholds = detector.thresholds
    window_size = thresholds.window_size
    z = z_score(F.col("baseline"), thresholds.min_samples)
    is_flagged = is_outlier(z, thresholds.max_abs_z).eqNullSafe(True)
    scored = (
        build_card_sequences(
            transactions.withColumn("is_spike", has_label(schemas.SPIKE_LABEL)),
            reach=window_size,
        )
        .look_back(
            window_size, lambda window: {"baseline": baseline(window, window_size)}
        )
        .look_back(
            window_size,
            lambda window: {
                "is_masked": F.max(is_flagged).over(
                    window.rowsBetween(-window_size, -1)
                )
            },
        )
    )
    reason = (
        F.when(F.col("baseline.size") < thresholds.min_samples, "cold_start")
        .when(F.col("baseline.std") == 0, "flat_baseline")
        .when(F.col("is_masked"), "masked")
        .otherwise("below_threshold")
    )
    return scored.rows.filter(F.col("is_spike") & ~is_flagged).select(
        "tx_id",
        "card_id",
        F.col("baseline.size").alias("window_size"),
        reason.alias("reason"),
        z.alias("z_score"),
    )


def find_order_dependent_alarms(
    transactions: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return alarms raised only in arrival order or only in event-time order, as indicated by ``raised_in``."""
    key_cols = ["tx_id", "alarm_type", "card_id", "ts"]
    arrival_order_alarms, time_order_alarms = (
        detector.alarms(transactions, order).select(
            *key_cols, F.lit(sign).alias("side")
        )
        for order, sign in ((ARRIVAL_ORDER, 1), (TIME_ORDER, -1))
    )
    net_counts = (
        arrival_order_alarms.unionByName(time_order_alarms)
        .groupBy(*key_cols)
        .agg(F.sum("side").alias("side"))
    )
    raised_in = F.when(F.col("side") > 0, "arrival_order").otherwise("time_order")
    return net_counts.filter(F.col("side") != 0).select(
        *key_cols, raised_in.alias("raised_in")
    )


def reconcile_alarms(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Count the distinct (type, card, time) alarms found in both tables or in only one, per day and alarm type."""
    key_cols = ["alarm_type", "card_id", "ts"]
    stored_keys = stored.select(*key_cols, F.lit(True).alias("is_stored")).dropna()
    alarms = (
        stored_keys.unionByName(
            replayed.select(*key_cols, F.lit(False).alias("is_stored"))
        )
        .groupBy(*key_cols)
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.bool_or(~F.col("is_stored")).alias("is_replayed"),
        )
    )
    return alarms.groupBy(utc_date("ts").alias("alarm_date"), "alarm_type").agg(
        F.count_if(F.col("is_stored") & F.col("is_replayed")).alias("both_count"),
        F.count_if(~F.col("is_replayed")).alias("stored_only"),
        F.count_if(~F.col("is_stored")).alias("replay_only"),
    )
