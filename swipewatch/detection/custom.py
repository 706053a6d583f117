"""The three extension points for custom detection, each with a built-in example.

* A ``Rule`` on a single transaction: ``build_sanity_rules``.
* A ``HistoryRule`` on window aggregates over a card's history, for batch only: ``build_lifetime_zscore_rule``.
* A ``Tracker`` with a rule on its signal, for batch and streaming: ``with_card_testing``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.amounts import is_outlier, z_score
from swipewatch.detection.detector import ARRIVAL_ORDER, Detector, build_card_sequences
from swipewatch.detection.rules import Rule, raise_alarms
from swipewatch.detection.travel import location
from swipewatch.functions.times import micros
from swipewatch.operators.sequences import (
    WindowFrame,
    Sequences,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.settings import Thresholds


def build_sanity_rules(near_limit_ratio: float = 0.75) -> list[Rule]:
    """Build rules that flag near-limit amounts, non-positive amounts and out-of-range coordinates."""
    amount = F.col("amount")
    limit = F.col("card_limit")
    has_invalid_coordinates = (F.abs("lat") > 90) | (F.abs("lon") > 180)
    return [
        Rule(
            "NEAR_LIMIT",
            (amount > near_limit_ratio * limit) & (amount <= limit),
            {"headroom": limit - amount},
        ),
        Rule(
            "NON_POSITIVE_AMOUNT",
            amount <= 0,
            {"amount": amount, "is_refund": amount < 0},
        ),
        Rule(
            "OFF_MAP",
            has_invalid_coordinates,
            {"holder": F.col("user_id"), "position": location()},
        ),
    ]


@dataclass(frozen=True, eq=False)
class HistoryRule:
    """A rule on columns that ``describe`` adds to each card's transactions, looking back at most ``reach`` rows."""

    describe: Callable[[Sequences], Sequences]
    rule: Rule
    reach: int = 1

    def alarms(
        self, transactions: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
    ) -> DataFrame:
        return raise_alarms(
            self.describe(build_card_sequences(transactions, order, self.reach)).rows,
            [self.rule],
        )


def build_lifetime_zscore_rule(thresholds: Thresholds = Thresholds()) -> HistoryRule:
    """Build a rule that flags amounts that are outliers relative to all of the card's earlier transactions."""
    amount = F.col("amount")
    size = F.col("history_size")

    def add_lifetime_stats(sequences: Sequences) -> Sequences:
        mean = F.try_divide("history_total", size)
        # Welford's update. Its terms are non-negative, so their running sum avoids catastrophic cancellation.
        m2_increment = F.pow(amount - mean, 2) * size / (size + 1)
        std = F.when(
            F.col("history_min") < F.col("history_max"),
            F.sqrt(F.col("history_squares") / (size - 1)),
        )
        return (
            sequences.running(
                history_size=running_count(extent=WindowFrame.BEFORE),
                history_total=running_sum(amount, WindowFrame.BEFORE),
                history_min=running_min(amount, WindowFrame.BEFORE),
                history_max=running_max(amount, WindowFrame.BEFORE),
            )
            .running(history_squares=running_sum(m2_increment, WindowFrame.BEFORE))
            .with_columns(
                lifetime=F.struct(
                    size.alias("size"), mean.alias("mean"), std.alias("std")
                )
            )
        )

    z = z_score(F.col("lifetime"), thresholds.min_samples)
    details = {"history_size": size, "z_score": z}
    return HistoryRule(
        add_lifetime_stats,
        Rule("LIFETIME_ZSCORE", is_outlier(z, thresholds.max_abs_z), details),
    )


class TinyChargeTracker(Tracker):
    """Counts the small charges among a card's last ``num_charges`` transactions within ``max_gap`` of the current one."""

    inputs = ("ts", "amount")
    output_schema = "count bigint"
    memory_schema = "micros array<bigint>, amounts array<double>"
    empty = ([], [])

    def __init__(self, num_charges: int, small_amount: float, max_gap: timedelta):
        self.reach = num_charges
        self._below = small_amount
        self._within = micros(max_gap)

    def scan(
        self, state: TrackerState, timestamps: list[int], amounts: list[float]
    ) -> tuple[TrackerState, list[tuple]]:
        recent = list(zip(*state))
        counts = []
        for ts, amount in zip(timestamps, amounts):
            counts.append(
                (
                    sum(
                        0 < prev_amount < self._below
                        and abs(ts - prev_ts) <= self._within
                        for prev_ts, prev_amount in recent
                    ),
                )
            )
            recent = [*recent, (ts, amount)][-self.reach :]
        return (
            [prev_ts for prev_ts, _ in recent],
            [prev_amount for _, prev_amount in recent],
        ), counts


def with_card_testing(
    detector: Detector,
    num_charges: int = 3,
    small_amount: float = 5.0,
    max_gap: timedelta = timedelta(minutes=10),
    large_amount: float = 100.0,
) -> Detector:
    """Add a card-testing rule: a large charge right after several small ones, a typical pattern for stolen cards."""
    is_card_testing = (F.col("tiny_charges.count") == num_charges) & (
        F.col("amount") >= large_amount
    )
    rule = Rule("CARD_TESTING", is_card_testing, {"amount": F.col("amount")})
    return detector.extended(
        rule, tiny_charges=TinyChargeTracker(num_charges, small_amount, max_gap)
    )
