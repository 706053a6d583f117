"""Applies the full set of detection rules to batch DataFrames of transactions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.detection.amounts import BaselineTracker, baseline, zscore_rule
from swipewatch.detection.bursts import BurstTracker, burst_rule
from swipewatch.detection.places import create_place_tracker, unusual_location_rule
from swipewatch.detection.rules import Rule, build_limit_rule, raise_alarms
from swipewatch.detection.travel import (
    PreviousTransactionTracker,
    previous,
    travel_rule,
)
from swipewatch.operators.sequences import Sequences
from swipewatch.operators.trackers import StateOnlyTracker, Tracker
from swipewatch.schemas import TRANSACTION_SCHEMA
from swipewatch.settings import Thresholds
from swipewatch.sources.tables import empty_dataframe

ARRIVAL_ORDER = ("tx_id",)
TIME_ORDER = ("ts", "tx_id")

_BUILT_IN_SIGNALS = {"baseline", "previous", "burst", "places"}


def build_card_sequences(
    transactions: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, reach: int = 1
) -> Sequences:
    return Sequences.of(transactions, ["card_id"], order, reach)


@dataclass(frozen=True, eq=False)
class Detector:
    """Combines the five built-in rules at the given thresholds with any custom rules and signals."""

    thresholds: Thresholds = Thresholds()
    own_rules: Sequence[Rule] = ()
    own_trackers: Mapping[str, Tracker] = field(default_factory=dict)

    def extended(self, *rules: Rule, **trackers: Tracker) -> "Detector":
        """Return a copy with extra rules. Each named tracker provides a signal of that name in batch and streaming."""
        if conflicts := trackers.keys() & (
            _BUILT_IN_SIGNALS | self.own_trackers.keys()
        ):
            raise ValueError(
                f"These signal names are in use: {', '.join(sorted(conflicts))}"
            )
        return replace(
            self,
            own_rules=(*self.own_rules, *rules),
            own_trackers={**self.own_trackers, **trackers},
        )

    def rules(self) -> list[Rule]:
        rule_builders = (zscore_rule, travel_rule, unusual_location_rule, burst_rule)
        return [
            build_limit_rule(),
            *(build_rule(self.thresholds) for build_rule in rule_builders),
            *self.own_rules,
        ]

    def trackers(self, exact_visits: bool = False) -> dict[str, Tracker]:
        """Return a tracker for every signal, for runs that load or save state.

        ``exact_visits`` does not affect alarms; it is for state that other consumers read. See ``VisitCountTracker``.
        """
        return self._windowed_trackers() | self._stepwise_trackers(exact_visits)

    def narrow(self, transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the columns that the rules read, plus ``keep``. Catalyst cannot prune columns through a tracker."""
        if self.own_rules or self.own_trackers:
            return transactions
        return transactions.select(
            "tx_id", "card_id", "ts", "lat", "lon", "amount", "card_limit", *keep
        )

    def signals(
        self,
        transactions: DataFrame,
        order: Sequence[str] = ARRIVAL_ORDER,
        keep: Sequence[str] = (),
        cards: DataFrame | None = None,
    ) -> Sequences:
        """Add all signals to the transactions in a single shuffle, starting every card from empty state.

        ``cards``, a table with one row per ``card_id``, is left-joined within that shuffle.
        """
        return self._with_windows(transactions, order, keep, cards).track(
            self._stepwise_trackers(exact_visits=False)
        )

    def signals_and_memory(
        self,
        transactions: DataFrame,
        keep: Sequence[str] = (),
        cards: DataFrame | None = None,
    ) -> DataFrame:
        """Compute ``signals`` in arrival order and add the final state of all ``trackers`` to each card's last row."""
        state_trackers = {
            name: StateOnlyTracker(tracker)
            for name, tracker in self._windowed_trackers().items()
        }
        return self._with_windows(transactions, ARRIVAL_ORDER, keep, cards).resume(
            self.trackers() | state_trackers
        )

    def alarms(
        self, transactions: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
    ) -> DataFrame:
        return raise_alarms(self.signals(transactions, order).rows, self.rules())

    def alarm_schema(self, spark: SparkSession) -> StructType:
        """Return the alarm schema, including the detail fields of custom rules."""
        signal_fields = [
            f"{name} struct<{tracker.output_schema}>"
            for name, tracker in self.trackers().items()
        ]
        return raise_alarms(
            empty_dataframe(spark, ", ".join([TRANSACTION_SCHEMA, *signal_fields])),
            self.rules(),
        ).schema

    def resume(
        self,
        transactions: DataFrame,
        state_df: DataFrame | None,
        order: Sequence[str] = ARRIVAL_ORDER,
    ) -> DataFrame:
        """Compute signals starting from the per-card state in ``state_df``; see ``Sequences.resume``."""
        return build_card_sequences(self.narrow(transactions), order).resume(
            self.trackers(exact_visits=True), state_df
        )

    def _with_windows(
        self,
        transactions: DataFrame,
        order: Sequence[str],
        keep: Sequence[str],
        cards: DataFrame | None,
    ) -> Sequences:
        size = self.thresholds.window_size
        windowed = build_card_sequences(
            self.narrow(transactions, keep), order, reach=size
        ).look_back(
            size,
            lambda window_spec: {
                "baseline": baseline(window_spec, size),
                "previous": previous(window_spec),
            },
        )
        return windowed if cards is None else windowed.attach(cards)

    def _windowed_trackers(self) -> dict[str, Tracker]:
        return {
            "baseline": BaselineTracker(self.thresholds.window_size),
            "previous": PreviousTransactionTracker(),
        }

    def _stepwise_trackers(self, exact_visits: bool) -> dict[str, Tracker]:
        thresholds = self.thresholds
        return {
            "burst": BurstTracker(
                thresholds.burst_seconds, thresholds.max_transactions
            ),
            "places": create_place_tracker(thresholds, exact_visits),
            **self.own_trackers,
        }
