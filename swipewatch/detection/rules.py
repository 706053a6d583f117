"""Detection rules and their shared alarm envelope."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.schemas import DETAIL_TYPES, LIMIT_EXCEEDED


@dataclass(frozen=True, eq=False)
class Rule:
    """Raises an ``alarm_type`` alarm for rows matching ``condition``. Details may be built-in or custom fields."""

    alarm_type: str
    condition: Column
    details: Mapping[str, Column] = field(default_factory=dict)

    @property
    def fires(self) -> Column:
        """The condition, with null treated as false."""
        return self.condition.eqNullSafe(True)


def build_limit_rule() -> Rule:
    """Build the rule for amounts above the card's limit, the only built-in rule that needs no signal."""
    amount = F.col("amount")
    limit = F.col("card_limit")
    return Rule(
        LIMIT_EXCEEDED,
        amount > limit,
        {"attempted_amount": amount, "available_limit": limit},
    )


def raise_alarms(
    transactions: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in a single pass and return one alarm per transaction and matching rule.

    The output schema is ``schemas.RAISED_ALARM_SCHEMA`` plus any custom detail fields and the columns in ``keep``.
    """
    if len({rule.alarm_type for rule in rules}) < len(rules):
        raise ValueError("Every rule needs an alarm type of its own")
    if len(rules) == 1:
        matched_df = transactions.filter(rules[0].condition).withColumn(
            "alarm_type", F.lit(rules[0].alarm_type)
        )
    else:
        alarm_types = F.array(
            *(F.when(rule.condition, rule.alarm_type) for rule in rules)
        )
        matched_df = transactions.withColumn(
            "alarm_type", F.explode(alarm_types)
        ).filter(F.col("alarm_type").isNotNull())
    return matched_df.select(
        "tx_id",
        "alarm_type",
        "card_id",
        "ts",
        _build_details_column(tuple(rules)).alias("details"),
        *keep
    )


@lru_cache(maxsize=16)
def _build_details_column(rules: tuple[Rule, ...]) -> Column:
    """Build the details struct. Cached because it takes hundreds of JVM calls and is needed in every micro-batch."""
    values_by_field = {
        name: [F.lit(None).cast(data_type)] for name, data_type in DETAIL_TYPES.items()
    }
    # The array function makes Spark generate code for the details separately from the conditions. Otherwise they form
    # a single method that runs for every transaction and is too large for the JVM to JIT-compile.
    alarm_type = F.get(F.array_compact(F.array("alarm_type")), 0)
    for rule in rules:
        matches_rule = alarm_type == rule.alarm_type
        for name, value in rule.details.items():
            values_by_field.setdefault(name, []).append(F.when(matches_rule, value))
    return F.struct(
        *(F.coalesce(*values).alias(name) for name, values in values_by_field.items())
    )
