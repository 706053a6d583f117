"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from swipewatch import plans
from swipewatch.detection.detector import Detector
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    check_messages,
)
from swipewatch.sources.datasets import read_table, read_transactions
from tests.support import setting

PYTHON_OPERATOR_PATTERN = re.compile("Python|InArrow|InPandas")
WINDOW_PLANS = [
    "zscore_alarms",
    "impossible_travel_alarms",
    "custom_keyed_detector",
    "alarm_context",
]


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def test_limit_rule_uses_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, explain
):
    plan_text = explain(
        plans.discover_plans()["limit_alarms"](spark, tiny_dir), "formatted"
    )
    assert "Exchange" not in plan_text and "user_id" not in plan_text
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(amount", plan_text)


def test_all_rules_share_one_shuffle_one_sort_and_one_python_operator(
    spark, tiny_dir, explain
):
    plan_text = explain(Detector().alarms(read_transactions(spark, tiny_dir)))
    assert [
        plan_text.count(operator)
        for operator in ("FileScan", "Exchange", "Sort [", "MapInArrow")
    ] == [1, 1, 1, 1]


def test_message_json_is_parsed_once(spark, tiny_dir, explain):
    transactions_df = select_accepted_transactions(
        check_messages(read_table(spark, tiny_dir, "transaction_messages"))
    )
    plan_text = explain(
        transactions_df.where("amount > card_limit AND card_id <> user_id")
    )
    assert plan_text.count("from_json(") == 1 and not PYTHON_OPERATOR_PATTERN.search(
        plan_text
    )


def test_recent_alarms_avoid_global_sort(spark, tiny_dir, explain):
    plan_text = explain(
        plans.discover_plans()["recent_alarms_of_type"](spark, tiny_dir)
    )
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize("name", WINDOW_PLANS)
def test_window_jobs_on_hot_keys_avoid_python_operators_and_cross_joins(
    spark, tiny_dir, short_slices, explain, name
):
    plan_text = explain(plans.discover_plans()[name](spark, tiny_dir))
    assert re.search(r"hashpartitioning\(card_id#\d+, _slice#", plan_text)
    assert (
        not PYTHON_OPERATOR_PATTERN.search(plan_text)
        and "Cartesian" not in plan_text
        and "NestedLoop" not in plan_text
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("alarm_context", 3), ("card_velocity", 4)]
)
def test_slicing_adds_no_file_scans(
    spark, tiny_dir, short_slices, explain, name, scans
):
    assert (
        explain(plans.discover_plans()[name](spark, tiny_dir)).count("FileScan")
        == scans
    )


def test_detector_scans_input_once_with_hot_keys(
    spark, tiny_dir, short_slices, explain
):
    assert (
        explain(Detector().alarms(read_transactions(spark, tiny_dir))).count("FileScan")
        == 1
    )


def test_rule_codegen_stays_within_jit_method_size_limit(spark, tiny_dir, explain):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan_text = explain(
            Detector().alarms(read_transactions(spark, tiny_dir)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text))) <= 8000
