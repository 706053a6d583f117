"""Test that every plan with an exact result matches its reference SQL query."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from swipewatch import plans
from swipewatch.plans import sql
from swipewatch.settings import SLICE_ROWS_CONF
from tests.support import (
    make_alarm_message,
    archived,
    assert_same_rows,
    generate_transactions,
    make_message,
    collect_records,
    setting,
    run_duckdb_query,
    make_stored_alarm,
    make_transaction_message,
    write_tables,
)

EXACT_PLANS = {
    name: plan for name, plan in plans.discover_plans().items() if name in sql.names()
}
# The detection rules and streaming jobs have their own hot-key tests.
ANALYSIS_PACKAGES = (".feed", ".history", ".behaviour", ".tuning")
ANALYSIS_PLANS = [
    name
    for name, plan in EXACT_PLANS.items()
    if plan.__module__.endswith(ANALYSIS_PACKAGES)
]
ANALYSIS_PLANS.append("custom_keyed_detector")


def run_plans_concurrently(request, spark, data_dir):
    """Run the plans of all selected tests using the calling fixture in parallel, as one small plan leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda plan: collect_records(plan(spark, data_dir)), EXACT_PLANS[name]
            )
            for name in names
        }


def assert_matches_sql(rows, data_dir, plan_name):
    expected = run_duckdb_query(data_dir, sql.build_statement(plan_name))
    assert expected
    assert_same_rows(rows, expected)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write synthetic tables with a hot key, a heavily duplicated transaction, nulls and non-finite values."""
    rng = random.Random(7)
    transactions = generate_transactions(900, seed=6)
    transactions += [
        {**transactions[500], "tx_id": transactions[-1]["tx_id"] + 1 + index}
        for index in range(150)
    ]
    messages = [make_transaction_message(row) for row in transactions[:200]] + [
        make_message(1, None),
        make_message(2, "{}"),
    ]
    messages[5] |= {"message_key": None}
    invalid_fields = [
        {"card_id": None},
        {"ts": None},
        {"lat": math.nan},
        {"amount": math.inf},
        {"card_limit": None},
    ]
    transactions += [
        {**transactions[index], **override, "tx_id": -index}
        for index, override in enumerate(invalid_fields * 20)
    ]
    alarm_types = ["IMPOSSIBLE_TRAVEL"] * 3 + [
        "UNUSUAL_LOCATION",
        "AMOUNT_ZSCORE_ANOMALY",
        "UNKNOWN",
        "",
        None,
        "💳",
        "￮",
    ]
    alarm_history = [
        make_stored_alarm(
            alarm_id,
            rng.choice([None, 5000, rng.uniform(0, 9000), rng.uniform(0, 400_000)]),
            rng.choice(alarm_types),
            rng.choice(
                ["HOT", "HOT", None, f"C{rng.randrange(40)}", f"C{rng.randrange(400)}"]
            ),
            attempted_amount=rng.choice([None, None, 12.34, math.inf]),
            amount=rng.choice([None, -3.0, 0.125]),
            z_score=rng.choice([None, math.nan, rng.uniform(-9, 9)]),
            current_location={
                "lat": rng.randrange(-3, 3) / 8,
                "lon": rng.choice([180, 179.9, -179.9, 0, 0.3, None]),
            },
        )
        for alarm_id in range(700)
    ]
    cards = [
        {"card_id": f"C{n}", "user_id": f"U{n % 3}", "card_limit": 999.0 + n % 2}
        for n in range(5, 30)
    ]
    cards += [
        {"card_id": "HOT", "user_id": "U1", "home_location": {"lat": 0.0, "lon": 0.2}}
    ] * 2
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        card_transactions=map(archived, transactions),
        transaction_messages=messages,
        alarm_messages=[
            make_alarm_message(1, 5000),
            make_alarm_message(2, 5000),
            make_message(3, "[]"),
        ],
        alarm_history=alarm_history,
        cards=cards,
    )


@pytest.fixture(scope="module")
def usual_runs(request, spark, small_dir):
    return run_plans_concurrently(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_dir):
    with setting(spark, SLICE_ROWS_CONF, 40), setting(
        spark, "spark.sql.session.timeZone", "America/St_Johns"
    ):
        return run_plans_concurrently(request, spark, odd_dir)


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "PLANS.md").read_text(encoding="utf-8")
    assert [
        name
        for name, plan in plans.discover_plans().items()
        if f"`{name}` | {plan.__doc__}" not in plan_docs
    ] == []
