"""Test the five rules on handwritten boundary cases and against a brute-force reference on noisy generated data."""

import pytest
from pyspark.sql import functions as F

from swipewatch.detection import single_rules
from swipewatch.detection.detector import TIME_ORDER, Detector
from swipewatch.detection.rules import raise_alarms
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.operators.tracking import select_final_state, select_tracked_rows
from swipewatch.schemas import (
    HIGH_FREQUENCY,
    IMPOSSIBLE_TRAVEL,
    LIMIT_EXCEEDED,
    UNUSUAL_LOCATION,
    ZSCORE_ANOMALY,
)
from swipewatch.settings import Thresholds
from tests import brute_force
from tests.support import (
    assert_same_rows,
    generate_transactions,
    collect_records,
    transaction,
    create_transactions_df,
)

SPACED_LONGITUDES = [float(lon) for lon in range(10, 100, 10)]
DAILY_OFFSETS_SECONDS = [day * 86_400 for day in range(1, 10)]


def expected_alarms(alarm_type, *tx_ids, **details):
    return [(tx_id, alarm_type, details) for tx_id in tx_ids]


# Each case covers one card: its transaction values by column, and the exact set of expected alarms.
CASES = {
    "limit is strict": (
        {"amount": [999.99, 1000, 1000.01]},
        expected_alarms(LIMIT_EXCEEDED, 3, attempted_amount=1000.01),
    ),
    "an outlier masks the next": (
        {"amount": [10, 20] * 6 + [100, 100]},
        expected_alarms(
            ZSCORE_ANOMALY,
            13,
            window_mean=15,
            window_std=5.22,
            z_score=16.28,
            window_size=12,
        ),
    ),
    "eleven amounts are too few": ({"amount": [10, 20] * 5 + [10, 100]}, []),
    "equal amounts give no score": ({"amount": [0.1] * 12 + [100]}, []),
    "small amounts fire too": (
        {"amount": [100, 110] * 6 + [10]},
        expected_alarms(ZSCORE_ANOMALY, 13, z_score=-18.19),
    ),
    "exactly four deviations": ({"amount": [8, 12] * 6 + [10, 18]}, []),
    "just over four deviations": (
        {"amount": [8, 12] * 6 + [10, 18.02]},
        expected_alarms(
            ZSCORE_ANOMALY,
            14,
            window_mean=10,
            window_std=2,
            z_score=4.01,
            window_size=13,
        ),
    ),
    "an amount leaves the window": (
        {"amount": [-1e17] + [10, 20] * 15 + [100]},
        expected_alarms(
            ZSCORE_ANOMALY, 32, window_std=5.09, z_score=16.71, window_size=30
        ),
    ),
    "an amount is still in the window": (
        {"amount": [900] + [10, 20] * 14 + [10, 100]},
        [],
    ),
    "ten seconds are included": (
        {"seconds": [0, 1, 2, 3, 10]},
        expected_alarms(HIGH_FREQUENCY, 5, time_window_seconds=10),
    ),
    "a microsecond too long": ({"seconds": [0, 1, 2, 3, 10.000001]}, []),
    "a burst counts afresh": (
        {"seconds": range(11)},
        expected_alarms(HIGH_FREQUENCY, 5, 10, transaction_count=5),
    ),
    "the span slides": (
        {"seconds": [0, 8, 9, 10, 11, 12]},
        expected_alarms(HIGH_FREQUENCY, 6),
    ),
    "equal times": ({"seconds": [0] * 5}, expected_alarms(HIGH_FREQUENCY, 5)),
    "a late row joins a burst": (
        {"seconds": [100, 101, 102, 103, 0]},
        expected_alarms(HIGH_FREQUENCY, 5),
    ),
    "the return fires too": (
        {"seconds": [0, 3600, 7200], "lon": [0, 90, 0]},
        expected_alarms(IMPOSSIBLE_TRAVEL, 2, 3, speed_kmh=10007.54),
    ),
    "no time gives no speed": ({"seconds": [0, 0], "lon": [0, 90]}, []),
    "just too fast": (
        {"seconds": [0, 400], "lon": [0, 1]},
        expected_alarms(
            IMPOSSIBLE_TRAVEL, 2, speed_kmh=1000.75, previous_lon=0, current_lon=1
        ),
    ),
    "just slow enough": ({"seconds": [0, 401], "lon": [0, 1]}, []),
    "across longitude 180": ({"seconds": [0, 3600], "lon": [179.9, -179.9]}, []),
    "across the pole": (
        {"seconds": [0, 1], "lat": [90.05, 89.95], "lon": [0, 180]},
        [],
    ),
    "no minimum distance": (
        {"seconds": [0, 10], "lon": [0, 0.1]},
        expected_alarms(IMPOSSIBLE_TRAVEL, 2, speed_kmh=4003.02),
    ),
    "a late row has a speed": (
        {"seconds": [3600, 0], "lon": [0, 90]},
        expected_alarms(IMPOSSIBLE_TRAVEL, 2),
    ),
    "three visits teach a place": (
        {"lon": [0] * 3 + [10] * 4},
        expected_alarms(
            UNUSUAL_LOCATION, 4, 5, 6, frequent_locations=1, current_lon=10
        ),
    ),
    "no frequent place yet": ({"lon": [0, 0, 10]}, []),
    "places do not move": (
        {"lon": [0] * 3 + [0.44, 0.46]},
        expected_alarms(UNUSUAL_LOCATION, 5),
    ),
    "the first place gets the visit": (
        {"lon": [0, 0.6, 0.4, 0.4, 0.9]},
        expected_alarms(UNUSUAL_LOCATION, 5),
    ),
    "a full memory learns nothing": (
        {"lon": [0] * 3 + sorted(SPACED_LONGITUDES * 2) + [120] * 5},
        expected_alarms(UNUSUAL_LOCATION, *range(4, 27)),
    ),
    "the oldest rare place is forgotten": (
        {"lon": [0] * 3 + SPACED_LONGITUDES + [100] + [10] * 4},
        expected_alarms(UNUSUAL_LOCATION, *range(4, 17)),
    ),
    "the ranking stays": (
        {"lon": [0] * 3 + [10, 0.6] + SPACED_LONGITUDES[1:] + [0.4, 0.4, 0.9]},
        expected_alarms(UNUSUAL_LOCATION, *range(4, 14)),
    ),
    "all five at once": (
        {
            "amount": [10, 20] * 6 + [1500],
            "seconds": DAILY_OFFSETS_SECONDS
            + [DAILY_OFFSETS_SECONDS[-1] + second for second in range(1, 5)],
            "lon": [0] * 12 + [90],
        },
        [
            (13, name, {})
            for name in (
                LIMIT_EXCEEDED,
                IMPOSSIBLE_TRAVEL,
                UNUSUAL_LOCATION,
                HIGH_FREQUENCY,
            )
        ]
        + expected_alarms(
            ZSCORE_ANOMALY, 13, z_score=284.36, speed_kmh=None, attempted_amount=None
        ),
    ),
}

CUSTOM_THRESHOLDS = Thresholds(
    window_size=8,
    min_samples=3,
    max_abs_z=2.5,
    max_speed_kmh=300,
    min_distance_km=40,
    place_radius_km=25,
    max_places=4,
    min_visits=1,
    burst_seconds=2.5,
    max_transactions=2,
)


def alarms_by_trackers(detector, transactions):
    return raise_alarms(
        select_tracked_rows(detector.resume(transactions, None)), detector.rules()
    )


@pytest.fixture(
    scope="module",
    params=[Detector.alarms, alarms_by_trackers],
    ids=["windows", "trackers"],
)
def case_alarms(request, spark):
    rows = [
        transaction(tx_id, card_id=name, **dict(zip(columns, map(float, values))))
        for name, (columns, _) in CASES.items()
        for tx_id, values in enumerate(zip(*columns.values()), start=1)
    ]
    return collect_records(
        flatten_alarms(
            request.param(Detector(), create_transactions_df(spark, reversed(rows)))
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_boundary_case_raises_expected_alarms(case_alarms, name):
    actual = {
        (alarm["tx_id"], alarm["alarm_type"]): alarm
        for alarm in case_alarms
        if alarm["card_id"] == name
    }
    expected = CASES[name][1]
    assert sorted(actual) == sorted(
        (tx_id, alarm_type) for tx_id, alarm_type, _ in expected
    )
    for tx_id, alarm_type, details in expected:
        assert {field: actual[tx_id, alarm_type][field] for field in details} == details


@pytest.mark.parametrize(
    "limits", [Thresholds(), CUSTOM_THRESHOLDS], ids=["default", "other"]
)
@pytest.mark.parametrize("order", [("tx_id",), TIME_ORDER], ids=["arrival", "time"])
def test_sliced_hot_key_alarms_match_brute_force(spark, short_slices, limits, order):
    rows = generate_transactions(1200, seed=1)
    expected = brute_force.alarms(rows, limits, order)
    assert len({alarm_type for _, alarm_type in expected}) == 5
    assert (
        brute_force.raised(
            Detector(limits).alarms(create_transactions_df(spark, rows), order)
        )
        == expected
    )


def test_union_of_single_rules_matches_detector(spark, short_slices):
    transactions_df = create_transactions_df(spark, generate_transactions(600, seed=2))
    rules = (
        single_rules.limit_alarms,
        single_rules.zscore_alarms,
        single_rules.travel_alarms,
        single_rules.unusual_location_alarms,
        single_rules.burst_alarms,
    )
    single_rule_alarms = [
        alarm for rule in rules for alarm in collect_records(rule(transactions_df))
    ]
    assert_same_rows(
        single_rule_alarms, collect_records(Detector().alarms(transactions_df))
    )
    assert_same_rows(
        single_rule_alarms,
        collect_records(alarms_by_trackers(Detector(), transactions_df)),
    )


@pytest.mark.parametrize(
    "limits", [Thresholds(), CUSTOM_THRESHOLDS], ids=["default", "other"]
)
def test_sliced_hot_key_location_profiles_match_brute_force(
    spark, short_slices, limits
):
    rows = generate_transactions(1500, seed=3)
    expected = [
        (card_id, place_no, *place, visits, visits >= limits.min_visits)
        for card_id, history in brute_force.group_by_card(rows).items()
        for place_no, (place, visits) in enumerate(
            brute_force.learn_places(history, limits)[1], start=1
        )
    ]
    profiles_df = single_rules.build_location_profiles(
        create_transactions_df(spark, rows), limits
    )
    assert sorted(map(tuple, profiles_df.collect())) == sorted(expected)


def test_resuming_from_state_matches_single_run(spark, short_slices):
    rows = generate_transactions(900, seed=4)
    detector = Detector()
    state_df = select_final_state(
        detector.resume(create_transactions_df(spark, rows[:400]), None)
    )
    resumed_df = select_tracked_rows(
        detector.resume(create_transactions_df(spark, rows[400:]), state_df)
    )
    expected = [
        alarm for alarm in brute_force.alarms(rows) if alarm[0] >= rows[400]["tx_id"]
    ]
    assert brute_force.raised(raise_alarms(resumed_df, detector.rules())) == expected


def test_alarms_are_independent_across_cards(spark):
    transactions_df = create_transactions_df(spark, generate_transactions(400, seed=5))
    is_hot = F.col("card_id") == "HOT"
    hot_card_alarms_df = Detector().alarms(
        transactions_df.filter(is_hot).repartition(3)
    )
    assert_same_rows(
        collect_records(hot_card_alarms_df),
        collect_records(Detector().alarms(transactions_df).filter(is_hot)),
    )


@pytest.mark.parametrize(
    "bad",
    [{"min_samples": 1}, {"window_size": 5}, {"max_places": 0}, {"max_abs_z": -1}],
)
def test_invalid_thresholds_are_rejected(bad):
    with pytest.raises(ValueError):
        Thresholds(**bad)
