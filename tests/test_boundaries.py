"""Boundary tests for analyses and backtests, with hand-calculated expected values."""

import math
from datetime import date

import pytest

from swipewatch import plans, schemas
from tests.support import (
    archived,
    at,
    collect_records,
    make_stored_alarm,
    transaction,
    write_tables,
)

HOUR, DAY = 3600, 86_400
KM_PER_DEGREE = math.radians(6371)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, transactions=(), history=()):
        data_dir = write_tables(
            tmp_path / name,
            card_transactions=map(archived, transactions),
            alarm_history=history,
        )
        return sorted(
            tuple(row.values())
            for row in collect_records(plans.discover_plans()[name](spark, data_dir))
        )

    return run_plan


def get_alarming_settings(sweep):
    """Map each setting that raises alarms to its alarm, card, hit and miss counts."""
    return {row[:-4]: row[-4:] for row in sweep if row[-4]}


def test_old_outlier_masks_spike_only_in_longer_windows(run):
    # The 15 amounts before the spike have mean 10 and standard deviation 1, so its z-score is exactly 4.
    rows = [
        transaction(index, amount=amount)
        for index, amount in enumerate([500.0, *[9.0, 11.0] * 7, 10.0])
    ]
    sweep = run(
        "zscore_threshold_sweep",
        [*rows, transaction(16, amount=14.0, anomaly_type=schemas.SPIKE_LABEL)],
    )
    assert get_alarming_settings(sweep) == {
        (15, 2.5): (1, 1, 1, 0),
        (15, 3): (1, 1, 1, 0),
    }
    assert len(sweep) == 20 and sweep[-1][-1] == 1


def test_travel_alarm_requires_both_speed_and_distance_thresholds(run):
    # 1.1 km in a second, then 555 km in an hour.
    rows = [
        transaction(1, 0),
        transaction(2, 1, lon=0.01),
        transaction(3, 1 + HOUR, lon=5.0, anomaly_type="LOCATION"),
    ]
    expected = {
        (speed, distance): (1, 1, 1, 0)
        for speed in (250, 500)
        for distance in (5, 50, 500)
    }
    expected |= {
        (250, 0): (2, 1, 1, 0),
        (500, 0): (2, 1, 1, 0),
        (1000, 0): (1, 1, 0, 1),
        (2000, 0): (1, 1, 0, 1),
    }
    assert get_alarming_settings(run("travel_threshold_sweep", rows)) == expected


def test_burst_count_resets_after_alarm_independently_per_setting(run):
    rows = [
        transaction(index, seconds)
        for index, seconds in enumerate([0, 1, 2, 8, 10, 10.000001])
    ]
    expected = {(2, 2): 1} | {
        (seconds, max_count): 4 // max_count
        for seconds in (10, 60, 300)
        for max_count in (2, 4)
    }
    assert {
        params: counts[0]
        for params, counts in get_alarming_settings(
            run("burst_setting_sweep", rows)
        ).items()
    } == expected


def test_location_is_unusual_only_outside_radius_of_frequent_location(run):
    rows = [*map(transaction, range(3)), transaction(3, lon=49.9 / KM_PER_DEGREE)]
    expected = {
        (25, max_places, min_visits) for max_places in (10, 20) for min_visits in (2, 3)
    }
    assert set(get_alarming_settings(run("location_setting_sweep", rows))) == expected


def test_alarm_lookback_window_excludes_start_and_includes_end(run):
    times = [0, 0.000001, DAY, DAY, DAY + 0.000001]
    rows = [
        transaction(index, seconds, amount=2.0**index)
        for index, seconds in enumerate(times)
    ]
    history = [
        make_stored_alarm(1, DAY),
        make_stored_alarm(2, 9 * DAY),
        make_stored_alarm(3, -1),
        make_stored_alarm(4, None),
    ]
    empty_context = (None, None, 0, 0)
    assert run("alarm_context", rows, history) == [
        (1, 3, 8, 3, 14),
        (2, 4, 16, 0, 0),
        (3, *empty_context),
        (4, *empty_context),
    ]


def test_rate_spike_must_exceed_four_times_trailing_24_hour_mean(run):
    counts = {
        ("level", 0): 30,
        ("level", 24): 5,
        ("above", 0): 29,
        ("above", 24): 5,
        ("few", 0): 4,
        ("few", 25): 5,
    }
    alarms = [
        (hour * HOUR, alarm_type)
        for (alarm_type, hour), count in counts.items()
        for _ in range(count)
    ]
    assert run(
        "alarm_rate_spikes",
        history=[
            make_stored_alarm(index, *alarm) for index, alarm in enumerate(alarms)
        ],
    ) == [
        ("above", at(0), 29, 0, 1),
        ("above", at(DAY), 5, 29, 1),
        ("few", at(25 * HOUR), 5, 0, 1),
        ("level", at(0), 30, 0, 1),
    ]


def test_diagonally_adjacent_dense_cells_merge_across_antimeridian(run):
    cells = {
        (0.0, 179.99): "ABC",
        (0.125, 180.0): "CDEE",
        (0.25, -179.8): "AAB",
        (0.375, -179.7): "XYZ",
    }
    card_locations = [
        (card, {"lat": lat, "lon": lon})
        for (lat, lon), cards in cells.items()
        for card in cards
    ]
    history = [
        make_stored_alarm(
            index, 0, schemas.UNUSUAL_LOCATION, card, current_location=location
        )
        for index, (card, location) in enumerate(card_locations)
    ]
    assert run("alarm_hotspots", history=history) == [
        (0, 1439, 2, 7, 5),
        (3, -1438, 1, 3, 3),
    ]


def test_one_hour_lateness_threshold_is_exclusive(run):
    times = [2 * HOUR, 2 * HOUR, HOUR, HOUR - 0.5]
    rows = [
        transaction(index, seconds, received_at=at(2 * HOUR - 1))
        for index, seconds in enumerate(times)
    ]
    assert run("lateness_profile", rows) == [
        (date(2025, 3, 1), 4, 2, 1, -1, HOUR - 0.5, HOUR - 0.5)
    ]


def test_exceeding_daily_limit_by_one_cent_is_reported_despite_refund(run):
    payments = [(0, 0.1), (1, 0.2), (2, 0.01), (3, -0.2), (DAY, 0.3)]
    rows = [
        transaction(9 - n, seconds, amount=amount, card_limit=0.3)
        for n, (seconds, amount) in enumerate(payments)
    ]
    assert run("daily_limit_exhaustion", rows) == [
        ("A", date(2025, 3, 1), 7, 0.31, 0.11, 4)
    ]


def test_cross_card_travel_compares_with_latest_transaction_on_another_card(run):
    events = [("A", 0, 0.0), ("B", 0, 10.0), ("B", HOUR, 10.0), ("B", 2 * HOUR, 10.0)]
    rows = [
        transaction(index, seconds, card_id=card, lon=lon)
        for index, (card, seconds, lon) in enumerate(events)
    ]
    distance = pytest.approx(10 * KM_PER_DEGREE)
    assert run("user_cross_card_travel", rows) == [
        (2, "U", "B", 0, "A", distance, distance)
    ]
