"""Tests for iterative and approximate analyses against Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from swipewatch.analysis.clipping import compute_sigma_clipped_baselines
from swipewatch.analysis.homes import estimate_homes
from swipewatch.plans import feed, sql, tuning
from swipewatch.settings import SLICE_ROWS_CONF
from tests import brute_force
from tests.support import (
    archived,
    assert_same_rows,
    generate_transactions,
    collect_records,
    setting,
    run_duckdb_query,
    transaction,
    create_transactions_df,
    write_tables,
)

parametrize_slice_rows = pytest.mark.parametrize(
    "slice_rows", [50_000, 40], ids=["small cards", "hot cards"]
)


def make_card_transactions(**overrides_by_card):
    rows = [
        {"card_id": card, **fields}
        for card, overrides in overrides_by_card.items()
        for fields in overrides
    ]
    return [transaction(index, index, **fields) for index, fields in enumerate(rows)]


def assert_approx_quantile(estimate, values, quantile, tolerance):
    sorted_values, size = sorted(values), len(values)
    low = sorted_values[max(math.floor((quantile - tolerance) * size), 1) - 1]
    high = sorted_values[min(math.ceil((quantile + tolerance) * size), size) - 1]
    assert low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)


@parametrize_slice_rows
def test_sigma_clipping_iterates_until_convergence(spark, slice_rows):
    amounts = {
        "ladder": [10.0, 11.0] * 30 + [10.0**power for power in range(2, 9)] + [-1e5],
        "flat": [0.1] * 70 + [5.0],
        "calm": [1.0, 2.0] * 30,
        "short": [1.0] * 10 + [1e6],
    }
    rows = generate_transactions(500, seed=1) + make_card_transactions(
        **{card: [{"amount": a} for a in v] for card, v in amounts.items()}
    )
    expected = []
    for card, history in brute_force.group_by_card(rows).items():
        iterations = [[row["amount"] for row in history]]
        while len(history) >= 12:
            mean, std = statistics.mean(iterations[-1]), statistics.stdev(
                iterations[-1]
            )
            inliers = [
                amount for amount in iterations[-1] if abs(amount - mean) <= 4 * std
            ]
            if inliers == iterations[-1]:
                counts = {
                    "kept_count": len(inliers),
                    "removed_count": len(history) - len(inliers),
                }
                stats = {
                    "round_count": len(iterations) - 1,
                    "kept_mean": mean,
                    "kept_std": std,
                }
                expected.append({"card_id": card, **counts, **stats})
                break
            iterations.append(inliers)
    with setting(spark, SLICE_ROWS_CONF, slice_rows):
        baselines = collect_records(
            compute_sigma_clipped_baselines(create_transactions_df(spark, rows))
        )
    assert_same_rows(baselines, expected)
    assert max(row["round_count"] for row in baselines) >= 6
    assert [row["kept_std"] for row in baselines if row["card_id"] == "flat"] == [0]


def to_cartesian(lat, lon, radius=6371):
    lat, lon = math.radians(lat), math.radians(lon)
    return radius * np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def find_min_mean_distance(points):
    """Minimize the mean distance to ``points`` by pattern search with shrinking steps from the best input point."""

    def cost(centre):
        return np.linalg.norm(points - centre, axis=1).mean()

    best, step = min(points, key=cost), 4096.0
    directions = np.random.default_rng(0).normal(size=(40, 3))
    while step > 1e-5:
        candidate = min(best + step * directions, key=cost)
        best, step = (
            (candidate, step)
            if cost(candidate) < cost(best) - 1e-7
            else (best, step / 2)
        )
    return cost(best)


@parametrize_slice_rows
def test_home_mean_distance_is_within_one_percent_of_optimum(spark, slice_rows):
    rng = random.Random(2)
    rows = make_card_transactions(
        single=[{"lat": 90.05, "lon": 3.0}],
        still=[{"lat": 10.0, "lon": 20.0}] * 60,
        torn=[{"lon": 0.0}] * 51 + [{"lon": 60.0}] * 49,
        antipodes=[{"lon": 0.0}, {"lon": 180.0}] * 30,
        dateline=[
            {"lat": rng.uniform(-0.1, 0.1), "lon": rng.choice([179.95, -179.95])}
            for _ in range(99)
        ]
        + [{}],
        street=[
            {"lat": rng.gauss(0, 1e-4), "lon": rng.gauss(0, 1e-4)} for _ in range(80)
        ],
        everywhere=[
            {"lat": rng.uniform(-90, 90), "lon": rng.uniform(-180, 180)}
            for _ in range(150)
        ],
    )
    with setting(spark, SLICE_ROWS_CONF, slice_rows):
        homes = {
            home["card_id"]: home
            for home in collect_records(
                estimate_homes(create_transactions_df(spark, rows))
            )
        }
    for card, history in brute_force.group_by_card(rows).items():
        home, points = homes.pop(card), np.array(
            [to_cartesian(row["lat"], row["lon"]) for row in history]
        )
        centre = to_cartesian(home["home_lat"], home["home_lon"], home["radius_km"])
        assert home["transaction_count"] == len(history)
        assert home["mean_km"] == pytest.approx(
            np.linalg.norm(points - centre, axis=1).mean(), abs=1e-6
        )
        assert home["mean_km"] <= 1.01 * find_min_mean_distance(points) + 0.01
    assert not homes


@pytest.fixture(scope="module")
def many_cards(spark, tmp_path_factory):
    """Build a dataset whose card cardinality exceeds sketch capacity, with a few cards near the reporting threshold."""
    rng = random.Random(3)
    cards = (
        ["HOT"] * 13_000
        + [""] * 201
        + ["quiet"] * 159
        + [f"C{rng.randrange(60_000)}" for _ in range(26_640)]
    )
    rng.shuffle(cards)
    days = [0, 1, 2, 6, 7, 20]
    rows = [
        transaction(index, rng.choice(days) * 86_400, card_id=card)
        for index, card in enumerate(cards)
    ]
    rows_with_nulls = [
        transaction(-1, card_id=None),
        transaction(-2, card_id="HOT", ts=None),
    ]
    return rows, write_tables(
        tmp_path_factory.mktemp("many"),
        card_transactions=map(archived, rows + rows_with_nulls),
    )


def test_active_card_estimates_are_within_five_percent(spark, many_cards):
    rows, data_dir = many_cards
    cards_by_day = defaultdict(list)
    for row in rows:
        cards_by_day[row["ts"].date()].append(row["card_id"])
    estimates = feed.approx_active_cards(spark, data_dir).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(cards_by_day)
    for day, count, daily_estimate, weekly_estimate in estimates:
        weekly_cards = {
            card
            for offset in range(7)
            for card in cards_by_day.get(day - timedelta(days=offset), [])
        }
        assert count == len(cards_by_day[day])
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(cards_by_day[day])), len(weekly_cards)), rel=0.05
        )


def test_finds_heavy_hitters_in_high_cardinality_data(spark, many_cards):
    rows, data_dir = many_cards
    counts = Counter([row["card_id"] for row in rows] + ["HOT"])
    heavy_hitters = feed.approx_heavy_cards(spark, data_dir).collect()
    assert sorted(row.card_id for row in heavy_hitters) == ["", "HOT"]
    for card, estimate, total in heavy_hitters:
        assert total == counts.total() and abs(estimate - counts[card]) <= 0.001 * total


def test_amount_quantiles_are_within_rank_tolerance(spark, small_dir):
    groups = defaultdict(list)
    for row in run_duckdb_query(small_dir, sql.build_statement("usable")):
        groups[row["ts"].date(), bool(row["is_anomaly"])].append(row["amount"])
    for day, is_anomaly, count, *estimates in feed.approx_amount_quantiles(
        spark, small_dir
    ).collect():
        amounts = groups.pop((day, is_anomaly))
        assert count == len(amounts)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, amounts, quantile, 0.002)
    assert not groups


def test_calibrated_thresholds_are_within_rank_tolerance(spark, small_dir):
    zscore_query = f"WITH sequenced AS ({sql.build_statement('archive_by_arrival')}) {sql.build_statement('baselines')}"
    values = {
        "abs_z": [
            abs(row["z"])
            for row in run_duckdb_query(small_dir, zscore_query)
            if row["z"] is not None
        ],
        "speed_kmh": [
            row["speed_kmh"]
            for row in run_duckdb_query(small_dir, sql.build_statement("travel_legs"))
        ],
    }
    thresholds = tuning.approx_threshold_calibration(spark, small_dir).collect()
    assert sorted(row[:2] for row in thresholds) == [
        (signal, budget) for signal in values for budget in (5, 10, 50)
    ]
    for signal, budget, count, threshold in thresholds:
        assert count == len(values[signal])
        assert_approx_quantile(threshold, values[signal], 1 - budget / 1000, 0.001)
