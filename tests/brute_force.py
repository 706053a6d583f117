"""Brute-force, per-card reference implementation of the five detection rules, used to verify the Spark jobs."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

from swipewatch import schemas
from swipewatch.settings import Thresholds


def km(start, end):
    """Return the great-circle distance in km between (lat, lon) pairs, using Vincenty's formula for a sphere."""
    lat1 = math.radians(start[0])
    lat2 = math.radians(end[0])
    delta_lon = math.radians(end[1] - start[1])
    east = math.cos(lat2) * math.sin(delta_lon)
    north = math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    return 6371 * math.atan2(math.hypot(east, north), cos_angle)


def get_location(row):
    return row["lat"], row["lon"]


def group_by_card(rows, order=("tx_id",)):
    rows_by_card = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        rows_by_card[row["card_id"]].append(row)
    return rows_by_card


def outlier_rows(history, thresholds):
    for position, row in enumerate(history):
        amounts = [
            previous["amount"]
            for previous in history[:position][-thresholds.window_size :]
        ]
        if len(amounts) >= thresholds.min_samples and len(set(amounts)) > 1:
            if abs(
                row["amount"] - statistics.mean(amounts)
            ) > thresholds.max_abs_z * statistics.stdev(amounts):
                yield row


def speeding_rows(history, thresholds):
    for previous, row in zip(history, history[1:]):
        hours = abs(row["ts"] - previous["ts"]) / timedelta(hours=1)
        distance = km(get_location(previous), get_location(row))
        if (
            hours
            and distance >= thresholds.min_distance_km
            and distance > thresholds.max_speed_kmh * hours
        ):
            yield row


def burst_rows(history, thresholds, saved_times=()):
    """Yield burst alarm rows. Each timestamp since the last alarm counts until a later row is over one window ahead."""
    window, start_index = timedelta(seconds=thresholds.burst_seconds), 0
    for position, row in enumerate(history):
        times = [other["ts"] for other in history[start_index : position + 1]]
        saved_count = (
            0
            if start_index
            else sum(max(times) - time <= window for time in saved_times)
        )
        if (
            saved_count
            + sum(
                max(times[index:]) - time <= window for index, time in enumerate(times)
            )
            > thresholds.max_transactions
        ):
            start_index = position + 1
            yield row


def learn_places(history, thresholds, saved_places=()):
    """Return the rows outside the radius of all frequent places, and the final places as ((lat, lon), visits) pairs."""
    unusual_rows, visits = [], Counter(
        {get_location(place): place["visits"] for place in saved_places}
    )
    for row in history:
        nearby_places = [
            place
            for place in visits
            if km(place, get_location(row)) <= thresholds.place_radius_km
        ]
        frequent_places = {
            place for place in visits if visits[place] >= thresholds.min_visits
        }
        if frequent_places and frequent_places.isdisjoint(nearby_places):
            unusual_rows.append(row)
        visits[nearby_places[0] if nearby_places else get_location(row)] += 1
        if len(visits) > thresholds.max_places:
            visits = Counter(dict(sorted(visits.items(), key=lambda item: item[1])[1:]))
    return unusual_rows, list(visits.items())


def expected_card_alarms(history, thresholds=Thresholds(), state=None):
    """Return the expected alarms for one card. ``state`` is a saved state with no invalid list entries."""
    saved_state = {name: value for name, value in (state or {}).items() if value}
    amount_rows = [{"amount": amount} for amount in saved_state.get("amounts", [])]
    last_location_rows = (
        [{"ts": saved_state["last_ts"], **saved_state["last_location"]}]
        if {"last_ts", "last_location"} <= saved_state.keys()
        else []
    )
    rows_by_alarm_type = {
        schemas.LIMIT_EXCEEDED: [
            row for row in history if row["amount"] > row["card_limit"]
        ],
        schemas.ZSCORE_ANOMALY: outlier_rows(amount_rows + history, thresholds),
        schemas.IMPOSSIBLE_TRAVEL: speeding_rows(
            last_location_rows + history, thresholds
        ),
        schemas.UNUSUAL_LOCATION: learn_places(
            history, thresholds, saved_state.get("places", [])
        )[0],
        schemas.HIGH_FREQUENCY: burst_rows(
            history, thresholds, saved_state.get("recent_times", [])
        ),
    }
    return [
        (row["tx_id"], alarm_type)
        for alarm_type, rows in rows_by_alarm_type.items()
        for row in rows
        if "tx_id" in row
    ]


def alarms(rows, thresholds=Thresholds(), order=("tx_id",)):
    """Return all expected alarms as sorted (tx_id, alarm_type) pairs."""
    return sorted(
        alarm
        for history in group_by_card(rows, order).values()
        for alarm in expected_card_alarms(history, thresholds)
    )


def raised(alarms_df):
    """Collect a DataFrame of alarms in the same format that ``alarms`` returns."""
    return sorted(map(tuple, alarms_df.select("tx_id", "alarm_type").collect()))
