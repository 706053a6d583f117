"""Detect transactions far from a card's frequent places.

Each card has an ordered list of places. A transaction counts as a visit to the first place within the radius, or adds
a new place if none matches. On overflow, the list is stably sorted by visit count and the first entry is evicted.

The ``places`` signal describes the list before the transaction is applied: the number of ``frequent`` places, and the
highest visit count overall (``top_visits``) and within the radius (``nearby_visits``), both capped at ``min_visits``.
"""

import math
from collections.abc import Iterable
from itertools import groupby, takewhile
from operator import itemgetter

import numpy as np
from pyspark.sql import functions as F

from swipewatch.detection.rules import Rule
from swipewatch.detection.travel import location
from swipewatch.detection.visit_ledger import VisitLog, replay_visit_log
from swipewatch.functions.geo import EARTH_RADIUS_KM
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.schemas import UNUSUAL_LOCATION
from swipewatch.settings import Thresholds

# Note attached to every unusual-location alarm.
LOCATION_ALARM_NOTE = "Far from all frequent locations of this card"

# A new place has one visit, so a place with this many is never the least visited and is never evicted.
_MIN_VISITS_TO_RETAIN = 2
# Effect of a row on the list: visited a mature place, changed the outline, or was rejected because the list is full.
_ROUTINE, _LESSON, _TURNED_AWAY = range(3)
# Number of trailing updates per slice that are used for speculation even if their places are short-lived.
# Too low a value can cost an extra pass but never affects correctness.
_SPECULATION_ROWS = 2000


class PlaceTracker(Tracker):
    """Tracks the places each card has visited.

    The signal depends only on the list's *outline*, a normalized state in which visit counts are capped once a place
    is *mature* (frequent and safe from eviction). Outlines converge quickly, so the slices of a hot card can run in
    parallel. Only the outline is propagated between slices; ``VisitCountTracker`` also propagates the exact counts.
    """

    inputs = ("lat", "lon")
    output_schema = "frequent bigint, top_visits bigint, nearby_visits bigint"
    memory_schema = "lats array<double>, lons array<double>, visits array<bigint>"
    empty = ([], [], [])

    def __init__(self, radius_km: float, max_places: int, min_visits: int):
        # Convert the radius to the equivalent chord length on the unit sphere.
        self._chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        self._capacity = max_places
        self._min_visits = min_visits
        self._mature = max(min_visits, _MIN_VISITS_TO_RETAIN)

    def scan(
        self, state: TrackerState, lats: list[float], lons: list[float]
    ) -> tuple[TrackerState, list[tuple]]:
        return self._walk(state, zip(lats, lons))[:2]

    def summarize(
        self,
        estimated_state: TrackerState,
        lats: list[float],
        lons: list[float],
        visit_log: VisitLog | None = None,
    ) -> dict:
        end_state, _, effects = self._walk(estimated_state, zip(lats, lons), visit_log)
        updates = self._lessons(
            end_state, np.column_stack([lats, lons]), np.array(effects)
        )
        return {
            "outline": self._outline(estimated_state),
            "after": end_state,
            "lessons": updates,
        }

    def advance(self, state: TrackerState, summary: dict) -> tuple[TrackerState, bool]:
        if self._outline(state) == summary["outline"]:
            return summary["after"], True
        return self._walk(state, summary["lessons"].tolist())[0], False

    def _lessons(
        self, end_state: TrackerState, coords: np.ndarray, effects: np.ndarray
    ) -> np.ndarray:
        """Return the coordinates that changed the outline, used to estimate the result for another start state."""
        is_update = effects != _ROUTINE
        updates = coords[is_update][~_is_repeated_ranking(effects[is_update])]
        is_relevant = self._covering(end_state, updates, _MIN_VISITS_TO_RETAIN).any(
            axis=1
        )
        is_relevant[-_SPECULATION_ROWS:] = True
        return updates[is_relevant]

    def _walk(
        self, state: TrackerState, coords: Iterable, visit_log: VisitLog | None = None
    ) -> tuple[TrackerState, list, list]:
        """Apply (lat, lon) pairs in order and return the new state, plus the signal and effect of each pair."""
        # Store each place as [visits, unit_vector, lat, lon] so that max() returns the most visited one.
        places = [
            [visits, _to_unit_vector(lat, lon), lat, lon]
            for lat, lon, visits in zip(*state)
        ]
        signals, effects = [], []
        visit_stats = self._standing(places)
        for lat, lon in coords:
            unit_vector = _to_unit_vector(lat, lon)
            nearby = [
                place
                for place in places
                if math.dist(place[1], unit_vector) <= self._chord
            ]
            if visit_log is not None:
                self._record(visit_log, places, nearby)
            if nearby:
                signals.append((*visit_stats, min(max(nearby)[0], self._min_visits)))
                effect = _ROUTINE if nearby[0][0] >= self._mature else _LESSON
                nearby[0][0] += 1
            else:
                signals.append((*visit_stats, 0))
                effect = self._admit(places, [1, unit_vector, lat, lon])
            if effect == _LESSON:
                visit_stats = self._standing(places)
            effects.append(effect)
        counts, _, lats, lons = (
            [place[field] for place in places] for field in range(4)
        )
        return (lats, lons, counts), signals, effects

    def _record(
        self, visit_log: VisitLog, places: list[list], nearby: list[list]
    ) -> None:
        """Log the next transaction's effect on the mature places, in a form valid for any list with this outline."""
        if not nearby:
            if len(places) >= self._capacity:
                visit_log.rank()
            return
        index = places.index(nearby[0])
        if nearby[0][0] >= self._mature:
            # The outline determines the order of all places except consecutive mature ones.
            mature_run = takewhile(
                lambda place: place[0] >= self._mature, places[index:]
            )
            visit_log.visit(
                tuple((place[2], place[3]) for place in mature_run if place in nearby)
            )
        elif nearby[0][0] + 1 == self._mature:
            visit_log.admit(
                (nearby[0][2], nearby[0][3]),
                sum(place[0] >= self._mature for place in places[:index]),
            )

    def _admit(self, places: list[list], new_place: list) -> int:
        if len(places) < self._capacity:
            places.append(new_place)
            return _LESSON
        evicted, *places[:] = sorted([*places, new_place], key=itemgetter(0))
        return _TURNED_AWAY if evicted is new_place else _LESSON

    def _standing(self, places: list[list]) -> tuple[int, int]:
        """Return the signal's ``frequent`` and ``top_visits`` values."""
        visits = [min(place[0], self._min_visits) for place in places]
        return visits.count(self._min_visits), max(visits, default=0)

    def _outline(self, state: TrackerState) -> list[tuple]:
        """Normalize the state by capping visit counts and sorting consecutive mature places; no signal is affected."""
        capped = [
            (min(visits, self._mature), lat, lon) for lat, lon, visits in zip(*state)
        ]
        runs = groupby(capped, key=lambda place: place[0] == self._mature)
        return [
            place
            for is_mature, run in runs
            for place in (sorted(run) if is_mature else run)
        ]

    def _covering(
        self, state: TrackerState, coords: np.ndarray, min_visits: int
    ) -> np.ndarray:
        """Return a mask of which places with at least ``min_visits`` are within the radius of each coordinate."""
        lat_rad = np.radians(coords[:, 0])
        lon_rad = np.radians(coords[:, 1])
        points = np.column_stack(
            [
                np.cos(lat_rad) * np.cos(lon_rad),
                np.cos(lat_rad) * np.sin(lon_rad),
                np.sin(lat_rad),
            ]
        )
        centres = [
            _to_unit_vector(lat, lon)
            for lat, lon, visits in zip(*state)
            if visits >= min_visits
        ]
        within_radius = [
            np.linalg.norm(points - centre, axis=1) <= self._chord for centre in centres
        ]
        return np.array(within_radius, dtype=bool).reshape(len(centres), len(coords)).T


class VisitCountTracker(PlaceTracker):
    """Place tracker whose final state has exact visit counts and ordering, even for a hot card.

    List order decides which overlapping place gets a visit, and visit counts decide the next sort order. Counts must
    therefore be propagated sequentially, but only by replaying each slice's ``VisitLog``, which omits short-lived places.
    """

    def summarize(
        self, estimated_state: TrackerState, lats: list[float], lons: list[float]
    ) -> dict:
        visit_log = VisitLog(self._mature)
        return {
            **super().summarize(estimated_state, lats, lons, visit_log),
            "ledger": visit_log.entries(),
        }

    def advance(self, state: TrackerState, summary: dict) -> tuple[TrackerState, bool]:
        estimated_state, is_exact = super().advance(state, summary)
        if not is_exact:
            return estimated_state, False
        mature_places = [
            ((lat, lon), visits)
            for lat, lon, visits in zip(*state)
            if visits >= self._mature
        ]
        replayed_places = (
            (*coords, visits)
            for coords, visits in replay_visit_log(summary["ledger"], mature_places)
        )
        places = [
            next(replayed_places) if place[2] >= self._mature else place
            for place in zip(*estimated_state)
        ]
        return tuple([place[field] for place in places] for field in range(3)), True


def create_place_tracker(
    thresholds: Thresholds, exact_visits: bool = False
) -> PlaceTracker:
    tracker_cls = VisitCountTracker if exact_visits else PlaceTracker
    return tracker_cls(
        thresholds.place_radius_km, thresholds.max_places, thresholds.min_visits
    )


def unusual_location_rule(thresholds: Thresholds) -> Rule:
    frequent_count = F.col("places.frequent")
    is_far = (frequent_count > 0) & (
        F.col("places.nearby_visits") < thresholds.min_visits
    )
    details = {
        "current_location": location(),
        "frequent_locations": frequent_count,
        "note": F.lit(LOCATION_ALARM_NOTE),
    }
    return Rule(UNUSUAL_LOCATION, is_far, details)


def _is_repeated_ranking(effects: np.ndarray) -> np.ndarray:
    """Flag rejections that directly follow another rejection, where the list is already sorted."""
    is_rejected = effects == _TURNED_AWAY
    return is_rejected & np.append(False, is_rejected)[:-1]


def _to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    lat_rad = math.radians(lat)
    lon_rad = math.radians(lon)
    cos_lat = math.cos(lat_rad)
    return cos_lat * math.cos(lon_rad), cos_lat * math.sin(lon_rad), math.sin(lat_rad)
