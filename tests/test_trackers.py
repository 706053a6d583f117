"""Test the invariants that let trackers process a card's history in slices."""

import random
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.detection.amounts import BaselineTracker
from swipewatch.detection.bursts import BurstTracker
from swipewatch.detection.custom import TinyChargeTracker
from swipewatch.detection.places import PlaceTracker, VisitCountTracker
from swipewatch.detection.travel import PreviousTransactionTracker
from swipewatch.operators.expiry import ExpiringTracker
from swipewatch.operators.trackers import TrackerSet
from swipewatch.streaming.hygiene import MaxEventTimeTracker

ROW_STRATEGY = st.fixed_dictionaries(
    {
        "ts": st.integers(0, 25).map(lambda seconds: seconds * 1_000_000),
        "amount": st.sampled_from([0.1, 2.0, 3.5, 120.0, -7.0]),
        "lat": st.just(0.0),
        "lon": st.sampled_from([0.0, 0.3, 0.6, 0.9, 1.2, 10.0, 20.0, 30.0, 40.0]),
    }
)
ROWS_STRATEGY = st.lists(ROW_STRATEGY, min_size=1, max_size=40)
PLACE_PARAM_STRATEGIES = st.just(50), st.integers(1, 5), st.integers(1, 4)
TRACKER_STRATEGY = st.one_of(
    st.builds(BurstTracker, st.sampled_from([0, 3, 10]), st.integers(1, 6)),
    st.builds(VisitCountTracker, *PLACE_PARAM_STRATEGIES),
    st.sampled_from(
        [
            BaselineTracker(5),
            PreviousTransactionTracker(),
            MaxEventTimeTracker(),
            TinyChargeTracker(3, 5, timedelta(seconds=9)),
        ]
    ),
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def columns(tracker, rows):
    return [[row[name] for row in rows] for name in tracker.inputs]


def scan(tracker, rows, state=None):
    return tracker.scan(
        tracker.empty if state is None else state, *columns(tracker, rows)
    )


@HYPOTHESIS_SETTINGS
@given(TRACKER_STRATEGY, ROWS_STRATEGY, ROWS_STRATEGY)
def test_splitting_input_preserves_outputs_and_state(tracker, earlier_rows, later_rows):
    state, first_outputs = scan(tracker, earlier_rows)
    state, second_outputs = scan(tracker, later_rows, state)
    assert (state, first_outputs + second_outputs) == scan(
        tracker, earlier_rows + later_rows
    )


@HYPOTHESIS_SETTINGS
@given(TRACKER_STRATEGY, ROWS_STRATEGY, ROWS_STRATEGY)
def test_summary_from_correct_state_advances_to_exact_state(
    tracker, earlier_rows, rows
):
    state = scan(tracker, earlier_rows)[0]
    summary = tracker.summarize(state, *columns(tracker, rows))
    assert tracker.advance(state, summary) == (scan(tracker, rows, state)[0], True)


@HYPOTHESIS_SETTINGS
@given(TRACKER_STRATEGY, ROWS_STRATEGY, ROWS_STRATEGY, ROWS_STRATEGY)
def test_summary_from_stale_state_never_reports_wrong_state_as_exact(
    tracker, old_rows, recent_rows, rows
):
    stale_state = scan(tracker, old_rows * 3)[0]
    state = scan(tracker, recent_rows, stale_state)[0]
    next_state, is_exact = tracker.advance(
        state, tracker.summarize(stale_state, *columns(tracker, rows))
    )
    assert not is_exact or next_state == scan(tracker, rows, state)[0]


@HYPOTHESIS_SETTINGS
@given(
    st.builds(PlaceTracker, *PLACE_PARAM_STRATEGIES),
    ROWS_STRATEGY,
    ROWS_STRATEGY,
    ROWS_STRATEGY,
    ROWS_STRATEGY,
)
def test_place_state_without_visit_counts_preserves_outputs(
    tracker, old_rows, recent_rows, rows, later_rows
):
    stale_state = scan(tracker, old_rows * 3)[0]
    state = scan(tracker, recent_rows, stale_state)[0]
    next_state, is_exact = tracker.advance(
        state, tracker.summarize(stale_state, *columns(tracker, rows))
    )
    assert (
        not is_exact
        or scan(tracker, later_rows, next_state)[1]
        == scan(tracker, rows + later_rows, state)[1][len(rows) :]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.integers(3, 6),
    st.permutations([0.0, 0.6, 1.2, 10.0]),
    st.lists(st.integers(3, 6), min_size=4),
    ROWS_STRATEGY,
)
def test_summary_is_exact_for_any_counts_and_order_of_frequent_places(
    capacity, lons, visits, rows
):
    tracker = VisitCountTracker(50, capacity, 3)
    size = min(capacity, 4)
    speculative_state = ([0.0] * size, sorted(lons[:size]), [3] * size)
    state = ([0.0] * size, lons[:size], visits[:size])
    summary = tracker.summarize(speculative_state, *columns(tracker, rows))
    assert tracker.advance(state, summary) == (scan(tracker, rows, state)[0], True)


def test_summary_size_stays_bounded_for_card_with_many_locations():
    rng = random.Random(1)
    tracker = VisitCountTracker(0.001, 10, 3)
    rows = [
        {"lat": 0.0, "lon": rng.choice([0.0, 10.0, 20.0, rng.uniform(30, 170)])}
        for _ in range(20_000)
    ]
    summary = tracker.summarize(tracker.empty, *columns(tracker, rows))
    assert sum(1 + len(entry["visits"]) for entry in summary["ledger"]) < 30
    assert tracker.advance(tracker.empty, summary) == (scan(tracker, rows)[0], True)


@HYPOTHESIS_SETTINGS
@given(
    TRACKER_STRATEGY,
    st.sampled_from([0, 10_000_000, 22_000_000]),
    ROWS_STRATEGY,
    ROWS_STRATEGY,
    ROWS_STRATEGY,
)
def test_expiring_tracker_resets_state_after_idle_timeout(
    inner, timeout_micros, unrelated_rows, earlier_rows, rows
):
    inner_state = inner.empty
    expected_outputs = []
    last_ts = earlier_rows[0]["ts"]
    for row in earlier_rows + rows:
        inner_state, outputs = scan(
            inner,
            [row],
            inner.empty if row["ts"] - last_ts > timeout_micros else inner_state,
        )
        expected_outputs = expected_outputs + outputs
        last_ts = row["ts"]
    tracker = ExpiringTracker(inner, "ts", timeout_micros)
    expected_state = (*inner_state, last_ts)
    state = scan(tracker, earlier_rows)[0]
    assert scan(tracker, rows, state) == (
        expected_state,
        expected_outputs[len(earlier_rows) :],
    )
    assert tracker.advance(
        state, tracker.summarize(state, *columns(tracker, rows))
    ) == (expected_state, True)
    next_state, is_exact = tracker.advance(
        state,
        tracker.summarize(scan(tracker, unrelated_rows)[0], *columns(tracker, rows)),
    )
    assert not is_exact or next_state == expected_state


def test_state_parsing_handles_missing_fields_and_non_finite_values():
    trackers = TrackerSet(
        {"baseline": BaselineTracker(5), "previous": PreviousTransactionTracker()}
    )
    assert trackers.parse_memory(None) == trackers.empty
    assert trackers.parse_memory('{"previous":{"lat":1.5}}') == (
        ([],),
        (None, 1.5, None),
    )
    state = trackers.parse_memory(
        '{"baseline":{"amounts":[2.0,"-Infinity"]},"previous":{"micros":3,"lon":"NaN"}}'
    )
    assert repr(state) == "(([2.0, -inf],), (3, None, nan))"
