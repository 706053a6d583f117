"""Log of changes to a card's mature places that can be replayed on any initial visit counts.

There are three operations: visiting a place, inserting a place, and ranking (a stable sort by visit count). An
ambiguous visit, one within the radius of several places, goes to the first in list order. Without ambiguous visits,
consecutive sorts can be compacted into one, with ties broken by the most recent difference in visits. Sorts therefore
grow the log only when there are ambiguous visits between them, regardless of how many locations a card visits.
"""

from collections import Counter

Coordinates = tuple[float, float]


class VisitLog:
    """Records entries of ``visits``, each followed by a sort (``ties``) or an insertion (``newcomer``)."""

    def __init__(self, initial_visits: int):
        self._first_visits = initial_visits
        self._entries: list[dict] = []
        self._visits: Counter[tuple[Coordinates, ...]] = Counter()

    def visit(self, candidates: tuple[Coordinates, ...]) -> None:
        self._visits[candidates] += 1

    def admit(self, coords: Coordinates, position: int) -> None:
        self._entries.append(
            {
                "visits": self._take_visits(),
                "newcomer": (position, coords, self._first_visits),
            }
        )

    def rank(self) -> None:
        visits = self._take_visits()
        last_entry = self._entries[-1] if self._entries else {}
        if "ties" not in last_entry or any(
            len(candidates) > 1 for candidates in visits
        ):
            self._entries.append({"visits": visits, "ties": {}})
        elif visits:
            # If two places are now tied, the one with more new visits had fewer before and therefore sorted first.
            all_coords = last_entry["ties"].keys() | {coords for (coords,) in visits}
            sort_keys = {
                coords: (-visits[(coords,)], last_entry["ties"].get(coords, 0))
                for coords in all_coords
            }
            descending_keys = sorted({(0, 0), *sort_keys.values()}, reverse=True)
            last_entry["ties"] = {
                coords: -descending_keys.index(key) for coords, key in sort_keys.items()
            }
            last_entry["visits"].update(visits)

    def entries(self) -> list[dict]:
        return [*self._entries, {"visits": self._visits}]

    def _take_visits(self) -> Counter:
        visits, self._visits = self._visits, Counter()
        return visits


def replay_visit_log(
    entries: list[dict], initial_places: list[tuple[Coordinates, int]]
) -> list[list]:
    """Apply the log entries and return the mature places in order, with their visit counts."""
    places = [list(place) for place in initial_places]
    for entry in entries:
        for candidates, count in entry["visits"].items():
            next(place for place in places if place[0] in candidates)[1] += count
        if "ties" in entry:
            places.sort(
                key=lambda place, tiebreakers=entry["ties"]: (
                    place[1],
                    tiebreakers.get(place[0], 0),
                )
            )
        if "newcomer" in entry:
            position, *new_place = entry["newcomer"]
            places.insert(position, new_place)
    return places
