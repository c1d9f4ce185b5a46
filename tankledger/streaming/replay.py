"""Compute history table changes from a player's state and incoming records.

A *slot* identifies one history row by entity key and day. Its snapshot is the last candidate that passes change
detection when all records are processed in fetch order. A late record can replace a slot's snapshot, or invalidate
a later day's snapshot by showing that nothing had changed.

For each of the player's series, the state stores the initial high-water mark and the fetch and battle times of accepted
candidates that can still affect the result. New records can only raise the high-water mark, so the rest are evicted.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

from tankledger.operators.changes import CLAN_COLUMNS

# Maximum fetch time difference, in either direction, for joining an account record to a clan lookup.
LOOKUP_WINDOW_SECONDS = 600


class SnapshotCandidate(NamedTuple):
    """A record's fetch `order`, day and battle time, plus its full `row` while that may still be needed."""

    order: list[int]
    day: int
    time: int | None
    row: dict | None

    def precedence(self) -> list[int]:
        """Return the ranking key for deduplication. Only two candidates per day can affect the result: the first with
        the maximum battle time and the last with a null battle time."""
        return (
            self.order
            if self.time is None
            else [self.time, *(-part for part in self.order)]
        )


def _upsert_candidate(candidates: dict, candidate: SnapshotCandidate) -> None:
    existing = candidates.get(key := (candidate.day, candidate.time is None))
    if existing is None or candidate.precedence() > existing.precedence():
        candidates[key] = candidate


def _filter_changed_candidates(
    candidates: Iterable[SnapshotCandidate],
    high_water_mark: int | None,
    keeps_untimed: bool,
) -> Iterator[SnapshotCandidate]:
    """Yield candidates that pass the change detection rules of `operators.changes`, applied in fetch order."""
    for candidate in sorted(candidates, key=itemgetter(0)):
        if high_water_mark is None or (
            keeps_untimed
            if candidate.time is None
            else candidate.time > high_water_mark
        ):
            high_water_mark = (
                high_water_mark if candidate.time is None else candidate.time
            )
            yield candidate


def _find_clan_in_window(lookups: list[list], candidate: SnapshotCandidate) -> dict:
    """Return clan columns from the latest lookup in the candidate's window, or nulls. `lookups` must be sorted."""
    end_index = bisect_right(
        lookups, candidate.order[0] + LOOKUP_WINDOW_SECONDS, key=itemgetter(0)
    )
    in_window = (
        end_index
        and lookups[end_index - 1][0] >= candidate.order[0] - LOOKUP_WINDOW_SECONDS
    )
    return dict(
        zip(
            CLAN_COLUMNS,
            lookups[end_index - 1][2:] if in_window else [None] * len(CLAN_COLUMNS),
        )
    )


def _select_daily_snapshots(
    candidates: Iterable[SnapshotCandidate], lookups: list[list]
) -> dict[int, tuple[SnapshotCandidate, dict]]:
    return {
        candidate.day: (candidate, _find_clan_in_window(lookups, candidate))
        for candidate in candidates
    }


def revise_slots(
    keeps_untimed: bool, player: dict, rows: Iterator[dict]
) -> Iterator[dict]:
    """Update the `player` state from `rows` and yield each changed slot with its `action`.

    Each input row's `kind` is `opening`, `forget`, `lookup` or `answer`. Three actions include the full row: `add`
    inserts into an empty slot, `displace` overwrites any row that predates the job, and `replace` overwrites a
    previously selected snapshot. `relabel` updates only the clan columns. `restore` retracts a snapshot and reinstates
    the original row, if any.
    """
    candidates_by_tank = defaultdict(dict)
    initial_states = {}
    new_lookups = []
    for row in rows:
        if (kind := row.pop("kind")) == "answer":
            fetch_order = [
                row["fetched_at"],
                row["response_id"],
                row.get("position", 0),
            ]
            candidate = SnapshotCandidate(
                fetch_order, row["collected_date"], row.get("last_battle_time"), row
            )
            _upsert_candidate(candidates_by_tank[row.get("tank_id")], candidate)
        elif kind == "lookup":
            new_lookups.append(
                [row["fetched_at"], row["response_id"], *map(row.get, CLAN_COLUMNS)]
            )
        elif kind == "opening":
            initial_states[str(row.get("tank_id"))] = {
                "known": row.get("known_time"),
                "stored_until": row["newest_date"],
            }
        else:
            player.clear()
    for series_key, initial_state in initial_states.items():
        player.setdefault(series_key, initial_state)
    old_lookups = lookups = player.get("lookups", [])
    if new_lookups:
        lookups_by_fetch_order = {
            tuple(lookup[:2]): lookup for lookup in new_lookups + old_lookups
        }
        player["lookups"] = lookups = [
            lookup for _, lookup in sorted(lookups_by_fetch_order.items())
        ]
        candidates_by_tank.setdefault(None, {})

    for tank_id, candidates in candidates_by_tank.items():
        series_state = player.setdefault(str(tank_id), {"known": None})
        previous_candidates = [
            SnapshotCandidate(*fields) for fields in series_state.get("saved", ())
        ]
        for candidate in previous_candidates:
            _upsert_candidate(candidates, candidate)
        accepted_candidates = list(
            _filter_changed_candidates(
                candidates.values(), series_state["known"], keeps_untimed
            )
        )
        # Only candidates with a null battle time can be reselected later, so only their full rows are kept in state.
        series_state["saved"] = [
            candidate if candidate.time is None else candidate._replace(row=None)
            for candidate in accepted_candidates
        ]
        before = _select_daily_snapshots(previous_candidates, old_lookups)
        after = _select_daily_snapshots(accepted_candidates, lookups)
        for day in before.keys() | after.keys():
            row_key = {
                "player_id": row["player_id"],
                "tank_id": tank_id,
                "collected_date": day,
            }
            (old, old_clan), (new, new_clan) = before.get(day, (None, None)), after.get(
                day, (None, None)
            )
            if new is None:
                yield row_key | {"action": "restore"}
            elif old is None:
                yield new.row | new_clan | {
                    "action": (
                        "displace"
                        if day <= series_state.get("stored_until", day - 1)
                        else "add"
                    )
                }
            elif new.order != old.order:
                yield new.row | new_clan | {"action": "replace"}
            elif new_clan != old_clan:
                yield row_key | new_clan | {"action": "relabel"}
