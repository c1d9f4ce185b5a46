"""Incrementally maintain each player's activity streaks from the player history change feed."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tankledger.functions.days import SECONDS_PER_DAY
from tankledger.operators.signed import compute_net_changes
from tankledger.schemas import INT, Table, long_columns
from tankledger.streaming.batches import apply_stateful_update
from tankledger.streaming.changes import (
    ChangeSubscription,
    apply_change,
    get_current_values,
)

MAX_GAP_SECONDS = 3 * SECONDS_PER_DAY

_STREAK_COLUMNS = ["player_id", "first_battle_time", "last_battle_time", "sightings"]
STREAK_CHANGES = Table(
    "streak_changes",
    long_columns([*_STREAK_COLUMNS, "batch"]) | {"sign": INT},
    _STREAK_COLUMNS[:2],
    partition="batch",
)


def _find_streaks(times: Iterable[int | None]) -> set[tuple[int, int, int]]:
    """Sessionize distinct positive timestamps into (start, end, count), splitting on gaps over `MAX_GAP_SECONDS`."""
    streaks = []
    for time in sorted({time for time in times if time and time > 0}):
        if streaks and time - streaks[-1][1] <= MAX_GAP_SECONDS:
            streaks[-1] = streaks[-1][0], time, streaks[-1][2] + 1
        else:
            streaks.append((time, time, 1))
    return set(streaks)


def _update_streaks(series: dict, changes: Iterator[dict]) -> Iterator[dict]:
    old_streaks = _find_streaks(get_current_values(series).values())
    for change in changes:
        apply_change(series, change, change.get("last_battle_time"))
    new_streaks = _find_streaks(get_current_values(series).values())
    for streak in old_streaks ^ new_streaks:
        yield dict(
            zip(_STREAK_COLUMNS, (change["player_id"], *streak)),
            sign=1 if streak in new_streaks else -1,
        )


def track_streaks(history: ChangeSubscription) -> DataFrame:
    """Apply pending player history changes and return the current streaks.

    The state stores each player's battle time for every day, since a late row may duplicate any of them or merge two
    streaks. Each batch writes only added and retracted streaks, as signed rows in `STREAK_CHANGES`.
    """
    store = history.stream.store

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace(
            STREAK_CHANGES, batch_df.withColumn("batch", lit(batch_id)), [batch_id]
        )

    battle_times = history.changes.select(
        "player_id", "collected_date", "last_battle_time", "sign", "change"
    )
    history.stream.run(
        apply_stateful_update(
            [battle_times], "player_id", _update_streaks, STREAK_CHANGES.schema
        ),
        process_batch,
    )
    history.caught_up()
    return compute_net_changes(store.read(STREAK_CHANGES).drop("batch")).drop("sign")
