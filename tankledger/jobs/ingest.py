"""Ingest one day's landed responses into the stored tables and deduplicate the history tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tankledger.functions.days import day_partition_filter
from tankledger.jobs.counts import StepCounts
from tankledger.jobs.errors import log_response_errors
from tankledger.jobs.run import Run
from tankledger.jobs.settled import Settled, read_history_for_change_detection
from tankledger.operators.changes import build_incoming_players, build_incoming_tanks
from tankledger.operators.crawl import find_missing_run_days
from tankledger.operators.joins import (
    plan_broadcast_groups,
    broadcast_if_small,
    narrowed,
    union_all,
)
from tankledger.operators.membership import reconcile_members, get_refreshed_clans
from tankledger.operators.snapshots import collect_battle_times, repeated_snapshots
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    PLAYER_KEY,
    PLAYERS,
    RUN_DAYS,
    TANK_HISTORY,
    Table,
)
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics
from tankledger.sources.tables import empty_table
from tankledger.sources.warehouse import Warehouse

_CHANGED_AND_NOT = ("count_if(changed)", "count_if(NOT changed)")


def register_days(warehouse: Warehouse, days: DataFrame) -> StepCounts:
    """Append the `date_int` values that are missing from the run calendar."""
    (missing, count), _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_with_metrics(
            find_missing_run_days(warehouse.read(RUN_DAYS), days, warehouse.zone),
            "count(*)",
        ),
        lambda: warehouse.load(RUN_DAYS),
    )
    if count:
        warehouse.append(RUN_DAYS, missing)
    return StepCounts(saved=count)


def register_day(run: Run) -> StepCounts:
    """Add the run day to the run calendar if it is missing."""
    day_df = run.warehouse.spark.range(run.as_of, run.as_of + 1, numPartitions=1).toDF(
        "date_int"
    )
    return register_days(run.warehouse, day_df)


def _parse_and_evaluate(
    run: Run, table: Table, endpoints: list[str], evaluate: Callable[[], tuple]
) -> tuple[tuple, int]:
    """Parse the endpoints' responses, then run `evaluate` concurrently with error logging and the table load.

    Returns the result of `evaluate` and the error count.
    """

    def evaluate_and_log_errors() -> list:
        run.answers.keep(*endpoints)
        return run_concurrently(
            run.warehouse.spark,
            evaluate,
            lambda: log_response_errors(run.warehouse, run.answers, *endpoints),
        )

    return run_concurrently(
        run.warehouse.spark, evaluate_and_log_errors, lambda: run.warehouse.load(table)
    )[0]


def update_clans(run: Run) -> StepCounts:
    """Upsert clans from the day's clan responses."""
    (refreshed, saved), failed = _parse_and_evaluate(
        run,
        CLANS,
        [CLAN_INFO],
        lambda: checkpoint_with_metrics(get_refreshed_clans(run.answers), "count(*)"),
    )
    run.warehouse.splice(
        CLANS, broadcast_if_small(refreshed.select(CLANS.key), saved), refreshed
    )
    return StepCounts(saved=saved, failed=failed)


def reconcile_clan_members(run: Run) -> StepCounts:
    """Reconcile clan membership with the day's rosters."""
    members = reconcile_members(
        run.warehouse.read(CLAN_MEMBERS), checkpoint(get_refreshed_clans(run.answers))
    )
    members, *counts = checkpoint_with_metrics(members, *_CHANGED_AND_NOT)
    run.warehouse.replace(CLAN_MEMBERS, members)
    return StepCounts(*counts)


def _filter_changed_rows(incoming: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the changed rows and the changed and unchanged counts. Most rows are unchanged and are only counted."""
    return checkpoint_with_metrics(incoming, *_CHANGED_AND_NOT, only="changed")


def _store_changed(run: Run, table: Table, changed: DataFrame, count: int) -> None:
    upsert_keys = broadcast_if_small(changed.select(table.key), count)
    run.warehouse.splice(table, upsert_keys, changed, table.partition and [run.as_of])


def _detect_player_changes(run: Run) -> tuple[DataFrame, int, int]:
    """Return the day's changed account rows and the changed and unchanged counts."""
    entry_count = run.answers.keep(ACCOUNT_INFO, CLAN_LOOKUP)
    history = read_history_for_change_detection(run.warehouse, PLAYERS, run.as_of)
    history = narrowed(history, run.answers.players().select(PLAYER_KEY), entry_count)
    return _filter_changed_rows(build_incoming_players(run.answers, history))


def apply_player_membership(run: Run) -> None:
    """Override roster membership with each active player's clan lookup, even if the lookup is empty."""
    incoming, saved, _ = _detect_player_changes(run)
    _store_changed(run, CLAN_MEMBERS, incoming, saved)


def update_players(run: Run, with_membership: bool = True) -> StepCounts:
    """Upsert the day's snapshot and clan membership for each player who has played since their last snapshot."""
    changes, failed = _parse_and_evaluate(
        run, PLAYERS, [ACCOUNT_INFO, CLAN_LOOKUP], lambda: _detect_player_changes(run)
    )
    incoming, saved, unchanged = changes
    # Write membership first: once the snapshots are stored, a retry sees these players as unchanged.
    if with_membership:
        _store_changed(run, CLAN_MEMBERS, incoming, saved)
    _store_changed(run, PLAYERS, incoming, saved)
    return StepCounts(saved, unchanged, failed)


def update_player_tanks(run: Run, *extra_history: DataFrame) -> StepCounts:
    """Store the changed tanks of the day's active players, skipping players who already have a row for the day.

    Responses are compared with the stored history plus any former history rows passed in `extra_history`.
    """
    active_players = run.warehouse.read(PLAYERS, [run.as_of])
    history = union_all(
        [
            read_history_for_change_detection(run.warehouse, TANK_HISTORY, run.as_of),
            *extra_history,
        ]
    )
    (incoming, saved, unchanged), failed = _parse_and_evaluate(
        run,
        TANK_HISTORY,
        [TANK_STATS],
        lambda: _filter_changed_rows(
            build_incoming_tanks(run.answers, active_players, history)
        ),
    )
    _store_changed(run, TANK_HISTORY, incoming, saved)
    return StepCounts(saved, unchanged, failed)


def _find_new_duplicates(warehouse: Warehouse, table: Table) -> DataFrame:
    """Find duplicate snapshots. Only keys in partitions written since the last deduplication need to be checked."""
    if (clean_fingerprints := warehouse.note(f"clean_{table.name}")) is None:
        return repeated_snapshots(warehouse.read(table), table.ids)
    modified_days = [
        int(day)
        for day, digest in warehouse.fingerprints(table).items()
        if clean_fingerprints.get(day) != digest
    ]
    if not modified_days:
        return repeated_snapshots(empty_table(warehouse.spark, table), table.ids)
    keys = warehouse.read(table, modified_days).select(table.ids)
    filter_by_keys = partial(narrowed, keys=keys, key_count=keys.count())
    if settled := Settled.of(warehouse, table, min(modified_days)):
        earlier_battle_times = collect_battle_times(
            filter_by_keys(settled.summary()), table.ids
        )
        return repeated_snapshots(
            filter_by_keys(settled.recent()), table.ids, earlier_battle_times
        )
    return repeated_snapshots(filter_by_keys(warehouse.read(table)), table.ids)


def _delete_by_keys(warehouse: Warehouse, table: Table, keys: DataFrame) -> None:
    """Delete the rows matching `keys` by rewriting the affected day partitions.

    The remaining rows are already partitioned by day. To avoid shuffling them, the keys are broadcast in batches of as
    many days as fit the broadcast limit. Only a day whose keys alone exceed the limit falls back to a shuffle join.
    """
    key_counts = dict(keys.dropna().groupBy(table.partition).count().collect())
    groups = plan_broadcast_groups(key_counts)
    for days in groups:
        delete_keys = broadcast(
            keys.filter(day_partition_filter(table.partition, days))
        )
        warehouse.splice(table, delete_keys, partitions=days, balanced=False)
    if oversized_days := sorted(set(key_counts).difference(*groups)):
        warehouse.splice(
            table,
            keys.filter(day_partition_filter(table.partition, oversized_days)),
            partitions=oversized_days,
        )


def clean_history(
    warehouse: Warehouse,
    table: Table,
    on_duplicates: Callable[[DataFrame], None] | None = None,
) -> StepCounts:
    """Delete snapshots that duplicate an earlier snapshot's battle time.

    Duplicates are detected from the key and battle time columns alone, and passed to `on_duplicates` before deletion.
    Only partitions containing a duplicate are rewritten.
    """
    duplicates, removed = checkpoint_with_metrics(
        _find_new_duplicates(warehouse, table), "count(*)"
    )
    if removed and on_duplicates:
        on_duplicates(duplicates)
    if not warehouse.owns(table):
        warehouse.splice(
            table, broadcast_if_small(duplicates.select(table.key), removed)
        )
    elif removed:
        with warehouse.taking_out(table, keys := duplicates.select(table.key), removed):
            _delete_by_keys(warehouse, table, keys)
    warehouse.write_note(f"clean_{table.name}", warehouse.fingerprints(table))
    return StepCounts(removed=removed)
