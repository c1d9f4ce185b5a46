"""Snapshot the state at the start of the latest cycle so that its day can be reprocessed with late responses.

A cycle fully overwrites the two clan tables, but in the history tables it only writes its own day and deletes
duplicates. The snapshot is therefore about the size of one day's changes, and each cycle overwrites the previous one.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tankledger.jobs.run import Run
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    HISTORIES,
    TANK_HISTORY,
    Table,
    daily_aggregates,
    long_columns,
)
from tankledger.sources.tables import empty_table
from tankledger.sources.warehouse import Warehouse

OPENING_SNAPSHOT = "opening"
CHANGED_TABLES = [CLANS, CLAN_MEMBERS, *HISTORIES]
# Earlier days' tank rows deleted as duplicates. One may have been its player-tank pair's latest at the start of the day.
REMOVED_DUPLICATES = Table(
    "cleaned_away",
    long_columns([*TANK_HISTORY.key, "last_battle_time"]),
    TANK_HISTORY.key,
)


def as_copy(table: Table) -> Table:
    """Return the unpartitioned table definition used to store a copy of the table's rows."""
    return replace(table, partition=None)


def read_affected_rows(run: Run, table: Table) -> DataFrame:
    """Read the rows of the table that the day's responses can affect."""
    if table in HISTORIES:
        days = (
            [day for day in run.warehouse.days(table) if day >= run.as_of]
            if run.warehouse.owns(table)
            else None
        )
        return run.warehouse.read(table, days).filter(f"collected_date >= {run.as_of}")
    return run.warehouse.read(table, table.partition and [run.as_of])


def copy_affected_rows(run: Run, tables: Iterable[Table], store: Warehouse) -> None:
    """Copy each table's affected rows to `store`, overwriting any previous copy."""
    copies = {as_copy(table): read_affected_rows(run, table) for table in tables}
    run_concurrently(
        store.spark,
        *[partial(store.replace, table, df) for table, df in copies.items()],
    )


def keep_opening_state(run: Run) -> None:
    """Snapshot the rows that the day's cycle is about to change."""
    store = run.warehouse.annex(OPENING_SNAPSHOT)
    run.warehouse.write_note(OPENING_SNAPSHOT, None)
    copy_affected_rows(run, CHANGED_TABLES, store)
    if store.has(REMOVED_DUPLICATES):
        store.replace(REMOVED_DUPLICATES, empty_table(store.spark, REMOVED_DUPLICATES))
    run.warehouse.write_note(
        OPENING_SNAPSHOT, {"as_of": run.as_of, "period_days": list(run.period_days)}
    )


def restore_opening_state(run: Run) -> None:
    """Roll back the changes made by the day's responses and clear the day's aggregates."""
    warehouse = run.warehouse
    store = run.warehouse.annex(OPENING_SNAPSHOT)

    def restore(table: Table) -> None:
        later_days = (
            [day for day in warehouse.days(table) if day > run.as_of]
            if table in HISTORIES
            else []
        )
        warehouse.replace(
            table,
            store.read(as_copy(table)),
            table.partition and [run.as_of, *later_days],
        )

    tables = [*CHANGED_TABLES, *daily_aggregates(set(run.period_days))]
    run_concurrently(warehouse.spark, *[partial(restore, table) for table in tables])
