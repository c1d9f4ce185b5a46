"""Run the daily cycle (ingest, deduplicate, aggregate) and reprocess a day when responses arrive late."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tankledger.jobs import aggregates, ingest, opening
from tankledger.jobs.counts import StepCounts
from tankledger.jobs.opening import CHANGED_TABLES, REMOVED_DUPLICATES, OPENING_SNAPSHOT
from tankledger.jobs.run import Run
from tankledger.jobs.settled import settle
from tankledger.operators.joins import union_all
from tankledger.operators.quality import diff_rows
from tankledger.operators.snapshots import collect_distinct_days
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    HISTORIES,
    LONG,
    PERIOD_DAYS,
    PLAYERS,
    RESPONSES,
    RUN_DAYS,
    STRING,
    TANK_HISTORY,
    Table,
    daily_aggregates,
    long_columns,
)
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tankledger.sources.tables import literal_row
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINISHED_STEPS = Table(
    "refresh_steps",
    {
        "run_day": LONG,
        "step": STRING,
        **long_columns(field.name for field in fields(StepCounts)),
    },
    key=["run_day", "step"],
    partition="run_day",
)
CHANGE_COLUMNS = ["table_name", "key_value", "change_type", "changed_columns"]
LATE_CHANGES = Table(
    "late_changes",
    long_columns(["correction", "run_day"]) | dict.fromkeys(CHANGE_COLUMNS, STRING),
    key=["correction", "table_name", "key_value"],
    partition="correction",
)
CORRECTION = "correction"


def cycle_tables(period_days: Sequence[int]) -> list[Table]:
    """List the tables written by a cycle with these periods, excluding the error log and bookkeeping tables."""
    return [RUN_DAYS, *CHANGED_TABLES, *daily_aggregates(sorted(set(period_days)))]


def _open_day(run: Run) -> StepCounts:
    """Concurrently register the day, snapshot its opening state, parse the responses and load the history tables."""
    counts, *_ = run_concurrently(
        run.warehouse.spark,
        partial(ingest.register_day, run),
        partial(opening.keep_opening_state, run),
        partial(run.answers.keep, CLAN_INFO, ACCOUNT_INFO, CLAN_LOOKUP, TANK_STATS),
        *[partial(run.warehouse.load, table) for table in HISTORIES],
    )
    return counts


def _update_player_tanks(run: Run) -> StepCounts:
    removed_duplicates = run.warehouse.annex(OPENING_SNAPSHOT).read(REMOVED_DUPLICATES)
    return ingest.update_player_tanks(
        run, removed_duplicates.filter(f"collected_date < {run.as_of}")
    )


def _clean_tank_history(run: Run) -> StepCounts:
    return ingest.clean_history(
        run.warehouse,
        TANK_HISTORY,
        partial(run.warehouse.annex(OPENING_SNAPSHOT).append, REMOVED_DUPLICATES),
    )


def _summarize_histories(run: Run) -> StepCounts:
    run_concurrently(
        run.warehouse.spark,
        *[
            partial(settle, run.warehouse, table, run.periods[-1])
            for table in HISTORIES
        ],
    )
    return StepCounts()


# Order matters: each step reads the output of the previous steps.
STEPS: dict[str, Callable[[Run], StepCounts]] = {
    "register_day": _open_day,
    "update_clans": ingest.update_clans,
    "reconcile_clan_members": ingest.reconcile_clan_members,
    "update_players": ingest.update_players,
    "update_player_tanks": _update_player_tanks,
    "clean_player_history": lambda run: ingest.clean_history(run.warehouse, PLAYERS),
    "clean_tank_history": _clean_tank_history,
    "settle_histories": _summarize_histories,
    "tank_lifetime_and_period_stats": aggregates.store_tank_stats,
    "player_period_stats": aggregates.store_player_period_stats,
}


def run_cycle(run: Run) -> dict[str, StepCounts]:
    """Run the `STEPS` not yet recorded as finished and return their counts."""
    finished = {
        row.step for row in run.warehouse.read(FINISHED_STEPS, [run.as_of]).collect()
    }
    step_counts = {}
    for name, step in STEPS.items():
        if name in finished:
            log.info("%s %s: already done", run.day, name)
            continue
        step_counts[name] = step(run)
        record = literal_row(
            run.warehouse.spark,
            FINISHED_STEPS,
            run_day=run.as_of,
            step=name,
            **asdict(step_counts[name]),
        )
        run.warehouse.append(FINISHED_STEPS, record)
        log.info("%s %s: %s", run.day, name, step_counts[name])
    return step_counts


def require_no_open_correction(warehouse: Warehouse) -> None:
    """Raise `RuntimeError` if an interrupted correction has left the tables partially updated."""
    if (state := warehouse.note(CORRECTION)) and state["stage"] != "done":
        raise RuntimeError(
            f"A correction of {warehouse.root} was stopped; run it again first."
        )


def refresh_day(
    warehouse: Warehouse, run_day: date, period_days: Sequence[int] = PERIOD_DAYS
) -> dict[str, StepCounts]:
    """Run the day's unfinished steps in order, and return their counts. The first failure stops the cycle.

    Completed steps are recorded in `FINISHED_STEPS`, and a restart resumes at the first unfinished step. Each step is
    idempotent, but rerunning from an earlier step requires `correct_day`. In a versioned warehouse, all steps are
    committed atomically.
    """
    require_no_open_correction(warehouse)
    with warehouse.transaction(f"run {run_day}"):
        return run_cycle(Run(warehouse, run_day, period_days))


def refresh_days(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> None:
    """Run the cycle for each day of the range in order, including days without responses. Finished days are skipped."""
    if last_day < first_day:
        raise ValueError(
            f"The last run day {last_day} lies before the first, {first_day}."
        )
    for offset in range((last_day - first_day).days + 1):
        refresh_day(warehouse, first_day + timedelta(days=offset), period_days)


def _append_new_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    days = collect_distinct_days(
        responses.selectExpr(f"{RESPONSES.filed_by} AS day"), "day"
    )
    warehouse.append(
        RESPONSES,
        responses.join(warehouse.read(RESPONSES, days), RESPONSES.key, "left_anti"),
    )


def correct_day(
    warehouse: Warehouse, run_day: date, late_responses: DataFrame | None = None
) -> DataFrame:
    """Reprocess the latest cycle with all responses landed so far, plus `late_responses`.

    The day is rolled back and rerun because a late response can also invalidate a saved row. Every changed row is
    recorded in `LATE_CHANGES` under the correction number and returned. An interrupted correction resumes and still
    diffs against the pre-correction tables. In a versioned warehouse, readers never see the intermediate rolled-back
    state.
    """
    with warehouse.transaction(f"correct {run_day}"):
        return _reprocess_day(warehouse, run_day, late_responses)


def _reprocess_day(
    warehouse: Warehouse, run_day: date, late_responses: DataFrame | None
) -> DataFrame:
    snapshot_metadata = warehouse.note(OPENING_SNAPSHOT)
    if (
        not snapshot_metadata
        or snapshot_metadata["as_of"] != Run(warehouse, run_day).as_of
    ):
        raise ValueError(
            f"Only the day of the latest cycle can be corrected, and that is not {run_day}."
        )
    if late_responses is not None:
        _append_new_responses(warehouse, late_responses)
    run = Run(warehouse, run_day, snapshot_metadata["period_days"])
    baseline = warehouse.annex(CORRECTION)
    tables = [*CHANGED_TABLES, *daily_aggregates(set(run.period_days))]
    state = warehouse.note(CORRECTION) or {"number": 0, "stage": "done"}
    correction_id = state["number"] + (state["stage"] == "done")
    if state["stage"] == "done":
        opening.copy_affected_rows(run, tables, baseline)
        warehouse.write_note(
            CORRECTION, {"number": correction_id, "stage": "restoring"}
        )
    if state["stage"] != "redoing":
        opening.restore_opening_state(run)
        first_step = warehouse.read(FINISHED_STEPS, [run.as_of]).filter(
            "step = 'register_day'"
        )
        warehouse.replace(FINISHED_STEPS, first_step, [run.as_of])
        warehouse.write_note(CORRECTION, {"number": correction_id, "stage": "redoing"})
    run_cycle(run)

    def diff_table(table: Table) -> DataFrame:
        changed = diff_rows(
            baseline.read(opening.as_copy(table)),
            opening.read_affected_rows(run, table),
            table.key,
        )
        return changed.selectExpr(
            f"{correction_id}L correction",
            f"{run.as_of}L run_day",
            f"'{table.name}' table_name",
            "*",
        )

    warehouse.replace(LATE_CHANGES, union_all(map(diff_table, tables)), [correction_id])
    warehouse.write_note(CORRECTION, {"number": correction_id, "stage": "done"})
    return warehouse.read(LATE_CHANGES, [correction_id]).select(CHANGE_COLUMNS)
