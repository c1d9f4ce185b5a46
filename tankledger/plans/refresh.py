"""Entry points for the daily refresh pipeline and its individual steps."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tankledger.functions.days import local_day_start, midnight_epoch
from tankledger.jobs import errors, importing, ingest, refresh, upkeep
from tankledger.jobs.run import Run
from tankledger.operators.membership import roster_as_json
from tankledger.operators.quality import compute_control_totals, table_row_counts
from tankledger.plans.defaults import LAST_RUN_DAY, REPORT_DAYS, RUN_DAY, TIME_ZONE
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    ERROR_LOG,
    PERIOD_DAYS,
    PLAYERS,
    RESPONSES,
    RUN_DAYS,
    TANK_HISTORY,
    Table,
    tank_period_table,
)
from tankledger.sources.tables import read_table
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
    time_zone: str = "UTC",
    start_empty: Sequence[str] = (),
    one_line_rows: bool = False,
    local_days: bool = False,
    keep_versions: bool = False,
) -> DataFrame:
    """Initialize a warehouse from a dump of the input tables and any aggregate tables, and return their row counts.

    The dump's day boundaries are in `time_zone`. They are converted to UTC midnight on the same dates unless
    `local_days` is set. A required table missing from the dump raises an error unless it is listed in `start_empty`,
    in which case a later import can populate it. Non-empty tables are skipped. Set `one_line_rows` only if no CSV
    value contains a line break; this allows large files with string columns to be read in parallel too. With
    `keep_versions`, every job on the new warehouse publishes its tables together as one version.
    """
    warehouse = Warehouse(spark, out_dir)
    if keep_versions:
        warehouse.keep_versions()
    dump = importing.Dump(spark, data_dir, file_format, time_zone, one_line_rows)
    tables = importing.import_dump(dump, warehouse, start_empty, local_days)
    return table_row_counts({table.name: warehouse.read(table) for table in tables})


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    start_over: bool = False,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Run or resume the pipeline for one day, and return each output table's row count and control total.

    `run_day` is interpreted in the warehouse's time zone. A completed day is skipped unless it is the latest one and
    `start_over` is set, which is equivalent to `absorb_late_responses`.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    if start_over:
        refresh.correct_day(warehouse, run_day)
    refresh.refresh_day(warehouse, run_day, period_days)
    return compute_control_totals(
        {table: warehouse.read(table) for table in refresh.cycle_tables(period_days)}
    )


def absorb_late_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    late_dir: str | None = None,
) -> DataFrame:
    """Apply late-arriving responses to the latest completed day and return the changed rows.

    Late responses are read from `api_responses` in `late_dir` if given, and must otherwise already be in the warehouse.
    The resulting tables match a single run over all responses. The changes are also recorded in `late_changes`.
    """
    late_responses = read_table(spark, late_dir, RESPONSES) if late_dir else None
    return refresh.correct_day(
        Warehouse(spark, out_dir, data_dir), run_day, late_responses
    )


def catch_up_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = RUN_DAY,
    last_day: date = LAST_RUN_DAY,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Run or resume a backfill over a date range, and return the 30-day tank statistics for all days."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    refresh.refresh_days(warehouse, first_day, last_day, period_days)
    return warehouse.read(tank_period_table(REPORT_DAYS))


def move_to_local_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = TIME_ZONE,
    run_day: date = RUN_DAY + timedelta(days=1),
    period_days: Sequence[int] = (7, *PERIOD_DAYS),
) -> DataFrame:
    """Permanently migrate a warehouse's day boundaries to `time_zone`, then run the refresh for `run_day`.

    Returns each output table's row count and control total per day.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    upkeep.migrate_time_zone(warehouse, time_zone)
    refresh.refresh_day(warehouse, run_day, period_days)
    return compute_control_totals(
        {table: warehouse.read(table) for table in refresh.cycle_tables(period_days)},
        by_day=True,
    )


def register_run_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add every day on which a response was fetched to the run calendar."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    fetch_days = warehouse.read(RESPONSES).withColumn(
        "date_int", local_day_start(col("fetched_at"), warehouse.zone)
    )
    log.info("run days: %s", ingest.register_days(warehouse, fetch_days))
    return warehouse.read(RUN_DAYS)


def update_clans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Upsert the day's clan documents into the clan table."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    log.info("clans: %s", ingest.update_clans(Run(warehouse, run_day)))
    return roster_as_json(warehouse.read(CLANS))


def reconcile_clan_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Reconcile clan membership with the day's rosters."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    log.info("members: %s", ingest.reconcile_clan_members(Run(warehouse, run_day)))
    return warehouse.read(CLAN_MEMBERS)


def apply_player_membership(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Update clan membership from the day's rosters, then from the per-player clan lookups of active players."""
    run = Run(Warehouse(spark, out_dir, data_dir), run_day)
    log.info("members: %s", ingest.reconcile_clan_members(run))
    ingest.apply_player_membership(run)
    return run.warehouse.read(CLAN_MEMBERS)


def update_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Upsert the day's snapshot for each player who has played since their previous snapshot."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    log.info(
        "players: %s",
        ingest.update_players(Run(warehouse, run_day), with_membership=False),
    )
    return warehouse.read(PLAYERS)


def update_player_tanks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Upsert the day's snapshots of tanks played by active players who have not been processed yet."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    log.info("tanks: %s", ingest.update_player_tanks(Run(warehouse, run_day)))
    return warehouse.read(TANK_HISTORY)


def _clean_history(warehouse: Warehouse, table: Table) -> DataFrame:
    log.info(
        "%s: %d repeated snapshots removed",
        table.name,
        ingest.clean_history(warehouse, table).removed,
    )
    return warehouse.read(table)


def clean_player_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each player's snapshots by last battle time, keeping the earliest."""
    return _clean_history(Warehouse(spark, out_dir, data_dir), PLAYERS)


def clean_tank_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each player-tank pair's snapshots by last battle time, keeping the earliest."""
    return _clean_history(Warehouse(spark, out_dir, data_dir), TANK_HISTORY)


def append_error_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Append all failed responses to the error log, and export the new rows."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    log.info(
        "%d failures logged",
        errors.log_and_export_failures(
            warehouse, warehouse.read(RESPONSES), file_format
        ),
    )
    return warehouse.read(ERROR_LOG)


def load_and_scan_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = RUN_DAY - timedelta(days=1),
) -> DataFrame:
    """Store the tank history partitioned by day, then read one day's snapshots for players who are in a clan."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    warehouse.load(TANK_HISTORY)
    clan_members = warehouse.read(CLAN_MEMBERS).filter("clan_id IS NOT NULL")
    return warehouse.scan_snapshots(
        TANK_HISTORY, midnight_epoch(day, warehouse.zone), clan_members
    )
