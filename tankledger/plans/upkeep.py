"""Warehouse maintenance jobs: importing external data, compaction, archiving and purging."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankledger.functions.days import Period, midnight_epoch
from tankledger.jobs import aggregates, compaction, deliveries, importing, upkeep
from tankledger.jobs.errors import ERROR_LOG_WITH_RESPONSE_ID
from tankledger.operators import profile
from tankledger.operators.joins import union_all
from tankledger.operators.keys import key_value
from tankledger.operators.quality import get_control_column, compute_control_totals
from tankledger.operators.snapshots import select_mode_counters
from tankledger.parallel import run_concurrently
from tankledger.plans.defaults import MIN_TIER, RUN_DAY
from tankledger.schemas import (
    ARCHIVES,
    HISTORIES,
    PERIOD_DAYS,
    TANK_HISTORY,
    TANK_PROFILE,
    Table,
)
from tankledger.sources.exports import export_single_dataset_report
from tankledger.sources.scratch import checkpoint
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def adopt_stored_aggregates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
    file_format: str = "csv",
    time_zone: str = "UTC",
    expected_days: Sequence[date] = (),
    min_tier: int = MIN_TIER,
) -> DataFrame:
    """Import aggregate tables from a dump and reconcile them against the cleaned history tables.

    Returns reconciliation counts per table and day, covering the days in the dump and `expected_days`. The dump is
    read from `dump_dir` (default: `data_dir`). Mismatched keys are written to `aggregate_disagreements`. The tank
    profile is rebuilt from only the latest stored features, and its top ten are exported to the warehouse's `reports`.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    dump = importing.Dump(spark, dump_dir or data_dir, file_format, time_zone)
    counts = importing.import_aggregates(
        dump, warehouse, [midnight_epoch(day, warehouse.zone) for day in expected_days]
    )
    aggregates.rebuild_tank_profile(warehouse, min_tier)
    export_single_dataset_report(
        profile.top_tanks(warehouse.read(TANK_PROFILE)),
        f"{warehouse.root}/reports",
        "top_tanks",
        "csv",
    )
    return counts


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
    file_format: str = "parquet",
    time_zone: str = "UTC",
) -> DataFrame:
    """Upsert another collector's rows into the keyed tables and report the outcome for every stored or delivered key.

    `delivery_dir` may contain any keyed input or aggregate table. Rows with a null key column are quarantined in
    `refused_rows`. Duplicate keys resolve to the last row by whichever of `fetched_at`, `response_id` and `position`
    the delivery includes. The report also includes a control value from each key's stored row after the merge.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    delivered_tables = delivery_dir and importing.Dump(
        spark, delivery_dir, file_format, time_zone
    ).deliveries(warehouse.zone)
    if not delivered_tables:
        raise FileNotFoundError(
            f"Name a delivery_dir that holds a keyed table as <name>.{file_format}."
        )

    def build_merge_report(table: Table, outcomes: DataFrame) -> DataFrame:
        joined_df = deliveries.read_deduplicated(warehouse, table).join(
            outcomes, table.key, "full"
        )
        return joined_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_value(table.key)} AS key_value",
            "coalesce(rows_delivered, 0) AS rows_delivered",
            "coalesce(outcome, 'unchanged') AS outcome",
            f"bigint({get_control_column(table) or 'NULL'}) AS control_value",
        )

    return union_all(
        build_merge_report(*merge_result)
        for merge_result in deliveries.merge_deliveries(
            warehouse, delivered_tables
        ).items()
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Compact small files in the history tables and error log into key-sorted files of about `target_bytes`.

    Returns row, file and byte counts for each daily history partition and for the error log. Per-table and grand
    totals are exported to the warehouse's `reports`. Data that is already compacted is not rewritten.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    tables = list(filter(warehouse.has, [*HISTORIES, ERROR_LOG_WITH_RESPONSE_ID]))
    if not tables:
        raise FileNotFoundError(f"{data_dir} holds neither a history nor an error log.")
    metric_columns = ["files_before", "bytes_before", "files_after", "bytes_after"]
    schema = pa.schema(
        {"table_name": pa.string()}
        | dict.fromkeys(["collected_date", *metric_columns], pa.int64())
    )

    def compact(table: Table) -> list[tuple]:
        warehouse.load(table)
        sizes_before = warehouse.file_sizes(table)
        compaction.compact_table(warehouse, table, target_bytes)
        return [
            (
                table.name,
                table.partition and int(partition),
                len(old_sizes),
                sum(old_sizes.values()),
                len(new_sizes),
                sum(new_sizes.values()),
            )
            for partition, new_sizes in warehouse.file_sizes(table).items()
            for old_sizes in [sizes_before[partition]]
        ]

    with warehouse.transaction(compaction.COMPACTION):
        partition_stats = [
            row
            for rows in run_concurrently(
                spark, *[partial(compact, table) for table in tables]
            )
            for row in rows
        ]
    sizes = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in partition_stats], schema
        )
    )
    control_totals = compute_control_totals(
        {table: warehouse.read(table) for table in tables}, by_day=True
    )
    join_condition = (
        sizes.table_name == control_totals.table_name
    ) & sizes.collected_date.eqNullSafe(control_totals.day_start)
    report = sizes.join(control_totals, join_condition)
    report = checkpoint(
        report.select(
            sizes.table_name,
            "collected_date",
            "row_count",
            "control_total",
            *metric_columns,
        )
    )
    totals = report.rollup("table_name").agg(
        *[F.sum(name).alias(name) for name in ["row_count", *metric_columns]]
    )
    export_single_dataset_report(
        totals.fillna({"table_name": "total"}),
        f"{warehouse.root}/reports",
        "compaction",
        "csv",
    )
    return report


def archive_old_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    longest_period: int = max(PERIOD_DAYS),
) -> DataFrame:
    """Archive snapshots that are not needed for lifetime or period results from `run_day` onward.

    Returns every row of both history tables with an `archived` flag. Later backfills and historical queries see
    only the live rows.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    retention_period = Period.ending(run_day, longest_period, warehouse.zone)
    with warehouse.transaction("archive"):
        archived_counts = run_concurrently(
            spark,
            *[
                partial(upkeep.archive_history, warehouse, table, retention_period)
                for table in HISTORIES
            ],
        )
    log.info("archived %d player and %d tank snapshots", *archived_counts)
    snapshots = union_all(
        select_mode_counters(warehouse.read(table)).selectExpr(
            f"'{live_table.name}' table_name", f"{table is archive_table} archived", "*"
        )
        for live_table, archive_table in ARCHIVES.items()
        for table in (live_table, archive_table)
    )
    return snapshots.select(
        "table_name", *TANK_HISTORY.key, "last_battle_time", "battles", "archived"
    )


def purge_deleted_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge accounts that the API no longer returns, including from raw responses so a replay cannot restore them.

    Returns counts of references removed, references kept and players kept for each location that stores player IDs.
    """
    return upkeep.purge_deleted_accounts(Warehouse(spark, out_dir, data_dir))
