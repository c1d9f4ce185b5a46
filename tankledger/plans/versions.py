"""Jobs for versioned warehouses, where each run publishes one version. Query version n at `<root>/_versions/<n>`."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tankledger.jobs import publishing
from tankledger.jobs.refresh import cycle_tables
from tankledger.operators.joins import union_all
from tankledger.operators.quality import compute_control_totals
from tankledger.plans.defaults import LAST_RUN_DAY, RUN_DAY
from tankledger.schemas import PERIOD_DAYS, VERSION_CHANGES, Table
from tankledger.sources.tables import stored_period_days
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _get_cycle_tables(warehouse: Warehouse) -> list[Table]:
    return cycle_tables(stored_period_days(warehouse.spark, warehouse.root))


def _get_version_control_totals(warehouse: Warehouse, number: int) -> DataFrame:
    tables = {
        table: publishing.read_version(warehouse, number, table)
        for table in _get_cycle_tables(warehouse)
    }
    return compute_control_totals(tables).select(lit(number).alias("version"), "*")


def publish_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Run one daily cycle and publish its tables atomically. Returns their row counts and control totals.

    A new `out_dir` is initialized with the input tables as version 0. Every later job that writes to it publishes
    a new version.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    publishing.publish_run(warehouse, run_day, period_days)
    return _get_version_control_totals(warehouse, warehouse.versions.number)


def compare_versions(
    spark: SparkSession,
    data_dir: str,
    older: int | None = None,
    newer: int | None = None,
) -> DataFrame:
    """Count the rows added and removed per table between two versions, by default the latest two."""
    warehouse = Warehouse(spark, data_dir)
    newer = publishing.require_versions(warehouse).number if newer is None else newer
    return publishing.count_changes(
        warehouse,
        _get_cycle_tables(warehouse),
        newer - 1 if older is None else older,
        newer,
    )


def restore_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Roll back to a version by republishing its tables. Returns their row counts and control totals."""
    if version is None:
        raise ValueError("Name the version to restore.")
    warehouse = Warehouse(spark, data_dir)
    publishing.require_versions(warehouse).restore(version)
    return _get_version_control_totals(warehouse, warehouse.versions.number)


def expire_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Expire all but the latest `keep` versions. Returns each unreferenced `folder`, which is safe to delete."""
    warehouse = Warehouse(spark, data_dir)
    unreferenced_dirs = publishing.expire_versions(
        warehouse, _get_cycle_tables(warehouse), keep
    )
    return spark.createDataFrame(
        pa.table({"folder": pa.array(unreferenced_dirs, pa.string())})
    )


def publish_and_roll_back(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = RUN_DAY,
    last_day: date = LAST_RUN_DAY,
    withdrawn_days: Sequence[date] = (RUN_DAY + timedelta(days=1),),
    keep: int = 3,
) -> DataFrame:
    """Publish a date range to a new warehouse, rolling back the runs for `withdrawn_days`, then expire old versions.

    Returns row counts, control totals and counts of rows added and removed for each retained version. Each step
    creates exactly one version, so a restarted job uses the version number to determine where to resume.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    versions = warehouse.keep_versions()
    steps = [partial(publishing.publish_opening_version, warehouse)]
    for day in (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ):
        steps.append(partial(publishing.publish_run, warehouse, day))
        if day in withdrawn_days:
            steps.append(partial(versions.restore, len(steps) - 2))
    for step in steps[versions.kept().stop :]:
        step()
    if unreferenced_dirs := publishing.expire_versions(
        warehouse, _get_cycle_tables(warehouse), keep
    ):
        log.info(
            "%d folders of earlier runs are no longer needed; expire_versions lists them",
            len(unreferenced_dirs),
        )
    control_totals = union_all(
        _get_version_control_totals(warehouse, version) for version in versions.kept()
    )
    return control_totals.join(
        warehouse.read(VERSION_CHANGES), VERSION_CHANGES.key, "left"
    ).withColumns(
        {
            "rows_added": coalesce("rows_added", "row_count"),
            "rows_removed": coalesce("rows_removed", lit(0)),
        }
    )
