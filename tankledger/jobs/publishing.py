"""Publish each run as a warehouse version, compare versions, and expire old ones."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tankledger.jobs.refresh import cycle_tables, refresh_day
from tankledger.operators.joins import union_all
from tankledger.parallel import run_concurrently
from tankledger.schemas import PERIOD_DAYS, REQUIRED_TABLES, VERSION_CHANGES, Table
from tankledger.sources.tables import Folder, read_changes, table_path
from tankledger.sources.versions import Versions
from tankledger.sources.warehouse import Warehouse


def require_versions(warehouse: Warehouse) -> Versions:
    """Return the warehouse's versions, or raise `ValueError` if it is not versioned."""
    if not warehouse.versions:
        raise ValueError(f"{warehouse.root} keeps no versions.")
    return warehouse.versions


def publish_opening_version(
    warehouse: Warehouse, period_days: Sequence[int] = PERIOD_DAYS
) -> None:
    """Publish the source tables as the first version of a new warehouse. Missing aggregates are created empty."""
    versions = warehouse.keep_versions()
    tables = cycle_tables(period_days)
    with warehouse.transaction("opening tables"):
        for table in tables:
            if not warehouse.has(table):
                if table in REQUIRED_TABLES:
                    raise FileNotFoundError(
                        f"There is no table at {table_path(warehouse.source, table)}."
                    )
                versions.write(table_path(warehouse.root, table), None, None)
        run_concurrently(
            warehouse.spark, *[partial(warehouse.load, table) for table in tables]
        )


def publish_run(
    warehouse: Warehouse, run_day: date, period_days: Sequence[int] = PERIOD_DAYS
) -> None:
    """Run the day's cycle on the latest version and publish a new version, unless the day is already complete."""
    if not warehouse.keep_versions().kept():
        publish_opening_version(warehouse, period_days)
    refresh_day(warehouse, run_day, period_days)


def read_version(warehouse: Warehouse, version: int, table: Table) -> DataFrame:
    """Read the table as of a retained version."""
    return Folder(warehouse.spark, require_versions(warehouse).pinned(version)).read(
        table
    )


def diff_versions(
    warehouse: Warehouse, table: Table, from_version: int, to_version: int
) -> DataFrame:
    """Return the table's signed row changes between two warehouse versions."""
    return read_changes(
        warehouse.spark, require_versions(warehouse), table, from_version, to_version
    )


def count_changes(
    warehouse: Warehouse, tables: Sequence[Table], from_version: int, to_version: int
) -> DataFrame:
    """Count `rows_added` and `rows_removed` per `table_name` between two versions."""
    signs = [
        diff_versions(warehouse, table, from_version, to_version).select(
            lit(table.name).alias("table_name"), "sign"
        )
        for table in tables
    ]
    table_names = warehouse.spark.range(1).select(
        explode(lit([table.name for table in tables]))
    )
    counts = [
        expr("count_if(sign > 0) AS rows_added"),
        expr("count_if(sign < 0) AS rows_removed"),
    ]
    return (
        union_all([*signs, table_names.toDF("table_name")])
        .groupBy("table_name")
        .agg(*counts)
    )


def expire_versions(
    warehouse: Warehouse, tables: Sequence[Table], retain_last: int
) -> list[str]:
    """Expire all but the latest `retain_last` versions and return the run folders that no retained version references.

    Each version's change counts are first recorded in `VERSION_CHANGES`, while they can still be computed.
    """
    versions = require_versions(warehouse)
    if unrecorded := sorted(
        set(versions.kept()[1:]) - set(warehouse.days(VERSION_CHANGES))
    ):
        counts = [
            count_changes(warehouse, tables, n - 1, n).withColumn("version", lit(n))
            for n in unrecorded
        ]
        warehouse.replace(VERSION_CHANGES, union_all(counts), unrecorded)
    return versions.expire(retain_last)
