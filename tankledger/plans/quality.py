"""Data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tankledger.jobs.settled import read_current
from tankledger.operators import monitoring, quality
from tankledger.operators.joins import union_all
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    FOREIGN_KEYS,
    INPUT_TABLES,
    PLAYER_TANK_KEY,
    PLAYERS,
    RUN_DAYS,
    TANK_HISTORY,
)
from tankledger.sources.exports import export_single_dataset_report
from tankledger.sources.tables import read_with_file_schema, read_table, read_tables

# The audit keys on battle count, while deduplication keys on battle time, so it may still find duplicates after cleanup.
DUPLICATE_KEY = [*PLAYER_TANK_KEY, "battles"]


def _union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in dfs_by_table.items()
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots with a duplicate battle count for the same player-tank pair."""
    return quality.summarize_duplicates(
        read_table(spark, data_dir, TANK_HISTORY), DUPLICATE_KEY
    )


def top_duplicate_groups(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the largest groups of snapshots with the same player, tank and battle count."""
    return quality.top_duplicate_groups(
        read_table(spark, data_dir, TANK_HISTORY), DUPLICATE_KEY, count
    )


def table_row_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the exact row count of every table, with a grand total."""
    counts = quality.table_row_counts(
        {table.name: read_table(spark, data_dir, table) for table in INPUT_TABLES}
    )
    return export_single_dataset_report(
        counts, out_dir, "table_row_counts", file_format
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each column's position, type, null count and max string length, using file rather than declared schemas."""
    dfs_by_table = {
        table.name: read_with_file_schema(spark, data_dir, table)
        for table in INPUT_TABLES
    }
    profiles = {name: quality.column_profile(df) for name, df in dfs_by_table.items()}
    return export_single_dataset_report(
        _union_with_table_name(profiles), out_dir, "column_profile", file_format
    )


def key_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export duplicate and null keys for every table that declares a primary key."""
    keyed_tables = [table for table in INPUT_TABLES if table.key]
    violations = {
        table.name: quality.key_violations(
            read_table(spark, data_dir, table), table.key
        )
        for table in keyed_tables
    }
    return export_single_dataset_report(
        _union_with_table_name(violations), out_dir, "key_violations", file_format
    )


def orphan_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export foreign keys with no matching player, tank or clan, along with the number of affected rows."""
    orphans = [
        quality.orphan_keys(
            *read_tables(spark, data_dir, child, parent), column
        ).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{column}' AS child_column",
            "key_value",
            f"'{parent.name}' AS parent_table",
            "row_count",
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return export_single_dataset_report(
        union_all(orphans), out_dir, "orphan_keys", file_format
    )


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tank snapshots with inconsistent or decreasing counters."""
    return quality.find_counter_anomalies(read_table(spark, data_dir, TANK_HISTORY))


def account_tank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's battle count with the sum over its tanks to detect incomplete collection."""
    return quality.account_tank_reconciliation(
        *read_current(spark, data_dir, PLAYERS, TANK_HISTORY)
    )


def roster_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each clan's reported member count, stored roster and membership rows agree."""
    return quality.check_roster_consistency(
        *read_tables(spark, data_dir, CLANS, CLAN_MEMBERS)
    )


def run_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missing run, an incomplete run or an incorrect run calendar entry."""
    return monitoring.audit_run_calendar(
        *read_tables(spark, data_dir, RUN_DAYS, PLAYERS, TANK_HISTORY)
    )


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the lag, in days, between a tank's last battle and snapshot collection."""
    return monitoring.compute_collection_lag(read_table(spark, data_dir, TANK_HISTORY))
