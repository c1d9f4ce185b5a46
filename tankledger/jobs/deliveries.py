"""Merge deliveries (batches of unvalidated rows, for example from another collector) into the keyed tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, to_json

from tankledger.operators.joins import upsert
from tankledger.operators.keys import (
    has_null,
    deduplicate_by_key,
    classify_merge_outcomes,
)
from tankledger.parallel import run_concurrently
from tankledger.schemas import LONG, TABLES_ALLOWING_DUPLICATES, STRING, Table
from tankledger.sources.responses import FETCH_ORDER
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.sources.warehouse import Warehouse

# Deduplication keeps the last row per key, ordered by whichever of these columns the delivery has.
DEDUP_ORDER = [*FETCH_ORDER, "position"]

REJECTED_ROWS = Table(
    "refused_rows",
    {"table_name": STRING, "row": STRING, "copies": LONG},
    key=["table_name", "row"],
)


class _MergePlan(NamedTuple):
    """A planned merge: each key's `rows_delivered`, latest `row` and `outcome`, plus changed partitions and rejects."""

    table: Table
    outcomes: DataFrame
    changed_partitions: list[int]
    refused: DataFrame | None


def read_deduplicated(
    warehouse: Warehouse, table: Table, partitions: Sequence[int] | None = None
) -> DataFrame:
    """Read a table, dropping the duplicate and null-key rows that raw or manually maintained tables may contain."""
    df = warehouse.read(table, partitions if table.partition else None)
    return (
        df.dropna(subset=table.key).distinct()
        if table in TABLES_ALLOWING_DUPLICATES
        else df
    )


def _plan_merge(warehouse: Warehouse, table: Table, delivery: DataFrame) -> _MergePlan:
    """Plan a merge without modifying the table, reading only the partitions that the delivery has rows for."""
    order_cols = [name for name in DEDUP_ORDER if name in delivery.columns]
    partition_expr = table.filed_by or table.partition
    typed_df = delivery.withColumns(
        {name: col(name).cast(dtype) for name, dtype in table.types.items()}
    )
    latest_df = deduplicate_by_key(typed_df, table.key, table.columns, order_cols)
    staged_df = latest_df.select("rows_delivered", "row", "row.*").withColumn(
        "filed_in", expr(partition_expr or "0")
    )
    staged_df, partitions, null_key_count = checkpoint_with_metrics(
        staged_df.select(*latest_df.columns, "filed_in"),
        "collect_set(filed_in)",
        f"count_if({has_null(table.key)})",
    )
    outcomes = classify_merge_outcomes(
        staged_df, read_deduplicated(warehouse, table, partitions), table.key
    )
    changed_partitions = partitions
    # If the target table does not exist, the outcomes depend only on the delivery and need no separate checkpoint.
    if warehouse.has(table):
        outcomes, changed_partitions = checkpoint_with_metrics(
            outcomes,
            "collect_set(if(outcome IN ('inserted', 'updated'), filed_in, NULL))",
        )
    if table in TABLES_ALLOWING_DUPLICATES:
        typed_df = typed_df.unionByName(
            warehouse.read(table, changed_partitions if partition_expr else None),
            allowMissingColumns=True,
        )
    elif not null_key_count:
        return _MergePlan(table, outcomes, changed_partitions, None)
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row")
    rejected_df = typed_df.filter(has_null(table.key)).select(
        lit(table.name).alias("table_name"), row_json
    )
    return _MergePlan(
        table,
        outcomes,
        changed_partitions,
        rejected_df.groupBy(REJECTED_ROWS.key).agg(count("*").alias("copies")),
    )


def _quarantine_rejected_rows(
    warehouse: Warehouse, merges: Sequence[_MergePlan]
) -> None:
    """Upsert null-key rows into `REJECTED_ROWS`, storing each distinct row in full as JSON with its count."""
    for merge in merges:
        if merge.refused is not None:
            warehouse.upsert(REJECTED_ROWS, merge.refused)


def _apply_merge(warehouse: Warehouse, merge: _MergePlan) -> None:
    """Upsert the inserted and updated rows, replacing the affected partitions in a single write."""
    table = merge.table
    is_owned = warehouse.owns(merge.table)
    if merge.changed_partitions or not is_owned:
        partitions = merge.changed_partitions if table.partition and is_owned else None
        changed_df = merge.outcomes.filter("outcome IN ('inserted', 'updated')").select(
            "row.*"
        )
        warehouse.replace(
            table,
            upsert(
                read_deduplicated(warehouse, table, partitions), changed_df, table.key
            ),
            partitions,
        )


def merge_deliveries(
    warehouse: Warehouse, deliveries: dict[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Upsert each delivery into its table, and return each incoming key's `rows_delivered`, `row` and `outcome`.

    Rows with a null key column are quarantined. Duplicate keys resolve to the last row, which fully replaces the
    stored row. All deliveries are read before any table is written, and repeating a merge rewrites no target table.
    """
    spark = warehouse.spark
    merges = run_concurrently(
        spark,
        *[
            partial(_plan_merge, warehouse, *delivery)
            for delivery in deliveries.items()
        ],
    )
    with warehouse.transaction("merge"):
        _quarantine_rejected_rows(warehouse, merges)
        run_concurrently(
            spark, *[partial(_apply_merge, warehouse, merge) for merge in merges]
        )
    return {merge.table: merge.outcomes.drop("filed_in") for merge in merges}
