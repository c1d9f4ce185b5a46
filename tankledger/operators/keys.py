"""Primary key validation and deduplication, since file storage does not enforce key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, struct


def key_value(key: list[str]) -> str:
    """Return a SQL expression that formats the key values as a comma-separated string."""
    parts = ", ".join(f"coalesce(string({name}), 'null')" for name in key)
    return f"concat_ws(',', {parts})"


def has_null(key: list[str]) -> str:
    """Return a SQL predicate that is true if any key column is null."""
    return f"({' OR '.join(f'{name} IS NULL' for name in key)})"


def enforce_primary_key(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Return the same rows with a lazy check that raises on a null or duplicate key, so a write commits nothing.

    The check is part of the query plan. It adds no shuffle if the input was just grouped by the key.
    """
    value_aggs = [first(name).alias(name) for name in df.columns if name not in key]
    raise_error_sql = f"raise_error(concat('{table_name} cannot take the null or repeated key ', {key_value(key)}))"
    grouped = df.groupBy(key).agg(count("*").alias("_rows"), *value_aggs)
    return grouped.filter(
        f"if(_rows > 1 OR {has_null(key)}, {raise_error_sql}, true)"
    ).select(df.columns)


def deduplicate_by_key(
    df: DataFrame, key: list[str], columns: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row count as `rows_delivered`, and the `columns` of its last row as the struct `row`.

    Rows are ordered by `order_by`, nulls first. Ties are broken by column values, so input order never matters.
    """
    last_row = F.max(struct(*order_by, struct(columns).alias("row")))["row"]
    return df.groupBy(key).agg(
        count("*").alias("rows_delivered"), last_row.alias("row")
    )


def classify_merge_outcomes(
    incoming: DataFrame, current: DataFrame, key: list[str]
) -> DataFrame:
    """Add a merge `outcome` to the output of `deduplicate_by_key`: refused, inserted, updated or unchanged."""
    outcome_sql = f"""CASE WHEN {has_null(key)} THEN 'refused' WHEN found IS NULL THEN 'inserted'
        WHEN found = row THEN 'unchanged' ELSE 'updated' END"""
    existing = current.select(*key, struct("*").alias("found"))
    return (
        incoming.join(existing, key, "left")
        .withColumn("outcome", expr(outcome_sql))
        .drop("found")
    )
