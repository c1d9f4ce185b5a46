"""Parquet datasets bucketed and sorted by key, so aggregations and joins on that key avoid a shuffle.

Spark only tracks bucketing through its catalog, so each directory is temporarily registered as an external table.
This requires no metastore, and dropping the table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tankledger.schemas import Table
from tankledger.sources.files import Files
from tankledger.sources.scratch import new_scratch_path


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tankledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_key_aliases(table: Table) -> dict[str, str]:
    """Return key column aliases. Spark loses bucketing in a union if columns keep the catalog table's names."""
    return {name: f"key_{name}" for name in table.key}


def write_buckets(
    df: DataFrame, table: Table, num_buckets: int, directory: str, **options: str
) -> None:
    """Overwrite `directory` with bucketed data. Writes one file per bucket if `df` is already partitioned by key."""
    key_aliases = _get_key_aliases(table)
    writer = (
        df.to(table.schema)
        .withColumnsRenamed(key_aliases)
        .write.bucketBy(num_buckets, *key_aliases.values())
        .sortBy(*key_aliases.values())
    )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=Files(df.sparkSession).qualified(directory),
            **options,
        )


def read_buckets(
    spark: SparkSession, table: Table, num_buckets: int, directory: str
) -> DataFrame:
    """Read a bucketed dataset. `num_buckets` must match the value it was written with."""
    key_aliases = _get_key_aliases(table)
    location = (
        Files(spark).qualified(directory).replace("\\", "\\\\").replace("'", "\\'")
    )
    columns_ddl = ", ".join(
        f"{key_aliases.get(name, name)} {data_type.simpleString()}"
        for name, data_type in table.types.items()
    )
    bucket_spec = f"CLUSTERED BY ({', '.join(key_aliases.values())}) SORTED BY ({', '.join(key_aliases.values())}) INTO {num_buckets} BUCKETS"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name).toDF(*table.columns)


def materialize_bucketed(df: DataFrame, history: Table) -> DataFrame:
    """Materialize history rows as a bucketed scratch copy, so all passes by player or pair share one shuffle."""
    spark = df.sparkSession
    bucketed_table = replace(history, key=history.ids, partition=None)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directory = new_scratch_path(spark)
    write_buckets(
        df.repartition(num_buckets, *bucketed_table.key),
        bucketed_table,
        num_buckets,
        directory,
        compression="zstd",
    )
    return read_buckets(spark, bucketed_table, num_buckets, directory)
