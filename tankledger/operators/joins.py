"""Helpers for joining and combining DataFrames with skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics

# Broadcast threshold. Lookup tables have a few numeric columns, so this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000
# A join key with more rows than this is salted across multiple tasks.
HOT_KEY_ROWS = 100_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the broadcast threshold."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def plan_broadcast_groups(row_counts: dict[int, int]) -> list[list[int]]:
    """Pack partitions into groups within the broadcast threshold, skipping any partition that exceeds it alone."""
    groups, remaining_capacity = [], 0
    for partition, count in sorted(row_counts.items()):
        if count <= BROADCAST_ROWS:
            if count > remaining_capacity:
                groups.append([])
                remaining_capacity = BROADCAST_ROWS
            groups[-1].append(partition)
            remaining_capacity -= count
    return groups


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table, with one row per key, for a join whose other side may be skewed.

    The lookup is checkpointed, counted and broadcast if small. Otherwise the checkpoint makes it enter the join
    through a plain shuffle, which lets adaptive query execution split the other side's skewed partitions, unless a
    downstream aggregation groups by the join key.
    """
    return broadcast_if_small(*checkpoint_with_metrics(rows, "count(*)"))


def salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    salt_columns: list[str],
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames and their join key, adding `_salt` if any key has more than `rows_per_salt` rows.

    Hot keys are salted with a hash of `salt_columns`, which is deterministic across task retries, and lookup rows
    are replicated for each salt. Only the hottest `BROADCAST_ROWS` keys are salted; any other key holds too small a
    fraction of the rows to matter. Detecting hot keys takes an extra scan of the key columns of `rows`.
    """
    salt_counts = rows.groupBy(*key).agg(
        ceil(F.count("*") / (rows_per_salt or HOT_KEY_ROWS)).alias("_salts")
    )
    hot_keys, hot_key_count = checkpoint_with_metrics(
        salt_counts.filter("_salts > 1"), "count(*)"
    )
    if not hot_key_count:
        return rows, lookup, key
    if hot_key_count > BROADCAST_ROWS:
        hot_keys = checkpoint(hot_keys.orderBy(desc("_salts")).limit(BROADCAST_ROWS))
    hot_keys = broadcast(hot_keys.select(struct(*key).alias("_hot"), "_salts"))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct comparison is null-safe, so null keys can be salted too.
        return (
            df.join(hot_keys, struct(*key) == col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*salt_columns), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(rows, row_salt), with_salt(lookup, exploded_salts), [*key, "_salt"]


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    salt_columns: list[str],
    how: str = "inner",
    side_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a narrow lookup table, broadcasting it if small and salting otherwise.

    The lookup is checkpointed and counted first, unless `side_rows` gives an upper bound on its row count.
    """
    if side_rows is None:
        lookup, side_rows = checkpoint_with_metrics(lookup, "count(*)")
    if side_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    rows, lookup, key = salted(rows, lookup, key, salt_columns)
    return rows.join(lookup, key, how).drop("_salt")


def narrowed(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Prefilter `rows` by `keys` during the scan, without shuffling them. Matching rows are never dropped.

    This is only an optimization. If there are too many keys to broadcast, they are hashed into a bitmap of
    `BROADCAST_ROWS` words, which allows false positives like a Bloom filter. With more keys than bits, no filter
    is applied.
    """
    if key_count <= BROADCAST_ROWS:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    if key_count > 64 * BROADCAST_ROWS:
        return rows
    column_types = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {column_types[name]})' for name in keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BROADCAST_ROWS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(expr(f"{word_index} AS _slot")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"_slot = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


def spread(rows: DataFrame, *key: str, at_most: int | None = None) -> DataFrame:
    """Repartition by `key` with an explicit count, so that Spark does not coalesce small partitions before a join."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(num_partitions, at_most or num_partitions), *key)


def upsert(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Upsert `incoming` into `current`, replacing matched rows in full. Keys must be unique on both sides.

    `incoming` is read twice, so checkpoint it if it is expensive to compute.
    """
    unmatched = current.join(incoming.select(key), key, "left_anti")
    return unmatched.select(current.columns).union(incoming.select(current.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
