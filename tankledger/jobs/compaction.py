"""Compact the small files left by appends into fewer files near a target size, sorted by key.

The unit of compaction is a partition: one day of a history table, or the entire error log. Each is replaced
atomically, so an interrupted compaction never loses or duplicates rows.
"""

import math
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, struct

from tankledger.operators.joins import spread
from tankledger.operators.snapshots import collect_distinct_days
from tankledger.schemas import HISTORIES, Table
from tankledger.sources.tables import fingerprint_files
from tankledger.sources.warehouse import Warehouse

COMPACTION = "compaction"
TARGET_BYTES = 128 << 20
# Number of small files a partition may accumulate before an append triggers compaction.
SMALL_FILES = 16
# Small files are mostly overhead, so the first pass may misestimate the file count. Later passes correct it.
_PASSES = 3


def _needs_resizing(sizes: Collection[int], target_bytes: int) -> bool:
    return (
        len(sizes) > math.ceil(2 * sum(sizes) / target_bytes)
        or max(sizes) > 2 * target_bytes
    )


def _find_unsorted_days(
    warehouse: Warehouse, history_table: Table, days: Iterable[str]
) -> set[str]:
    """Return the days that have an unsorted file or files with overlapping key ranges. Only key columns are read."""
    if not (days := list(map(int, days))):
        return set()
    key = struct(history_table.ids).alias("key")
    metadata_cols = ["_metadata.file_path", "_metadata.row_index"]
    df = warehouse.read(history_table, days).select(
        "collected_date", key, *metadata_cols
    )
    out_of_order = lag("key").over(
        Window.partitionBy("file_path").orderBy("row_index")
    ) > col("key")
    files = df.withColumn("falls", out_of_order).groupBy("collected_date", "file_path")
    files = files.agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        bool_or("falls").alias("unsorted"),
    )
    overlaps = lag("last").over(
        Window.partitionBy("collected_date").orderBy("first")
    ) > col("first")
    return set(
        map(
            str,
            collect_distinct_days(
                files.withColumn("overlaps", overlaps).filter("unsorted OR `overlaps`")
            ),
        )
    )


def _rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    partitions: dict[str, dict[str, int]],
    target_bytes: int,
) -> None:
    """Rewrite partitions that fit in one file in a shared job, and range-partition each larger one in its own job."""

    def make_range_partitioner(num_files: int):
        return lambda df: df.repartitionByRange(num_files, *table.order)

    def repartition_to_single_files(df: DataFrame) -> DataFrame:
        return spread(df, table.partition)

    file_counts = {
        partition: max(round(sum(files.values()) / target_bytes), 1)
        for partition, files in partitions.items()
    }
    if not table.partition:
        warehouse.rearrange(
            table, [(None, make_range_partitioner(*file_counts.values()))]
        )
        return
    small_partitions = [
        int(partition) for partition, count in file_counts.items() if count == 1
    ]
    range_rewrites = [
        ([int(partition)], make_range_partitioner(count))
        for partition, count in file_counts.items()
        if count > 1
    ]
    warehouse.rearrange(
        table,
        range_rewrites
        + [(small_partitions, repartition_to_single_files)] * bool(small_partitions),
    )


def _has_unpartitioned_files(warehouse: Warehouse, table: Table) -> bool:
    """Check for data files outside the table's partitions. A rewrite would duplicate their rows."""
    return len(warehouse.read(table).inputFiles()) != sum(
        map(len, warehouse.file_sizes(table).values())
    )


def compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_BYTES
) -> None:
    """Rewrite partitions whose files average under half the target size, exceed twice it, or are not sorted by key.

    Sizes come from the file listing. Checking sort order requires scanning the keys, so verified partitions are
    fingerprinted and skipped until their files change.
    """
    if _has_unpartitioned_files(warehouse, table):
        raise ValueError(
            f"{table.name} has files outside its partitions; compact it into another folder."
        )
    state_key = f"compacted_{table.name}_{target_bytes}"
    fingerprints, partitions = warehouse.note(state_key) or {}, warehouse.file_sizes(
        table
    )
    changed = {
        partition
        for partition, files in partitions.items()
        if fingerprints.get(partition) != fingerprint_files(files)
    }
    to_compact = {
        partition
        for partition in changed
        if _needs_resizing(partitions[partition].values(), target_bytes)
    }
    if table in HISTORIES:
        to_compact |= _find_unsorted_days(warehouse, table, changed - to_compact)
    for _ in range(_PASSES):
        if to_compact:
            _rewrite_partitions(
                warehouse,
                table,
                {partition: partitions[partition] for partition in to_compact},
                target_bytes,
            )
            partitions = warehouse.file_sizes(table)
            to_compact = {
                partition
                for partition in to_compact & partitions.keys()
                if _needs_resizing(partitions[partition].values(), target_bytes)
            }
    if changed:
        warehouse.write_note(
            state_key,
            {
                partition: fingerprint_files(files)
                for partition, files in partitions.items()
            },
        )


def compact_if_fragmented(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_BYTES
) -> None:
    """After an append, compact each partition whose small files outnumber both `SMALL_FILES` and its large files.

    This bounds the file count, at an amortized cost of at most one large file rewrite per append.
    """

    def is_fragmented(sizes: Collection[int]) -> bool:
        return sum(size < target_bytes / 2 for size in sizes) > max(
            SMALL_FILES, len(sizes) / 2
        )

    fragmented = {
        partition: files
        for partition, files in warehouse.file_sizes(table).items()
        if is_fragmented(files.values())
    }
    if fragmented and not _has_unpartitioned_files(warehouse, table):
        _rewrite_partitions(warehouse, table, fragmented, target_bytes)
