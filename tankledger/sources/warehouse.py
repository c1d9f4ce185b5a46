"""Keyed writes to a directory of Parquet tables.

Updates use Spark's dynamic partition overwrite: new files are staged and replace a partition only after the whole
job succeeds. A job can therefore read the partitions it overwrites, a failed job leaves existing rows intact, and
unaffected partitions incur no I/O. Unpartitioned tables are stored in a single `part=all` partition to get the same
behaviour. Each table supports one writer at a time.

A versioned warehouse never overwrites data and commits all writes in a `transaction` atomically.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tankledger.operators.joins import broadcast_if_small, upsert
from tankledger.operators.keys import enforce_primary_key
from tankledger.operators.signed import compute_signed_diff, build_retractions
from tankledger.operators.snapshots import collect_distinct_days
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    CHANGE_FEEDS,
    HISTORIES,
    PLAYER_KEY,
    REQUIRED_TABLES,
    Table,
)
from tankledger.sources.buckets import write_buckets
from tankledger.sources.files import Files
from tankledger.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
)
from tankledger.sources.tables import (
    ALL,
    PART,
    DELETED_KEYS,
    Folder,
    fingerprint_files,
    empty_table,
    in_partitions,
    get_key_table,
    metadata_path,
    parse_partition_value,
    table_path,
    resolve_time_zone,
)
from tankledger.sources.versions import Versions

# Predicate pushdown limits: the maximum player IDs in an IN filter, and the maximum ID ranges used for larger sets.
INDEXED_PLAYERS, INDEXED_RANGES = 1_000, 64
# Maximum rows per Parquet page in history tables. The page index stores the min/max player ID of each page.
PAGE_ROWS = 2_000


class Warehouse:
    """Read and write tables under `root`, which defaults to a new scratch directory.

    Tables missing from `root` are read from `source` and copied in before their first update. The source is
    read-only unless it is also the root. An output table missing from both locations is treated as empty.
    Initialization recovers interrupted writes under `root`, so read-only callers should pass only `source`.
    Versioned locations are read at the latest version as of initialization.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        source: str | None = None,
        versions: Versions | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.source = source and str(source).rstrip("/")
        self._files, self._own = Files(spark), Folder(spark, self.root, versions)
        self._homes = (
            [self._own]
            if self.source in (None, self.root)
            else [self._own, Folder(spark, self.source)]
        )
        self._recover()

    @property
    def zone(self) -> str:
        """The time zone that defines day boundaries for the stored data."""
        return resolve_time_zone(self._homes)

    @property
    def versions(self) -> Versions | None:
        return self._own.versions

    def keep_versions(self) -> Versions:
        """Enable versioning. The warehouse must not already contain unversioned tables."""
        if not self.versions:
            if self._own.plain_tables_that_versions_hold():
                raise ValueError(
                    f"{self.root} holds tables without versions; publish them to another folder."
                )
            self._own.versions = Versions(self.spark, self.root)
        return self.versions

    def transaction(self, label: str) -> AbstractContextManager:
        """Commit all enclosed writes as a single version. This is a no-op if versioning is disabled."""
        return self.versions.transaction(label) if self.versions else nullcontext()

    def annex(self, name: str) -> "Warehouse":
        """Return a nested warehouse for a job's internal tables, sharing this warehouse's version history."""
        return Warehouse(self.spark, self._own.annex(name).path, versions=self.versions)

    def note(self, name: str) -> Any:
        """Return the metadata value stored under `name`, or None if there is none."""
        return self._own.note(name)

    def write_note(self, name: str, value: Any) -> None:
        """Store a small metadata value, such as a job's progress."""
        (self.versions or self._files).write_note(metadata_path(self.root, name), value)

    def has(self, table: Table) -> bool:
        """Return whether the table exists under `root` or `source`."""
        return any(location.has(table) for location in self._homes)

    def owns(self, table: Table) -> bool:
        """Return whether the table exists under `root`."""
        return self._own.has(table)

    def home(self, table: Table) -> Folder:
        """Return the location the table is read from, defaulting to `root` if the table does not exist."""
        return next(
            (location for location in self._homes if location.has(table)), self._own
        )

    def read(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table with optional partition pruning. Files outside partition directories are also read."""
        for location in self._homes:
            if location.has(table):
                return location.read(table, partitions)
        if table in REQUIRED_TABLES:
            raise FileNotFoundError(
                f"There is no table at {table_path(self.source or self.root, table)}."
            )
        return empty_table(self.spark, table)

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest non-empty day partition, using directory names to avoid scanning earlier days."""
        self.load(table)
        latest_first = (self.read(table, [day]) for day in reversed(self.days(table)))
        return next(
            (df for df in latest_first if not df.isEmpty()),
            empty_table(self.spark, table),
        )

    def scan_snapshots(
        self, table: Table, day: int | None = None, players: DataFrame | None = None
    ) -> DataFrame:
        """Read a history table, optionally filtered by day and by any number of players.

        Files are sorted by player ID, so pushed-down filters can skip pages. Small player sets use an IN filter.
        Larger sets use range filters and a semi join, skipping wide ID gaps such as between regions or signup years.
        """
        snapshots_df = self.read(table, None if day is None else [day])
        if players is None:
            return snapshots_df
        sample_ids = [
            row.player_id
            for row in players.select(PLAYER_KEY).dropna().take(INDEXED_PLAYERS + 1)
        ]
        if len(sample_ids) <= INDEXED_PLAYERS:
            return snapshots_df.filter(
                f"player_id IN ({', '.join(f'{player_id}L' for player_id in sample_ids) or 'NULL'})"
            )
        ids_df, count, *id_bounds = checkpoint_with_metrics(
            players.select(PLAYER_KEY), "count(*)", "min(player_id)", "max(player_id)"
        )
        return snapshots_df.filter(_covering_ranges_sql(ids_df, *id_bounds)).join(
            broadcast_if_small(ids_df, count), PLAYER_KEY, "left_semi"
        )

    def days(self, table: Table) -> list[int]:
        """Return the table's day partitions under `root` in ascending order."""
        return self._own.days(table)

    def file_sizes(
        self, table: Table, partitions: Sequence[int] | None = None
    ) -> dict[str, dict[str, int]]:
        """Return the size in bytes of the table's data files under `root`, keyed by partition and file name."""
        sizes = defaultdict(dict)
        for path in self._own.data_files(table, partitions):
            sizes[parse_partition_value(dirname(path))][basename(path)] = (
                self._files.size(path)
            )
        return dict(sizes)

    def fingerprints(
        self, table: Table, partitions: Sequence[int] | None = None
    ) -> dict[str, str]:
        """Return a fingerprint per partition that changes whenever its rows may have changed.

        For source tables, compaction also changes the fingerprint because file stream readers would reprocess the rows.
        """
        location = self.home(table)
        return (
            location.fingerprints(table, partitions)
            if location is self._own
            else location.digests(table, partitions)
        )

    def create(self, table: Table, rows: DataFrame, balanced: bool = True) -> None:
        """Create a table, publishing it only after the write completes so readers never see partial data."""
        if self.source and not self.note("time_zone") and self.zone != "UTC":
            self.write_note("time_zone", {"zone": self.zone, "complete": True})
        if self._own.is_versioned(table):
            self.versions.write(
                table_path(self.root, table),
                _build_sorted_writer(table, rows, balanced).parquet,
                None,
            )
            return
        staging_path = f"{self.root}/_draft-{uuid.uuid4().hex}"
        _build_sorted_writer(table, rows, balanced).parquet(staging_path)
        self._files.rename(staging_path, table_path(self.root, table))

    def is_laid_out(self, table: Table) -> bool:
        """Return whether all the table's files under `root` are inside partitions, as overwrites require."""
        return self._own.is_laid_out(table)

    def check_layout(self, table: Table) -> None:
        """Raise ValueError if the table has files outside its partition directories."""
        if not self.is_laid_out(table):
            path = table_path(self.root, table)
            raise ValueError(
                f"{path} is not laid out like a warehouse table; write to another folder."
            )

    def load(self, table: Table) -> None:
        """Copy the table from the source, or validate its layout if it already exists under `root`."""
        if self.owns(table):
            self.check_layout(table)
        elif self.has(table):
            self.create(table, self.read(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows as new files, one per partition of `rows`."""
        if not (table.filed_by and self.owns(table)):
            self.load(table)
        if self._own.is_versioned(table):
            self.versions.write(
                table_path(self.root, table),
                _build_sorted_writer(table, rows).parquet,
                None,
            )
            return
        # Use a random attempt ID; the default would also commit task output left by an interrupted append.
        writer = _build_sorted_writer(table, rows).option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        with self._announcing(
            table, lambda: rows.to(table.schema).withColumn("sign", lit(1))
        ):
            writer.mode("append").parquet(table_path(self.root, table))

    def upsert(
        self, table: Table, rows: DataFrame, partitions: Sequence[int] | None = None
    ) -> None:
        """Upsert rows by primary key. Pass the partitions of `rows` to avoid rewriting the others.

        If `rows` contains null or duplicate keys, the write fails and the table is left unchanged.
        """
        rows = enforce_primary_key(rows.to(table.schema), table.key, table.name)
        if self.has(table) and (
            not self.owns(table) or self._own.partition_folders(table, partitions)
        ):
            rows = checkpoint(rows)
        self.replace(
            table, upsert(self.read(table, partitions), rows, table.key), partitions
        )

    def splice(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame | None = None,
        partitions: Sequence[int] | None = None,
        balanced: bool = True,
    ) -> None:
        """Delete rows matching `deletes_df` on its columns and insert `inserts_df`, within the given partitions."""
        # If the table has not been copied from the source yet, apply the changes as part of a full copy.
        partitions = partitions if self.owns(table) else None
        retained_df = self.read(table, partitions).join(
            deletes_df, deletes_df.columns, "left_anti"
        )
        merged_df = (
            retained_df
            if inserts_df is None
            else retained_df.unionByName(inserts_df.select(retained_df.columns))
        )
        self.replace(table, merged_df, partitions, balanced)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[int] | None = None,
        balanced: bool = True,
    ) -> None:
        """Overwrite the table, or the given partitions, with `rows`.

        If `balanced` is False, the DataFrame's existing partitioning is preserved.
        """
        if partitions is None and not self.owns(table):
            self.create(table, rows, balanced)
            return
        self.load(table)
        with self._announcing(
            table,
            lambda: compute_signed_diff(
                self.read(table, partitions), rows.to(table.schema)
            ),
        ):
            self._overwrite(table, rows, partitions, balanced)

    @contextmanager
    def taking_out(
        self, table: Table, keys: DataFrame, key_count: int
    ) -> Iterator[None]:
        """Wrap writes whose only effect is to delete all rows for the given keys.

        A versioned warehouse records the deleted keys so that version diffs can skip unchanged rows.
        """
        if not self._own.is_versioned(table):
            yield
            return
        with self.transaction(f"take rows out of {table.name}"):
            before = self._own.writes(table)
            yield
            after = self._own.writes(table)
            changed_partitions = {
                name: [writes, after.get(name)]
                for name, writes in before.items()
                if writes != after.get(name)
            }
            self.annex(DELETED_KEYS).replace(get_key_table(table), keys)
            self.write_note(
                f"{DELETED_KEYS}_{table.name}",
                {"keys": key_count, "partitions": changed_partitions},
            )

    def rearrange(
        self, table: Table, layouts: Sequence[tuple[Sequence[int] | None, Callable]]
    ) -> None:
        """Rewrite each group of partitions using its repartitioning function.

        The data is unchanged, so nothing is written to the change feed and partition `fingerprints` are preserved.
        """
        before = self.fingerprints(table)
        writes = [
            partial(
                self._overwrite,
                table,
                repartition(self.read(table, group)),
                group,
                False,
            )
            for group, repartition in layouts
        ]
        run_concurrently(self.spark, *writes)
        after = {
            partition: fingerprint_files(files)
            for partition, files in self.file_sizes(table).items()
        }
        if table.partition:
            self.write_note(
                f"rearranged_{table.name}",
                {after[key]: before[key] for key in after.keys() & before.keys()},
            )

    def replace_buckets(
        self, table: Table, rows: DataFrame, partition: int, num_buckets: int
    ) -> None:
        """Overwrite one partition with `rows`, bucketed by key. `rows` must not be read from that partition."""

        def write_partition(base_path: str) -> None:
            write_buckets(
                rows, table, num_buckets, f"{base_path}/{table.partition}={partition}"
            )

        if self._own.is_versioned(table):
            self.versions.write(
                table_path(self.root, table),
                write_partition,
                partial(in_partitions, [partition]),
            )
        else:
            write_partition(table_path(self.root, table))

    def start_change_feed(self, history: Table) -> None:
        """Enable change data capture for a history table, recording later writes in its `CHANGE_FEEDS` table.

        Change 0 is the initial snapshot, with all existing rows recorded as inserts.
        """
        if self.versions:
            raise ValueError(
                f"{self.root} keeps versions, which have no change feed; compare them instead."
            )
        if not self.owns(CHANGE_FEEDS[history]):
            self.load(history)
            self.create(
                CHANGE_FEEDS[history],
                self.read(history).selectExpr("*", "1 AS sign", "0 AS change"),
                False,
            )

    @contextmanager
    def _announcing(
        self, table: Table, compute_changes: Callable[[], DataFrame]
    ) -> Iterator[None]:
        """Log changes to the table's change feed, if any, before the enclosed write applies them.

        A failed write may be partially applied, so the next write first retracts any changes that did not take effect.
        """
        if table not in CHANGE_FEEDS or not self.owns(feed := CHANGE_FEEDS[table]):
            yield
            return
        last_committed_id = self.note(feed.name) or 0
        change_id = max([last_committed_id, *self.days(feed)]) + 1
        if change_id > last_committed_id + 1:
            uncommitted_df = self.read(
                feed, range(last_committed_id + 1, change_id)
            ).drop("change")
            retractions_df = build_retractions(
                uncommitted_df, self.read(table, collect_distinct_days(uncommitted_df))
            )
            self.append(feed, retractions_df.withColumn("change", lit(change_id)))
            self.write_note(feed.name, change_id)
            change_id += 1
        self.append(feed, compute_changes().withColumn("change", lit(change_id)))
        yield
        self.write_note(feed.name, change_id)

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[int] | None,
        balanced: bool,
    ) -> None:
        path = table_path(self.root, table)
        writer = _build_sorted_writer(table, rows, balanced)
        if self._own.is_versioned(table):
            self.versions.write(
                path, writer.parquet, partial(in_partitions, partitions)
            )
            return
        old_files = set(self._own.data_files(table, partitions))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate any that still contain old files.
        if stale_dirs := set(
            map(
                dirname, old_files.intersection(self._own.data_files(table, partitions))
            )
        ):
            empty_df = empty_table(self.spark, table).drop(table.partition or PART)
            run_concurrently(
                self.spark,
                *[
                    partial(empty_df.write.mode("overwrite").parquet, stale_dir)
                    for stale_dir in stale_dirs
                ],
            )

    def _recover(self) -> None:
        """Recover missing partitions that an interrupted job had fully staged.

        Spark replaces a partition in two non-atomic steps. A crash between them leaves the data only in the staging
        directory, so a restart would treat the day as empty. Partitions the job never reached are recomputed on retry.
        """
        success_markers = self._files.glob(
            f"{self.root}/*.parquet/.spark-staging-*/_SUCCESS"
        )
        for marker in sorted(
            success_markers, key=self._files.modified_at, reverse=True
        ):
            staging_dir = dirname(marker)
            for staged_path in self._files.glob(f"{staging_dir}/*=*"):
                if not self._files.exists(
                    target_path := f"{dirname(staging_dir)}/{basename(staged_path)}"
                ):
                    self._files.rename(staged_path, target_path)


def _covering_ranges_sql(players: DataFrame, min_id: int, max_id: int) -> str:
    """Build a SQL predicate covering all player IDs, with one min/max range per equal-width ID bucket."""
    bucket_width = (max_id - min_id) // INDEXED_RANGES + 1
    bucket = expr(
        f"(CAST(player_id AS decimal(20, 0)) - ({min_id})) DIV {bucket_width}"
    )
    ranges = sorted(
        players.dropna()
        .groupBy(bucket)
        .agg(F.min("player_id"), F.max("player_id"))
        .collect()
    )
    return " OR ".join(
        f"player_id >= {lower}L AND player_id <= {upper}L" for _, lower, upper in ranges
    )


def _build_sorted_writer(
    table: Table, rows: DataFrame, balanced: bool = False
) -> DataFrameWriter:
    """Build a writer that conforms rows to the table schema and sorts by `table.order` to enable page skipping.

    Rebalancing evens out file sizes by splitting skewed partitions across tasks and coalescing small ones.
    """
    rows = rows.to(table.schema)
    partition_col = table.partition or PART
    if partition_col not in table.types:
        rows = rows.withColumn(
            partition_col, expr(table.filed_by) if table.filed_by else lit(ALL)
        )
    if balanced:
        rows = (
            rows.hint("rebalance", partition_col)
            if table.partition
            else rows.hint("rebalance")
        )
    writer = rows.sortWithinPartitions(partition_col, *table.order).write.partitionBy(
        partition_col
    )
    return (
        writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        if table in HISTORIES
        else writer
    )
