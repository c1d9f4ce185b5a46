"""Read tables with their declared schemas.

A table is either versioned within its folder or stored at `<folder>/<name>.parquet` as a single file, a folder of
files, or a partitioned folder in the warehouse layout. This lets every query run on any warehouse as well as on
plain exports.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tankledger.functions.days import day_partition_filter, to_wall_clock
from tankledger.operators.joins import narrowed
from tankledger.operators.signed import compute_signed_diff
from tankledger.schemas import DAY_COLUMNS, UNVERSIONED_TABLE_NAMES, Table
from tankledger.sources.buckets import read_buckets
from tankledger.sources.files import Files
from tankledger.sources.versions import Versions

# Name and value of the single partition of a table that has no partition column.
PART, ALL = "part", "all"
# Subfolder name and metadata prefix under which a version records the keys most recently deleted from a table.
DELETED_KEYS = "taken_out"


def table_path(folder: str, table: Table) -> str:
    """Return the table's path within `folder`."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def get_key_table(table: Table) -> Table:
    """Return a table definition with only the key columns, used to store a subset of the table's keys."""
    return Table(table.name, {name: table.types[name] for name in table.key}, table.key)


def metadata_path(folder: str, name: str) -> str:
    """Return the path of the named metadata entry within `folder`."""
    return f"{str(folder).rstrip('/')}/_notes/{name}"


@contextmanager
def _driver_side_listing(spark: SparkSession) -> Iterator[None]:
    """List files on the driver in local mode, since Spark's parallel listing job only pays off on a cluster."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    if not spark.sparkContext.master.startswith("local") or spark.conf.get(
        conf_key, None
    ):
        yield
        return
    spark.conf.set(conf_key, "10000")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from a `column=value` folder name."""
    return folder.rpartition("=")[2]


def in_partitions(partitions: Collection[int] | None, folder: str) -> bool:
    """Return whether the folder's partition value is in `partitions`. None matches all partitions."""
    return partitions is None or parse_partition_value(folder) in map(str, partitions)


def fingerprint_files(file_names: Collection[str]) -> str:
    """Fingerprint a set of data files by name. Names are sufficient because every write generates new ones."""
    return hashlib.sha256("/".join(sorted(file_names)).encode()).hexdigest()[:16]


class Folder:
    """Reader for a folder's tables and metadata. A versioned folder is pinned to its version when opened."""

    def __init__(
        self, spark: SparkSession, path: str, versions: Versions | None = None
    ):
        self.spark, self._files = spark, Files(spark)
        self.versions = versions or Versions.at(spark, path)
        self.path = (
            self.versions.root
            if self.versions and not versions
            else str(path).rstrip("/")
        )

    def annex(self, name: str) -> "Folder":
        """Return the subfolder for a job's internal tables, at the same version as this folder."""
        return Folder(self.spark, f"{self.path}/_{name}", self.versions)

    def note(self, name: str) -> object:
        location = metadata_path(self.path, name)
        return (
            self.versions.note(location)
            if self.versions
            else self._files.read_note(location)
        )

    def is_versioned(self, table: Table) -> bool:
        return self.versions is not None and table.name not in UNVERSIONED_TABLE_NAMES

    def plain_tables_that_versions_hold(self) -> set[str]:
        return {
            basename(path)[: -len(".parquet")]
            for path in self._files.glob(f"{self.path}/*.parquet")
        } - UNVERSIONED_TABLE_NAMES

    def locations(self) -> list[str]:
        """List all candidate table locations, in any format."""
        return (
            self.versions.locations()
            if self.versions
            else self._files.glob(f"{self.path}/*.*")
        )

    def has(self, table: Table) -> bool:
        path = table_path(self.path, table)
        return (
            path in self.versions.locations()
            if self.is_versioned(table)
            else self._files.exists(path)
        )

    def is_laid_out(self, table: Table) -> bool:
        """Return whether the table has no data files outside its partition folders."""
        path = table_path(self.path, table)
        return not (
            self._files.is_file(path) or any(self._files.glob(f"{path}/*.parquet"))
        )

    def partition_folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List the existing folders for the given partitions."""
        if not self.is_versioned(table):
            return self._files.glob(self._pattern(table, partitions))
        folders = self.versions.folders(table_path(self.path, table))
        return [folder for folder in folders if in_partitions(partitions, folder)]

    def data_files(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List the data files in the given partitions."""
        files = self._files.glob(f"{self._pattern(table, partitions)}/*.parquet")
        if not self.is_versioned(table):
            return files
        active_folders = {
            tuple(folder.split("/")[-2:]) for folder in self.partition_folders(table)
        }
        return [
            path for path in files if tuple(path.split("/")[-3:-1]) in active_folders
        ]

    def days(self, table: Table) -> list[int]:
        """Return the sorted days for which the table has a partition folder."""
        return sorted(
            {
                int(parse_partition_value(folder))
                for folder in self.partition_folders(table)
            }
        )

    def digests(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> dict[str, str]:
        """Map each partition to the `fingerprint_files` digest of its data files."""
        files_by_partition = defaultdict(list)
        for path in self.data_files(table, partitions):
            files_by_partition[parse_partition_value(dirname(path))].append(
                basename(path)
            )
        return {
            partition: fingerprint_files(files)
            for partition, files in files_by_partition.items()
        }

    def fingerprints(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> dict[str, str]:
        """Like `digests`, but a partition rewritten without data changes keeps its previous digest."""
        previous_digests = self.note(f"rearranged_{table.name}") or {}
        return {
            partition: previous_digests.get(digest, digest)
            for partition, digest in self.digests(table, partitions).items()
        }

    def writes(self, table: Table) -> dict[str, str]:
        """Map each partition of a versioned table to the `fingerprint_files` digest of its write ids."""
        writes_by_partition = defaultdict(list)
        for folder in self.partition_folders(table):
            writes_by_partition[parse_partition_value(folder)].append(
                basename(dirname(folder))
            )
        return {
            partition: fingerprint_files(write_ids)
            for partition, write_ids in writes_by_partition.items()
        }

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, pruning to `partitions` if given. Files outside any partition folder are also scanned."""
        path = table_path(self.path, table)
        if self.is_versioned(table):
            input_paths = self.partition_folders(table, partitions)
        elif partitions is None or self._files.is_file(path):
            input_paths = [path]
        else:
            input_paths = [
                *self.partition_folders(table, partitions),
                *self._files.glob(f"{path}/*.parquet"),
            ]
        df = self.read_parts(table, input_paths)
        partition_expr = f"({table.filed_by or table.partition})"
        return (
            df
            if partitions is None
            else df.filter(day_partition_filter(partition_expr, partitions))
        )

    def read_parts(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files of the table."""
        if not paths:
            return empty_table(self.spark, table)
        reader = self.spark.read.schema(table.schema)
        if table.partition not in table.types:
            # No column comes from the folder names, so read files at any depth, even outside partition folders.
            reader = reader.option("recursiveFileLookup", True)
        elif paths != [self._base(table)]:
            reader = reader.option("basePath", self._base(table))
        with _driver_side_listing(self.spark):
            return reader.parquet(*paths).selectExpr(*table.columns)

    def read_buckets(self, table: Table, partition: int, num_buckets: int) -> DataFrame:
        """Read a partition stored in `num_buckets` buckets. The result is already partitioned by the table key."""
        return read_buckets(
            self.spark, table, num_buckets, *self.partition_folders(table, [partition])
        )

    def _base(self, table: Table) -> str:
        path = table_path(self.path, table)
        return self.versions.data_path(path) if self.is_versioned(table) else path

    def _pattern(self, table: Table, partitions: Collection[int] | None) -> str:
        value_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        base_path = self._base(table)
        if self.is_versioned(table):
            base_path += f"/{{{','.join({folder.split('/')[-2] for folder in self.partition_folders(table, partitions)})}}}"
        return f"{base_path}/{table.partition or PART}={value_glob}"


def pinned(spark: SparkSession, folder: str) -> str:
    """Return a path that pins all table reads to the folder's current version, or `folder` if it is unversioned."""
    versions = Versions.at(spark, folder)
    return versions.pinned() if versions else folder


def _find_delete_only_partitions(
    before: Folder, after: Folder, table: Table
) -> set[str]:
    """Find the partitions whose only change from `before` to `after` is the deletion recorded under `DELETED_KEYS`."""
    metadata = after.note(f"{DELETED_KEYS}_{table.name}") or {"partitions": {}}
    digests_before = before.writes(table)
    digests_after = after.writes(table)
    return {
        name
        for name, digests in metadata["partitions"].items()
        if digests == [digests_before.get(name), digests_after.get(name)]
    }


def _read_rows_to_compare(source: Folder, other: Folder, table: Table) -> DataFrame:
    """Read the rows of the `source` version, skipping those known to be identical in `other`."""
    changed_paths = sorted(
        set(source.partition_folders(table)) - set(other.partition_folders(table))
    )
    other_delete_only = _find_delete_only_partitions(source, other, table)
    source_delete_only = _find_delete_only_partitions(other, source, table)
    df = source.read_parts(
        table,
        [
            path
            for path in changed_paths
            if parse_partition_value(path) not in other_delete_only | source_delete_only
        ],
    )
    if not other_delete_only:
        return df
    deleted_keys = other.annex(DELETED_KEYS).read(get_key_table(table))
    key_count = other.note(f"{DELETED_KEYS}_{table.name}")["keys"]
    pre_delete_df = source.read_parts(
        table,
        [
            path
            for path in changed_paths
            if parse_partition_value(path) in other_delete_only
        ],
    )
    return df.unionByName(
        narrowed(pre_delete_df, deleted_keys, key_count).join(
            deleted_keys, table.key, "left_semi"
        )
    )


def read_changes(
    spark: SparkSession,
    versions: Versions,
    table: Table,
    from_version: int,
    to_version: int,
) -> DataFrame:
    """Return the signed diff between two versions of a table, without scanning the folders they share.

    For delete-only partitions, deleted rows are looked up by their recorded keys and the rest are not compared.
    """
    before, after = (
        Folder(spark, versions.pinned(version))
        for version in (from_version, to_version)
    )
    return compute_signed_diff(
        _read_rows_to_compare(before, after, table),
        _read_rows_to_compare(after, before, table),
    )


def read_stored(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the whole table as stored, without time zone normalization."""
    return Folder(spark, folder).read(table)


def read_with_file_schema(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table with its file schema. Warehouse files omit some columns, so they use the declared schema."""
    path = table_path(folder, table)
    files = Files(spark)
    is_unpartitioned = files.is_file(path) or (
        any(files.glob(f"{path}/[!_.]*")) and not any(files.glob(f"{path}/*=*"))
    )
    return (
        spark.read.parquet(path)
        if is_unpartitioned
        else read_stored(spark, folder, table)
    )


def resolve_time_zone(folders: Iterable[Folder]) -> str:
    """Return the time zone for day boundaries from the first folder that records one, defaulting to UTC."""
    for folder in folders:
        if metadata := folder.note("time_zone"):
            if not metadata["complete"]:
                raise RuntimeError(
                    f"The move of {folder.path} to {metadata['zone']} was stopped; run it again first."
                )
            return metadata["zone"]
    return "UTC"


def read_time_zone(spark: SparkSession, *folders: str | None) -> str:
    """Return the time zone for the given folder paths; see `resolve_time_zone`."""
    return resolve_time_zone(Folder(spark, folder) for folder in folders if folder)


def stored_period_days(spark: SparkSession, *folders: str | None) -> list[int]:
    """Return the period lengths, in days, for which any of the folders has an aggregate table in any format."""
    paths = [
        path
        for folder in filter(None, folders)
        for path in Folder(spark, folder).locations()
    ]
    return sorted(
        {
            int(days)
            for path in paths
            for days in re.findall(r"/(?:tanks|players)_stats_(\d+)d\.\w+$", path)
        }
    )


def normalize_days_to_utc(df: DataFrame, table: Table, zone: str) -> DataFrame:
    """Convert the table's day columns from local midnight in `zone` to UTC midnight of the same date."""
    day_columns = {
        name: to_wall_clock(col(name), zone)
        for name in DAY_COLUMNS
        if name in table.types
    }
    return df if zone == "UTC" else df.withColumns(day_columns)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table for analysis, applying `normalize_days_to_utc` with the folder's time zone."""
    return normalize_days_to_utc(
        read_stored(spark, folder, table), table, read_time_zone(spark, folder)
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same version of a folder, in the order given."""
    folder = pinned(spark, folder)
    return [read_table(spark, folder, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_columns = [
        f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
        for name, data_type in table.types.items()
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's files, oldest first. Pending files form one micro-batch unless `files_per_batch` is set."""
    reader = spark.readStream.schema(table.schema)
    # By default Spark ignores files a week older than the newest it has read, but late-arriving files must be included.
    reader = reader.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", table.partition not in table.types
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, table)
    if Files(spark).is_file(path):
        # A streaming source path must be a folder or a glob, so match the single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).selectExpr(*table.columns)


def literal_row(spark: SparkSession, table: Table, **values: object) -> DataFrame:
    """Build a single-row DataFrame with the table's schema without starting a Python worker."""
    columns = [
        lit(values[name]).cast(data_type).alias(name)
        for name, data_type in table.types.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)
