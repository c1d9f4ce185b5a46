"""Initialize a warehouse from a dump of an existing collector's tables, and validate the dump's aggregates."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, floor, from_json, lit
from pyspark.sql.types import ArrayType

from tankledger.functions.days import SECONDS_PER_DAY, from_wall_clock, to_wall_clock
from tankledger.jobs.aggregates import compute_dated_aggregates
from tankledger.jobs.deliveries import DEDUP_ORDER, merge_deliveries
from tankledger.operators.joins import prepare_lookup, union_all
from tankledger.operators.keys import enforce_primary_key
from tankledger.operators.quality import diff_rows
from tankledger.operators.snapshots import collect_distinct_days, repeated_snapshots
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    BLACKLIST,
    DAY_COLUMNS,
    HISTORIES,
    INPUT_TABLES,
    LONG,
    TABLES_ALLOWING_DUPLICATES,
    PAIR_FEATURES,
    REQUIRED_TABLES,
    STRING,
    TANK_PROFILE,
    Table,
    daily_aggregates,
)
from tankledger.sources.buckets import materialize_bucketed
from tankledger.sources.exports import dataset_reader
from tankledger.sources.files import Files
from tankledger.sources.tables import empty_table, stored_period_days
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Alternative column names accepted in a dump.
COLUMN_ALIASES = {"logged_at": "timestamp"}
RATE_TOLERANCE = 1e-9

AGGREGATE_MISMATCHES = Table(
    "aggregate_disagreements",
    {"calculated_date": LONG}
    | dict.fromkeys(["table_name", "key_value", "finding", "changed_columns"], STRING),
    key=["calculated_date", "table_name", "key_value"],
    partition="calculated_date",
)


@dataclass(frozen=True)
class Dump:
    """A directory of tables stored as `<name>.<file_format>`, with day columns set to midnight in `time_zone`.

    CSV files are split for parallel reads if the table has no string columns, or if `one_line_rows` declares that
    the dump has no multiline records. Otherwise each file is read by a single task.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    time_zone: str = "UTC"
    one_line_rows: bool = False

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.{self.file_format}"

    def has(self, table: Table) -> bool:
        return Files(self.spark).exists(self._path(table))

    def dated_aggregates(self) -> list[Table]:
        """Return the dated aggregate tables in the dump, for all period lengths."""
        return list(
            filter(
                self.has,
                [
                    *daily_aggregates(stored_period_days(self.spark, self.folder)),
                    PAIR_FEATURES,
                ],
            )
        )

    def deliveries(self, zone: str) -> dict[Table, DataFrame]:
        """Read each keyed table in the dump, including any `DEDUP_ORDER` columns it has."""
        tables = [
            table
            for table in [*INPUT_TABLES, TANK_PROFILE]
            if table.key and self.has(table)
        ]
        return {
            table: self.read(table, zone, DEDUP_ORDER)
            for table in [*tables, *self.dated_aggregates()]
        }

    def read(
        self, table: Table, zone: str, optional_cols: Collection[str] = ()
    ) -> DataFrame:
        """Read a table, cast it to its declared schema, and convert day columns to midnight of the same date in `zone`.

        Malformed values raise an error instead of becoming null. Missing columns also raise, except in JSON, which may
        omit nulls. Id arrays may be JSON strings. Any `optional_cols` that are present are included as bigints.
        """
        multiline = STRING in table.types.values() and not self.one_line_rows
        reader = dataset_reader(self.spark, self.file_format, multiline).option(
            "mode", "FAILFAST"
        )
        optional_cols = [name for name in optional_cols if name not in table.types]
        if self.file_format == "json":
            names = [*table.columns, *optional_cols, *COLUMN_ALIASES.values()]
            reader = reader.schema(", ".join(f"{name} string" for name in names))
        df, columns = reader.load(self._path(table)), []
        if not df.columns:
            return empty_table(self.spark, table)
        for name, dtype in table.types.items():
            source_cols = [
                candidate
                for candidate in (name, COLUMN_ALIASES.get(name))
                if candidate in df.columns
            ]
            column = coalesce(*source_cols or [name])
            is_json = (
                isinstance(dtype, ArrayType) and df.schema[name].dataType == STRING
            )
            column = (
                from_json(column, dtype, {"mode": "FAILFAST"})
                if is_json
                else column.cast(dtype)
            )
            if name in DAY_COLUMNS and zone != self.time_zone:
                column = from_wall_clock(
                    floor(to_wall_clock(column, self.time_zone) / SECONDS_PER_DAY)
                    * SECONDS_PER_DAY,
                    zone,
                )
            columns.append(column.alias(name))
        return df.select(
            *columns,
            *[col(name).cast(LONG) for name in optional_cols if name in df.columns],
        )


def import_dump(
    dump: Dump,
    warehouse: Warehouse,
    start_empty: Collection[str] = (),
    use_dump_zone: bool = False,
) -> list[Table]:
    """Load each missing or empty input or aggregate table from the dump, and return all tables considered.

    Raises before writing if a required table is in neither the dump nor the warehouse, unless it is in `start_empty`.
    Null or duplicate keys fail the import, except in `TABLES_ALLOWING_DUPLICATES`; `merge_deliveries` handles them.
    With `use_dump_zone`, a new warehouse inherits the dump's time zone.
    """
    absent = [
        table.name
        for table in REQUIRED_TABLES
        if not dump.has(table) and not warehouse.has(table)
    ]
    if missing := [name for name in absent if name not in start_empty]:
        raise FileNotFoundError(
            f"{dump.folder} lacks the {dump.file_format} tables {', '.join(missing)}."
        )
    if use_dump_zone and warehouse.zone != dump.time_zone:
        if any(map(warehouse.has, INPUT_TABLES)):
            raise ValueError(
                f"{warehouse.root} holds tables with the days of {warehouse.zone} already."
            )
        warehouse.write_note(
            "time_zone", {"zone": ZoneInfo(dump.time_zone).key, "complete": True}
        )

    def import_table(table: Table) -> None:
        if not dump.has(table):
            if not warehouse.has(table):
                warehouse.create(table, empty_table(warehouse.spark, table))
        elif warehouse.has(table) and not warehouse.read(table).isEmpty():
            log.warning("%s has rows already, so it is not imported again", table.name)
        else:
            df = dump.read(table, warehouse.zone)
            has_primary_key = table.key and table not in TABLES_ALLOWING_DUPLICATES
            warehouse.replace(
                table,
                (
                    enforce_primary_key(df, table.key, table.name)
                    if has_primary_key
                    else df
                ),
            )

    tables = [
        *INPUT_TABLES,
        *dump.dated_aggregates(),
        *filter(dump.has, [TANK_PROFILE]),
    ]
    with warehouse.transaction("import"):
        run_concurrently(
            warehouse.spark, *[partial(import_table, table) for table in tables]
        )
    return tables


def import_aggregates(
    dump: Dump, warehouse: Warehouse, expected_days: Collection[int] = ()
) -> DataFrame:
    """Upsert the dump's dated aggregates and reconcile them against values recomputed from deduplicated histories.

    The dump's days and `expected_days` are computed together. Mismatched keys go to `AGGREGATE_MISMATCHES`, marked
    `extra`, `different` or `missing` in the dump. Returns mismatch and imported row counts per dump table and day.
    """
    spark = warehouse.spark
    zone = warehouse.zone
    tables = dump.dated_aggregates()
    if not tables:
        raise FileNotFoundError(
            f"{dump.folder} holds no aggregate table as <name>.{dump.file_format}."
        )

    def read_deduplicated_history(table: Table) -> DataFrame:
        df = materialize_bucketed(warehouse.read(table), table)
        duplicates = repeated_snapshots(df, table.ids).selectExpr(
            *[f"{name} AS repeat_{name}" for name in table.key]
        )
        # An equality condition would add the day to the join key and force a shuffle of the bucketed rows.
        same_day = col("collected_date").between(
            col("repeat_collected_date"), col("repeat_collected_date")
        )
        same_ids = [col(name) == col(f"repeat_{name}") for name in table.ids]
        return df.join(prepare_lookup(duplicates), [*same_ids, same_day], "left_anti")

    merge_aggregates = partial(
        merge_deliveries, warehouse, {table: dump.read(table, zone) for table in tables}
    )
    players, history, outcomes = run_concurrently(
        spark,
        *[partial(read_deduplicated_history, table) for table in HISTORIES],
        merge_aggregates,
    )
    imported = {
        table: df.filter("outcome != 'refused'").select("row.*")
        for table, df in outcomes.items()
    }
    imported_days = union_all(df.select("calculated_date") for df in imported.values())
    if days := sorted(
        {*collect_distinct_days(imported_days, "calculated_date"), *expected_days}
    ):
        period_lengths = stored_period_days(spark, dump.folder)
        expected = compute_dated_aggregates(
            players, history, warehouse.read(BLACKLIST), days, period_lengths, zone
        )
        mismatches = [
            diff_rows(df, expected[table], table.key, RATE_TOLERANCE).selectExpr(
                "bigint(split_part(key_value, ',', -1)) AS calculated_date",
                f"'{table.name}' AS table_name",
                "*",
                "decode(change_type, 'delete', 'extra', 'update', 'different', 'missing') AS finding",
            )
            for table, df in imported.items()
        ]
        warehouse.replace(AGGREGATE_MISMATCHES, union_all(mismatches), days)

    date_spine = spark.range(1).select(
        explode(lit(days).cast("array<bigint>")).alias("calculated_date")
    )
    findings = [
        df.selectExpr(
            f"'{table.name}' AS table_name", "calculated_date", f"'{name}' AS finding"
        )
        for table in tables
        for name, df in {"imported": imported[table], "nothing": date_spine}.items()
    ]
    count_exprs = [
        expr(f"count_if(finding = '{name}') rows_{name}")
        for name in ("imported", "extra", "different", "missing")
    ]
    findings.append(warehouse.read(AGGREGATE_MISMATCHES, days))
    return (
        union_all(findings).groupBy("table_name", "calculated_date").agg(*count_exprs)
    )
