"""Maintain a compacted summary of each history table's older partitions so that cycles and reports need not scan them.

The summary retains the snapshots that results can still depend on and flags the latest per key. For all other snapshots
it retains only the battle time. This is enough for change detection, deduplication and aggregation, and only the battle
times grow with the age of the history. Rows are stored flat because collecting them into an array per key is slower.
The summary is bucketed by key, so only the recent partitions need to be shuffled.

The summary is only an optimization. It records the fingerprints of the partitions it covers. If any job changes one of
them, readers fall back to the full history until the next cycle rebuilds the summary.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tankledger.functions.days import SECONDS_PER_DAY, Period
from tankledger.operators.snapshots import compact_history
from tankledger.schemas import HISTORIES, LONG, PLAYERS, Table
from tankledger.sources.tables import (
    Folder,
    empty_table,
    normalize_days_to_utc,
    resolve_time_zone,
)
from tankledger.sources.warehouse import Warehouse

SUMMARY_STORE = "settled"
# Writing the summary costs about as much as reading it a few times, so it is only refreshed at this interval.
SUMMARY_INTERVAL_SECONDS = 7 * SECONDS_PER_DAY
# Version of the summary's row format. A summary with a different version is ignored and rebuilt by the next cycle.
SUMMARY_FORMAT_VERSION = 2

_MARKER_COLUMN_TYPES = {"is_newest": BooleanType(), "greatest_time": LONG}
SUMMARY_TABLES = {
    history: Table(
        history.name, history.types | _MARKER_COLUMN_TYPES, history.ids, "slot"
    )
    for history in HISTORIES
}


@dataclass(frozen=True)
class SummaryCoverage:
    """Metadata for a summary covering the fingerprinted `days` before `until` and periods from `cutoff` onward.

    Each summary is built from the previous one, so writes alternate between two slots.
    """

    until: int
    cutoff: int
    days: dict[str, str]
    slot: int
    buckets: int
    form: int = 1


@dataclass(frozen=True)
class Settled:
    """A view of a history table that combines its summary with its recent partitions."""

    folder: Folder
    table: Table
    extent: SummaryCoverage

    @classmethod
    def of(
        cls,
        store: Warehouse | Folder,
        table: Table,
        as_of: int | None = None,
        cutoff: int | None = None,
    ) -> "Settled | None":
        """Return the view if a summary is still valid, ends before `as_of` and covers `cutoff`, otherwise None.

        The summary is stored with the history, so a warehouse reading the history from its source uses that summary.
        """
        folder = store.home(table) if isinstance(store, Warehouse) else store
        if table not in SUMMARY_TABLES or not (
            metadata := folder.note(f"{SUMMARY_STORE}_{table.name}")
        ):
            return None
        coverage = SummaryCoverage(**metadata)
        covers_request = (as_of is None or coverage.until <= as_of) and (
            cutoff is None or coverage.cutoff <= cutoff
        )
        is_readable = coverage.form == SUMMARY_FORMAT_VERSION and folder.is_laid_out(
            table
        )
        is_valid = (
            covers_request
            and is_readable
            and coverage.days == _day_fingerprints_before(folder, table, coverage.until)
        )
        return cls(folder, table, coverage) if is_valid else None

    def summary(self) -> DataFrame:
        return self.folder.annex(SUMMARY_STORE).read_buckets(
            SUMMARY_TABLES[self.table], self.extent.slot, self.extent.buckets
        )

    def recent(self) -> DataFrame:
        """Read the partitions not yet covered by the summary."""
        return self.folder.read(
            self.table,
            [day for day in self.folder.days(self.table) if day >= self.extent.until],
        )

    def with_recent(self, summary_df: DataFrame) -> DataFrame:
        """Union summary rows with recent rows, repartitioned to match its buckets so the summary is not shuffled."""
        recent_df = self.recent().select(summary_df.columns)
        return summary_df.union(
            recent_df.repartition(self.extent.buckets, *self.table.ids)
        )

    def rows(self) -> DataFrame:
        """Return the recent rows and the full snapshots retained in the summary."""
        return self.with_recent(
            self.summary()
            .filter("collected_date IS NOT NULL")
            .select(self.table.columns)
        )


def _day_fingerprints_before(
    folder: Folder, table: Table, until: int
) -> dict[str, str]:
    return {
        day: digest
        for day, digest in folder.fingerprints(table).items()
        if int(day) < until
    }


def read_history_for_periods(
    store: Warehouse | Folder,
    table: Table,
    as_of: int | None = None,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Read enough history to compute `periods` and each key's latest snapshot, both now and on the day `as_of`."""
    days = [
        day for day in (as_of, *(period.as_of for period in periods)) if day is not None
    ]
    cutoffs = [period.cutoff for period in periods]
    settled = Settled.of(
        store, table, min(days, default=None), min(cutoffs, default=None)
    )
    return settled.rows() if settled else store.read(table)


def read_current(
    spark: SparkSession, path: str, *tables: Table, periods: Sequence[Period] = ()
) -> list[DataFrame]:
    """Like `read_tables`, for analyses that only need each key's latest snapshot and the history for `periods`."""
    folder = Folder(spark, path)
    zone = resolve_time_zone([folder])
    return [
        normalize_days_to_utc(
            read_history_for_periods(folder, table, periods=periods), table, zone
        )
        for table in tables
    ]


def read_history_for_change_detection(
    store: Warehouse | Folder, table: Table, as_of: int | None = None
) -> DataFrame:
    """Read the keys, days and battle times needed to detect the same changes as a comparison with the full history."""
    columns = [*table.key, "last_battle_time"]
    if not (settled := Settled.of(store, table, as_of)):
        return store.read(table).select(columns)
    baseline_time_column = "greatest_time" if table is PLAYERS else "last_battle_time"
    return settled.with_recent(
        settled.summary()
        .filter("is_newest")
        .select(*table.key, baseline_time_column)
        .toDF(*columns)
    )


def settle(warehouse: Warehouse, table: Table, longest: Period) -> None:
    """Refresh the summary of the days before `longest.as_of` if needed, supporting periods up to `longest` in length.

    The run day itself is excluded because a correction may reprocess it.
    """
    metadata_key = f"{SUMMARY_STORE}_{table.name}"
    as_of = longest.as_of
    previous = Settled.of(warehouse, table, as_of, longest.cutoff)
    if previous and as_of - previous.extent.until < SUMMARY_INTERVAL_SECONDS:
        return
    history = (previous.recent() if previous else warehouse.read(table)).filter(
        f"collected_date < {as_of}"
    )
    if previous:
        history = history.unionByName(previous.summary().select(table.columns))
    summary = compact_history(history, table.ids, longest.cutoff)
    slot = 1 - metadata["slot"] if (metadata := warehouse.note(metadata_key)) else 0
    num_buckets = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse.annex(SUMMARY_STORE).replace_buckets(
        SUMMARY_TABLES[table], summary, slot, num_buckets
    )
    coverage = SummaryCoverage(
        as_of,
        longest.cutoff,
        _day_fingerprints_before(warehouse.home(table), table, as_of),
        slot,
        num_buckets,
        SUMMARY_FORMAT_VERSION,
    )
    warehouse.write_note(metadata_key, asdict(coverage))


def unsettle(warehouse: Warehouse, table: Table) -> None:
    """Clear the history table's summary, including its copies of history rows. The next cycle rebuilds it."""
    store = warehouse.annex(SUMMARY_STORE)
    summary_table = SUMMARY_TABLES[table]
    if slots := store.days(summary_table):
        warehouse.write_note(f"{SUMMARY_STORE}_{table.name}", None)
    for slot in slots:
        store.replace_buckets(
            summary_table, empty_table(warehouse.spark, summary_table), slot, 1
        )
