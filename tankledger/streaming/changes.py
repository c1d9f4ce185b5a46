"""Stream a history table's changes as signed rows for jobs that incrementally maintain derived data."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tankledger.operators.signed import compute_signed_diff, replay_change_feed
from tankledger.schemas import CHANGE_FEEDS, Table
from tankledger.sources.tables import Folder, read_changes, stream_table
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming.batches import StreamingJob


@dataclass(frozen=True)
class ChangeSubscription:
    """A streaming job and the `changes` it consumes: history rows with a `sign` and a `change` ID."""

    stream: StreamingJob
    changes: DataFrame
    complete_until: int | None = None

    @property
    def only_adds(self) -> bool:
        """Whether the stream is append-only, which is the case when there is no change feed."""
        return self.complete_until is None

    def caught_up(self) -> None:
        """Mark changes committed before this run started as applied, so later runs can skip them."""
        if self.complete_until not in (None, self.stream.store.note("applied")):
            self.stream.store.write_note("applied", self.complete_until)


def feed_from_versions(store: Warehouse, source: str, history: Table) -> int:
    """Sync the store's change feed with the latest source version and return the last change ID.

    All versions since the last sync are combined into one change, reading only the days that differ. If the last synced
    version has expired or an interrupted run left a change uncommitted, the latest version is diffed against the feed.
    """
    source_folder = Folder(store.spark, source)
    feed = CHANGE_FEEDS[history]
    last_sync = store.note(feed.name) or {}
    last_change_id = max(store.days(feed), default=-1)
    if (
        last_sync
        and last_change_id <= last_sync["change"]
        and last_sync["version"] in source_folder.versions.kept()
    ):
        if last_sync["version"] == source_folder.versions.number:
            return last_sync["change"]
        changes_df = read_changes(
            store.spark,
            source_folder.versions,
            history,
            last_sync["version"],
            source_folder.versions.number,
        )
    elif last_change_id < 0:
        changes_df = source_folder.read(history).withColumn("sign", lit(1))
    else:
        changes_df = compute_signed_diff(
            replay_change_feed(store.read(feed), history.key),
            source_folder.read(history),
        )
    change_id = max(last_change_id, last_sync.get("change", -1)) + 1
    store.append(feed, changes_df.withColumn("change", lit(change_id)))
    store.write_note(
        feed.name, {"version": source_folder.versions.number, "change": change_id}
    )
    return change_id


def subscribe_to_changes(
    stream: StreamingJob, history: Table, files_per_batch: int | None = None
) -> ChangeSubscription:
    """Subscribe to changes to a history table in the source of the job's warehouse.

    If the source is the warehouse itself, the change feed is enabled so the job also sees updates and deletes. Other
    jobs use the feed if it exists. Without a feed, only new files are visible, so rewriting an already processed day
    restarts the job from scratch under a new name. For a versioned source, the job builds its own feed and sees only
    committed versions, including restores.
    """
    warehouse = stream.warehouse
    feed = CHANGE_FEEDS[history]
    spark = warehouse.spark
    source = Warehouse(warehouse.spark, source=warehouse.source)
    if Folder(spark, warehouse.source).versions:
        stream = replace(stream, name=f"{stream.name}_by_version")
        stream = replace(
            stream,
            top_up=partial(feed_from_versions, stream.store, warehouse.source, history),
        )
        last_change_id = stream.top_up()
        return ChangeSubscription(
            stream,
            stream_table(spark, stream.store.root, feed, files_per_batch),
            last_change_id,
        )
    if warehouse.source == warehouse.root and warehouse.is_laid_out(history):
        warehouse.start_change_feed(history)
    if source.has(feed):
        stream = replace(stream, name=f"{stream.name}_by_feed")
        changes_df = stream_table(spark, warehouse.source, feed, files_per_batch)
        if (last_applied_id := stream.store.note("applied")) is not None:
            changes_df = changes_df.filter(f"change > {last_applied_id}")
        return ChangeSubscription(
            stream, changes_df, Folder(spark, warehouse.source).note(feed.name) or 0
        )

    fingerprints = source.fingerprints(history)
    progress = warehouse.note(stream.name) or {"generation": 0, "days": {}}
    generation = progress["generation"] + (
        not progress["days"].items() <= fingerprints.items()
    )
    if fingerprints != progress["days"]:
        warehouse.write_note(
            stream.name, {"generation": generation, "days": fingerprints}
        )
    history_df = stream_table(spark, warehouse.source, history, files_per_batch)
    return ChangeSubscription(
        replace(stream, name=f"{stream.name}_{generation}"),
        history_df.selectExpr("*", "1 sign", "0L change"),
    )


def apply_change(series: dict[str, list], change: dict, value: object) -> None:
    """Apply a signed change to a daily series, either upserting the day's value or writing a tombstone.

    The highest change ID for a day takes precedence, and an insert overrides a delete with the same ID. This makes the
    update idempotent and independent of arrival order.
    """
    day = str(change["collected_date"])
    sequence_key = [change["change"], change["sign"]]
    if day not in series or series[day][:2] < sequence_key:
        series[day] = [*sequence_key, value] if change["sign"] > 0 else sequence_key


def get_current_values(series: dict[str, list]) -> dict[int, object]:
    """Return the current value for each day in the series, excluding tombstones."""
    return {int(day): entry[2] for day, entry in series.items() if len(entry) > 2}
