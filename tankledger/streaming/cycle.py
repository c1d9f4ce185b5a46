"""Run the full collection pipeline as a stream. After each batch, the tables reflect one complete cycle per day.

Each day depends on its latest responses and on the previous day, so a late response can affect every subsequent day.
The warehouse is therefore versioned, with a savepoint at the start of each run day. Each batch rolls back to the
earliest affected day, reruns the cycles from there, and commits the result as one version. Rollback copies no data,
and the cycles read history summaries rather than scanning finalized day partitions.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tankledger.functions.days import local_day_start
from tankledger.jobs.compaction import COMPACTION
from tankledger.jobs.publishing import publish_opening_version
from tankledger.jobs.refresh import run_cycle
from tankledger.jobs.run import Run
from tankledger.jobs.upkeep import migrate_time_zone
from tankledger.operators.snapshots import collect_distinct_days
from tankledger.schemas import LONG, RESPONSES
from tankledger.sources.versions import Versions
from tankledger.streaming.batches import StreamingJob

# Deduplicated responses, partitioned by fetch day and tagged with the ID of the batch that ingested them.
_SEEN_RESPONSES = replace(RESPONSES, types=RESPONSES.types | {"batch": LONG})


def _store_new_responses(
    stream: StreamingJob, batch_df: DataFrame, batch_id: int
) -> list[int]:
    """Deduplicate and store the batch's new responses, and return their local fetch days."""
    store = stream.store
    fetch_days = collect_distinct_days(
        batch_df.selectExpr(f"{RESPONSES.filed_by} AS day"), "day"
    )
    new_df = batch_df.dropDuplicates(RESPONSES.key).join(
        store.read(_SEEN_RESPONSES, fetch_days), RESPONSES.key, "left_anti"
    )
    store.append(_SEEN_RESPONSES, new_df.withColumn("batch", lit(batch_id)))
    ingested_df = store.read(_SEEN_RESPONSES, fetch_days).filter(f"batch = {batch_id}")
    return collect_distinct_days(
        ingested_df.select(
            local_day_start(col("fetched_at"), stream.warehouse.zone).alias("day")
        ),
        "day",
    )


def _require_sole_writer(versions: Versions, last_written_version: int) -> None:
    conflicting_labels = {
        versions.label(version)
        for version in range(last_written_version + 1, versions.number + 1)
    } - {COMPACTION}
    if (
        conflicting_labels
        and versions.label(versions.number) != f"restore {last_written_version}"
    ):
        raise RuntimeError(
            f"Correcting a day would undo what other jobs published ({', '.join(sorted(conflicting_labels))}). Restore version"
            f" {last_written_version} of {versions.root}, and let them write to a folder of their own."
        )


def run_daily_cycles(
    responses_df: DataFrame,
    stream: StreamingJob,
    time_zone: str,
    period_days: Sequence[int],
) -> None:
    """Update all daily cycle tables by running a cycle for each day in `time_zone` that has responses."""
    warehouse = stream.warehouse
    versions = warehouse.keep_versions()
    with warehouse.transaction("opening tables"):
        migrate_time_zone(warehouse, time_zone)
        publish_opening_version(warehouse, period_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = warehouse.note(stream.name) or {
            "batch": -1,
            "days": [],
            "version": versions.number,
        }
        if batch_id <= progress["batch"] or not (
            affected_days := _store_new_responses(stream, batch_df, batch_id)
        ):
            return
        _require_sole_writer(versions, progress["version"])
        days = sorted({*progress["days"], *affected_days})
        with warehouse.transaction(f"{stream.name} batch {batch_id}"):
            if stale_days := [
                day for day in progress["days"] if day >= affected_days[0]
            ]:
                versions.rewind(str(stale_days[0]))
            for day in days[days.index(affected_days[0]) :]:
                versions.set_savepoint(str(day))
                run_cycle(
                    Run(
                        warehouse,
                        datetime.fromtimestamp(day, ZoneInfo(time_zone)).date(),
                        period_days,
                        stream.store,
                    )
                )
            warehouse.write_note(
                stream.name,
                {"batch": batch_id, "days": days, "version": versions.number + 1},
            )

    stream.run(responses_df, process_batch)
