"""Incrementally ingest responses into the player and tank history tables, using the warehouse's time zone for days.

The result matches applying all responses in fetch order, regardless of arrival order. Each history table is scanned
once, on the first run. After that, per-player state determines the changes to apply (see `replay`). New rows are
appended, and a day partition is read only when an existing row must change.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from tankledger.jobs.errors import log_error_rows
from tankledger.operators.changes import CLAN_COLUMNS
from tankledger.operators.joins import broadcast_if_small, union_all
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    HISTORIES,
    PLAYER_KEY,
    PLAYERS,
    STRING,
    TANK_HISTORY,
    Table,
    long_columns,
)
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
    ResponseDecoder,
)
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.sources.tables import empty_table
from tankledger.streaming.batches import StreamingJob, apply_stateful_update
from tankledger.streaming.replay import revise_slots

# Per key, the battle time that the first incoming record must exceed and the date of the latest snapshot.
INITIAL_HIGH_WATER_MARKS = {
    table: Table(
        f"opening_{table.name}",
        long_columns([*table.ids, "known_time", "newest_date"]),
        table.ids,
    )
    for table in HISTORIES
}
# Backups of overwritten rows that predate the job, kept in case their replacements are later retracted.
SUPERSEDED_SNAPSHOTS = {
    table: replace(table, name=f"displaced_{table.name}") for table in HISTORIES
}
# Players to remove from the state store.
PURGED_PLAYERS = Table("forgotten_players", long_columns(PLAYER_KEY), PLAYER_KEY)

_HIGH_WATER_MARK_EXPRS = {
    PLAYERS: "max(last_battle_time)",
    TANK_HISTORY: "max_by(last_battle_time, collected_date)",
}


def ingest_tanks(responses_df: DataFrame, stream: StreamingJob) -> None:
    """Ingest a stream of responses into the tank history for all players, and log errors."""
    decoder = ResponseDecoder(responses_df, zone=stream.warehouse.zone)
    _ingest(
        stream, TANK_HISTORY, {"answer": decoder.tanks()}, decoder.problems(TANK_STATS)
    )


def ingest_players(responses_df: DataFrame, stream: StreamingJob) -> None:
    """Ingest a stream of responses into the player history, and log errors.

    Clan lookups are kept in state so they can be joined to account records regardless of which arrives first.
    """
    decoder = ResponseDecoder(responses_df, zone=stream.warehouse.zone)
    errors_df = decoder.problems(ACCOUNT_INFO).union(decoder.problems(CLAN_LOOKUP))
    _ingest(
        stream,
        PLAYERS,
        {"answer": decoder.players(), "lookup": decoder.player_clans()},
        errors_df,
    )


def _compute_initial_high_water_marks(stream: StreamingJob, table: Table) -> DataFrame:
    history_df = stream.warehouse.read(table)
    stream.warehouse.load(table)
    stream.take_note_of(table)
    return history_df.groupBy(table.ids).agg(
        expr(f"{_HIGH_WATER_MARK_EXPRS[table]} AS known_time"),
        expr("max(collected_date) AS newest_date"),
    )


def _days_with_actions_sql(*actions: str) -> str:
    return f"collect_set(if(action IN ({', '.join(map(repr, actions))}), collected_date, NULL))"


def _ingest(
    stream: StreamingJob,
    table: Table,
    inputs_by_kind: dict[str, DataFrame],
    errors_df: DataFrame,
) -> None:
    warehouse = stream.warehouse
    time_zone = stream.warehouse.zone
    # State depends on day boundaries, so migrating the warehouse to another time zone requires fresh state.
    stream = replace(stream, name=f"{stream.name}_{time_zone.replace('/', '_')}")
    store = stream.store
    superseded_table = SUPERSEDED_SNAPSHOTS[table]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (
            batch_df,
            error_count,
            action_count,
            affected_days,
            conflict_days,
            displace_days,
            restore_days,
            relabel_days,
        ) = checkpoint_with_metrics(
            batch_df,
            "count(problem)",
            "count(action)",
            "collect_set(collected_date)",
            _days_with_actions_sql("displace", "replace", "restore", "relabel"),
            *map(_days_with_actions_sql, ["displace", "restore", "relabel"]),
        )

        def select_keys(condition: str, *extra_columns: str) -> DataFrame:
            return broadcast_if_small(
                batch_df.filter(condition).select(*table.key, *extra_columns),
                action_count,
            )

        def write_history() -> None:
            # Back up only once per batch, since a previous attempt may already have overwritten the original rows.
            if displace_days and store.note("displaced") != batch_id:
                store.append(
                    superseded_table,
                    warehouse.read(table, displace_days).join(
                        select_keys("action = 'displace'"), table.key
                    ),
                )
                store.write_note("displaced", batch_id)
            insert_dfs = [
                batch_df.filter("action IN ('add', 'displace', 'replace')").select(
                    table.columns
                )
            ]
            if restore_days:
                superseded_df = store.read(superseded_table, restore_days).distinct()
                insert_dfs.append(
                    superseded_df.join(select_keys("action = 'restore'"), table.key)
                )
            if relabel_days:
                clan_updates_df = select_keys("action = 'relabel'", *CLAN_COLUMNS)
                insert_dfs.append(
                    warehouse.read(table, relabel_days)
                    .drop(*CLAN_COLUMNS)
                    .join(clan_updates_df, table.key)
                )
            stream.revise(
                table,
                select_keys("action IS NOT NULL"),
                union_all(insert_dfs),
                affected_days,
                conflict_days,
            )

        def write_error_log() -> None:
            if error_count:
                log_error_rows(
                    warehouse,
                    batch_df.filter("problem IS NOT NULL").select("problem.*"),
                )

        with warehouse.transaction(f"{stream.name} batch {batch_id}"):
            run_concurrently(warehouse.spark, write_history, write_error_log)

    inputs_by_kind = inputs_by_kind | {
        "opening": stream.seeds(
            INITIAL_HIGH_WATER_MARKS[table],
            partial(_compute_initial_high_water_marks, stream, table),
        ),
        "forget": stream.seeds(
            PURGED_PLAYERS, partial(empty_table, warehouse.spark, PURGED_PLAYERS)
        ),
    }
    input_streams = [
        df.withColumn("kind", lit(kind)) for kind, df in inputs_by_kind.items()
    ]
    update_func = partial(revise_slots, table is PLAYERS)
    changes_df = apply_stateful_update(
        input_streams, "player_id", update_func, table.schema.add("action", STRING)
    )
    stream.run(
        union_all([changes_df, errors_df.select(struct("*").alias("problem"))]),
        process_batch,
    )
