"""Queries that decode landed API responses and build the collector's worklists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import midnight_epoch
from tankledger.jobs.run import Run
from tankledger.jobs.settled import read_current, read_history_for_change_detection
from tankledger.operators import changes, crawl, membership, monitoring
from tankledger.plans.defaults import RUN_DAY
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    ERROR_LOG,
    PLAYERS,
    RESPONSES,
    TANK_HISTORY,
)
from tankledger.sources import responses as decoders
from tankledger.sources.exports import export_single_dataset_report
from tankledger.sources.scratch import checkpoint
from tankledger.sources.tables import read_stored, read_table, read_tables
from tankledger.sources.warehouse import Warehouse


def _read_distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoders.deduplicate_responses(read_table(spark, data_dir, RESPONSES))


def _read_daily_responses(
    spark: SparkSession, data_dir: str, run_day: date
) -> decoders.ResponseDecoder:
    return Run(Warehouse(spark, source=data_dir), run_day).answers


def _export_rejected_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None, endpoint: str, name: str
) -> None:
    responses_df = decoders.filter_by_endpoints(
        read_table(spark, data_dir, RESPONSES), endpoint
    )
    export_single_dataset_report(
        decoders.get_rejected_entries(responses_df), out_dir, name
    )


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response envelope into one outcome per returned or failed ID."""
    return decoders.decode_envelope(_read_distinct_responses(spark, data_dir))


def decode_clans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode clan documents into typed rows and export invalid documents separately."""
    _export_rejected_entries(
        spark, data_dir, out_dir, decoders.CLAN_INFO, "rejected_clan_documents"
    )
    return membership.roster_as_json(
        decoders.ResponseDecoder(_read_distinct_responses(spark, data_dir)).clans()
    )


def decode_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode account documents into typed rows."""
    return decoders.ResponseDecoder(_read_distinct_responses(spark, data_dir)).players()


def decode_player_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode successful clan lookups into typed rows."""
    return decoders.ResponseDecoder(
        _read_distinct_responses(spark, data_dir)
    ).player_clans()


def decode_tank_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode tank lists into one typed row per played tank and export non-array payloads separately."""
    _export_rejected_entries(
        spark, data_dir, out_dir, decoders.TANK_STATS, "rejected_tank_payloads"
    )
    return decoders.ResponseDecoder(_read_distinct_responses(spark, data_dir)).tanks()


def rejected_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid entries from successful responses, with their rejection reasons."""
    return decoders.get_rejected_entries(read_table(spark, data_dir, RESPONSES)).drop(
        "payload"
    )


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types returned by each endpoint to detect schema drift."""
    return monitoring.profile_payload_fields(read_table(spark, data_dir, RESPONSES))


def changed_players(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Preview the player snapshots that the daily update would write."""
    run = Run(Warehouse(spark, source=data_dir), run_day)
    incoming_df = changes.build_incoming_players(
        run.answers, read_history_for_change_detection(run.warehouse, PLAYERS)
    )
    return incoming_df.filter("changed").drop("changed")


def changed_tank_stats(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Preview the tank snapshots that the daily update would write."""
    run = Run(Warehouse(spark, source=data_dir), run_day)
    active_df = run.warehouse.read(PLAYERS, [run.as_of])
    history_df = read_history_for_change_detection(
        run.warehouse, TANK_HISTORY, run.as_of
    )
    return (
        changes.build_incoming_tanks(run.answers, active_df, history_df)
        .filter("changed")
        .drop("changed")
    )


def departed_members(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return members missing from their clan's roster on the run day, with their new clan if known."""
    refreshed_clans_df = checkpoint(
        membership.get_refreshed_clans(_read_daily_responses(spark, data_dir, run_day))
    )
    return membership.find_departed_members(
        read_table(spark, data_dir, CLAN_MEMBERS), refreshed_clans_df
    )


def ingest_summary(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Summarize a day's ingestion by stage: successful, null and failed IDs; saved, unchanged and duplicate rows."""
    history_dfs = [
        read_stored(spark, data_dir, table) for table in (PLAYERS, TANK_HISTORY)
    ]
    return changes.summarize_ingest(
        _read_daily_responses(spark, data_dir, run_day), *history_dfs
    )


def crawl_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clans and players to request next, including those found only in the membership table."""
    clans_df, members_df, players_df = read_current(
        spark, data_dir, CLANS, CLAN_MEMBERS, PLAYERS
    )
    clan_worklist_df = crawl.build_clan_worklist(clans_df, members_df).selectExpr(
        "'clan' AS kind", "*"
    )
    return clan_worklist_df.union(
        crawl.build_player_worklist(players_df, members_df).selectExpr(
            "'player' AS kind", "*"
        )
    )


def crawl_schedule(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Schedule each player's next request: daily while active, backing off as idle time increases."""
    return crawl.build_crawl_schedule(
        *read_tables(spark, data_dir, PLAYERS, CLAN_MEMBERS), midnight_epoch(run_day)
    )


def active_players(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return players with a snapshot on `day` (default: all days), whose tank statistics are therefore due."""
    return crawl.active_players(
        read_table(spark, data_dir, PLAYERS), day and midnight_epoch(day)
    )


def pending_players(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return active players whose tank statistics are still missing for `day` (default: all days)."""
    return crawl.find_pending_players(
        *read_tables(spark, data_dir, PLAYERS, TANK_HISTORY),
        day and midnight_epoch(day)
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs to retry because no response included them on the day they were requested."""
    return crawl.build_retry_worklist(read_table(spark, data_dir, RESPONSES))


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by date, endpoint and code, with the most common message."""
    return crawl.summarize_error_log(read_table(spark, data_dir, ERROR_LOG))
