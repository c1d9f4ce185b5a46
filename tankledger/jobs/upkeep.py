"""Warehouse maintenance jobs: migrate the time zone, archive old snapshots, and purge deleted accounts."""

from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tankledger.functions.days import SECONDS_PER_DAY, Period, from_wall_clock
from tankledger.jobs.opening import REMOVED_DUPLICATES, OPENING_SNAPSHOT, as_copy
from tankledger.jobs.refresh import (
    CORRECTION,
    FINISHED_STEPS,
    require_no_open_correction,
)
from tankledger.jobs.settled import unsettle
from tankledger.operators import mentions
from tankledger.operators.joins import broadcast_if_small, prepare_lookup, union_all
from tankledger.operators.snapshots import (
    collect_distinct_days,
    find_superseded_snapshots,
)
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    ARCHIVES,
    BLACKLIST,
    CHANGE_FEEDS,
    CLAN_MEMBERS,
    CLANS,
    HISTORIES,
    PAIR_FEATURES,
    PLAYER_KEY,
    RESPONSES,
    RUN_DAYS,
    Table,
    daily_aggregates,
    long_columns,
)
from tankledger.sources.files import Files
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics
from tankledger.sources.tables import empty_table, stored_period_days
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming.batches import STREAMS_DIR
from tankledger.streaming.ingest import (
    SUPERSEDED_SNAPSHOTS,
    PURGED_PLAYERS,
    INITIAL_HIGH_WATER_MARKS,
)

_PLAYER_TABLES = [*HISTORIES, CLAN_MEMBERS, BLACKLIST]
_PURGE = "purge"
_PLAYERS_TO_PURGE = Table("players_to_purge", long_columns(PLAYER_KEY), PLAYER_KEY)


def _list_derived_tables(warehouse: Warehouse) -> list[Table]:
    """List the archive and dated aggregate tables that exist in the warehouse."""
    period_days = stored_period_days(warehouse.spark, warehouse.root, warehouse.source)
    return list(
        filter(
            warehouse.has,
            [*ARCHIVES.values(), *daily_aggregates(period_days), PAIR_FEATURES],
        )
    )


def migrate_time_zone(warehouse: Warehouse, zone: str) -> None:
    """Convert every stored day to midnight of the same date in `zone`, and use that zone for all later runs.

    Only UTC midnights are converted, so a restart never shifts a day twice. Other jobs are blocked until it completes.
    """
    state = warehouse.note("time_zone") or {"zone": warehouse.zone, "complete": True}
    if state == {"zone": zone, "complete": True}:
        return
    if state["zone"] not in ("UTC", zone):
        raise ValueError(
            f"The days of {warehouse.root} have been moved to {state['zone']} already."
        )
    require_no_open_correction(warehouse)
    tables = [
        *HISTORIES,
        CLANS,
        RUN_DAYS,
        *_list_derived_tables(warehouse),
        *filter(warehouse.has, [FINISHED_STEPS]),
    ]
    # Fail on an invalid path or time zone before marking the migration as in progress.
    table_dfs = {table: warehouse.read(table) for table in tables}
    _ = ZoneInfo(zone)

    def migrate_table(table: Table) -> None:
        day_column = table.partition or (
            "date_int" if table is RUN_DAYS else "collected_date"
        )
        local_day = when(
            col(day_column) % SECONDS_PER_DAY == 0,
            from_wall_clock(col(day_column), zone),
        ).otherwise(col(day_column))
        if table.partition and warehouse.owns(table):
            days = [day for day in warehouse.days(table) if day % SECONDS_PER_DAY == 0]
            warehouse.replace(
                table,
                warehouse.read(table, days).withColumn(day_column, local_day),
                days,
            )
        else:
            warehouse.replace(table, table_dfs[table].withColumn(day_column, local_day))

    with warehouse.transaction(f"move to {zone}"):
        warehouse.write_note("time_zone", {"zone": zone, "complete": False})
        warehouse.write_note(OPENING_SNAPSHOT, None)
        run_concurrently(
            warehouse.spark, *[partial(migrate_table, table) for table in tables]
        )
        warehouse.write_note("time_zone", {"zone": zone, "complete": True})


def archive_history(warehouse: Warehouse, table: Table, longest: Period) -> int:
    """Move superseded snapshots to the archive and return their count. Partitions from the cutoff on are untouched.

    Rows are upserted into the archive before being deleted from the history, so a restart cannot lose or duplicate any.
    """
    keys = find_superseded_snapshots(warehouse.read(table), table.ids, longest)
    keys, count, days = checkpoint_with_metrics(
        keys, "count(*)", "collect_set(collected_date)"
    )
    if count or not warehouse.owns(table):
        keys = broadcast_if_small(keys, count)
        warehouse.splice(
            ARCHIVES[table],
            keys,
            warehouse.read(table, days).join(keys, table.key, "left_semi"),
            days,
        )
        warehouse.splice(table, keys, partitions=days)
    return count


def _find_player_references(warehouse: Warehouse) -> DataFrame:
    row_refs = [
        warehouse.read(table).selectExpr(f"'{table.name}' AS place", "player_id")
        for table in _PLAYER_TABLES
    ]
    list_refs = mentions.find_list_references(
        warehouse.read(CLANS), warehouse.read(RESPONSES)
    )
    return union_all([list_refs, *row_refs]).filter("player_id IS NOT NULL")


def _purge_rows(store: Warehouse, table: Table, players: DataFrame) -> None:
    days = table.partition and collect_distinct_days(
        store.read(table).join(players, PLAYER_KEY, "left_semi"), table.partition
    )
    store.splice(table, players, partitions=days)


def _purge_feed(warehouse: Warehouse, feed: Table, players: DataFrame) -> None:
    """Purge the players from a change feed, keeping only the key-only tombstones that consumers need."""
    change_ids = collect_distinct_days(
        warehouse.read(feed).join(players, PLAYER_KEY, "left_semi"), "change"
    )
    deletes = (
        warehouse.read(feed, change_ids)
        .join(players, PLAYER_KEY, "left_semi")
        .filter("sign < 0")
    )
    warehouse.splice(
        feed,
        players,
        deletes.select(*feed.key, "sign", "change").to(feed.schema),
        change_ids,
    )


def _purge_streams(warehouse: Warehouse, players: DataFrame) -> None:
    """Delete the players from the ingest streams' tables and mark their state for removal on each stream's next run."""
    for folder in Files(warehouse.spark).glob(f"{warehouse.root}/{STREAMS_DIR}/*"):
        if (store := Warehouse(warehouse.spark, folder)).has(PURGED_PLAYERS):
            for table in filter(
                store.has,
                [*INITIAL_HIGH_WATER_MARKS.values(), *SUPERSEDED_SNAPSHOTS.values()],
            ):
                _purge_rows(store, table, players)
            store.append(PURGED_PLAYERS, players)


def _purge_all_stores(
    warehouse: Warehouse, players: DataFrame, player_refs: DataFrame
) -> None:
    list_refs = player_refs.filter("holder IS NOT NULL")
    days = (
        collect_distinct_days(list_refs.filter("day IS NOT NULL"), "day")
        if warehouse.owns(RESPONSES)
        else None
    )
    tables = [
        table
        for table in [*_PLAYER_TABLES, *_list_derived_tables(warehouse)]
        if "player_id" in table.types
    ]
    snapshot_stores = [warehouse.annex(OPENING_SNAPSHOT), warehouse.annex(CORRECTION)]
    copies = [
        (store, table)
        for store in snapshot_stores
        for table in filter(store.has, [*map(as_copy, tables), REMOVED_DUPLICATES])
    ]
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            CLANS,
            mentions.remove_players_from_clans(warehouse.read(CLANS), list_refs),
        ),
        partial(
            warehouse.replace,
            RESPONSES,
            mentions.remove_players_from_responses(
                warehouse.read(RESPONSES, days), list_refs
            ),
            days,
        ),
        *[partial(_purge_rows, warehouse, table, players) for table in tables],
        *[partial(_purge_rows, store, table, players) for store, table in copies],
        *[partial(unsettle, warehouse, table) for table in HISTORIES],
        partial(_purge_streams, warehouse, players),
    )
    for feed in filter(warehouse.owns, CHANGE_FEEDS.values()):
        _purge_feed(warehouse, feed, players)


def purge_deleted_accounts(warehouse: Warehouse) -> DataFrame:
    """Purge accounts that no longer exist in the API from all tables and responses. Returns counts per `place`.

    Their rows are also deleted from the archives, per-player aggregates, change feeds, and the internal state of the
    cycle and ingest streams. The player IDs and counts are persisted first because the purge deletes the data they are
    derived from, and a restart resumes with those saved values.
    """
    if warehouse.versions:
        raise ValueError(
            f"The earlier versions of {warehouse.root} would keep the players; purge into a new folder."
        )
    spark = warehouse.spark
    staging = warehouse.annex(_PURGE)
    tables = [*_PLAYER_TABLES, CLANS, RESPONSES]
    for table in tables:
        warehouse.check_layout(table)
    if (removed_counts := warehouse.note(_PURGE)) is None:
        staging.replace(
            _PLAYERS_TO_PURGE, mentions.find_deleted_accounts(warehouse.read(RESPONSES))
        )
    players = prepare_lookup(staging.read(_PLAYERS_TO_PURGE))
    player_refs = checkpoint(
        _find_player_references(warehouse).join(players, PLAYER_KEY, "left_semi")
    )
    if removed_counts is None:
        removed_counts = dict(player_refs.groupBy("place").count().collect())
        warehouse.write_note(_PURGE, removed_counts)
    if removed_counts or not all(map(warehouse.owns, tables)):
        _purge_all_stores(warehouse, players, player_refs)
    staging.replace(_PLAYERS_TO_PURGE, empty_table(spark, _PLAYERS_TO_PURGE))
    warehouse.write_note(_PURGE, None)

    sources = [*(table.name for table in _PLAYER_TABLES), *mentions.LIST_SOURCES]
    count_structs = ", ".join(
        f"struct('{source}' place, {removed_counts.get(source, 0)}L mentions_removed)"
        for source in sources
    )
    remaining = _find_player_references(warehouse).groupBy("place")
    remaining = remaining.agg(
        expr("count(*) AS mentions_kept"),
        expr("count(DISTINCT player_id) AS players_kept"),
    )
    return (
        spark.sql(f"SELECT inline(array({count_structs}))")
        .join(remaining, "place", "left")
        .fillna(0)
    )
