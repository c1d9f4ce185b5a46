"""Tests for in-place time zone migration, archiving and purging, with a failure injected after each write."""

import json
from datetime import date

import pytest

from tankledger.functions.days import Period, midnight_epoch
from tankledger.jobs import refresh
from tankledger.jobs.opening import OPENING_SNAPSHOT, as_copy
from tankledger.jobs.upkeep import migrate_time_zone
from tankledger.plans import aggregates, aggregates_sql, responses, upkeep, upkeep_sql
from tankledger.plans.defaults import RUN_DAY
from tankledger.plans.refresh import import_tables, move_to_local_days
from tankledger.schemas import (
    CLANS,
    PLAYERS,
    RESPONSES,
    RUN_DAYS,
    player_period_table,
    tank_period_table,
)
from tankledger.sources.responses import ACCOUNT_INFO, CLAN_INFO, TANK_STATS
from tankledger.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    assert_matches_sql,
    data_files,
    day,
    response,
    run_with_injected_failures,
    values,
    write_tables,
)

BERLIN = "Europe/Berlin"


def test_time_zone_migration_handles_dst_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    dst_day = date(2024, 3, 31)
    earlier_day = date(2024, 3, 1)
    start = midnight_epoch(dst_day, BERLIN)
    response_rows = [
        response(n, ACCOUNT_INFO, start + s, {n: {}})
        for n, s in enumerate([-1, 0, 23 * 3600 - 1, 23 * 3600])
    ]
    source = write_tables(
        tmp_path / "in",
        api_responses=response_rows,
        players=[dict(player_id=9, collected_date=midnight_epoch(earlier_day))],
        clans=[
            dict(clan_id=1, collected_date=midnight_epoch(earlier_day)),
            dict(clan_id=2),
        ],
    )
    import_tables(spark, source, warehouse_dir := tmp_path / "ledger")
    run_with_injected_failures(
        monkeypatch, lambda: migrate_time_zone(Warehouse(spark, warehouse_dir), BERLIN)
    )
    move_to_local_days(spark, warehouse_dir, warehouse_dir, run_day=dst_day)
    warehouse = Warehouse(spark, warehouse_dir)
    migrated_date = midnight_epoch(earlier_day) - 3600
    assert values(warehouse.read(PLAYERS), *PLAYERS.key) == [
        (1, start),
        (2, start),
        (9, migrated_date),
    ]
    assert values(warehouse.read(CLANS), "collected_date") == [
        (migrated_date,),
        (None,),
    ]
    assert values(warehouse.read(RUN_DAYS)) == [(start, dst_day)]
    assert values(
        responses.active_players(spark, warehouse_dir, dst_day), "player_id"
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="already"):
        migrate_time_zone(warehouse, "Asia/Tokyo")


def test_period_jobs_and_backfills_use_local_midnight_cutoff(spark, tmp_path):
    time_zone = "America/New_York"
    cutoff = Period.ending(RUN_DAY, 60, time_zone).cutoff
    assert cutoff == day(-60) + 5 * 3600
    rows = [
        dict(
            player_id=1,
            tank_id=7,
            collected_date=day(offset),
            last_battle_time=time,
            battles=battles,
        )
        for offset, time, battles in [
            (-70, 0, 1),
            (-60, cutoff - 1, 10),
            (0, cutoff, 14),
        ]
    ]
    source = write_tables(
        tmp_path / "in", player_tanks_stats=rows, date_reference=[dict(date_int=TODAY)]
    )
    migrate_time_zone(
        Warehouse(spark, output_dir := tmp_path / "out", source), time_zone
    )
    expected = [(TODAY + 4 * 3600, 4)]
    assert (
        values(
            aggregates.tank_period_stats(spark, output_dir, period_days=[60]),
            "calculated_date",
            "battles",
        )
        == expected
    )
    aggregates.backfill_tank_period_stats(spark, source, output_dir, 60)
    assert (
        values(
            Warehouse(spark, output_dir).read(tank_period_table(60)),
            "calculated_date",
            "battles",
        )
        == expected
    )


def test_archiving_preserves_results_and_recent_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    import_tables(spark, awkward_dir, tmp_path)
    recent_files = {
        path
        for path in data_files(tmp_path)
        if path.parent.name >= f"collected_date={day(-90)}"
    }
    result = run_with_injected_failures(
        monkeypatch, lambda: upkeep.archive_old_snapshots(spark, tmp_path, tmp_path)
    )
    assert_matches_sql(result, awkward_dir, upkeep_sql.ARCHIVE_OLD_SNAPSHOTS)
    assert result.filter("archived").count() > 0 and recent_files < (
        files := data_files(tmp_path)
    )
    upkeep.archive_old_snapshots(spark, tmp_path, tmp_path)
    assert data_files(tmp_path) == files
    for name in ("tank_lifetime_stats", "tank_period_stats", "player_period_stats"):
        assert_matches_sql(
            getattr(aggregates, name)(spark, tmp_path),
            awkward_dir,
            getattr(aggregates_sql, name.upper()),
        )


def test_purge_removes_all_deleted_account_references_and_preserves_other_data(
    spark, tmp_path, monkeypatch
):
    def make_responses(*deleted_ids):
        """Build raw responses where player 5, if given, is deleted, player 6 reappears, and 5 is also a clan ID."""
        account = {
            "nickname": 'Ж "😀"',
            "clan_id": None,
            "statistics": {"rating": {"mm_rating": 0.1234567890123456}},
        }
        rows = [
            response(
                1,
                ACCOUNT_INFO,
                day(-1),
                {**dict.fromkeys(deleted_ids, account), 6: None},
            ),
            response(
                2, ACCOUNT_INFO, TODAY, {**dict.fromkeys(deleted_ids), 6: account}
            ),
            response(
                3,
                CLAN_INFO,
                TODAY,
                {
                    5: {
                        "members_ids": [*deleted_ids, 6, None, *deleted_ids],
                        "members_count": 4,
                    },
                    8: None,
                    9: {},
                },
            ),
            response(4, TANK_STATS, TODAY, dict.fromkeys(deleted_ids, [])),
            response(5, TANK_STATS, TODAY, {})
            | {"requested_ids": [None, *deleted_ids], "body": '{"data": {"5": '},
        ]
        return [*rows, rows[1]]

    def parse_bodies(rows):
        return [
            row
            | {
                "body": (
                    json.loads(row["body"]) if row["response_id"] < 5 else row["body"]
                )
            }
            for row in rows
        ]

    snapshots = [
        dict(
            player_id=5,
            tank_id=7,
            collected_date=day(-n),
            last_battle_time=day(-n),
            stat_all_battles=99 - n,
        )
        for n in (40, 0)
    ]
    tables = dict(
        players=snapshots,
        player_tanks_stats=snapshots,
        blacklist=snapshots,
        clan_members=snapshots[:1],
    )
    import_tables(
        spark,
        write_tables(tmp_path / "in", api_responses=make_responses(5), **tables),
        warehouse_dir := tmp_path / "ledger",
    )
    refresh.refresh_day(warehouse := Warehouse(spark, warehouse_dir), RUN_DAY)
    assert warehouse.read(player_period_table(30)).count() == 1
    assert values(
        run_with_injected_failures(
            monkeypatch,
            lambda: upkeep.purge_deleted_accounts(spark, warehouse_dir, warehouse_dir),
        )
    ) == [
        ("blacklist", 2, 0, 0),
        ("clan_members", 1, 1, 1),
        ("entries", 4, 3, 1),
        ("landed_rosters", 2, 1, 1),
        ("player_tanks_stats", 2, 0, 0),
        ("players", 2, 1, 1),
        ("requests", 5, 3, 1),
        ("stored_rosters", 2, 1, 1),
    ]
    stored = [
        row.asDict()
        for row in warehouse.read(RESPONSES).orderBy("response_id").collect()
    ]
    assert parse_bodies(stored) == parse_bodies(
        sorted(make_responses(), key=lambda row: row["response_id"])
    )
    assert values(
        warehouse.read(CLANS).filter("clan_id = 5"), "members_count", "members_ids"
    ) == [(4, [6, None])]
    assert (
        warehouse.read(player_period_table(30)).isEmpty()
        and warehouse.annex(OPENING_SNAPSHOT).read(as_copy(PLAYERS)).isEmpty()
    )
    assert (
        upkeep.purge_deleted_accounts(spark, warehouse_dir, warehouse_dir)
        .filter("mentions_removed > 0")
        .isEmpty()
    )
