"""Test that unvalidated rows are upserted deterministically, without writing null or duplicate keys."""

import json
import re

import pytest

from tankledger.jobs import deliveries
from tankledger.jobs.importing import Dump, import_aggregates
from tankledger.plans.refresh import import_tables
from tankledger.plans.upkeep import merge_deliveries
from tankledger.schemas import (
    BLACKLIST,
    CLAN_MEMBERS,
    PLAYERS,
    TANK_LIFETIME_STATS,
    TANKS,
)
from tankledger.sources.exports import export_dataset
from tankledger.sources.warehouse import Warehouse
from tests.support import TODAY, data_files, day, make_df, values, write_tables


def write_delivery(delivery_dir, **tables):
    delivery_dir.mkdir()
    for name, rows in tables.items():
        (delivery_dir / f"{name}.json").write_text("\n".join(map(json.dumps, rows)))
    return str(delivery_dir)


def test_merge_reports_outcome_for_every_key_and_is_idempotent(spark, tmp_path):
    def make_player(player_id, battles, offset=0, **extra_fields):
        return dict(
            player_id=player_id,
            collected_date=day(offset),
            stat_all_battles=battles,
            **extra_fields,
        )

    nan_rating_row = make_player(2, 20, stat_rating_mm_rating=float("nan"))
    existing_rows = [
        make_player(1, 10, nickname="kept nowhere"),
        nan_rating_row,
        make_player(3, 30, -1),
    ]
    source = write_tables(
        tmp_path / "in",
        players=existing_rows,
        blacklist=[dict(player_id=1, tank_id=1)] * 2 + [{}],
    )
    delivery = write_delivery(
        tmp_path / "delivery",
        players=[
            make_player(1, 11, fetched_at=2, response_id=1),
            make_player(1, 99, fetched_at=1, response_id=2),
            nan_rating_row,
            *[make_player(4, battles) for battles in (41, 42, None)],
            *[make_player(None, 5)] * 2,
        ],
        blacklist=[dict(player_id=1, tank_id=2)],
    )
    warehouse = Warehouse(spark, out_dir := tmp_path / "out", source)
    warehouse.load(PLAYERS)
    unchanged_files = data_files(
        out_dir / "players.parquet" / f"collected_date={day(-1)}"
    )
    assert values(merge_deliveries(spark, source, out_dir, delivery, "json")) == [
        ("blacklist", "1,1", 0, "unchanged", None),
        ("blacklist", "1,2", 1, "inserted", None),
        ("players", f"1,{TODAY}", 2, "updated", 11),
        ("players", f"2,{TODAY}", 1, "unchanged", 20),
        ("players", f"3,{day(-1)}", 0, "unchanged", 30),
        ("players", f"4,{TODAY}", 3, "inserted", 42),
        ("players", f"null,{TODAY}", 2, "refused", None),
    ]
    assert values(warehouse.read(BLACKLIST)) == [(1, 1), (1, 2)]
    assert warehouse.read(PLAYERS).filter(
        "nickname IS NOT NULL"
    ).isEmpty() and unchanged_files < data_files(out_dir)

    files = data_files(out_dir / "players.parquet") | data_files(
        out_dir / "blacklist.parquet"
    )
    rerun_df = merge_deliveries(spark, source, out_dir, delivery, "json")
    assert {row.outcome for row in rerun_df.collect()} == {
        "unchanged",
        "refused",
    } and files < data_files(out_dir)
    rejected = [
        (name, json.loads(row), count)
        for name, row, count in values(warehouse.read(deliveries.REJECTED_ROWS))
    ]
    assert [
        (name, row.get("stat_all_battles"), count) for name, row, count in rejected
    ] == [
        ("blacklist", None, 1),
        ("players", 5, 2),
    ]
    assert set(rejected[1][1]) >= set(PLAYERS.columns)


def test_malformed_delivery_fails_before_any_write(spark, tmp_path):
    delivery = write_delivery(
        tmp_path / "delivery",
        clan_members=[dict(player_id=1)],
        tanks=[dict(tank_id="seven")],
    )
    with pytest.raises(Exception, match="seven"):
        merge_deliveries(
            spark, write_tables(tmp_path / "in"), tmp_path / "out", delivery, "json"
        )
    assert not (tmp_path / "out").exists()


def test_import_rejects_table_with_duplicate_key(spark, tmp_path):
    with pytest.raises(Exception, match="tanks cannot take the null or repeated key 7"):
        import_tables(
            spark,
            write_tables(tmp_path / "in", tanks=[dict(tank_id=7)] * 2),
            tmp_path / "out",
        )
    assert list(map(Warehouse(spark, tmp_path / "out").has, [TANKS, CLAN_MEMBERS])) == [
        False,
        True,
    ]


def test_aggregate_import_deduplicates_keys_and_scan_count_is_independent_of_day_count(
    spark, tmp_path, plans_run
):
    def import_and_count_total_scans(days):
        rows = [
            dict(tank_id=7, calculated_date=day(-n), players_count=1, battles=b)
            for n in days
            for b in (3, 4)
        ]
        dump_dir = tmp_path / str(len(days))
        export_dataset(
            make_df(spark, TANK_LIFETIME_STATS, [*rows, {}]),
            str(dump_dir / "tanks_stats.parquet"),
        )
        warehouse = Warehouse(spark, source=source)
        counts = import_aggregates(Dump(spark, str(dump_dir)), warehouse).drop(
            "table_name"
        )
        assert values(counts) == sorted(
            (day(-n), 1, int(n > 20), int(10 < n <= 20), 0) for n in days
        )
        assert values(warehouse.read(TANK_LIFETIME_STATS), "battles") == [(4,)] * len(
            days
        )
        return len(
            re.findall(
                r"ReadSchema: struct<player_id:bigint,tank_id:bigint,collected_date",
                plans_run(),
            )
        )

    history = [
        dict(
            player_id=1,
            tank_id=7,
            collected_date=day(-n),
            last_battle_time=battles,
            battles=battles,
        )
        for n, battles in [(20, 2), (10, 4)]
    ]
    source = write_tables(tmp_path / "in", player_tanks_stats=history)
    assert (
        2 * import_and_count_total_scans([0, 15])
        == import_and_count_total_scans(range(30))
        > 0
    )


@pytest.mark.parametrize("joins", ["salted"], indirect=True)
def test_aggregate_import_excludes_duplicate_snapshots_in_one_history_scan(
    spark, tmp_path, joins, plans_run
):
    history = [
        dict(
            player_id=player_id,
            tank_id=7,
            collected_date=day(-n),
            last_battle_time=battle_time,
            battles=battles,
        )
        for player_id in (1, 2)
        for n, battle_time, battles in [(3, 5, 1), (2, 6, 2), (1, 6, 9)]
    ]
    dump_df = make_df(
        spark,
        TANK_LIFETIME_STATS,
        [dict(tank_id=7, calculated_date=TODAY, players_count=2, battles=4)],
    )
    export_dataset(dump_df, str(tmp_path / "dump" / "tanks_stats.parquet"))
    warehouse = Warehouse(
        spark, source=write_tables(tmp_path / "in", player_tanks_stats=history)
    )
    counts = import_aggregates(Dump(spark, str(tmp_path / "dump")), warehouse)
    assert values(counts) == [("tanks_stats", TODAY, 1, 0, 0, 0)]
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<player_id:bigint,tank_id:bigint,collected_date",
                plans_run(),
            )
        )
        == 1
    )
