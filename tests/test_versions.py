"""Versioned warehouse tests: readers always see a consistent version, even if writers fail or conflict."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tankledger.plans import (
    aggregates,
    aggregates_sql,
    quality,
    quality_sql,
    snapshots,
    streams,
    versions,
)
from tankledger.plans.refresh import import_tables
from tankledger.plans.refresh_sql import berlin_control_totals
from tankledger.schemas import CLAN_MEMBERS, ERROR_LOG, PLAYERS, RESPONSES
from tankledger.sources.files import Files
from tankledger.sources.responses import ACCOUNT_INFO, CLAN_INFO, TANK_STATS
from tankledger.sources.tables import read_stored
from tankledger.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    InjectedFailure,
    assert_matches_sql,
    data_files,
    day,
    make_df,
    append_data_file,
    response,
    values,
    write_tables,
)


def members(spark, *player_ids):
    return make_df(
        spark, CLAN_MEMBERS, [dict(player_id=player_id) for player_id in player_ids]
    )


def read_member_ids(spark, warehouse_dir):
    return [
        player_id
        for (player_id,) in values(
            read_stored(spark, warehouse_dir, CLAN_MEMBERS), "player_id"
        )
    ]


def test_transaction_commits_atomically_and_rejects_conflicting_writer(spark, tmp_path):
    (warehouse := Warehouse(spark, tmp_path)).keep_versions()
    warehouse.create(CLAN_MEMBERS, members(spark, 1))
    concurrent_writer = Warehouse(spark, tmp_path)
    with suppress(InjectedFailure), warehouse.transaction("fails"):
        warehouse.replace(CLAN_MEMBERS, members(spark, 2))
        warehouse.write_note("done", True)
        raise InjectedFailure
    with warehouse.transaction("changes nothing"):
        assert warehouse.note("done") is None
    with warehouse.transaction("succeeds"):
        warehouse.append(CLAN_MEMBERS, members(spark, 3))
        warehouse.upsert(CLAN_MEMBERS, members(spark, 3, 4))
        assert read_member_ids(spark, tmp_path) == [1]
    with pytest.raises(OSError):
        concurrent_writer.replace(CLAN_MEMBERS, members(spark, 5))
    assert [
        read_member_ids(spark, tmp_path / "_versions" / str(n))
        for n in warehouse.versions.kept()
    ] == [[1], [1, 3, 4]]


def test_expire_deletes_only_unreferenced_directories_from_current_run(spark, tmp_path):
    (previous_run := Warehouse(spark, tmp_path)).keep_versions()
    previous_run.create(CLAN_MEMBERS, members(spark, 0))
    (previous_run_file,) = data_files(tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    for player_id in (1, 2):
        warehouse.replace(CLAN_MEMBERS, members(spark, player_id))
    warehouse.versions.restore(1)
    assert list(map(Path, warehouse.versions.expire(1))) == [previous_run_file.parent]
    assert len(data_files(tmp_path)) == 2 and read_member_ids(spark, tmp_path) == [1]
    with pytest.raises(LookupError, match="expired"):
        warehouse.versions.restore(2)


def test_import_creates_queryable_versioned_warehouse(spark, awkward_dir, tmp_path):
    import_tables(spark, awkward_dir, tmp_path, keep_versions=True)
    assert Warehouse(spark, tmp_path).versions.kept() == range(1)
    assert_matches_sql(
        quality.column_profile(spark, tmp_path), awkward_dir, quality_sql.COLUMN_PROFILE
    )
    assert_matches_sql(
        aggregates.tank_period_stats(spark, tmp_path),
        awkward_dir,
        aggregates_sql.TANK_PERIOD_STATS,
    )


def test_publish_rejects_in_place_conversion_of_unversioned_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="without versions"):
        versions.publish_run(spark, write_tables(tmp_path), tmp_path)


def test_streaming_daily_cycle_handles_late_data_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def make_responses(first_id, day_offset, last_battle_time):
        counters = {"battles": last_battle_time - day(-9)}
        account = {"statistics": {"all": counters}}
        tank = {"tank_id": 7, "all": counters}
        return [
            response(
                first_id,
                CLAN_INFO,
                day(day_offset),
                {10: {"members_ids": [1, first_id], "members_count": first_id}},
            ),
            response(
                first_id + 1,
                ACCOUNT_INFO,
                day(day_offset),
                {1: account | {"last_battle_time": last_battle_time}},
            ),
            response(
                first_id + 2,
                TANK_STATS,
                day(day_offset),
                {1: [tank | {"last_battle_time": last_battle_time}]},
            ),
            response(first_id + 3, TANK_STATS, day(day_offset), {1: None})
            | {"body": ""},
        ]

    def run_stream():
        return streams.stream_daily_cycle(spark, data_dir, output_dir, period_days=[7])

    def publish_and_crash(files, location, value):
        write_json(files, location, value)
        if Path(location).parent.name == "_versions":
            raise InjectedFailure

    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_json = Files.write_json
    existing_rows = [
        dict(
            player_id=1,
            tank_id=7,
            collected_date=day(-9),
            last_battle_time=day(-9),
            battles=0,
        )
    ]
    append_data_file(data_dir, RESPONSES, make_responses(10, 1, TODAY))
    write_tables(data_dir, players=existing_rows, player_tanks_stats=existing_rows)
    assert_matches_sql(
        run_stream(), data_dir, berlin_control_totals(day(1) - 7200, 1, [7])
    )

    # Late data for the previous day contains the same battle, so the rows already written for it are retracted.
    append_data_file(data_dir, RESPONSES, make_responses(20, 0, TODAY))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "write_json", publish_and_crash)
        run_stream()
    append_data_file(data_dir, RESPONSES, make_responses(10, 1, TODAY))
    assert_matches_sql(
        run_stream(), data_dir, berlin_control_totals(TODAY - 7200, 2, [7])
    )
    warehouse = Warehouse(spark, output_dir)
    assert values(warehouse.read(PLAYERS), "collected_date") == [
        (day(-9) - 7200,),
        (TODAY - 7200,),
    ]
    assert (warehouse.versions.number, warehouse.read(ERROR_LOG).count()) == (2, 2)

    warehouse.replace(CLAN_MEMBERS, members(spark, 5))
    append_data_file(data_dir, RESPONSES, make_responses(30, 0, TODAY))
    with pytest.raises(
        StreamingQueryException, match="would undo what other jobs published"
    ):
        run_stream()
