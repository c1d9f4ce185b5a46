"""Test that a change feed reconciles with its history table and that consumers never reread that table."""

import pytest

from tankledger.operators.signed import compute_net_changes
from tankledger.plans import streams
from tankledger.plans.aggregates import tank_lifetime_stats
from tankledger.plans.refresh import clean_tank_history, import_tables
from tankledger.plans.upkeep import purge_deleted_accounts
from tankledger.schemas import BLACKLIST, CHANGE_FEEDS, PLAYERS, RESPONSES, TANK_HISTORY
from tankledger.sources.responses import ACCOUNT_INFO, TANK_STATS
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming.streaks import MAX_GAP_SECONDS
from tests.support import (
    TODAY,
    InjectedFailure,
    day,
    make_df,
    response,
    values,
    write_tables,
)


def test_change_feed_reconciles_with_table_after_failed_writes(
    spark, tmp_path, monkeypatch
):
    def make_players_df(*nicknames):
        rows = [
            dict(player_id=n, collected_date=TODAY, nickname=nickname)
            for n, nickname in enumerate(nicknames)
        ]
        return make_df(
            spark,
            PLAYERS,
            [row | {"stat_rating_mm_rating": float("nan")} for row in rows],
        )

    def make_failing_overwrite(fail_after_write):
        def write(*args):
            if fail_after_write:
                original_overwrite(*args)
            raise InjectedFailure

        return write

    warehouse = Warehouse(spark, tmp_path)
    feed = CHANGE_FEEDS[PLAYERS]
    original_overwrite = Warehouse._overwrite
    warehouse.create(PLAYERS, make_players_df("a", None))
    warehouse.start_change_feed(PLAYERS)
    warehouse.upsert(PLAYERS, make_players_df("b", None, "c"), [TODAY])
    assert values(warehouse.read(feed, [1]), "nickname", "sign") == [
        ("a", -1),
        ("b", 1),
        ("c", 1),
    ]
    for nickname, fail_after_write in [("written", True), ("lost", False)]:
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(
                Warehouse, "_overwrite", make_failing_overwrite(fail_after_write)
            )
            warehouse.replace(PLAYERS, make_players_df(nickname), [TODAY])
    warehouse.append(
        PLAYERS, make_df(spark, PLAYERS, [dict(player_id=9, collected_date=day(1))])
    )
    assert values(warehouse.read(PLAYERS), "nickname") == [("written",), (None,)]
    assert values(
        compute_net_changes(warehouse.read(feed).drop("change")), "nickname", "sign"
    ) == [("written", 1), (None, 1)]


def test_live_totals_reflect_ingest_cleaning_blacklist_and_purge_without_reading_history(
    spark, tmp_path, opened
):
    def make_tank_response(response_id, player_id, battles):
        tank_stats = {
            "tank_id": 7,
            "last_battle_time": 10 + response_id,
            "all": {"battles": battles},
        }
        return response(
            response_id, TANK_STATS, TODAY + response_id, {player_id: [tank_stats]}
        )

    def refresh_and_verify_totals():
        opened.clear()
        totals_df = streams.stream_tank_totals(spark, warehouse_dir, warehouse_dir)
        assert not [path for path in opened if f"{TANK_HISTORY.name}.parquet" in path]
        expected_df = tank_lifetime_stats(spark, warehouse_dir).drop("calculated_date")
        assert values(totals_df.drop("last_collected_date")) == values(expected_df)
        return values(totals_df, "battles", "last_collected_date")

    history_rows = [
        dict(
            player_id=player_id,
            tank_id=7,
            collected_date=day(-n),
            last_battle_time=5,
            battles=battles,
        )
        for player_id, n, battles in [(1, 9, 1), (1, 8, 2), (2, 7, 10), (3, 6, 100)]
    ]
    source_dir = write_tables(
        tmp_path / "in",
        player_tanks_stats=history_rows,
        api_responses=[make_tank_response(1, 2, 20)],
    )
    import_tables(spark, source_dir, warehouse_dir := tmp_path / "ledger")
    warehouse = Warehouse(spark, warehouse_dir)
    streams.stream_tank_ingest(spark, warehouse_dir, warehouse_dir)
    assert values(
        streams.stream_tank_totals(spark, warehouse_dir, warehouse_dir), "battles"
    ) == [(122,)]

    deleted_account_response = response(3, ACCOUNT_INFO, TODAY, {2: None})
    warehouse.append(
        RESPONSES,
        make_df(
            spark, RESPONSES, [make_tank_response(2, 2, 30), deleted_account_response]
        ),
    )
    streams.stream_tank_ingest(spark, warehouse_dir, warehouse_dir)
    clean_tank_history(spark, warehouse_dir, warehouse_dir)
    assert refresh_and_verify_totals() == [(131, TODAY)]

    warehouse.append(
        BLACKLIST, make_df(spark, BLACKLIST, [dict(player_id=3, tank_id=7)])
    )
    purge_deleted_accounts(spark, warehouse_dir, warehouse_dir)
    assert refresh_and_verify_totals() == [(1, day(-9))]
    assert len(list(warehouse_dir.glob("_streams/live_totals*"))) == 1
    assert (
        warehouse.read(CHANGE_FEEDS[TANK_HISTORY])
        .filter("player_id = 2 AND battles IS NOT NULL")
        .isEmpty()
    )

    streams.stream_tank_ingest(spark, warehouse_dir, warehouse_dir)
    (stream_dir,) = warehouse_dir.glob("_streams/tank_ingest*")
    state_df = spark.read.format("statestore").load(str(stream_dir / "checkpoint"))
    assert values(state_df, "key.player_id") == [(1,), (3,)]
    assert values(
        spark.read.parquet(str(stream_dir / "opening_player_tanks_stats.parquet")),
        "player_id",
    ) == [(1,), (3,)]


def test_deleting_snapshot_splits_streak(spark, tmp_path):
    rows = [
        dict(
            player_id=1, collected_date=day(n), last_battle_time=1 + n * MAX_GAP_SECONDS
        )
        for n in range(3)
    ]
    (warehouse := Warehouse(spark, tmp_path)).create(
        PLAYERS, make_df(spark, PLAYERS, rows)
    )
    assert values(
        streams.stream_activity_streaks(spark, tmp_path, tmp_path), "sightings"
    ) == [(3,)]
    warehouse.replace(PLAYERS, make_df(spark, PLAYERS, []), [day(1)])
    assert values(
        streams.stream_activity_streaks(spark, tmp_path, tmp_path), "sightings"
    ) == [(1,), (1,)]
