"""Streams track a versioned warehouse through a change feed built from the partitions that differ between versions."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tankledger.operators.signed import replay_change_feed
from tankledger.plans import streams
from tankledger.schemas import BLACKLIST, CHANGE_FEEDS, TANK_HISTORY
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming.batches import StreamingJob
from tankledger.streaming.changes import feed_from_versions, subscribe_to_changes
from tests.support import InjectedFailure, day, make_df, values

FEED = CHANGE_FEEDS[TANK_HISTORY]


def make_tank_history(spark, *rows):
    snapshots = [
        dict(player_id=player, tank_id=7, collected_date=day(n), battles=count)
        for player, n, count in rows
    ]
    return make_df(spark, TANK_HISTORY, snapshots)


@pytest.fixture
def ledger(spark, tmp_path):
    (warehouse := Warehouse(spark, tmp_path / "ledger")).keep_versions()
    warehouse.create(TANK_HISTORY, make_tank_history(spark, (1, -9, 1), (2, -8, 10)))
    warehouse.create(
        BLACKLIST, make_df(spark, BLACKLIST, [dict(player_id=9, tank_id=7)])
    )
    return warehouse


def test_totals_track_published_and_restored_versions_and_ignore_failed_transactions(
    spark, ledger, tmp_path, opened
):
    def stream_battle_totals():
        opened.clear()
        return values(
            streams.stream_tank_totals(spark, ledger.root, tmp_path / "live"), "battles"
        )

    assert stream_battle_totals() == [(11,)]
    ledger.append(TANK_HISTORY, make_tank_history(spark, (1, 0, 2), (9, 0, 1000)))
    ledger.upsert(TANK_HISTORY, make_tank_history(spark, (1, 0, 3)), [day(0)])
    with suppress(InjectedFailure), ledger.transaction("fails"):
        ledger.append(TANK_HISTORY, make_tank_history(spark, (3, 0, 100)))
        raise InjectedFailure
    assert stream_battle_totals() == [(13,)]
    assert {
        path.rpartition("=")[2]
        for path in opened
        if f"{TANK_HISTORY.name}.parquet" in path
    } == {str(day(0))}
    ledger.versions.restore(0)
    assert stream_battle_totals() == [(11,)]
    assert len(list(tmp_path.glob("live/_streams/*"))) == 1


def test_change_feed_recovers_from_crash_and_expired_versions(
    spark, ledger, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise InjectedFailure

    def sync_feed_and_get_battles():
        feed_from_versions(store, ledger.root, TANK_HISTORY)
        return sorted(
            row.battles
            for row in replay_change_feed(store.read(FEED), TANK_HISTORY.key).collect()
        )

    store = Warehouse(spark, tmp_path / "store")
    assert sync_feed_and_get_battles() == sync_feed_and_get_battles() == [
        1,
        10,
    ] and store.days(FEED) == [0]
    ledger.append(TANK_HISTORY, make_tank_history(spark, (3, 0, 100)))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(store, "write_note", inject_failure)
        sync_feed_and_get_battles()
    ledger.versions.restore(0)
    assert sync_feed_and_get_battles() == [1, 10]
    ledger.replace(TANK_HISTORY, make_tank_history(spark, (2, -8, 20)), [day(-8)])
    ledger.versions.expire(1)
    assert sync_feed_and_get_battles() == [1, 20]


def test_running_stream_picks_up_newly_published_versions(spark, ledger, tmp_path):
    subscription = subscribe_to_changes(
        StreamingJob(
            Warehouse(spark, tmp_path / "live", ledger.root), "watch", every_seconds=1
        ),
        TANK_HISTORY,
    )
    seen, deadline = [], time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            subscription.stream.run,
            subscription.changes,
            lambda batch_df, _: seen.extend(values(batch_df, "battles")),
        )
        try:
            ledger.append(TANK_HISTORY, make_tank_history(spark, (3, 0, 100)))
            while (
                (100,) not in seen and not future.done() and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
    assert sorted(seen) == [(1,), (10,), (100,)]
