"""Test that deduplication preserves the layout of retained rows regardless of the number of duplicates."""

import pytest

from tankledger.jobs import ingest
from tankledger.schemas import PLAYERS
from tankledger.sources.warehouse import Warehouse
from tests.support import day, make_df, values


def make_history_with_duplicates(spark, duplicates_per_day):
    """Build a four-player history with the given number of duplicate battle times on each day after the first."""
    rows = [
        dict(
            player_id=player_id,
            collected_date=day(n),
            last_battle_time=0 if player_id < duplicate_count else n,
        )
        for n, duplicate_count in enumerate([0, *duplicates_per_day])
        for player_id in range(4)
    ]
    warehouse = Warehouse(spark)
    warehouse.create(PLAYERS, make_df(spark, PLAYERS, rows))
    retained_rows = [
        row
        for row in rows
        if row["last_battle_time"] or row["collected_date"] == day(0)
    ]
    return warehouse, sorted(
        (row["player_id"], row["collected_date"]) for row in retained_rows
    )


@pytest.mark.parametrize("broadcast_rows", [100, 3])
def test_retained_rows_are_not_shuffled(spark, monkeypatch, plans_run, broadcast_rows):
    monkeypatch.setattr("tankledger.operators.joins.BROADCAST_ROWS", broadcast_rows)
    warehouse, expected_keys = make_history_with_duplicates(spark, [2, 1, 0, 3])
    rebalance_count = plans_run().count("REBALANCE")
    assert ingest.clean_history(warehouse, PLAYERS).removed == 6
    assert (
        plans_run().count("REBALANCE") == rebalance_count > 0
        and "SortMergeJoin" not in plans_run()
    )
    assert values(warehouse.read(PLAYERS), *PLAYERS.key) == expected_keys
    assert [len(files) for files in warehouse.file_sizes(PLAYERS).values()] == [1] * 5


def test_deduplicates_partition_when_duplicates_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("tankledger.operators.joins.BROADCAST_ROWS", 2)
    warehouse, expected_keys = make_history_with_duplicates(spark, [1, 4, 2, 3])
    assert ingest.clean_history(warehouse, PLAYERS).removed == 10
    assert values(warehouse.read(PLAYERS), *PLAYERS.key) == expected_keys
