"""Versions that differ only by cleaning are diffed correctly without scanning the unchanged rows."""

import pytest

from tankledger.jobs import ingest, publishing
from tankledger.schemas import PLAYERS
from tankledger.sources.warehouse import Warehouse
from tests.support import day, make_df, values

DELETED_SNAPSHOT_KEYS = [(1, day(1)), (1, day(2)), (2, day(1))]


def snapshots(spark, *rows):
    return make_df(
        spark,
        PLAYERS,
        [
            dict(player_id=p, collected_date=day(n), last_battle_time=t)
            for p, n, t in rows
        ],
    )


def make_cleaned_warehouse(spark, warehouse_dir):
    """Build a warehouse whose version 1 is version 0 cleaned, emptying one partition and removing a duplicated row."""
    (warehouse := Warehouse(spark, warehouse_dir)).keep_versions()
    rows = [
        (1, 0, 5),
        (1, 1, 5),
        (1, 2, 5),
        (2, 1, 6),
        (2, 1, 6),
        (3, 1, 7),
        (None, 1, 8),
    ]
    warehouse.create(PLAYERS, snapshots(spark, *rows))
    with warehouse.transaction("clean"):
        ingest.clean_history(warehouse, PLAYERS)
    return warehouse


def changes(warehouse, from_version, to_version):
    return values(
        publishing.diff_versions(warehouse, PLAYERS, from_version, to_version),
        *PLAYERS.key,
        "sign",
    )


@pytest.mark.parametrize("joins", ["broadcast", "salted"], indirect=True)
def test_version_diff_does_not_scan_cleaned_partitions(spark, tmp_path, joins, opened):
    warehouse = make_cleaned_warehouse(spark, tmp_path)
    cleaned_partitions = set(warehouse.home(PLAYERS).partition_folders(PLAYERS))
    opened.clear()
    assert changes(warehouse, 0, 1) == [
        (*key, -copies) for key, copies in zip(DELETED_SNAPSHOT_KEYS, [1, 1, 2])
    ]
    assert changes(warehouse, 1, 0) == [
        (*key, copies) for key, copies in zip(DELETED_SNAPSHOT_KEYS, [1, 1, 2])
    ]
    assert opened and not cleaned_partitions.intersection(opened)


def test_partition_modified_after_cleaning_is_diffed_in_full(spark, tmp_path):
    warehouse = make_cleaned_warehouse(spark, tmp_path)
    warehouse.append(PLAYERS, snapshots(spark, (1, 1, 5), (4, 1, 9)))
    assert changes(warehouse, 0, 2) == [
        (1, day(2), -1),
        (2, day(1), -2),
        (4, day(1), 1),
    ]
    assert changes(warehouse, 1, 2) == [(1, day(1), 1), (4, day(1), 1)]
