"""Test that compaction changes the file layout without changing the data."""

import itertools
import math
import random

import pyarrow.parquet as pq

from tankledger.jobs import compaction, errors
from tankledger.plans.upkeep import compact_warehouse
from tankledger.schemas import CHANGE_FEEDS, ERROR_LOG, TANK_HISTORY
from tankledger.sources.warehouse import Warehouse
from tests.support import (
    arrow_table,
    data_files,
    day,
    make_df,
    run_with_injected_failures,
    values,
)

TARGET_FILE_BYTES = 60_000


def test_compacts_only_degraded_partitions_into_sorted_files_of_target_size(
    spark, tmp_path, monkeypatch
):
    def get_partition_dir(offset):
        return tmp_path / "player_tanks_stats.parquet" / f"collected_date={day(offset)}"

    def write_partition(offset, *player_ids_per_file):
        get_partition_dir(offset).mkdir(parents=True)
        for file_index, player_ids in enumerate(player_ids_per_file):
            rows = [
                dict(player_id=player_id, tank_id=7, battles=rng.getrandbits(40))
                for player_id in player_ids
            ]
            table = arrow_table(TANK_HISTORY, rows).drop_columns("collected_date")
            pq.write_table(
                table, get_partition_dir(offset) / f"part-{file_index}.parquet"
            )

    rng = random.Random(1)
    warehouse = Warehouse(spark, tmp_path)
    write_partition(0, [1, 2, 3])
    write_partition(1, [2, 1])
    write_partition(2, *[range(start, 20_000, 40) for start in range(40)])
    write_partition(3, range(20_000))
    write_partition(4, range(0, 8_000, 2), range(1, 8_000, 2))
    warehouse.start_change_feed(TANK_HISTORY)
    original_rows = values(warehouse.read(TANK_HISTORY))
    healthy_files = data_files(get_partition_dir(0))

    report = run_with_injected_failures(
        monkeypatch,
        lambda: compact_warehouse(spark, tmp_path, tmp_path, TARGET_FILE_BYTES),
    ).collect()
    assert (
        values(warehouse.read(TANK_HISTORY)) == original_rows
        and data_files(get_partition_dir(0)) == healthy_files
    )
    assert sorted(row.row_count for row in report) == [2, 3, 8_000, 20_000, 20_000]
    assert warehouse.days(CHANGE_FEEDS[TANK_HISTORY]) == [0]
    for files in map(data_files, map(get_partition_dir, range(5))):
        sizes = [path.stat().st_size for path in files]
        assert (
            len(sizes) <= math.ceil(2 * sum(sizes) / TARGET_FILE_BYTES)
            and max(sizes) <= 2 * TARGET_FILE_BYTES
        )
        player_ids = list(
            itertools.chain(
                *sorted(pq.read_table(path)["player_id"].to_pylist() for path in files)
            )
        )
        assert player_ids == sorted(player_ids)

    files = data_files(tmp_path)
    compact_warehouse(spark, tmp_path, tmp_path, TARGET_FILE_BYTES)
    assert data_files(tmp_path) == files


def test_compaction_preserves_fingerprint_of_versioned_partition(spark, tmp_path):
    (warehouse := Warehouse(spark, tmp_path)).keep_versions()
    for player_id in (2, 1):
        warehouse.append(
            TANK_HISTORY,
            make_df(
                spark, TANK_HISTORY, [dict(player_id=player_id, collected_date=day(0))]
            ),
        )
    report_df = compact_warehouse(spark, tmp_path, tmp_path)
    assert values(report_df, "row_count", "files_before", "files_after") == [(2, 2, 1)]
    assert Warehouse(spark, tmp_path).fingerprints(
        TANK_HISTORY
    ) == warehouse.fingerprints(TANK_HISTORY)


def test_error_log_stays_compacted_and_deduplicated_across_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "SMALL_FILES", 3)
    warehouse = Warehouse(spark, tmp_path)
    for batch in range(10):
        error_rows = [
            dict(logged_at=n, response_id=n, ids="1") for n in (batch, batch // 2)
        ]
        errors.log_error_rows(
            warehouse, make_df(spark, errors.ERROR_LOG_WITH_RESPONSE_ID, error_rows)
        )
        assert len(data_files(tmp_path)) <= 3
    assert values(warehouse.read(ERROR_LOG), "logged_at") == [(n,) for n in range(10)]
