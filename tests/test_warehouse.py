"""Tests for key-based warehouse writes, exports and the shared scratch directory."""

import shutil
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from tankledger.operators.joins import upsert
from tankledger.schemas import CLAN_MEMBERS, COUNTERS, PLAYERS, TANK_HISTORY, TANKS
from tankledger.sources.exports import FORMATS, export_dataset
from tankledger.sources.scratch import new_scratch_path
from tankledger.sources.warehouse import Warehouse
from tests.awkward_data import TEXTS
from tests.support import data_files, day, make_df, values, write_tables

COMPARED_COLUMNS = ("player_id", "collected_date", "nickname")


def snapshots(*rows):
    return [
        dict(zip(COMPARED_COLUMNS, (player_id, day(offset), nickname)))
        for player_id, offset, nickname in rows
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "in",
        players=snapshots((1, -1, "old"), (1, 0, "old"), (2, 0, "old")),
        clan_members=[dict(player_id=1, clan_id=5)],
    )
    return Warehouse(spark, tmp_path / "out", source_dir)


def test_upsert_replaces_by_key_and_preserves_other_partitions_and_source(
    spark, warehouse, tmp_path
):
    warehouse.load(PLAYERS)
    previous_partition = (
        tmp_path / "out" / "players.parquet" / f"collected_date={day(-1)}"
    )
    files_before = data_files(previous_partition)
    source_bytes = (tmp_path / "in" / "players.parquet").read_bytes()
    for _ in range(2):
        warehouse.upsert(
            PLAYERS,
            make_df(spark, PLAYERS, snapshots((1, 0, None), (3, 0, "new"))),
            [day(0)],
        )
        stored_rows = values(warehouse.read(PLAYERS), *COMPARED_COLUMNS)
        assert stored_rows == [
            (1, day(-1), "old"),
            (1, day(0), None),
            (2, day(0), "old"),
            (3, day(0), "new"),
        ]
    assert data_files(previous_partition) == files_before != set()
    assert (tmp_path / "in" / "players.parquet").read_bytes() == source_bytes


def test_partition_can_be_emptied_and_repopulated(spark, warehouse):
    deleted_df = make_df(spark, PLAYERS, snapshots((1, -1, "back")))
    warehouse.splice(PLAYERS, deleted_df.select(PLAYERS.key), partitions=[day(-1)])
    assert values(warehouse.read(PLAYERS), "collected_date") == [(day(0),), (day(0),)]
    warehouse.upsert(PLAYERS, deleted_df, [day(-1)])
    assert values(warehouse.read(PLAYERS, [day(-1)]), "nickname") == [("back",)]


def test_read_latest_returns_latest_non_empty_partition(spark, warehouse):
    assert values(warehouse.read_latest(PLAYERS), "collected_date") == [
        (day(0),),
        (day(0),),
    ]
    warehouse.replace(PLAYERS, make_df(spark, PLAYERS, []), [day(0)])
    assert values(warehouse.read_latest(PLAYERS), "collected_date") == [(day(-1),)]


def test_replace_with_empty_dataframe_truncates_table(spark, warehouse):
    for table in (PLAYERS, CLAN_MEMBERS):
        warehouse.replace(table, make_df(spark, table, []))
        assert warehouse.read(table).isEmpty()


def test_failed_replace_preserves_existing_rows(warehouse):
    warehouse.load(CLAN_MEMBERS)
    failing_df = warehouse.read(CLAN_MEMBERS).withColumn(
        "clan_id", raise_error("made to fail").cast("bigint")
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(CLAN_MEMBERS, failing_df)
    assert values(warehouse.read(CLAN_MEMBERS)) == [(1, 5)]


def test_recovers_partition_from_staging_after_interrupted_commit(
    spark, warehouse, tmp_path
):
    warehouse.load(PLAYERS)
    expected = values(warehouse.read(PLAYERS))
    table_dir = tmp_path / "out" / "players.parquet"
    # Simulate a job killed mid-commit: one partition exists only in staging, and another is not yet committed.
    missing_partition, pending_partition = (
        f"collected_date={day(offset)}" for offset in (0, -1)
    )
    (table_dir / ".spark-staging-1" / pending_partition).mkdir(parents=True)
    (table_dir / ".spark-staging-1" / "_SUCCESS").touch()
    (table_dir / missing_partition).rename(
        table_dir / ".spark-staging-1" / missing_partition
    )
    assert values(Warehouse(spark, tmp_path / "out").read(PLAYERS)) == expected


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse, tmp_path):
    warehouse.load(CLAN_MEMBERS)
    table_dir = tmp_path / "out" / "clan_members.parquet"
    # Simulate a job killed after a task commit but before the job commit.
    shutil.copytree(
        table_dir / "part=all",
        table_dir / "_temporary" / "0" / "task_1_m_000000" / "part=killed",
    )
    warehouse.append(CLAN_MEMBERS, make_df(spark, CLAN_MEMBERS, [dict(player_id=2)]))
    assert values(warehouse.read(CLAN_MEMBERS)) == [(1, 5), (2, None)]


def test_scan_reads_only_requested_partition(spark, warehouse):
    warehouse.load(PLAYERS)
    today_df = warehouse.scan_snapshots(PLAYERS, day(0))
    assert [f"collected_date={day(0)}" in path for path in today_df.inputFiles()] == [
        True
    ]
    requested_df = make_df(spark, CLAN_MEMBERS, [dict(player_id=2)] * 2)
    assert values(
        warehouse.scan_snapshots(PLAYERS, day(0), requested_df), "player_id"
    ) == [(2,)]
    assert warehouse.scan_snapshots(PLAYERS, day(-9)).isEmpty()
    assert warehouse.scan_snapshots(PLAYERS).count() == 3


def test_scan_with_player_filter_reads_under_ten_percent_of_bytes(
    spark, tmp_path, bytes_read
):
    counter_exprs = [
        f"xxhash64(id, '{name}') % 1000000000 AS {name}" for name in COUNTERS[:4]
    ]
    history_df = spark.range(2_000_000, numPartitions=1).selectExpr(
        "id DIV 20 player_id", "id % 20 tank_id", *counter_exprs
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append(TANK_HISTORY, history_df.withColumn("collected_date", lit(day(0))))
    requested_df = spark.range(0, 100_000, 10_000).toDF("player_id")
    bytes_before = bytes_read()
    assert (
        len(warehouse.scan_snapshots(TANK_HISTORY, players=requested_df).collect())
        == 200
    )
    assert (
        bytes_read() - bytes_before
        < sum(path.stat().st_size for path in data_files(tmp_path)) / 10
    )

    cohorts_df = spark.range(1_500).selectExpr(
        "nullif(id % 3 * 45000 + id DIV 3, 0) AS player_id"
    )
    bytes_before = bytes_read()
    matched_rows = warehouse.scan_snapshots(
        TANK_HISTORY, players=cohorts_df.union(cohorts_df)
    ).collect()
    assert (
        bytes_read() - bytes_before
        < sum(path.stat().st_size for path in data_files(tmp_path)) / 10
    )
    assert sorted(row.player_id for row in matched_rows) == sorted(
        20 * [row.player_id for row in cohorts_df.dropna().collect()]
    )


@pytest.mark.parametrize("players", [(2, 2), (2, None)])
def test_upsert_rejects_duplicate_or_null_keys_without_writing(
    spark, warehouse, tmp_path, players
):
    warehouse.load(CLAN_MEMBERS)
    files_before = data_files(tmp_path)
    with pytest.raises(
        Exception, match="clan_members cannot take the null or repeated key"
    ):
        warehouse.upsert(
            CLAN_MEMBERS,
            make_df(
                spark,
                CLAN_MEMBERS,
                [dict(player_id=player_id) for player_id in players],
            ),
        )
    assert data_files(tmp_path) == files_before


def test_replace_rejects_export_without_warehouse_layout(spark, warehouse):
    with pytest.raises(ValueError, match="not laid out like a warehouse"):
        Warehouse(spark, warehouse.source).replace(PLAYERS, make_df(spark, PLAYERS, []))


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_strings_and_never_overwrites(spark, tmp_path, file_format):
    tanks_df = make_df(
        spark,
        TANKS,
        [
            dict(tank_id=n, tank_name=text)
            for n, text in enumerate([*TEXTS, "a\r\nb", '""', "\t"])
        ],
    )
    assert values(
        export_dataset(tanks_df, str(tmp_path / "tanks"), file_format)
    ) == values(tanks_df)
    with pytest.raises(AnalysisException, match="already exists"):
        export_dataset(tanks_df, str(tmp_path / "tanks"), file_format)


def make_fake_cluster_session(conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_scratch_path_requires_configured_checkpoint_dir():
    assert new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}))


memberships = st.dictionaries(st.integers(0, 6), st.none() | st.integers(0, 2))


@settings(max_examples=10, deadline=None, database=None)
@given(memberships, memberships)
def test_upsert_matches_dict_update(spark, current, incoming):
    current_df, incoming_df = [
        make_df(spark, CLAN_MEMBERS, [dict(player_id=p, clan_id=m[p]) for p in m])
        for m in (current, incoming)
    ]
    assert values(upsert(current_df, incoming_df, ["player_id"])) == sorted(
        (current | incoming).items()
    )
