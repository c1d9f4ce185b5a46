"""Test that dumps import into a warehouse and that queries return the same results as on the source files."""

import inspect
from datetime import date
from functools import partial

import pytest

from tankledger.cli import commands
from tankledger.jobs.importing import AGGREGATE_MISMATCHES, Dump
from tankledger.parallel import run_concurrently
from tankledger.plans import (
    aggregates,
    clans,
    players,
    quality,
    reports,
    responses,
    snapshots,
    tanks,
)
from tankledger.plans.quality_sql import COLUMN_PROFILE
from tankledger.plans.refresh import import_tables
from tankledger.plans.upkeep import adopt_stored_aggregates
from tankledger.schemas import (
    CLAN_MEMBERS,
    CLANS,
    ERROR_LOG,
    PAIR_FEATURES,
    REQUIRED_TABLES,
    TANK_LIFETIME_STATS,
    TANKS,
    player_period_table,
)
from tankledger.sources.exports import export_dataset
from tankledger.sources.warehouse import Warehouse
from tests.support import TODAY, assert_matches_sql, day, make_df, values, write_tables
from tests.test_against_sql import TOLERANCES, get_reference_sql

REQUIRED_TABLE_NAMES = [table.name for table in REQUIRED_TABLES]


@pytest.mark.parametrize("local_days", [False, True])
def test_imports_csv_dump_with_local_dates(spark, tmp_path, local_days):
    local_midnight = TODAY - 3 * 3600
    out_dir = tmp_path / "ledger"
    (tmp_path / "clans.csv").write_text(
        "tag,clan_id,name,members_count,leader_name,members_ids,collected_date\n"
        f'"",7," a ""b"",\nc",2,,"[5, null]",{local_midnight}\n'
    )
    (tmp_path / "error_log.csv").write_text(
        "id,timestamp,endpoint,error_field,error_code,error_message,ids\n1,9,e,f,c,m,i"
    )
    counts = import_tables(
        spark,
        tmp_path,
        out_dir,
        "csv",
        "Europe/Istanbul",
        REQUIRED_TABLE_NAMES,
        local_days=local_days,
    )
    assert values(counts.filter("row_count > 0")) == [
        ("clans", 1),
        ("error_log", 1),
        ("total", 2),
    ]
    warehouse = Warehouse(spark, out_dir)
    expected_day = local_midnight if local_days else TODAY
    assert values(warehouse.read(CLANS)) == [
        (7, ' a "b",\nc', "", 2, None, [5, None], expected_day)
    ]
    assert values(warehouse.read(ERROR_LOG)) == [(9, "e", "f", "c", "m", "i")]
    assert warehouse.zone == ("Europe/Istanbul" if local_days else "UTC")


def test_missing_table_raises_or_starts_empty_until_a_later_import(spark, tmp_path):
    out_dir = tmp_path / "ledger"
    (tmp_path / "tanks.json").write_text('{"tank_id": 1}')
    with pytest.raises(FileNotFoundError, match="player_tanks_stats, players"):
        import_tables(spark, tmp_path, out_dir, "json")
    assert not out_dir.exists()
    import_tables(spark, tmp_path, out_dir, "json", start_empty=REQUIRED_TABLE_NAMES)
    (tmp_path / "tanks.json").write_text('{"tank_id": 2}')
    (tmp_path / "clans.json").write_text('{"clan_id": 7, "members_ids": [3, null]}')
    (tmp_path / "players_stats_7d.json").write_text(
        f'{{"player_id": 3, "calculated_date": {TODAY}, "nickname": ""}}'
    )
    import_tables(spark, tmp_path, out_dir, "json")
    warehouse = Warehouse(spark, out_dir)
    assert values(warehouse.read(TANKS)) == [(1, None, None)]
    assert values(warehouse.read(CLANS), "clan_id", "members_ids") == [(7, [3, None])]
    assert values(warehouse.read(player_period_table(7)), "player_id", "nickname") == [
        (3, "")
    ]


def test_csv_files_are_splittable_unless_values_may_be_multiline(spark, tmp_path):
    (tmp_path / "clan_members.csv").write_text(
        "player_id,clan_id\n" + "3000000001,1000000\n" * 500_000
    )
    (tmp_path / "tanks.csv").write_text(
        "tank_id,tank_name,tier\n" + "7041,Some tank,10\n" * 500_000
    )

    def count_splits(table, **options):
        return (
            Dump(spark, tmp_path, "csv", **options)
            .read(table, "UTC")
            .rdd.getNumPartitions()
        )

    assert (
        count_splits(CLAN_MEMBERS) > 1
        and count_splits(TANKS) == 1
        and count_splits(TANKS, one_line_rows=True) > 1
    )


def test_warehouse_queries_match_sql_and_are_read_only(spark, awkward_dir, tmp_path):
    import_tables(spark, awkward_dir, tmp_path)
    # Simulate the staging directory of a concurrent writer that is mid-commit.
    (
        staged_partition := tmp_path
        / "players.parquet"
        / ".spark-staging-1"
        / "collected_date=0"
    ).mkdir(parents=True)
    (staged_partition.parent / "_SUCCESS").touch()
    files_before = set(tmp_path.rglob("*"))
    queries = commands([responses, snapshots, reports, quality, tanks, players, clans])
    queries |= {
        name: job
        for name, job in commands().items()
        if "out_dir" not in inspect.signature(job).parameters
    }

    def check_query(name):
        result = queries[name](spark, str(tmp_path))
        assert_matches_sql(
            result, awkward_dir, get_reference_sql()[name], TOLERANCES.get(name, 1e-9)
        )

    run_concurrently(
        spark,
        *[
            partial(check_query, name)
            for name in queries.keys() & get_reference_sql().keys()
        ],
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_column_profile_handles_empty_warehouse(spark, tmp_path):
    empty_source = write_tables(tmp_path / "in")
    import_tables(spark, empty_source, tmp_path / "ledger")
    assert_matches_sql(
        quality.column_profile(spark, tmp_path / "ledger"), empty_source, COLUMN_PROFILE
    )


def test_aggregate_import_preserves_values_and_reports_mismatches(spark, tmp_path):
    def make_snapshot(tank, offset, battles):
        return dict(
            player_id=1,
            tank_id=tank,
            collected_date=day(offset),
            last_battle_time=5,
            battles=battles,
            wins=1,
        )

    history = [
        make_snapshot(1, -2, 3),
        make_snapshot(2, -2, 3),
        make_snapshot(2, -1, 99),
        make_snapshot(3, -2, 3),
    ]
    source = write_tables(
        tmp_path / "in", player_tanks_stats=history, tanks=[dict(tank_id=1, tier=9)]
    )
    totals = [
        dict(tank_id=tank, players_count=1, battles=n, wins=1)
        for tank, n in [(1, 3), (2, 99), (4, 3)]
    ]
    features = [
        dict(
            player_id=1,
            tank_id=1,
            player_tank_battles=3,
            player_tank_winrate=0.3333333333,
        )
    ]
    dumps = {
        TANK_LIFETIME_STATS: totals,
        PAIR_FEATURES: features,
        player_period_table(7): [],
    }
    dumps = {
        table: make_df(
            spark, table, [row | {"calculated_date": TODAY} for row in dumps[table]]
        )
        for table in dumps
    }
    for table, df in dumps.items():
        export_dataset(df, f"{source}/{table.name}.csv", "csv")
    for expected_days in ([], [date(2020, 1, 1)]):
        counts = adopt_stored_aggregates(
            spark, source, tmp_path / "out", expected_days=expected_days
        )
        assert counts.count() == 3 + 3 * len(expected_days)
        assert values(
            counts.filter(f"calculated_date = {TODAY}").drop("calculated_date")
        ) == [
            ("player_tanks_analytics", 1, 0, 0, 2),
            ("players_stats_7d", 0, 0, 0, 0),
            ("tanks_stats", 3, 1, 1, 1),
        ]
    warehouse = Warehouse(spark, tmp_path / "out")
    assert [values(warehouse.read(table)) for table in dumps] == list(
        map(values, dumps.values())
    )
    mismatches_df = warehouse.read(AGGREGATE_MISMATCHES).filter(
        "table_name = 'tanks_stats'"
    )
    assert values(mismatches_df, "key_value", "finding", "changed_columns") == [
        (f"2,{TODAY}", "different", "battles"),
        (f"3,{TODAY}", "missing", None),
        (f"4,{TODAY}", "extra", None),
    ]
    top_tanks_df = aggregates.top_tanks(spark, tmp_path / "out", stored_profile=True)
    assert values(top_tanks_df, "position", "tank_id", "tank_battles") == [(1, 1, 3)]
    assert len(list(tmp_path.glob("out/reports/top_tanks_*"))) == 2
