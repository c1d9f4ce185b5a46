"""Test that current-state queries read history summaries and match the results of a full history scan."""

import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tankledger.cli import commands
from tankledger.functions.days import Period, midnight_epoch
from tankledger.jobs.compaction import compact_table
from tankledger.jobs.settled import settle
from tankledger.parallel import run_concurrently
from tankledger.plans.aggregates import pair_deltas_from_zero, pair_period_deltas
from tankledger.plans.defaults import RUN_DAY
from tankledger.plans.snapshots import latest_before_period, latest_snapshot
from tankledger.schemas import HISTORIES, INPUT_TABLES, TANK_HISTORY
from tankledger.sources.warehouse import Warehouse
from tests.support import TODAY, assert_matches_sql, data_files, day, make_df, values
from tests.test_against_sql import TOLERANCES, get_reference_sql

READERS = """
    latest_snapshot latest_in_period latest_before_period current_player_tanks player_high_water changed_players
    changed_tank_stats crawl_worklists tank_lifetime_stats tank_period_stats player_period_stats pair_period_deltas
    restate_tank_period_stats pair_deltas_from_zero tank_profile top_tanks compare_by_tier compare_by_tank tier_rollup
    tank_trends tank_winrate_curves mastery_profile tank_leaderboards tank_co_play blacklist_candidates
    skill_adjusted_tank_strength compare_all_players_by_tier player_performance_index clan_leaderboard
    account_tank_reconciliation
""".split()


@pytest.fixture(scope="module")
def ledger(spark, awkward_dir) -> str:
    """Return the root of a warehouse whose history tables were summarised two days before the run day."""
    warehouse = Warehouse(spark, source=awkward_dir)
    run_concurrently(spark, *[partial(warehouse.load, table) for table in INPUT_TABLES])
    run_concurrently(
        spark,
        *[
            partial(settle, warehouse, table, Period(day(-2), 90))
            for table in HISTORIES
        ],
    )
    return warehouse.root


def reads_summary(df) -> bool:
    return any("_settled" in path for path in df.inputFiles())


def snapshots(spark, *offsets: int, zone: str = "UTC"):
    """Build one player-tank pair's snapshots at the given day offsets, assuming one battle per day, at noon."""
    days = {
        offset: midnight_epoch(RUN_DAY + timedelta(offset), zone) for offset in offsets
    }
    rows = [
        dict(collected_date=start, last_battle_time=start + 43_200, battles=100 + n)
        for n, start in days.items()
    ]
    return make_df(
        spark, TANK_HISTORY, [dict(player_id=1, tank_id=1) | row for row in rows]
    )


def test_readers_prune_summarised_partitions_are_read_only_and_match_sql(
    spark, awkward_dir, ledger, opened
):
    def check_query(name: str) -> None:
        assert_matches_sql(
            commands()[name](spark, ledger),
            awkward_dir,
            sql[name],
            TOLERANCES.get(name, 1e-9),
        )

    sql = get_reference_sql()
    files_before = set(Path(ledger.removeprefix("file:")).rglob("*"))
    run_concurrently(spark, *[partial(check_query, name) for name in READERS])
    history_paths = [
        path
        for path in opened
        if re.search(r"/(players|player_tanks_stats)\.parquet", path)
    ]
    assert history_paths and all(
        int(path.rpartition("=")[2]) >= day(-2) for path in history_paths
    )
    assert set(Path(ledger.removeprefix("file:")).rglob("*")) == files_before != set()


@pytest.mark.parametrize(
    "query",
    [latest_snapshot, latest_before_period, pair_period_deltas, pair_deltas_from_zero],
)
def test_only_recent_partitions_are_shuffled(spark, ledger, query):
    plan = query(spark, ledger)._jdf.queryExecution().executedPlan().toString()
    before_summary_scan, after_summary_scan = plan.split("Bucketed: true")
    assert (
        before_summary_scan.count("- Exchange"),
        after_summary_scan.count("- Exchange"),
    ) == (0, 1)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def test_earlier_days_and_longer_periods_fall_back_to_full_history(spark, zone):
    warehouse = Warehouse(spark)
    warehouse.write_note("time_zone", {"zone": zone, "complete": True})
    warehouse.create(TANK_HISTORY, snapshots(spark, -60, -50, -40, -20, -1, zone=zone))
    settle(warehouse, TANK_HISTORY, Period.ending(RUN_DAY - timedelta(1), 30, zone))
    for days_ago, days, baseline, uses_summary in [
        (0, 30, -40, True),
        (0, 45, -50, False),
        (25, 30, -60, False),
    ]:
        result_df = latest_before_period(
            spark, warehouse.root, RUN_DAY - timedelta(days_ago), days
        )
        assert (values(result_df, "collected_date"), reads_summary(result_df)) == (
            [(day(baseline),)],
            uses_summary,
        )


def test_versioned_summary_survives_compaction_and_is_invalidated_by_data_changes(
    spark,
):
    warehouse = Warehouse(spark)
    versions = warehouse.keep_versions()
    warehouse.create(TANK_HISTORY, snapshots(spark, -50, -5))
    warehouse.append(TANK_HISTORY, snapshots(spark, -5).replace(1, 2, "tank_id"))
    settle(warehouse, TANK_HISTORY, Period(TODAY, 30))
    files_before = data_files(Path(warehouse.root.removeprefix("file:")))
    compact_table(warehouse, TANK_HISTORY)
    assert data_files(Path(warehouse.root.removeprefix("file:"))) > files_before
    compacted_version = versions.pinned()
    warehouse.append(TANK_HISTORY, snapshots(spark, -40))
    for data_dir, battles, uses_summary in [
        (compacted_version, 45, True),
        (warehouse.root, 35, False),
    ]:
        result_df = pair_period_deltas(spark, data_dir, period_days=[30])
        assert (values(result_df, "battles"), reads_summary(result_df)) == (
            [(battles,)],
            uses_summary,
        )
