"""Reading the summary of a history table's settled partitions gives the same results as scanning them."""

import re
from datetime import timedelta

import pytest

from tankledger.functions.days import Period
from tankledger.jobs import ingest, refresh
from tankledger.jobs.settled import (
    Settled,
    read_history_for_change_detection,
    read_history_for_periods,
    settle,
)
from tankledger.operators.changes import pair_known_times, player_high_water
from tankledger.operators.periods import get_boundary_snapshots
from tankledger.operators.snapshots import latest_snapshot
from tankledger.plans.defaults import RUN_DAY
from tankledger.plans.refresh_sql import build_cycle_ctes, written_tables
from tankledger.schemas import (
    CLAN_MEMBERS,
    HISTORIES,
    PERIOD_DAYS,
    PLAYERS,
    RESPONSES,
    TANK_HISTORY,
    daily_aggregates,
)
from tankledger.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import TODAY, assert_matches_sql, day, make_df, values, write_tables


@pytest.mark.parametrize("joins", ["salted"], indirect=True)
def test_next_day_refresh_and_correction_skip_settled_partitions(
    spark, tmp_path, joins, opened
):
    tables = generate_edge_case_tables(6)
    second_day = RUN_DAY + timedelta(1)
    late_rows = [
        row
        for row in tables["api_responses"]
        if day(1) <= row["fetched_at"] and row["response_id"] % 3 == 0
    ]
    on_time_rows = [row for row in tables["api_responses"] if row not in late_rows]
    warehouse = Warehouse(
        spark,
        tmp_path / "out",
        write_tables(tmp_path / "in", **tables | {"api_responses": on_time_rows}),
    )
    refresh.refresh_day(warehouse, RUN_DAY)

    opened.clear()
    refresh.refresh_day(warehouse, second_day)
    assert refresh.correct_day(
        warehouse, second_day, make_df(spark, RESPONSES, late_rows)
    ).count()
    history_paths = [
        path
        for path in opened
        if re.search(r"/(in|out)/(players|player_tanks_stats)\.parquet", path)
    ]
    assert history_paths and all(
        int(path.rpartition("=")[2]) >= TODAY for path in history_paths
    )

    full_data_dir = write_tables(tmp_path / "all", **tables)
    expected = written_tables([TODAY, day(1)])
    for table in [CLAN_MEMBERS, *HISTORIES, *daily_aggregates(PERIOD_DAYS)]:
        sql = f"{build_cycle_ctes(2)} SELECT {', '.join(table.columns)} FROM {expected[table.name][0]}"
        assert_matches_sql(warehouse.read(table), full_data_dir, sql)


@pytest.mark.parametrize(
    ("table", "known_times"),
    [(PLAYERS, player_high_water), (TANK_HISTORY, pair_known_times)],
)
def test_incrementally_updated_summary_matches_full_history(
    spark, awkward_dir, table, known_times, opened
):
    def collect_results(df):
        boundary_df = get_boundary_snapshots(df, table.ids, ["collected_date"], periods)
        return values(boundary_df), values(latest_snapshot(df, table.ids), *table.key)

    warehouse = Warehouse(spark, source=awkward_dir)
    periods = [Period(TODAY, 7), Period(TODAY, 30)]
    warehouse.load(table)
    full_df = warehouse.read(table)
    settle(warehouse, table, Period(day(-35), 30))
    opened.clear()
    settle(warehouse, table, Period(day(-2), 30))
    assert min(int(path.rpartition("=")[2]) for path in opened) >= day(-35)

    pruned_df = read_history_for_periods(warehouse, table, TODAY, periods)
    assert (
        collect_results(pruned_df) == collect_results(full_df)
        and pruned_df.count() < full_df.count()
    )
    assert values(
        known_times(read_history_for_change_detection(warehouse, table, TODAY))
    ) == values(known_times(full_df))
    plan = (
        get_boundary_snapshots(pruned_df, table.ids, ["collected_date"], periods)
        ._jdf.queryExecution()
        .executedPlan()
    )
    plan_above_summary, recent_days_plan = plan.toString().split("Bucketed: true")
    assert ("Exchange" in plan_above_summary, recent_days_plan.count("Exchange")) == (
        False,
        1,
    )
    assert not Settled.of(warehouse, table, TODAY, Period(TODAY, 33).cutoff)
    assert not Settled.of(warehouse, table, day(-3))


def test_cleaning_removes_duplicates_of_settled_rows_and_changed_partition_invalidates_summary(
    spark,
):
    def make_snapshots(*times_by_day):
        rows = [
            dict(player_id=1, collected_date=day(n), last_battle_time=time)
            for n, time in times_by_day
        ]
        return make_df(spark, PLAYERS, rows)

    warehouse = Warehouse(spark)
    warehouse.create(PLAYERS, make_snapshots((-99, None), (-98, 5), (-97, 6)))
    ingest.clean_history(warehouse, PLAYERS)
    settle(warehouse, PLAYERS, Period(TODAY, 30))
    warehouse.append(PLAYERS, make_snapshots((0, None), (1, 5), (2, 7), (3, 7)))
    assert ingest.clean_history(warehouse, PLAYERS).removed == 3
    assert values(
        Settled.of(warehouse, PLAYERS, day(3)).rows(), "last_battle_time"
    ) == [(6,), (7,)]
    warehouse.append(PLAYERS, make_snapshots((-50, 7)))
    assert not Settled.of(warehouse, PLAYERS, day(3))
    assert ingest.clean_history(warehouse, PLAYERS).removed == 1
