"""Test that jobs can be interrupted, resumed and rerun without losing or duplicating data."""

import csv
import logging
import re
from collections import Counter
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tankledger.functions.days import Period
from tankledger.functions.metrics import METRICS
from tankledger.jobs import aggregates, ingest, refresh
from tankledger.jobs.counts import StepCounts
from tankledger.jobs.run import Run
from tankledger.operators.totals import tank_totals_and_periods
from tankledger.plans import aggregates as aggregate_plans
from tankledger.plans import aggregates_sql, refresh_sql, reports, reports_sql
from tankledger.plans import refresh as refresh_plans
from tankledger.plans.defaults import RUN_DAY
from tankledger.schemas import (
    BLACKLIST,
    CLAN_MEMBERS,
    ERROR_LOG,
    PAIR_FEATURES,
    PLAYERS,
    RESPONSES,
    TANK_HISTORY,
    TANK_PROFILE,
    player_period_table,
)
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tankledger.sources.tables import read_tables
from tankledger.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    InjectedFailure,
    arrow_table,
    assert_matches_sql,
    collect_cycle_tables,
    data_files,
    day,
    make_df,
    response,
    values,
    write_tables,
)


@pytest.fixture
def one_day(tmp_path):
    """Write one day of input: player 1 is active (clan 20 by lookup, clan 10 by roster) and player 2 is inactive."""
    active_account = {
        "last_battle_time": TODAY + 5,
        "statistics": {"all": {"battles": 12}},
    }
    tank_stats = {"tank_id": 7, "last_battle_time": TODAY + 5, "all": {"battles": 12}}
    history = [
        dict(
            player_id=player_id,
            tank_id=7,
            collected_date=day(offset),
            last_battle_time=day(-50),
            battles=10,
            stat_all_battles=10,
        )
        for player_id, offset in [(1, -49), (2, -49), (2, -48)]
    ]
    return write_tables(
        tmp_path / "in",
        players=history,
        player_tanks_stats=history,
        api_responses=[
            response(
                1,
                CLAN_INFO,
                TODAY,
                {10: {"members_ids": [1, 2]}, 11: {"members_ids": None}},
            ),
            response(
                2,
                ACCOUNT_INFO,
                TODAY,
                {1: active_account, 2: {"last_battle_time": day(-50)}},
            ),
            response(3, CLAN_LOOKUP, TODAY, {1: {"clan_id": 20}, 2: {"clan_id": 20}}),
            response(4, TANK_STATS, TODAY, {1: [tank_stats]}),
            *[
                response(response_id, TANK_STATS, TODAY, {1: None}) | {"body": None}
                for response_id in (5, 5, 6)
            ],
        ],
    )


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails once after a step writes to each table, and once before the step is marked complete."""

    def __init__(self, *args):
        super().__init__(*args)
        self.finished, self.stops = 0, set()

    def stop_once(self, table):
        if (self.finished, table.name) not in self.stops:
            self.stops.add((self.finished, table.name))
            raise InjectedFailure

    def replace(self, table, *args, **kwargs):
        super().replace(table, *args, **kwargs)
        self.stop_once(table)

    def append(self, table, df):
        if table is refresh.FINISHED_STEPS:
            self.stop_once(table)
            super().append(table, df)
            self.finished += 1
        else:
            super().append(table, df)
            self.stop_once(table)


def test_daily_refresh_reports_step_counts_and_recovers_from_failure_at_any_point(
    spark, one_day, tmp_path
):
    baseline_warehouse = Warehouse(spark, tmp_path / "whole", one_day)
    counts = refresh.refresh_day(baseline_warehouse, RUN_DAY)
    assert counts["update_clans"] == StepCounts(saved=1, failed=1)
    assert counts["update_players"] == StepCounts(saved=1, unchanged=1)
    assert counts["update_player_tanks"] == StepCounts(saved=1, failed=2)
    assert counts["clean_tank_history"] == StepCounts(removed=1)
    assert values(baseline_warehouse.read(CLAN_MEMBERS)) == [(1, 20), (2, 10)]

    faulty_warehouse = FaultInjectingWarehouse(spark, tmp_path / "stopped", one_day)
    while faulty_warehouse.finished < len(refresh.STEPS):
        try:
            refresh.refresh_day(faulty_warehouse, RUN_DAY)
        except InjectedFailure:
            pass
    assert len(faulty_warehouse.stops) > 2 * len(refresh.STEPS)
    assert collect_cycle_tables(faulty_warehouse) == collect_cycle_tables(
        baseline_warehouse
    )

    files_before = data_files(tmp_path / "whole")
    assert refresh.refresh_day(baseline_warehouse, RUN_DAY) == {}
    assert data_files(tmp_path / "whole") == files_before


def test_failed_step_aborts_run_and_rerun_skips_completed_days(
    spark, tmp_path, monkeypatch
):
    calls, failing_steps = [], {"second"}

    def run_step(name, run):
        calls.append((run.as_of, name))
        if name in failing_steps:
            raise InjectedFailure
        return StepCounts()

    monkeypatch.setattr(
        refresh,
        "STEPS",
        {name: partial(run_step, name) for name in ("first", "second", "third")},
    )
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(InjectedFailure):
        refresh.refresh_days(warehouse, RUN_DAY, date(2024, 4, 30))
    failing_steps.clear()
    refresh.refresh_days(warehouse, RUN_DAY, date(2024, 4, 30))
    assert [name for as_of, name in calls if as_of == TODAY] == [
        "first",
        "second",
        "second",
        "third",
    ]
    refresh.refresh_days(warehouse, RUN_DAY, date(2024, 4, 30))
    assert calls[4:] == [(day(1), name) for name in refresh.STEPS]


def test_missing_source_directory_raises(spark, tmp_path):
    for job in (refresh_plans.daily_refresh, refresh_plans.import_tables):
        with pytest.raises(FileNotFoundError, match="mistyped"):
            job(spark, tmp_path / "mistyped", tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (refresh_plans.register_run_days, refresh_sql.REGISTER_RUN_DAYS),
        (refresh_plans.update_clans, refresh_sql.UPDATE_CLANS),
        (refresh_plans.reconcile_clan_members, refresh_sql.RECONCILE_CLAN_MEMBERS),
        (refresh_plans.update_players, refresh_sql.UPDATE_PLAYERS),
        (refresh_plans.update_player_tanks, refresh_sql.UPDATE_PLAYER_TANKS),
        (refresh_plans.clean_tank_history, refresh_sql.CLEAN_TANK_HISTORY),
        (
            aggregate_plans.restate_tank_period_stats,
            aggregates_sql.RESTATE_TANK_PERIOD_STATS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, tmp_path)
    errors = values(Warehouse(spark, tmp_path).read(ERROR_LOG))
    assert_matches_sql(job(spark, awkward_dir, tmp_path), awkward_dir, sql)
    assert values(Warehouse(spark, tmp_path).read(ERROR_LOG)) == errors


def test_failures_are_appended_and_exported_once(spark, one_day, tmp_path):
    out_dir = tmp_path / "out"
    expected = [(TODAY, TANK_STATS, "EXCEPTION", "NETWORK_ERROR", "malformed", "1")] * 2
    assert values(refresh_plans.append_error_log(spark, one_day, out_dir)) == expected
    files_before = data_files(out_dir)
    assert values(refresh_plans.append_error_log(spark, one_day, out_dir)) == expected
    assert data_files(out_dir) == files_before
    (export_dir,) = (out_dir / "reports").iterdir()
    assert {path.read_text().splitlines()[0] for path in export_dir.glob("*.csv")} == {
        ",".join(ERROR_LOG.columns)
    }


def test_single_pass_computes_lifetime_and_period_totals(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, TANK_HISTORY, BLACKLIST)
    totals_df = tank_totals_and_periods(*tables, [Period(TODAY, 30), Period(TODAY, 90)])
    lifetime_df = totals_df.filter("period_days IS NULL").drop("period_days")
    assert_matches_sql(lifetime_df, awkward_dir, aggregates_sql.TANK_LIFETIME_STATS)
    assert_matches_sql(
        totals_df.filter("period_days IS NOT NULL"),
        awkward_dir,
        aggregates_sql.TANK_PERIOD_STATS,
    )


def test_aggregation_preserves_results_for_other_days(spark, awkward_dir, tmp_path):
    earlier_rows = values(
        aggregate_plans.tank_lifetime_stats(
            spark, awkward_dir, tmp_path, date(2024, 4, 1)
        )
    )
    stats_df = aggregate_plans.tank_lifetime_stats(spark, awkward_dir, tmp_path)
    assert values(stats_df.filter(f"calculated_date < {TODAY}")) == earlier_rows != []
    assert_matches_sql(
        stats_df.filter(f"calculated_date = {TODAY}"),
        awkward_dir,
        aggregates_sql.TANK_LIFETIME_STATS,
    )


def test_tank_profile_is_rebuilt_from_latest_features_only(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", tanks=[dict(tank_id=n, tier=9) for n in (1, 2)]
    )
    warehouse = Warehouse(spark, tmp_path / "out", source)
    for tank_id in (1, 2):
        features = make_df(
            spark,
            PAIR_FEATURES,
            [dict(player_id=5, tank_id=tank_id, calculated_date=day(tank_id))],
        )
        warehouse.append(PAIR_FEATURES, features)
        aggregates.rebuild_tank_profile(warehouse, 7)
        assert values(warehouse.read(TANK_PROFILE), "tank_id", "players_count") == [
            (tank_id, 1)
        ]


def test_report_uses_stored_period_results_only_on_request_and_computes_missing_ones(
    spark, awkward_dir, tmp_path
):
    refresh_plans.import_tables(spark, awkward_dir, tmp_path)
    aggregate_plans.player_period_stats(spark, tmp_path, tmp_path)
    stale = dict(player_id=-9, calculated_date=day(-200), stat_all_battles=4)
    table = player_period_table(30)
    Warehouse(spark, tmp_path).append(
        table, make_df(spark, table, [stale, stale | {"calculated_date": day(1)}])
    )
    assert_matches_sql(
        reports.latest_period_results(spark, tmp_path),
        awkward_dir,
        reports_sql.LATEST_PERIOD_RESULTS,
    )
    stored_df = reports.latest_period_results(spark, tmp_path, stored_results=True)
    assert values(stored_df.filter("player_id = -9"), "calculated_date", "battles") == [
        (day(-200), 4)
    ]
    assert_matches_sql(
        stored_df.filter("player_id != -9"),
        awkward_dir,
        reports_sql.LATEST_PERIOD_RESULTS,
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_report_round_trips_through_text_formats(
    spark, awkward_dir, tmp_path, file_format
):
    result = reports.player_report(
        spark, awkward_dir, tmp_path, file_format=file_format
    )
    assert_matches_sql(result, awkward_dir, reports_sql.PLAYER_REPORT, 0.0100001)


def test_report_for_unknown_player_has_all_six_sections(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tankledger"):
        rows = reports.player_report(
            spark, awkward_dir, tmp_path, 404, days=90, tiers=[8], file_format="csv"
        ).collect()
    assert Counter(row.section for row in rows) == {1: 3, 2: 3, 3: 3, 4: 3, 5: 1, 6: 1}
    assert {row.label for row in rows if row.has_data} == {"all players"}
    assert sum(message.startswith("prepared") for message in caplog.messages) == 4
    (section_file,) = tmp_path.glob("player_comparison_404_*/6_by_tank_90d/*.csv")
    header = next(csv.reader(section_file.read_text().splitlines()))
    assert header == ["tank_name", "tier", "label", *METRICS, "has_data", "row_order"]


def test_jobs_run_in_place_on_an_imported_warehouse(spark, awkward_dir, tmp_path):
    refresh_plans.import_tables(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        aggregate_plans.tank_profile(spark, tmp_path, tmp_path),
        awkward_dir,
        aggregates_sql.TANK_PROFILE,
    )
    refresh_plans.update_players(spark, tmp_path, tmp_path)
    refresh_plans.import_tables(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        Warehouse(spark, tmp_path).read(PLAYERS),
        awkward_dir,
        refresh_sql.UPDATE_PLAYERS,
    )


def test_daily_refresh_scans_each_endpoint_once(spark, one_day, plans_run):
    refresh.refresh_day(Warehouse(spark, source=one_day), RUN_DAY)
    scans = re.findall(r"PushedFilters: .*?EqualTo\(endpoint,([^)]*)\)", plans_run())
    assert sorted(scans) == sorted([CLAN_INFO, ACCOUNT_INFO, CLAN_LOOKUP, TANK_STATS])


def test_run_reads_only_its_date_partition_and_unpartitioned_responses(spark, tmp_path):
    rows = [
        response(n, ACCOUNT_INFO, day(offset), {n: {}})
        for n, offset in enumerate([-1, 0, 1, 0, 1])
    ]
    out_dir = tmp_path / "ledger"
    refresh_plans.import_tables(
        spark, write_tables(tmp_path / "in", api_responses=rows[:3]), out_dir
    )
    pq.write_table(
        arrow_table(RESPONSES, rows[3:]),
        out_dir / "api_responses.parquet" / "unfiled.parquet",
    )
    accounts = Run(Warehouse(spark, out_dir), RUN_DAY).answers.players()
    assert {path.split("/")[-2] for path in accounts.inputFiles()} == {
        "api_responses.parquet",
        f"fetch_day={TODAY}",
    }
    assert (
        values(accounts, "player_id") == [(1,), (3,)]
        and Warehouse(spark, out_dir).read(RESPONSES).count() == 5
    )


def test_history_deduplication_checks_only_keys_written_since_last_run(
    spark, tmp_path, monkeypatch
):
    rows = [
        dict(player_id=n, collected_date=day(-offset), last_battle_time=offset)
        for n in range(50)
        for offset in (1, 2)
    ]
    warehouse = Warehouse(
        spark, tmp_path / "out", write_tables(tmp_path / "in", players=rows)
    )
    input_counts = []
    find_duplicates = ingest.repeated_snapshots
    monkeypatch.setattr(
        ingest,
        "repeated_snapshots",
        lambda df, keys: input_counts.append(df.count()) or find_duplicates(df, keys),
    )
    removed_counts = [
        ingest.clean_history(warehouse, PLAYERS).removed for _ in range(2)
    ]
    warehouse.append(
        PLAYERS, make_df(spark, PLAYERS, [rows[1] | {"collected_date": day(-3)}])
    )
    removed_counts.append(ingest.clean_history(warehouse, PLAYERS).removed)
    assert (input_counts, removed_counts) == ([100, 0, 3], [0, 0, 1])
    assert values(
        warehouse.read(PLAYERS).filter("player_id = 0"), "collected_date"
    ) == [(day(-3),), (day(-1),)]


def test_backfill_with_custom_period_matches_daily_run(spark, samples):
    data_dir = str(samples / "sf0.001")
    backfilled = aggregate_plans.backfill_tank_period_stats(
        spark, data_dir, days=7
    ).filter(f"calculated_date = {TODAY}")
    expected = aggregate_plans.tank_period_stats(spark, data_dir, period_days=[7]).drop(
        "period_days"
    )
    assert values(backfilled) == values(expected) != []
