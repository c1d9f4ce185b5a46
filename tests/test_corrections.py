"""Test that correcting a day for late-arriving responses gives the same result as receiving them on time."""

from datetime import date

import pytest

from tankledger.jobs import refresh
from tankledger.plans.defaults import RUN_DAY
from tankledger.plans.refresh import absorb_late_responses, daily_refresh
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tankledger.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    TODAY,
    collect_cycle_tables,
    day,
    response,
    run_with_injected_failures,
    values,
    write_tables,
)


def test_late_correction_matches_single_run_and_rerun_is_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables(5)
    late_responses = [
        row for row in tables["api_responses"] if row["response_id"] % 3 == 0
    ]
    on_time_responses = [
        row for row in tables["api_responses"] if row not in late_responses
    ]
    source_dir = write_tables(
        tmp_path / "in_time", **tables | {"api_responses": on_time_responses}
    )
    corrected = Warehouse(spark, tmp_path / "corrected", source_dir)
    baseline = Warehouse(
        spark, tmp_path / "whole", write_tables(tmp_path / "all", **tables)
    )
    for warehouse in (corrected, baseline):
        refresh.refresh_day(warehouse, RUN_DAY)
    late_dir = write_tables(tmp_path / "late", api_responses=late_responses)
    changes = values(
        absorb_late_responses(spark, source_dir, corrected.root, late_dir=late_dir)
    )
    assert changes and collect_cycle_tables(corrected) == collect_cycle_tables(baseline)
    daily_refresh(spark, source_dir, corrected.root, start_over=True)
    assert collect_cycle_tables(corrected) == collect_cycle_tables(baseline)
    assert (
        values(corrected.read(refresh.LATE_CHANGES), *refresh.CHANGE_COLUMNS) == changes
    )


def test_correction_reports_each_change_exactly_once_across_failures(
    spark, tmp_path, monkeypatch
):
    def make_tank_stats(last_battle_time):
        return [
            {"tank_id": 7, "last_battle_time": last_battle_time, "all": {"battles": 1}}
        ]

    # Player 3's latest tank row duplicates an earlier battle time. Today's response has a later battle time
    # than that duplicate, but not than the latest row retained after deduplication.
    history_rows = [
        dict(player_id=3, tank_id=7, collected_date=day(-n), last_battle_time=t)
        for n, t in [(3, 1), (2, 9), (1, 1)]
    ]
    source_dir = write_tables(
        tmp_path / "in",
        players=[dict(player_id=1, collected_date=day(-9), last_battle_time=5)],
        player_tanks_stats=history_rows,
        api_responses=[
            response(1, CLAN_INFO, TODAY, {10: {"members_ids": [1, 3]}}),
            response(
                2,
                ACCOUNT_INFO,
                TODAY,
                {1: {"last_battle_time": 6}, 3: {"last_battle_time": 6}},
            ),
            response(3, CLAN_LOOKUP, TODAY, {1: {"clan_id": 20}, 3: {"clan_id": 20}}),
            response(
                4, TANK_STATS, TODAY, {1: make_tank_stats(6), 3: make_tank_stats(6)}
            ),
        ],
    )
    late_responses = [
        response(5, ACCOUNT_INFO, TODAY + 1, {1: {"last_battle_time": 5}, 2: {}})
    ]
    late_dir = write_tables(tmp_path / "late", api_responses=late_responses)
    out_dir = tmp_path / "out"
    refresh.refresh_day(Warehouse(spark, out_dir, source_dir), RUN_DAY, [7])
    with pytest.raises(ValueError, match="latest cycle"):
        absorb_late_responses(spark, source_dir, out_dir, date(2024, 4, 28))
    changes_df = run_with_injected_failures(
        monkeypatch,
        lambda: absorb_late_responses(spark, source_dir, out_dir, late_dir=late_dir),
    )
    assert values(changes_df) == [
        ("clan_members", "1", "update", "clan_id"),
        ("clan_members", "2", "insert", None),
        ("player_tanks_stats", f"1,7,{TODAY}", "delete", None),
        ("players", f"1,{TODAY}", "delete", None),
        ("players", f"2,{TODAY}", "insert", None),
        ("tanks_stats", f"7,{TODAY}", "update", "battles,players_count"),
    ]
