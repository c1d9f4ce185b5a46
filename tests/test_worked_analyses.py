"""Tests for audit and analysis queries, using small inputs and hand-calculated expected results."""

import math
from datetime import date

import pytest

from tankledger.plans import clans, players, quality, responses, tanks
from tankledger.sources.responses import ACCOUNT_INFO, CLAN_INFO, TANK_STATS
from tests.support import TODAY, assert_same_rows, day, response, write_tables

MONDAY = date(2024, 4, 29)
SUNDAY = date(2024, 4, 28)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, where="true", **tables):
        assert_same_rows(
            map(
                tuple,
                query(spark, write_tables(tmp_path, **tables)).filter(where).collect(),
            ),
            expected,
        )

    return assert_query_result


def account(player, day_offset, time=None, **columns):
    return dict(
        player_id=player,
        collected_date=day(day_offset),
        last_battle_time=time,
        **columns
    )


def make_tank_snapshot(
    player, tank, day_offset, battles, wins=None, time=None, **counters
):
    return account(
        player, day_offset, time, tank_id=tank, battles=battles, wins=wins, **counters
    )


def members(**clan_by_player):
    return [
        dict(player_id=int(player_key[1:]), clan_id=clan)
        for player_key, clan in clan_by_player.items()
    ]


def test_idle_days_are_null_without_snapshots_and_start_at_first_snapshot_without_battles(
    expect,
):
    player_rows = [
        account(1, -40, 0),
        account(1, -2, 0),
        account(2, -1, day(-200)),
        account(3, 0, day(5)),
        account(4, -3),
    ]
    tomorrow = date(2024, 4, 30)
    expected = [
        (1, 40, 7, date(2024, 5, 3)),
        (2, 200, 29, date(2024, 5, 24)),
        (3, 0, 1, tomorrow),
        (4, 3, 1, tomorrow),
    ]
    expect(
        responses.crawl_schedule,
        [*expected, (5, None, 1, tomorrow)],
        players=player_rows,
        clan_members=members(p5=None),
    )


def test_lists_active_and_pending_players_for_date(expect):
    tables = dict(
        players=[account(1, 0), account(2, 0), account(3, -1)],
        player_tanks_stats=[make_tank_snapshot(1, 7, 0, 1)],
    )
    expect(
        lambda *args: responses.active_players(*args, MONDAY),
        [(TODAY, 1), (TODAY, 2)],
        **tables
    )
    expect(
        lambda *args: responses.pending_players(*args, MONDAY), [(TODAY, 2)], **tables
    )


def test_calendar_audit_reports_each_failure_status(expect):
    calendar = [
        dict(date_int=day(-n), date_readable=date(2024, 4, 29 - n - (n == 4)))
        for n in (0, 2, 4, 5)
    ]
    player_rows = [account(player, -n) for n in (2, 3, 4, 5) for player in range(3)] + [
        account(0, 0)
    ]
    daily_results = [
        (3, "ok"),
        (3, "wrong_date"),
        (3, "unregistered"),
        (3, "ok"),
        (0, "no_run"),
        (1, "incomplete"),
    ]
    expected = [
        (date(2024, 4, 24 + n), row_count, 0, status)
        for n, (row_count, status) in enumerate(daily_results)
    ]
    expect(
        quality.run_calendar_audit,
        expected,
        date_reference=calendar,
        players=player_rows,
    )


def test_collection_lag_excludes_first_snapshots(expect):
    rows = [
        make_tank_snapshot(1, 7, -9, 50, time=day(-99)),
        make_tank_snapshot(1, 7, -5, 51, time=day(-7) + 9),
        make_tank_snapshot(1, 7, -1, 54, time=day(3)),
    ]
    expect(
        quality.collection_lag,
        [(0, 1, 3, 0.75), (2, 1, 1, 1.0)],
        player_tanks_stats=rows,
    )


def test_payload_profile_includes_nested_fields(expect):
    first = response(1, "e", 5, {1: {"a": [1, [{"b": None}]]}})
    second = response(2, "e", 9, {1: {"a": "x"}, 2: True})
    expected = [
        ("$", "object", 2, 5, 9),
        ("$", "boolean", 1, 9, 9),
        ("$.a", "text", 1, 9, 9),
    ]
    nested_fields = [
        ("$.a", "list"),
        ("$.a[]", "number"),
        ("$.a[]", "list"),
        ("$.a[][]", "object"),
        ("$.a[][].b", "null"),
    ]
    expected += [(*field, 1, 5, 5) for field in nested_fields]
    expect(
        responses.payload_fields,
        [("e", *row) for row in expected],
        api_responses=[first, second, first],
    )


def test_learning_curves_bucket_deltas_by_prior_battle_count(expect):
    rows = [
        make_tank_snapshot(1, 7, n, *counts, damage_dealt=100 * counts[0])
        for n, counts in enumerate([(9, 0), (13, 1), (33, 16)])
    ]
    expect(
        tanks.tank_learning_curves,
        [(7, 0, 1, 4, 25.0, 100.0), (7, 10, 1, 20, 75.0, 100.0)],
        player_tanks_stats=rows,
    )


def test_ingest_summary_counts_each_id_once(expect):
    response_rows = [
        response(1, CLAN_INFO, TODAY, {1: {}, 2: None, 3: {"members_ids": None}}),
        response(2, ACCOUNT_INFO, TODAY, {1: None, 3: None}) | {"body": ""},
        response(3, ACCOUNT_INFO, TODAY, {1: {"last_battle_time": 5}, 2: {}}),
        response(
            4, TANK_STATS, TODAY, {1: [{"tank_id": 7, "all": {"battles": 1}}], 2: None}
        ),
    ]
    expected = [
        ("clans", 1, 1, 1, 1, 0, 0),
        ("players", 2, 0, 1, 1, 1, 1),
        ("tanks", 1, 0, 1, 1, 0, 0),
    ]
    expect(
        responses.ingest_summary,
        expected,
        api_responses=response_rows,
        players=[account(1, -1, 5), account(1, 0, 5)],
    )


def test_only_same_day_response_entry_clears_retry(expect):
    failed_response = response(1, "e", TODAY, {}) | {
        "requested_ids": [1, 2, 2, None],
        "body": None,
    }
    partial_response = response(2, "e", TODAY + 9, {1: None}) | {
        "requested_ids": [1, 2]
    }
    response_rows = [
        failed_response,
        failed_response,
        partial_response,
        response(3, "e", day(1), {2: {}}),
    ]
    expect(
        responses.retry_worklist,
        [("e", MONDAY, 2, 2, TODAY + 9)],
        api_responses=response_rows,
    )


def test_error_summary_picks_most_frequent_message_with_lexicographic_tiebreak(expect):
    error_rows = [
        dict(logged_at=TODAY + n - 1, endpoint="e", error_code="5", error_message=m)
        for n, m in enumerate("zAbbaa")
    ]
    expected = [
        (SUNDAY, "e", "5", 1, TODAY - 1, TODAY - 1, "z"),
        (MONDAY, "e", "5", 5, TODAY, TODAY + 4, "a"),
    ]
    expect(responses.error_log_summary, expected, error_log=error_rows)


def test_column_profile_counts_code_points_and_treats_empty_strings_as_non_null(expect):
    tank_rows = [
        dict(tank_id=1, tank_name=" 😀 "),
        dict(tank_id=2, tank_name=""),
        dict(tank_id=3, tier=1),
    ]
    expected = [
        ("tank_id", 1, "bigint", 0, None),
        ("tank_name", 2, "string", 1, 3),
        ("tier", 3, "int", 2, None),
    ]
    expect(
        quality.column_profile,
        [("tanks", *row) for row in expected],
        "table_name = 'tanks'",
        tanks=tank_rows,
    )


def test_reports_key_violations_and_orphan_keys(expect):
    blacklist_rows = [dict(player_id=1, tank_id=7)] * 2 + [
        dict(player_id=2),
        dict(player_id=2, tank_id=8),
    ]
    expect(
        quality.key_violations,
        [("blacklist", "1,7", 2, False), ("blacklist", "2,null", 1, True)],
        blacklist=blacklist_rows,
    )
    orphans = [
        ("blacklist", "player_id", 1, "players", 2),
        ("blacklist", "tank_id", 8, "tanks", 1),
    ]
    expect(
        quality.orphan_keys,
        orphans,
        blacklist=blacklist_rows,
        players=[account(2, -5)],
        tanks=[dict(tank_id=7)],
    )


def test_rosters_are_compared_as_sets(expect):
    clan_rows = [
        dict(clan_id=1, members_count=1, members_ids=[1, 1, None]),
        dict(clan_id=2, members_count=2, members_ids=[2, 3]),
    ]
    expected = [
        (1, 1, 1, 1, 0, 0, True),
        (2, 2, 2, 2, 1, 1, False),
        (3, None, 0, 1, 0, 1, False),
    ]
    expect(
        quality.roster_consistency,
        expected,
        clans=clan_rows,
        clan_members=members(p1=1, p2=2, p3=3, p4=2, p5=None),
    )


def test_clan_ranking_requires_100_battles_and_ties_share_rank(expect):
    player_rows = [account(player, -40, day(-40)) for player in (1, 2, 3, 4)] + [
        account(
            player,
            0,
            TODAY,
            stat_all_battles=battles,
            stat_all_wins=wins,
            stat_all_damage_dealt=7 * battles,
        )
        for player, battles, wins in [
            (1, 100, 60),
            (2, 200, 120),
            (3, 100, 50),
            (4, 99, 99),
        ]
    ]
    expected = [
        (1, "A", 2, 1, 100, 60, 60.0, 7.0, 1),
        (2, None, 1, 1, 200, 120, 60.0, 7.0, 1),
    ]
    expected += [
        (3, None, 1, 1, 100, 50, 50.0, 7.0, 3),
        (4, None, 1, 1, 99, 99, 100.0, 7.0, None),
    ]
    member_rows = members(p1=1, p2=2, p3=3, p4=4, p5=1)
    expect(
        clans.clan_leaderboard,
        expected,
        players=player_rows,
        clan_members=member_rows,
        clans=[dict(clan_id=1, tag="A")],
    )


def test_battles_are_attributed_to_clan_as_of_battle_time(expect):
    player_rows = [
        account(1, -8, clan_id=10),
        account(1, -6),
        account(1, -4, clan_id=20),
    ]
    rows = [
        make_tank_snapshot(1, 7, n, 2**n, n, day(battle_offset))
        for n, battle_offset in enumerate([-10, -9, -8, -5, -1])
    ]
    tables = dict(
        players=player_rows, player_tanks_stats=rows, tanks=[dict(tank_id=7, tier=3)]
    )
    expect(
        clans.clan_tier_activity,
        [(10, 3, 1, 2, 1, None), (20, 3, 1, 8, 1, None)],
        **tables
    )


def test_null_clan_creates_membership_interval_but_no_transfer(expect):
    player_rows = [
        account(1, n, clan_id=clan)
        for n, clan in enumerate([10, 10, None, 10, None, 20])
    ]
    intervals = [
        (day(0), day(2), 10, 2),
        (day(2), day(3), None, 1),
        (day(3), day(4), 10, 1),
        (day(4), day(5), None, 1),
    ]
    expect(
        clans.clan_membership_history,
        [(1, *interval) for interval in [*intervals, (day(5), None, 20, 1)]],
        players=player_rows,
    )
    expect(clans.clan_transfers, [(10, 20, 1, 1, day(5), day(5))], players=player_rows)


def test_retention_ignores_activity_before_cohort_week(expect):
    player_rows = [
        account(1, -7, day(-8)),
        account(1, 0, TODAY),
        account(2, -1, TODAY - 1),
        account(3, -2),
        account(4, -3, 0),
    ]
    cohort_week = date(2024, 4, 22)
    expect(
        players.retention_cohorts,
        [(cohort_week, 0, 4, 1, 0.25), (cohort_week, 1, 4, 1, 0.25)],
        players=player_rows,
    )


def test_nickname_changes_include_case_changes_and_empty_strings_but_ignore_nulls(
    expect,
):
    player_rows = [
        account(1, n, nickname=name) for n, name in enumerate(["a", None, "a", "A", ""])
    ]
    expect(
        players.nickname_changes,
        [(1, day(3), 1, "a", "A"), (1, day(4), 2, "A", "")],
        players=player_rows,
    )


def test_tank_trends_compare_battle_shares_within_tier(expect):
    series = {
        7: [(-100, 0, 0), (-50, 20, 5), (0, 30, 15)],
        8: [(-100, 0, 0), (-50, 10, 4)],
    }
    rows = [
        make_tank_snapshot(1, tank, n, *counts, day(n))
        for tank in series
        for n, *counts in series[tank]
    ]
    expected = [
        (7, 5, 10, 30, 100.0, 75.0, 25.0, 100.0, 50.0, 50.0),
        (8, 5, 0, 10, 0.0, 25.0, -25.0, None, 40.0, None),
    ]
    expect(
        tanks.tank_trends,
        expected,
        player_tanks_stats=rows,
        tanks=[dict(tank_id=tank, tier=5) for tank in series],
    )


def test_winrate_on_boundary_falls_in_upper_bucket(expect):
    player_rows = [
        account(n, 0, stat_all_battles=100, stat_all_wins=wins)
        for n, wins in enumerate([57, 58, 59])
    ]
    rows = [
        make_tank_snapshot(0, 7, 0, 5, 1),
        make_tank_snapshot(1, 7, 0, 30, 10),
        make_tank_snapshot(2, 7, 0, 10, 10),
    ]
    expected = [(7, 56, 1, 5, 20.0, 57.0), (7, 58, 2, 40, 50.0, 58.25)]
    expect(
        tanks.tank_winrate_curves,
        expected,
        players=player_rows,
        player_tanks_stats=rows,
    )


def test_late_arriving_battles_are_attributed_to_battle_date(expect):
    rows = [
        make_tank_snapshot(1, 7, -9, 10, 5),
        make_tank_snapshot(1, 7, -1, 13, 7),
        make_tank_snapshot(1, 7, 2, 15, 6, TODAY - 1),
        make_tank_snapshot(1, 7, 3, 1, 0, day(3)),
    ]
    expect(
        tanks.daily_tank_activity,
        [(7, SUNDAY, 1, 5, 1, None, None)],
        player_tanks_stats=rows,
    )


def test_winrate_outlier_is_blacklist_candidate(expect):
    rows = [
        make_tank_snapshot(player, 7, 0, 50, 45 if player == 0 else 25)
        for player in range(16)
    ] + [make_tank_snapshot(16, 7, 0, 49, 49)]
    expect(
        tanks.blacklist_candidates,
        [(0, 7, 50, 90.0, 52.5, 10.0, 3.75)],
        player_tanks_stats=rows,
    )


def test_balance_change_is_detected_at_strongest_change_point(expect):
    rows = [
        make_tank_snapshot(1, 7, n, 100 * n, wins)
        for n, wins in enumerate([0, 40, 80, 140, 200])
    ]
    expect(
        tanks.detect_balance_changes,
        [(7, day(3), 200, 200, 0.4, 0.6, 4.0)],
        player_tanks_stats=rows,
    )


def test_single_player_residual_is_split_between_skill_and_tank_effects(expect):
    # Each iteration updates the tank effect t to (0.1 - (0.1 - t) / 2) / 2.
    tank_effect = (1 - math.pow(0.25, 10)) / 30
    expected = [
        (7, 1, 100, 0.6, 0.5 + tank_effect),
        (8, 1, 100, 0.4, 0.5 - tank_effect),
    ]
    expect(
        tanks.skill_adjusted_tank_strength,
        expected,
        player_tanks_stats=[
            make_tank_snapshot(1, 7, 0, 100, 60),
            make_tank_snapshot(2, 8, 0, 100, 40),
        ],
    )


def test_performance_index_is_relative_to_per_tank_averages(expect):
    rows = [
        make_tank_snapshot(
            n, 7, 0, battles, 10, damage_dealt=battles, frags=n, spotted=0
        )
        for n, battles in enumerate([10, 30])
    ]
    expected = [(0, 1, 10, 2.0, 1.0, 0.0, None), (1, 1, 30, 2 / 3, 1.0, 4 / 3, None)]
    expect(players.player_performance_index, expected, player_tanks_stats=rows)
