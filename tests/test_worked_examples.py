"""Tests for easily confused business rules, using small inputs and hand-calculated expected results."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tankledger.functions.days import SECONDS_PER_DAY, Period
from tankledger.functions.metrics import rounded_integer_mean
from tankledger.operators import (
    changes,
    comparison,
    membership,
    periods,
    profile,
    quality,
    snapshots,
    totals,
)
from tankledger.schemas import (
    BLACKLIST,
    CLAN_MEMBERS,
    PLAYER_TANK_KEY,
    PAIR_FEATURES,
    PLAYERS,
    RESPONSES,
    TANK_HISTORY,
    TANKS,
)
from tankledger.sources import responses
from tests.support import TODAY, day, make_df, response, values

MONTH = Period(TODAY, 30)
LABELS = ["lifetime", "30d"]


@pytest.fixture
def history(spark):
    rows = [
        (1, 10, -35, -36, 100, 50),  # Baseline superseded by a later snapshot
        (1, 10, -31, -32, 110, 56),
        (1, 10, -20, -21, 130, 68),
        (1, 10, -19, -21, 130, 68),  # Duplicate of the previous snapshot
        (1, 20, -25, -30, 7, 4),  # Exactly on the cutoff, with no baseline
        (2, 10, -28, -31, 40, 10),  # Collected within the period, but still a baseline
        (2, 10, -10, -11, 50, 17),
        (3, 10, -38, -39, 20, 10),
        (3, 10, -15, -16, 30, 20),
        (2, 20, -37, -38, 60, 30),
        (2, 20, -5, -6, 5, 2),  # Counter reset
        (
            4,
            20,
            -34,
            None,
            9,
            3,
        ),  # Null battle time: neither before nor after the cutoff
        (4, 20, -33, None, 9, 3),
    ]
    return make_df(
        spark,
        TANK_HISTORY,
        [
            dict(
                player_id=player_id,
                tank_id=tank_id,
                collected_date=day(collected_offset),
                last_battle_time=battle_offset and day(battle_offset),
                battles=battles,
                wins=wins,
            )
            for player_id, tank_id, collected_offset, battle_offset, battles, wins in rows
        ],
    )


@pytest.fixture
def tanks(spark):
    return make_df(
        spark,
        TANKS,
        [dict(tank_id=10, tank_name="Badger", tier=8), dict(tank_id=20, tier=8)],
    )


def test_lifetime_totals_exclude_only_blacklisted_pairs(spark, history):
    blacklist_df = make_df(
        spark, BLACKLIST, [dict(player_id=3, tank_id=10)] * 2 + [dict(player_id=1)]
    )
    result_df = totals.tank_totals(history, blacklist_df, TODAY)
    assert values(result_df, "tank_id", "players_count", "battles", "hits") == [
        (10, 2, 180, None),
        (20, 3, 21, None),
    ]


def test_period_totals_require_baseline_and_positive_delta(history):
    result_df = totals.tank_period_totals(history, [MONTH])
    assert values(result_df, "tank_id", "players_count", "battles", "wins") == [
        (10, 3, 40, 29)
    ]


def test_report_deltas_default_missing_baseline_to_zero(history, tanks):
    result_df = periods.pair_deltas_from_zero(history, tanks, MONTH, [8])
    assert values(result_df, *PLAYER_TANK_KEY, "battles", "wins") == [
        (1, 10, 20, 12),
        (1, 20, 7, 4),
        (2, 10, 10, 7),
        (3, 10, 10, 10),
    ]


def test_player_deltas_treat_null_as_zero_and_accept_increase_in_either_mode(spark):
    rows = [
        (1, -35, 100, None),
        (1, -20, 120, 5),
        (2, -35, 80, 10),
        (2, -20, 78, 13),
        (3, -20, 10, 0),
    ]
    rows += [(4, -35, 30, 0), (4, -20, 30, 0)]
    players_df = make_df(
        spark,
        PLAYERS,
        [
            dict(
                player_id=player_id,
                collected_date=day(offset),
                last_battle_time=day(offset),
                stat_all_battles=all_battles,
                stat_rating_battles=rating_battles,
            )
            for player_id, offset, all_battles, rating_battles in rows
        ],
    )
    result_df = periods.player_period_deltas(players_df, [MONTH])
    assert values(
        result_df, "player_id", "stat_all_battles", "stat_rating_battles"
    ) == [(1, 20, 5), (2, -2, 3)]


def test_backfill_matches_daily_runs(history):
    days = [day(n) for n in (-40, -21, -20, -10, 0, 1, 9, 10, 30)]
    expected_df = totals.tank_period_totals(
        history, [Period(as_of, 30) for as_of in days]
    ).drop("period_days")
    assert (
        values(totals.tank_period_totals_by_day(history, days, 30))
        == values(expected_df)
        != []
    )


def test_backfill_handles_out_of_order_and_future_battle_times(spark):
    rng, rows = random.Random(5), []
    for player_id, collected_offset in itertools.product(range(40), range(-60, 3)):
        if rng.random() < (1 + player_id % 8) / 8:
            battle_time = day(
                collected_offset - rng.choice([0, 0, 1, 3, 6, 7, 8, 20, -4, -400])
            ) + rng.choice([-1, 0, 1])
            snapshot = dict(
                collected_date=day(collected_offset),
                last_battle_time=battle_time,
                battles=rng.randrange(1000),
            )
            rows.append(dict(snapshot, player_id=player_id, tank_id=player_id))
    history_df = make_df(spark, TANK_HISTORY, rows)
    days = [day(n) for n in (-50, -31, -30, -29, -12, -1, 0)]
    expected_df = totals.tank_period_totals(
        history_df, [Period(as_of, 7) for as_of in days]
    ).drop("period_days")
    assert (
        values(totals.tank_period_totals_by_day(history_df, days, 7))
        == values(expected_df)
        != []
    )


def test_deduplication_keeps_earliest_snapshot_per_battle_time_including_null(history):
    assert values(
        snapshots.repeated_snapshots(history, PLAYER_TANK_KEY),
        *PLAYER_TANK_KEY,
        "collected_date"
    ) == [
        (1, 10, day(-19)),
        (4, 20, day(-33)),
    ]
    assert values(
        quality.summarize_duplicates(history, [*PLAYER_TANK_KEY, "battles"])
    ) == [(2, 2, 4)]


def test_tier_rates_are_ratios_of_mean_counters(history, tanks):
    pairs_df = comparison.get_pair_results(history, tanks, MONTH, [7, 8])
    result_df = comparison.compare_by_tier(pairs_df, 1, LABELS, [7, 8]).filter(
        "period = 'lifetime'"
    )
    assert values(
        result_df.withColumn("winrate", F.round("winrate", 2)),
        "row_order",
        "has_data",
        "battles",
        "winrate",
    ) == [
        *[(n, False, None, None) for n in (1, 2, 3)],
        (4, True, 57.75, 49.35),
        (5, True, 137.0, 52.55),
        (6, True, 79.25, 3.2),
    ]


def test_compare_by_tank_fills_missing_names_and_flags_empty_periods(history, tanks):
    result_df = comparison.compare_by_tank(
        comparison.get_pair_results(history, tanks, MONTH, [8]), tanks, 4, LABELS
    )
    assert values(
        result_df, "period", "row_order", "tank_name", "label", "has_data", "battles"
    ) == [
        ("30d", 1, None, None, False, None),
        ("lifetime", 1, "tank_20", "player", True, 9.0),
        ("lifetime", 2, "tank_20", "all players (sum)", True, 21.0),
    ]


def test_accounts_and_tanks_use_different_change_detection_rules(spark):
    # Each case is (stored battle times oldest first, incoming battle time, account changed, tank changed).
    cases = [
        ([], None, True, True),
        ([None], 5, True, True),
        ([5], 6, True, True),
        ([5], 5, False, False),
        ([5], 4, False, False),
        ([5], None, True, False),
        ([9, 5], 7, False, True),
        ([9, None], 7, False, True),
    ]
    existing_rows = [
        dict(
            player_id=n,
            tank_id=1,
            collected_date=day(offset),
            last_battle_time=battle_time,
        )
        for n, case in enumerate(cases)
        for offset, battle_time in enumerate(case[0])
    ]
    incoming_df = make_df(
        spark,
        TANK_HISTORY,
        [
            dict(player_id=n, tank_id=1, last_battle_time=case[1])
            for n, case in enumerate(cases)
        ],
    )
    for flag_changes, table, expected_index in [
        (changes.flag_changed_players, PLAYERS, 2),
        (changes.flag_changed_tanks, TANK_HISTORY, 3),
    ]:
        flagged_df = flag_changes(incoming_df, make_df(spark, table, existing_rows))
        assert values(flagged_df, "player_id", "changed") == [
            (n, case[expected_index]) for n, case in enumerate(cases)
        ]


def test_roster_reconciliation_handles_new_transferred_and_departed_members(spark):
    clan_by_player = {1: 100, 2: 100, 3: 100, 4: 200, 5: 300, 6: 400, 8: 500}
    members_df = make_df(
        spark,
        CLAN_MEMBERS,
        [dict(player_id=p, clan_id=c) for p, c in clan_by_player.items()],
    )
    payload = {
        100: {"members_ids": [1, 7, 7]},
        200: {"members_ids": [3, 4]},
        300: None,
        400: {},
        500: {"members_ids": None},
    }
    refreshed_df = membership.get_refreshed_clans(
        responses.ResponseDecoder(
            make_df(
                spark, RESPONSES, [response(1, responses.CLAN_INFO, TODAY, payload)]
            ),
            TODAY,
        )
    )
    assert values(membership.find_departed_members(members_df, refreshed_df)) == [
        (2, 100, None),
        (3, 100, 200),
        (6, 400, None),
    ]
    reconciled = dict(
        values(
            membership.reconcile_members(members_df, refreshed_df),
            "player_id",
            "clan_id",
        )
    )
    assert reconciled == {
        1: 100,
        2: None,
        3: 200,
        4: 200,
        5: 300,
        6: None,
        7: 100,
        8: 500,
    }


def test_tank_decoding_distinguishes_missing_from_null_and_skips_only_invalid_elements(
    spark,
):
    elements = [
        {"tank_id": 1, "last_battle_time": 0, "all": {"battles": 3}},
        7,
        {"tank_id": 2, "last_battle_time": 5, "all": {"battles": None, "wins": None}},
        {"tank_id": 3, "all": None},
        {"tank_id": 4, "all": {"battles": 0}},
        {"all": {"battles": 1}},
        {"tank_id": 5, "last_battle_time": True, "all": {"battles": "8", "wins": 1.5}},
    ]
    responses_df = make_df(
        spark,
        RESPONSES,
        [
            response(
                1, responses.TANK_STATS, TODAY, {1: elements, 2: [], 3: None, 4: {}}
            )
        ],
    )
    decoded_df = responses.ResponseDecoder(responses_df).tanks()
    assert values(
        decoded_df, "position", "tank_id", "last_battle_time", "battles", "wins"
    ) == [
        (0, 1, None, 3, 0),
        (2, 2, 5, None, None),
        (6, 5, None, 8, None),
    ]
    assert values(
        responses.get_rejected_entries(responses_df), "entity_id", "payload"
    ) == [(3, "null"), (4, "{}")]


def test_tank_profile_includes_null_winrate_rows_in_total_weight(spark, tanks):
    rows = [(0.5, 100, 1000), (0.75, 300, 2001), (None, 100, 3000)]
    features = [
        dict(tank_id=20, player_winrate=r, player_battles=b, player_damage_dealt=d)
        for r, b, d in rows
    ]
    row = profile.tank_profile(make_df(spark, PAIR_FEATURES, features), tanks).first()
    assert (row.tank_name, row.players_avg_winrate, row.players_weighted_winrate) == (
        "Unknown",
        0.625,
        0.55,
    )
    assert (row.players_avg_damage_dealt, row.players_weighted_damage_dealt) == (
        2000,
        2001,
    )


def test_integer_mean_rounds_half_away_from_zero_and_stays_exact_beyond_64_bits(spark):
    large_value = 2**62 + 1
    rows = [
        (1, 1, 1),
        (1, 2, 1),
        (2, -1, 1),
        (2, -2, 1),
        (3, large_value, 10**9),
        (3, large_value + 1, 10**9 - 1),
    ]
    rows += [(4, 5, 1), (4, 6, -1), (5, None, 3), (6, 1, -1), (6, 2, -1)]
    grouped = spark.createDataFrame(rows, "id int, x long, w long").groupBy("id")
    means_df = grouped.agg(rounded_integer_mean("x"), rounded_integer_mean("x", "w"))
    assert values(means_df) == [
        (1, 2, 2),
        (2, -2, -2),
        (3, large_value + 1, large_value),
        (4, 6, None),
        (5, None, None),
        (6, 2, 2),
    ]


def test_local_cutoffs_account_for_daylight_saving_time(spark):
    late_evening_df = spark.range(TODAY - 3600, TODAY - 3599)
    row = periods.with_period_bounds(
        late_evening_df, "id", [30], "Europe/Berlin"
    ).first()
    assert (row.local_date, row.day_start) == (date(2024, 4, 29), TODAY - 7200)
    assert row.day_start - row.cutoff_30d == 30 * SECONDS_PER_DAY - 3600
