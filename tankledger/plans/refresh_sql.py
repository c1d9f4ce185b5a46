"""DuckDB reference SQL for the jobs in `refresh`."""

from collections.abc import Callable, Sequence

from tankledger.plans.common_sql import (
    AS_OF,
    PAIR_KEY,
    day,
    newest,
    pair_deltas,
    player_deltas,
    tank_sums,
    without_blacklisted,
    utc_date,
)
from tankledger.plans.quality_sql import TABLE_ROW_COUNTS
from tankledger.plans.responses_sql import (
    RESPONSES,
    flag_changed_players,
    flag_changed_tanks,
    clan_assignments,
    refreshed_clans,
)


def _upsert(target: str, source: str, key: str) -> str:
    return f"(SELECT * FROM {target} t ANTI JOIN {source} r USING ({key}) UNION ALL BY NAME SELECT * FROM {source})"


def _select_saved_rows(flagged_rows: str) -> str:
    return f"(SELECT * EXCLUDE (saved) FROM {flagged_rows} WHERE saved)"


def _upsert_clans(clans: str, clan_updates: str) -> str:
    return _upsert(
        clans,
        f"(SELECT * EXCLUDE (response_id, fetched_at) FROM {clan_updates})",
        "clan_id",
    )


def _reconcile_members(members: str, clan_updates: str) -> str:
    clan_id_expr = f"if(clan_id IN (SELECT clan_id FROM {clan_updates}), NULL, clan_id)"
    cleared_members = f"(SELECT player_id, {clan_id_expr} AS clan_id FROM {members})"
    return _upsert_members(cleared_members, clan_assignments(clan_updates))


def _upsert_members(members: str, member_updates: str) -> str:
    return _upsert(
        members, f"(SELECT player_id, clan_id FROM {member_updates})", "player_id"
    )


def _deduplicate_history(history: str, keys: str) -> str:
    return newest(history, f"{keys}, last_battle_time", order="collected_date")


def build_cycle_ctes(
    num_runs: int,
    first_day: int = AS_OF,
    day_expr: str = "collected_date",
    every: int = 1,
) -> str:
    """Build a WITH clause where `players_<n>` etc. hold the table state after run n, with runs `every` days apart."""
    base_select = f"SELECT * REPLACE ({day_expr} AS collected_date)"
    ctes = {
        "clans_0": f"({base_select} FROM clans)",
        "members_0": "(FROM clan_members)",
        "players_0": f"({base_select} FROM players)",
        "history_0": f"({base_select} FROM player_tanks_stats)",
    }
    for n in range(1, num_runs + 1):
        as_of = first_day + (n - 1) * every * 86400
        ctes |= {
            f"refreshed_{n}": refreshed_clans(as_of),
            f"clans_{n}": _upsert_clans(f"clans_{n - 1}", f"refreshed_{n}"),
            f"accounts_{n}": _select_saved_rows(
                flag_changed_players(as_of, f"players_{n - 1}")
            ),
            f"members_{n}": _upsert_members(
                _reconcile_members(f"members_{n - 1}", f"refreshed_{n}"),
                f"accounts_{n}",
            ),
            f"updated_{n}": _upsert(
                f"players_{n - 1}", f"accounts_{n}", "player_id, collected_date"
            ),
            f"played_{n}": _select_saved_rows(
                flag_changed_tanks(as_of, f"updated_{n}", f"history_{n - 1}")
            ),
            f"players_{n}": _deduplicate_history(f"updated_{n}", "player_id"),
            f"history_{n}": _deduplicate_history(
                _upsert(
                    f"history_{n - 1}", f"played_{n}", f"{PAIR_KEY}, collected_date"
                ),
                PAIR_KEY,
            ),
        }
    return "WITH " + ", ".join(
        f"{name} AS MATERIALIZED {query}" for name, query in ctes.items()
    )


def written_tables(
    run_days: Sequence[int],
    periods: Sequence[int] = (30, 90),
    day_expr: str = "date_int",
    dst_start: int = 0,
) -> dict[str, tuple[str, str, str]]:
    """Map each output table to its SQL relation, day expression and control total expression after all runs.

    A period that begins before `dst_start`, the start of daylight saving time, is one hour shorter.
    """
    runs = list(enumerate(run_days, 1))

    def adjust_for_dst(days: int, as_of: int) -> float:
        return days - (as_of - days * 86400 < dst_start) / 24

    def union_all_runs(build_query: Callable[[int, int], str]) -> str:
        return (
            f"({' UNION ALL '.join(f'FROM {build_query(n, day)}' for n, day in runs)})"
        )

    run_day_unions = "".join(f" UNION SELECT {day}" for day in run_days)
    lifetime_stats = union_all_runs(
        lambda n, day: tank_sums(
            without_blacklisted(
                newest(f"history_{n}", PAIR_KEY, f"collected_date <= {day}")
            ),
            day,
        )
    )
    calendar = f"(SELECT {day_expr} AS date_int FROM date_reference{run_day_unions})"
    tables = {
        "date_reference": (calendar, "date_int", "max(date_int)"),
        "clans": (f"clans_{len(runs)}", "collected_date", "sum(members_count)"),
        "clan_members": (f"members_{len(runs)}", "NULL::BIGINT", "count(clan_id)"),
        "players": (f"players_{len(runs)}", "collected_date", "sum(stat_all_battles)"),
        "player_tanks_stats": (
            f"history_{len(runs)}",
            "collected_date",
            "sum(battles)",
        ),
        "tanks_stats": (lifetime_stats, "calculated_date", "sum(battles)"),
    }
    for days in periods:
        tank_stats = union_all_runs(
            lambda n, day, d=days: tank_sums(
                pair_deltas(adjust_for_dst(d, day), day, f"history_{n}"), day
            )
        )
        player_stats = union_all_runs(
            lambda n, day, d=days: player_deltas(
                adjust_for_dst(d, day), day, f"players_{n}"
            )
        )
        tables[f"tanks_stats_{days}d"] = tank_stats, "calculated_date", "sum(battles)"
        tables[f"players_stats_{days}d"] = (
            player_stats,
            "calculated_date",
            "sum(stat_all_battles)",
        )
    return tables


def _to_berlin_epoch(column: str) -> str:
    return (
        f"epoch(timezone('Europe/Berlin', make_timestamp({column} * 1000000)))::BIGINT"
    )


def berlin_control_totals(first_day: int, num_runs: int, periods: Sequence[int]) -> str:
    """Build SQL for each table's daily row count and control total after `num_runs` runs in Berlin time (summer 2024)."""
    run_days = range(first_day, first_day + num_runs * 86400, 86400)
    dst_start = 1711846800
    return build_cycle_ctes(
        num_runs, first_day, _to_berlin_epoch("collected_date")
    ) + " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {day_expr} AS day_start, count(*) AS row_count,
            coalesce({total_expr}, 0)::BIGINT AS control_total FROM {relation} GROUP BY 1, 2"""
        for name, (relation, day_expr, total_expr) in written_tables(
            run_days, periods, _to_berlin_epoch("date_int"), dst_start
        ).items()
    )


IMPORT_TABLES = TABLE_ROW_COUNTS

DAILY_REFRESH = build_cycle_ctes(1) + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS control_total FROM {relation}"
    for name, (relation, _, total_expr) in written_tables([AS_OF]).items()
)

MOVE_TO_LOCAL_DAYS = berlin_control_totals(AS_OF + 22 * 3600, 1, (7, 30, 90))

CATCH_UP_REFRESH = build_cycle_ctes(3) + " UNION ALL ".join(
    f"SELECT * FROM {tank_sums(pair_deltas(30, as_of, f'history_{n}'), as_of)}"
    for n, as_of in enumerate([AS_OF, AS_OF + 86400, AS_OF + 2 * 86400], 1)
)

REGISTER_RUN_DAYS = f"""
    SELECT * FROM date_reference
    UNION
    SELECT {day("fetched_at")}, {utc_date("fetched_at")} FROM api_responses
    WHERE {day("fetched_at")} NOT IN (SELECT date_int FROM date_reference)"""

UPDATE_CLANS = f"""
    SELECT * REPLACE (to_json(members_ids)::VARCHAR AS members_ids)
    FROM {_upsert_clans("clans", refreshed_clans(AS_OF))}"""

RECONCILE_CLAN_MEMBERS = (
    f"SELECT * FROM {_reconcile_members('clan_members', refreshed_clans(AS_OF))}"
)

APPLY_PLAYER_MEMBERSHIP = f"SELECT * FROM {_upsert_members(f'({RECONCILE_CLAN_MEMBERS})', _select_saved_rows(flag_changed_players(AS_OF)))}"

UPDATE_PLAYERS = f"SELECT * FROM {_upsert('players', _select_saved_rows(flag_changed_players(AS_OF)), 'player_id, collected_date')}"

UPDATE_PLAYER_TANKS = f"""
    SELECT * FROM {_upsert("player_tanks_stats", _select_saved_rows(flag_changed_tanks(AS_OF)), f"{PAIR_KEY}, collected_date")}"""

CLEAN_PLAYER_HISTORY = f"SELECT * FROM {_deduplicate_history('players', 'player_id')}"

CLEAN_TANK_HISTORY = (
    f"SELECT * FROM {_deduplicate_history('player_tanks_stats', PAIR_KEY)}"
)

APPEND_ERROR_LOG = f"""
    SELECT * FROM error_log
    UNION ALL
    SELECT fetched_at, endpoint,
        if(doc IS NULL, 'EXCEPTION', coalesce(doc->>'$.error.field', 'unknown')),
        if(doc IS NULL, 'NETWORK_ERROR', coalesce(doc->>'$.error.code', 'None')),
        if(doc IS NULL, 'malformed', left(coalesce(doc->>'$.error.message', 'unknown'), 1000)),
        left(coalesce(array_to_string(requested_ids, ','), ''), 1000)
    FROM {RESPONSES} WHERE status != 'ok'"""

LOAD_AND_SCAN_HISTORY = f"""
    SELECT * FROM player_tanks_stats
    WHERE collected_date = {AS_OF - 86400}
        AND player_id IN (SELECT player_id FROM clan_members WHERE clan_id IS NOT NULL)"""
