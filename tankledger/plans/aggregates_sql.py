"""DuckDB reference queries for the plans in `aggregates`."""

from tankledger.plans.common_sql import (
    AS_OF,
    DELTAS_FROM_ZERO,
    PAIR_KEY,
    expand_template,
    newest,
    pair_deltas,
    player_deltas,
    tank_sums,
    without_blacklisted,
)

_SEEN = f"collected_date <= {AS_OF}"
_SEEN_BY_RUN = "(SELECT * FROM date_reference JOIN player_tanks_stats ON collected_date <= date_int)"
_RUN_PAIR = f"date_int, {PAIR_KEY}"

TANK_LIFETIME_STATS = f"SELECT * FROM {tank_sums(without_blacklisted(newest('player_tanks_stats', PAIR_KEY, _SEEN)))}"

TANK_PERIOD_STATS = " UNION ALL ".join(
    f"SELECT {days} AS period_days, * FROM {tank_sums(pair_deltas(days))}"
    for days in (30, 90)
)

PLAYER_PERIOD_STATS = (
    f"SELECT * FROM {player_deltas(30)} UNION ALL SELECT * FROM {player_deltas(90)}"
)

PAIR_PERIOD_DELTAS = (
    f"SELECT * FROM {pair_deltas(30)} UNION ALL SELECT * FROM {pair_deltas(90)}"
)

PAIR_DELTAS_FROM_ZERO = f"SELECT * FROM {DELTAS_FROM_ZERO}"

RESTATE_TANK_PERIOD_STATS = f"""
    WITH rerun AS {tank_sums(without_blacklisted(pair_deltas(30)))}
    SELECT * FROM {tank_sums(pair_deltas(30, AS_OF - 86400), AS_OF - 86400)}
    UNION ALL SELECT * FROM {tank_sums(pair_deltas(30))} ANTI JOIN rerun USING (tank_id)
    UNION ALL SELECT * FROM rerun"""

BACKFILL_TANK_LIFETIME_STATS = f"""
    SELECT tank_id, date_int AS calculated_date, count(*) AS players_count, {expand_template("sum(#)::BIGINT AS #")}
    FROM {without_blacklisted(newest(_SEEN_BY_RUN, _RUN_PAIR))} GROUP BY ALL"""

BACKFILL_TANK_PERIOD_STATS = f"""
    SELECT tank_id, date_int AS calculated_date, count(*) AS players_count, {expand_template("sum(e.# - b.#)::BIGINT AS #")}
    FROM {newest(_SEEN_BY_RUN, _RUN_PAIR, "last_battle_time >= date_int - 2592000")} e
    JOIN {newest(_SEEN_BY_RUN, _RUN_PAIR, "last_battle_time < date_int - 2592000")} b USING ({_RUN_PAIR})
    WHERE e.battles > b.battles GROUP BY ALL"""

PLAYER_TANK_FEATURES = f"""
    SELECT {PAIR_KEY}, {AS_OF}::BIGINT AS calculated_date,
        stat_all_wins / nullif(stat_all_battles, 0) AS player_winrate,
        stat_all_battles AS player_battles, stat_all_damage_dealt AS player_damage_dealt,
        n.wins / nullif(n.battles, 0) AS player_tank_winrate,
        n.battles AS player_tank_battles, n.damage_dealt AS player_tank_damage_dealt,
        d.wins / d.battles AS player_tank_winrate_30d,
        d.battles AS player_tank_battles_30d, d.damage_dealt AS player_tank_damage_dealt_30d
    FROM {newest("player_tanks_stats", PAIR_KEY, _SEEN)} n
    LEFT JOIN {newest("players", "player_id", _SEEN)} USING (player_id)
    LEFT JOIN {pair_deltas(30)} d USING ({PAIR_KEY})"""


def _weighted_avg(value: str, weight: str) -> str:
    return f"sum({value} * {weight}) / nullif(sum({weight}), 0)"


def _rounded_division(total: str, divisor: str) -> str:
    divisor = f"nullif({divisor}, 0)"
    rounding_adjustment = f"if(2 * abs({total} % {divisor}) >= abs({divisor}), sign({total}) * sign({divisor}), 0)"
    return f"({total} // {divisor} + {rounding_adjustment})::BIGINT"


TANK_PROFILE = f"""
    SELECT tank_id, coalesce(tank_name, 'Unknown') AS tank_name, count(DISTINCT player_id) AS players_count,
        avg(player_winrate) AS players_avg_winrate,
        {_weighted_avg("player_winrate", "player_battles")} AS players_weighted_winrate,
        sum(player_tank_battles)::BIGINT AS tank_battles, sum(player_tank_damage_dealt)::BIGINT AS tank_damage_dealt,
        {_rounded_division("sum(player_damage_dealt)", "count(player_damage_dealt)")} AS players_avg_damage_dealt,
        {_rounded_division("sum(player_damage_dealt::HUGEINT * player_battles)", "sum(player_battles)")}
            AS players_weighted_damage_dealt,
        sum(player_tank_battles_30d)::BIGINT AS tank_battles_30d,
        sum(player_tank_damage_dealt_30d)::BIGINT AS tank_damage_dealt_30d,
        avg(player_tank_winrate) AS tank_avg_winrate,
        {_weighted_avg("player_tank_winrate", "player_tank_battles")} AS tank_weighted_winrate,
        avg(player_tank_winrate_30d) AS tank_avg_winrate_30d,
        {_weighted_avg("player_tank_winrate_30d", "player_tank_battles_30d")} AS tank_weighted_winrate_30d
    FROM ({PLAYER_TANK_FEATURES}) JOIN tanks USING (tank_id) WHERE tier >= 7 GROUP BY tank_id, tank_name"""

TOP_TANKS = f"""
    SELECT row_number() OVER (ORDER BY round(tank_weighted_winrate_30d, 9) DESC NULLS LAST, tank_id)::INT AS position,
        tank_id, tank_name, players_count,
        floor(10000 * players_avg_winrate + 0.5) / 100 AS avg_wr,
        floor(10000 * players_weighted_winrate + 0.5) / 100 AS weighted_wr,
        tank_battles, tank_battles_30d, floor(10000 * tank_weighted_winrate_30d + 0.5) / 100 AS weighted_wr_30d
    FROM ({TANK_PROFILE}) QUALIFY position <= 10"""
