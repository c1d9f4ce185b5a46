"""Shared fragments for the DuckDB reference SQL that defines the expected query results.

The SQL uses straightforward windows and joins, and shares no logic with the Spark implementation.
"""

from collections.abc import Iterable

from tankledger.schemas import COUNTERS, MODE_COUNTERS, REPORT_COUNTERS

AS_OF = 1714348800
PAIR_KEY = "player_id, tank_id"


def expand_template(template: str, names: Iterable[str] = tuple(COUNTERS)) -> str:
    """Substitute each name for `#` in the template and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)


def day(epoch_expr: str) -> str:
    return f"(floor({epoch_expr} / 86400)::BIGINT * 86400)"


def utc_date(epoch_expr: str) -> str:
    return f"(DATE '1970-01-01' + floor({epoch_expr} / 86400)::INT)"


def rate(numerator: str, denominator: str, scale: int = 1) -> str:
    return f"(CASE WHEN {denominator} > 0 THEN coalesce({numerator}, 0) / {denominator} * {scale} ELSE 0 END)::DOUBLE"


def newest(
    table: str, keys: str, where: str = "true", order: str = "collected_date DESC"
) -> str:
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def without_blacklisted(pairs: str) -> str:
    return f"(SELECT * FROM {pairs} p ANTI JOIN blacklist USING ({PAIR_KEY}))"


def end_rows(table: str, keys: str, days: int, as_of: int = AS_OF) -> str:
    return newest(
        table,
        keys,
        f"collected_date <= {as_of} AND last_battle_time >= {as_of - days * 86400}",
    )


def baselines(table: str, keys: str, days: int, as_of: int = AS_OF) -> str:
    return newest(
        table,
        keys,
        f"collected_date <= {as_of} AND last_battle_time < {as_of - days * 86400}",
    )


def pair_deltas(
    days: int, as_of: int = AS_OF, history: str = "player_tanks_stats"
) -> str:
    return f"""(
        SELECT {days} AS period_days, {PAIR_KEY}, b.collected_date AS baseline_date, e.collected_date AS end_date,
            {expand_template("e.# - b.# AS #")}
        FROM {end_rows(history, PAIR_KEY, days, as_of)} e JOIN {baselines(history, PAIR_KEY, days, as_of)} b USING ({PAIR_KEY})
        WHERE e.battles - b.battles > 0)"""


def tank_sums(pairs: str, as_of: int = AS_OF) -> str:
    return f"""(
        SELECT tank_id, {as_of}::BIGINT AS calculated_date, count(*) AS players_count, {expand_template("sum(#)::BIGINT AS #")}
        FROM {pairs} GROUP BY tank_id)"""


def player_deltas(days: int, as_of: int = AS_OF, players: str = "players") -> str:
    return f"""(SELECT * FROM (
        SELECT {days} AS period_days, player_id, {as_of}::BIGINT AS calculated_date, e.nickname,
            {expand_template("coalesce(e.#, 0) - coalesce(b.#, 0) AS #", MODE_COUNTERS)}
        FROM {end_rows(players, "player_id", days, as_of)} e
        JOIN {baselines(players, "player_id", days, as_of)} b USING (player_id)
    ) WHERE stat_all_battles > 0 OR stat_rating_battles > 0)"""


LATEST_PAIRS = newest("player_tanks_stats", PAIR_KEY)
LATEST_PLAYERS = newest("players", "player_id")

COUNTER_DELTAS = f"""(SELECT * FROM (
    SELECT {PAIR_KEY}, collected_date, last_battle_time, {expand_template("# - lag(#) OVER pair AS #")}
    FROM player_tanks_stats WINDOW pair AS (PARTITION BY {PAIR_KEY} ORDER BY collected_date)
) WHERE battles > 0)"""

DELTAS_FROM_ZERO = f"""(
    SELECT {PAIR_KEY}, tier, {expand_template("e.# - coalesce(b.#, 0) AS #", REPORT_COUNTERS)}
    FROM {end_rows("player_tanks_stats", PAIR_KEY, 30)} e
    LEFT JOIN {baselines("player_tanks_stats", PAIR_KEY, 30)} b USING ({PAIR_KEY})
    JOIN tanks USING (tank_id)
    WHERE tier BETWEEN 7 AND 10 AND e.battles - coalesce(b.battles, 0) > 0)"""

RATE_EXPRS = f"""
    {rate("wins", "battles", 100)} AS winrate,
    {rate("hits", "shots", 100)} AS accuracy,
    {rate("spotted", "battles")} AS avg_spotted,
    {rate("survived_battles", "battles", 100)} AS avg_survived,
    {rate("win_and_survived", "battles", 100)} AS avg_win_and_survive,
    {rate("damage_dealt", "battles")} AS avg_damage_dealt,
    {rate("damage_received", "battles")} AS avg_damage_received"""
