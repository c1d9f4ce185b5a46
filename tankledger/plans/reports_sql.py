"""DuckDB SQL equivalents of the queries in `reports`."""

from tankledger.functions.metrics import METRICS
from tankledger.plans.common_sql import (
    AS_OF,
    DELTAS_FROM_ZERO,
    LATEST_PAIRS,
    LATEST_PLAYERS,
    PAIR_KEY,
    RATE_EXPRS,
    expand_template,
    newest,
    player_deltas,
)
from tankledger.schemas import REPORT_COUNTERS

_TARGET_PLAYER_ID = 3000000001
_COUNTER_COLUMNS = expand_template("#", REPORT_COUNTERS)
_COUNTER_SUMS = expand_template("sum(#)::BIGINT AS #", REPORT_COUNTERS)
_COUNTER_MEANS = expand_template("avg(#) AS #", REPORT_COUNTERS)
_REGULAR_MODE_COUNTERS = expand_template("stat_all_# AS #", REPORT_COUNTERS)
_PERIODS = "(VALUES ('lifetime'), ('30d')) periods(period)"

_PAST_RUNS = " UNION ALL ".join(
    f"SELECT * FROM {player_deltas(30, AS_OF - days_ago * 86400)}"
    for days_ago in (60, 30, 0)
)

LATEST_PERIOD_RESULTS = f"""
    SELECT player_id, calculated_date, {_REGULAR_MODE_COUNTERS}
    FROM {newest(f"({_PAST_RUNS})", "player_id", order="calculated_date DESC")}"""

_ACCOUNTS = f"""(
    SELECT 'lifetime' AS period, player_id, {_REGULAR_MODE_COUNTERS} FROM {LATEST_PLAYERS}
    UNION ALL SELECT '30d', player_id, {_COUNTER_COLUMNS} FROM ({LATEST_PERIOD_RESULTS}))"""

_PAIRS = f"""(
    SELECT 'lifetime' AS period, {PAIR_KEY}, tier, {_COUNTER_COLUMNS}
    FROM {LATEST_PAIRS} JOIN tanks USING (tank_id) WHERE tier BETWEEN 7 AND 10
    UNION ALL SELECT '30d', * FROM {DELTAS_FROM_ZERO})"""

POPULATION_AVERAGE = f"SELECT period, {_COUNTER_MEANS} FROM {_ACCOUNTS} WHERE battles > 0 GROUP BY period"

_TIER_SUMS = (
    f"(SELECT period, player_id, tier, {_COUNTER_SUMS} FROM {_PAIRS} GROUP BY ALL)"
)

TIER_AVERAGE = f"SELECT period, tier, {_COUNTER_MEANS} FROM {_TIER_SUMS} GROUP BY ALL"

TARGET_TIER_TOTALS = f"SELECT * EXCLUDE (player_id) FROM {_TIER_SUMS} WHERE player_id = {_TARGET_PLAYER_ID}"

TANK_POPULATION_TOTALS = (
    f"SELECT period, tank_id, {_COUNTER_SUMS} FROM {_PAIRS} GROUP BY ALL"
)

TARGET_TANK_LISTING = f"""
    SELECT period,
        row_number() OVER (PARTITION BY period ORDER BY p.tier DESC, coalesce(battles, 0) DESC, tank_id)::INT
            AS position,
        tank_id, if(coalesce(tank_name, '') = '', 'tank_' || tank_id, tank_name) AS tank_name, p.tier, {_COUNTER_COLUMNS}
    FROM {_PAIRS} p JOIN tanks USING (tank_id) WHERE player_id = {_TARGET_PLAYER_ID}"""

TARGET_TANK_PEERS = f"""
    SELECT period, tank_id, player_id, tier, {_COUNTER_COLUMNS} FROM {_PAIRS}
    SEMI JOIN ({TARGET_TANK_LISTING}) USING (period, tank_id)"""


def _with_rates(query: str, where: str = "battles IS NOT NULL") -> str:
    coalesced_counters = expand_template("coalesce(#, 0)::DOUBLE AS #", REPORT_COUNTERS)
    return f"(SELECT *, {RATE_EXPRS} FROM (SELECT * REPLACE ({coalesced_counters}) FROM ({query}) WHERE {where}))"


def _build_comparison_rows(
    groups: str, keys: str, offset: str, population_sql: str, target_sql: str
) -> str:
    from_clause = f"{groups} LEFT JOIN a USING ({keys}) LEFT JOIN t USING ({keys})"
    row_specs = [
        ("all players", "a.#"),
        (_TARGET_PLAYER_ID, "t.#"),
        ("delta", "t.# - a.#"),
    ]
    return (
        f"WITH a AS {_with_rates(population_sql)}, t AS {_with_rates(target_sql)} "
        + " UNION ALL ".join(
            f"""SELECT period, {offset} + {row_number} AS row_order{keys.removeprefix("period")}, '{label}' AS label,
            {expand_template(expr, ["battles"])} IS NOT NULL AS has_data, {expand_template(f"{expr} AS #", METRICS)} FROM {from_clause}"""
            for row_number, (label, expr) in enumerate(row_specs, 1)
        )
    )


COMPARE_OVERALL = _build_comparison_rows(
    _PERIODS,
    "period",
    "0",
    POPULATION_AVERAGE,
    f"FROM {_ACCOUNTS} WHERE player_id = {_TARGET_PLAYER_ID}",
)

COMPARE_BY_TIER = _build_comparison_rows(
    f"(SELECT period, unnest([7, 8, 9, 10]) AS tier FROM {_PERIODS})",
    "period, tier",
    "3 * (tier - 7)",
    TIER_AVERAGE,
    TARGET_TIER_TOTALS,
)

COMPARE_BY_TANK = f"""
    WITH t AS {_with_rates(TARGET_TANK_LISTING, "true")}, a AS {_with_rates(TANK_POPULATION_TOTALS, "true")}
    SELECT period, 2 * position - 1 AS row_order, tank_id, tank_name, tier, 'player' AS label, true AS has_data,
        {expand_template("#", METRICS)}
    FROM t
    UNION ALL
    SELECT period, 2 * position, tank_id, tank_name, tier, 'all players (sum)', true, {expand_template("a.#", METRICS)}
    FROM t JOIN a USING (period, tank_id)
    UNION ALL BY NAME
    SELECT period, 1 AS row_order, false AS has_data FROM {_PERIODS} ANTI JOIN t USING (period)"""

PLAYER_REPORT = f"""
    SELECT first_section + (period = '30d')::INT AS section, row_order, tank_name, tier, label, has_data,
        {expand_template("floor(100 * # + 0.5) / 100 AS #", METRICS)}
    FROM (
        SELECT 1 AS first_section, * FROM ({COMPARE_OVERALL})
        UNION ALL BY NAME SELECT 3 AS first_section, * FROM ({COMPARE_BY_TIER})
        UNION ALL BY NAME SELECT 5 AS first_section, * FROM ({COMPARE_BY_TANK}))"""
