"""DuckDB SQL equivalents of the queries in `snapshots`."""

from tankledger.plans.common_sql import (
    LATEST_PAIRS,
    LATEST_PLAYERS,
    PAIR_KEY,
    RATE_EXPRS,
    baselines,
    expand_template,
    end_rows,
    without_blacklisted,
)
from tankledger.schemas import REPORT_COUNTERS

CURRENT_PLAYERS = f"""
    SELECT player_id, collected_date, nickname, clan_id, last_battle_time, max_last_battle_time, snapshots,
        {expand_template("stat_all_# AS #", REPORT_COUNTERS)}
    FROM {LATEST_PLAYERS}
    JOIN (
        SELECT player_id, max(last_battle_time) AS max_last_battle_time, count(*) AS snapshots FROM players GROUP BY ALL
    ) USING (player_id)"""

CURRENT_PLAYER_TANKS = f"""
    SELECT {PAIR_KEY}, tank_name, tier, collected_date, mark_of_mastery, battles, {RATE_EXPRS}
    FROM {LATEST_PAIRS} JOIN tanks USING (tank_id) WHERE tier >= 7"""

PLAYER_HIGH_WATER = (
    "SELECT player_id, max(last_battle_time) AS known_time FROM players GROUP BY ALL"
)

LATEST_SNAPSHOT = f"SELECT * FROM {LATEST_PAIRS}"

LATEST_IN_PERIOD = f"SELECT * FROM {end_rows('player_tanks_stats', PAIR_KEY, 30)}"

LATEST_BEFORE_PERIOD = f"SELECT * FROM {baselines('player_tanks_stats', PAIR_KEY, 30)}"

LATEST_PARTITION = """
    SELECT * FROM player_tanks_stats WHERE collected_date = (SELECT max(collected_date) FROM player_tanks_stats)"""

MODE_COUNTERS = f"SELECT player_id, collected_date, {expand_template('stat_all_# AS #', REPORT_COUNTERS)} FROM players"

EXCLUDE_BLACKLIST = f"SELECT * FROM {without_blacklisted('player_tanks_stats')}"

WITH_TIER = (
    "SELECT * FROM player_tanks_stats JOIN tanks USING (tank_id) WHERE tier >= 7"
)
