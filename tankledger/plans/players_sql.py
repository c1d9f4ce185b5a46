"""DuckDB reference SQL for the exact (non-approximate) queries in `players`."""

from tankledger.plans.common_sql import (
    AS_OF,
    LATEST_PAIRS,
    day,
    expand_template,
    newest,
    rate,
    without_blacklisted,
    utc_date,
)

_INDEX_COUNTERS = ["wins", "damage_dealt", "frags", "spotted"]

COMPARE_ALL_PLAYERS_BY_TIER = f"""
    SELECT player_id, tier, battles, winrate, accuracy, avg_damage_dealt,
        winrate - {rate("sum(wins) OVER tier", "sum(battles) OVER tier", 100)} AS winrate_delta,
        accuracy - {rate("sum(hits) OVER tier", "sum(shots) OVER tier", 100)} AS accuracy_delta,
        avg_damage_dealt - {rate("sum(damage_dealt) OVER tier", "sum(battles) OVER tier")} AS avg_damage_dealt_delta,
        100 * cume_dist() OVER (PARTITION BY tier ORDER BY avg_damage_dealt) AS damage_percentile
    FROM (
        SELECT *, {rate("wins", "battles", 100)} AS winrate, {rate("hits", "shots", 100)} AS accuracy,
            {rate("damage_dealt", "battles")} AS avg_damage_dealt
        FROM (
            SELECT player_id, tier, {expand_template("coalesce(sum(#), 0)::BIGINT AS #")}
            FROM {LATEST_PAIRS} JOIN tanks USING (tank_id) WHERE tier BETWEEN 7 AND 10 GROUP BY ALL))
    WINDOW tier AS (PARTITION BY tier)"""

PLAYER_PERFORMANCE_INDEX = f"""
    SELECT player_id, count(*) AS tanks_count, sum(battles)::BIGINT AS battles,
        {expand_template("CASE WHEN sum(#_expected) > 0 THEN sum(#) / sum(#_expected) END AS #_ratio", _INDEX_COUNTERS)}
    FROM (
        SELECT *, {expand_template("battles * (sum(#) OVER tank / sum(battles) OVER tank) AS #_expected", _INDEX_COUNTERS)}
        FROM {without_blacklisted(LATEST_PAIRS)} WHERE battles > 0 AND {" AND ".join(f"{name} IS NOT NULL" for name in _INDEX_COUNTERS)}
        WINDOW tank AS (PARTITION BY tank_id))
    GROUP BY player_id"""


def _ladder(as_of: int) -> str:
    return f"""(
        SELECT player_id, nickname, stat_rating_mm_rating AS mm_rating,
            rank() OVER (ORDER BY stat_rating_mm_rating DESC) AS ladder_rank
        FROM {newest("players", "player_id", f"collected_date <= {as_of}")}
        WHERE stat_rating_battles > 0 AND NOT isnan(stat_rating_mm_rating))"""


RATING_LADDER = f"""
    SELECT n.*, e.ladder_rank AS previous_rank, e.ladder_rank - n.ladder_rank AS places_gained
    FROM {_ladder(AS_OF)} n LEFT JOIN {_ladder(AS_OF - 30 * 86400)} e ON e.player_id = n.player_id"""

ROLLING_ACTIVE_PLAYERS = f"""
    SELECT date_int,
        {expand_template("count(DISTINCT player_id) FILTER (played > date_int - # * 86400) AS active_#d", ["1", "7", "30"])}
    FROM date_reference
    LEFT JOIN (SELECT player_id, {day("last_battle_time")} AS played FROM players WHERE last_battle_time > 0)
        ON played BETWEEN date_int - 29 * 86400 AND date_int
    GROUP BY date_int"""

_LOCAL_MIDNIGHT = (
    "epoch(timezone('Europe/Berlin', (local_date - {})::TIMESTAMP))::BIGINT"
)

LOCAL_PERIOD_BOUNDS = f"""
    SELECT local_date, {_LOCAL_MIDNIGHT.format(0)} AS day_start, {_LOCAL_MIDNIGHT.format(30)} AS cutoff_30d,
        {_LOCAL_MIDNIGHT.format(90)} AS cutoff_90d, count(DISTINCT player_id) AS players_count
    FROM (
        SELECT player_id, timezone('Europe/Berlin', to_timestamp(last_battle_time))::DATE AS local_date
        FROM players WHERE last_battle_time > 0)
    GROUP BY local_date"""

RETENTION_COHORTS = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM (
            SELECT player_id, date_trunc('week', {utc_date("min(collected_date)")})::DATE AS cohort_week
            FROM players GROUP BY player_id))
    SELECT cohort_week, (({utc_date("last_battle_time")} - cohort_week) // 7)::INT AS week_number, cohort_size,
        count(DISTINCT player_id) AS active_players, active_players / cohort_size AS retention
    FROM cohorts JOIN players USING (player_id) WHERE {utc_date("last_battle_time")} >= cohort_week
    GROUP BY cohort_week, week_number, cohort_size"""

NICKNAME_CHANGES = """
    SELECT player_id, collected_date,
        row_number() OVER (PARTITION BY player_id ORDER BY collected_date)::INT AS change_number,
        old_nickname, nickname AS new_nickname
    FROM (
        SELECT *, lag(nickname) OVER (PARTITION BY player_id ORDER BY collected_date) AS old_nickname
        FROM players WHERE nickname IS NOT NULL)
    WHERE nickname != old_nickname"""
