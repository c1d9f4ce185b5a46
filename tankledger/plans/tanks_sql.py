"""DuckDB reference SQL for the exact (non-approximate) queries in `tanks`."""

from tankledger.plans.common_sql import (
    COUNTER_DELTAS,
    LATEST_PAIRS,
    LATEST_PLAYERS,
    PAIR_KEY,
    expand_template,
    pair_deltas,
    rate,
    tank_sums,
    without_blacklisted,
    utc_date,
)

DAILY_TANK_ACTIVITY = f"""
    SELECT tank_id, {utc_date("coalesce(last_battle_time, collected_date)")} AS activity_date,
        count(DISTINCT player_id) AS players_count,
        {expand_template("sum(#)::BIGINT AS #", ["battles", "wins", "damage_dealt", "frags"])}
    FROM {COUNTER_DELTAS} GROUP BY ALL"""

TIER_ROLLUP = f"""
    SELECT *, {rate("wins", "battles", 100)} AS winrate FROM (
        SELECT ['tank', 'tier', NULL, 'all'][grouping(tier, tank_id) + 1] AS grain, tier, tank_id,
            count(DISTINCT player_id) AS players_count,
            {expand_template("coalesce(sum(#), 0)::BIGINT AS #", ["battles", "wins", "damage_dealt"])}
        FROM {without_blacklisted(LATEST_PAIRS)} LEFT JOIN tanks USING (tank_id) GROUP BY ROLLUP (tier, tank_id))"""

TANK_TRENDS = f"""
    SELECT tank_id, tier, coalesce(m.battles, 0) AS battles_30d, coalesce(q.battles, 0) AS battles_90d,
        {rate("m.battles", "sum(m.battles) OVER (PARTITION BY tier)", 100)} AS share_30d,
        {rate("q.battles", "sum(q.battles) OVER (PARTITION BY tier)", 100)} AS share_90d,
        share_30d - share_90d AS share_change,
        m.wins / m.battles * 100 AS winrate_30d, q.wins / q.battles * 100 AS winrate_90d,
        winrate_30d - winrate_90d AS winrate_change
    FROM {tank_sums(pair_deltas(30))} m FULL JOIN {tank_sums(pair_deltas(90))} q USING (tank_id)
    JOIN tanks USING (tank_id) WHERE tier IS NOT NULL"""

TANK_WINRATE_CURVES = f"""
    SELECT tank_id, 2 * floor(50 * stat_all_wins / stat_all_battles)::BIGINT AS band, count(*) AS players_count,
        sum(battles)::BIGINT AS battles, 100 * sum(wins) / sum(battles) AS tank_winrate,
        sum(100 * stat_all_wins / stat_all_battles * battles) / sum(battles) AS owners_winrate
    FROM {LATEST_PAIRS} JOIN {LATEST_PLAYERS} USING (player_id)
    WHERE battles > 0 AND stat_all_battles > 0 AND wins IS NOT NULL AND stat_all_wins IS NOT NULL GROUP BY ALL"""

TANK_LEARNING_CURVES = f"""
    SELECT tank_id, experience, count(DISTINCT player_id) AS players_count, sum(battles)::BIGINT AS battles,
        100 * sum(wins) / sum(battles) AS winrate, sum(damage_dealt) / sum(battles) AS avg_damage_dealt
    FROM (
        SELECT g.*, h.battles - g.battles AS earlier
        FROM {COUNTER_DELTAS} g JOIN player_tanks_stats h USING ({PAIR_KEY}, collected_date))
    ASOF JOIN (SELECT unnest([0, 10, 25, 50, 100, 250, 500, 1000]) AS experience) ON earlier >= experience
    WHERE wins BETWEEN 0 AND battles AND damage_dealt >= 0 GROUP BY tank_id, experience"""

MASTERY_PROFILE = f"""
    SELECT tank_id, mark_of_mastery, count(*) AS players_count,
        count(*) / sum(count(*)) OVER (PARTITION BY tank_id) AS share, median(battles)::DOUBLE AS median_battles
    FROM {LATEST_PAIRS} WHERE mark_of_mastery IS NOT NULL AND battles > 0 GROUP BY tank_id, mark_of_mastery"""

TANK_LEADERBOARDS = f"""
    SELECT tank_id,
        row_number() OVER (PARTITION BY tank_id ORDER BY damage_dealt / battles DESC, battles DESC, player_id)::INT
            AS position,
        player_id, nickname, battles, damage_dealt / battles AS avg_damage_dealt
    FROM {without_blacklisted(LATEST_PAIRS)} LEFT JOIN {LATEST_PLAYERS} USING (player_id)
    WHERE battles >= 100 AND damage_dealt IS NOT NULL QUALIFY position <= 10"""

TANK_CO_PLAY = f"""
    WITH plays AS (
        SELECT *, count(*) OVER (PARTITION BY tank_id) AS players FROM (SELECT DISTINCT {PAIR_KEY} FROM player_tanks_stats))
    SELECT tank_id, row_number() OVER (PARTITION BY tank_id ORDER BY jaccard DESC, other_tank_id)::INT AS position,
        other_tank_id, shared_players, jaccard
    FROM (
        SELECT a.tank_id, b.tank_id AS other_tank_id, count(*) AS shared_players,
            count(*) / (a.players + b.players - count(*)) AS jaccard
        FROM plays a JOIN plays b ON a.player_id = b.player_id AND a.tank_id != b.tank_id
        GROUP BY a.tank_id, b.tank_id, a.players, b.players)
    QUALIFY position <= 10"""

BLACKLIST_CANDIDATES = f"""
    SELECT *, avg(winrate) OVER tank AS tank_mean, stddev_samp(winrate) OVER tank AS tank_stddev,
        (winrate - tank_mean) / nullif(tank_stddev, 0) AS z_score
    FROM (
        SELECT {PAIR_KEY}, battles, wins / battles * 100 AS winrate FROM {without_blacklisted(LATEST_PAIRS)}
        WHERE battles >= 50 AND wins IS NOT NULL)
    WINDOW tank AS (PARTITION BY tank_id) QUALIFY abs(z_score) > 3"""

DETECT_BALANCE_CHANGES = f"""
    WITH kept AS (SELECT * FROM {COUNTER_DELTAS} WHERE wins BETWEEN 0 AND battles),
    splits AS (
        SELECT tank_id, change_date, sum(wins) / sum(battles) AS p,
            sum(battles) FILTER (collected_date < change_date)::BIGINT AS n1,
            sum(battles) FILTER (collected_date >= change_date)::BIGINT AS n2,
            sum(wins) FILTER (collected_date < change_date) / n1 AS p1,
            sum(wins) FILTER (collected_date >= change_date) / n2 AS p2
        FROM (SELECT DISTINCT tank_id, collected_date AS change_date FROM kept) JOIN kept USING (tank_id)
        GROUP BY tank_id, change_date)
    SELECT tank_id, change_date, n1 AS battles_before, n2 AS battles_after, p1 AS winrate_before, p2 AS winrate_after,
        (p2 - p1) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) AS z_score
    FROM splits WHERE n1 >= 100 AND n2 >= 100 AND p NOT IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY round(abs(z_score), 9) DESC, change_date) = 1"""

_ALTERNATING_FIT_CTES = ", ".join(
    f"""skill_{n} AS MATERIALIZED (
            SELECT player_id, sum(wins - battles * (m + t)) / (sum(battles) + 100) AS s
            FROM kept JOIN effect_{n - 1} USING (tank_id) GROUP BY ALL),
        effect_{n} AS MATERIALIZED (
            SELECT tank_id, sum(wins - battles * (m + s)) / (sum(battles) + 100) AS t
            FROM kept JOIN skill_{n} USING (player_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

SKILL_ADJUSTED_TANK_STRENGTH = f"""
    WITH kept AS MATERIALIZED (
        SELECT {PAIR_KEY}, battles, wins, sum(wins) OVER () / sum(battles) OVER () AS m
        FROM {without_blacklisted(LATEST_PAIRS)} WHERE battles > 0 AND wins BETWEEN 0 AND battles),
    effect_0 AS (SELECT DISTINCT tank_id, 0::DOUBLE AS t FROM kept), {_ALTERNATING_FIT_CTES}
    SELECT tank_id, count(*) AS players_count, sum(battles)::BIGINT AS battles, sum(wins) / sum(battles) AS raw_winrate,
        any_value(m + t) AS adjusted_winrate
    FROM kept JOIN effect_10 USING (tank_id) GROUP BY ALL"""
