"""Build the collector's worklists and crawl schedule, and summarize request outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, expr, lit

from tankledger.functions.days import SECONDS_PER_DAY, to_wall_clock, utc_date
from tankledger.operators.joins import union_all
from tankledger.operators.snapshots import filter_as_of
from tankledger.sources.responses import validate_entries, deduplicate_responses

# Maps an idle-days threshold (exclusive) to the days between requests, highest first. Other players are crawled daily.
CRAWL_INTERVALS = {180: 29, 30: 7}


def _build_worklist(
    existing: DataFrame, members: DataFrame, id_column: str
) -> DataFrame:
    ids = existing.selectExpr(id_column, "false AS is_new").unionByName(
        members.selectExpr(id_column, "true AS is_new")
    )
    return (
        ids.filter(f"{id_column} IS NOT NULL")
        .groupBy(col(id_column).alias("entity_id"))
        .agg(every("is_new").alias("is_new"))
    )


def build_clan_worklist(clans: DataFrame, members: DataFrame) -> DataFrame:
    """List all clans to request. `is_new` flags newly discovered clans, which appear only in `members`."""
    return _build_worklist(clans, members, "clan_id")


def build_player_worklist(players: DataFrame, members: DataFrame) -> DataFrame:
    """List all players to request. `is_new` flags newly discovered players, who appear only in `members`."""
    return _build_worklist(players, members, "player_id")


def build_crawl_schedule(
    players: DataFrame, members: DataFrame, as_of: int
) -> DataFrame:
    """Compute each known player's crawl interval and next request date after `as_of`.

    API requests are the bottleneck, and most accounts are long inactive. Players with a longer interval are
    distributed evenly over its days to balance the daily load. Players without a snapshot have null `idle_days` and
    are due on the next day. Players with no battles count as idle since their first snapshot.
    """
    snapshots = filter_as_of(players, as_of).select(
        "player_id", "collected_date", "last_battle_time"
    )
    idle_since = "coalesce(max(nullif(coalesce(last_battle_time, collected_date), 0)), min(collected_date))"
    next_day = as_of // SECONDS_PER_DAY + 1
    when_clauses = " ".join(
        f"WHEN idle_days > {threshold} THEN {interval}"
        for threshold, interval in CRAWL_INTERVALS.items()
    )
    return (
        union_all([snapshots, members.select("player_id")])
        .groupBy("player_id")
        .agg(
            expr(
                f"if({idle_since} > {as_of}, 0, ({as_of} - {idle_since}) DIV {SECONDS_PER_DAY}) AS idle_days"
            )
        )
        .withColumn("interval_days", expr(f"CASE {when_clauses} ELSE 1 END"))
        .withColumn(
            "next_request",
            utc_date(
                f"({next_day} + pmod(player_id - {next_day}, interval_days)) * {SECONDS_PER_DAY}"
            ),
        )
    )


def active_players(history: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return the active players for each day, or only for day `as_of`.

    Snapshots are only stored after a player has played, so any snapshot implies activity.
    """
    snapshots = (
        history if as_of is None else history.filter(f"collected_date = {as_of}")
    )
    return snapshots.select("collected_date", "player_id")


def find_pending_players(
    players: DataFrame, history: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Find each day's active players with no tank snapshot for that day, so an interrupted collection can resume."""
    collected = active_players(history, as_of).distinct()
    return active_players(players, as_of).join(
        collected, collected.columns, "left_anti"
    )


def _explode_requested_ids(responses: DataFrame) -> DataFrame:
    """Return one row per response and distinct requested id, without reading response bodies."""
    return (
        deduplicate_responses(responses.drop("body"))
        .selectExpr(
            "endpoint",
            "fetched_at",
            "explode(array_distinct(requested_ids)) AS entity_id",
        )
        .filter("entity_id IS NOT NULL")
    )


def build_retry_worklist(responses: DataFrame) -> DataFrame:
    """List ids that were requested but never answered, per endpoint and date. A null payload counts as answered."""
    requested = _explode_requested_ids(responses).withColumn("answered", lit(False))
    answered = (
        validate_entries(responses)
        .filter("entity_id IS NOT NULL")
        .withColumn("answered", lit(True))
    )
    return (
        requested.unionByName(answered.select(requested.columns))
        .groupBy("endpoint", utc_date("fetched_at").alias("fetch_date"), "entity_id")
        .agg(
            expr("any(answered) AS answered"),
            expr("count(*) AS attempts"),
            expr("max(fetched_at) AS last_attempt_at"),
        )
        .filter("NOT answered")
        .drop("answered")
    )


def classify_id_outcomes(responses: DataFrame) -> DataFrame:
    """Return the best `outcome` per endpoint for each requested or returned id: answered, null or failed."""
    outcome_sql = "if(any(verdict = 'usable'), 'answered', if(any(verdict = 'empty'), 'null', 'failed'))"
    return (
        validate_entries(responses)
        .filter("entity_id IS NOT NULL")
        .select("endpoint", "entity_id", "verdict")
        .unionByName(_explode_requested_ids(responses), allowMissingColumns=True)
        .groupBy("endpoint", "entity_id")
        .agg(expr(outcome_sql).alias("outcome"))
    )


def find_missing_run_days(
    run_days: DataFrame, days: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Build calendar rows for `date_int` values in `days` missing from `run_days`. Existing rows are never replaced."""
    new_days = (
        days.select("date_int").distinct().join(run_days, "date_int", "left_anti")
    )
    with_local_time = new_days.withColumn(
        "reading", to_wall_clock(col("date_int"), timezone)
    )
    return with_local_time.select(
        "date_int", utc_date("reading").alias("date_readable")
    )


def summarize_error_log(error_log: DataFrame) -> DataFrame:
    """Count errors per UTC date, endpoint and code, with the most frequent message (first in sort order on ties)."""
    group_columns = ["log_date", "endpoint", "error_code"]
    return (
        error_log.withColumn("log_date", utc_date("logged_at"))
        .groupBy(*group_columns, "error_message")
        .agg(
            expr("count(*) AS errors"),
            expr("min(logged_at) AS first_at"),
            expr("max(logged_at) AS last_at"),
        )
        .groupBy(group_columns)
        .agg(
            expr("sum(errors) AS errors"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr(
                "min_by(error_message, struct(-errors, error_message)) AS top_message"
            ),
        )
    )
