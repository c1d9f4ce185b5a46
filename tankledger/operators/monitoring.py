"""Monitor data completeness, data freshness and API schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from tankledger.functions.days import SECONDS_PER_DAY, utc_day_start, utc_date
from tankledger.functions.metrics import sum_columns_or_zero
from tankledger.operators.joins import union_all
from tankledger.operators.snapshots import compute_counter_deltas
from tankledger.schemas import PLAYER_TANK_KEY
from tankledger.sources.responses import validate_entries, deduplicate_responses
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics


def audit_run_calendar(
    run_days: DataFrame, players: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per date from the first known run to the last, with its snapshot counts and a `status`.

    The first matching status applies: `no_run`, `unregistered` (snapshots, but no calendar row), `incomplete`,
    `wrong_date` (in the calendar) or `ok`. A run is incomplete if either snapshot count is below half its median over
    the preceding week, given at least four runs to compare with. This indicates that the collector stopped midway.
    """
    count_columns = ["player_rows", "tank_rows"]
    source_dfs = [
        run_days.selectExpr("date_int", "date_readable AS registered_as"),
        players.selectExpr("collected_date AS date_int", "1 AS player_rows"),
        history.selectExpr("collected_date AS date_int", "1 AS tank_rows"),
    ]
    grouped_by_day = union_all(source_dfs).groupBy("date_int")
    daily_counts = grouped_by_day.agg(
        expr("max(registered_as) AS registered_as"), *sum_columns_or_zero(count_columns)
    )
    prior_week_window = f"OVER (ORDER BY date_int RANGE BETWEEN {7 * SECONDS_PER_DAY} PRECEDING AND 1 PRECEDING)"
    baselines = [
        f"sort_array(collect_list({name}) {prior_week_window}) AS usual_{name}"
        for name in count_columns
    ]
    is_low_volume = " OR ".join(
        f"2 * {name} < get(usual_{name}, int(size(usual_{name}) / 2))"
        for name in count_columns
    )
    status = (
        when(col("registered_as").isNull(), "unregistered")
        .when(expr(f"size(usual_tank_rows) >= 4 AND ({is_low_volume})"), "incomplete")
        .when(col("registered_as") != utc_date("date_int"), "wrong_date")
        .otherwise("ok")
    )
    return (
        daily_counts.selectExpr(
            "*",
            *baselines,
            "coalesce(lead(date_int) OVER (ORDER BY date_int) - 1, date_int) AS gap_end",
        )
        .withColumn("status", status)
        .withColumn(
            "day", expr(f"explode(sequence(date_int, gap_end, {SECONDS_PER_DAY}))")
        )
        .select(
            utc_date("day").alias("run_date"),
            *[
                expr(f"if(day = date_int, {name}, 0) AS {name}")
                for name in count_columns
            ],
            expr("if(day = date_int, status, 'no_run') AS status"),
        )
    )


def compute_collection_lag(history: DataFrame) -> DataFrame:
    """Aggregate snapshots, battles and the cumulative share of battles by days of lag from battle to collection.

    This shows how long late-arriving data keeps changing a day's totals. Future battle times count as zero lag.
    """
    lag_days = greatest(
        (col("collected_date") - utc_day_start("last_battle_time")) / SECONDS_PER_DAY,
        lit(0),
    ).cast("bigint")
    return (
        compute_counter_deltas(history, PLAYER_TANK_KEY, ["battles"])
        .filter("last_battle_time IS NOT NULL")
        .groupBy(lag_days.alias("lag_days"))
        .agg(expr("count(*) AS snapshots"), expr("sum(battles) AS battles"))
        .withColumn(
            "share_known",
            expr("sum(battles) OVER (ORDER BY lag_days) / sum(battles) OVER ()"),
        )
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count occurrences of each field `path` and JSON type (`kind`) per endpoint, with first and last seen times.

    The decoders ignore unknown fields and turn type mismatches into nulls, so this is where schema drift shows up.
    Payloads can nest to any depth, so they are flattened level by level until no objects or arrays remain.
    """
    as_map = "try_cast(value AS map<string, variant>)"
    as_array = "try_cast(value AS array<variant>)"
    json_type = f"""CASE WHEN {as_map} IS NOT NULL THEN 'object' WHEN {as_array} IS NOT NULL THEN 'list'
        ELSE decode(schema_of_variant(value), 'VOID', 'null', 'STRING', 'text', 'BOOLEAN', 'boolean', 'number') END"""
    metadata_columns = ["endpoint", "fetched_at"]
    levels = []
    nested_count = 1
    entries = validate_entries(deduplicate_responses(responses)).filter(
        "entity_id IS NOT NULL"
    )
    level = checkpoint(
        entries.selectExpr(*metadata_columns, "'$' AS path", "payload AS value")
    )
    while nested_count:
        levels.append(level.withColumn("kind", expr(json_type)))
        nested, nested_count = checkpoint_with_metrics(
            levels[-1].filter("kind IN ('object', 'list')"), "count(*)"
        )
        object_fields = nested.selectExpr(
            *metadata_columns, "path", f"explode({as_map})"
        )
        array_elements = nested.selectExpr(
            *metadata_columns, "path || '[]' AS path", f"explode({as_array}) AS value"
        )
        level = array_elements.union(
            object_fields.selectExpr(*metadata_columns, "path || '.' || key", "value")
        )
    return (
        union_all(levels)
        .groupBy("endpoint", "path", "kind")
        .agg(
            expr("count(*) AS occurrences"),
            expr("min(fetched_at) AS first_seen_at"),
            expr("max(fetched_at) AS last_seen_at"),
        )
    )
