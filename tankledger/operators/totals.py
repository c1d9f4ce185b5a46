"""Per-tank totals: lifetime, trailing periods, and single-pass backfills for all past run days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lead, lit, row_number

from tankledger.functions.days import (
    SECONDS_PER_DAY,
    Period,
    day_partition_filter,
    day_literal,
    utc_day_start,
)
from tankledger.functions.metrics import sum_columns
from tankledger.operators.periods import pair_deltas_strict, strict_delta_sql
from tankledger.operators.snapshots import (
    filter_as_of,
    get_current_pairs,
    exclude_blacklist,
    get_latest_by_condition,
    history_window,
)
from tankledger.schemas import COUNTERS, PLAYER_TANK_KEY

# Additive totals that support incremental updates. Each counter's non-null count distinguishes a sum of 0 from
# a sum over no values, which is null.
RUNNING_TOTALS = ["players_count", *COUNTERS, *[f"{name}_values" for name in COUNTERS]]


def signed_sums() -> list[Column]:
    """Build the `RUNNING_TOTALS` aggregates, adding or subtracting each pair according to its `sign` (1 or -1)."""
    terms = [
        "1",
        *[f"coalesce({name}, 0)" for name in COUNTERS],
        *[f"int({name} IS NOT NULL)" for name in COUNTERS],
    ]
    return [
        expr(f"sum(sign * {term}) AS {name}")
        for name, term in zip(RUNNING_TOTALS, terms)
    ]


def running_totals_exprs() -> list[str]:
    """Return SQL expressions that convert `RUNNING_TOTALS` to a player count and nullable counter sums."""
    return [
        "players_count",
        *[f"if({name}_values > 0, {name}, NULL) AS {name}" for name in COUNTERS],
    ]


def tank_totals(history: DataFrame, blacklist: DataFrame, as_of: int) -> DataFrame:
    """Compute each tank's player count and lifetime totals on day `as_of`, excluding blacklisted pairs."""
    return (
        get_current_pairs(filter_as_of(history, as_of), blacklist)
        .groupBy("tank_id", day_literal(as_of).alias("calculated_date"))
        .agg(expr("count(*) AS players_count"), *sum_columns(COUNTERS))
    )


def tank_period_totals(
    history: DataFrame, periods: Sequence[Period], counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute the active player count and counter totals per tank and period. The blacklist is not applied."""
    return (
        pair_deltas_strict(history, periods, counters)
        .groupBy("period_days", "tank_id", "calculated_date")
        .agg(expr("count(*) AS players_count"), *sum_columns(counters))
    )


def tank_totals_and_periods(
    history: DataFrame, blacklist: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute `tank_totals` (with a null `period_days`) and `tank_period_totals` in a single pass.

    Shuffling the full history dominates the daily cycle's cost, so all of its tables share one shuffle.
    All periods must end on the same day.
    """
    (as_of,) = {period.as_of for period in periods}
    conditions = {"newest": "true"}
    struct_exprs = ["struct(NULL AS period_days, if(listed, NULL, newest) AS counters)"]
    for period in periods:
        days = period.days
        end = f"end_{period.days}"
        baseline = f"baseline_{period.days}"
        conditions |= {end: period.inside, baseline: period.before}
        struct_exprs.append(
            f"struct({days} AS period_days, {strict_delta_sql(COUNTERS, end, baseline)} AS counters)"
        )
    return (
        get_latest_by_condition(
            filter_as_of(history, as_of), PLAYER_TANK_KEY, COUNTERS, **conditions
        )
        .join(
            blacklist.distinct().withColumn("listed", lit(True)),
            PLAYER_TANK_KEY,
            "left",
        )
        .selectExpr("tank_id", f"inline(array({', '.join(struct_exprs)}))")
        .filter("counters IS NOT NULL")
        .select("period_days", "tank_id", "counters.*")
        .groupBy("period_days", "tank_id", day_literal(as_of).alias("calculated_date"))
        .agg(expr("count(*) AS players_count"), *sum_columns(COUNTERS))
    )


def tank_totals_by_day(
    history: DataFrame, blacklist: DataFrame, run_days: Sequence[int]
) -> DataFrame:
    """Compute `tank_totals` for all run days in a single pass. Each snapshot is valid until the pair's next one."""
    intervals = exclude_blacklist(history, blacklist).withColumns(
        {
            "valid_from": col("collected_date"),
            "valid_to": lead("collected_date").over(history_window(PLAYER_TANK_KEY)),
        }
    )
    return _sum_over_validity_intervals(intervals, run_days)


def tank_period_totals_by_day(
    history: DataFrame, run_days: Sequence[int], period_days: int
) -> DataFrame:
    """Compute point-in-time `tank_period_totals` for all run days in a single pass.

    A snapshot can be the end row from its collection date until it expires (the `retires` column), when the cutoff
    passes its battle time; after that it can be the baseline. A pair's result changes only on those dates, so one
    ordered sweep with running aggregates yields the result for each interval between them.

    If battle times are out of order, a snapshot can expire after its successor and become the end row again. An
    event is therefore also emitted for it on each day between the two expiry dates.
    """
    last_day = max(run_days, default=0)
    expiry_day = greatest(
        "collected_date",
        utc_day_start("last_battle_time") + (period_days + 1) * SECONDS_PER_DAY,
    )
    fallback_end = f"least(retires, {last_day})"
    fallback_days = f"if(next_retires <= {fallback_end}, sequence(next_retires, {fallback_end}, {SECONDS_PER_DAY}L), array())"
    events = (
        history.filter(f"last_battle_time IS NOT NULL AND collected_date <= {last_day}")
        .withColumn("retires", expiry_day)
        .withColumn(
            "next_retires", lead("retires").over(history_window(PLAYER_TANK_KEY))
        )
        .withColumn("number", row_number().over(history_window(PLAYER_TANK_KEY)))
        .filter("number > 1 OR next_retires IS NOT NULL")
        .selectExpr(
            *PLAYER_TANK_KEY,
            f"struct(collected_date, retires, {', '.join(COUNTERS)}) AS snapshot",
            f"explode(array_union(array(collected_date, retires), {fallback_days})) AS day",
            "collected_date",
        )
        .filter(f"day <= {last_day}")
    )
    event_window = Window.partitionBy(*PLAYER_TANK_KEY).orderBy("day", "collected_date")
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    pair_states = events.select(
        "tank_id",
        col("day").alias("valid_from"),
        lead("day").over(event_window).alias("valid_to"),
        expr("last(if(day = collected_date, snapshot, NULL), true)")
        .over(running_window)
        .alias("newest"),
        expr("last(if(day < snapshot.retires, snapshot, NULL), true)")
        .over(running_window)
        .alias("stand_in"),
        expr("max(if(day = snapshot.retires, snapshot, NULL))")
        .over(running_window)
        .alias("baseline"),
    )
    end_row = "CASE WHEN valid_from < newest.retires THEN newest WHEN valid_from < stand_in.retires THEN stand_in END"
    intervals = (
        pair_states.filter("valid_to IS DISTINCT FROM valid_from")
        .withColumn("end_row", expr(end_row))
        .filter("end_row.battles > baseline.battles")
        .withColumns(
            {name: expr(f"end_row.{name} - baseline.{name}") for name in COUNTERS}
        )
    )
    return _sum_over_validity_intervals(intervals, run_days)


def _sum_over_validity_intervals(
    intervals: DataFrame, run_days: Sequence[int]
) -> DataFrame:
    """Sum the rows valid on each run day, per tank. `valid_to` is exclusive, or null for an open-ended interval.

    Each row is added at `valid_from` and subtracted at `valid_to`. These deltas are aggregated per tank and day before
    being accumulated and expanded to daily rows, so the work is not multiplied by the number of run days.
    """
    first_day = min(run_days, default=0)
    last_day = max(run_days, default=0)
    deltas = (
        intervals.selectExpr(
            "*", "stack(2, valid_from, 1, valid_to, -1) AS (day, sign)"
        )
        .filter(f"day <= {last_day}")
        .groupBy("tank_id", expr(f"greatest(day, {first_day}) AS day"))
        .agg(*signed_sums())
    )
    tank_window = "PARTITION BY tank_id ORDER BY day"
    running_sums = [
        f"sum({name}) OVER ({tank_window} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in RUNNING_TOTALS
    ]
    return (
        deltas.selectExpr(
            "tank_id",
            "day",
            f"lead(day, 1, {last_day + SECONDS_PER_DAY}) OVER ({tank_window}) AS next_change",
            *running_sums,
        )
        .filter("players_count > 0")
        .withColumn(
            "calculated_date",
            expr(f"explode(sequence(day, next_change - 1, {SECONDS_PER_DAY}))"),
        )
        .filter(day_partition_filter("calculated_date", run_days))
        .selectExpr("tank_id", "calculated_date", *running_totals_exprs())
    )
