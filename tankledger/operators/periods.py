"""Period statistics, computed as the delta between two cumulative snapshots.

The *end row* is a key's latest snapshot whose last battle falls within the period. The *baseline* is its latest
snapshot whose last battle precedes the period, with no lookback limit. The three delta variants below handle missing
baselines and null counters differently and are not interchangeable. Only the battle count is required to increase;
negative deltas in other counters are not clamped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    floor,
    sort_array,
    struct,
)

from tankledger.functions.days import (
    SECONDS_PER_DAY,
    Period,
    from_wall_clock,
    to_wall_clock,
)
from tankledger.operators.snapshots import (
    filter_as_of,
    latest_snapshot,
    get_latest_by_condition,
    select_mode_counters,
    with_tier,
)
from tankledger.schemas import (
    COUNTERS,
    MODE_COUNTERS,
    PLAYER_TANK_KEY,
    PLAYER_KEY,
    REPORT_COUNTERS,
)


def latest_in_period(history: DataFrame, keys: list[str], period: Period) -> DataFrame:
    """Return the end row for each key, with all columns."""
    return latest_snapshot(history.filter(period.inside), keys)


def latest_before_period(
    history: DataFrame, keys: list[str], period: Period
) -> DataFrame:
    """Return the baseline snapshot for each key, with all columns."""
    return latest_snapshot(history.filter(period.before), keys)


def get_boundary_snapshots(
    history: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    periods: Sequence[Period],
) -> DataFrame:
    """Return `end_row` and `baseline` structs of `columns` for each key and period that has an end row."""
    conditions, period_structs = {}, []
    for index, period in enumerate(periods):
        conditions |= {
            f"end_{index}": period.inside,
            f"baseline_{index}": period.before,
        }
        period_structs.append(
            f"struct({period.days} AS period_days, {period.as_of}L AS calculated_date,"
            f" end_{index} AS end_row, baseline_{index} AS baseline)"
        )
    history_as_of = filter_as_of(
        history, max(period.as_of for period in periods)
    ).filter("last_battle_time IS NOT NULL")
    return (
        get_latest_by_condition(history_as_of, keys, columns, **conditions)
        .selectExpr(*keys, f"inline(array({', '.join(period_structs)}))")
        .filter("end_row IS NOT NULL")
    )


def get_boundary_snapshots_bulk(
    history: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    periods: Sequence[Period],
) -> DataFrame:
    """Return the `newest`, `end_row` and `baseline` snapshots for each key and period.

    This variant of `get_boundary_snapshots` scales to hundreds of periods. It collects each key's snapshots into one
    array, whose size is bounded by the number of calendar days, and resolves every period from that array.
    """

    def latest_matching_sql(condition: str) -> str:
        return f"get(filter(series, row -> row.collected_date <= calculated_date AND {condition}), 0)"

    period_structs = ", ".join(
        f"struct({period.days}, {period.as_of}L, {period.cutoff}L)"
        for period in periods
    )
    snapshot = struct("collected_date", "last_battle_time", *columns)
    return (
        history.repartition(*keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(snapshot), asc=False).alias("series"))
        .selectExpr(
            "*",
            f"inline(array({period_structs})) AS (period_days, calculated_date, cutoff)",
        )
        .filter("element_at(series, -1).collected_date <= calculated_date")
        .selectExpr(
            *keys,
            "period_days",
            "calculated_date",
            f"{latest_matching_sql('true')} AS newest",
            f"{latest_matching_sql('row.last_battle_time >= cutoff')} AS end_row",
            f"{latest_matching_sql('row.last_battle_time < cutoff')} AS baseline",
        )
    )


def strict_delta_sql(
    counters: Sequence[str], end_row: str = "end_row", baseline: str = "baseline"
) -> str:
    """Build SQL for a struct of counter deltas, which is null unless both snapshots exist and battles increased."""
    deltas_sql = ", ".join(
        f"{end_row}.{name} - {baseline}.{name} AS {name}" for name in counters
    )
    return f"if({end_row}.battles > {baseline}.battles, struct({deltas_sql}), NULL)"


def pair_deltas_strict(
    history: DataFrame, periods: Sequence[Period], counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute deltas per player-tank pair and period. Pairs without a baseline are dropped, and nulls propagate."""
    return (
        get_boundary_snapshots(
            history, PLAYER_TANK_KEY, ["collected_date", *counters], periods
        )
        .filter("end_row.battles > baseline.battles")
        .selectExpr(
            "period_days",
            *PLAYER_TANK_KEY,
            "calculated_date",
            "baseline.collected_date AS baseline_date",
            "end_row.collected_date AS end_date",
            *[f"end_row.{name} - baseline.{name} AS {name}" for name in counters],
        )
    )


def deltas_from_zero_sql() -> list[str]:
    """Build SQL for `end_row` minus `baseline` for each report counter, treating missing baseline values as 0."""
    return [
        f"end_row.{name} - coalesce(baseline.{name}, 0) AS {name}"
        for name in REPORT_COUNTERS
    ]


def pair_deltas_from_zero(
    history: DataFrame, tanks: DataFrame, period: Period, tiers: Sequence[int]
) -> DataFrame:
    """Compute deltas per player-tank pair for the given tiers.

    A missing baseline defaults to 0, so a pair first seen in the period contributes its lifetime totals.
    """
    return (
        get_boundary_snapshots(
            with_tier(history, tanks, tiers),
            [*PLAYER_TANK_KEY, "tier"],
            REPORT_COUNTERS,
            [period],
        )
        .selectExpr(*PLAYER_TANK_KEY, "tier", *deltas_from_zero_sql())
        .filter("battles > 0")
    )


def player_period_deltas(
    players: DataFrame,
    periods: Sequence[Period],
    counters: Sequence[str] = MODE_COUNTERS,
) -> DataFrame:
    """Compute deltas per player and period where the battle count increased in either mode.

    A baseline is required, and null counters are treated as 0.
    """
    counters = list(
        dict.fromkeys([*counters, "stat_all_battles", "stat_rating_battles"])
    )
    return player_deltas_from_boundaries(
        get_boundary_snapshots(players, PLAYER_KEY, ["nickname", *counters], periods),
        counters,
    )


def player_deltas_from_boundaries(
    boundaries: DataFrame, counters: Sequence[str] = MODE_COUNTERS
) -> DataFrame:
    """Compute the `player_period_deltas` output from each player's `end_row` and `baseline`."""
    return (
        boundaries.filter("end_row IS NOT NULL AND baseline IS NOT NULL")
        .selectExpr(
            "period_days",
            "player_id",
            "calculated_date",
            "end_row.nickname",
            *[
                f"coalesce(end_row.{name}, 0) - coalesce(baseline.{name}, 0) AS {name}"
                for name in counters
            ],
        )
        .filter("stat_all_battles > 0 OR stat_rating_battles > 0")
    )


def get_latest_period_result(period_stats: DataFrame) -> DataFrame:
    """Return each player's latest period result for regular battles, regardless of its age."""
    results = select_mode_counters(period_stats).select(
        "player_id", "calculated_date", *REPORT_COUNTERS
    )
    return latest_snapshot(results, PLAYER_KEY, "calculated_date")


def with_period_bounds(
    df: DataFrame, time_col: str, period_days: Sequence[int], zone: str = "UTC"
) -> DataFrame:
    """Add the `local_date` of `time_col` in `zone`, that date's `day_start`, and a `cutoff_<n>d` for each period.

    Each cutoff is local midnight n calendar days earlier, so it accounts for daylight saving time.
    """
    epoch_day = floor(to_wall_clock(col(time_col), zone) / SECONDS_PER_DAY)
    days_back = {"day_start": 0} | {f"cutoff_{days}d": days for days in period_days}
    bounds = {
        name: from_wall_clock((epoch_day - days) * SECONDS_PER_DAY, zone)
        for name, days in days_back.items()
    }
    return df.withColumns(
        {"local_date": date_from_unix_date(epoch_day.cast("int")), **bounds}
    )
