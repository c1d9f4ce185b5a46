"""Compute and store daily aggregates.

Aggregates are upserted, so rows for other days are preserved, as are rows whose key is absent from a same-day rerun.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tankledger.functions.days import (
    Period,
    from_wall_clock,
    to_wall_clock,
    to_wall_clock_scalar,
)
from tankledger.jobs.counts import StepCounts
from tankledger.jobs.run import Run
from tankledger.jobs.settled import read_history_for_periods
from tankledger.operators.periods import (
    get_boundary_snapshots_bulk,
    player_deltas_from_boundaries,
    player_period_deltas,
)
from tankledger.operators.profile import (
    FEATURE_DAYS,
    player_tank_features,
    player_tank_features_by_day,
    tank_profile,
)
from tankledger.operators.snapshots import collect_distinct_days, exclude_blacklist
from tankledger.operators.totals import (
    tank_period_totals,
    tank_period_totals_by_day,
    tank_totals,
    tank_totals_and_periods,
    tank_totals_by_day,
)
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    BLACKLIST,
    MODE_COUNTERS,
    PAIR_FEATURES,
    PLAYER_KEY,
    PLAYERS,
    RUN_DAYS,
    TANK_HISTORY,
    TANK_LIFETIME_STATS,
    TANK_PROFILE,
    TANKS,
    Table,
    player_period_table,
    tank_period_table,
)
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics
from tankledger.sources.warehouse import Warehouse


def _read_required_history(
    run: Run, history_table: Table, periods: Sequence[Period] = ()
) -> DataFrame:
    return read_history_for_periods(run.warehouse, history_table, run.as_of, periods)


def store_tank_lifetime_stats(run: Run) -> None:
    """Upsert each tank's lifetime totals for the run day."""
    totals = tank_totals(
        _read_required_history(run, TANK_HISTORY),
        run.warehouse.read(BLACKLIST),
        run.as_of,
    )
    run.warehouse.upsert(TANK_LIFETIME_STATS, totals, [run.as_of])


def store_tank_period_stats(run: Run) -> None:
    """Upsert each tank's stats for all periods of the run, computed in a single pass over the history."""
    stats = tank_period_totals(
        _read_required_history(run, TANK_HISTORY, run.periods), run.periods
    )
    _store_by_period(run, tank_period_table, checkpoint(stats))


def store_tank_stats(run: Run) -> StepCounts:
    """Upsert each tank's lifetime totals and then its period stats, computed in a single pass over the history."""
    history = _read_required_history(run, TANK_HISTORY, run.periods)
    stats = tank_totals_and_periods(history, run.warehouse.read(BLACKLIST), run.periods)
    stats, row_count = checkpoint_with_metrics(stats, "count(*)")
    run.warehouse.upsert(
        TANK_LIFETIME_STATS, stats.filter("period_days IS NULL"), [run.as_of]
    )
    _store_by_period(run, tank_period_table, stats)
    return StepCounts(row_count)


def store_player_period_stats(run: Run) -> StepCounts:
    """Upsert each player's stats for all periods of the run, computed in a single pass over the history."""
    stats = player_period_deltas(
        _read_required_history(run, PLAYERS, run.periods), run.periods
    )
    stats, row_count = checkpoint_with_metrics(stats, "count(*)")
    _store_by_period(run, player_period_table, stats)
    return StepCounts(row_count)


def _store_by_period(
    run: Run, table_for_period: Callable[[int], Table], stats: DataFrame
) -> None:
    def upsert_period(period_days: int) -> None:
        run.warehouse.upsert(
            table_for_period(period_days),
            stats.filter(f"period_days = {period_days}"),
            [run.as_of],
        )

    run_concurrently(
        run.warehouse.spark,
        *[partial(upsert_period, period.days) for period in run.periods],
    )


def _sweep_in_time_zone(
    history: DataFrame, days: Sequence[int], zone: str, agg_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Apply a per-day aggregation to the run days in the zone's wall-clock time, where every day is 24 hours long."""
    local_times = {
        name: to_wall_clock(col(name), zone)
        for name in ("collected_date", "last_battle_time")
    }
    totals = agg_fn(
        history.withColumns(local_times),
        run_days=[to_wall_clock_scalar(day, zone) for day in days],
    )
    return totals.withColumn(
        "calculated_date", from_wall_clock(col("calculated_date"), zone)
    )


def compute_dated_aggregates(
    players: DataFrame,
    history: DataFrame,
    blacklist: DataFrame,
    days: Sequence[int],
    period_lengths: Sequence[int],
    zone: str,
) -> dict[Table, DataFrame]:
    """Compute each dated aggregate table for the given run days. Additional days need no additional passes."""
    aggregates = {
        TANK_LIFETIME_STATS: _sweep_in_time_zone(
            history, days, zone, partial(tank_totals_by_day, blacklist=blacklist)
        ),
        PAIR_FEATURES: player_tank_features_by_day(players, history, days, zone),
    }
    for period_days in period_lengths:
        agg_fn = partial(tank_period_totals_by_day, period_days=period_days)
        aggregates[tank_period_table(period_days)] = _sweep_in_time_zone(
            history, days, zone, agg_fn
        )
        periods = [Period(day, period_days, zone) for day in days]
        boundaries = get_boundary_snapshots_bulk(
            players, PLAYER_KEY, ["nickname", *MODE_COUNTERS], periods
        )
        aggregates[player_period_table(period_days)] = player_deltas_from_boundaries(
            boundaries
        )
    return aggregates


def restate_without_blacklist(warehouse: Warehouse, period: Period) -> None:
    """Recompute a stored period excluding blacklisted player-tank pairs, and upsert the result."""
    history = exclude_blacklist(
        read_history_for_periods(warehouse, TANK_HISTORY, periods=[period]),
        warehouse.read(BLACKLIST),
    )
    warehouse.upsert(
        tank_period_table(period.days),
        tank_period_totals(history, [period]),
        [period.as_of],
    )


def _backfill(
    warehouse: Warehouse, table: Table, agg_fn: Callable[..., DataFrame]
) -> None:
    days = collect_distinct_days(warehouse.read(RUN_DAYS), "date_int")
    warehouse.upsert(
        table,
        _sweep_in_time_zone(warehouse.read(TANK_HISTORY), days, warehouse.zone, agg_fn),
        days,
    )


def backfill_tank_lifetime_stats(warehouse: Warehouse) -> None:
    """Backfill each tank's lifetime totals for every day in `RUN_DAYS`."""
    _backfill(
        warehouse,
        TANK_LIFETIME_STATS,
        partial(tank_totals_by_day, blacklist=warehouse.read(BLACKLIST)),
    )


def backfill_tank_period_stats(warehouse: Warehouse, period_days: int) -> None:
    """Backfill each tank's stats for one period length for every day in `RUN_DAYS`."""
    _backfill(
        warehouse,
        tank_period_table(period_days),
        partial(tank_period_totals_by_day, period_days=period_days),
    )


def store_pair_features(run: Run) -> None:
    """Upsert the run day's player-tank features, which feed the tank profile."""
    zone = run.warehouse.zone
    history = _read_required_history(
        run, TANK_HISTORY, [Period(run.as_of, FEATURE_DAYS, zone)]
    )
    features = player_tank_features(
        _read_required_history(run, PLAYERS), history, run.as_of, zone
    )
    run.warehouse.upsert(PAIR_FEATURES, features, [run.as_of])


def rebuild_tank_profile(warehouse: Warehouse, min_tier: int) -> None:
    """Rebuild the tank profile from the latest day of stored features. On failure, the existing profile is kept."""
    features = warehouse.read_latest(PAIR_FEATURES)
    warehouse.replace(
        TANK_PROFILE, tank_profile(features, warehouse.read(TANKS), min_tier)
    )
