"""Compare a target player with the whole population: overall, by tier and by tank.

Inputs have a `period` label alongside the report counters, so lifetime and recent results share one query plan.
A population's rates are ratios of its counters, never means of ratios, and the population includes the target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
)

from tankledger.functions.days import Period
from tankledger.functions.metrics import (
    METRICS,
    derived_metrics,
    metric_delta,
    sum_columns,
)
from tankledger.operators.joins import union_all
from tankledger.operators.periods import deltas_from_zero_sql, get_latest_period_result
from tankledger.operators.snapshots import (
    latest_snapshot,
    get_latest_by_condition,
    select_mode_counters,
    with_tier,
)
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY, REPORT_COUNTERS

LIFETIME = "lifetime"


def period_labels(days: int) -> list[str]:
    """Return the labels of a report's two periods, such as `lifetime` and `30d`."""
    return [LIFETIME, f"{days}d"]


def get_account_results(
    players: DataFrame, period_stats: DataFrame, period: Period
) -> DataFrame:
    """Return regular-battle counters per period and player, from the latest snapshot and latest stored period result."""
    period_dfs = [
        latest_snapshot(select_mode_counters(players), PLAYER_KEY),
        get_latest_period_result(period_stats),
    ]
    return union_all(
        df.selectExpr(f"'{label}' AS period", "player_id", *REPORT_COUNTERS)
        for label, df in zip(period_labels(period.days), period_dfs)
    )


def get_pair_results(
    history: DataFrame, tanks: DataFrame, period: Period, tiers: Sequence[int]
) -> DataFrame:
    """Return counters per period and player-tank pair for the given tiers, in a single pass.

    Lifetime results are the latest snapshot, and recent results match `pair_deltas_from_zero`.
    """
    keys, (lifetime, recent) = [*PLAYER_TANK_KEY, "tier"], period_labels(period.days)
    conditions = {"newest": "true", "end_row": period.inside, "baseline": period.before}
    results_sql = f"map('{lifetime}', newest, '{recent}', struct({', '.join(deltas_from_zero_sql())}))"
    return (
        get_latest_by_condition(
            with_tier(history, tanks, tiers), keys, REPORT_COUNTERS, **conditions
        )
        .selectExpr(*keys, f"explode({results_sql}) AS (period, counters)")
        .filter(f"period = '{lifetime}' OR counters.battles > 0")
        .select("period", *keys, "counters.*")
    )


def _average_counters(df: DataFrame, group_columns: list[str]) -> DataFrame:
    return df.groupBy(group_columns).agg(
        *[expr(f"avg({name}) AS {name}") for name in REPORT_COUNTERS]
    )


def _filter_by_player(df: DataFrame, player_id: int) -> DataFrame:
    return df.filter(col("player_id") == player_id)


def population_average(accounts: DataFrame) -> DataFrame:
    """Average the counters per period over players with at least one battle."""
    return _average_counters(accounts.filter("battles > 0"), ["period"])


def player_tier_totals(pairs: DataFrame) -> DataFrame:
    """Sum the counters per period, player and tier."""
    return pairs.groupBy("period", "player_id", "tier").agg(
        *sum_columns(REPORT_COUNTERS)
    )


def tier_average(pairs: DataFrame) -> DataFrame:
    """Average the player totals per period and tier, including players without battles."""
    return _average_counters(player_tier_totals(pairs), ["period", "tier"])


def target_tier_totals(pairs: DataFrame, player_id: int) -> DataFrame:
    """Sum the target player's counters per period and tier."""
    return player_tier_totals(_filter_by_player(pairs, player_id)).drop("player_id")


def target_tank_peers(pairs: DataFrame, player_id: int) -> DataFrame:
    """Return all players' results for the tanks that the target played in the same period."""
    # Safe to broadcast: every pair has a tier, so one player's tank count is bounded by the catalogue size.
    target_tanks = broadcast(
        _filter_by_player(pairs, player_id).select("period", "tank_id")
    )
    return pairs.join(target_tanks, ["period", "tank_id"], "left_semi")


def tank_population_totals(pairs: DataFrame) -> DataFrame:
    """Sum the counters over all players per period and tank."""
    return pairs.groupBy("period", "tank_id").agg(*sum_columns(REPORT_COUNTERS))


def target_tank_listing(
    pairs: DataFrame, tanks: DataFrame, player_id: int
) -> DataFrame:
    """List the target's tanks with a `position` per period, ordered by tier and then battles, both descending.

    A null or empty tank name falls back to `tank_<id>`.
    """
    window = Window.partitionBy("period").orderBy(
        desc("tier"), expr("coalesce(battles, 0)").desc(), "tank_id"
    )
    tank_name = expr("coalesce(nullif(tank_name, ''), concat('tank_', tank_id))")
    return (
        _filter_by_player(pairs, player_id)
        .join(tanks.select("tank_id", "tank_name"), "tank_id")
        .withColumns({"position": row_number().over(window), "tank_name": tank_name})
        .select("period", "position", "tank_id", "tank_name", "tier", *REPORT_COUNTERS)
    )


def _pack_metrics(df: DataFrame, id_columns: list[str], struct_name: str) -> DataFrame:
    """Pack each row's counters, with nulls as 0, and their derived rates into a struct of doubles."""
    counters = [
        f"double(coalesce({counter}, 0)) AS {counter}" for counter in REPORT_COUNTERS
    ]
    with_rates = df.selectExpr(*id_columns, *counters).withColumns(derived_metrics())
    return with_rates.selectExpr(
        *id_columns, f"struct({', '.join(METRICS)}) AS {struct_name}"
    )


def _unpivot_metrics(
    groups: DataFrame, columns: list[str], structs: dict[str, str]
) -> DataFrame:
    """Unpivot each group's structs into report rows. `structs` maps row labels to struct columns, in row order."""
    row_exprs = [
        f"struct({n} AS line, '{label}' AS label, {structs[label]} AS metrics)"
        for n, label in enumerate(structs, 1)
    ]
    return groups.selectExpr("*", f"inline(array({', '.join(row_exprs)}))").selectExpr(
        "period",
        f"(position - 1) * {len(structs)} + line AS row_order",
        *columns,
        "label",
        "metrics IS NOT NULL AS has_data",
        "metrics.*",
    )


def _build_comparison_rows(
    requested_groups: DataFrame,
    population: DataFrame,
    target: DataFrame,
    columns: list[str],
    player_id: int,
) -> DataFrame:
    """Build population average, target and delta rows for each requested group, including groups without data."""
    join_key = ["period", *columns]
    groups = (
        requested_groups.join(
            _pack_metrics(
                population.filter("battles IS NOT NULL"), join_key, "everyone"
            ),
            join_key,
            "left",
        )
        .join(
            _pack_metrics(target.filter("battles IS NOT NULL"), join_key, "target"),
            join_key,
            "left",
        )
        .withColumn("delta", metric_delta("target", "everyone"))
    )
    return _unpivot_metrics(
        groups,
        columns,
        {"all players": "everyone", str(player_id): "target", "delta": "delta"},
    )


def _create_periods_df(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("period")
    )


def compare_overall(
    accounts: DataFrame, player_id: int, labels: Sequence[str]
) -> DataFrame:
    """Compare the target's account with the population average, returning three rows per period."""
    requested_groups = _create_periods_df(accounts, labels).withColumn(
        "position", lit(1)
    )
    return _build_comparison_rows(
        requested_groups,
        population_average(accounts),
        _filter_by_player(accounts, player_id),
        [],
        player_id,
    )


def compare_by_tier(
    pairs: DataFrame, player_id: int, labels: Sequence[str], tiers: Sequence[int]
) -> DataFrame:
    """Return three comparison rows per period and requested tier, in ascending tier order."""
    requested_groups = (
        _create_periods_df(pairs, labels)
        .select("period", posexplode(lit(sorted(set(tiers)))).alias("place", "tier"))
        .withColumn("position", expr("place + 1"))
    )
    return _build_comparison_rows(
        requested_groups,
        tier_average(pairs),
        target_tier_totals(pairs, player_id),
        ["tier"],
        player_id,
    )


def compare_by_tank(
    pairs: DataFrame, tanks: DataFrame, player_id: int, labels: Sequence[str]
) -> DataFrame:
    """Return two rows per period and target tank: the target's results and the population totals.

    A period in which the target has no tanks gets one placeholder row.
    """
    columns = ["tank_id", "tank_name", "tier"]
    join_key = ["period", "tank_id"]
    target = _pack_metrics(
        target_tank_listing(pairs, tanks, player_id),
        ["period", "position", *columns],
        "target",
    )
    groups = target.join(
        _pack_metrics(tank_population_totals(pairs), join_key, "everyone"), join_key
    )
    report_rows = _unpivot_metrics(
        groups, columns, {"player": "target", "all players (sum)": "everyone"}
    )
    return (
        _create_periods_df(pairs, labels)
        .join(report_rows, "period", "left")
        .fillna({"row_order": 1, "has_data": False})
    )
