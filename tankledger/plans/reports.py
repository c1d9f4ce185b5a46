"""Reports comparing a player with all players: the full report, its three comparisons, and supporting aggregates.

The overall comparison uses each player's latest period result across `past_runs`, which defaults to the run day and
the two preceding periods. Results are computed from history unless `stored_results` is set, in which case the results
persisted by the daily cycle are used.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tankledger.functions.days import Period, midnight_epoch
from tankledger.functions.metrics import METRICS
from tankledger.jobs import report
from tankledger.operators import comparison
from tankledger.operators.joins import union_all
from tankledger.operators.periods import get_latest_period_result
from tankledger.plans.defaults import REPORT_DAYS, REPORT_TIERS, RUN_DAY, TARGET_PLAYER
from tankledger.schemas import TANKS
from tankledger.sources.tables import read_table
from tankledger.sources.warehouse import Warehouse


def _build_report_context(
    spark: SparkSession,
    data_dir: str,
    run_day: date,
    days: int,
    past_runs: Sequence[date] = (),
    stored: bool = False,
) -> tuple[Warehouse, Period, report.PastRuns]:
    warehouse = Warehouse(spark, source=data_dir)
    run_history = report.PastRuns(
        [midnight_epoch(day, warehouse.zone) for day in past_runs], stored
    )
    return warehouse, Period.ending(run_day, days, warehouse.zone), run_history


def _load_pairs(
    spark: SparkSession,
    data_dir: str,
    run_day: date,
    days: int = REPORT_DAYS,
    tiers: Sequence[int] = REPORT_TIERS,
) -> DataFrame:
    warehouse, period, _ = _build_report_context(spark, data_dir, run_day, days)
    return report.prepare_pairs(warehouse, period, tiers)


def player_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    tiers: Sequence[int] = REPORT_TIERS,
    file_format: str = "parquet",
    past_runs: Sequence[date] = (),
    stored_results: bool = False,
) -> DataFrame:
    """Export a player's six-section report as Parquet, CSV or JSON, then read back and return all sections."""
    warehouse, period, run_history = _build_report_context(
        spark, data_dir, run_day, days, past_runs, stored_results
    )
    sections = report.export_player_report(
        warehouse, player_id, period, run_history, tiers, out_dir, file_format
    )
    report_df = union_all(
        df.withColumn("section", lit(number)) for number, df in enumerate(sections, 1)
    )
    return report_df.select(
        "section", "row_order", "tank_name", "tier", "label", "has_data", *METRICS
    )


def compare_overall(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    past_runs: Sequence[date] = (),
    stored_results: bool = False,
) -> DataFrame:
    """Compare a player's lifetime and period account totals and rates with the population average."""
    accounts_df = report.prepare_accounts(
        *_build_report_context(
            spark, data_dir, run_day, days, past_runs, stored_results
        )
    )
    return comparison.compare_overall(
        accounts_df, player_id, comparison.period_labels(days)
    )


def compare_by_tier(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    tiers: Sequence[int] = REPORT_TIERS,
) -> DataFrame:
    """Compare a player's lifetime and period results with the population average for each tier."""
    pairs_df = _load_pairs(spark, data_dir, run_day, days, tiers)
    return comparison.compare_by_tier(
        pairs_df, player_id, comparison.period_labels(days), tiers
    )


def compare_by_tank(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    tiers: Sequence[int] = REPORT_TIERS,
) -> DataFrame:
    """Compare a player's lifetime and period results with the population totals for each of their tanks."""
    pairs_df = _load_pairs(spark, data_dir, run_day, days, tiers)
    tanks_df = read_table(spark, data_dir, TANKS)
    return comparison.compare_by_tank(
        pairs_df, tanks_df, player_id, comparison.period_labels(days)
    )


def latest_period_results(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    past_runs: Sequence[date] = (),
    stored_results: bool = False,
) -> DataFrame:
    """Return each player's latest period result, regardless of age, as used by the overall comparison."""
    context = _build_report_context(
        spark, data_dir, run_day, days, past_runs, stored_results
    )
    return get_latest_period_result(report.get_past_period_results(*context))


def population_average(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    past_runs: Sequence[date] = (),
    stored_results: bool = False,
) -> DataFrame:
    """Average the lifetime and 30-day counters across players."""
    context = _build_report_context(
        spark, data_dir, run_day, REPORT_DAYS, past_runs, stored_results
    )
    return comparison.population_average(report.prepare_accounts(*context))


def tier_average(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Average the lifetime and 30-day counters across players for each high tier."""
    return comparison.tier_average(_load_pairs(spark, data_dir, run_day))


def tank_population_totals(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Sum the lifetime and 30-day counters across players for each high-tier tank."""
    return comparison.tank_population_totals(_load_pairs(spark, data_dir, run_day))


def target_tier_totals(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return a player's lifetime and 30-day totals for each high tier."""
    return comparison.target_tier_totals(
        _load_pairs(spark, data_dir, run_day), player_id
    )


def target_tank_listing(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return a player's lifetime and 30-day results on high-tier tanks, ranked by tier and battle count."""
    pairs_df = _load_pairs(spark, data_dir, run_day)
    tanks_df = read_table(spark, data_dir, TANKS)
    return comparison.target_tank_listing(pairs_df, tanks_df, player_id)


def target_tank_peers(
    spark: SparkSession,
    data_dir: str,
    player_id: int = TARGET_PLAYER,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return all players' lifetime and 30-day results on the target player's high-tier tanks."""
    return comparison.target_tank_peers(
        _load_pairs(spark, data_dir, run_day), player_id
    )
