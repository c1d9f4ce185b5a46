"""Build the six-section report that compares one player with all players."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tankledger.functions.days import Period, shift_day
from tankledger.functions.metrics import METRICS, round_two_decimals
from tankledger.jobs.settled import read_history_for_periods
from tankledger.operators.comparison import (
    get_account_results,
    compare_by_tank,
    compare_by_tier,
    compare_overall,
    get_pair_results,
    period_labels,
)
from tankledger.operators.joins import union_all
from tankledger.operators.periods import player_period_deltas
from tankledger.parallel import run_concurrently
from tankledger.schemas import (
    PLAYERS,
    REPORT_COUNTERS,
    TANK_HISTORY,
    TANKS,
    player_period_table,
)
from tankledger.sources.exports import export_dataset, new_report_path
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics
from tankledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PastRuns:
    """The runs whose period results a report uses. `days` defaults to the report's period and the two before it.

    Results are computed from the history. If `stored` is set, all stored results up to the report day are reused, and
    only the requested days without stored results are computed.
    """

    days: Sequence[int] = ()
    stored: bool = False


def get_past_period_results(
    warehouse: Warehouse, period: Period, past_runs: PastRuns
) -> DataFrame:
    """Return per-player period results for the selected past runs."""
    days = set(past_runs.days) or {
        shift_day(period.as_of, -offset * period.days, period.zone)
        for offset in range(3)
    }
    table = player_period_table(period.days)
    results = []
    if past_runs.stored:
        results.append(
            warehouse.read(table).filter(f"calculated_date <= {period.as_of}")
        )
        days = {day for day in days if warehouse.read(table, [day]).isEmpty()}
    if periods := [replace(period, as_of=day) for day in sorted(days)]:
        counters = [f"stat_all_{name}" for name in REPORT_COUNTERS]
        results.append(
            player_period_deltas(
                read_history_for_periods(warehouse, PLAYERS, periods=periods),
                periods,
                counters,
            )
        )
    return union_all(results)


def prepare_accounts(
    warehouse: Warehouse, period: Period, past_runs: PastRuns
) -> DataFrame:
    """Build the account-level input for the overall comparison."""
    return get_account_results(
        read_history_for_periods(warehouse, PLAYERS),
        get_past_period_results(warehouse, period, past_runs),
        period,
    )


def prepare_pairs(
    warehouse: Warehouse, period: Period, tiers: Sequence[int]
) -> DataFrame:
    """Build the player-tank input for the comparisons by tier and by tank."""
    return get_pair_results(
        read_history_for_periods(warehouse, TANK_HISTORY, periods=[period]),
        warehouse.read(TANKS),
        period,
        tiers,
    )


def export_player_report(
    warehouse: Warehouse,
    player_id: int,
    period: Period,
    past_runs: PastRuns,
    tiers: Sequence[int],
    out_dir: str | None,
    file_format: str,
) -> list[DataFrame]:
    """Write one dataset per section to a new folder named after the player, then read them back and return them.

    The sections compare overall, by tier and by tank, each for lifetime and then for the period. The column order is
    group columns, label, counters and rates, followed by `has_data` and `row_order`. Metrics are rounded to two
    decimal places only on export, after the differences are computed.
    """
    labels = period_labels(period.days)
    tanks = warehouse.read(TANKS)
    report_path = new_report_path(
        warehouse.spark, out_dir, f"player_comparison_{player_id}"
    )
    rounded_metrics = [round_two_decimals(name).alias(name) for name in METRICS]

    def checkpoint_and_log(name: str, df: DataFrame) -> DataFrame:
        df, *row_counts = checkpoint_with_metrics(
            df, *[f"count_if(period = '{label}')" for label in labels]
        )
        for label, row_count in zip(labels, row_counts):
            log.info("prepared %s, %s: %d rows", name, label, row_count)
        return df

    def export_sections(
        first_number: int, name: str, group_columns: list[str], df: DataFrame
    ) -> list[DataFrame]:
        df = checkpoint(
            df.select(
                "period",
                *group_columns,
                "label",
                *rounded_metrics,
                "has_data",
                "row_order",
            )
        )
        # A section has at most two rows per catalogue tank, so it is written as a single sorted file.
        sorted_df = df.coalesce(1).sortWithinPartitions("row_order")
        sections = {
            label: sorted_df.filter(col("period") == label).drop("period")
            for label in labels
        }
        return [
            export_dataset(
                sections[label], f"{report_path}/{number}_{name}_{label}", file_format
            )
            for number, label in enumerate(labels, first_number)
        ]

    accounts, pairs = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_and_log(
            "accounts", prepare_accounts(warehouse, period, past_runs)
        ),
        lambda: checkpoint_and_log("pairs", prepare_pairs(warehouse, period, tiers)),
    )
    exports = [
        partial(
            export_sections,
            1,
            "overall",
            [],
            compare_overall(accounts, player_id, labels),
        ),
        partial(
            export_sections,
            3,
            "by_tier",
            ["tier"],
            compare_by_tier(pairs, player_id, labels, tiers),
        ),
        partial(
            export_sections,
            5,
            "by_tank",
            ["tank_name", "tier"],
            compare_by_tank(pairs, tanks, player_id, labels),
        ),
    ]
    return [
        section
        for section_pair in run_concurrently(warehouse.spark, *exports)
        for section in section_pair
    ]
