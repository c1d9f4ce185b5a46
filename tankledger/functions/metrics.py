"""Column expressions for rates, means and rounding. Columns are passed by name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tankledger.schemas import REPORT_COUNTERS

# Rates shown in reports, in column order: (numerator, denominator, scale).
RATES = {
    "winrate": ("wins", "battles", 100),
    "accuracy": ("hits", "shots", 100),
    "avg_spotted": ("spotted", "battles", 1),
    "avg_survived": ("survived_battles", "battles", 100),
    "avg_win_and_survive": ("win_and_survived", "battles", 100),
    "avg_damage_dealt": ("damage_dealt", "battles", 1),
    "avg_damage_received": ("damage_received", "battles", 1),
}
METRICS = [*REPORT_COUNTERS, *RATES]


def safe_ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Return `numerator / denominator * scale`, or 0 if either column is null or the denominator is not positive."""
    return expr(
        f"if({denominator} > 0, coalesce({numerator}, 0) / {denominator} * {scale}, 0D)"
    )


def derived_metrics(names: Iterable[str] = tuple(RATES)) -> dict[str, Column]:
    """Return expressions that compute the named rates from each row's counters, for use with `withColumns`."""
    return {name: safe_ratio(*RATES[name]) for name in names}


def metric_delta(target: str, population: str) -> Column:
    """Return the field-by-field difference of two metric structs, or null if either struct is null."""
    fields = ", ".join(
        f"{target}.{name} - {population}.{name} AS {name}" for name in METRICS
    )
    return expr(f"if({target} IS NULL OR {population} IS NULL, NULL, struct({fields}))")


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its name. The sum is null if all values are null."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def sum_columns_or_zero(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its name. Null sums are coalesced to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def weighted_mean(value: str, weight: str) -> Column:
    """Return `sum(value * weight) / sum(weight)`. Rows with a null value still add their weight to the denominator."""
    return expr(f"try_divide(sum({value} * {weight}), sum(double({weight})))")


def rounded_integer_mean(value: str, weight: str | None = None) -> Column:
    """Return an aggregate for the optionally weighted mean of integers, rounded half away from zero.

    Uses integer decimals because damage times battles can overflow 64 bits and exceed double precision.
    """
    decimal_value = f"CAST({value} AS DECIMAL(19, 0))"
    if weight is None:
        total = f"sum({decimal_value})"
        denominator = f"count({value})"
    else:
        total = f"sum({decimal_value} * {weight})"
        denominator = f"nullif(sum(CAST({weight} AS DECIMAL(19, 0))), 0)"
    sign = f"bigint(sign({total}) * sign({denominator}))"
    return expr(
        f"{sign} * ((2 * abs({total}) + abs({denominator})) DIV (2 * abs({denominator})))"
    )


def round_two_decimals(value: str, scale: int = 1) -> Column:
    """Round `value * scale` to two decimal places, with ties rounded toward positive infinity."""
    hundredths = f"{value} * {100 * scale} + 0.5D"
    # `floor` returns a bigint. Doubles too large for a bigint are already whole numbers.
    return expr(
        f"if(abs({hundredths}) < 1E18, floor({hundredths}), {hundredths}) / 100"
    )
