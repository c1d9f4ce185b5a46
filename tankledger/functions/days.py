"""Day and period helpers for epoch-second timestamps. All are independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def midnight_epoch(day: date, zone: str = "UTC") -> int:
    """Return the start of `day` in the given time zone, in epoch seconds."""
    return int(
        datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).timestamp()
    )


def shift_day(day: int, offset_days: int, zone: str = "UTC") -> int:
    """Return local midnight `offset_days` calendar days after `day`, accounting for daylight saving time."""
    return midnight_epoch(
        datetime.fromtimestamp(day, ZoneInfo(zone)).date() + timedelta(offset_days),
        zone,
    )


def day_literal(day: int) -> Column:
    """Return `day` as a bigint literal, matching the type of the stored day columns."""
    return lit(day).cast("bigint")


def day_partition_filter(column: str, days: Iterable[int]) -> Column:
    """Build a `column IN (days)` predicate that allows partition pruning."""
    return expr(f"{column} IN ({', '.join(f'{day}L' for day in days) or 'NULL'})")


def floor_to_interval(timestamp: str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds`. Also correct for timestamps before 1970."""
    return expr(f"({timestamp}) - pmod({timestamp}, {seconds})")


def utc_day_start(timestamp: str) -> Column:
    """Truncate the timestamp to UTC midnight."""
    return floor_to_interval(timestamp, SECONDS_PER_DAY)


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return expr(f"date_from_unix_date(int(floor(({timestamp}) / {SECONDS_PER_DAY})))")


def to_wall_clock(timestamp: Column, zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in `zone`, as seconds since 1970-01-01 00:00 local time."""
    return (
        timestamp
        if zone == "UTC"
        else unix_seconds(from_utc_timestamp(timestamp_seconds(timestamp), zone))
    )


def to_wall_clock_scalar(timestamp: int, zone: str) -> int:
    """Convert a single timestamp to wall-clock time; the scalar equivalent of `to_wall_clock`."""
    return timestamp + int(
        datetime.fromtimestamp(timestamp, ZoneInfo(zone)).utcoffset().total_seconds()
    )


def from_wall_clock(local_time: Column, zone: str) -> Column:
    """Convert wall-clock time in `zone` to epoch seconds; the inverse of `to_wall_clock`."""
    return (
        local_time
        if zone == "UTC"
        else unix_seconds(to_utc_timestamp(timestamp_seconds(local_time), zone))
    )


def local_day_start(timestamp: Column, zone: str) -> Column:
    """Truncate the timestamp to midnight in the given time zone."""
    local_time = to_wall_clock(timestamp, zone)
    return from_wall_clock(local_time - pmod(local_time, lit(SECONDS_PER_DAY)), zone)


@dataclass(frozen=True)
class Period:
    """A lookback window of `days` days, as of the run day `as_of`.

    The two time columns have different roles. `collected_date` determines whether a snapshot is visible to the run, and
    `last_battle_time` whether it falls before or inside the period. A null battle time matches neither.
    """

    as_of: int
    days: int
    zone: str = "UTC"

    @classmethod
    def ending(cls, run_day: date, days: int, zone: str) -> "Period":
        """Create the period that ends on `run_day` in the given time zone."""
        return cls(midnight_epoch(run_day, zone), days, zone)

    @property
    def cutoff(self) -> int:
        """The local midnight at which the period starts, in epoch seconds."""
        return shift_day(self.as_of, -self.days, self.zone)

    @property
    def inside(self) -> str:
        """The SQL predicate for visible snapshots whose last battle falls within the period."""
        return f"collected_date <= {self.as_of} AND last_battle_time >= {self.cutoff}"

    @property
    def before(self) -> str:
        """The SQL predicate for visible snapshots whose last battle falls before the period."""
        return f"collected_date <= {self.as_of} AND last_battle_time < {self.cutoff}"
