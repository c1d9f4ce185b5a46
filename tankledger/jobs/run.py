"""Shared context for the steps of a daily run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from tankledger.functions.days import SECONDS_PER_DAY, Period, midnight_epoch, shift_day
from tankledger.schemas import PERIOD_DAYS, RESPONSES
from tankledger.sources.responses import ResponseDecoder
from tankledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """A run's calendar day, in the warehouse time zone, and the period lengths to aggregate for it.

    Responses are read from the `landed` warehouse if one is given, otherwise from `warehouse`.
    """

    warehouse: Warehouse
    day: date
    period_days: Sequence[int] = PERIOD_DAYS
    landed: Warehouse | None = None

    @cached_property
    def as_of(self) -> int:
        return midnight_epoch(self.day, self.warehouse.zone)

    @cached_property
    def periods(self) -> list[Period]:
        return [
            Period(self.as_of, days, self.warehouse.zone)
            for days in sorted(set(self.period_days))
        ]

    @cached_property
    def answers(self) -> ResponseDecoder:
        """The decoder for the day's responses, read from the UTC day partitions that overlap the run day."""
        zone = self.warehouse.zone
        fetch_days = range(
            self.as_of // SECONDS_PER_DAY * SECONDS_PER_DAY,
            shift_day(self.as_of, 1, zone),
            SECONDS_PER_DAY,
        )
        return ResponseDecoder(
            (self.landed or self.warehouse).read(RESPONSES, fetch_days),
            self.as_of,
            zone,
        )
