"""Record counts reported by a job step."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StepCounts:
    """Counts of rows written, records skipped as unchanged, failed responses and rejected entries, and rows removed."""

    saved: int = 0
    unchanged: int = 0
    failed: int = 0
    removed: int = 0

    def __str__(self) -> str:
        return f"{self.saved} saved, {self.unchanged} unchanged, {self.failed} failed, {self.removed} removed"
