"""Reporting periods, resolved from an explicit run date and never from the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

TODAY_ONLY = "today_only"
MONTH_TO_DATE = "month_to_date"
PREVIOUS_MONTH = "previous_month"

BATCH_DAYS = 5


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. Empty if `start` is after `end`."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def batches(self, batch_days: int = BATCH_DAYS) -> list[Period]:
        """Split the period into batches of `batch_days` days; only the last may be shorter."""
        validate_batch_days(batch_days)
        return [
            Period(
                self._day(offset), self._day(min(offset + batch_days, self.days) - 1)
            )
            for offset in range(0, self.days, batch_days)
        ]

    def _day(self, offset: int) -> date:
        return self.start + timedelta(days=offset)


def validate_batch_days(batch_days: int) -> None:
    if batch_days < 1:
        raise ValueError(f"batch_days must be at least 1, got {batch_days}")


def resolve_period(strategy: str | None, run_day: date) -> Period:
    """Return the period for a strategy. `None` means month to date; an unknown strategy covers only `run_day`."""
    if strategy == PREVIOUS_MONTH:
        return resolve_period(MONTH_TO_DATE, run_day - timedelta(days=run_day.day))
    if strategy in (None, MONTH_TO_DATE):
        return Period(run_day.replace(day=1), run_day)
    return Period(run_day, run_day)
