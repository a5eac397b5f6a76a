"""The range of delivery dates covered by a run."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

# The daily lookback captures late-arriving revisions; a backfill loads three weeks of history.
DAILY_LOOKBACK_DAYS = 7
BACKFILL_DAYS = 21


@dataclass(frozen=True)
class DeliveryWindow:
    """A half-open date range ``[start, end)`` with both bounds at midnight UTC."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A window must end after it starts, but runs from {self.start} to {self.end}."
            )

    @classmethod
    def before(cls, run_day: date, lookback_days: int) -> "DeliveryWindow":
        """Return the window covering the ``lookback_days`` full days before ``run_day``."""
        return cls(run_day - timedelta(lookback_days), run_day)

    @property
    def start_time(self) -> Column:
        return lit(self.start.isoformat()).cast("timestamp_ntz")

    @property
    def end_time(self) -> Column:
        return lit(self.end.isoformat()).cast("timestamp_ntz")

    def split(self, max_days: int) -> list["DeliveryWindow"]:
        """Split this window into consecutive windows of at most ``max_days`` days."""
        starts = [
            self.start + timedelta(offset)
            for offset in range(0, (self.end - self.start).days, max_days)
        ]
        return [
            DeliveryWindow(start, min(start + timedelta(max_days), self.end))
            for start in starts
        ]
