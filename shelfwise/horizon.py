"""The planning horizon: the inclusive range of days that the ledger covers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Horizon:
    """Inclusive day range of the stock ledger (the year 2026 by default)."""

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 12, 31)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"horizon start {self.start} is after its end {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def start_lit(self) -> Column:
        return F.lit(self.start)

    def end_lit(self) -> Column:
        return F.lit(self.end)

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return c.between(self.start_lit(), self.end_lit())

    def day_index(self, col: Column | str) -> Column:
        """0 on the first day of the horizon."""
        c = F.col(col) if isinstance(col, str) else col
        return F.datediff(c, self.start_lit())


YEAR_2026 = Horizon()
