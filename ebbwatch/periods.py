"""Date ranges and the observation windows derived from a run's as-of date."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of_months(cls, first_month: date, num_months: int = 1) -> Period:
        """Return ``num_months`` full months, starting with the month containing ``first_month``."""
        last_month = shift_month(first_month, num_months - 1)
        return cls(
            shift_month(first_month, 0),
            last_month.replace(day=monthrange(last_month.year, last_month.month)[1]),
        )

    @classmethod
    def months_before(cls, day: date, num_months: int) -> Period:
        """Return the ``num_months`` full months that precede the month of ``day``."""
        return cls.of_months(shift_month(day, -num_months), num_months)

    @classmethod
    def covering(cls, days: Iterable[date]) -> list[Period]:
        """Merge the months containing ``days`` into the fewest contiguous periods, oldest first."""
        periods = []
        for month in map(cls.of_months, sorted(days)):
            is_contiguous = periods and (month.start - periods[-1].end).days <= 1
            periods.append(periods.pop().spanning(month) if is_contiguous else month)
        return periods

    @property
    def is_whole_months(self) -> bool:
        """Whether the period starts on the first day of a month and ends on the last day of one."""
        return self.start.day == 1 and (self.end + timedelta(days=1)).day == 1

    def months(self) -> list[Period]:
        """Return every calendar month that overlaps the period, oldest first."""
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [
            Period.of_months(shift_month(self.start, offset))
            for offset in range(num_months)
        ]

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def contains(self, column: str) -> Column:
        """Return a range filter on the untransformed date column, to allow predicate pushdown."""
        return expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )


@dataclass(frozen=True)
class RunDates:
    """The windows of a monthly run, derived from the month of ``as_of``, never the system clock."""

    as_of: date

    @property
    def forecast_month(self) -> Period:
        """The month containing ``as_of``, for which inactivity is predicted."""
        return Period.of_months(self.as_of)

    @property
    def label_month(self) -> Period:
        """The last complete month, which provides the inactivity labels for training."""
        return Period.months_before(self.as_of, 1)

    @property
    def training(self) -> Period:
        """The thirteen months ending with the label month."""
        return Period.months_before(self.as_of, 13)

    @property
    def holdout(self) -> Period:
        """The twelve months preceding the label month."""
        return Period.months_before(self.label_month.start, 12)

    @property
    def scoring(self) -> Period:
        """The twelve months preceding the forecast month."""
        return Period.months_before(self.as_of, 12)

    def parameters(self) -> dict[str, date]:
        """Return the five dates available to SQL statements as named parameters."""
        return {
            "train_start": self.training.start,
            "train_end": self.training.end,
            "train_label_month": self.label_month.start,
            "predict_start": self.scoring.start,
            "predict_end": self.scoring.end,
        }
