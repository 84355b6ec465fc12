"""Reporting periods, with date filters and calendar fields for trips."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, dayofweek, hour, lit, sequence, to_date

from cabstand.functions.times import in_range, midnight, to_local, to_stored
from cabstand.schema import DROPOFF

# Calendar field -> (extraction function, output column name).
_DROPOFF_FIELDS = {
    "year": (F.year, "dropoff_year"),
    "month": (F.month, "dropoff_month"),
    "date": (to_date, "dropoff_date"),
    "weekday": (dayofweek, "dropoff_day"),
    "monthday": (dayofmonth, "dropoff_day"),
    "hour": (hour, "dropoff_hour"),
}


@dataclass(frozen=True)
class Period:
    """The half-open date range ``[start, end)``. Trips are dated by drop-off time.

    Without ``tz``, stored timestamps are wall-clock times. With it they are UTC, and the period's
    boundaries and all calendar fields are local to ``tz``. The session time zone has no effect.

    Months are identified by number, so periods over a year combine the same month across years.
    """

    start: date
    end: date
    tz: str | None = None

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must end after it starts, got {self.start} to {self.end}"
            )

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def split_last_month(self) -> tuple["Period", "Period"]:
        """Split at the start of the last calendar month, returning (history, last month)."""
        boundary = self.last_day.replace(day=1)
        return replace(self, end=boundary), replace(self, start=boundary)

    def covers(self, column: str = DROPOFF) -> Column:
        """Return a range predicate on the raw stored timestamp that selects this period."""
        start, end = (
            to_stored(midnight(day), self.tz) for day in (self.start, self.end)
        )
        return in_range(column, start, end)

    def covers_month(self, month: int) -> Column:
        """Return a range-based predicate for drop-offs in this period with this month number."""
        predicate = lit(False)
        for year in range(self.start.year, self.end.year + 1):
            start = date(year, month, 1)
            end = date(year + month // 12, month % 12 + 1, 1)
            if start < self.end and end > self.start:
                predicate |= Period(
                    max(start, self.start), min(end, self.end), self.tz
                ).covers()
        return predicate

    def local(self, column: str) -> Column:
        """Convert a stored timestamp to the period's local time."""
        return to_local(column, self.tz)

    def dropoff(self, field: str) -> Column:
        """Extract the drop-off year, month, date, weekday (Sunday is 1), monthday or hour."""
        extract, name = _DROPOFF_FIELDS[field]
        return extract(self.local(DROPOFF)).alias(name)

    def dates(self) -> Column:
        """Return an array column of all dates in the period."""
        return sequence(lit(self.start), lit(self.last_day))


DEFAULT_PERIOD = Period(date(2022, 1, 1), date(2022, 7, 1))
