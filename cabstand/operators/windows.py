"""Tumbling time windows aligned to an anchor timestamp."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import EPOCH, in_range, midnight, to_local, to_stored
from cabstand.period import Period
from cabstand.schema import DROPOFF


@dataclass(frozen=True)
class WindowGrid:
    """Tumbling windows of ``days * 24`` elapsed hours, aligned to ``anchor``.

    If ``tz`` is set, stored timestamps are UTC while ``anchor``, ``until`` and the output bounds
    are local, so the bounds shift by an hour after a DST transition. If ``until`` is set, only
    windows starting in ``[anchor, until)`` are included; the last window is not truncated.
    """

    anchor: datetime
    days: int = 15
    tz: str | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A window lasts at least one day, got {self.days}")

    @classmethod
    def covering(cls, period: Period, days: int = 15) -> "WindowGrid":
        """Create a grid of windows starting within ``period``, anchored at its first midnight."""
        return cls(midnight(period.start), days, period.tz, until=midnight(period.end))


def aggregate_by_window(
    df: DataFrame,
    grid: WindowGrid,
    *aggregates: Column,
    by: Sequence[str] = (),
    time_column: str = DROPOFF,
) -> DataFrame:
    """Aggregate per non-empty window and group, with ``window_start`` and ``window_end`` first.

    The start is inclusive and the end is exclusive. Supports streaming DataFrames.
    """
    duration = timedelta(days=grid.days)
    anchor = to_stored(grid.anchor, grid.tz)
    if grid.until is not None:
        n_windows = math.ceil((to_stored(grid.until, grid.tz) - anchor) / duration)
        df = df.where(in_range(time_column, anchor, anchor + n_windows * duration))

    # Spark aligns windows to the epoch by default.
    offset = ((anchor - EPOCH) % duration) // timedelta(microseconds=1)
    window = F.window(
        time_column, f"{grid.days} days", startTime=f"{offset} microseconds"
    )
    bounds = [
        to_local(f"window.{name}", grid.tz).alias(f"window_{name}")
        for name in ("start", "end")
    ]
    return df.groupBy(window, *by).agg(*aggregates).select(*bounds, "*").drop("window")
