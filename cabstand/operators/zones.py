"""Zone lookup joins for pick-up and drop-off locations. All support streaming trips.

Zones are identified by name, and one name can have several location IDs. IDs must be unique in the
lookup table, which ``read_zones`` guarantees.

Each function measures the lookup table eagerly and broadcasts it if it is small enough. This avoids
shuffling the trips without relying on Spark's size estimates.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabstand.operators.joins import broadcast_if_small

TripEnd = Literal["pickup", "dropoff"]

LOCATION_COLUMN = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    trip_end: TripEnd,
    attributes: Sequence[str] = ("zone",),
    how: str = "inner",
) -> DataFrame:
    """Add ``<trip_end>_<attribute>`` columns from the zone lookup, such as ``pickup_zone``.

    An inner join drops trips with a null or unmatched ID; a left join keeps them with nulls.
    """
    return _join_zone_lookup(
        trips, broadcast_if_small(zones), trip_end, attributes, how
    )


def with_zone_names(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``."""
    lookup = broadcast_if_small(zones)
    for trip_end in LOCATION_COLUMN:
        trips = _join_zone_lookup(trips, lookup, trip_end, ["zone"], how)
    return trips


def filter_named_zones(zones: DataFrame) -> DataFrame:
    """Return locations with a non-null zone name."""
    return zones.where("zone IS NOT NULL")


def filter_by_dropoff_zone(
    trips: DataFrame, zones: DataFrame, zone_name: str
) -> DataFrame:
    """Return trips whose drop-off location ID maps to exactly ``zone_name``."""
    return with_zone(
        trips, zones.where(col("zone") == zone_name), "dropoff", (), "left_semi"
    )


def filter_cross_zone_trips(
    trips: DataFrame, zones: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return trips between known locations with different zone names, adding both names.

    Trips with one null zone name are dropped unless ``null_safe`` enables null-safe comparison.
    """
    same_name = (
        "pickup_zone <=> dropoff_zone" if null_safe else "pickup_zone = dropoff_zone"
    )
    return with_zone_names(trips, zones).where(f"NOT ({same_name})")


def _join_zone_lookup(
    trips: DataFrame,
    zones: DataFrame,
    trip_end: TripEnd,
    attributes: Sequence[str],
    how: str,
) -> DataFrame:
    lookup = zones.selectExpr(
        "locationid AS _locationid",
        *(f"{name} AS {trip_end}_{name}" for name in attributes),
    )
    join_condition = expr(f"{LOCATION_COLUMN[trip_end]} = _locationid")
    return trips.join(lookup, join_condition, how).drop("_locationid")
