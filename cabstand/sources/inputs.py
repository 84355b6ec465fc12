"""Trip and zone inputs for the file-to-file jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.tables import read_table, get_table_path
from cabstand.sources.trip_files import read_trips
from cabstand.sources.workspace import make_temp_path
from cabstand.sources.zone_files import export_zones, read_zones, read_zones_inferred


@dataclass(frozen=True)
class InputFiles:
    """Parquet trip files and a CSV zone lookup. Each is loaded once, on first access."""

    spark: SparkSession
    trips_path: str
    zones_path: str | None = None
    zones_exported: bool = False

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, zones: bool = True
    ) -> "InputFiles":
        """Use a data directory's trips in place and optionally export its zone table as CSV."""
        trips_path = get_table_path(data_dir, "trips")
        if not zones:
            return cls(spark, trips_path)
        zones_path = export_zones(
            read_table(spark, data_dir, "zones"), make_temp_path(spark, "lookup")
        )
        return cls(spark, trips_path, zones_path, zones_exported=True)

    @cached_property
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.trips_path)

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self._required_zones_path(), self.zones_exported)

    @cached_property
    def inferred_zones(self) -> DataFrame:
        return read_zones_inferred(
            self.spark, self._required_zones_path(), self.zones_exported
        )

    def _required_zones_path(self) -> str:
        if self.zones_path is None:
            raise ValueError("This job needs the path of the zone lookup")
        return self.zones_path
