"""Traffic queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.loading import zone_editions
from cabstand.plans.traffic import demand, flows, revenue, timing
from cabstand.sources.tables import read_table, read_tables


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone origin-destination matrix with trip counts, shares and means."""
    return flows.build_flow_matrix(*read_tables(spark, data_dir, "trips", "zones"))


def top_routes_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest cross-zone routes per 15-day window."""
    return flows.find_busiest_routes(*read_tables(spark, data_dir, "trips", "zones"))


def zone_change_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by how their zones differ: by id, by name or by null-safe name comparison."""
    return flows.zone_change_cases(*read_tables(spark, data_dir, "trips", "zones"))


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow of cabs per zone and hour of day."""
    return flows.compute_net_flow_by_hour(
        *read_tables(spark, data_dir, "trips", "zones")
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, revenue and tips by month, borough and zone, with subtotals and a total."""
    return revenue.compute_revenue_rollup(
        *read_tables(spark, data_dir, "trips", "zones")
    )


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly inbound and outbound trips per airport."""
    return revenue.summarize_airport_traffic(
        *read_tables(spark, data_dir, "trips", "zones")
    )


def tip_rates_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates by borough and payment type, as a mean of ratios and a ratio of sums."""
    return revenue.compute_tip_rates(*read_tables(spark, data_dir, "trips", "zones"))


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily trips per pick-up location with moving average and weekly change."""
    return demand.compute_daily_trend(read_table(spark, data_dir, "trips"))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a location's pick-ups exceed three times its trailing daily mean."""
    return demand.detect_demand_spikes(read_table(spark, data_dir, "trips"))


def zone_monthly_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of drop-off zones with month-over-month changes."""
    return demand.rank_zones_by_month(*read_tables(spark, data_dir, "trips", "zones"))


def dropoffs_by_zone_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly drop-offs by the zone name effective on the drop-off date."""
    trips, zones, zone_lines = read_tables(
        spark, data_dir, "trips", "zones", "zone_lines"
    )
    return demand.count_dropoffs_by_effective_name(
        trips, zones, zone_editions.parse_entries(zone_lines)
    )


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, passenger counts and speed per weekday and hour."""
    return timing.summarize_by_weekday_hour(read_table(spark, data_dir, "trips"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile trip duration per route."""
    return timing.compute_route_duration_percentiles(
        read_table(spark, data_dir, "trips")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return timing.peak_concurrency(read_table(spark, data_dir, "trips"))


def wait_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a drop-off to the next pick-up at the same location."""
    return timing.waits_for_next_fare(read_table(spark, data_dir, "trips"))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could have been pooled with another trip on the same route."""
    return timing.pooling_potential(read_table(spark, data_dir, "trips"))
