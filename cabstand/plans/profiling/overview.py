"""Summary profile of the trips and zones, on which the cleaning rule is based."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit

from cabstand.operators.cleaning import is_clean
from cabstand.operators.profiling import (
    column_types,
    count_all_null,
    count_missing,
    count_negative,
    profile_tables,
    frequent_values,
)
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, MEASURES, OPTIONAL_COLUMNS, PICKUP, TRIP_SCHEMA
from cabstand.sources.inputs import InputFiles
from cabstand.sources.results import save_result


def input_profile(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count raw rows by ``section`` and ``item``, scanning the trips once.

    The sections ``rows``, ``missing``, ``all_null``, ``negative`` and ``clean`` always include all
    their items. ``year`` and ``month`` list the drop-off years and months present in the data, and
    ``zone_name`` lists the five zone names with the most location IDs.
    """
    zone_count = zones.agg(lit("rows"), lit("zones"), count("*"))
    zone_names = frequent_values(zones, ["zone"]).select(
        lit("zone_name"), "value_text", "n_rows"
    )
    return _compute_trip_counts(trips, period).union(zone_count).union(zone_names)


def run_profile(
    inputs: InputFiles,
    output_dir: str,
    period: Period = DEFAULT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Save the counts as ``input_profile`` and the column types as ``input_columns``.

    The zone lookup's schema is inferred from its files. Returns the saved counts.
    """
    tables = {"trips": inputs.trips, "zones": inputs.inferred_zones}
    save_result(
        profile_tables(tables, column_types), output_dir, "input_columns", file_format
    )
    counts = input_profile(inputs.trips, inputs.zones, period)
    return save_result(counts, output_dir, "input_profile", file_format)


def _build_profile_metrics(period: Period) -> list[tuple[str, str, Column]]:
    """Return a (section, item, aggregate) tuple for each trip metric that is always reported."""
    non_timestamp_fields = [
        field for field in TRIP_SCHEMA if field.name not in (PICKUP, DROPOFF)
    ]
    return [
        ("rows", "trips", count("*")),
        *(
            ("missing", field.name, count_missing(field))
            for field in non_timestamp_fields
        ),
        ("all_null", "trips", count_all_null(OPTIONAL_COLUMNS)),
        *(("negative", name, count_negative(name)) for name in MEASURES),
        ("clean", "trips", count_if(is_clean(period))),
    ]


def _compute_trip_counts(trips: DataFrame, period: Period) -> DataFrame:
    """Aggregate the metrics per calendar month, then roll them up by section and item."""
    metrics = _build_profile_metrics(period)
    monthly_counts = trips.groupBy(period.dropoff("year"), period.dropoff("month")).agg(
        count("*").alias("n"),
        array(*(aggregate for _, _, aggregate in metrics)).alias("counts"),
    )
    labels = [f"'{section}', '{item}'" for section, item, _ in metrics]
    partial_counts = _unpivot_counts(
        monthly_counts,
        *(f"{label}, counts[{index}]" for index, label in enumerate(labels)),
        "'year', string(dropoff_year), n",
        "'month', string(dropoff_month), n",
    )
    # Empty input has no monthly groups, so add zero counts to ensure every metric is reported.
    zero_counts = _unpivot_counts(
        trips.sparkSession.sql("SELECT 1"), *(f"{label}, 0L" for label in labels)
    )
    return (
        partial_counts.union(zero_counts)
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n_rows"))
    )


def _unpivot_counts(df: DataFrame, *row_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (section, item, n)"
    )
