"""Audit new editions of the zone lookup before any report uses them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from cabstand.functions.csv_text import parse_id, split_fields
from cabstand.operators.cleaning import clean
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import ROUTE_KEY
from cabstand.sources.results import save_result
from cabstand.sources.workspace import materialize

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("LocationID", "Zone")


def audit_zone_lookup_versions(
    lines: DataFrame,
    zones: DataFrame,
    trips: DataFrame,
    output_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Report the impact of replacing ``zones`` with each edition, for every id in either lookup.

    Each row has the old and new zone name, the id's line count, the number of clean trips ending
    there, and how many of those are cross-zone under each lookup. Columns are resolved by header,
    and duplicate ids use the last line. An edition without exactly one id and one name column is
    skipped, logged, and saved with its ``fault`` in ``output_dir/skipped_zone_editions``.
    """
    non_blank_lines = lines.where("trim(raw_line) != ''")
    parsed = materialize(
        non_blank_lines.withColumn("fields", split_fields(col("raw_line")))
    )
    headers = _validate_headers(parsed)
    skipped = headers.where("fault != ''").select("edition", "fault")
    for edition, error in save_result(
        skipped, output_dir, "skipped_zone_editions"
    ).collect():
        log.warning("Skipped the zone lookup of %s: %s", edition, error)

    zone_diff = materialize(
        _compare_zone_names(parsed, headers.where("fault = ''"), zones)
    )
    origins = zone_diff.selectExpr(
        "edition",
        "locationid AS pulocationid",
        "old_zone AS old_origin",
        "new_zone AS new_origin",
    )
    # Pre-aggregate so that the joins process one row per route instead of one per trip.
    route_counts = clean(trips, period).groupBy(*ROUTE_KEY).count()
    conditions = {
        "n_trips": "true",
        "n_cross_old": "old_origin != old_zone",
        "n_cross_new": "new_origin != new_zone",
    }
    count_exprs = [
        expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    ]
    return (
        zone_diff.join(
            route_counts.withColumnRenamed("dolocationid", "locationid"),
            "locationid",
            "left",
        )
        .join(origins, ["edition", "pulocationid"], "left")
        .groupBy(*zone_diff.columns)
        .agg(*count_exprs)
    )


def _validate_headers(parsed: DataFrame) -> DataFrame:
    """Return each edition's required column indexes, with any header errors in ``fault``."""
    header_names = transform("first.fields", lambda field: lower(field))

    def validate_column(name: str) -> Column:
        n_matches = array_size(
            F.filter(header_names, lambda field: field == name.lower())
        )
        return when(n_matches > 1, f"{name} is repeated").when(
            ~n_matches.eqNullSafe(1), f"{name} is missing"
        )

    id_index, zone_index = (
        array_position(header_names, name.lower()) - 1 for name in _REQUIRED_COLUMNS
    )
    return (
        parsed.groupBy("edition")
        .agg(F.min(struct("line_id", "fields")).alias("first"))
        .select(
            "edition",
            id_index.alias("id_at"),
            zone_index.alias("zone_at"),
            concat_ws(", ", *map(validate_column, _REQUIRED_COLUMNS)).alias("fault"),
        )
    )


def _compare_zone_names(
    parsed: DataFrame, headers: DataFrame, zones: DataFrame
) -> DataFrame:
    # Filtering out non-numeric ids also removes the header line.
    entries = (
        parsed.join(headers, "edition")
        .groupBy("edition", parse_id(get("fields", "id_at")).alias("locationid"))
        .agg(
            count("*").alias("n_lines"),
            max_by(get("fields", "zone_at"), "line_id").alias("new_zone"),
        )
        .where("locationid IS NOT NULL")
    )
    editions = lit([row.edition for row in headers.collect()]).cast("array<date>")
    current_zones = zones.selectExpr(
        "locationid", "zone AS old_zone", "true AS is_current"
    )
    change_type = """CASE WHEN is_current IS NULL THEN 'added' WHEN n_lines IS NULL THEN 'omitted'
                     WHEN old_zone <=> new_zone THEN 'same' ELSE 'renamed' END AS change"""
    join_keys = ["edition", "locationid"]
    return (
        current_zones.withColumn("edition", explode(editions))
        .join(entries, join_keys, "full")
        .selectExpr(
            *join_keys,
            "coalesce(n_lines, 0) AS n_lines",
            "old_zone",
            "new_zone",
            change_type,
        )
    )
