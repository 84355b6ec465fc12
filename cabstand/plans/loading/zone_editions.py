"""Load later zone lookup editions from CSV lines (``edition``, ``line_id``, ``raw_line``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when
from pyspark.sql.types import DateType, StructType

from cabstand.functions.csv_text import (
    INFERRED_TYPES,
    infer_type_index,
    parse_id,
    split_fields,
)
from cabstand.operators.profiling import aggregate_each_column
from cabstand.operators.ranking import latest_per_key
from cabstand.schema import ZONE_COLUMNS, ZONE_SCHEMA, fields
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.workspace import checkpoint

_LOOKUP_SCHEMA = StructType(ZONE_SCHEMA.fields + fields(edition=DateType()))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the four lookup columns as strings, plus the ``is_entry`` and ``well_quoted`` flags.

    Blank lines and each edition's header (its first non-blank line) are not entries. Their columns
    are null, as are empty and missing fields and all fields of a line with malformed quotes.
    """
    has_text = expr("coalesce(trim(raw_line) != '', false)")
    headers = (
        lines.where(has_text)
        .groupBy("edition")
        .agg(F.min("line_id").alias("header_id"))
    )
    return (
        lines.join(headers, "edition", "left")
        .withColumn("is_entry", has_text & (col("line_id") > col("header_id")))
        .withColumn("fields", when(col("is_entry"), split_fields(col("raw_line"))))
        .selectExpr(
            *lines.columns,
            "is_entry",
            "fields IS NOT NULL AS well_quoted",
            *(f"get(fields, {i}) AS {name}" for i, name in enumerate(ZONE_COLUMNS)),
        )
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Return the entries from ``split_lines`` with numeric ids. Malformed ids become null."""
    return (
        split_lines(lines)
        .where("is_entry")
        .withColumn("locationid", parse_id(col("locationid")))
        .drop("is_entry")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values, for every edition and column.

    One malformed id widens the join key to a string or fractional type. All editions are inferred
    in one pass.
    """
    type_names = lit(list(INFERRED_TYPES))

    def profile_column(name: str) -> dict[str, Column]:
        widest_type = get(type_names, F.max(infer_type_index(col(name))))
        return {
            "data_type": coalesce(widest_type, lit("string")),
            "n_values": count(name),
        }

    return aggregate_each_column(
        split_lines(lines), ZONE_COLUMNS, profile_column, by=["edition"]
    )


class ZoneLookup:
    """Lookup table in ``output_dir/zone_lookup``, with the edition that last updated each id."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._zones = StoredTable(
            spark,
            get_result_path(output_dir, "zone_lookup"),
            _LOOKUP_SCHEMA,
            ["locationid"],
        )
        self._rejected = StoredTable(
            spark,
            get_result_path(output_dir, "rejected_zone_lines"),
            "edition date, raw_line string, reason string",
            ["edition"],
            partitioned=True,
        )

    def read(self) -> DataFrame:
        return self._zones.read()

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines, with a ``reason`` of ``bad_quotes`` or ``bad_id``."""
        return self._rejected.read()

    def start_from(self, zones: DataFrame) -> None:
        """Load the initial, undated lookup, unless already loaded. Any edition overrides it."""
        initial_zones = zones.where("locationid IS NOT NULL").withColumn(
            "line_id", lit(0)
        )
        self._zones.merge(initial_zones, _get_latest_entries, ChangeId("first lookup"))

    def apply_editions(self, lines: DataFrame) -> None:
        """Upsert the editions' entries by id and quarantine their malformed lines.

        The latest entry for each id is kept, so this is idempotent and order-independent.
        """
        parsed = checkpoint(parse_entries(lines))
        malformed = parsed.where("locationid IS NULL").withColumn(
            "reason", when(col("well_quoted"), "bad_id").otherwise("bad_quotes")
        )
        self._rejected.replace_partitions(malformed)
        self._zones.merge(parsed.where("locationid IS NOT NULL"), _get_latest_entries)


def _get_latest_entries(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["locationid"], ["edition", "line_id"])
