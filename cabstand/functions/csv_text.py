"""Strict validation and parsing of CSV text.

Spark's CSV reader is permissive: it trims numbers, tolerates malformed quotes and accepts many
timestamp formats. These functions enforce one format per type to expose data quality issues.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    StringType(): r"[^,]++",
    LongType(): r"-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]{1,18}(?:\.[0-9]++)?|(?i:nan)",
    TimestampNTZType(): (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    ),
}

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields (null if empty). Return null for malformed quoting."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(
        matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return when(unquoted != "", replace(unquoted, lit('""'), lit('"')))


def matches_schema(line: Column, schema: StructType) -> Column:
    """Check whether each field of an unquoted line is empty or matches its data type's format."""
    return matches(
        line, ",".join(f"(?:{_TYPE_PATTERNS[field.dataType]})?" for field in schema)
    )


def parse_id(field: Column) -> Column:
    """Parse a field of 1 to 18 digits as a bigint. Return null for any other text."""
    return when(matches(field, "[0-9]{1,18}"), field.try_cast("bigint"))


def infer_type_index(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest compatible type, preserving nulls."""
    is_integer = matches(field, _INTEGER_PATTERN)
    return (
        when(is_integer & field.try_cast("int").isNotNull(), 0)
        .when(is_integer & field.try_cast("bigint").isNotNull(), 1)
        .when(matches(field, _DECIMAL_PATTERN), 2)
        .when(field.isNotNull(), 3)
    )
