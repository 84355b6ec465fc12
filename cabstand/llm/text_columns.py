"""Column expressions for text. Words are delimited by ASCII whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    translate,
)

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into words. Null gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"{_WHITESPACE_PATTERN}+"), "")


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split text into words, keeping trailing whitespace and the first word's leading whitespace."""
    pattern = (
        rf"\G{_WHITESPACE_PATTERN}*+{_NON_WHITESPACE_PATTERN}++{_WHITESPACE_PATTERN}*+"
    )
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
