"""Remove boilerplate lines that occur on many sites, such as cookie notices and licence footers.

A single aggregation estimates the distinct site count per line hash with a HyperLogLog sketch, so
even a line on every page needs only one small sketch per task. Exact distinct counts are computed
only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from cabstand.llm.frames import document_key, let, alias_columns, stored, with_lookup

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs_df: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from the ``text`` column.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines are
    always kept. Duplicates within a site count once, and null counts as a distinct site. With
    ``keep_first``, each line is retained in the document with the lowest ``doc_id`` containing it,
    so syndicated articles are not lost entirely. Each sketch has 2 ** ``sketch_bits`` registers.

    All rows are preserved, including duplicates and null IDs. Adds or overwrites the columns
    ``n_lines`` (non-blank lines before removal) and ``n_removed``. Remaining text is unchanged.
    Null text stays null, and text with all its lines removed becomes an empty string.
    """
    doc_key = document_key()
    lines_df = stored(
        _hash_lines(
            docs_df.select(
                *alias_columns(doc_key), xxhash64(site_col).alias("site"), "text"
            )
        )
    )
    boilerplate_df = lines_df.join(
        stored(_find_boilerplate_lines(lines_df, min_sites, sketch_bits)), "line_hash"
    )
    if keep_first:
        boilerplate_df = boilerplate_df.where(
            ~col("doc_id").eqNullSafe(col("first_doc_id"))
        )
    removals_df = boilerplate_df.groupBy(*doc_key).agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        nonblank_lines = F.filter(
            _split_lines(), lambda line: _strip_whitespace(line) != ""
        )
        remaining_lines = let(
            _split_lines(),
            lambda all_lines: _remove_at_positions(all_lines, removal.line_nos),
        )
        return {
            "text": when(removal.isNull(), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
            "n_lines": size(nonblank_lines).cast("bigint"),
            "n_removed": coalesce(array_size(removal.line_nos), lit(0)).cast("bigint"),
        }

    return with_lookup(docs_df, stored(removals_df), doc_key, build_output_columns)


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank line, replacing the text with the line hash."""
    return (
        docs_df.select("*", posexplode(_split_lines()).alias("line_no", "line"))
        .where(_strip_whitespace("line") != "")
        .withColumn("line_hash", xxhash64(_strip_whitespace("line")))
        .drop("text", "line")
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``first_doc_id`` for lines on at least ``min_sites`` sites."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = max(1.0, _SKETCH_MARGIN_SIGMAS * standard_error * min_sites)
    candidates_df = stored(
        lines_df.groupBy("line_hash")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(col("estimate") >= min_sites - margin)
    )
    is_above_margin = col("estimate") > min_sites + margin
    confirmed_df = (
        lines_df.select("line_hash", "site")
        .distinct()
        .join(candidates_df.where(~is_above_margin), "line_hash")
        .groupBy("line_hash", "first_doc_id")
        .agg(count("*").alias("n_sites"))
        .where(col("n_sites") >= min_sites)
    )
    return (
        candidates_df.where(is_above_margin)
        .drop("estimate")
        .unionByName(confirmed_df.drop("n_sites"))
    )


def _remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove items at ascending, zero-based positions by concatenating the slices between them."""
    left_bounds = array_prepend(positions, -1)
    right_bounds = array_append(positions, size(items))
    return flatten(
        zip_with(
            left_bounds, right_bounds, lambda a, b: F.slice(items, a + 2, b - a - 1)
        )
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _strip_whitespace(line: Column | str) -> Column:
    return btrim(line, lit(" \t\r\v\f"))
