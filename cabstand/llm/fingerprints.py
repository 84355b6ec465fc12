"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lowercased words weighted by term frequency. For each fingerprint sample,
every term is hashed to draw r and c from Gamma(2, 1) and b from Uniform(0, 1). With
t = floor(ln(weight) / r + b), the term with the smallest a = c / exp(r * (t - b + 1)) is selected.
Two texts select the same term and t with probability equal to their generalised Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from cabstand.functions.names import quoted
from cabstand.llm.text_columns import words

# At this width, two different samples collide with a probability of about 1 in 16 million.
_HEX_DIGITS_PER_SAMPLE = 6


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = 32
) -> DataFrame:
    """Return one row per key with the ``keys`` and a hex ``fingerprint`` of the full ``text``.

    The standard error of a similarity estimate is at most 0.5 / sqrt(``n_samples``). Null, empty
    and blank texts share one fingerprint. Null is a valid key. Rows with the same keys are merged
    into one document using each term's maximum count across them. Other columns are dropped.

    Terms are counted within each row and samples are aggregated map-side, so only one small row per
    document is shuffled.
    """
    if n_samples < 1:
        raise ValueError(f"A fingerprint needs at least one sample, got {n_samples}")
    aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    keyed_docs = docs.select(
        *(col(quoted(key)).alias(name) for name, key in aliases.items()), "text"
    )
    max_priorities = [
        F.max(_sampling_priority(sample_index)) for sample_index in range(n_samples)
    ]
    # A priority depends only on the term and its t, so hashing it identifies the (term, t) pair.
    hashes = [
        shiftrightunsigned(xxhash64(priority), 64 - 4 * _HEX_DIGITS_PER_SAMPLE)
        for priority in max_priorities
    ]
    fingerprint = concat(
        *(lpad(F.hex(value), _HEX_DIGITS_PER_SAMPLE, "0") for value in hashes)
    )
    return (
        _compute_term_weights(keyed_docs, list(aliases))
        .groupBy(*aliases)
        .agg(fingerprint)
        .toDF(*keys, "fingerprint")
    )


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints.

    The result is null if either fingerprint is null.
    """
    samples = [
        regexp_extract_all(side, lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for side in (left, right)
    ]
    matches = zip_with(*samples, lambda x, y: x == y)
    return (
        array_size(array_remove(matches, False)) * _HEX_DIGITS_PER_SAMPLE / length(left)
    )


def _compute_term_weights(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``term`` and ``weight`` row per distinct word, or one null term if there is none."""
    terms, ends = col("terms"), col("ends")
    sorted_hashes = sort_array(
        transform(words(lower("text")), lambda word: xxhash64(word))
    )
    run_ends = F.filter(
        sequence(lit(1), greatest(size(terms), lit(1))),
        lambda end: (end >= size(terms)) | (terms[end] != terms[end - 1]),
    )
    weight = col("end") - coalesce(get(ends, col("run") - 1), lit(0))
    return (
        docs.select(*keys, sorted_hashes.alias("terms"))
        .withColumn("ends", run_ends)
        # With a non-outer explode, Spark would infer a filter that recomputes both arrays.
        .select("*", posexplode_outer(ends).alias("run", "end"))
        .select(*keys, get(terms, col("end") - 1).alias("term"), weight.alias("weight"))
    )


def _sampling_priority(sample_index: int) -> Column:
    """Return a weighted term's priority exp(-a) for one sample; the highest priority is selected.

    Given three uniform draws x, y and z, let c = -ln(x * y). The ratio u = -ln(x) / c is uniform
    and independent of c, so r = -ln(u * z) and b = -ln(z) / r have the required joint distribution.
    Then a = -ln(x) * exp(-r * t). Most terms occur once, so t = 0 and no logarithm is needed.
    """
    x, y, z = (_uniform_sql(3 * sample_index + draw_index) for draw_index in range(3))
    decay = f"(log({x} * {y}, {x}) * {z})"
    t = f"floor(log({decay}, {z} / weight))"
    return expr(f"if(weight = 1, {x}, pow({x}, pow({decay}, {t})))")


def _uniform_sql(draw_index: int) -> str:
    """Return SQL for a uniform value in (0, 1) that depends only on the term and ``draw_index``."""
    return f"((shiftrightunsigned(xxhash64(term, {draw_index}), 12) + 0.5D) * {2.0**-52!r}D)"
