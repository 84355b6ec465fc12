"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``##.#`` hashes the words at its ``#`` positions and ignores the rest, so a seed
tolerates substitutions at the dots. Document seeds are joined to benchmark seeds, and each hit
gives a word-level alignment of a document and a benchmark item, which is then verified.

A Bloom filter of the benchmark seeds prunes nearly all document seeds before the join. Its size is
capped; saturating it only raises the false positive rate.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.arrays import Ragged
from cabstand.llm.frames import (
    evaluate_once,
    document_key,
    alias_columns,
    stored,
    with_lookup,
)
from cabstand.llm.words import Words, pieces, text_bytes, window_hashes

_SEEDED_COLUMNS = "words array<long>, seeds array<struct<seed: long, position: int>>"

# The Bloom filter consists of 64-bit cells, up to 32 MB in total. A seed's high bits select the
# cell, and the six-bit field at each of these shifts selects one bit to set in it.
_MAX_CELL_BITS = 22
_BLOOM_HASH_SHIFTS = (6, 12, 18, 24)


def _positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words never match, since they could occur by chance. Construction validates that
    the masks detect every overlap, wherever its substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####.###", "###.##..##", "##.#..#.###")
    min_words: int = 4

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "#" and set(mask) <= set("#.") for mask in self.masks
        ):
            raise ValueError("A mask is made of # and dots, with # at both ends")
        placements = [
            {start + position for position in _positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and ``n_overlaps`` to each document.

    All rows are preserved, including duplicates and null ids. Existing columns with these names are
    overwritten.
    """
    doc_key = document_key()
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*doc_key)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            count("*").alias("n_overlaps"),
        )
    )

    def derive_columns(overlaps: Column) -> dict[str, Column]:
        return {
            "contaminated": overlaps.isNotNull(),
            "item_ids": coalesce(overlaps.item_ids, array()),
            "n_overlaps": coalesce(overlaps.n_overlaps, lit(0)),
        }

    return with_lookup(docs, stored(overlaps_by_doc), doc_key, derive_columns)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlap between the ``text`` of a document and of a benchmark item.

    Text is lowercased and tokenized on whitespace and punctuation. The result has ``doc_id``,
    ``text_hash`` (to distinguish texts that share an id), ``item_id``, ``first_word`` (the
    overlap's zero-based word offset in the document), ``n_words`` and ``n_substitutions``. Null and
    empty texts never match, null ids are preserved, and duplicate rows count once.
    """
    masks, items = _build_benchmark_seeds(benchmark, rule)
    item_seeds = items.select("item_key", inline("seeds")).toDF(
        "item_key", "seed", "in_item"
    )
    doc_key = document_key()
    texts = docs.select(
        struct(*alias_columns(doc_key)).alias("doc"), text_bytes(lower("text"))
    )
    candidates = stored(
        _with_seeds(texts, masks, _build_bloom_filter(item_seeds)).dropDuplicates(
            ["doc"]
        )
    )
    alignments = (
        candidates.select("doc", inline("seeds"))
        .join(item_seeds, "seed")
        .selectExpr("doc", "item_key", "position - in_item AS shift")
        .distinct()
        .join(items.selectExpr("item_key", "item_id", "words AS item"), "item_key")
        .join(candidates.select("doc", "words"), "doc")
        # Slice in the join stage, or every alignment of a long document would carry all its words.
        .withColumn("overhang", expr("greatest(-shift, 0)"))
        .withColumn(
            "beside", expr("slice(words, shift + overhang + 1, size(item) - overhang)")
        )
    )
    return _verified(alignments, rule)


def _build_benchmark_seeds(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[list[str], DataFrame]:
    """Return the masks to use and the benchmark items with their word hashes and seeds.

    For each item length shorter than the window, a contiguous mask of that length is added.
    """
    texts = benchmark.select(
        xxhash64("item_id", "text").alias("item_key"),
        "item_id",
        text_bytes(lower("text")),
    ).distinct()
    lengths = _with_seeds(texts, ["#"]).select(size("words").alias("n_words"))
    short_lengths = lengths.where(
        col("n_words").between(rule.min_words, rule.window - 1)
    ).distinct()
    masks = sorted(
        {*rule.masks, *("#" * row.n_words for row in short_lengths.collect())}
    )
    return masks, stored(
        _with_seeds(texts, masks).where(size("words") >= rule.min_words)
    )


def _with_seeds(
    texts: DataFrame, masks: Sequence[str], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Replace ``text`` with its word hashes and the seeds that pass the optional ``bloom_filter``.

    Rows with no remaining seeds are dropped.
    """
    passthrough_schema = texts.drop("text").schema

    def add_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _extract_seeds(chunk, masks, bloom_filter)
                for chunk in pieces(batch["text"])
            ]
            if results:
                has_seeds, words, seeds = map(
                    pa.concat_arrays, zip(*results, strict=True)
                )
                rows = batch.select(passthrough_schema.names).filter(has_seeds)
                yield rows.append_column("words", words).append_column("seeds", seeds)

    return texts.mapInArrow(
        add_seeds, f"{passthrough_schema.toDDL()}, {_SEEDED_COLUMNS}"
    )


def _extract_seeds(
    texts: Sequence[bytes], masks: Sequence[str], bloom_filter: np.ndarray | None
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return a boolean mask of the texts that have seeds, and their word hashes and seeds."""
    word_hashes = Words.split(texts, at_punctuation=True).hashes()
    seeds_by_mask = []
    for mask in masks:
        windows = window_hashes(word_hashes, _positions(mask))
        hits = (
            np.arange(len(windows.values))
            if bloom_filter is None
            else _probe_bloom_filter(bloom_filter, windows.values)
        )
        text_ids = np.searchsorted(windows.offsets, hits, "right") - 1
        seeds_by_mask.append(
            (text_ids, windows.values[hits], hits - windows.offsets[text_ids])
        )
    text_ids, hashes, positions = map(np.concatenate, zip(*seeds_by_mask, strict=True))
    order = np.argsort(text_ids, kind="stable")
    by_text = Ragged.from_owners(order, text_ids[order], len(texts))
    fields = [hashes[order].view(np.int64), positions[order].astype(np.int32)]
    seeds = pa.ListArray.from_arrays(
        by_text.offsets.astype(np.int32),
        pa.StructArray.from_arrays(fields, ["seed", "position"]),
    )
    has_seeds = pa.array(by_text.lengths > 0)
    return has_seeds, word_hashes.to_arrow().filter(has_seeds), seeds.filter(has_seeds)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cell_bits = min(_MAX_CELL_BITS, (8 * seeds.count() + 1).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_cells = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - cell_bits).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << cell_bits, np.uint64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    cell_bits = len(bloom_filter).bit_length() - 1
    cells = bloom_filter[(seeds >> np.uint64(64 - cell_bits)).view(np.int64)]
    candidates = np.flatnonzero(cells != 0)
    for shift in _BLOOM_HASH_SHIFTS:
        bit = (seeds[candidates] >> np.uint64(shift)) & np.uint64(63)
        candidates = candidates[(cells[candidates] >> bit) & np.uint64(1) != 0]
    return candidates


def _verified(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify candidate alignments word by word and return the overlaps that satisfy ``rule``.

    ``beside`` holds the document words aligned with the item at offset ``shift``. ``overhang`` is
    the number of leading item words that fall before the start of the document.
    """
    shift = col("shift")
    matches = col("agrees")
    starts = col("starts")
    is_short = size("item") < rule.window
    # Positions outside the document compare as null, and a window must not include them.
    comparisons = transform(
        "item", lambda word, i: word == get("beside", i - col("overhang"))
    )
    window = col("window")
    max_mismatches = col("allowed")

    def is_overlap(start: Column) -> Column:
        in_bounds = isnotnull(matches[start] == matches[start + window - 1])
        n_mismatches = size(array_remove(F.slice(matches, start + 1, window), True))
        return in_bounds & (n_mismatches <= max_mismatches)

    span = sequence(array_min(starts), array_max(starts) + window - 1)
    first_match = array_min("matched")
    last_match = array_max("matched")
    return (
        alignments.select(
            "doc.*",
            "item_id",
            shift,
            least(size("item"), lit(rule.window)).alias("window"),
            when(is_short, 0).otherwise(rule.substitutions).alias("allowed"),
            evaluate_once(comparisons).alias("agrees"),
        )
        .withColumn(
            "starts",
            evaluate_once(
                F.filter(sequence(lit(0), size(matches) - window), is_overlap)
            ),
        )
        .where(size(starts) > 0)
        .withColumn("matched", F.filter(span, lambda i: matches[i]))
        .select(
            *document_key(),
            "item_id",
            (shift + first_match).alias("first_word"),
            (last_match - first_match + 1).alias("n_words"),
            (last_match - first_match + 1 - size("matched")).alias("n_substitutions"),
        )
    )
