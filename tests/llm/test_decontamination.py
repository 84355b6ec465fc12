"""Tests for decontamination, using synthetic benchmark items and corrupted copies of them."""

import re
from itertools import combinations

import numpy as np
import pytest

from cabstand.llm import decontamination, queries
from cabstand.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from cabstand.llm.tables import read_corpus_table
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_WORDS = [f"item{n}" for n in range(30)]


def changed(words: list[str], positions) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def has_ngram_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    """Check by brute force whether any pair of 13-grams matches with at most 2 substitutions."""
    if min(len(doc_words), len(item_words)) < 13:
        return False
    matches = np.equal.outer(list(map(hash, doc_words)), list(map(hash, item_words)))
    n_rows, n_columns = np.subtract(matches.shape, 12)
    n_matches = sum(
        matches[n : n + n_rows, n : n + n_columns].view(np.int8) for n in range(13)
    )
    return n_matches.max() >= 11


def test_contamination_flags_match_brute_force(spark, any_corpus):
    def read_tokenised(table_name: str, id_column: str) -> list[tuple[int, list[str]]]:
        rows = values(
            read_corpus_table(spark, any_corpus, table_name), id_column, "text"
        )
        return [
            (row_id, re.findall(r"[^\W_]+", (content or "").lower()))
            for row_id, content in rows
        ]

    items = read_tokenised("benchmark", "item_id")
    expected = []
    for doc_id, words in read_tokenised("documents", "doc_id"):
        matched_ids = {
            item_id
            for item_id, item_words in items
            if has_ngram_overlap(words, item_words)
        }
        expected.append((doc_id, bool(matched_ids), sorted(matched_ids - {None})))
    flags = queries.benchmark_contamination(spark, any_corpus)
    assert values(flags, "doc_id", "contaminated", "item_ids") == expected


def test_overlap_allows_at_most_two_substitutions(spark, as_if_large):
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    texts = [
        f"{text(1, 7)} {changed(BENCHMARK_WORDS[9:22], edit)} {text(2, 5)}"
        for edit in edits
    ]
    items = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(BENCHMARK_WORDS))])
    overlaps = find_overlaps(documents(spark, texts), items)
    assert values(overlaps, "doc_id") == [
        n for n, edit in enumerate(edits) if len(edit) <= 2
    ]


def test_locates_overlaps_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", 1)
    items = [
        (1, " ".join(BENCHMARK_WORDS)),
        (2, "What is the answer, Émile?"),
        (3, "too short"),
    ]
    texts = [
        f"{EDGE_CASE_TEXTS[-1]} {changed(BENCHMARK_WORDS, [4, 20, 21])}",
        f"{' '.join(BENCHMARK_WORDS[:14])} and again: {'!! '.join(BENCHMARK_WORDS[10:]).upper()}",
        " ".join(BENCHMARK_WORDS[:12]),
        "so: “what is the ANSWER — émile” is too short",
        "what is the question, Émile?",
    ]
    overlaps = find_overlaps(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert values(overlaps.drop("text_hash")) == [
        (0, 1, 30_000, 30, 3),
        (1, 1, 0, 14, 0),
        (1, 1, 16, 20, 0),
        (3, 2, 1, 5, 0),
    ]


def test_finds_every_occurrence_of_repeated_item_in_long_text(spark, as_if_large):
    docs = documents(spark, [" ".join([*BENCHMARK_WORDS, "and", "again"] * 3000)])
    overlaps = find_overlaps(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, " ".join(BENCHMARK_WORDS))])
    )
    assert values(overlaps, "first_word", "n_words") == [
        (32 * n, 30) for n in range(3000)
    ]


def test_preserves_all_rows_and_flags_each_independently(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (2, None),
        (None, leaked_text),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    items = with_clashing_columns(table(spark, BENCHMARK_SCHEMA, [(7, leaked_text)]))
    flagged = flag_contaminated(docs, items)
    assert values(flagged, "doc_id", "contaminated", "item_ids", "n_overlaps") == [
        (1, False, [], 0),
        (1, True, [7], 1),
        (1, True, [7], 1),
        (2, False, [], 0),
        (None, True, [7], 1),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("#######",))
