from collections import Counter
from statistics import fmean

import pytest

from cabstand.llm.fingerprints import fingerprint_texts, similarity
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, with_clashing_columns

# Pairs of term count vectors over the same words. As sets, the first three pairs would be equal.
TERM_COUNT_PAIRS = [
    ([1, 1, 1, 1], [2, 2, 2, 2]),
    ([40, 1, 1, 7], [3, 1, 9, 7]),
    ([200], [190]),
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([5, 0], [0, 5]),
]


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    n_trials, n_samples = 400, 8
    rows = [
        (
            case,
            trial,
            side,
            "".join(f"t{trial}w{word} " * n for word, n in enumerate(counts)),
        )
        for case, pair in enumerate(TERM_COUNT_PAIRS)
        for side, counts in enumerate(pair)
        for trial in range(n_trials)
    ]
    docs = table(spark, "case int, trial int, side int, text string", rows)
    fingerprints = fingerprint_texts(docs, ["case", "trial", "side"], n_samples)
    pairs = (
        fingerprints.groupBy("case", "trial")
        .pivot("side", [0, 1])
        .agg({"fingerprint": "first"})
    )
    similarities = values(pairs.select("case", similarity("0", "1")))
    for case, pair in enumerate(TERM_COUNT_PAIRS):
        exact = sum(map(min, *pair)) / sum(map(max, *pair))
        std_error = (exact * (1 - exact) / (n_trials * n_samples)) ** 0.5
        estimate = fmean(score for case_id, score in similarities if case_id == case)
        assert estimate == pytest.approx(exact, abs=4 * std_error)


def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark):
    long_text = " ".join(f"v{n}" for n in range(20_000))
    edited_text = long_text[: len(long_text) // 4] + long_text[
        len(long_text) // 4 :
    ].replace("v", "u")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a b a", "B\nA a", long_text, edited_text]),
        (3, "one"),
        (None, "one"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    fingerprints = values(fingerprint_texts(docs, n_samples=8))
    assert len(fingerprints) == len(rows) - 1
    counts = Counter(fingerprint for _, fingerprint in fingerprints)
    assert [doc_id for doc_id, fp in fingerprints if counts[fp] > 1] == [
        0,
        1,
        2,
        3,
        4,
        9,
        10,
        None,
    ]
    assert sorted(counts.values(), reverse=True)[:4] == [3, 3, 2, 1]
    assert {len(fingerprint) for fingerprint in counts} == {48}


def test_empty_input_returns_no_fingerprints(spark):
    assert values(fingerprint_texts(documents(spark, []), n_samples=1)) == []
