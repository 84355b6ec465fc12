import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cabstand.llm import definitions, jaccard_join, queries
from cabstand.llm.components import connected_components
from cabstand.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_words,
    run_sql,
    split,
    table,
    text,
    with_clashing_columns,
)


def generate_near_duplicates(seed: int) -> list[str]:
    """Repeatedly copy texts with small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(n, rng.choice([3, 8, 20, 60, 150]), vocabulary=40)
        for n in range(15)
    ]
    while len(texts) < 250:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = generate_words(
                rng.randrange(9), rng.randrange(4)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def brute_force_similar_pairs(
    texts: list[str], threshold: Fraction, width: int
) -> dict[tuple, Fraction]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(split, texts)
    ]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and y
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def test_components_match_reference_sql(spark, any_corpus):
    expected = run_sql(definitions.NEAR_DUPLICATE_COMPONENTS, any_corpus)
    assert_same_rows(queries.near_duplicate_components(spark, any_corpus), expected)


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 4), 5), (Fraction(2, 5), 2)]
)
def test_links_and_components_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    texts = generate_near_duplicates(seed=width)
    edges = brute_force_similar_pairs(texts, threshold, width)
    class_ids = label_connected_components(
        len(texts), [pair for pair, jaccard in edges.items() if jaccard == 1]
    )
    join = JaccardJoin.of(
        documents(spark, texts), float(threshold), width, block_bytes=2000
    )

    assert threshold in edges.values()
    assert len(values(join.classes.select("matches").distinct())) > 2
    assert values(join.links()) == sorted(
        (a, b, float(jaccard))
        for (a, b), jaccard in edges.items()
        if {a, b} <= set(class_ids)
    )
    assert values(join.components(), "doc_id", "class_id", "component_id") == list(
        zip(
            range(len(texts)),
            class_ids,
            label_connected_components(len(texts), edges),
            strict=True,
        )
    )


def test_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicates(seed=1), None, None, " "]
    degrees = Counter(
        node
        for pair in brute_force_similar_pairs(texts, Fraction(3, 4), 5)
        for node in pair
    )
    docs = with_clashing_columns(documents(spark, texts))
    link_counts = JaccardJoin.of(docs.union(docs)).link_counts()
    expected = [(doc_id, degrees[doc_id]) for doc_id in range(len(texts))]
    assert values(link_counts, "doc_id", "n_links") == sorted(expected * 2)


def test_empty_input_returns_no_link_counts(spark):
    assert JaccardJoin.of(documents(spark, [])).link_counts().collect() == []


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    original = generate_words(1, 120)
    near_duplicates = [
        " ".join([*original[: n % 120], f"own{n}", *original[n % 120 :]])
        for n in range(900)
    ]
    verify, pair_counts = JaccardJoin._verified, []

    def count_and_verify(join, pairs, **kwargs):
        pair_counts.append(pairs.select("x.id", "y.id").distinct().count())
        return verify(join, pairs, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components = JaccardJoin.of(documents(spark, near_duplicates)).components()
    assert set(values(components, "component_id")) == {0}
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_document_per_component(spark):
    rows = [(5, text(1, 80)), (3, text(1, 79)), (3, text(1, 79)), (4, text(2, 80))]
    rows += [(6, None), (7, None), (8, " "), (None, text(1, 80))]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [3, 4, 6, 7, 8, None]


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(2000, n) for n in range(1000, 1500)]
    components = connected_components(table(spark, "a long, b long", edges))
    assert values(components) == [(n, 0) for n in range(301)] + [
        (n, 1000) for n in (*range(1000, 1500), 2000)
    ]
