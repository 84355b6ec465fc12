from collections import Counter, defaultdict
from fractions import Fraction
from math import comb, prod

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from cabstand.llm import queries
from cabstand.llm.hypergeometric import (
    hypergeometric,
    multivariate_hypergeometric,
    nested_hypergeometric,
    permute_index,
)
from cabstand.llm.mixing import mix_sources
from cabstand.llm.tables import read_corpus_table
from tests.builders import values
from tests.llm.corpora import split, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes: Counter) -> dict:
    """Allocate 150% of the total by weight, capping sources at 2x their size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = Fraction(3, 2) * sizes.total() - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_sources_meet_targets_without_oversampling_documents(spark, any_corpus):
    docs = read_corpus_table(spark, any_corpus, "documents").collect()
    doc_sizes = {}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        doc_sizes[doc.doc_id] = len(split(doc.text))
        source_sizes[doc.source] += doc_sizes[doc.doc_id]
    targets = compute_capped_targets(source_sizes)

    usage = queries.mixed_document_usage(spark, any_corpus).collect()
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(doc_sizes.items())
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        full_epochs = row.target // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_shards_are_balanced_with_no_duplicate_words_per_epoch(spark, configure):
    sources = [None, "hot", "hot", "rare", "idle"]
    rows = [
        (n, sources[n % 5], " ".join(f"{n}:{k}" for k in range(n))) for n in range(120)
    ]
    rows += [
        rows[7],
        (500, "rare", "\n keeps\tits  spacing\r\n"),
        (None, "rare", "no id"),
    ]
    docs = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows))
    weights = table(
        spark, WEIGHT_SCHEMA, [(None, 1), ("hot", 1), ("rare", 9), ("gone", 5)]
    )

    def build_mix(df):
        return mix_sources(
            df, weights, 1.0, max_epochs=2, block_words=10, blocks_per_shard=9
        )

    mix = build_mix(docs)
    chunks = mix.texts(docs).collect()
    word_counts = Counter()
    slots_by_shard = defaultdict(set)
    block_sizes = Counter()
    for chunk in chunks:
        assert len(chunk.text.split()) == chunk.n_words
        word_counts.update(
            (chunk.source, chunk.epoch, word) for word in chunk.text.split()
        )
        slots_by_shard[chunk.shard].add(chunk.slot)
        assert chunk.offset == block_sizes[chunk.shard, chunk.slot]
        block_sizes[chunk.shard, chunk.slot] += chunk.n_words
    assert set(word_counts.values()) == {1}
    assert Counter(source for source, _, _ in word_counts) == {
        "rare": 2914,
        "hot": 2116,
        None: 2116,
    }
    assert len(slots_by_shard) > 64
    assert all(
        slots in (set(range(8)), set(range(9))) for slots in slots_by_shard.values()
    )
    assert max(block_sizes.values()) == 10
    doc_chunks = sorted(
        (c.first_word, c.text) for c in chunks if (c.doc_id, c.epoch) == (500, 0)
    )
    assert (
        "".join(chunk_text for _, chunk_text in doc_chunks)
        == "\n keeps\tits  spacing\r\n"
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(build_mix(docs.repartition(5)).pieces) == values(mix.pieces)


def test_shards_are_balanced_across_source_bundles(spark):
    rows = [(n, f"site{n % 40}" if n % 3 else "hot", "word " * 10) for n in range(240)]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    weights = docs.groupBy("source").agg(count("*").alias("weight"))
    mix = mix_sources(
        docs, weights, block_words=10, blocks_per_shard=20, sources_per_bundle=2
    )
    chunks = mix.pieces.collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(240))
    assert Counter(chunk.shard for chunk in chunks) == dict.fromkeys(range(12), 20)
    assert len({chunk.shard for chunk in chunks if chunk.source == "hot"}) == 12


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_draws = [5, 0, 1, 3, 2], 4
    draw = multivariate_hypergeometric(lit(counts), lit(n_draws), col("id"))
    outcomes = values(
        spark.range(10_000).select(draw.alias("draw")).groupBy("draw").count()
    )
    assert_hypergeometric(outcomes, counts, n_draws)


def test_separate_nested_draws_follow_joint_hypergeometric_distribution(spark):
    counts, n_draws = [5, 1, 3, 2], 4

    def draw_for_group(group: int):
        totals = lit([sum(counts), sum(counts[group % 2 :: 2]), counts[group]])
        return nested_hypergeometric(totals, lit(group), lit(n_draws), col("id"))[2]

    draw = array(*map(draw_for_group, range(4)))
    outcomes = values(
        spark.range(10_000).select(draw.alias("draw")).groupBy("draw").count()
    )
    assert_hypergeometric(outcomes, counts, n_draws)


def assert_hypergeometric(
    outcomes: list[tuple], counts: list[int], n_draws: int
) -> None:
    n_trials = sum(n_observed for _, n_observed in outcomes)
    probabilities = [
        prod(map(comb, counts, draw)) / comb(sum(counts), n_draws)
        for draw, _ in outcomes
    ]
    assert {sum(draw) for draw, _ in outcomes} == {n_draws}
    assert sum(probabilities) == pytest.approx(1)
    for (_, n_observed), probability in zip(outcomes, probabilities, strict=True):
        assert n_observed == pytest.approx(
            n_trials * probability, abs=4 * (n_trials * probability) ** 0.5
        )


def test_large_draws_have_expected_mean_and_stddev(spark):
    n_successes, population, n_draws = (
        lit(n).cast("bigint") for n in (40_000, 10**10, 5 * 10**9)
    )
    draws = spark.range(400).select(
        hypergeometric(n_successes, population, n_draws, col("id")).alias("n")
    )
    mean, stddev = draws.agg(avg("n"), F.stddev("n")).first()
    assert (mean, stddev) == pytest.approx((20_000, 100), abs=20)


def test_permutations_are_complete_and_depend_on_the_seed(spark):
    rows = [
        (size, seed, n)
        for size in (1, 2, 7, 100)
        for seed in (0, 1)
        for n in range(size)
    ]
    indexes = table(spark, "size long, seed long, n long", rows)
    permutations = defaultdict(list)
    permuted = indexes.select("*", permute_index(col("n"), col("size"), col("seed")))
    for size, seed, _, position in values(permuted):
        permutations[size, seed].append(position)
    assert all(
        sorted(positions) == list(range(size))
        for (size, _), positions in permutations.items()
    )
    assert sorted(permutations[100, 0]) != permutations[100, 0] != permutations[100, 1]
