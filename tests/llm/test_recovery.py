"""Steps that assign block IDs or sample randomly must be deterministic under task retries."""

from fractions import Fraction

import pytest

from cabstand.llm.fingerprints import fingerprint_texts
from cabstand.llm.queries import training_mix
from cabstand.llm.shingle_sets import build_shingle_sets
from tests.faults import assert_survives_lost_shuffle_output
from tests.llm.corpora import table, text

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def docs(spark):
    """Return synthetic near-duplicates, repartitioned so that row order is non-deterministic."""
    rows = [(n, text(n % 20, 100 + n % 7), "abc"[n % 3]) for n in range(120)]
    return table(spark, "doc_id long, text string, source string", rows).repartition(5)


def test_shingle_counts_are_unchanged_after_shuffle_output_loss(docs):
    shingle_sets = build_shingle_sets(docs, 5, Fraction(3, 4), block_bytes=4000)
    assert_survives_lost_shuffle_output(
        shingle_sets.selectExpr(
            "doc_id", "size", "hex(xxhash64(set_key, shared, counts)) AS contents"
        )
    )


def test_fingerprints_are_unchanged_after_shuffle_output_loss(docs):
    assert_survives_lost_shuffle_output(fingerprint_texts(docs))


def test_shard_assignment_is_unchanged_after_shuffle_output_loss(docs):
    assert_survives_lost_shuffle_output(training_mix(docs).texts(docs))
