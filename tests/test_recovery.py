"""Tests that steps assigning row or task IDs stay deterministic when tasks are retried."""

import pytest

from cabstand.operators import proximity
from cabstand.operators.sketches import column_cardinalities
from cabstand.plans.extracts.listings import build_revenue_ledger
from cabstand.plans.quality.duplicates import find_near_duplicate_groups
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize
from tests.builders import make_df, make_trip
from tests.faults import assert_survives_lost_shuffle_output

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def trips(spark, awkward_dir):
    duplicates_df = make_df(spark, [make_trip()] * 1500)
    return read_table(spark, awkward_dir, "trips").union(duplicates_df).repartition(5)


def test_ledger_row_numbers_are_stable_after_shuffle_output_loss(trips):
    assert_survives_lost_shuffle_output(build_revenue_ledger(trips))


def test_materialized_row_ids_are_stable_after_shuffle_output_loss(monkeypatch, trips):
    checked_dfs = []

    def check_and_materialize(df):
        assert_survives_lost_shuffle_output(df)
        checked_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(proximity, "materialize", check_and_materialize)
    assert_survives_lost_shuffle_output(find_near_duplicate_groups(trips))
    assert checked_dfs


def test_cardinality_sketches_are_stable_after_shuffle_output_loss(trips):
    assert_survives_lost_shuffle_output(
        column_cardinalities(trips, ["fare_amount", "vendorid"])
    )
