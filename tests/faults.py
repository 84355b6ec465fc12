"""Fault injection helpers that simulate commit failures and lost shuffle output."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from cabstand.sources.filesystem import Folder
from tests.comparison import assert_same_rows

FAILURE_POINTS = ["before publishing", "after publishing"]


@contextmanager
def stopped(failure_point: str) -> Iterator[None]:
    """Inject a failure at the first commit to a stored table, and expect the block to raise."""
    original_create_text = Folder.create_text

    def inject_failure(folder: Folder, name: str, text: str) -> None:
        if failure_point == "after publishing":
            original_create_text(folder, name, text)
        raise OSError("stopped by the test")

    with mock.patch.object(Folder, "create_text", inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def assert_survives_lost_shuffle_output(df: DataFrame) -> None:
    """Run a plan, unregister one map output per shuffle, and assert a rerun gives the same rows.

    This simulates executor loss: some tasks are recomputed while the others' output is reused.
    """
    jvm_sc = df.sparkSession.sparkContext._jsc.sc()
    tracker = jvm_sc.env().mapOutputTracker()
    block_manager = jvm_sc.env().blockManager()
    first_id = jvm_sc.newShuffleId()
    expected = df.toArrow()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_id, jvm_sc.newShuffleId()))
    )
    assert shuffle_ids
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.shuffleServerId())
    assert_same_rows(df, expected)
