"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from cabstand.catalog import get_reference_sql
from cabstand.schema import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Copy the data in to avoid predicate pushdown, as Parquet statistics exclude NaN.
                conn.register("source", pq.read_table(path))
                conn.execute(f"CREATE TABLE {name} AS FROM source")
        return conn.sql(statement).to_arrow_table()


def compute_expected_rows(name: str, data_dir: str) -> pa.Table:
    return run_sql(get_reference_sql(name), data_dir)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def recorded_plans() -> Iterator[list[DataFrame]]:
    """Capture DataFrames written or checkpointed in the block, which the final plan omits."""
    plans = []
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint

    def make_spy(action: Callable) -> Callable:
        return lambda df: plans.append(df) or action(df)

    with mock.patch.multiple(
        DataFrame, write=property(make_spy(write)), checkpoint=make_spy(checkpoint)
    ):
        yield plans


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    return len(_capture_job_ids(spark, action))


def count_read_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> Counter:
    """Count the input (``read``) and shuffle write (``shuffled``) records for ``action``."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in _capture_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    row_counts = Counter()
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
    return row_counts


def _capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(group_id)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows. Null differs from NaN; floats use ``tolerance``."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), _describe_first_difference(
                actual, expected, name
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    actual_row, expected_row = next((a, e) for a, e in pairs if a[column] != e[column])
    return f"{column} differs:\n   found {actual_row}\nexpected {expected_row}"
