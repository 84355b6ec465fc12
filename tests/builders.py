"""Test data builders that start from a valid default row and apply field overrides."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabstand.schema import DROPOFF, PICKUP, TABLE_SCHEMAS

NAN = float("nan")
INF = float("inf")


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    dropoff: str | datetime | None = "2022-03-15 12:00",
    seconds: float = 600,
    **overrides,
):
    """Build a valid trip that ends at ``dropoff`` and lasts ``seconds``."""
    end = at(dropoff) if isinstance(dropoff, str) else dropoff
    return {
        "vendorid": 1,
        PICKUP: end and end - timedelta(seconds=seconds),
        DROPOFF: end,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.25,
        "total_amount": 12.75,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "file_month": date(2022, 3, 1),
        **overrides,
    }


def make_message(
    message_id: int, ride_id: int, sent_at: str, withdrawn: bool = False, **overrides
):
    return make_trip(
        message_id=message_id,
        ride_id=ride_id,
        sent_at=at(sent_at),
        withdrawn=withdrawn,
        **overrides,
    )


def zone(
    locationid: int, name: str | None, borough: str | None = "North", service="Core"
) -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone": name,
        "service_zone": service,
    }


def make_edition_lines(editions: dict[str, list[str | None]]) -> list[dict]:
    lines = [
        (edition, line) for edition, raw_lines in editions.items() for line in raw_lines
    ]
    return [
        {"line_id": line_id, "edition": date.fromisoformat(edition), "raw_line": line}
        for line_id, (edition, line) in enumerate(lines)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, rows: list[dict], name: str = "trips") -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if one column is given. Nulls sort last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def columns(spark: SparkSession, **data) -> DataFrame:
    """Create a DataFrame from columns given as lists or arrays."""
    return spark.createDataFrame(pa.table(data))
