"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.tables import CORPUS_COLUMNS

# Column names the operators use internally, plus one that needs quoting.
_CLASHING_COLUMNS = (
    "score predicted evidence label size count words seeds line site n_lines n_removed text_hash "
    "contaminated item_ids fingerprint term weight key_0 host path rule verdict digest position "
    "part component_id class_id shard pieces target taken row doc _ a.b"
).split()


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. Sequences from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " ONE\n",
    "ÄÖ É İ ß\u00a0no\u2003break \U0001f600 nul\x00 nul",
    "x" * 100_000,
    "again " * 5000,
    text(999, 30_000),
]


def split(content: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^ \t-\r]+", (content or "").encode().lower().decode())


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CLASHING_COLUMNS if name not in df.columns}
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, columns in CORPUS_COLUMNS.items():
        schema = StructType.fromDDL(", ".join(map(" ".join, columns.items())))
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement against ``data_dir`` and any extra tables using in-process DuckDB."""
    with duckdb.connect() as conn:
        for name in CORPUS_COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(statement).to_arrow_table()


def _make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
