"""Persist pipeline stages so that a later run only recomputes those whose inputs changed."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from cabstand.llm.tables import read_corpus_table
from cabstand.sources.filesystem import Folder
from cabstand.sources.results import get_result_path, save_result
from cabstand.sources.tables import get_table_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Stored alongside the results. Holds an empty marker file for each completed stage, named after the
# digests of its input and output files.
_MANIFEST_DIR = "_receipts"


def save_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    side_tables: Mapping[str, Sequence[str]],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run the documents in ``data_dir`` through the stages, saving each to ``output_dir/<name>``.

    ``side_tables`` lists the tables each stage reads in addition to the documents. With ``resume``,
    a saved stage is skipped if its input and output files are unchanged. An interrupted job thus
    continues where it stopped, and updating a side table reruns only the stage that reads it and
    those downstream. Changes to code or parameters are not detected.

    Returns ``step``, ``stage``, ``n_rows`` and ``n_chars`` for the input (step 0) and each stage.
    """
    output = Folder(spark, output_dir)
    source = get_table_path(data_dir, "documents")
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = [_size(docs, 0, "input")]
    for step, (name, stage) in enumerate(stages, 1):
        target = get_result_path(output_dir, name)
        side_paths = [
            get_table_path(data_dir, table) for table in side_tables.get(name, ())
        ]
        marker_prefix = (
            f"{_MANIFEST_DIR}/{name}-{_files_digest(spark, source, *side_paths)}"
        )
        if (
            resume
            and output.has(name)
            and output.has(f"{marker_prefix}-{_files_digest(spark, target)}")
        ):
            docs = spark.read.parquet(target)
            log.info("Kept %s, which is up to date", name)
        else:
            docs = save_result(stage(spark, docs, data_dir), output_dir, name)
            output.create_text(f"{marker_prefix}-{_files_digest(spark, target)}", "")
            log.info("Saved %s", name)
        sizes.append(_size(docs, step, name))
        source = target
    return reduce(DataFrame.union, sizes).repartition(1).sortWithinPartitions("step")


def _files_digest(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and mtime of every file under ``paths``, without reading its contents."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest_expr).first()[0]


def _size(docs: DataFrame, step: int, name: str) -> DataFrame:
    return docs.agg(
        lit(step).alias("step"),
        lit(name).alias("stage"),
        count("*").alias("n_rows"),
        coalesce(F.sum(length("text")), lit(0)).alias("n_chars"),
    )
