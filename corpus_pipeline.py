"""Build training shards from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. All but the last return the documents schema; extra columns are
dropped. Null, empty and very long texts get no special handling unless a stage says otherwise.

When run as a script, the pipeline saves each stage to an output directory and can resume from it.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cabstand.llm.boilerplate import remove_boilerplate
from cabstand.llm.cli import run_stages
from cabstand.llm.decontamination import flag_contaminated
from cabstand.llm.frames import stored
from cabstand.llm.jaccard_join import drop_near_duplicates
from cabstand.llm.queries import training_mix, with_toxicity
from cabstand.llm.stages import Stage
from cabstand.llm.tables import CORPUS_COLUMNS, read_corpus_table

_DOCUMENT_COLUMNS = list(CORPUS_COLUMNS["documents"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours."""
    return (
        with_toxicity(docs.select(_DOCUMENT_COLUMNS), sf_dir)
        .where("predicted = 0")
        .select(_DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that have no lines left.

    Each such line is kept in the first document containing it, so widely copied text is not lost.
    """
    has_removed_lines = col("n_removed") > 0
    return (
        remove_boilerplate(docs.select(_DOCUMENT_COLUMNS), keep_first=True)
        .where(~has_removed_lines | (col("n_removed") < col("n_lines")))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(_DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(_DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contaminated(docs.select(_DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.where("NOT contaminated").select(_DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample texts into shuffled shards using the target source weights, one row per chunk."""
    docs = docs.select(_DOCUMENT_COLUMNS)
    return training_mix(docs).texts(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]
SIDE_TABLES = {"toxicity": ["labels"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(run_stages(STAGES, SIDE_TABLES))
