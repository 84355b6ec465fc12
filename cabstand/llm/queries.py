"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.llm.boilerplate import remove_boilerplate
from cabstand.llm.chat import format_conversations
from cabstand.llm.decontamination import flag_contaminated
from cabstand.llm.fingerprints import fingerprint_texts
from cabstand.llm.jaccard_join import JaccardJoin
from cabstand.llm.labelled import in_fold
from cabstand.llm.language_model import LanguageModel
from cabstand.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from cabstand.llm.quality import QualityClassifier
from cabstand.llm.tables import read_corpus_table
from cabstand.llm.toxicity import ToxicityClassifier
from cabstand.llm.url_filter import apply_url_rules

_URL_RULES = """
    VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(_URL_RULES)).drop("url")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact fingerprint of each document for similarity estimation."""
    return fingerprint_texts(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return classifier.score(docs).select(
        "doc_id", _held_out_flag(), "score", "predicted"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = LanguageModel.fit(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and shingle-set equivalence class."""
    components = JaccardJoin.of(
        read_corpus_table(spark, data_dir, "documents")
    ).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and nearest training examples, holding out one of three folds."""
    scored = with_toxicity(read_corpus_table(spark, data_dir, "documents"), data_dir)
    return scored.select("doc_id", _held_out_flag(), "score", "predicted", "evidence")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def mixed_document_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return training_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a toxicity classifier fitted on the subset that has training labels."""
    labels = _read_training_labels(docs.sparkSession, data_dir, "toxic")
    return ToxicityClassifier.fit(docs, labels).score(docs)


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), scale=1.5, max_epochs=2
    )


def _held_out_flag() -> Column:
    return in_fold(1, 3).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~_held_out_flag())
    return labels.select("doc_id", col(label_col).alias("label"))
