"""An interpretable quality classifier: an additive model over simple text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cabstand.llm.additive_model import AdditiveModel
from cabstand.llm.arrays import Ragged
from cabstand.llm.frames import with_fields
from cabstand.llm.labelled import sample_labelled_docs
from cabstand.llm.text_features import FEATURES, extract_text_features
from cabstand.llm.words import text_bytes


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from text only, using the features in ``text_features.FEATURES``."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "QualityClassifier":
        """Train on up to ``max_examples`` documents selected by ``sample_labelled_docs``.

        Features are extracted on the executors and collected to the driver for boosting; the text
        is never collected. With no training examples, every document scores 0.5.
        """

        @arrow_udf("array<double>")
        def featurize(texts: pa.Array) -> pa.Array:
            lengths = np.full(len(texts), len(FEATURES))
            return Ragged.from_lengths(
                extract_text_features(texts).ravel(), lengths
            ).to_arrow()

        sample = sample_labelled_docs(docs, labels, max_examples)
        featurized = sample.select(
            "doc_id", "label", featurize(text_bytes()).alias("features")
        )
        examples = featurized.toArrow().sort_by("doc_id")
        features = Ragged.from_arrow(examples["features"]).values.reshape(
            -1, len(FEATURES)
        )
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy()))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Each row's full ``text`` is scored without a shuffle; null text is treated as empty. All
        rows are preserved, and existing columns with either name are overwritten.
        """
        model = self.model

        @arrow_udf("score double, predicted int")
        def predict(texts: pa.Array) -> pa.Array:
            scores = model.probabilities(extract_text_features(texts))
            predicted = (scores >= threshold).astype(np.int32)
            return pa.StructArray.from_arrays(
                [scores, predicted], ["score", "predicted"]
            )

        return with_fields(docs, predict(text_bytes()))
