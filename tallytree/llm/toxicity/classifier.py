"""Fits the toxicity classifier on labelled documents and scores a corpus in a single scan.

Training uses cross-fitting to prevent target leakage. The trees are trained on out-of-fold lexicon
features, and the calibration is fitted on out-of-fold tree margins. Otherwise the lexicon would
appear perfectly predictive and the trees would overfit to it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from tallytree.llm.arrays import to_list_array
from tallytree.llm.corpus import Corpus, column, limit_arrow_batch_size, text_or_empty
from tallytree.llm.storage import store
from tallytree.llm.toxicity.features import build_feature_matrix
from tallytree.llm.toxicity.lexicon import Lexicon, learn_lexicons
from tallytree.llm.toxicity.trees import BoostingConfig, Isotonic, Trees

NUM_FOLDS = 4
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, one tree ensemble per fold, and a calibrator for their mean margin."""

    lexicon: Lexicon
    trees: tuple[Trees, ...]
    calibration: Isotonic

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = build_feature_matrix(texts, self.lexicon)
        margins = np.mean(
            [ensemble.margins(features) for ensemble in self.trees], axis=0
        )
        return self.calibration.probabilities(margins)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents whose id has a label of 0 or 1 in `labels`.

    Samples up to `max_examples` ids by smallest hash and collects only their features to the
    driver. The lexicon keeps roughly the `max_terms` strongest terms. Null ids and labels are
    ignored. Texts are deduplicated and labelled toxic if any copy is. Unless both classes are
    present, every text scores the fraction of toxic examples, or 0 if there are no examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    label = column(label_column).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).groupBy(
        column(id_column).alias("id")
    )
    valid_labels = valid_labels.agg(F.max(label == 1).alias("toxic")).join(
        texts.select("id"), "id", "semi"
    )
    sample = valid_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    labelled = texts.join(broadcast(sample), "id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = store(
        deduplicated.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
    )

    lexicons = learn_lexicons(examples, NUM_FOLDS, max_terms)
    features, is_toxic, folds = _cross_fitted_features(examples, lexicons, max_examples)
    margins, ensembles = np.zeros(len(features)), []
    for held_out in (folds == fold for fold in range(NUM_FOLDS)):
        ensembles.append(Trees.fit(features[~held_out], is_toxic[~held_out], boosting))
        margins[held_out] = ensembles[-1].margins(features[held_out])
    return ToxicityModel(
        lexicons[-1], tuple(ensembles), Isotonic.fit(margins, is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column that is 1 when `score` >= 0.5.

    Scores depend only on the full, untruncated text. Null text is treated as empty, duplicate rows
    get the same score, and existing `score` and `predicted` columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    scored = docs.withColumn("score", predict_toxicity(text_or_empty(text_column)))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Drop rows that `score_toxicity` predicts to be toxic and return the rest unchanged."""
    corpus = Corpus(docs, text_column, text_column)
    scored = score_toxicity(corpus.boxed(text=corpus.text), model)
    return corpus.unboxed(scored.filter("predicted = 0"), {})


def _cross_fitted_features(
    examples: DataFrame, lexicons: list[Lexicon], max_examples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect out-of-fold features, labels and fold ids in an order independent of partitioning."""
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)
    num_features = build_feature_matrix(pa.array([""]), lexicons[0]).shape[1]

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.empty((len(texts), num_features))
        for fold in folds.unique().to_pylist():
            in_fold = folds.to_numpy() == fold
            features[in_fold] = build_feature_matrix(
                texts.filter(in_fold), broadcast_lexicons.value[fold]
            )
        return to_list_array(features.ravel(), np.full(len(texts), num_features))

    featurized = examples.select(
        xxhash64("text").alias("rank"),
        extract_features("text", "fold").alias("features"),
        "toxic",
        "fold",
    )
    table = store(featurized).orderBy("rank").limit(max_examples).toArrow()
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features)
    return features, table["toxic"].to_numpy(), table["fold"].to_numpy()
