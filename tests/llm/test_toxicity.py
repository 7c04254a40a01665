"""Tests for toxicity features, trees, calibration and held-out accuracy, using synthetic insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallytree.llm.toxicity.classifier import drop_toxic, fit_toxicity, score_toxicity
from tallytree.llm.toxicity.features import extract_text_features
from tallytree.llm.toxicity.lexicon import Lexicon
from tallytree.llm.toxicity.trees import Isotonic, Trees
from tests.llm.made_up import documents, random_text, words
from tests.support import collect_as_dict

LABEL_SCHEMA = "doc_id long, toxic int"


def example(rng: Random, category: int) -> str:
    """Generate text by category: 0 is a direct insult, 1 unlisted slang, 2 a benign mention of an insult."""
    tokens = words(rng, rng.randrange(20, 200))
    phrases_by_category = {
        0: [f"you {rng.choice(['idiot', 'm0r0n', 'LOSER!!'])}"],
        1: [f"grexx{suffix}" for suffix in words(rng, 1 + len(tokens) // 30)],
        2: [rng.choice(["idiot", "moron", "loser"])],
    }
    for phrase in phrases_by_category.get(category, ["you"]):
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(20)
    docs = [
        *((doc_id, example(rng, doc_id % 6)) for doc_id in range(900)),
        (900, None),
        (None, "x"),
    ]
    labels = [
        *((doc_id, int(doc_id % 6 < 2)) for doc_id in range(900)),
        (900, 0),
        (5, None),
        (None, 1),
    ]
    training_dfs = documents(spark, docs + docs[:9]), spark.createDataFrame(
        labels * 2, LABEL_SCHEMA
    )
    return fit_toxicity(*training_dfs, max_examples=800)


def test_classifies_held_out_texts_accurately(spark, model):
    rng = Random(21)
    test_df = documents(
        spark, ((doc_id, example(rng, doc_id % 6)) for doc_id in range(600))
    )
    scored_pdf = score_toxicity(test_df, model).toPandas()
    categories = scored_pdf.doc_id % 6
    assert (scored_pdf.predicted == (categories < 2)).groupby(
        categories
    ).mean().min() > 0.95
    assert scored_pdf.score.between(0, 1).all()


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    long_text = random_text(Random(22), 600_000)
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, long_text),
        (5, long_text + " you idiot" * 6_000),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(docs_df.withColumn("score", docs_df.doc_id), model)
    assert filtered_df.columns == [*docs_df.columns, "score"]
    assert collect_as_dict(filtered_df, "doc_id", "score") == {
        1: 1,
        2: 2,
        None: None,
        4: 4,
    }


def test_empty_training_set_yields_zero_scores(spark):
    model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert model.scores(pa.array(["you idiot", ""])).tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_extracts_text_features():
    lexicon = Lexicon(pa.array(["grex-"]), np.array([50.0]))
    texts = pa.array(["YOU are an 1d10t!!", "stuuupid s.c.u.m grexa grex", "", "you"])
    features = {
        name: list(values)
        for name, values in extract_text_features(texts, lexicon).items()
    }
    assert features["insult"] == features["obfuscation"] == [0.25, 0.5, 0, 0]
    assert features["learned_30"] == [0, 0.25, 0, 0] and not any(
        features["learned_100"]
    )
    assert (
        features["capitals"] == features["second_person_proximity"] == [0.25, 0, 0, 0]
    )
    assert features["exclamations"] == [0.5, 0, 0, 0]
    assert features["densest_passage"] == [1, 3, 0, 0]


def test_trees_learn_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(23)
    features = rng.random((30_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.6), 0.8, 0.1)
    labels = rng.random(len(features)) < true_probs
    margins = Trees.fit(features[:10_000], labels[:10_000]).margins(features)
    calibrator = Isotonic.fit(5 * margins[10_000:20_000], labels[10_000:20_000])
    assert (
        np.abs(calibrator.probabilities(5 * margins) - true_probs)[20_000:].mean()
        < 0.03
    )


def test_isotonic_calibration_pools_violators_and_ties():
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4]), np.array([False, True, False, True, True])
    )
    assert (list(calibrator.margins), list(calibrator.chances)) == (
        [1, 2.5, 4],
        [0, 0.5, 1],
    )
