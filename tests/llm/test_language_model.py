"""Tests for language model scoring: exact counts, normalised probabilities and held-out gains."""

from itertools import count, islice
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tallytree.llm.language.maxent import MaxEnt, WordClasses
from tallytree.llm.language.scoring import TrainingConfig, score_documents
from tallytree.llm.language.unigrams import NUM_BUCKETS, Unigrams
from tests.llm import brute_force
from tests.llm.made_up import documents, random_text, words
from tests.support import assert_same_rows

SMALL = TrainingConfig(hash_bits=10, rounds=2, min_shards=2)
COUNTS = ["n_tokens", "n_known", "train_tokens", "base_score"]


def test_base_scores_are_exact_outside_shortlist(spark, no_broadcasts):
    rng = Random(17)
    texts = [
        "never seen",
        None,
        "",
        " A\ta\x0cÉ é\xa0b ",
        *["x" * 99] * 2,
        random_text(rng, 90_000),
    ]
    rows = [
        *enumerate(texts + [random_text(rng, 40) for _ in range(30)]),
        (1, None),
        (None, "a z"),
    ]
    config = TrainingConfig(shortlist=20, hash_bits=8, rounds=1)
    scored_df = score_documents(documents(spark, rows), col("doc_id") % 5 == 0, config)
    actual = scored_df.toPandas().sort_values("doc_id")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = brute_force.unigram_scores(
        [(text, not doc_id or doc_id % 5 == 0) for doc_id, text in rows]
    )
    assert actual[COUNTS].to_numpy() == approx(np.array(expected), rel=1e-10)
    assert (actual.score < 0).all() and np.isfinite(actual.perplexity).all()


@pytest.fixture(scope="module")
def chained_texts(spark):
    """Generate Markov chain texts with two successors per word, plus some shuffled copies."""
    rng = Random(18)
    vocabulary = words(rng, 40)
    successors = {word: rng.sample(vocabulary, 2) for word in vocabulary}
    texts = []
    for _ in range(500):
        texts.append([rng.choice(vocabulary)])
        for _ in range(300):
            texts[-1].append(rng.choice(successors[texts[-1][-1]]))
    shuffled = [(-10 * n, " ".join(rng.sample(texts[n], 301))) for n in range(1, 20)]
    return documents(spark, [*enumerate(map(" ".join, texts)), *shuffled])


def test_model_learns_word_order_regardless_of_partitioning(chained_texts):
    single_partition, multi_partition = (
        score_documents(
            chained_texts.repartition(n), col("doc_id") % 10 == 0, SMALL
        ).toArrow()
        for n in (1, 5)
    )
    assert_same_rows(single_partition, multi_partition, tolerance=1e-6)
    held_out = single_partition.to_pandas().query("held_out")
    ordered = held_out.query("doc_id >= 0")
    shuffled = held_out.query("doc_id < 0")
    assert (ordered.score > 0.7 * ordered.base_score).all()
    assert (shuffled.score < shuffled.base_score).all()


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(19)
    unigram_probs = 1 / np.arange(1, 61)
    unigram_probs /= unigram_probs.sum()
    classes = WordClasses.of(
        unigram_probs, rng.poisson(3, (60, 8)).astype(np.float32), width=4
    )
    model = MaxEnt.untrained(classes, hash_bits=6)
    history = [3, 1, 4, 1, 5, 9, 2]
    sequences = np.array([[*history, token] for token in range(60)], np.int32)
    assert model.log_gains(sequences.ravel(), np.full(60, 8)) == approx(0, abs=1e-6)

    model.learn(np.tile(sequences[6], 3_000), np.full(3_000, 8), rate=0.3)
    next_token_probs = (
        unigram_probs * 10 ** model.log_gains(sequences.ravel(), np.full(60, 8))[7::8]
    )
    assert next_token_probs.sum() == approx(1, abs=1e-5)
    assert next_token_probs[6] > 5 * unigram_probs[6]


def test_context_distinguishes_tokens_in_same_slot():
    classes = WordClasses.of(np.full(60, 1 / 60), np.ones((60, 8), np.float32), width=4)
    model = MaxEnt.untrained(classes, hash_bits=10)
    model.learn(np.tile(np.int32([1, 40, 2, 50]), 3_000), np.full(6_000, 2), rate=0.3)
    seen_gain, unseen_gain = model.log_gains(np.int32([1, 40, 1, 50]), np.full(2, 2))[
        1::2
    ]
    assert seen_gain > unseen_gain + 0.5


def test_words_outside_shortlist_are_used_as_context_and_target(spark):
    texts = ["a b", "a d", "c b", "c d", *["a b", "c d"] * 3_000]
    config = TrainingConfig(shortlist=1, hash_bits=10, rounds=1, min_shards=1)
    scored_df = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") < 4, config
    )
    ab, ad, cb, cd = (
        row.score for row in scored_df.where("held_out").orderBy("doc_id").collect()
    )
    assert min(ab, cd) > max(ad, cb) + 0.1


def test_bigrams_distinguish_words_in_same_hash_bucket(spark):
    candidates = (f"word{i}" for i in count())
    first_word, second_word = islice(
        (w for w in candidates if crc32(w.encode()) % NUM_BUCKETS == 0), 2
    )
    rows = [(True, f"a {first_word}"), (True, f"a {second_word}")]
    rows += [(False, f"a {first_word}"), (False, f"b {second_word}")] * 72
    texts_df = spark.createDataFrame(rows, "held_out boolean, text string").coalesce(1)
    unigrams = Unigrams.of(texts_df.where("NOT held_out"), 3)
    scored = unigrams.score(unigrams.encode(texts_df)).orderBy("row").take(2)
    assert [0.5 * 10**row.pair_gain for row in scored] == approx([0.95, 0.05], abs=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), lit(True), SMALL).collect()
    assert row[2:] == (3, 0, 0, approx(0), approx(0, abs=1e-6), approx(1))
    assert score_documents(documents(spark, []), lit(False), SMALL).isEmpty()
