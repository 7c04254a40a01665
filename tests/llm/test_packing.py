"""Tests for mixture packing, using a sequential round-robin reference and exact round trips."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytree.errors import ConfigurationError
from tallytree.llm.packing import (
    FRACTION_BITS,
    Mixture,
    RoundRobin,
    assemble_sequences,
    pack_mixture,
)
from tallytree.llm.tokens import Vocabulary
from tests.llm import brute_force
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 12 o'clock!",
    "é ́x\xa0y ΟΔΟΣ İ\x1cz\x00 😀",
    "a<|endoftext|>b",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(15)
    sources = rng.choices(["big", "mid", "small"], [6, 3, 1], k=300)
    rows = [
        (doc_id, random_text(rng, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 80), st.floats(0.05, 20)), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_closed_form_matches_sequential_round_robin(queues, window):
    token_counts, weights = map(list, zip(*queues))
    schedule = RoundRobin.of(token_counts, weights, window)
    quanta = [Fraction(quantum, 1 << FRACTION_BITS) for quantum in schedule.quanta]
    stream = np.array(brute_force.deficit_round_robin(token_counts, quanta))
    for queue, count in enumerate(token_counts):
        pieces = list(schedule.pieces(queue, count // 2, count - count // 2))
        positions = [
            position + offset
            for _, length, position in pieces
            for offset in range(length)
        ]
        assert positions == np.flatnonzero(stream == queue)[count // 2 :].tolist()
        assert all(
            position % window + length <= window for _, length, position in pieces
        )


@pytest.mark.parametrize(
    ("file_name", "end_id", "by_word"),
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_documents_round_trip_through_packed_sequences(
    spark, file_name, end_id, by_word
):
    vocabulary = Vocabulary.load(file_name, end_id, by_word)
    texts = [*EDGE_CASE_TEXTS, random_text(Random(16), 20_000)]
    rows = [
        (doc_id or None, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    pieces_df = pack_mixture(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), vocabulary, 64
    )
    sequences = (
        assemble_sequences(pieces_df, 64, pad_id=-1)
        .toPandas()
        .sort_values("sequence_id")
    )
    stream = np.concatenate(sequences.ids.tolist())
    tokenizer = vocabulary.tokenizer()
    assert (sequences.n_tokens[:-1] == 64).all()
    assert (stream[sequences.n_tokens.sum() :] == -1).all()

    restored = {}
    for piece in pieces_df.orderBy("start").collect():
        token_ids = restored.setdefault(piece.doc_id, [])
        position = piece.sequence_id * 64 + piece.offset
        assert piece.start == len(token_ids)
        token_ids += stream[position : position + piece.length].tolist()
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text, _ in rows
    }


def count_source_tokens_per_sequence(pieces_df):
    return pieces_df.toPandas().pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )


def test_each_sequence_matches_corpus_mixture(docs, vocabulary):
    token_counts = count_source_tokens_per_sequence(pack_mixture(docs, vocabulary, 128))
    targets = 128 * token_counts.sum() / token_counts.to_numpy().sum()
    assert (token_counts[:-1] - targets).abs().to_numpy().max() < 3
    assert (token_counts[:-1] - targets).cumsum().abs().to_numpy().max() < 3


def test_weights_apply_until_source_is_exhausted(docs, vocabulary):
    mixture = Mixture({"small": 3, "mid": 2, "absent": 9})
    token_counts = count_source_tokens_per_sequence(
        pack_mixture(docs, vocabulary, 120, mixture)
    )
    runs = brute_force.runs(
        map(tuple, token_counts[["small", "mid", "big"]].to_numpy().tolist())
    )
    assert [mix for mix, n_sequences in runs if n_sequences > 5] == [
        (60, 40, 20),
        (0, 80, 40),
        (0, 0, 120),
    ]


def test_result_is_independent_of_block_size_and_partitioning(
    docs, vocabulary, no_broadcasts
):
    input_df = docs.union(docs.where("doc_id < 9"))
    mixture = Mixture(max_queues=1)
    baseline_df = pack_mixture(input_df.coalesce(1), vocabulary, 128, mixture)
    repartitioned_df = pack_mixture(
        input_df.repartition(5), vocabulary, 128, mixture, block_tokens=100
    )
    assert_same_rows(baseline_df, repartitioned_df)
    assert baseline_df.where("start = 0").count() == 309


def test_many_sources_get_equal_share_of_each_sequence(spark, vocabulary):
    rng = Random(27)
    rows = [
        (doc_id, random_text(rng, 10 + doc_id % 7), f"site{doc_id % 80}")
        for doc_id in range(160)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    token_counts = count_source_tokens_per_sequence(
        pack_mixture(docs_df, vocabulary, 160, Mixture(exponent=0))
    )
    assert token_counts[:10].to_numpy().tolist() == [[2] * 80] * 10


@pytest.mark.parametrize("exponent", [1, 0.3])
def test_table_based_schedule_matches_closed_form(
    docs, vocabulary, no_broadcasts, exponent
):
    extra_df = docs.where("doc_id < 9").selectExpr(
        "doc_id", "text", "string(nullif(doc_id % 4, 0))"
    )
    closed_form_df, table_based_df = (
        pack_mixture(
            docs.union(extra_df).union(extra_df).coalesce(2), vocabulary, 32, mixture
        )
        for mixture in (
            Mixture(exponent=exponent),
            Mixture(exponent=exponent, max_queues=2),
        )
    )
    assert sorted(closed_form_df.collect(), key=str) == sorted(
        table_based_df.collect(), key=str
    )


def test_handles_empty_input_and_rejects_zero_weight(docs, vocabulary):
    assert pack_mixture(docs.limit(0), vocabulary).isEmpty()
    with pytest.raises(ConfigurationError):
        Mixture({"big": 0})
