"""Tests for suffix arrays and repeated span detection against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytree.llm import substrings
from tallytree.llm.substrings import ShardingConfig, find_repeated_spans
from tallytree.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm import brute_force
from tests.llm.made_up import documents, random_text

PERIODIC_BYTES = st.builds(bytes.__mul__, st.binary(max_size=4), st.integers(0, 60))
SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_BYTES | SMALL_ALPHABET_BYTES | st.binary(), max_size=3).map(
        b"".join
    )
)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def assert_matches_brute_force(spark, rows, window, sharding=ShardingConfig()):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, spans in zip(
        rows, texts, brute_force.repeated_spans(texts, window)
    ):
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        deduplicated = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        expected.append((doc_id, spans, deduplicated))
    result = find_repeated_spans(documents(spark, rows), window, sharding).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_finds_repeated_spans_at_production_window_size(spark):
    rng = Random(9)
    passage = random_text(rng, 200)
    phrase = random_text(rng, 70)
    long_text = random_text(rng, 12_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "é" * 50_000,
        "xyz" * 133 + "xy",
    ]
    texts += [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"<{passage[500:900]}>",
        passage[500:900],
    ]
    texts += [f"{phrase} and {phrase}", long_text, long_text[32_500:33_100]]
    texts += [passage[950:1150], passage[1150:1350]]
    duplicate_row = (99, random_text(rng, 90))
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), duplicate_row, duplicate_row, (None, passage[950:1350])],
        400,
    )


@pytest.mark.parametrize("window", [1, 13])
def test_splits_skewed_anchors_without_data_loss(spark, no_broadcasts, window):
    rng = Random(10)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(90)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (90, "c")],
        window,
        ShardingConfig(shard_bytes=2_000, anchor_segments=1),
    )


def test_common_passage_does_not_cause_shard_skew(spark, monkeypatch):
    rng = Random(11)
    original_search = substrings._search_shards
    segment_counts = []

    def search_spy(segments_df, *args):
        segment_counts.extend(
            row["count"] for row in segments_df.groupBy("anchor").count().collect()
        )
        return original_search(segments_df, *args)

    monkeypatch.setattr(substrings, "_search_shards", search_spy)
    passage = random_text(rng, 60)
    rows = [
        (doc_id, f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}")
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, 400, ShardingConfig(anchor_segments=20))
    assert max(segment_counts) <= 20


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()
