"""Tests for SimHash fingerprints and pigeonring search against a brute-force reference."""

from itertools import combinations
from random import Random

import pytest

from tallytree.errors import ConfigurationError
from tallytree.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    find_similar_fingerprints,
    cluster_by_simhash,
)
from tests.llm import brute_force
from tests.llm.made_up import documents, replace_random_words, random_text
from tests.support import collect_as_dict


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_clusters_match_brute_force(spark):
    rng = Random(2)
    base = random_text(rng, 900)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0btwo",
        "one two",
        "É é\xa0x",
        random_text(rng, 150_000),
    ]
    texts += [
        "a b c d",
        base,
        base.upper(),
        *(replace_random_words(rng, base) for _ in range(30)),
    ]
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in enumerate(texts)
    }
    components = brute_force.simhash_components(fingerprints)
    clusters_df = cluster_by_simhash(documents(spark, enumerate(texts)))
    assert collect_as_dict(
        clusters_df, "doc_id", ["fingerprint", "component_id", "kept"]
    ) == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    }
    assert (
        components[2] == 0
        and len(
            {fingerprints[doc_id] for doc_id in fingerprints if components[doc_id] == 9}
        )
        > 5
    )


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(2, 3),
        HammingSearchConfig(3, 9),
        HammingSearchConfig(0, 4),
    ],
    ids=str,
)
def test_finds_all_pairs_within_max_hamming_distance(spark, ring):
    rng = Random(3)
    bit_flips = [rng.sample(range(64), n % 4 + 1) for n in range(400)]
    bit_flips += combinations(range(64), 2)
    fingerprints = []
    for bits in bit_flips:
        value = rng.getrandbits(64)
        fingerprints += [
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in bits)),
        ]
    fingerprints_df = spark.createDataFrame(
        enumerate(fingerprints), "id long, fingerprint long"
    )
    assert set(find_similar_fingerprints(fingerprints_df, ring).collect()) == {
        (2 * n, 2 * n + 1)
        for n, bits in enumerate(bit_flips)
        if len(bits) <= ring.max_distance
    }


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (9, "a b c"),
        (None, "alone"),
        (7, None),
    ]
    docs_df = documents(spark, [*rows, (8, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_as_dict(deduplicated_df, "doc_id", "text") == {
        5: "a b c",
        None: "alone",
        7: None,
    }


def test_handles_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()


def test_segments_must_exceed_max_distance():
    with pytest.raises(ConfigurationError):
        HammingSearchConfig(max_distance=3, segments=3)
