"""Tests for the pivot-permutation index against a brute-force similarity search."""

import numpy as np
import pyarrow as pa
import pytest

from tallytree.llm.embeddings import PivotIndex, cluster_embeddings
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tests.support import INFINITY, NAN, collect_as_dict

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors_at_cosine(rng, vectors, cosine):
    """Generate unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_groups(spark, vectors, labels, index=PivotIndex()):
    table = pa.table(
        {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
    )
    clusters_df = cluster_embeddings(spark.createDataFrame(table), 0.93, index)
    return clusters_df.toPandas().sort_values("vec_id")


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(12)
    base = random_unit_vectors(rng, 1_500)
    above = vectors_at_cosine(rng, base[:1000], 0.9301)
    below = vectors_at_cosine(rng, base[1000:], 0.9299)
    vectors = np.vstack([base, above, below])
    labels = np.arange(3_000) % 2
    expected = np.bincount(
        brute_force.cosine_links(vectors, labels, 0.93).ravel(), minlength=3_000
    )
    actual = collect_groups(spark, vectors.astype(np.float32), labels).n_links
    assert expected.sum() == 2_000 and (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


@pytest.mark.parametrize("pivots", [256, 2_048, 16_384])
def test_recall_stays_high_as_pivot_count_grows(pivots):
    rng = np.random.default_rng(13)
    index = PivotIndex()
    base = random_unit_vectors(rng, 1_000)
    pairs = zip(
        *(
            index.permutations(v, pivots)
            for v in (base, vectors_at_cosine(rng, base, 0.93))
        )
    )
    is_candidate = [
        bool({*a[: index.listed_by]} & {*b[: index.listed_by]})
        and len({*a} & {*b}) >= index.min_shared
        for a, b in pairs
    ]
    assert np.mean(is_candidate) >= 0.98


def test_duplicate_and_large_cluster_edges_are_counted_once_across_tiles(
    spark, no_broadcasts
):
    rng = np.random.default_rng(14)
    centre = random_unit_vectors(rng, 1)
    near_duplicates = vectors_at_cosine(rng, centre.repeat(150, axis=0), 0.995)
    duplicates = centre.repeat(50, axis=0)
    vectors = rng.permutation(
        np.vstack([near_duplicates, duplicates, random_unit_vectors(rng, 99)])
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    edges = brute_force.cosine_links(vectors, labels, 0.93)
    actual = collect_groups(spark, vectors, labels, PivotIndex(tile_rows=40))
    assert list(actual.n_links) == list(
        np.bincount(edges.ravel(), minlength=len(vectors))
    )
    assert list(actual.component_id) == list(
        brute_force.connected_components(range(len(vectors)), edges).values()
    )
    assert list(actual.kept) == list(actual.vec_id == actual.component_id)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, -INFINITY],
    ] * 2
    unmatched = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched += [(1, [1.0, 1.0], None), (2, [1.0, 1.0], None), (3, [1.0, 1.0, 0.0], 1)]
    matched = [(5, [1e300, 1e300], 1), (4, [1e-300, 1e-300], 1), (None, [1.0, 1.1], 1)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*unmatched, *matched, matched[0]], SCHEMA)
    )
    clusters_df = cluster_embeddings(vectors_df)
    assert clusters_df.count() == vectors_df.count()
    assert collect_as_dict(
        clusters_df.distinct(), "vec_id", ["n_links", "component_id", "kept"]
    ) == {
        **{row[0]: (0, row[0], True) for row in unmatched},
        **{4: (3, 4, True), 5: (3, 4, False), None: (3, 4, False)},
    }


def test_handles_empty_input(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()
