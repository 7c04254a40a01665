"""Near-duplicate vector detection with a pivot-permutation index (Amato, Savino 2008; Tellez 2011).

Each vector is encoded as a permutation prefix: its nearest pivots, ordered by distance. It is
added to the posting lists of the first few pivots. Vectors in the same list become candidate pairs
if they share enough pivots, and candidates are verified by exact cosine similarity.

Pivots are seeded random directions rather than sampled rows, so recall depends only on the angle
between two vectors. Sampling from a large cluster of near-duplicates would fill its members'
permutations with indistinguishable pivots.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import to_list_array
from tallytree.llm.components import find_connected_components
from tallytree.llm.corpus import column
from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join


@dataclass(frozen=True)
class PivotIndex:
    """Pivot-permutation index settings and vector encoding.

    Each vector stores its `described_by` nearest pivots and is indexed under the first `listed_by`.
    A candidate pair shares a posting list and at least `min_shared` pivots. The pivot count grows
    with the square root of the largest label's size, up to `max_pivots`. With the defaults, recall
    exceeds 98% at cosine similarity 0.93. Posting lists are compared in tiles of about `tile_rows`
    vectors per side.
    """

    described_by: int = 16
    listed_by: int = 7
    min_shared: int = 4
    max_pivots: int = 16384
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.listed_by <= self.described_by <= min(self.max_pivots, 255):
            raise ConfigurationError(
                "Need 0 < listed_by <= described_by <= min(max_pivots, 255)"
            )

    def pivot_count(self, n_vectors: int) -> int:
        """Return a pivot count that balances encoding cost against posting list search cost."""
        return min(self.max_pivots, max(256, round(4 * math.sqrt(n_vectors))))

    def permutations(self, vectors: np.ndarray, n_pivots: int) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        pivots = _normalize_rows(
            np.random.default_rng(self.seed).standard_normal(
                (n_pivots, vectors.shape[1])
            )
        )
        prefixes = []
        for batch in np.array_split(
            _normalize_rows(vectors), math.ceil(len(vectors) * n_pivots / 2**21)
        ):
            distances = -(batch @ pivots.T)
            nearest = np.argpartition(distances, self.described_by - 1)[
                :, : self.described_by
            ]
            order = np.take_along_axis(distances, nearest, 1).argsort(axis=1)
            prefixes.append(np.take_along_axis(nearest, order, 1))
        return np.concatenate(prefixes)


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    index: PivotIndex = PivotIndex(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same label and dimension and their double-precision
    cosine similarity is at least `min_cosine`. `n_links` counts the other directly linked rows,
    including exact duplicates, and `component_id` is the minimum id in the connected component.
    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. A row with a null id is kept only if no connected row has an id.
    """
    vector = column(vector_column)
    label = column(label_column)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = struct(xxhash64(label, vector), xxhash64(vector, label))
    rows = vectors.select(
        column(id_column).alias("id"),
        when(is_valid, digest).alias("digest"),
        struct(label.alias("label"), size(vector).alias("dimensions")).alias("space"),
        vector.alias("vector"),
    )
    grouped = rows.dropna(subset=["digest"]).groupBy("digest", "space", "vector")
    deduped = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    deduped = store(deduped.withColumn("node", monotonically_increasing_id()))

    clusters = _assign_components(
        deduped, store(_find_neighbours(deduped, min_cosine, index))
    )
    component_id = coalesce("component_id", "id")
    return skew_join(
        rows.select("id", "digest"), clusters, ["digest"], ["id"], "left"
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _assign_components(deduped: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each `digest`."""
    roots = find_connected_components(neighbours.select("node", "reaches"))
    link_counts = neighbours.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = deduped.join(roots, "node", "left").join(link_counts, "node", "left")
    n_links = col("copies") - 1 + zeroifnull("linked")
    nodes = store(
        nodes.select(
            "digest", "id", nvl("root", "node").alias("root"), n_links.alias("n_links")
        )
    )
    component_ids = store(nodes.groupBy("root").agg(F.min("id").alias("component_id")))
    return store(
        skew_join(nodes, component_ids, ["root"], ["digest"]).drop("id", "root")
    )


def _find_neighbours(
    deduped: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return the linked row count (`linked`) and minimum reachable node (`reaches`) per node and tile."""
    max_space_size = (
        deduped.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    permutation = _nearest_pivots(
        col("vector"), index, index.pivot_count(max_space_size)
    )
    encoded = store(deduped.drop("digest", "id").withColumn("pivots", permutation))
    postings = encoded.withColumn(
        "pivot", explode(F.slice("pivots", 1, index.listed_by))
    )
    posting_counts = postings.groupBy("space", "pivot").count().filter("count > 1")
    n_slices = ceil(col("count") / index.tile_rows).alias("n")
    slice_counts = store(posting_counts.select("space", "pivot", n_slices))
    sliced = skew_join(postings, slice_counts, ["space", "pivot"], ["node"])
    sliced = sliced.withColumn("slice", pmod(xxhash64("node"), col("n")))
    tiled = sliced.withColumn("facing", explode(sequence(lit(0), col("n") - 1)))
    tile_keys = least("slice", "facing"), greatest("slice", "facing")
    tiles = tiled.groupBy("space", "pivot", *tile_keys)

    def search_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        row_counts = tile["copies"].to_numpy()
        src, dst = _find_tile_edges(tile, min_cosine, index)
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, np.append(src, dst), row_counts[np.append(dst, src)])
        roots = _find_local_roots(nodes, src, dst)
        return pa.table({"node": nodes, "linked": n_links, "reaches": roots}).filter(
            n_links > 0
        )

    return tiles.applyInArrow(search_tile, "node long, linked long, reaches long")


def _nearest_pivots(vector: Column, index: PivotIndex, n_pivots: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_pivots_udf(vectors: pa.Array) -> pa.Array:
        nearest = np.empty((len(vectors), index.described_by), np.int32)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            nearest[mask] = index.permutations(
                _to_matrix(vectors.filter(mask)), n_pivots
            )
        return to_list_array(nearest.ravel(), np.full(len(vectors), index.described_by))

    return nearest_pivots_udf(vector)


def _find_tile_edges(
    tile: pa.Table, min_cosine: float, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the edges assigned to this tile, so each edge is counted once."""
    pivots = _to_matrix(tile["pivots"])
    slices = tile["slice"].to_numpy()
    is_candidate = np.triu(_count_shared_pivots(pivots) >= index.min_shared, 1)
    if tile["slice"][0] != tile["facing"][0]:
        is_candidate &= slices[:, None] != slices
    # Deduplicate pairs that share several posting lists by assigning them to the lowest pivot id.
    indexed_pivots = pivots[:, : index.listed_by]
    sentinels = -1 - np.arange(len(tile))[:, None]
    lower_pivots = np.where(
        indexed_pivots < tile["pivot"][0].as_py(), indexed_pivots, sentinels
    )
    is_candidate &= _count_shared_pivots(lower_pivots) == 0

    rows, columns = (np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0))
    vectors = _normalize_rows(_to_matrix(tile["vector"]))
    is_similar = vectors[rows] @ vectors[columns].T >= min_cosine
    src, dst = np.nonzero(is_similar & is_candidate[np.ix_(rows, columns)])
    return rows[src], columns[dst]


def _count_shared_pivots(pivots: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows by summing each row's posting list bitmaps."""
    unique_pivots, local_ids = np.unique(pivots, return_inverse=True)
    inverted_index = np.zeros((len(unique_pivots), len(pivots)), np.uint8)
    inverted_index[local_ids, np.arange(len(pivots))[:, None]] = 1
    return sum(inverted_index[pivot_ids] for pivot_ids in local_ids.T)


def _find_local_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Reduce a tile's edges to one per node with union-find, preserving connected components."""
    sort_order = nodes.argsort()
    ranks = sort_order.argsort()
    parents = np.arange(len(nodes))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return nodes[sort_order][parents[ranks]]


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its maximum absolute value to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
