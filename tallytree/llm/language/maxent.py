"""Maximum-entropy language model over hashed n-gram and skip-gram features (Mikolov et al., 2011).

The softmax is hierarchical: it predicts a token's class, then its slot within that class. Each
frequent word in a class has its own slot. The remaining words share the last slot and are leaves
of a Huffman tree under it. Every factor uses the unigram probabilities as its prior, so zero
weights give the unigram model, and the token probabilities sum to one for any weights.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallytree.llm.arrays import lengths_to_offsets
from tallytree.llm.language.unigrams import NUM_BUCKETS

# Each feature hashes the words or word classes at the given distances before the current token.
FEATURES = (
    ("word", (1,)),
    ("word", (1, 2)),
    ("word", (2,)),
    ("class", (1, 2, 3)),
    ("class", (4, 5, 6)),
)
CONTEXT_LENGTH = max(max(distances) for _, distances in FEATURES)
# Class and slot factors have a weight table per feature. Huffman nodes use only the first feature.
NUM_TABLES = 2 * len(FEATURES) + 1
BATCH_TOKENS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Branches:
    """Huffman trees over the tokens of each slot. Node ids list tokens first, then internal nodes.

    `parents` holds each node's parent (-1 for a root), and `outcomes` its child index under that
    parent. `shares` has one row of child probabilities per internal node.
    """

    parents: np.ndarray
    outcomes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, probabilities: np.ndarray, slots: np.ndarray, width: int) -> "Branches":
        """Build a tree per slot by repeatedly merging the least probable nodes (Huffman, 1952)."""
        num_tokens, shares = len(slots), []
        parents = np.full(2 * num_tokens, -1, np.int32)
        outcomes = np.zeros(2 * num_tokens, np.uint16)
        for slot_tokens in (np.flatnonzero(slots == slot) for slot in np.unique(slots)):
            heap = sorted(
                zip(probabilities[slot_tokens].tolist(), slot_tokens.tolist())
            )
            while len(heap) > 1:
                num_children = (len(heap) - 2) % (width - 1) + 2
                masses, nodes = map(
                    list, zip(*(heapq.heappop(heap) for _ in range(num_children)))
                )
                parents[nodes], outcomes[nodes] = len(shares), range(num_children)
                heapq.heappush(heap, (sum(masses), num_tokens + len(shares)))
                shares.append(
                    np.divide(masses + [0] * (width - num_children), sum(masses))
                )
        return cls(parents, outcomes, np.array(shares, np.float32).reshape(-1, width))

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, parent node and outcome of each edge on the tokens' paths."""
        edges = []
        token_indices = np.arange(len(tokens))
        nodes = tokens
        while len(nodes):
            non_root = np.flatnonzero(self.parents.take(nodes) >= 0)
            token_indices = token_indices.take(non_root)
            nodes = nodes.take(non_root)
            parents = self.parents.take(nodes)
            edges.append((token_indices, parents, self.outcomes.take(nodes)))
            nodes = parents + len(self.parents) // 2
        return tuple(map(np.concatenate, zip(*edges)))


@dataclass(frozen=True)
class WordClasses:
    """The class and slot of each token id, and the unigram `mass` of every class and slot."""

    classes: np.ndarray
    slots: np.ndarray
    mass: np.ndarray
    branches: Branches

    @classmethod
    def of(
        cls, probabilities: np.ndarray, cooccurrences: np.ndarray, width: int
    ) -> "WordClasses":
        """Cluster tokens, given in descending frequency order, by their co-occurrence counts.

        Each class is seeded with one frequent token. For a fixed number of iterations, tokens are
        reassigned to the class that maximises the likelihood of their co-occurrences.
        """
        classes = np.minimum(np.arange(len(probabilities)), width)
        for _ in range(12):
            class_counts = [
                np.bincount(classes, counts, width + 1)[:width]
                for counts in cooccurrences.T
            ]
            smoothed = np.array(class_counts, np.float32) + 1
            classes = (cooccurrences @ np.log(smoothed / smoothed.sum(axis=0))).argmax(
                axis=1
            )
        by_class = classes.argsort(kind="stable")
        slots = np.empty_like(classes)
        class_starts = lengths_to_offsets(np.bincount(classes))
        slots[by_class] = np.arange(len(classes)) - class_starts[classes[by_class]]
        slots = np.minimum(slots, width - 1)
        mass = np.bincount(classes * width + slots, probabilities, width**2).reshape(
            width, width
        )
        branches = Branches.of(probabilities, classes * width + slots, width)
        return cls(classes.astype(np.uint16), slots.astype(np.uint16), mass, branches)

    def tokens(self, token_ids: np.ndarray) -> np.ndarray:
        """Map out-of-range ids, which are hashes, to the buckets at the end of the vocabulary."""
        overflow = token_ids - len(self.classes)
        return np.where(
            overflow < 0,
            token_ids,
            len(self.classes) - NUM_BUCKETS + (overflow & NUM_BUCKETS - 1),
        )


@dataclass(frozen=True)
class _SoftmaxFactor:
    """One factor of the softmax for a batch of tokens."""

    rows: np.ndarray
    prior: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """`weights` has a row per factor, feature and hash; `squares` is its AdaGrad accumulator."""

    word_classes: WordClasses
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, word_classes: WordClasses, hash_bits: int) -> "MaxEnt":
        """Create a model with zero weights, which is equivalent to the unigram model."""
        num_rows = NUM_TABLES << hash_bits
        weights = np.zeros((num_rows, len(word_classes.mass)), np.float32)
        return cls(word_classes, weights, np.full(num_rows, 4.0))

    def log_gains(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return log10 of the ratio of model probability to unigram probability for each token."""
        gains = np.zeros(len(token_ids))
        for indices, factor in self._choices(token_ids, lengths):
            multipliers = self._factors(factor)
            observed = multipliers[np.arange(len(multipliers)), factor.outcomes]
            gain = np.log10(observed / np.einsum("ij,ij->i", multipliers, factor.prior))
            np.add.at(gains, indices, gain.astype(np.float64))
        return gains

    def learn(self, token_ids: np.ndarray, lengths: np.ndarray, rate: float) -> None:
        """Run one pass of mini-batch AdaGrad over the texts, updating the weights in place."""
        # Viewing the weights as complex numbers updates two of them per scatter-add access.
        weight_pairs = self.weights.view(np.complex64)
        squares = self.squares.view(np.float64)
        for _, factor in self._choices(token_ids, lengths):
            gradients = self._factors(factor) * factor.prior
            gradients /= -np.einsum("ij->i", gradients)[:, None]
            gradients[np.arange(len(gradients)), factor.outcomes] += 1
            squared_norms = np.einsum("ij,ij->i", gradients, gradients).astype(
                np.float64
            )
            for rows in factor.rows:
                before = squares.take(rows)
                np.add.at(squares, rows, squared_norms)
                after = squares.take(rows)
                # The second term prevents overshooting when a batch updates one row many times.
                damping = np.sqrt(after) / rate + (after - before) * (len(FEATURES) / 2)
                updates = gradients / damping.astype(np.float32)[:, None]
                for column, update in zip(weight_pairs.T, updates.view(np.complex64).T):
                    np.add.at(column, rows, update)

    def _factors(self, factor: _SoftmaxFactor) -> np.ndarray:
        """Return the unnormalised multiplier that the features apply to each outcome's prior."""
        logits = self.weights.take(factor.rows[0], axis=0)
        for rows in factor.rows[1:]:
            logits += self.weights.take(rows, axis=0)
        return np.exp(logits.clip(-30, 30, out=logits), out=logits)

    def _choices(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _SoftmaxFactor]]:
        """Yield (token indices, factor) for the class, slot and Huffman factors of each batch."""
        word_classes = self.word_classes
        class_mass = word_classes.mass.sum(axis=1)
        slot_priors = (
            word_classes.mass / np.maximum(class_mass, 1e-300)[:, None]
        ).astype(np.float32)
        # Left-pad every text with a full context of zeros, a value reserved for padding.
        padding = np.repeat(CONTEXT_LENGTH * (1 + np.arange(len(lengths))), lengths)
        positions = np.arange(len(token_ids)) + padding
        padded = {
            kind: np.zeros(positions[-1] + 1, np.uint64) for kind in ("word", "class")
        }
        tokens = word_classes.tokens(token_ids)
        padded["word"][positions], padded["class"][positions] = (
            token_ids + 1,
            word_classes.classes[tokens] + 1,
        )
        for start in range(0, len(token_ids), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            hashes = np.zeros((len(FEATURES), len(positions[batch])), np.uint64)
            for feature_hash, (kind, distances) in zip(hashes, FEATURES):
                for distance in distances:
                    feature_hash += padded[kind][positions[batch] - distance]
                    feature_hash *= _HASH_MULTIPLIER
            batch_tokens = tokens[batch]
            indices = np.arange(*batch.indices(len(token_ids)))
            classes = word_classes.classes.take(batch_tokens)
            slots = word_classes.slots.take(batch_tokens)
            prior = np.broadcast_to(
                class_mass.astype(np.float32), (len(classes), len(class_mass))
            )
            yield indices, _SoftmaxFactor(self._rows(hashes, 0), prior, classes)
            rows = self._rows((hashes + classes) * _HASH_MULTIPLIER, 1)
            yield indices, _SoftmaxFactor(
                rows, slot_priors.take(classes, axis=0), slots
            )
            token_indices, parents, outcomes = word_classes.branches.paths(batch_tokens)
            rows = self._rows(
                (hashes[:1].take(token_indices, 1) + parents.view(np.uint32))
                * _HASH_MULTIPLIER,
                2,
            )
            yield start + token_indices, _SoftmaxFactor(
                rows, word_classes.branches.shares.take(parents, 0), outcomes
            )

    def _rows(self, hashes: np.ndarray, factor_index: int) -> np.ndarray:
        """Map hashes to per-feature rows, so rare trigrams cannot collide with dense features."""
        table_size = len(self.weights) // NUM_TABLES
        table_offsets = (
            factor_index * len(FEATURES) + np.arange(len(hashes))
        ) * table_size
        return (hashes >> np.uint64(65 - table_size.bit_length())).view(
            np.int64
        ) + table_offsets[:, None]
