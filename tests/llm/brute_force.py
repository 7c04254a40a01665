"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby, zip_longest

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find(src), find(dst)])
        parents[high] = low
    return {node: find(node) for node in parents}


def xxh64(text: str, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed)


def bitwise_majority(features: Iterable[int], bits: int = 64) -> int:
    hashes = np.fromiter(features, np.uint64)
    return sum(
        1 << bit for bit in range(bits) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash(text: str | None) -> int:
    words = ascii_words(text)
    starts = range(max(len(words) - 2, 1)) if words else []
    return bitwise_majority(xxh64(" ".join(words[i : i + 3])) for i in starts)


def line_simhash(words: Sequence[str]) -> int:
    features = [
        (
            xxh64(next_word, xxh64(word))
            if next_word and len(word.encode()) <= 3
            else xxh64(word)
        )
        for word, next_word in zip_longest(words, words[1:])
    ]
    return bitwise_majority(features, 60)


def simhash_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return connected_components(
        ids, ((src, ids[i]) for src, indices in zip(ids, neighbours) for i in indices)
    )


def containment_scores(
    docs: dict, items: dict, threshold: Fraction = Fraction(4, 5)
) -> dict:
    """Return the shingle containment of each (document, item) pair that meets the threshold."""

    def make_shingles(words: list[str], width: int) -> set:
        return set(zip(*(words[offset:] for offset in range(width))))

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    queries = {
        item_id: tokenize(text) for item_id, text in items.items() if tokenize(text)
    }
    queries = {
        item_id: (min(len(w), 5), make_shingles(w, min(len(w), 5)))
        for item_id, w in queries.items()
    }
    scores = {}
    for doc_id, text in docs.items():
        words = tokenize(text)
        doc_shingles = {
            width: make_shingles(words, width)
            for width in {w for w, _ in queries.values()}
        }
        for item_id, (width, item_shingles) in queries.items():
            if (
                overlap := len(item_shingles & doc_shingles[width])
            ) and overlap >= threshold * len(item_shingles):
                scores[doc_id, item_id] = overlap / len(item_shingles)
    return scores


def repeated_spans(texts: list[bytes], window: int) -> list[list[tuple[int, int]]]:
    def sliding_windows(text: bytes) -> list[bytes]:
        return [text[i : i + window] for i in range(len(text) - window + 1)]

    counts = Counter(substring for text in texts for substring in sliding_windows(text))
    spans = []
    for text in texts:
        covered = np.zeros(len(text) + 2, bool)
        for i, substring in enumerate(sliding_windows(text), 1):
            covered[i : i + window] |= counts[substring] > 1
        boundaries = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
    return spans


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def deduplicated_lines(docs: dict[int, str]) -> dict[int, str]:
    """Deduplicate lines by comparing all pairs using only edit similarity."""

    def normalise(line: str) -> tuple:
        return tuple(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", line.lower()).split()
        )

    first_seen = {}
    for doc_id, text in sorted(docs.items()):
        for line_number, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise(line), (doc_id, line_number))
    first_seen.pop((), None)

    def is_similar(left: tuple, right: tuple) -> bool:
        return 5 * edit_distance(left, right) <= max(len(left), len(right))

    pairs = (
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a, b)
    )
    representatives = set(connected_components(first_seen.values(), pairs).values())
    return {
        doc_id: "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if (doc_id, line_number) in representatives or not normalise(line)
        )
        for doc_id, text in docs.items()
    }


def deficit_round_robin(token_counts: list[int], quanta: list[Fraction]) -> list[int]:
    """Return the queue index of each token in deficit round-robin order."""
    remaining = list(token_counts)
    deficits = [Fraction(0)] * len(token_counts)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            n_emitted = min(math.floor(deficits[queue]), remaining[queue])
            deficits[queue] -= n_emitted
            remaining[queue] -= n_emitted
            stream += [queue] * n_emitted
    return stream


def runs(values: Iterable) -> list[tuple]:
    return [(value, len(list(run))) for value, run in groupby(values)]


def unigram_scores(
    docs: list[tuple[str | None, bool]],
) -> list[tuple[int, int, int, float]]:
    """Return (n_tokens, n_known, train_tokens, log10 probability) for each (text, held_out)."""
    tokenized = [[*ascii_words(text), None] for text, _ in docs]
    counts = Counter(
        t
        for tokens, (_, held_out) in zip(tokenized, docs)
        if not held_out
        for t in tokens
    )
    train_tokens = counts.total()
    smoothed_total = train_tokens + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            train_tokens,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens in tokenized
    ]


def cosine_links(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return all row index pairs (i < j) with equal labels and cosine similarity >= min_cosine."""
    normalised = vectors.astype(np.float64)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    return np.argwhere(
        np.triu(
            (normalised @ normalised.T >= min_cosine) & (labels[:, None] == labels), 1
        )
    )
