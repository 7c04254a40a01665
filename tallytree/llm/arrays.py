"""Helpers for the ragged arrays that tasks work on: texts, their words, and runs of values."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of values; 0 for an empty run."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of values, each as the bytes that hold it."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which spreads every input bit over all 64 output bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes, to bound working memory."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    yield from (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))
    # Workers outlive their tasks, and Arrow would keep the pages of its largest batch.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in all texts, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = segment_sums(is_word, pc.list_value_length(parts).to_numpy())
    return (words if is_word.all() else words.filter(is_word)), counts


@dataclass(frozen=True)
class Words:
    """The words of some texts as codes, so that work on a word is done once and then gathered."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, per_distinct: np.ndarray) -> np.ndarray:
        """Add up a value, given for each distinct word, over the words of each text."""
        return segment_sums(per_distinct[self.codes], self.counts)


def lookup_indices(distinct: pa.Array, table: pa.Array) -> np.ndarray:
    """Where each of some distinct values stands in a table without repeats; -1 if nowhere.

    The shorter of the two is the one that gets hashed.
    """
    if len(table) <= len(distinct):
        return pc.index_in(distinct, table).fill_null(-1).to_numpy().astype(np.int64)
    found = pc.index_in(table, distinct).fill_null(-1).to_numpy()
    positions = np.full(len(distinct), -1)
    positions[found[found >= 0]] = np.flatnonzero(found >= 0)
    return positions
