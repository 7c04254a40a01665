"""Encodes text as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from array import array
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    iter_text_slices,
)

MAX_CACHED_WORDS = 2_000_000
# Latin-1 letters, whose normalization never depends on the surrounding letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,]?)")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set `by_word` only if the tokenizer discards whitespace and never merges tokens across it. Each
    worker then encodes a word once and caches the result, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Only the driver needs the file."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                "Name the tokenizer's folder, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, file_name).read_text(encoding="utf-8"), end_id, by_word)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits in it, otherwise uint32."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def token_ids(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Encode non-null text as token ids followed by `end_id`, packed as `vocabulary.id_type()`."""
    # Each worker deserializes a broadcast once, so the encoder and cache are reused across tasks.
    encoder = spark.sparkContext.broadcast(_TextEncoder(vocabulary))

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices(
            texts, 8 << 20 if encoder.value.vocabulary.by_word else 1 << 20
        )
        return pa.concat_arrays(
            [encoder.value.encode(texts[batch]) for batch in batches]
        )

    return encode(text)


class _TextEncoder:
    """Encodes texts, caching the token ids of up to `MAX_CACHED_WORDS` words without eviction."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None
        self._speller: _WordEncoder | None = None
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, vocabulary.id_type())
        self._lengths = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        self._tokenizer = self._tokenizer or self.vocabulary.tokenizer()
        ids, counts = (
            self._by_word(texts) if self.vocabulary.by_word else self._whole(texts)
        )
        return to_binary_array(
            np.insert(ids, np.cumsum(counts), self.vocabulary.end_id), counts + 1
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._ids.dtype
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        cache_indices = lookup_indices(words.distinct, self._words)
        is_cache_miss = cache_indices < 0
        new_words = words.distinct.filter(is_cache_miss).cast(pa.string())
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        self._speller = self._speller or _WordEncoder(self._tokenizer)
        new_ids, new_lengths = array("I"), array("I")
        for word_token_ids in map(
            self._speller.ids, new_words.to_numpy(zero_copy_only=False)
        ):
            new_ids.fromlist(word_token_ids)
            new_lengths.append(len(word_token_ids))
        ids = np.append(self._ids, np.array(new_ids, self._ids.dtype))
        lengths = np.append(self._lengths, np.array(new_lengths, np.int32))
        if len(lengths) <= MAX_CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._lengths = ids, lengths
        starts, lengths = (
            lengths_to_offsets(lengths)[cache_indices],
            lengths[cache_indices],
        )
        chunks = np.array_split(words.codes, len(words.codes) // 8192 + 1)
        id_chunks = [
            ids.take(concat_ranges(starts.take(codes), lengths.take(codes)))
            for codes in chunks
        ]
        return np.concatenate(id_chunks), words.sums(lengths)


class _WordEncoder:
    """Encodes individual words.

    Normalization and pre-tokenization dominate tokenizer runtime, so Latin-1 words take a fast
    path: they are normalized with a per-character lookup table and passed directly to the model.
    It is enabled only if probes containing all those letters match the full tokenizer's output.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._marks = {suffix: self._in_full(suffix) for suffix in ("", ".", ",")}
        probes = [_LETTERS + suffix for suffix in self._marks]
        self._is_exact = all(
            self._spelled(word) == self._in_full(word) for word in probes
        )

    def ids(self, word: str) -> list[int]:
        return self._is_exact and self._spelled(word) or self._in_full(word)

    def _spelled(self, word: str) -> list[int] | None:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return None
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return [token.id for token in tokens] + self._marks[match[2]]

    def _in_full(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)
