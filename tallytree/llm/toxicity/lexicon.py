"""Lexicons for the toxicity features: short static word lists and one learned from labeled data."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, posexplode, when

from tallytree.llm.arrays import Words, iter_text_slices

# Common English abusive terms by category. The learned lexicon covers other languages and slang.
FIXED_LISTS = {
    "insult": """clown creep disgusting dumb fool idiot idiotic idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash ugly useless worthless""",
    "profanity": """arse ass asshole bastard bitch bullshit crap damn dick fuck fucked fucking piss
        prick shit shitty""",
    "threat": "choke die hate hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes
    vous votre tú usted ustedes vosotros"""
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»‘’“”…"
STEM_LENGTHS = range(3, 9)
# A learned term must occur in at least MIN_TEXTS toxic texts, with a toxic-to-clean density ratio
# of at least MIN_RATIO. The smoothing prior is the density of a term making up 1% of a single text.
MIN_TEXTS = 3
MIN_RATIO = 3.0
PRIOR_MASS = 0.01

_OBFUSCATION_PATTERN = "|".join(
    [r"[\d@$]\pL|\pL[\d@$!*._]+\pL", *(c * 3 for c in string.ascii_lowercase)]
)


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated words and a mask of obfuscated ones."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(
            r"(.)\1{2,}", r"\1", re.sub(r"[\W_]+", "", word.translate(LEETSPEAK_MAP))
        )
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, normalized.type)
    )
    return pc.utf8_trim(normalized, "$@"), is_obfuscated.to_numpy(zero_copy_only=False)


def extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and their prefixes (as `stem-`), plus each term's source word index."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words]
    word_indices = [np.arange(len(words))]
    for stem_length in STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > stem_length))
        terms.append(
            pc.utf8_replace_slice(
                words.take(word_indices[-1]), stem_length, 2**31 - 1, "-"
            )
        )
    return pa.concat_arrays(terms), np.concatenate(word_indices)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their toxic-to-clean density ratios."""

    terms: pa.Array
    ratios: np.ndarray

    def strongest(self, words: pa.Array) -> np.ndarray:
        """Return the maximum ratio among each word's terms, or 1 if none is in the lexicon."""
        terms, word_indices = extract_terms(words)
        term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ratios = np.ones(len(words))
        np.maximum.at(
            ratios,
            word_indices[term_indices >= 0],
            self.ratios[term_indices[term_indices >= 0]],
        )
        return ratios


def learn_lexicons(examples: DataFrame, n_folds: int, max_terms: int) -> list[Lexicon]:
    """Learn one out-of-fold lexicon per fold, followed by one lexicon from all examples.

    `examples` has the columns `text`, `toxic` and `fold`. The combined size of the lexicons is
    capped at `max_terms` times the number of lexicons.
    """
    text_counts = np.zeros((2, n_folds + 1))
    for toxic, fold, count in examples.groupBy("toxic", "fold").count().collect():
        text_counts[int(toxic), fold] = count
    n_clean, n_toxic = np.maximum(
        text_counts.sum(axis=1, keepdims=True) - text_counts, 1
    ).tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _aggregate_term_stats(batch[p], n_folds)
                for p in iter_text_slices(batch["text"])
            )

    stat_cols = [
        f"{stat}{fold}"
        for stat in ("clean", "toxic", "support")
        for fold in range(n_folds)
    ]
    partial_stats = examples.mapInArrow(
        count, "term string, " + ", ".join(f"{n} double" for n in stat_cols)
    )
    term_stats = partial_stats.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in stat_cols]
    )

    def density_ratio(held_out_fold: int) -> Column:
        clean, toxic, support = (
            sum(
                col(f"{stat}{fold}") for fold in range(n_folds) if fold != held_out_fold
            )
            for stat in ("clean", "toxic", "support")
        )
        expected = clean * n_toxic[held_out_fold] / n_clean[held_out_fold]
        ratio = when(
            support >= MIN_TEXTS, (toxic + PRIOR_MASS) / (expected + PRIOR_MASS)
        )
        return F.round(ratio, 6)

    fold_ratios = posexplode(array(*map(density_ratio, range(n_folds + 1)))).alias(
        "left_out", "ratio"
    )
    candidates = term_stats.select("term", fold_ratios).filter(
        col("ratio") >= MIN_RATIO
    )
    ranked = candidates.orderBy(desc("ratio"), "term", "left_out")
    top_terms = ranked.limit(max_terms * (n_folds + 1)).toArrow()
    fold_tables = [
        top_terms.filter(pc.field("left_out") == fold) for fold in range(n_folds + 1)
    ]
    return [
        Lexicon(table["term"].combine_chunks(), table["ratio"].to_numpy())
        for table in fold_tables
    ]


def _aggregate_term_stats(examples: pa.RecordBatch, n_folds: int) -> pa.RecordBatch:
    """Sum clean and toxic densities and count toxic texts (support) per term and fold."""
    words = Words.of(examples["text"])
    terms, word_indices = extract_terms(normalize_words(words.distinct)[0])
    terms = terms.dictionary_encode()
    term_codes = terms.indices.to_numpy()
    n_terms = len(terms.dictionary)
    toxic, fold = (
        examples[name].to_numpy(zero_copy_only=False) for name in ("toxic", "fold")
    )
    text_indices = words.owners
    # Add a constant to the word count so that very short texts do not get inflated densities.
    densities = (1 / (words.counts + 50))[text_indices]
    flat_indices = (toxic * n_folds + fold)[text_indices] * len(
        words.distinct
    ) + words.codes
    density_sums = np.bincount(
        flat_indices, densities, 2 * n_folds * len(words.distinct)
    )
    density_sums = density_sums.reshape(2, n_folds, len(words.distinct))
    columns = {
        f"{stat}{fold_id}": np.bincount(
            term_codes, density_sums[label, fold_id, word_indices], n_terms
        )
        for label, stat in enumerate(("clean", "toxic"))
        for fold_id in range(n_folds)
    }

    occurrences = pa.table(
        {"text": text_indices, "word": words.codes.astype(np.int64)}
    ).filter(toxic[text_indices])
    occurrences = occurrences.join(
        pa.table({"word": word_indices, "term": term_codes}), "word", use_threads=False
    )
    occurrences = occurrences.group_by(["text", "term"], use_threads=False).aggregate(
        []
    )
    for fold_id in range(n_folds):
        in_fold = fold[occurrences["text"].to_numpy()] == fold_id
        columns[f"support{fold_id}"] = np.bincount(
            occurrences["term"].to_numpy(), in_fold, n_terms
        )
    columns = {name: values.astype(np.float64) for name, values in columns.items()}
    return pa.record_batch({"term": terms.dictionary} | columns)
