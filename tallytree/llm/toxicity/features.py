"""Extracts dense text features for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytree.llm.arrays import Words, iter_text_slices
from tallytree.llm.toxicity.lexicon import (
    FIXED_LISTS,
    SECOND_PERSON,
    Lexicon,
    normalize_words,
)

# Learned terms are counted at each ratio threshold, and are abusive at or above ABUSIVE_RATIO.
RATIO_TIERS = (3, 10, 30, 100)
ABUSIVE_RATIO = 10
# Maximum distance from a pronoun for abuse to count as targeted, and passage length, both in words.
PROXIMITY_WORDS = 4
PASSAGE_WORDS = 100


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of `extract_text_features` values per text."""
    batches = [
        extract_text_features(texts[batch], lexicon)
        for batch in iter_text_slices(texts)
    ]
    return np.concatenate([np.column_stack(list(batch.values())) for batch in batches])


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return document-level features by name. Rates are per word, or 0 for text with no words."""
    words = Words.of(texts)
    terms, is_obfuscated = normalize_words(words.distinct)
    ratios = lexicon.strongest(terms)
    category_masks = {
        category: _is_in(terms, word_list)
        for category, word_list in FIXED_LISTS.items()
    }
    is_abusive = np.logical_or.reduce(
        [ratios >= ABUSIVE_RATIO, *category_masks.values()]
    )
    is_second_person = _is_in(terms, SECOND_PERSON)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_features = {
        **category_masks,
        **{f"learned_{tier}": ratios >= tier for tier in RATIO_TIERS},
        "learned_weight": np.log(ratios) ** 2,
        "abuse": is_abusive,
        "second_person": is_second_person,
        "capitals": _to_numpy_mask(pc.utf8_is_upper(words.distinct)) & (lengths > 1),
        "punctuation": lengths - pc.utf8_length(terms).to_numpy(),
        "exclamations": pc.count_substring(words.distinct, "!").to_numpy(),
        "questions": pc.count_substring(words.distinct, "?").to_numpy(),
        "obfuscation": is_obfuscated,
        "obfuscated_abuse": is_obfuscated & is_abusive,
    }
    denominators = np.maximum(words.counts, 1)
    features = {
        name: words.sums(values) / denominators
        for name, values in word_features.items()
    }
    features["words"] = words.counts.astype(np.float64)
    return features | _proximity_features(words, is_abusive, is_second_person)


def _proximity_features(
    words: Words, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute abusive terms' proximity to second-person pronouns and their peak count per passage."""
    row_indices = words.owners
    abuse_pos, pronoun_pos = (
        np.flatnonzero(mask[words.codes]) for mask in (is_abusive, is_second_person)
    )
    abuse_rows = row_indices[abuse_pos]
    # Offset each text's positions by a large gap so that matches never cross text boundaries.
    abuse_pos = abuse_pos + abuse_rows * 2.0**32
    pronoun_pos = np.concatenate(
        [[-np.inf], pronoun_pos + row_indices[pronoun_pos] * 2.0**32, [np.inf]]
    )
    next_pronoun = np.searchsorted(pronoun_pos, abuse_pos)
    distances = np.minimum(
        pronoun_pos[next_pronoun] - abuse_pos, abuse_pos - pronoun_pos[next_pronoun - 1]
    )
    proximity, peak_counts = np.zeros((2, len(words.counts)))
    np.maximum.at(
        proximity,
        abuse_rows,
        np.where(distances <= PASSAGE_WORDS, 1 / (1 + distances), 0),
    )
    np.maximum.at(
        peak_counts,
        abuse_rows,
        np.searchsorted(abuse_pos, abuse_pos + PASSAGE_WORDS)
        - np.arange(len(abuse_pos)),
    )
    targeted_counts = np.bincount(
        abuse_rows[distances <= PROXIMITY_WORDS], minlength=len(words.counts)
    )
    return {
        "addressed_abuse": targeted_counts / np.maximum(words.counts, 1),
        "second_person_proximity": proximity,
        "densest_passage": peak_counts,
    }


def _is_in(terms: pa.Array, word_list: str) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(terms, pa.array(word_list.split())))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
