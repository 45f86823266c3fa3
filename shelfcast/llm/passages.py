"""Split texts into passages and extract a feature vector for each, without a trained vocabulary."""

import unicodedata

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from shelfcast.llm.words import Chunk, classify_characters

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "stop",
    "punctuation",
    "symbol",
    "blank",
    "line",
    "other",
)
WORD_STATISTICS = (
    "log_words",
    "word_length",
    "short",
    "long",
    "distinct",
    "echoed",
    "capitalised",
    "unlettered",
)
WORD_BUCKETS = 32
N_FEATURES = len(CHARACTER_CLASSES) + len(WORD_STATISTICS) + WORD_BUCKETS


def _classify_character(character: str) -> int:
    class_by_category = {
        "L": "lower",
        "M": "lower",
        "N": "digit",
        "P": "punctuation",
        "S": "symbol",
    }
    if character.isspace():
        name = "line" if character == "\n" else "blank"
    elif character in ".,":
        name = "stop"
    else:
        name = (
            "upper"
            if character.isupper()
            else class_by_category.get(unicodedata.category(character)[0], "other")
        )
    return CHARACTER_CLASSES.index(name)


def _hash_buckets(vocabulary: Chunk) -> np.ndarray:
    """Return each word's hash bucket, which depends only on the word's characters."""
    char_hashes = splitmix64(
        vocabulary.units + (concat_ranges(0, np.diff(vocabulary.offsets)) << 32)
    )
    return (
        np.add.reduceat(char_hashes, vocabulary.offsets[:-1]) % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)


def _passage_proportions(
    passage_ids: np.ndarray, class_ids: np.ndarray, n_passages: int, n_classes: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_classes + class_ids, minlength=n_passages * n_classes
    ).reshape(n_passages, n_classes)
    return counts / counts.sum(axis=1, keepdims=True).clip(1)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Texts must be non-null. Each is split evenly into passages of at most `passage_words` words. A text with
    no words still produces one passage.
    """
    chunk = Chunk.of_code_points(texts)
    words = chunk.runs()
    n_passages = (-(-words.counts // passage_words)).clip(1)
    first_passage_ids = lengths_to_offsets(n_passages)[:-1]
    n_total = n_passages.sum()
    passage_ids = (
        first_passage_ids[words.text]
        + concat_ranges(0, words.counts)
        * n_passages[words.text]
        // words.counts[words.text]
    )

    is_passage_start = np.diff(passage_ids, prepend=-1) > 0
    boundaries = np.full(n_total + 1, len(chunk.units))
    boundaries[passage_ids[is_passage_start]] = words.starts[is_passage_start]
    boundaries[first_passage_ids] = chunk.offsets[:-1]
    char_classes = classify_characters(chunk.units, _classify_character, np.uint8)
    char_proportions = _passage_proportions(
        np.repeat(np.arange(n_total), np.diff(boundaries)),
        char_classes,
        n_total,
        len(CHARACTER_CLASSES),
    )

    word_ids, vocabulary = words.distinct()
    first_char_classes = char_classes[words.starts]
    word_features = (
        np.log(words.lengths) / 2,
        words.lengths <= 3,
        words.lengths >= 15,
        np.diff(np.sort(passage_ids << 32 | word_ids), prepend=-1) != 0,
        (np.diff(word_ids, prepend=-1) == 0) & ~is_passage_start,
        first_char_classes == CHARACTER_CLASSES.index("upper"),
        first_char_classes > CHARACTER_CLASSES.index("upper"),
    )
    n_words = np.bincount(passage_ids, minlength=n_total)
    means = [
        np.bincount(passage_ids, values, n_total) / n_words.clip(1)
        for values in word_features
    ]
    log_words = np.log1p(n_words) / np.log1p(passage_words)
    bucket_proportions = _passage_proportions(
        passage_ids, _hash_buckets(vocabulary)[word_ids], n_total, WORD_BUCKETS
    )
    return (
        np.column_stack(
            [char_proportions, log_words, *means, bucket_proportions]
        ).astype(np.float32),
        n_passages,
    )
