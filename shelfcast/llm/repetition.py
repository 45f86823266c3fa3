"""Repetition quality filters based on the fraction of a text covered by duplicate word n-grams and lines.

The default thresholds are from Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    apply_in_chunks,
    splitmix64,
    lengths_to_offsets,
    struct_array,
    group_totals,
)
from shelfcast.llm.words import LINE_FEED, Chunk, Runs, classify_characters

SYMBOLS = "#*$%&|<>"

# For each n, the maximum fraction of a text's word characters covered by n-grams that occurred earlier in it.
MAX_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

ROLLING_HASH_BASE = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text.

    A text fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in n-grams of length `window` that occur at least twice. It fails the coverage rules if
    the fraction of its word characters in duplicate lines or n-grams exceeds the corresponding threshold.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_NGRAM_FRACTIONS.copy
    )

    def __post_init__(self):
        if min([self.window, *self.max_ngram_shares]) < 1:
            raise ValueError("An n-gram has at least one word")


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and only the occurrences after the first."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, ~is_first


def _repeated_ngrams(
    words: Runs, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start indices of n-grams repeated within a text: all occurrences, then all but the first.

    An n-gram can repeat only if its (n - 1)-word prefix does, so other rolling hashes are pruned at each step.
    """
    word_hashes = splitmix64(words.distinct()[0] + (words.text << 32))
    n_remaining = words.firsts[words.text + 1] - np.arange(len(words))
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = n_remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        is_repeated, is_duplicate = _duplicate_masks(hashes)
        yield n, starts[is_repeated], starts[is_duplicate]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _disjoint_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each `n`-word window, clipped to the next window's start to avoid double counting."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _repeated_lines(words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = words.chunk.runs(lambda units: units != LINE_FEED)
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = _duplicate_masks(lines.distinct()[0] + (lines.text << 32))[1] & (
        starts < ends
    )
    return starts[is_duplicate], ends[is_duplicate]


def _compute_repetition_metrics(
    rules: RepetitionRules, texts: pa.Array
) -> pa.StructArray:
    chunk = Chunk.of_code_points(texts)
    words = chunk.runs()
    char_offsets = lengths_to_offsets(words.lengths)
    word_chars = np.diff(char_offsets[words.firsts])

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = group_totals(
            words.text[starts], len(texts), char_offsets[ends] - char_offsets[starts]
        )
        return covered_chars / np.maximum(word_chars, 1)

    line_starts, line_ends = _repeated_lines(words)
    fractions = {"dup_line_share": compute_coverage(line_starts, line_ends)}
    passes_coverage = fractions["dup_line_share"] <= rules.max_line_share
    for n, repeated_starts, duplicate_starts in _repeated_ngrams(
        words, max([rules.window, *rules.max_ngram_shares])
    ):
        if n == rules.window:
            n_repeat_words = group_totals(
                words.text[repeated_starts],
                len(texts),
                _disjoint_ends(repeated_starts, n) - repeated_starts,
            )
        if n in rules.max_ngram_shares:
            fraction = fractions[f"dup_{n}gram_share"] = compute_coverage(
                duplicate_starts, _disjoint_ends(duplicate_starts, n)
            )
            passes_coverage &= fraction <= rules.max_ngram_shares[n]

    symbol_positions = np.flatnonzero(
        classify_characters(chunk.units, SYMBOLS.__contains__)
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": group_totals(chunk.text_at(symbol_positions), len(texts)),
        "n_dup_lines": group_totals(words.text[line_starts], len(texts)),
        "n_repeat_words": n_repeat_words,
    }
    return struct_array(
        {
            **counts,
            "base_failed": base_failed,
            "kept": passes_coverage & ~base_failed,
            **fractions,
        }
    )


def repetition_metrics(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of per-document counts, the `base_failed` and `kept` flags, and coverage fractions.

    Words are split on ASCII whitespace and compared exactly, and characters are counted as code points.
    A null or empty text has zero counts and fractions, and fails the minimum word count.
    """
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    fraction_fields = [
        "dup_line_share double",
        *[f"dup_{n}gram_share double" for n in sorted(rules.max_ngram_shares)],
    ]

    @arrow_udf(
        f"{count_fields}, base_failed boolean, kept boolean, {', '.join(fraction_fields)}"
    )
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_compute_repetition_metrics, rules), texts)

    return measure_repetition(text)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep the rows whose `text` passes the rules, with all their columns. Duplicate rows get the same result."""
    return docs.filter(repetition_metrics("text", rules).kept)
