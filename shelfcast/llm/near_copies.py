"""Near-duplicate detection within a labelled sample using MinHash (Broder, 1997).

Even a few undetected duplicates make their words look predictive. Matching is therefore much looser than in
`simhash`, which decides what is deleted and misses many duplicates that differ in 1% of their words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from shelfcast.llm.arrays import apply_in_chunks, list_array, splitmix64, group_totals
from shelfcast.llm.mentions import CaseFoldedWords

SHINGLE_WORDS = 3

# Texts that match on a whole LSH band are candidates, and are linked if at least this fraction of all hashes match.
N_BANDS, N_HASHES = 32, 128
MIN_JACCARD_SIMILARITY = 0.5


class CopyGroups(NamedTuple):
    """The near-duplicate group id and group size of each text in a sample, sorted by `draws`."""

    draws: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray

    def of(self, draws: pa.Array) -> "CopyGroups":
        """Look up the entries for the given draws."""
        indices = np.searchsorted(self.draws, draws.to_numpy())
        return CopyGroups(*(column[indices] for column in self))


def _minhash_signatures(texts: pa.Array) -> pa.ListArray:
    """Compute the MinHash signature of each full text. Every word starts a shingle, so trailing shingles are shorter."""
    words = CaseFoldedWords(texts)
    hashes = np.array(
        [
            xxh64_intdigest(word.encode())
            for word in words.vocabulary.strings().to_pylist()
        ],
        np.uint64,
    )
    hashes, runs = hashes[words.numbers], words.runs
    shingles = splitmix64(hashes)
    n_remaining = runs.firsts[runs.text + 1] - np.arange(len(runs))
    for offset in range(1, SHINGLE_WORDS):
        starts = np.flatnonzero(n_remaining > offset)
        shingles[starts] = splitmix64(shingles[starts] ^ hashes[starts + offset])

    signatures = np.zeros((len(texts), N_HASHES), np.int32)
    has_words = runs.counts > 0
    for i, multiplier in enumerate(splitmix64(np.arange(N_HASHES)) | np.uint64(1)):
        signatures[has_words, i] = (
            np.minimum.reduceat(shingles * multiplier, runs.firsts[:-1][has_words])
            >> 33
        )
    return list_array(signatures.ravel(), np.full(len(texts), N_HASHES))


def _lsh_edges(signatures: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    """For each band, yield edges from each text to the first in its (label, band) bucket, if they are similar enough."""
    for band in np.split(signatures, N_BANDS, axis=1):
        _, first_indices, bucket_ids = np.unique(
            np.column_stack([labels, band]),
            return_index=True,
            return_inverse=True,
            axis=0,
        )
        representatives = first_indices[bucket_ids.ravel()]
        candidates = np.flatnonzero(representatives != np.arange(len(representatives)))
        similar = candidates[
            (signatures[candidates] == signatures[representatives[candidates]]).mean(
                axis=1
            )
            >= MIN_JACCARD_SIMILARITY
        ]
        yield np.stack([similar, representatives[similar]])


def group_near_duplicates(sample_df: DataFrame) -> CopyGroups:
    """Group the texts of a labelled sample into connected components of near duplicates with the same label.

    Near duplicates share roughly half or more of their shingles, ignoring case and punctuation.
    Each text is reduced to a 512-byte signature before it is collected to the driver.
    """

    @arrow_udf("array<int>")
    def minhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(_minhash_signatures, texts)

    table = (
        sample_df.select("draw", "label", minhash("text").alias("signature"))
        .toArrow()
        .sort_by("draw")
    )
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, N_HASHES)
    )
    edges = np.hstack(list(_lsh_edges(signatures, table["label"].to_numpy())))
    group_ids = np.arange(len(table))
    while np.diff(endpoint_groups := group_ids[edges], axis=0).any():
        np.minimum.at(
            group_ids, endpoint_groups.max(axis=0), endpoint_groups.min(axis=0)
        )
        while (group_ids != group_ids[group_ids]).any():
            group_ids = group_ids[group_ids]
    return CopyGroups(
        table["draw"].to_numpy(),
        group_ids,
        group_totals(group_ids, len(table))[group_ids],
    )
