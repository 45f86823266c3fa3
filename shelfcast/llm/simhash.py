"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints with a small Hamming distance."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    md5,
    struct,
    to_json,
    unhex,
)
from xxhash import xxh64_intdigest

from shelfcast.llm.arrays import (
    CHUNK_BYTES,
    apply_in_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.covering import MAX_ANCHOR_ROWS, find_near_duplicate_edges
from shelfcast.llm.words import SPACE, Chunk, is_not_blank
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashParams:
    """Near-duplicate detection settings. `n_blocks` and `max_anchor_rows` affect only performance, not results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    n_blocks: int | None = None
    max_anchor_rows: int = MAX_ANCHOR_ROWS


def _shingle_hashes(
    texts: pa.Array, params: SimHashParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count per text."""
    chunk = Chunk.of_bytes(pc.ascii_lower(texts))
    words = chunk.runs()
    # Normalize to one space after every word, so each shingle is a contiguous slice.
    normalized = np.insert(
        chunk.units[is_not_blank(chunk.units)], np.cumsum(words.lengths), SPACE
    ).tobytes()
    word_starts = lengths_to_offsets(words.lengths + 1)

    width = np.minimum(words.counts, params.shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    first_words = concat_ranges(words.firsts[:-1], n_shingles)
    spans = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    return (
        np.array(
            [
                xxh64_intdigest(normalized[start:end], params.seed)
                for start, end in spans
            ],
            np.uint64,
        ),
        n_shingles,
    )


def _compute_fingerprints(params: SimHashParams, texts: pa.Array) -> pa.Array:
    hashes, n_shingles = _shingle_hashes(texts, params)
    has_words = n_shingles > 0
    hash_starts = lengths_to_offsets(n_shingles)[:-1][has_words]
    n_hashes = n_shingles[has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), hash_starts)
        fingerprints[has_words] |= (2 * bit_counts > n_hashes).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(text: Column | str, params: SimHashParams = SimHashParams()) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Words are split
    on ASCII whitespace, only ASCII letters are lowercased, and repeated shingles count each time.
    A text shorter than a shingle is treated as one shingle. A null text or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            partial(_compute_fingerprints, params), texts, CHUNK_BYTES // 4
        )

    return simhash(text)


def _assign_groups(fingerprints_df: DataFrame, params: SimHashParams) -> DataFrame:
    """Add `group`, the minimum fingerprint in the row's connected component.

    Fingerprints are deduplicated before the near-duplicate search.
    """
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = find_near_duplicate_edges(
        distinct_df, params.max_distance, params.n_blocks, params.max_anchor_rows
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = join_lookup(fingerprints_df, roots_df, "fingerprint", "left")
    return joined_df.select(
        *fingerprints_df.columns, coalesce("root", "fingerprint").alias("group")
    )


def duplicate_groups(
    docs_df: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for every row.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the smallest `doc_id`
    in the connected component, and is null only if all its ids are null. Duplicate rows are preserved, and
    columns other than `doc_id` and `text` are ignored.
    """
    members_df = _assign_groups(
        docs_df.select("doc_id", fingerprint("text", params).alias("fingerprint")),
        params,
    )
    groups_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return join_lookup(members_df, groups_df, "group").drop("group")


def drop_near_duplicates(
    docs_df: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, keeping the smallest `doc_id` and all columns.

    Null ids sort last, a digest of the whole row breaks ties between rows with the same id, and identical rows
    count as one.
    """
    digest = unhex(md5(to_json("row")))
    hashed_df = docs_df.select(struct("*").alias("row")).withColumn("digest", digest)
    members_df = _assign_groups(
        hashed_df.select(
            "row.doc_id", "digest", fingerprint("row.text", params).alias("fingerprint")
        ),
        params,
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    canonical_df = members_df.groupBy("group").agg(
        F.min(sort_key).digest.alias("digest")
    )
    return (
        hashed_df.dropDuplicates(["digest"])
        .join(canonical_df.hint("merge"), "digest", "left_semi")
        .select("row.*")
    )
