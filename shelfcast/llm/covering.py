"""Hamming-distance similarity join on 64-bit fingerprints, comparing only those that share an anchor point.

Anchors are the codewords of a covering code, as in Afrati et al., "Anchor-Points Algorithms for Hamming and
Edit Distances Using MapReduce" (2014). Every word has a home anchor within the covering radius, so any word
within the threshold of it lies within radius plus threshold of that anchor, and is replicated to it.

A code over all 64 bits would need either many thousands of replicas or very large groups. The bits are therefore
split into blocks, each with its own code and a share of the threshold. Every matching pair is within the
threshold of at least one block.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import bounded_slices, concat_ranges
from shelfcast.operators.joins import broadcast_if_small, join_lookup

N_BITS = 64
COVERING_RADIUS = 1

# At distance 4, the replication factor is about 30 with three blocks and 188 with two, but two blocks give a thousand
# times as many anchors. Above this many fingerprints, the comparisons saved outweigh the extra replication.
MAX_FINGERPRINTS_FOR_THREE_BLOCKS = 50_000_000

MAX_ANCHOR_ROWS = 4096
REPLICAS_PER_ROW = 32
REPLICAS_PER_TASK = 2_000_000
ROWS_PER_GROUP = 100_000
GROUPS_PER_PARTITION = 16
PAIRS_PER_STEP = 1 << 20


class CoveringCode:
    """A Hamming code with covering radius 1, lengthened to `n_bits` by repeating its parity-check columns."""

    def __init__(self, n_bits: int):
        self.n_bits = n_bits
        self.n_checks = (n_bits + 1).bit_length() - 1
        self._columns = [bit % ((1 << self.n_checks) - 1) + 1 for bit in range(n_bits)]

    def syndrome(self, word: Column) -> Column:
        """Return a bitmask of the parity checks that `word` fails. Anchors have syndrome 0."""
        masks = [
            sum(
                1 << bit
                for bit, column in enumerate(self._columns)
                if column >> check & 1
            )
            for check in range(self.n_checks)
        ]
        return reduce(
            add,
            [
                bit_count(word.bitwiseAND(mask)) % 2 * (1 << check)
                for check, mask in enumerate(masks)
            ],
        )

    def flips_to_anchors(self, radius: int) -> list[list[int]]:
        """For each syndrome, list the XOR masks of up to `radius` bits that map a word to an anchor, nearest first."""
        flip_masks = [[] for _ in range(1 << self.n_checks)]
        for distance in range(radius + 1):
            for bits in combinations(range(self.n_bits), distance):
                flip_masks[reduce(xor, [self._columns[bit] for bit in bits], 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return flip_masks


def _blocks(
    max_distance: int, n_blocks: int
) -> Iterator[tuple[int, CoveringCode, int]]:
    """Yield each block's start bit, code and threshold. A pair within `max_distance` meets at least one threshold."""
    for block in range(min(n_blocks, max_distance + 1)):
        start_bit = block * N_BITS // n_blocks
        end_bit = (block + 1) * N_BITS // n_blocks
        yield start_bit, CoveringCode(end_bit - start_bit), (
            max_distance - block
        ) // n_blocks


def replicate_to_anchors(
    fingerprints: DataFrame, max_distance: int, n_blocks: int
) -> DataFrame:
    """Explode each `fingerprint` into one row per `anchor` in range. `is_home` flags one anchor per block."""
    blocks, flip_masks = [], []
    for block_id, (start_bit, code, threshold) in enumerate(
        _blocks(max_distance, n_blocks)
    ):
        word = shiftrightunsigned("fingerprint", start_bit).bitwiseAND(
            (1 << code.n_bits) - 1
        )
        prefixed_word = word + (block_id << N_BITS // 2)
        blocks.append(
            struct(
                prefixed_word.alias("word"),
                (code.syndrome(word) + len(flip_masks)).alias("case"),
            )
        )
        flip_masks += code.flips_to_anchors(COVERING_RADIUS + threshold)
    mask_lookup = from_json(lit(json.dumps(flip_masks)), "array<array<bigint>>")
    anchor = col("word").bitwiseXOR(col("flip"))
    return (
        fingerprints.select("fingerprint", inline(array(blocks)))
        .select(
            "fingerprint",
            "word",
            posexplode(get(mask_lookup, "case")).alias("place", "flip"),
        )
        .select(
            "fingerprint", anchor.alias("anchor"), (col("place") == 0).alias("is_home")
        )
    )


def _mean_replication_factor(max_distance: int, n_blocks: int) -> float:
    code_radii = [
        (code, COVERING_RADIUS + threshold)
        for _, code, threshold in _blocks(max_distance, n_blocks)
    ]
    return sum(
        np.mean(list(map(len, code.flips_to_anchors(radius))))
        for code, radius in code_radii
    )


def _assign_tiles(replicas: DataFrame, max_anchor_rows: int) -> DataFrame:
    """Add a `tile` column that splits skewed anchors into hash buckets, with one tile per pair of buckets."""
    # Every comparison involves a home row, so non-home rows add less to the estimated load, but never zero.
    load = greatest(
        sqrt(count("*")) * sqrt(count_if("is_home")), count("*") / REPLICAS_PER_ROW
    )
    bucket_counts = replicas.groupBy("anchor").agg(
        ceil(load / max_anchor_rows).alias("n_parts")
    )
    n_buckets = coalesce("n_parts", lit(1))
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    other = col("other")
    return (
        join_lookup(
            replicas,
            broadcast_if_small(bucket_counts.filter("n_parts > 1")),
            "anchor",
            "left",
        )
        .withColumn("other", explode(sequence(lit(0), n_buckets - 1)))
        .select(
            *replicas.columns,
            (least(bucket, other) * n_buckets + greatest(bucket, other)).alias("tile"),
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (left, right) pair. `roots` is fully path-compressed on input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_edges(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Compare each home fingerprint with the greater ones in its tile and return a spanning forest of the matches."""
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("anchor", "tile", "fingerprint")]
    )
    anchors, tile_ids, fingerprints = (
        tiles[name].to_numpy() for name in ("anchor", "tile", "fingerprint")
    )
    tile_ends = np.append(
        np.flatnonzero(np.diff(anchors) | np.diff(tile_ids)) + 1, len(tiles)
    )
    home_idx = np.flatnonzero(tiles["is_home"])
    n_pairs = (
        tile_ends[np.searchsorted(tile_ends, home_idx, side="right")] - home_idx - 1
    )

    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    for chunk in bounded_slices(n_pairs, PAIRS_PER_STEP):
        left = np.repeat(home_idx[chunk], n_pairs[chunk])
        right = concat_ranges(home_idx[chunk] + 1, n_pairs[chunk])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
    is_non_root = roots != np.arange(len(distinct))
    return pa.table(
        {"fingerprint": distinct[is_non_root], "other": distinct[roots[is_non_root]]}
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_blocks: int | None = None,
    max_anchor_rows: int = MAX_ANCHOR_ROWS,
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges with the same connected components as all pairs within `max_distance`.

    `fingerprints` should be deduplicated and materialized. `n_blocks` (chosen from the row count by default)
    and `max_anchor_rows` tune performance and never change the components.
    """
    n_fingerprints = fingerprints.count()
    n_blocks = n_blocks or (
        3 if n_fingerprints <= MAX_FINGERPRINTS_FOR_THREE_BLOCKS else 2
    )
    if not 2 <= n_blocks <= 16 or max_distance < 0:
        raise ValueError(
            "n_blocks must be between 2 and 16, and max_distance can't be negative"
        )

    def find_group_edges(tiles: pa.Table) -> pa.Table:
        return _spanning_edges(tiles, max_distance)

    n_replicas = n_fingerprints * _mean_replication_factor(max_distance, n_blocks)
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Replication greatly expands the input, so size the partitions by output row count.
    repartitioned = fingerprints.repartition(
        max(n_partitions, int(n_replicas / REPLICAS_PER_TASK)), "fingerprint"
    )
    # Most anchors have few rows, so batch them into groups. Several groups per partition balance the load across tasks.
    n_groups = max(
        GROUPS_PER_PARTITION * n_partitions, int(n_replicas / ROWS_PER_GROUP)
    )
    return (
        _assign_tiles(
            replicate_to_anchors(repartitioned, max_distance, n_blocks), max_anchor_rows
        )
        .withColumn("group", pmod(xxhash64("anchor", "tile"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(find_group_edges, "fingerprint long, other long")
    )
