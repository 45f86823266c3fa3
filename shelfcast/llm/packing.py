"""Pack tokenized documents into nearly full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of n tokens costs n in the dense layers plus a
multiple of n squared in attention. Pieces are hash-partitioned into shards of bounded size, so every shard
has the same length distribution as the corpus. Within a shard, pieces are assigned greedily, in descending
order of cost, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shelfcast.llm.arrays import (
    binary_array,
    get_string_buffers,
    apply_in_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from shelfcast.llm.tokens import TokenEncoder
from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 2 << 20

# A sequence id holds the shard number in its high bits and the index within the shard in this many low bits.
SEQUENCE_BITS = 32

# Salt ids with more rows than this, because identical rows would otherwise hash to the same shard.
MAX_ROWS_PER_ID = 100


@dataclass(frozen=True)
class PackingParams:
    """Sequence settings and the average size of the shards, which are packed independently.

    `attention_cost` is the cost of one token pair relative to one token. For a causal transformer with
    hidden size d, it is about 1 / (12 d).
    """

    capacity: int = 2048
    end_id: int = 1
    attention_cost: float = 1 / (12 * 1024)
    shard_documents: int = 8192
    shard_bytes: int = 8 << 20

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the training cost of a piece."""
        return length + self.attention_cost * length * length


def _pack_sequences(
    lengths: list[int], n_sequences: int, params: PackingParams
) -> Iterator[tuple[int, int]]:
    """Yield (sequence, offset) for each of the descending `lengths`, or (-1, -1) if the piece does not fit."""
    # Lengths never increase, so an available sequence stays available until a piece is assigned to it.
    available = [(0.0, sequence, 0) for sequence in range(n_sequences)]
    pending = []
    for length in lengths:
        while pending and pending[0][0] + length <= params.capacity:
            n_used, sequence, cost = heapq.heappop(pending)
            heapq.heappush(available, (cost, sequence, n_used))
        if available:
            cost, sequence, n_used = heapq.heappop(available)
            heapq.heappush(
                pending, (n_used + length, sequence, cost + params.cost(length))
            )
            yield sequence, n_used
        else:
            yield -1, -1


def place(lengths: np.ndarray, params: PackingParams) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence and offset of every piece, given `lengths` in descending order.

    Each pass allocates sequences for only half of the remaining tokens, so there are more than enough pieces
    to fill every gap. Pieces that do not fit are carried over to the next pass.
    """
    if len(lengths) and lengths[0] > params.capacity:
        raise ValueError(
            f"A piece of {lengths[0]} tokens can't fit in a sequence of {params.capacity}"
        )
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    unassigned = np.arange(len(lengths))
    n_allocated = 0
    while len(unassigned):
        n_sequences = max(
            1, math.ceil(lengths[unassigned].sum() / (2 * params.capacity))
        )
        assignments, offsets[unassigned] = np.array(
            list(_pack_sequences(lengths[unassigned].tolist(), n_sequences, params))
        ).T
        sequences[unassigned] = n_allocated + assignments
        unassigned = unassigned[assignments < 0]
        n_allocated = n_allocated + n_sequences
    return sequences, offsets


def _tokenize_and_split(tokenizer_path: str, params: PackingParams) -> Column:
    encoder = TokenEncoder(tokenizer_path)

    def tokenize_chunk(texts: pa.Array) -> pa.StructArray:
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids.astype(ID_TYPE), np.cumsum(counts), params.end_id)
        counts = counts + 1
        n_pieces = -(-counts // params.capacity)
        starts = np.repeat(
            lengths_to_offsets(counts)[:-1], n_pieces
        ) + params.capacity * concat_ranges(0, n_pieces)
        pieces = binary_array(ids, np.append(starts, len(ids))).cast(pa.binary())
        return struct_array(
            {"n_tokens": counts, "pieces": list_array(pieces, n_pieces)}
        )

    @arrow_udf("n_tokens long, pieces array<binary>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(tokenize_chunk, texts, ENCODING_CHUNK_BYTES)

    return tokenize_and_split("text")


def _salt_skewed_ids(docs: DataFrame) -> DataFrame:
    """Add a unique salt to rows with skewed ids, and materialize them so task retries see the same salts."""
    unsalted = docs.withColumn("salt", lit(0).cast("long"))
    skewed_ids = broadcast_if_small(
        docs.groupBy("doc_id").count().filter(col("count") > MAX_ROWS_PER_ID)
    )
    if skewed_ids.isEmpty():
        return unsalted
    unskewed, skewed = (
        join_lookup(unsalted, skewed_ids, "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed.union(
        materialize(skewed.withColumn("salt", monotonically_increasing_id()))
    )


def split_documents(
    docs: DataFrame, tokenizer_path: str, params: PackingParams = PackingParams()
) -> DataFrame:
    """Tokenize `text`, append the EOS token, and split only the documents that exceed the sequence capacity.

    Returns `doc_id`, `start`, `length`, `doc_tokens`, `shard` and `ids`, which holds little-endian unsigned
    32-bit integers. A null or empty text produces only the EOS token. Every row is treated as a document,
    even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = max(
        1,
        math.ceil(n_docs / params.shard_documents),
        math.ceil((n_bytes or 0) / params.shard_bytes),
    )
    return (
        _salt_skewed_ids(docs)
        .select(
            "doc_id",
            "salt",
            _tokenize_and_split(tokenizer_path, params).alias("tokens"),
        )
        .select(
            "doc_id",
            "salt",
            "tokens.n_tokens",
            posexplode_outer("tokens.pieces").alias("piece_no", "ids"),
        )
        .select(
            "doc_id",
            (col("piece_no").cast("long") * params.capacity).alias("start"),
            (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
            col("n_tokens").alias("doc_tokens"),
            pmod(xxhash64("doc_id", "salt", "piece_no", "ids"), lit(n_shards)).alias(
                "shard"
            ),
            "ids",
        )
    )


def _pack_shard(shard: pa.Table, params: PackingParams) -> pa.Table:
    """Assign each piece a sequence and offset. All non-nested columns break ties, so retries are deterministic."""
    tiebreakers = [
        (field.name, "ascending")
        for field in shard.schema
        if not pa.types.is_nested(field.type)
    ]
    shard = shard.sort_by([("length", "descending"), *tiebreakers])
    sequences, offsets = place(shard["length"].to_numpy(), params)
    sequence_ids = (shard["shard"][0].as_py() << SEQUENCE_BITS) + sequences
    return (
        shard.drop_columns("shard")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )


def assign_sequences(
    pieces: DataFrame, params: PackingParams = PackingParams()
) -> DataFrame:
    """Replace each piece's `shard` with a `sequence_id` and an `offset`. Pieces are contiguous from offset 0.

    Only `shard` and `length` are required, so packing can be planned without shuffling the token ids. Other
    columns are passed through, except that an existing `sequence_id` or `offset` is overwritten.
    """

    def assign_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, params)

    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        pieces.drop("shard")
        .schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pieces.groupBy("shard").applyInArrow(assign_shard, schema)


def build_sequences(
    pieces: DataFrame, params: PackingParams = PackingParams()
) -> DataFrame:
    """Build one row per sequence, using the same packing as `assign_sequences` and a single shuffle.

    Returns `sequence_id`, `n_tokens`, `cost`, the unpadded `input_ids`, and the `doc_ids`, `starts` and
    `lengths` of the pieces in order, which a data loader can use to build the attention mask.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        packed = _pack_shard(shard, params).sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids, n_pieces = np.unique(packed["sequence_id"], return_counts=True)
        lengths = packed["length"].to_numpy()
        sequence_starts = lengths_to_offsets(n_pieces)[:-1]
        n_tokens = np.add.reduceat(lengths, sequence_starts)
        columns = {
            "sequence_id": sequence_ids,
            "n_tokens": n_tokens,
            "cost": np.add.reduceat(params.cost(lengths), sequence_starts),
            "input_ids": list_array(
                get_string_buffers(packed["ids"].combine_chunks())[0].view("<i4"),
                n_tokens,
            ),
            "doc_ids": list_array(packed["doc_id"].combine_chunks(), n_pieces),
            "starts": list_array(packed["start"].combine_chunks(), n_pieces),
            "lengths": list_array(lengths, n_pieces),
        }
        return pa.table(columns)

    doc_ids_type = ArrayType(pieces.schema["doc_id"].dataType).simpleString()
    schema = StructType.fromDDL(
        "sequence_id long, n_tokens long, cost double, input_ids array<int>, "
        f"doc_ids {doc_ids_type}, starts array<long>, lengths array<long>"
    )
    return (
        pieces.select("doc_id", "start", "length", "shard", "ids")
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )
