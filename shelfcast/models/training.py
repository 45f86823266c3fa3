"""Train one gradient-boosted tree model per key, on all of the key's rows.

A key's rows are distributed across the cluster in blocks. Each tree level takes one pass, in which Spark aggregates
the blocks' histograms for many keys at once. Keys with at most `MAX_TASK_TRAINING_ROWS` rows, such as products, fit
in one block and are trained by the same learner within a single task. Both paths produce bit-identical trees.
"""

import gc
import math
import os
import pickle
import socket
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import add, itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, lit, when, xxhash64
from pyspark.sql.types import StructType

from shelfcast.models.boosting import (
    Binning,
    Block,
    BoostingParams,
    Learner,
    Question,
    Summary,
    fit_forests,
    histograms,
)
from shelfcast.models.forest import Forest
from shelfcast.models.local_blocks import LocalBlock
from shelfcast.models.scoring import group_batches
from shelfcast.schemas import BIGINT, FEATURES, TEXT, TREE_NODES
from shelfcast.session import run_in_parallel, session_settings
from shelfcast.settings import MAX_TASK_TRAINING_ROWS
from shelfcast.sources.scratch import materialize

# Enough range partitions per core that an expensive model gets its own task and small ones are spread evenly.
PARTITIONS_PER_CORE = 8

# Small models are trained together until a batch reaches this many rows, or this many bins at the deepest split level.
BATCH_ROWS = 32_768
BATCH_BINS = 4_096

# A task processes its partition in blocks of about this many rows, which fit in the CPU cache.
BLOCK_ROWS = 1 << 18

# Maximum keys per pass, and maximum partial aggregates merged by one task. Each aggregate is up to 256 KB per key.
KEYS_PER_PASS = 32
MERGE_FAN_IN = 32

# In this range of rows per core, keys are split into two concurrent lanes, so executors work on one while the driver
# evaluates the other's histograms. Fewer rows don't justify twice the tasks. With more, a queued task may lose data locality.
TWO_LANE_ROWS = range(1_000_000, 16_000_000)

TREES_PER_CHECKPOINT = 10

# Spark's error class for a checkpoint block lost with its executor, and the maximum consecutive retries of a pass.
CHECKPOINT_LOST_ERROR = "CHECKPOINT_RDD_BLOCK_ID_NOT_FOUND"
MAX_RETRIES = 3

# More objects than a pass allocates, but fewer than importing NumPy and PySpark does.
MAX_UNFROZEN_OBJECTS = 20_000

# Numeric rows are fixed-width, so the record limit bounds the batch size and Spark can skip the per-row size check.
ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}

BINNED_ROW_DTYPE = np.dtype(
    [("bins", np.uint8, len(FEATURES)), ("residual", float), ("draw", np.uint64)]
)

TREE_TABLE_SCHEMA = (
    StructType().add("tree_id", BIGINT).add("key", TEXT).add("nodes", TREE_NODES)
)

T = TypeVar("T")


def fit_models(
    df: DataFrame, key: str, params: BoostingParams, min_rows: int = 1
) -> DataFrame:
    """Fit `target` on the ten features for every non-null string `key` with at least `min_rows` rows.

    Returns `tree_id`, `key` and `nodes`; write the result out before using it. `df` is scanned several
    times, so it should be materialized.
    """
    examples = df.filter(col(key).isNotNull()).select(
        col(key).alias("key"),
        *[col(name).cast("double") for name in (*FEATURES, "target")],
        xxhash64("sale_id").alias("draw"),
    )
    spark = df.sparkSession
    key_counts = examples.groupBy("key").count().filter(col("count") >= min_rows)
    large_key = when(col("count") > MAX_TASK_TRAINING_ROWS.of(spark), col("key"))
    large_counts = dict(key_counts.groupBy(large_key).agg(F.sum("count")).collect())
    has_small_keys = large_counts.pop(None, 0) > 0
    sorted_counts = sorted(large_counts.items())
    key_groups = [
        dict(sorted_counts[start : start + KEYS_PER_PASS])
        for start in range(0, len(large_counts), KEYS_PER_PASS)
    ]
    trees = [
        _fit_distributed(examples, row_counts, params) for row_counts in key_groups
    ]
    if has_small_keys or not large_counts:
        trees.append(
            _fit_in_tasks(
                examples.filter(~col("key").isin(list(large_counts))), params, min_rows
            )
        )
    return reduce(DataFrame.union, trees).withColumnRenamed("key", key)


def _to_training_arrays(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    feature_columns = np.array([examples[name].to_numpy() for name in FEATURES])
    return feature_columns.T, examples["target"].to_numpy(), examples["draw"].to_numpy()


def _forests_to_table(keys: list[str], forests: list[Forest]) -> pa.Table:
    nodes = Forest(*map(np.concatenate, zip(*forests))).to_nodes()
    model_index, tree_index = np.divmod(np.arange(len(nodes)), len(nodes) // len(keys))
    return pa.table(
        {
            "tree_id": tree_index + 1,
            "key": pa.array(keys).take(model_index),
            "nodes": nodes,
        }
    )


def _iter_samples_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, tuple]]:
    """Yield each key with its training arrays. The batches must be sorted by key."""

    def iter_chunks() -> Iterator[tuple[str, list]]:
        for batch in filter(len, batches):
            arrays, key_counts = (
                _to_training_arrays(pa.table(batch)),
                batch["key"].value_counts(),
            )
            offsets = list(
                accumulate(key_counts.field("counts").to_pylist(), initial=0)
            )
            for key, start, end in zip(
                key_counts.field("values").to_pylist(), offsets, offsets[1:]
            ):
                yield key, [values[start:end] for values in arrays]

    for key, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield key, tuple(map(np.concatenate, zip(*(arrays for _, arrays in chunks))))


def _batch_samples(
    samples: Iterable[tuple[str, tuple]], params: BoostingParams
) -> Iterator[dict[str, tuple]]:
    batch, n_rows = {}, 0
    for key, sample in samples:
        batch[key], n_rows = sample, n_rows + len(sample[0])
        if (
            n_rows >= BATCH_ROWS
            or len(batch) * params.max_bins * 2 ** (params.max_depth - 1) >= BATCH_BINS
        ):
            yield batch
            batch, n_rows = {}, 0
    if batch:
        yield batch


def _fit_in_tasks(
    examples: DataFrame, params: BoostingParams, min_rows: int
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = (
            (key, sample)
            for key, sample in _iter_samples_by_key(batches)
            if len(sample[0]) >= min_rows
        )
        for batch in _batch_samples(samples, params):
            yield from _forests_to_table(
                list(batch), fit_forests(list(batch.values()), params)
            ).to_batches()

    spark = examples.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return (
        examples.repartitionByRange(n_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(fit_partition, TREE_TABLE_SCHEMA)
    )


def _iter_by_key_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, tuple]]:
    """Yield each key index (`place`) with a chunk of its training arrays, reading about `BLOCK_ROWS` rows at a time."""
    for batch_group in group_batches(batches, BLOCK_ROWS):
        table = pa.Table.from_batches(batch_group).combine_chunks()
        key_indices = table["place"].to_numpy()
        for key_index in np.flatnonzero(np.bincount(key_indices)).tolist():
            yield key_index, _to_training_arrays(
                table.take(np.flatnonzero(key_indices == key_index))
            )


def _summarize_by_key_index(indexed_df: DataFrame) -> dict[int, Summary]:
    """Compute the summary for each key index without shuffling the rows."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            (key_index, Summary.of(features, target))
            for key_index, (features, target, _) in _iter_by_key_index(batches)
        )
        for key_index, summary in _merge_into({}, summaries, Summary.merge).items():
            yield pa.record_batch(
                {"place": [key_index], "summary": [pickle.dumps(tuple(summary))]}
            )

    def merge_summaries(*summaries: tuple) -> tuple:
        return tuple(Summary.merge(*map(Summary._make, summaries)))

    partition_summaries = indexed_df.mapInArrow(
        summarize_partition, "place long, summary binary"
    ).rdd.mapValues(pickle.loads)
    return {
        key_index: Summary(*fields)
        for key_index, fields in _reduce_by_key(
            partition_summaries, merge_summaries
        ).items()
    }


def _distribute_blocks(
    indexed_df: DataFrame, row_counts: dict[str, int], binnings: Sequence[Binning]
) -> RDD:
    """Return an RDD of (key, (block ID, block)) with unique block IDs. Rows are binned before the shuffle.

    The many short passes run fastest as a single wave of balanced tasks. The keys' rows are therefore concatenated
    and split into equal-sized partitions, which also keeps the number of keys per task low. A row's block depends
    only on its hash (`draw`), so a recomputed block contains the same rows.
    """

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_index, arrays in _iter_by_key_index(batches):
            block = binnings[key_index].block(*arrays)
            rows = np.empty(len(block.draws), BINNED_ROW_DTYPE)
            rows["bins"], rows["residual"], rows["draw"] = (
                block.bins.T,
                block.residual,
                block.draws,
            )
            slice_ids = (
                (offsets[key_index] + block.draws % counts[key_index]) // rows_per_slice
            ).astype(np.int64)
            unique_slice_ids, lengths = np.unique(slice_ids, return_counts=True)
            chunks = [
                chunk.tobytes()
                for chunk in np.split(
                    rows.take(slice_ids.argsort()), lengths.cumsum()[:-1]
                )
            ]
            yield pa.record_batch(
                {
                    "slice": unique_slice_ids,
                    "place": [key_index] * len(chunks),
                    "rows": chunks,
                }
            )

    def deserialize_blocks(
        chunks: Iterator[Row],
    ) -> Iterator[tuple[str, tuple[int, Block]]]:
        for (slice_id, key_index), block_chunks in groupby(chunks, itemgetter(0, 1)):
            rows = np.frombuffer(
                b"".join(chunk.rows for chunk in block_chunks), BINNED_ROW_DTYPE
            )
            block = Block(
                *map(
                    np.ascontiguousarray,
                    (rows["bins"].T, rows["residual"], rows["draw"]),
                )
            )
            yield keys[key_index], (slice_id + key_index, block.clustered())

    spark = indexed_df.sparkSession
    keys = list(row_counts)
    counts = list(row_counts.values())
    *offsets, n_rows = accumulate(counts, initial=0)
    n_partitions = max(
        2,
        min(
            spark.sparkContext.defaultParallelism,
            n_rows // max(MAX_TASK_TRAINING_ROWS.of(spark), 1),
        ),
    )
    slices_per_partition = math.ceil(n_rows / n_partitions / BLOCK_ROWS)
    rows_per_slice = math.ceil(n_rows / n_partitions / slices_per_partition)
    return (
        indexed_df.mapInArrow(serialize_chunks, "slice long, place long, rows binary")
        .repartitionById(
            n_partitions, floor(col("slice") / slices_per_partition).cast("int")
        )
        .sortWithinPartitions("slice", "place")
        .rdd.mapPartitions(deserialize_blocks)
    )


def _merge_into(
    merged: dict[str, T], pairs: Iterable[tuple[str, T]], merge: Callable[[T, T], T]
) -> dict[str, T]:
    for key, value in pairs:
        merged[key] = merge(merged[key], value) if key in merged else value
    return merged


def _tree_merge(partition_results: RDD, merge: Callable[[T, T], T]) -> dict[str, T]:
    """Merge per-partition dictionaries by key, using `treeReduce` if there are many partitions."""

    def merge_dicts(merged: dict[str, T], other: dict[str, T]) -> dict[str, T]:
        return _merge_into(merged, other.items(), merge)

    n_partitions = partition_results.getNumPartitions()
    if n_partitions <= MERGE_FAN_IN:
        return reduce(merge_dicts, partition_results.collect(), {})
    return partition_results.treeReduce(
        merge_dicts, math.ceil(math.log(n_partitions, MERGE_FAN_IN))
    )


def _reduce_by_key(pairs: RDD, merge: Callable[[T, T], T]) -> dict[str, T]:
    """Merge all values of each key, within partitions and then across them."""
    return _tree_merge(
        pairs.mapPartitions(lambda items: [_merge_into({}, items, merge)]), merge
    )


def _freeze_loaded_modules() -> None:
    """Exclude library objects from the worker's GC after each task. Scanning them takes as long as a short pass."""
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.collect()
        gc.freeze()


def _enable_tcp_nodelay() -> None:
    """Disable Nagle's algorithm and delayed ACKs on the worker's open sockets.

    Otherwise TCP delays the small messages at the start and end of a task by 40 ms, longer than a pass's computation.
    """
    # If a default timeout is set, wrapping a socket would make it non-blocking.
    if (
        not hasattr(socket, "TCP_QUICKACK")
        or not os.path.isdir("/dev/fd")
        or socket.getdefaulttimeout() is not None
    ):
        return
    for descriptor in map(int, os.listdir("/dev/fd")):
        with suppress(OSError):
            if stat.S_ISSOCK(os.fstat(descriptor).st_mode):
                with socket.socket(fileno=os.dup(descriptor)) as connection:
                    for option in (socket.TCP_NODELAY, socket.TCP_QUICKACK):
                        connection.setsockopt(socket.IPPROTO_TCP, option, 1)


def _pack_levels(levels: Sequence[np.ndarray]) -> bytes:
    return b"".join(splits.astype(np.uint8).tobytes() for splits in levels)


def _unpack_levels(packed: bytes) -> list[np.ndarray]:
    splits = np.frombuffer(packed, np.uint8).reshape(-1, 2)
    return [
        splits[(1 << level) - 1 : (2 << level) - 1]
        for level in range(len(splits).bit_length())
    ]


class _TreeHistory(NamedTuple):
    """Completed trees, as one dictionary per boosting round that maps each key to its serialized levels and leaf values.

    The `recent` trees are sent with every pass. Those up to the last checkpoint (`settled`) are broadcast, since
    only recomputed blocks need them.
    """

    recent: tuple[dict, ...] = ()
    n_settled: int = 0
    settled: Broadcast | None = None

    def after(self, key: str, n_trees: int) -> list[tuple]:
        """Return the trees for `key`, skipping the first `n_trees`."""
        checkpointed = self.settled.value[n_trees:] if n_trees < self.n_settled else ()
        packed = (
            trees[key]
            for trees in (
                *checkpointed,
                *self.recent[max(n_trees - self.n_settled, 0) :],
            )
        )
        return [
            (_unpack_levels(levels), np.frombuffer(values)) for levels, values in packed
        ]


def _compute_statistics(
    block_refs: Iterable[tuple[str, str]], history: tuple, request: tuple | None
) -> list[tuple[str, np.ndarray]]:
    """Sum the requested histograms of the given local blocks by key, or their leaf row counts if `request` is None."""

    def compute_block_statistics(key: str, name: str) -> tuple[str, np.ndarray]:
        block, covers = LocalBlock(name).catch_up(
            partial(_TreeHistory(*history).after, key)
        )
        if request is None:
            return key, covers.astype(np.int64)
        queries = request[0]
        params = BoostingParams(**request[1])
        levels, counted, columns, widths, salt = queries[key]
        query = Question(
            _unpack_levels(levels),
            np.array(counted),
            np.array(columns),
            widths,
            np.uint64(salt),
        )
        return key, histograms(
            block, query, params, LocalBlock(name).sample(block, query.salt, params)
        )

    return list(
        _merge_into(
            {}, (compute_block_statistics(*block_ref) for block_ref in block_refs), add
        ).items()
    )


def _compute_local_statistics(
    names: list[list[tuple[str, str]]], partition: int, *asked: tuple | None
) -> dict:
    """Aggregate a partition's local blocks. If they aren't local to this task, report the partition index instead."""
    _freeze_loaded_modules()
    _enable_tcp_nodelay()
    is_local = all(LocalBlock(name).exists() for _, name in names[partition])
    return (
        dict(_compute_statistics(names[partition], *asked))
        if is_local
        else {None: [partition]}
    )


class _PicklableFunction:
    """Wrapper that serializes a function and the code it uses with cloudpickle, so it can be broadcast."""

    def __init__(self, function: Callable):
        self._function = function

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._function),)


class _DistributedBlocks:
    """Binned rows of several keys, kept on the executors so that a pass transfers only requests and aggregates.

    An RDD is used because training makes thousands of passes, each too short to justify query planning. Spark caches
    only the names of the executor-local blocks, which gives tasks data locality and recomputes a lost executor's blocks.
    The task code is broadcast once, and requests use built-in types because a class would be pickled with its code.
    """

    def __init__(self, blocks: RDD):
        fit_id = uuid.uuid4().hex
        self._trees = []
        self._history = _TreeHistory()

        def create_local_block(id_and_block: tuple[int, Block]) -> str:
            return (
                LocalBlock(f"shelfcast-{fit_id}-{id_and_block[0]}")
                .create(id_and_block[1])
                .name
            )

        self._remade = blocks.mapValues(create_local_block)
        self._copies = blocks.mapValues(create_local_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._task = blocks.context.broadcast(
            _PicklableFunction(
                partial(_compute_local_statistics, self._copies.glom().collect())
            )
        )
        self._anchors = self._new_anchors()

    def histograms(
        self, learners: dict[str, Learner], params: BoostingParams
    ) -> dict[str, np.ndarray]:
        """Compute the histograms requested by all learners in a single pass."""
        queries = {}
        for key, learner in learners.items():
            levels, counted, columns, widths, salt = learner.question
            queries[key] = (
                _pack_levels(levels),
                counted.tolist(),
                columns.tolist(),
                widths,
                int(salt),
            )
        return self._add_up((queries, vars(params)))

    def subtract(self, trees: dict[str, tuple]) -> None:
        """Record each key's new tree. Its predictions are subtracted from the residuals during the next pass."""
        if len(self._history.recent) == TREES_PER_CHECKPOINT:
            self._drop_checkpoint()
            self._history = _TreeHistory(
                (), len(self._trees), self._copies.context.broadcast(self._trees)
            )
        self._trees.append(
            {
                key: (_pack_levels(levels), values.tobytes())
                for key, (levels, values) in trees.items()
            }
        )
        self._history = self._history._replace(
            recent=(*self._history.recent, self._trees[-1])
        )

    def covers(self) -> dict[str, np.ndarray]:
        """Return each key's row count per leaf, including unsampled rows, concatenated in tree order."""
        return self._add_up(None)

    def release(self) -> None:
        """Remove the executor-local blocks and free the cached RDDs and broadcasts."""
        self._copies.values().map(LocalBlock).foreach(LocalBlock.remove)
        self._copies.unpersist()
        self._anchors.unpersist()
        self._task.destroy()
        self._drop_checkpoint()

    def _drop_checkpoint(self) -> None:
        if self._history.settled:
            self._history.settled.destroy()

    def _new_anchors(self) -> RDD:
        """Create an RDD colocated with the local blocks. Its lineage is truncated so Spark doesn't ship it with every task."""
        anchors = self._copies.keys().persist(StorageLevel.MEMORY_AND_DISK)
        anchors.localCheckpoint()
        anchors.count()
        return anchors

    def _at_anchors(self, task: Callable[[int, Iterator], Iterator[dict]]) -> dict:
        """Sum the results of `task` over the anchor partitions. Spark can't recompute lost ones, so rebuild them and retry."""
        for _ in range(MAX_RETRIES):
            try:
                return _tree_merge(self._anchors.mapPartitionsWithIndex(task), add)
            except Py4JJavaError as error:
                if CHECKPOINT_LOST_ERROR not in str(error):
                    raise
            self._anchors.unpersist()
            self._anchors = self._new_anchors()
        return _tree_merge(self._anchors.mapPartitionsWithIndex(task), add)

    def _add_up(self, request: tuple | None) -> dict[str, np.ndarray]:
        """Run one aggregation pass, then recompute the blocks of any partitions whose tasks ran non-locally."""
        task = self._task
        asked = (tuple(self._history), request)

        def aggregate_partition(
            partition: int, cached_keys: Iterator
        ) -> Iterator[dict]:
            # The task uses the broadcast block names, so it doesn't have to wait for its input. It must still drain
            # the iterator, or Spark won't reuse the Python worker.
            yield task.value(partition, *asked)
            list(cached_keys)

        sums = self._at_anchors(aggregate_partition)
        if missed_partitions := sums.pop(None, None):
            _merge_into(
                sums,
                self._remade.context.runJob(
                    self._remade,
                    lambda block_refs: _compute_statistics(block_refs, *asked),
                    missed_partitions,
                ),
                add,
            )
        return sums


def _with_key_index(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Filter to `keys` and replace the `key` column with its index in that list (`place`)."""
    filtered_df = examples.filter(col("key").isin(keys))
    return filtered_df.withColumn(
        "place", array_position(lit(keys), col("key")) - 1
    ).drop("key")


def _prepare_blocks(
    examples: DataFrame, row_counts: dict[str, int], learners: dict[str, Learner]
) -> _DistributedBlocks:
    """Bin the rows of each key in `row_counts` and distribute them to the executors."""
    with session_settings(examples.sparkSession, ARROW_BATCH_CONF):
        return _DistributedBlocks(
            _distribute_blocks(
                _with_key_index(examples, list(row_counts)),
                row_counts,
                [learners[key].binning for key in row_counts],
            )
        )


def _create_learners(
    examples: DataFrame, keys: list[str], params: BoostingParams
) -> dict[str, Learner]:
    """Create a learner for each key from a single scan of the data."""
    with session_settings(examples.sparkSession, ARROW_BATCH_CONF):
        return {
            keys[key_index]: Learner(summary, params)
            for key_index, summary in _summarize_by_key_index(
                _with_key_index(examples, keys)
            ).items()
        }


def _split_into_lanes(row_counts: dict[str, int], n_cores: int) -> list[dict[str, int]]:
    """Assign the keys to one lane, or to two concurrent lanes balanced by row count."""
    lanes = (
        [{}, {}]
        if len(row_counts) > 1 and sum(row_counts.values()) // n_cores in TWO_LANE_ROWS
        else [{}]
    )
    for key in sorted(row_counts, key=row_counts.get, reverse=True):
        min(lanes, key=lambda lane: sum(lane.values()))[key] = row_counts[key]
    return lanes


def _run_boosting(
    learners: dict[str, Learner], blocks: _DistributedBlocks, params: BoostingParams
) -> pa.Table:
    for _ in range(params.n_trees):
        for _ in range(params.max_depth):
            for key, key_histograms in blocks.histograms(learners, params).items():
                learners[key].answer(key_histograms)
        blocks.subtract(
            {key: learner.finish_tree() for key, learner in learners.items()}
        )
    covers = blocks.covers()
    forests = [
        learner.forest(covers[key].reshape(params.n_trees, -1))
        for key, learner in learners.items()
    ]
    return _forests_to_table(list(learners), forests)


def _fit_distributed(
    examples: DataFrame, row_counts: dict[str, int], params: BoostingParams
) -> DataFrame:
    spark = examples.sparkSession
    learners = _create_learners(examples, list(row_counts), params)
    training_jobs = []
    with ExitStack() as stack:
        # Prepare lanes sequentially so that each is spread evenly across idle executors.
        for lane in _split_into_lanes(
            row_counts, spark.sparkContext.defaultParallelism
        ):
            blocks = _prepare_blocks(examples, lane, learners)
            stack.callback(blocks.release)
            training_jobs.append(
                partial(
                    _run_boosting, {key: learners[key] for key in lane}, blocks, params
                )
            )
        trees = pa.concat_tables(run_in_parallel(spark, training_jobs))
    return materialize(spark.createDataFrame(trees, TREE_TABLE_SCHEMA))
