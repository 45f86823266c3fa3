"""Distributed scoring with per-key tree models.

Models are stored as a table of `tree_id`, a key column and `nodes`. If the total node count is small enough,
they are broadcast and rows are scored without a shuffle. Otherwise, as with one model per product, rows and
trees are cogrouped by key. Keys with many rows are salted, and their trees are replicated for each salt value.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfcast.models.forest import Forest, ForestEvaluator
from shelfcast.models.shapley import explainer
from shelfcast.operators.joins import join_lookup
from shelfcast.schemas import DOUBLE, FEATURES
from shelfcast.settings import MAX_BROADCAST_NODES, MAX_SCORING_ROWS

# A kernel takes a model and returns a function that maps an input matrix to an output matrix.
Kernel = Callable[[Forest], Callable[[np.ndarray], np.ndarray]]

ATTRIBUTION_COLUMNS = ("prediction", "base_value", *[f"c_{name}" for name in FEATURES])
PREPARED_MODELS_PER_TASK = 8
DOUBLE_ARRAY = ArrayType(DOUBLE)

# A batch mixes rows of many models, and each model call has per-tree overhead. Tasks buffer this many rows to amortize it.
MIN_SCORING_ROWS = 65_536

T = TypeVar("T")


def feature_vector() -> Column:
    """Return the ten features as an array of doubles, in the order the models expect."""
    return array([col(name).cast("double") for name in FEATURES])


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix, mapping null to NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_batches(
    batches: Iterable[T], min_rows: int, count_rows: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive batches into lists of at least `min_rows` rows. The last group may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += count_rows(batch)
        if n_rows >= min_rows:
            yield buffer
            buffer, n_rows = [], 0
    if n_rows:
        yield buffer


def _apply_kernel(
    scorer: Callable[[np.ndarray], np.ndarray] | None, inputs: np.ndarray
) -> pa.ListArray:
    if scorer is None:
        return pa.nulls(len(inputs), pa.list_(pa.float64()))
    outputs = scorer(inputs)
    return pa.ListArray.from_arrays(
        np.arange(0, outputs.size + 1, outputs.shape[1], dtype=np.int32),
        outputs.ravel(),
    )


def _row_indices_by_key(keys: pa.Array) -> dict[str | None, np.ndarray]:
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), groups))


def _make_predictor(forest: Forest) -> Callable[[np.ndarray], np.ndarray]:
    evaluator = ForestEvaluator(forest)
    return lambda inputs: evaluator.predict(inputs)[:, None]


class TreeModels:
    """One model per value of `key`. Rows whose key has no model are dropped unless `keep_unmodelled` is set."""

    def __init__(self, trees: DataFrame, key: str = "category"):
        self.key = key
        self._trees = trees.select("tree_id", key, "nodes")
        self._broadcast = None
        spark = trees.sparkSession
        if (trees.agg(F.sum(size("nodes"))).first()[0] or 0) <= MAX_BROADCAST_NODES.of(
            spark
        ):
            table = self._trees.toArrow().combine_chunks()
            tree_indices_by_key = _row_indices_by_key(table[key].combine_chunks())
            self._n_models = len(tree_indices_by_key)
            self._broadcast = spark.sparkContext.broadcast((table, tree_indices_by_key))

    def predict(self, df: DataFrame, keep_unmodelled: bool = False) -> DataFrame:
        """Add `prediction` to a DataFrame that has the ten feature columns."""
        scored = self.apply(df, feature_vector(), _make_predictor, keep_unmodelled)
        return scored.select(*df.columns, col("outputs")[0].alias("prediction"))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, and the `base_value` and `c_<feature>` columns that sum to it."""
        outputs = [
            col("outputs")[index].alias(name)
            for index, name in enumerate(ATTRIBUTION_COLUMNS)
        ]
        return self.apply(df, feature_vector(), explainer).select(*df.columns, *outputs)

    def apply(
        self,
        df: DataFrame,
        inputs: Column,
        kernel: Kernel,
        keep_unmodelled: bool = False,
    ) -> DataFrame:
        """Add `outputs` by applying `kernel` to each row's `inputs` array, using the model for that row's key."""
        strategy = (
            self._apply_shuffled if self._broadcast is None else self._apply_in_place
        )
        scored = strategy(df, inputs, kernel)
        return scored if keep_unmodelled else scored.filter(col("outputs").isNotNull())

    def _apply_in_place(
        self, df: DataFrame, inputs: Column, kernel: Kernel
    ) -> DataFrame:
        broadcast = self._broadcast

        @arrow_udf(DOUBLE_ARRAY)
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            trees, tree_indices_by_key = broadcast.value

            @lru_cache(PREPARED_MODELS_PER_TASK)
            def get_scorer(
                key: str | None,
            ) -> Callable[[np.ndarray], np.ndarray] | None:
                return (
                    kernel(Forest.from_table(trees.take(tree_indices_by_key[key])))
                    if key in tree_indices_by_key
                    else None
                )

            for batch_group in group_batches(
                batches, MIN_SCORING_ROWS, lambda batch: len(batch[0])
            ):
                keys, vectors = map(pa.concat_arrays, zip(*batch_group))
                matrix, groups = to_matrix(vectors), _row_indices_by_key(keys)
                outputs = pa.concat_arrays(
                    [
                        _apply_kernel(get_scorer(key), matrix[indices])
                        for key, indices in groups.items()
                    ]
                )
                yield outputs.take(np.argsort(np.concatenate(list(groups.values()))))

        if self._n_models > PREPARED_MODELS_PER_TASK:
            df = df.sortWithinPartitions(self.key)
        # Mark the UDF non-deterministic so the optimizer doesn't evaluate it a second time in a filter.
        return df.withColumn(
            "outputs", score_batches.asNondeterministic()(self.key, inputs)
        )

    def _apply_shuffled(
        self, df: DataFrame, inputs: Column, kernel: Kernel
    ) -> DataFrame:
        def score_group(group: pa.Table, trees: pa.Table) -> pa.Table:
            if group.num_rows == 0:
                return pa.table({})
            scorer = kernel(Forest.from_table(trees)) if trees.num_rows else None
            outputs = _apply_kernel(
                scorer, to_matrix(group["_inputs"].combine_chunks())
            )
            return group.drop_columns(["_inputs", "_part"]).append_column(
                "outputs", outputs
            )

        key, n_salts = self.key, col("_n_parts")
        salt_counts = df.groupBy(key).agg(
            ceil(count("*") / MAX_SCORING_ROWS.of(df.sparkSession)).alias("_n_parts")
        )
        salted_rows = join_lookup(df, salt_counts, key).select(
            *df.columns,
            inputs.alias("_inputs"),
            pmod(xxhash64(*df.columns), n_salts).alias("_part"),
        )
        salted_trees = self._trees.join(salt_counts, key).select(
            col(key).alias("_key"),
            explode(sequence(lit(0), n_salts - 1)).alias("_copy"),
            "tree_id",
            "nodes",
        )
        schema = StructType(
            [*df.schema.toNullable(), StructField("outputs", DOUBLE_ARRAY)]
        )
        groups = salted_rows.groupBy(key, "_part").cogroup(
            salted_trees.groupBy("_key", "_copy")
        )
        return groups.applyInArrow(score_group, schema)
