"""Training utilities shared by the classifiers: holdout splits, bounded sampling and the Adam optimizer."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from shelfcast.sources.scratch import materialize


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Materialize the `text` and `label` of up to `max_documents` ids, sampled by lowest id hash (`draw`).

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids and labels are ignored, ids with conflicting labels
    are dropped, and an id with several texts keeps only the first in code point order.
    Rows are also deduplicated by text and label, so that a heavily duplicated text can't dominate training.
    """
    labels = labels.select("doc_id", "label", xxhash64("doc_id").alias("draw")).dropna()
    # Before the shuffle, filter out hashes far too high to be sampled.
    is_candidate = (
        col("draw") / 2.0**64 + 0.5
    ) * labels.count() <= 4 * max_documents + 100
    sampled_labels = (
        labels.filter(is_candidate)
        .groupBy("draw", "doc_id")
        .agg(avg(col("label").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduped_by_id = texts.groupBy("draw", "doc_id", "label").agg(
        coalesce(F.min("text"), lit("")).alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text", "label").agg(
        F.min("draw").alias("draw")
    )
    return materialize(deduped_by_text.withColumn("label", col("label").cast("int")))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimization step with the given gradients."""
        self._n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._n_steps)) + 1e-8
            self._parameters[name] -= (
                self._learning_rate
                * first_moment
                / (1 - 0.9**self._n_steps)
                / denominator
            )
