"""A quality classifier that learns passage importance from document-level labels.

Implements the gated attention of Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018).
Each passage is encoded, the encodings are pooled with gated attention, and the pooled vector is scored.
A single low-quality passage can therefore determine the score of a long document, and the attention
weights identify that passage.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfcast.llm import passages
from shelfcast.llm.arrays import (
    apply_in_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
    struct_array,
)
from shelfcast.llm.labelled import Adam, labelled_sample
from shelfcast.llm.passages import N_FEATURES
from shelfcast.sources.scratch import materialize

# Features are proportions or on a similar scale. This floor keeps standardization from amplifying near-constant ones.
MIN_FEATURE_STDDEV = 0.1

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionParams:
    """Network dimensions, training hyperparameters and limits on the training sample.

    The sample contains up to `max_documents` complete documents, with up to `max_passages` passages in total.
    """

    max_documents: int = 8000
    max_passages: int = 100_000
    passage_words: int = 64
    n_hidden: int = 24
    n_attention: int = 12
    n_steps: int = 800
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 42


class ForwardPass(NamedTuple):
    """Activations of a forward pass. `pooled` and `score` are per document; the other fields are per passage."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(params: AttentionParams, rng: np.random.Generator) -> Weights:
    """Initialize hidden layers randomly and the output layer to zero, so an untrained network always scores 0.5."""
    shapes = {
        "encoder": (N_FEATURES, params.n_hidden),
        "signal": (params.n_hidden, params.n_attention),
        "gate": (params.n_hidden, params.n_attention),
        "attention": (params.n_attention,),
    }
    layers = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return layers | {
        "shift": np.zeros(params.n_hidden),
        "output": np.zeros(params.n_hidden),
        "bias": np.zeros(1),
    }


def forward(
    weights: Weights, features: np.ndarray, n_passages: np.ndarray
) -> ForwardPass:
    """Run the forward pass on documents whose passages are stored contiguously in `features`."""
    doc_starts = lengths_to_offsets(n_passages)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["shift"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (signal * gate) @ weights["attention"]
    attention = np.exp(
        logits - np.maximum.reduceat(logits, doc_starts).repeat(n_passages)
    )
    attention /= np.add.reduceat(attention, doc_starts).repeat(n_passages)
    pooled = np.add.reduceat(attention[:, None] * encoded, doc_starts)
    return ForwardPass(
        encoded,
        signal,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, n_passages: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over documents with respect to every weight."""
    encoded, signal, gate, attention, pooled, score = forward(
        weights, features, n_passages
    )
    errors = (score - labels) / len(labels)
    passage_errors = attention * errors.repeat(n_passages)
    grad_logits = passage_errors * (
        encoded @ weights["output"] - (pooled @ weights["output"]).repeat(n_passages)
    )
    grad_product = np.outer(grad_logits, weights["attention"])
    grad_signal = grad_product * gate * (1 - signal**2)
    grad_gate = grad_product * signal * gate * (1 - gate)
    grad_encoded = (
        np.outer(passage_errors, weights["output"])
        + grad_signal @ weights["signal"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "shift": grad_preactivation.sum(axis=0),
        "signal": encoded.T @ grad_signal,
        "gate": encoded.T @ grad_gate,
        "attention": grad_logits @ (signal * gate),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    """Trained weights, with the passage size and feature scaling used during training."""

    weights: Weights
    passage_words: int
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a struct of the document's `score`, from 0 to 1, and per-passage `attention` weights that sum to 1.

        A null or empty text is scored as one empty passage.
        """

        @arrow_udf("score double, attention array<float>")
        def score_quality(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self._score_chunk, texts)

        return score_quality(text)

    def _score_chunk(self, texts: pa.Array) -> pa.StructArray:
        features, n_passages = passages.extract_passage_features(
            texts, self.passage_words
        )
        result = forward(
            self.weights, (features - self.centre) / self.spread, n_passages
        )
        return struct_array(
            {
                "score": result.score,
                "attention": list_array(np.float32(result.attention), n_passages),
            }
        )


def _collect_training_set(
    sample: DataFrame, params: AttentionParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, passage counts and labels in `draw` order, skipping documents that overflow `max_passages`."""

    def featurize_chunk(texts: pa.Array) -> pa.StructArray:
        features, n_passages = passages.extract_passage_features(
            texts, params.passage_words
        )
        flat_features = list_array(features.ravel(), n_passages * N_FEATURES)
        return struct_array({"n_passages": n_passages, "features": flat_features})

    @arrow_udf("n_passages long, features array<float>")
    def featurize_passages(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(featurize_chunk, texts)

    bags = materialize(
        sample.withColumn("bag", featurize_passages("text")).select(
            "draw", "label", "bag.*"
        )
    )
    remaining_budget = params.max_passages
    skipped_draws = []
    for draw, n_passages in sorted(bags.select("draw", "n_passages").collect()):
        if n_passages <= remaining_budget:
            remaining_budget -= n_passages
        else:
            skipped_draws.append(draw)
    table = bags.filter(~col("draw").isin(skipped_draws)).toArrow().sort_by("draw")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return features, table["n_passages"].to_numpy(), table["label"].to_numpy()


def fit(
    docs: DataFrame, labels: DataFrame, params: AttentionParams = AttentionParams()
) -> QualityModel:
    """Train the classifier on the `text` of the labelled `docs` selected by `labelled_sample`.

    Features are extracted on the executors, and the network is trained on the driver on that bounded sample.
    The model does not depend on row order or partitioning. Without labels, it scores every text 0.5.
    """
    features, n_passages, targets = _collect_training_set(
        labelled_sample(docs, labels, params.max_documents), params
    )
    rng = np.random.default_rng(params.seed)
    weights = init_weights(params, rng)
    if not len(targets):
        return QualityModel(
            weights, params.passage_words, np.zeros(N_FEATURES), np.ones(N_FEATURES)
        )

    mean = features.mean(axis=0, dtype=float)
    stddev = features.std(axis=0, dtype=float).clip(MIN_FEATURE_STDDEV)
    doc_offsets = lengths_to_offsets(n_passages)
    optimizer = Adam(weights, params.learning_rate)
    for _ in range(params.n_steps):
        batch = rng.integers(len(targets), size=params.batch_documents)
        inputs = (
            features[concat_ranges(doc_offsets[batch], n_passages[batch])] - mean
        ) / stddev
        grads = compute_gradients(weights, inputs, n_passages[batch], targets[batch])
        optimizer.step(
            {
                name: grad + params.weight_decay * weights[name]
                for name, grad in grads.items()
            }
        )
    return QualityModel(weights, params.passage_words, mean, stddev)
