"""Sample distinct SentencePiece segmentations of full texts for subword regularization, and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples them without
replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). An A-star search finds the top k
without enumerating the rest: its priority queue holds sets of segmentations, keyed by their maximum perturbed
score, and noise is drawn lazily as sets are split (Maddison et al., "A* Sampling", 2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import list_array, concat_ranges, text_slices
from shelfcast.llm.lattice import Lattice, Vocabulary
from shelfcast.llm.words import to_python_strings

SAMPLE_SCHEMA = "sample_no int, ids array<int>, log_probability double, log_inclusion double, round_trips boolean"

# Treat steps with a log-probability above this as deterministic, to allow for rounding error in sums of logs.
LOG_PROB_CERTAIN = -1e-11


@dataclass(frozen=True)
class SamplingParams:
    """The number of segmentations per text and the sharpness of their distribution. An `alpha` of 0 is uniform."""

    n_samples: int = 4
    alpha: float = 0.5
    seed: int = 42

    def __post_init__(self):
        if self.n_samples < 1 or self.alpha < 0:
            raise ValueError(
                "n_samples must be at least 1, and alpha can't be negative"
            )


class _SearchRegion(NamedTuple):
    """The set of segmentations that share the first `depth` edges of `path`, a prefix that reaches word index `word`.

    The next edge can be any edge not in `excluded`. If `excluded` is empty, the segmentations diverge from the
    path anywhere before edge index `stop`. `log_prefix` and `log_stop` are the log-probabilities of the path
    up to `depth` and `stop` respectively.
    """

    path: np.ndarray
    depth: int
    word: int
    log_prefix: float
    stop: int
    log_stop: float
    excluded: tuple[int, ...] = ()


class _AStarSearch:
    """Gumbel-perturbed A-star search over the lattice of a single text."""

    def __init__(
        self,
        lattice: Lattice,
        walks: list[tuple[np.ndarray, np.ndarray]],
        text_idx: int,
        seed: int,
    ):
        self._lattice = lattice
        self._walks = walks
        self._random = Random(seed % 2**64)
        self._first_word, self._stop_word = lattice.words.firsts[
            text_idx : text_idx + 2
        ].tolist()
        self._queue, self._arrivals = [], count()

    def run(self) -> list[tuple[np.ndarray, float, float]]:
        """Return the edges, log-probability and log inclusion probability of one sample per walk, until exhausted."""
        best_path = self._walked(0, self._first_word)
        samples = [
            _SearchRegion(
                best_path,
                0,
                self._first_word,
                0.0,
                len(best_path),
                self._log_probability(best_path),
            )
        ]
        self._push(samples[0], self._gumbel(0.0, math.inf))
        while self._queue and len(samples) < len(self._walks):
            priority, _, region = heapq.heappop(self._queue)
            branch = region if region.excluded else self._split(region, -priority)
            samples.append(self._dive(branch, -priority, len(samples)))
        threshold = -self._queue[0][0] if self._queue else -math.inf
        return [
            (
                sample.path,
                sample.log_stop,
                _log_inclusion_probability(sample.log_stop - threshold),
            )
            for sample in samples
        ]

    def _split(self, region: _SearchRegion, score: float) -> _SearchRegion:
        """Sample where the region's best segmentation diverges from the path, and enqueue the earlier and later subregions."""
        log_survival = math.log1p(
            self._random.random() * math.expm1(region.log_stop - region.log_prefix)
        )
        branch, remainder = region, self._followed(region)
        while (
            remainder.log_prefix - region.log_prefix >= log_survival
            and self._log_mass(remainder) > -math.inf
        ):
            branch = remainder
            remainder = self._followed(remainder)
        self._push(
            region._replace(stop=branch.depth, log_stop=branch.log_prefix), score
        )
        self._push(remainder, score)
        return branch._replace(excluded=(branch.path.item(branch.depth),))

    def _dive(
        self, region: _SearchRegion, score: float, walk_idx: int
    ) -> _SearchRegion:
        """Sample the region's best segmentation and enqueue the rest. The bound is exact, so a random walk suffices."""
        lattice = self._lattice
        edges = [self._choose(self._options(region))]
        while not lattice.ends_word[edges[-1]]:
            edges.append(self._choose(self._edges_from(lattice.target[edges[-1]])))
        path = np.concatenate(
            [
                region.path[: region.depth],
                edges,
                self._walked(walk_idx, region.word + 1),
            ]
        )
        sample = region._replace(
            path=path, stop=len(path), log_stop=self._log_probability(path)
        )
        self._push(sample._replace(excluded=(*region.excluded, edges[0])), score)
        self._push(self._followed(sample), score)
        return sample

    def _choose(self, edge_probs: dict[int, float]) -> int:
        return self._random.choices(list(edge_probs), list(edge_probs.values()))[0]

    def _log_probability(self, path: np.ndarray) -> float:
        return self._lattice.log_step.take(path).sum().item()

    def _walked(self, walk_idx: int, start_word: int) -> np.ndarray:
        edges, offsets = self._walks[walk_idx]
        return edges[offsets[start_word] : offsets[self._stop_word]]

    def _followed(self, region: _SearchRegion) -> _SearchRegion:
        edge = region.path[region.depth]
        word = region.word + self._lattice.ends_word.item(edge)
        log_step = self._lattice.log_step.item(edge)
        return _SearchRegion(
            region.path,
            region.depth + 1,
            word,
            region.log_prefix + log_step,
            region.stop,
            region.log_stop,
        )

    def _edges_from(self, node: int) -> dict[int, float]:
        start, stop = self._lattice.first_edge[node : node + 2].tolist()
        return dict(
            enumerate(map(math.exp, self._lattice.log_step[start:stop].tolist()), start)
        )

    def _options(self, region: _SearchRegion) -> dict[int, float]:
        siblings = self._edges_from(self._lattice.source[region.excluded[0]])
        return {
            edge: prob for edge, prob in siblings.items() if edge not in region.excluded
        }

    def _log_mass(self, region: _SearchRegion) -> float:
        if region.excluded:
            conditional_prob = sum(self._options(region).values())
        else:
            log_suffix = region.log_stop - region.log_prefix
            conditional_prob = (
                -math.expm1(log_suffix)
                if region.depth < region.stop and log_suffix < LOG_PROB_CERTAIN
                else 0
            )
        return (
            region.log_prefix + math.log(conditional_prob)
            if conditional_prob
            else -math.inf
        )

    def _gumbel(self, location: float, upper_bound: float) -> float:
        """Sample from the Gumbel distribution at `location`, truncated at `upper_bound`."""
        untruncated = location - math.log(self._random.expovariate(1) or math.ulp(0))
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _push(self, region: _SearchRegion, upper_bound: float) -> None:
        """Enqueue a region unless it is empty, with a maximum score drawn below `upper_bound`, the last sample's score."""
        if (log_mass := self._log_mass(region)) > -math.inf:
            heapq.heappush(
                self._queue,
                (-self._gumbel(log_mass, upper_bound), next(self._arrivals), region),
            )


def _log_inclusion_probability(margin: float) -> float:
    """Return log(1 - exp(-exp(margin))), the log-probability that a perturbed score exceeds the top-k threshold."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _sample_chunk(
    vocabulary: Vocabulary, batch: pa.RecordBatch, params: SamplingParams
) -> pa.RecordBatch:
    texts = batch["text"].fill_null("")
    seeds = batch["seed"].to_numpy()
    lattice = Lattice(vocabulary, texts, params.alpha)
    walks = lattice.draw(seeds, params.n_samples)
    samples = [
        _AStarSearch(lattice, walks, text_idx, seed).run()
        for text_idx, seed in enumerate(seeds.tolist())
    ]
    n_samples = np.array(list(map(len, samples)))
    paths, log_probabilities, log_inclusions = zip(
        *(sample for text_samples in samples for sample in text_samples)
    )
    ids = list_array(lattice.piece[np.concatenate(paths)], list(map(len, paths)))
    row_indices = np.repeat(np.arange(len(batch)), n_samples)
    columns = {
        "doc_id": batch["doc_id"].take(row_indices),
        "sample_no": concat_ranges(0, n_samples).astype(np.int32),
        "ids": ids,
        "log_probability": np.array(log_probabilities),
        "log_inclusion": np.array(log_inclusions),
        "round_trips": pc.equal(
            vocabulary.decode(ids), texts.cast(pa.large_binary()).take(row_indices)
        ),
    }
    return pa.record_batch(columns)


def sample_segmentations(
    docs: DataFrame, model_path: str, params: SamplingParams = SamplingParams()
) -> DataFrame:
    """Sample `n_samples` distinct segmentations of each full `text`, one per row, or all of them if there are fewer.

    Returns `doc_id`, a zero-based `sample_no`, the piece `ids`, `log_probability`, `log_inclusion`, and
    `round_trips`, which is true if decoding reproduces the text. Weighting samples by probability divided by
    inclusion probability gives unbiased estimates of means over all segmentations. The noise is seeded by
    `doc_id`, even if null, so samples are identical across retries, partitionings and duplicate rows. A null
    or empty text produces one sample with no ids.
    """
    vocabulary = Vocabulary(model_path)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _sample_chunk(vocabulary, batch[row_slice], params)

    schema = StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(SAMPLE_SCHEMA)]
    )
    seeded = docs.select(
        "doc_id", "text", xxhash64(lit(params.seed), "doc_id").alias("seed")
    )
    return seeded.mapInArrow(sample_batches, schema)


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text. A null array returns null, and invalid UTF-8 bytes become U+FFFD."""
    vocabulary = Vocabulary(model_path)

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        texts = pa.array(to_python_strings(vocabulary.decode(id_lists)), pa.string())
        return pc.if_else(id_lists.is_valid(), texts, None)

    return decode_pieces(ids)
