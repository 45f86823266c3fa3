"""A SentencePiece vocabulary and the lattice of all segmentations of a chunk of texts.

Texts are split into words between any two bytes that are never adjacent in a piece. A text's lattice is the
concatenation of its words' lattices. Edges are pieces and nodes are word suffixes, which are shared across words.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import (
    binary_array,
    get_string_buffers,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from shelfcast.llm.words import SPACE, Chunk

WORD_START = "▁"

# Knuth's multiplier for a 64-bit linear congruential generator.
GENERATOR_MULTIPLIER = np.uint64(6364136223846793005)


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log-probabilities.

    Unigram models store log-probabilities. BPE models store only ranks, which are converted using Zipf's law.
    The model's normalisation is not applied to texts, so decoding is lossless.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        all_ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(all_ids))
        is_special = np.any(
            [
                check(all_ids)
                for check in (model.is_control, model.is_unknown, model.is_unused)
            ],
            axis=0,
        )
        pieces = [
            (
                b""
                if special
                else (
                    bytes.fromhex(piece[3:5])
                    if byte
                    else piece.replace(WORD_START, " ").encode()
                )
            )
            for piece, byte, special in zip(
                model.id_to_piece(all_ids), is_byte, is_special
            )
        ]
        normal_ids = np.flatnonzero(~is_byte & ~is_special)
        if is_byte.sum() != 256:
            raise ValueError(
                f"{model_path} has no byte fallback, so it can't spell every text"
            )

        self.prefix = b" " if model.normalize("a").startswith(WORD_START) else b""
        self.pieces = pa.array(pieces, pa.large_binary())
        self.byte_ids = np.array(
            sorted(np.flatnonzero(is_byte), key=pieces.__getitem__), np.int32
        )
        self.lengths = np.array(list(map(len, pieces)), np.uint8)
        scores = np.array(model.get_score(all_ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(zipf / zipf.sum())
        scores[is_byte] = scores[normal_ids].min()
        self.log_probabilities = scores
        self.trie_levels = _build_trie_levels(
            {pieces[piece_id]: piece_id for piece_id in normal_ids}
        )
        self.is_border = np.ones(1 << 16, bool)
        self.is_border[
            [left << 8 | right for piece in pieces for left, right in pairwise(piece)]
        ] = False

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, skipping control pieces and null ids."""
        data, offsets = get_string_buffers(
            self.pieces.take(ids.flatten()).fill_null(b"")
        )
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pc.if_else(
            pc.starts_with(texts, self.prefix),
            pc.binary_slice(texts, len(self.prefix), 2**31),
            texts,
        )


def _build_trie_levels(
    piece_to_id: dict[bytes, int],
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the node keys (parent index * 256 + byte) and piece ids (-1 if none) for each trie depth.

    The ids end with a -1 sentinel, for node index -1, which marks a traversal that has left the trie.
    """
    levels, parents = [], {b"": 0}
    for depth in range(1, max(map(len, piece_to_id)) + 1):
        prefixes = sorted(
            {piece[:depth] for piece in piece_to_id if len(piece) >= depth}
        )
        keys = pa.array(
            [parents[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes], pa.int32()
        )
        levels.append(
            (
                keys,
                np.array(
                    [piece_to_id.get(prefix, -1) for prefix in [*prefixes, None]],
                    np.int32,
                ),
            )
        )
        parents = {prefix: index for index, prefix in enumerate(prefixes)}
    return levels


class Lattice:
    """The segmentations of non-null texts, weighted by the product of piece probabilities to the power `alpha`.

    The outgoing edges of node `n` are `first_edge[n]:first_edge[n + 1]`. Each edge has a `piece`, `source`
    and `target` nodes, an `ends_word` flag, and `log_step`, its transition log-probability.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, offsets = get_string_buffers(texts)
        if vocabulary.prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        self.words = Chunk(data, offsets).cut(
            vocabulary.is_border.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        word_ids, distinct_words = self.words.distinct()
        node_at, layer_offsets = _index_suffixes(distinct_words)
        self._entries = node_at.take(distinct_words.offsets[:-1]).take(word_ids)

        position = np.empty(layer_offsets[-1], np.int64)
        bytes_left = np.arange(1, len(layer_offsets)).repeat(np.diff(layer_offsets))
        position[node_at] = np.arange(len(node_at))
        self.first_edge, self.piece = _build_edges(
            vocabulary, distinct_words.units, position, bytes_left
        )
        self.source = np.arange(len(position)).repeat(np.diff(self.first_edge))
        length = vocabulary.lengths.take(self.piece)
        self.ends_word = length == bytes_left.take(self.source)
        self.target = np.where(
            self.ends_word,
            -1,
            node_at.take(position.take(self.source) + length, mode="clip"),
        )
        self.log_step = self._normalised(
            (alpha * vocabulary.log_probabilities).take(self.piece), layer_offsets
        )

    def _normalised(
        self, log_weights: np.ndarray, layer_offsets: list[int]
    ) -> np.ndarray:
        """Normalise edge weights to transition log-probabilities with a backward pass, shortest suffixes first."""
        log_beta = np.zeros(layer_offsets[-1] + 1)
        for start, stop in pairwise(layer_offsets):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            path_scores = log_weights[edges] + log_beta.take(self.target[edges])
            log_beta[start:stop] = np.logaddexp.reduceat(
                path_scores, self.first_edge[start:stop] - edges.start
            )
        return log_weights + log_beta.take(self.target) - log_beta.take(self.source)

    def draw(
        self, seeds: np.ndarray, n_draws: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sample independent paths through every text, returning each draw's edges and per-word offsets into them.

        A text's paths depend only on the text and its seed.
        """
        cdf = np.exp(self.log_step)
        is_last = np.zeros(len(self.piece), bool)
        is_last[self.first_edge[1:] - 1] = True
        edges = self.first_edge[:-1]
        while len(edges := edges.take(np.flatnonzero(~is_last.take(edges))) + 1):
            cdf[edges] += cdf.take(edges - 1)
        # Inverse CDF sampling: pick the node's first edge whose threshold is at least the random value.
        thresholds = (cdf.clip(0, 1 - 2**-53) * 2.0**63).astype(np.int64).view(
            np.uint64
        ) << np.uint64(1)
        thresholds[self.first_edge[1:] - 1] = 2**64 - 1
        successors = np.where(self.ends_word, -1, self.first_edge.take(self.target))

        word_positions = concat_ranges(0, self.words.counts).view(np.uint64)
        word_seeds = splitmix64(seeds).take(self.words.text) + (
            word_positions << np.uint64(20)
        )
        return [
            self._walk(thresholds, successors, splitmix64(word_seeds + np.uint64(i)))
            for i in range(n_draws)
        ]

    def _walk(
        self, thresholds: np.ndarray, successors: np.ndarray, rng_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        active_words = np.arange(len(self.words))
        edges = self.first_edge.take(self._entries)
        steps = []
        n_steps = np.zeros(len(self.words), np.int32)
        while len(active_words):
            pending = np.flatnonzero(rng_states > thresholds.take(edges))
            while len(pending):
                edges[pending] = candidates = edges.take(pending) + 1
                pending = pending.take(
                    np.flatnonzero(
                        rng_states.take(pending) > thresholds.take(candidates)
                    )
                )
            steps.append((active_words, edges))
            n_steps[active_words] = len(steps)
            next_edges = successors.take(edges)
            unfinished = np.flatnonzero(next_edges >= 0)
            active_words = active_words.take(unfinished)
            edges = next_edges.take(unfinished)
            rng_states = rng_states.take(unfinished) * GENERATOR_MULTIPLIER + np.uint64(
                1
            )
        offsets = lengths_to_offsets(n_steps)
        path = np.empty(offsets[-1], np.int64)
        for step, (words, edges) in enumerate(steps):
            path[step:][offsets.take(words)] = edges
        return path, offsets


def _index_suffixes(words: Chunk) -> tuple[np.ndarray, list[int]]:
    """Assign node ids to distinct word suffixes. Return the id at each position and the id offsets by suffix length."""
    node_at = np.empty(len(words.units), np.int64)
    layer_offsets = [0]
    starts = words.offsets[:-1]
    positions = words.offsets[1:] - 1
    suffix_ids = np.zeros(words.n_texts, np.int64)
    while len(positions):
        encoded = pa.array(
            suffix_ids * 256 + words.units.take(positions)
        ).dictionary_encode()
        node_at[positions] = nodes = encoded.indices.to_numpy() + np.int64(
            layer_offsets[-1]
        )
        layer_offsets.append(layer_offsets[-1] + len(encoded.dictionary))
        active = np.flatnonzero(positions > starts)
        starts = starts.take(active)
        positions = positions.take(active) - 1
        suffix_ids = nodes.take(active)
    return node_at, layer_offsets


def _build_edges(
    vocabulary: Vocabulary,
    data: np.ndarray,
    position: np.ndarray,
    bytes_left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's edge offset and each edge's piece id, ordered by node and then by descending piece length.

    The trie is traversed for all nodes at once. A node with no matching piece falls back to its first byte's piece.
    """
    matches = []
    n_edges = np.zeros(len(position), np.int64)
    nodes = np.arange(len(position))
    states = np.zeros(len(position), np.int32)
    for depth, (keys, piece_ids) in enumerate(vocabulary.trie_levels):
        states = (
            pc.index_in(states * 256 + data.take(position.take(nodes) + depth), keys)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(piece_ids.take(states) >= 0)
        n_edges[nodes[matched]] += 1
        matches.append(
            (nodes[matched], n_edges[nodes[matched]], piece_ids[states[matched]])
        )
        active = np.flatnonzero((states >= 0) & (bytes_left.take(nodes) > depth + 1))
        nodes = nodes.take(active)
        states = states.take(active)
    first_edge = lengths_to_offsets(n_edges.clip(1))
    piece = vocabulary.byte_ids.take(data.take(position)).repeat(n_edges.clip(1))
    for sources, offset_from_end, pieces in matches:
        piece[first_edge[sources + 1] - offset_from_end] = pieces
    return first_edge, piece
