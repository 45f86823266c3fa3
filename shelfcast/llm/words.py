"""Vectorized word splitting for chunks of texts, without allocating a Python object per word."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import binary_array, get_string_buffers, lengths_to_offsets

SPACE, LINE_FEED = 0x20, 0x0A


def is_not_blank(units: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (units != SPACE) & ((units < 0x09) | (units > 0x0D))


class Chunk:
    """Texts concatenated into `units`, a flat array of bytes or code points. Text `i` starts at `offsets[i]`."""

    def __init__(self, units: np.ndarray, offsets: np.ndarray):
        self.units = units
        self.offsets = offsets
        self.n_texts = len(offsets) - 1

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Chunk":
        """Build a chunk of UTF-8 bytes from non-null texts."""
        return cls(*get_string_buffers(texts))

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Chunk":
        """Build a chunk of code points from non-null texts. Invalid UTF-8 bytes become replacement characters."""
        decoded = to_python_strings(texts)
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_offsets([len(text) for text in decoded]))

    def strings(self) -> pa.Array:
        """Decode a chunk of code points into an Arrow string array."""
        decoded = self.units.tobytes().decode("utf-32-le")
        return pa.array(
            [decoded[start:end] for start, end in pairwise(self.offsets.tolist())],
            pa.string(),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(
        self, predicate: Callable[[np.ndarray], np.ndarray] = is_not_blank
    ) -> "Runs":
        """Return the maximal runs of units within each text that satisfy `predicate`. By default, these are words."""
        mask = predicate(self.units)
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[:-1] & mask[1:]
        is_continuation[self.offsets] = False
        return Runs(
            self,
            np.flatnonzero(mask & ~is_continuation[:-1]),
            np.flatnonzero(mask & ~is_continuation[1:]) + 1,
        )

    def cut(self, split_mask: np.ndarray) -> "Runs":
        """Split the texts between units `i` and `i + 1` wherever `split_mask[i]` is true, and return the spans."""
        is_boundary = np.zeros(len(self.units) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Runs(self, boundaries[:-1], boundaries[1:])


class Runs:
    """Ordered spans of a chunk, such as words or lines. The runs of text `i` start at index `firsts[i]`."""

    def __init__(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray):
        self.chunk = chunk
        self.starts = starts
        self.ends = ends
        self.lengths = ends - starts
        self.firsts = np.searchsorted(starts, chunk.offsets)
        self.counts = np.diff(self.firsts)
        self.text = np.repeat(np.arange(chunk.n_texts), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def distinct(self) -> tuple[np.ndarray, Chunk]:
        """Dictionary-encode the runs, returning each run's dictionary index and a chunk of the distinct values."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.chunk.units)
        )
        runs_and_gaps = binary_array(self.chunk.units, boundaries)
        encoded = runs_and_gaps.take(np.arange(0, 2 * len(self), 2)).dictionary_encode()
        data, offsets = get_string_buffers(encoded.dictionary)
        unit_dtype = self.chunk.units.dtype
        return encoded.indices.to_numpy().astype(np.int64), Chunk(
            data.view(unit_dtype), offsets // unit_dtype.itemsize
        )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings and invalid UTF-8 bytes become replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def classify_characters(
    code_points: np.ndarray, classifier: Callable[[str], int | bool], dtype: type = bool
) -> np.ndarray:
    """Apply `classifier` to every character, calling it only once per distinct character."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup_table = np.zeros(len(is_present), dtype)
    lookup_table[is_present] = [
        classifier(chr(code)) for code in np.flatnonzero(is_present)
    ]
    return lookup_table.take(code_points)
