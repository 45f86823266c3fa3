"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing branches locate edits.

The levels are root, sections, paragraphs (lines) and sentences, and each parent hashes its children's digests.
A section ends before a Markdown heading or at a boundary chosen by a paragraph's digest (content-defined
chunking), so an insertion never shifts later sections. Whitespace belongs to the preceding sentence.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.arrays import apply_in_chunks
from shelfcast.llm.words import to_python_strings

DIGEST_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8
SENTENCE_END = re.compile(r"[.!?\n](?:(?<=\n)|\s)\s*")

# Each level stores its nodes' concatenated digests and their end offsets in code points.
LEVELS = ("sections", "paragraphs", "sentences")
LEVEL_TYPE = pa.struct([("digests", pa.binary()), ("ends", pa.list_(pa.int32()))])
TREE_TYPE = pa.struct(
    [
        ("root", pa.string()),
        ("n_chars", pa.int64()),
        *[(name, LEVEL_TYPE) for name in LEVELS],
    ]
)

EDIT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("old_start", "old_end", "new_start", "new_end")]
)
COMPARISON_TYPE = pa.struct(
    [("likeness", pa.float64()), ("edits", pa.list_(EDIT_TYPE))]
)

Span = tuple[int, int]


def _digest(level_tag: bytes, content: bytes) -> bytes:
    return blake2b(level_tag + content, digest_size=DIGEST_BYTES).digest()


def _build_parent_level(
    level_tag: bytes, digests: list[bytes], ends: list[int], is_boundary: list[bool]
) -> tuple[list[bytes], list[int]]:
    """Return the parent digests and end offsets. A parent ends at each `is_boundary` child and at the last child."""
    stops = [
        i for i in range(1, len(digests) + 1) if i == len(digests) or is_boundary[i - 1]
    ]
    parents = [
        _digest(level_tag, b"".join(digests[start:stop]))
        for start, stop in pairwise([0, *stops])
    ]
    return parents, [ends[stop - 1] for stop in stops]


def _build_tree(text: str) -> dict:
    ends = [match.end() for match in SENTENCE_END.finditer(text)]
    if text and ends[-1:] != [len(text)]:
        ends.append(len(text))
    sentences = [text[start:end] for start, end in pairwise([0, *ends])]
    levels = {
        "sentences": (
            [_digest(b"t", sentence.encode()) for sentence in sentences],
            ends,
        )
    }
    levels["paragraphs"] = _build_parent_level(
        b"p", *levels["sentences"], ["\n" in sentence for sentence in sentences]
    )
    is_section_end = [
        digest[0] % MEAN_SECTION_PARAGRAPHS == 0 or text.startswith("#", end)
        for digest, end in zip(*levels["paragraphs"])
    ]
    levels["sections"] = _build_parent_level(
        b"s", *levels["paragraphs"], is_section_end
    )
    tree = {
        name: {"digests": b"".join(digests), "ends": ends}
        for name, (digests, ends) in levels.items()
    }
    return {
        "root": _digest(b"r", tree["sections"]["digests"]).hex(),
        "n_chars": len(text),
        **tree,
    }


def _nodes_in_span(level: dict, span: Span) -> tuple[list[bytes], list[int]]:
    """Return the digests and boundary offsets of a level's nodes within `span`."""
    start, stop = (bisect_right(level["ends"], offset) for offset in span)
    digests = [
        level["digests"][node * DIGEST_BYTES : (node + 1) * DIGEST_BYTES]
        for node in range(start, stop)
    ]
    return digests, [span[0], *level["ends"][start:stop]]


def _match_unchanged_nodes(old: list[bytes], new: list[bytes]) -> list[tuple[int, int]]:
    """Pair the n-th occurrences of each digest and return the longest increasing subsequence of index pairs."""
    indices_by_digest = defaultdict(list)
    for index in reversed(range(len(new))):
        indices_by_digest[new[index]].append(index)
    tails, chains = [], [None]
    for old_index, digest in enumerate(old):
        if indices_by_digest.get(digest):
            new_index = indices_by_digest[digest].pop()
            length = bisect_left(tails, new_index)
            tails[length : length + 1] = [new_index]
            chains[length + 1 : length + 2] = [((old_index, new_index), chains[length])]
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return pairs[::-1]


def _diff_spans(
    old: dict, new: dict, old_span: Span, new_span: Span, depth: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield the edits between two spans, recursing only into the gaps between unchanged nodes."""
    has_old = old_span[0] < old_span[1]
    has_new = new_span[0] < new_span[1]
    if depth == len(LEVELS) or not (has_old and has_new):
        if has_old or has_new:
            yield *old_span, *new_span
        return
    old_digests, old_offsets = _nodes_in_span(old[LEVELS[depth]], old_span)
    new_digests, new_offsets = _nodes_in_span(new[LEVELS[depth]], new_span)
    anchors = [
        (-1, -1),
        *_match_unchanged_nodes(old_digests, new_digests),
        (len(old_digests), len(new_digests)),
    ]
    for (old_before, new_before), (old_after, new_after) in pairwise(anchors):
        old_gap = old_offsets[old_before + 1], old_offsets[old_after]
        new_gap = new_offsets[new_before + 1], new_offsets[new_after]
        yield from _diff_spans(old, new, old_gap, new_gap, depth + 1)


def _diff_trees(old: dict | None, new: dict | None) -> tuple[float, list] | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return 1.0, []
    edits = list(_diff_spans(old, new, (0, old["n_chars"]), (0, new["n_chars"])))
    n_edited_chars = sum(
        old_end - old_start + new_end - new_start
        for old_start, old_end, new_start, new_end in edits
    )
    return 1 - n_edited_chars / (old["n_chars"] + new["n_chars"]), edits


def tree(text: Column | str) -> Column:
    """Build the Merkle tree of a full text as a struct of the hex `root` digest, `n_chars` and the three lower levels.

    Null text is treated as empty. Trees can be stored and compared later without the original texts.
    """

    @arrow_udf(from_arrow_type(TREE_TYPE))
    def merkle_tree(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: pa.array(
                list(map(_build_tree, to_python_strings(chunk))), TREE_TYPE
            ),
            texts,
        )

    return merkle_tree(text)


def compare(old_tree: Column | str, new_tree: Column | str) -> Column:
    """Diff two trees, returning a struct of their similarity (`likeness`) and the `edits` from the old text to the new.

    An edit replaces code points `[old_start, old_end)` with `[new_start, new_end)`; a moved passage appears as
    a deletion and an insertion. `likeness` is the fraction of both texts outside the edits, and is 1 only for
    identical texts, including empty ones. The result is null if either tree is null.
    """

    @arrow_udf(from_arrow_type(COMPARISON_TYPE))
    def compare_trees(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                _diff_trees(old.as_py(), new.as_py())
                for old, new in zip(old_trees, new_trees)
            ],
            COMPARISON_TYPE,
        )

    return compare_trees(old_tree, new_tree)
