"""Encode texts as token ids with a pretrained tokenizer."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from shelfcast.llm.words import LINE_FEED, SPACE, Chunk, to_python_strings

MAX_REMEMBERED_WORDS = 1 << 19
WORDS_PER_STRING = 256
STRINGS_PER_CALL = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_token_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between bytes where a byte-level tokenizer always starts a new token.

    These are before a space or line feed that follows a visible one- or two-byte character, and before a comma
    or period that follows an ASCII letter.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > SPACE) & (prev_byte < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_whitespace = (next_byte == SPACE) | (next_byte == LINE_FEED)
    is_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    return is_visible & is_whitespace | is_letter & is_punctuation


class TokenEncoder:
    """A serializable wrapper around a `tokenizers` file, for use in tasks. Never adds special tokens or truncates.

    A byte-level BPE gives a word the same ids regardless of context, so each distinct word is encoded once
    and stored in a bounded cache. Other tokenizer types encode each text in full.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        definition = json.loads(self._definition)
        pre_tokenizer = definition["pre_tokenizer"] or {}
        added_tokens = definition["added_tokens"]
        self._goes_by_words = (
            definition["normalizer"] is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                delimiter in token["content"]
                for token in added_tokens
                for delimiter in " \n,."
            )
        )
        self._remembered = (
            pa.array([], pa.large_binary()),
            np.zeros(0, np.uint32),
            np.zeros(0, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the token count per text."""
        if not self._goes_by_words:
            return self._encode_strings(to_python_strings(texts))
        chunk = Chunk.of_bytes(pa.array(to_python_strings(texts), pa.large_string()))
        words = chunk.cut(_is_token_boundary(chunk.units))
        word_indices, distinct_words = words.distinct()
        ids, starts, counts = self._look_up(
            binary_array(distinct_words.units, distinct_words.offsets)
        )
        counts = counts[word_indices]
        return ids[concat_ranges(starts[word_indices], counts)], np.diff(
            lengths_to_offsets(counts)[words.firsts]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary stores each byte as one character."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
            np.int64
        )

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate words for faster encoding, then recover per-word token counts from the token byte lengths."""
        chunk = Chunk.of_bytes(words)
        can_concat = np.concatenate(
            [[False], _is_token_boundary(chunk.units), [False]]
        )[chunk.offsets]
        can_concat[::WORDS_PER_STRING] = False
        ids, _ = self._encode_strings(
            to_python_strings(binary_array(chunk.units, chunk.offsets[~can_concat]))
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk.offsets)
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat token id array and each word's offset and token count in it, encoding any cache misses."""
        cached_words, ids, counts = self._remembered
        # Arrow rebuilds a hash table of the second argument on every call, so pass the smaller array there.
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(
            len(uncached_words)
        )
        ids, counts = map(
            np.concatenate, zip((ids, counts), self._encode_words(uncached_words))
        )
        if (
            len(cached_words) < MAX_REMEMBERED_WORDS
            and cached_words.nbytes < 32 * MAX_REMEMBERED_WORDS
        ):
            self._remembered = (
                pa.concat_arrays([cached_words, uncached_words]),
                ids,
                counts,
            )
        return ids, lengths_to_offsets(counts)[cache_indices], counts[cache_indices]
