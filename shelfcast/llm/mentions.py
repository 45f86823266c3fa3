"""Find mentions of lexicon terms in texts and use their context to distinguish abuse from quotation."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets, sigmoid
from shelfcast.llm.lexicon import Lexicon
from shelfcast.llm.words import LINE_FEED, Chunk, classify_characters

QUOTE_MARKS = "\"'`“”„‘’«»"

# Symbols treated as masked letters when they have letters on both sides.
MASK_CHARS = "*@$!"

# Cue words for reported speech or discussion of a word, and for second-person address: English, German, French, Spanish.
REPORTING_WORDS = (
    "said",
    "says",
    "wrote",
    "called",
    "quote",
    "quoted",
    "word",
    "words",
    "term",
    "slur",
    "insult",
    "sagte",
    "schrieb",
    "nannte",
    "zitat",
    "wort",
    "begriff",
    "dit",
    "écrit",
    "traité",
    "citation",
    "mot",
    "terme",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
    "término",
)
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "dich",
    "dir",
    "dein",
    "bist",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)


@dataclass(frozen=True)
class ContextWeights:
    """The baseline log-odds that a mention is abusive, and the adjustment for each context cue.

    Cue words count within `window` words on either side. A mention is quoted if its line starts with `>` or it is
    between quotation marks at most `quote_window` words apart. Quoted mentions never get the `addressed` weight.
    """

    window: int = 5
    quote_window: int = 60
    plain: float = 3.0
    quoted: float = -6.0
    reported: float = -2.5
    addressed: float = 2.0


class Mentions(NamedTuple):
    """Each mention's word index, text index, code point span, closest term, edit distance and abuse probability."""

    word: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    distance: np.ndarray
    abuse: np.ndarray


def _fold_case(character: str) -> int:
    """Return the lower-case code point of a letter, digit or combining mark, and 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class CaseFoldedWords:
    """The lower-case words of a chunk of texts. Word `i` is entry `numbers[i]` of `vocabulary`."""

    def __init__(self, texts: pa.Array):
        self.source = Chunk.of_code_points(texts)
        units = self.source.units
        offsets = self.source.offsets
        folded = classify_characters(units, _fold_case, np.uint32)
        mask_positions = np.flatnonzero(
            classify_characters(units, MASK_CHARS.__contains__)
        )
        mask_positions = mask_positions[
            ~np.isin(mask_positions, offsets) & ~np.isin(mask_positions + 1, offsets)
        ]
        mask_positions = mask_positions[
            (folded[mask_positions - 1] != 0) & (folded[mask_positions + 1] != 0)
        ]
        folded[mask_positions] = units[mask_positions]
        self.runs = Chunk(folded, offsets).runs(lambda code_points: code_points != 0)
        self.numbers, self.vocabulary = self.runs.distinct()

    def mentions(self, lexicon: Lexicon, weights: ContextWeights) -> Mentions:
        """Return the words that match a term, in text order. Ties in edit distance are broken by lexicon order."""
        matches = lexicon.match(self.vocabulary)
        matches = matches.take(
            np.lexsort((matches.term, matches.distance, matches.word))
        )
        matches = matches.take(np.diff(matches.word, prepend=-1) > 0)
        match_lookup = np.full(self.vocabulary.n_texts, -1)
        match_lookup[matches.word] = np.arange(len(matches.word))
        hits = np.flatnonzero(match_lookup[self.numbers] >= 0)
        _, term, distance = matches.take(match_lookup[self.numbers[hits]])

        is_quoted = self._is_between_marks(
            hits, weights.quote_window
        ) | self._is_in_quoted_line(hits)
        is_reported = self._is_near(hits, REPORTING_WORDS, weights.window)
        is_addressed = (
            self._is_near(hits, SECOND_PERSON_WORDS, weights.window) & ~is_quoted
        )
        cue_logits = (
            weights.quoted * is_quoted
            + weights.reported * is_reported
            + weights.addressed * is_addressed
        )
        text_ids = self.runs.text[hits]
        start, end = (
            bounds[hits] - self.source.offsets[text_ids]
            for bounds in (self.runs.starts, self.runs.ends)
        )
        return Mentions(
            hits,
            text_ids,
            start,
            end,
            term,
            distance,
            sigmoid(weights.plain + cue_logits),
        )

    def _is_near(
        self, hits: np.ndarray, cue_words: tuple[str, ...], window: int
    ) -> np.ndarray:
        is_cue = np.zeros(self.vocabulary.n_texts, bool)
        is_cue[Lexicon(cue_words, [0] * len(cue_words)).match(self.vocabulary).word] = (
            True
        )
        cue_cumsum = lengths_to_offsets(is_cue[self.numbers])
        text_ids = self.runs.text[hits]
        start, stop = np.clip(
            [hits - window, hits + window + 1],
            self.runs.firsts[text_ids],
            self.runs.firsts[text_ids + 1],
        )
        return cue_cumsum[stop] > cue_cumsum[start]

    def _is_between_marks(self, hits: np.ndarray, window: int) -> np.ndarray:
        """Flag hits inside quotes. To exclude apostrophes, a quote can't open right after a word or close right before one."""
        quote_positions = np.flatnonzero(
            classify_characters(self.source.units, QUOTE_MARKS.__contains__)
        )
        is_letter = np.append(self.runs.chunk.units != 0, False)
        offsets = self.source.offsets
        follows_word = is_letter[quote_positions - 1] & ~np.isin(
            quote_positions, offsets
        )
        precedes_word = is_letter[quote_positions + 1] & ~np.isin(
            quote_positions + 1, offsets
        )
        columns = (
            self.source.text_at(quote_positions),
            np.searchsorted(self.runs.starts, quote_positions),
            follows_word,
            precedes_word,
        )

        is_quoted = np.zeros(len(self.runs), bool)
        open_quote = None
        for text_id, next_word, follows, precedes in zip(
            *(column.tolist() for column in columns)
        ):
            if (
                not precedes
                and open_quote
                and open_quote[0] == text_id
                and next_word - open_quote[1] <= window
            ):
                is_quoted[open_quote[1] : next_word], open_quote = True, None
            elif not follows:
                open_quote = text_id, next_word
        return is_quoted[hits]

    def _is_in_quoted_line(self, hits: np.ndarray) -> np.ndarray:
        lines = self.source.runs(lambda units: units != LINE_FEED)
        line_starts = lines.starts[
            np.searchsorted(lines.starts, self.runs.starts[hits], side="right") - 1
        ]
        return self.source.units[line_starts] == ord(">")
