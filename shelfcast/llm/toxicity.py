"""Toxicity scoring with a lexicon that is learned from labels and fuzzy-matched to tolerate misspellings.

A text is scored by its worst window of words: the one with the highest total mention weight, where each weight
depends on the term, edit distance and context. This keeps long texts from diluting abuse or accumulating
spurious matches.

Fitting computes word counts over a bounded sample with Spark. Words that occur mostly in toxic texts are
fuzzy-matched against the vocabulary to find the edit distance each can tolerate before it matches clean texts.
A logistic regression on the sample's worst windows then adjusts the term weights. In both the counts and the
regression, a group of near duplicates is weighted as a single text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    length,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import (
    apply_in_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
    struct_array,
    text_slices,
    group_totals,
)
from shelfcast.llm.labelled import Adam, labelled_sample
from shelfcast.llm.lexicon import MAX_EDITS, MAX_TERM_LENGTH, Lexicon
from shelfcast.llm.mentions import ContextWeights, CaseFoldedWords, Mentions
from shelfcast.llm.near_copies import CopyGroups, group_near_duplicates
from shelfcast.llm.words import Chunk
from shelfcast.sources.scratch import materialize

THRESHOLD = 0.5

# The trie is traversed once per chunk, so larger chunks than usual amortize the cost.
MATCHING_CHUNK_BYTES = 2 << 20

# Approximate number of candidates and words that a task matches at a time during fitting.
BLOCK_CANDIDATES, BLOCK_WORDS = 5000, 100_000

# Minimum term lengths to allow one and two edits. Each edit multiplies a mention's weight by the discount.
MIN_LENGTHS_FOR_EDITS = (4, 6)
EDIT_DISCOUNT = 0.8

# Minimum weight of a caller-supplied seed term, as a log-likelihood ratio of toxic to clean texts.
SEED_WEIGHT = 4.0

# Mentions are upweighted in texts shorter than the window. This many words are added to smooth the length ratio.
EXTRA_WORDS = 20

# Prior mean and L2 regularization strength for each regression parameter.
PRIORS = {
    "bias": (-2.0, 0.1),
    "scale": (0.5, 1.0),
    "corrections": (0.0, 4.0),
    "brevity": (0.5, 4.0),
}
REGRESSION_STEPS = 400

COUNT_COLUMNS = ("n_texts", "n_toxic", "n_uses")


@dataclass(frozen=True)
class ToxicityParams:
    """Settings for the training sample size, term selection thresholds and scoring window.

    Fitting uses up to `max_documents` labelled texts, untruncated. At least `min_precision` of a term's matches
    must be in toxic texts, and its log-likelihood ratio against the base rate must be at least `min_surprise`.
    The lexicon contains every word that meets both thresholds, plus all `seed_terms`.
    """

    max_documents: int = 20_000
    min_precision: float = 0.6
    min_surprise: float = 9.0
    window_words: int = 400
    seed_terms: tuple[str, ...] = ()
    context: ContextWeights = ContextWeights()


@dataclass(frozen=True)
class WeightedLexicon:
    """A lexicon with per-term weights: the log-likelihood ratio of a match in toxic versus clean texts."""

    lexicon: Lexicon
    weights: np.ndarray
    params: ToxicityParams

    def read(self, texts: pa.Array) -> tuple[Mentions, pa.Table]:
        """Return all mentions in non-null texts, and the `terms`, `strengths` and `shortness` of each worst window."""
        words = CaseFoldedWords(texts)
        window_size = self.params.window_words
        mentions = words.mentions(self.lexicon, self.params.context)
        strengths = (
            self.weights[mentions.term]
            * EDIT_DISCOUNT**mentions.distance
            * mentions.abuse
        )

        starts = np.arange(len(strengths))
        stops = np.searchsorted(
            mentions.word,
            np.minimum(
                mentions.word + window_size, words.runs.firsts[mentions.text + 1]
            ),
        )
        # Use exact integer sums, so rounding error from other texts in the chunk can't affect ties between windows.
        prefix_sums = lengths_to_offsets((strengths * 2**20).astype(np.int64))
        ranked = np.lexsort((prefix_sums[starts] - prefix_sums[stops], mentions.text))
        worst_starts = ranked[np.diff(mentions.text[ranked], prepend=-1) > 0]
        mention_indices = concat_ranges(
            worst_starts, stops[worst_starts] - worst_starts
        )

        mention_counts = group_totals(mentions.text[mention_indices], len(texts))
        windows = {
            "terms": list_array(mentions.term[mention_indices], mention_counts),
            "strengths": list_array(strengths[mention_indices], mention_counts),
            "shortness": np.log(
                (window_size + EXTRA_WORDS)
                / (np.minimum(words.runs.counts, window_size) + EXTRA_WORDS)
            ),
        }
        return mentions, pa.table(windows)


class _WindowFeatures:
    """Regression features built from the worst window of each text."""

    def __init__(self, windows: pa.Table):
        terms = windows["terms"].combine_chunks()
        self.text = terms.value_parent_indices().to_numpy()
        self.term = terms.flatten().to_numpy()
        self.strength = windows["strengths"].combine_chunks().flatten().to_numpy()
        self.shortness = windows["shortness"].to_numpy()

    def evidence(self, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the length-adjusted mention strengths and their total contribution to each text's log-odds."""
        adjusted_strengths = self.strength * np.exp(
            weights["brevity"] * self.shortness[self.text]
        )
        coefficients = (weights["scale"] + weights["corrections"][self.term]).clip(0)
        return adjusted_strengths, np.bincount(
            self.text, adjusted_strengths * coefficients, len(self.shortness)
        )

    def regress(
        self, labels: np.ndarray, sample_weights: np.ndarray, n_terms: int
    ) -> dict[str, np.ndarray]:
        """Fit a weighted logistic regression and return the maximum a posteriori weights under `PRIORS`."""
        weights = {
            name: np.full(n_terms if name == "corrections" else 1, mean)
            for name, (mean, _) in PRIORS.items()
        }
        optimiser = Adam(weights, learning_rate=0.05)
        for _ in range(REGRESSION_STEPS):
            adjusted_strengths, evidence = self.evidence(weights)
            errors = sample_weights * (sigmoid(weights["bias"] + evidence) - labels)
            term_grads = np.bincount(
                self.term, adjusted_strengths * errors[self.text], n_terms
            )
            brevity_grad = (errors * evidence) @ self.shortness
            loss_grads = {
                "bias": errors.sum(),
                "scale": term_grads.sum(),
                "corrections": term_grads,
                "brevity": brevity_grad,
            }
            prior_grads = {
                name: l2_strength * (weights[name] - mean)
                for name, (mean, l2_strength) in PRIORS.items()
            }
            optimiser.step(
                {name: loss_grads[name] + prior_grads[name] for name in weights}
            )
            weights["brevity"].clip(0, 1, out=weights["brevity"])
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the regression weights that map a text's worst window to a score."""

    terms: WeightedLexicon
    regression: dict[str, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return a struct of the full text's `score`, from 0 to 1, and all its `mentions` with code point offsets.

        A null or empty text gets the same score as any other text without mentions.
        """
        mention_schema = "struct<term: string, start: long, end: long, distance: long, abuse: double>"

        @arrow_udf(f"score double, mentions array<{mention_schema}>")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self._score_chunk, texts, MATCHING_CHUNK_BYTES)

        return score_toxicity(text)

    def _score_chunk(self, texts: pa.Array) -> pa.StructArray:
        mentions, windows = self.terms.read(texts)
        scores = sigmoid(
            self.regression["bias"]
            + _WindowFeatures(windows).evidence(self.regression)[1]
        )
        fields = {
            name: getattr(mentions, name)
            for name in ("start", "end", "distance", "abuse")
        }
        mention_structs = struct_array(
            {
                "term": pa.array(self.terms.lexicon.terms, pa.string()).take(
                    mentions.term
                ),
                **fields,
            }
        )
        return struct_array(
            {
                "score": scores,
                "mentions": list_array(
                    mention_structs, group_totals(mentions.text, len(texts))
                ),
            }
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], MATCHING_CHUNK_BYTES)
    )


def _count_words(sample_df: DataFrame, groups: CopyGroups) -> DataFrame:
    """Return a materialized table of each `word` with its document, toxic document and occurrence counts.

    A group of near duplicates counts as one text containing the union of their words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            words = CaseFoldedWords(chunk["text"])
            chunk_groups = groups.of(chunk["draw"])
            pairs, n_uses = np.unique(
                words.numbers << 32 | words.runs.text, return_counts=True
            )
            word_ids, text_ids = np.divmod(pairs, 1 << 32)
            # Pre-aggregate texts without near duplicates under group 0.
            group_ids = np.where(chunk_groups.sizes > 1, chunk_groups.numbers + 1, 0)[
                text_ids
            ]
            keys, key_indices = np.unique(
                word_ids << 32 | group_ids, return_inverse=True
            )
            counts = [
                group_totals(key_indices, len(keys), weights)
                for weights in (None, chunk["label"].to_numpy()[text_ids], n_uses)
            ]
            word_ids, group_ids = np.divmod(keys, 1 << 32)
            yield pa.record_batch(
                [words.vocabulary.strings().take(word_ids), group_ids, *counts],
                ["word", "group", *COUNT_COLUMNS],
            )

    chunk_counts_df = sample_df.mapInArrow(
        count_words, "word string, group long, n_texts long, n_toxic long, n_uses long"
    )
    group_counts_df = chunk_counts_df.groupBy("word", "group").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )
    n_duplicates = when(col("group") > 0, col("n_texts")).otherwise(1)
    deduplicated_sums = [
        F.sum(floor(col(name) / n_duplicates)).alias(name) for name in COUNT_COLUMNS
    ]
    return materialize(group_counts_df.groupBy("word").agg(*deduplicated_sums))


def _group_into_blocks(
    df: DataFrame, key: Column, block_size: int, output_col: str
) -> tuple[DataFrame, int]:
    """Hash-partition rows by `key` into arrays of about `block_size` structs, and return them with the block count.

    Empty input produces one empty array.
    """
    n_blocks = df.count() // block_size + 1
    grouped = (
        df.groupBy(pmod(xxhash64(key), lit(n_blocks))) if n_blocks > 1 else df.groupBy()
    )
    return (
        grouped.agg(collect_list(struct(*df.columns)).alias(output_col)).select(
            output_col
        ),
        n_blocks,
    )


def _counts_within_radius(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """For each candidate `word` and allowed `radius`, sum `n_texts` and `n_toxic` over words within that edit distance."""
    count_cols = ["n_texts", "n_toxic"]

    def match_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            terms = tile["terms"].flatten().field("word")
            words = tile["words"].flatten()
            term_strings = terms.to_pylist()
            max_radii = np.searchsorted(
                MIN_LENGTHS_FOR_EDITS, list(map(len, term_strings)), side="right"
            )
            word_ids, term_ids, distances = Lexicon(term_strings, max_radii).match(
                Chunk.of_code_points(words.field("word"))
            )
            totals = np.zeros((len(count_cols), len(terms), MAX_EDITS + 1), np.int64)
            for column_totals, name in zip(totals, count_cols):
                np.add.at(
                    column_totals,
                    (term_ids, distances),
                    words.field(name).to_numpy()[word_ids],
                )
            term_ids, radii = np.nonzero(np.arange(MAX_EDITS + 1) <= max_radii[:, None])
            columns = [
                terms.take(term_ids),
                radii,
                *totals.cumsum(axis=2)[:, term_ids, radii],
            ]
            yield pa.record_batch(columns, ["word", "radius", *count_cols])

    # Partition candidates by prefix, so they share the top trie levels, which are the most expensive to traverse.
    term_blocks_df, n_term_blocks = _group_into_blocks(
        candidates_df.select("word"), substring("word", 1, 2), BLOCK_CANDIDATES, "terms"
    )
    word_blocks_df, n_word_blocks = _group_into_blocks(
        counts_df.select("word", *count_cols), col("word"), BLOCK_WORDS, "words"
    )
    tiles_df = term_blocks_df.crossJoin(word_blocks_df).repartition(
        n_term_blocks * n_word_blocks
    )
    tile_counts_df = tiles_df.mapInArrow(
        match_words, "word string, radius long, n_texts long, n_toxic long"
    )
    return tile_counts_df.groupBy("word", "radius").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def _select_discriminative_terms(
    candidates_df: DataFrame,
    counts_df: DataFrame,
    base_rate: float,
    params: ToxicityParams,
) -> DataFrame:
    """Return the seed terms and qualifying candidates, with the `surprise`, `radius` and `weight` of their best radius.

    The best radius has the highest `surprise` (log-likelihood ratio), with ties going to the largest radius.
    `base_rate` is the precision expected by chance.
    """
    n_toxic = col("n_toxic")
    n_clean = col("n_texts") - col("n_toxic")
    precision = when(n_clean > 0, n_toxic / col("n_texts")).otherwise(1.0)
    clean_log_ratio = when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0.0)
    is_precise = precision >= max(params.min_precision, base_rate)
    log_likelihood_ratio = when(
        is_precise, n_toxic * log(precision / base_rate) + clean_log_ratio
    ).otherwise(-1.0)
    weight = log((n_toxic / base_rate + 2) / (n_clean / (1 - base_rate) + 2))
    best_radius_df = (
        _counts_within_radius(candidates_df, counts_df)
        .filter(is_precise | (col("radius") == 0))
        .groupBy("word")
        .agg(
            F.max(
                struct(
                    log_likelihood_ratio.alias("surprise"),
                    "radius",
                    weight.alias("weight"),
                )
            ).alias("best")
        )
        .select("word", "best.*")
    )
    return candidates_df.join(best_radius_df, "word").filter(
        col("seed").isNotNull() | (col("surprise") >= params.min_surprise)
    )


def _learn_lexicon(counts_df: DataFrame, params: ToxicityParams) -> WeightedLexicon:
    """Build a lexicon of the seed terms followed by every word that meets the thresholds, by descending `surprise`."""
    total_texts, total_toxic = counts_df.agg(
        zeroifnull(F.sum("n_texts")), zeroifnull(F.sum("n_toxic"))
    ).first()
    base_rate = (total_toxic + 1) / (total_texts + 2)

    seeds = list(dict.fromkeys(term.lower() for term in params.seed_terms))
    seeds_df = counts_df.sparkSession.range(1).select(
        posexplode(lit(seeds).cast("array<string>")).alias("seed", "word")
    )
    is_precise = col("n_toxic") >= params.min_precision * col("n_texts")
    eligible_df = counts_df.filter(
        is_precise & (length("word") <= MAX_TERM_LENGTH) & ~col("word").isin(seeds)
    )
    candidates_df = eligible_df.unionByName(seeds_df, allowMissingColumns=True)

    # Words found only in clean texts can only lower precision and `surprise`, so it is safe to prefilter without them.
    prefiltered_df = materialize(
        _select_discriminative_terms(
            candidates_df, counts_df.filter("n_toxic > 0"), base_rate, params
        ).select(candidates_df.columns)
    )
    margin = 2 * col("n_toxic") - col("n_texts")
    sort_keys = (
        asc_nulls_last("seed"),
        desc("surprise"),
        margin.desc(),
        desc("n_uses"),
        "word",
    )
    term_rows = (
        _select_discriminative_terms(prefiltered_df, counts_df, base_rate, params)
        .orderBy(*sort_keys)
        .collect()
    )

    weights = np.array([row.weight for row in term_rows])
    weights[: len(seeds)] = weights[: len(seeds)].clip(SEED_WEIGHT)
    return WeightedLexicon(
        Lexicon([row.word for row in term_rows], [row.radius for row in term_rows]),
        weights,
        params,
    )


def fit(
    docs_df: DataFrame, labels_df: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Fit a toxicity model on the `text` of the labelled documents selected by `labelled_sample`.

    Without labels, the lexicon contains only the seed terms, and texts that don't mention them score about 0.12.
    """
    sample_df = labelled_sample(docs_df, labels_df, params.max_documents)
    groups = group_near_duplicates(sample_df)
    lexicon = _learn_lexicon(_count_words(sample_df, groups), params)

    def extract_worst_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            _, windows = lexicon.read(chunk["text"])
            yield from windows.append_column("draw", chunk["draw"]).append_column(
                "label", chunk["label"]
            ).to_batches()

    schema = "terms array<long>, strengths array<double>, shortness double, draw long, label int"
    table = (
        sample_df.mapInArrow(extract_worst_windows, schema).toArrow().sort_by("draw")
    )
    sample_weights = 1 / groups.of(table["draw"]).sizes
    return ToxicityModel(
        lexicon,
        _WindowFeatures(table).regress(
            table["label"].to_numpy(), sample_weights, len(lexicon.weights)
        ),
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns."""
    return docs_df.filter(model.score("text").score < threshold)
