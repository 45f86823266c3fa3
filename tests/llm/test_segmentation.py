"""Tests for segmentation sampling, using exhaustive enumeration and encode/decode round trips."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, lit
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import jobs, segmentation
from shelfcast.llm.lattice import Vocabulary
from shelfcast.llm.segmentation import SamplingParams
from shelfcast.llm.tokens import resolve_tokenizer_path
from tests.helpers import assert_same_rows, to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)


def enumerate_segmentations(path: str, text: str, alpha: float) -> dict[tuple, float]:
    model = SentencePieceProcessor(model_file=path)
    log_probabilities = Vocabulary(path).log_probabilities

    def segment(suffix: str) -> list[tuple]:
        splits = [
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return (
            [
                (head, *ids)
                for head, tail in splits
                if head != model.unk_id()
                for ids in segment(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * log_probabilities[list(ids)].sum())
        for ids in segment(model.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_oversized_sample_returns_every_segmentation_once(spark, path):
    rows = to_records(
        segmentation.sample_segmentations(
            make_documents_df(spark, ["the  cat é"]), path, SamplingParams(5000)
        )
    )
    expected = enumerate_segmentations(path, "the  cat é", 0.5)
    assert len(rows) == len(expected) > 100
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows
    } == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(spark, path):
    n_rows = 6000
    probs = enumerate_segmentations(path, "to be", 0.1)
    docs_df = make_documents_df(spark, ["to be"] * n_rows)
    frequencies = defaultdict(Counter)
    estimates = Counter()
    for row in to_records(
        segmentation.sample_segmentations(docs_df, path, SamplingParams(4, alpha=0.1))
    ):
        frequencies[row["sample_no"]][tuple(row["ids"])] += 1 / n_rows
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / n_rows
        )
    second_draw_probs = {
        ids: sum(
            p * probs[ids] / (1 - p)
            for first_ids, p in probs.items()
            if first_ids != ids
        )
        for ids in probs
    }
    assert frequencies[0] == pytest.approx(probs, abs=0.015)
    assert frequencies[1] == pytest.approx(second_draw_probs, abs=0.015)
    assert estimates == pytest.approx(probs, abs=0.01)


def test_samples_are_distinct_and_decode_to_original_text(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(2, 30_000),
        "Unspaced " + "漢字かな" * 100_000,
    ]
    model = SentencePieceProcessor(model_file=path)
    samples_df = segmentation.sample_segmentations(
        make_documents_df(spark, texts), path
    )
    samples_by_doc = defaultdict(set)
    for row in to_records(
        samples_df.withColumn("decoded", segmentation.decode("ids", path))
    ):
        text = texts[row["doc_id"]] or ""
        assert row["round_trips"] and row["decoded"] == text
        assert model.decode(row["ids"]) == text
        assert row["log_probability"] <= 0 and -math.inf < row["log_inclusion"] <= 0
        samples_by_doc[row["doc_id"]].add(tuple(row["ids"]))
    assert [len(samples_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        1,
        1,
        2,
    ] + [4] * (len(texts) - 3)


def test_samples_depend_on_row_key_but_not_partitioning(spark, path):
    docs_df = make_documents_df(
        spark, [generate_text(seed % 10, 30) for seed in range(20)]
    )
    baseline = segmentation.sample_segmentations(docs_df, path).toArrow()
    assert len({tuple(ids) for ids in baseline["ids"].to_pylist()}) == 80
    assert_same_rows(
        segmentation.sample_segmentations(docs_df.repartition(3), path), baseline
    )


def test_decode_skips_control_tokens_and_preserves_null(spark, path):
    id_arrays = [lit(None), array(), lit([1, 272, 2])]
    decoded_df = spark.range(1).select(
        [segmentation.decode(ids.cast("array<int>"), path) for ids in id_arrays]
    )
    assert tuple(decoded_df.first()) == (None, "", "the")
