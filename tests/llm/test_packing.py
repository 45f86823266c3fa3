"""Tests for tokenization and sequence packing, using reference implementations and a packing round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import jobs, packing, tokens
from shelfcast.llm.packing import PackingParams
from shelfcast.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

SMALL_PARAMS = PackingParams(capacity=64, shard_documents=20)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [jobs.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 3000)
    encoder = TokenEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(2)
    fragments = [
        *"aZ é×1.,\n\t\x1c\x85 　漢'",
        "  ",
        " ",
        " ",
        "'s",
        " the",
        "<|endoftext|>",
    ]
    fuzz_batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
        for _ in range(4)
    ]
    for texts in [
        [""],
        EDGE_CASE_TEXTS[1:],
        EDGE_CASE_TEXTS[1:],
        *fuzz_batches,
        [generate_text(3, 5000)],
    ]:
        token_ids, token_counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == expected


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(seed):
    lengths = sorted(random.Random(seed).choices(range(1, 65), k=150), reverse=True)
    expected, sequences = {}, []
    while unassigned := [i for i in range(len(lengths)) if i not in expected]:
        new_seq_ids = range(
            len(sequences),
            len(sequences) - (-sum(lengths[i] for i in unassigned) // 128),
        )
        sequences += [[] for _ in new_seq_ids]
        for i in unassigned:
            if candidates := [
                seq_id
                for seq_id in new_seq_ids
                if sum(sequences[seq_id]) + lengths[i] <= 64
            ]:
                best_seq_id = min(
                    candidates,
                    key=lambda seq_id: [
                        0,
                        *accumulate(map(SMALL_PARAMS.cost, sequences[seq_id])),
                    ][-1],
                )
                expected[i] = best_seq_id, sum(sequences[best_seq_id])
                sequences[best_seq_id].append(lengths[i])
    assert (
        dict(enumerate(zip(*packing.place(np.array(lengths), SMALL_PARAMS))))
        == expected
    )


def test_packing_round_trip_restores_all_documents(spark, path, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 4000),
        *[generate_text(seed, 9) for seed in range(60)],
    ]
    chunks_by_doc = defaultdict(dict)
    for row in to_records(
        packing.build_sequences(
            packing.split_documents(
                make_documents_df(spark, texts), path, SMALL_PARAMS
            ),
            SMALL_PARAMS,
        )
    ):
        assert (
            len(row["input_ids"])
            == row["n_tokens"]
            == sum(row["lengths"])
            <= SMALL_PARAMS.capacity
        )
        assert row["cost"] == pytest.approx(sum(map(SMALL_PARAMS.cost, row["lengths"])))
        end_offsets = accumulate(row["lengths"])
        for doc_id, start, length, end in zip(
            row["doc_ids"], row["starts"], row["lengths"], end_offsets
        ):
            chunks_by_doc[doc_id][start] = row["input_ids"][end - length : end]
    restored_ids = [
        sum((ids for _, ids in sorted(chunks_by_doc[doc_id].items())), [])
        for doc_id in range(len(texts))
    ]
    assert restored_ids == list(map(plain_ids, texts))


def test_packing_plan_is_independent_of_partitioning(spark, path):
    docs_df = make_documents_df(
        spark, [generate_text(seed % 30, 9) for seed in range(90)]
    )
    chunk_dfs = [
        packing.split_documents(df, path, SMALL_PARAMS)
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert_same_rows(*[packing.assign_sequences(df, SMALL_PARAMS) for df in chunk_dfs])


def test_duplicate_rows_are_preserved_without_shard_skew(spark, path):
    chunks_df = packing.split_documents(
        make_documents_df(spark, ["a"] * 300, [None] * 300), path, SMALL_PARAMS
    )
    shard_sizes = Counter(row.shard for row in chunks_df.collect())
    assert (
        shard_sizes.total() == 300
        and max(shard_sizes.values()) < 3 * SMALL_PARAMS.shard_documents
    )


def test_packing_plan_has_contiguous_offsets_and_low_padding(
    spark, medium_dir, plain_ids
):
    token_ids_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in jobs.read_table(spark, medium_dir).collect()
    }
    seq_lengths = Counter()
    for chunk in jobs.packing_plan(spark, medium_dir).sort("offset").collect():
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.offset, chunk.doc_tokens) == (
            seq_lengths[chunk.sequence_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) == 2048
    assert (
        seq_lengths.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 2048 * len(seq_lengths)
    )
