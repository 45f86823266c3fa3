"""Test the pipeline on injected cases and all jobs on edge-case and empty tables. Insults and secrets are synthetic."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.tokens import resolve_tokenizer_path
from shelfcast.sources.scratch import materialize
from tests.helpers import assert_same_rows, to_records, side_by_side
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text

PER_DOCUMENT_JOBS = [
    jobs.repetition_report,
    jobs.secret_report,
    jobs.toxicity_scores,
    jobs.merkle_trees,
    jobs.near_duplicate_groups,
    jobs.license_report,
    jobs.quality_scores,
]
ALL_JOBS = [
    corpus_pipeline.run,
    jobs.packing_plan,
    jobs.sampled_segmentations,
    *PER_DOCUMENT_JOBS,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row digest group fingerprint score label kept count shard seed result a.b".split()
)


def write_corpus(
    spark, data_dir, texts: list, labels_by_doc: dict, doc_ids: list | None = None
) -> str:
    docs_df = make_documents_df(spark, texts, doc_ids).select(
        "*",
        lit(None).cast("string").alias("lang"),
        length("text").cast("long").alias("n_chars"),
        *[create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS],
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(doc_id, label, label) for doc_id, label in labels_by_doc.items()]
    make_df(spark, "doc_id long, quality int, toxic int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_only_its_injected_cases(spark, tmp_path):
    texts = [
        generate_text(seed, 60) + " you dunderfop, you mudwit" * (seed < 20)
        for seed in range(100)
    ]
    labels = {doc_id: int(doc_id < 20) for doc_id in range(100)}
    original_text = generate_text(100, 3000)
    texts += [
        "spam and eggs " * 50,
        None,
        original_text,
        original_text,
        original_text + " more",
    ]
    texts.append(f"{generate_text(101)} token = {'0a1b' * 10}")
    data_dir = write_corpus(spark, tmp_path, texts, labels)

    docs_df = source_df = jobs.read_table(spark, data_dir)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [100, 101], [103, 104], []]
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema == source_df.schema
        ids_before, ids_after = (
            sorted(row.doc_id for row in df.collect()) for df in (input_df, docs_df)
        )
        assert ids_after == [
            doc_id for doc_id in ids_before if doc_id not in dropped_ids
        ]
    redacted_doc = docs_df.filter("doc_id = 105").first()
    assert redacted_doc.text.endswith(
        "token = [SECRET]"
    ) and redacted_doc.n_chars == len(redacted_doc.text)

    sequences = to_records(corpus_pipeline.run(spark, data_dir))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_BPE_FILE))
    assert (
        sorted({doc_id for row in sequences for doc_id in row["doc_ids"]}) == ids_after
    )
    assert any(
        redacted_doc.text in tokenizer.decode(row["input_ids"]) for row in sequences
    )


def test_all_jobs_handle_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1)] * 3,
        generate_text(2),
        generate_text(3, 20_000),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 50, None]
    data_dir = write_corpus(
        spark, tmp_path, texts, {0: 0, 1: None, 3: 0, 4: 0, 50: 0, None: 1}, doc_ids
    )
    with side_by_side(ALL_JOBS, spark, data_dir) as futures:
        tables = {job: future.result() for job, future in futures.items()}
    assert all(
        Counter(tables[job]["doc_id"].to_pylist()) == Counter(doc_ids)
        for job in PER_DOCUMENT_JOBS
    )
    assert tables[jobs.packing_plan]["start"].to_pylist().count(0) == len(doc_ids)
    assert tables[jobs.sampled_segmentations]["sample_no"].to_pylist().count(0) == len(
        doc_ids
    )
    assert sum(tables[corpus_pipeline.run]["starts"].to_pylist(), []).count(0) == 3


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_all_jobs_handle_empty_corpus(spark, tmp_path, texts):
    with side_by_side(
        ALL_JOBS, spark, write_corpus(spark, tmp_path, texts, {})
    ) as futures:
        assert [futures[job].result().num_rows for job in ALL_JOBS] == [0] + [
            len(texts)
        ] * (len(ALL_JOBS) - 1)


@pytest.mark.parametrize(
    ("job", "n_folds", "fold"),
    [(jobs.toxicity_scores, 5, 0), (jobs.quality_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, n_folds, fold):
    texts = [
        generate_text(seed, 30) + " MUDWIT!!" * (seed % 4 == 0) for seed in range(80)
    ]
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in range(80)
    ]
    true_labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(80)}
    flipped_labels = {
        doc_id: label ^ is_held_out[doc_id] for doc_id, label in true_labels.items()
    }
    scores = (
        job(spark, write_corpus(spark, tmp_path / "true", texts, true_labels))
        .toArrow()
        .sort_by("doc_id")
    )
    assert scores["held_out"].to_pylist() == is_held_out
    assert_same_rows(
        job(spark, write_corpus(spark, tmp_path / "flipped", texts, flipped_labels)),
        scores,
    )
