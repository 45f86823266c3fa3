"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All stages except
the last preserve the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm import jobs, packing, repetition, secret_scan, simhash, toxicity
from shelfcast.llm.tokens import resolve_tokenizer_path
from shelfcast.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive or very short documents, including those with null or empty text."""
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No documents are dropped."""
    return (
        secret_scan.redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .to(docs.schema.toNullable())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return one row per training sequence, with its source `doc_ids`."""
    return packing.build_sequences(
        packing.split_documents(docs, resolve_tokenizer_path(jobs.BYTE_BPE_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_repetitive),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
