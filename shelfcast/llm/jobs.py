"""Corpus jobs. Each applies one operator with default settings to a full table in `data_dir`.

`documents` has `doc_id` and `text`. `labels` has `doc_id` and 0/1 `quality` and `toxic` labels for some documents.
`conversations` has `conv_id`, `turn`, `role` and `text`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfcast.llm import (
    licenses,
    merkle,
    packing,
    quality_classifier,
    quotations,
    repetition,
    secret_scan,
    segmentation,
    simhash,
    toxicity,
)
from shelfcast.llm.labelled import is_held_out
from shelfcast.llm.tokens import resolve_tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# (number of folds, holdout fold). The holdout fold is excluded from training so it can be used to measure accuracy.
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(*holdout))
    return labels.select("doc_id", col(name).alias("label"))


def _select_predictions(
    docs: DataFrame, result: Column, holdout: tuple[int, int], *extra_cols: Column
) -> DataFrame:
    predicted = (col("result.score") >= 0.5).cast("int")
    return docs.select("doc_id", result.alias("result")).select(
        "doc_id",
        is_held_out(*holdout).alias("held_out"),
        "result.score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, duplicate line and n-gram fractions, and whether it passes the filter."""
    metrics = read_table(spark, data_dir).select(
        "doc_id", repetition.repetition_metrics("text").alias("measures")
    )
    return metrics.select("doc_id", "measures.*")


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = packing.split_documents(
        read_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    assignments = packing.assign_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return assignments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample four distinct SentencePiece encodings per document, with inclusion scores and a round-trip check."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return segmentation.sample_segmentations(read_table(spark, data_dir), model_path)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans without their values, plus counts and a span digest for known formats."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    scanned = read_table(spark, data_dir).select(
        "doc_id", secret_scan.find_secrets("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_SHAPES
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.KNOWN_SHAPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout fold."""
    return toxicity.fit(
        read_table(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the term mentions that contributed to it."""
    result = toxicity_model(spark, data_dir).score("text")
    return _select_predictions(
        read_table(spark, data_dir), result, TOXICITY_HOLDOUT, col("result.mentions")
    )


def merkle_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's Merkle `tree`, to be stored and diffed against a later version."""
    return read_table(spark, data_dir).select(
        "doc_id", merkle.tree("text").alias("tree")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, in reply order and with quotations removed."""
    return quotations.format_transcripts(
        quotations.order_replies(read_table(spark, data_dir, "conversations"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document, with the supporting sentences."""
    return licenses.scan_licenses(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, passage count, and zero-based index of its highest-attention passage."""
    docs = read_table(spark, data_dir)
    model = quality_classifier.fit(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    attention = col("result.attention")
    top_passage = array_position(attention, array_max(attention)) - 1
    extra_cols = size(attention).alias("n_passages"), top_passage.alias("top_passage")
    return _select_predictions(docs, model.score("text"), QUALITY_HOLDOUT, *extra_cols)
