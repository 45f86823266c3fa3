"""Test data and DataFrame builders for the corpus tests. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "\n\nÉté à Zürich  İstanbul K\x1c \x85 next   line\x00end",
    "😀 漢字かな é ▁marker <|endoftext|> it's  \n 'll",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "#*$%&|<> " * 30,
    "x" * 3000,
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences and lines of random pseudo-words mixed with a few stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        syllables = rng.choices(
            ["ba", "ne", "ri", "ko", "lu", "sé", "an", "ch", "ve", "zo"],
            k=rng.randint(2, 4),
        )
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(syllables)
        )

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [12, 1, 0.5])[0]
        for _ in range(n_words)
    ).strip()


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )
    return (
        spark.createDataFrame(table, schema)
        if rows
        else spark.createDataFrame([], schema).limit(0)
    )


def make_documents_df(
    spark: SparkSession, texts: list, doc_ids: list | None = None
) -> DataFrame:
    return make_df(
        spark,
        "doc_id long, text string",
        list(zip(doc_ids or range(len(texts)), texts)),
    ).coalesce(2)


def evaluate_per_text(spark: SparkSession, texts: list, column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    table = (
        make_documents_df(spark, texts)
        .select("doc_id", column.alias("value"))
        .toArrow()
    )
    return table.sort_by("doc_id")["value"].to_pylist()
