"""Reconstruct clean conversations from email and forum threads that contain quoted replies.

Lines starting with `>` are quotes, and the number of markers is the quote level. Quoted sentences are
normalized, hashed and joined to the messages where they first appeared, which identifies each message's
parent. The quotes are then removed and the messages are arranged in reply order.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    inline,
    lit,
    md5,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from shelfcast.llm.arrays import apply_in_chunks
from shelfcast.llm.threads import depth_first_positions
from shelfcast.llm.words import to_python_strings
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.scratch import materialize

MESSAGES_PER_PART = 256
MESSAGE_TEMPLATE = "<|%s|>\n%s\n"

QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
SENTENCE_END = re.compile(r"[.!?]\s")
WORD = re.compile(r"[^\W_]+")

# Matches attribution lines such as "On Monday, Sam wrote:" in English, German, French or Spanish.
ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)

PASSAGE_TYPE = pa.struct(
    [("level", pa.int32()), ("digest", pa.int64()), ("n_chars", pa.int32())]
)
PARSED_MESSAGE_TYPE = pa.struct(
    [("text", pa.string()), ("passages", pa.list_(PASSAGE_TYPE))]
)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return the quote level and content of each line, skipping attribution lines that introduce a quote."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if not (next_level > level and ATTRIBUTION.search(content)):
            lines.append((level, content))
        next_level = level if content.strip() else next_level
    return lines[::-1]


def _extract_passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, int, int]]:
    """Yield (level, digest, length) for each sentence, to match rewrapped quotes, and each line, to match partial ones."""
    for level, block in groupby(lines, key=itemgetter(0)):
        contents = [content.casefold() for _, content in block]
        for passage in (*SENTENCE_END.split(" ".join(contents)), *contents):
            if normalized := " ".join(WORD.findall(passage)):
                yield level, xxh64_intdigest(normalized) - 2**63, len(normalized)


def _parse_message(text: str) -> tuple[str, list]:
    lines = _parse_quote_levels(text)
    unquoted = [content for level, content in lines if level == 0]
    return (
        text if len(unquoted) == len(lines) else "\n".join(unquoted).strip("\r\n")
    ), list(dict.fromkeys(_extract_passages(lines)))


def parse_message(text: Column | str) -> Column:
    """Parse a message into a struct of its unquoted `text` and all of its distinct `passages`.

    Each passage has a quote `level` (0 if unquoted), a `digest` and `n_chars`. A text without quotes is
    returned unchanged, and a null text is treated as empty.
    """

    @arrow_udf(from_arrow_type(PARSED_MESSAGE_TYPE))
    def parse_quotations(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: pa.array(
                list(map(_parse_message, to_python_strings(chunk))), PARSED_MESSAGE_TYPE
            ),
            texts,
        )

    return parse_quotations(text)


def _resolve_quotes(messages: DataFrame) -> DataFrame:
    """For each `node` with a resolvable quote, return its `quotes` and the outermost one's source node as `quoted`."""
    passages = messages.select("conv_id", "node", "turn", inline("passages"))
    first_occurrence = struct(F.min("node").alias("node"), F.min("turn").alias("turn"))
    sources = (
        passages.where("level = 0")
        .groupBy("conv_id", "digest")
        .agg(first_occurrence.alias("source"))
    )
    candidates = (
        join_lookup(passages.where("level > 0"), sources, ["conv_id", "digest"])
        .where(col("source.node") < col("node"))
        .groupBy("node", "level", "source")
        .agg(F.sum("n_chars").alias("n_chars"))
    )
    best_sources = candidates.groupBy("node", "level").agg(
        F.max(struct("n_chars", "source")).source.alias("source")
    )
    return best_sources.groupBy("node").agg(
        min_by("source.node", "level").alias("quoted"),
        sort_array(collect_list(struct("level", "source.turn"))).alias("quotes"),
    )


def order_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and assign their positions in reply order.

    `quotes` lists, for each level, the earlier turn where most of the quoted text first appeared. A message's
    parent is the outermost of those turns, falling back to the previous message. `position` is the zero-based
    depth-first order, with earlier replies first, and `reply_to` is the position of the parent.

    Identical rows are deduplicated and other columns are ignored. Null turns sort last, ties on `turn` are broken
    by a content hash, null texts are treated as empty, and rows with a null `conv_id` form one conversation.
    """
    key = unhex(md5(to_json(struct("conv_id", "turn", "role", "text")))).alias("key")
    keyed = messages.select(
        key, "conv_id", "turn", "role", parse_message("text").alias("parsed")
    )
    parsed = materialize(keyed.select("key", "conv_id", "turn", "role", "parsed.*"))

    def select_deduplicated(*columns: str) -> DataFrame:
        """Deduplicate by key, selecting only `columns` so the text is not shuffled until the order is known."""
        return parsed.select("key", *columns).dropDuplicates(["key"])

    numbered = with_row_number(
        select_deduplicated("conv_id", "turn"),
        ["conv_id", asc_nulls_last("turn"), "key"],
        "node",
    )
    node_ranges = numbered.groupBy("conv_id").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    previous_node = when(col("node") > col("first"), col("node") - 1)
    nodes = materialize(
        join_lookup(numbered.select("conv_id", "node"), node_ranges, "conv_id")
        .join(
            _resolve_quotes(select_deduplicated("passages").join(numbered, "key")),
            "node",
            "left",
        )
        .select(
            "node",
            "first",
            "size",
            coalesce("quoted", previous_node).alias("parent"),
            "quotes",
        )
    )

    # Linear conversations, where every message replies to the previous one, need no reordering.
    branching_convs = nodes.where("parent < node - 1").select("first").distinct()
    reordered = depth_first_positions(
        materialize(join_lookup(nodes.drop("quotes"), branching_convs, "first"))
    )
    position = coalesce("position", col("node") - col("first"))
    positioned = materialize(
        nodes.join(reordered, "node", "left").withColumn("position", position)
    )
    parents = positioned.select(
        col("node").alias("parent"), col("position").alias("reply_to")
    )
    # Give each root message a unique, non-matching join key to avoid skew on null parents.
    with_reply_to = join_lookup(
        positioned.withColumn("parent", coalesce("parent", -col("node"))),
        parents,
        "parent",
        "left",
    )
    return (
        select_deduplicated("role", "text")
        .join(numbered.join(with_reply_to, "node"), "key")
        .select(
            "conv_id",
            "position",
            "turn",
            "reply_to",
            "role",
            "text",
            coalesce("quotes", array()).alias("quotes"),
        )
    )


def format_transcripts(
    ordered_messages: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of `order_replies` as training text, filling `template` with each role and text.

    Long conversations are split into parts to bound the row size. Returns `conv_id`, `part`, the messages'
    `turns` and `reply_to` positions, the resolved quote count `n_quotes`, and `transcript`. A null role is
    rendered as "unknown".
    """
    line = format_string(template, coalesce("role", lit("unknown")), "text")
    part = call_function("div", col("position"), lit(messages_per_part))
    messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", line.alias("line")))
    )
    return ordered_messages.groupBy("conv_id", part.alias("part")).agg(
        messages.turn.alias("turns"),
        messages.reply_to.alias("reply_to"),
        F.sum(size("quotes")).alias("n_quotes"),
        array_join(messages.line, "").alias("transcript"),
    )
