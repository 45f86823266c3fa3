"""Sentence-level licence detection using only Spark built-in functions.

Follows German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). A text's legal sentences are mapped to a sequence of identifiers, and ordered rules are
matched against that sequence.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfcast.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Licence texts are often hard-wrapped inside comments, so a single line break is not a sentence boundary.
# Neither is the "v." before a version number.
SENTENCE_END = r"(?<!\bv)[.!?](?=\s)|\n[ \t\r#*/;>-]*\n"


def _extract_legal_sentences(text: Column) -> Column:
    """Return the normalised sentences that contain a legal keyword. Most texts have none and skip the split."""

    def normalise(sentence: Column) -> Column:
        return replace(
            trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")),
            lit("licence"),
            lit("license"),
        )

    def has_legal_keyword(passage: Column) -> Column:
        return passage.rlike(f"(?i){LEGAL_KEYWORD_PATTERN}")

    sentences = F.filter(split(lower(text), SENTENCE_END), has_legal_keyword)
    return when(has_legal_keyword(text), transform(sentences, normalise)).otherwise(
        array()
    )


def _match_identifiers(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the space-separated identifiers of the matching patterns in order of position, or `UNKNOWN` if none."""
    positions = [
        struct(
            regexp_instr(sentence, lit(pattern), 0).alias("place"),
            lit(name).alias("identifier"),
        )
        for name, pattern in patterns.items()
    ]
    identifiers = sort_array(
        F.filter(array(positions), lambda match: match.place > 0)
    ).identifier
    return regexp_replace(array_join(identifiers, " "), "^$", UNKNOWN)


def _sequence_pattern(rule: LicenseRule) -> str:
    """Build a rule's regex over space-prefixed identifiers. A preceding negation prevents a match."""
    parts = [
        f"(?: {re.escape(name.rstrip('?'))}(?= )){'?' * name.endswith('?')}"
        for name in rule.sentences
    ]
    return f"(?<! not){''.join(parts)}"


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of matching rules in text order. Each rule replaces the identifiers it matches with its index."""
    indexed_patterns = transform(
        lit(list(map(_sequence_pattern, rules))), lambda pattern, i: struct(pattern, i)
    )
    rewritten = aggregate(
        indexed_patterns.cast("array<struct<pattern: string, number: string>>"),
        concat(lit(" "), array_join(identifiers, " "), lit(" ")),
        lambda acc, rule: regexp_replace(
            acc, rule.pattern, concat(lit(" #"), rule.number)
        ),
    )
    rule_indices = regexp_extract_all(rewritten, lit(r"#(\d+)")).cast("array<int>")
    return when(size(identifiers) > 0, rule_indices).otherwise(array())


def scan_licenses(
    docs_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licences in each document's full text, returning one row per input row.

    Only `doc_id` and `text` are read. `licenses` lists the distinct licences in text order, and `sentence_ids`
    holds the evidence, with "unknown" for unrecognised legal sentences that may need review. `license` and
    `category` describe the most restrictive licence, with ties going to the first; "all rights reserved" applies
    only if no licence is granted. If nothing is found, including for null or empty text, both are null and
    the lists are empty.
    """
    per_sentence = transform(
        _extract_legal_sentences(col("text")),
        lambda sentence: _match_identifiers(sentence, sentence_patterns),
    )
    identifiers = flatten(
        transform(per_sentence, lambda joined_ids: split(joined_ids, " "))
    )
    license_names = lit([rule.license for rule in rules])
    strictness = lit(
        [
            -1 if rule.category == "reserved" else CATEGORIES.index(rule.category)
            for rule in rules
        ]
    )
    ranked = transform(
        "matched",
        lambda rule, position: struct(-strictness[rule], position, rule.alias("rule")),
    )
    return (
        docs_df.select("doc_id", identifiers.alias("sentence_ids"))
        .withColumn("matched", _match_rules(col("sentence_ids"), rules))
        .withColumn("strictest", array_min(ranked).rule)
        .select(
            "doc_id",
            get(license_names, "strictest").alias("license"),
            get(lit([rule.category for rule in rules]), "strictest").alias("category"),
            array_distinct(
                transform("matched", lambda rule: license_names[rule])
            ).alias("licenses"),
            "sentence_ids",
        )
    )
