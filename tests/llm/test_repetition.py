"""Tests for repetition metrics against a brute-force n-gram count."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import repetition
from shelfcast.llm.repetition import RepetitionRules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_per_text,
    generate_text,
)


def compute_reference_metrics(text: str | None, rules: RepetitionRules) -> dict:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = (text or "").split("\n")
    n_chars = len("".join(words))

    def get_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or first_index[ngram] < i)
        ]
        return {i + offset for i in starts for offset in range(n)}

    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    line_share = len("".join(split_words(" ".join(duplicate_lines)))) / (n_chars or 1)
    shares = {
        n: sum(len(words[i]) for i in get_repeated_positions(n, False)) / (n_chars or 1)
        for n in rules.max_ngram_shares
    }
    n_repeat_words = len(get_repeated_positions(rules.window, True))
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    within_limits = line_share <= rules.max_line_share and all(
        shares[n] <= rules.max_ngram_shares[n] for n in shares
    )
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
        "dup_line_share": line_share,
        **{f"dup_{n}gram_share": share for n, share in shares.items()},
    }


@pytest.mark.parametrize(
    "rules",
    [RepetitionRules(), RepetitionRules(window=2, max_ngram_shares={3: 0.5, 1: 0.9})],
)
def test_metrics_match_reference_implementation(spark, rules):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bé ", "c\n", "\n"], k=rng.randrange(200)))
        for _ in range(60)
    ]
    long_text = " ".join(generate_text(seed % 70, 2000) for seed in range(90)).replace(
        "\n", " "
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        long_text,
        generate_text(1),
        generate_text(1),
    ]
    metrics = evaluate_per_text(
        spark, texts, repetition.repetition_metrics("text", rules)
    )
    assert metrics == [compute_reference_metrics(text, rules) for text in texts]


def test_ngram_coverage_rejects_repetitive_text_that_passes_base_rules(spark):
    repeated_phrase = (
        "incomprehensibly extraordinary responsibilities notwithstanding circumstances"
    )
    repetitive_text = " ".join(
        f"{generate_text(seed, 12)} {repeated_phrase}" for seed in range(6)
    )
    metrics = evaluate_per_text(
        spark,
        [repetitive_text, generate_text(2)],
        repetition.repetition_metrics("text"),
    )
    assert [(row["base_failed"], row["kept"]) for row in metrics] == [
        (False, False),
        (False, True),
    ]
    assert [
        row.doc_id
        for row in repetition.drop_repetitive(
            make_documents_df(spark, [repetitive_text, generate_text(2)])
        ).collect()
    ] == [1]
