"""Tests for fuzzy matching (against edit distance) and toxicity scoring (on held-out data). The insults are made up."""

import random
import string

import pyarrow as pa
import pytest

from shelfcast.llm import jobs, lexicon, toxicity
from shelfcast.llm.labelled import labelled_sample
from shelfcast.llm.lexicon import Lexicon
from shelfcast.llm.near_copies import group_near_duplicates
from shelfcast.llm.toxicity import ToxicityParams
from shelfcast.llm.words import Chunk
from tests.helpers import to_records
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    evaluate_per_text,
    generate_text,
)

INSULTS = ["grumblewart", "dunderfop", "mudwit"]
LABELS_SCHEMA = "doc_id long, label int"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("table_cells", [lexicon.MAX_TABLE_CELLS, 200])
def test_automata_match_exactly_the_words_within_each_terms_max_distance(
    monkeypatch, table_cells
):
    monkeypatch.setattr(lexicon, "MAX_TABLE_CELLS", table_cells)
    rng = random.Random(3)
    terms, words = (
        {"".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(n)}
        for n in (60, 400)
    )
    terms, words = [*sorted(terms), "a" * 29], [
        *sorted(words),
        *["a" * n for n in range(26, 34)],
        "z",
    ]
    max_distances = [*rng.choices(range(3), k=len(terms) - 1), 2]
    matches = Lexicon(terms, max_distances).match(Chunk.of_code_points(pa.array(words)))
    pairs = [
        (i, j, edit_distance(word, term))
        for i, word in enumerate(words)
        for j, term in enumerate(terms)
    ]
    assert sorted(zip(*matches)) == [
        (i, j, distance) for i, j, distance in pairs if distance <= max_distances[j]
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    insults = [
        " ".join(rng.sample(INSULTS, rng.randint(1, 2))) if seed % 4 == 0 else ""
        for seed in range(400)
    ]
    texts = [
        f"{generate_text(seed, 20)} {insult} {generate_text(-seed, 20)} midwit"
        for seed, insult in enumerate(insults)
    ]
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    return toxicity.fit(
        make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_terms_match_misspellings_but_not_benign_words(spark, model):
    fitted_lexicon = model.terms.lexicon
    assert (
        dict(zip(fitted_lexicon.terms, fitted_lexicon.radii)).items()
        >= {"grumblewart": 2, "mudwit": 0}.items()
    )
    texts = [
        "é GRUMBLEW4RT!",
        "such a dundrfop",
        "gr*mblewarts",
        "a midwit",
        generate_text(999),
        "",
        None,
    ]
    scored = evaluate_per_text(spark, texts, model.score("text"))
    assert [row["score"] >= 0.5 for row in scored] == [True] * 3 + [False] * 4
    assert (
        scored[0]["mentions"][0].items()
        >= {"term": "grumblewart", "start": 2, "end": 13, "distance": 1}.items()
    )


def test_distinguishes_quoted_insults_from_direct_abuse(spark, model):
    expected = {
        "you dunderfop": True,
        "it's a dunderfop, isn't it": True,
        '"Hello" dunderfop "goodbye"': True,
        'an open mark " at the end': False,
        'dunderfop" closes nothing': True,
        'He said "what a dunderfop" and left': False,
        "le mot « dunderfop » est rare": False,
        "> you dunderfop\nPlease stay polite.": False,
    }
    assert [
        row["score"] >= 0.5
        for row in evaluate_per_text(spark, list(expected), model.score("text"))
    ] == [*expected.values()]


def test_detects_abuse_at_end_of_long_text(spark, model):
    (scored,) = evaluate_per_text(
        spark,
        ["the and of " * 250_000 + "you dunderfop, you mudwit"],
        model.score("text"),
    )
    assert scored["score"] >= 0.5


def test_fit_without_labels_uses_only_seed_terms(spark):
    model = toxicity.fit(
        make_documents_df(spark, ["a"]),
        make_df(spark, LABELS_SCHEMA, []),
        ToxicityParams(seed_terms=("Mudwit",)),
    )
    scored = evaluate_per_text(
        spark, ["you mudwit, mudwitt, m0dwit", generate_text(1)], model.score("text")
    )
    assert [row["score"] >= 0.5 for row in scored] == [True, False]


def test_labelled_sample_respects_limit_and_drops_duplicates_and_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, ["b", "a", None, "c", "d", "e", "a"], [1, 1, 2, 3, 4, None, 5]
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (5, 1)],
    )
    assert sorted(labelled_sample(docs_df, labels_df, 10).drop("draw").collect()) == [
        ("", 0),
        ("a", 1),
    ]
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


def generate_rare_words(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(n_words)]


def fit_toxicity_model(
    spark, toxic_texts: list[str], benign_texts: list[str]
) -> toxicity.ToxicityModel:
    labels = list(enumerate([1] * len(toxic_texts) + [0] * len(benign_texts)))
    return toxicity.fit(
        make_documents_df(spark, toxic_texts + benign_texts),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_lexicon_includes_all_predictive_words_without_size_limit(spark):
    rng = random.Random(6)
    insults = generate_rare_words(rng, 6000)
    toxic_texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(10)]
    model = fit_toxicity_model(
        spark,
        toxic_texts,
        [" ".join(generate_rare_words(rng, 600)) for _ in range(200)],
    )
    assert sorted(model.terms.lexicon.terms) == sorted(insults)
    assert all(
        len(row["mentions"]) == 1
        for row in evaluate_per_text(spark, insults, model.score("text"))
    )


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    rng = random.Random(7)
    benign_words = generate_rare_words(rng, 2500)
    # Synthetic near-duplicates, each with about 2% of its words replaced.
    near_duplicates = [
        [
            word if rng.random() > 0.02 else rng.choice(benign_words)
            for word in benign_words
        ]
        for _ in range(150)
    ]
    distinct_toxic_texts = [
        f"{generate_text(seed, 40)} {INSULTS[seed % 3]}" for seed in range(60)
    ]
    toxic_texts = distinct_toxic_texts + [
        " ".join([*words, "dunderfop"]) for words in near_duplicates
    ]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(seed) for seed in range(60, 460)]
    )
    assert set(INSULTS) <= set(model.terms.lexicon.terms) and not set(
        benign_words
    ) & set(model.terms.lexicon.terms)
    scored = evaluate_per_text(
        spark,
        [*[f"you {insult}" for insult in INSULTS], " ".join(benign_words)],
        model.score("text"),
    )
    assert [row["score"] >= 0.5 for row in scored] == [True, True, True, False]


def test_near_duplicates_are_grouped_transitively_unless_labels_differ(spark):
    words = generate_rare_words(random.Random(8), 600)
    chain = [" ".join(words[start : start + 200]) for start in range(0, 400, 20)]
    texts = [
        *chain,
        chain[0].upper(),
        f"{chain[0]} mudwit",
        generate_text(1),
        "one",
        "two",
        None,
    ]
    labels = [(doc_id, int(doc_id == 21)) for doc_id in range(len(texts))]
    groups = group_near_duplicates(
        labelled_sample(
            make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels), 100
        )
    )
    assert sorted(groups.sizes) == [1] * 5 + [21] * 21


def test_held_out_recall_and_specificity_meet_thresholds(spark, medium_dir):
    scores_df = jobs.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = to_records(
        scores_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    )
    toxic_correct, benign_correct = (
        [row["predicted"] == label for row in rows if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_correct) >= 0.7 * len(toxic_correct) > 0 and sum(
        benign_correct
    ) >= 0.97 * len(benign_correct)
