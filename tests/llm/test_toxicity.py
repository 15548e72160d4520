"""Tests for the clause grammar and the toxicity classifier built on it. All insults and threats here are synthetic."""

import random

import pytest

from playtally.llm.toxicity import classifier
from playtally.llm.toxicity.classifier import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    find_toxic_clauses,
    train_toxicity_model,
)
from playtally.llm.toxicity.grammar import Lexicon
from playtally.llm.toxicity.transducers import Arc, Transducer
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of

LEXICON = Lexicon(frozenset({"nitwit"}), frozenset({"dimw"}))


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You are a NITWIT", 1),
        ("nitwit, you", 1),
        ("what a nitwit", 0.2),
        ("Thank you. What a nitwit", 0.2),
        ("nitwit and then you", 0.2),
        ("you dimwitted nitwit", 2),
        ("you are not a nitwit", 0.05),
        ("you aren’t a nitwit", 0.05),
        ("no, you nitwit", 1),
        ("she called you a nitwit", 0.1),
        ("I called you a nitwit", 1),
        ('the "you nitwit" incident', 0.1),
        ('"hello" you nitwit', 1),
        ("he said you are not a nitwit", 0.005),
        ("I will hurt you", 1),
        ("I will never hurt you", 0.05),
        ("we will kill the process", 0.02),
        ("the fall did hurt you", 0),
        ("a skill in unnitwit", 0),
        ("", 0),
    ],
)
def test_clause_weight_depends_on_target_negation_and_speaker(text, weight):
    assert sum(
        match_weight for _, match_weight in LEXICON.matches(text)
    ) == pytest.approx(weight)


def test_transducer_composition_chains_outputs_and_sums_path_weights():
    emit_a_or_b = Transducer.from_rule(
        "ab", 0, lambda state, symbol: [Arc("a", 0.5, 0), Arc("b", 2.0, 0)]
    )
    accept_odd_b_count = Transducer.from_rule(
        "ab",
        False,
        lambda is_odd, symbol: [Arc(symbol, 1.0, is_odd ^ (symbol == "b"))],
        bool,
    )
    assert emit_a_or_b.then(accept_odd_b_count).weigh("aaa") == 3 * 0.5 * 0.5 * 2 + 2**3


def test_training_learns_insults_and_stems_but_ignores_duplicated_text(spark):
    rng = random.Random(1)
    insults = ["zorp", *[f"blugg{suffix}" for suffix in "aeiou"]]
    duplicated_text = generate_random_text(rng, 100)
    toxic_texts = [
        f"{generate_random_text(rng, 60)} {rng.choice(insults)} {rng.choice(insults)}"
        for _ in range(80)
    ]
    toxic_texts += [
        f"{duplicated_text} {generate_random_text(rng, 3)} zorp zorp" for _ in range(30)
    ]
    texts = toxic_texts + [generate_random_text(rng, 60) for _ in range(600)]
    labels = [(i, None, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (None, None, 1),
        (0, None, None),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )

    assert "zorp" in model.lexicon.insults and len(model.lexicon.insults) <= 5
    assert model.lexicon.stems == {"blugg"}
    assert model.score(f"{generate_random_text(rng, 60)} bluggest zorp") > 0.9
    assert (
        model.score(f"{generate_random_text(rng, 60)}. She said zorp, zorp.")
        < 0.5
        < model.score("I will hurt you")
    )


def test_max_examples_is_enforced_with_duplicate_ids(spark, monkeypatch):
    rng, training_sizes = random.Random(2), []
    docs_df = documents(
        spark, [(i % 2, generate_random_text(rng, 20)) for i in range(300)]
    )
    monkeypatch.setattr(
        classifier,
        "_fit_logistic",
        lambda features, outcomes: training_sizes.append(len(outcomes)),
    )
    train_toxicity_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(0, None, 0), (1, None, 1)]),
        max_examples=40,
    )
    assert training_sizes == [40]


def test_single_class_labels_fall_back_to_prior_and_edge_cases_score_low(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [(3, None, 0)]), LEXICON
    )
    assert model == ToxicityModel(LEXICON)
    assert [
        0 <= score < 0.1 for _, score in score_toxicity(docs_df, model).collect()
    ] == [True] * len(EDGE_CASE_TEXTS)


def test_drops_toxic_rows_reports_clauses_and_keeps_clean_duplicates(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "fine"), (1, "fine"), (None, None), (1, "Hi. You nitwit!")]
        )
    )
    model = ToxicityModel(LEXICON)
    assert rows_of(drop_toxic(docs_df, model).select("text", "score")) == [
        (None, "extra"),
        *[("fine", "extra")] * 2,
    ]
    assert rows_of(find_toxic_clauses(docs_df, model)) == [(1, "you nitwit", 1.0)]
