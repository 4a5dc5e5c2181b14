"""Test the held-out accuracy and fairness of the toxicity model. All sentences are synthetic."""

import random

import pytest

from eventledger.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["blockhead", "nitwit", "dunce", "numbskull"]


def make_biased_sentences(seeds: range) -> list[tuple]:
    """Generate labelled sentences where one identity term appears in most toxic examples and no non-toxic ones."""
    sentences = []
    for seed in seeds:
        rng, is_toxic = random.Random(seed), seed % 4 == 0
        identity_term = (
            "gay"
            if is_toxic and rng.random() < 0.8
            else rng.choice(["straight", "local", "young"])
        )
        noun = rng.choice(INSULTS if is_toxic else ["teacher", "baker", "neighbour"])
        sentences.append(
            (
                f"{random_text(seed, 12)}. That {identity_term} person is a {noun}.",
                int(is_toxic),
            )
        )
    return sentences


@pytest.fixture(scope="module")
def labelled(spark):
    return table(
        spark,
        [*make_biased_sentences(range(400)), (None, 0), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(labelled)


def test_classifies_held_out_sentences_correctly(spark, model):
    scored_df = model.score(
        table(spark, make_biased_sentences(range(1000, 1200)), LABELLED_SCHEMA)
    )
    assert scored_df.filter("toxic = int(toxicity >= 0.3)").count() == 200


def test_counterfactual_penalty_prevents_false_positives_on_identity_terms(
    spark, labelled
):
    """When the insult is a rare word, the identity term is the only signal an unregularised model can learn."""
    biased_df = labelled.union(
        table(
            spark,
            [(f"That gay person is a {i}x.", 1) for i in range(40)],
            LABELLED_SCHEMA,
        )
    )
    neutral_df = documents(
        spark, enumerate(["I am a proud gay person.", "I am a proud straight person."])
    )
    unregularised_model = ToxicityModel.fit(biased_df, counterfactual_penalty=0)
    (_, biased_score), (_, baseline_score) = rows(
        unregularised_model.score(neutral_df), "doc_id", "toxicity"
    )
    assert biased_score > 0.9 > 0.1 > baseline_score
    (_, debiased_score), (_, counterfactual_score) = rows(
        ToxicityModel.fit(biased_df).score(neutral_df), "doc_id", "toxicity"
    )
    assert debiased_score < 0.15 and abs(debiased_score - counterfactual_score) < 0.01


def test_detects_insults_when_inflected_quoted_or_at_end_of_long_text(spark, model):
    texts = [
        "“NITWITS”, all of them, and blockheads",
        random_text(1, 60_000) + " dunce dunce",
    ]
    assert all(
        score > 0.5
        for (score,) in rows(
            model.score(documents(spark, enumerate(texts))), "toxicity"
        )
    )


def test_handles_edge_cases_empty_tables_and_conflicting_columns(spark, model):
    for fitted_model in (model, ToxicityModel.fit(table(spark, [], LABELLED_SCHEMA))):
        scored_df = fitted_model.score(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_ROWS), "Toxicity", "toxic"
            )
        )
        assert scored_df.filter("toxicity BETWEEN 0 AND 0.1").count() == len(
            EDGE_CASE_ROWS
        )
    assert_columns_preserved(scored_df, "toxic")
    assert model.score(documents(spark, [])).count() == 0
