"""Test the held-out accuracy of the two-stage language identification model."""

import random

import pytest

from eventledger.llm import language_id
from eventledger.llm.language_id import LanguageModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELLED_SCHEMA = "text string, lang string"
WORDS_BY_LANGUAGE = {
    "en": "the house is not very big and we have water with bread for night",
    "de": "das haus ist nicht sehr groß und wir haben wasser mit brot für nacht",
    "nl": "het huis is niet erg groot en wij hebben water met brood voor nacht",
    "es": "la casa no es muy grande y tenemos agua con pan para noche",
    "pt": "a casa não é muito grande e temos água com pão para noite",
    "el": "το σπίτι δεν είναι πολύ μεγάλο και έχουμε νερό με ψωμί",
}


def make_sentences(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (" ".join(rng.choices(words.split(), k=8)), lang)
        for lang, words in WORDS_BY_LANGUAGE.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "xx"),
        ("123", "xx"),
        ("no label", None),
        *[("the house", "en")] * 500,
    ]
    return LanguageModel.fit(
        table(spark, make_sentences(1, 60) + edge_cases, LABELLED_SCHEMA),
        max_examples=50,
    )


def test_groups_languages_by_family_and_classifies_held_out_sentences(spark, model):
    families = {
        family.name: (family.languages, len(family.between_pairs))
        for family in model.families
    }
    assert families == {
        "germanic": (("de", "en", "nl"), 3),
        "romance": (("es", "pt"), 1),
        "el": (("el",), 0),
    }
    predictions_df = model.predict(table(spark, make_sentences(2, 50), LABELLED_SCHEMA))
    assert predictions_df.filter("lang = language AND confidence > 0.5").count() >= 294


def test_handles_edge_cases_empty_tables_and_conflicting_columns(spark, model):
    predictions_df = model.predict(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "Language", "family", "rank"
        )
    )
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.language in WORDS_BY_LANGUAGE and 0 < row.confidence <= 1
            if has_letter
            else row[-3:] == ("und", "und", 0)
        )
    assert_columns_preserved(predictions_df, "rank")
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labelled", "answer"), [([], ("und", 0.0)), ([("only this", "xx")], ("xx", 1.0))]
)
def test_predicts_with_zero_or_one_training_language(spark, labelled, answer):
    predictions_df = LanguageModel.fit(table(spark, labelled, LABELLED_SCHEMA)).predict(
        documents(spark, [(1, "anything")])
    )
    assert rows(predictions_df, "language", "confidence") == [answer]


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        LanguageModel.fit(table(spark, make_sentences(1, 1), LABELLED_SCHEMA))
