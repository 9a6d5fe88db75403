import random

import pytest

from quotemill.llm.language import fit_languages, identify_languages
from tests.llm.support import make_corpus_df, preserves_extra_columns

LABELLED_TEXT_SCHEMA = "lang string, text string"

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ten su", "bb": "the ing er on sh", "cc": "же ни ко ва ст"}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_language_predictions(spark, model, texts):
    rows = identify_languages(
        make_corpus_df(spark, list(enumerate(texts))), model
    ).collect()
    assert preserves_extra_columns(rows)
    return rows


@pytest.fixture(scope="module")
def training():
    rows = [
        (language, generate_language_text(language, n, 100))
        for language in SYLLABLES
        for n in range(20)
    ]
    return [*rows, (None, "no label"), ("aa", None), ("digits", "123"), rows[0]]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(
        make_corpus_df(spark, training, LABELLED_TEXT_SCHEMA), dictionary_bytes=8000
    )


def test_dictionaries_are_bounded_and_do_not_depend_on_row_order(
    spark, training, model
):
    assert list(model.dictionaries) == ["aa", "bb", "cc"]
    assert all(7000 < len(content) <= 8000 for content in model.dictionaries.values())
    assert (
        fit_languages(
            make_corpus_df(spark, training[::-1], LABELLED_TEXT_SCHEMA),
            dictionary_bytes=8000,
        )
        == model
    )


def test_identifies_unseen_texts_case_insensitively(spark, model):
    languages = list(SYLLABLES) * 10
    texts = [
        generate_language_text(language, 100 + n, 15).upper()
        for n, language in enumerate(languages)
    ]
    rows = collect_language_predictions(spark, model, texts)
    assert [row.language for row in rows] == languages
    assert all(0.9 < row.score <= 1 for row in rows)


def test_scores_long_text_without_truncation(spark, model):
    text = f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('bb', 2, 80_000)}"
    assert collect_language_predictions(spark, model, [text])[0].language == "bb"


def test_returns_undetermined_for_low_margin(spark):
    same_text_rows = [
        (label, generate_language_text("aa", 1, 500))
        for label in ("rare", "usual", "usual")
    ]
    model = fit_languages(make_corpus_df(spark, same_text_rows, LABELLED_TEXT_SCHEMA))
    (row,) = collect_language_predictions(
        spark, model, [generate_language_text("aa", 2, 50)]
    )
    assert (row.best_guess, row.margin, row.score, row.language) == (
        "usual",
        0,
        0.5,
        "und",
    )


def test_returns_undetermined_for_non_alphabetic_text_or_empty_model(spark, model):
    rows = collect_language_predictions(spark, model, [None, "", "12 ?!", "🙂"])
    rows += collect_language_predictions(
        spark, fit_languages(make_corpus_df(spark, [], LABELLED_TEXT_SCHEMA)), ["words"]
    )
    assert [(row.best_guess, row.score) for row in rows] == [("und", 0)] * 5
    assert collect_language_predictions(spark, model, []) == []
