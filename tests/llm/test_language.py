from random import Random

import pytest

from fenceline.llm.language import fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    TEXTS_DDL,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

LABELLED_DDL = "lang string, text string"


@pytest.fixture(scope="module")
def model(frame):
    rng = Random(0)
    labelled = [
        (lang, generate_text(rng, 300, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    return fit_language_model(
        frame(
            [*labelled, (None, "unlabelled"), ("north", None), ("mute", "123")],
            LABELLED_DDL,
        )
    )


def identify(model, frame, *texts):
    return sorted(model.identify(frame(enumerate(texts), TEXTS_DDL)).collect())


def test_monolingual_texts_get_a_single_language_at_any_length(model, frame):
    rng = Random(1)
    cases = [
        (lang, generate_text(rng, count, lang).upper())
        for lang in SYLLABLES
        for count in (3, 20, 200, 100_000)
    ]
    predictions = identify(model, frame, *(text for _, text in cases))
    assert model.languages == ("east", "north", "south")
    assert [(row.lang_pred, row.lang_shares) for row in predictions] == [
        (lang, {lang: 1.0}) for lang, _ in cases
    ]
    assert all(0.99 < row.lang_score <= 1 for row in predictions)


def test_language_shares_are_computed_over_the_whole_text(model, frame):
    rng = Random(2)
    segments = {
        lang: generate_text(rng, count, lang)
        for lang, count in {"north": 300, "east": 100, "south": 600}.items()
    }
    letter_counts = {
        lang: len(text.replace(" ", "")) for lang, text in segments.items()
    }
    [prediction] = identify(model, frame, " ".join(segments.values()))
    assert prediction.lang_pred == "south"
    expected_shares = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    assert prediction.lang_shares == pytest.approx(expected_shares, abs=0.02)
    assert prediction.lang_score == pytest.approx(prediction.lang_shares["south"])


def test_rejects_texts_without_letters_or_in_unknown_languages(model, frame):
    texts = [
        None,
        "",
        "12 + 3 = 15 … ©😀",
        "ภาษาไทยเป็นภาษา",
        "xkcd qzvw jjfp vvbx",
        "than sting",
        "than sting",
    ]
    predictions = identify(model, frame, *texts)
    assert [
        (row.lang_pred, row.lang_score, row.lang_shares) for row in predictions[:3]
    ] == [("und", 0.0, {})] * 3
    assert all(
        row.lang_pred in model.languages and row.lang_shares == {"und": 1.0}
        for row in predictions[3:5]
    )

    df = with_conflicting_columns(
        frame([(None, text) for text in texts], TEXTS_DDL), "lang_pred", "lang_score"
    )
    identified_df = model.keep_identified(df)
    assert rows(identified_df) == rows(df.filter("text = 'than sting'"))
    assert "Exchange" not in get_physical_plan(identified_df)
    assert model.identify(df).columns == [*df.columns, "lang_shares"]


def test_language_ties_are_broken_alphabetically(frame):
    tied_model = fit_language_model(
        frame([("b", "same words"), ("a", "same words")] * 9, LABELLED_DDL)
    )
    [prediction] = identify(tied_model, frame, "same words")
    assert (prediction.lang_pred, prediction.lang_score) == ("a", pytest.approx(0.5))


def test_handles_empty_training_set_and_empty_input(model, frame):
    untrained_model = fit_language_model(frame([], LABELLED_DDL))
    assert [row.lang_pred for row in identify(untrained_model, frame, "words")] == [
        "und"
    ]
    assert rows(
        untrained_model.keep_identified(
            frame([(1, "words"), (2, "42"), (3, None)], TEXTS_DDL)
        )
    ) == [(1, "words")]
    assert identify(model, frame) == []


def test_keeps_multilingual_texts_in_target_languages(model, frame):
    rng = Random(5)
    multilingual = " ".join(generate_text(rng, 100, lang) for lang in SYLLABLES)
    texts = [
        multilingual,
        generate_text(rng, 100, "south"),
        "ελληνικό κείμενο " * 40 + generate_text(rng, 10),
        "12 34",
        "",
        None,
    ]
    df = with_conflicting_columns(frame(enumerate(texts), TEXTS_DDL), "lang_shares")

    def get_kept_ids(language_model, *languages) -> list[int]:
        return [
            doc_id
            for doc_id, in rows(
                language_model.keep_languages(df, languages or None).select("doc_id")
            )
        ]

    assert model.keep_languages(df).columns == df.columns
    assert (
        get_kept_ids(model),
        get_kept_ids(model, "south"),
        get_kept_ids(model, "north", "east"),
    ) == ([0, 1], [1], [0])
    assert get_kept_ids(fit_language_model(frame([], LABELLED_DDL))) == [0, 1, 2]
    assert rows(model.keep_languages(frame([], TEXTS_DDL))) == []
    with pytest.raises(ValueError, match="west"):
        get_kept_ids(model, "west")
