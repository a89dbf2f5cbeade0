from collections import Counter

import pytest

from kinreach.llm.language_id import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df

SYLLABLES = {
    "aa": "ta re mi son lu ké vor an is ol",
    "bb": "sch ung ei ta zu ber ö",
    "cc": "да не ст ро ви ка",
}
LABELLED_TEXTS = [
    (lang, prose(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(10)
]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*LABELLED_TEXTS, (None, "unlabelled"), ("dd", None), ("ee", "123")]
    return fit_language_profiles(
        make_df(spark, "lang string, text string", rows), size=100
    )


def top_ngrams(text: str, size: int) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def predict_language(
    text: str | None, reference_profiles: dict[str, list[str]]
) -> tuple[str, float]:
    doc_ngrams = top_ngrams(text or "", 40)
    if not doc_ngrams:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 100
                for rank, ngram in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, profile in reference_profiles.items()
    )
    return lang, 1 - distance / (100 * len(doc_ngrams))


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    reference_profiles = {
        lang: top_ngrams(
            " ".join(t for label, t in LABELLED_TEXTS if label == lang), 100
        )
        for lang in SYLLABLES
    }
    texts = [
        prose(seed, 1 + seed % 9, syllables).title()
        for syllables in SYLLABLES.values()
        for seed in range(100, 400)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, LONG_ROW]
    result = identify_languages(
        with_extra_columns(documents(spark, rows).coalesce(1), "score"),
        profiles,
        document_grams=40,
    )
    assert profiles.languages == list(SYLLABLES)
    expected = [
        (doc_id, *predict_language(text, reference_profiles)) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "lang_pred", "score"), expected)


def test_filter_drops_gibberish_unknown_scripts_and_texts_without_letters(
    spark, profiles
):
    rows = [
        (1, prose(77, 30)),
        (2, prose(77, 30, SYLLABLES["cc"])),
        (3, "漢字 の 文章"),
        (4, "42!"),
        (5, None),
    ]
    rows += [(6, "qwjx pfgh kkvb xzyq wdgj")]
    docs = with_extra_columns(documents(spark, rows), "score")
    assert (
        filter_known_languages(docs, profiles).collect()
        == docs.filter("doc_id <= 2").collect()
    )


def test_breaks_language_ties_alphabetically(spark):
    identical_profiles = fit_language_profiles(
        make_df(
            spark,
            "lang string, text string",
            [("y", "same words"), ("x", "same words")],
        )
    )
    assert identify_languages(
        documents(spark, [(1, "same words")]), identical_profiles
    ).first()[2:] == ("x", 1.0)


def test_empty_training_set_predicts_undetermined(spark):
    empty_profiles = fit_language_profiles(
        make_df(spark, "lang string, text string", [])
    )
    assert identify_languages(documents(spark, [(1, "words")]), empty_profiles).first()[
        2:
    ] == ("und", 0.0)
    assert identify_languages(documents(spark, []), empty_profiles).collect() == []
