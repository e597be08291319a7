"""Test language identification on synthetic languages, each with its own alphabet."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import pytest

from muster.llm.language import fit_languages, identify_languages
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import rows

SCRIPTS = [("aa", "abcdef"), ("bb", "mnopqr"), ("bb", "абвгде")]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (lang, random_words(rng, rng.randint(2, 200), alphabet))
        for lang, alphabet in SCRIPTS * 40
    ]
    mislabelled = [("aa", random_words(rng, 200, "mnopqr")) for _ in range(6)]
    invalid_examples = [
        (None, random_words(rng, 50, "uvwxyz")),
        ("cc", None),
        ("cc", ""),
        ("cc", "123"),
    ]
    langs, texts = zip(*examples, *examples[:5], *mislabelled, *invalid_examples)
    docs = with_conflicting_columns(documents(spark, texts, lang=langs), "ticket")
    return fit_languages(docs, sample_rows=50)


def test_predicts_nearest_language_and_rejects_texts_without_letters(spark, model):
    rng = random.Random(2)
    cases = [
        (random_words(rng, 50, "abcdef"), "aa", False),
        (random_words(rng, 3, "ABCDEF"), "aa", False),
        (random_words(rng, 200, "mnopqr"), "bb", False),
        (random_words(rng, 50, "абвгде"), "bb", False),
        (
            random_words(rng, 500, "abcdef")
            + " "
            + random_words(rng, 50_000, "mnopqr"),
            "bb",
            False,
        ),
        *((text, "und", True) for text in (None, "", "12 + 3 😀", "12 + 3 😀")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for text, *_ in cases]), "lang", "score", "rejected"
    )
    predictions = rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in predictions] == [case[1:] for case in cases]
    assert all((0 < score <= 1) != (lang == "und") for _, lang, _, score in predictions)


def test_unknown_script_is_rejected_but_still_gets_a_prediction(spark, model):
    texts = [random_words(random.Random(3), 50, "αβγδεζ"), "梦"]
    for lang, rejected in rows(
        identify_languages(documents(spark, texts), model), "lang_pred", "rejected"
    ):
        assert rejected and lang in model.languages == ("aa", "bb")


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same words"] * 2, lang=["zz", "aa"])
    assert (
        rows(identify_languages(docs, fit_languages(docs)), "lang_pred")
        == [("aa",)] * 2
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_docs = documents(spark, [], lang=[])
    model = fit_languages(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert rows(identify_languages(documents(spark, ["a"]), model)) == [
        (0, "a", "und", 0.0, False)
    ]


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in (1, 2, 3, 4)
            for i in range(len(w) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def l2_normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(texts)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: math.sqrt(count) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rng, langs = random.Random(4), ["aa", "bb"] * 10
    texts = [random_words(rng, 20, {"aa": "abc", "bb": "bcé"}[lang]) for lang in langs]
    texts[0] = random_words(rng, 40_000, "abc")
    doc_freq = Counter(ngram for text in texts for ngram in count_ngrams(text))
    centroids = {
        langs[n]: l2_normalize(sum(map(vectorize, texts[n::2]), Counter()))
        for n in (0, 1)
    }
    model = fit_languages(
        documents(spark, texts, lang=langs), centroids=1, feature_bits=22
    )

    test_texts = [
        "Cab, 2 bÉ!",
        *(random_words(rng, 9, alphabet) for alphabet in ("ab", "éc", "abcé", "ax")),
    ]
    predictions = rows(
        identify_languages(documents(spark, test_texts), model),
        "text",
        "score",
        "lang_pred",
    )
    for text, *prediction in predictions:
        vector = vectorize(text)
        similarities = [
            (sum(centroid[ngram] * vector[ngram] for ngram in vector), lang)
            for lang, centroid in centroids.items()
        ]
        assert prediction == pytest.approx(max(similarities), abs=1e-5)


def test_scales_to_200_languages_with_fixed_feature_dimension(spark, model):
    rng = random.Random(5)
    alphabets = {f"l{n:03}": rng.sample(ascii_lowercase, 7) for n in range(200)}
    train_docs, test_docs = (
        documents(
            spark,
            [random_words(rng, 60, alphabets[lang]) for lang in langs],
            lang=langs,
        )
        for langs in ([*alphabets] * 6, [*alphabets] * 2)
    )
    large_model = fit_languages(train_docs, centroids=2)
    assert len(large_model.languages) == 200 and len(large_model.idf) == len(model.idf)
    assert (
        identify_languages(test_docs, large_model).filter("lang = lang_pred").count()
        >= 0.98 * 400
    )
