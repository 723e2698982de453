"""Language identification: accuracy on sentences that training never saw, and odd rows."""

import random

import pytest

from medweave.llm import language

WORDS = {
    "en": "the house and river with small garden where people often walk through evening light before dinner",
    "de": "das Haus und der Fluss mit kleinem Garten durch welchen abends oft Leute spazieren gehen bevor sie essen",
    "es": "la casa y el río con pequeño jardín donde muchas personas caminan por la tarde antes de cenar",
}
DOCS = "doc_id long, text string, lang string, language string"


def made_up_sentences(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = [rng.choice(sorted(WORDS)) for _ in range(n)]
    return [(seed * n + i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 40))), lang, "x") for i, lang in enumerate(langs)]


@pytest.fixture(scope="module")
def model(spark):
    odd = [(None, "no label here", None, None), (-1, None, "en", None), (-2, "", "de", None), (-3, "123", "fr", None)]
    return language.train(spark.createDataFrame(made_up_sentences(300, 1) + odd, DOCS))


def test_unseen_sentences_are_told_apart(spark, model):
    rows = made_up_sentences(400, 2)
    found = language.with_language(spark.createDataFrame(rows, DOCS), model).collect()
    right = [r["lang"] == r["language"]["lang"] for r in found]
    trusted = [ok for ok, r in zip(right, found) if r["language"]["trusted"]]
    assert sum(right) > 0.97 * len(right) and len(trusted) > 0.8 * len(right) and sum(trusted) > 0.98 * len(trusted)
    assert all(0 <= r["language"]["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark, model):
    rows = spark.createDataFrame([(1, None), (1, ""), (2, "12 + 3 !"), (3, "haus"), (4, "the house " * 50_000)], "doc_id long, text string")
    found = [(r["doc_id"], r["language"]["lang"], r["language"]["score"] > 0) for r in language.with_language(rows, model).collect()]
    assert sorted(found) == [(1, "und", False), (1, "und", False), (2, "und", False), (3, "de", True), (4, "en", True)]


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None, None)], DOCS)
    for table in (docs, docs.limit(0)):
        assert language.with_language(docs, language.train(table)).first()["language"]["lang"] == "und"
    one = language.train(spark.createDataFrame([(1, "some words", "en", None)] * 3, DOCS))
    assert one.predict("words")[0] == "en"
