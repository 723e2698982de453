"""The closest names found with bounds are those found by comparing every pair."""

import random

import pytest
from medweave.operators import closest

# Made-up names and texts: typing errors, other word orders, repeated words, and characters outside the alphabet.
WORDS = ["sodium", "chloride", "glucose", "oral", "solution", "tablets", "5mg", "50mg", "mélange", "free", "sugar", "ß", "x"]


def made_up(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def typed(word: str) -> str:
        at = rng.randrange(len(word))
        return word[:at] + rng.choice(["", "a", "é", word[at]]) + word[at + 1 :]

    return [" ".join(typed(rng.choice(WORDS)) for _ in range(rng.randint(1, 12))) for _ in range(n)]


NAMES = [*made_up(120, 1), "", " ", "µ", "sodium chloride", "chloride sodium", "a\0b", "漢字 oral"]
TEXTS = [*made_up(60, 2), "", "µµ", "漢", "sodium chloride", "sodium chloride", "oral " * 90, "b\0a", "q", "zzz"]


@pytest.fixture(scope="module")
def tables(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "t string").repartition(3)
    return texts, spark.createDataFrame([(n,) for n in NAMES] + [(None,), (NAMES[0],)], "n string")


def test_names_too_many_to_broadcast_give_the_same(tables, monkeypatch):
    few = {tuple(r) for r in closest.close_by_lite(*(tables[0], "t", tables[1], "n", 80)).collect()}
    monkeypatch.setattr(closest, "within_rows", lambda *_: False)
    assert {tuple(r) for r in closest.close_by_lite(*(tables[0], "t", tables[1], "n", 80)).collect()} == few


def test_empty_tables_give_no_rows(tables):
    texts, names = tables
    for search in (closest.closest_by_token_sort, closest.close_by_lite):
        assert search(texts.limit(0), "t", names, "n").count() == 0
        assert search(texts, "t", names.limit(0), "n").count() == 0


def test_common_subsequence_is_never_underestimated():
    def plain(a: str, b: str) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            row, last = [0], row
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        return row[-1]

    for text in ["a", "ab" * 32, "ab" * 32 + "c", "sodium chloride " * 12, "a\0b"]:
        assert closest.common_characters(text, NAMES).tolist() == [plain(text.replace("\0", " "), n.replace("\0", " ")) for n in NAMES]
