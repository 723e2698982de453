"""Tell the language of a text from the average of its subword embeddings.

Every run of two to four letters of a text, word edges included, is hashed to
a bucket with a small vector. A linear softmax reads the language off the
average of these vectors. Both are trained together by stochastic gradient
descent on pieces of labelled texts. Pieces held back from training set a
temperature, which turns scores into probabilities, and the least score to
trust.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
SUBWORD_SIZES = (2, 3, 4)
BUCKET_BITS = 15
WIDTH = 16
#: Labelled texts that training takes of each language, and the languages (the most frequent ones) that it takes.
TEXTS_PER_LANGUAGE = 600
LANGUAGES = 256
#: Characters of the pieces cut from each of these texts: short ones teach the model what little text can tell.
PIECE_SIZES = (12, 40, 160, 640)
#: One text in so many is held back from training, to set the temperature and the least score to trust.
HELD_BACK = 5
EPOCHS = 3
PIECES_AT_ONCE = 32
LEARNING_RATE = 20.0
#: Share of right answers among the trusted ones.
TRUST = 0.99

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subword_shares(text: str) -> np.ndarray:
    """Share of the text's subwords in each bucket."""
    words = f" {_BETWEEN_WORDS.sub(' ', text.lower()).strip()} "
    letters = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    run = letters
    for size in range(2, max(SUBWORD_SIZES) + 1):
        run = run[:-1] * np.uint32(0x01000193) ^ letters[size - 1 :]
        if size in SUBWORD_SIZES:
            counts += np.bincount(run * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


class LanguageModel(NamedTuple):
    """The vectors and the linear layer multiplied into one table of (bucket, language)."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.table + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its probability, and whether to trust it."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        scores = self.scores(subword_shares(text))
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.least_score)


def descend(texts: list[str], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Stochastic gradient descent over small batches, in a fixed random order."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    linear, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = [order[at : at + PIECES_AT_ONCE] for order in (rng.permutation(len(texts)) for _ in range(EPOCHS))
             for at in range(0, len(texts), PIECES_AT_ONCE)]
    for step, rows in enumerate(steps):
        shares = np.stack([subword_shares(texts[i]) for i in rows])
        used = np.flatnonzero(shares.any(0))
        shares = shares[:, used]
        means = shares @ vectors[used]
        error = softmax(means @ linear + bias)
        error[np.arange(len(rows)), labels[rows]] -= 1
        rate = LEARNING_RATE * (1 - step / len(steps)) / len(rows)
        moved = shares.T @ (error @ linear.T)
        linear -= rate * means.T @ error
        bias -= rate * error.sum(0) / LEARNING_RATE
        vectors[used] -= rate * moved
    return LanguageModel(languages, vectors @ linear, bias)


def calibrated(model: LanguageModel, texts: list[str], labels: np.ndarray) -> LanguageModel:
    """Choose the temperature that makes held-back labels likeliest, and the least score whose answers are right often enough."""
    if not texts:
        return model
    shares = np.stack([subword_shares(text) for text in texts])
    rows = np.arange(len(texts))

    def surprise(temperature: float) -> float:
        return -np.log(model._replace(temperature=temperature).scores(shares)[rows, labels] + 1e-9).mean()

    model = model._replace(temperature=float(min(np.geomspace(0.05, 20, 100), key=surprise)))
    scores = model.scores(shares)
    order = np.argsort(-scores.max(1), kind="stable")
    right = np.cumsum(scores.argmax(1)[order] == labels[order]) / (rows + 1)
    trusted = np.flatnonzero(right >= TRUST)
    return model._replace(least_score=float(scores.max(1)[order[trusted[-1]]]) if len(trusted) else 1.0)


def labelled_pieces(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """(lang, held_back, piece): pieces of a bounded sample of the labelled texts, the same ones on every run."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"), place.alias("place"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    # About twice the texts needed pass by their hash alone, so that few are sorted.
    likely = known.join(F.broadcast(counts), "lang").where(F.col("place") * F.col("count") <= F.lit(2.0 * TEXTS_PER_LANGUAGE * (1 << 30)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    sample = likely.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    pieces = F.array(*(
        F.substring("text", F.pmod(F.xxhash64("text", F.lit(size)), F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int") + 1, F.lit(size))
        for size in PIECE_SIZES
    ))
    return sample.select("lang", (F.col("place") % HELD_BACK == 0).alias("held_back"), F.explode(pieces).alias("piece"))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to labelled texts; rows without a label or text don't count.

    The driver gets at most 256 languages x 600 texts x 852 characters,
    however large the table is. A table without labels gives a model that
    knows no language.
    """
    rows = labelled_pieces(docs, key, text, lang).orderBy("lang", "piece").toPandas()
    rows = rows[rows["piece"].map(has_letter).astype(bool)]
    languages = sorted(rows["lang"].unique())
    labels = np.searchsorted(languages, rows["lang"]) if languages else np.zeros(0, np.int64)
    back = rows["held_back"].to_numpy(bool)
    model = descend(rows["piece"][~back].tolist(), labels[~back], languages)
    return calibrated(model, rows["piece"][back].tolist(), labels[back])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add a struct column ``language`` with lang, score (0 to 1) and trusted.

    A null text, or one without any letter, is "und" with score 0. An
    existing ``language`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, trusted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(shared.value.predict, batch), columns=["lang", "score", "trusted"])

    return docs.withColumn("language", predict(text))
