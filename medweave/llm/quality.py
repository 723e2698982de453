"""Quality rules from tokeniser fertility.

Public vocabularies were fitted to ordinary text. Text that they cut into
unusually short tokens, that falls back to single bytes, or whose tokens
repeat a lot, is seldom prose. The limits depend on the script, since a
vocabulary spends fewer characters a token on scripts it saw less of.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.llm.files import broadcast_file

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5
#: The split pattern of the byte-level vocabulary, in its library's own syntax.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Band(NamedTuple):
    """What a script's prose keeps to. The entropy floor shrinks for short texts, which have few distinct tokens."""

    least_chars_per_token: float
    most_byte_fallback: float
    least_entropy: float


#: First code point of a block of characters, and the script its letters belong to.
SCRIPT_STARTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "indic"), (0x0E00, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, None), (0x2E80, "cjk"), (0xD7B0, "other"), (0xF900, "cjk"), (0xFB00, "other"),
    (0x1F000, None), (0x20000, "cjk"),
]
BANDS = {
    "latin": Band(2.05, 0.15, 6.1),
    "greek": Band(0.8, 0.5, 4.5),
    "cyrillic": Band(1.2, 0.3, 5.0),
    "hebrew": Band(0.6, 0.5, 4.0),
    "arabic": Band(0.6, 0.5, 4.0),
    "indic": Band(0.3, 0.9, 3.5),
    "cjk": Band(0.3, 0.9, 4.5),
    "other": Band(0.25, 1.0, 3.0),
}
#: An entropy of this share of log2(tokens) is enough, whatever the floor; the other limits need this many tokens.
SHORT_TEXT_ENTROPY = 0.68
LEAST_TOKENS = 100

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, byte_fallback double, token_entropy double, in_band boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur at least twice in the text, the first occurrence included."""
    if len(words) < REPEAT_WINDOW:
        return 0
    number = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    n = len(ids) - REPEAT_WINDOW + 1
    window, size = ids[:n], len(number)
    for i in range(1, REPEAT_WINDOW):
        if size * len(number) >= 1 << 62:  # number the windows so far, so that the next step can't overflow
            window = np.unique(window, return_inverse=True)[1]
            size = n
        window, size = window * len(number) + ids[i : i + n], size * len(number)
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    starts = np.zeros(len(ids) + 1, np.int64)
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    starts[order[twice]] += 1
    starts[order[twice] + REPEAT_WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


_EDGES = np.array([start for start, _ in SCRIPT_STARTS])


def main_script(text: str) -> str:
    """The script of most letters beyond white space and ASCII punctuation; "other" where there are none."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    wide = points[points >= 0x80]
    counts = np.bincount(np.searchsorted(_EDGES, wide, side="right"), minlength=len(_EDGES) + 1)
    counts[1] += ((points | 0x20) - 0x61 < 26).sum()
    by_script: dict[str, int] = {}
    for (_, script), count in zip(SCRIPT_STARTS, counts[1:]):
        if script:
            by_script[script] = by_script.get(script, 0) + int(count)
    script, count = max(by_script.items(), key=lambda item: item[1])
    return script if count else "other"


class Meter:
    """Measures texts with one byte-level vocabulary and one vocabulary that falls back to bytes."""

    def __init__(self, rank_file: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.byte_level = tiktoken.Encoding("fertility", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])

    def measure(self, text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        base = (
            len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
        )
        script = main_script(text)
        band = BANDS[script]
        tokens = np.asarray(self.byte_level.encode_ordinary(text), np.int64)
        if not len(tokens):
            return *base, script, 0, 0.0, 0.0, 0.0, False
        share = np.unique(tokens, return_counts=True)[1] / len(tokens)
        entropy = float(-(share * np.log2(share)).sum())
        pieces = np.asarray(self.pieces.encode(text), np.int64)
        fallback = float(self.is_byte[pieces].mean()) if len(pieces) else 0.0
        per_token = len(text) / len(tokens)
        enough = min(band.least_entropy, SHORT_TEXT_ENTROPY * float(np.log2(len(tokens))))
        in_band = entropy >= enough and (
            len(tokens) < LEAST_TOKENS or (per_token >= band.least_chars_per_token and fallback <= band.most_byte_fallback)
        )
        return *base, script, len(tokens), per_token, fallback, entropy, bool(in_band)


def with_quality(docs: DataFrame, tokenizer_dir: str, text: str = "text") -> DataFrame:
    """Add a struct column ``quality`` of measures and the verdict ``kept`` to every document.

    A document fails the base rules with under 10 words, or with over a fifth
    of its words in repeated five-word windows; it is kept if it passes them
    and lies in its script's band. A null text counts as empty, has zero
    measures and isn't kept. An existing ``quality`` column is replaced.
    """
    spark = docs.sparkSession
    ranks = broadcast_file(spark, f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    model = broadcast_file(spark, f"{tokenizer_dir}/piece_bpe_32k.model")

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        meter = Meter(ranks.value, model.value)
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for batch in batches:
            yield pd.DataFrame([meter.measure(t) for t in batch], columns=names)

    q = F.col("quality")
    failed = (q.n_words < 10) | (100 * q.n_repeat_words > 20 * q.n_words)
    return (
        docs.withColumn("quality", measure(F.coalesce(F.col(text), F.lit(""))))
        .withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & q.in_band))
    )
