"""Find benchmark passages in documents with one Aho-Corasick automaton.

Test questions and answers are normalised to words. Every run of 13 of their
words is a pattern; each document is scanned once for all patterns, and hits
map back to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
#: Words of benchmark items in one automaton, which bounds its memory; more items take further passes.
WORDS_AT_ONCE = 400_000

HITS = "n_words long, n_hit long, item_ids array<{item}>, spans array<struct<start:int,end:int>>"


def normalised_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split()


class Scanner:
    """The automaton over all windows of some benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.number: dict[bytes, int] = {}
        self.owners: list[set] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item_id, text in items:
            words = tuple(self.number.setdefault(w, len(self.number) + 1) for w in normalised_words(text or ""))
            for at in range(max(1, len(words) - WINDOW + 1)) if words else ():
                window = words[at : at + WINDOW]
                known = self.automaton.get(window, None)
                if known is None:
                    known = (len(window), len(self.owners))
                    self.owners.append(set())
                    self.automaton.add_word(window, known)
                self.owners[known[1]].add(item_id)
        if self.number:
            self.automaton.make_automaton()

    def mark(self, words: list[bytes], edges: np.ndarray) -> set:
        """Add every passage in the words to ``edges`` (+1 where it starts, -1 after its end); return its items."""
        if not self.number or not words:
            return set()
        found = set()
        for end, (length, window) in self.automaton.iter(tuple([self.number.get(w, 0) for w in words])):
            edges[end + 1 - length] += 1
            edges[end + 1] -= 1
            found.add(window)
        return set().union(*(self.owners[window] for window in found))


def blocks_of(items: list[tuple[object, str]]) -> list[list[tuple[object, str]]]:
    """Items in blocks that fit one automaton; an item is never split."""
    blocks, size = [[]], 0
    for item in items:
        if size >= WORDS_AT_ONCE:
            blocks.append([])
            size = 0
        blocks[-1].append(item)
        size += len(normalised_words(item[1]))
    return blocks


def hit_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Start and end characters, in the original text, of each run of hit words."""
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    offsets = [m.span() for m in WORD.finditer(text)]
    return [{"start": offsets[first][0], "end": offsets[last - 1][1]} for first, last in runs]


def scan_texts(texts: list[str], scanners: Iterable[Scanner]) -> pd.DataFrame:
    words = [normalised_words(text) for text in texts]
    edges = [np.zeros(len(w) + 1, np.int64) for w in words]
    found: list[set] = [set() for _ in texts]
    for scanner in scanners:
        for own, marks, items in zip(words, edges, found):
            items |= scanner.mark(own, marks)
    hits = [np.cumsum(marks[:-1]) > 0 for marks in edges]
    return pd.DataFrame({
        "n_words": [len(w) for w in words],
        "n_hit": [int(h.sum()) for h in hits],
        "item_ids": [sorted(items) for items in found],
        "spans": [hit_spans(text, h) if items else [] for text, h, items in zip(texts, hits, found)],
    })


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add a struct column ``contamination`` with the benchmark passages inside each document.

    Its fields are n_words, n_hit (words inside any passage), item_ids (items
    with a passage in the text), spans (character offsets of the hit runs)
    and contaminated (hits make up at least a twentieth of the words). An
    item of fewer than 13 words is one passage; one without words has none.
    Null texts and an empty benchmark give zero hits. An existing
    ``contamination`` column is replaced.

    The benchmark is a fixed test set, so every task gets all of it; one that
    outgrows an automaton is scanned for block by block.
    """
    items = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(item, item_text).distinct()
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.toLocalIterator()])

    @F.pandas_udf(HITS.format(item=benchmark.schema[item].dataType.simpleString()))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        blocks = blocks_of(shared.value)
        single = [Scanner(blocks[0])] if len(blocks) == 1 else None
        for batch in batches:
            yield scan_texts(batch.tolist(), single or (Scanner(block) for block in blocks))

    found = F.col("contamination")
    return docs.withColumn("contamination", scan(F.coalesce(F.col(text), F.lit("")))).withColumn(
        "contamination", found.withField("contaminated", (found.n_hit > 0) & (20 * found.n_hit >= found.n_words))
    )
