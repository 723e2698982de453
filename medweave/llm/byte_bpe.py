"""Byte-level BPE encoding and decoding with length-bucketed numpy matrices.

Distinct words of a batch are laid out as rows of padded matrices, one matrix
per length bucket. In every round each row merges its leftmost pair of minimum
rank; finished rows leave the matrix. Ids equal those of the usual sequential
merge, because a row never merges more than one pair a round.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F


def _character_class(first_letter: str, last: int) -> str:
    """Ranges of the characters up to a last one whose Unicode category starts with a letter, for use inside [...]."""
    member = np.array([unicodedata.category(chr(c))[0] == first_letter for c in range(last + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).astype(np.int8)))
    return "".join(f"\\U{lo:08x}-\\U{hi - 1:08x}" for lo, hi in edges.reshape(-1, 2))


@functools.cache
def word_splitter(last: int = sys.maxunicode):
    """How GPT-2 style vocabularies cut a text before merging, as a function from a text to its words.

    The classes of letters (L), numbers (N) and white space are spelled out,
    up to a last character, for the standard library's engine. It looks
    classes up at once as long as they stay within the first 65,536.
    """
    letter, number = _character_class("L", last), _character_class("N", last)
    space = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    ).findall


def split_words(text: str) -> list[str]:
    """The pieces that are encoded separately."""
    wide = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return word_splitter(sys.maxunicode if wide else 0xFFFF)(text)


#: Words of more bytes than this merge through a heap, as a matrix row would take quadratic time.
LONG_WORD = 2048
#: Cells of one merge matrix, and words remembered by one task.
MATRIX_CELLS = 1 << 18
REMEMBERED_WORDS = 200_000
#: Texts whose new words share the matrices.
TEXTS_AT_ONCE = 128
_NONE = np.int64(1 << 40)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(pairs) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE, np.int64)
        slot, waiting = self._slot(pairs), np.arange(len(pairs))
        while waiting.size:
            free = waiting[self.keys[slot[waiting]] == -1]
            taken, first = np.unique(slot[free], return_index=True)
            self.keys[taken], self.merged[taken] = pairs[free[first]], merged[free[first]]
            waiting = waiting[self.keys[slot[waiting]] != pairs[waiting]]
            slot[waiting] = (slot[waiting] + 1) & (len(self.keys) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id (also its rank) of each pair, or a huge number where the pair never merges."""
        pairs = ((left << 32) | right).ravel()
        slot = self._slot(pairs)
        found = self.keys[slot]
        out = np.where(found == pairs, self.merged[slot], _NONE)
        open_ = np.flatnonzero((found != pairs) & (found != -1))
        while open_.size:
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == pairs[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pad = max(self.tokens) + 1
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}

    @functools.cached_property
    def pairs(self) -> PairTable:
        halves = [
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        return PairTable(*np.array(halves, np.int64).reshape(-1, 2).T)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as little-endian unsigned 32-bit integers."""
        split = [split_words(text) for text in texts]
        new = list(set(itertools.chain.from_iterable(split)).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(set(itertools.chain.from_iterable(split)))
        self.known.update(zip(new, self.encode_words([w.encode("utf-8", "replace") for w in new])))
        return [b"".join([self.known[w] for w in words]) for words in split]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._merge_long(word)
            else:
                buckets.setdefault(max(4, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge all rows of one bucket; each round removes one column, since each live row merges one pair."""
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        length = np.array([len(w) for w in words])
        ids = np.where(np.arange(width) < length[:, None], self.first[raw], self.pad)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        row_of, out = np.arange(len(words)), [b""] * len(words)
        while len(row_of):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), _NONE)
            done = best == _NONE
            if done.any():
                packed = ids[done].astype("<u4")
                for i, row, n in zip(row_of[done], packed, length[done]):
                    out[i] = row[:n].tobytes()
                live = ~done
                ids, ranks, row_of, length, at, best = ids[live], ranks[live], row_of[live], length[live], at[live], best[live]
                if not len(row_of):
                    break
            rows = np.arange(len(ids))
            ids[rows, at] = best
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            length = length - 1
            for side in (at - 1, at):  # the pairs that touch the merged token
                ok = (side >= 0) & (side < ranks.shape[1])
                r, c = rows[ok], side[ok]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one very long word, in rank order from a heap over a linked list."""
        ids = self.first[np.frombuffer(word, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < _NONE)]
        heapq.heapify(heap)
        rank, token = ranks.tolist() + [int(_NONE)], ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while heap:
            best, i = heapq.heappop(heap)
            if token[i] < 0 or rank[i] != best:
                continue
            gone = after[i]
            token[i], token[gone], after[i] = best, -1, after[gone]
            if after[i] < len(token):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    k = after[j]
                    rank[j] = int(self.pairs.find(np.array([token[j]]), np.array([token[k]]))[0]) if k < len(token) else int(_NONE)
                    if rank[j] < _NONE:
                        heapq.heappush(heap, (rank[j], j))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of each text as packed little-endian unsigned 32-bit integers (binary).

    ``vocabulary`` is the broadcast content of a rank file.
    A null or empty text has no tokens (an empty binary). No special tokens
    are recognised: their strings are ordinary text.
    """

    @F.pandas_udf("binary")
    def to_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(vocabulary.value)
        for batch in batches:
            texts = batch.tolist()
            parts = (bpe.encode(texts[at : at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE))
            yield pd.Series(list(itertools.chain.from_iterable(parts)), dtype=object)

    return to_ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The UTF-8 bytes that packed token ids stand for (binary); null ids give empty bytes."""

    @F.pandas_udf("binary")
    def to_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(vocabulary.value)
        for batch in batches:
            yield pd.Series([bpe.decode(i) for i in batch], dtype=object)

    return to_bytes(F.coalesce(ids, F.lit(b"")))
