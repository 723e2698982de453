"""Remove long repeated substrings from a corpus by a hash-compared suffix sort.

Every 100-byte window whose text also starts earlier in the corpus is
repeated, and its bytes go. Three steps avoid sorting every suffix:

1. Each window picks an anchor: the position of the least hash among the
   50-byte strings inside it. Equal windows pick the same anchor, so only
   windows at repeated anchors can be repeated.
2. Neighbouring windows with one anchor form a segment. Of equal segments
   only the first is looked at further; all windows of the others repeat it.
3. The suffixes at windows of different segments around one anchor are merge
   sorted. Prefix polynomial hashes and binary search find how far two
   suffixes agree, so a comparison takes logarithmic time. Neighbours that
   agree over the whole window are repeats, once their bytes confirm it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.files import saved

LENGTH = 100
ANCHOR = 50
#: Longer texts are cut into overlapping pieces of this many bytes.
PIECE = 1 << 20
_BASE = 0x5851F42D4C957F2D
#: An odd number for every byte, so that small byte values don't give small hashes.
_CODE = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_U = np.uint64
SEGMENT = "id {id}, key long, anchor long, segment long, start long, width long, before long"
#: Texts whose segments leave a task together.
TEXTS_AT_ONCE = 500
WINDOWS = "present boolean, id {id}, key long, start long, width long"
#: Segments that one task sorts together, about a megabyte of text.
SEGMENTS_AT_ONCE = 10_000


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class PrefixHashes:
    """Polynomial hashes of any substrings of a text, from hashes of its prefixes."""

    def __init__(self, text: np.ndarray):
        power, self.inverse = _powers(1 << max(12, int(len(text)).bit_length()))
        self.prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_CODE[text] * power[: len(text)], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> _U(27))) * _U(0x94D049BB133111EB)
    return value ^ (value >> _U(31))


def segments(text: bytes | pa.Buffer) -> list[np.ndarray]:
    """Anchor hash, segment hash, first window, number of windows, and bytes before the anchor, per segment."""
    found, size = [], memoryview(text).nbytes
    for at in range(0, max(1, size - LENGTH + 1), PIECE - LENGTH + 1):
        piece = np.frombuffer(text, np.uint8)[at : at + PIECE]
        if len(piece) < LENGTH:
            break
        hashes = PrefixHashes(piece)
        grams = _mix(hashes.of(np.arange(len(piece) - ANCHOR + 1), ANCHOR))
        least = (grams & ~_U(PIECE - 1)) | np.arange(len(grams), dtype=np.uint64)  # ties go to the leftmost
        span, wanted = 1, LENGTH - ANCHOR + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least & _U(PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        width = np.diff(np.concatenate([first, [len(anchor)]]))
        before = anchor[first] - first
        whole = hashes.of(first, width + LENGTH - 1) + (before * 1000 + width).astype(np.uint64) * _U(_BASE)
        found.append((grams[anchor[first]].view(np.int64), _mix(whole).view(np.int64), first + at, width, before))
    return [np.concatenate(parts) for parts in zip(*found)]


class SuffixSorter:
    """Sorts suffixes of a text by their first 100 bytes, inside given groups."""

    def __init__(self, text: np.ndarray):
        self.text, self.hashes = text, PrefixHashes(text)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.hashes.of(a, length) == self.hashes.of(b, length)

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair of suffixes; binary search finds their common extension."""
        out = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(~self.equal(a, b, LENGTH))
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[differ] = np.where(self.text[a + low] < self.text[b + low], -1, 1)
        return out

    def sort(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A stable order of the suffixes; those of a group must come together.

        All groups merge their runs at once: a suffix's place in the merged
        run is its place in its own run plus how many of the other come first.
        """
        order = np.arange(len(start))
        opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.concatenate([opens, [len(group)]]))
        base, total = np.repeat(opens, size), np.repeat(size, size)
        place, run = np.arange(len(start)) - base, 1
        while run < size.max():
            other = (place // run) ^ 1
            moves = np.flatnonzero(other * run < total)
            own, late = start[order[moves]], (place[moves] // run) % 2 == 1
            begin = base[moves] + other[moves] * run
            low, high = np.zeros(len(moves), np.int64), np.minimum(run, total[moves] - other[moves] * run)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(start[order[begin[open_] + middle]], own[open_])
                first = (sign < 0) | ((sign == 0) & late[open_])
                low[open_[first]] = middle[first] + 1
                high[open_[~first]] = middle[~first]
            target = base[moves] + place[moves] // (2 * run) * 2 * run + place[moves] % run + low
            merged = order.copy()
            merged[target] = order[moves]
            order, run = merged, 2 * run
        return order

    def repeats(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which suffixes agree over 100 bytes with an earlier one of their group."""
        order = self.sort(start, group)
        a, b = order[:-1], order[1:]
        pairs = np.flatnonzero((group[a] == group[b]) & self.equal(start[a], start[b], LENGTH))
        windows = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)
        out = np.zeros(len(start), bool)
        for at in range(0, len(pairs), 1 << 16):  # the bytes decide, should two hashes collide
            part = pairs[at : at + (1 << 16)]
            same = (windows[start[a[part]]] == windows[start[b[part]]]).all(axis=1)
            out[b[part[same]]] = True
        return out


def _runs(flags: np.ndarray) -> np.ndarray:
    """(start, end) of every run of set flags."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def repeated_windows(part: pd.DataFrame) -> pd.DataFrame:
    """Windows of different segments that repeat an earlier one; ``part`` holds all segments of its anchors."""
    part = part.sort_values(["present", "id", "key", "start"], kind="stable")
    width, before = part["width"].to_numpy(np.int64), part["before"].to_numpy(np.int64)
    text = np.frombuffer(b"".join(part["bytes"]), np.uint8)
    owner = np.repeat(np.arange(len(part)), width)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width)
    size = width + LENGTH - 1
    start = (np.cumsum(size) - size)[owner] + offset
    anchor = np.unique(part["anchor"].to_numpy(), return_inverse=True)[1]
    group = anchor[owner] * LENGTH + (before[owner] - offset + LENGTH // 2)
    order = np.argsort(group, kind="stable")
    repeated = np.zeros(len(owner), bool)
    repeated[order] = SuffixSorter(text).repeats(start[order], group[order])
    edges = np.zeros(len(owner) + len(part), bool)  # a gap after each segment keeps the runs apart
    edges[np.arange(len(owner)) + owner] = repeated
    runs = _runs(edges)
    row = np.searchsorted(np.cumsum(width + 1), runs[:, 0], side="right")
    begin = runs[:, 0] - (np.cumsum(width + 1) - width - 1)[row]
    return pd.DataFrame({
        "present": part["present"].to_numpy()[row], "id": part["id"].to_numpy()[row], "key": part["key"].to_numpy()[row],
        "start": part["start"].to_numpy()[row] + begin, "width": runs[:, 1] - runs[:, 0],
    })


def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per segment of each text, with the text's id and key."""
    names = ("anchor", "segment", "start", "width", "before")
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            found = [segments(text.as_buffer()) for text in part.column("bytes")]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(owner), part.column("key").take(owner), *columns], ["id", "key", *names])


def _cut(text: Column, wanted: Column) -> Column:
    """The bytes of wanted segments."""
    return F.transform(wanted, lambda w: w.withField(
        "bytes", F.substring(text, (w.start + 1).cast("int"), (w.width + LENGTH - 1).cast("int"))))


def _removal(text: Column, windows: Column) -> Column:
    """The bytes left of a text without its repeated windows, and the removed (start, end) spans."""

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, marks in batches:
            rows = []
            for text, found in zip(texts, marks):
                if found is None or not len(found):
                    rows.append((text, []))
                    continue
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, [w["start"] for w in found], 1)
                np.add.at(edges, [w["start"] + w["width"] + LENGTH - 1 for w in found], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((kept, [{"start": a, "end": b} for a, b in _runs(gone).tolist()]))
            yield pd.DataFrame(rows, columns=["kept", "removed"])

    return remove(text, windows)


def without_repeated_substrings(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, bytes, kept, removed) per document: its UTF-8 bytes, what is left of them, and the removed spans.

    A byte goes if a 100-byte string covers it that also starts earlier: in a
    document of smaller id, or further left in the same one. A null text is
    empty. Different texts under one id are ordered by a hash of the text;
    equal rows count as one document and get equal results. Other columns
    are left out.
    """
    whole = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    docs = docs.select(F.col(id).alias("id"), F.xxhash64(whole).alias("key"), whole.alias("bytes"))
    kind = docs.schema["id"].dataType
    long_enough = docs.where(F.octet_length("bytes") >= LENGTH).select("id", "key", "bytes")
    rows = long_enough.mapInArrow(segment_rows, SEGMENT.format(id=kind.simpleString()))
    anchors = rows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("segment") != F.max("segment")).alias("mixed"))
    repeated = saved(rows.join(anchors.where("n > 1").select("anchor", "mixed"), "anchor"), "segments")
    place = F.struct("id", "key", "start")
    firsts = repeated.groupBy("anchor", "segment").agg(
        F.min(place).alias("first"), *(F.first(c).alias(c) for c in ("width", "before", "mixed")), F.count("*").alias("n")
    )
    firsts = saved(firsts, "first-segments")
    again = repeated.join(firsts.where("n > 1").select("anchor", "segment", "first"), ["anchor", "segment"])
    again = again.where(~F.col("first").eqNullSafe(place)).select("id", "key", "start", "width")

    def same_document(other: DataFrame) -> Column:
        return docs.id.eqNullSafe(other.id) & (docs.key == other.key)

    wanted = firsts.where("mixed").groupBy("first.id", "first.key").agg(
        F.collect_list(F.struct("anchor", "first.start", "width", "before")).alias("wanted"))
    cut = docs.join(wanted, same_document(wanted)).select(docs.id, docs.key, _cut(F.col("bytes"), F.col("wanted")).alias("wanted"))
    contested = cut.dropDuplicates(["id", "key"]).select("id", "key", F.explode("wanted").alias("w")).select("id", "key", "w.*")
    # pandas has no null numbers, so a flag stands for a missing id.
    contested = contested.select(
        F.pmod("anchor", F.lit(firsts.where("mixed").count() // SEGMENTS_AT_ONCE + 1)).alias("part"),
        F.col("id").isNotNull().alias("present"), F.coalesce("id", F.lit(0).cast(kind)).alias("id"),
        "key", "start", "width", "before", "anchor", "bytes",
    )
    found = contested.groupBy("part").applyInPandas(repeated_windows, WINDOWS.format(id=kind.simpleString()))
    found = found.select(F.when(F.col("present"), F.col("id")).alias("id"), "key", "start", "width")
    marks = again.union(found).groupBy("id", "key").agg(F.collect_list(F.struct("start", "width")).alias("windows"))
    return docs.join(marks, same_document(marks), "left").select(
        docs.id.alias(id), "bytes", _removal(F.col("bytes"), F.col("windows")).alias("r")
    ).select(id, "bytes", "r.kept", "r.removed")
