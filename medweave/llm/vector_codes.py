"""Compress vectors to a few bytes: each quarter of a vector becomes the number of its nearest codebook entry.

Nearest entries are found by an equal-average search. Entries lie sorted by
the sum of their components, and the search expands outward from the vector's
own sum. Two vectors of width w whose sums differ by g are at least g² / w
apart (squared), so it ends once that exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors are cut into this many parts, each with a codebook of so many entries.
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become whole multiples of 1 / SCALE, which makes all sums and distances exact.
SCALE = 1024
#: Vectors searched together, and entries that each step outward adds on both sides.
VECTORS_AT_ONCE = 2048
STEP = 32


def whole_parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors (n, dimension) as whole numbers, cut into parts: (PARTS, n, width).

    Zeros fill up a dimension that the parts don't divide. Components stop at
    a size (2^27 for 64 dimensions) up to which squared distances fit 64 bits.
    """
    n, dimension = vectors.shape
    width = -(-dimension // PARTS)
    most = 2.0 ** (30 - np.ceil(np.log2(max(PARTS * width, 1)) / 2))
    scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)
    padded = np.pad(scaled, ((0, 0), (0, PARTS * width - dimension)))
    return padded.reshape(n, PARTS, width).transpose(1, 0, 2)


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    largest = float(max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0)))
    exact_as_float = 4 * largest**2 * max(vectors.shape[1], 1) < 2**53
    v, e = (x.astype(np.float64 if exact_as_float else np.int64) for x in (vectors, entries))
    return ((v**2).sum(1)[:, None] - 2 * (v @ e.T) + (e**2).sum(1)).astype(np.int64)


def nearest_entries(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector and its squared distance; of equally near entries, the first."""
    width = max(book.shape[1], 1)
    by_sum = np.argsort(book.sum(1), kind="stable")
    sums, own_sums = book.sum(1)[by_sum], vectors.sum(1)
    nearest = np.zeros(len(vectors), np.int64)
    best = np.full(len(vectors), np.iinfo(np.int64).max // width)
    order = np.argsort(own_sums, kind="stable")
    for start in range(0, len(order), VECTORS_AT_ONCE):
        rows = order[start : start + VECTORS_AT_ONCE]  # of similar sums
        low, high = np.searchsorted(sums, own_sums[rows[[0, -1]]])
        inside = by_sum[low:high]
        while len(rows):
            further_low, further_high = max(low - STEP, 0), min(high + STEP, len(sums))
            entries = np.sort(np.concatenate([by_sum[further_low:low], inside, by_sum[high:further_high]]))
            low, high, inside = further_low, further_high, by_sum[:0]
            distances = squared_distances(vectors[rows], book[entries])
            at = distances.argmin(1)
            distance, entry = distances[np.arange(len(rows)), at], entries[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
            best[rows[better]], nearest[rows[better]] = distance[better], entry[better]
            reach = best[rows] * width
            going = np.zeros(len(rows), bool)
            if low > 0:
                going |= (own_sums[rows] - sums[low - 1]) ** 2 <= reach
            if high < len(sums):
                going |= (sums[high] - own_sums[rows]) ** 2 <= reach
            rows = rows[going]
    return nearest, best


def usable(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


class Codebooks(NamedTuple):
    """Entries (PARTS, entries, width) of whole numbers, for vectors of one dimension."""

    dimension: int
    entries: np.ndarray

    def of(self, vectors: DataFrame, vector: str) -> DataFrame:
        """The rows whose vectors these codebooks can encode."""
        return vectors.where(usable(vector) & (F.size(vector) == self.dimension))

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        return whole_parts(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), self.dimension))

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_codebooks(vectors: DataFrame, key: str, vector: str) -> Codebooks:
    """The parts of the vectors with the smallest keys; of rows with the same key, the least vector counts."""
    kept = vectors.where(usable(vector) & F.col(key).isNotNull())
    keys = kept.select(key).distinct().orderBy(key).limit(ENTRIES)
    least = kept.join(F.broadcast(keys), key, "left_semi").groupBy(key).agg(F.min(vector).alias("vector"))
    rows = [row["vector"] for row in least.orderBy(key).collect()]
    dimension = len(rows[0]) if rows else -1
    alike = [row for row in rows if len(row) == dimension]
    return Codebooks(dimension, whole_parts(np.array(alike, np.float64).reshape(len(alike), max(dimension, 0))))


def refit(books: Codebooks, vectors: DataFrame, vector: str) -> Codebooks:
    """Move every entry to the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the last component counts the members
        for batch in batches:
            own = shared.value
            for total, part, book in zip(totals, own.parts_of(batch.column(0)), own.entries):
                nearest, _ = nearest_entries(part, book)
                order = np.argsort(nearest, kind="stable")
                used, starts = np.unique(nearest[order], return_index=True)
                if len(used):
                    members = np.pad(part[order], ((0, 0), (0, 1)), constant_values=1)
                    total[used] += np.add.reduceat(members, starts, axis=0)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    sums = books.of(vectors, vector).select(vector).mapInArrow(add_up, "place long, total long")
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in sums.groupBy("place").agg(F.sum("total")).collect():  # one row for each number in the codebooks
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    members = totals[..., -1:]
    means = totals[..., :-1] // np.maximum(members, 1)
    return books._replace(entries=np.where(members > 0, means, books.entries))


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> Codebooks:
    """Codebooks fitted to all vectors in a fixed number of rounds.

    Only sums come to the driver, as many as the codebooks hold numbers.
    Rows that ``with_codes`` leaves out don't count. Without any vector, the
    codebooks have no entries.
    """
    books = first_codebooks(vectors, key, vector)
    for _ in range(ROUNDS if books.entries.size else 0):
        books = refit(books, vectors, vector)
    return books


def with_codes(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (binary, one byte a part) and ``error`` (long, the squared distance to what the code stands for).

    Left out are rows whose vector is null, holds null or non-finite
    components, or has another length than those the codebooks were made
    from. Repeated rows stay, and existing columns of the two names are
    replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("code binary, error long")
    def encode(batch: pa.Array) -> pa.Array:
        found = [nearest_entries(*both) for both in zip(shared.value.parts_of(batch), shared.value.entries)]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARTS), len(batch), [None, pa.py_buffer(codes.tobytes())])
        return pa.StructArray.from_arrays([packed.cast(pa.binary()), pa.array(sum(d for _, d in found))], ["code", "error"])

    rest = [c for c in vectors.columns if c not in ("code", "error")]
    coded = books.of(vectors, vector).select(F.struct(*rest).alias("row"), encode(vector).alias("coded"))
    return coded.select("row.*", "coded.*")
