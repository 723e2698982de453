"""Near-duplicate documents by SimHash and multi-index hashing.

Each document gets a 64-bit fingerprint of its word shingles. To find all
fingerprints within two bits of each other, the fingerprint is cut into two
segments. If two fingerprints differ in at most two bits, then either their
high segments differ in at most one bit, or their low segments are equal. So
the small Hamming balls around the segments are enumerated, the matches are
fetched from the segment tables by equi-joins, and whole distances verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.components import connected_components
from medweave.llm.files import saved

SEED = 42
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every shingle of lower-cased words; a shorter text is one shingle, one without words has none."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(b" ".join(words), SEED)] if words else []
    return [digest(shingle, SEED) for shingle in map(b" ".join, zip(*(words[i:] for i in range(size))))]


def majority_bits(hashes: list[int]) -> int:
    """Bits set in over half of the hashes."""
    if not hashes:
        return 0
    counts = np.zeros(64, np.int64)
    packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 1 << 16):  # keeps the unpacked bits of a very long text small
        counts += np.unpackbits(packed[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long; 0 for a null text or one without words."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([majority_bits(shingle_hashes(t, shingle)) for t in batch], dtype=np.int64)

    return of(F.coalesce(text, F.lit("")))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most two bits apart, from a table of distinct ``fingerprint``."""
    table = prints.select(
        "fingerprint",
        F.shiftrightunsigned("fingerprint", 32).alias("high"),
        F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"),
    )
    # A ball of radius one around the high segment. Setting a bit is enough: the other side of a pair has it clear.
    near_high = F.expr("transform(filter(sequence(0, 31), i -> shiftright(high, i) & 1 = 0), i -> high | shiftleft(1L, i))")
    probes = table.select(F.col("fingerprint").alias("a"), F.explode(F.concat(F.array("high"), near_high)).alias("high"))
    by_high = probes.join(table.select(F.col("fingerprint").alias("b"), "high"), "high").where(
        "a != b and bit_count(a ^ b) <= 2"
    )
    by_low = table.select(F.col("fingerprint").alias("a"), "low").join(
        table.select(F.col("fingerprint").alias("b"), "low"), "low"
    ).where("a < b and bit_count(a ^ b) <= 2")
    return by_high.select("a", "b").union(by_low.select("a", "b"))


def with_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) per document; near duplicates share a component.

    Documents link where their fingerprints differ in at most two bits, and a
    component is everything reachable over links; component_id is its smallest
    id. Copies of one fingerprint are gathered first, so that links are only
    sought between different fingerprints. Null texts and texts without words
    have fingerprint 0 and link like any other. Repeated rows stay repeated;
    a null id stays in the result and never names a component, unless all ids
    of the component are null.
    """
    prints = saved(docs.select(F.col(id), fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(id).alias("first"))
    moved = connected_components(linked_fingerprints(groups.select("fingerprint")), "a", "b")
    groups = saved(
        groups.join(moved.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-groups",
    )
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id, "fingerprint", "component_id")
