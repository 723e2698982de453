"""Remove repeated lines from a corpus, also where copies differ by small edits.

Lines that are equal apart from case and white space count as one. All others
need an edit-similarity check: lines with the same words but other digits or
punctuation are compared with the first line of their kind. For other edits,
each line gets 12 min-hashes of its 8-byte strings, and two neighbouring ones
make a key. Lines that share much text are likely to agree in a key, wherever
the edits are. The lines of a key are sorted by their other min-hashes, and each
is compared with the first and with the one before it, which links most copies.
Then all lines of a key that aren't connected yet are compared with each other,
in parts of bounded size. Pairs that agree in few min-hashes are left out. Pairs
that pass the check are linked, and of each connected group of lines the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from medweave.llm.components import connected_components
from medweave.llm.files import Scratch, saved

#: Bytes of the strings that min-hashes are taken over, and min-hashes of a line.
STRING = 8
HASHES = 12
#: Bits of each min-hash that are compared, and in how many min-hashes similar lines agree at least.
MARK = 5
AGREEING = 3
SIMILARITY = 0.8
#: A line's length class stands above its marks. Similar lines are in the same class or in neighbouring ones, the last being next to the first.
CLASSES = 16
_CLASS_WIDTH = np.log(1 / SIMILARITY) + 1e-6
#: Bytes of text whose lines are hashed together; few enough for the processor's cache.
BYTES_AT_ONCE = 1 << 17
#: Lines of one key that are compared in one piece of work; more are split into parts, and each two parts are compared.
TOGETHER = 500
#: Pairs whose edits are counted side by side, and the longest lines for which that is faster than one pair at a time.
PAIRS_AT_ONCE = 1000
LONGEST_ASIDE = 960
#: Numbers in the table of where each character stands in each text of such pairs.
MOST_PLACES = 1 << 21
#: A-Z in lower case; ASCII digits, punctuation and white space, but for line ends, as spaces.
_NORMAL = bytes(
    b if b >= 0x80 or b == 0x0A or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)
_FACTORS = np.random.default_rng(5).integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
LINE = "id {id}, key long, line int, hash long, words long, marks long, least array<int>"


def length_classes(lines: list[bytes]) -> np.ndarray:
    """A number below 16 for the characters of every line, on a scale of ratios."""
    length = np.array([len(line) if line.isascii() else len(line.decode()) for line in lines], float)
    return (np.log(np.maximum(length, 1)) // _CLASS_WIDTH).astype(np.int64) % CLASSES


def plain_lines(text: str) -> list[bytes]:
    """Each line in lower case, with single spaces."""
    return [" ".join(line.split()).encode("utf-8", "replace") for line in text.lower().split("\n")]


def words_of(line: bytes) -> bytes:
    """A line without digits and punctuation; a line of these alone keeps them."""
    return b" ".join(line.translate(_NORMAL).split()) or line


def _strings(lines: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixed hashes of all strings of ``size`` bytes (8 at most), and how many each line has."""
    length = np.array([max(1, len(line) - size + 1) for line in lines])
    text = np.frombuffer(b"".join(line.ljust(size, b"\0") for line in lines), np.uint8)
    gram = np.zeros(len(text) - size + 1, np.uint64)
    for i in range(size):
        gram = (gram << np.uint64(8)) | text[i : len(gram) + i]
    first = np.cumsum(length + size - 1) - (length + size - 1)
    inside = np.ones(len(gram), bool)
    for i in range(1, size):  # strings that run over the end of their line
        inside[(first[1:] - i)] = False
    mixed = gram[inside] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32)), length


def least_hashes(lines: list[bytes]) -> np.ndarray:
    """The min-hashes of every line: two lines agree in each with the share of strings they have in common."""
    if not lines:
        return np.zeros((0, HASHES), np.int32)
    mixed, length = _strings(lines, STRING)
    mixed, start = mixed.astype(np.uint32), np.cumsum(length) - length
    return np.stack([np.minimum.reduceat(mixed * factor, start) for factor in _FACTORS], axis=1).view(np.int32)


def marks_of(least: np.ndarray) -> np.ndarray:
    """The low bits of a line's min-hashes side by side in one number."""
    low = (least & ((1 << MARK) - 1)).astype(np.int64)
    return (low << np.arange(0, MARK * HASHES, MARK)).sum(axis=1, dtype=np.int64)


def _hashes(lines: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64).view(np.int64)


def line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line of each text that isn't blank: hashes of the line and of its words, and what finds similar lines."""
    for batch in batches:
        size = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.flatnonzero(np.diff((np.cumsum(size) - size) // BYTES_AT_ONCE, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            part = batch.slice(start, end - start)
            found = [
                (owner, n, line)
                for owner, text in enumerate(part.column("text"))
                for n, line in enumerate(plain_lines(text.as_py())) if line
            ]
            owner, number, lines = zip(*found) if found else ((), (), ())
            owner, words = pa.array(owner, pa.int32()), [words_of(line) for line in lines]
            least = least_hashes(lines)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(owner), part.column("key").take(owner), pa.array(number, pa.int32()),
                pa.array(_hashes(lines)), pa.array(_hashes(words)), pa.array(marks_of(least) | length_classes(lines) << MARK * HASHES),
                pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * HASHES, pa.int32()), least.ravel()),
            ], ["id", "key", "line", "hash", "words", "marks", "least"])


def _near(a: str, b: str) -> Column:
    """Whether two lines may be similar, by their lengths and the min-hashes they agree in."""
    apart = F.col(a).bitwiseXOR(F.col(b))
    classes = F.pmod(F.shiftrightunsigned(a, MARK * HASHES) - F.shiftrightunsigned(b, MARK * HASHES), F.lit(CLASSES))
    same = [(apart.bitwiseAND(F.lit(((1 << MARK) - 1) << at)) == 0).cast("int") for at in range(0, MARK * HASHES, MARK)]
    return classes.isin(0, 1, CLASSES - 1) & (sum(same[1:], same[0]) >= AGREEING)


def same_words(firsts: DataFrame) -> DataFrame:
    """Pairs (a, b) of each line and the first line with the same words."""
    kinds = firsts.groupBy("words").agg(F.min(F.struct("first", "hash")).alias("least"), F.count("*").alias("n")).where("n > 1")
    pairs = firsts.select("words", "hash").join(kinds, "words").select(F.col("least.hash").alias("a"), F.col("hash").alias("b"))
    return pairs.where("a != b")


def shared_keys(firsts: DataFrame) -> DataFrame:
    """(key, n, hash, marks): the lines of each key that several lines have, and how many these are."""
    least = [F.get("least", F.lit(i)).cast("long") for i in range(HASHES)]
    keys = F.array(*(F.shiftleft(least[i], 32).bitwiseXOR(least[(i + 1) % HASHES]) for i in range(HASHES)))
    table = firsts.select("hash", "marks", F.explode(F.array_distinct(keys)).alias("key"))
    return table.select("key", F.count("*").over(Window.partitionBy("key")).alias("n"), "hash", "marks").where("n > 1")


def neighbours(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that share a key and may be similar: each with the key's first line and with the one before it."""
    only_marks = F.col("marks").bitwiseAND(F.lit((1 << MARK * HASHES) - 1))
    line, order = F.struct("hash", "marks"), Window.partitionBy("key").orderBy(only_marks, "hash")
    before = shared.select(
        "hash", "marks", F.lag(line).over(order).alias("previous"),
        F.first(line).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("leading"),
    ).where("previous is not null")
    pairs = before.select("hash", "marks", F.explode(F.array("previous", "leading")).alias("other"))
    different = F.col("hash") != F.col("other.hash")
    return pairs.where(different & _near("marks", "other.marks")).select(F.least("hash", "other.hash").alias("a"), F.greatest("hash", "other.hash").alias("b"))


def near_marks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Like ``_near``, for arrays of marks."""
    apart, classes = a ^ b, ((a >> MARK * HASHES & CLASSES - 1) - (b >> MARK * HASHES & CLASSES - 1)) % CLASSES
    same = sum((apart >> at & (1 << MARK) - 1 == 0).astype(np.int8) for at in range(0, MARK * HASHES, MARK))
    return (same >= AGREEING) & ((classes <= 1) | (classes == CLASSES - 1))


def links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar lines (a, b) among rows of equal key and parts, which follow each other; lines of one component aren't compared."""
    names = ("key", "low", "high", "part", "component", "marks", "hash")

    def links(rows: pa.Table) -> pa.RecordBatch:
        key, low, high, part, component, marks, hashes = (rows.column(name).to_numpy() for name in names)
        starts = (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        group, found = np.concatenate([[0], np.cumsum(starts)]), []
        least = rows.column("least").combine_chunks().flatten().to_numpy().reshape(-1, HASHES).astype(np.int64)
        keys = least << 32 ^ np.roll(least, -1, axis=1)
        for apart in count(1):
            first = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(first):
                break
            second = first + apart
            wanted = (component[first] != component[second]) & ((low[first] == high[first]) | (part[first] != part[second]))
            first, second = first[wanted], second[wanted]
            near = near_marks(marks[first], marks[second])
            first, second = first[near], second[near]
            # Lines with several keys in common are compared in the first of these.
            shared = (keys[first] == keys[second]).argmax(axis=1)
            here = keys[first, shared] == key[first]
            found.append(np.stack([first[here], second[here]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        lines, similar = [" ".join(line.split()) for line in rows.column("text").to_pylist()], []
        for at in range(0, pairs.shape[1], 10 * PAIRS_AT_ONCE):
            some = pairs[:, at : at + 10 * PAIRS_AT_ONCE].tolist()
            similar.append(are_similar([lines[i] for i in some[0]], [lines[i] for i in some[1]]))
        a, b = hashes[pairs[:, np.concatenate(similar)] if similar else pairs]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*waiting, batch])
        parts = np.stack([rows.column(name).to_numpy() for name in names[:3]])
        # The last group may go on in the next batch.
        end = int(np.flatnonzero((parts != parts[:, -1:]).any(axis=0))[-1]) + 1 if (parts != parts[:, -1:]).any() else 0
        if end:
            yield links(rows.slice(0, end))
        waiting = rows.slice(end).to_batches()
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def remaining_links(shared: DataFrame, components: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines that share a key and are in different components."""
    # Neighbours already are all pairs of up to three lines.
    lines = shared.where("n > 3").join(components, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    mixed = lines.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    lines = lines.join(mixed.select("key"), "key", "left_semi")
    texts = line_texts(lines.select("hash").distinct(), firsts.select("hash", "first"), docs).toDF("hash", "text")
    texts = texts.join(firsts.select("hash", "least"), "hash")
    parts = F.ceil(F.col("n") / TOGETHER).cast("int")
    split = lines.withColumn("part", F.pmod(F.xxhash64("hash"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    split = split.join(texts, "hash").select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "component", "marks", "hash", "least", "text")
    return split.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(links_in_groups, "a long, b long")


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether the edit distance is at most ``most``.

    The bits of a number hold how one column of the distance table rises and
    falls, so a character of ``b`` takes a few operations on whole numbers.
    """
    rest = _differing(a, b, most)
    if isinstance(rest, bool):
        return rest
    a, b = rest
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    rises, falls, distance = full, 0, len(a)
    for left, char in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(char, 0)
        level = equal | falls
        across = ((equal & rises) + rises ^ rises) | equal
        up, down = falls | full & ~(across | rises), rises & across
        distance += bool(up & last) - bool(down & last)
        if distance - left > most:  # each further character lowers it by one at best
            return False
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~(level | up)) & full, up & level & full
    return distance <= most


def _differing(a: str, b: str, most: int) -> bool | tuple[str, str]:
    """Whether the edit distance is at most ``most`` if that is plain to see, else both texts without their common ends."""
    if abs(len(a) - len(b)) > most:
        return False
    a, b = _without_common_start(a, b)
    a, b = (text[::-1] for text in _without_common_start(a[::-1], b[::-1]))
    return not a or not b or _replaced(a, b) <= most or (a, b)


def _code_points(texts: list[str]) -> np.ndarray:
    return np.array(texts).view(np.uint32).reshape(len(texts), -1)


def within_edits_each(pairs: list[tuple[str, str]], most: list[int]) -> np.ndarray:
    """Like ``within_edits`` for many pairs of filled texts, which take each step together.

    The first texts must fill equally many words of 64 bits. A pair leaves once its answer is known.
    """
    a, b = (_code_points(list(texts)) for texts in zip(*pairs))
    code = np.zeros(max(a.max(), b.max()) + 1, np.int32)
    code[a] = code[b] = 1
    code = np.cumsum(code, dtype=np.int32) - 1
    codes, words = int(code[-1]) + 1, -(-a.shape[1] // 64)
    if words * codes * len(pairs) > MOST_PLACES and len(pairs) > 1:  # many different characters
        half = len(pairs) // 2
        return np.concatenate([within_edits_each(pairs[:half], most[:half]), within_edits_each(pairs[half:], most[half:])])
    a, b = code[a], np.ascontiguousarray(code[b].T)
    size, left, limit = (np.array(x) for x in ([len(x) for x, _ in pairs], [len(y) for _, y in pairs], most))
    one, top = np.uint64(1), np.uint64(63)
    row = np.arange(len(pairs))
    places = np.zeros((words, len(pairs), codes), np.uint64)
    for i in range(a.shape[1]):
        places[i // 64, row, a[:, i]] |= one << np.uint64(i % 64)
    last, distance, result = ((size - 1) % 64).astype(np.uint64), size.copy(), np.zeros(len(pairs), bool)
    rises, falls = np.full((words, len(pairs)), ~np.uint64(0)), np.zeros((words, len(pairs)), np.uint64)
    for step in range(len(b)):
        char = b[step, row]
        over, up_in, down_in = np.zeros(len(row), np.uint64), np.full(len(row), one), np.zeros(len(row), np.uint64)
        for word in range(words):
            equal, rise, fall = places[word, row, char], rises[word], falls[word]
            level, part = equal | fall, equal & rise
            total = part + rise
            carried = total < rise
            total += over
            over = (carried | (total < over)).astype(np.uint64)
            across = (total ^ rise) | equal
            up, down = fall | ~(across | rise), rise & across
            if word == words - 1:
                distance += (up >> last & one).astype(np.int64) - (down >> last & one).astype(np.int64)
            up, up_in = up << one | up_in, up >> top
            down, down_in = down << one | down_in, down >> top
            rises[word], falls[word] = down | ~(level | up), up & level
        left -= 1
        ended = left == 0
        if ended.any() or step % 16 == 15:
            result[row[ended]] = distance[ended] <= limit[ended]
            open_ = ~ended & (distance - left <= limit)  # each further character lowers it by one at best
            if not open_.all():
                row, left, limit, last, distance = (x[open_] for x in (row, left, limit, last, distance))
                rises, falls = rises[:, open_], falls[:, open_]
            if not len(row):
                break
    return result


def are_similar(a: list[str], b: list[str]) -> np.ndarray:
    """Whether the lines of each pair have an edit similarity of 0.8 or more."""
    result, aside = np.zeros(len(a), bool), []
    for i, (x, y) in enumerate(zip(a, b)):
        most = int(round(max(len(x), len(y)) * (1 - SIMILARITY), 6))
        rest = _differing(x, y, most)
        if isinstance(rest, bool):
            result[i] = rest
        elif max(map(len, rest)) > LONGEST_ASIDE or "\0" in x + y:  # numpy drops these at the end of a text
            result[i] = within_edits(*rest, most)
        else:
            aside.append((-(-len(rest[0]) // 64), len(rest[1]), i, rest, most))
    aside.sort(key=lambda pair: pair[:3])
    starts = [n for n, pair in enumerate(aside) if not n or pair[0] != aside[n - 1][0]]
    for start, end in zip(starts, [*starts[1:], len(aside)]):
        for at in range(start, end, PAIRS_AT_ONCE):
            some = aside[at : min(at + PAIRS_AT_ONCE, end)]
            result[[pair[2] for pair in some]] = within_edits_each([pair[3] for pair in some], [pair[4] for pair in some])
    return result


def _replaced(a: str, b: str) -> float:
    """Edits that replace each differing word by the one in its place: the distance is no larger. Endless if word counts differ."""
    a, b = a.split(" "), b.split(" ")
    return sum(max(len(x), len(y)) for x, y in zip(a, b) if x != y) if len(a) == len(b) else float("inf")


def _without_common_start(a: str, b: str) -> tuple[str, str]:
    """Both texts from their first difference on, found by binary search."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return a[low:], b[low:]


def similar_lines(a: Column, b: Column) -> Column:
    """Whether lines have an edit similarity of 0.8 or more, with white space as single spaces."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(are_similar(*([" ".join(line.split()) for line in lines] for lines in (a, b))))

    return similar(a, b)


def line_texts(hashes: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """(hash, line): the lower-cased text of these lines."""
    wanted = hashes.join(firsts, "hash").groupBy("first.id", "first.key").agg(F.collect_list(F.struct("hash", "first.line")).alias("wanted"))
    texts = docs.join(wanted, docs.id.eqNullSafe(wanted.id) & (docs.key == wanted.key)).select(
        "wanted", F.split("text", "\n", -1).alias("lines")
    )
    return texts.select(F.explode(F.transform("wanted", lambda w: F.struct(
        w.hash.alias("hash"), F.lower(F.get("lines", w.line)).alias("line")))).alias("w")).select("w.*").dropDuplicates(["hash"])


def verified_pairs(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose lines, lower-cased, have an edit similarity of 0.8 or more."""
    lines = line_texts(pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct(), firsts, docs)
    both = pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
    return both.where(similar_lines(F.col("line_a"), F.col("line_b"))).select("a", "b")


def repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, key, lines): numbers of the lines of each text that occur earlier in the corpus."""
    texts = docs.where("text is not null")
    lines = scratch.saved(texts.mapInArrow(line_rows, LINE.format(id=texts.schema["id"].dataType.simpleString())), "lines")
    place = F.struct("id", "key", "line")
    firsts = scratch.saved(
        lines.groupBy("hash").agg(
            F.min(place).alias("first"), F.count("*").alias("n"),
            *(F.first(c).alias(c) for c in ("words", "marks", "least"))),
        "first-lines",
    )
    shared = scratch.saved(shared_keys(firsts), "shared-keys")
    pairs = scratch.saved(neighbours(shared).union(same_words(firsts)).distinct(), "line-pairs")
    links = scratch.saved(verified_pairs(pairs, firsts.select("hash", "first"), docs), "similar-lines")
    near = connected_components(links, "a", "b").toDF("hash", "component")
    others = scratch.saved(remaining_links(shared, near, firsts, docs), "remaining-links")
    moved = connected_components(near.toDF("a", "b").union(others), "a", "b").toDF("hash", "component")
    # Groups of more than one line are few; all other lines stand for themselves.
    members = moved.union(moved.select("component", "component").distinct())
    grouped = members.join(firsts.select("hash", "first"), "hash")
    leaders = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    leading = grouped.join(leaders, "component").select("hash", "leader")
    copied = firsts.select("hash", "first", "n").join(leading, "hash", "left").where("n > 1 or leader is not null")
    copied = copied.select("hash", F.coalesce("leader", "first").alias("leader"))
    repeated = lines.select("id", "key", "line", "hash").join(copied, "hash").where(~F.col("leader").eqNullSafe(place))
    return repeated.groupBy("id", "key").agg(F.collect_set("line").alias("lines"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Each text without the lines of these numbers."""
    left = []
    for whole, numbers in zip(text, lines):
        gone = set(numbers)
        left.append("\n".join(line for n, line in enumerate(whole.split("\n")) if n not in gone))
    return pd.Series(left, dtype=object)


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with repeated lines removed, and columns n_lines and n_removed (long).

    Occurrences are ordered by document id, then by line; the first of each
    group stays. Blank lines always stay. A null text stays null and has no
    lines; a table without rows gives one without rows. Equal rows count as one
    document, so both keep the same lines; different texts under one id, or
    without an id, are separate documents. Other columns may have any name;
    existing columns n_lines and n_removed are replaced.
    """
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed", text)]
    keyed = docs.select(F.struct(*(docs[f"`{c}`"] for c in rest)).alias("doc"), docs[id].alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("key"))
    scratch = Scratch(docs.sparkSession)
    repeated = saved(repeated_lines(keyed.select("id", "key", "text"), scratch), "repeated-lines")
    scratch.remove()
    joined = keyed.join(repeated, keyed.id.eqNullSafe(repeated.id) & (keyed.key == repeated.key), "left").select("doc", "text", "lines")
    left = _without(F.coalesce("text", F.lit("")), F.coalesce("lines", F.array().cast("array<int>")))
    joined = joined.select("doc", "text", "lines", left.alias("left"))
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        *(F.when(F.col("text").isNotNull(), F.col("left")).alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns if c in (*rest, text)),
        F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_removed"),
    )
