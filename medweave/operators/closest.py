"""Find the closest names of texts without comparing every pair in full.

A string similarity counts the characters that two texts have in common, in
order. Three bounds on that count, each tighter and dearer than the one
before, decide which pairs are compared:

1. **Length.** A score needs texts of similar length, so pairs come from an
   equi-join on the name's length.
2. **Outline.** Each text has 256 bits, one for every (character, how many
   times so far) in it. Bits that only one of two texts has stand for
   characters that the other lacks. This check is a Spark expression.
3. **Common subsequence.** Its length is found for all names of one text
   together, and only names that can still be the text's best are compared.

What a pair must reach is a score that some name of the text has already. It
comes from the name that shares the most pairs of neighbouring characters,
which is compared first. All bounds are safe, so the result equals that of
comparing all pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medweave.functions import similarity as S
from medweave.operators.vocabulary import BROADCAST_ROW_LIMIT, within_rows
from medweave.session import cut_lineage, ship_package, spread

OUTLINE_WORDS = 4
OUTLINE = "form string, length int, " + ", ".join(f"{kind}{i} long" for kind in ("single", "double") for i in range(OUTLINE_WORDS))
#: Parts into which texts of one length are split when the names are too many to broadcast.
SALTS = 16


def _outline_bits(parts: Iterable[str]) -> list[int]:
    seen: dict[str, int] = {}
    bits = 0
    for part in parts:
        seen[part] = seen.get(part, 0) + 1
        bits |= 1 << zlib.crc32(f"{seen[part]}{part}".encode("utf-8", "replace")) % (64 * OUTLINE_WORDS)
    return np.frombuffer(bits.to_bytes(8 * OUTLINE_WORDS, "little"), np.int64).tolist()


def outline_of(form: str) -> tuple:
    """The text as it is compared, its length, and the outlines of its characters and of its neighbouring pairs."""
    return form, len(form), *_outline_bits(form), *_outline_bits(map("".join, zip(f" {form}", f"{form} ")))


def outlined(texts: DataFrame, text: str, keys: list[str] | None = None, **forms: Callable[[str], str]) -> DataFrame:
    """Distinct non-null texts (and keys) with the outline of each form of the text, stored so that they are prepared once."""
    ship_package(texts.sparkSession)
    names = [field.split()[0] for field in OUTLINE.split(", ")]

    def outline_udf(form: Callable[[str], str]) -> Callable:
        def outlines(values: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([outline_of(form(value)) for value in values], columns=names)

        return F.pandas_udf(outlines, OUTLINE)

    rows = texts.where(F.col(text).isNotNull()).select(text, *(keys or [])).distinct()
    return cut_lineage(rows.select("*", *(outline_udf(form)(text).alias(column) for column, form in forms.items())))


def _in_common(a: Column, b: Column, kind: str) -> Column:
    def lacking(x: Column, y: Column) -> Column:
        return sum(F.bit_count(x[f"{kind}{i}"].bitwiseAND(F.bitwise_not(y[f"{kind}{i}"]))) for i in range(OUTLINE_WORDS))

    return F.least(a["length"] - lacking(a, b), b["length"] - lacking(b, a))


def most_common(a: Column, b: Column) -> Column:
    """No two texts with these outlines have more characters in common."""
    return _in_common(a, b, "single")


def can_reach(common: Column, a: Column, b: Column, floor: Column) -> Column:
    """Whether round(200 common / (a + b)) is at least the floor."""
    return 400 * common >= (2 * floor - 1) * (a["length"] + b["length"])


def length_pairs(texts: DataFrame, names: DataFrame, shortest: Column, longest: Column, keys: list[str] | None = None) -> DataFrame:
    """Texts, each with the names of equal keys whose outline's length lies between the two; one text's pairs stay together."""
    on = ["_length", *(keys or [])]
    spark = texts.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    wanted = (texts.repartition(partitions).where(shortest <= longest)
              .withColumn("_length", F.explode(F.sequence(shortest.cast("int"), longest.cast("int")))))
    keyed = names.withColumn("_length", F.col("name_outline.length"))
    if within_rows(names, BROADCAST_ROW_LIMIT):
        return wanted.join(F.broadcast(keyed), on).drop("_length")
    salt = F.pmod(F.xxhash64("outline.form"), F.lit(SALTS)).cast("int")
    copies = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return wanted.withColumn("_salt", salt).join(copies, [*on, "_salt"]).drop("_length", "_salt")


def common_characters(text: str, names: list[str]) -> np.ndarray:
    """The length of the longest common subsequence of the text and each name, or a little more.

    Bit i of a state is clear once the text's character i ends a longer
    subsequence; a step takes the next character of all names. Few codes stand
    for all characters, so rare ones may pass for each other.
    """
    def coded(texts: list[str]) -> np.ndarray:
        points = np.array([t.replace("\0", " ") for t in texts]).view(np.uint32).reshape(len(texts), -1)
        return np.where(points > 0, points % 255 + 1, 0)

    own, steps = coded([text])[0], coded(names).T
    words = -(-len(own) // 64)
    places = np.zeros((words, 256), np.uint64)
    for i, code in enumerate(own):
        places[i // 64, code] |= np.uint64(1 << i % 64)
    places[:, 0] = 0
    state = np.full((words, len(names)), ~np.uint64(0))
    for codes in steps:
        carry = np.zeros(len(names), np.uint64)
        for word, place in zip(state, places):
            at = place[codes]
            total = word + (word & at)
            over = total < word
            total += carry
            carry = (over | (total < carry)).astype(np.uint64)
            word[:] = total | (word & ~at)
    unused = 64 * words - len(own)
    return np.bitwise_count(~state).sum(0, dtype=np.int64) - (np.bitwise_count(~state[-1] >> np.uint64(64 - unused)) if unused else 0)


def ratio_bounds(text: str, names: list[str], shared: np.ndarray | None = None) -> np.ndarray:
    """No ratio of the text and a name is higher."""
    return (400 * common_characters(text, names) // (len(text) + np.array(list(map(len, names)))) + 1) // 2


def lite_bounds(text: str, names: list[str], shared: np.ndarray) -> np.ndarray:
    """No lite score of the text and a name is higher; ``shared`` bounds the characters that their different tokens share."""
    def joined_length(tokens: set[str]) -> int:
        return sum(map(len, tokens)) + max(len(tokens) - 1, 0)

    own = set(text.split())
    tokens = [set(name.split()) for name in names]
    lengths, same = (np.array(list(map(joined_length, sets))) for sets in (tokens, [own & others for others in tokens]))
    whole = joined_length(own)
    # Equal tokens against the shorter side alone, or all tokens of both sides in order.
    by_tokens = 200 * np.maximum(same / np.maximum(same + np.minimum(lengths, whole), 1), shared / np.maximum(lengths + whole, 1))
    return np.maximum(ratio_bounds(text, names), np.floor(S.TOKEN_WEIGHT * (by_tokens + 0.5) + 0.500001).astype(np.int64))


def winners(bounds: np.ndarray, score: Callable[[int, int], int], floor: int) -> dict[int, int]:
    """The names of the best score, if it reaches the floor; names are compared in the order of their bounds."""
    scores: dict[int, int] = {}
    best = floor
    for i in np.argsort(-bounds, kind="stable").tolist():
        if bounds[i] < best:
            break
        scores[i] = score(i, best)
        best = max(best, scores[i])
    return {i: found for i, found in scores.items() if found >= best}


def _winning(bounds: Callable, score: Callable) -> Callable:
    """A function of columns (text, name, characters they can share, floor).

    It gives the score of each pair, or null if the batch holds a better one for the text.
    """
    def search(text: pd.Series, name: pd.Series, shared: pd.Series, floor: pd.Series) -> pd.Series:
        texts, names, floors, common = text.tolist(), name.tolist(), floor.tolist(), shared.to_numpy()
        out: list[int | None] = [None] * len(texts)
        matcher = S._Matcher()
        for own, run in groupby(range(len(texts)), key=texts.__getitem__):
            rows = list(run)

            def compare(i: int, least: int, own: str = own, rows: list[int] = rows) -> int:
                return score(own, names[rows[i]], matcher, least)

            found = winners(bounds(own, [names[i] for i in rows], common[rows]), compare, min(floors[i] for i in rows))
            for i, value in found.items():
                out[rows[i]] = value
        return pd.Series(out, dtype="Int32")

    # Which pairs get a score depends on the batch, so Spark must not evaluate it twice.
    return F.pandas_udf(search, T.IntegerType()).asNondeterministic()


def best_by_weight(pairs: DataFrame, text: str, name: str) -> DataFrame:
    """(text, name, score): of the given pairs without nulls, each text's names of the best weighted score, and perhaps some others."""
    def bounds(own: str, names: list[str], shared: np.ndarray) -> np.ndarray:
        return np.array([S.weighted_upper_bound(own, other) for other in names])

    ship_package(pairs.sparkSession)
    distinct = pairs.select(text, name).dropna().distinct()
    together = spread(distinct, text).sortWithinPartitions(text)
    score = _winning(bounds, lambda own, other, matcher, least: S.weighted(own, other))
    # Stored, since scores are dear and may be read several times.
    return cut_lineage(together.select(text, name, score(text, name, F.lit(0), F.lit(0)).alias("score"))).where("score IS NOT NULL")


def closest_by_token_sort(texts: DataFrame, text: str, names: DataFrame, name: str,
                          compared: Observation | None = None) -> DataFrame:
    """(text, name, score): the name of each distinct text with the best token-sort ratio; of equal ones, the first in order.

    Null texts and names don't count. A text that no name has a character in
    common with gets the first name and score 0. Without names there are no
    rows. ``compared`` gets the number of ``pairs`` whose outlines leave it open
    whether they are the best.
    """
    def sorted_form(value: str) -> str:
        return S.sorted_tokens(S.clean(value))

    own = outlined(texts, text, outline=sorted_form)
    others = outlined(names, name, outline=sorted_form).select(F.col(name).alias("_name"), F.col("outline").alias("name_outline"))
    first, shortest, longest = others.agg(F.min("_name"), F.min("name_outline.length"), F.max("name_outline.length")).first()
    a, b, length = F.col("outline"), F.col("name_outline"), F.col("outline.length")
    winning_ratio = _winning(ratio_bounds, lambda x, y, matcher, _: S.ratio(x, y, matcher))

    def within(low: Column, high: Column) -> tuple[Column, Column]:
        return F.greatest(F.least(low, F.lit(longest)), F.lit(shortest)), F.least(F.greatest(high, F.lit(shortest)), F.lit(longest))

    if first is None:
        return own.select(text, F.lit(None).cast("string").alias(name), F.lit(None).cast("int").alias("score")).limit(0)
    filled = own.where(length > 0)
    near = length_pairs(filled, others, *within(F.floor(length * 2 / 3), F.ceil(length * 3 / 2)))
    likeness = _in_common(a, b, "double") / (a["length"] + b["length"])
    likely = near.groupBy(text).agg(F.first("outline").alias("outline"), F.max_by("name_outline.form", likeness).alias("form"))
    known = cut_lineage(likely.select(text, "outline", F.greatest(S.score_udf("ratio")("outline.form", "form"), F.lit(1)).alias("floor")))

    # From round(200 common / (a + b)) >= floor and common <= min(a, b) follows the range of b.
    floor = F.col("floor")
    share = (2 * floor - 1) / (401 - 2 * floor)
    open_pairs = length_pairs(known, others, *within(F.floor(length * share), F.ceil(length / share))).where(
        can_reach(most_common(a, b), a, b, floor))
    if compared is not None:
        open_pairs = open_pairs.observe(compared, F.count(F.lit(1)).alias("pairs"))
    scored = open_pairs.select(text, "_name", winning_ratio("outline.form", "name_outline.form", most_common(a, b), "floor").alias("score"))
    best = scored.where("score > 0").groupBy(text).agg(F.min(F.struct((-F.col("score")).alias("order"), "_name")).alias("best"))
    return own.select(text).join(best, text, "left").select(
        text, F.coalesce("best._name", F.lit(first)).alias(name), F.coalesce(-F.col("best.order"), F.lit(0)).cast("int").alias("score"))


def _lite_outlines(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Distinct texts with their keys, the outline of the text itself, and one of its different tokens."""
    def different_tokens(value: str) -> str:
        return " ".join(sorted(set(value.split())))

    return outlined(texts, text, keys, outline=str, tokens=different_tokens)


def _lite_can_reach(floor: Column) -> Column:
    """Whether the outlines of a text and a name allow a lite score of at least the floor."""
    a, b, tokens, name_tokens = map(F.col, ("outline", "name_outline", "tokens", "name_tokens"))
    shared = most_common(tokens, name_tokens)
    # The best case by tokens: all that is shared, against the shorter side alone.
    least = (floor - 0.5) / S.TOKEN_WEIGHT - 0.500001
    by_tokens = 200 * shared >= least * (shared + F.least(tokens["length"], name_tokens["length"]))
    return can_reach(most_common(a, b), a, b, floor) | by_tokens


def close_by_lite(texts: DataFrame, text: str, names: DataFrame, name: str, floor: int | None = None,
                  keys: list[str] | None = None, compared: Observation | None = None) -> DataFrame:
    """(text, name, score): pairs by lite score, without pairs of score 0.

    With ``floor``, all pairs that reach it; else the best names of each
    distinct text with all that tie, and perhaps some others. With ``keys``,
    only pairs whose rows agree in these columns count. ``compared`` gets the
    number of ``pairs`` that the outlines leave open.
    """
    keys = keys or []
    own = _lite_outlines(texts, text, keys)
    others = _lite_outlines(names, name, keys).select(
        *keys, F.col(name).alias("_name"), F.col("outline").alias("name_outline"), F.col("tokens").alias("name_tokens"))
    length, name_length = F.col("outline.length"), F.col("name_outline.length")
    shortest, longest = others.agg(F.min(name_length), F.max(name_length)).first()
    if longest is None:
        return own.select(text, F.lit("").alias(name), F.lit(0).alias("score")).limit(0)
    # Beyond a factor of 1.5 in length, the score is 0.
    span = F.greatest(F.floor((2 * length + 2) / 3), F.lit(max(shortest, 1))), F.least(F.floor(3 * length / 2), F.lit(longest))
    if floor is None:
        likeness = _in_common(F.col("outline"), F.col("name_outline"), "double") / (length + name_length)
        likely = length_pairs(own, others, *span, keys).groupBy(text).agg(F.max_by("_name", likeness).alias("_name"))
        reached = likely.select(text, F.greatest(S.score_udf("lite")(text, "_name"), F.lit(1)).alias("floor"))
        own = cut_lineage(own.join(reached, text))
    else:
        own = own.withColumn("floor", F.lit(max(floor, 1)))
    open_pairs = length_pairs(own, others, *span, keys).where(_lite_can_reach(F.col("floor")))
    if compared is not None:
        open_pairs = open_pairs.observe(compared, F.count(F.lit(1)).alias("pairs"))
    shared = most_common(F.col("tokens"), F.col("name_tokens"))
    score = _winning(lite_bounds, S.lite_pruned)(text, "_name", shared, "floor") if floor is None else S.lite_at_least_udf(max(floor, 1))(text, "_name")
    scored = open_pairs.select(text, F.col("_name").alias(name), score.alias("score")).where("score > 0")
    return scored.distinct() if keys else scored
