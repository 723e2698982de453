"""Similarity joins: best, top-k and thresholded matches of descriptions to vocabulary names.

How pairs are chosen:

* The lite measure is 0 whenever one string is over 1.5 times as long as the
  other, so only pairs inside that length band can score. The vocabulary
  side is exploded over the description lengths it can pair with, and the
  pairs come from an equi-join on length, never a Cartesian product. The
  exploded vocabulary is broadcast when its size is within bounds; beyond
  that the join is salted so one popular length cannot overload a task.
* Names shared by several concepts are scored once; the tie-break (level,
  then id as an integer) is settled per name before scoring.
* Pairs are scored by an Arrow-batched UDF; the best per description is a
  ``min`` over a struct, which Spark combines map-side.
* Best and thresholded matches drop most pairs before Python sees them (see
  ``closest``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medweave.functions import similarity as S
from medweave.functions import text as X
from medweave.operators.closest import best_by_weight, close_by_lite
from medweave.operators.vocabulary import BROADCAST_ROW_LIMIT, num, within_rows, with_order
from medweave.session import cut_lineage, ship_package

SALT_BUCKETS = 16


def _scoring_partitions(spark) -> int:
    ship_package(spark)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism * 2)


def length_band_pairs(left: DataFrame, left_text: str, right: DataFrame, right_text: str) -> DataFrame:
    """Pairs whose lengths are within a factor of 1.5, by an equi-join on length.

    The right side (vocabulary-sized) is exploded over the left lengths it
    can pair with: la in [ceil(2 lb / 3), floor(3 lb / 2)].
    """
    lb = F.length(F.col(right_text))
    exploded = (right.where(lb > 0)
                .withColumn("_len", F.explode(F.sequence(F.floor((2 * lb + 2) / 3).cast("int"),
                                                         F.floor(3 * lb / 2).cast("int")))))
    la = F.length(F.col(left_text))
    n = _scoring_partitions(left.sparkSession)
    probes = left.where(la > 0).withColumn("_len", la).repartition(n, F.col(left_text))
    if within_rows(exploded, BROADCAST_ROW_LIMIT):
        return probes.join(F.broadcast(exploded), "_len").drop("_len")
    salted_probes = probes.withColumn("_salt", F.pmod(F.xxhash64(F.col(left_text)), F.lit(SALT_BUCKETS)))
    salted = exploded.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted_probes.join(salted, ["_len", "_salt"]).drop("_len", "_salt")


def name_choices(concepts: DataFrame) -> DataFrame:
    """One row per distinct name with the concept that wins ties among equal names."""
    ordered = with_order(concepts)
    best = F.min(F.struct("level_rank", "id_num", "concept_id", "id_level"))
    return (ordered.groupBy("name").agg(best.alias("_w"))
            .select("name", F.col("_w.level_rank").alias("level_rank"), F.col("_w.id_num").alias("id_num"),
                    F.col("_w.concept_id").alias("concept_id"), F.col("_w.id_level").alias("id_level")))


def lowest_choice(concepts: DataFrame) -> DataFrame:
    """The single choice that wins when every score is 0: lowest level, then lowest id."""
    ordered = with_order(concepts)
    best = F.min(F.struct("level_rank", "id_num", "concept_id", "id_level", "name"))
    return ordered.agg(best.alias("_w")).select(
        F.col("_w.concept_id").alias("concept_id"), F.col("_w.id_level").alias("id_level"),
        F.col("_w.name").alias("name")).where(F.col("concept_id").isNotNull())


def scored_pairs(descriptions: DataFrame, text_col: str, choices: DataFrame, floor: int | None = None,
                 route_keys: list[str] | None = None) -> DataFrame:
    """Descriptions with the choices whose lite score reaches ``floor``; without it, with their best choices.

    Choices may hold a name more than once; it is scored once. With
    ``route_keys``, only choices that agree with the description in these
    columns count.
    """
    scored = close_by_lite(descriptions, text_col, choices, "name", floor, route_keys)
    return scored.join(choices.drop(*(route_keys or [])).distinct(), "name")


_RANKED_FIELDS = [("name", T.StringType()), ("level_rank", T.IntegerType()), ("id_num", T.DecimalType(38, 0)),
                  ("concept_id", T.StringType()), ("id_level", T.StringType()), ("score", T.IntegerType())]


def ranked_names(descriptions: DataFrame, text_col: str, choices: DataFrame, k: int) -> DataFrame:
    """The k best names per description by lite score (ties: level, then id), positive scores only.

    Each description's in-band names are visited in decreasing order of a
    cheap character-count bound and scored exactly; the visit stops once the
    bound falls below the k-th best score, so the result is exact while most
    names are never compared in full. A description's candidates are bounded
    by the vocabulary, never by the order data.
    """
    # Both inputs are small next to the pairs they generate; materialising them keeps the
    # pair generation and the Python search in one simple stage.
    descriptions = cut_lineage(descriptions)
    choices = cut_lineage(choices)
    pairs = length_band_pairs(descriptions, text_col, choices, "name")
    cols = [text_col, "name", "level_rank", "id_num", "concept_id", "id_level"]
    schema = T.StructType([T.StructField(text_col, T.StringType())]
                          + [T.StructField(n, t) for n, t in _RANKED_FIELDS])

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        text = pdf[text_col].iat[0]
        names = pdf["name"].tolist()
        bounds = [S.lite_upper_bound(text, n) for n in names]
        keys = list(zip(pdf["level_rank"].tolist(), pdf["id_num"].tolist()))
        kept: list[tuple[int, int, object, int]] = []
        matcher = S._Matcher()
        for i in sorted(range(len(names)), key=lambda j: -bounds[j]):
            if bounds[i] == 0 or (len(kept) >= k and bounds[i] < -kept[-1][0]):
                break
            floor = -kept[-1][0] if len(kept) >= k else None
            score = S.lite_pruned(text, names[i], matcher, floor)
            if score > 0 and (floor is None or score >= floor):
                kept.append((-score, keys[i][0], keys[i][1], i))
                kept.sort()
                del kept[k:]
        rows = [i for *_, i in kept]
        out = pdf.iloc[rows][cols].copy()
        out["score"] = [-s for s, *_ in kept]
        return out

    return pairs.select(*cols).groupBy(text_col).applyInPandas(search, schema)


def best_per_description(scored: DataFrame, text_col: str) -> DataFrame:
    """Highest score, then lower level, then lowest id, per description (map-side combined)."""
    best = F.min(F.struct((-F.col("score")).alias("neg"), "level_rank", "id_num", "concept_id", "id_level", "name"))
    return (scored.groupBy(text_col).agg(best.alias("_w"))
            .select(text_col, F.col("_w.concept_id").alias("match_id"), F.col("_w.id_level").alias("id_level"),
                    F.col("_w.name").alias("match_term"), (-F.col("_w.neg")).cast("int").alias("score")))


def best_match(descriptions: DataFrame, text_col: str, concepts: DataFrame,
               floor: int | None = None) -> DataFrame:
    """Best lite match per description; every description keeps a row.

    Without a floor, a description with no positive score gets the choice
    that wins all-zero ties, with score 0 (null columns when there is no
    choice at all). With a floor, rows below it get null match columns.
    """
    choices = name_choices(concepts)
    best = best_per_description(scored_pairs(descriptions, text_col, choices, floor), text_col)
    out = descriptions.select(text_col).distinct().join(best, text_col, "left")
    if floor is not None:
        return out
    zero = lowest_choice(concepts).first()
    hit = F.col("match_id").isNotNull()
    if zero is None:
        return out
    return out.select(
        text_col,
        F.when(hit, F.col("match_id")).otherwise(F.lit(zero["concept_id"])).alias("match_id"),
        F.when(hit, F.col("id_level")).otherwise(F.lit(zero["id_level"])).alias("id_level"),
        F.when(hit, F.col("match_term")).otherwise(F.lit(zero["name"])).alias("match_term"),
        F.when(hit, F.col("score")).otherwise(F.lit(0)).cast("int").alias("score"))


def _ranked(scored: DataFrame, text_col: str) -> DataFrame:
    """Scored concepts with their rank per description: best score first, then lowest id."""
    w = Window.partitionBy(text_col).orderBy(F.col("score").desc(), F.col("id_num").asc(), F.col("concept_id"))
    return scored.select(text_col, F.row_number().over(w).alias("rank"), F.col("concept_id").alias("match_id"),
                         F.col("name").alias("match_term"), F.col("score").cast("int").alias("score"))


def top_k_matches(descriptions: DataFrame, text_col: str, concepts: DataFrame, k: int | None = 5,
                  cutoff: int = 0) -> DataFrame:
    """The k best concepts per description by lite score, ties by lowest id; ranks have no gaps.

    Scored pairs cover every positive score. When fewer than k are positive
    and the cutoff admits 0, the rest of the ranking is the lowest-id
    concepts with score 0; the k lowest ids overall always suffice for that.
    Without k, all matches at or above the cutoff are returned, and those of
    score 0 are left out: they say nothing and would be most of all pairs.
    """
    if k is not None and k < 1:
        raise ValueError("k must be a positive number of matches")
    ordered = with_order(concepts)
    per_name = ordered.select("name", "concept_id", "id_num")
    if k is None:
        scored = scored_pairs(descriptions.select(text_col).distinct(), text_col, ordered.select("name").distinct(), max(cutoff, 1))
        return _ranked(scored.select(text_col, "name", "score").join(per_name, "name"), text_col)
    # Per name, the lowest id it holds: the k best concepts come from the k best names.
    choices = (per_name.groupBy("name").agg(F.min("id_num").alias("id_num"))
               .select("name", F.lit(0).alias("level_rank"), "id_num", F.lit("").alias("concept_id"),
                       F.lit("").alias("id_level")))
    scored = ranked_names(descriptions, text_col, choices, k)
    if cutoff > 0:
        scored = scored.where(F.col("score") >= cutoff)
    positive = (scored.select(text_col, "name", "score")
                .join(F.broadcast(per_name), "name"))
    ranked_cols = [text_col, "concept_id", "id_num", "name", "score"]
    candidates = positive.select(*ranked_cols)
    if cutoff <= 0:
        # The k lowest ids are k rows whatever the data size; they ride along as a literal.
        lowest = per_name.orderBy("id_num", "concept_id").limit(k).collect()
        filler = F.array(*[F.struct(F.lit(r["concept_id"]).alias("concept_id"),
                                    F.lit(r["id_num"]).cast("decimal(38,0)").alias("id_num"),
                                    F.lit(r["name"]).alias("name")) for r in lowest])
        zero = (descriptions.select(text_col).distinct()
                .select(text_col, F.explode(filler).alias("_z"))
                .select(text_col, "_z.concept_id", "_z.id_num", "_z.name", F.lit(0).alias("score")))
        candidates = candidates.unionByName(zero).groupBy(text_col, "concept_id", "id_num", "name").agg(
            F.max("score").alias("score"))
    return _ranked(candidates, text_col).where(F.col("rank") <= k)


def routed_match(descriptions: DataFrame, text_col: str, concepts: DataFrame, routes: list[str],
                 threshold: int, match_level: str, reason: str,
                 routed_by: Column | None = None) -> DataFrame:
    """Best lite match among names sharing a route phrase with the description.

    ``routes`` are the phrases (diluents, or "free"); a description is
    routed by each phrase that ``routed_by`` selects, and its choices are the
    names containing any of those phrases. Scores at or above ``threshold``
    match; the rest are rejected with ``reason``.
    """
    route_array = F.array(*[F.lit(r) for r in routes])
    if routed_by is None:
        def routed_by(t, r):
            return F.instr(t, r) > 0
    desc_routes = (descriptions.select(text_col, F.explode(F.filter(route_array, lambda r: routed_by(F.col(text_col), r)))
                                       .alias("_route")))
    choices = name_choices(concepts)
    choice_routes = choices.select("*", F.explode(F.filter(route_array, lambda r: F.instr(F.col("name"), r) > 0))
                                   .alias("_route"))
    scored = scored_pairs(desc_routes, text_col, choice_routes, route_keys=["_route"])
    best = best_per_description(scored, text_col)
    zero_routes = lowest_per_route(choice_routes)
    zero = (desc_routes.join(F.broadcast(zero_routes), "_route")
            .groupBy(text_col).agg(F.min(F.struct("level_rank", "id_num", "concept_id")).alias("_z"))
            .select(text_col, F.col("_z.concept_id").alias("_zid")))
    routed = desc_routes.select(text_col).distinct()
    out = routed.join(best, text_col, "left").join(zero, text_col, "left")
    ok = F.col("score") >= threshold
    return out.select(
        text_col,
        F.when(ok, F.col("match_id")).alias("match_id"),
        F.when(ok, F.col("id_level")).alias("id_level"),
        F.when(F.col("score").isNotNull(), F.col("score"))
        .when(F.col("_zid").isNotNull(), F.lit(0)).cast("int").alias("score"),
        F.when(ok, F.lit(match_level)).alias("match_level"),
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).alias("reason"))


def lowest_per_route(choice_routes: DataFrame) -> DataFrame:
    return choice_routes.groupBy("_route").agg(F.min(F.struct("level_rank", "id_num", "concept_id")).alias("_m")) \
        .select("_route", F.col("_m.level_rank").alias("level_rank"), F.col("_m.id_num").alias("id_num"),
                F.col("_m.concept_id").alias("concept_id"))


def full_vocabulary_match(descriptions: DataFrame, text_col: str, concepts: DataFrame,
                          threshold: int = 91) -> DataFrame:
    """First level (VTM, VMP, AMP) whose best name reaches the threshold with agreeing numbers.

    A level's best below the threshold can never be accepted, so only pairs
    that can reach it are scored; the per-level winner among them is the
    per-level winner overall whenever it matters.
    """
    choices = name_choices_per_level(concepts)
    scored = scored_pairs(descriptions, text_col, choices, floor=threshold)
    best = F.min(F.struct((-F.col("score")).alias("neg"), "id_num", "concept_id", "name"))
    per_level = (scored.groupBy(text_col, "id_level", "level_rank").agg(best.alias("_w"))
                 .select(text_col, "id_level", "level_rank", F.col("_w.concept_id").alias("match_id"),
                         F.col("_w.name").alias("_name"), (-F.col("_w.neg")).cast("int").alias("score")))
    agreeing = per_level.where(X.numbers_agree(F.col(text_col), F.col("_name")))
    first = (agreeing.groupBy(text_col).agg(F.min(F.struct("level_rank", "match_id", "id_level", "score")).alias("_f"))
             .select(text_col, F.col("_f.match_id").alias("match_id"), F.col("_f.id_level").alias("id_level"),
                     F.col("_f.score").alias("score"), F.lit("fuzzy_non_linked").alias("match_level")))
    return descriptions.select(text_col).distinct().join(first, text_col, "left")


def name_choices_per_level(concepts: DataFrame) -> DataFrame:
    """One row per (level, name) with the lowest id of that level holding the name."""
    ordered = with_order(concepts)
    best = F.min(F.struct("id_num", "concept_id"))
    return (ordered.groupBy("id_level", "level_rank", "name").agg(best.alias("_w"))
            .select("name", "id_level", "level_rank", F.col("_w.id_num").alias("id_num"),
                    F.col("_w.concept_id").alias("concept_id")))


def score_given_pairs(pairs: DataFrame, left: str, right: str, measure: str, out: str = "score") -> DataFrame:
    """Score an explicit table of pairs; each distinct pair is scored once."""
    distinct = pairs.select(left, right).distinct()
    n = _scoring_partitions(pairs.sparkSession)
    scored = distinct.repartition(n, F.col(left)).withColumn(out, S.score_udf(measure)(F.col(left), F.col(right)))
    return pairs.join(scored, [left, right], "left")


def top_scoring(candidates: DataFrame, key: str, text_col: str, term_col: str, measure: str = "weighted") -> DataFrame:
    """Score candidates of each key and keep every candidate tied for the best score."""
    if measure == "weighted" and key == text_col:
        best = best_by_weight(candidates, text_col, term_col).withColumnRenamed("score", "confidence_score")
        scored = candidates.join(best, [text_col, term_col])
    else:
        scored = score_given_pairs(candidates, text_col, term_col, measure, "confidence_score")
    w = Window.partitionBy(key)
    return (scored.withColumn("_max", F.max("confidence_score").over(w))
            .where(F.col("confidence_score") == F.col("_max")).drop("_max"))


__all__ = ["best_match", "top_k_matches", "routed_match", "full_vocabulary_match",
           "score_given_pairs", "top_scoring", "length_band_pairs", "num"]
