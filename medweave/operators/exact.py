"""Exact matching by token signature.

The vocabulary index holds one winner per signature, chosen by tier (VTM
name, AMP name, VMP name, previous AMP name, previous VMP name) and then by
the lowest id read as an integer. With one row per signature, a description
needs a single equi-join against the index instead of a cascade of joins and
anti-joins; the index is vocabulary-sized and broadcast when within bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.functions import text as X
from medweave.operators.vocabulary import bounded_broadcast, num

TIER = {("VTMID", False): 1, ("APID", False): 2, ("VPID", False): 3, ("APID", True): 4, ("VPID", True): 5}


def signature_index(concepts: DataFrame, historic: DataFrame) -> DataFrame:
    """One row per signature: the winning concept id, its level and match level."""
    current = concepts.select(
        X.token_signature(F.col("name")).alias("signature"), "concept_id", "id_level",
        F.when(F.col("id_level") == "VTMID", 1).when(F.col("id_level") == "APID", 2).otherwise(3).alias("tier"))
    previous = (historic.where(F.col("prev_name").isNotNull() & F.col("id_level").isin("APID", "VPID"))
                .select(X.token_signature(X.normalise_synonyms(F.lower("prev_name"))).alias("signature"),
                        "concept_id", "id_level",
                        F.when(F.col("id_level") == "APID", 4).otherwise(5).alias("tier")))
    entries = current.unionByName(previous).where(F.col("signature").isNotNull())
    best = F.min(F.struct("tier", num("concept_id").alias("n"), "concept_id", "id_level"))
    return (entries.groupBy("signature").agg(best.alias("_w"))
            .select("signature", F.col("_w.concept_id").alias("match_id"), F.col("_w.id_level").alias("id_level"),
                    F.when(F.col("_w.tier") <= 3, "exact_by_name").otherwise("exact_by_prev_name")
                    .alias("match_level")))


def exact_tiered_match(descriptions: DataFrame, text_col: str, index: DataFrame) -> DataFrame:
    """Adds match_id, id_level and match_level (null without a hit) to each description row."""
    keyed = descriptions.withColumn("_sig", X.token_signature(F.col(text_col)))
    idx = bounded_broadcast(index.withColumnRenamed("signature", "_sig"))
    return keyed.join(idx, "_sig", "left").drop("_sig")


def exact_variant_match(descriptions: DataFrame, index: DataFrame,
                        with_form: str = "description", without_form: str = "description_without_form") -> DataFrame:
    """Match the text with its typed form first; leftovers retry without the form.

    Both variants probe the same broadcast index in one pass; the variant
    order outranks the tier order.
    """
    idx = bounded_broadcast(index)
    v1 = idx.select(F.col("signature").alias("_s1"), F.col("match_id").alias("_m1"),
                    F.col("id_level").alias("_l1"), F.col("match_level").alias("_x1"))
    v2 = idx.select(F.col("signature").alias("_s2"), F.col("match_id").alias("_m2"),
                    F.col("id_level").alias("_l2"), F.col("match_level").alias("_x2"))
    keyed = (descriptions.withColumn("_s1", X.token_signature(F.col(with_form)))
             .withColumn("_s2", X.token_signature(F.col(without_form))))
    joined = keyed.join(v1, "_s1", "left").join(v2, "_s2", "left")
    hit1 = F.col("_m1").isNotNull()
    hit2 = F.col("_m2").isNotNull()
    return joined.select(
        *[c for c in descriptions.columns],
        F.when(hit1, F.col("_m1")).otherwise(F.col("_m2")).alias("match_id"),
        F.when(hit1, F.col("_l1")).otherwise(F.col("_l2")).alias("id_level"),
        F.when(hit1, F.col("_x1")).otherwise(F.col("_x2")).alias("match_level"),
        F.when(hit1, "with_form").when(hit2, "without_form").alias("variant"))
