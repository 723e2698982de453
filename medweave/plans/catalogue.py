"""Exact linking of order lines to any three-level catalogue, with line counts per level.

Takes vocabulary tables in the usual layout (vtm, vmp, amp) and order lines
with ``medication_name_value`` and ``form_in_text``, links each distinct key
by token signature, and counts lines and keys per matched level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators import exact as E
from medweave.operators import intake as I
from medweave.operators import vocabulary as V
from medweave.plans import pipeline as P


def link_catalogue(vtm: DataFrame, vmp: DataFrame, amp: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and keys per matched level (null level: no exact match)."""
    concepts = V.current_concepts(vtm, vmp, amp)
    index = E.signature_index(concepts, V.historic_concepts(vtm, vmp, amp))
    keys = I.distinct_descriptions(lines)
    counts = keys.select(F.col("original_description").alias("_text"), F.col("form_in_text").alias("_form"), "n_lines")
    same_key = F.col("original_description").eqNullSafe(F.col("_text")) & F.col("form_in_text").eqNullSafe(F.col("_form"))
    prepared = P.normalise_keys(keys.select(*P.KEY)).join(counts, same_key).drop("_text", "_form")
    matched = E.exact_variant_match(prepared, index)
    return (matched.groupBy("id_level", "match_level")
            .agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_keys")))
