"""Volume of medicine orders by substance, from matches that experts confirmed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.functions import rules as R
from medweave.operators.evaluate import TRIPLE, lineage, review_triples

CONFIRMING_SCORES = (1.0, 2.0)


def confirmed_substances(reviews: DataFrame, vtm: DataFrame, vmp: DataFrame, amp: DataFrame) -> DataFrame:
    """(text, form, vtm_id) of description keys whose confirmed matches all lead to one substance.

    A match is confirmed by a review scoring 1 or 2, unless another review rejects it.
    """
    def scored(values) -> F.Column:
        return F.max(F.coalesce(F.col("_score").isin(*[float(v) for v in values]), F.lit(False)))

    verdicts = review_triples(reviews).groupBy(*TRIPLE).agg(
        scored(CONFIRMING_SCORES).alias("_right"), scored(R.REJECTING_REVIEW_SCORES).alias("_wrong"))
    roots = lineage(vtm, vmp, amp).select(F.col("id").alias("match_id"), "root").distinct()
    found = verdicts.where("_right and not _wrong and original_description is not null").join(roots, "match_id")
    return (found.groupBy(F.col("original_description").alias("text"), F.col("form_in_text").alias("form"))
            .agg(F.min("root").alias("vtm_id"), F.max("root").alias("_last"))
            .where("vtm_id = _last").drop("_last"))


def substance_usage(orders: DataFrame, substances: DataFrame) -> DataFrame:
    """Order lines and distinct descriptions per hospital, month and substance.

    Lines sent twice count once if they carry an event id. The month is the
    event's in UTC, or the submission's where the event has no time. Lines
    without text or without a confirmed substance count under a null vtm_id.
    Lines are counted per key before the join, so a frequent description is
    a few rows there.
    """
    event = F.to_utc_timestamp("META.EVENT_DATETIME", F.current_timezone())
    lines = orders.groupBy(*orders.columns).agg(F.count("*").alias("_copies"))
    keyed = lines.groupBy(
        "dataset_id", F.coalesce(F.date_format(event, "yyyyMM"), "submission_id").alias("month"),
        F.lower("medication_name_value").alias("_text"), F.lower("form_in_text").alias("_form"),
    ).agg(F.sum(F.when(F.col("META.EVENT_ID").isNotNull(), 1).otherwise(F.col("_copies"))).alias("_lines"))
    named = keyed.join(substances, (F.col("_text") == F.col("text")) & F.col("_form").eqNullSafe(F.col("form")), "left")
    return named.groupBy("dataset_id", "month", "vtm_id").agg(
        F.sum("_lines").alias("n_lines"), F.count("_text").alias("n_descriptions"))
