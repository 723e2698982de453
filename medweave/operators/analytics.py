"""Volume analytics over order lines: heavy hitters, top keys, new work per month, batch sizing.

Every job aggregates per key before anything else, with map-side partial
aggregation, so one description holding a large share of all lines becomes
one partial count per task rather than a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medweave.operators.intake import KEY, key_columns


def _with_text(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("medication_name_value").isNotNull())


def top_descriptions(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent keys per dataset by lines, ties by key in code-point order (null first)."""
    keyed = _with_text(lines).select("dataset_id", *key_columns())
    counts = keyed.groupBy("dataset_id", *KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    totals = counts.groupBy("dataset_id").agg(F.sum("n_lines").alias("_total"))
    w = Window.partitionBy("dataset_id").orderBy(F.col("n_lines").desc(),
                                                 F.col("original_description").asc_nulls_first(),
                                                 F.col("form_in_text").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(totals, "dataset_id")
            .select("dataset_id", F.col("rank").cast("int").alias("rank"), *KEY, "n_lines",
                    (F.col("n_lines") / F.col("_total")).alias("share")))


def approx_distinct_descriptions(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per submission (one pass, mergeable sketches)."""
    key = F.when(F.col("medication_name_value").isNotNull(),
                 F.struct(F.lower("medication_name_value"), F.lower("form_in_text")))
    return (lines.groupBy("dataset_id", "submission_id")
            .agg(F.approx_count_distinct(key, rsd).cast("long").alias("approx_keys")))


def frequent_descriptions(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all lines with text.

    Counts come from a partially aggregated group-by, so they are exact
    (well inside the allowed error); only keys over the share are returned.
    """
    keyed = _with_text(lines).select(*key_columns())
    counts = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines").alias("n")).first()["n"] or 0
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


def new_keys_by_month(lines: DataFrame) -> DataFrame:
    """Per submission month: keys seen, keys seen for the first time, and those keys' lines."""
    keyed = _with_text(lines).select("submission_id", *key_columns())
    per_month = keyed.groupBy(*KEY, "submission_id").agg(F.count(F.lit(1)).alias("_lines"))
    first = per_month.withColumn("_first", F.min("submission_id").over(Window.partitionBy(*KEY)))
    is_new = F.col("submission_id") == F.col("_first")
    return first.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(is_new).alias("n_new"),
        F.coalesce(F.sum(F.when(is_new, F.col("_lines"))), F.lit(0)).cast("long").alias("n_new_lines"))
