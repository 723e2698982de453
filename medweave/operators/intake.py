"""Intake of order lines: reading, cleaning, keying and choosing what to process.

A description key is (lower-cased text, lower-cased typed form). Nothing is
trimmed, and a null form is a value of its own, so keys are compared
null-safely everywhere.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

TEXT_COLUMNS = ("original_description", "Drug", "medication_name_value")
KEY = ["original_description", "form_in_text"]
SUCCESS = "success"


def key_columns(text: str = "medication_name_value", form: str = "form_in_text") -> list[Column]:
    return [F.lower(F.col(text)).alias("original_description"), F.lower(F.col(form)).alias("form_in_text")]


def key_equal(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on the description key (plans as an equi-join)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in KEY])


def read_submissions(frames: list[DataFrame], event_filter: str | None = None) -> DataFrame:
    """Bring raw order lines of any known layout into one common shape.

    The text column is the first present of ``original_description``,
    ``Drug`` and ``medication_name_value``; a layout without a typed form gets
    one space. Several submissions are unioned by column name.
    """
    shaped = []
    for df in frames:
        text = next((c for c in TEXT_COLUMNS if c in df.columns), None)
        if text is None:
            raise ValueError(f"no description column among {df.columns}")
        form = F.col("form_in_text") if "form_in_text" in df.columns else F.lit(" ")
        event = F.col("META.EVENT_ID") if "META" in df.columns else F.lit(None).cast("string")
        cols = [
            (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
            for c in ("dataset_id", "submission_id")
        ]
        out = df.select(*cols, F.col(text).alias("original_description"), form.alias("form_in_text"),
                        event.alias("event_id"))
        if event_filter is not None:
            out = out.where(F.coalesce(F.col("event_id").contains(event_filter), F.lit(False)))
        shaped.append(out)
    return reduce(lambda a, b: a.unionByName(b), shaped)


def drop_null_text(lines: DataFrame, text: str = "medication_name_value", warn: bool = True) -> DataFrame:
    """Drop lines whose text is null; warn when fewer than half survive.

    The share is measured with one aggregate over the input, not two counts.
    """
    kept = lines.where(F.col(text).isNotNull())
    if warn:
        row = lines.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(text)).alias("kept")).first()
        if row["n"] and row["kept"] / row["n"] < 0.5:
            warnings.warn("Less than half of the order lines have a description.", RuntimeWarning)
    return kept


def description_id(text: Column, form: Column) -> Column:
    """A content-derived id: equal keys give equal ids in every run and partitioning."""
    return F.sha2(F.to_json(F.struct(text.alias("t"), form.alias("f"))), 256)


def distinct_descriptions(lines: DataFrame) -> DataFrame:
    """One row per description key, with its id and line volume (map-side combined)."""
    keyed = lines.where(F.col("medication_name_value").isNotNull()).select(*key_columns())
    counted = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select(
        description_id(F.col("original_description"), F.col("form_in_text")).alias("description_id"),
        *KEY, "n_lines")


def _pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    done = responses.where(F.col("status") == SUCCESS).select("dataset_id", "submission_id").distinct()
    return (requests.distinct()
            .join(done, ["dataset_id", "submission_id"], "left_anti"))


def pending_submissions(requests: DataFrame, responses: DataFrame, budget: int = 10000) -> DataFrame:
    """Requests without a success response, in submission order, within a record budget.

    If a pending request has no size estimate, only the first such one is
    taken. Otherwise requests are taken while the running total of
    ``distinct_records`` (months added together) stays within the budget, and
    at least one is taken. The running total runs over one row per month, so
    the ordered window stays small however many requests arrive.
    """
    pending = _pending_requests(requests, responses).cache()
    first = Window.orderBy("submission_id", "dataset_id")
    unsized = (pending.where(F.col("distinct_records").isNull())
               .withColumn("_rn", F.row_number().over(first))
               .where("_rn = 1").select("dataset_id", "submission_id"))
    if unsized.limit(1).count() > 0:
        return unsized
    months = pending.groupBy("submission_id").agg(F.sum("distinct_records").alias("_month_records"))
    running = months.withColumn(
        "_running", F.sum("_month_records").over(Window.orderBy("submission_id")
                                                  .rowsBetween(Window.unboundedPreceding, 0)))
    within = pending.join(running.where(F.col("_running") <= budget), "submission_id", "left_semi")
    if within.limit(1).count() > 0:
        return within.select("dataset_id", "submission_id")
    return (pending.withColumn("_rn", F.row_number().over(first))
            .where("_rn = 1").select("dataset_id", "submission_id"))


def stage_batch(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """One row per description key among the taken requests' lines with text."""
    chosen = lines.join(F.broadcast(taken), ["dataset_id", "submission_id"], "left_semi")
    with_text = chosen.where(F.col("medication_name_value").isNotNull())
    return (with_text.select(*key_columns(), "dataset_id", "submission_id")
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("dataset_id", "submission_id").alias("n_requests")))


def unseen_batch(keys: DataFrame, decided: DataFrame, n: int | None = 10000) -> DataFrame:
    """The first ``n`` undecided keys in key order (all without ``n``), and whether that exhausts them.

    ``orderBy().limit()`` plans as a top-n per partition plus a merge, so no
    task sees more than ``n`` rows per partition.
    """
    eligible = keys.select(*KEY).distinct().alias("k").join(
        decided.select(*KEY).distinct().alias("d"),
        (F.col("k.original_description").eqNullSafe(F.col("d.original_description"))
         & F.col("k.form_in_text").eqNullSafe(F.col("d.form_in_text"))),
        "left_anti")
    if n is None:
        return eligible.withColumn("exhausted", F.lit(True))
    total = eligible.count()
    batch = eligible.orderBy(F.col("original_description").asc_nulls_first(),
                             F.col("form_in_text").asc_nulls_first()).limit(n)
    return batch.withColumn("exhausted", F.lit(n >= total))


def request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Current processing state of each request from the response log."""
    reqs = requests.select("dataset_id", "submission_id").distinct()
    latest = F.max_by(F.struct("status", "run_date"), F.struct("run_date", "status"))
    agg = responses.groupBy("dataset_id", "submission_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max((F.col("status") == SUCCESS).cast("int")).alias("_success"),
        latest.alias("_last"))
    out = reqs.join(agg, ["dataset_id", "submission_id"], "left")
    has_success = F.coalesce(F.col("_success") == 1, F.lit(False))
    last_status = F.col("_last.status")
    stopped = ((F.coalesce(F.col("n_responses"), F.lit(0)) > 0) & ~has_success
               & last_status.isin("running", "processing", "running_final_batch"))
    return out.select(
        "dataset_id", "submission_id",
        F.coalesce(F.col("n_responses"), F.lit(0)).cast("long").alias("n_responses"),
        has_success.alias("has_success"),
        last_status.alias("last_status"),
        F.col("_last.run_date").alias("last_run_date"),
        F.coalesce(stopped, F.lit(False)).alias("stopped"))


def month_start(submission_id: Column) -> Column:
    """First instant (UTC) of the month named by a YYYYMM submission id."""
    return F.make_timestamp(F.substring(submission_id, 1, 4).cast("int"),
                            F.substring(submission_id, 5, 2).cast("int"),
                            F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def submission_profile(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Line counts, null text, distinct keys, repeated and late lines per submission."""
    pair = ["dataset_id", "submission_id"]
    late = F.coalesce(F.col("META.EVENT_DATETIME") < month_start(F.col("submission_id")), F.lit(False))
    base = lines.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("medication_name_value").isNull()).alias("n_null_text"),
        F.count_if(late).alias("n_late"))
    keys = (lines.where(F.col("medication_name_value").isNotNull())
            .select(*pair, *key_columns()).distinct()
            .groupBy(*pair).agg(F.count(F.lit(1)).alias("n_keys")))
    distinct_lines = (lines.groupBy(*lines.columns).agg(F.lit(1).alias("_one"))
                      .groupBy(*pair).agg(F.count(F.lit(1)).alias("_distinct")))
    known = requests.select(*pair).distinct().withColumn("requested", F.lit(True))
    out = (base.join(keys, pair, "left").join(distinct_lines, pair, "left")
           .join(known, pair, "left"))
    return out.select(
        *pair, "n_lines", "n_null_text",
        F.coalesce(F.col("n_keys"), F.lit(0)).cast("long").alias("n_keys"),
        (F.col("n_lines") - F.col("_distinct")).alias("n_repeated"),
        "n_late",
        F.coalesce(F.col("requested"), F.lit(False)).alias("requested"))


QUARANTINE_COLUMNS = ["dataset_id", "submission_id", "medication_name_value", "form_in_text",
                      "event_id", "event_datetime"]


def quarantine_order_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Identical lines collapsed with a copy count, each with its first quarantine reason or null."""
    shaped = lines.select("dataset_id", "submission_id", "medication_name_value", "form_in_text",
                          F.col("META.EVENT_ID").alias("event_id"),
                          F.col("META.EVENT_DATETIME").alias("event_datetime"),
                          F.col("META").isNull().alias("_no_meta"))
    grouped = shaped.groupBy(*QUARANTINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"),
                                                      F.max("_no_meta").alias("_no_meta"))
    known = requests.select("dataset_id", "submission_id").distinct().withColumn("_known", F.lit(True))
    joined = grouped.join(known, ["dataset_id", "submission_id"], "left")
    text = F.col("medication_name_value")
    reason = (F.when(text.isNull(), "null_text")
              .when(text.rlike(r"^\p{IsWhite_Space}*$"), "blank_text")
              .when(F.col("_no_meta"), "no_meta")
              .when(F.col("_known").isNull(), "unknown_request")
              .when(F.coalesce(F.col("event_datetime") < month_start(F.col("submission_id")), F.lit(False)),
                    "late"))
    return joined.select(*QUARANTINE_COLUMNS, "copies", reason.alias("reason"))


EMPTY_KEYS_SCHEMA = T.StructType([T.StructField("original_description", T.StringType()),
                                  T.StructField("form_in_text", T.StringType())])
