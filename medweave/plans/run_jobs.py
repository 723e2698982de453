"""Ready-made jobs for whole runs: stages, batches, replays, audits and reports.

Each job takes a session and the folder of input tables. Output tables go
to a fresh folder under :func:`medweave.session.output_dir` unless ``out``
names one, so jobs never overwrite each other's results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.operators import intake as I
from medweave.plans import pipeline as P
from medweave.plans import runs as RN
from medweave.session import fresh_dir
from medweave.sources.tables import read_table

def _store(spark: SparkSession, name: str, out: str | None) -> RN.Store:
    return RN.Store(out or fresh_dir(spark, name))


def _all_keys(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "med_orders")
    return I.drop_null_text(lines, warn=False).select(*I.key_columns()).distinct()


def _pending_keys(spark: SparkSession, folder: str, store: RN.Store, budget: int, batch_size: int | None) -> DataFrame:
    requests = read_table(spark, folder, "requests")
    taken = I.pending_submissions(requests, RN.all_responses(spark, folder, store), budget)
    lines = read_table(spark, folder, "med_orders").join(taken, ["dataset_id", "submission_id"], "left_semi")
    keys = I.drop_null_text(lines).select(*I.key_columns()).distinct()
    return I.unseen_batch(keys, RN.decided_keys(spark, store), batch_size)


def intake_preprocess(spark: SparkSession, folder: str, budget: int = 10000, batch_size: int | None = None,
                      out: str | None = None) -> DataFrame:
    """Pending keys, normalised and composed with their form, with the block-list verdict."""
    from medweave.functions import text as X
    store = _store(spark, "intake", out)
    batch = _pending_keys(spark, folder, store, budget, batch_size)
    prepared = P.normalise_keys(batch.select(*P.KEY))
    blocked = X.blocked(F.col(P.TEXT))
    return prepared.select("*", blocked.alias("blocked"),
                           F.when(blocked, F.lit("user_curated_list")).alias("reason"))


def _stage_inputs(spark: SparkSession, folder: str):
    vocab = P.read_vocabulary(spark, folder)
    prepared, blocked = P.intake_stage(_all_keys(spark, folder))
    return vocab, prepared, blocked


def exact_match_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Exact matches of all keys after intake; unmatched keys carry null match columns."""
    vocab, prepared, _ = _stage_inputs(spark, folder)
    hits, rest = P.exact_stage(prepared, vocab)
    return (hits.unionByName(rest.select(*P.KEY, F.lit(None).cast("string").alias("match_id"),
                                         F.lit(None).cast("string").alias("id_level"),
                                         F.lit(None).cast("string").alias("match_level"))))


def entity_extraction_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Entity decisions and ingredient candidates for texts the exact stage left."""
    vocab, prepared, _ = _stage_inputs(spark, folder)
    _, rest = P.exact_stage(prepared, vocab)
    decisions, candidates = P.entity_stage(rest, vocab)
    cands = candidates.select(P.TEXT, "match_id", F.col("match_level").alias("id_level"),
                              F.lit("candidate").alias("match_level"), F.lit(None).cast("int").alias("score"),
                              F.lit(None).cast("string").alias("reason"))
    return decisions.unionByName(cands)


def fuzzy_match_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy decisions for texts left by the exact and entity stages."""
    vocab, prepared, _ = _stage_inputs(spark, folder)
    _, rest = P.exact_stage(prepared, vocab)
    decisions, candidates = P.entity_stage(rest, vocab)
    undecided = rest.select(P.TEXT).distinct().join(decisions.select(P.TEXT), P.TEXT, "left_anti")
    return P.fuzzy_stage(undecided, candidates, vocab)


def link_descriptions(spark: SparkSession, folder: str, budget: int = 10000, batch_size: int | None = None,
                      out: str | None = None) -> DataFrame:
    """One batch run over the pending requests; returns the run's outcomes (lookup and unmappable)."""
    store = _store(spark, "link", out)
    vocab = P.read_vocabulary(spark, folder)
    result = RN.run_batch(spark, folder, store, vocab, budget, batch_size)
    rows = RN.outcomes(spark, store)
    return rows.where(F.col("run_id") == result.run_id) if result.run_id else rows


def publish_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The published lookup rows of one batch run, with names, run id and version."""
    store = _store(spark, "publish", out)
    vocab = P.read_vocabulary(spark, folder)
    RN.run_batch(spark, folder, store, vocab, batch_size=None)
    return store.read_lookup(spark)


def drain_requests(spark: SparkSession, folder: str, budget: int = 10000, batch_size: int = 10000,
                   out: str | None = None) -> DataFrame:
    """Batch runs until every request has a success response; returns the final outcome table."""
    store = _store(spark, "drain", out)
    vocab = P.read_vocabulary(spark, folder)
    RN.drain(spark, folder, store, vocab, budget, batch_size)
    return RN.outcomes(spark, store)


def resume_after_stop(spark: SparkSession, folder: str, budget: int = 10000, batch_size: int = 10000,
                      out: str | None = None) -> DataFrame:
    """A run stopped between its two appends, then drained; returns the final outcome table."""
    store = _store(spark, "resume", out)
    vocab = P.read_vocabulary(spark, folder)
    RN.run_batch(spark, folder, store, vocab, budget, batch_size, stop_between_appends=True)
    RN.drain(spark, folder, store, vocab, budget, batch_size)
    return RN.outcomes(spark, store)


def prod_rerun_replacement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Re-link every decided key against the current vocabulary into replacement tables.

    The live tables come from draining the request queue; the replacement
    run writes to its own store and leaves them unchanged.
    """
    live = _store(spark, "live", out)
    vocab = P.read_vocabulary(spark, folder)
    RN.drain(spark, folder, live, vocab)
    keys = RN.decided_keys(spark, live).distinct()
    replacement = RN.Store(f"{live.root}/replacement")
    reviews = read_table(spark, folder, "reviewed_matches")
    lookup, unmappable = P.link(keys, vocab, reviews, run_id="1")
    RN.guarded_append(lookup, P.KEY, replacement.lookup, P.LOOKUP_SCHEMA, "1")
    RN.guarded_append(unmappable, P.KEY, replacement.unmappable, P.UNMAPPABLE_SCHEMA, "1")
    return RN.outcomes(spark, replacement)


def guarded_append(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Appends a linked batch, then tries a replay under a new run id and a wrong schema.

    Returns one row per attempt: whether it was accepted and, if not, why.
    """
    store = _store(spark, "guard", out)
    vocab = P.read_vocabulary(spark, folder)
    keys = _all_keys(spark, folder)
    lookup, _ = P.link(keys, vocab, None, run_id="1")
    attempts = []
    for name, frame, run_id in (("first", lookup, "1"),
                                ("replay_same_run", lookup, "1"),
                                ("same_keys_new_run", lookup.withColumn("run_id", F.lit("2")), "2"),
                                ("wrong_schema", lookup.drop("score"), "3")):
        try:
            RN.guarded_append(frame, P.KEY, store.lookup, P.LOOKUP_SCHEMA, run_id)
            attempts.append((name, True, None))
        except RN.AppendRefused as refused:
            attempts.append((name, False, str(refused).split(" for ")[0].split(" in ")[0]))
    return spark.createDataFrame(attempts, "attempt string, accepted boolean, reason string")


def run_ledger(spark: SparkSession, folder: str, budget: int = 10000, batch_size: int = 10000,
               out: str | None = None) -> DataFrame:
    """Two batch runs; returns the status log with the run ids they were given."""
    store = _store(spark, "ledger", out)
    vocab = P.read_vocabulary(spark, folder)
    for _ in range(2):
        RN.run_batch(spark, folder, store, vocab, budget, batch_size)
    return store.read_responses(spark)


def outcome_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Links every key and reports the keys without exactly one outcome; no row is right."""
    vocab = P.read_vocabulary(spark, folder)
    keys = _all_keys(spark, folder)
    lookup, unmappable = P.link(keys, vocab, read_table(spark, folder, "reviewed_matches"))
    rows = lookup.select(*P.KEY).unionByName(unmappable.select(*P.KEY))
    return RN.outcome_audit(keys, rows)


def link_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct description key of the order lines, linked: concept columns or a reason."""
    vocab = P.read_vocabulary(spark, folder)
    keys = _all_keys(spark, folder)
    lookup, unmappable = P.link(keys, vocab, read_table(spark, folder, "reviewed_matches"))
    return (lookup.select(*P.KEY, "match_id", "id_level", "match_level", "match_term",
                          F.lit(None).cast("string").alias("reason"))
            .unionByName(unmappable.select(*P.KEY, F.lit(None).cast("string").alias("match_id"),
                                           F.lit(None).cast("string").alias("id_level"),
                                           F.lit(None).cast("string").alias("match_level"),
                                           F.lit(None).cast("string").alias("match_term"), "reason")))


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of descriptions and of order lines mapped, reviewed and rejected (by reason) for a run."""
    from medweave.operators import evaluate as EV
    outcome = link_all(spark, folder)
    lines = read_table(spark, folder, "med_orders")
    volume = I.distinct_descriptions(lines).select(*P.KEY, "n_lines")
    reviewed = EV.review_triples(read_table(spark, folder, "reviewed_matches")).select(*EV.TRIPLE).distinct() \
        .withColumn("_reviewed", F.lit(True))
    j = (outcome.join(volume, [outcome[c].eqNullSafe(volume[c]) for c in P.KEY], "left")
         .select(*[outcome[c] for c in outcome.columns], "n_lines"))
    j = (j.join(reviewed, [j[c].eqNullSafe(reviewed[c]) for c in EV.TRIPLE], "left")
         .select(*[j[c] for c in j.columns], "_reviewed"))
    outcome_class = (F.when(F.col("match_id").isNotNull() & F.coalesce("_reviewed", F.lit(False)),
                            F.lit("mapped_reviewed"))
                     .when(F.col("match_id").isNotNull(), F.lit("mapped"))
                     .otherwise(F.concat(F.lit("rejected:"), F.col("reason"))))
    grouped = j.groupBy(outcome_class.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_descriptions"), F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"))
    totals = grouped.agg(F.sum("n_descriptions").alias("d"), F.sum("n_lines").alias("l")).first()
    d, lcount = (totals["d"] or 0), (totals["l"] or 0)
    return grouped.select("outcome", "n_descriptions", "n_lines",
                          (F.col("n_descriptions") / F.lit(max(d, 1))).alias("share_descriptions"),
                          (F.col("n_lines") / F.lit(max(lcount, 1))).alias("share_lines"))


def annotated(lines: DataFrame, outcome: DataFrame) -> DataFrame:
    """Order lines with the outcome of their key; lines whose key has none keep null columns."""
    keyed = lines.select("dataset_id", "submission_id", "medication_name_value",
                         F.col("form_in_text").alias("_raw_form"), F.col("META.EVENT_ID").alias("event_id"),
                         F.lower("medication_name_value").alias("_t"), F.lower("form_in_text").alias("_f"))
    o = outcome.withColumnRenamed("original_description", "_ot").withColumnRenamed("form_in_text", "_of")
    # The outcome table has one row per key; AQE splits a hot key's partition on the line side.
    j = keyed.join(o, F.col("_t").eqNullSafe(F.col("_ot")) & F.col("_f").eqNullSafe(F.col("_of")), "left")
    return j.select("dataset_id", "submission_id", "medication_name_value", F.col("_raw_form").alias("form_in_text"),
                    "event_id", "match_id", "id_level", "match_level", "match_term", "reason")


def annotate_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every order line with its key's concept or rejection reason, read from the published tables.

    ``out`` names a folder of published runs. Without it, the keys of all
    order lines are linked and published first.
    """
    store = _store(spark, "annotate", out)
    if out is None:
        lookup, unmappable = P.link(_all_keys(spark, folder), P.read_vocabulary(spark, folder),
                                    read_table(spark, folder, "reviewed_matches"), run_id="1")
        RN.guarded_append(lookup, P.KEY, store.lookup, P.LOOKUP_SCHEMA, "1")
        RN.guarded_append(unmappable, P.KEY, store.unmappable, P.UNMAPPABLE_SCHEMA, "1")
    return annotated(read_table(spark, folder, "med_orders"), RN.outcomes(spark, store))


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def link_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Links the order lines as a stream, then replays the stream; returns the outcome table.

    The replay starts from a new checkpoint, so it sees every line again;
    the decided-key check makes it add nothing.
    """
    from medweave.streaming.linking import link_stream as run_stream
    store = _store(spark, "stream", out)
    vocab = P.read_vocabulary(spark, folder)
    reviews = read_table(spark, folder, "reviewed_matches")
    source = f"{folder.rstrip('/')}/med_orders.parquet"
    run_stream(spark, source, store, vocab, reviews, f"{store.root}/_checkpoint")
    run_stream(spark, source, store, vocab, reviews, f"{store.root}/_checkpoint_replay")
    return RN.outcomes(spark, store)


def order_stream_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-key line counts, first submission and dataset count, kept by a restartable stream."""
    from medweave.streaming.linking import order_stream_intake as run_intake
    root = out or fresh_dir(spark, "order_stream")
    source = f"{folder.rstrip('/')}/med_orders.parquet"
    result = run_intake(spark, source, f"{root}/state", f"{root}/_checkpoint")
    result.write.mode("overwrite").parquet(f"{root}/running_result")
    return spark.read.parquet(f"{root}/running_result")
