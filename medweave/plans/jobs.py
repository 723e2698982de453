"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that must leave
tables behind (logs, outputs) write them under :func:`medweave.session.output_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions import text as X
from medweave.operators import exact as E
from medweave.operators import intake as I
from medweave.operators import vocabulary as V
from medweave.operators.closest import closest_by_token_sort
from medweave.session import cut_lineage, fresh_dir, output_dir, spread
from medweave.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def distinct_texts(orders: DataFrame) -> DataFrame:
    """Distinct lower-cased non-null description texts, as ``original_description``."""
    return (orders.where(F.col("medication_name_value").isNotNull())
            .select(F.lower("medication_name_value").alias("original_description")).distinct())


# ---- intake -----------------------------------------------------------------

def read_submissions(spark: SparkSession, folder: str, event_filter: str | None = None) -> DataFrame:
    return I.read_submissions([_t(spark, folder, "med_orders")], event_filter)


def drop_null_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = _t(spark, folder, "med_orders")
    kept = I.drop_null_text(lines)
    return kept.select("dataset_id", "submission_id", "medication_name_value", "form_in_text",
                       F.col("META.EVENT_ID").alias("event_id"))


def distinct_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return I.distinct_descriptions(_t(spark, folder, "med_orders"))


def pending_submissions(spark: SparkSession, folder: str, budget: int = 10000) -> DataFrame:
    return I.pending_submissions(_t(spark, folder, "requests"), _t(spark, folder, "responses"), budget)


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    return I.request_status(_t(spark, folder, "requests"), _t(spark, folder, "responses"))


def submission_profile(spark: SparkSession, folder: str) -> DataFrame:
    return I.submission_profile(_t(spark, folder, "med_orders"), _t(spark, folder, "requests"))


def quarantine_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split lines into accepted and quarantined; both parts are written as tables."""
    result = I.quarantine_order_lines(_t(spark, folder, "med_orders"), _t(spark, folder, "requests"))
    target = out or fresh_dir(spark, "quarantine")
    result.write.mode("overwrite").partitionBy("reason").parquet(f"{target}/order_lines")
    written = spark.read.parquet(f"{target}/order_lines")
    return written.select(*I.QUARANTINE_COLUMNS, "copies", "reason")


# ---- text -------------------------------------------------------------------

def _text_job(spark: SparkSession, folder: str, fn) -> DataFrame:
    texts = distinct_texts(_t(spark, folder, "med_orders"))
    return texts.select("original_description", fn(F.col("original_description")).alias("result"))


def normalise_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    return _text_job(spark, folder, X.normalise_synonyms)


def normalise_forms(spark: SparkSession, folder: str) -> DataFrame:
    return _text_job(spark, folder, X.normalise_forms)


def normalise_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return _text_job(spark, folder, X.normalise_spellings)


def normalise_dose_separators(spark: SparkSession, folder: str) -> DataFrame:
    return _text_job(spark, folder, X.normalise_dose_separators)


def normalise_units(spark: SparkSession, folder: str) -> DataFrame:
    return _text_job(spark, folder, X.normalise_units)


def token_signature(spark: SparkSession, folder: str) -> DataFrame:
    texts = distinct_texts(_t(spark, folder, "med_orders"))
    return texts.select("original_description", X.token_signature(F.col("original_description")).alias("signature"))


def compose_description(spark: SparkSession, folder: str) -> DataFrame:
    keys = (_t(spark, folder, "med_orders").where(F.col("medication_name_value").isNotNull())
            .select(*I.key_columns()).distinct())
    return keys.select("original_description", "form_in_text",
                       F.col("original_description").alias("description_without_form"),
                       X.compose_with_form(F.col("original_description"), F.col("form_in_text")).alias("description"))


def blocklist_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flag curated unmappable descriptions; blocked keys are written as unmappable."""
    composed = compose_description(spark, folder)
    # Stored, so that no later filter on the patterns moves down to the order lines.
    flagged = cut_lineage(spread(composed, "original_description", "form_in_text").select(
        "original_description", "form_in_text", "description", X.blocked(F.col("description")).alias("blocked")))
    result = flagged.withColumn("reason", F.when(F.col("blocked"), F.lit("user_curated_list")))
    target = out or fresh_dir(spark, "blocklist")
    (result.where("blocked").select("original_description", "form_in_text", "reason")
     .write.mode("overwrite").parquet(f"{target}/unmappable"))
    return result


def numbers_agree(spark: SparkSession, folder: str) -> DataFrame:
    pairs = (_t(spark, folder, "reviewed_matches")
             .where(F.col("original_description").isNotNull() & F.col("match_term").isNotNull())
             .select("original_description", "match_term").distinct())
    return pairs.withColumn("agree", X.numbers_agree(F.col("original_description"), F.col("match_term")))


# ---- vocabulary ---------------------------------------------------------------

def _vocab(spark: SparkSession, folder: str):
    return _t(spark, folder, "vtm"), _t(spark, folder, "vmp"), _t(spark, folder, "amp")


def current_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return V.current_concepts(*_vocab(spark, folder))


def historic_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return V.historic_concepts(*_vocab(spark, folder))


def dedupe_concept_names(spark: SparkSession, folder: str) -> DataFrame:
    return V.dedupe_concept_names(_t(spark, folder, "amp"))


def parsed_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return V.parsed_concepts(_t(spark, folder, "amp"), _t(spark, folder, "vmp"),
                             _t(spark, folder, "amp_parsed"), _t(spark, folder, "vmp_parsed"))


def vocabulary_duplicates(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Repeated vocabulary rows; with ``fail`` a non-empty result stops the run."""
    tables = _t(spark, folder, "vtm"), _t(spark, folder, "vmp")
    if fail:
        V.require_unique(*tables)
    return V.vocabulary_duplicates(*tables)


def vocabulary_integrity(spark: SparkSession, folder: str) -> DataFrame:
    vtm, vmp, amp = _vocab(spark, folder)
    return V.vocabulary_integrity(vtm, vmp, amp, _t(spark, folder, "amp_parsed"), _t(spark, folder, "vmp_parsed"))


def all_concept_ids(spark: SparkSession, folder: str) -> DataFrame:
    return V.all_concept_ids(*_vocab(spark, folder))


def stop_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return V.stop_lexicon(_t(spark, folder, "form"), _t(spark, folder, "unit_of_measure"))


def _stop_words(spark: SparkSession, folder: str) -> list[str]:
    return V.stop_words(_t(spark, folder, "form"), _t(spark, folder, "unit_of_measure"))


def strip_to_ingredient(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingredient words of each description; empty results are written as unmappable."""
    words = _stop_words(spark, folder)
    texts = distinct_texts(_t(spark, folder, "med_orders"))
    # Stored, so that no later filter on the stripped words moves down to the order lines.
    stripped = cut_lineage(spread(texts, "original_description").select(
        "original_description",
        X.strip_to_ingredient(F.col("original_description"), V.stop_array(words)).alias("ingredient")))
    result = stripped.withColumn("has_ingredient", F.col("ingredient") != "")
    target = out or fresh_dir(spark, "strip_to_ingredient")
    (result.where(~F.col("has_ingredient"))
     .select("original_description", F.lit("fuzzy_moiety_no_moieties").alias("reason"))
     .write.mode("overwrite").parquet(f"{target}/unmappable"))
    return result


def ingredient_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    amp, vmp = _t(spark, folder, "amp"), _t(spark, folder, "vmp")
    parsed = parsed_concepts(spark, folder)
    return V.ingredient_lexicon(amp, vmp, parsed, _stop_words(spark, folder))


def ingredient_to_root(spark: SparkSession, folder: str) -> DataFrame:
    return V.ingredient_to_root(ingredient_lexicon(spark, folder), _t(spark, folder, "amp"), _t(spark, folder, "vmp"))


# ---- exact -------------------------------------------------------------------

def signature_index(spark: SparkSession, folder: str) -> DataFrame:
    vtm, vmp, amp = _vocab(spark, folder)
    return E.signature_index(V.current_concepts(vtm, vmp, amp), V.historic_concepts(vtm, vmp, amp))


def exact_tiered_match(spark: SparkSession, folder: str) -> DataFrame:
    texts = distinct_texts(_t(spark, folder, "med_orders"))
    texts = texts.withColumn("_text", X.normalise_synonyms(F.col("original_description")))
    matched = E.exact_tiered_match(texts, "_text", signature_index(spark, folder))
    return matched.select("original_description", "match_id", "id_level", "match_level")


def exact_variant_match(spark: SparkSession, folder: str) -> DataFrame:
    keys = (_t(spark, folder, "med_orders").where(F.col("medication_name_value").isNotNull())
            .select(*I.key_columns()).distinct())
    bare = X.normalise_synonyms(F.col("original_description"))
    prepared = keys.select("original_description", "form_in_text", bare.alias("description_without_form"))
    prepared = prepared.withColumn("description", X.compose_with_form(F.col("description_without_form"),
                                                                        F.col("form_in_text")))
    matched = E.exact_variant_match(prepared, signature_index(spark, folder))
    return matched.select("original_description", "form_in_text", "match_id", "id_level", "match_level", "variant")


def today() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---- similarity ----------------------------------------------------------------

def _concepts(spark: SparkSession, folder: str) -> DataFrame:
    return V.current_concepts(*_vocab(spark, folder))


def _descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_texts(_t(spark, folder, "med_orders"))


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.functions.similarity import score_all_udf
    from medweave.session import ship_package
    ship_package(spark)
    pairs = _t(spark, folder, "reviewed_matches").select("original_description", "match_term").distinct()
    scored = pairs.withColumn("_s", score_all_udf()(F.col("original_description"), F.col("match_term")))
    return scored.select("original_description", "match_term", "_s.ratio", "_s.token_set", "_s.lite")


def best_match_join(spark: SparkSession, folder: str, level: str = "VTMID") -> DataFrame:
    from medweave.operators import fuzzy as Z
    choices = _concepts(spark, folder).where(F.col("id_level") == level)
    best = Z.best_match(_descriptions(spark, folder), "original_description", choices)
    return best.select("original_description", "match_id", "match_term", "score")


def top_k_matches(spark: SparkSession, folder: str, k: int = 5, cutoff: int = 0) -> DataFrame:
    from medweave.operators import fuzzy as Z
    choices = _concepts(spark, folder).where(F.col("id_level") == "VPID")
    return Z.top_k_matches(_descriptions(spark, folder), "original_description", choices, k, cutoff)


def diluent_match(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.functions import rules as R
    from medweave.operators import fuzzy as Z

    def routed(text, diluent):
        return (F.instr(text, diluent) > 0) & ~text.startswith(diluent)

    return Z.routed_match(_descriptions(spark, folder), "original_description", _concepts(spark, folder),
                          R.DILUENTS, R.THRESHOLDS["diluent"], "fuzzy_diluent", "fuzzy_diluent_low_score", routed)


def free_from_match(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.functions import rules as R
    from medweave.operators import fuzzy as Z

    def routed(text, _route):
        return F.instr(text, F.lit(" free ")) > 0

    return Z.routed_match(_descriptions(spark, folder), "original_description", _concepts(spark, folder),
                          ["free"], R.THRESHOLDS["free_from"], "fuzzy_x_free", "fuzzy_x_free_low_score", routed)


def full_vocabulary_match(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.functions import rules as R
    from medweave.operators import fuzzy as Z
    return Z.full_vocabulary_match(_descriptions(spark, folder), "original_description", _concepts(spark, folder),
                                   R.THRESHOLDS["full_vocabulary"])


def ingredient_match(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient words of each description against ingredient phrases, by token sort."""
    from medweave.functions import rules as R
    words = _stop_words(spark, folder)
    texts = _descriptions(spark, folder)
    # Both are dear to compute and read several times.
    stripped = cut_lineage(texts.select("original_description",
                                        X.strip_to_ingredient(F.col("original_description"), V.stop_array(words))
                                        .alias("_ingredient")))
    roots = cut_lineage(ingredient_to_root(spark, folder))
    queries = stripped.where(F.col("_ingredient") != "")
    best = closest_by_token_sort(queries, "_ingredient", roots, "phrase")
    j = queries.join(best, "_ingredient", "left").join(roots, "phrase", "left")
    unique = F.coalesce(F.col("n_vtm") == 1, F.lit(False))
    ok = unique & (F.col("score") >= R.THRESHOLDS["ingredient"])
    reason = (F.when(~unique, F.lit("fuzzy_moiety_no_unique_vtm"))
              .when(F.col("score") < R.THRESHOLDS["ingredient"], F.lit("fuzzy_moiety_low_score")))
    decided = j.select("original_description", F.when(ok, F.col("vtm_id")).alias("match_id"),
                       F.when(ok, F.lit("VTMID")).alias("id_level"), F.col("score").cast("int").alias("score"),
                       F.when(ok, F.lit("fuzzy_moiety_vtm")).alias("match_level"),
                       F.when(~ok, reason).alias("reason"))
    empty = stripped.where(F.col("_ingredient") == "").select(
        "original_description", F.lit(None).cast("string").alias("match_id"),
        F.lit(None).cast("string").alias("id_level"), F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("string").alias("match_level"), F.lit("fuzzy_moiety_no_moieties").alias("reason"))
    return decided.unionByName(empty)


# ---- entity ------------------------------------------------------------------------

def containment_join(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import entity as N
    hits = N.containment_join(_descriptions(spark, folder), "original_description",
                              parsed_concepts(spark, folder), with_site_form=False, vetoes=False)
    return hits.select("original_description", "concept_id", "id_level", F.col("n_moieties").cast("int"))


def _forms(spark: SparkSession, folder: str) -> list[str]:
    return sorted(r["DESC"] for r in _t(spark, folder, "form").select("DESC").distinct().collect())


def extract_strengths(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import entity as N
    texts = _descriptions(spark, folder)
    out = N.with_strengths(texts, "original_description", _forms(spark, folder), "_s")
    return out.select("original_description", "_s.*")


def _prepared_keys(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.plans import pipeline as P
    keys = (_t(spark, folder, "med_orders").where(F.col("medication_name_value").isNotNull())
            .select(*I.key_columns()).distinct())
    # The rewrite chain is long; materialise it once instead of letting later filters inline it.
    return P._cut(P.normalise_keys(keys))


def entity_match(spark: SparkSession, folder: str) -> DataFrame:
    """Entity matches of each normalised, form-composed description: AMP first, then VMP."""
    from medweave.operators import entity as N
    texts = _prepared_keys(spark, folder).select("description").distinct()
    parsed = parsed_concepts(spark, folder)
    forms = _forms(spark, folder)
    amps = N.entity_match(texts, "description", parsed.where(F.col("id_level") == "APID"), forms, "APID")
    rest = texts.join(amps.select("description"), "description", "left_anti")
    vmps = N.entity_match(rest, "description", parsed.where(F.col("id_level") == "VPID"), forms, "VPID")
    return amps.unionByName(vmps)


def ingredient_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient candidates per description; descriptions without any get one row of nulls."""
    from medweave.operators import entity as N
    texts = _prepared_keys(spark, folder).select("description").distinct()
    parsed = parsed_concepts(spark, folder)
    cands = N.ingredient_candidates(texts, "description", parsed.where(F.col("id_level") == "APID"),
                                    parsed.where(F.col("id_level") == "VPID"))
    none = texts.join(cands.select("description"), "description", "left_anti")
    return (cands.select("description", "match_level", "match_id", "match_term")
            .unionByName(none.select("description", F.lit(None).cast("string").alias("match_level"),
                                     F.lit(None).cast("string").alias("match_id"),
                                     F.lit(None).cast("string").alias("match_term"))))


def resolve_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Kept candidates, and rejected descriptions with their reason, in one table."""
    from medweave.operators import entity as N
    texts = _prepared_keys(spark, folder).select("description").distinct()
    parsed = parsed_concepts(spark, folder)
    cands = N.ingredient_candidates(texts, "description", parsed.where(F.col("id_level") == "APID"),
                                    parsed.where(F.col("id_level") == "VPID"))
    kept, rejected = N.resolve_ambiguity(cands, "description")
    return (kept.select("description", "match_level", "match_id", "match_term",
                        F.lit(None).cast("string").alias("reason"))
            .unionByName(rejected.select("description", F.lit(None).cast("string").alias("match_level"),
                                         F.lit(None).cast("string").alias("match_id"),
                                         F.lit(None).cast("string").alias("match_term"), "reason")))


def tie_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ties: valid AMPs and VMPs named exactly like the description, rolled up to one ancestor."""
    from medweave.operators import entity as N
    concepts = _concepts(spark, folder)
    texts = _descriptions(spark, folder)
    cands = concepts.where(F.col("id_level").isin("APID", "VPID")).select(
        F.col("display_name").alias("original_description"), F.col("concept_id").alias("match_id"), "id_level")
    tied = cands.join(texts, "original_description", "left_semi")
    return N.tie_rollup(tied, "original_description", concepts)


def veto_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import entity as N
    pairs = (_t(spark, folder, "reviewed_matches")
             .where(F.col("original_description").isNotNull() & F.col("match_term").isNotNull())
             .select("original_description", "match_term").distinct())
    a = N.qualifier_mask(N.veto_text(F.col("original_description")))
    b = N.qualifier_mask(N.veto_text(F.col("match_term")))
    return pairs.withColumn("vetoed", a != b)


def veto_confusables(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import entity as N
    pairs = (_t(spark, folder, "reviewed_matches")
             .where(F.col("original_description").isNotNull() & F.col("match_term").isNotNull())
             .select("original_description", "match_term").distinct())
    d = N.with_veto_masks(pairs, N.veto_text(F.col("original_description")), "_d")
    c = N.with_veto_masks(d, N.veto_text(F.col("match_term")), "_c")
    return c.select("original_description", "match_term", N.confusable_veto().alias("vetoed"))


def top_scoring_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed match terms of each description scored by the weighted measure; ties for best kept."""
    from medweave.operators import fuzzy as Z
    cands = (_t(spark, folder, "reviewed_matches").where(F.col("match_term").isNotNull())
             .select("original_description", "match_id", "match_term").distinct())
    top = Z.top_scoring(cands, "original_description", "original_description", "match_term")
    return top.select("original_description", "match_id", "match_term", F.col("confidence_score").alias("score"))


def _linked_inputs(spark: SparkSession, folder: str):
    from medweave.operators import entity as N
    from medweave.plans import pipeline as P
    vocab = P.read_vocabulary(spark, folder)
    texts = _prepared_keys(spark, folder).select("description").distinct()
    cands = N.ingredient_candidates(texts, "description", vocab.amp_parsed, vocab.vmp_parsed)
    kept, _ = N.resolve_ambiguity(cands, "description")
    return vocab, kept


def linked_root_match(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.plans import pipeline as P
    vocab, kept = _linked_inputs(spark, folder)
    return P.linked_root_stage(kept.select("description").distinct(), vocab)


def linked_match(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.plans import pipeline as P
    vocab, kept = _linked_inputs(spark, folder)
    return P.linked_stage(kept, vocab)


def fuzzy_dedupe(spark: SparkSession, folder: str, threshold: int = 70) -> DataFrame:
    from medweave.operators import dedupe as D
    items = (_t(spark, folder, "med_orders").where(F.col("medication_name_value").isNotNull())
             .select(F.col("medication_name_value").alias("item")).distinct())
    return D.fuzzy_dedupe(items, "item", threshold)


# ---- evaluation -----------------------------------------------------------------------

def apply_reviews(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    return EV.apply_reviews(_t(spark, folder, "reviewed_matches"))


def review_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    return EV.review_conflicts(_t(spark, folder, "reviewed_matches"))


def join_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    return EV.join_ground_truth(_t(spark, folder, "reviewed_matches"), _t(spark, folder, "ground_truth"),
                                V.all_concept_ids(*_vocab(spark, folder)))


def accuracy_summary(spark: SparkSession, folder: str, out: str | None = None, run_id: str = "1") -> DataFrame:
    """Accuracy counts against ground truth; appended to the accuracy table with run id and time."""
    from medweave.operators import evaluate as EV
    joined = join_ground_truth(spark, folder)
    summary = EV.accuracy_summary(joined, EV.lineage(*_vocab(spark, folder))).cache()
    target = out or f"{output_dir(spark)}/accuracy"
    (summary.withColumn("match_datetime", F.lit(today()).cast("timestamp")).withColumn("run_id", F.lit(run_id))
     .write.mode("append").parquet(target))
    return summary


def attach_terms(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    gt = _t(spark, folder, "ground_truth").select("original_description", "ws_id", "ws_id_level").distinct()
    return EV.attach_terms(gt, *_vocab(spark, folder)).select("original_description", "ws_id", "ws_id_level",
                                                              "match_term")


def promote_ambiguous_leaf(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    gt = (_t(spark, folder, "ground_truth").where(F.col("ws_id_level") == "AMP")
          .select("original_description", "ws_id").distinct())
    return EV.promote_ambiguous_leaf(gt, _t(spark, folder, "amp"), _t(spark, folder, "vmp"))


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import evaluate as EV
    r = _t(spark, folder, "reviewed_matches")
    a = r.where(F.col("episode_name").startswith("review_2024"))
    b = r.where(F.col("episode_name").startswith("review_2025"))
    return EV.table_diff(a, b, ["original_description", "form_in_text", "match_id"])


def score_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.functions.similarity import score_udf
    from medweave.operators import evaluate as EV
    from medweave.session import ship_package
    ship_package(spark)
    r = (_t(spark, folder, "reviewed_matches")
         .where(F.col("original_description").isNotNull() & F.col("match_term").isNotNull())
         .withColumn("_s", EV.review_score(F.col("score"))))
    pairs = (r.where(F.col("_s").isNotNull()).groupBy("original_description", "match_term")
             .agg(F.min(F.col("_s") == 1).alias("correct"), F.max(F.col("_s").isin(3.0, 4.0)).alias("wrong")))
    scored = pairs.withColumn("lite", score_udf("lite")(F.col("original_description"), F.col("match_term")))
    return EV.score_threshold_curve(scored)


# ---- analytics ---------------------------------------------------------------------

def top_descriptions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    from medweave.operators import analytics as A
    return A.top_descriptions(_t(spark, folder, "med_orders"), k)


def approx_distinct_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import analytics as A
    return A.approx_distinct_descriptions(_t(spark, folder, "med_orders"))


def frequent_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import analytics as A
    return A.frequent_descriptions(_t(spark, folder, "med_orders"))


def new_keys_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from medweave.operators import analytics as A
    return A.new_keys_by_month(_t(spark, folder, "med_orders"))


def substance_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order volume of each hospital by substance, from matches that experts confirmed."""
    from medweave.operators import usage as U
    substances = U.confirmed_substances(_t(spark, folder, "reviewed_matches"), *_vocab(spark, folder))
    return U.substance_usage(_t(spark, folder, "med_orders"), substances)


# ---- intake batches ---------------------------------------------------------------------

def stage_pending_batch(spark: SparkSession, folder: str, budget: int = 10000, out: str | None = None) -> DataFrame:
    """Keys of the pending requests within budget; logs them as running and writes the batch."""
    from medweave.plans import runs as RN
    store = RN.Store(out or fresh_dir(spark, "staging"))
    requests = _t(spark, folder, "requests")
    taken = I.pending_submissions(requests, RN.all_responses(spark, folder, store), budget).cache()
    lines = _t(spark, folder, "med_orders")
    chosen = lines.join(F.broadcast(taken), ["dataset_id", "submission_id"], "left_semi")
    I.drop_null_text(chosen)
    staged = I.stage_batch(lines, taken)
    RN.log_status(spark, store, taken, "running", "staging", today())
    staged.write.mode("overwrite").parquet(f"{store.root}/staged_batch")
    return spark.read.parquet(f"{store.root}/staged_batch")


def unseen_batch(spark: SparkSession, folder: str, n: int = 10000, out: str | None = None) -> DataFrame:
    from medweave.plans import runs as RN
    store = RN.Store(out or f"{output_dir(spark)}/live")
    keys = (_t(spark, folder, "med_orders").where(F.col("medication_name_value").isNotNull())
            .select(*I.key_columns()))
    return I.unseen_batch(keys, RN.decided_keys(spark, store), n)
