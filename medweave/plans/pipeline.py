"""The linking run: every distinct description key ends with one concept or one reason.

Stages, in order (the first to decide a key owns it, except that expert
reviews can overturn a match):

1. curated block list            -> ``user_curated_list``
2. exact token signature         -> ``exact_by_name`` / ``exact_by_prev_name``
3. entity match (AMP, then VMP)  -> ``entity``; ambiguous ingredients -> ``entity_partial_no_unique_moiety``
4. diluent fuzzy match           -> ``fuzzy_diluent`` or ``fuzzy_diluent_low_score``
5. free-from fuzzy match         -> ``fuzzy_x_free`` or ``fuzzy_x_free_low_score``
6. linked: substance, candidates -> ``fuzzy_linked_vtm``, ``fuzzy_linked``; ``fuzzy_linked_tied_confidence_score``
7. whole vocabulary              -> ``fuzzy_non_linked``
8. ingredient words only         -> ``fuzzy_moiety_vtm``; ``fuzzy_moiety_no_moieties``,
                                    ``fuzzy_moiety_no_unique_vtm``, ``fuzzy_moiety_low_score``
9. publish: ambiguous supplier products become products, reviewed-wrong
   matches become ``mapping to an incorrect medication``, names are attached.

Keys are deduplicated before anything else: one description can stand for
thousands of order lines. Matching stages work on distinct texts, and the
set still undecided is checkpointed between stages so plans stay small and
a lost executor recomputes one stage, not the whole run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medweave.functions import rules as R
from medweave.functions import text as X
from medweave.operators import entity as N
from medweave.operators import evaluate as EV
from medweave.operators import exact as E
from medweave.operators import fuzzy as Z
from medweave.operators import vocabulary as V
from medweave.operators.closest import closest_by_token_sort
from medweave.session import cut_lineage

KEY = ["original_description", "form_in_text"]
TEXT = "description"

DECISION_SCHEMA = T.StructType([
    T.StructField(TEXT, T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("id_level", T.StringType()),
    T.StructField("match_level", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("original_description", T.StringType()),
    T.StructField("form_in_text", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("match_term", T.StringType()),
    T.StructField("id_level", T.StringType()),
    T.StructField("match_level", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("match_datetime", T.TimestampType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

UNMAPPABLE_SCHEMA = T.StructType([
    T.StructField("original_description", T.StringType()),
    T.StructField("form_in_text", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("match_datetime", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
])


def _cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder: cuts lineage, survives lost executors."""
    return cut_lineage(df)


@dataclass
class Vocabulary:
    """The vocabulary prepared once per run."""

    concepts: DataFrame
    index: DataFrame
    amp_parsed: DataFrame
    vmp_parsed: DataFrame
    roots: DataFrame
    dose_forms: list[str]
    stop_words: list[str]
    amp: DataFrame
    vmp: DataFrame


def prepare_vocabulary(vtm: DataFrame, vmp: DataFrame, amp: DataFrame, amp_parsed: DataFrame,
                       vmp_parsed: DataFrame, forms: DataFrame, units: DataFrame,
                       strict: bool = False) -> Vocabulary:
    """Prepare the vocabulary for a run; with ``strict``, one that breaks uniqueness stops the run."""
    if strict:
        V.require_unique(vtm, vmp)
    concepts = _cut(V.current_concepts(vtm, vmp, amp))
    historic = V.historic_concepts(vtm, vmp, amp)
    index = _cut(E.signature_index(concepts, historic))
    parsed = _cut(V.parsed_concepts(amp, vmp, amp_parsed, vmp_parsed))
    words = V.stop_words(forms, units)
    roots = _cut(V.ingredient_to_root(V.ingredient_lexicon(amp, vmp, parsed, words), amp, vmp))
    form_rows = forms.select("DESC").distinct().limit(V.STOP_WORD_LIMIT + 1).collect()
    if len(form_rows) > V.STOP_WORD_LIMIT:
        raise ValueError("the form list exceeds its bound")
    return Vocabulary(concepts=concepts, index=index,
                      amp_parsed=parsed.where(F.col("id_level") == "APID"),
                      vmp_parsed=parsed.where(F.col("id_level") == "VPID"),
                      roots=roots, dose_forms=sorted(r["DESC"] for r in form_rows), stop_words=words,
                      amp=amp, vmp=vmp)


def normalise_keys(keys: DataFrame) -> DataFrame:
    """Normalised text, and the text composed with its typed form, for each key."""
    bare = X.normalise_description(F.col("original_description"))
    out = keys.select(*KEY, bare.alias("description_without_form"))
    return out.withColumn(TEXT, X.compose_with_form(F.col("description_without_form"), F.col("form_in_text")))


def _decisions(df: DataFrame, **cols) -> DataFrame:
    base = {f.name: F.lit(None).cast(f.dataType) for f in DECISION_SCHEMA.fields}
    base.update(cols)
    return df.select(*[base[f.name].cast(f.dataType).alias(f.name) for f in DECISION_SCHEMA.fields])


# ---- stages ----------------------------------------------------------------------------

def intake_stage(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise and compose; split off curated unmappable keys. Returns (remaining, blocked)."""
    prepared = _cut(normalise_keys(keys).withColumn("_blocked", X.blocked(F.col(TEXT))))
    blocked = prepared.where("_blocked").select(*KEY, F.lit(R.BLOCK_REASON).alias("reason"))
    return prepared.where(~F.col("_blocked")).drop("_blocked"), blocked


def exact_stage(prepared: DataFrame, vocab: Vocabulary) -> tuple[DataFrame, DataFrame]:
    """Exact token-signature matches (with form, then without). Returns (matched keys, remaining keys)."""
    matched = E.exact_variant_match(prepared, vocab.index)
    matched = _cut(matched)
    hits = matched.where(F.col("match_id").isNotNull()).select(*KEY, "match_id", "id_level", "match_level")
    rest = matched.where(F.col("match_id").isNull()).select(*prepared.columns)
    return hits, rest


def entity_stage(texts: DataFrame, vocab: Vocabulary) -> tuple[DataFrame, DataFrame]:
    """Entity matches, then ingredient candidates. Returns (decisions, candidates)."""
    t = _cut(texts.select(TEXT).distinct())
    amp_hits = N.entity_match(t, TEXT, vocab.amp_parsed, vocab.dose_forms, "APID")
    amp_hits = _cut(amp_hits)
    rest = _cut(t.join(amp_hits.select(TEXT), TEXT, "left_anti"))
    vmp_hits = _cut(N.entity_match(rest, TEXT, vocab.vmp_parsed, vocab.dose_forms, "VPID"))
    rest = _cut(rest.join(vmp_hits.select(TEXT), TEXT, "left_anti"))
    candidates = _cut(N.ingredient_candidates(rest, TEXT, vocab.amp_parsed, vocab.vmp_parsed))
    kept, rejected = N.resolve_ambiguity(candidates, TEXT)
    kept = _cut(kept)
    decisions = (_decisions(amp_hits.unionByName(vmp_hits), **{TEXT: F.col(TEXT), "match_id": F.col("match_id"),
                                                                "id_level": F.col("id_level"),
                                                                "match_level": F.col("match_level")})
                 .unionByName(_decisions(rejected, **{TEXT: F.col(TEXT), "reason": F.col("reason")})))
    return _cut(decisions), kept


def _routed(texts: DataFrame, vocab: Vocabulary, kind: str) -> DataFrame:
    if kind == "diluent":
        def routed(t, d):
            return (F.instr(t, d) > 0) & ~t.startswith(d)
        out = Z.routed_match(texts, TEXT, vocab.concepts, R.DILUENTS, R.THRESHOLDS["diluent"], "fuzzy_diluent",
                             "fuzzy_diluent_low_score", routed)
    else:
        def routed(t, _r):
            return F.instr(t, F.lit(" free ")) > 0
        out = Z.routed_match(texts, TEXT, vocab.concepts, ["free"], R.THRESHOLDS["free_from"], "fuzzy_x_free",
                             "fuzzy_x_free_low_score", routed)
    return _decisions(out, **{TEXT: F.col(TEXT), "match_id": F.col("match_id"), "id_level": F.col("id_level"),
                              "match_level": F.col("match_level"), "score": F.col("score"),
                              "reason": F.col("reason")})


def linked_root_stage(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Best substance by lite score, accepted at 95 or more when the numbers agree."""
    vtms = vocab.concepts.where(F.col("id_level") == "VTMID")
    best = Z.best_match(texts, TEXT, vtms, floor=R.THRESHOLDS["linked_root"])
    ok = best.where(F.col("match_id").isNotNull() & X.numbers_agree(F.col(TEXT), F.col("match_term")))
    return _decisions(ok, **{TEXT: F.col(TEXT), "match_id": F.col("match_id"), "id_level": F.col("id_level"),
                             "match_level": F.lit("fuzzy_linked_vtm"), "score": F.col("score")})


def linked_stage(candidates: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Best candidate by weighted score, tie roll-up, number check with a substance fallback.

    Accepted above 70 when the numbers agree or the result is a substance;
    ties that do not roll up are rejected; anything else passes on.
    """
    top = Z.top_scoring(candidates.select(TEXT, "match_id", "match_level", "match_term"), TEXT, TEXT, "match_term")
    tied = top.select(TEXT, "match_id", F.col("match_level").alias("id_level"), "match_term", "confidence_score")
    rolled = N.tie_rollup(tied, TEXT, vocab.concepts)
    score = tied.groupBy(TEXT).agg(F.max("confidence_score").alias("score"))
    own = tied.groupBy(TEXT, "match_id", "id_level").agg(F.min("match_term").alias("_own_term"))
    # After a roll-up, the winner is the tied candidate that the roll-up starts from: supplier products first, then the lowest id.
    winner = tied.groupBy(TEXT).agg(
        F.min(F.struct(F.col("id_level") != "APID", V.num("match_id"), "match_term"))["match_term"].alias("_winner_term"))
    parents = vocab.concepts.groupBy(F.col("concept_id").alias("_cid"), F.col("id_level").alias("_clvl")).agg(
        F.min("vtm_id").alias("_vtm"))
    j = (rolled.join(score, TEXT).join(own, [TEXT, "match_id", "id_level"], "left").join(winner, TEXT)
         .join(parents, (F.col("match_id") == F.col("_cid")) & (F.col("id_level") == F.col("_clvl")), "left"))
    # The numbers must agree with the candidate that won, not with its ancestor or another one tied with it.
    agree = F.coalesce(X.numbers_agree(F.col(TEXT), F.coalesce("_own_term", "_winner_term")), F.lit(False))
    use_own = agree | F.col("_vtm").isNull()
    match_id = F.when(use_own, F.col("match_id")).otherwise(F.col("_vtm"))
    id_level = F.when(use_own, F.col("id_level")).otherwise(F.lit("VTMID"))
    resolved = j.where(F.col("reason").isNull()).select(TEXT, match_id.alias("match_id"),
                                                        id_level.alias("id_level"), "score",
                                                        agree.alias("_agree"))
    accepted = resolved.where((F.col("score") > R.THRESHOLDS["linked"])
                              & (F.col("_agree") | (F.col("id_level") == "VTMID")))
    tied_out = j.where(F.col("reason").isNotNull())
    return (_decisions(accepted, **{TEXT: F.col(TEXT), "match_id": F.col("match_id"), "id_level": F.col("id_level"),
                                    "match_level": F.lit("fuzzy_linked"), "score": F.col("score")})
            .unionByName(_decisions(tied_out, **{TEXT: F.col(TEXT), "reason": F.col("reason"),
                                                 "score": F.col("score")})))


def full_vocabulary_stage(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    out = Z.full_vocabulary_match(texts, TEXT, vocab.concepts, R.THRESHOLDS["full_vocabulary"])
    hits = out.where(F.col("match_id").isNotNull())
    return _decisions(hits, **{TEXT: F.col(TEXT), "match_id": F.col("match_id"), "id_level": F.col("id_level"),
                               "match_level": F.col("match_level"), "score": F.col("score")})


def ingredient_stage(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Ingredient words against ingredient phrases by token sort; every text is decided here."""
    stripped = _cut(texts.select(TEXT, X.strip_to_ingredient(F.col(TEXT), V.stop_array(vocab.stop_words))
                                 .alias("_ingredient")))
    empty = stripped.where(F.col("_ingredient") == "")
    queries = stripped.where(F.col("_ingredient") != "")
    best = closest_by_token_sort(queries, "_ingredient", vocab.roots, "phrase")
    j = (queries.join(best, "_ingredient", "left").join(vocab.roots, "phrase", "left"))
    unique = F.coalesce(F.col("n_vtm") == 1, F.lit(False))
    ok = unique & (F.col("score") >= R.THRESHOLDS["ingredient"])
    reason = (F.when(~unique, F.lit("fuzzy_moiety_no_unique_vtm"))
              .when(F.col("score") < R.THRESHOLDS["ingredient"], F.lit("fuzzy_moiety_low_score")))
    decided = _decisions(j, **{TEXT: F.col(TEXT), "match_id": F.when(ok, F.col("vtm_id")),
                               "id_level": F.when(ok, F.lit("VTMID")),
                               "match_level": F.when(ok, F.lit("fuzzy_moiety_vtm")),
                               "score": F.col("score"), "reason": F.when(~ok, reason)})
    return decided.unionByName(_decisions(empty, **{TEXT: F.col(TEXT),
                                                    "reason": F.lit("fuzzy_moiety_no_moieties")}))


def fuzzy_stage(texts: DataFrame, candidates: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The fuzzy cascade over texts left undecided by the entity stage."""
    remaining = texts.select(TEXT).distinct()
    decided = []
    for kind in ("diluent", "free_from"):
        d = _cut(_routed(remaining, vocab, kind))
        decided.append(d)
        remaining = _cut(remaining.join(d.select(TEXT), TEXT, "left_anti"))
    linked_texts = remaining.join(candidates.select(TEXT).distinct(), TEXT, "left_semi")
    root = _cut(linked_root_stage(linked_texts, vocab))
    decided.append(root)
    cands = candidates.join(remaining, TEXT, "left_semi").join(root.select(TEXT), TEXT, "left_anti")
    linked = _cut(linked_stage(cands, vocab))
    decided.append(linked)
    remaining = _cut(remaining.join(root.select(TEXT), TEXT, "left_anti").join(linked.select(TEXT), TEXT,
                                                                                 "left_anti"))
    full = _cut(full_vocabulary_stage(remaining, vocab))
    decided.append(full)
    remaining = remaining.join(full.select(TEXT), TEXT, "left_anti")
    decided.append(ingredient_stage(remaining, vocab))
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    return _cut(out)


# ---- publish -----------------------------------------------------------------------------

def promote_ambiguous(matches: DataFrame, vocab: Vocabulary) -> DataFrame:
    """An AMP match becomes its VMP when its name is shared or equals its VMP's name."""
    amps = vocab.concepts.where(F.col("id_level") == "APID")
    shared = amps.groupBy(F.col("display_name").alias("_nm")).agg(F.count(F.lit(1)).alias("_n"))
    amp_info = amps.select(F.col("concept_id").alias("_apid"), F.col("vmp_id").alias("_vpid"),
                           F.col("display_name").alias("_nm"))
    vmp_names = vocab.vmp.select(F.col("VPID").alias("_v"), F.lower("NM").alias("_vnm"))
    j = (matches.join(amp_info, (F.col("match_id") == F.col("_apid")) & (F.col("id_level") == "APID"), "left")
         .join(shared, "_nm", "left").join(vmp_names, F.col("_vpid") == F.col("_v"), "left"))
    promote = F.col("_apid").isNotNull() & ((F.col("_n") > 1) | F.coalesce(F.col("_vnm") == F.col("_nm"),
                                                                           F.lit(False)))
    return j.select(*[F.when(promote, F.col("_vpid")).otherwise(F.col("match_id")).alias("match_id")
                      if c == "match_id" else
                      F.when(promote, F.lit("VPID")).otherwise(F.col("id_level")).alias("id_level")
                      if c == "id_level" else F.col(c) for c in matches.columns])


def publish(outcomes: DataFrame, vocab: Vocabulary, reviews: DataFrame | None, run_id: str, version_id: str,
            when: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Promote, overturn reviewed-wrong matches, attach names; returns (lookup, unmappable) rows."""
    matched = outcomes.where(F.col("match_id").isNotNull())
    rejected = outcomes.where(F.col("match_id").isNull()).select(*KEY, "reason")
    matched = promote_ambiguous(matched, vocab)
    if reviews is not None:
        matched, overturned = EV.overturn_reviewed(matched, reviews)
        rejected = rejected.unionByName(overturned.select(*KEY, "reason"))
    # An id with several names must not repeat its matches.
    names = vocab.concepts.groupBy(F.col("concept_id").alias("_cid"), F.col("id_level").alias("_lvl")).agg(
        F.min("display_name").alias("match_term"))
    named = matched.join(names, (F.col("match_id") == F.col("_cid")) & (F.col("id_level") == F.col("_lvl")), "left")
    stamp = F.lit(when).cast("timestamp")
    lookup = named.select(*KEY, "match_id", "match_term", "id_level", "match_level",
                          F.col("score").cast("int").alias("score"), stamp.alias("match_datetime"),
                          F.lit(version_id).alias("version_id"), F.lit(run_id).alias("run_id"))
    unmappable = rejected.select(*KEY, "reason", stamp.alias("match_datetime"), F.lit(run_id).alias("run_id"))
    return lookup, unmappable


# ---- the whole run -------------------------------------------------------------------------

def link(keys: DataFrame, vocab: Vocabulary, reviews: DataFrame | None = None, run_id: str = "1",
         version_id: str = "1", when: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Link distinct description keys; returns (lookup rows, unmappable rows)."""
    when = when or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    keys = _cut(keys.select(*KEY).distinct())
    prepared, blocked = intake_stage(keys)
    exact_hits, rest = exact_stage(prepared, vocab)
    entity_decisions, candidates = entity_stage(rest, vocab)
    undecided = rest.select(TEXT).distinct().join(entity_decisions.select(TEXT), TEXT, "left_anti")
    fuzzy_decisions = fuzzy_stage(undecided, candidates, vocab)
    by_text = entity_decisions.unionByName(fuzzy_decisions)
    text_outcomes = rest.select(*KEY, TEXT).join(by_text, TEXT, "left").drop(TEXT)
    outcomes = (exact_hits.select(*KEY, "match_id", "id_level", "match_level",
                                  F.lit(None).cast("int").alias("score"), F.lit(None).cast("string").alias("reason"))
                .unionByName(text_outcomes.select(*KEY, "match_id", "id_level", "match_level", "score", "reason"))
                .unionByName(blocked.select(*KEY, F.lit(None).cast("string").alias("match_id"),
                                            F.lit(None).cast("string").alias("id_level"),
                                            F.lit(None).cast("string").alias("match_level"),
                                            F.lit(None).cast("int").alias("score"), "reason")))
    outcomes = _cut(outcomes)
    return publish(outcomes, vocab, reviews, run_id, version_id, when)


#: With this session setting "true", no linking run starts on a vocabulary that breaks uniqueness.
STRICT_SETTING = "medweave.vocabulary.strict"


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    from medweave.sources.tables import read_table

    def t(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return prepare_vocabulary(t("vtm"), t("vmp"), t("amp"), t("amp_parsed"), t("vmp_parsed"), t("form"),
                              t("unit_of_measure"), strict=spark.conf.get(STRICT_SETTING, "false") == "true")
