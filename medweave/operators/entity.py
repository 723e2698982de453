"""Entity matching: ingredients, strengths, site and form against the parsed vocabulary.

The containment join ("every ingredient phrase of the concept occurs in the
description") is a theta join. It is planned as an equi-join: each concept is
indexed by one of its required tokens (the one rarest among descriptions),
and a description meets only the concepts anchored on one of its own tokens.
Every required token must be in the text, so nothing is lost. The residual
test then runs on those candidate pairs only. The concept index is
vocabulary-sized and broadcast within a checked bound, so a token shared by a
third of all descriptions does not concentrate work in one task.

Vetoes are bit masks computed once per description and once per concept;
the pair test is bit arithmetic.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medweave.functions import rules as R
from medweave.functions import text as X
from medweave.operators.vocabulary import bounded_broadcast, num
from medweave.session import cut_lineage

ORDINALS = r"\d+\s*rd|\d+\s*st|\d+\s*th|\d+\s*nd"
_SEP = "\u0001"


# ---- strengths -------------------------------------------------------------------

def _strip_pair_part(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"[()/-]", ""), r"^\s+|\s+$", "")


def _pairs(piece: Column) -> tuple[Column, Column]:
    values = F.regexp_extract_all(piece, F.lit(R.STRENGTH_PAIR_PATTERN), 1)
    units = F.regexp_extract_all(piece, F.lit(R.STRENGTH_PAIR_PATTERN), 3)
    return values, units


def with_strengths(df: DataFrame, text_col: str, dose_forms: list[str], out: str = "extracted") -> DataFrame:
    """Adds a struct of strength and unit slots, named like the vocabulary's slots.

    Texts with a '/' or a hyphen between words are one piece. Others split on
    '+', else on ' in ' (which counts as a piece of its own) unless a dose
    form is named; ordinals such as '3rd' are dropped. Piece 0 fills the
    first three numerator slots, piece 1 the second denominator and piece 2
    the denominator, each with the last of its first three pairs; a pair in
    any later piece voids the result. Intermediate columns keep each
    sub-expression evaluated once.
    """
    text = F.col(text_col)
    lowered = F.lower(text)
    forms = [f.lower() for f in dose_forms]
    has_form = reduce(lambda a, b: a | b, [F.instr(lowered, F.lit(f)) > 0 for f in forms], F.lit(False))
    one_piece = text.contains("/") | text.rlike(r"[a-zA-Z]{2,}-+[a-zA-Z]{3,}")
    in_split = F.split(F.regexp_replace(text, r"(\sin\s)", f"{_SEP}$1{_SEP}"), _SEP)
    split = (F.when(text.contains("+"), F.split(text, r"\+"))
             .when(text.rlike(r"\sin\s") & has_form, F.array(text))
             .when(text.rlike(r"\sin\s"), in_split)
             .otherwise(F.array(text)))
    staged = df.withColumn("_pieces", F.when(one_piece, F.array(text)).otherwise(
        F.transform(split, lambda p: F.regexp_replace(p, ORDINALS, ""))))
    pieces = F.col("_pieces")
    for i in range(3):
        piece = F.coalesce(F.get(pieces, i), F.lit(""))
        staged = (staged.withColumn(f"_v{i}", F.regexp_extract_all(piece, F.lit(R.STRENGTH_PAIR_PATTERN), 1))
                  .withColumn(f"_u{i}", F.regexp_extract_all(piece, F.lit(R.STRENGTH_PAIR_PATTERN), 3)))
    later = F.exists(F.slice(pieces, F.lit(4), F.size(pieces)),
                     lambda p: F.size(F.regexp_extract_all(p, F.lit(R.STRENGTH_PAIR_PATTERN), 1)) > 0)
    staged = staged.withColumn("_n", F.size(pieces)).withColumn("_void", F.coalesce((F.size(pieces) > 3) & later,
                                                                                      F.lit(False)))
    n = F.col("_n")

    def at(name: str, i: int) -> Column:
        return _strip_pair_part(F.get(F.col(name), i))

    def last3(name: str) -> Column:
        k = F.least(F.size(F.col(name)), F.lit(3))
        return F.when(k > 0, _strip_pair_part(F.get(F.col(name), k - 1)))

    slots = {
        "SVN": at("_v0", 0), "SVU": at("_u0", 0),
        "SVN2": F.lit(None).cast("string"), "SVU2": F.lit(None).cast("string"),
        "SVD": F.when(n > 2, last3("_v2")), "SDU": F.when(n > 2, last3("_u2")),
        "SVN_2": at("_v0", 1), "SVU_2": at("_u0", 1),
        "SVD_2": F.when(n > 1, last3("_v1")), "SDU_2": F.when(n > 1, last3("_u1")),
        "SVN_3": at("_v0", 2), "SVU_3": at("_u0", 2),
    }
    struct = F.struct(*[F.when(~F.col("_void"), slots[s]).alias(s) for s in R.STRENGTH_SLOTS])
    return staged.withColumn(out, struct).drop("_pieces", "_n", "_void", *[f"_{x}{i}" for x in "vu"
                                                                             for i in range(3)])


def strengths_agree(extracted: Column, concept: Column) -> Column:
    """At least one extracted slot is non-empty, and every extracted slot equals the concept's."""
    any_value = reduce(lambda a, b: a | b,
                       [F.coalesce(extracted[s] != "", F.lit(False)) for s in R.STRENGTH_SLOTS])
    all_equal = reduce(lambda a, b: a & b,
                       [extracted[s].isNull() | F.coalesce(extracted[s] == concept[s], F.lit(False))
                        for s in R.STRENGTH_SLOTS])
    return any_value & all_equal


# ---- vetoes ------------------------------------------------------------------------

def _mask(text: Column, patterns: list[str]) -> Column:
    bits = [F.when(F.coalesce(text.rlike(R.ascii_word_boundaries(p)), F.lit(False)), F.lit(1 << i))
            .otherwise(F.lit(0)) for i, p in enumerate(patterns)]
    return reduce(add, bits).cast("long")


def confusable_masks(text: Column) -> tuple[Column, Column]:
    """Bits for the first and for the second pattern of each confusable pair."""
    return (_mask(text, [a for a, _ in R.CONFUSABLE_PAIRS]), _mask(text, [b for _, b in R.CONFUSABLE_PAIRS]))


def qualifier_mask(text: Column) -> Column:
    return _mask(text, R.QUALIFIER_PATTERNS)


def with_veto_masks(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    staged = df.withColumn("_veto_text", text)
    a, b = confusable_masks(F.col("_veto_text"))
    return (staged.withColumn(f"{prefix}_ca", a).withColumn(f"{prefix}_cb", b)
            .withColumn(f"{prefix}_q", qualifier_mask(F.col("_veto_text"))).drop("_veto_text"))


def confusable_veto(left: str = "_d", right: str = "_c") -> Column:
    """True when the sides match opposite patterns of a confusable pair."""
    return (((F.col(f"{left}_ca").bitwiseAND(F.col(f"{right}_cb"))) != 0)
            | ((F.col(f"{left}_cb").bitwiseAND(F.col(f"{right}_ca"))) != 0))


def qualifier_veto(left: str = "_d", right: str = "_c") -> Column:
    """True when some qualifier is said on exactly one side."""
    return F.col(f"{left}_q") != F.col(f"{right}_q")


def veto_text(text: Column) -> Column:
    """Both sides of a veto are compared lower-cased, with synonyms normalised."""
    return X.normalise_synonyms(F.lower(text))


# ---- containment join ------------------------------------------------------------------

def concept_slots(parsed: DataFrame, with_site_form: bool) -> DataFrame:
    """Required phrases of each parsed concept (lower-cased) and their tokens."""
    phrases = F.transform(F.col("moieties"), lambda m: F.lower(m))
    if with_site_form:
        extra = F.array_compact(F.array(F.lower("site"), F.lower("doseform")))
        phrases = F.concat(phrases, extra)
    return (parsed.withColumn("_phrases", phrases)
            .withColumn("_tokens", F.array_distinct(F.flatten(F.transform(F.col("_phrases"), X.containment_tokens))))
            .withColumn("n_moieties", F.size("moieties")))


def containment_join(descriptions: DataFrame, text_col: str, concepts: DataFrame, with_site_form: bool = False,
                     vetoes: bool = True) -> DataFrame:
    """Concepts all of whose phrases occur in the description, keeping the most moieties.

    ``descriptions`` holds distinct texts in ``text_col``; ``concepts`` is
    parsed_concepts output (optionally with a ``_veto_term`` column used for
    vetoes). Returns one row per (description, concept) with n_moieties.

    Many products hold the same ingredients, so descriptions meet each set of
    phrases once; its concepts are attached to the hits at the end.
    """
    d = (descriptions.dropDuplicates([text_col])
         .withColumn("_dtokens", X.containment_tokens(F.col(text_col)))
         .withColumn("_dlower", F.lower(F.col(text_col))))
    tested = ["_phrases", "n_moieties", *(["_c_ca", "_c_cb", "_c_q"] if vetoes else [])]
    c = cut_lineage(concept_slots(concepts, with_site_form)
                    .withColumn("_kind", F.sha2(F.to_json(F.struct(*tested)), 256)))
    kinds = c.select("_kind", "_tokens", *tested).dropDuplicates(["_kind"])
    # Rarest required token among descriptions anchors each set of phrases.
    freq = (d.select(F.explode(F.array_distinct("_dtokens")).alias("_tok"))
            .groupBy("_tok").agg(F.count(F.lit(1)).alias("_df")))
    anchored = (kinds.select("_kind", F.explode("_tokens").alias("_tok"))
                .join(freq, "_tok", "left")
                .withColumn("_df", F.coalesce("_df", F.lit(0)))
                .groupBy("_kind")
                .agg(F.min(F.struct("_df", "_tok")).alias("_a"))
                .select("_kind", F.col("_a._tok").alias("_anchor")))
    # The anchored index is vocabulary-sized: materialise it once for the size checks and the join.
    indexed = cut_lineage(kinds.join(anchored, "_kind", "left"))
    tokened = indexed.where(F.col("_anchor").isNotNull())
    tokenless = indexed.where(F.col("_anchor").isNull())
    probes = d.select("*", F.explode(F.array_distinct("_dtokens")).alias("_anchor"))
    pairs = probes.join(bounded_broadcast(tokened), "_anchor").drop("_anchor")
    if tokenless.limit(1).count() > 0:
        # Concepts whose phrases carry no letters or digits: a small, checked nested loop.
        pairs = pairs.unionByName(d.join(bounded_broadcast(tokenless.drop("_anchor"), 10_000), F.lit(True)),
                                  allowMissingColumns=True)
    contained = F.forall(
        F.col("_phrases"),
        lambda p: (F.instr(F.col("_dlower"), p) > 0)
        & (F.size(F.array_except(X.containment_tokens(p), F.col("_dtokens"))) == 0))
    hits = pairs.where(contained)
    if vetoes:
        hits = hits.where(~confusable_veto() & ~qualifier_veto())
    hits = hits.drop("_dtokens", "_dlower", "_phrases", "_tokens")
    w = Window.partitionBy(text_col)
    best = hits.withColumn("_max", F.max("n_moieties").over(w)).where(F.col("n_moieties") == F.col("_max"))
    members = c.drop("_tokens", *tested)
    return cut_lineage(best.drop("_max")).join(bounded_broadcast(members), "_kind").drop("_kind")


def with_description_masks(descriptions: DataFrame, text_col: str) -> DataFrame:
    return with_veto_masks(descriptions, veto_text(F.col(text_col)), "_d")


def with_concept_masks(concepts: DataFrame) -> DataFrame:
    return with_veto_masks(concepts, veto_text(F.col("term")), "_c")


# ---- entity match --------------------------------------------------------------------------

def entity_match(descriptions: DataFrame, text_col: str, concepts: DataFrame, dose_forms: list[str],
                 level: str) -> DataFrame:
    """The single concept agreeing on ingredients, site, form and every extracted strength."""
    d = with_description_masks(descriptions.select(text_col).distinct(), text_col)
    c = with_concept_masks(concepts)
    hits = containment_join(d, text_col, c, with_site_form=True)
    texts = with_strengths(hits.select(text_col).distinct(), text_col, dose_forms)
    agreeing = hits.join(texts, text_col).where(strengths_agree(F.col("extracted"), F.col("strengths")))
    w = Window.partitionBy(text_col)
    unique = agreeing.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n = 1")
    return unique.select(text_col, F.col("concept_id").alias("match_id"), F.lit(level).alias("id_level"),
                         F.lit("entity").alias("match_level"))


def collapse_identical(parsed: DataFrame) -> DataFrame:
    """Identical parsed products (same term, moieties, site, form, strengths) collapse to the lowest id."""
    keys = ["term", "moieties", "site", "doseform", "strengths"]
    best = F.min(F.struct(num("concept_id").alias("_n"), F.col("concept_id")))
    grouped = parsed.groupBy(*keys, "id_level").agg(best.alias("_w"))
    return grouped.select(F.col("_w.concept_id").alias("concept_id"), "id_level", *keys)


def ingredient_candidates(descriptions: DataFrame, text_col: str, amp_parsed: DataFrame,
                          vmp_parsed: DataFrame) -> DataFrame:
    """Ingredient-only candidates across both levels, keeping the most moieties per description."""
    d = with_description_masks(descriptions.select(text_col).distinct(), text_col)
    amps = collapse_identical(amp_parsed)
    best = containment_join(d, text_col, with_concept_masks(amps.unionByName(vmp_parsed.select(*amps.columns))))
    return best.select(text_col, F.col("id_level").alias("match_level"), F.col("concept_id").alias("match_id"),
                       F.col("term").alias("match_term"), "moieties", "n_moieties")


def _without_substrings(arr: Column) -> Column:
    return F.filter(arr, lambda x: ~F.exists(arr, lambda y: (y != x) & (F.instr(y, x) > 0)))


def resolve_ambiguity(candidates: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Settle competing single-ingredient candidates, or reject the description.

    Candidates naming two or more ingredients are kept. Otherwise, with the
    set of distinct first ingredients: one is kept as it is; else without
    diluents; else also without ingredients found only inside brackets and
    those contained in another. Returns (kept candidates, rejected descriptions).
    """
    first = F.lower(F.get(F.col("moieties"), 0))
    c = candidates.withColumn("_first", first).withColumn("_multi", F.size("moieties") > 1)
    # A description has few different ingredients, however many products hold them.
    found = (c.where(~F.col("_multi")).groupBy(F.col(text_col).alias("_text")).agg(F.collect_set("_first").alias("_all"))
             .withColumn("_active", F.filter("_all", lambda x: ~x.isin(R.DILUENTS)))
             .withColumn("_unbracketed", X.remove_bracketed(F.col("_text")))
             .withColumn("_said", F.filter("_active", lambda x: F.instr(F.col("_unbracketed"), x) > 0))
             .withColumn("_whole", _without_substrings(F.col("_said"))))
    settled = (F.when(F.size("_active") == 1, F.col("_active"))
               .when(F.size("_whole") == 1, F.col("_whole")))
    found = found.select("_text", (F.size("_all") == 1).alias("_single"), settled.alias("_settled"))
    # The small side is hashed, so the candidates of a task are never sorted.
    judged = c.join(found.hint("shuffle_hash"), F.col(text_col).eqNullSafe(F.col("_text")), "left")
    keep = F.coalesce(F.col("_multi") | F.col("_single") | F.array_contains("_settled", F.col("_first")), F.lit(False))
    judged = judged.select(*candidates.columns, keep.alias("_keep"))
    kept = judged.where("_keep").drop("_keep")
    rejected = (judged.groupBy(text_col).agg(F.max("_keep").alias("_kept")).where(~F.col("_kept"))
                .select(text_col, F.lit("entity_partial_no_unique_moiety").alias("reason")))
    return kept, rejected


# ---- tie roll-up ----------------------------------------------------------------------------

def tie_rollup(tied: DataFrame, key: str, concepts: DataFrame) -> DataFrame:
    """Resolve tied candidates (``match_id``, ``id_level`` in APID/VPID) to their lowest common ancestor.

    One aggregate per description: AMPs first (one AMP; several with one
    VMP; several whose VMPs share one non-null VTM), then VMPs (one VMP;
    several with one non-null VTM); otherwise rejected as tied.
    """
    parents = concepts.select(F.col("concept_id").alias("match_id"), F.col("id_level").alias("_lvl"),
                              F.col("vmp_id").alias("_vmp"), F.col("vtm_id").alias("_vtm"))
    t = tied.join(parents, (tied["match_id"] == parents["match_id"]) & (tied["id_level"] == parents["_lvl"]),
                  "left").drop(parents["match_id"])
    is_amp = F.col("id_level") == "APID"
    is_vmp = F.col("id_level") == "VPID"
    agg = t.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_distinct(F.when(is_amp, F.col("match_id"))).alias("_na"),
        F.min(F.when(is_amp, F.col("match_id"))).alias("_a"),
        F.count_distinct(F.when(is_amp, F.col("_vmp"))).alias("_nav"),
        F.min(F.when(is_amp, F.col("_vmp"))).alias("_av"),
        F.count_distinct(F.when(is_amp, F.col("_vtm"))).alias("_nat"),
        F.min(F.when(is_amp, F.col("_vtm"))).alias("_at"),
        F.count_distinct(F.when(is_vmp, F.col("match_id"))).alias("_nv"),
        F.min(F.when(is_vmp, F.col("match_id"))).alias("_v"),
        F.count_distinct(F.when(is_vmp, F.col("_vtm"))).alias("_nvt"),
        F.min(F.when(is_vmp, F.col("_vtm"))).alias("_vt"))
    match_id = (F.when(F.col("_na") == 1, F.col("_a"))
                .when((F.col("_na") > 1) & (F.col("_nav") == 1), F.col("_av"))
                .when((F.col("_na") > 1) & (F.col("_nat") == 1), F.col("_at"))
                .when(F.col("_nv") == 1, F.col("_v"))
                .when((F.col("_nv") > 1) & (F.col("_nvt") == 1), F.col("_vt")))
    id_level = (F.when(F.col("_na") == 1, "APID")
                .when((F.col("_na") > 1) & (F.col("_nav") == 1), "VPID")
                .when((F.col("_na") > 1) & (F.col("_nat") == 1), "VTMID")
                .when(F.col("_nv") == 1, "VPID")
                .when((F.col("_nv") > 1) & (F.col("_nvt") == 1), "VTMID"))
    return agg.select(key, match_id.alias("match_id"), id_level.alias("id_level"),
                      F.when(match_id.isNull(), F.lit("fuzzy_linked_tied_confidence_score")).alias("reason"),
                      "n_candidates")
