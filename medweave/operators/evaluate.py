"""Reviews, ground truth and accuracy: how good the links are, and what experts overturned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions import rules as R
from medweave.operators.vocabulary import valid

TRIPLE = ["original_description", "form_in_text", "match_id"]


def review_score(score: Column) -> Column:
    """A review score trimmed of white space and read as a number ('3.0' is 3); unreadable is null."""
    trimmed = F.regexp_replace(score, r"^\s+|\s+$", "")
    return trimmed.try_cast("double")


def review_triples(reviews: DataFrame) -> DataFrame:
    """Reviews keyed by (lower-cased text, lower-cased form, match id), with a numeric score."""
    return reviews.select(F.lower("original_description").alias("original_description"),
                          F.lower("form_in_text").alias("form_in_text"), "match_id",
                          review_score(F.col("score")).alias("_score"))


def apply_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed triple: rejected when any review scores 3 (wrong) or 4 (identifiable data)."""
    t = review_triples(reviews)
    rejecting = F.col("_score").isin(*[float(s) for s in R.REJECTING_REVIEW_SCORES])
    agg = t.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("n_reviews"),
                                 F.max(F.coalesce(rejecting, F.lit(False)).cast("int")).alias("_rej"))
    rejected = F.col("_rej") == 1
    return agg.select(*TRIPLE, "n_reviews", rejected.alias("rejected"),
                      F.when(rejected, F.lit(R.REVIEW_REASON)).alias("reason"))


def overturn_reviewed(matches: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split matches into (kept, overturned) by rejected review triples, null-safely."""
    rejected = apply_reviews(reviews).where("rejected").select(*TRIPLE)
    cond = [matches[c].eqNullSafe(rejected[c]) for c in TRIPLE]
    kept = matches.join(rejected, cond, "left_anti")
    overturned = (matches.join(rejected, cond, "left_semi")
                  .withColumn("reason", F.lit(R.REVIEW_REASON)))
    return kept, overturned


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Triples whose reviews carry at least two different numeric scores."""
    t = review_triples(reviews)
    agg = t.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("n_reviews"),
                                 F.array_sort(F.collect_set(F.col("_score").cast("int"))).alias("scores"))
    return agg.where(F.size("scores") >= 2).select(*TRIPLE, "scores", "n_reviews")


def concept_names(all_ids: DataFrame) -> DataFrame:
    """Per id: its level and its lowest name by code point."""
    return all_ids.groupBy("id").agg(F.min("name").alias("name"), F.min("level").alias("level"))


def join_ground_truth(reviews: DataFrame, truth: DataFrame, all_ids: DataFrame) -> DataFrame:
    """Pairs reviewed matches with expert ground truth by lower-cased text."""
    matches = reviews.select(F.lower("original_description").alias("original_description"),
                             F.lower("form_in_text").alias("form_in_text"), "match_id").distinct()
    gt = truth.select(F.lower("original_description").alias("original_description"), "ws_id",
                      "ws_id_level").distinct()
    names = concept_names(all_ids)
    m_names = names.select(F.col("id").alias("match_id"), F.col("name").alias("match_name"),
                           F.col("level").alias("match_level"))
    t_levels = names.select(F.col("id").alias("ws_id"), F.col("level").alias("_ws_level"))
    joined = (matches.join(gt, "original_description")
              .join(m_names, "match_id", "left").join(t_levels, "ws_id", "left"))
    return joined.select("original_description", "form_in_text", "match_id", "match_name", "match_level", "ws_id",
                         F.coalesce("ws_id_level", "_ws_level").alias("true_level"))


def lineage(vtm: DataFrame, vmp: DataFrame, amp: DataFrame) -> DataFrame:
    """Per concept id (any row, valid or not): parent, grandparent and root substance."""
    vmp_parent = vmp.select(F.col("VPID").alias("_p"), F.col("VTMID").alias("_gp"))
    amps = (amp.select(F.col("APID").alias("id"), F.col("VPID").alias("parent"))
            .join(vmp_parent, F.col("parent") == F.col("_p"), "left")
            .select("id", "parent", F.col("_gp").alias("grandparent"), F.col("_gp").alias("root")))
    vmps = vmp.select(F.col("VPID").alias("id"), F.col("VTMID").alias("parent"),
                      F.lit(None).cast("string").alias("grandparent"), F.col("VTMID").alias("root"))
    vtms = vtm.select(F.col("VTMID").alias("id"), F.lit(None).cast("string").alias("parent"),
                      F.lit(None).cast("string").alias("grandparent"), F.col("VTMID").alias("root"))
    return amps.unionByName(vmps).unionByName(vtms).distinct()


def mismatch_kind(matched: DataFrame, lineage_df: DataFrame, match_col: str = "match_id",
                  truth_col: str = "ws_id") -> DataFrame:
    """Adds pipeline_mismatch: same, ancestor, descendant, same_root or different."""
    lm = lineage_df.select(F.col("id").alias("_mid"), F.col("parent").alias("_mp"),
                           F.col("grandparent").alias("_mgp"), F.col("root").alias("_mroot"))
    lt = lineage_df.select(F.col("id").alias("_tid"), F.col("parent").alias("_tp"),
                           F.col("grandparent").alias("_tgp"), F.col("root").alias("_troot"))
    m, t = F.col(match_col), F.col(truth_col)
    j = (matched.join(lm, m == F.col("_mid"), "left").join(lt, t == F.col("_tid"), "left"))
    kind = (F.when(m == t, "same")
            .when(F.coalesce((m == F.col("_tp")) | (m == F.col("_tgp")), F.lit(False)), "ancestor")
            .when(F.coalesce((t == F.col("_mp")) | (t == F.col("_mgp")), F.lit(False)), "descendant")
            .when(F.coalesce(F.col("_mroot") == F.col("_troot"), F.lit(False)), "same_root")
            .otherwise("different"))
    return j.withColumn("pipeline_mismatch", kind).drop("_mid", "_mp", "_mgp", "_mroot", "_tid", "_tp", "_tgp",
                                                         "_troot")


def accuracy_summary(joined: DataFrame, lineage_df: DataFrame, stage_col: str | None = None) -> DataFrame:
    """Counts by our level, our stage, the true level and the kind of mismatch."""
    k = mismatch_kind(joined, lineage_df)
    stage = F.col(stage_col) if stage_col else F.lit(None).cast("string")
    return (k.groupBy(F.col("match_level").alias("pipeline_match_id_level"),
                      stage.alias("pipeline_match_level"),
                      F.col("true_level").alias("source_match_id_level"), "pipeline_mismatch")
            .agg(F.count(F.lit(1)).alias("total_match_count")))


def attach_terms(matches: DataFrame, vtm: DataFrame, vmp: DataFrame, amp: DataFrame,
                 id_col: str = "ws_id", level_col: str = "ws_id_level") -> DataFrame:
    """Adds match_term: the lower-cased name of the valid concept of the named level."""
    names = (valid(vtm).select(F.col("VTMID").alias("_id"), F.lit("VTM").alias("_lvl"), F.lower("NM").alias("_nm"))
             .unionByName(valid(vmp).select(F.col("VPID").alias("_id"), F.lit("VMP").alias("_lvl"),
                                            F.lower("NM").alias("_nm")))
             .unionByName(valid(amp).select(F.col("APID").alias("_id"), F.lit("AMP").alias("_lvl"),
                                            F.lower("NM").alias("_nm")))
             .groupBy("_id", "_lvl").agg(F.min("_nm").alias("match_term")))
    j = matches.join(names, (F.col(id_col) == F.col("_id")) & (F.col(level_col) == F.col("_lvl")), "left")
    return j.drop("_id", "_lvl")


def promote_ambiguous_leaf(matches: DataFrame, amp: DataFrame, vmp: DataFrame, id_col: str = "ws_id") -> DataFrame:
    """An AMP match becomes its VMP when its name is shared by another valid AMP or equals its VMP's."""
    amps = valid(amp).select(F.col("APID").alias("_apid"), F.col("VPID").alias("_vpid"), F.lower("NM").alias("_nm"))
    shared = amps.groupBy("_nm").agg(F.count(F.lit(1)).alias("_n"))
    vmp_names = vmp.select(F.col("VPID").alias("_v"), F.lower("NM").alias("_vnm"))
    j = (matches.join(amps, F.col(id_col) == F.col("_apid"))
         .join(shared, "_nm", "left")
         .join(vmp_names, F.col("_vpid") == F.col("_v"), "left"))
    promoted = (F.col("_n") > 1) | F.coalesce(F.col("_vnm") == F.col("_nm"), F.lit(False))
    return j.select(*matches.columns,
                    F.when(promoted, F.col("_vpid")).otherwise(F.col(id_col)).alias("match_id"),
                    F.when(promoted, F.lit("VPID")).otherwise(F.lit("APID")).alias("id_level"),
                    promoted.alias("promoted"))


def flatten(df: DataFrame) -> DataFrame:
    """Struct columns become parent_child columns, recursively."""
    from pyspark.sql.types import StructType

    cols, changed = [], False
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            changed = True
            for sub in field.dataType.fields:
                cols.append(F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}_{sub.name}"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    out = df.select(*cols)
    return flatten(out) if changed else out


def table_diff(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Schema equality, row counts and per-column differing counts of two tables keyed alike."""
    fa, fb = flatten(a), flatten(b)
    schema_equal = [(f.name, f.dataType) for f in fa.schema.fields] == [(f.name, f.dataType) for f in fb.schema.fields]
    others = [c for c in fa.columns if c not in keys and c in fb.columns]
    la = fa.select(*[F.col(c).alias(f"a_{c}") for c in fa.columns], F.lit(1).alias("_in_a"))
    lb = fb.select(*[F.col(c).alias(f"b_{c}") for c in fb.columns], F.lit(1).alias("_in_b"))
    cond = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys]
    j = la.join(lb, cond, "full_outer")
    paired = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    aggs = [F.count_if(F.col("_in_b").isNull()).alias("n_only_a"),
            F.count_if(F.col("_in_a").isNull()).alias("n_only_b")]
    aggs += [F.count_if(paired & ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(f"d_{c}") for c in others]
    # Repeated keys pair several times in the join, so each table is counted by itself.
    row = j.agg(*aggs).withColumns({"rows_a": F.lit(a.count()), "rows_b": F.lit(b.count())})
    spark = a.sparkSession
    if not others:
        return spark.createDataFrame([], "column_name string, n_differ long, n_only_a long, n_only_b long, "
                                         "rows_a long, rows_b long, schema_equal boolean")
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("n_differ"))
                                  for c in others]))
    return row.select(stacked.alias("_c"), "n_only_a", "n_only_b", "rows_a", "rows_b").select(
        "_c.column_name", "_c.n_differ", "n_only_a", "n_only_b", "rows_a", "rows_b",
        F.lit(schema_equal).alias("schema_equal"))


def score_threshold_curve(pairs: DataFrame) -> DataFrame:
    """Per threshold 0..100: reviewed pairs with lite at or above it, and how many are correct or wrong.

    ``pairs`` holds one row per reviewed pair with ``lite``, ``correct`` and
    ``wrong``. Pairs are counted per score (at most 101 groups) before the
    thresholds are expanded, so the expansion never touches pair rows.
    """
    per_score = pairs.groupBy("lite").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if("correct").alias("c"), F.count_if("wrong").alias("w"))
    expanded = per_score.select(F.explode(F.sequence(F.lit(0), F.col("lite"))).alias("threshold"), "n", "c", "w")
    sums = expanded.groupBy("threshold").agg(F.sum("n").alias("n_pairs"), F.sum("c").alias("n_correct"),
                                             F.sum("w").alias("n_wrong"))
    spark = pairs.sparkSession
    grid = spark.range(0, 101).select(F.col("id").cast("int").alias("threshold"))
    out = grid.join(sums, "threshold", "left")
    return out.select("threshold", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("n_pairs", "n_correct", "n_wrong")])
