"""Preparing the three-level vocabulary: substances (VTM), products (VMP), supplier products (AMP).

The vocabulary is a set of fixed reference tables; its size does not grow
with the order data. The prepared tables here are small enough to be joined
by broadcast, and every broadcast goes through :func:`bounded_broadcast`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions import rules as R
from medweave.functions import text as X

LEVEL_RANK = {"VTMID": 0, "VPID": 1, "APID": 2}
BROADCAST_ROW_LIMIT = 2_000_000
STOP_WORD_LIMIT = 100_000


def valid(df: DataFrame) -> DataFrame:
    """A concept is valid only when INVALID is null (0 and 1 both mean invalid)."""
    return df.where(F.col("INVALID").isNull())


def num(name: str) -> Column:
    return F.expr(f"try_cast(`{name}` AS DECIMAL(38,0))")


def within_rows(df: DataFrame, limit: int) -> bool:
    """Whether a table has at most ``limit`` rows just now; counting stops beyond that."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``; otherwise join by shuffle."""
    return F.broadcast(df) if within_rows(df, limit) else df


def current_concepts(vtm: DataFrame, vmp: DataFrame, amp: DataFrame) -> DataFrame:
    """Valid concepts at all levels: matching name, display name and ancestor ids."""
    vtms = valid(vtm).select(F.col("VTMID").alias("concept_id"), F.lit("VTMID").alias("id_level"),
                             F.lower("NM").alias("display_name"),
                             F.lit(None).cast("string").alias("vmp_id"),
                             F.col("VTMID").alias("vtm_id")).distinct()
    vmps = valid(vmp).select(F.col("VPID").alias("concept_id"), F.lit("VPID").alias("id_level"),
                             F.lower("NM").alias("display_name"), F.col("VPID").alias("vmp_id"),
                             F.col("VTMID").alias("vtm_id"))
    parents = vmp.select(F.col("VPID").alias("_vpid"), F.col("VTMID").alias("vtm_id"))
    amps = (valid(amp).join(parents, F.col("VPID") == F.col("_vpid"), "left")
            .select(F.col("APID").alias("concept_id"), F.lit("APID").alias("id_level"),
                    F.lower("NM").alias("display_name"), F.col("VPID").alias("vmp_id"), "vtm_id"))
    allc = vtms.unionByName(vmps).unionByName(amps)
    return allc.select("concept_id", "id_level", X.normalise_synonyms(F.col("display_name")).alias("name"),
                       "display_name", "vmp_id", "vtm_id")


def with_order(concepts: DataFrame) -> DataFrame:
    """Adds the tie-break order used everywhere: level (VTM, VMP, AMP), then id as an integer."""
    rank = (F.when(F.col("id_level") == "VTMID", 0).when(F.col("id_level") == "VPID", 1).otherwise(2))
    return concepts.withColumn("level_rank", rank).withColumn("id_num", num("concept_id"))


def historic_concepts(vtm: DataFrame, vmp: DataFrame, amp: DataFrame) -> DataFrame:
    """Previous names and retired ids of valid concepts, less names now known to mislead."""
    amps = valid(amp).where(F.col("NM_PREV").isNotNull()).select(
        F.lit("APID").alias("id_level"), F.col("APID").alias("concept_id"),
        F.lower("NM_PREV").alias("prev_name"), F.lit(None).cast("string").alias("prev_id"))
    vmps = valid(vmp).where(F.col("NMPREV").isNotNull() | F.col("VPIDPREV").isNotNull()).select(
        F.lit("VPID").alias("id_level"), F.col("VPID").alias("concept_id"),
        F.lower("NMPREV").alias("prev_name"), F.col("VPIDPREV").alias("prev_id"))
    vtms = valid(vtm).where(F.col("VTMIDPREV").isNotNull()).select(
        F.lit("VTMID").alias("id_level"), F.col("VTMID").alias("concept_id"),
        F.lit(None).cast("string").alias("prev_name"), F.col("VTMIDPREV").alias("prev_id"))
    out = amps.unionByName(vmps).unionByName(vtms)
    retired = F.lower(F.col("prev_name")).isin(R.RETIRED_NAMES)
    return out.where(~F.coalesce(retired, F.lit(False))).distinct()


def dedupe_concept_names(amp: DataFrame) -> DataFrame:
    """One AMP per lower-cased name: lowest APID as an integer, then lowest VPID."""
    order = F.struct(num("APID").alias("a"), num("VPID").alias("v"), F.col("APID"), F.col("VPID"))
    return (valid(amp).groupBy(F.lower("NM").alias("name"))
            .agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("n_amps"))
            .select("name", F.col("_best.APID").alias("APID"), F.col("_best.VPID").alias("VPID"), "n_amps"))


def _parsed(parsed: DataFrame, concepts: DataFrame, id_col: str, level: str) -> DataFrame:
    ok = valid(concepts).select(F.col(id_col).alias("_id"))
    usable = (parsed.join(ok, F.col(id_col) == F.col("_id"), "left_semi")
              .where(F.col("MOIETY").isNotNull() & ~F.lower("MOIETY").isin(R.FLAVOURS)))
    return usable.select(
        F.col(id_col).alias("concept_id"), F.lit(level).alias("id_level"), F.col("TERM").alias("term"),
        F.array_compact(F.array(*[F.col(m) for m in R.MOIETY_SLOTS])).alias("moieties"),
        F.col("SITE").alias("site"), F.col("DOSEFORM").alias("doseform"),
        F.struct(*[F.col(s).cast("string").alias(s) for s in R.STRENGTH_SLOTS]).alias("strengths"))


def parsed_concepts(amp: DataFrame, vmp: DataFrame, amp_parsed: DataFrame, vmp_parsed: DataFrame) -> DataFrame:
    """Usable parsed attributes of valid AMPs and VMPs."""
    return (_parsed(amp_parsed, amp, "APID", "APID")
            .unionByName(_parsed(vmp_parsed, vmp, "VPID", "VPID")))


def vocabulary_duplicates(vtm: DataFrame, vmp: DataFrame) -> DataFrame:
    """Repeated substance rows and products repeating a (substance, name) pair."""
    vtms = (valid(vtm).groupBy(F.col("VTMID").alias("vtm_id"), F.lower("NM").alias("name"))
            .agg(F.count(F.lit(1)).alias("copies")).withColumn("id_level", F.lit("VTMID")))
    vmps = (valid(vmp).groupBy(F.col("VTMID").alias("vtm_id"), F.lower("NM").alias("name"))
            .agg(F.count(F.lit(1)).alias("copies")).withColumn("id_level", F.lit("VPID")))
    return (vtms.unionByName(vmps).where(F.col("copies") > 1)
            .select("id_level", "vtm_id", "name", "copies"))


def require_unique(vtm: DataFrame, vmp: DataFrame) -> None:
    """Stop with the first repeated rows if there are any."""
    repeated = vocabulary_duplicates(vtm, vmp).orderBy("id_level", "vtm_id", "name").limit(5).collect()
    if repeated:
        found = "; ".join(f"{row['id_level']} {row['vtm_id']} {row['name']!r} x {row['copies']}" for row in repeated)
        raise ValueError(f"the vocabulary repeats substance rows or (substance, name) pairs: {found}")


def _parent_problems(children: DataFrame, child_id: str, fk: str, parents: DataFrame, parent_id: str,
                     table: str, prefix: str) -> DataFrame:
    state = parents.groupBy(F.col(parent_id).alias("_pid")).agg(
        F.max(F.col("INVALID").isNull().cast("int")).alias("_any_valid"))
    # A supplier product always has a product; a product may have no substance.
    kids = valid(children) if prefix == "amp" else valid(children).where(F.col(fk).isNotNull())
    joined = kids.join(state, F.col(fk) == F.col("_pid"), "left")
    problem = (F.when(F.col("_pid").isNull(), f"{prefix}_parent_missing")
               .when(F.col("_any_valid") == 0, f"{prefix}_parent_invalid"))
    return (joined.select(F.lit(table).alias("source_table"), F.col(child_id).alias("id"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def _parsed_problems(parsed: DataFrame, pid: str, concepts: DataFrame, cid: str, table: str) -> DataFrame:
    state = concepts.groupBy(F.col(cid).alias("_cid")).agg(
        F.max(F.col("INVALID").isNull().cast("int")).alias("_any_valid"))
    joined = parsed.join(state, F.col(pid) == F.col("_cid"), "left")
    problem = (F.when(F.col("_cid").isNull(), "parsed_concept_missing")
               .when(F.col("_any_valid") == 0, "parsed_concept_invalid"))
    return (joined.select(F.lit(table).alias("source_table"), F.col(pid).alias("id"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def vocabulary_integrity(vtm: DataFrame, vmp: DataFrame, amp: DataFrame, amp_parsed: DataFrame,
                         vmp_parsed: DataFrame) -> DataFrame:
    """Children whose parent is missing or invalid, and parsed rows without a valid concept."""
    parts = [
        _parent_problems(amp, "APID", "VPID", vmp, "VPID", "amp", "amp"),
        _parent_problems(vmp, "VPID", "VTMID", vtm, "VTMID", "vmp", "vmp"),
        _parsed_problems(amp_parsed, "APID", amp, "APID", "amp_parsed"),
        _parsed_problems(vmp_parsed, "VPID", vmp, "VPID", "vmp_parsed"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def all_concept_ids(vtm: DataFrame, vmp: DataFrame, amp: DataFrame) -> DataFrame:
    """Every current and previous id, valid or not, with its stored name and level."""
    parts = [
        amp.select(F.col("APID").alias("id"), F.col("NM").alias("name"), F.lit("AMP").alias("level")),
        vmp.select(F.col("VPID").alias("id"), F.col("NM").alias("name"), F.lit("VMP").alias("level")),
        vmp.where(F.col("VPIDPREV").isNotNull()).select(F.col("VPIDPREV").alias("id"), F.col("NM").alias("name"),
                                                        F.lit("VMP").alias("level")),
        vtm.select(F.col("VTMID").alias("id"), F.col("NM").alias("name"), F.lit("VTM").alias("level")),
        vtm.where(F.col("VTMIDPREV").isNotNull()).select(F.col("VTMIDPREV").alias("id"), F.col("NM").alias("name"),
                                                         F.lit("VTM").alias("level")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def stop_lexicon(forms: DataFrame, units: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """Words that are not ingredients, with their '-' and '/' pieces and plural forms."""
    spark = forms.sparkSession
    extras = spark.createDataFrame([(w,) for w in R.EXTRA_STOP_WORDS + R.FLAVOURS], "DESC string")
    base = forms.select("DESC").unionByName(units.select("DESC")).unionByName(extras)
    if routes is not None:
        base = base.unionByName(routes.select("DESC"))
    entries = base.select(F.trim(F.lower("DESC")).alias("w")).where(F.col("w").isNotNull())
    pieces = (entries.where(F.col("w").rlike("[-/]"))
              .select(F.explode(F.split("w", "[-/]")).alias("w")).where(F.col("w") != ""))
    words = entries.unionByName(pieces)
    suffixed = words.select(F.explode(F.array(F.col("w"), F.concat("w", F.lit("s")),
                                              F.concat("w", F.lit("es")))).alias("word"))
    return suffixed.distinct()


def stop_words(forms: DataFrame, units: DataFrame) -> list[str]:
    """The stop lexicon as a list, for folding into expressions as a constant array.

    The lexicon comes from fixed word lists (forms and units), so its size is
    bounded; the bound is checked before anything is brought to the driver.
    """
    lex = stop_lexicon(forms, units)
    words = [r["word"] for r in lex.limit(STOP_WORD_LIMIT + 1).collect()]
    if len(words) > STOP_WORD_LIMIT:
        raise ValueError("stop lexicon exceeds its bound; check the form and unit tables")
    return sorted(words)


def stop_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def ingredient_lexicon(amp: DataFrame, vmp: DataFrame, parsed: DataFrame, words: list[str]) -> DataFrame:
    """An ingredient phrase per valid AMP and VMP: parsed moieties, else the stripped name."""
    from_parsed = parsed.select(
        "concept_id", "id_level",
        X.remove_strengths(F.lower(F.array_join("moieties", " "))).alias("_phrase"))
    names = (valid(amp).select(F.col("APID").alias("concept_id"), F.lit("APID").alias("id_level"),
                               F.lower("NM").alias("_name"))
             .unionByName(valid(vmp).select(F.col("VPID").alias("concept_id"), F.lit("VPID").alias("id_level"),
                                            F.lower("NM").alias("_name"))))
    unparsed = (names.join(parsed.select("concept_id", "id_level"), ["concept_id", "id_level"], "left_anti")
                .select("concept_id", "id_level",
                        X.strip_to_ingredient(F.col("_name"), stop_array(words)).alias("_phrase")))
    phrases = from_parsed.unionByName(unparsed)
    cleaned = F.regexp_replace(F.trim(F.col("_phrase")), r"[()]", "")
    return (phrases.select("concept_id", "id_level", cleaned.alias("phrase"))
            .where(F.col("phrase") != ""))


def ingredient_to_root(lexicon: DataFrame, amp: DataFrame, vmp: DataFrame) -> DataFrame:
    """Per phrase, the substance it names when the vocabulary links it to exactly one."""
    kept = dedupe_concept_names(amp).select(F.col("name").alias("_name"), F.col("VPID").alias("_kept_vpid"))
    amp_names = valid(amp).select(F.col("APID").alias("_apid"), F.lower("NM").alias("_name"))
    amp_vpid = amp_names.join(kept, "_name").select("_apid", "_kept_vpid")
    vmp_root = vmp.select(F.col("VPID").alias("_vpid"), F.col("VTMID").alias("_vtm"))
    amps = (lexicon.where(F.col("id_level") == "APID")
            .join(amp_vpid, F.col("concept_id") == F.col("_apid"), "left")
            .join(vmp_root, F.col("_kept_vpid") == F.col("_vpid"), "left")
            .select("phrase", "_vtm"))
    vmps = (lexicon.where(F.col("id_level") == "VPID")
            .join(vmp_root, F.col("concept_id") == F.col("_vpid"), "left")
            .select("phrase", "_vtm"))
    roots = amps.unionByName(vmps).groupBy("phrase").agg(
        F.count_distinct("_vtm").alias("n_vtm"), F.min("_vtm").alias("_any"))
    return roots.select("phrase", F.when(F.col("n_vtm") == 1, F.col("_any")).alias("vtm_id"), "n_vtm")
