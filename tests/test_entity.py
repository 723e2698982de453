"""Strength extraction, ambiguity rules and tie roll-up on small rows made for the test."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from medweave.functions import rules as R
from medweave.operators import entity as N


def _strengths(spark, text, forms):
    df = spark.createDataFrame([(text,)], "t string")
    return N.with_strengths(df, "t", forms).select("extracted.*").first().asDict()


def test_denominator_after_in(spark):
    s = _strengths(spark, "Furosemide 240 mg in 50ml sodium chloride", ["Tablet"])
    assert (s["SVN"], s["SVU"], s["SVD"], s["SDU"]) == ("240", "mg", "50", "ml")


def test_in_with_a_form_stays_one_piece(spark):
    s = _strengths(spark, "Furosemide 240 mg in 50ml cream", ["Cream"])
    assert (s["SVN"], s["SVU"], s["SVN_2"], s["SVU_2"], s["SVD"]) == ("240", "mg", "50", "ml", None)


def test_slashes_give_numerators(spark):
    s = _strengths(spark, "dexamethasone/framycetin/gramicidin 12.5%-1%-0.005%", [])
    assert (s["SVN"], s["SVN_2"], s["SVN_3"]) == ("12.5", "1", "0.005")
    assert s["SVU"] == s["SVU_2"] == s["SVU_3"] == "%"


def test_strengths_agree(spark):
    slots = ", ".join(f"{s} string" for s in R.STRENGTH_SLOTS)
    schema = f"e struct<{slots}>, c struct<{slots}>"
    e = {s: None for s in R.STRENGTH_SLOTS} | {"SVN": "5", "SVU": "mg"}
    c_ok = {s: None for s in R.STRENGTH_SLOTS} | {"SVN": "5", "SVU": "mg", "SVD": "1"}
    c_bad = {s: None for s in R.STRENGTH_SLOTS} | {"SVN": "5.0", "SVU": "mg"}
    df = spark.createDataFrame([(e, c_ok), (e, c_bad)], schema)
    assert [r[0] for r in df.select(N.strengths_agree(F.col("e"), F.col("c"))).collect()] == [True, False]


def _candidates(spark, rows):
    schema = T.StructType([T.StructField("description", T.StringType()), T.StructField("match_level", T.StringType()),
                           T.StructField("match_id", T.StringType()), T.StructField("match_term", T.StringType()),
                           T.StructField("moieties", T.ArrayType(T.StringType())),
                           T.StructField("n_moieties", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def test_diluent_and_bracket_rules(spark):
    rows = [
        ("paracetamol 500mg in sodium chloride", "VPID", "1", "paracetamol", ["Paracetamol"], 1),
        ("paracetamol 500mg in sodium chloride", "VPID", "2", "sodium chloride", ["Sodium chloride"], 1),
        ("calcium carbonate 500mg", "VPID", "3", "calcium carbonate", ["Calcium Carbonate"], 1),
        ("calcium carbonate 500mg", "VPID", "4", "calcium", ["Calcium"], 1),
        ("adcal (calcium) 500mg", "APID", "5", "adcal", ["Adcal"], 1),
        ("adcal (calcium) 500mg", "VPID", "6", "calcium", ["Calcium"], 1),
        ("adcal and calcium", "APID", "7", "adcal", ["Adcal"], 1),
        ("adcal and calcium", "VPID", "8", "calcium", ["Calcium"], 1),
        ("a and b", "VPID", "9", "a b", ["A", "B"], 2),
    ]
    kept, rejected = N.resolve_ambiguity(_candidates(spark, rows), "description")
    got = {(r["description"], r["match_id"]) for r in kept.collect()}
    assert got == {("paracetamol 500mg in sodium chloride", "1"), ("calcium carbonate 500mg", "3"),
                   ("adcal (calcium) 500mg", "5"), ("a and b", "9")}
    assert [r["description"] for r in rejected.collect()] == ["adcal and calcium"]


def _parsed(spark, rows):
    slots = ", ".join(f"{s}: string" for s in R.STRENGTH_SLOTS)
    schema = ("concept_id string, id_level string, term string, moieties array<string>, site string, doseform string, "
              f"strengths struct<{slots}>")
    empty = {s: None for s in R.STRENGTH_SLOTS}
    return spark.createDataFrame([(*row, None, None, empty) for row in rows], schema)


def test_products_with_equal_ingredients_are_compared_once(spark, monkeypatch):
    vmps = _parsed(spark, [(str(i), "VPID", f"ibuprofen {i}mg", ["Ibuprofen"]) for i in range(200)]
                   + [("900", "VPID", "ibuprofen and codeine", ["Ibuprofen", "Codeine"]), ("901", "VPID", "codeine", ["Codeine"])])
    amps = _parsed(spark, [("7", "APID", "brand", ["Ibuprofen"]), ("8", "APID", "brand", ["Ibuprofen"])])
    texts = spark.createDataFrame([("ibuprofen tablets",), ("codeine with ibuprofen",), ("water",)], "description string")
    indexed, bounded = [], N.bounded_broadcast

    def counted(df, *limit):
        indexed.append(df.count())
        return bounded(df, *limit)

    monkeypatch.setattr(N, "bounded_broadcast", counted)
    found = N.ingredient_candidates(texts, "description", amps, vmps)
    got = sorted((r["description"], r["match_level"], r["match_id"]) for r in found.collect())
    assert got == sorted([("codeine with ibuprofen", "VPID", "900"), ("ibuprofen tablets", "APID", "7"),
                          *(("ibuprofen tablets", "VPID", str(i)) for i in range(200))])
    assert indexed[0] == 3  # sets of ingredients, not products


def test_candidates_are_settled_without_sorting_them(spark):
    rows = [("ibuprofen", "VPID", str(i), "ibuprofen", ["Ibuprofen"], 1) for i in range(50)]
    kept, _ = N.resolve_ambiguity(_candidates(spark, rows), "description")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 50 and "Window" not in plan and "SortMergeJoin" not in plan


def _concepts(spark):
    rows = [("a1", "APID", "v1", "t1"), ("a2", "APID", "v1", "t1"), ("a3", "APID", "v1", "t1"),
            ("a4", "APID", "v2", "t1"), ("v1", "VPID", "v1", "t1"), ("v2", "VPID", "v2", "t1"),
            ("v3", "VPID", "v3", None), ("v4", "VPID", "v4", "t2")]
    return spark.createDataFrame(rows, "concept_id string, id_level string, vmp_id string, vtm_id string")


def test_tie_rollup(spark):
    tied = spark.createDataFrame([
        ("x", "a1", "APID"), ("x", "a2", "APID"), ("x", "a3", "APID"),
        ("y", "v1", "VPID"), ("y", "v2", "VPID"),
        ("z", "a1", "APID"),
        ("w", "v3", "VPID"), ("w", "v4", "VPID"),
        ("u", "a1", "APID"), ("u", "a4", "APID"),
    ], "k string, match_id string, id_level string")
    out = {r["k"]: (r["match_id"], r["id_level"], r["reason"])
           for r in N.tie_rollup(tied, "k", _concepts(spark)).collect()}
    assert out["x"] == ("v1", "VPID", None)
    assert out["y"] == ("t1", "VTMID", None)
    assert out["z"] == ("a1", "APID", None)
    assert out["u"] == ("t1", "VTMID", None)
    assert out["w"] == ("t2", "VTMID", None)
