"""Rules of the linking run on small made-up vocabularies."""

import pytest

from medweave.operators import entity as N
from medweave.operators import fuzzy as Z
from medweave.operators import vocabulary as V
from medweave.plans import jobs
from medweave.plans import pipeline as P

CONCEPTS = "concept_id string, id_level string, name string, display_name string, vmp_id string, vtm_id string"


def concept(concept_id: str, level: str, name: str, vmp: str | None = None, vtm: str | None = None) -> tuple:
    return concept_id, level, name, name, vmp, vtm


@pytest.fixture(scope="module")
def concepts(spark):
    return spark.createDataFrame([
        concept("1", "VTMID", "tamumafen", vtm="1"),
        concept("10", "VPID", "tamumafen 5mg tablets", "10", "1"),
        concept("11", "VPID", "tamumafen sugar free oral solution", "11", "1"),
        concept("100", "APID", "tamumafen 50mg tablets", "10", "1"),
        concept("101", "APID", "tamumafen 50mg tablets", "10", "1"),
        concept("102", "APID", "glucose 5% in tamumafen", "12", "2"),
    ], CONCEPTS)


def vocabulary(spark, concepts) -> P.Vocabulary:
    return P.Vocabulary(concepts, *[None] * 4, dose_forms=[], stop_words=[], amp=None, vmp=None)


def test_number_check_uses_the_winner_not_its_ancestor(spark, concepts):
    # Both supplier products tie and become their product, whose name has another strength.
    tied = spark.createDataFrame([(t, i, "APID", "tamumafen 50mg tablets") for t in ("tamumafen 50mg tablet", "tamumafen 5mg tablet")
                                  for i in ("100", "101")], "description string, match_id string, match_level string, match_term string")
    found = {r["description"]: (r["match_id"], r["id_level"]) for r in P.linked_stage(tied, vocabulary(spark, concepts)).collect()}
    assert found == {"tamumafen 50mg tablet": ("10", "VPID"), "tamumafen 5mg tablet": ("1", "VTMID")}


def test_ties_without_a_common_ancestor_are_rejected(spark, concepts):
    tied = spark.createDataFrame([("a", "100", "APID"), ("a", "102", "APID"), ("b", "10", "VPID"), ("b", "11", "VPID")],
                                 "t string, match_id string, id_level string")
    found = {r["t"]: (r["match_id"], r["id_level"], r["n_candidates"]) for r in N.tie_rollup(tied, "t", concepts).collect()}
    assert found == {"a": (None, None, 2), "b": ("1", "VTMID", 2)}


def test_routed_descriptions_only_match_names_with_the_same_phrase(spark, concepts):
    texts = spark.createDataFrame([("tamumafen sugar free oral solution",), ("tamumafen gluten free powder",), ("tamumafen 5mg tablets",)], "t string")
    found = {r["t"]: (r["match_id"], r["score"], r["reason"]) for r in
             Z.routed_match(texts, "t", concepts, ["free"], 95, "level", "low").collect()}
    assert found["tamumafen sugar free oral solution"] == ("11", 100, None)
    assert found["tamumafen gluten free powder"][0] is None and found["tamumafen gluten free powder"][2] == "low"
    assert "tamumafen 5mg tablets" not in found


def test_best_scores_keep_all_ties(spark):
    rows = spark.createDataFrame([("k", "abc", "abc"), ("k", "abc", "ABC"), ("k", "abc", "xyz"), ("other", "q", "z")], "k string, t string, n string")
    assert sorted(r["n"] for r in Z.top_scoring(rows, "k", "t", "n").where("k = 'k'").collect()) == ["ABC", "abc"]


def test_strict_runs_stop_on_a_repeating_vocabulary(spark, data_dir):
    vtm = spark.createDataFrame([("1", "A", None), ("1", "a", None), ("2", "B", 1), ("2", "B", 1)], "VTMID string, NM string, INVALID long")
    vmp = spark.createDataFrame([("10", "1", "x", None), ("11", None, "y", None)], "VPID string, VTMID string, NM string, INVALID long")
    with pytest.raises(ValueError, match="VTMID 1 'a' x 2"):
        V.require_unique(vtm, vmp)
    V.require_unique(vtm.where("VTMID = '2'"), vmp)
    spark.conf.set(P.STRICT_SETTING, "true")
    try:
        with pytest.raises(ValueError, match="repeats"):
            P.read_vocabulary(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.unset(P.STRICT_SETTING)


def test_distinct_descriptions_ignore_case_and_nulls(spark):
    orders = spark.createDataFrame([("Aspirin",), ("ASPIRIN",), (None,), ("",), ("aspirin ",)], "medication_name_value string")
    assert sorted(r[0] for r in jobs.distinct_texts(orders).collect()) == ["", "aspirin", "aspirin "]


def test_top_scoring_keeps_all_ties_of_a_text(spark):
    names = ["oxazepam 10mg", "OXAZEPAM 10mg", "oxazepam 25mg capsules", "zinc"]
    rows = spark.createDataFrame([(t, n) for t in ("oxazepam 10 mg", "zinc oxide") for n in names] + [("zinc", None)], "t string, n string")
    got = {(r.t, r.n) for r in Z.top_scoring(rows, "t", "t", "n").collect()}
    assert got == {("oxazepam 10 mg", names[0]), ("oxazepam 10 mg", names[1]), ("zinc oxide", "zinc")}
