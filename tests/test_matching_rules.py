"""Rules of single matching and comparison operators, on small rows."""

from medweave.operators import evaluate as EV
from medweave.operators import fuzzy as Z
from medweave.plans import pipeline as P

CONCEPTS = "concept_id string, id_level string, name string, display_name string, vmp_id string, vtm_id string"


def test_table_diff_counts_rows_of_repeated_keys_once(spark):
    a = spark.createDataFrame([("k", 1), ("k", 2), ("x", 1)], "key string, v int")
    b = spark.createDataFrame([("k", 1), ("k", 3), ("k", None)], "key string, v int")
    row = EV.table_diff(a, b, ["key"]).first()
    assert (row["rows_a"], row["rows_b"], row["n_only_a"], row["n_only_b"], row["n_differ"]) == (3, 3, 1, 0, 5)


def test_top_matches_without_a_number_return_all_above_the_cutoff(spark):
    concepts = spark.createDataFrame(
        [(str(i), "VPID", n, n, str(i), None) for i, n in enumerate(["alpha 5mg", "alpha 6mg", "alpha 7mg", "zzz"])], CONCEPTS)
    texts = spark.createDataFrame([("alpha 5mg",)], "t string")
    found = Z.top_k_matches(texts, "t", concepts, k=None, cutoff=80).orderBy("rank").collect()
    assert [(r["rank"], r["match_term"]) for r in found] == [(1, "alpha 5mg"), (2, "alpha 6mg"), (3, "alpha 7mg")]
    assert Z.top_k_matches(texts, "t", concepts, k=2, cutoff=80).count() == 2


def test_an_id_with_two_names_gives_one_outcome(spark):
    concepts = spark.createDataFrame([("1", "VTMID", "b", "b", None, "1"), ("1", "VTMID", "a", "a", None, "1")], CONCEPTS)
    vmp = spark.createDataFrame([], "VPID string, NM string")
    vocab = P.Vocabulary(concepts, None, None, None, None, [], [], None, vmp)
    rows = spark.createDataFrame(
        [("text", None, "1", "VTMID", "exact", None, None)],
        "original_description string, form_in_text string, match_id string, id_level string, match_level string, score int, reason string")
    lookup, _ = P.publish(rows, vocab, None, "1", "1", None)
    assert [r["match_term"] for r in lookup.collect()] == ["a"]
