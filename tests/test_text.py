"""Rewrite rules, keys and number checks on small rows made for the test."""

from pyspark.sql import functions as F

from medweave.functions import text as X


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_forms(spark):
    out = _apply(spark, X.normalise_forms, ["tablet (chewable)", "morphine 10 mg in 1ml injection",
                                            "nicotine 7mg in 24hr patches"])
    assert out == ["chewable tablets", "morphine 10 mg / 1ml injection", "nicotine 7mg in 24hr patches"]


def test_spellings_are_anchored(spark):
    out = _apply(spark, X.normalise_spellings, ["adcal d3", "betnovate calcium", "levothyroxine sodium",
                                                "thyroxine sodium 25mcg", "frusemide 40mg"])
    assert out == ["adcal-d3", "betnovate calcium", "levothyroxine sodium", "levothyroxine sodium 25mcg",
                   "furosemide 40mg"]


def test_dose_separators_and_units(spark):
    assert _apply(spark, X.normalise_dose_separators, ["neomycin 2%-0.1%-0.5% ear spray"]) == [
        "neomycin 2%/0.1%/0.5% ear spray"]
    assert _apply(spark, X.normalise_units, ["medicine 1,000 ml medicine", "fentanyl 25mcg/hr"]) == [
        "medicine 1litre medicine", "fentanyl 25microgram/hour"]


def test_synonyms(spark):
    out = _apply(spark, X.normalise_synonyms, ["paracetamol sf suspension", "a & b", "diclofenac e/c"])
    assert out == ["paracetamol sugar free suspension", "a and b", "diclofenac gastro resistant"]


def test_blocklist(spark):
    out = _apply(spark, X.blocked, ["Vitamin svrthv78 oil", "vitamin svrthv78 blah-oil", None, "",
                                    "freetext medication", "vitamin b12"])
    assert out == [False, True, False, False, True, True]


def test_token_signature(spark):
    out = _apply(spark, X.token_signature, ["serf 5.24% ?!", "b a  a", None])
    assert out == ["%,5.24,?!,serf", "a,b", None]


def test_numbers_agree(spark):
    df = spark.createDataFrame([("namea .9", "nameb 0.9"), ("namea 45 45", "nameb 45"), ("namea 0.5", "nameb")],
                               "a string, b string")
    assert [r[0] for r in df.select(X.numbers_agree(F.col("a"), F.col("b"))).collect()] == [True, True, False]


def test_strip_to_ingredient(spark):
    stop = F.array(F.lit("infusion"), F.lit("mouthwash"))
    df = spark.createDataFrame([("sodium bicarbonate 1.26% infusion",), ("mouthwash",), ("a (b) a c",)], "t string")
    out = [r[0] for r in df.select(X.strip_to_ingredient(F.col("t"), stop)).collect()]
    assert out == ["sodium bicarbonate", "", "a  c"]


def test_compose(spark):
    df = spark.createDataFrame([("x tablet", "tablet"), ("x", None), ("x", " "), ("x", "cream"), ("x", "")],
                               "t string, f string")
    out = [r[0] for r in df.select(X.compose_with_form(F.col("t"), F.col("f"))).collect()]
    assert out == ["x tablet", "x", "x", "x cream", "x"]
