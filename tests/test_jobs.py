"""Jobs that match patterns do so once for each distinct text, not for each order line."""

from medweave.plans import jobs


def _orders(spark, folder):
    lines = [("Vitamin tablets", "tablets"), ("10mg", None), ("Aspirin 75mg tablets", "tablets")] * 3
    spark.createDataFrame(lines, "medication_name_value string, form_in_text string").write.parquet(f"{folder}/med_orders.parquet")


def _plan_of(rows) -> str:
    return rows._jdf.queryExecution().toString()


def test_blocked_descriptions_are_found_once_for_each_key(spark, tmp_path):
    _orders(spark, tmp_path)
    result = jobs.blocklist_split(spark, str(tmp_path), str(tmp_path / "out"))
    assert "med_orders" not in _plan_of(result.where("blocked"))
    assert {r.original_description: r.blocked for r in result.collect()} == {
        "vitamin tablets": True, "10mg": False, "aspirin 75mg tablets": False}


def test_texts_are_stripped_once_for_each_description(spark, tmp_path):
    _orders(spark, tmp_path)
    for name, word in (("form", "Tablets"), ("unit_of_measure", "mg")):
        spark.createDataFrame([("1", word)], "id string, DESC string").write.parquet(f"{tmp_path}/{name}.parquet")
    result = jobs.strip_to_ingredient(spark, str(tmp_path), str(tmp_path / "out"))
    assert "med_orders" not in _plan_of(result.where("NOT has_ingredient"))
    assert {r.original_description for r in result.collect()} == {"vitamin tablets", "10mg", "aspirin 75mg tablets"}
