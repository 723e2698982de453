"""Order volume by substance on small invented rows."""

import datetime as dt

from medweave.operators import usage

ORDERS = ("dataset_id string, submission_id string, medication_name_value string, form_in_text string, "
          "META struct<EVENT_ID:string,EVENT_DATETIME:timestamp>")


def test_usage_counts_resent_events_once_and_keeps_every_line(spark):
    vtm = spark.createDataFrame([("1", "Zeta")], "VTMID string, NM string")
    vmp = spark.createDataFrame([("10", "1"), ("11", "2")], "VPID string, VTMID string")
    amp = spark.createDataFrame([("100", "10")], "APID string, VPID string")
    reviews = spark.createDataFrame(
        [("Zeta 5mg", None, "100", "1"), ("zeta 5mg", None, "10", "2.0"),
         ("two roots", None, "10", "1"), ("two roots", None, "11", "1"),
         ("overturned", None, "10", "1"), ("overturned", None, "10", " 3 ")],
        "original_description string, form_in_text string, match_id string, score string")
    event = ("e1", dt.datetime(2024, 1, 31, 12))
    orders = spark.createDataFrame(
        [("h", "202402", "ZETA 5mg", None, event), ("h", "202402", "ZETA 5mg", None, event),
         ("h", "202402", "zeta 5mg", None, (None, None)), ("h", "202402", "zeta 5mg", None, (None, None)),
         ("h", "202402", "two roots", None, None), ("h", "202402", "overturned", None, None),
         ("h", "202402", None, None, None)], ORDERS)
    found = usage.substance_usage(orders, usage.confirmed_substances(reviews, vtm, vmp, amp))
    assert {tuple(r) for r in found.collect()} == {
        ("h", "202401", "1", 1, 1), ("h", "202402", "1", 2, 1), ("h", "202402", None, 3, 2)}
