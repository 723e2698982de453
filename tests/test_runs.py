"""Incremental runs: run ids, guarded appends, replays and the request queue."""

import pytest
from pyspark.sql import functions as F

from medweave.plans import pipeline as P
from medweave.plans.run_jobs import annotate_orders


def test_every_order_line_with_text_gets_an_outcome(spark, data_dir, monkeypatch):
    def reject(keys, vocab, reviews=None, run_id="1", **_):
        known = {"reason": F.lit("r"), "run_id": F.lit(run_id)}
        fields = [F.col(f.name) if f.name in P.KEY else known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in P.UNMAPPABLE_SCHEMA.fields]
        return spark.createDataFrame([], P.LOOKUP_SCHEMA), keys.select(*fields)

    monkeypatch.setattr(P, "link", reject)
    lines = annotate_orders(spark, f"{data_dir}/sf0.001").where("medication_name_value is not null")
    counts = lines.agg(F.count("*"), F.count_if(F.col("match_id").isNull() & F.col("reason").isNull())).first()
    assert counts[0] > 0 and counts[1] == 0
