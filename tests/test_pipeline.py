"""The whole linking run, and the jobs whose results DuckDB can state, on the generated tables."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from medweave.plans import jobs, run_jobs
from medweave.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_its_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    fn = getattr(jobs, name, None) or getattr(run_jobs, name)
    extra, missing = diff(fn(spark, folder), duck(folder), ORACLE_SQL[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.fixture(scope="module")
def linked(spark, data_dir):
    return run_jobs.link_all(spark, f"{data_dir}/sf0.01").cache()


def test_every_key_has_exactly_one_outcome(spark, data_dir, linked):
    keys = jobs.compose_description(spark, f"{data_dir}/sf0.01").select("original_description", "form_in_text")
    assert linked.count() == keys.count()
    counts = linked.groupBy("original_description", "form_in_text").count()
    assert counts.where("count != 1").count() == 0


def test_outcome_is_a_match_or_a_reason(linked):
    bad = linked.where((F.col("match_id").isNull() & F.col("reason").isNull())
                       | (F.col("match_id").isNotNull() & F.col("reason").isNotNull()))
    assert bad.count() == 0


def test_main_stage_labels_occur(linked):
    levels = {r[0] for r in linked.select("match_level").distinct().collect()}
    reasons = {r[0] for r in linked.select("reason").distinct().collect()}
    assert {"exact_by_name", "entity", "fuzzy_linked", "fuzzy_non_linked", "fuzzy_moiety_vtm"} <= levels
    assert {"user_curated_list", "fuzzy_diluent_low_score", "fuzzy_moiety_low_score"} <= reasons
