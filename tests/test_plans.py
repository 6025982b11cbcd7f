"""Plan shape: column pruning reaches the scan, and the catalog stays on the JVM."""

import re

from vitrine.plans import models, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_department_profile_reads_only_needed_columns(spark, small):
    plan = plan_text(reports.department_profile(spark, small))
    schemas = [s.rstrip(">").rstrip(".") for s in re.findall(r"ReadSchema: struct<([^\n]*)", plan)]
    assert schemas, plan
    read = {f.split(":")[0] for f in schemas[0].split(",")}
    assert "object_id" in read and "is_public_domain" in read
    assert not read & {"title", "medium", "dimensions", "credit_line", "tags"}


def test_catalog_has_no_python_evaluation(spark, small):
    frames = models.gold_frames(spark, small)
    plan = plan_text(frames["openaccess_catalog"])
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_reduces_before_the_shuffle(spark, small):
    plan = plan_text(models.met_artists(spark, small))
    assert "WindowGroupLimit" in plan
