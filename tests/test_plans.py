"""Plan shapes of every query: no Cartesian product, nothing funnelled into one partition,
and Python evaluation only where a bounded group is solved in one task."""

import pytest

from rollcall.plans import (assessments, attendance, dimensions, letters, national, reports, roster,
                            writing)

from tests.helpers import data_dir

MODULES = [reports, dimensions, attendance, assessments, letters, national, writing, roster]
QUERIES = sorted({(m.__name__.rsplit(".", 1)[1], n) for m in MODULES for n in dir(m)
                  if not n.startswith("_") and callable(getattr(m, n))
                  and getattr(getattr(m, n), "__module__", "") == m.__name__
                  and not n.endswith("_job")})
# Queries whose plan fits the per-payload logistic curves in Python, one bounded group per call.
PYTHON_GROUPS = {"fit_domain_curves", "expected_scores", "question_summary"}
# The retained-tag match is a substring test against a handful of configured words.
NESTED_LOOP = {"retained_tags", "student_tag_lists", "tag_vocabulary", "roster_changes",
               "import_batches"}


@pytest.mark.parametrize("module,name", QUERIES)
def test_plan_shape(spark, module, name):
    fn = getattr(dict((m.__name__.rsplit(".", 1)[1], m) for m in MODULES)[module], name)
    df = fn(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_GROUPS:
        assert "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan
    if name not in NESTED_LOOP:
        assert "BroadcastNestedLoopJoin" not in plan
