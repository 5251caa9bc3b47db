"""Physical-plan properties the jobs rely on for scale."""

import os
import re

import pytest

from clickflow.plans import clicks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_click_count_plan(spark, root):
    plan = _plan(clicks.ops.click_counts(clicks._events(spark, root, ("user_id", "action"))))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF", plan)
    # One shuffle removes record copies, one finishes the partial count.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "partial_count" in plan
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("key" not in s and "topic" not in s for s in scans)


def test_json_parsed_once_per_record(spark, root):
    df = clicks._events(spark, root, ("user_id", "timestamp", "page_url", "action"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # One typed parse per record; single-field Variant parses only run inside
    # conditional branches for values whose JSON type must be re-checked.
    rechecks = len(re.findall(r"from_json\(StructField\(\w+,VariantType", plan))
    assert plan.count("from_json") - rechecks == 1


def test_sessions_plan_has_no_python(spark, root):
    plan = _plan(clicks.user_sessions(spark, root))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_do_not_move_parsing_before_the_spread(spark, root):
    plan = _plan(clicks.daily_active_users(spark, root))
    assert "RoundRobinPartitioning" in plan
    below_spread = plan.split("RoundRobinPartitioning", 1)[1]
    assert "from_json" not in below_spread
    rechecks = len(re.findall(r"from_json\(StructField\(\w+,VariantType", plan))
    assert plan.count("from_json") - rechecks == 1
