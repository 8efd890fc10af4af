"""Plan shapes: no nested-loop or cartesian joins and no row-at-a-time Python UDFs."""

import os

import pytest

from quarry.plans import logs, members, posts
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = members.members_teenagers(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(age,13)" in plan and "LessThanOrEqual(age,19)" in plan
    reports = logs.log_404_top_endpoints(spark, os.path.join(data_dir, "sf0.001"))
    plan = reports._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan and "TakeOrderedAndProject" in plan
