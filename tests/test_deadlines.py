"""Odds meet their race's deadline where they are read."""

from __future__ import annotations

import pytest

from wakeline.plans import shifts


@pytest.mark.parametrize("job", [shifts.odds_level_shifts])
def test_odds_are_not_shuffled_to_find_deadlines(spark, odd, job):
    """Even where Spark takes the races for too many to send around by itself."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
