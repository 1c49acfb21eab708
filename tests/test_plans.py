"""Physical plan shape of the core queries."""

import re

from hourtally.plans import reports as RP
from hourtally.plans import transactions as T


def _plan(df):
    df.sparkSession.catalog.clearCache()
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_flagship_one_hash_shuffle_pruned_scan(spark, sf001):
    plan = _plan(T.sum_by_user_hour_system(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scanned.split(",")) == ["offset", "partition", "topic", "value"]
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(RP.top_users_by_day(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
