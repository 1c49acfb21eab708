from hourtally.operators.joins import broadcast_if_small


def _plan(df):
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        df.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 100), "k"))
    assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(big.select("k"), 100), "k"))
