"""Physical-plan checks: the feature job stays on the JVM and never gathers all rows in one partition."""

from gridlens import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_single_partition(spark, sf0001):
    plan = _plan(catalog.build_feature_matrix(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_readings_scan_prunes_columns(spark, sf0001):
    plan = _plan(catalog.daily_meter_stats(spark, sf0001))
    assert "quality" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_single_meter_lookup_pushes_filter(spark, sf0001):
    plan = _plan(catalog.single_meter_series(spark, sf0001))
    assert "PushedFilters: [IsNotNull(meter_id), EqualTo(meter_id," in plan


def test_broadcast_only_within_the_row_limit(spark):
    from gridlens.functions.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 10, limit=100), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, 1000, limit=100), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, None), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
