"""Physical plans: join strategies, probe placement and no Python in the hot path."""

from pyspark.sql import functions as F

from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.operators import records as R
from tests.helpers import line_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sides(spark):
    users = R.load_users(line_rows(spark, ["a 1 CA", "b 2 NY"]))
    logs = R.load_user_logs(line_rows(spark, ["a x -", "b y -", "c z -"]))
    return users, logs


def test_join_operators(spark):
    users, logs = sides(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "ShuffledHashJoin" in plan_of(J.repartition_join(users, logs, sample_fraction=None))
        assert "SortMergeJoin" in plan_of(J.sort_merge_join(users, logs, sample_fraction=None))
        replicated = plan_of(J.replicated_join(users, logs))
        assert "BroadcastHashJoin" in replicated and "SortMergeJoin" not in replicated
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_probe_runs_before_the_shuffle(spark):
    users, logs = sides(spark)
    bloom = B.bloom_build(users.where(F.col("state") == "CA"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(J.bloom_join(users, logs, bloom, shape=(1000, 5), sample_fraction=None))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = plan.index("Exchange hashpartitioning(name")
    assert "getbit" in plan[exchange:]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    from quarry.plans import tables as T
    plan = executed(T.filter_equals(spark, sf_small))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = executed(T.word_count(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan


def test_word_count_aggregates_before_the_shuffle(spark, sf_small):
    from quarry.plans import tables as T
    plan = T.word_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_replicated_join_never_shuffles_the_logs(spark, sf_small):
    from quarry.plans import tables as T
    plan = executed(T.replicated_join(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_per_split_sample_limits_rows_before_the_shuffle(spark, sf_small):
    from quarry.plans import tables as T
    plan = executed(T.reservoir_per_split(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_small_filters_enter_the_probe_as_a_literal(spark, sf_small):
    from quarry.plans import tables as T
    plan = executed(T.bloom_join(spark, sf_small))
    assert "getbit" in plan and "Subquery" not in plan


def test_salted_sort_merge_join_streams_logs_and_buffers_users(spark):
    users, logs = sides(spark)
    hot = spark.createDataFrame([("a", 4)], "name string, _buckets int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(J.sort_merge_join(users, logs, hot=hot))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join_line = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_salt" in join_line and "Inner" in join_line
    streamed = plan[plan.index("SortMergeJoin"):]
    assert streamed.index("event") < streamed.index("age")
