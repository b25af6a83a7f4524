"""The join family on small inputs with repeated names and unmatched rows."""

from pyspark.sql import functions as F

from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.operators import records as R
from tests.helpers import line_rows

# Made-up user and activity lines (names, states and addresses) for the test.
USER_LINES = ["ada\t31\tCA", "bo  +07 NY extra", "ada\t45\tTX", "cy\t28\tCA"]
LOG_LINES = ["ada\tlogin\t10.0.0.1", "ada\tlogout\t10.0.0.1", "bo view 10.0.0.2",
             "Ada\tlogin\t10.0.0.3", "zed\tlogin\t10.0.0.4"]


def sides(spark):
    users = R.load_users(line_rows(spark, USER_LINES, "in/users/u-0"))
    logs = R.load_user_logs(line_rows(spark, LOG_LINES, "in/activity/a-0"))
    return users, logs


def test_shuffle_and_sort_merge_joins_agree(spark):
    users, logs = sides(spark)
    a = sorted(map(tuple, J.repartition_join(users, logs, raw=True).collect()))
    b = sorted(map(tuple, J.sort_merge_join(users, logs, raw=True).collect()))
    assert a == b and len(a) == 5
    assert ("bo", 2, 3, "bo  +07 NY extra", "bo view 10.0.0.2") in a


def test_salting_keeps_every_pair_of_a_hot_name(spark):
    users = R.load_users(line_rows(spark, ["hot 1 CA", "hot 2 NY", "cold 3 CA"]))
    logs = R.load_user_logs(line_rows(spark, [f"hot e{i} -" for i in range(300)] + ["cold e -"]))
    hot = spark.createDataFrame([("hot", 5)], "name string, _buckets int")
    pairs = J._pairs(users, logs, "merge", None, hot=hot)
    assert pairs.count() == 601
    assert pairs.groupBy("user_line_id", "log_line_id").count().where("count > 1").count() == 0


def test_last_per_key_and_replicated_join(spark):
    users, logs = sides(spark)
    last = {r.name: (r.age, r.state) for r in J.last_per_key(users).collect()}
    assert last == {"ada": (45, "TX"), "bo": (7, "NY"), "cy": (28, "CA")}
    rows = J.replicated_join(users, logs).collect()
    assert len(rows) == 3
    assert {r.line for r in rows if r.name == "bo"} == {"bo\t7\tNY\tbo\tview\t10.0.0.2"}
    assert {(r.age, r.state) for r in rows if r.name == "ada"} == {(45, "TX")}


def test_replicated_join_falls_back_to_shuffle_when_users_are_large(spark):
    users, logs = sides(spark)
    small = sorted(map(tuple, J.replicated_join(users, logs).collect()))
    large = sorted(map(tuple, J.replicated_join(users, logs, max_broadcast_bytes=0).collect()))
    assert small == large


def test_bloom_join_keeps_other_users_of_a_ca_name(spark):
    users, logs = sides(spark)
    bloom = B.bloom_build(users.where(F.col("state") == "CA"))
    rows = J.bloom_join(users, logs, bloom, raw=True).collect()
    assert sum(1 for r in rows if r.name == "ada") == 4
    exact = J.bloom_join(users, logs, bloom, raw=True, recheck_state="CA").collect()
    assert sorted((r.user_line, r.log_line) for r in exact) == [
        ("ada\t31\tCA", "ada\tlogin\t10.0.0.1"), ("ada\t31\tCA", "ada\tlogout\t10.0.0.1")]


def test_fanout_and_tagged_union(spark):
    users, logs = sides(spark)
    fan = {r.name: (r.user_rows, r.log_rows, r.pairs) for r in J.join_fanout(users, logs).collect()}
    assert fan["ada"] == (2, 2, 4) and fan["zed"] == (0, 1, 0) and fan["Ada"] == (0, 1, 0)
    assert sum(p for _, _, p in fan.values()) == J.repartition_join(users, logs).count()
    tags = [r.dataset for r in J.tagged_union(users, logs).collect()]
    assert sorted(tags) == [0] * 4 + [1] * 5


def test_replicated_join_equals_shuffle_join_after_last_per_key(spark, odd_dir):
    from quarry.plans import tables as T
    users, logs = T.users_of(spark, odd_dir), T.logs_of(spark, odd_dir)
    kept = J.last_per_key(users).select("name", "line_id", "age", "state", "line")
    via_shuffle = J.repartition_join(kept, logs)
    via_broadcast = J.replicated_join(users, logs).select(*J.TYPED_PAIR_COLUMNS)
    assert sorted(map(tuple, via_shuffle.collect())) == sorted(map(tuple, via_broadcast.collect()))


def test_exact_join_within_bloom_join_within_all_pairs(spark, odd_dir):
    from quarry.plans import tables as T
    users, logs = T.users_of(spark, odd_dir), T.logs_of(spark, odd_dir)
    bloom = B.bloom_build(users.where(F.col("state") == "CA"), num_bits=256)
    ids = ["user_line_id", "log_line_id"]
    exact = {tuple(r) for r in J.ca_user_activity(users, logs).select(*ids).collect()}
    probed = {tuple(r) for r in J.bloom_join(users, logs, bloom).select(*ids).collect()}
    every = {tuple(r) for r in J.repartition_join(users, logs).select(*ids).collect()}
    assert exact <= probed <= every and len(probed) > len(exact)


def test_a_name_hot_on_both_sides_is_split_on_both(spark):
    from pyspark.sql import functions as F

    from quarry.operators.skew import salted_join

    big = spark.range(6000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(
        F.concat(F.lit("n"), F.col("id") % 50)).alias("name"), F.col("id").alias("log"))
    small = spark.range(450).select(F.when(F.col("id") < 400, "hot").otherwise(
        F.concat(F.lit("n"), F.col("id") - 400)).alias("name"), F.col("id").alias("user"))
    hot = spark.createDataFrame([("hot", 4)], "name string, _buckets int")
    joined = salted_join(big, small, "name", F.col("log"), 8, hot=hot, cell_rows=100)
    got = joined.withColumn("task", F.spark_partition_id())
    assert got.count() == 4000 * 400 + 2000
    assert got.select("log", "user").distinct().count() == 4000 * 400 + 2000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(big, small, "name", F.col("log"), 8, hot=hot, cell_rows=100)
        tasks = joined.where("name = 'hot'").groupBy(F.spark_partition_id().alias("task")).agg(
            F.count_distinct("user").alias("users"), F.count("*").alias("pairs")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Sixteen cells of about 1,000 x 100 rows over eight tasks.
    assert len(tasks) >= 5 and max(t["pairs"] for t in tasks) < 0.45 * 4000 * 400
