from pyspark.sql import functions as F

from sparkmine.operators.joins import join_in_blocks


def test_a_heavy_key_meets_in_several_tasks(spark):
    left = spark.range(600).selectExpr("if(id < 500, 'hot', concat('k', id % 7)) as key", "id as a")
    right = spark.range(300).selectExpr("if(id < 250, 'hot', concat('k', id % 9)) as key", "id as b")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = join_in_blocks(left, right, ["key"], block_rows=60).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    plain = left.join(right, "key").collect()
    assert sorted((r.key, r.a, r.b) for r in got) == sorted(tuple(r) for r in plain)
    tasks = [r.task for r in got if r.key == "hot"]
    assert len(set(tasks)) > 2 and max(map(tasks.count, set(tasks))) < 0.6 * len(tasks)


def test_light_keys_and_empty_sides(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "key string, x int")
    other = rows.withColumnRenamed("x", "y")
    assert join_in_blocks(rows, other, ["key"]).count() == 4
    assert join_in_blocks(rows, other.limit(0), ["key"], block_rows=1).count() == 0
