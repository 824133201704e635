"""Exact numbering within groups, checked against a brute-force window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelake.operators.sequence import number_within


def test_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, as a hot ticker's partition does.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 7919 % 20011).alias("t"),
    )
    out = number_within(df, "g", ["t"], partitions=16).cache()
    assert out.count() == 20000
    brute = df.withColumn("offset", F.row_number().over(Window.partitionBy("g").orderBy("t")) - 1)
    assert out.select("g", "t", "offset").exceptAll(brute).count() == 0


def test_ties_get_distinct_numbers_and_start_is_added(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 5), (2, 1), (None, 3)], "g int, t int")
    out = number_within(df, "g", ["t"], start=F.lit(10), partitions=3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r.offset)
    assert sorted(by_group[1]) == [10, 11, 12]
    assert by_group[2] == [10] and by_group[None] == [10]


def test_copies_of_one_row_spread_over_tasks(spark):
    # A third of the rows are exact copies of one row.
    copies = spark.range(3000).select(F.lit(1).alias("g"), F.lit(5).alias("t"))
    others = spark.range(6000).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    df = copies.unionByName(others)
    out = number_within(df, "g", ["t"], partitions=12)
    per_group = out.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"),
                                     F.max("offset").alias("hi"))
    assert per_group.filter("n != d or hi != n - 1").count() == 0
    tasks = out.filter("g = 1 and t = 5").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
