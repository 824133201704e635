"""Publishing to a topic, and the connector options for external systems."""
from pyspark.sql import functions as F


def test_kafka_layout_keeps_a_key_on_one_task_in_order(spark):
    from tradelake.sinks.publish import _records, kafka_records

    df = spark.createDataFrame([("V", 2.0), ("V", 1.0), ("A", 3.0), ("V", 0.5)],
                               "symbol string, timestamp double")
    laid = kafka_records(_records(df, "symbol", None, "timestamp"), ordered=True)
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and "Sort [key" in plan
    per_task = laid.select("key", F.spark_partition_id().alias("task"),
                           F.get_json_object(F.col("value").cast("string"), "$.timestamp")
                           .cast("double").alias("t")).collect()
    v_rows = [r for r in per_task if r.key == bytearray(b"V")]
    assert len({r.task for r in v_rows}) == 1
    assert [r.t for r in v_rows] == sorted(r.t for r in v_rows)


def test_records_without_a_key_are_spread_over_tasks(spark):
    from tradelake.sinks.publish import _records, kafka_records

    df = spark.range(2000).select(F.lit(None).cast("string").alias("symbol"), F.col("id").alias("t"))
    laid = kafka_records(_records(df, "symbol", None, "t"), ordered=True)
    assert laid.count() == 2000
    assert laid._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    # Adaptive execution joins small partitions, so look at how rows are dealt.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 4 and max(sizes) < 700


def test_synthesis_with_a_missing_list_gives_null(spark, sf001):
    from tradelake.operators.synth import synthesize_trades

    ticks = spark.read.parquet(f"{sf001}/tick_feed.parquet")
    domains = spark.read.parquet(f"{sf001}/domain_values.parquet").filter(F.col("list_name") != "broker")
    out = synthesize_trades(ticks, domains, seed=1)
    assert out.filter(F.col("broker").isNotNull()).count() == 0
    assert out.filter(F.col("symbol").isNull()).count() == 0
