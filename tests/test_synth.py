"""Stand-in trades: ranges, value lists and repeatability."""

from pyspark.sql import functions as F

from tradelake.operators.synth import synthesize_trades


def _inputs(spark, sf001):
    return (spark.read.parquet(f"{sf001}/tick_feed.parquet"),
            spark.read.parquet(f"{sf001}/domain_values.parquet"))


def test_ranges_and_lists(spark, sf001):
    ticks, domains = _inputs(spark, sf001)
    out = synthesize_trades(ticks, domains, seed=7).cache()
    assert out.count() == ticks.count()
    assert out.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in out.columns]) == 1).count() == 0
    stats = out.agg(F.min("id"), F.max("id"), F.min("quantity"), F.max("quantity"),
                    F.min("price"), F.max("price")).first()
    assert 1 <= stats[0] and stats[1] <= 9_999_999
    assert 1 <= stats[2] and stats[3] <= 1000
    assert 40 <= stats[4] and stats[5] < 300
    for name in ("symbol", "broker", "currency", "exchange"):
        allowed = {r.value for r in domains.filter(F.col("list_name") == name).collect()}
        seen = {r[0] for r in out.select(name).distinct().collect()}
        assert seen <= allowed and len(seen) == len(allowed)
    assert out.join(ticks, "seq").filter(F.col("timestamp") != F.col("tick_time")).count() == 0


def test_independent_of_partitioning_and_seeded(spark, sf001):
    ticks, domains = _inputs(spark, sf001)
    a = synthesize_trades(ticks.repartition(1), domains, seed=7)
    b = synthesize_trades(ticks.repartition(13).orderBy(F.rand()), domains, seed=7)
    c = synthesize_trades(ticks, domains, seed=8)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.join(c, "seq").filter(a.id == c.id).count() < 5


def test_draws_are_even_and_independent(spark, data_root):
    ticks = spark.read.parquet(f"{data_root}/sf0.1/tick_feed.parquet")
    domains = spark.read.parquet(f"{data_root}/sf0.1/domain_values.parquet")
    out = synthesize_trades(ticks, domains, seed=2024).cache()
    n = out.count()
    for name in ("symbol", "broker", "currency", "exchange"):
        counts = [r[1] for r in out.groupBy(name).count().collect()]
        expected = n / len(counts)
        assert all(0.7 * expected < c < 1.3 * expected for c in counts), name
    stats = out.agg(F.avg("price"), F.avg("quantity"), F.corr("price", "quantity"),
                    F.corr(F.col("seq").cast("double"), "price"), F.corr("id", "quantity")).first()
    assert abs(stats[0] - 170) < 5 and abs(stats[1] - 500.5) < 15
    assert all(abs(r) < 0.05 for r in stats[2:])
