"""The refine's physical plan: one JSON parse, no shuffle, no Python, pruned scan."""

from tradelake import refine


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_refine_plan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trade_envelopes.parquet")
    plan = _plan(refine(raw))
    assert plan.count("from_json(") == 2  # the payload, and the time text only where needed
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<key:binary,value:binary>" in plan


def test_native_refine_parses_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trade_envelopes.parquet")
    plan = _plan(refine(raw, time_mode="native"))
    # The other parse is conditional: only payloads with a doubtful value take it.
    assert plan.count("from_json(") - plan.count("THEN from_json(") == 1
    assert plan.count("THEN from_json(") == 1
