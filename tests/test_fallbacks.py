"""Fallback chains: later resolvers see only open keys; every attempt is a row."""

import pytest
from pyspark.sql import functions as F
from freshet.operators.fallbacks import resolve_with_fallbacks


def test_later_resolvers_see_only_open_keys(spark, tmp_path):
    rows = spark.createDataFrame([(k,) for k in ["a", "b", "c", "d"]], "k string")
    seen = {}

    def first(p):
        seen["first"] = sorted(r.k for r in p.collect())
        return p.select("k", F.when(F.col("k") == "a", F.lit("1")).alias("value"), F.lit("miss").alias("error"))

    def second(p):
        seen["second"] = sorted(r.k for r in p.collect())
        return p.where(F.col("k") != "d").select("k", F.when(F.col("k") == "b", F.lit("2")).alias("value"),
                                                 F.lit("boom").alias("error"))

    def third(p):
        seen["third"] = True
        return p.select("k", F.lit("3").alias("value"), F.lit(None).cast("string").alias("error"))

    out = resolve_with_fallbacks(rows, [("one", first), ("two", second), ("three", third)], "k",
                                 str(tmp_path / "stage"), max_rounds=2)
    got = sorted((r.k, r.round or 0, r.status, r.value, r.error) for r in out.collect())
    assert seen["first"] == ["a", "b", "c", "d"] and seen["second"] == ["b", "c", "d"] and "third" not in seen
    assert got == sorted([("a", 1, "resolved", "1", None), ("b", 1, "failed", None, "miss"),
                          ("c", 1, "failed", None, "miss"), ("d", 1, "failed", None, "miss"),
                          ("b", 2, "resolved", "2", None), ("c", 2, "failed", None, "boom"),
                          ("d", 2, "failed", None, "no result"), ("c", 0, "unresolved", None,
                                                                   "no resolver found a value"),
                          ("d", 0, "unresolved", None, "no resolver found a value")])


def test_a_resolver_that_raises_fails_its_round_only(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("b",)], "k string")

    def refuses(pending):
        raise ValueError("service is down")

    def breaks_in_a_task(pending):
        return pending.select("k", F.raise_error(F.lit("bad page")).cast("string").alias("value"),
                              F.lit(None).cast("string").alias("error"))

    def repeats(pending):
        return pending.select("k", F.when(F.col("k") == "a", F.col("previous_error")).alias("value"),
                              F.lit("miss").alias("error"))

    chain = [("refuses", refuses), ("breaks", breaks_in_a_task), ("repeats", repeats)]
    got = {(r.k, r.round): r for r in resolve_with_fallbacks(rows, chain, "k", str(tmp_path / "stage")).collect()}
    assert {k for k in got} == {("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3), ("b", 3), ("b", None)}
    assert got["a", 1].error == got["b", 1].error == "ValueError: service is down"
    assert "bad page" in got["b", 2].error and got["b", 2].status == "failed"
    assert got["a", 3].status == "resolved" and "bad page" in got["a", 3].value
    assert got["b", None].status == "unresolved"
