"""Lookup joins broadcast only a lookup proven small, and give the same rows either way."""

from __future__ import annotations

from restwave.operators.joins import has_at_most, join_lookup


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_size_check_counts_up_to_the_limit(spark):
    df = spark.range(10)
    assert has_at_most(df, 10)
    assert not has_at_most(df, 9)


def test_small_lookup_is_broadcast_and_large_is_not(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        lookup = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
        small_join = join_lookup(big, lookup, "k", "left_anti", max_rows=500)
        large_join = join_lookup(big, lookup, "k", "left_anti", max_rows=50)
        assert "BroadcastHashJoin" in _plan(small_join, capsys)
        assert "BroadcastHashJoin" not in _plan(large_join, capsys)
        assert sorted(r.k for r in small_join.collect()) == sorted(r.k for r in large_join.collect())
        assert small_join.count() == 1000 - len(range(0, 1000, 7))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
