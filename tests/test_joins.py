"""The skew-safe left join keeps every row and computes its left side once."""

from tradewind.operators.joins import left_join_many


def test_left_side_is_computed_once(spark):
    places = spark.range(1).selectExpr("id as place", "'x' as name")
    left = spark.range(6).selectExpr("id as k", "id % 2 as place").join(places, "place", "left")
    joined = left_join_many(left, spark.range(8).selectExpr("id div 2 as k", "id as line"), "k")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("LeftOuter") == 1
    assert sorted((r.k, r.line) for r in joined.collect() if r.line is not None) == [(i // 2, i) for i in range(8)]
    assert sorted((r.k, r.name) for r in joined.collect() if r.line is None) == [(4, "x"), (5, None)]


def test_null_keys_match_nothing_and_stay(spark):
    left = spark.createDataFrame([(None, 1), (None, 1), (7, 2)], "k int, v int")
    right = spark.createDataFrame([(None, 5), (7, 6), (7, 6)], "k int, w int")
    rows = [tuple(r) for r in left_join_many(left, right, "k").select("k", "v", "w").collect()]
    assert sorted(rows, key=str) == [(7, 2, 6), (7, 2, 6), (None, 1, None), (None, 1, None)]
