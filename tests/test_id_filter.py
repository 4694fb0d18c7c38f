"""Filters over ids against plain sets."""

from pyspark.sql import functions as F

from newsflow.operators.id_filter import id_filter, with_may_hold
from newsflow.operators.listing import anti_join_seen_ids


def test_a_filter_misses_no_id_and_holds_few_others(spark):
    ids = spark.range(20_000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"))
    held = id_filter(ids.filter("cast(substring(id, 2) as int) < 10000").unionByName(ids.limit(50)), bitmaps=4)
    found = with_may_hold(ids, held, bitmaps=4).select(F.expr("cast(substring(id, 2) as int) < 10000").alias("inside"), "may_hold")
    n = {(r.inside, r.may_hold): r["count"] for r in found.groupBy("inside", "may_hold").count().collect()}
    assert n.get((True, False), 0) == 0 and n[True, True] == 10_000
    # 131,072 bits of which 40,000 are asked for: about 1 in 200 others is held by chance.
    assert n.get((False, True), 0) < 200


def test_an_empty_filter_holds_nothing(spark):
    ids = spark.createDataFrame([("a",), (None,)], "id string")
    assert with_may_hold(ids, id_filter(ids.limit(0))).filter("may_hold").isEmpty()


def test_new_events_are_those_with_unseen_ids(spark):
    # Made-up post ids that differ in case and spaces.
    events = spark.createDataFrame([("a", 1), ("A", 2), ("b", 3), (" b", 4), ("", 5), (None, 6), ("é", 7)], "id string, n int")
    seen = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("é",), ("z",)], "id string")
    found = anti_join_seen_ids(events, seen)
    assert found.columns == ["id", "n"]
    assert sorted(r.n for r in found.collect()) == [2, 4, 5, 6]
    assert sorted(r.n for r in anti_join_seen_ids(events, seen.limit(0)).collect()) == list(range(1, 8))
    assert anti_join_seen_ids(events.limit(0), seen).isEmpty()
