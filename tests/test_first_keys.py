"""The first row keys of a put log against sorting all of them."""

import random

from newsflow.operators.store import first_keys


def test_first_keys_are_in_byte_order_and_count_repeats_once(spark):
    r = random.Random(0)
    keys = [bytes(r.choices([0, 9, 80, 112, 200, 255], k=r.randint(0, 4))) for _ in range(3000)] + [b"P9", b"p1", b"p10", b"p2"] * 50
    puts = spark.createDataFrame([(k,) for k in keys], "row_key binary").repartition(7)
    for n in (1, 20, 100_000):
        assert [bytes(x.row_key) for x in first_keys(puts, n).collect()] == sorted(set(keys))[:n]
    assert first_keys(puts.limit(0), 5).isEmpty()
