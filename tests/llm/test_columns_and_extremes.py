"""Columns of any name, tables without usable rows, and very long tokens."""

import time

import numpy as np
from pyspark.sql import functions as F

from newsflow.llm import decontamination, near_duplicates, neighbours, repeated_passages, toxicity

from .test_corpus_operators import made_up_texts

NAMES = ["repeats", "_copy", "_key", "overlap", "key", "others", "first_id", "copy", "_id", "a.b", "Component"]


def test_columns_of_any_name_come_back(spark):
    texts = made_up_texts(12, 11)
    rows = [(i, *[f"{name}{i}" for name in NAMES], t, i) for i, t in enumerate([*texts, texts[0], None, ""])]
    docs = spark.createDataFrame(rows, f"doc_id long, {', '.join(f'`{n}` string' for n in NAMES)}, text string, n int")
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    stages = [
        (lambda d: toxicity.without_toxic(d, labels, 2.0), len(rows)),
        (near_duplicates.without_near_duplicates, len(rows) - 1),
        (repeated_passages.without_repeats, len(rows)),
        (lambda d: decontamination.decontaminate(d, benchmark), len(rows) - 1),
        (lambda d: decontamination.decontaminate(d, benchmark, remove="passages"), len(rows)),
    ]
    for stage, n in stages:
        done = stage(docs)
        assert done.columns == docs.columns
        found = done.collect()
        assert len(found) == n
        for r in found:
            assert [r[c] for c in NAMES] == [f"{name}{r.doc_id}" for name in NAMES] and r.n == r.doc_id


def test_no_usable_vectors_give_no_neighbours(spark):
    table = spark.createDataFrame([(0, None), (100, [0.0, 0.0])], "vec_id long, embedding array<double>")
    for vectors in (table, table.filter(F.lit(False))):
        found = neighbours.search(vectors, vectors, 10)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0


def test_long_tokens_take_time_in_proportion_to_their_length():
    restorer = toxicity.Restorer(np.ones((toxicity.SIZE,) * 3))
    r, seconds = np.random.default_rng(0), []
    for n in (40_000, 320_000):
        # A made-up token like those of encoded files.
        token = "".join(r.choice(list("abcdefghij0123456789"), n))
        start = time.process_time()
        assert len(restorer.words(token)[-1]) > n / 3
        seconds.append(time.process_time() - start)
    assert seconds[1] < 16 * seconds[0]
    start = time.process_time()
    restorer.words("".join(r.choice(list("abcdefghij"), 300_000)).replace("aaa", "ab"))
    assert time.process_time() - start < 8 * seconds[1]
