import hashlib
import random

import numpy as np
import pyarrow as pa

from newsflow.llm.repeated_passages import LENGTH, by_anchor, repeat_report, without_repeats

DOCS = "doc_id long, text string"


def expected(docs):
    """Every string of LENGTH bytes looked up among all that start earlier."""
    seen, out = set(), []
    order = sorted({(i is not None, i or 0, t or "") for i, t in docs})
    for known, doc_id, text in order:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            passage = data[at:at + LENGTH]
            if passage in seen:
                gone[at:at + LENGTH] = b"\x01" * LENGTH
            seen.add(passage)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len([1 for run in bytes(gone).split(b"\x00") if run])
        out.append((doc_id if known else None, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_corpus(seed):
    """Random text with copies, near copies, shared passages in differing surroundings and repeated lines."""
    r = random.Random(seed)

    def words(n):
        return " ".join("".join(r.choices("abcdeé", k=r.randint(1, 9))) for _ in range(n))

    shared = [words(n) for n in (18, 25, 40, 80, 200)]
    docs = []
    for i in range(150):
        kind = r.random()
        if kind < 0.2 and docs:
            text = r.choice(docs)[1]
        elif kind < 0.4 and docs:
            old = r.choice(docs)[1]
            at = r.randrange(len(old) + 1)
            text = old[:at] + "X" * r.randint(0, 3) + old[at + r.randint(0, 5):]
        else:
            text = words(r.randint(0, 60)) + r.choice(shared) + words(r.randint(0, 60)) + r.choice(shared)[r.randrange(60):]
        docs.append((i * 3, text))
    docs += [(1000, "-" * 700), (1001, "ab" * 300 + "-" * 150), (1002, ""), (1003, None), (1004, "é" * 99), (1005, "é" * 99)]
    return docs


def test_equals_looking_up_every_passage(spark):
    for seed in range(3):
        docs = made_up_corpus(seed)
        random.Random(seed).shuffle(docs)
        found = [tuple(r) for r in repeat_report(spark.createDataFrame(docs, DOCS).repartition(5)).collect()]
        assert sorted(found) == sorted(expected(docs))


def test_rows_without_id_and_repeated_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=400))
    docs = [(None, text), (5, text), (5, text), (7, "x" + text)]
    found = {(r.doc_id, r.n_removed) for r in repeat_report(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {(None, 0), (5, 400), (7, 400)}


def test_texts_keep_their_rows_and_columns(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=150))
    docs = spark.createDataFrame(
        [(1, "é" + text, "a", 1), (2, text + "é!", None, 2), (3, None, "c", 3), (3, None, "c", 3)],
        "doc_id long, text string, copy string, repeats int")
    out = without_repeats(docs)
    assert out.columns == docs.columns[:3] + ["repeats"]
    assert sorted((r.doc_id, r.text or "", r.copy or "") for r in out.collect()) == [
        (1, "é" + text, "a"), (2, "é!", ""), (3, "", "c"), (3, "", "c")]


def test_empty_table(spark):
    assert repeat_report(spark.createDataFrame([], DOCS)).count() == 0


def test_a_task_passes_on_what_it_found_after_a_few_megabytes_of_text():
    r, read = np.random.default_rng(1), []

    def batches():
        for i in range(40):
            read.append(i)
            text = r.integers(97, 123, 256 << 10, dtype=np.uint8).tobytes().decode()  # made up for the test
            yield pa.record_batch({"doc_id": pa.array([i]), "text": pa.array([text]), "copy": pa.array([i])})

    next(by_anchor(batches()))
    assert len(read) < 30
