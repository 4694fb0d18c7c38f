"""Fingerprints against a plain winnowing of made-up texts."""

import random

import pytest

from newsflow.llm import fingerprints as fp


def plain_marks(text):
    """Positions and hashes chosen window by window, from hashes of each run on its own."""
    n = min(fp.GRAM, len(text))
    if not n:
        return []
    runs = [text[i:i + n] for i in range(len(text) - n + 1)]
    hashes = [int(fp.winnow(r)[1][0]) for r in runs]
    size = min(fp.WINDOW, len(hashes))
    chosen = {min(range(i, i + size), key=lambda j: (hashes[j], -j)) for i in range(len(hashes) - size + 1)}
    return [(i, hashes[i]) for i in sorted(chosen)]


TEXTS = ["", "a", "short", "a" * 100, "ab" * 60, "é漢🙂" * 20, "12345678", "123456789",
         *["".join(random.Random(i).choices("abc d", k=40 * i)) for i in range(1, 8)]]


@pytest.mark.parametrize("slice_chars", [fp.SLICE_CHARS, 50])
def test_marks_equal_a_plain_winnowing(monkeypatch, slice_chars):
    monkeypatch.setattr(fp, "SLICE_CHARS", slice_chars)
    for text in TEXTS:
        positions, hashes = fp.winnow(text)
        assert list(zip(positions.tolist(), hashes.tolist())) == plain_marks(text)


def test_a_shared_passage_always_shares_a_mark(spark):
    r, rows = random.Random(1), []
    for i in range(300):
        passage, *around = ["".join(r.choices("abcdefgh ", k=k)) for k in (fp.GRAM + fp.WINDOW - 1, r.randint(0, 90), 40, r.randint(0, 90), 40)]
        rows.append((i, len(around[0]), around[0] + passage + around[1], around[2] + passage + around[3]))
    rows = spark.createDataFrame(rows, "id long, at int, a string, b string").select("at", fp.fingerprint("a").alias("a"), fp.fingerprint("b").alias("b"))
    for row in rows.select("at", fp.agreeing("a", "b").alias("found"), fp.likeness("a", "b").alias("likeness")).collect():
        assert any(row.at <= p < row.at + fp.WINDOW for p in row.found) and 0 < row.likeness < 1


def test_likeness_of_equal_empty_and_missing_texts(spark):
    rows = [("same text here", "same text here", 1.0), (None, "", 1.0), ("", "something", 0.0), (None, None, 1.0)]
    table = spark.createDataFrame(rows, "a string, b string, likeness double")
    found = table.withColumns({"x": fp.fingerprint("a"), "y": fp.fingerprint("b")}).select("likeness", fp.likeness("x", "y").alias("found"))
    assert all(r.likeness == r.found for r in found.collect())
    assert found.filter("false").count() == 0


def test_text_form_holds_hashes_and_gaps(spark):
    text = "A sentence long enough for more than two marks, with some words at its end."
    found = spark.createDataFrame([(text,), ("",)], "text string").select(fp.fingerprint("text").alias("m")).select(fp.as_text("m")).collect()
    at, marks = 0, []
    for mark in found[0][0].split():
        digits, gap = mark.split("+")
        at += int(gap)
        marks.append((at, int(digits, 16)))
    assert marks == plain_marks(text) and len(marks) > 2 and found[1][0] == ""
