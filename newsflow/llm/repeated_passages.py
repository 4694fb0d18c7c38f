"""Remove byte passages that also stand earlier in a corpus.

A passage is any string of :data:`LENGTH` bytes, and passages are compared by their
64-bit hashes. A hash for every place would take eight bytes for each byte of text,
so passages are looked up at places that the text itself chooses: of the 56-byte
strings within a passage, the one with the least hash is its anchor. Copies of a passage have their anchors at
the same place, so no copy is missed.

1. Every task goes through its documents in order. The hashes found in each
   new part are sorted and looked up in the levels of a sorted index; levels of
   similar size merge (:class:`Levels`). What a task has seen before is settled there.
2. What each task saw first is merged over all tasks, by anchor. Places where all
   passages of an anchor stand earlier are repeats. Anchors that stand in
   differing surroundings are looked at passage by passage, in the same two steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.near_duplicates import ODD, mixed
from newsflow.llm.tables import text_slices, with_other_columns, written

#: Bytes of a passage, and of the strings among which its anchor is chosen.
LENGTH, ANCHOR = 100, 56

#: Bytes of text hashed at once, small enough for the processor's cache.
PART_BYTES = 256 << 10

#: Rows that a task gathers before it passes them on. Each takes about 40 bytes, and as many again while they are sorted.
BATCH = 200_000

#: A random number for each byte, and the base of the polynomial that makes a hash of them.
BYTES = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
BASE = 0xD6E8FEB86659FD93

#: ``first`` is where a passage starts in a document, and ``more`` the number of passages that start right after it. ``repeat``: they stand earlier, are to be looked at singly, or it isn't known.
FOUND = "anchor long, around long, doc_id {id}, copy long, first int, more int, repeat boolean"


def joined(left: np.ndarray, n: int, right: np.ndarray, m: int) -> np.ndarray:
    """Hashes of ``n + m`` bytes from each place, from those of ``n`` and of ``m`` bytes."""
    size = max(0, len(right) - n)
    return left[:size] * np.uint64(pow(BASE, m, 1 << 64)) + right[n:n + size]


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    power, size, out, done = BYTES[data], 1, None, 0
    while True:
        if length & size:
            out, done = (power, size) if out is None else (joined(out, done, power, size), done + size)
        if 2 * size > length:
            return out
        power, size = joined(power, size, power, size), 2 * size


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of the ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each starts and ends."""
    texts = pc.cast(texts, pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def anchored(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """``owner, anchor, around, first, last`` of each run of passages with one anchor; ``around`` is a shorter hash of all its bytes."""
    data, bounds = flat(texts)
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    anchors, passages = hashes(data, ANCHOR), hashes(data, LENGTH)
    # Equal hashes go to the leftmost place, in every copy.
    ranked = (mixed(anchors) & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(anchors), dtype=np.uint64)
    at = (least(ranked, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # No passage starts within the last bytes of a text.
    ends = np.zeros(len(data) + 1, np.int32)
    np.add.at(ends, np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1), 1)
    np.add.at(ends, bounds[1:], -1)
    at[np.cumsum(ends)[:len(at)] > 0] = -1
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    first, last = first[at[first] >= 0], last[at[first] >= 0]
    place = at[first]
    around = mixed(mixed(passages[first] + ODD * (place - first).astype(np.uint64)) + passages[last] + ODD * (last - first).astype(np.uint64))
    owner = np.searchsorted(bounds, first, "right") - 1
    return owner, anchors[place], around >> np.uint64(16), first - bounds[owner], last - bounds[owner]


class Levels:
    """A set of hashes as sorted arrays, each at least twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` were added before, or stand earlier in ``keys``; adds the others."""
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        seen = np.r_[False, ordered[1:] == ordered[:-1]][:len(keys)]
        for level in self.levels:
            near = np.minimum(np.searchsorted(level, ordered), len(level) - 1)
            seen |= level[near] == ordered
        new = ordered[~seen]
        while self.levels and len(self.levels[-1]) < 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        out = np.empty(len(keys), bool)
        out[order] = seen
        return out


def found_rows(ids: pa.Array, copies: pa.Array, owner, anchor, around, first, last, repeat: bool | None) -> pa.Table:
    """Rows of :data:`FOUND`. Those that are settled get an anchor of their own, so that they spread over all tasks."""
    if repeat is not None:
        anchor = mixed((copies.to_numpy()[owner].astype(np.uint64) + mixed(owner.astype(np.uint64))) * ODD + first.astype(np.uint64))
    at = pa.array(owner)
    return pa.table({
        "anchor": anchor.astype(np.uint64).view(np.int64), "around": around.astype(np.uint64).view(np.int64),
        "doc_id": ids.take(at), "copy": copies.take(at), "first": first.astype(np.int32), "more": (last - first).astype(np.int32),
        "repeat": pa.array([repeat], pa.bool_()).take(pa.array(np.zeros(len(owner), int))),
    })


def runs(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same places with consecutive ones of one document put together; they come in order."""
    if not len(owner):
        return owner, first, last
    cut = np.flatnonzero((owner[1:] != owner[:-1]) | (first[1:] > last[:-1] + 1))
    starts, ends = np.r_[0, cut + 1], np.r_[cut, len(owner) - 1]
    return owner[starts], first[starts], last[ends]


def new_rows(batch: pa.RecordBatch, before: tuple | None) -> tuple[pa.RecordBatch, tuple | None]:
    """``batch`` without rows that repeat the id and the text of the row before, and its last row's id and text."""
    ids, copies = batch.column("doc_id"), batch.column("copy").to_numpy()
    coded = ids.dictionary_encode().indices.fill_null(-1).to_numpy()
    new = np.r_[True, (copies[1:] != copies[:-1]) | (coded[1:] != coded[:-1])][:len(batch)]
    if len(batch):
        new[0] = (ids[0].as_py(), copies[0]) != before
        before = ids[len(batch) - 1].as_py(), copies[-1]
    return batch.filter(pa.array(new)), before


def first_seen(batches: Iterator[pa.RecordBatch], find: Callable) -> Iterator[pa.RecordBatch]:
    """What ``find`` gives for the documents of a task, without what the task has seen before.

    ``find`` takes texts and the row numbers they have in the batch. Of an
    anchor with many surroundings only two are passed on to be compared with
    other tasks; that is enough to tell all tasks to look at its passages
    singly, and no anchor, however common, adds more than two rows to each
    :data:`BATCH` that a task gathers.
    """
    levels, before, held, n = Levels(), None, [], 0

    def rest() -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(held)
        anchor = rows.column("anchor").to_numpy()
        order = np.argsort(anchor, kind="stable")
        ordered = anchor[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        many = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)])) >= 2
        singly = np.zeros(len(rows), bool)
        singly[order] = many
        yield from rows.filter(pa.array(~singly)).to_batches()
        if many.any():
            left = rows.filter(pa.array(singly)).combine_chunks()
            ids, copies = (pa.concat_arrays(left.column(c).chunks) for c in ("doc_id", "copy"))
            first = left.column("first").to_numpy()
            yield from found_rows(ids, copies, np.arange(len(left)), *(left.column(c).to_numpy() for c in ("anchor", "around", "first")), first + left.column("more").to_numpy(), False).to_batches()

    for batch in batches:
        batch, before = new_rows(batch, before)
        ids, copies = batch.column("doc_id"), batch.column("copy")
        start = 0
        for texts in text_slices(batch.column("text"), PART_BYTES):
            settled, (owner, anchor, around, first, last) = find(texts, batch, start)
            seen = levels.add(mixed(anchor + ODD * around))
            repeats = runs(owner[seen] + start, first[seen], last[seen])
            for at, a, b in (repeats, settled):
                if len(at):
                    yield from found_rows(ids, copies, at, a, a, a, b, True).to_batches()
            if not seen.all():
                held.append(found_rows(ids, copies, *(x[~seen] for x in (owner + start, anchor, around, first, last)), None))
                n += len(held[-1])
            start += len(texts)
        if n >= BATCH:
            yield from rest()
            held, n = [], 0
    if held:
        yield from rest()


def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    return first_seen(batches, lambda texts, batch, start: ((none, none, none), anchored(texts)))


def by_passage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single passages at the places that ``repeats`` leaves open, and as they are the repeats it knows."""

    def find(texts: pa.Array, batch: pa.RecordBatch, start: int) -> tuple[tuple, tuple]:
        found = batch.column("repeats").slice(start, len(texts))
        row = np.repeat(np.arange(len(found)), pc.list_value_length(found).fill_null(0).to_numpy())
        first, last, repeat = (found.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        order = np.lexsort([first, row])
        row, first, last, repeat = row[order], first[order].astype(np.int64), last[order].astype(np.int64), repeat[order].astype(bool)
        known = runs(row[repeat] + start, first[repeat], last[repeat])
        data, bounds = flat(texts)
        size = (last - first + 1)[~repeat]
        owner = np.repeat(row[~repeat], size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[~repeat], size)
        if not len(at):
            return known, (at, at.astype(np.uint64), at.astype(np.uint64), at, at)
        place = at + bounds[owner]
        passage = hashes(data, LENGTH)[place]
        return known, (owner, mixed(passage), mixed(passage ^ hashes(data, ANCHOR)[place]) >> np.uint64(32), at, at)

    return first_seen(batches, find)


def repeats(found: DataFrame) -> DataFrame:
    """``found`` of all tasks put together: what is known to be a repeat, and what has to be looked at singly."""
    same = Window.partitionBy("anchor", "around").orderBy("doc_id", "copy", "first")
    anchor = Window.partitionBy("anchor")
    return found.withColumn("place", F.rank().over(same)) \
        .withColumn("differ", F.min("around").over(anchor) != F.max("around").over(anchor)) \
        .withColumn("repeat", F.coalesce("repeat", F.when(F.col("place") > 1, True).when(F.col("differ"), False))) \
        .filter("repeat is not null").groupBy("doc_id", "copy") \
        .agg(F.collect_list(F.struct("first", (F.col("first") + F.col("more")).alias("last"), "repeat")).alias("found"))


def text_copy() -> Column:
    """Tells rows apart that share a ``doc_id`` but not a text."""
    return F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``repeats``: where passages start that also stand earlier, as ``first`` and ``last`` of each run.

    Earlier is in a document with a smaller ``doc_id``, or before in the same
    one. Documents without an id come first, rows that share an id are in order
    of their texts' checksums, and rows that repeat id and text are one document
    and get the same result. Null, empty and short texts have no passages. A
    column named ``repeats`` is replaced; all others and all rows are kept.
    """
    schema = FOUND.format(id=docs.schema["doc_id"].dataType.simpleString())
    docs = docs.drop("repeats").withColumn("_copy", text_copy())
    texts = docs.select("doc_id", "text", F.col("_copy").alias("copy"))

    def beside(rows: DataFrame, copy: str, found: DataFrame, how: str) -> DataFrame:
        found = found.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_same"), F.col("found").alias("repeats"))
        return rows.join(found, rows["doc_id"].eqNullSafe(F.col("_id")) & (rows[copy] == F.col("_same")), how).drop("_id", "_same")

    long_enough = texts.filter(F.octet_length("text") >= LENGTH).sortWithinPartitions("doc_id", "copy")
    open_or_known = written(repeats(long_enough.mapInArrow(by_anchor, schema)), "repeated-anchors")
    singly = beside(texts, "copy", open_or_known, "inner").sortWithinPartitions("doc_id", "copy")
    found = repeats(singly.mapInArrow(by_passage, schema)).withColumn("found", F.filter("found", lambda x: x["repeat"]))
    return beside(docs, "_copy", written(found, "repeated-passages"), "left").drop("_copy")


def kept_parts(text: bytes, repeats: list | None) -> tuple[bytes, int]:
    """``text`` without the passages at ``repeats``, and how many runs of bytes went."""
    if not repeats:
        return text, 0
    parts, at, n = [], 0, 0
    for first, last in sorted((r["first"], r["last"]) for r in repeats):
        if first > at or not n:
            parts.append(text[at:first])
            n += 1
        at = max(at, last + LENGTH)
    return b"".join([*parts, text[at:]]), n


REST = T.StructType([
    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
])


@F.arrow_udf(REST)
def removal(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """How much of each text goes with its repeats, and the checksum of the rest."""
    rows = []
    for text, found in zip(texts, repeats):
        data = (text.as_py() or "").encode()
        kept, n = kept_parts(data, found.as_py())
        rows.append({"n_removed": len(data) - len(kept), "n_spans": n, "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


@F.arrow_udf(T.StringType())
def rest_of(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Each text without its repeats. Where a cut goes through a character, what is left of it goes too."""
    return pa.array([
        text.as_py() if not found.as_py() else kept_parts(text.as_py().encode(), found.as_py())[0].decode("utf-8", "ignore")
        for text, found in zip(texts, repeats)
    ], pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with texts that no longer hold passages which stand earlier (see :func:`with_repeats`)."""
    return with_other_columns(docs, lambda rows: with_repeats(rows).withColumn("text", rest_of("text", "repeats")))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, bytes and runs of bytes removed, and the SHA-256 of the bytes kept."""
    return with_repeats(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removal("text", "repeats").alias("_rest"),
    ).select("doc_id", "n_bytes", "_rest.*")
