"""Group near-duplicate documents by the weighted Jaccard similarity of their five-word passages.

Signatures come from hashed darts. Every occurrence of a passage owns a region of
unit width, onto which an endless sequence of darts falls at fixed places, the
same in every document. Each dart has a time and one of the signature's
coordinates, and a coordinate keeps its earliest dart. Only the darts before a
time that fits the document's total weight are thrown, so long documents cost
little more than reading them. Two documents agree in a coordinate with a
probability equal to their similarity. Signatures only bring documents together
that may be near copies; the passages themselves decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.chunks import MARK, distinct_chunks
from newsflow.llm.tables import text_slices, with_other_columns, written
from newsflow.operators.similarity import connected_components

WORDS = 5
SIMILARITY = 0.8

#: Coordinates of a signature, and how many of them make a band. Texts of similarity 0.8 share a band in 997 of 1000 cases.
COORDINATES, BAND = 256, 8

#: Coordinates that must agree before passages are compared: three standard errors below the similarity asked for.
AGREEING = round(COORDINATES * (SIMILARITY - 3 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5))

#: Bytes of passages that are compared in one task at once, and what a text counts for at least: 4096 texts make a block.
BLOCK_BYTES, LEAST_LOAD = 32 << 20, 8 << 10

#: Bytes of text whose passages a task hashes at once. Passages and darts take many times as much memory.
PART_BYTES = 2 << 20

NOT_WORD = re.compile(r"[\W_]+")
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and a hash for each occurrence of a passage; equal passages of a text get different hashes by their count.

    Words are lower-cased and lose everything but letters and digits. A text of
    fewer than :data:`WORDS` words is one passage, one without words has none.
    """
    # Texts with the mark would stay in one chunk; it is neither letter nor digit, so a space does as well.
    chunks = distinct_chunks(pc.replace_substring(pc.utf8_lower(texts), MARK, " "), r"(\s+)", "")
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if (w := NOT_WORD.sub("", t)) else 0 for t in chunks.distinct] or [0], np.uint64)
    words = hashes[chunks.codes]
    text = np.repeat(np.arange(len(texts)), np.diff(chunks.offsets))[words != 0]
    words = words[words != 0]
    n = np.bincount(text, minlength=len(texts))
    # Texts lie apart by WORDS - 1 empty places, so no passage spans two of them.
    row = np.zeros(len(words) + (WORDS - 1) * (len(texts) + 1), np.uint64)
    row[np.arange(len(words)) + text * (WORDS - 1)] = words
    starts = np.cumsum(n + WORDS - 1) - (n + WORDS - 1)
    count = np.where(n > 0, np.maximum(1, n - WORDS + 1), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
    found = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        found = mixed(found * ODD + row[at + k])
    ordered = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (found >> np.uint64(24)))
    first = np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]
    repeat = np.arange(len(ordered)) - np.flatnonzero(first)[np.cumsum(first) - 1] if len(ordered) else np.empty(0, int)
    passage = ordered & np.uint64((1 << 40) - 1)
    return (ordered >> np.uint64(40)).astype(np.int64), mixed(passage + ODD * repeat.astype(np.uint64))


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit number for each text and coordinate, and which texts have words."""
    owner, regions = passages(texts)
    weight = np.bincount(owner, minlength=len(texts))
    earliest = np.full((len(texts), COORDINATES), np.iinfo(np.uint64).max)
    until = np.where(weight > 0, (np.log(COORDINATES) + 3) * COORDINATES / np.maximum(weight, 1), 0)
    while len(owner):
        doc, seed, time, flat = owner, regions, np.zeros(len(owner)), earliest.reshape(-1)
        while len(doc):
            seed = seed + ODD
            dart = mixed(seed)
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 1) / (1 << 53))
            near = time < until[doc]
            doc, seed, time = doc[near], seed[near], time[near]
            dart = mixed(dart[near] ^ ODD)
            # Positive floats sort as their bits do, so one minimum finds the earliest dart and what it carries.
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(flat, doc * COORDINATES + (dart >> np.uint64(32)).astype(np.int64) % COORDINATES, value)
        # The few texts with an empty coordinate go on for twice as long.
        missing = (earliest == np.iinfo(np.uint64).max).any(1)
        again = missing[owner]
        owner, regions, until = owner[again], regions[again], until * 2
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32), weight > 0


SIGNED = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])


@F.arrow_udf(SIGNED)
def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each text the hashes of its signature's bands, and one byte of every coordinate; null without words."""
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
    for texts in batches:
        rows = []
        for part in text_slices(texts, PART_BYTES):
            values, worded = signatures(part)
            bands = np.zeros((len(part), COORDINATES // BAND), np.uint64) + np.arange(COORDINATES // BAND, dtype=np.uint64)
            for k in range(BAND):
                bands = mixed(bands * ODD + values[:, k::BAND])
            sketch = values.astype(np.uint8)
            rows += [{"bands": b, "sketch": s.tobytes()} if w else None for b, s, w in zip(bands.view(np.int64).tolist(), sketch, worded)]
        yield pa.array(rows, kind)


@F.arrow_udf(T.BinaryType())
def passage_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The sorted hashes of each text's passages, eight bytes each."""
    for texts in batches:
        rows = []
        for part in text_slices(texts, PART_BYTES):
            owner, found = passages(part)
            found = found[np.lexsort((found, owner))]
            ends = np.cumsum(np.bincount(owner, minlength=len(part)))
            rows += [own.tobytes() for own in np.split(found, ends[:-1])]
        yield pa.array(rows, pa.binary())


def similar(row: int, others: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray] | None) -> np.ndarray:
    """Which of the ``others`` have a signature near that of ``row`` and, where ``sets`` of passages are given, are near copies of it."""
    near = np.count_nonzero(sketches[others] == sketches[row], axis=1) >= AGREEING
    if sets is not None and near.any():
        own, theirs = sets[row], [sets[x] for x in others[near]]
        sizes = np.array([len(x) for x in theirs])
        every = np.concatenate(theirs)
        hits = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
        common = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        near[near] = common / (len(own) + sizes - common) >= SIMILARITY
    return near


def spanning_links(sketches: np.ndarray, sets: list[np.ndarray] | None) -> list[tuple[int, int]]:
    """Links that connect all rows which chains of similar rows connect, one fewer than each chain has rows.

    Each row found is compared with the rows not yet found, so a group of
    copies shrinks at once and no list of pairs is ever made.
    """
    links, left = [], np.arange(len(sketches))
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            row = reached.pop()
            near = similar(row, left, sketches, sets)
            links += [(row, int(x)) for x in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``group`` values; a run may go on in the next batch.

    Rows hold ``group, id, sketch`` and, where near copies are to be told from
    texts with near signatures, ``passages``.
    """
    def links(rows: pa.Table) -> pa.RecordBatch:
        group, ids = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        sketches = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
        sets = [np.frombuffer(x, np.uint64) for x in rows.column(3).to_pylist()] if rows.num_columns > 3 else None
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)]
        sizes, found = np.diff(cuts), [np.empty((0, 2), np.int64)]
        if sets is None:
            pairs = cuts[:-1][sizes == 2]
            near = np.count_nonzero(sketches[pairs] == sketches[pairs + 1], axis=1) >= AGREEING
            found.append(np.stack([pairs[near], pairs[near] + 1], 1))
        least = 1 if sets is not None else 2
        for start, size in zip(cuts[:-1][sizes > least].tolist(), sizes[sizes > least].tolist()):
            own = spanning_links(sketches[start:start + size], sets and sets[start:start + size])
            found.append(np.array(own, np.int64).reshape(-1, 2) + start)
        ends = np.unique(np.sort(ids[np.concatenate(found)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        group = batch.column(0).to_numpy()
        last = int(np.searchsorted(group, group[-1]))  # rows come sorted by group
        if last or held and held[-1].column(0)[-1].as_py() != group[0]:
            yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield links(pa.Table.from_batches(held))


def links_within(dealt: DataFrame, carried: DataFrame) -> DataFrame:
    """``src, dst``: links between the rows of ``dealt`` (``id, group``) that share a group, by what ``carried`` holds for every id."""
    rows = dealt.join(carried, "id").select("group", "id", *[c for c in carried.columns if c != "id"])
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(links_in_groups, "src long, dst long").distinct()


def links_between(members: DataFrame, carried: DataFrame) -> DataFrame:
    """``src, dst``: links that connect the ``members`` (``id, part, load``) of each part as all links between them would.

    A part of more than :data:`BLOCK_BYTES` is dealt into blocks, twice and at
    random, so that a large group of copies hangs together after each member
    has been in two blocks. What then is still apart from the part's largest
    group meets all of the part, block by block; members of the largest group
    don't meet again, except beside those.
    """
    def blocks(load: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(load / BLOCK_BYTES)).cast("int")

    def block(salt: Column | int, n: Column | str) -> Column:
        return F.pmod(F.xxhash64("id", "part", F.lit(salt) if isinstance(salt, int) else salt), n).cast("int")

    sizes = members.groupBy("part").agg(F.count(F.lit(1)).alias("n"), blocks(F.sum("load")).alias("blocks"))
    sizes = written(sizes.filter("n > 1").select("part", "blocks"), "shared-parts")
    deals = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = members.join(sizes, "part").select("id", "part", "blocks", deals.alias("deal")) \
        .select("id", F.xxhash64("part", "deal", block(F.col("deal"), F.col("blocks"))).alias("group"))
    links = links_within(dealt, carried)
    large = sizes.filter("blocks > 1").select("part")
    if large.isEmpty():
        return links

    found = connected_components(written(links, "links-in-blocks"))
    placed = members.join(large, "part").join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select("id", "part", "load", F.coalesce("component", "id").alias("component"))
    placed = written(placed, "large-parts")
    # Whole numbers add up to the same in any order, so a task that runs again deals as before.
    largest = placed.groupBy("part", "component").agg(F.sum("load").alias("load")).groupBy("part").agg(
        F.max_by("component", F.struct("load", "component")).alias("largest"), F.count(F.lit(1)).alias("n"),
        blocks(F.max("load")).alias("inner"), blocks(F.sum("load") - F.max("load")).alias("outer")).filter("n > 1")

    def meetings(kind: int, n: str, pair) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda other: F.xxhash64("part", F.lit(kind), *pair(other)))

    own_inner, own_outer = block(2, F.col("inner")), block(2, F.col("outer"))
    groups_of = F.when(F.col("component") == F.col("largest"), meetings(2, "outer", lambda x: (own_inner, x))).otherwise(F.concat(
        meetings(2, "inner", lambda x: (x, own_outer)), meetings(3, "outer", lambda x: (F.least(own_outer, x), F.greatest(own_outer, x)))))
    apart = placed.join(largest, "part").select("id", F.explode(groups_of).alias("group"))
    return found.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(links_within(apart, carried))


def text_key():
    """Equal texts share it; rows without a text have one by their id."""
    return F.coalesce(F.when(F.col("text").isNotNull(), F.xxhash64("text", F.length("text"))), F.xxhash64("doc_id", F.lit("no text")))


def first_rows(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The row of ``docs`` with the text and ``first_id`` of each of ``classes``, with all its columns and its ``_key``."""
    keyed = docs.withColumn("_key", text_key()).alias("d")
    found = keyed.join(classes.alias("k"), (F.col("d._key") == F.col("k.key")) & F.col("d.doc_id").eqNullSafe(F.col("k.first_id")))
    # Only rows that repeat both id and text are left to choose from.
    return found.select("d.*").dropDuplicates(["doc_id", "_key"])


def groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, classes)``: ``doc_id, key`` of every row, and for every ``key`` its least ``doc_id``, ``component`` and ``group_id``.

    Only ``component`` tells groups apart: rows without an id, or with a repeated one, can give two groups the same ``group_id``.
    """
    rows = written(docs.select("doc_id", text_key().alias("key"), signed("text").alias("signed")), "signatures")
    classes = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.min(F.struct("signed.sketch", "signed.bands")).alias("signed"))
    classes = written(classes, "text-classes")
    sketches = classes.select(F.col("key").alias("id"), "signed.sketch")
    bands = classes.select(F.col("key").alias("id"), F.explode("signed.bands").alias("part"), F.lit(LEAST_LOAD).cast("long").alias("load"))
    near = connected_components(written(links_between(bands, sketches), "near-signatures"))
    # All near copies of a text are among those that chains of near signatures connect with it, so each text's passages travel once.
    members = written(near.select(F.col("node").alias("id"), F.col("component").alias("part")), "candidates")
    wanted = classes.select("key", "first_id").join(members, F.col("key") == F.col("id"), "left_semi")
    sets = first_rows(docs.select("doc_id", "text"), wanted).select(F.col("_key").alias("id"), passage_set("text").alias("passages"))
    sets = written(sets, "passages")
    members = members.join(sets.select("id", F.greatest(F.length("passages"), F.lit(LEAST_LOAD)).cast("long").alias("load")), "id")
    found = connected_components(written(links_between(members, sketches.join(sets, "id")), "links"))
    joined = classes.select("key", "first_id").join(found, F.col("key") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "key"))
    joined = written(joined.select("key", "first_id", "component"), "components")
    least = joined.groupBy("component").agg(F.min("first_id").alias("group_id"))
    return rows.select("doc_id", "key"), joined.join(least, "component").select("key", "first_id", "component", "group_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, component`` for every row: the least ``doc_id`` among all documents that chains of near copies connect.

    Equal texts always share a group, and texts link from a similarity of
    :data:`SIMILARITY` on. Rows with a null text are groups of their own; texts
    without words only match equal ones. ``component`` is a number that only
    the rows of one group share, also where ids are missing or repeated. An
    empty table gives an empty table.
    """
    rows, classes = groups(docs)
    return rows.join(classes, "key").select("doc_id", "group_id", "component")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, the one with the least ``doc_id``, with all its columns."""
    _, classes = groups(docs)
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    kept = classes.groupBy("component").agg(F.min_by(F.struct("key", "first_id"), order).alias("kept")).select("kept.*")
    return with_other_columns(docs, lambda rows: first_rows(rows, kept))
