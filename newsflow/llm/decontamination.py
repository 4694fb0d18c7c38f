"""Find benchmark passages in training documents and remove them.

The word windows of the benchmark items go to every task as a hash set. A task
rolls a hash over the words of its documents, looks it up in that set and
compares the words themselves before it counts a hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.tables import text_slices, with_other_columns, written

#: Bytes of benchmark texts sent to the tasks at once. A larger benchmark is scanned in blocks of this size.
BLOCK_BYTES = 32 << 20

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

OVERLAP = "struct<n_words: long, runs: array<struct<first: int, last: int>>, items: array<long>>"
OVERLAP_ARROW = pa.struct([
    ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.int64())),
])


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows:
    """The windows of benchmark items, found by a rolling hash and verified word by word."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.ids: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            n = min(width, len(words))
            for window in {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else ():
                self.owners[window].append(item)
        by_length = defaultdict(list)
        for window in self.owners:
            by_length[len(window)].append(window)
        self.hashes = {n: np.unique(rolling(np.array(w, np.uint64), n)[:, 0]) for n, w in by_length.items()}

    def scan(self, texts: list[str]) -> list[tuple[int, np.ndarray, set[int]]]:
        """Per text: its number of words, the places of the hit ones, and the items hit."""
        words = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) + 1 for w in words])
        # Words that no item has are 0, as is the gap between two texts, so no window spans either.
        ids = np.fromiter((i for w in words for i in chain((self.ids.get(x, 0) for x in w), (0,))), np.uint64, int(ends[-1]))
        hit, items = np.zeros(len(ids), bool), defaultdict(set)
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            found = rolling(np.lib.stride_tricks.sliding_window_view(ids, n), n)[:, 0]
            near = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for at in np.flatnonzero(hashes[near] == found).tolist():
                if owners := self.owners.get(tuple(ids[at:at + n].tolist())):
                    hit[at:at + n] = True
                    items[int(np.searchsorted(ends, at, "right"))].update(owners)
        starts = ends - [len(w) + 1 for w in words]
        return [(len(w), np.flatnonzero(hit[s:s + len(w)]), items.get(k, set())) for k, (w, s) in enumerate(zip(words, starts))]


def rolling(windows: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each row of word numbers, as a column."""
    total = np.zeros(len(windows), np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + windows[:, k]
    return total[:, None]


def runs_of(places: np.ndarray) -> list[dict[str, int]]:
    """First and last of each run of consecutive places."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(places[np.r_[0, cuts + 1]], places[np.r_[cuts, len(places) - 1]])]


def overlap(text: Column | str, before: Column, spark: SparkSession, items: list[tuple[int, str]], width: int) -> Column:
    """What ``text`` shares with ``items``, added to the overlap ``before`` found with other items (or null)."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(OVERLAP)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = Windows(shared.value, width)
        for texts, known in batches:
            rows, known = [], known.to_pylist()
            for part in text_slices(texts):
                for n, places, found in windows.scan(part.to_pylist()):
                    if old := known[len(rows)]:
                        covered = [np.arange(r["first"], r["last"] + 1) for r in old["runs"]]
                        places, found = np.unique(np.concatenate([places, *covered])), found | set(old["items"])
                    rows.append({"n_words": n, "runs": runs_of(places), "items": sorted(found)})
            yield pa.array(rows, OVERLAP_ARROW)

    return scan(text, before)


def with_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with a column ``overlap``: number of words, runs of words found in ``benchmark``, and the items hit.

    A document word is hit if it lies in an occurrence of ``width`` consecutive
    words of an item, or of the whole of a shorter item. Null and empty texts
    have no words, on either side. A column of ``docs`` named ``overlap`` is
    replaced; all others and all rows are kept.

    Only a block of the benchmark of at most :data:`BLOCK_BYTES` (or a single
    longer item) is sent to the tasks. A larger benchmark takes one pass over
    the documents for each block.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * size // BLOCK_BYTES)) if size > BLOCK_BYTES else 1
    docs = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        docs = docs.withColumn("overlap", overlap("text", F.col("overlap"), spark, [tuple(r) for r in own.collect()], width))
        if block < blocks - 1:
            docs = written(docs, "overlap")
    return docs


@F.arrow_udf(T.StringType())
def without_runs(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
    """Each text without the words in its overlap's runs and what stands between them."""
    out = []
    for text, found in zip(texts.to_pylist(), overlaps.to_pylist()):
        if text and found and found["runs"]:
            data = text.encode()
            marks = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 0x20
            edges = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
            kept, at = [], 0
            for run in found["runs"]:
                kept.append(data[at:starts[run["first"]]])
                at = int(ends[run["last"]])
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with the columns it came with.

    ``remove="documents"`` leaves out documents with any hit, ``"passages"``
    cuts the hit words out of their texts.
    """
    if remove not in ("documents", "passages"):
        raise ValueError(f"remove: {remove!r}")

    def clean(rows: DataFrame) -> DataFrame:
        found = with_overlap(rows, benchmark, width)
        if remove == "documents":
            return found.filter(F.size("overlap.runs") == 0)
        return found.withColumn("text", without_runs("text", "overlap"))

    return with_other_columns(docs, clean)
