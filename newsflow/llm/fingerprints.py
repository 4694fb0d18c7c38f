"""Fingerprints of documents by winnowing.

A rolling hash covers every run of :data:`GRAM` characters, and of each
:data:`WINDOW` hashes in a row the least is kept, the rightmost of equal ones. So
two texts that share a passage of ``GRAM + WINDOW - 1`` characters always share a
mark inside it, while only about two in ``WINDOW + 1`` hashes are kept. Each mark
keeps its position, which tells where the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.llm.tables import text_slices

GRAM, WINDOW = 8, 24

#: Characters hashed at once.
SLICE_CHARS = 1 << 16

BASE = 0x9E3779B97F4A7C15

MARKS = "array<struct<position: int, hash: long>>"


@cache
def powers(base: int) -> np.ndarray:
    """Powers of ``base`` from 0 on, modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(SLICE_CHARS - 1, base, np.uint64)])


def rolling_hashes(characters: np.ndarray, length: int) -> np.ndarray:
    """32-bit hash of each run of ``length`` characters: its terms of one running sum, moved to the same power."""
    n = len(characters)
    sums = np.r_[np.uint64(0), np.cumsum(characters * powers(pow(BASE, -1, 1 << 64))[:n])]
    h = (sums[length:] - sums[:-length]) * powers(BASE)[:n - length + 1]
    for shift, factor in ((32, 0xBF58476D1CE4E5B9), (29, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h >> np.uint64(32)


def rightmost_least(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the rightmost least hash of each ``window`` in a row, each once; of all hashes, if there are fewer."""
    least, at, size = hashes, np.arange(len(hashes)), 1
    window = min(window, len(hashes))
    while size < window:
        # Two windows that touch or overlap cover a longer one.
        step = min(size, window - size)
        right = least[step:] <= least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        size += step
    return at[np.r_[True, at[1:] != at[:-1]]]


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's marks. A text shorter than a run is one run; an empty one has no marks."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    length = min(GRAM, len(characters))
    positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    last = len(characters) - (length + WINDOW - 2)
    for start in range(0, max(last, 1) if length else 0, SLICE_CHARS - length - WINDOW + 2):
        h = rolling_hashes(characters[start:start + SLICE_CHARS].astype(np.uint64), length)
        at = rightmost_least(h, WINDOW)
        positions.append(at + start)
        hashes.append(h[at])
    # Windows on both sides of a border may choose the same place.
    positions, first = np.unique(np.concatenate(positions), return_index=True)
    return positions, np.concatenate(hashes)[first]


def fingerprint(text: str) -> Column:
    """Marks of the column ``text``: ``array<struct<position, hash>>`` by position. Null texts count as empty."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lengths, positions, hashes = [0], [], []
            for part in text_slices(texts):
                for t in part:
                    at, h = winnow(t.as_py())
                    lengths.append(len(at))
                    positions.append(at)
                    hashes.append(h)
            fields = [pa.array(np.concatenate([*positions, []]).astype(np.int32)),
                      pa.array(np.concatenate([*hashes, np.empty(0, np.uint64)]).view(np.int64))]
            yield pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), pa.StructArray.from_arrays(fields, ["position", "hash"]))

    return F.arrow_udf(find, MARKS)(text)


def likeness(a: str, b: str) -> Column:
    """Share of the different hashes of two fingerprints that both have, from 0 to 1; 1 if neither has any."""
    shared = F.size(F.array_intersect(f"{a}.hash", f"{b}.hash"))
    return F.coalesce(shared / F.nullif(F.size(F.array_union(f"{a}.hash", f"{b}.hash")), F.lit(0)), F.lit(1.0))


def agreeing(a: str, b: str) -> Column:
    """Positions of the marks of ``a`` whose hash ``b`` has too."""
    return F.transform(F.filter(a, lambda m: F.array_contains(F.col(f"{b}.hash"), m["hash"])), lambda m: m["position"])


def as_text(marks: str) -> Column:
    """A fingerprint as text: for each mark its hash in hexadecimal, a plus sign and how far it lies from the mark before it."""
    def gap(mark: Column, i: Column) -> Column:
        return mark["position"] - F.coalesce(F.get(marks, i - 1)["position"], F.lit(0))

    return F.array_join(F.transform(marks, lambda m, i: F.concat_ws("+", F.hex(m["hash"]), gap(m, i))), " ")
