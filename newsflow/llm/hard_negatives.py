"""Hard negatives: rows of another label that resemble an anchor almost as much as its best matches do.

Scores are inner products of vectors of whole numbers. To avoid working out most
of them, vectors are turned by a random rotation and reduced to the sign of each
component: one bit. With a code its vector's length and its inner product with
the code (their alignment) are stored. Bit counts then estimate a score, and by
the Cauchy-Schwarz inequality the part of the vector that its code misses moves
it by no more than a known amount. Only rows whose interval reaches the wanted
scores are scored in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import written

#: Rows, and anchors, that a task compares at once. Each block of one meets each block of the other.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 16384

#: Anchors whose estimates are held at the same time.
ANCHORS_AT_ONCE = 64

#: Bits for each component of a rotated anchor.
ANCHOR_BITS = 5

#: Rows scored first, to learn which scores the others have to reach.
PROBES = 32

CODES = "struct<bits: binary, alignment: double, length: double>"


@cache
def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    spare = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)]), axis=-1).view(np.uint64)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, as rows."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1) \
        if isinstance(vectors, pa.Array) else matrix(vectors.combine_chunks())


def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The code of each vector, its alignment with it, and its length."""
    for vectors in batches:
        bits: list = [b""] * len(vectors)
        alignment, length = np.zeros(len(vectors)), np.zeros(len(vectors))
        dims = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for n in np.unique(dims):
            at = np.flatnonzero(dims == n)
            own = matrix(vectors.take(pa.array(at))).astype(float)
            turned = own @ rotation(int(n))
            alignment[at], length[at] = np.abs(turned).sum(1) / np.sqrt(n), np.sqrt((own * own).sum(1))
            for i, code in zip(at, packed(turned > 0)):
                bits[i] = code.tobytes()
        yield pa.StructArray.from_arrays([pa.array(bits, pa.binary()), pa.array(alignment), pa.array(length)], ["bits", "alignment", "length"])


def intervals(anchors: np.ndarray, bits: np.ndarray, alignment: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of each anchor with all rows, and how far the true ones may lie from them."""
    dims = anchors.shape[1]
    turned = anchors.astype(float) @ rotation(dims)
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2 ** ANCHOR_BITS - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint64)
    rounded = low + step * levels
    counts = np.zeros((len(anchors), len(bits)))
    for j in range(ANCHOR_BITS):
        plane = packed((levels >> np.uint64(j) & np.uint64(1)).astype(bool))
        for word in range(bits.shape[1]):
            counts += 2.0 ** j * np.bitwise_count(plane[:, None, word] & bits[None, :, word])
    # A code has 1 and -1 over the root of the dimensions: twice the sum over its ones, less the sum of all.
    ones = low * np.bitwise_count(bits).sum(1, dtype=float) + step * counts
    along = (2 * ones - rounded.sum(1, keepdims=True)) / np.sqrt(dims)
    missed = np.sqrt(np.maximum(length ** 2 - alignment ** 2, 0))
    aside = np.sqrt(np.maximum((rounded ** 2).sum(1, keepdims=True) - along ** 2, 0))
    lost = np.sqrt(((turned - rounded) ** 2).sum(1, keepdims=True))
    # The last term is far above what rounding of floating-point numbers adds up to.
    reach = missed * aside + length * lost + 1e-6 * (1 + length * np.sqrt((turned ** 2).sum(1, keepdims=True)))
    return alignment * along, reach


def best_in_ranges(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> pa.Table:
    """For each range of scores of each anchor, the ``k`` highest-scoring rows in it with the same, or with another, label."""
    found: list = []
    if len(anchors) and len(rows):
        a, b = matrix(anchors["vector"]), matrix(rows["vector"])
        # Doubles hold all whole numbers up to 2**53.
        exact = a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2 ** 53
        whole_a, whole_b = (a.astype(float), b.astype(float)) if exact else (a, b)
        numbers, ids, labels = (rows[c].to_numpy() for c in ("row", "vec_id", "label_key"))
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(b), -1)
        own_numbers, own_labels = anchors["row"].to_numpy(), anchors["label_key"].to_numpy()
        ranges = anchors["ranges"].to_pylist()
        for start in range(0, len(a), ANCHORS_AT_ONCE):
            some = slice(start, start + ANCHORS_AT_ONCE)
            estimates, reaches = intervals(a[some], bits, rows["alignment"].to_numpy(), rows["length"].to_numpy())
            for i, estimate, reach in zip(range(start, len(a)), estimates, reaches):
                fit = np.flatnonzero(((labels == own_labels[i]) == same_label) & (numbers != own_numbers[i]))
                first = fit[np.argpartition(-estimate[fit], PROBES)[:PROBES]] if len(fit) > PROBES else fit
                known = np.sort(whole_b[first] @ whole_a[i])[::-1]
                least = min(([s for s in known if r["low"] <= s <= r["high"]][k - 1:k] or [r["low"]])[0] for r in ranges[i])
                most = max(r["high"] for r in ranges[i])
                near = fit[(estimate[fit] + reach[fit] >= least) & (estimate[fit] - reach[fit] <= most)]
                scores = (whole_b[near] @ whole_a[i]).astype(np.int64)
                order = np.lexsort([numbers[near], ids[near], -scores])
                near, scores = near[order], scores[order]
                for r in ranges[i]:
                    at = int(np.searchsorted(-scores, -r["high"]))
                    found += [(own_numbers[i], r["rank"], ids[j], s, numbers[j]) for j, s in zip(near[at:at + k], scores[at:at + k]) if s >= r["low"]]
    columns = list(zip(*found)) or [()] * 5
    names = ["anchor", "range", "vec_id", "score", "row"]
    return pa.table({n: pa.array(c, pa.int32() if n == "range" else pa.int64()) for n, c in zip(names, columns)})


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor, range, vec_id, score, rank``: as :func:`best_in_ranges`, over all ``rows``."""
    sizes = rows.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks")).join(
        anchors.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).cast("int").alias("anchor_blocks")), "dims")

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """``side`` in blocks by its row number, once for each block of the other side."""
        return side.join(F.broadcast(sizes), "dims").withColumn(own, F.pmod(F.xxhash64("row"), F.col(own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    key = ["dims", "row_blocks", "anchor_blocks"]
    found = blocks(anchors, "anchor_blocks", "row_blocks").groupBy(key).cogroup(blocks(rows, "row_blocks", "anchor_blocks").groupBy(key)) \
        .applyInArrow(lambda a, r: best_in_ranges(a, r, same_label, k), "anchor long, range int, vec_id long, score long, row long")
    place = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k).drop("row")


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``. Each component is multiplied by
    ``scale`` and rounded down; scores are inner products of the results, which have
    to fit 64 bits. Anchors are the rows that meet the condition ``anchors``. The
    positives of one are its highest-scoring other rows of the same label, and the
    negatives of such a pair the highest-scoring rows of other labels whose score is
    ``least`` to ``most`` per cent of the positive's. Ties go to the smaller
    ``vec_id``, and a pair without such rows has none in the result.

    Rows without id or label take no part, nor do vectors that are null, empty or
    hold null or non-finite components. Vectors are compared with those of their own
    length. Rows that repeat wholly count once. Further columns are ignored, and an
    empty table gives an empty one.
    """
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & real
    rows = vectors.filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("label_key"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.expr(anchors).alias("is_anchor"),
    ).distinct()
    rows = written(rows.select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("row"),
                               F.arrow_udf(encoded, CODES)("vector").alias("code")).select("*", "code.*").drop("code"), "coded-vectors")

    everything = F.array(F.struct(F.lit(0).alias("rank"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    # Columns of their own, so that Spark can tell anchors from the rows they come from.
    asked = rows.filter("is_anchor").select(*[F.col(c).alias(c) for c in ("row", "vec_id", "label_key", "vector", "dims")])
    pairs = written(best_rows(asked.withColumn("ranges", everything), rows, True, positives), "positives")

    # Rounded inwards, as scores are whole numbers.
    low = F.expr(f"(score * {least} + pmod(score * -{least}, 100)) div 100")
    high = F.expr(f"(score * {most} - pmod(score * {most}, 100)) div 100")
    ranges = pairs.groupBy("anchor").agg(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high"))).alias("ranges"))
    found = best_rows(asked.join(ranges, F.col("row") == F.col("anchor")).drop("anchor"), rows, False, negatives)
    return found.alias("n").join(pairs.alias("p"), F.expr("n.anchor = p.anchor and n.range = p.rank")) \
        .join(asked.select("row", F.col("vec_id").alias("anchor_id")), F.col("n.anchor") == F.col("row")).select(
            "anchor_id", F.col("p.vec_id").alias("positive_id"), "n.rank", F.col("n.vec_id").alias("negative_id"),
            F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"))
