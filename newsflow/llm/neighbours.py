"""Approximate nearest neighbours by Euclidean distance.

Vectors are hashed in several tables by quantised random projections (p-stable
hashing). A query looks into its own bucket of each table and then into those
neighbouring buckets where close vectors most likely fell, in that order. All
rows found in any table are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.tables import written

#: Vectors that the hash settings are fitted on. All rows are indexed.
SAMPLE = 4096

#: Share of true neighbours that the settings must find within the sample.
SAMPLE_RECALL = 0.97

#: Rows of one side of a bucket that a task compares at once.
BLOCK_ROWS = 16384


class Hashing(NamedTuple):
    """``tables`` tables of ``projections`` random projections each, cut into steps of ``width``; ``probes`` buckets a table."""

    tables: int
    projections: int
    width: float
    probes: int

    def project(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Places of the vectors along the table's projections, in steps."""
        rng = np.random.default_rng([table, self.projections, vectors.shape[1]])
        lines, shift = rng.normal(size=(vectors.shape[1], self.projections)), rng.uniform(size=self.projections)
        return vectors @ lines / self.width + shift

    def buckets(self, table: int, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Bucket numbers of each vector: its own, then those of its likeliest neighbours."""
        places = self.project(table, vectors)
        own = np.floor(places)
        if probes == 1:
            return bucket_ids(own, table)[:, None]
        steps = np.stack([own + p for p in np.zeros((1, self.projections))])
        steps = np.repeat(steps.transpose(1, 0, 2), probes, axis=1)
        for row, at in zip(steps, places - own):
            for k, moves in enumerate(likeliest(at, probes)):
                for line, move in moves:
                    row[k, line] += move
        return bucket_ids(steps.reshape(-1, self.projections), table).reshape(len(vectors), probes)


def bucket_ids(steps: np.ndarray, table: int) -> np.ndarray:
    """64-bit numbers of buckets given by their steps along each projection."""
    h = np.full(len(steps), table + 1, np.uint64)
    for column in steps.astype(np.int64).astype(np.uint64).T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h.view(np.int64)


def likeliest(at: np.ndarray, n: int) -> list[list[tuple[int, int]]]:
    """Up to ``n`` sets of moves to neighbouring buckets, by the squared distance to the borders crossed; the first set is empty.

    ``at`` is where the query lies within its own bucket, from 0 to 1 along each
    projection. Sets grow from a heap: the last border of a set is replaced by
    the next farther one, or that one is added.
    """
    borders = sorted([(a * a, i, -1) for i, a in enumerate(at)] + [((1 - a) ** 2, i, 1) for i, a in enumerate(at)])
    found, heap = [[]], [(borders[0][0], (0,))]
    while heap and len(found) < n:
        cost, chosen = heapq.heappop(heap)
        moves = [borders[k][1:] for k in chosen]
        if len({line for line, _ in moves}) == len(moves):
            found.append(moves)
        last = chosen[-1]
        if last + 1 < len(borders):
            heapq.heappush(heap, (cost + borders[last + 1][0], (*chosen, last + 1)))
            heapq.heappush(heap, (cost - borders[last][0] + borders[last + 1][0], (*chosen[:-1], last + 1)))
    return found + [found[0]] * (n - len(found))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit(sample: np.ndarray, k: int) -> Hashing:
    """Settings that find :data:`SAMPLE_RECALL` of the sample's neighbours while reading the fewest rows."""
    tables, queries = 4, min(200, len(sample))
    if len(sample) <= k + 1:
        return Hashing(tables, 1, 1.0, 3)
    d = squared_distances(sample[:queries], sample)
    d[np.arange(queries), np.arange(queries)] = np.inf
    near = np.argpartition(d, k, axis=1)[:, :k]
    scale = float(np.sqrt(np.median(np.take_along_axis(d, near, 1)))) or 1.0
    best = None
    for projections in (16, 12, 8, 6, 4, 3, 2):
        for probes in (2, 4, 8, 16, 32):
            own = Hashing(tables, projections, 2 * scale, probes)
            seen = np.zeros((queries, len(sample)), bool)
            for t in range(tables):
                rows = own.buckets(t, sample, 1)[:, 0]
                for q, buckets in enumerate(own.buckets(t, sample[:queries], probes)):
                    seen[q] |= np.isin(rows, buckets)
            if np.take_along_axis(seen, near, 1).mean() >= SAMPLE_RECALL and (best is None or seen.mean() < best[0]):
                best = seen.mean(), own
    # Two projections with every neighbouring bucket are the coarsest setting there is.
    return best[1] if best else Hashing(tables, 2, 4 * scale, 9)


def usable(vector: str) -> Column:
    """Neither null nor all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def bucketed(rows: DataFrame, hashing: Hashing, probes: int) -> DataFrame:
    """``rows`` once for each distinct bucket they lie in or probe."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            out: list = [None] * len(vectors)
            lengths = np.array([len(v) for v in vectors])
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                own = np.array(vectors.take(pa.array(at)).to_pylist(), float)
                all_tables = np.hstack([hashing.buckets(t, own, probes) for t in range(hashing.tables)])
                for i, found in zip(at, all_tables):
                    out[i] = np.unique(found).tolist()
            yield pa.array(out, pa.list_(pa.int64()))

    return rows.select("*", F.explode(find("vector")).alias("bucket"))


def nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query, ties to the smaller id, without the query itself."""
    a, b = (np.array(t.column("vector").to_pylist(), float) for t in (queries, rows))
    query_ids, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
    out = []
    for start in range(0, len(a), 256):
        rough = squared_distances(a[start:start + 256], b)
        rough[query_ids[start:start + 256, None] == ids] = np.inf
        for q, row in zip(range(start, len(a)), rough):
            # Rounding moves the quick formula a little, so rows just beyond the last place are measured too.
            last = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            near = np.flatnonzero((row <= last + 1e-9 * (1 + (a[q] ** 2).sum())) & (ids != query_ids[q]))
            exact = np.sqrt(((b[near] - a[q]) ** 2).sum(1))
            for j in np.lexsort([ids[near], exact])[:k]:
                out.append((query_ids[q], ids[near[j]], exact[j]))
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def compare(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The nearest rows of each query in every ``bucket`` both share; large buckets are compared in blocks."""
    key = ["bucket", "dims"]

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = blocks(queries, "query_blocks").join(blocks(rows, "row_blocks"), key)

    def split(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(sizes, key).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select("id", "vector", *key, "query_blocks", "row_blocks")

    group = [*key, "query_blocks", "row_blocks"]
    found = split(queries, "query_blocks", "row_blocks").groupBy(group).cogroup(
        split(rows, "row_blocks", "query_blocks").groupBy(group)
    ).applyInArrow(lambda q, r: nearest(q, r, k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", place).filter(F.col("rank") <= k)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest of ``vectors`` for each of ``queries``, nearest first.

    Both have ``vec_id`` and ``embedding``; a query is never its own neighbour.
    ``score`` is the Euclidean distance in double precision and ties go to the
    smaller ``vec_id``. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without an id; vectors are compared
    with those of their own length. Rows that repeat wholly count once.

    The hash settings are fitted on at most :data:`SAMPLE` vectors; all vectors
    are indexed. A query for which the buckets hold fewer than ``k`` rows is
    compared with all rows, so it gets fewer only if there are no more. Without usable
    vectors the result is empty.
    """
    def clean(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")) \
            .filter(F.col("id").isNotNull() & usable("vector")).withColumn("dims", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = max({len(v) for v in sample}, key=[len(v) for v in sample].count)
    hashing = fit(np.array([v for v in sample if len(v) == common], float).reshape(-1, common), k)
    found = written(compare(bucketed(asked, hashing, hashing.probes), bucketed(rows, hashing, 1), k), "neighbours")
    served = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    short = asked.join(served, asked["id"] == served["query_id"], "left_anti").withColumn("bucket", F.lit(0).cast("long"))
    # Blocks spread the rest over tasks, as they do for any large bucket.
    rest = compare(short, rows.withColumn("bucket", F.lit(0).cast("long")), k)
    return found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti") \
        .unionByName(rest).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
