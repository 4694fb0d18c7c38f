"""The keyed store: latest-cell views of the put log, snapshots, history and upserts.

The store is a log of puts ``(put_seq, row_key, version, cells...)``. A read
sees, per row key and cell, the value of the put with the greatest
``(version, put_seq)`` among the key's puts where that cell is non-null. The
per-key reduction is a partial aggregate (``max_by`` with the ordering nulled
for null cells), so a key written millions of times is reduced inside each
task before the shuffle on ``row_key``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.sources.tables import STORE_CELLS

PUT_ORDER = ("version", "put_seq")


def put_order() -> Column:
    return F.struct(*[F.col(c) for c in PUT_ORDER])


def latest_cells(puts: DataFrame, cells: list[str] | None = None) -> DataFrame:
    """Raw latest cell bytes per row_key (null when no put has the cell), plus last_version and puts."""
    cells = list(STORE_CELLS if cells is None else cells)
    order = put_order()
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cells]
    return puts.groupBy("row_key").agg(
        *aggs, F.max("version").alias("last_version"), F.count(F.lit(1)).alias("puts"),
    )


def new_puts(rows: DataFrame, puts: DataFrame) -> DataFrame:
    """``rows`` (``row_key`` and text cells) as puts that a read prefers to all of ``puts``.

    Rows may bring a ``version`` of their own. Cells that ``rows`` lacks, or holds as null, stay as they are.
    """
    last = puts.agg(F.max("put_seq").alias("put_seq"), F.max("version").alias("version")).first()
    return rows.select(
        (F.monotonically_increasing_id() + F.lit((last.put_seq or 0) + 1)).alias("put_seq"), "row_key",
        (F.col("version") if "version" in rows.columns else F.greatest(F.unix_millis(F.current_timestamp()), F.lit(last.version or 0))).alias("version"),
        *[(F.encode(F.col(c).cast("string"), "UTF-8") if c in rows.columns else F.lit(None).cast("binary")).alias(c) for c in STORE_CELLS],
    )


def compact_snapshot(puts: DataFrame) -> DataFrame:
    """One row per row_key with each cell's latest raw bytes, the last version and the put count."""
    return latest_cells(puts).select("row_key", *STORE_CELLS, "last_version", "puts")


def merge_snapshots(snapshot: DataFrame, *clustered_by: str) -> DataFrame:
    """Merge snapshot rows of the same row_key (e.g. an old snapshot and a new batch's snapshot).

    If all rows of a key share the values of ``clustered_by`` and lie in partitions by them, nothing is shuffled.
    Needs the per-cell winning order, so snapshots carry ``<cell>_ord`` columns; see
    :func:`snapshot_with_order`.
    """
    aggs = [F.max_by(F.col(c), F.col(f"{c}_ord")).alias(c) for c in STORE_CELLS]
    ords = [F.max(F.col(f"{c}_ord")).alias(f"{c}_ord") for c in STORE_CELLS]
    return snapshot.groupBy(*clustered_by, "row_key").agg(
        *aggs, *ords, F.max("last_version").alias("last_version"), F.sum("puts").alias("puts")
    )


def snapshot_with_order(puts: DataFrame) -> DataFrame:
    """Like :func:`compact_snapshot`, keeping each cell's winning (version, put_seq) for later merges."""
    order = put_order()
    aggs = []
    for c in STORE_CELLS:
        o = F.when(F.col(c).isNotNull(), order)
        aggs.append(F.max_by(F.col(c), o).alias(c))
        aggs.append(F.max(o).alias(f"{c}_ord"))
    return puts.groupBy("row_key").agg(
        *aggs, F.max("version").alias("last_version"), F.count(F.lit(1)).alias("puts")
    )


def decoded_view(cells: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Decode latest cells to text ('' for missing) and add id from the row key."""
    names = [c for c in (STORE_CELLS if names is None else names) if c in cells.columns]
    return cells.select(
        "row_key", tx.decode_utf8("row_key").alias("id"),
        *[tx.decode_cell(c).alias(c) for c in names],
        *[c for c in ("last_version", "puts") if c in cells.columns],
    )


def store_view(puts: DataFrame, cells: list[str] | None = None) -> DataFrame:
    """The typed analytics table: one row per post id.

    Text cells decoded; ``prediction_label`` normalised; ``score``,
    ``num_comments`` and ``prediction_confidence`` as numbers (unreadable or NaN
    give 0); ``ingested_at_dt`` parsed from ``ingested_at`` (null when unreadable).
    """
    cells = list(STORE_CELLS if cells is None else cells)
    return typed_view(decoded_view(latest_cells(puts, cells), cells))


def typed_view(v: DataFrame) -> DataFrame:
    """Type a decoded view (see :func:`decoded_view`): normalised label, numbers and parsed time."""
    out = []
    for c in v.columns:
        if c == "prediction_label":
            out.append(tx.normalize_label(c).alias(c))
        elif c in ("score", "num_comments", "prediction_confidence"):
            out.append(tx.number_or_zero(c).alias(c))
        elif c == "ingested_at":
            out.append(F.col(c))
            out.append(tx.parse_iso_utc(c).alias("ingested_at_dt"))
        else:
            out.append(F.col(c))
    return v.select(*out)


SCAN_COLUMNS = [
    "id", "source", "subreddit", "title", "author", "score", "num_comments", "url", "permalink",
    "ingested_at", "ingested_at_dt", "prediction_label", "prediction_confidence",
]


def scan_store_latest(puts: DataFrame) -> DataFrame:
    return store_view(puts).select(*SCAN_COLUMNS)


def store_as_of(puts: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """The store as it read at ``as_of_ms`` (epoch ms): only puts with version <= as_of_ms count."""
    p = puts if as_of_ms is None else puts.filter(F.col("version") <= F.lit(int(as_of_ms)))
    v = store_view(p, ["title", "prediction_label", "prediction_confidence"])
    return v.select("row_key", "id", "title", "prediction_label", "prediction_confidence", "last_version")


def store_row_count(puts: DataFrame) -> DataFrame:
    n = puts.select("row_key").distinct().agg(F.count(F.lit(1)).alias("row_count"))
    return n.select("row_count", (F.col("row_count") == 0).alias("is_empty"))


def first_keys(puts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct values of ``row_key`` in unsigned byte order. No task passes on more than ``n``."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            keys = batch.column(0)
            keys = pc.unique(keys if held is None else pa.concat_arrays([held, keys]))
            held = keys.take(pc.array_sort_indices(keys, null_placement="at_start")[:n])
        if held is not None:
            yield pa.RecordBatch.from_arrays([held], ["row_key"])

    return puts.select("row_key").mapInArrow(least, "row_key binary").distinct().orderBy("row_key").limit(n)


def first_n_by_key(puts: DataFrame, n: int = 300) -> DataFrame:
    """The first n row keys in unsigned byte order, with their normalised label and confidence.

    Only those n keys are merged: the key list (bounded by ``n``) is broadcast
    into a semi-join before the per-key reduction.
    """
    from pyspark.sql.window import Window

    keys = first_keys(puts, n)
    ranked = keys.withColumn("key_rank", F.row_number().over(Window.orderBy("row_key")).cast("int"))
    chosen = puts.join(F.broadcast(keys), "row_key", "left_semi")
    v = store_view(chosen, ["prediction_label", "prediction_confidence"])
    return ranked.join(v, "row_key").select("key_rank", "id", "prediction_label", "prediction_confidence")


def normalized_put_labels(puts: DataFrame) -> DataFrame:
    """Every put with a non-null label, its normalised label and its order."""
    return puts.filter(F.col("prediction_label").isNotNull()).select(
        "row_key", "version", "put_seq",
        tx.normalize_label(tx.decode_utf8("prediction_label")).alias("label"),
    )


def store_put_history(puts: DataFrame) -> DataFrame:
    """Per row key: puts, version range, puts sharing a version, distinct normalised labels."""
    per_version = puts.groupBy("row_key", "version").agg(F.count(F.lit(1)).alias("n"))
    a = per_version.groupBy("row_key").agg(
        F.sum("n").alias("puts"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("same_version_puts"),
    )
    labels = (
        normalized_put_labels(puts).select("row_key", "label").distinct()
        .groupBy("row_key").agg(F.count(F.lit(1)).alias("labels"))
    )
    return a.join(labels, "row_key", "left").select(
        "row_key", tx.decode_utf8("row_key").alias("id"), "puts", "first_version", "last_version",
        "same_version_puts", F.coalesce(F.col("labels"), F.lit(0)).cast("bigint").alias("labels"),
    )


def label_flips(puts: DataFrame) -> DataFrame:
    """Keys whose normalised label differs between their last two labelled puts.

    The top-2 per key is a ranked window with a limit, which Spark evaluates
    with a partial group limit before the shuffle.
    """
    from pyspark.sql.window import Window

    p = normalized_put_labels(puts)
    w = Window.partitionBy("row_key").orderBy(F.desc("version"), F.desc("put_seq"))
    top2 = p.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    g = top2.groupBy("row_key").agg(
        F.max_by(F.struct("label", "version"), F.when(F.col("_rn") == 1, F.lit(1))).alias("l"),
        F.max_by(F.struct("label", "version"), F.when(F.col("_rn") == 2, F.lit(1))).alias("p"),
    )
    g = g.filter(F.col("p").isNotNull() & (F.col("p.label") != F.col("l.label")))
    return g.select(
        tx.decode_utf8("row_key").alias("id"),
        F.col("p.label").alias("previous_label"), F.col("l.label").alias("latest_label"),
        F.col("p.version").alias("previous_version"), F.col("l.version").alias("latest_version"),
    )


def label_share_by_write_day(puts: DataFrame) -> DataFrame:
    """Share of each normalised label among all labelled puts written per UTC day."""
    from pyspark.sql.window import Window

    p = normalized_put_labels(puts).select(
        tx.utc_day(tx.millis_to_ts("version")).alias("day"), "label"
    )
    c = p.groupBy("day", "label").agg(F.count(F.lit(1)).alias("puts"))
    return c.withColumn("share", F.col("puts") / F.sum("puts").over(Window.partitionBy("day")))


def label_differences(live: DataFrame, candidate: DataFrame) -> DataFrame:
    """Ids by the pair of labels they have in two stores, with the mean confidence in each; '' where a store lacks them."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", F.col("prediction_label").alias(f"{name}_label"), F.col("prediction_confidence").alias(f"{name}_confidence"))

    both = side(live, "live").join(side(candidate, "candidate"), "id", "full_outer").fillna("", ["live_label", "candidate_label"])
    return both.groupBy("live_label", "candidate_label").agg(
        F.count(F.lit(1)).alias("posts"), *[F.avg(c).alias(c) for c in ("live_confidence", "candidate_confidence")])


def store_ids(puts: DataFrame) -> DataFrame:
    """Distinct stored ids (row keys as UTF-8 text) with their greatest version as a timestamp."""
    return puts.groupBy(tx.decode_utf8("row_key").alias("id")).agg(
        tx.millis_to_ts(F.max("version")).alias("last_seen")
    )
