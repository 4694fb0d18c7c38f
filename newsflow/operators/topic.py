"""The event topic: parse, audit and profile keyed news event records.

Records carry ``key`` (post id bytes), ``value`` (event JSON bytes), ``partition``,
``offset`` and ``timestamp``; (partition, offset) orders and identifies them.
The value is parsed once with one ``from_json`` of an all-text schema, so a
number keeps its JSON text and a bad record gives nulls instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from newsflow.functions import text as tx
from newsflow.functions.ordering import running_max_before

EVENT_FIELDS = [
    "id", "source", "subreddit", "title", "author", "score", "num_comments", "url",
    "permalink", "created_utc", "ingested_at", "feed_url",
]
STORE_FIELDS = [
    "id", "source", "subreddit", "title", "author", "score", "num_comments", "url",
    "permalink", "ingested_at",
]

EVENT_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])
# The same event with created_utc as a number: text there gives null for that field only.
EVENT_NUMERIC_CREATED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
])


def event_of(text: Column, schema: T.StructType) -> Column:
    """The JSON object that ``text`` is, or null if it is anything else, also an object with more text after it."""
    # Lambdas name what is parsed, which would otherwise be parsed for each mention.
    # Nearly all events have an id and no braces inside, so nothing can follow the object.
    flat = F.when(text.rlike(r"^\s*\{[^{}]*\}\s*$"), F.from_json(text, schema))
    usual = F.get(F.filter(F.array(flat), lambda e: e["id"].isNotNull()), F.lit(0))
    # As the only element of an array, any other object must end where the text ends.
    events = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    other = F.transform(F.array(events), lambda e: F.when(F.size(e) == 1, e[0]))[0]
    return F.coalesce(usual, F.when(text.rlike(r"^\s*\{"), other))


def is_json_string(content: Column, text: Column, field: str) -> Column:
    """Whether ``field`` of the object ``text``, read as ``content``, is a string there and not a number or the like.

    Only where ``content`` could be anything else is the object looked at again.
    """
    unclear = content.rlike(r"^(-?[0-9][0-9.eE+-]*|true|false)$|^[{\[]")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
    return F.when(unclear, F.coalesce(kind == "STRING", F.lit(False))).otherwise(content.isNotNull())


def value_text(value="value") -> Column:
    return tx.col_of(value).cast("string")


def parse_events(topic: DataFrame) -> DataFrame:
    """Every record with its event fields as text (null when missing, JSON null or not an object)."""
    e = event_of(value_text(), EVENT_TEXT)
    return topic.select(
        "partition", "offset", "timestamp", "key",
        *[e[f].alias(f) for f in EVENT_FIELDS],
    )


def _events(topic: DataFrame, schema: T.StructType, *strings: str) -> DataFrame:
    """Parsed records with a non-empty id, where the fields ``strings`` are JSON strings."""
    text = value_text()

    def wanted(e: Column) -> Column:
        ok = F.length(e["id"]) > 0
        for field in strings:
            ok = ok & is_json_string(e[field], text, field)
        return ok

    # Filtered inside the array and then unpacked, each value is parsed once.
    return topic.select("partition", "offset", "timestamp", "key", F.inline(F.filter(F.array(event_of(text, schema)), wanted)))


def valid_events(topic: DataFrame) -> DataFrame:
    """Parsed records whose id is present and not ''."""
    return _events(topic, EVENT_TEXT)


def text_events(topic: DataFrame, *strings: str) -> DataFrame:
    """Parsed records with a non-empty id, where the id and the fields ``strings`` are JSON strings."""
    return _events(topic, EVENT_TEXT, "id", *strings)


def topic_order() -> Column:
    return F.struct("partition", "offset")


def topic_inspect(topic: DataFrame) -> DataFrame:
    return topic.select(
        "partition", "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "timestamp",
    )


def latest_store_rows(topic: DataFrame) -> DataFrame:
    """One row per id from its greatest (partition, offset) record, with that ``offset``; missing fields as ''."""
    ev = valid_events(topic)
    payload = F.struct(*[F.col(f) for f in STORE_FIELDS[1:]], "offset")
    last = ev.groupBy("id").agg(F.max_by(payload, topic_order()).alias("r"))
    return last.select("id", *[F.coalesce(F.col("r")[f], F.lit("")).alias(f) for f in STORE_FIELDS[1:]], "r.offset")


def first_records(events: DataFrame, fields: list[str]) -> DataFrame:
    """One row per id of parsed ``events`` from its least (partition, offset) record, with ``fields``."""
    payload = F.struct("partition", "offset", "timestamp", *fields)
    first = events.groupBy("id").agg(F.min_by(payload, topic_order()).alias("r"))
    return first.select("id", *[F.col("r")[c].alias(c) for c in ["partition", "offset", "timestamp", *fields]])


def quarantine_reasons(topic: DataFrame) -> DataFrame:
    """Records that cannot become a store row, with the first reason that applies."""
    text = value_text()
    e = event_of(text, EVENT_TEXT)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(e.isNull(), F.lit("not_json"))
        .when(F.coalesce(F.length(e["id"]), F.lit(0)) == 0, F.lit("no_id"))
    )
    r = topic.select(
        "partition", "offset", "timestamp", reason.alias("reason"),
        F.col("key").cast("string").alias("key_text"), "value",
    )
    return r.filter(F.col("reason").isNotNull())


def topic_integrity(topic: DataFrame) -> DataFrame:
    """Per partition: volume, offset range, null keys and values, repeated records, key/id mismatches."""
    text = value_text()
    ev_id = event_of(text, EVENT_TEXT)["id"]
    key_text = F.col("key").cast("string")
    mismatch = is_json_string(ev_id, text, "id") & (F.col("key").isNull() | (key_text != ev_id))
    base = topic.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(mismatch).alias("key_mismatch"),
    )
    repeats = (
        topic.groupBy("partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("partition").agg(F.sum(F.col("n") - 1).alias("repeats"))
    )
    return base.join(repeats, "partition", "left").select(
        "partition", "records", "min_offset", "max_offset", "null_keys", "null_values",
        F.coalesce(F.col("repeats"), F.lit(0)).cast("bigint").alias("repeats"), "key_mismatch",
    )


def late_records(topic: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Records whose timestamp trails the greatest earlier timestamp of their partition by more than the threshold."""
    t = topic.select("partition", "offset", "timestamp", "key", F.unix_micros("timestamp").alias("_us"))
    t = running_max_before(t, "partition", "offset", "_us", out="_prev")
    lateness = (F.col("_prev") - F.col("_us")) / F.lit(1_000_000.0)
    return t.filter(lateness > F.lit(float(threshold_seconds))).select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        lateness.alias("lateness_seconds"),
    )


def hourly_first_seen_counts(topic: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Hourly counts of newly seen posts per community, dropping records later than the limit.

    A record is late when its timestamp is more than the limit below the greatest
    timestamp of any valid record at a lower offset; each id counts at its first record.
    """
    ev = valid_events(topic).select(
        "partition", "offset", "timestamp", "id", "subreddit", F.unix_micros("timestamp").alias("_us"),
    )
    ev = running_max_before(ev, "partition", "offset", "_us", out="_prev")
    late = (F.col("_prev") - F.col("_us")) > F.lit(int(lateness_hours * 3600 * 1_000_000))
    first = ev.groupBy("id").agg(
        F.min_by(F.struct("timestamp", "subreddit", F.coalesce(late, F.lit(False)).alias("late")),
                 topic_order()).alias("r")
    )
    counted = first.filter(~F.col("r.late")).select(
        F.date_trunc("hour", "r.timestamp").alias("window_start"),
        F.coalesce(F.col("r.subreddit"), F.lit("")).alias("subreddit"),
    )
    out = counted.groupBy("window_start", "subreddit").agg(F.count(F.lit(1)).alias("new_posts"))
    return out.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "subreddit", "new_posts",
    )


def numeric_created(topic: DataFrame, *strings: str) -> DataFrame:
    """Records with an id and a numeric created_utc, where the fields ``strings`` are JSON strings."""
    return _events(topic, EVENT_NUMERIC_CREATED, *strings).filter(F.col("created_utc").isNotNull())


def ingest_lag_quantiles(topic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: records with a numeric creation time and approximate p50/p90/p99 of their lag."""
    r = numeric_created(topic)
    lag = F.unix_micros("timestamp") / F.lit(1_000_000.0) - F.col("created_utc")
    r = r.select(tx.utc_day("timestamp").alias("day"), lag.alias("lag"))
    q = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("day", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def resend_score_changes(topic: DataFrame) -> DataFrame:
    """Per id published at least twice: first and last published score and comment count."""
    ev = text_events(topic).select(
        "id", "partition", "offset",
        tx.lenient_int("score", "bigint").alias("score"),
        tx.lenient_int("num_comments", "bigint").alias("comments"),
    )
    g = ev.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(F.struct("offset", "score", "comments"), topic_order()).alias("f"),
        F.max_by(F.struct("offset", "score", "comments"), topic_order()).alias("l"),
    ).filter(F.col("records") >= 2)
    return g.select(
        "id", "records",
        F.col("f.offset").alias("first_offset"), F.col("l.offset").alias("last_offset"),
        F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
        F.col("f.comments").alias("first_comments"), F.col("l.comments").alias("last_comments"),
        (F.col("l.score") - F.col("f.score")).alias("score_gain"),
    )


def approx_distinct_authors_by_day(topic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: records with an id and an author, and an estimate of distinct authors (HyperLogLog)."""
    ev = text_events(topic, "author").filter(F.length("author") > 0)
    return ev.groupBy(tx.utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("author", rsd).cast("bigint").alias("authors"),
    )


def top_authors(topic: DataFrame, k: int = 20) -> DataFrame:
    """The k authors with the most distinct posts; counts are exact, from a pre-aggregated shuffle."""
    ev = text_events(topic, "author").select("author", "id").distinct()
    counts = ev.groupBy("author").agg(F.count(F.lit(1)).alias("posts"))
    return counts.orderBy(F.desc("posts"), F.asc("author")).limit(k)


def community_daily_rank(topic: DataFrame) -> DataFrame:
    """Daily league table of communities by newly published posts, with the previous day's rank."""
    first = first_records(text_events(topic), ["subreddit"])
    per_day = first.groupBy(
        tx.utc_day("timestamp").alias("day"), F.coalesce(F.col("subreddit"), F.lit("")).alias("subreddit")
    ).agg(F.count(F.lit(1)).alias("new_posts"))
    w = Window.partitionBy("day").orderBy(F.desc("new_posts"), F.asc("subreddit"))
    ranked = per_day.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(
        F.date_add("day", 1).alias("day"), "subreddit", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["day", "subreddit"], "left").select(
        "day", "subreddit", "new_posts", "rank", "prev_rank"
    )


def posting_hour_heatmap(topic: DataFrame) -> DataFrame:
    """Distinct published posts by weekday (1 = Monday) and UTC hour of creation."""
    r = numeric_created(topic, "id")
    first = r.groupBy("id").agg(F.min_by("created_utc", topic_order()).alias("created_utc"))
    ts = F.timestamp_seconds("created_utc")
    out = first.select((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
    return out.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("posts")).select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"), "posts"
    )


def first_seen_ids(topic: DataFrame) -> DataFrame:
    """First record per valid id, with title and subreddit (strict first-seen, batch form)."""
    return first_records(valid_events(topic), ["title", "subreddit"]).select(
        "id", "partition", "offset", "timestamp", "title", "subreddit"
    )


def topic_ids(topic: DataFrame) -> DataFrame:
    """Distinct valid ids with their latest record timestamp."""
    return text_events(topic).groupBy("id").agg(F.max("timestamp").alias("last_seen"))
