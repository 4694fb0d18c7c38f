"""Listing pages: parse, flatten, deduplicate and profile landed feed responses.

A landed page is one HTTP response of a feed fetch. Pages can be landed twice
(the whole row repeats), so every job counts a ``fetch_seq`` once. Bodies are
large (they carry long self-texts the jobs never read), so the body is parsed
with a pruned schema *before* the de-duplicating shuffle: only the few fields
the jobs use cross the network.

Arrival order of sightings is ``fetch_seq`` ascending, then the index in the
page's children descending (feeds are visited last to first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions import text as tx
from newsflow.operators.id_filter import id_filter, with_may_hold

PERMALINK_BASE = "https://www.reddit.com"
EVENT_SOURCE = "reddit"

#: A page has fewer than 2**20 posts, which leaves 43 bits for fetch numbers.
POSITION_BITS = 20

CHILD_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("num_comments", T.StringType()),
    # Double, so only a JSON number parses; text gives null for this field alone.
    T.StructField("created_utc", T.DoubleType()),
])

LISTING_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("children", T.ArrayType(T.StructType([
            T.StructField("data", CHILD_FIELDS),
        ]))),
    ])),
    T.StructField("_bad", T.StringType()),
])


def is_2xx(status) -> Column:
    s = tx.col_of(status)
    return s.between(200, 299)


def parse_pages(raw: DataFrame, keep_bad_body: bool = False, keep_copies: bool = False) -> DataFrame:
    """One row per distinct ``fetch_seq`` with the body parsed into ``children``.

    Columns: fetch_seq, feed_url, fetched_at, status, has_body, body_chars,
    examined (2xx with a body), good (examined and a listing), reason
    ('malformed', 'no_children' or null) and children (array of child data
    structs, null unless good). With ``keep_bad_body``, ``bad_body`` holds the
    raw body of quarantined pages only (null elsewhere), so a quarantine table
    needs no second scan of the bodies.

    With ``keep_copies``, a page landed twice gives two rows and no page is
    shuffled. That is enough where each post counts once anyway.
    """
    doc = F.from_json("body", LISTING_BODY, {"columnNameOfCorruptRecord": "_bad"})
    examined = is_2xx("status") & F.col("body").isNotNull()
    parsed = raw.select(
        "fetch_seq", "feed_url", "fetched_at", "status",
        F.col("body").isNotNull().alias("has_body"),
        F.length("body").alias("body_chars"),
        examined.alias("examined"),
        F.when(examined, doc).alias("doc"),
        F.col("body").alias("_body"),
    )
    # A clean parse with data present is an object; otherwise ask the JSON reader directly.
    is_object = (
        F.when(F.col("doc._bad").isNull() & F.col("doc.data").isNotNull(), F.lit(True))
        .otherwise(F.json_object_keys("_body").isNotNull())
    )
    children = F.transform(F.col("doc.data.children"), lambda c: c["data"])
    staged = parsed.select(
        "fetch_seq", "feed_url", "fetched_at", "status", "has_body", "body_chars", "examined", "_body",
        F.when(F.col("examined"), is_object).alias("is_object"),
        F.when(F.col("examined"), children).alias("all_children"),
    )
    reason = (
        F.when(F.col("examined") & ~F.col("is_object"), F.lit("malformed"))
        .when(F.col("examined") & F.col("all_children").isNull(), F.lit("no_children"))
    )
    extra = [F.when(reason.isNotNull(), F.col("_body")).alias("bad_body")] if keep_bad_body else []
    pages = staged.select(
        "fetch_seq", "feed_url", "fetched_at", "status", "has_body", "body_chars", "examined",
        (F.col("examined") & F.col("is_object") & F.col("all_children").isNotNull()).alias("good"),
        reason.alias("reason"),
        F.when(F.col("is_object"), F.col("all_children")).alias("children"),
        *extra,
    )
    return pages if keep_copies else pages.dropDuplicates(["fetch_seq"])


def good_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("good"))


def sightings(pages: DataFrame) -> DataFrame:
    """One row per child of a good page: page columns, pos and the raw child fields.

    Pages are told apart where their children are listed. Spark would move a filter
    on ``good`` below the parse, and parse each body again for every use in it.
    """
    exploded = pages.select(
        "fetch_seq", "feed_url", "fetched_at",
        F.posexplode(F.when(F.col("good"), F.col("children"))).alias("pos", "c"),
    )
    return exploded.select(
        "fetch_seq", "feed_url", "fetched_at", F.col("pos").cast("int").alias("pos"),
        *[F.col("c")[f.name].alias(f.name) for f in CHILD_FIELDS.fields],
    )


def valid_id(c="id") -> Column:
    """Ids that are present and not ''; white space counts as an id."""
    return F.length(tx.col_of(c)) > 0


def arrival_key() -> Column:
    """Sort key of arrival order: fetch_seq ascending, then position descending."""
    return F.struct(F.col("fetch_seq"), (-F.col("pos")).alias("neg_pos"))


def flatten_sightings(pages: DataFrame) -> DataFrame:
    """Every sighting of every good page, repeats kept, with lenient numbers."""
    s = sightings(pages)
    return s.select(
        "fetch_seq", "pos", "feed_url", "fetched_at", "id", "subreddit", "title", "author", "url",
        tx.lenient_int("score").alias("score"),
        tx.lenient_int("num_comments").alias("num_comments"),
        "created_utc",
    )


EVENT_COLUMNS = [
    "id", "source", "subreddit", "title", "author", "score", "num_comments", "url",
    "permalink", "created_utc", "ingested_at", "feed_url", "fetch_seq", "pos",
]


def first_seen_events(pages: DataFrame) -> DataFrame:
    """One news event per post id, from its earliest sighting in arrival order.

    The per-id minimum is a partial (map-side) aggregate, so a post that shows
    up on every page (a pinned thread) is reduced inside each task before the
    shuffle instead of piling onto one reducer.
    """
    s = sightings(pages).filter(valid_id())
    payload = F.struct(*[F.col(c) for c in [
        "fetch_seq", "pos", "feed_url", "fetched_at", "subreddit", "title", "author", "url",
        "permalink", "score", "num_comments", "created_utc",
    ]])
    first = s.groupBy("id").agg(F.min_by(payload, arrival_key()).alias("e"))
    return first.select(
        "id",
        F.lit(EVENT_SOURCE).alias("source"),
        F.coalesce(F.col("e.subreddit"), F.lit("")).alias("subreddit"),
        F.coalesce(F.col("e.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("e.author"), F.lit("")).alias("author"),
        tx.lenient_int("e.score").alias("score"),
        tx.lenient_int("e.num_comments").alias("num_comments"),
        F.coalesce(F.col("e.url"), F.lit("")).alias("url"),
        F.concat(F.lit(PERMALINK_BASE), F.coalesce(F.col("e.permalink"), F.lit(""))).alias("permalink"),
        F.col("e.created_utc").alias("created_utc"),
        F.col("e.fetched_at").alias("ingested_at"),
        F.col("e.feed_url").alias("feed_url"),
        F.col("e.fetch_seq").alias("fetch_seq"),
        F.col("e.pos").alias("pos"),
    )


def latest_engagement(pages: DataFrame) -> DataFrame:
    """``id, seen_at, score, num_comments`` from each post's latest sighting; null where that has no number."""
    s = sightings(pages).filter(valid_id())
    numbers = F.struct(F.col("fetched_at").alias("seen_at"), *[tx.truncated_number(c).alias(c) for c in ("score", "num_comments")])
    return s.groupBy("id").agg(F.max_by(numbers, F.struct(F.col("fetch_seq"), (-F.col("pos")).alias("neg_pos"))).alias("e")).select("id", "e.*")


def events_to_topic_records(events: DataFrame) -> DataFrame:
    """Topic records keyed by id: key = id bytes, value = the event as JSON.

    ``offset`` orders records by arrival without a global sort: the fetch number
    in the high bits and the reversed page position in the low :data:`POSITION_BITS`.
    """
    value = F.to_json(F.struct(
        "id", "source", "subreddit", "title", "author", "score", "num_comments", "url",
        "permalink", "created_utc", tx.iso_utc_text("ingested_at").alias("ingested_at"), "feed_url",
    ))
    return events.select(
        F.encode("id", "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(0).alias("partition"),
        (F.shiftleft(F.col("fetch_seq"), POSITION_BITS) + (F.lit(2**POSITION_BITS - 1) - F.col("pos"))).alias("offset"),
        F.col("ingested_at").alias("timestamp"),
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """2xx responses with a body that cannot be read as a listing, with the reason."""
    return pages.filter(F.col("reason").isNotNull()).select(
        "fetch_seq", "feed_url", "fetched_at", "status", "reason", F.col("body_chars").cast("int"),
    )


def quarantined_pages_with_body(pages: DataFrame) -> DataFrame:
    """The quarantine list with each page's raw body, for the side table.

    ``pages`` comes from :func:`parse_pages` with ``keep_bad_body=True``, which
    already holds one row per ``fetch_seq``, so the body rides on the same row.
    """
    return pages.filter(F.col("reason").isNotNull()).select(
        "fetch_seq", "feed_url", "fetched_at", "status", "reason", F.col("body_chars").cast("int"),
        F.col("bad_body").alias("body"),
    )


def new_posts_per_fetch(pages: DataFrame) -> DataFrame:
    """Per good page: its children and how many ids it showed for the first time."""
    firsts = (
        sightings(pages).filter(valid_id())
        .groupBy("id").agg(F.min(arrival_key()).alias("k"))
        .groupBy(F.col("k.fetch_seq").alias("fetch_seq")).agg(F.count(F.lit(1)).alias("new_posts"))
    )
    good = good_pages(pages).select(
        "fetch_seq", "feed_url", "fetched_at", F.size("children").cast("int").alias("children"),
    )
    return good.join(firsts, "fetch_seq", "left").select(
        "fetch_seq", "feed_url", "fetched_at", "children",
        F.coalesce(F.col("new_posts"), F.lit(0)).cast("bigint").alias("new_posts"),
    )


def fetch_status_by_feed_hour(pages: DataFrame) -> DataFrame:
    """Per feed and UTC hour: fetches split into ok, empty, rate limited, server errors and other."""
    ok2 = is_2xx("status")
    status = F.col("status")
    kind = (
        F.when(ok2 & F.col("has_body"), F.lit("ok"))
        .when(ok2, F.lit("empty"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status.between(500, 599), F.lit("server_errors"))
        .otherwise(F.lit("other"))
    )
    k = pages.select("feed_url", tx.utc_hour("fetched_at").alias("hour"), kind.alias("kind"))
    return k.groupBy("feed_url", "hour").agg(
        F.count(F.lit(1)).alias("fetches"),
        *[F.count_if(F.col("kind") == n).alias(n) for n in
          ["ok", "empty", "rate_limited", "server_errors", "other"]],
    )


def fetch_gaps(pages: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """Per feed, consecutive successful fetches further apart than ``max_gap_seconds``.

    A feed's history is sorted day by day. What lies between two days needs only
    one row for each of them: its first and last success and its failures.
    """
    from pyspark.sql.window import Window

    ok = is_2xx("status") & F.col("has_body")
    day = Window.partitionBy("feed_url", "day").orderBy("fetched_at", "fetch_seq")
    failed = F.sum((~ok).cast("long"))
    fetches = pages.select(
        "feed_url", "fetched_at", "fetch_seq", "status", "has_body", F.to_date("fetched_at").alias("day"),
    ).withColumn("failed", failed.over(day.rowsBetween(Window.unboundedPreceding, 0)))
    # ``failed`` counts the day's failures up to a fetch, so two successes differ by those between them.
    within = fetches.filter(ok).select(
        "feed_url", F.struct("fetched_at", "failed").alias("a"), F.lead(F.struct("fetched_at", "failed")).over(day).alias("b"),
    )

    order = F.when(ok, F.struct("fetched_at", "fetch_seq"))
    days = Window.partitionBy("feed_url").orderBy("day")
    before = F.coalesce(F.sum("n_failed").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = fetches.groupBy("feed_url", "day").agg(
        failed.alias("n_failed"),
        F.min_by(F.struct("fetched_at", "failed"), order).alias("first"), F.max_by(F.struct("fetched_at", "failed"), order).alias("last"),
    ).withColumn("before", before).filter(F.col("first").isNotNull())

    def in_all(end: str) -> Column:
        return F.struct(F.col(end)["fetched_at"].alias("fetched_at"), (F.col(end)["failed"] + F.col("before")).alias("failed"))

    across = ends.select("feed_url", in_all("last").alias("a"), F.lead(in_all("first")).over(days).alias("b"))
    return within.unionByName(across).filter(F.col("b").isNotNull()).select(
        "feed_url", F.col("a.fetched_at").alias("gap_start"), F.col("b.fetched_at").alias("gap_end"),
        tx.seconds_between("b.fetched_at", "a.fetched_at").alias("gap_seconds"),
        (F.col("b.failed") - F.col("a.failed")).alias("failed_between"),
    ).filter(F.col("gap_seconds") > F.lit(float(max_gap_seconds)))


def feed_id_sets(pages: DataFrame) -> DataFrame:
    return sightings(pages).filter(valid_id()).select("feed_url", "id").distinct()


def feed_overlap(pages: DataFrame) -> DataFrame:
    """Distinct ids per feed and shared between each pair of feeds, with Jaccard.

    Every two feeds with sightings give a row, also if they share no id. Shared
    ids come from an equi-join on id of the distinct (feed, id) rows; an id sits in
    at most one row per feed, so the join emits at most one pair per feed pair and id.
    """
    ids = feed_id_sets(pages)
    sizes = ids.groupBy("feed_url").agg(F.count(F.lit(1)).alias("n"))
    a = ids.select(F.col("feed_url").alias("feed_a"), "id")
    b = ids.select(F.col("feed_url").alias("feed_b"), "id")
    shared = (
        a.join(b, "id").filter(F.col("feed_a") < F.col("feed_b"))
        .groupBy("feed_a", "feed_b").agg(F.count(F.lit(1)).alias("shared"))
    )
    # One row for each feed: a list of the feeds polled, however many posts they hold.
    feeds = sizes.agg(F.collect_list(F.struct("feed_url", "n")).alias("feeds"))
    pairs = feeds.select(F.explode("feeds").alias("a"), "feeds").select("a", F.explode("feeds").alias("b")) \
        .filter(F.col("a.feed_url") < F.col("b.feed_url")) \
        .select(F.col("a.feed_url").alias("feed_a"), F.col("b.feed_url").alias("feed_b"),
                F.col("a.n").alias("ids_a"), F.col("b.n").alias("ids_b"))
    return pairs.join(shared, ["feed_a", "feed_b"], "left").fillna(0, ["shared"]).select(
        "feed_a", "feed_b", "ids_a", "ids_b", "shared",
        (F.col("shared") / (F.col("ids_a") + F.col("ids_b") - F.col("shared"))).alias("jaccard"),
    )


def post_sighting_history(pages: DataFrame) -> DataFrame:
    """Per post: first and last sighting, counts of sightings, fetches and feeds, score moves.

    Aggregates in two steps, first per (id, fetch) and then per id, so distinct
    fetches are counted without collecting them and a hot id is pre-reduced.
    """
    s = flatten_sightings(pages).filter(valid_id())
    per_fetch = s.groupBy("id", "fetch_seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("feed_url").alias("feed_url"),
        F.first("fetched_at").alias("fetched_at"),
        F.max("pos").alias("max_pos"),
        F.min("pos").alias("min_pos"),
        F.max_by("score", "pos").alias("score_at_max_pos"),
        F.min_by("score", "pos").alias("score_at_min_pos"),
    )
    return per_fetch.groupBy("id").agg(
        F.min_by("fetched_at", "fetch_seq").alias("first_seen_at"),
        F.max_by("fetched_at", "fetch_seq").alias("last_seen_at"),
        F.sum("n").alias("sightings"),
        F.count(F.lit(1)).alias("fetches"),
        F.size(F.collect_set("feed_url")).cast("bigint").alias("feeds"),
        F.min_by("score_at_max_pos", "fetch_seq").alias("first_score"),
        F.max_by("score_at_min_pos", "fetch_seq").alias("last_score"),
    )


def feed_freshness(pages: DataFrame) -> DataFrame:
    """Per good page: age of its newest and oldest dated post at fetch time.

    Computed with array functions on each page, without exploding or shuffling children.
    """
    dated = F.filter(F.transform("children", lambda c: c["created_utc"]), lambda x: x.isNotNull())
    fetched = F.unix_micros("fetched_at") / F.lit(1_000_000.0)
    p = good_pages(pages).select("fetch_seq", "feed_url", "fetched_at", dated.alias("d"))
    return p.filter(F.size("d") > 0).select(
        "fetch_seq", "feed_url", "fetched_at",
        F.size("d").cast("int").alias("dated"),
        (fetched - F.array_max("d")).alias("newest_age_seconds"),
        (fetched - F.array_min("d")).alias("oldest_age_seconds"),
    )


def feed_dwell(pages: DataFrame, feed: str = "/hot.json") -> DataFrame:
    """Per post reaching feeds whose URL contains ``feed``: dwell time, appearances, best rank."""
    p = pages.filter(F.col("feed_url").contains(feed))
    s = sightings(p).filter(valid_id())
    per_fetch = s.groupBy("id", "fetch_seq").agg(
        F.first("fetched_at").alias("fetched_at"), F.min("pos").alias("pos"),
    )
    out = per_fetch.groupBy("id").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count(F.lit(1)).alias("appearances"),
        (F.min("pos") + 1).cast("int").alias("best_rank"),
    )
    return out.select(
        "id", "first_at", "last_at", tx.seconds_between("last_at", "first_at").alias("dwell_seconds"),
        "appearances", "best_rank",
    )


def feed_exposure(pages: DataFrame, view: DataFrame) -> DataFrame:
    """Per feed and UTC day, how many listing places posts of each predicted label hold, and their share of all places.

    The label is '' for posts that the store ``view`` lacks. Places are summed by
    post first, so a pinned post meets its label once a feed and day.
    """
    from pyspark.sql.window import Window

    posts = sightings(pages).filter(valid_id()).groupBy("feed_url", tx.utc_day("fetched_at").alias("day"), "id") \
        .agg(F.count(F.lit(1)).alias("n"))
    held = posts.join(view.select("id", "prediction_label"), "id", "left") \
        .groupBy("feed_url", "day", F.coalesce("prediction_label", F.lit("")).alias("label")) \
        .agg(F.sum("n").alias("places"), F.count(F.lit(1)).alias("posts"))
    return held.withColumn("share", F.col("places") / F.sum("places").over(Window.partitionBy("feed_url", "day")))


def listing_field_quality(pages: DataFrame) -> DataFrame:
    """Per feed: good pages, children, and children with fields that would be dropped or defaulted.

    Counts are taken per page with array filters, then summed per feed.
    """
    def n(pred):
        return F.size(F.filter("children", pred)).cast("bigint")

    ws = r"(?U)^[\s\x1c-\x1f]+$"
    per_page = good_pages(pages).select(
        "feed_url",
        F.size("children").cast("bigint").alias("children"),
        n(lambda c: F.coalesce(F.length(c["id"]), F.lit(0)) == 0).alias("missing_id"),
        n(lambda c: c["id"].rlike(ws)).alias("space_id"),
        n(lambda c: c["score"].isNull() | ~tx.is_number_text(c["score"])).alias("bad_score"),
        n(lambda c: c["created_utc"].isNull()).alias("missing_created"),
        n(lambda c: c["author"].isNull() | (c["author"] == "[deleted]")).alias("gone_author"),
        n(lambda c: tx.is_blank(c["title"])).alias("blank_title"),
    )
    cols = ["children", "missing_id", "space_id", "bad_score", "missing_created", "gone_author", "blank_title"]
    return per_page.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(c).alias(c) for c in cols]
    )


def daily_top_posts(pages: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k posts with the highest score sighted that day."""
    from pyspark.sql.window import Window

    s = flatten_sightings(pages).filter(valid_id())
    peak = s.groupBy(tx.utc_day("fetched_at").alias("day"), "id").agg(
        F.max("score").cast("bigint").alias("peak_score")
    )
    w = Window.partitionBy("day").orderBy(F.desc("peak_score"), F.asc("id"))
    ranked = peak.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "id", "peak_score")


def score_velocity(pages: DataFrame) -> DataFrame:
    """Per post seen at two different times: score gained per hour between first and last sighting."""
    s = flatten_sightings(pages).filter(valid_id())
    order = F.struct("fetched_at", "fetch_seq", (-F.col("pos")).alias("np"))
    v = s.groupBy("id").agg(
        F.min_by(F.struct("fetched_at", "score"), order).alias("f"),
        F.max_by(F.struct("fetched_at", "score"), order).alias("l"),
    )
    v = v.filter(F.col("f.fetched_at") != F.col("l.fetched_at"))
    hours = tx.seconds_between("l.fetched_at", "f.fetched_at") / F.lit(3600.0)
    return v.select(
        "id",
        F.col("f.fetched_at").alias("first_at"), F.col("l.fetched_at").alias("last_at"),
        F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
        ((F.col("l.score") - F.col("f.score")) / hours).alias("score_per_hour"),
    )


def approx_distinct_posts_per_feed_day(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed and UTC day: exact good pages and sightings, approximate distinct posts (HyperLogLog)."""
    g = good_pages(pages).select(
        "feed_url", tx.utc_day("fetched_at").alias("day"),
        F.filter("children", lambda c: F.length(c["id"]) > 0).alias("kids"),
    )
    counts = g.groupBy("feed_url", "day").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum(F.size("kids")).cast("bigint").alias("sightings"),
    )
    ids = g.select("feed_url", "day", F.explode("kids").alias("c")).groupBy("feed_url", "day").agg(
        F.approx_count_distinct(F.col("c.id"), rsd).cast("bigint").alias("posts")
    )
    return counts.filter(F.col("sightings") > 0).join(ids, ["feed_url", "day"]).select(
        "feed_url", "day", "fetches", "sightings", "posts",
    )


def anti_join_seen_ids(events: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """First-seen events whose id is not among ``seen_ids`` (column ``id``), exact match.

    The history of seen ids grows without end while a load's events don't, so a
    filter of fixed size over the events' ids goes through the history where it
    is read. Only seen ids that an event may have are shuffled and joined.
    """
    from newsflow.session import work_root

    work_root(events.sparkSession)
    events = events.checkpoint()  # the filter and the join read them
    asked = with_may_hold(seen_ids, id_filter(events)).filter("may_hold").select("id")
    return events.join(asked, "id", "left_anti")
