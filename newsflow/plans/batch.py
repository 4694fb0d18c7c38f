"""Batch jobs over a folder of landed tables, one function per job.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs with side outputs (topic records, quarantine tables, store writes,
snapshots, saved models) write them under the session's work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.operators import classify as cl
from newsflow.operators import dashboard as db
from newsflow.operators import evaluate as ev
from newsflow.operators import listing as ls
from newsflow.operators import similarity as sim
from newsflow.operators import store as st
from newsflow.operators import topic as tp
from newsflow.session import new_work_dir, prepare
from newsflow.sources import tables
from newsflow.sources.keyed_store import ROW_COLUMNS, KeyedStore
from newsflow.sources.model_registry import ModelRegistry
from newsflow.streaming import jobs
from newsflow.streaming.sources import file_stream


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return ls.parse_pages(tables.listing_pages(prepare(spark), folder))


def _pages_parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed pages as a written table, for jobs that read them more than once."""
    path = new_work_dir(spark, "parsed-pages")
    _pages(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def _view(spark: SparkSession, folder: str, cells=None) -> DataFrame:
    return st.store_view(tables.store_puts(prepare(spark), folder), cells)


DASHBOARD_CELLS = ["subreddit", "prediction_label", "prediction_confidence"]


# ---------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, raw_pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest landed pages: events, topic records, quarantined pages and the per-fetch log.

    Writes ``events``, ``topic`` (key = id, value = event JSON), ``quarantine``
    (with raw bodies) and ``fetch_log`` under ``out_dir``; returns their paths.
    """
    paths = {n: os.path.join(out_dir, n) for n in ("pages", "events", "topic", "quarantine", "fetch_log")}
    # Bodies are most of the bytes: parse them once into a pruned table that every output reads.
    ls.parse_pages(raw_pages, keep_bad_body=True).write.mode("overwrite").parquet(paths["pages"])
    pages = spark.read.parquet(paths["pages"])
    ls.first_seen_events(pages).write.mode("overwrite").parquet(paths["events"])
    events = spark.read.parquet(paths["events"])
    ls.events_to_topic_records(events).write.mode("overwrite").parquet(paths["topic"])
    ls.quarantined_pages_with_body(pages).write.mode("overwrite").parquet(paths["quarantine"])
    ls.new_posts_per_fetch(pages).write.mode("overwrite").parquet(paths["fetch_log"])
    return paths


def ingest_pages_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen news events from landed pages, as published to the topic."""
    prepare(spark)
    paths = run_ingest(spark, tables.listing_pages(spark, folder), new_work_dir(spark, "ingest"))
    return spark.read.parquet(paths["events"]).select(*ls.EVENT_COLUMNS)


def flatten_listing_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return ls.flatten_sightings(_pages(spark, folder))


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable pages with the reason; a side table keeps them with their raw bodies."""
    pages = ls.parse_pages(tables.listing_pages(prepare(spark), folder), keep_bad_body=True)
    side_table = new_work_dir(spark, "quarantined-pages")
    ls.quarantined_pages_with_body(pages).write.parquet(side_table)
    return spark.read.parquet(side_table).drop("body")


def new_posts_per_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return ls.new_posts_per_fetch(_pages_parsed_once(spark, folder))


def anti_join_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen posts of the landed pages that the topic has not published yet."""
    events = ls.first_seen_events(_pages(spark, folder)).select("id", "fetch_seq", "pos", "feed_url")
    seen = tables.news_topic(spark, folder).filter(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("id"))
    return ls.anti_join_seen_ids(events, seen)


def fetch_status_by_feed_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ls.fetch_status_by_feed_hour(_pages(spark, folder))


def fetch_gaps(spark: SparkSession, folder: str, max_gap_seconds: float = 600.0) -> DataFrame:
    return ls.fetch_gaps(_pages(spark, folder), max_gap_seconds)


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return ls.feed_overlap(_pages(spark, folder))


def post_sighting_history(spark: SparkSession, folder: str) -> DataFrame:
    return ls.post_sighting_history(_pages(spark, folder))


def feed_exposure_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each feed's listing places is held by posts called fake or real, day by day."""
    return ls.feed_exposure(_pages(spark, folder), _view(spark, folder, ["prediction_label"]))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return ls.feed_freshness(_pages(spark, folder))


def hot_feed_dwell(spark: SparkSession, folder: str, feed: str = "/hot.json") -> DataFrame:
    # Other feeds' bodies are never parsed.
    raw = tables.listing_pages(prepare(spark), folder).filter(F.col("feed_url").contains(feed))
    return ls.feed_dwell(ls.parse_pages(raw), feed)


def listing_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    return ls.listing_field_quality(_pages(spark, folder))


def daily_top_posts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ls.daily_top_posts(_pages(spark, folder), k)


def score_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return ls.score_velocity(_pages(spark, folder))


def approx_distinct_posts_per_feed_day(spark: SparkSession, folder: str) -> DataFrame:
    return ls.approx_distinct_posts_per_feed_day(_pages_parsed_once(spark, folder))


def end_to_end_headline_summary(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """From landed pages to the headline numbers: posts, fake, real, unknown, error, mean confidence."""
    events = ls.first_seen_events(_pages(spark, folder))
    scored = cl.classify(events.select("id", "title"), "title", model or cl.HashModel())
    lab = F.col("prediction_label")
    return scored.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(lab == "LABEL_1").alias("fake"),
        F.count_if(lab == "LABEL_0").alias("real"),
        F.count_if(lab == cl.UNKNOWN).alias("unknown"),
        F.count_if(lab == cl.ERROR).alias("error"),
        F.coalesce(F.avg("prediction_confidence"), F.lit(0.0)).alias("mean_confidence"),
    )


# ---------------------------------------------------------------- topic

def topic_inspect(spark: SparkSession, folder: str) -> DataFrame:
    return tp.topic_inspect(tables.news_topic(prepare(spark), folder))


def parse_topic_events(spark: SparkSession, folder: str) -> DataFrame:
    return tp.parse_events(tables.news_topic(prepare(spark), folder)).drop("key")


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that cannot become store rows; also written with raw values to a side table."""
    prepare(spark)
    out = new_work_dir(spark, "quarantine-messages")
    tp.quarantine_reasons(tables.news_topic(spark, folder)).write.parquet(out)
    return spark.read.parquet(out).drop("value")


def topic_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return tp.topic_integrity(tables.news_topic(prepare(spark), folder))


def late_messages(spark: SparkSession, folder: str, threshold_seconds: float = 600.0) -> DataFrame:
    return tp.late_records(tables.news_topic(prepare(spark), folder), threshold_seconds)


def resend_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    return tp.resend_score_changes(tables.news_topic(prepare(spark), folder))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tp.ingest_lag_quantiles(tables.news_topic(prepare(spark), folder))


def approx_distinct_authors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return tp.approx_distinct_authors_by_day(tables.news_topic(prepare(spark), folder))


def approx_top_authors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return tp.top_authors(tables.news_topic(prepare(spark), folder), k)


def community_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return tp.community_daily_rank(tables.news_topic(prepare(spark), folder))


def posting_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return tp.posting_hour_heatmap(tables.news_topic(prepare(spark), folder))


def hourly_first_seen_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tp.hourly_first_seen_counts(tables.news_topic(prepare(spark), folder))


def topic_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids published but never stored, and stored but never published."""
    t = tp.topic_ids(tables.news_topic(prepare(spark), folder)).withColumnRenamed("last_seen", "t_seen")
    s = st.store_ids(tables.store_puts(spark, folder)).withColumnRenamed("last_seen", "s_seen")
    j = t.join(s, "id", "full_outer")
    j = j.filter(F.col("t_seen").isNull() | F.col("s_seen").isNull())
    return j.select(
        "id", F.col("t_seen").isNotNull().alias("in_topic"), F.col("s_seen").isNotNull().alias("in_store"),
        F.coalesce("t_seen", "s_seen").alias("last_seen"),
    )


# ---------------------------------------------------------------- classify and store

def classified_topic_rows(spark: SparkSession, topic: DataFrame, model=None) -> DataFrame:
    """Latest row per id of the topic, classified by title (the store rows of one full pass)."""
    rows = tp.latest_store_rows(topic)
    return cl.classify(rows, "title", model or cl.HashModel())


def classify_topic_to_store(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Classify the whole topic and upsert it into a new keyed store; returns the store's rows."""
    prepare(spark)
    scored = classified_topic_rows(spark, tables.news_topic(spark, folder), model)
    store = KeyedStore(spark, new_work_dir(spark, "store"))
    store.upsert(scored, run=0, batch_id=0)
    return store.read_latest()


def _topic_stream(spark: SparkSession, folder: str, fail_on_data_loss: bool = True) -> DataFrame:
    # A table in a single file can only be streamed by a pattern that matches it.
    return file_stream(spark, os.path.join(folder, "news_topic.parque[t]"), "news_topic", fail_on_data_loss=fail_on_data_loss)


def stored_view(spark: SparkSession, folder: str) -> KeyedStore:
    """A new keyed store that holds what the put log in ``folder`` shows."""
    cells = st.decoded_view(st.latest_cells(tables.store_puts(spark, folder)))
    store = KeyedStore(spark, new_work_dir(spark, "store"))
    # Before any topic record, so that every record wins over these rows.
    store.upsert(cells.select(
        *[tx.number_or_zero(c).alias(c) if c == "prediction_confidence" else F.col(c) for c in ROW_COLUMNS],
        F.lit(-1).cast("long").alias("offset")), run=0, batch_id=0)
    return store


def replay_topic_into_store(
    spark: SparkSession, folder: str, model=None, store: KeyedStore | None = None, fail_on_data_loss: bool = True,
) -> DataFrame:
    """Replay the whole topic with another model into ``store``, by default one with the put log's view.

    The replay streams the topic from its start with a checkpoint of its own.
    Readers see the store as it was until the replay has ended, then all its rows
    at once. Ids it does not produce keep their stored cells.
    """
    prepare(spark)
    store = store or stored_view(spark, folder)
    jobs.replay_topic(_topic_stream(spark, folder, fail_on_data_loss), store, new_work_dir(spark, "replay-checkpoint"), model or cl.HashModel())
    return store.read_latest()


def shadow_replay_comparison(spark: SparkSession, folder: str, model=None, fail_on_data_loss: bool = True) -> DataFrame:
    """Try ``model`` on the whole topic in a store of its own, and count how its labels differ from the live store's."""
    shadow = KeyedStore(spark, new_work_dir(prepare(spark), "shadow-store"))
    jobs.replay_topic(_topic_stream(spark, folder, fail_on_data_loss), shadow, new_work_dir(spark, "shadow-checkpoint"), model or cl.HashModel())
    live = _view(spark, folder, ["prediction_label", "prediction_confidence"]).select("id", "prediction_label", "prediction_confidence")
    return st.label_differences(live, shadow.read_latest().withColumn("prediction_label", tx.normalize_label("prediction_label")))


def put_rows(spark: SparkSession, puts: DataFrame, rows: DataFrame, into: str) -> DataFrame:
    """Append ``rows`` to the put log in folder ``into``; gives the puts this added."""
    last = puts.agg(F.max("put_seq")).first()[0] or 0
    st.new_puts(rows, puts).write.mode("append").parquet(into)
    return spark.read.schema(tables.STORE_PUTS).parquet(into).filter(F.col("put_seq") > last)


def upsert_puts(spark: SparkSession, puts: DataFrame, rows: DataFrame, into: str) -> DataFrame:
    """Append ``rows`` to the put log in folder ``into`` and read back what the store now holds for their keys."""
    added = put_rows(spark, puts, rows, into)
    keys = added.select("row_key").distinct()
    return st.decoded_view(st.latest_cells(puts.unionByName(added).join(keys, "row_key", "left_semi")))


def _missing_posts(spark: SparkSession, folder: str, puts: DataFrame, model) -> DataFrame:
    """Published posts without a put, classified."""
    stored = puts.select(F.col("row_key").cast("string").alias("id")).distinct()
    rows = tp.latest_store_rows(tables.news_topic(spark, folder)).join(stored, "id", "left_anti")
    return cl.classify(rows, "title", model or cl.HashModel()).withColumn("row_key", F.encode("id", "UTF-8"))


def _failed_predictions(puts: DataFrame, model) -> DataFrame:
    """New predictions for stored posts whose last one is ERROR."""
    cells = ["title", "prediction_label"]
    v = st.decoded_view(st.latest_cells(puts, cells), cells)
    err = v.filter(tx.to_upper(tx.strip_ws("prediction_label")) == "ERROR").select("row_key", "title")
    return cl.classify(err, "title", model or cl.HashModel()).drop("title")


def backfill_missing_ids(spark: SparkSession, folder: str, model=None, into: str | None = None) -> DataFrame:
    """Classify topic posts the store never received and put them into it.

    The puts are appended to the put log in folder ``into``. Name the store's own
    ``store_puts.parquet`` folder there and every later read sees them; by default
    they get a folder of their own, to be added to the store after a look at them.
    """
    puts = tables.store_puts(prepare(spark), folder)
    scored = _missing_posts(spark, folder, puts, model)
    return upsert_puts(spark, puts, scored, into or new_work_dir(spark, "backfill-puts")).select(
        *[tx.number_or_zero(c).alias(c) if c == "prediction_confidence" else c for c in ROW_COLUMNS])


def rescore_error_rows(spark: SparkSession, folder: str, model=None, into: str | None = None) -> DataFrame:
    """Classify stored posts again whose prediction is ERROR, and put the results into the store.

    ``into`` is the put log they are appended to, as in :func:`backfill_missing_ids`.
    """
    puts = tables.store_puts(prepare(spark), folder)
    scored = _failed_predictions(puts, model)
    return upsert_puts(spark, puts, scored, into or new_work_dir(spark, "rescored-puts")).select(
        "id", "title", "prediction_label", tx.number_or_zero("prediction_confidence").alias("prediction_confidence"))


def repair_store(spark: SparkSession, folder: str, model=None, into: str | None = None) -> DataFrame:
    """Add published posts that the store lacks and classify failed ones again, in one write; gives the whole repaired store.

    ``repair`` tells what was done to each post. ``into`` is the put log the repairs
    are appended to, as in :func:`backfill_missing_ids`.
    """
    puts = tables.store_puts(prepare(spark), folder)
    path = new_work_dir(spark, "repairs")
    _missing_posts(spark, folder, puts, model).withColumn("repair", F.lit("added")).unionByName(
        _failed_predictions(puts, model).withColumn("repair", F.lit("rescored")), allowMissingColumns=True).write.parquet(path)
    repairs = spark.read.parquet(path)
    store = puts.unionByName(put_rows(spark, puts, repairs, into or new_work_dir(spark, "repaired-puts")))
    view = st.store_view(store, ["title", "prediction_label", "prediction_confidence"])
    return view.join(repairs.select("row_key", "repair"), "row_key", "left").select(
        "id", "title", "prediction_label", "prediction_confidence", F.coalesce("repair", F.lit("none")).alias("repair"))


def refresh_store_engagement(spark: SparkSession, folder: str, into: str | None = None) -> DataFrame:
    """Bring stored scores and comment counts up to date with sightings later than a post's last put.

    The new numbers are puts as old as their sighting, so they never hide a newer
    put, and a second run finds nothing to do. ``into`` is the put log they are
    appended to, as in :func:`backfill_missing_ids`.
    """
    puts = tables.store_puts(prepare(spark), folder)
    numbers = ["score", "num_comments"]
    stored = st.typed_view(st.decoded_view(st.latest_cells(puts, numbers), numbers)).select(
        "row_key", F.col("row_key").cast("string").alias("id"), "last_version", *[F.col(c).alias(f"old_{c}") for c in numbers])
    path = new_work_dir(spark, "engagement")
    stored.join(ls.latest_engagement(_pages(spark, folder)), "id").withColumn("version", F.unix_millis("seen_at")) \
        .filter("version > last_version").write.parquet(path)
    fresh = spark.read.parquet(path)
    put_rows(spark, puts, fresh.select("row_key", "version", *numbers), into or new_work_dir(spark, "engagement-puts"))
    return fresh.select("id", "seen_at", *[c for n in numbers for c in (f"old_{n}", F.coalesce(F.col(n).cast("double"), f"old_{n}").alias(n))])


def classify_labelled_titles(spark: SparkSession, folder: str, model=None) -> DataFrame:
    labels = tables.headline_labels(prepare(spark), folder).select("label_id", "title")
    return cl.classify(labels, "title", model or cl.HashModel())


def parse_scoring_replies(spark: SparkSession, folder: str) -> DataFrame:
    return cl.scoring_results(tables.scoring_calls(prepare(spark), folder)).select(
        "call_id", "post_id", "label", "confidence", "blank_text"
    )


def scoring_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cl.scoring_health_by_hour(tables.scoring_calls(prepare(spark), folder))


def scoring_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cl.scoring_latency_quantiles(tables.scoring_calls(prepare(spark), folder))


# ---------------------------------------------------------------- store reads

def scan_store_latest(spark: SparkSession, folder: str) -> DataFrame:
    return st.scan_store_latest(tables.store_puts(prepare(spark), folder))


def compact_store_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compact snapshot as a table and read it back."""
    prepare(spark)
    out = new_work_dir(spark, "snapshot")
    st.compact_snapshot(tables.store_puts(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def store_as_of(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    return st.store_as_of(tables.store_puts(prepare(spark), folder), as_of_ms)


def store_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return st.store_row_count(tables.store_puts(prepare(spark), folder))


def first_n_by_key(spark: SparkSession, folder: str, n: int = 300) -> DataFrame:
    return st.first_n_by_key(tables.store_puts(prepare(spark), folder), n)


def store_put_history(spark: SparkSession, folder: str) -> DataFrame:
    return st.store_put_history(tables.store_puts(prepare(spark), folder))


def label_flips_between_puts(spark: SparkSession, folder: str) -> DataFrame:
    return st.label_flips(tables.store_puts(prepare(spark), folder))


def label_share_by_write_day(spark: SparkSession, folder: str) -> DataFrame:
    return st.label_share_by_write_day(tables.store_puts(prepare(spark), folder))


# ---------------------------------------------------------------- dashboard

def dashboard_kpis(spark, folder, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, DASHBOARD_CELLS)
    return db.kpis(db.filter_dashboard(v, labels, subreddits, min_confidence))


def label_distribution(spark, folder, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, DASHBOARD_CELLS)
    return db.label_distribution(db.filter_dashboard(v, labels, subreddits, min_confidence))


def subreddit_counts(spark, folder, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, DASHBOARD_CELLS)
    return db.subreddit_counts(db.filter_dashboard(v, labels, subreddits, min_confidence))


def confidence_histogram(spark, folder, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, DASHBOARD_CELLS)
    return db.confidence_histogram(db.filter_dashboard(v, labels, subreddits, min_confidence))


def top_subreddits(spark, folder, k=10, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, DASHBOARD_CELLS)
    return db.top_subreddits(db.filter_dashboard(v, labels, subreddits, min_confidence), k)


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    return db.distinct_values(_view(spark, folder, ["prediction_label"]), "prediction_label", "label")


def distinct_subreddits(spark: SparkSession, folder: str) -> DataFrame:
    return db.distinct_values(_view(spark, folder, ["subreddit"]), "subreddit", "subreddit")


FEED_CELLS = ["source", "subreddit", "title", "score", "num_comments", "url", "ingested_at",
              "prediction_label", "prediction_confidence"]


def live_feed(spark, folder, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, FEED_CELLS)
    return db.live_feed(db.filter_dashboard(v, labels, subreddits, min_confidence))


def recent_articles(spark, folder, k=20, labels=None, subreddits=None, min_confidence=0.0) -> DataFrame:
    v = _view(spark, folder, FEED_CELLS)
    return db.recent_articles(db.filter_dashboard(v, labels, subreddits, min_confidence), k)


def label_share_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return db.label_share_by_subreddit(_view(spark, folder, ["subreddit", "prediction_label"]))


def label_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return db.label_counts_by_day(_view(spark, folder, ["ingested_at", "prediction_label", "prediction_confidence"]))


def author_fake_share(spark: SparkSession, folder: str, min_posts: int = 1) -> DataFrame:
    return db.author_fake_share(_view(spark, folder, ["author", "prediction_label"]), min_posts)


def approx_score_quantiles_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return db.score_quantiles_by_label(_view(spark, folder, ["score", "prediction_label"]))


def sample_for_review(spark: SparkSession, folder: str, k: int = 50, seed: int = 0) -> DataFrame:
    v = _view(spark, folder, ["title", "subreddit", "url", "prediction_label"])
    return db.sample_for_review(v, k, seed)


# ---------------------------------------------------------------- verdicts and models

def evaluate_predictions_against_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    v = _view(spark, folder, ["prediction_label"])
    return ev.evaluate_predictions(v, tables.headline_labels(spark, folder))


def match_headlines_to_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts that stored posts inherit from equal headlines judged before."""
    return ev.known_verdicts(_view(spark, folder, ["title", "prediction_label"]), tables.headline_labels(spark, folder))


def calibration_by_confidence_bin(spark: SparkSession, folder: str) -> DataFrame:
    v = _view(spark, folder, ["prediction_label", "prediction_confidence"])
    return ev.calibration(v, tables.headline_labels(spark, folder))


def verdict_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.verdict_conflicts(tables.headline_labels(prepare(spark), folder))


def fit_headline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the headline model on the labelled titles (saved for later scoring); score the held-out set."""
    prepare(spark)
    model_dir = new_work_dir(spark, "headline-model")
    return ev.fit_and_score_headlines(tables.headline_labels(spark, folder), model_path=model_dir)


def retrain_and_promote_classifier(spark: SparkSession, folder: str, registry: ModelRegistry | None = None) -> DataFrame:
    """Fit a new headline model on the verdicts and make it current in ``registry`` if it beats the store's predictions."""
    registry = registry or ModelRegistry(spark, new_work_dir(prepare(spark), "headline-models"))
    model, found = ev.retrain(_view(spark, folder, ["prediction_label"]), tables.headline_labels(spark, folder))
    if found.is_better:
        registry.adopt(registry.save(model), **found._asdict())
    return spark.createDataFrame(
        [(*found, found.is_better)], "test_rows bigint, current_accuracy double, new_accuracy double, adopted boolean")


# ---------------------------------------------------------------- headline text

def title_token_counts_by_label(spark: SparkSession, folder: str, min_posts: int = 1) -> DataFrame:
    return sim.title_token_counts(_view(spark, folder, ["title", "prediction_label"]), min_posts)


def duplicate_titles_across_ids(spark: SparkSession, folder: str) -> DataFrame:
    return sim.duplicate_titles(sim.view_titles(tables.store_puts(prepare(spark), folder)))


def near_duplicate_title_pairs(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return sim.near_duplicate_pairs(sim.view_titles(tables.store_puts(prepare(spark), folder)), threshold)


def repost_clusters(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return sim.repost_clusters(sim.view_titles(tables.store_puts(prepare(spark), folder)), threshold)


def headline_topic_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return sim.topic_clusters(_view(spark, folder, ["title", "prediction_label"]), k)
