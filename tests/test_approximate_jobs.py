"""Approximate, sampled and learned results against exact ones, and the dashboard's filters."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsflow.operators import dashboard, listing, topic
from newsflow.plans import batch
from newsflow.sources import tables


def near_rank(value, values, q, error):
    """Whether ``value`` is among ``values`` and close to their q-quantile by rank."""
    values = sorted(values)
    wanted, slack = math.ceil(q * len(values)), max(1, error * len(values))
    return any(v == value and abs(i - wanted) <= slack for i, v in enumerate(values, 1))


def test_latency_quantiles_are_near_the_exact_ranks(spark, small):
    by_day = defaultdict(list)
    for r in tables.scoring_calls(spark, small).select(F.to_date("called_at").alias("day"), "latency_ms").collect():
        by_day[r.day].append(r.latency_ms)
    found = batch.scoring_latency_quantiles(spark, small).collect()
    assert {r.day: r.calls for r in found} == {d: len(v) for d, v in by_day.items()}
    for r in found:
        assert all(near_rank(r[c], by_day[r.day], q, 0.005) for c, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)))


def test_score_quantiles_are_near_the_exact_ranks(spark, small):
    by_label = defaultdict(list)
    for r in batch.scan_store_latest(spark, small).collect():
        by_label[r.prediction_label].append(r.score)
    found = batch.approx_score_quantiles_by_label(spark, small).collect()
    assert {r.label: r.posts for r in found} == {k: len(v) for k, v in by_label.items()}
    for r in found:
        assert near_rank(r.p50, by_label[r.label], 0.5, 0.01) and near_rank(r.p90, by_label[r.label], 0.9, 0.01)


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 100 else 0.03 * exact)


def test_distinct_counts_are_close(spark, small):
    events = topic.valid_events(tables.news_topic(spark, small)).filter(F.length("author") > 0)
    exact = {r.day: r.n for r in events.groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("author").alias("n")).collect()}
    found = {r.day: r.authors for r in batch.approx_distinct_authors_by_day(spark, small).collect()}
    assert found.keys() == exact.keys() and all(close(found[d], n) for d, n in exact.items())

    seen = listing.sightings(listing.parse_pages(tables.listing_pages(spark, small))).filter(listing.valid_id())
    exact = {(r.feed_url, r.day): r.n for r in seen.groupBy("feed_url", F.to_date("fetched_at").alias("day"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    found = {(r.feed_url, r.day): r.posts for r in batch.approx_distinct_posts_per_feed_day(spark, small).collect()}
    assert found.keys() == exact.keys() and all(close(found[d], n) for d, n in exact.items())


def test_samples_have_the_asked_size_for_each_label(spark, small):
    sizes = Counter(r.prediction_label for r in batch.scan_store_latest(spark, small).collect())
    rows = batch.sample_for_review(spark, small, k=7, seed=3).collect()
    assert Counter(r.label for r in rows) == {label: min(7, n) for label, n in sizes.items()}
    assert len({r.id for r in rows}) == len(rows)
    assert sorted(rows) == sorted(batch.sample_for_review(spark, small, k=7, seed=3).collect())


def test_headline_classifier_beats_the_majority(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    verdicts = {r.label_id: r.v for r in tables.headline_labels(spark, folder)
                .select("label_id", F.upper(F.trim("verdict")).alias("v")).filter("v in ('FAKE', 'REAL') and label_id % 5 = 0").collect()}
    found = {r.label_id: r.predicted for r in batch.fit_headline_classifier(spark, folder).collect()}
    assert found.keys() == verdicts.keys()
    assert sum(found[i] == v for i, v in verdicts.items()) > max(Counter(verdicts.values()).values())


@pytest.mark.parametrize("labels, subreddits, least, ids", [
    (None, None, 0.0, "abcd"), (["FAKE"], None, 0.0, "ab"), ([], None, 0.0, ""), (None, ["x"], 0.0, "ac"),
    (None, [], 0.0, ""), (None, None, 0.5, "bcd"), (["FAKE", "REAL"], ["x"], 0.5, "c"),
])
def test_dashboard_filters(spark, labels, subreddits, least, ids):
    view = spark.createDataFrame(
        [("a", "FAKE", "x", 0.2), ("b", "FAKE", "y", 0.5), ("c", "REAL", "x", 0.9), ("d", "ERROR", "y", 0.6)],
        "id string, prediction_label string, subreddit string, prediction_confidence double")
    assert sorted(r.id for r in dashboard.filter_dashboard(view, labels, subreddits, least).collect()) == list(ids)
