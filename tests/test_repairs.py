"""Cases on made-up rows: global ranks, batch models, polling restarts, feed pairs and malformed records."""

import datetime as dt
import json
from newsflow.operators.classify import BatchModel, classify
from newsflow.operators.listing import events_to_topic_records, feed_overlap, first_seen_events, parse_pages
from newsflow.operators import topic as topic_jobs
from newsflow.operators.topic import parse_events, quarantine_reasons

T0 = dt.datetime(2026, 2, 2, 10)


def test_only_the_title_a_batch_model_fails_on_is_an_error(spark):
    def load():
        def predict(texts):
            if any("broken" in t for t in texts):
                raise RuntimeError("made up for the test")
            return [("LABEL_1", 0.75)] * len(texts)

        return predict

    titles = spark.createDataFrame([("calm",), (" ",), ("broken",), (None,), ("other",)], "title string").coalesce(1)
    found = {r.title: (r.prediction_label, r.prediction_confidence) for r in classify(titles, "title", BatchModel(load)).collect()}
    assert found == {"calm": ("LABEL_1", 0.75), "other": ("LABEL_1", 0.75), "broken": ("ERROR", 0.0),
                     " ": ("UNKNOWN", 0.0), None: ("UNKNOWN", 0.0)}


def test_text_after_an_object_makes_a_record_invalid(spark):
    values = ['{"id":"a"}', '{"id":"a"} x', '{"id":"a"},{"id":"b"}', '[{"id":"a"}]', ' {"id":"b"} ', "null", "", None]
    topic = spark.createDataFrame(
        [(None, None if v is None else v.encode(), 0, i, None) for i, v in enumerate(values)],
        "key binary, value binary, partition int, offset long, timestamp timestamp")
    assert {r.offset: r.reason for r in quarantine_reasons(topic).collect()} == {
        1: "not_json", 2: "not_json", 3: "not_json", 5: "not_json", 6: "not_json", 7: "null_value"}
    assert {r.offset for r in parse_events(topic).filter("id is not null").collect()} == {0, 4}


def test_jobs_that_want_string_ids_pass_over_numbers(spark):
    values = ['{"id":5,"author":"x","created_utc":3600}', '{"id":"5","author":"x","created_utc":3600}', '{"id":"a","author":7,"created_utc":"x"}',
              '{"id":"1e5","author":"true","created_utc":0} ', '{"id":{"id":"b"},"author":"x"}', '{"id":true}', '{"id":"c","created_utc":1} x', '{"author":"x"}']
    topic = spark.createDataFrame(
        [(bytearray(b"key"), bytearray(v.encode()), 0, i, T0) for i, v in enumerate(values)],
        "key binary, value binary, partition int, offset long, timestamp timestamp")
    assert [r.offset for r in topic_jobs.text_events(topic).orderBy("offset").collect()] == [1, 2, 3]
    assert [r.offset for r in topic_jobs.text_events(topic, "author").orderBy("offset").collect()] == [1, 3]
    assert sorted(r.id for r in topic_jobs.topic_ids(topic).collect()) == ["1e5", "5", "a"]
    assert sum(r.posts for r in topic_jobs.posting_hour_heatmap(topic).collect()) == 2
    assert topic_jobs.ingest_lag_quantiles(topic).first().records == 3
    assert topic_jobs.topic_integrity(topic).first().key_mismatch == 3
    assert {r.author: r.posts for r in topic_jobs.top_authors(topic).collect()} == {"x": 1, "true": 1}
