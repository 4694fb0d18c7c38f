"""Store reads and page ingest on small made-up rows with the awkward cases."""

import datetime as dt
import json

from pyspark.sql import functions as F

from newsflow.operators import listing as ls
from newsflow.operators import store as st
from newsflow.sources.tables import LISTING_PAGES, STORE_PUTS


def puts_df(spark, rows):
    """rows: (put_seq, key, version, {cell: text-or-bytes-or-None})"""
    out = []
    for seq, key, version, cells in rows:
        vals = []
        for f in STORE_PUTS.fields[3:]:
            v = cells.get(f.name)
            vals.append(bytearray(v.encode() if isinstance(v, str) else v) if v is not None else None)
        out.append((seq, bytearray(key.encode()), version, *vals))
    return spark.createDataFrame(out, STORE_PUTS)


def test_latest_cell_wins_per_cell_with_put_seq_breaking_version_ties(spark):
    p = puts_df(spark, [
        (1, "a", 100, {"title": "old", "prediction_label": "LABEL_0", "prediction_confidence": "0.6"}),
        (2, "a", 200, {"title": "new", "prediction_label": None, "prediction_confidence": None}),
        (3, "a", 200, {"title": "retry", "prediction_label": None}),
        (4, "b", 50, {"title": b"bad\xffbyte", "prediction_label": " label_1 ", "prediction_confidence": "1.0E-4"}),
        (5, "b", 40, {"title": "older but later", "prediction_label": "LABEL_0"}),
    ])
    v = {r.id: r for r in st.store_view(p).collect()}
    assert v["a"].title == "retry" and v["a"].prediction_label == "REAL" and v["a"].prediction_confidence == 0.6
    assert v["a"].source == ""
    assert v["b"].title == "badbyte" and v["b"].prediction_label == "FAKE" and v["b"].prediction_confidence == 1.0e-4


def test_store_as_of_ignores_later_puts(spark):
    p = puts_df(spark, [
        (1, "a", 100, {"title": "first", "prediction_label": "LABEL_0"}),
        (2, "a", 300, {"title": "replayed", "prediction_label": "LABEL_1"}),
    ])
    r = st.store_as_of(p, 200).collect()[0]
    assert (r.title, r.prediction_label, r.last_version) == ("first", "REAL", 100)


def test_label_flips_compare_last_two_labelled_puts(spark):
    p = puts_df(spark, [
        (1, "a", 100, {"prediction_label": "LABEL_0"}),
        (2, "a", 200, {"prediction_label": "LABEL_1"}),
        (3, "a", 300, {"title": "no label here"}),
        (4, "b", 100, {"prediction_label": "REAL"}),
        (5, "b", 200, {"prediction_label": "LABEL_0"}),
    ])
    got = [(r.id, r.previous_label, r.latest_label) for r in st.label_flips(p).collect()]
    assert got == [("a", "REAL", "FAKE")]


def page(seq, feed, when, status, body):
    return (seq, feed, when, status, body)


def listing(children):
    return json.dumps({"data": {"children": [{"kind": "t3", "data": c} for c in children]}})


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


T0 = dt.datetime(2026, 2, 2, 10, 0, 0)


def made_up_pages(spark):
    # Invented feed responses covering repeats, bad bodies and odd child fields.
    rows = [
        page(1, "/new.json", T0, 200, listing([
            {"id": "p1", "title": "one", "score": "7", "permalink": "/r/x/1"},
            {"id": "p2", "title": "two", "score": 3.9},
            {"id": "p1", "title": "one again (earlier in arrival order)", "score": 1},
            {"id": "", "title": "dropped"},
            {"id": " ", "title": "blank id is an id", "score": "abc"},
            {"title": "missing id"},
        ])),
        page(1, "/new.json", T0, 200, listing([{"id": "copy"}])),
        page(2, "/hot.json", T0 + dt.timedelta(seconds=5), 429, None),
        page(3, "/hot.json", T0 + dt.timedelta(seconds=10), 200, "nope"),
        page(4, "/hot.json", T0 + dt.timedelta(seconds=15), 200, "{}"),
        page(5, "/top.json", T0 + dt.timedelta(seconds=20), 200, listing([{"id": "p2", "title": "later"}])),
        page(6, "/top.json", T0 + dt.timedelta(seconds=25), 200, '{"data": {"children": [{"kind": "t3", "da'),
    ]
    return pages_df(spark, rows[:1] + rows[2:])


def test_first_seen_events_take_the_earliest_sighting(spark):
    ev = {r.id: r for r in ls.first_seen_events(ls.parse_pages(made_up_pages(spark))).collect()}
    assert set(ev) == {"p1", "p2", " "}
    assert ev["p1"].title == "one again (earlier in arrival order)" and ev["p1"].pos == 2
    assert ev["p1"].permalink == "https://www.reddit.com"
    assert ev["p2"].score == 3 and ev["p2"].fetch_seq == 1
    assert ev[" "].score == 0 and ev[" "].source == "reddit"


def test_bad_pages_are_quarantined_with_a_reason(spark):
    bad = {r.fetch_seq: r.reason for r in ls.quarantined_pages(ls.parse_pages(made_up_pages(spark))).collect()}
    assert bad == {3: "malformed", 4: "no_children", 6: "malformed"}


def test_landed_copies_count_once(spark):
    rows = made_up_pages(spark)
    doubled = rows.unionByName(rows)
    a = ls.new_posts_per_fetch(ls.parse_pages(rows)).orderBy("fetch_seq").collect()
    b = ls.new_posts_per_fetch(ls.parse_pages(doubled)).orderBy("fetch_seq").collect()
    assert a == b
    assert [(r.fetch_seq, r.new_posts) for r in a] == [(1, 3), (5, 0)]


def test_topic_records_round_trip_the_events(spark):
    from newsflow.operators import topic as tp

    events = ls.first_seen_events(ls.parse_pages(made_up_pages(spark)))
    recs = ls.events_to_topic_records(events).withColumn("topic", F.lit("news")) \
        .withColumn("timestampType", F.lit(0))
    back = {r.id: r for r in tp.parse_events(recs).collect()}
    for e in events.collect():
        assert back[e.id].title == e.title and back[e.id].score == str(e.score)
        assert back[e.id].ingested_at.endswith("Z")


def test_quarantine_side_table_keeps_the_raw_body_of_bad_pages_only(spark):
    pages = ls.parse_pages(made_up_pages(spark), keep_bad_body=True)
    side = {r.fetch_seq: r.body for r in ls.quarantined_pages_with_body(pages).collect()}
    assert side[3] == "nope" and side[4] == "{}" and side[6].startswith('{"data"')
    assert pages.filter(F.col("reason").isNull() & F.col("bad_body").isNotNull()).count() == 0
