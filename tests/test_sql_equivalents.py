"""Batch jobs against their plain SQL statements, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from newsflow.plans import batch
from newsflow.plans import sql_equivalents as q

TABLES = ["listing_pages", "news_topic", "store_puts", "scoring_calls", "headline_labels"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, cols, duck_rows):
    a = sorted((tuple(norm(x) for x in r) for r in spark_df.select(*cols).collect()), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize("name", sorted(q.BY_JOB))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    cols, rows = duck(folder, q.BY_JOB[name])
    same_rows(getattr(batch, name)(spark, folder), cols, rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_topic_volume_columns_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    cols, rows = duck(folder, q.TOPIC_VOLUME_BY_PARTITION)
    same_rows(batch.topic_integrity_check(spark, folder), cols, rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_first_seen_records_equal_sql(spark, request, which):
    from newsflow.operators import topic as tp
    from newsflow.sources import tables

    folder = request.getfixturevalue(which)
    cols, rows = duck(folder, q.FIRST_SEEN_RECORDS)
    same_rows(tp.first_seen_ids(tables.news_topic(spark, folder)), cols, rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archive_rows_equal_sql(spark, request, which):
    from pyspark.sql import functions as F

    from newsflow.sources import tables

    folder = request.getfixturevalue(which)
    cols, rows = duck(folder, q.ARCHIVE_TOPIC_BY_DAY)
    t = tables.news_topic(spark, folder).withColumn("day", F.to_date("timestamp"))
    same_rows(t, cols, [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in rows])


def test_hourly_counts_drop_a_late_first_record_like_sql(spark):
    import datetime as dt
    import json

    from newsflow.operators import topic as tp
    from newsflow.session import new_work_dir
    from newsflow.sources.tables import NEWS_TOPIC

    t0 = dt.datetime(2026, 2, 2, 10, 0, 0)
    # Invented topic records: c's first record is 25 hours behind an earlier one, so c never counts.
    recs = [("a", 0), ("b", 30), ("c", 5), ("d", 7), ("c", 31)]
    rows = [(bytearray(i.encode()), bytearray(json.dumps({"id": i, "subreddit": "x"}).encode()), "news", 0, off,
             t0 + dt.timedelta(hours=h), 0) for off, (i, h) in enumerate(recs)]
    rows.append((None, bytearray(b"not json"), "news", 0, len(recs), t0, 0))
    folder = new_work_dir(spark, "test-late-hourly")
    spark.createDataFrame(rows, NEWS_TOPIC).coalesce(1).write.parquet(os.path.join(folder, "news_topic"))
    got = tp.hourly_first_seen_counts(spark.read.parquet(os.path.join(folder, "news_topic")))
    assert sorted((r.window_start, r.new_posts) for r in got.collect()) == [
        (t0, 1), (t0 + dt.timedelta(hours=7), 1), (t0 + dt.timedelta(hours=30), 1)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW news_topic AS SELECT * FROM read_parquet('{folder}/news_topic/*.parquet')")
    res = con.execute(q.HOURLY_FIRST_SEEN_COUNTS)
    same_rows(got, [d[0] for d in res.description], res.fetchall())


def test_similarity_jobs_equal_sql_on_made_up_chains(spark):
    from newsflow.session import new_work_dir
    from newsflow.sources.tables import STORE_CELLS, STORE_PUTS

    from .test_similarity import made_up_titles

    rows = []
    for seq, (i, title) in enumerate(made_up_titles()):
        cells = {c: None for c in STORE_CELLS}
        cells["title"] = None if title is None else bytearray(title.encode())
        rows.append((seq, bytearray(i.encode()), 1000 + seq, *[cells[c] for c in STORE_CELLS]))
    folder = new_work_dir(spark, "test-similarity-sql")
    spark.createDataFrame(rows, STORE_PUTS).coalesce(1).write.parquet(os.path.join(folder, "store_puts.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW store_puts AS SELECT * FROM read_parquet('{folder}/store_puts.parquet/*.parquet')")
    for name in ["near_duplicate_title_pairs", "repost_clusters"]:
        res = con.execute(q.BY_JOB[name])
        got = getattr(batch, name)(spark, folder)
        want = res.fetchall()
        assert len(want) > 20
        same_rows(got, [d[0] for d in res.description], want)


@pytest.mark.parametrize("name", ["quarantine_bad_pages", "listing_field_quality", "ingest_pages_to_topic",
                                  "flatten_listing_sightings", "post_sighting_history"])
def test_listing_jobs_equal_sql_on_made_up_bad_pages(spark, name):
    from newsflow.session import new_work_dir

    from .test_store_and_ingest import made_up_pages

    folder = new_work_dir(spark, "test-pages-sql")
    made_up_pages(spark).coalesce(1).write.parquet(os.path.join(folder, "listing_pages.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listing_pages AS SELECT * FROM read_parquet('{folder}/listing_pages.parquet/*.parquet')")
    res = con.execute(q.BY_JOB[name])
    want = res.fetchall()
    assert want
    same_rows(getattr(batch, name)(spark, folder), [d[0] for d in res.description], want)
