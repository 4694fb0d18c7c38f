"""Readers of the landed tables, each with an explicit schema.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reading
with a declared schema avoids schema inference over large folders and lets the
scan prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

NEWS_TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STORE_CELLS = [
    "source", "subreddit", "title", "author", "score", "num_comments",
    "url", "permalink", "ingested_at", "prediction_label", "prediction_confidence",
]

STORE_PUTS = T.StructType(
    [
        T.StructField("put_seq", T.LongType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("version", T.LongType()),
    ]
    + [T.StructField(c, T.BinaryType()) for c in STORE_CELLS]
)

SCORING_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("latency_ms", T.IntegerType()),
])

HEADLINE_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "news_topic": NEWS_TOPIC,
    "store_puts": STORE_PUTS,
    "scoring_calls": SCORING_CALLS,
    "headline_labels": HEADLINE_LABELS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def news_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_topic")


def store_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_puts")


def scoring_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_calls")


def headline_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "headline_labels")
