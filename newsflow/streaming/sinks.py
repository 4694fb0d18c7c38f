"""Publishing topic records to a broker.

Records are ``key`` and ``value`` bytes (see
:func:`newsflow.operators.listing.events_to_topic_records`). Writing needs the
Kafka connector on the classpath; offline runs keep the records as Parquet
instead. ``acks=all`` makes the broker confirm each record on every in-sync
replica before the write counts as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def publish_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write a batch of keyed records to ``topic``."""
    w = records.select("key", "value").write.format("kafka")
    for k, v in PRODUCER_OPTIONS.items():
        w = w.option(k, v)
    w.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def publish_topic_stream(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Continuously write keyed records to ``topic``, with progress kept in ``checkpoint``."""
    w = records.select("key", "value").writeStream.format("kafka")
    for k, v in PRODUCER_OPTIONS.items():
        w = w.option(k, v)
    w = w.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    w = w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return w.start()
