"""Repairs are puts that every later read of the store sees."""

from pyspark.sql import functions as F

from newsflow.operators.classify import HashModel, classify, prediction
from newsflow.operators.topic import latest_store_rows
from newsflow.plans import batch
from newsflow.sources import tables


def own_tables(spark, small, folder, lost=()):
    """The small tables in a folder that can be written to, without the puts of ``lost`` keys; gives the put log's path."""
    tables.news_topic(spark, small).write.parquet(tables.table_path(folder, "news_topic"))
    puts = tables.table_path(folder, "store_puts")
    tables.store_puts(spark, small).filter(~F.col("row_key").cast("string").isin(*lost)).write.parquet(puts)
    return puts


def test_backfilled_posts_are_in_the_store(spark, small, tmp_path):
    folder = str(tmp_path)
    lost = [r.id for r in batch.classify_topic_to_store(spark, small).orderBy("id").limit(5).collect()]
    puts = own_tables(spark, small, folder, lost)
    added = {r.id: r.title for r in batch.backfill_missing_ids(spark, folder, into=puts).collect()}
    assert set(lost) <= added.keys()
    stored = {r.id: r.title for r in batch.scan_store_latest(spark, folder).collect()}
    assert added.items() <= stored.items()
    assert batch.backfill_missing_ids(spark, folder).count() == 0


def test_rescored_posts_lose_their_error_and_keep_the_rest(spark, small, tmp_path):
    puts = own_tables(spark, small, str(tmp_path))
    before = {r.id: r for r in batch.scan_store_latest(spark, str(tmp_path)).collect()}
    scored = {r.id: r for r in batch.rescore_error_rows(spark, str(tmp_path), into=puts).collect()}
    assert scored.keys() == {i for i, r in before.items() if r.prediction_label == "ERROR"}
    titles = spark.createDataFrame([(i, r.title) for i, r in scored.items()], "id string, title string")
    want = {r.id: r.prediction_confidence for r in classify(titles, "title", HashModel()).collect()}
    for r in batch.scan_store_latest(spark, str(tmp_path)).collect():
        old = before[r.id]
        assert (r.title, r.author, r.score) == (old.title, old.author, old.score)
        assert r.prediction_confidence == want.get(r.id, old.prediction_confidence)


def test_one_repair_adds_and_rescores_and_a_second_changes_nothing(spark, small, tmp_path):
    folder = str(tmp_path)
    lost = [r.id for r in batch.classify_topic_to_store(spark, small).orderBy("id").limit(5).collect()]
    puts = own_tables(spark, small, folder, lost)
    before = batch.scan_store_latest(spark, folder).count()
    repaired = {r.id: r for r in batch.repair_store(spark, folder, into=puts).collect()}
    assert {i for i, r in repaired.items() if r.repair == "added"} >= set(lost) and len(repaired) > before

    def stored():
        return {r.id: (r.title, r.prediction_label, r.prediction_confidence) for r in batch.scan_store_latest(spark, folder).collect()}

    after = stored()
    assert after == {i: (r.title, r.prediction_label, r.prediction_confidence) for i, r in repaired.items()}
    again = batch.repair_store(spark, folder, into=puts)
    assert again.filter("repair = 'added'").count() == 0 and stored() == after


def test_refreshed_numbers_reach_the_store_once(spark, small, tmp_path):
    folder = str(tmp_path)
    puts = own_tables(spark, small, folder)
    tables.listing_pages(spark, small).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 60 DAYS")) \
        .write.parquet(tables.table_path(folder, "listing_pages"))
    before = {r.id: r for r in batch.scan_store_latest(spark, folder).collect()}
    fresh = {r.id: (r.score, r.num_comments) for r in batch.refresh_store_engagement(spark, folder, into=puts).collect()}
    assert fresh
    for r in batch.scan_store_latest(spark, folder).collect():
        old = before[r.id]
        assert (r.score, r.num_comments) == fresh.get(r.id, (old.score, old.num_comments))
        assert (r.title, r.prediction_label, r.ingested_at) == (old.title, old.prediction_label, old.ingested_at)
    assert batch.refresh_store_engagement(spark, folder).count() == 0


class Always:
    """A made-up model that gives every title the same label."""

    def __init__(self, label):
        self.label = label

    def predict(self, text):
        return prediction(self.label, 0.5)


def test_readers_see_a_replay_only_when_it_is_done(spark, small):
    store = batch.stored_view(spark, small)
    before = sorted(store.read_latest().collect())
    topic = tables.news_topic(spark, small)
    run = store.begin_run()
    half = classify(latest_store_rows(topic), "title", Always("LABEL_1"))
    store.upsert(half, run, batch_id=0)
    assert sorted(store.read_latest().collect()) == before  # This replay was cut short and never commits.
    replayed = {r.id for r in latest_store_rows(topic).collect()}
    found = {r.id: r.prediction_label for r in batch.replay_topic_into_store(spark, small, Always("LABEL_0"), store).collect()}
    assert found.keys() >= replayed and all(found[i] in ("LABEL_0", "UNKNOWN") for i in replayed)
    assert {i: label for i, label in found.items() if i not in replayed} == {r.id: r.prediction_label for r in before if r.id not in replayed}
    # A record that the live stream takes in after the replay began still wins.
    newer = half.limit(1).withColumns({"offset": F.lit(1 << 40), "title": F.lit("newer")})
    store.upsert(newer, run=0, batch_id=7)
    assert store.read_latest().filter("title = 'newer'").count() == 1
