"""Retraining on made-up verdicts: a better model is adopted, a worse one changes nothing."""

import random

from newsflow.operators import classify as cl
from newsflow.plans import batch
from newsflow.session import new_work_dir
from newsflow.sources import tables
from newsflow.sources.model_registry import ModelRegistry

from .test_store_and_ingest import puts_df


def made_up_tables(spark, folder, stored_right):
    """300 headlines whose words tell fake from real; the store is right about the share ``stored_right`` of them."""
    r, puts, verdicts = random.Random(1), [], []
    for i in range(300):
        fake = r.random() < 0.4
        title = " ".join(r.choices(["shocking", "secret", "miracle"] if fake else ["council", "budget", "report"], k=4))
        label = fake == (r.random() < stored_right)
        puts.append((i, f"p{i}", 100, {"title": title, "prediction_label": "LABEL_1" if label else "LABEL_0"}))
        verdicts.append((i, f"p{i}" if i % 10 else None, title, " Fake" if fake else "real", "desk", None))
    puts_df(spark, puts).write.parquet(tables.table_path(folder, "store_puts"))
    spark.createDataFrame(verdicts, tables.HEADLINE_LABELS).write.parquet(tables.table_path(folder, "headline_labels"))
    return folder


def test_only_a_better_model_becomes_current(spark):
    registry = ModelRegistry(spark, new_work_dir(spark, "test-registry"))
    assert registry.current() is None
    poor, perfect = (made_up_tables(spark, new_work_dir(spark, "test-verdicts"), share) for share in (0.5, 1))
    found = batch.retrain_and_promote_classifier(spark, poor, registry).first()
    assert found.adopted and found.test_rows == 30 and found.new_accuracy == 1 > found.current_accuracy
    found = batch.retrain_and_promote_classifier(spark, perfect, registry).first()
    assert (found.adopted, found.current_accuracy) == (False, 1) and len(registry.history()) == 1
    titles = spark.createDataFrame([("Secret miracle",), ("Budget report",), (" ",), (None,)], "title string")
    scored = {r.title: r for r in cl.classify(titles, "title", registry.current()).collect()}
    assert [scored[t].prediction_label for t in ("Secret miracle", "Budget report", " ", None)] == ["LABEL_1", "LABEL_0", "UNKNOWN", "UNKNOWN"]
    assert 0.5 < scored["Secret miracle"].prediction_confidence <= 1 and scored[" "].prediction_confidence == 0


def test_without_verdicts_nothing_is_adopted(spark):
    folder = made_up_tables(spark, new_work_dir(spark, "test-verdicts"), 0.5)
    empty = new_work_dir(spark, "test-verdicts")
    tables.headline_labels(spark, folder).filter("false").write.parquet(tables.table_path(empty, "headline_labels"))
    tables.store_puts(spark, folder).write.parquet(tables.table_path(empty, "store_puts"))
    assert tuple(batch.retrain_and_promote_classifier(spark, empty).first()) == (0, None, None, False)
