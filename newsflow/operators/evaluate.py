"""Hand-labelled verdicts: cleaning, agreement with predictions, and a trainable classifier."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tx

VERDICTS = ("fake", "real")


def usable_verdicts(labels: DataFrame) -> DataFrame:
    """Rows whose verdict, stripped and lower-cased, is 'fake' or 'real', with that verdict."""
    v = tx.to_lower(tx.strip_ws("verdict"))
    return labels.withColumn("verdict_norm", v).filter(F.col("verdict_norm").isin(*VERDICTS))


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """One verdict per post: the latest labelled_at, ties by the greater label_id."""
    u = usable_verdicts(labels).filter(F.col("post_id").isNotNull())
    return u.groupBy("post_id").agg(
        F.max_by("verdict_norm", F.struct("labelled_at", "label_id")).alias("verdict")
    )


def known_verdicts(view: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored posts whose headline was judged on another post or elsewhere, with the votes and the verdict they give.

    Headlines match without regard to case and white space. Votes are summed by
    headline, and those on the post itself are taken off again, so posts and
    verdicts that share a common headline are never paired one by one.
    """
    votes = [F.count_if(F.col("verdict_norm") == v).alias(f"{v}_votes") for v in VERDICTS]
    judged = usable_verdicts(labels).withColumn("headline", tx.to_lower(tx.strip_ws(tx.collapse_ws("title")))) \
        .filter(F.length("headline") > 0)
    everywhere = judged.groupBy("headline").agg(*votes)
    own = judged.groupBy("headline", F.col("post_id").alias("id")).agg(*votes) \
        .select("headline", "id", *[F.col(f"{v}_votes").alias(f"own_{v}") for v in VERDICTS])
    fake, real = (F.col(f"{v}_votes") for v in VERDICTS)
    return view.withColumn("headline", tx.to_lower(tx.strip_ws(tx.collapse_ws("title")))) \
        .join(everywhere, "headline").join(own, ["headline", "id"], "left") \
        .withColumns({f"{v}_votes": F.col(f"{v}_votes") - F.coalesce(f"own_{v}", F.lit(0)) for v in VERDICTS}) \
        .filter(fake + real > 0).select(
            "id", "title", "prediction_label", "fake_votes", "real_votes",
            F.when(fake > real, "FAKE").when(real > fake, "REAL").alias("known_verdict"))


def prediction_pairs(view: DataFrame, labels: DataFrame) -> DataFrame:
    """Store predictions joined to the latest verdict of the same post id."""
    v = latest_verdicts(labels)
    return view.join(v, view["id"] == v["post_id"]).drop("post_id")


def evaluate_predictions(view: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall for FAKE against hand verdicts."""
    p = prediction_pairs(view, labels)
    lab, ver = F.col("prediction_label"), F.col("verdict")
    scored = lab.isin("FAKE", "REAL")
    g = p.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(~scored).alias("unscored"),
        F.count_if((lab == "FAKE") & (ver == "fake")).alias("tp"),
        F.count_if((lab == "FAKE") & (ver == "real")).alias("fp"),
        F.count_if((lab == "REAL") & (ver == "fake")).alias("fn"),
        F.count_if((lab == "REAL") & (ver == "real")).alias("tn"),
    )

    def ratio(num, den):
        return F.when(den != 0, num / den)

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return g.select(
        "pairs", "unscored", "tp", "fp", "fn", "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def calibration(view: DataFrame, labels: DataFrame, bins: int = 10) -> DataFrame:
    """Accuracy of FAKE/REAL predictions against verdicts per confidence bin."""
    from newsflow.operators.dashboard import confidence_bin

    p = prediction_pairs(view.filter(F.col("prediction_label").isin("FAKE", "REAL")), labels)
    correct = tx.to_lower(F.col("prediction_label")) == F.col("verdict")
    g = p.groupBy(confidence_bin("prediction_confidence", bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(correct).alias("correct"),
        F.avg("prediction_confidence").alias("mean_confidence"),
    )
    return g.select("bin", "posts", "correct", (F.col("correct") / F.col("posts")).alias("accuracy"), "mean_confidence")


def verdict_conflicts(labels: DataFrame) -> DataFrame:
    """Posts with at least one 'fake' and one 'real' verdict."""
    u = usable_verdicts(labels).filter(F.col("post_id").isNotNull())
    g = u.groupBy("post_id").agg(
        F.count_if(F.col("verdict_norm") == "fake").alias("fake_votes"),
        F.count_if(F.col("verdict_norm") == "real").alias("real_votes"),
        # Desks are a small fixed set, so the per-post set stays small.
        F.size(F.collect_set("desk")).cast("bigint").alias("desks"),
        F.max("labelled_at").alias("last_labelled_at"),
    )
    return g.filter((F.col("fake_votes") > 0) & (F.col("real_votes") > 0))


# ---------------------------------------------------------------- a trainable model

def headline_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0):
    """Tokens -> hashed term counts -> multinomial naive Bayes.

    Naive Bayes fits from summed integer counts, so the model does not depend on
    row order or partitioning.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    tok = RegexTokenizer(inputCol="title", outputCol="tokens", pattern=tx.TOKEN_RE, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tok, tf, nb])


def training_rows(labels: DataFrame) -> DataFrame:
    u = usable_verdicts(labels)
    return u.select(
        "label_id", F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.when(F.col("verdict_norm") == "fake", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def fit_headlines(rows: DataFrame):
    """The headline pipeline fitted on ``title`` and ``label``.

    A verdict that no row has gets one blank headline. So the model always knows
    both, and where there is nothing to learn from it holds them equally likely.
    """
    known = {r.label for r in rows.select("label").distinct().collect()}
    blank = [("", label) for label in (0.0, 1.0) if label not in known]
    taught = rows.select("title", "label")
    if blank:
        taught = taught.unionByName(rows.sparkSession.createDataFrame(blank, "title string, label double"))
    return headline_pipeline().fit(taught)


def fit_and_score_headlines(labels: DataFrame, holdout_mod: int = 5, model_path: str | None = None) -> DataFrame:
    """Fit on usable rows with label_id % holdout_mod != 0 and score the held-out rows.

    Saves the fitted pipeline to ``model_path`` when given, for scoring new titles.
    """
    rows = training_rows(labels)
    held = F.col("label_id") % holdout_mod == 0
    model = fit_headlines(rows.filter(~held))
    if model_path:
        model.write().overwrite().save(model_path)
    return score_with_pipeline(model, rows.filter(held))


def score_with_pipeline(model, rows: DataFrame) -> DataFrame:
    """Apply a fitted headline pipeline: label_id, predicted FAKE/REAL and p_fake."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    p_fake = vector_to_array("probability")[1]
    return scored.select(
        "label_id",
        F.when(p_fake > 0.5, F.lit("FAKE")).otherwise(F.lit("REAL")).alias("predicted"),
        p_fake.alias("p_fake"),
    )


class Comparison(NamedTuple):
    """Shares of unseen verdicts that the stored and the new labels agree with; None without such verdicts."""

    test_rows: int
    current_accuracy: float | None
    new_accuracy: float | None

    @property
    def is_better(self) -> bool:
        return self.new_accuracy is not None and self.new_accuracy > self.current_accuracy


def retrain(view: DataFrame, labels: DataFrame, holdout_mod: int = 5):
    """Fit a new headline model and compare it with the store's labels: ``(model, Comparison)``.

    Verdicts with ``label_id % holdout_mod == 0`` on posts that the store calls FAKE or
    REAL are the test. The model learns from all others, but for those on a tested post.
    """
    judged = training_rows(labels).join(usable_verdicts(labels).select("label_id", "post_id"), "label_id")
    stored = view.filter(F.col("prediction_label").isin("FAKE", "REAL")).select(F.col("id").alias("post_id"), "prediction_label")
    test = judged.filter(F.col("label_id") % holdout_mod == 0).join(stored, "post_id").cache()
    try:
        seen = test.select("post_id").distinct()
        taught = judged.join(test.select("label_id"), "label_id", "left_anti").join(seen, "post_id", "left_anti")
        if test.isEmpty() or taught.isEmpty():
            return None, Comparison(test.count(), None, None)
        model = fit_headlines(taught)
        agree = (F.col("prediction_label") == "FAKE") == (F.col("label") == 1)
        found = model.transform(test).agg(
            F.count(F.lit(1)), F.avg(agree.cast("int")), F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()
        return model, Comparison(*found)
    finally:
        test.unpersist()
