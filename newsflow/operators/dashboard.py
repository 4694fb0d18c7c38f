"""Dashboard metrics, distributions and feeds over the typed store view.

Every function takes the typed view (see :func:`newsflow.operators.store.store_view`)
and the dashboard filters; filters run before any aggregate and all metrics of
one figure come from one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsflow.functions import text as tx
from newsflow.functions.ordering import global_rank

HISTOGRAM_BINS = 20


def filter_dashboard(
    view: DataFrame,
    labels: Iterable[str] | None = None,
    subreddits: Iterable[str] | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Keep rows whose label and subreddit are selected (None keeps all) and whose confidence reaches the minimum."""
    cond = F.col("prediction_confidence") >= F.lit(float(min_confidence))
    if labels is not None:
        labels = list(labels)
        cond = cond & (F.col("prediction_label").isin(labels) if labels else F.lit(False))
    if subreddits is not None:
        subreddits = list(subreddits)
        cond = cond & (F.col("subreddit").isin(subreddits) if subreddits else F.lit(False))
    return view.filter(cond)


def kpis(filtered: DataFrame) -> DataFrame:
    """Total rows, FAKE and REAL counts, and mean confidence (0 when no row passes)."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction_label") == "FAKE").alias("fake_count"),
        F.count_if(F.col("prediction_label") == "REAL").alias("real_count"),
        F.coalesce(F.avg("prediction_confidence"), F.lit(0.0)).alias("avg_confidence"),
    )


def label_distribution(filtered: DataFrame) -> DataFrame:
    c = filtered.groupBy(F.col("prediction_label").alias("label")).agg(F.count(F.lit(1)).alias("posts"))
    return c.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def subreddit_counts(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"))


def top_subreddits(filtered: DataFrame, k: int = 10) -> DataFrame:
    top = subreddit_counts(filtered).orderBy(F.desc("posts"), F.asc("subreddit")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("subreddit"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "subreddit", "posts")


def confidence_bin(conf, bins: int) -> F.Column:
    return F.least(F.greatest(F.floor(tx.col_of(conf) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")


def confidence_histogram(filtered: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    h = filtered.groupBy(
        F.col("prediction_label").alias("label"), confidence_bin("prediction_confidence", bins).alias("bin")
    ).agg(F.count(F.lit(1)).alias("posts"))
    return h.select(
        "label", "bin", (F.col("bin") / F.lit(float(bins))).alias("lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("hi"), "posts",
    )


def distinct_values(view: DataFrame, column: str, name: str) -> DataFrame:
    d = view.select(F.col(column).alias(name)).filter(F.col(name).isNotNull()).distinct()
    return global_rank(d, [F.asc(name)], "ord").select(name, F.col("ord").cast("int").alias("ord"))


def feed_order() -> list:
    return [F.desc_nulls_last("ingested_at_dt"), F.asc("id")]


def live_feed(filtered: DataFrame) -> DataFrame:
    """Every filtered post, newest first, ranked, with confidence as a percentage."""
    rows = filtered.select(
        "id", "ingested_at", "ingested_at_dt", "title", "subreddit", "source", "prediction_label",
        tx.format_percent("prediction_confidence").alias("confidence_pct"),
        "score", "num_comments", "url",
    )
    ranked = global_rank(rows, feed_order(), "rank")
    return ranked.select(
        "rank", "id", "ingested_at", "title", "subreddit", "source", "prediction_label",
        "confidence_pct", "score", "num_comments", "url",
    )


def article_card() -> F.Column:
    return F.concat(
        F.lit("**["), F.col("prediction_label"), F.lit("]** "), F.col("title"), F.lit("  \n"),
        F.lit("Subreddit: `"), F.col("subreddit"), F.lit("` | Source: `"), F.col("source"),
        F.lit("` | Confidence: `"), tx.format_percent("prediction_confidence"), F.lit("`"), F.lit("  \n"),
        F.lit("[Open Article]("), F.col("url"), F.lit(")"),
    )


def recent_articles(filtered: DataFrame, k: int = 20) -> DataFrame:
    """The k newest filtered posts as Markdown cards."""
    top = filtered.orderBy(*feed_order()).limit(k)
    w = Window.orderBy(*feed_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", article_card().alias("card"))


def label_share_by_subreddit(view: DataFrame) -> DataFrame:
    lab = F.col("prediction_label")
    g = view.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(lab == "FAKE").alias("fake"),
        F.count_if(lab == "REAL").alias("real"),
    )
    return g.select(
        "subreddit", "posts", "fake", "real", (F.col("posts") - F.col("fake") - F.col("real")).alias("other"),
        F.when(F.col("fake") + F.col("real") > 0, F.col("fake") / (F.col("fake") + F.col("real"))).alias("fake_share"),
    )


def label_counts_by_day(view: DataFrame) -> DataFrame:
    return view.groupBy(
        tx.utc_day("ingested_at_dt").alias("day"), F.col("prediction_label").alias("label")
    ).agg(F.count(F.lit(1)).alias("posts"), F.avg("prediction_confidence").alias("mean_confidence"))


def author_fake_share(view: DataFrame, min_posts: int = 1) -> DataFrame:
    lab = F.col("prediction_label")
    g = view.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(lab == "FAKE").alias("fake"),
        F.count_if(lab == "REAL").alias("real"),
    ).filter(F.col("posts") >= F.lit(int(min_posts)))
    return g.select(
        "author", "posts", "fake", "real",
        F.when(F.col("fake") + F.col("real") > 0, F.col("fake") / (F.col("fake") + F.col("real"))).alias("fake_share"),
    )


def score_quantiles_by_label(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    g = view.groupBy(F.col("prediction_label").alias("label")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("label", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sample_for_review(view: DataFrame, k: int = 50, seed: int = 0) -> DataFrame:
    """Per label, min(k, n) ids chosen by a seeded hash order (a random permutation of ids).

    The per-label top-k is a ranked window with a limit, evaluated with a partial
    group limit before the shuffle, so no label's rows gather in one task.
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("id"))
    w = Window.partitionBy("prediction_label").orderBy(key, F.col("id"))
    s = view.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return s.select("id", F.col("prediction_label").alias("label"), "title", "subreddit", "url")
