"""Headline text analytics: tokens per label, duplicates, near-duplicates, repost clusters, topics.

Near-duplicate search is an exact set-similarity join by prefix filtering:
identical token sets are merged first and tokens are ordered from rarest to most
common. Two sets that share at least c tokens have the first k of these among the
first ``|s| - c + k`` of either set. So candidates come from an equi-join on every
choice of k such tokens. Headlines are made of common words, and while many share
one of them, few unlike ones share four. Every candidate is verified exactly.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tx
from newsflow.operators.store import latest_cells


def view_titles(puts: DataFrame) -> DataFrame:
    """Per row key with a title cell: id and decoded title."""
    c = latest_cells(puts, ["title"]).filter(F.col("title").isNotNull())
    return c.select(tx.decode_utf8("row_key").alias("id"), tx.decode_utf8("title").alias("title"))


def title_token_counts(view: DataFrame, min_posts: int = 1) -> DataFrame:
    """Per (label, token): posts using the token and total occurrences.

    Occurrences are counted inside each title with array functions, so only one
    row per (post, distinct token) enters the shuffle.
    """
    t = view.select(F.col("prediction_label").alias("label"), tx.tokens("title").alias("toks"))
    per_post = t.select(
        "label",
        F.explode(F.transform(
            F.array_distinct("toks"),
            lambda w: F.struct(w.alias("token"), F.size(F.filter("toks", lambda x: x == w)).alias("n")),
        )).alias("t"),
    )
    g = per_post.groupBy("label", F.col("t.token").alias("token")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("t.n").cast("bigint").alias("occurrences"),
    )
    return g.filter(F.col("posts") >= F.lit(int(min_posts)))


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Normalised titles stored under two or more ids, with the ids."""
    n = titles.select("id", tx.collapse_ws("title").alias("norm_title")).filter(F.length("norm_title") > 0)
    g = n.groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("ids"), F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("id_list"),
    )
    return g.filter(F.col("ids") >= 2)


def token_sets(titles: DataFrame, min_tokens: int = 3) -> tuple[DataFrame, DataFrame]:
    """Distinct token sets of titles with enough tokens, and the ids holding each.

    Returns ``(sets, members)``: ``sets`` has one row per distinct sorted token
    array (``toks``, ``set_id`` = its least id, ``n``), ``members`` maps every
    id to its ``set_id``. Ids are never gathered into one row, so a headline
    reposted under millions of ids stays spread over tasks; the join that
    names each id's set is left to AQE's skew handling. Both are checkpointed:
    the similarity join and the id expansion read them, and neither should
    merge the store's put log again.
    """
    from newsflow.session import work_root

    work_root(titles.sparkSession)
    s = titles.select("id", tx.token_set("title").alias("toks")).filter(F.size("toks") >= min_tokens)
    # The least id of a set names it; an id has one title, so names are unique.
    sets = s.groupBy("toks").agg(F.min("id").alias("set_id"), F.size(F.first("toks")).alias("n")).checkpoint()
    members = s.join(sets.select("toks", "set_id"), "toks").select("id", "set_id").checkpoint()
    return sets, members


def _shared_tokens(n: Column, threshold: float) -> Column:
    """Least number of tokens that a set of ``n`` shares with a similar set of at least its size."""
    return F.ceil(n * F.lit(2 * threshold / (1 + threshold)) - F.lit(1e-9)).cast("int")


#: Tokens in a key, and the largest sets that use so many.
KEY_SIZES = {4: 24, 3: 48, 2: 96}


def _key_tokens(n: Column, threshold: float) -> Column:
    """How many tokens make a key for a set of ``n`` and the similar sets of at least its size.

    The more, the fewer unlike sets meet. Long sets have many choices of tokens, so they take fewer.
    """
    most = F.lit(1)
    for k, largest in reversed(KEY_SIZES.items()):
        most = F.when(n <= largest, k).otherwise(most)
    return F.least(most, F.greatest(_shared_tokens(n, threshold), F.lit(1)))


def _choices(items: str, first: Column, k: int, threshold: float) -> Column:
    """A hash of every choice of ``k`` among the ``first`` items of an array column.

    The places to choose from are listed once for all rows, by their last place. So
    the choices among fewer items are the beginning of the list.
    """
    if k == 1:
        return F.transform(F.slice(items, 1, first), lambda x: F.xxhash64(x))
    longest = max(n - math.ceil(n * threshold - 1e-9) for n in range(1, int(KEY_SIZES[k] / threshold + 1e-9) + 1)) + k
    places = sorted(itertools.combinations(range(longest), k), key=lambda c: c[::-1])
    count = F.lit(1)
    for i in range(k):
        count = count * (first - i)
    listed = F.expr("array(" + ", ".join(f"array{c}" for c in places) + ")")
    return F.transform(F.slice(listed, 1, (count / math.factorial(k)).cast("int")),
                       lambda c: F.xxhash64(*[F.get(items, F.get(c, i)) for i in range(k)]))


def _keys(ordered: DataFrame, shared: Column, side: str, threshold: float) -> DataFrame:
    """A row for every key of each set, from its first tokens; ``k`` is the number of tokens in a key."""
    first = F.greatest(F.col("n") - shared + F.col("k"), F.lit(1))
    choices = F.when(F.col("k") == 1, _choices("ord", first, 1, threshold))
    for k in sorted(KEY_SIZES):
        choices = choices.when(F.col("k") == k, _choices("ord", first, k, threshold))
    return ordered.select(F.col("set_id").alias(f"set_{side}"), F.col("n").alias(f"n_{side}"), F.explode(choices).alias("key"))


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of token sets (set_a < set_b) that share a key; all similar ones are among them."""
    tok = sets.select("set_id", "n", F.explode("toks").alias("token"))
    freq = tok.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = tok.join(freq, "token").select("set_id", "n", F.struct("df", "token").alias("o"))
    ordered = ranked.groupBy("set_id", "n").agg(F.array_sort(F.collect_list("o")).alias("ord")) \
        .withColumn("ord", F.transform("ord", lambda o: F.xxhash64(o["token"])))
    n, least = F.col("n"), F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    smaller = _keys(ordered.withColumn("k", _key_tokens(n, threshold)), _shared_tokens(n, threshold), "s", threshold)
    # The larger set has keys of every size that a smaller one may use.
    sizes = F.array_distinct(F.transform(F.sequence(F.greatest(least, F.lit(1)), n), lambda m: _key_tokens(m, threshold)))
    larger = _keys(ordered.withColumn("k", F.explode(sizes)), least, "l", threshold)
    return smaller.join(larger, "key").filter(
        ((F.col("n_s") < F.col("n_l")) | ((F.col("n_s") == F.col("n_l")) & (F.col("set_s") < F.col("set_l"))))
        & (F.col("n_s") >= F.lit(threshold) * F.col("n_l") - F.lit(1e-9))
    ).select(F.least("set_s", "set_l").alias("set_a"), F.greatest("set_s", "set_l").alias("set_b")).distinct()


def _similar_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of distinct token sets with Jaccard >= threshold (set_a < set_b), exact."""
    sa, sb = (sets.select(F.col("set_id").alias(f"set_{x}"), F.col("toks").alias(f"t_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("t_a", "t_b"))
    j = candidate_pairs(sets, threshold).join(sa, "set_a").join(sb, "set_b").withColumn(
        "jaccard", shared / (F.size("t_a") + F.size("t_b") - shared),
    )
    return j.filter(F.col("jaccard") >= F.lit(threshold)).select("set_a", "set_b", "jaccard")


def near_duplicate_pairs(titles: DataFrame, threshold: float = 0.8, min_tokens: int = 3) -> DataFrame:
    """Id pairs (id_a < id_b) whose title token sets have Jaccard >= threshold, with the Jaccard.

    Similar sets are found once per distinct set, then expanded to their ids by
    joins; ids sharing one set pair with each other at Jaccard 1.
    """
    sets, members = token_sets(titles, min_tokens)
    ma = members.select(F.col("set_id").alias("set_a"), F.col("id").alias("x"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("id").alias("y"))
    cross = _similar_set_pairs(sets, threshold).join(ma, "set_a").join(mb, "set_b").select("x", "y", "jaccard")
    same = ma.join(mb.withColumnRenamed("set_b", "set_a"), "set_a").filter(F.col("x") < F.col("y")) \
        .select("x", "y", F.lit(1.0).alias("jaccard"))
    pairs = cross.unionByName(same)
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    ).filter(F.col("id_a") != F.col("id_b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by min-label propagation with pointer jumping.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Returns ``node, component``
    where component is the least node of the component. The edge list is
    checkpointed once (into ``spark.checkpoint.dir``) so rounds never recompute
    the join that produced it; each round is a join and an aggregate over the
    edges, and its labels are checkpointed too, so a lost executor only costs
    the current round and the plan stays one round deep. Rounds continue until
    no label changes, so the result is always the exact components.
    """
    from newsflow.session import work_root

    work_root(edges.sparkSession)
    # Both directions come from one pass, as finding the edges may be the most work.
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = edges.filter(F.col("src") != F.col("dst")).select(F.inline(ways)).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("comp")) \
        .withColumnRenamed("src", "node").checkpoint()
    while True:
        # Each node takes the least label among itself and its neighbours.
        nbr = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(F.min("comp").alias("nc"))
        new = labels.join(nbr.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("comp", F.coalesce("nc", "comp")).alias("comp"), F.col("comp").alias("old"),
        )
        # Pointer jumping: take the label's own label, which halves label chains each round.
        hop = new.join(
            new.select(F.col("node").alias("comp"), F.col("comp").alias("c2")), "comp", "left"
        ).select("node", F.least("comp", F.coalesce("c2", "comp")).alias("comp"), "old").checkpoint()
        labels = hop.select("node", "comp")
        if hop.filter(F.col("comp") != F.col("old")).isEmpty():
            break
    return labels.withColumnRenamed("comp", "component")


def repost_clusters(titles: DataFrame, threshold: float = 0.8, min_tokens: int = 3) -> DataFrame:
    """Ids in near-duplicate components of two or more ids, with the component's least id and size.

    Components are found over distinct token sets (identical sets are already one
    node), then expanded to ids.
    """
    sets, members = token_sets(titles, min_tokens)
    edges = _similar_set_pairs(sets, threshold).select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
    comp = connected_components(edges)
    with_comp = members.join(comp.select(F.col("node").alias("set_id"), "component"), "set_id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("set_id")).alias("component")
    )
    stats = with_comp.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return with_comp.join(stats.filter(F.col("cluster_size") >= 2), "component").select(
        "id", "cluster_id", "cluster_size"
    )


def topic_clusters(view: DataFrame, k: int = 8, seed: int = 7, top_terms: int = 5) -> DataFrame:
    """Cluster headlines into ``k`` topics (TF-IDF + k-means) and summarise each topic.

    Returns per cluster: posts, FAKE and REAL counts, the FAKE share and its most
    frequent title tokens.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
    from pyspark.sql.window import Window

    from newsflow.session import work_root

    work_root(view.sparkSession)
    # Every pass of the fit reads the headlines.
    docs = view.select("id", "title", "prediction_label").filter(F.length(tx.strip_ws("title")) > 0).checkpoint()
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=tx.TOKEN_RE, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    assigned = pipe.fit(docs).transform(docs).select("id", "cluster", "prediction_label", "tokens")
    lab = F.col("prediction_label")
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(lab == "FAKE").alias("fake"),
        F.count_if(lab == "REAL").alias("real"),
    )
    terms = assigned.select("cluster", F.explode(F.array_distinct("tokens")).alias("token")) \
        .groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("token"))
    top = terms.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_terms) \
        .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("_r", "token"))).alias("t"))
    top = top.select("cluster", F.transform("t", lambda x: x["token"]).alias("top_terms"))
    return summary.join(top, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "posts", "fake", "real",
        F.when(F.col("fake") + F.col("real") > 0, F.col("fake") / (F.col("fake") + F.col("real"))).alias("fake_share"),
        "top_terms",
    )
