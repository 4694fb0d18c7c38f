"""Near-duplicate pairs and repost clusters against brute force over made-up headlines."""

import itertools
import random
import re

from newsflow.operators import similarity as sim

WORDS = ["market", "falls", "rises", "city", "council", "vote", "storm", "hits", "coast", "team", "wins",
         "final", "new", "law", "passed", "river", "floods", "town"]


def made_up_titles(n=160, seed=3):
    # Invented headlines: random word strings, many near copies, exact copies in other case, short ones.
    rng = random.Random(seed)
    base = [" ".join(rng.sample(WORDS, rng.randint(3, 7))) for _ in range(25)]
    out = []
    for i in range(n):
        b = rng.choice(base).split()
        r = rng.random()
        if r < 0.3:
            b = b + [rng.choice(WORDS)]
        elif r < 0.5 and len(b) > 3:
            b = b[:-1]
        elif r < 0.6:
            b = [w.upper() for w in b]
        elif r < 0.65:
            b = b[:2]
        out.append((f"id{i:03d}", "  ".join(b)))
    out.append(("idnone", None))
    return out


def toks(t):
    return {w.lower() for w in re.findall("[A-Za-z0-9]+", t or "")}


def brute_pairs(rows, threshold=0.8):
    pairs = {}
    for (a, ta), (b, tb) in itertools.combinations(sorted(rows), 2):
        sa, sb = toks(ta), toks(tb)
        if len(sa) < 3 or len(sb) < 3:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            pairs[(a, b)] = j
    return pairs


def test_near_duplicate_pairs_match_brute_force(spark):
    rows = made_up_titles()
    df = spark.createDataFrame(rows, "id string, title string")
    got = {(r.id_a, r.id_b): r.jaccard for r in sim.near_duplicate_pairs(df).collect()}
    want = brute_pairs(rows)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_repost_clusters_match_union_find(spark):
    rows = made_up_titles()
    df = spark.createDataFrame(rows, "id string, title string")
    parent = {i: i for i, t in rows if len(toks(t)) >= 3}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in brute_pairs(rows):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for i in m}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in sim.repost_clusters(df).collect()}
    assert got == want


def test_unlike_headlines_of_common_words_hardly_meet(spark):
    # Made-up headlines: 12 of 40 words each, so that nearly all share some words and hardly any are alike.
    rng = random.Random(5)
    titles = [(f"id{i:04d}", " ".join(f"w{w}" for w in rng.sample(range(40), 12))) for i in range(1500)]
    sets, _ = sim.token_sets(spark.createDataFrame(titles, "id string, title string"))
    assert sim.candidate_pairs(sets, 0.8).count() < 10 * len(titles)


def test_long_and_short_headlines_match_brute_force_at_any_threshold(spark):
    # Made-up headlines of 3 to 110 words, each with copies that lack or add some.
    rng = random.Random(7)
    rows = []
    for size in (3, 4, 5, 9, 10, 23, 26, 46, 52, 92, 110):
        words = [f"w{w}" for w in rng.sample(range(150), size)]
        for _ in range(5):
            rows.append((f"id{len(rows):03d}", " ".join(words[rng.randint(0, size // 6):] + [f"x{i}" for i in range(rng.randint(0, size // 8))])))
    df = spark.createDataFrame(rows, "id string, title string")
    for threshold in (0.8, 0.9):
        assert {(r.id_a, r.id_b) for r in sim.near_duplicate_pairs(df, threshold).collect()} == set(brute_pairs(rows, threshold))


def test_edges_are_found_once_for_both_directions(spark):
    found = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            found.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string").mapInArrow(count, "src string, dst string")
    assert {tuple(r) for r in sim.connected_components(edges).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert found.value == 3
