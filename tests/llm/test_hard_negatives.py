"""Hard negatives against a full search of made-up vectors."""

import numpy as np
import pytest

from newsflow.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def plain_mine(rows):
    """All scores of every anchor, sorted; anchors have ids divisible by 50."""
    usable = [(i, l, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, l, v in rows
              if l is not None and v and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, a in usable:
        if anchor % 50:
            continue
        scored = sorted((-int(v @ a), i, l) for i, l, v in usable if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fit)]
    return sorted(out)


def made_up_vectors(n, dims, seed=0):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, dims))
    rows = [(i, int(r.integers(4)), (centres[i % 12] * (i % 3 > 0) + r.normal(size=dims) * r.choice([0.1, 1])).tolist()) for i in range(n)]
    # Ties, and vectors that take no part or are of another length.
    rows += [(n + i, i % 4, rows[50][2]) for i in range(20)]
    odd = [None, [], [float("nan")] * dims, [None] * dims, [float("inf")] * dims, [0.0] * dims, [1.0] * 3, [2.0] * 3, [1.9] * 3]
    return rows + [(10000 + 50 * i, i % 2, v) for i, v in enumerate(odd)] + [(20000, None, rows[0][2])]


@pytest.mark.parametrize("dims,block", [(16, hn.BLOCK_ROWS), (70, 100)])
def test_mined_rows_equal_a_full_search(spark, monkeypatch, dims, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block // 20)
    rows = made_up_vectors(800, dims)
    table = spark.createDataFrame([(*r, "own") for r in rows + rows[:60]], VECTORS)
    found = hn.mine(table, "vec_id % 50 = 0")
    assert sorted(tuple(r) for r in found.collect()) == plain_mine(rows)


def test_true_scores_lie_within_their_intervals():
    r = np.random.default_rng(1)
    rows, anchors = r.integers(-300, 300, (500, 64)), r.integers(-300, 300, (20, 64))
    turned = rows @ hn.rotation(64)
    estimate, reach = hn.intervals(anchors, hn.packed(turned > 0), np.abs(turned).sum(1) / 8, np.linalg.norm(rows, axis=1))
    assert (np.abs(estimate - anchors @ rows.T) <= reach).all()
    assert np.corrcoef(estimate.ravel(), (anchors @ rows.T).ravel())[0, 1] > 0.7


def test_no_vectors_give_no_negatives(spark):
    assert hn.mine(spark.createDataFrame([], VECTORS), "vec_id % 50 = 0").count() == 0
