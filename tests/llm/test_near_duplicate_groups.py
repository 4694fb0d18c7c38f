"""Groups of near copies against a comparison of every two texts, with blocks so small that groups span many of them."""

import random

import pytest

from newsflow.llm import near_duplicates

DOCS = "doc_id long, text string"


def passage_counts(text):
    """Each five-word passage with the number of its occurrence; fewer words are one passage."""
    words, seen, out = text.lower().split(), {}, set()
    for i in range(max(1, len(words) - 4)):
        passage = tuple(words[i:i + 5])
        seen[passage] = seen.get(passage, 0) + 1
        out.add((passage, seen[passage]))
    return out


def expected_groups(docs):
    """The least id that chains of texts with a similarity of 0.8 or more connect with each id."""
    sets, group = {i: passage_counts(t) for i, t in docs}, {i: i for i, _ in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, own in sets.items():
        for b, other in sets.items():
            if a < b and len(own & other) >= 0.8 * len(own | other):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in group}


def made_up_groups(seed):
    """A large group of near copies, a long chain of texts that each differ a little from the one before, small groups and single texts."""
    r = random.Random(seed)

    def words(n):
        return ["".join(r.choices("abcdefghijklmnop", k=9)) for _ in range(n)]

    texts, base = [], words(120)
    for i in range(150):
        texts.append([*base[:-2], f"ending{i}", "x"])
    chain = words(150)
    for i in range(40):
        chain = [*chain[4:], *words(4)]
        texts.append(chain)
    for _ in range(15):
        one = words(80)
        texts += [one, [*one, "more"]]
    texts += [words(60) for _ in range(30)]
    r.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows_in_a_block", [4096, 20])
def test_groups_equal_a_comparison_of_every_two_texts(spark, monkeypatch, rows_in_a_block):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", rows_in_a_block * near_duplicates.LEAST_LOAD)
    docs = made_up_groups(rows_in_a_block)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.group_id for r in found} == expected_groups(docs)


def test_members_of_a_large_group_meet_a_bounded_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20 * near_duplicates.LEAST_LOAD)
    dealt, plain = {200: 0, 800: 0}, near_duplicates.links_within

    def counted(rows, carried):
        dealt[n] += rows.count()
        return plain(rows, carried)

    monkeypatch.setattr(near_duplicates, "links_within", counted)
    base = " ".join("".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(200))
    for n in dealt:
        docs = spark.createDataFrame([(i, f"{base} ending{i}") for i in range(n)], DOCS)
        assert near_duplicates.near_duplicate_groups(docs).select("group_id").distinct().count() == 1
    # Four times the members make about four times the rows, where every two blocks would make sixteen times as many.
    assert dealt[800] < 6 * dealt[200]
