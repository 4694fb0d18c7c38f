"""Corpus operators against plain versions on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import decontamination, licenses, near_duplicates, neighbours, packing, preference_format, sharding, token_counts, toxicity

DOCS = "doc_id long, text string"

#: Empty and odd texts, and one that holds a special token's string.
ODD = [None, "", " ", "   two  gaps ", "line\n\nline\t", "don't 123abc é漢字🙂", "a<|endoftext|>b", "▁sign \x00 zero", "x" * 5000, "word " * 3000]


def made_up_texts(n, seed=0):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefghijklmnop", k=r.randint(2, 9))) for _ in range(3000)]
    return [" ".join(r.choices(vocabulary, k=r.randint(30, 200))) for _ in range(n)]


def test_packed_pieces_give_the_documents_back(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, texts = Tokenizer.from_file(path), ODD + made_up_texts(40)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = packing.pack(packing.tokenize_documents(docs, path)).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert all(p.length == 2048 for p in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_no_packing_task_sorts_more_than_100_megabytes_of_ids(spark):
    pieces = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(2048).cast("long").alias("length"))
    tasks = packing.pack(pieces).groupBy(F.shiftright("sequence_id", 40)).agg(F.sum("length").alias("n"), F.countDistinct("sequence_id").alias("sequences")).collect()
    assert sum(t.sequences for t in tasks) == 20_000
    assert max(4 * t.n for t in tasks) <= 100_000_000


def test_short_pieces_fill_what_long_ones_leave_free(spark):
    # 400 pairs of pieces fill a sequence each, but only 40 sequences may be open at once.
    pieces = [(i, n) for i in range(400) for n in (60, 40)]
    packed = packing.pack(spark.createDataFrame(pieces, "doc_id long, length long"), 100, most_open=40)
    # Each of the 20 tasks gets its pieces at random, so a few sequences more than 400 are needed.
    assert packed.select("sequence_id").distinct().count() <= 480


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = sentencepiece.SentencePieceProcessor(model_file=path), ODD + made_up_texts(40)
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), DOCS), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_benchmark_windows_equal_a_plain_search(spark):
    texts = made_up_texts(30, 1)
    items = [(1, " ".join(texts[0].split()[5:25])), (2, "Short, item here"), (3, None), (4, "--"), (5, texts[1].upper())]
    docs = [*enumerate(texts), (100, "x SHORT item; here y"), (101, None), (102, ""), (103, "pre " + texts[0][40:])]
    found = decontamination.with_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        words, hit, owners = decontamination.words_of(r.text or ""), set(), set()
        for item, text in items:
            own = decontamination.words_of(text or "")
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    owners.add(item)
        assert {i for run in r.overlap.runs for i in range(run.first, run.last + 1)} == hit
        assert set(r.overlap["items"]) == owners and r.overlap.n_words == len(words)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = made_up_texts(400, 2) + ["copy"] * 50 + [None, None, ""]
    rows = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), DOCS), 4).collect()
    assert len(rows) == len(texts)
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) - min(loads) < 0.02 * sum(loads)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(b"copy")}) == 1


def test_near_copies_share_a_group_and_others_do_not(spark):
    texts = made_up_texts(60, 3)
    near = [(100 + i, " ".join([*t.split()[:-1], "changed"])) for i, t in enumerate(texts[:20])]
    docs = [*enumerate(texts), *near, (200, texts[0]), (201, None), (202, None), (203, ""), (203, "")]
    table = spark.createDataFrame(docs, DOCS)
    group = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert [group[i] for i in range(60)] == list(range(60))
    assert [group[100 + i] for i in range(20)] == list(range(20))
    assert (group[200], group[201], group[202]) == (0, 201, 202)
    kept = [r.doc_id for r in near_duplicates.without_near_duplicates(table).collect()]
    assert sorted(kept) == [*range(60), 201, 202, 203]


def test_different_texts_stay_apart_under_missing_and_repeated_ids(spark):
    texts = made_up_texts(9, 5)
    ids = [None, None, None, 7, 7, 7, 1, 2, 3]
    table = spark.createDataFrame([*zip(ids, texts), (None, texts[0]), (8, texts[3] + " more")], DOCS)
    kept = near_duplicates.without_near_duplicates(table).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    found = near_duplicates.near_duplicate_groups(table).collect()
    assert len(found) == 11 and len({r.component for r in found}) == 9


def test_copies_link_by_their_exact_similarity(spark):
    r, docs = random.Random(6), []
    for pair in range(200):
        words = ["".join(r.choices("abcdefghijklmnop", k=9)) for _ in range(400)]
        # Each changed word changes five of 396 passages: 8 leave a similarity of 0.817, 9 one of 0.796.
        changed = [f"changed{i}" if i % 40 == 20 and i < 40 * (8 + pair % 2) else w for i, w in enumerate(words)]
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    group = {x.doc_id: x.group_id for x in near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, DOCS)).collect()}
    linked = [group[2 * pair] == group[2 * pair + 1] for pair in range(200)]
    assert sum(linked[::2]) >= 99 and not any(linked[1::2])


def test_near_copies_with_nul_characters_link(spark):
    # Made-up texts with NUL characters put in.
    texts = made_up_texts(20, 7)
    docs = [(2 * i + k, t) for i, text in enumerate(texts) for k, t in enumerate(["\x00" + text, text + "\x00 more"])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(40)}


def test_neighbours_are_mostly_those_of_a_full_search(spark):
    r = np.random.default_rng(0)
    centres = r.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + 0.3 * r.normal(size=16)).tolist()) for i in range(1500)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(table, table.filter("vec_id % 100 = 0"), 10).collect()
    all_vectors, right = np.array([v for _, v in vectors]), 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((all_vectors - all_vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((x for x in found if x.query_id == q), key=lambda x: x.rank)
        assert [x.rank for x in own] == list(range(1, 11))
        assert np.allclose([x.score for x in own], distance[[x.vec_id for x in own]])
        right += len({x.vec_id for x in own} & set(np.argsort(distance)[:10].tolist()))
    assert right >= 0.9 * 150 and {x.query_id for x in found} == set(range(0, 1500, 100))


def test_preference_pairs_share_their_first_turns(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "No.")
    pairs = spark.createDataFrame(
        [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [bad])],
        "id int, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>")
    found = {r.id: r for r in preference_format.format_pairs(pairs).collect()}
    first = found[1]
    assert first.prompt == "<|user|>\nHi?<|end|>\n" and first.shared_turns == 1
    assert [first.chosen_completion[s.start:s.end] for s in first.chosen_trained] == ["Hello.<|end|>"]
    assert [first.rejected_completion[s.start:s.end] for s in first.rejected_trained] == ["No.<|end|>"]
    assert (found[2].chosen_completion, found[2].rejected_completion) == ("", "")
    assert (found[3].prompt, found[3].chosen_completion) == ("", "")


def test_files_take_the_licence_of_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License"), ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0"),
        ("a/x.py", "code"), ("a/b/c/y.py", "code"), ("a/b/z.py", "# Released under the MIT License\ncode"), (None, None),
    ], "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan(files).collect()}
    assert found["a/x.py"] == ("MIT", "") and found["a/b/c/y.py"] == ("Apache-2.0", "a/b")
    assert found["a/b/z.py"] == ("MIT", None) and found[None] == (None, None)


def test_notices_are_found_among_other_words():
    words = licenses.vocabulary()
    matcher = licenses.Matcher({w: 3.0 for w in sorted(words)}, 8.0)
    gpl = ("# widget, a made-up program\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the "
           "GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
           "# (at your option) any later version.\nimport os\n")
    texts = {
        gpl.format(3): "GPL-3.0", gpl.format(2): "GPL-2.0", gpl.replace("GNU", "GNU Lesser").format("2.1"): "LGPL-2.1",
        "Copyright (c) 2020 Example Corporation. Licensed under the MIT license.": "MIT",
        "/*! widget v3.1 | (c) Example Corporation | example.org/license | Released under the MIT License */ var a=1": "MIT",
        "word " * 9000 + "Licensed under the Apache License, Version 2.0 " + "word " * 9000: "Apache-2.0",
    }
    assert [(matcher.find(t) or {}).get("license") for t in texts] == [*texts.values()]
    assert matcher.find("The driving license of the program's author is under review by the public office.") is None


def test_disguised_insults_score_like_plain_ones(spark):
    # Made-up texts; every second one holds a mild insult.
    texts = made_up_texts(400, 4)
    docs = [(i, t + (" you idiot" if i % 2 else "")) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs, DOCS)
    model = toxicity.fit(table, labels)
    new = [(0, texts[0]), (1, texts[0] + " 1d10t"), (2, texts[0] + " i d i o t"), (3, texts[0] + " idiooot"), (4, None), (5, "")]
    new = spark.createDataFrame(new, DOCS)
    found = {r.doc_id: r.s for r in new.select("doc_id", toxicity.score("text", model, new).alias("s")).collect()}
    assert [found[i] >= 0.5 for i in range(6)] == [False, True, True, True, False, False]


def test_spaced_insults_are_found_behind_symbols_and_one_letter_words(spark):
    # Made-up texts; every second one holds a mild insult.
    texts = made_up_texts(400, 4)
    table = spark.createDataFrame([(i, t + (" such a stupid man" if i % 2 else " such a man")) for i, t in enumerate(texts)], DOCS)
    model = toxicity.fit(table, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
    ends = ["s t u p 1 d", "5 t u p 1 d", "such a s t u p i d man", "such a man", "1 2 3 4 5 6", "a b c d e"]
    new = spark.createDataFrame([(i, f"{texts[0]} {end}") for i, end in enumerate(ends)], DOCS)
    found = {r.doc_id: r.s for r in new.select("doc_id", toxicity.score("text", model, new).alias("s")).collect()}
    assert [found[i] >= 0.5 for i in range(6)] == [True, True, True, False, False, False]


@pytest.mark.parametrize("rows", [0, 3])
def test_operators_take_tables_without_texts(spark, rows):
    docs = spark.createDataFrame([(None, None)] * rows, DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert toxicity.without_toxic(docs, labels).count() == rows
    assert near_duplicates.without_near_duplicates(docs).count() == min(rows, 1)
    assert decontamination.decontaminate(docs, benchmark).count() == rows
    assert packing.pack(packing.tokenize_documents(docs.withColumn("extra", F.lit(1)), path)).count() == rows
    assert sharding.shard_by_bytes(docs, 3).count() == rows
