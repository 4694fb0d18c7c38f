"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from newsflow.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(rows):
    """Faults and the ASCII-least cheapest repair of ``(turn, role, text)`` rows, by searching from the cheapest edits up."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ".")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, initials, turns = heapq.heappop(heap)
        # What may still follow depends on the last role and on whether one stands at all.
        if (i, initials[-1:]) in done:
            continue
        done.add((i, initials[-1:]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        moves = [("I", 5, i, r, r + ":") for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            moves.append(("D", 2, i + 1, "", None))
            if faults[i] in "t.":
                extra = 5 * (faults[i] == "t")
                moves += [("K", extra, i + 1, role, f"{role}:{text}")] + [("R", 1 + extra, i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for edit, price, at, role, line in moves:
            new = initials + role[:1]
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, audit + edit, at, new, turns + (() if line is None else (line,))))
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    numbers = {t for t, *_ in rows if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(k) for k in "bdt"],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def made_up_conversations(seed, n):
    # Made-up turns, many of them broken on purpose.
    r = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \n\t", "Why? ", None, "Two words.\n", "é 🙂."]
    return {c: [(r.choice([None, *range(12)]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), r.choice(texts))
                for _ in range(r.randint(1, 9))] for c in range(n)}


@pytest.mark.parametrize("block", [cr.BLOCK_TURNS, 3])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    made_up = made_up_conversations(block, 150)
    made_up[None] = made_up.pop(0)
    table = spark.createDataFrame([(c, *t, "own") for c, turns in made_up.items() for t in turns], TURNS)
    done = cr.repair(table)
    sums = {r.conv_id: r.sha256 for r in cr.checksums(done.turns).collect()}
    nothing = hashlib.sha256().hexdigest()
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, sums.get(r.conv_id, nothing))
             for r in done.conversations.collect()}
    assert found == {c: plain_repair(turns) for c, turns in made_up.items()}


def test_a_long_conversation_is_repaired_block_by_block():
    roles, faults = "ua" * 3000 + "u" + "s" * 50, "." * 6051
    whole = cr.tight_edits(roles, faults, cr.END, range(1))[0]
    assert whole == ("K" * 6001 + "D" + "AU" * 24 + "A", cr.ASSISTANT)
    first, second = (roles[:2500], faults[:2500]), (roles[2500:], faults[2500:])
    table = cr.between(*second)
    after = tuple(min(table[end][s] + cr.END[end] for end in range(4)) for s in range(4))
    edits, state = cr.tight_edits(*first, after, range(1))[0]
    assert edits + cr.tight_edits(*second, cr.END, range(4))[state][0] == whole[0]


def test_no_turns_give_no_conversations(spark):
    done = cr.repair(spark.createDataFrame([], TURNS))
    assert done.conversations.count() == done.turns.count() == 0
