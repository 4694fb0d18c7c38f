"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns are kept, given another role, deleted or
inserted, at the least total cost. Among the cheapest repairs the one whose
edits come first in ASCII order is taken.

Costs are worked out backwards from the last turn. Only the costs at about the
square root of all places are stored; walking forward, the costs between two of
them are worked out again. A conversation of any length is cut into blocks that
Spark deals to its tasks: a block is first reduced to the cost between any state
before it and any state after it, which joins the blocks of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.tables import written

REROLE, DELETE, INSERT = 1, 2, 5

#: Cost of each turn that stays although its text is cut off.
CUT_OFF = 5

#: What a repair has written so far: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

#: For each state, the initial of the role that has to follow, and the state after it.
WANTED, NEXT = "uuau", (USER, USER, ASSISTANT, USER)

#: Turns that a task handles at once.
BLOCK_TURNS = 1 << 16

WHITE_SPACE = " \t\n\v\f\r"

#: Edits inside this module: D deletes and K keeps a turn, U and A make it one of the user or assistant, u and a insert one.
INITIALS = ("UAua", "RRII")


def with_inserts(costs: tuple) -> tuple:
    """Costs from each state, if turns may be inserted first."""
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs))
    return costs


#: Costs after the last turn.
END = with_inserts((0, inf, inf, 0))


def landing(state: int, role: str) -> int | None:
    """The state after keeping a turn of ``role``; None if it may not stand here."""
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == WANTED[state] else None


def options(state: int, role: str, fault: str, after: tuple) -> Iterator[tuple[str, int, float]]:
    """``(edit, next state, cost)`` of each way to handle a turn, given the costs after it."""
    yield "D", state, DELETE + after[state]
    if fault in "bd":
        return
    extra = CUT_OFF if fault == "t" else 0
    kept = landing(state, role)
    if kept is not None:
        yield "K", kept, extra + after[kept]
    yield WANTED[state].upper(), NEXT[state], REROLE + extra + after[NEXT[state]]


@lru_cache(1 << 16)
def before(role: str, fault: str, after: tuple) -> tuple:
    """Least costs from each state before a turn, given those after it."""
    return with_inserts(tuple(min(cost for *_, cost in options(s, role, fault, after)) for s in range(4)))


def between(roles: str, faults: str) -> list[list[float]]:
    """For each state after a block of turns, the cost of reaching it from each state before the block."""
    table = []
    for end in range(4):
        costs = tuple(0 if s == end else inf for s in range(4))
        for role, fault in zip(reversed(roles), reversed(faults)):
            costs = before(role, fault, costs)
        table.append(list(costs))
    return table


def tight_edits(roles: str, faults: str, after: tuple, entries: range) -> list[tuple[str, int]]:
    """For each state in ``entries``, the cheapest edits of a block of turns that starts there, and the state they end in."""
    n = len(roles)
    step = isqrt(n) + 1
    stored, costs = {n: after}, after
    for i in reversed(range(n)):
        costs = before(roles[i], faults[i], costs)
        if i % step == 0:
            stored[i] = costs
    states, edits = list(entries), [[] for _ in entries]
    for first in range(0, n, step):
        last = min(first + step, n)
        again = [stored[last]]
        for i in reversed(range(first, last)):
            again.append(before(roles[i], faults[i], again[-1]))
        for i in range(first, last):
            later, here = again[last - i - 1], again[last - i]
            for k, state in enumerate(states):
                while True:
                    tight = {e.upper() if e in "DK" else "R": (e, to) for e, to, cost in options(state, roles[i], faults[i], later)
                             if cost == here[state]}
                    if here[state] == INSERT + here[NEXT[state]]:
                        tight["I"] = WANTED[state], NEXT[state]
                    edit, state = tight[min(tight)]
                    edits[k].append(edit)
                    if edit not in "ua":
                        break
                states[k] = state
    return [("".join(e), s) for e, s in zip(edits, states)]


#: Turns to insert after the last one, by the state it leaves.
TAIL = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}

#: What the functions below return to Spark, in their order.
SUMMARY = "costs array<array<double>>, illegal long"
COSTS = "cost long, illegal long, blocks array<struct<start: long, after: array<double>, is_first: boolean>>"
WAYS = "array<struct<edits: string, state: int>>"
ENTRIES = "array<struct<start: long, entry: int, tail: string>>"


def illegal_pairs(roles: str) -> int:
    return sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def block_summary(roles: str, faults: str) -> tuple:
    return between(roles, faults), illegal_pairs(roles)


def costs_after_blocks(blocks: list) -> tuple:
    """From the summaries of a conversation's blocks in order: its cost, and the costs after each block."""
    after, illegal, out = END, 0, []
    for i in reversed(range(len(blocks))):
        b = blocks[i]
        out.append((b["start"], list(after), i == 0))
        after = tuple(min(b["costs"][end][s] + after[end] for end in range(4)) for s in range(4))
        illegal += b["illegal"] + (illegal_pairs(blocks[i - 1]["last_role"] + b["first_role"]) if i else 0)
    return int(after[START]), illegal, out


def block_edits(roles: str, faults: str, after: list[float], is_first: bool) -> list[tuple[str, int]]:
    return tight_edits(roles, faults, tuple(after), range(1 if is_first else 4))


def entries_of_blocks(blocks: list) -> list[tuple]:
    """Where each block of a conversation starts, and what follows its last turn, from the states that its blocks lead to."""
    state, out = START, []
    for i, b in enumerate(blocks):
        entry, state = state, b["states"][state]
        out.append((b["start"], entry, TAIL[state] if i == len(blocks) - 1 else ""))
    return out


class Repaired(NamedTuple):
    """``conversations``: a row each with its faults, cost and edits. ``turns``: what the repairs leave, in order."""

    conversations: DataFrame
    turns: DataFrame


def numbered(turns: DataFrame) -> DataFrame:
    """All turns in order of conversation and turn, as a written table; ``at`` grows along it.

    Range partitions spread a long conversation over several tasks.
    """
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role"]
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    return written(rows.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``: b (blank), d (as an earlier turn), t (cut off) or a full stop."""
    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    repeated = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").alias("r")
    same = F.col("t.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("t.role") == F.col("r.role")) & (F.col("t.digest") == F.col("r.digest"))
    text = F.rtrim(F.col("t.text"), F.lit(WHITE_SPACE))
    fault = F.when(text == "", "b").when(F.col("at") > F.col("r.first"), "d") \
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.left("t.role", F.lit(1))
    return rows.alias("t").join(repeated, same, "left").select(
        "t.conv_id", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"), fault.alias("fault"))


def in_order(*columns: str) -> Column:
    """The rows of a group as an array, by the first of ``columns``."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def joined(rows: str, field: str) -> Column:
    return F.array_join(F.transform(rows, lambda r: r[field]), "")


def repair(turns: DataFrame) -> Repaired:
    """Repair the conversations of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` has ``conv_id``; ``gaps``, the turn numbers missing between
    the least and the greatest; ``blank, duplicate, truncated``, turns by their
    first fault; ``illegal``, neighbouring turns whose roles may not follow each
    other; ``cost`` and ``audit``, a letter for each edit: K(eep), R(erole),
    D(elete) or I(nsert). ``turns`` has ``conv_id, place, role, text``; ``place``
    orders the turns of a conversation. A conversation with all turns deleted
    has none there.

    Turns with equal or no numbers are ordered by role and text, those without a
    number come first. A null role or text counts as one space. Turns without a
    ``conv_id`` are one conversation. Blank turns and those that repeat an
    earlier one in role and text are always deleted. Texts of any length are
    taken whole, further columns are ignored, and an empty table gives two empty ones.
    """
    rows = numbered(turns)
    marked = written(with_faults(rows), "turn-faults")
    block = F.floor(F.col("at") / BLOCK_TURNS)
    blocks = marked.groupBy("conv_id", block.alias("block")).agg(in_order("at", "role", "fault").alias("t"))
    blocks = written(blocks.select("conv_id", F.col("t")[0]["at"].alias("start"), joined("t", "role").alias("roles"),
                                   joined("t", "fault").alias("faults")), "turn-blocks")

    summary = blocks.withColumn("s", F.udf(block_summary, SUMMARY, useArrow=True)("roles", "faults")).select(
        "conv_id", "start", "s.*", F.left("roles", F.lit(1)).alias("first_role"), F.right("roles", F.lit(1)).alias("last_role"))
    costs = summary.groupBy("conv_id").agg(
        F.udf(costs_after_blocks, COSTS, useArrow=True)(in_order("start", "costs", "illegal", "first_role", "last_role")).alias("c")).select("conv_id", "c.*")
    costs = written(costs, "conversation-costs")
    tried = blocks.join(costs.select(F.inline("blocks")), "start") \
        .select("conv_id", "start", F.udf(block_edits, WAYS, useArrow=True)("roles", "faults", "after", "is_first").alias("ways"))
    tried = written(tried, "tried-edits")
    states = tried.select("conv_id", "start", F.col("ways.state").alias("states"))
    entries = states.groupBy("conv_id").agg(F.udf(entries_of_blocks, ENTRIES, useArrow=True)(in_order("start", "states")).alias("b")).select(F.inline("b"))
    edits = written(tried.join(entries, "start").select(
        "conv_id", "start", F.concat(F.col("ways")[F.col("entry")]["edits"], "tail").alias("edits")), "turn-edits")

    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind)

    numbers = marked.groupBy("conv_id", "turn").agg(*[faults(k).alias(k) for k in "bdt"]).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated")).alias("n")
    audits = edits.groupBy("conv_id").agg(in_order("start", "edits").alias("e")).select(
        "conv_id", F.translate(joined("e", "edits"), *INITIALS).alias("audit")).alias("a")
    report = numbers.join(costs.alias("c"), F.expr("n.conv_id <=> c.conv_id")).join(audits, F.expr("n.conv_id <=> a.conv_id")) \
        .select("n.*", "illegal", "cost", "audit")
    return Repaired(report, edited_turns(rows, edits))


def edited_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that ``edits`` leave: each edit by its place, with the text of the turn it keeps."""
    # Each turn has its own edit and the insertions before it; the last piece may hold insertions alone.
    pieces = F.regexp_extract_all("edits", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))
    each = edits.select("conv_id", "start", F.posexplode(pieces).alias("i", "piece")) \
        .select("conv_id", (F.col("start") + F.col("i")).alias("turn_at"), F.posexplode(F.split("piece", "")).alias("j", "edit")) \
        .filter("edit not in ('', 'D')")
    place = F.struct(F.col("turn_at").alias("turn"), F.col("j").alias("inserted")).alias("place")
    inserted = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    new = each.filter("edit in ('u', 'a')").select("conv_id", place, inserted.alias("role"), F.lit("").alias("text"))
    kept = each.filter("edit not in ('u', 'a')").drop("conv_id").join(rows, F.col("turn_at") == F.col("at")) \
        .select("conv_id", place, F.coalesce(inserted, "role").alias("role"), "text")
    return kept.unionByName(new)


def checksums(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's repaired turns as lines of ``role:text``.

    A checksum needs all text of a conversation in order, so one task reads it as a
    stream and holds no more than a batch.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, ids, digests = None, None, [], []
        for batch in batches:
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if sha is None or conv_id != current:
                    if sha is not None:
                        ids.append(current)
                        digests.append(sha.hexdigest())
                    current, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(line.as_buffer())
            yield pa.record_batch([pa.array(ids, batch.schema.field("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
            ids, digests = [], []
        if sha is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field("conv_id").type), pa.array([sha.hexdigest()])], ["conv_id", "sha256"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, f"conv_id {id_type}, sha256 string")
