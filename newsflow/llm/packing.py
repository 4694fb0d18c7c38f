"""Pack tokenized documents into training sequences of a fixed length.

Documents are encoded, closed with an end token and cut where they exceed a
sequence. Pieces are then placed by bounded-space best fit: a piece goes into
the open sequence with the least free space that still holds it. Open sequences
are found through a bitset with one bit for each amount of free space, and when
too many are open the fullest one closes.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.chunks import distinct_chunks
from newsflow.llm.tables import text_slices, written

#: Tokens that one packing task places. It sorts their ids in memory, four bytes each.
TASK_TOKENS = 16 << 20

#: Sequences a packing task holds open. Sequences are half full on average at least, so a task of 2048 tokens a sequence never needs more.
OPEN_SEQUENCES = 65_536

#: Words whose tokens a Python worker remembers before it starts afresh.
REMEMBERED = 500_000

#: How byte-level vocabularies split text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabulary files write for the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Token ids of texts by a byte-level BPE ``tokenizer.json`` whose merges come in order of their ids.

    Words are cut before a space that another character follows, where the
    split pattern always starts a new word, and each distinct word is merged once.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_alphabet(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError(f"{path}: merges are not in order of their token ids")
        ranks = {bytes(letters[c] for c in s): i for s, i in vocab.items() if s not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids start and end."""
        chunks = distinct_chunks(texts, r" ([\p{L}\p{N}\p{P}\p{S}])", r" \1", whole=self.special)
        if len(self.known) > REMEMBERED:
            self.known = {}
        encode, known = self.encoding.encode, self.known
        parts = []
        for c in chunks.distinct:
            ids = known.get(c)
            if ids is None:
                ids = array("I", encode(c, allowed_special="all", disallowed_special=())).tobytes()
                if len(c) < 100:
                    known[c] = ids
            parts.append(ids)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat, starts = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        each = sizes[chunks.codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        # Place k of the output comes from its chunk's start plus k's distance from where the chunk was put.
        ids = flat[np.repeat(starts[chunks.codes] - ends[:-1], each) + np.arange(ends[-1])]
        return ids, ends[chunks.offsets]


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> ByteTokenizer:
    """The tokenizer of this worker process, which keeps the words it knows from task to task."""
    return ByteTokenizer(path)


PIECES = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
]))
PIECES_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))


def token_pieces(text: Column | str, tokenizer_path: str, length: int, end_id: int = 0) -> Column:
    """Token ids of each text with ``end_id`` after them, in pieces of ``length`` of which only the first may be shorter.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` the number of
    the text's ids before the piece. A null text is an empty one.
    """

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_of(tokenizer_path)
        for texts in batches:
            slices = []
            for part in text_slices(texts):
                rows = []
                ids, ends = tokenizer.encode(part)
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    first = len(own) % length or length
                    cuts = [0, *range(first, len(own) + 1, length)]
                    rows.append([{"start": s, "length": e - s, "ids": own[s:e].tobytes()} for s, e in zip(cuts, cuts[1:])])
                slices.append(pa.array(rows, PIECES_ARROW))
            yield pa.concat_arrays(slices) if slices else pa.array([], PIECES_ARROW)

    return pieces(text)


def tokenize_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the pieces of every document, numbered from 0.

    Every row of ``docs`` gives its own pieces, repeated rows too. Null and
    empty texts give one piece that holds the end token alone.
    """
    return docs.select("doc_id", F.posexplode(token_pieces("text", tokenizer_path, length, end_id)).alias("piece", "p")) \
        .select("doc_id", "piece", "p.start", "p.length", "p.ids")


class BestFit:
    """Places lengths into sequences of ``capacity``, with at most ``most_open`` of them open."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit f: some open sequence has f free places
        self.open: dict[int, list[int]] = {}
        self.n_open = self.n = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and the place of its first token there."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.n
            self.n += 1
            if self.n_open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        if space > length:
            self.open.setdefault(space - length, []).append(sequence)
            self.free |= 1 << (space - length)
            self.n_open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        held = self.open[space]
        sequence = held.pop()
        if not held:
            self.free &= ~(1 << space)
        self.n_open -= 1
        return sequence


def pack(pieces: DataFrame, capacity: int = 2048, task_tokens: int = TASK_TOKENS,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is put in and its ``offset`` there.

    ``pieces`` has a ``length`` between 1 and ``capacity``; all its columns are
    kept, but columns named like the two new ones are replaced. Pieces are dealt
    at random to tasks of about ``task_tokens`` tokens, each of which packs its
    own from the longest down, so the number of tasks follows the input and no
    task grows with it. Tasks are smaller where ``most_open`` asks for it: long
    pieces come first, and what they leave free must stay open for the short
    ones. An empty table gives an empty table.
    """
    task_tokens = max(1, min(task_tokens, most_open * capacity // 2))
    pieces = pieces.drop("sequence_id", "offset")
    pieces = written(pieces, "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    others = [c for c, kind in pieces.dtypes if c != "length" and not kind.startswith(("map", "variant"))]
    dealt = pieces.repartition(max(1, -(-total // task_tokens))).sortWithinPartitions(F.desc("length"), *others)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, task = BestFit(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + s for s, _ in found], pa.int64()), pa.array([o for _, o in found], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.mapInArrow(place, schema)
