"""Score texts for toxicity after undoing disguised spelling.

Insults are often written with digits for letters (``1d10t``), with gaps
(``i d i o t``) or with stretched letters (``idiooot``). Such a token is seen as
a noisy copy of a plain word: each of its characters may stand for several
letters or for none, and the likeliest word is found by a Viterbi search under a
character model of the whole corpus. A regression over the restored words and
their beginnings then gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.chunks import distinct_chunks
from newsflow.llm.tables import text_slices, written

#: Labelled rows that the regression is fitted on at most. The character model takes all documents.
SAMPLE = 20_000

#: Bytes of text that a task splits into words at once. The words take many times as much memory.
PART_BYTES = 512 << 10

#: Letters that a digit or symbol can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "¡": "i",
}

#: Letters told apart by the character model: a-z and the accented ones of Latin-1.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
SIZE = len(LETTERS) + 1
PLACE = {c: i + 1 for i, c in enumerate(LETTERS)}

#: Costs, as negative log probabilities, of a symbol for a letter, of one that stands for nothing, and of a repeat that does.
SYMBOL_COST, DROP_COST, REPEAT_COST = 1.0, 12.0, 0.5

#: Four or more single letters, or symbols for them, with gaps between them.
GAP = r"[\s.\-_*]+"
SPELLED = r"(?:[^\W\d_]|[%s])" % re.escape("".join(STANDS_FOR))
SPACED = re.compile(rf"(?<!\S)(?:{SPELLED}{GAP}){{3,}}{SPELLED}(?![^\W_])")

#: Least share of one-letter words among the words that begin with a letter, for it to count as a word beside a spaced one.
ALONE = 0.03
STRETCHED = re.compile(r"(.)\1\1")
WORD = re.compile(r"[^\W\d_]+")
SYMBOL = re.compile("[%s]" % re.escape("".join(STANDS_FOR)))

#: Characters of a token after which the search settles on the likeliest letters so far, so that its time grows with the length alone.
SETTLED = 1000


def letter_triples(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts, by their places; 0 is a word's edge."""
    place = np.zeros(0x110000, np.int32)
    for c, i in PLACE.items():
        place[ord(c)] = i

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), 2 << 20):
                text = " ".join(["", *pc.utf8_lower(part).to_pylist(), ""])
                at = place[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
                total += np.bincount((at[:-2] * SIZE + at[1:-1]) * SIZE + at[2:], minlength=SIZE**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["triple", "n"])

    counts = docs.select("text").mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    out = np.zeros(SIZE**3)
    for row in counts.collect():  # at most SIZE ** 3 rows, whatever the corpus
        out[row.triple] = row.n
    return out.reshape(SIZE, SIZE, SIZE)


class Restorer:
    """Finds the plain words that disguised tokens stand for."""

    def __init__(self, triples: np.ndarray):
        pairs = triples.sum(0) + 0.5
        back_off = pairs / pairs.sum(1, keepdims=True)
        self.cost = -np.log((triples + 5 * back_off) / (triples.sum(2, keepdims=True) + 5))

    def decode(self, token: str, breaks: bool = False) -> str:
        """The likeliest letters behind a token: each character is a letter, a symbol for one, or nothing.

        With ``breaks``, white space may also end a word.
        """
        best = {(0, 0): (0.0, "")}
        before, settled = "", []
        for i, c in enumerate(token):
            if i and i % SETTLED == 0:
                state, (_, word) = min(best.items(), key=lambda x: x[1])
                settled.append(word)
                best = {state: (0.0, "")}
            choices = [(x, SYMBOL_COST) for x in STANDS_FOR.get(c, "")]
            if c.isalpha():
                choices.append((c, 0.0))
            else:
                choices.append(("", DROP_COST if c in STANDS_FOR else 0.0))
            if c == before:
                choices.append(("", REPEAT_COST))
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, word) in best.items():
                if breaks and b and c.isspace():
                    new = (cost + self.cost[a, b, 0], word + " ")
                    if (0, 0) not in step or new < step[0, 0]:
                        step[0, 0] = new
                for letter, extra in choices:
                    if letter:
                        x = PLACE.get(letter, 0)
                        key, new = (b, x), (cost + extra + self.cost[a, b, x], word + letter)
                    else:
                        key, new = (a, b), (cost + extra, word)
                    if key not in step or new < step[key]:
                        step[key] = new
            best, before = step, c
        return "".join([*settled, min((cost + self.cost[a, b, 0], word) for (a, b), (cost, word) in best.items())[1]])

    def spaced_words(self, run: str) -> set[str]:
        """The words that single characters with gaps between them may spell.

        The gaps may lie within one word or also part several. One or two
        words of a single letter may stand before the spaced word, and one after it.
        """
        characters = re.split(GAP, run)
        if not any(map(str.isalpha, characters)):
            return set()

        def alone(c: str) -> bool:
            return not c.isalpha() or math.exp(-self.cost[0, PLACE.get(c, 0), 0]) >= ALONE

        starts = [0, *(n for n in (1, 2) if all(map(alone, characters[:n])))]
        ends = [len(characters), *([len(characters) - 1] if alone(characters[-1]) else [])]
        found = {self.decode(" ".join(characters[a:b])) for a in starts for b in ends}
        return found.union(self.decode(" ".join(characters), True).split())

    def words(self, token: str) -> list[str]:
        """The words of a token without white space: as they stand, and restored if they look disguised."""
        plain = WORD.findall(token)
        if len(plain) >= 4 and max(map(len, plain)) == 1 or STRETCHED.search(token) or plain and SYMBOL.search(token):
            return [*plain, self.decode(token)]
        return plain


def signs(word: str) -> Iterator[str]:
    """What the regression looks at: the word, and its beginnings of four to six letters."""
    if len(word) > 2:
        yield word + "."
        for n in (4, 5, 6):
            if len(word) > n:
                yield word[:n]


def found_signs(texts: pa.Array, restorer: Restorer, known: dict[str, tuple[str, ...]], wanted=None) -> list[set[str]]:
    """The signs in each text, or those of them that are ``wanted``. ``known`` remembers tokens between calls."""
    texts = pc.utf8_lower(texts)
    chunks = distinct_chunks(texts, r"(\s+)", "")

    def of(words: list[str]) -> tuple[str, ...]:
        return tuple(s for w in words for s in signs(w) if wanted is None or s in wanted)

    if len(known) > 500_000:
        known.clear()
    rows: list[set[str]] = [set() for _ in range(len(texts))]
    per_token = []
    for token in chunks.distinct:
        own = known.get(token)
        if own is None:
            own = of([w for t in token.split() for w in restorer.words(t)])
            if len(token) < 100:
                known[token] = own
        per_token.append(own)
    telling = np.fromiter(map(bool, per_token), bool, len(per_token))
    at = np.flatnonzero(telling[chunks.codes])
    for row, code in zip((np.searchsorted(chunks.offsets, at, "right") - 1).tolist(), chunks.codes[at].tolist()):
        rows[row].update(per_token[code])
    for row, text in zip(rows, texts.to_pylist()):
        for spaced in SPACED.findall(text):
            row.update(of(sorted(restorer.spaced_words(spaced))))
    return rows


class Model(NamedTuple):
    """Weights of signs, the weight of having none, and the character counts that restoring takes."""

    weights: dict[str, float]
    bias: float
    triples: np.ndarray


def regression(rows: Counter, n: int) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; ``rows`` counts (signs' places, label)."""
    x = np.zeros((len(rows), n + 1))
    for i, (places, _) in enumerate(rows):
        x[i, [*places, n]] = 1
    y, c = np.array([label for _, label in rows], float), np.array([*rows.values()], float)
    ridge, w = np.append(np.full(n, 0.02), 1e-6), np.zeros(n + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (c * p * (1 - p))) @ x + np.diag(ridge + 1e-9), x.T @ (c * (y - p)) - ridge * w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    Letters are counted over all documents. The regression is fitted on at most
    ``sample`` labelled documents, taken by a hash of their ids; of documents
    that share their first five-word passage by hash, so mostly near copies, one
    for each label counts. Rows without an id, label or text teach nothing.
    Without a toxic example every score is 0.
    """
    triples = letter_triples(docs)
    spark = docs.sparkSession
    chosen = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)

    @F.arrow_udf(T.LongType())
    def passage(texts: pa.Array) -> pa.Array:
        def least(text: str) -> int:
            words = text.lower().split()
            return min(zlib.crc32(" ".join(words[i:i + 5]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - 4)))

        return pa.array([least(t) for t in texts.fill_null("").to_pylist()], pa.int64())

    # `limit` bounds the rows that are broadcast here.
    taught = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id") \
        .select("text", F.col("toxic").cast("int").alias("toxic"), passage("text").alias("passage")) \
        .groupBy("passage", "toxic").agg(F.min("text").alias("text"))
    taught = written(taught, "toxicity-sample")
    shared = spark.sparkContext.broadcast(triples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known, seen = Restorer(shared.value), {}, defaultdict(lambda: [0, 0])
        for batch in batches:
            toxic, at = batch.column(1).to_pylist(), 0
            for part in text_slices(batch.column(0), PART_BYTES):
                for own in found_signs(part, restorer, known):
                    for sign in own:
                        seen[sign][toxic[at]] += 1
                    at += 1
        yield pa.RecordBatch.from_arrays([
            pa.array(seen, pa.string()), *(pa.array([n[k] for n in seen.values()], pa.int64()) for k in (0, 1))], ["sign", "clean", "toxic"])

    counts = taught.select("text", "toxic").mapInArrow(count, "sign string, clean long, toxic long") \
        .groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Signs that mostly stand in toxic texts, after six more texts of which a tenth is toxic.
    telling = [r.sign for r in counts.filter("(toxic + 0.6) / (toxic + clean + 6) >= 0.5").select("sign").orderBy("sign").collect()]
    place = {s: i for i, s in enumerate(telling)}

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer, known = Restorer(shared.value), {}
        for texts in batches:
            yield pa.array([sorted(place[s] for s in own) for part in text_slices(texts, PART_BYTES)
                            for own in found_signs(part, restorer, known, place)], pa.list_(pa.int32()))

    rows = Counter({(tuple(r.places), r.toxic): r.n for r in taught.select("toxic", places("text").alias("places"))
                    .groupBy("places", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()})
    if not any(label for _, label in rows):
        return Model({}, -math.inf, triples)
    *weights, bias = regression(rows, len(telling)).tolist()
    return Model(dict(zip(telling, weights)), bias, triples)


def score(text: Column | str, model: Model, docs: DataFrame) -> Column:
    """How likely each whole text of ``docs`` is toxic, from 0 to 1. Null and empty texts score as texts without any sign."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias, triples = shared.value
        restorer, known = Restorer(triples), {}
        for texts in batches:
            sums = [bias + sum(map(weights.__getitem__, sorted(own))) for part in text_slices(texts, PART_BYTES)
                    for own in found_signs(part, restorer, known, weights)]
            yield pa.array([1 / (1 + math.exp(-x)) if x > -700 else 0.0 for x in sums], pa.float64())

    return rate(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns. Null and empty texts stay."""
    return docs.filter(score("text", fit(docs, labels), docs) < threshold)
