"""Count the subword tokens of whole texts.

Most words of a corpus are a single token of the vocabulary. Which ones is
settled once per model: every vocabulary string is encoded alone, and those that
give one token are counted without running any merge. Only the other words go
through the tokenizer, once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.chunks import distinct_chunks
from newsflow.llm.tables import text_slices

#: Words remembered by a task, besides the single tokens, before it starts afresh.
REMEMBERED = 500_000

#: The piece model writes a space as this character, so texts that hold it are encoded whole.
SPACE_SIGN = "▁"


def single_tokens(processor) -> dict[str, int]:
    """Vocabulary strings, as they stand after a space in a text, that encode alone as one token."""
    words = [p[1:] for p in map(processor.id_to_piece, range(processor.vocab_size()))
             if p.startswith(SPACE_SIGN) and SPACE_SIGN not in p[1:] and len(p) > 1]
    return {" " + w: 1 for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1}


class PieceCounter:
    """Token counts by a sentencepiece model file without text normalisation.

    Merges never join the end of a word to the space after it, so a text is cut
    before each run of spaces. The model puts one space before a text; cutting
    sees the text with that space, and each chunk loses it again when encoded.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.single = single_tokens(self.model)
        self.known: dict[str, int] = dict(self.single)

    def count(self, texts: pa.Array) -> np.ndarray:
        import pyarrow.compute as pc

        led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        chunks = distinct_chunks(led, "( +)", "\\1", whole=(SPACE_SIGN,))
        if len(self.known) > REMEMBERED + len(self.single):
            self.known = dict(self.single)
        new = [c for c in chunks.distinct if c not in self.known]
        for c, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1)):
            self.known[c] = len(ids)
        self.known[""], self.known[" "] = 0, 1
        sizes = np.fromiter(map(self.known.__getitem__, chunks.distinct), np.int64, len(chunks.distinct))
        total = np.concatenate([[0], np.cumsum(sizes[chunks.codes])])
        return total[chunks.offsets[1:]] - total[chunks.offsets[:-1]]


def token_count(text: Column | str, model_path: str) -> Column:
    """Number of tokens of each text by the sentencepiece model at ``model_path``; a null text has none.

    No begin, end or other special tokens are added. The model file must be
    readable at that path on every executor.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model_path)
        for texts in batches:
            found = [counter.count(s) for s in text_slices(texts)]
            yield pa.array(np.concatenate(found) if found else np.empty(0, np.int64), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted
    each on their own; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
