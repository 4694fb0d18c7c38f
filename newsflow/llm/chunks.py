"""Split texts into chunks that a tokenizer encodes independently, and encode each distinct chunk once.

A subword tokenizer never merges across certain places. Text cut there gives the
same tokens as whole text, and since most chunks repeat, only the distinct ones
have to be encoded.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks the cuts. Texts that hold this character themselves are kept in one chunk.
MARK = "\x00"


class Chunks(NamedTuple):
    """``codes[offsets[i]:offsets[i + 1]]`` are the chunks of text i, as places in ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: list[str]


def distinct_chunks(texts: pa.Array, cut: str, keep: str, whole: tuple[str, ...] = ()) -> Chunks:
    """Chunks of every text.

    ``cut`` is an RE2 pattern of what starts a chunk and ``keep`` the
    replacement that repeats it (``\\1``). Texts with :data:`MARK` or one of the
    strings ``whole`` are one chunk.
    """
    alone = pc.match_substring(texts, MARK)
    for s in whole:
        alone = pc.or_(alone, pc.match_substring(texts, s))
    marked = pc.replace_substring_regex(texts, pattern=cut, replacement=MARK + keep)
    lists = pc.split_pattern(pc.if_else(alone, "", marked), MARK)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten().dictionary_encode()
    codes, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()
    rows = np.flatnonzero(alone.to_numpy(zero_copy_only=False))
    if len(rows):
        codes[offsets[rows] - offsets[0]] = len(distinct) + np.arange(len(rows))
        distinct += texts.take(pa.array(rows)).to_pylist()
    return Chunks(offsets - offsets[0], codes, distinct)
