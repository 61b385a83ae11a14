"""Text helpers shared by the operators of this package."""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

#: How much text the Python functions work on at once, in characters. Arrays are a few times this size.
SLICE_CHARS = 500_000

_WORD = re.compile(r"\w+")


def share(spark: SparkSession, tool: object) -> Broadcast:
    """Broadcast an object of this package. Each Python worker keeps one, with what it has learnt; ``shared`` gets it."""
    return spark.sparkContext.broadcast({"packed": cloudpickle.dumps(tool)})


def shared(tool: Broadcast) -> Any:
    held = tool.value
    if "tool" not in held:
        held["tool"] = pickle.loads(held["packed"])
    return held["tool"]


def words(text: str) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall(text.lower())


def slices(texts: pd.Series, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters; a null counts as an empty text."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ..., n - 1 for each n in ``lengths``, in one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


class PieceCache:
    """Token ids of texts, looked up piece by piece.

    A piece starts at white space that follows something else, after a single
    line end or tab, and at a full stop or comma that follows a letter or digit,
    as far as single bytes show it. The split patterns of byte-level tokenizers
    always start a new match at these places, so pieces can be encoded on their
    own, and a corpus has far fewer different pieces than words. ``encode`` maps
    a list of pieces to their lists of ids. Once ``limit`` pieces are known,
    others are encoded anew in each call, which bounds the memory and changes no
    result.
    """

    WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

    _BREAK, _SPACE, _STOP, _SIGN, _ALNUM, _WIDE = 1, 2, 3, 4, 5, 6  # kinds of bytes; other control characters have none
    _KINDS = np.zeros(256, dtype=np.uint8)
    _KINDS[33:127], _KINDS[128:] = _SIGN, _WIDE
    _KINDS[list(b"\t\n\v\f\r")], _KINDS[ord(" ")], _KINDS[list(b".,")] = _BREAK, _SPACE, _STOP
    _KINDS[list((string.ascii_letters + string.digits).encode())] = _ALNUM
    # The last byte but one of every white space beyond ASCII, and of some other characters.
    _WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 300_000):
        self._encode = encode
        self._limit = limit
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, dtype=np.int32)
        self._ends = np.zeros(1, dtype=np.int64)  # piece i has the ids from _ends[i] to _ends[i + 1]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where pieces start in UTF-8 text, but for the first."""
        kinds = self._KINDS[data]
        before, here = kinds[:-1], kinds[1:]
        cut = ((here == self._SPACE) | (here == self._BREAK)) & (before > self._SPACE)
        single = np.append(False, cut[:-1] & (before[:-1] < self._WIDE)) & (before == self._BREAK)
        cut |= single & (here > self._SPACE) & (here < self._WIDE)
        cuts = np.flatnonzero(cut | ((here == self._STOP) & (before == self._ALNUM))) + 1
        return cuts[(kinds[cuts - 1] != self._WIDE) | ~self._WIDE_SPACE[data[cuts - 2]]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as int32 arrays."""
        parts = [text.encode() for text in texts]
        data, text_ends = b"".join(parts), np.cumsum([len(part) for part in parts], dtype=np.int64)
        if not data:
            return [np.zeros(0, dtype=np.int32) for _ in texts]
        bound = np.zeros(len(data) + 1, dtype=bool)
        bound[0] = bound[text_ends] = bound[self._cuts(np.frombuffer(data, np.uint8))] = True
        bounds = np.flatnonzero(bound)
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])

        known, ids, ends = self._known, self._ids, self._ends
        at = pc.fill_null(pc.index_in(pieces, value_set=known), -1).to_numpy().astype(np.int64)
        missing = at < 0
        if missing.any():
            coded = pieces.filter(pa.array(missing)).dictionary_encode()
            at[missing] = len(known) + coded.indices.to_numpy()
            encoded = self._encode(coded.dictionary.to_pylist())
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum())])
            ends = np.concatenate([ends, ends[-1] + np.cumsum(lengths)])
            if len(known) < self._limit:
                self._known, self._ids, self._ends = pa.concat_arrays([known, coded.dictionary]), ids, ends
        lengths = ends[at + 1] - ends[at]
        found = ids[np.repeat(ends[at], lengths) + ranges(lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return np.split(found, before[np.searchsorted(bounds, text_ends)][:-1])
