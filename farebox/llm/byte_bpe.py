"""Byte-level BPE: encoding with a transducer that is compiled from the merges as needed, and streaming decoding.

Merging the best-ranked pair again and again gives a list of tokens in which
every pair of neighbours is stable: merging their bytes alone gives the same
two tokens. The last token of each prefix therefore follows from the last
tokens of shorter prefixes, and these matter only as far back as a token that
is still being read can start. The transducer's states hold just that; a state
and its transitions are worked out when a text first needs them. A token is
emitted once every way to go on agrees on it, so encoding looks ahead by a
bounded number of bytes and takes linear time, also for a match that fills a
whole text.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import PieceCache, share, shared, slices

#: The split pattern of the public byte-level BPE rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_START = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes the bytes of one match of the split pattern."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._begun = {token[:i] for token in ranks for i in range(1, len(token))}
        self._longest = max(map(len, ranks))
        self._max_states = max_states
        self._forget()

    def _forget(self) -> None:
        """A state: the bytes that a longer token may start with, and the last token before each of them and after."""
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", (_START,))]
        self._number = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, int]] = {}
        self._stable: dict[tuple[int, int], bool] = {}
        self._table = np.zeros((3, 1), dtype=np.int64) - 1  # the moves as arrays, sorted: key, next state, token

    def merged(self, text: bytes) -> list[int]:
        """The definition, for short strings: merge the best-ranked pair, the first of equals, until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        rank, none = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(pairs)
            if best == none:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before``, or at the start."""
        known = self._stable.get((before, token))
        if known is None:
            head = b"" if before == _START else self.tokens[before]
            known = self.merged(head + self.tokens[token]) == ([token] if before == _START else [before, token])
            self._stable[before, token] = known
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the last token of the text so far."""
        begun, last = self._states[state]
        begun += bytes([byte])
        ends = (self.ranks.get(begun[i:], _START) for i in range(len(begun)))
        token = next(t for i, t in enumerate(ends) if t != _START and self._follows(_START, t) and self._follows(last[i], t))
        start = next((i for i in range(len(begun)) if begun[i:] in self._begun), len(begun))
        after = begun[start:], (*last, token)[start:]
        if after not in self._number:
            self._number[after] = len(self._states)
            self._states.append(after)
        self._moves[state << 8 | byte] = self._number[after], token
        return self._moves[state << 8 | byte]

    def encode(self, text: bytes) -> list[int]:
        """The ids of one match. A match that is a token as a whole is that token."""
        if text in self.ranks:
            return [self.ranks[text]]
        if len(self._states) > self._max_states:
            self._forget()
        out: list[int] = []
        last: list[int] = []  # the last token of each prefix that is longer than what was emitted
        state, moves = 0, self._moves
        for byte in text:
            state, token = moves.get(state << 8 | byte) or self._move(state, byte)
            last.append(token)
            if len(last) >= 8 * self._longest:
                # Later tokens start inside the state's bytes. Where the ways back from there meet, all before is settled.
                open_ends = set(range(len(last) - len(self._states[state][0]), len(last) + 1))
                while len(open_ends) > 1:
                    end = max(open_ends)
                    open_ends.remove(end)
                    open_ends.add(end - len(self.tokens[last[end - 1]]))
                (settled,) = open_ends
                out += self._back(last[:settled])
                last = last[settled:]
        return out + self._back(last)

    def encode_all(self, texts: list[bytes]) -> list[list[int]]:
        """``encode`` for many short matches, all taking each step together."""
        out = [[self.ranks[text]] if text in self.ranks else None for text in texts]
        rest = sorted((i for i, ids in enumerate(out) if ids is None), key=lambda i: -len(texts[i]))
        long = sum(len(texts[i]) > 48 for i in rest)
        for i in rest[:long]:
            out[i] = self.encode(texts[i])
        if len(self._states) > self._max_states:
            self._forget()
        for at in range(long, len(rest), 1 << 13):
            part = rest[at : at + (1 << 13)]
            for i, ids in zip(part, self._in_step([texts[i] for i in part])):
                out[i] = ids
        if len(self._moves) > 1.2 * self._table.shape[1]:
            n = len(self._moves)
            keys = np.fromiter(self._moves, np.int64, n)
            moves = np.fromiter(chain.from_iterable(self._moves.values()), np.int64, 2 * n).reshape(n, 2)
            order = np.argsort(keys)
            self._table = np.stack([keys[order], *moves[order].T])
        return out

    def _in_step(self, texts: list[bytes]) -> Iterator[list[int]]:
        """The ids of texts that are sorted by falling length."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        width = int(lengths[0])
        letters = np.frombuffer(b"".join(text.ljust(width, b"\0") for text in texts), np.uint8).reshape(-1, width)
        last = np.zeros(letters.shape, dtype=np.int32)
        state = np.zeros(len(texts), dtype=np.int64)
        keys, following, tokens = self._table
        for i in range(width):
            n = int(np.searchsorted(-lengths, -i))  # texts longer than i
            key = state[:n] << 8 | letters[:n, i]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            state[:n], last[:n, i] = following[at], tokens[at]
            missing = np.flatnonzero(keys[at] != key)
            if len(missing):
                new, where = np.unique(key[missing], return_inverse=True)
                moves = np.array([self._moves.get(k) or self._move(k >> 8, k & 255) for k in new.tolist()])
                state[missing], last[missing, i] = moves[where].T
        sizes = np.zeros(max(self.tokens) + 1, dtype=np.int64)
        sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        rows, end, columns = np.arange(len(texts)), lengths, []
        while (end > 0).any():
            columns.append(np.where(end > 0, last[rows, end - 1], _START))
            end = np.maximum(end - sizes[columns[-1]] * (end > 0), 0)
        ids = np.stack(columns[::-1], axis=1)
        counts = (ids != _START).sum(axis=1).tolist()
        return (row[-n:] for row, n in zip(ids.tolist(), counts))

    def _back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last)
        while end > 0:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


#: How many ids are decoded at once.
PART_IDS = 1 << 16


class Codec:
    """Encodes whole texts and decodes ids. Spark's workers keep one each, with what it has learnt."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = Transducer(ranks)
        self._pattern = regex.compile(pattern)
        self._pieces = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        split = [[piece] if PieceCache.WORD.fullmatch(piece) else self._pattern.findall(piece) for piece in pieces]
        encoded = iter(self._transducer.encode_all([match.encode() for matches in split for match in matches]))
        return [[i for _ in matches for i in next(encoded)] for matches in split]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self._pieces.encode(texts)

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._transducer.tokens.__getitem__, ids))

    def decode(self, ids: np.ndarray, part_ids: int = PART_IDS) -> str:
        """The text of an array of ids, decoded in parts of ``part_ids``."""
        return "".join(self.decode_stream(ids[i : i + part_ids].tolist() for i in range(0, len(ids), part_ids)))

    def decode_stream(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of ids that arrive in parts. A character whose bytes are split between parts comes with the later one.

        Bytes that are no UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield machine.decode(self.decode_bytes(ids))
        yield machine.decode(b"", final=True)


def share_codec(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Broadcast:
    """A broadcast codec for the rank file at ``ranks_path``, which only this process reads."""
    return share(spark, Codec(read_ranks(ranks_path), pattern))


def encoded(text: Column, codec: Broadcast) -> Column:
    """The token ids of each text as an array; null counts as an empty text."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for part in slices(texts) for ids in shared(codec).encode(part)], dtype=object)

    return encode(text)


def decoded(ids: Column, codec: Broadcast, part_ids: int = PART_IDS) -> Column:
    """The text of each array of token ids, decoded in parts of ``part_ids``; null stays null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else shared(codec).decode(row, part_ids) for row in rows], dtype=object)

    return decode(ids)


def encoded_documents(docs: DataFrame, codec: Broadcast, text_col: str = "text", part_bytes: int = 100_000) -> DataFrame:
    """``docs`` with the text replaced by its token ``ids``, ``n_tokens``, and whether the ids decode to the text again.

    Documents are encoded, decoded and compared in parts of about ``part_bytes``
    bytes, so that a task holds little besides its input. Null counts as an
    empty text, and columns of ``docs`` with the names of the results are left out.
    """
    results = ["ids", "n_tokens", "restored"]
    kept = [c for c in docs.columns if c not in (text_col, *results)]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = shared(codec)
        for batch in batches:
            texts = batch.column(text_col)
            lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            parts = np.append(0, np.cumsum(lengths, dtype=np.int64)) // part_bytes
            cuts = [0, *np.flatnonzero(np.diff(parts)) + 1, len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = [text or "" for text in texts.slice(start, end - start).to_pylist()]
                ids = tool.encode(part)
                columns = [batch.column(c).slice(start, end - start) for c in kept] + [
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([len(i) for i in ids], pa.int32()),
                    pa.array([tool.decode(i) == text for i, text in zip(ids, part)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *results])

    schema = f"{fields + ', ' if fields else ''}ids array<int>, n_tokens int, restored boolean"
    return docs.select(*kept, text_col).mapInArrow(encode, schema)


def round_trip(text: Column, codec: Broadcast) -> Column:
    """Encode and decode each text: ``n_tokens``, and SHA-256 digests of the ids and of the decoded text in UTF-8.

    Ids are digested as little-endian unsigned 32-bit integers. Null counts as an empty text.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tool, rows = shared(codec), []
        for part in slices(texts):
            for ids in tool.encode(part):
                decoded = tool.decode(ids).encode()
                rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
