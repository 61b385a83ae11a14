"""Token ids in files from which single documents can be read.

A file holds one zstandard frame for each document, in ascending order of ids,
then two skippable frames: the documents' ids, and a seek table in
zstandard's seekable format with each frame's sizes and a checksum. Any
zstandard tool can decompress the whole file. A reader takes the two tables
from the end of the file and then fetches and decompresses only the documents
that it wants.
"""

from __future__ import annotations

import codecs
import io
import os
import posixpath
import struct
import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farebox.llm.text import SLICE_CHARS, PieceCache, share, shared, slices
from farebox.operators.materialize import materialize

_SEEK_TABLE, _ID_TABLE = 0x184D2A5E, 0x184D2A50  # skippable frames
_SEEKABLE = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_FOOTER = "<IBI"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_NO_ID = np.iinfo(np.int64).min  # stands for a null id

FILE_SCHEMA = "shard int, path string, n_docs long, n_tokens long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


class ShardWriter:
    """Writes one file to a binary stream."""

    def __init__(self, out: io.RawIOBase):
        self._out, self._zstd = out, zstandard.ZstdCompressor(level=1)
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self._zstd.compress(data)
        self._out.write(frame)
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self._entries.append((len(frame), len(data), _checksum(data)))
        self.n_tokens += len(ids)

    def finish(self) -> int:
        """Write the two tables; returns the number of documents."""
        entries = np.array(self._entries, dtype=_ENTRY).tobytes()
        self._out.write(_skippable(_ID_TABLE, np.array(self._ids, dtype="<i8").tobytes()))
        self._out.write(_skippable(_SEEK_TABLE, entries + struct.pack(_FOOTER, len(self._ids), _WITH_CHECKSUMS, _SEEKABLE)))
        return len(self._ids)


class ShardReader:
    """Reads documents from a file that can seek."""

    def __init__(self, file):
        self._file = file
        size = file.seek(0, io.SEEK_END)
        n, _, magic = struct.unpack(_FOOTER, self._at(size - _FOOTER_SIZE, _FOOTER_SIZE))
        if magic != _SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        table = size - _FOOTER_SIZE - n * _ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, n * _ENTRY.itemsize), _ENTRY)
        self.ids = np.frombuffer(self._at(table - 8 - 8 * n, 8 * n), "<i8")
        self._offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self._zstd = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def read(self, i: int) -> bytes:
        """The ids of the i-th document as little-endian unsigned 32-bit integers."""
        packed, size, checksum = self.entries[i].tolist()
        data = self._zstd.decompress(self._at(int(self._offsets[i]), packed), max_output_size=size)
        if _checksum(data) != checksum:
            raise ValueError(f"document {i} of the token file is damaged")
        return data


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A broadcast encoder for the tokenizer file at ``path``, which only this process reads."""
    return share(spark, _Encoder(Tokenizer.from_file(path)))


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in shown else next(others)) for byte in range(256))


class _Encoder:
    _LETTERS = _byte_letters()

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._pieces = PieceCache(self._encode_pieces)
        # Whether each word, with the space before it, reaches the model whole.
        split, added = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder().values()
        self._words_whole = (
            isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and tokenizer.normalizer is None
            and not any(PieceCache.WORD.fullmatch(token.content) for token in added)
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece. The model alone takes half the time of the whole tokenizer, so it gets the words."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        whole = [self._words_whole and PieceCache.WORD.fullmatch(piece) is not None for piece in pieces]
        words = "\n".join(compress(pieces, whole)).encode()
        spelled = iter(codecs.charmap_decode(words, "strict", self._LETTERS)[0].split(self._LETTERS[ord("\n")]))
        others = [piece for piece, is_word in zip(pieces, whole) if not is_word]
        encoded = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        model = self._tokenizer.model
        return [[token.id for token in model.tokenize(next(spelled))] if is_word else next(encoded).ids for is_word in whole]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self._pieces.encode(texts)


def write_token_files(
    docs: DataFrame, tokenizer: Broadcast, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the ids of all documents, each followed by ``end_id``, to new files in ``folder``.

    ``folder`` is a URI or path that all executors can write to. Files are in
    ascending order of ids, null ids first. Returns one row for each file:
    ``shard, path, n_docs, n_tokens``. A task that runs again writes a file with
    another name, and only files of tasks that succeeded are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared(tokenizer)
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.zst"
        with files.open_output_stream(posixpath.join(root, name), compression=None) as out:
            writer = ShardWriter(out)
            for batch in batches:
                ids = iter(batch["id"].astype(object).where(batch["id"].notna(), None))
                for part in slices(batch["text"], 4 * SLICE_CHARS):
                    for tokens in encoder.encode(part):
                        doc_id = next(ids)
                        writer.add(None if doc_id is None else int(doc_id), np.append(tokens, end_id))
            n_docs = writer.finish()
        yield pd.DataFrame({"shard": [shard], "path": [posixpath.join(folder, name)], "n_docs": [n_docs], "n_tokens": [writer.n_tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    return materialize(dealt.mapInPandas(write, FILE_SCHEMA))


def read_token_files(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The documents of ``files``: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before this one in all files, and
    ``ids`` are little-endian unsigned 32-bit integers. ``wanted`` is a condition
    on ``doc_id``; other documents are not fetched.
    """
    spark = files.sparkSession
    # One row a file, so this window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, base in ((row.path, row.base) for batch in batches for row in batch.itertuples()):
            source, name = fs.FileSystem.from_uri(path)
            with source.open_input_file(name) as file:
                reader = ShardReader(file)
                sizes = reader.entries["size"].astype(np.int64) // 4
                ids = pd.Series(reader.ids).astype("Int64").mask(reader.ids == _NO_ID)
                yield pd.DataFrame({"path": path, "i": range(len(ids)), "doc_id": ids, "start": base + np.cumsum(sizes) - sizes})

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.groupby("path", sort=False):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    reader = ShardReader(file)
                    for at in range(0, len(rows), 500):
                        part = rows.iloc[at : at + 500]
                        yield part[["doc_id", "start"]].assign(ids=[reader.read(i) for i in part["i"]])

    dealt = placed.repartition(max(1, files.count()), "shard")
    listed = dealt.mapInPandas(tables, "path string, i long, doc_id long, start long")
    return (listed if wanted is None else listed.where(wanted)).mapInPandas(documents, "doc_id long, start long, ids binary")
