"""Removing long byte strings that occur more than once in a corpus.

A suffix array would sort the suffixes at all positions. Sorting by buckets
gets there in steps: positions are first put in buckets by a short string, and
a bucket is refined by the buckets at later offsets, so that two names of
length q make one of length 2q. Names made this way are used again for the
next step. A bucket with one position is final, and only shared ones go on.

Here a name is a 64-bit hash that any task can work out, so buckets need no
common numbering, and the refinement up to 32 bytes stays inside each text.
Of all positions in a window of the wanted length, the smallest 32-byte name
stands for the window: equal windows have equal smallest names, and neighbouring
windows mostly share one. Spark sorts these few names. Windows whose name occurs
once are unique. Where the stretch of text around a name is equal elsewhere, all
its windows are repeated. Only for the remaining stretches, at the ends of
repeats, are the names of single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text import ranges
from farebox.operators.materialize import materialize

#: Length of the names that are sorted, and how many bytes of a text are named at once.
NAME = 32
CHUNK = 1 << 22
#: Windows with one name are cut into stretches no longer than this, so that two windows cover a stretch.
STRETCH = 128
#: Stretches with one name that a task compares at once.
GROUP_ROWS = 40_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd multipliers


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their two parts."""
    name = (first ^ (first >> np.uint64(31))) * _A + (second ^ (second >> np.uint64(29))) * _B
    return name ^ (name >> np.uint64(32))


def _names(data: bytes) -> np.ndarray:
    """The name of the ``NAME`` bytes at each position."""
    names = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    size = 8
    while size < NAME:
        names, size = _joined(names[:-size], names[size:]), 2 * size
    return names


def _window_names(names: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Names of whole windows from the names inside them; the last part may overlap the one before."""
    offsets = [*range(0, length - NAME, NAME), length - NAME]
    name = names[starts + offsets[0]]
    for offset in offsets[1:]:
        name = _joined(name, names[starts + offset])
    return name


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one smallest name: name, context, first start, number of windows, repeats inside."""
    names = _names(data)
    width = length - NAME + 1
    smallest = _extreme(names, width, np.minimum)
    n = len(smallest)
    heads = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    sizes = np.diff(np.append(heads, n))
    pieces = -(-sizes // STRETCH)
    piece = ranges(pieces)
    start = np.repeat(heads, pieces) + piece * STRETCH
    size = np.minimum(np.repeat(sizes, pieces) - piece * STRETCH, STRETCH)
    first, last = _window_names(names, start, length), _window_names(names, start + size - 1, length)
    # A window can only be repeated within its own stretch if the smallest name stands there twice.
    around = np.concatenate([np.repeat(smallest[:1], width - 1), smallest, np.repeat(smallest[-1:], width - 1)])
    at = np.flatnonzero(names == _extreme(around, width, np.maximum))
    order = np.lexsort([at, names[at]])
    value, place = names[at][order], at[order]
    twice = value[1:][(value[1:] == value[:-1]) & (np.diff(place) < length + STRETCH)]
    name = smallest[start]
    return name, _joined(first, last + size.astype(np.uint64)), start, size, np.isin(name, twice)


def _comparer(length: int, group_rows: int):
    """Compares stretches window by window; they come sorted by name, and equal windows have equal names.

    Gives the spans of repeated windows. For a name with over ``group_rows``
    stretches it gives each window with its own name instead, to be counted by Spark.
    """

    def windows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = rows["bytes"].map(len).to_numpy(np.int64) - length + 1
        row, offset = np.repeat(np.arange(len(rows)), sizes), ranges(sizes)
        names = _names(b"".join(rows["bytes"]))
        starts = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        return row, offset, _window_names(names, starts[row] + offset, length)

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        row, offset, window = windows(rows)
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        repeated = np.zeros(len(window), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        row, offset = row[repeated], offset[repeated]
        first = np.concatenate([[True], (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(row)]
        last = np.concatenate([first[1:], [True]])[: len(row)]
        found = rows.iloc[row[first]]
        start = found["start"].to_numpy()
        return pd.DataFrame({"k1": found["k1"], "k2": found["k2"], "start": start + offset[first], "end": start + offset[last] + length, "window": None})

    def apart(rows: pd.DataFrame) -> pd.DataFrame:
        row, offset, window = windows(rows)
        found = rows.iloc[row]
        start = found["start"].to_numpy() + offset
        return pd.DataFrame({"k1": found["k1"], "k2": found["k2"], "start": start, "end": start + length, "window": window.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        large = None  # a name whose stretches are given out window by window
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                if large is not None:
                    yield apart(part[part["name"] == large])
                    part = part[part["name"] != large]
                    if part.empty:
                        continue
                    large = None
                held.append(part)
                if sum(map(len, held)) < group_rows // 4:
                    continue
                rows = pd.concat(held)
                going_on = rows["name"] == rows["name"].iloc[-1]
                if not going_on.all():
                    yield spans(rows[~going_on])
                held = [rows[going_on]]
                if len(held[0]) > group_rows:
                    large = held[0]["name"].iloc[0]
                    for k in range(0, len(held[0]), 4096):
                        yield apart(held[0].iloc[k : k + 4096])
                    held = []
        if held:
            yield spans(pd.concat(held))

    return compare


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """What is left of each text without the bytes of strings of ``length`` that start anywhere else too.

    Texts are UTF-8 bytes, and a null text is empty. All strings are judged on the
    input. Returns one row per input row: ``id_col, n_bytes, n_removed, spans``
    (removed stretches as ``start, end``, end exclusive) and ``kept_sha256``.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Equal texts share their result, and together the two hashes name a text.
    keyed = rows.select("id", F.xxhash64("text").alias("k1"), F.hash("text").alias("k2"), "text")
    texts = keyed.groupBy("k1", "k2").agg(F.first("text").alias("text"))

    def name_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for k1, k2, data in zip(batch["k1"], batch["k2"], batch["text"]):
                for at in range(0, len(data) - length + 1, CHUNK):
                    found = _stretches(data[at : at + CHUNK + length - 1], length)
                    parts.append((np.full(len(found[0]), k1), np.full(len(found[0]), k2), *found[:2], found[2] + at, *found[3:]))
            if not parts:
                continue
            k1, k2, name, context, start, size, inside = map(np.concatenate, zip(*parts))
            # Many copies in one batch: two of them show the rest to be repeated, which then need no sorting.
            order = np.lexsort([size, context, name])
            same = (name[order][2:] == name[order][:-2]) & (context[order][2:] == context[order][:-2]) & (size[order][2:] == size[order][:-2])
            repeated = np.zeros(len(name), dtype=bool)
            repeated[order[2:][same]] = True
            name = np.where(repeated, _joined(k1.view(np.uint64), start.astype(np.uint64)), name)
            yield pd.DataFrame(
                {"k1": k1, "k2": k2, "name": name.view(np.int64), "context": context.view(np.int64), "start": start}
                | {"size": size, "inside": inside, "repeated": repeated}
            )

    stretches = keyed.select("k1", "k2", "text").mapInPandas(
        name_texts, "k1 long, k2 int, name long, context long, start long, size short, inside boolean, repeated boolean"
    )
    by_name = Window.partitionBy("name")
    alike = Window.partitionBy("name", "context", "size")
    judged = (
        stretches.withColumn("contexts", F.min("context").over(by_name) != F.max("context").over(by_name))
        .withColumn("n", F.count(F.lit(1)).over(alike))
        .withColumn("first", F.row_number().over(alike.orderBy("k1", "k2", "start")) == 1)
        .withColumn("repeated", F.col("repeated") | (F.col("n") > 1))
        # One stretch of each context is compared window by window, where its name has other contexts.
        .withColumn("open", F.col("first") & (F.col("contexts") | F.col("inside")))
        .where("repeated OR open")
        .groupBy("k1", "k2", "start", "size", "name")
        .agg(F.max("repeated").alias("repeated"), F.max("open").alias("open"))
    )
    judged = materialize(judged)

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                rows = [
                    (s["name"], s["start"], data[s["start"] : s["start"] + s["size"] + length - 1], k1, k2)
                    for k1, k2, data, some in zip(part["k1"], part["k2"], part["text"], part["open"])
                    for s in some
                ]
                yield pd.DataFrame(rows, columns=["name", "start", "bytes", "k1", "k2"])

    open_ones = judged.where("open").groupBy("k1", "k2").agg(F.collect_list(F.struct("name", "start", "size")).alias("open"))
    compared = materialize(
        texts.join(open_ones, ["k1", "k2"])
        .select("k1", "k2", "text", "open")
        .mapInPandas(cut_out, "name long, start long, bytes binary, k1 long, k2 int")
        .repartition("name")
        .sortWithinPartitions("name")
        .mapInPandas(_comparer(length, group_rows), "k1 long, k2 int, start long, end long, window long")
    )
    apart = compared.where("window IS NOT NULL").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("window")))
    found = compared.where("window IS NULL").drop("window").unionByName(apart.where("n > 1").drop("window", "n"))
    spans = (
        judged.where("repeated")
        .select("k1", "k2", "start", (F.col("start") + F.col("size") - 1 + length).alias("end"))
        .unionByName(found)
        .groupBy("k1", "k2")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    cut = texts.join(spans, ["k1", "k2"], "left").select("k1", "k2", _cut(F.col("text"), F.col("spans")).alias("c"))
    return (
        keyed.select("id", "k1", "k2")
        .join(cut, ["k1", "k2"])
        .select(F.col("id").alias(id_col), "c.n_bytes", "c.n_removed", F.arrays_zip("c.start", "c.end").alias("spans"), "c.kept_sha256")
    )


def _cut(text: Column, spans: Column) -> Column:
    """Join overlapping spans, and digest the bytes outside them."""

    @F.pandas_udf("n_bytes long, n_removed long, start array<long>, end array<long>, kept_sha256 string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, some in zip(texts, found):
            joined: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in (some if some is not None else ())):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([start, end])
            kept, at = sha256(), 0
            for start, end in joined:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            starts, ends = [s for s, _ in joined], [e for _, e in joined]
            rows.append((len(data), sum(ends) - sum(starts), starts, ends, kept.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "start", "end", "kept_sha256"])

    return cut(text, spans)
