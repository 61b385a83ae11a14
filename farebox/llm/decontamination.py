"""Training documents that contain test items.

Test items are indexed by term with BM25 weights. Every document is read in
overlapping passages, each twice as long as the longest item, so any copy of an
item lies whole in one passage; each passage is a query, and all items above a
threshold are retrieved. Weights are given as parts of an item's own score, so
the threshold means the same for short and long items.

Items lie in blocks, and each term has its largest weight in each block. For
most blocks the rare terms of a passage alone show that the threshold is out of
reach, even if every common term were there; only the other blocks are scored
in full. What is retrieved is checked on the words themselves: most
five-word shingles of the item must be in the passage, and most words of both
its question and its answer.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.text import ranges, share, shared, slices

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
#: Part of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.6
#: Part of an item's shingles, and of the words of its question and its answer, that a passage must have.
MIN_SHINGLES, MIN_PART_WORDS = 0.8, 0.6
#: Items in one index. More items are searched in several passes over the documents.
INDEX_ITEMS = 4096
#: Terms that together stay below this part of the threshold are not looked up.
COMMON = 0.25
BLOCK = 4

_MARKS = b"".join(bytes([i]) for i in range(128) if not (chr(i).isalnum() or chr(i) == "_"))
_TO_SPACES = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def words(text: str) -> list[bytes]:
    """Lower-cased words as UTF-8, split at ASCII white space and punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_TO_SPACES).split()


def question_and_answer(item: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """An item without fields of its own: the last fifth of its words, five at least, are the answer."""
    cut = max(len(item) - max(len(item) // 5, 5), len(item) // 2)
    return item[:cut], item[cut:]


def shingles(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(tokens[i : i + SHINGLE_WORDS]) for i in range(max(1, len(tokens) - SHINGLE_WORDS + 1))}


class ItemIndex:
    """The BM25 index of some test items, given as ids and texts."""

    def __init__(self, items: list[tuple[object, str]], min_score: float = MIN_SCORE):
        tokens = [(item_id, words(text or "")) for item_id, text in items]
        tokens = sorted(((i, t) for i, t in tokens if t), key=lambda item: len(item[1]))
        self.min_score = min_score
        self.items = tokens
        self.checks = [(shingles(t), *map(set, question_and_answer(t))) for _, t in tokens]
        self.stride = max((len(t) for _, t in tokens), default=1)
        held = Counter(term for _, t in tokens for term in set(t))
        mean = sum(len(t) for _, t in tokens) / max(1, len(tokens))
        self.parts: list[dict[bytes, float]] = []
        for _, t in tokens:
            weights = {
                term: np.log1p((len(tokens) - held[term] + 0.5) / (held[term] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(t) / mean))
                for term, n in Counter(t).items()
            }
            total = sum(weights.values())
            self.parts.append({term: float(weight / total) for term, weight in weights.items()})
        self.n_blocks = -(-len(tokens) // BLOCK)
        # The commonest terms of a block, as long as they stay far below the threshold, are not looked up for it.
        self.needed = np.zeros(self.n_blocks)
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for b in range(self.n_blocks):
            most: dict[bytes, float] = {}
            for part in self.parts[b * BLOCK : (b + 1) * BLOCK]:
                for term, weight in part.items():
                    most[term] = max(weight, most.get(term, 0.0))
            left_out = 0.0
            for term in sorted(most, key=lambda term: (-held[term], len(term), term)):
                if left_out + most[term] < min_score * COMMON:
                    left_out += most[term]
                else:
                    postings.setdefault(term, []).append((b, most[term]))
            self.needed[b] = min_score - left_out - 1e-9
        self.term = {term: i for i, term in enumerate(postings)}
        self.sizes = np.array([len(p) for p in postings.values()], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.blocks = np.array([b for p in postings.values() for b, _ in p], dtype=np.int64)
        self.most = np.array([w for p in postings.values() for _, w in p])

    def search(self, texts: list[str]) -> list[list[tuple[object, float, float]]]:
        """For each text the items found in it, with their BM25 part and shingle part in the best passage."""
        if not self.items:
            return [[] for _ in texts]
        found: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        tokens = [words(text) for text in texts]
        # Strides of all texts in one row, with an empty one after each text: passages are pairs of neighbours.
        strides = np.array([-(-len(t) // self.stride) + 1 for t in tokens])
        first = np.cumsum(strides) - strides
        get = self.term.get
        hits = [[(i // self.stride, term) for i, term in enumerate(map(get, t)) if term is not None] for t in tokens]
        at = np.array([(first[k] + i, term) for k, some in enumerate(hits) for i, term in some], dtype=np.int64).reshape(-1, 2)
        at = np.unique(at[:, 0] * max(1, len(self.sizes)) + at[:, 1])
        place, term = np.divmod(at, max(1, len(self.sizes)))
        entry = np.repeat(self.starts[term], self.sizes[term]) + ranges(self.sizes[term])
        cells = np.repeat(place, self.sizes[term]) * self.n_blocks + self.blocks[entry]
        bound = np.bincount(cells, self.most[entry], minlength=int(strides.sum() + 1) * self.n_blocks).reshape(-1, self.n_blocks)
        for passage, block in np.argwhere(bound[:-1] + bound[1:] >= self.needed).tolist():
            k = int(np.searchsorted(first, passage, side="right")) - 1
            start = (passage - int(first[k])) * self.stride
            self._compare(tokens[k][start : start + 2 * self.stride], block, found[k])
        return [[(self.items[i][0], *scores) for i, scores in sorted(some.items())] for some in found]

    def _compare(self, passage: list[bytes], block: int, found: dict[int, tuple[float, float]]) -> None:
        terms = set(passage)
        grams = None
        for i in range(block * BLOCK, min((block + 1) * BLOCK, len(self.items))):
            score = sum(weight for term, weight in self.parts[i].items() if term in terms)
            if score < self.min_score:
                continue
            own, question, answer = self.checks[i]
            if grams is None or len(self.items[i][1]) < SHINGLE_WORDS:
                width = min(SHINGLE_WORDS, len(self.items[i][1]))
                grams = set(zip(*(passage[j:] for j in range(width))))
            part = len(own & grams) / len(own)
            if part >= MIN_SHINGLES and all(len(p & terms) >= MIN_PART_WORDS * len(p) for p in (question, answer)):
                found[i] = max(found.get(i, (0.0, 0.0)), (min(score, 1.0), part))


def _found(text: Column, index, id_type: T.DataType) -> Column:
    kind = T.ArrayType(T.StructType().add("item", id_type).add("score", "double").add("shingles", "double"))

    @F.pandas_udf(kind)
    def search(texts: pd.Series) -> pd.Series:
        tool = shared(index)
        rows = [row for part in slices(texts) for row in tool.search(part)]
        return pd.Series([[{"item": i, "score": s, "shingles": p} for i, s, p in row] for row in rows], dtype=object)

    return search(text)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with a column ``leaks``: the test items found in each text.

    A leak has the item's id, its BM25 part and the part of its shingles found.
    Texts and items that are null or have no words match nothing; an existing
    column ``leaks`` is replaced. Items are indexed ``INDEX_ITEMS`` at a time.
    """
    spark = docs.sparkSession
    id_type = items.schema[item_id_col].dataType
    listed = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    passes = max(1, -(-listed.count() // INDEX_ITEMS))
    leaks = []
    for i in range(passes):
        # Items are dealt by hash, so an index has about INDEX_ITEMS of them.
        own = listed.where(F.pmod(F.xxhash64("id", "text"), passes) == i).collect()
        leaks.append(_found(F.col(text_col), share(spark, ItemIndex([(r.id, r.text) for r in own], min_score)), id_type))
    return docs.withColumn("leaks", F.concat(*leaks) if len(leaks) > 1 else leaks[0])
