"""Toxicity scores from the nearest labelled examples.

Examples and documents are vectors of TF-IDF weights over the terms that tell
the labels apart. A document's neighbours are the examples with the largest
cosine, found exactly in an inverted index: examples lie in blocks, each term
has its largest weight in each block, and a block is read only while the sum of
these weights can still reach the neighbours found so far. Nearer neighbours
have a larger vote, and votes become probabilities by a rising curve fitted to
the examples, each judged without its own vote. The neighbours are the evidence
for a score.

The examples are a bounded sample of the labelled rows; document frequencies
are counted over all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import shared, words
from farebox.operators.materialize import materialize

MAX_EXAMPLES = 10_000
#: Log-likelihood ratio from which a term counts as telling the labels apart.
MIN_RATIO = 20.0
NEIGHBOURS = 25
BLOCK = 512
#: Different vectors that the curve from votes to probabilities is fitted to, evenly taken from all.
MAX_FITTED = 4_000


def _vector(text: object, number: dict[str, int]) -> tuple[tuple[int, int], ...]:
    """The known terms of a text and how often it has each, in ascending order."""
    found = [number[w] for w in words(text) if w in number] if isinstance(text, str) else []
    return tuple(sorted(Counter(found).items()))


class NeighbourIndex:
    """Examples by term, in blocks, with the curve from votes to probabilities.

    ``examples`` holds for each different vector: the vector, how many examples
    have it, how many of these are toxic, and the id of one of them.
    """

    def __init__(self, terms: list[str], idf: list[float], examples: list[tuple[tuple, int, int, str]], k: int = NEIGHBOURS):
        self.number = {term: i for i, term in enumerate(terms)}
        self.terms, self.idf, self.k = terms, idf, k
        blank = [e for e in examples if not e[0]]
        # Examples that share their rarest terms lie together, which keeps the largest weights of other blocks small.
        rare = lambda e: sorted((-idf[t], t) for t, _ in e[0])
        examples = sorted((e for e in examples if e[0]), key=lambda e: (rare(e), e[0]))
        self.ids = [e[3] for e in examples]
        self.n = np.array([e[1] for e in examples], dtype=float)
        self.toxic = np.array([e[2] for e in examples], dtype=float)
        total, bad = sum(e[1] for e in blank) + self.n.sum(), sum(e[2] for e in blank) + self.toxic.sum()
        self.prior = (bad + 0.5) / (total + 1)
        self.blocks: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
        maxima: dict[int, list[tuple[int, float]]] = {}
        for at in range(0, len(examples), BLOCK):
            lists: dict[int, list[tuple[int, float]]] = {}
            for i, example in enumerate(examples[at : at + BLOCK]):
                for term, weight in self._weights(example[0]):
                    lists.setdefault(term, []).append((i, weight))
            for term, entries in lists.items():
                maxima.setdefault(term, []).append((len(self.blocks), max(w for _, w in entries)))
            self.blocks.append({t: (np.array([i for i, _ in e]), np.array([w for _, w in e])) for t, e in lists.items()})
        self.maxima = {t: (np.array([b for b, _ in m]), np.array([w for _, w in m])) for t, m in maxima.items()}
        n, toxic = sum(e[1] for e in blank), sum(e[2] for e in blank)
        self.blank = (toxic + self.prior) / (n + 1)
        self._fit([e[0] for e in examples])
        self._known: dict[tuple, tuple[float, str]] = {}

    def _weights(self, vector: tuple) -> list[tuple[int, float]]:
        raw = [(t, (1 + math.log(n)) * self.idf[t]) for t, n in vector]
        norm = math.sqrt(sum(w * w for _, w in raw))
        return [(t, w / norm) for t, w in raw]

    def nearest(self, vector: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples, and of all that are as near as the last of them."""
        query = self._weights(vector)
        bounds = np.zeros(len(self.blocks))
        for term, weight in query:
            if term in self.maxima:
                blocks, most = self.maxima[term]
                bounds[blocks] += weight * most
        ids, cosines, least = np.zeros(0, dtype=int), np.zeros(0), 0.0
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] < least - 1e-9:
                break
            near = np.zeros(BLOCK)
            for term, weight in query:
                if term in self.blocks[b]:
                    at, weights = self.blocks[b][term]
                    near[at] += weight * weights
            at = np.flatnonzero((near > 0) & (near >= least - 1e-9))
            ids, cosines = np.concatenate([ids, b * BLOCK + at]), np.concatenate([cosines, near[at]])
            order = np.argsort(-cosines, kind="stable")
            ids, cosines = ids[order], cosines[order]
            enough = np.searchsorted(np.cumsum(self.n[ids]), self.k)
            if enough < len(ids):
                least = cosines[enough]
                keep = cosines >= least - 1e-9
                ids, cosines = ids[keep], cosines[keep]
        return ids, cosines

    def _vote(self, ids: np.ndarray, cosines: np.ndarray, own: int = -1, own_toxic: int = 0) -> float:
        """The toxic part of the neighbours' votes, without one example of vector ``own``."""
        votes = 1 / (1.1 - np.minimum(cosines, 1))
        n, toxic = self.n[ids] - (ids == own), self.toxic[ids] - own_toxic * (ids == own)
        return float((votes @ toxic + self.prior) / (votes @ n + 1))

    def _fit(self, vectors: list[tuple]) -> None:
        """Pool the examples' votes, sorted, until the toxic part rises from pool to pool."""
        votes = []
        for i in range(0, len(vectors), -(-len(vectors) // MAX_FITTED) or 1):
            vector = vectors[i]
            near = self.nearest(vector)
            votes += [(self._vote(*near, i, y), y, n) for y, n in ((1, self.toxic[i]), (0, self.n[i] - self.toxic[i])) if n]
        pools: list[list[float]] = []  # votes, toxic, examples
        for vote, y, n in sorted(votes):
            pools.append([vote * n, y * n, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        rising = np.maximum.accumulate([(y + self.prior) / (n + 1) for _, y, n in pools])
        self.curve = [(v / n, float(y)) for (v, _, n), y in zip(pools, rising)] or [(0.0, self.prior)]

    def score(self, text: object) -> tuple[float, str]:
        """The probability that a text is toxic, and the evidence: terms and ids of the nearest examples."""
        vector = _vector(text, self.number)
        if vector not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            ids, cosines = self.nearest(vector) if vector else (np.zeros(0, dtype=int), np.zeros(0))
            if len(ids):
                vote = self._vote(ids, cosines)
                score = float(np.interp(vote, *zip(*self.curve)))
                # Between documents of one pool the vote still decides the order.
                score = min(max(0.999 * score + 0.001 * vote, 0.0), 1.0)
            else:
                score = self.blank
            evidence = [f"term {self.terms[t]}" for t, _ in vector[:5]] + [f"example {self.ids[i]}" for i in ids[:5]]
            self._known[vector] = score, ", ".join(evidence)
        return self._known[vector]


def _telling_terms(examples: DataFrame, min_ratio: float) -> list[str]:
    """All terms whose texts have other labels than the rest, by log-likelihood ratio.

    Copies of a text count once: a ratio supposes texts that were written independently.
    """
    examples = examples.select("text", "toxic").distinct()
    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                seen[int(label)].update(set(words(text)) if isinstance(text, str) else ())
        for some in batched(seen[0] | seen[1], 10_000):
            yield pd.DataFrame([(t, seen[0][t] + seen[1][t], seen[1][t]) for t in some], columns=["term", "n", "toxic"])

    def part(k: Column, of: Column, all_k: int) -> Column:
        return F.when(k > 0, k * F.log(k * n / (of * all_k))).otherwise(0.0)

    a, b = F.col("toxic"), F.col("n")
    ratio = 2 * (part(a, b, toxic) + part(b - a, b, n - toxic) + part(toxic - a, n - b, toxic) + part(n - toxic - b + a, n - b, n - toxic))
    counts = examples.mapInPandas(count, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    told = counts.where(b >= 3).withColumn("ratio", ratio).where(F.col("ratio") >= min_ratio)
    return [row.term for row in told.orderBy(F.desc("ratio"), "term").collect()]  # bounded by the examples' words


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    min_ratio: float = MIN_RATIO,
) -> NeighbourIndex:
    """Learn from the documents that ``labels`` has 0 or 1 for.

    Of more than ``max_examples`` labelled documents, about so many are taken, by
    a hash of their ids. Null ids and labels are ignored; a document with both
    labels counts as toxic. Without examples every score is one half.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = known.count()
    if labelled > max_examples:
        known = known.where(F.pmod(F.xxhash64("id"), 1_000_000) < int(1_000_000 * max_examples / labelled))
    # Ids of about ``max_examples`` rows at most, so texts stay where they are. Their examples are read several times.
    examples = materialize(texts.join(F.broadcast(known), "id"))
    terms = _telling_terms(examples, min_ratio)
    number = {term: i for i, term in enumerate(terms)}

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen.update(t for t, _ in _vector(text, number))
        yield pd.DataFrame({"term": [-1, *seen], "n": [rows, *seen.values()]})

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat = [[x for pair in _vector(text, number) for x in pair] for text in batch["text"]]
            yield pd.DataFrame({"vector": flat, "toxic": batch["toxic"], "id": batch["id"].astype(str)})

    counts = texts.select("text").mapInPandas(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(counts.collect())  # a row for each term
    idf = [1 + math.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0))) for i in range(len(terms))]
    alike = (
        examples.mapInPandas(vectors, "vector array<int>, toxic int, id string")
        .groupBy("vector")
        .agg(F.count(F.lit(1)), F.sum("toxic"), F.min("id"))
        .collect()  # at most a row for each example
    )
    return NeighbourIndex(terms, idf, [(tuple(zip(v[::2], v[1::2])), n, y, i) for v, n, y, i in alike])


def toxicity(text: Column, index) -> Column:
    """``score`` and ``evidence`` of each text by an index that ``share`` gave to the workers; null counts as an empty text."""

    @F.pandas_udf("score double, evidence string")
    def scored(texts: pd.Series) -> pd.DataFrame:
        tool = shared(index)
        return pd.DataFrame([tool.score(text) for text in texts], columns=["score", "evidence"])

    return scored(text)
