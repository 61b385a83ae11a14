"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit for each bit position that is set in over
half of the hashes of its word shingles. Documents whose fingerprints differ
in few bits are linked, and a class is everything reachable over such links.

Linked fingerprints are found by a self-join of binary tries. Pairs of trie
nodes are traversed together: each step goes one bit deeper, counts an error
where the two nodes take different branches and drops the pair once it has
more errors than allowed. Fingerprints are cut into one block more than there
are errors, so for any linked pair there is a rotation of the blocks in which
the first has no error, the first two at most one, and so on. One trie per
rotation therefore prunes far earlier than one trie for all errors, and the
first block deals the work out to Spark's tasks.

Copies share a fingerprint and take part once. A task returns links from each
member of a class to one other, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import ranges
from farebox.operators.components import connected_components
from farebox.operators.materialize import materialize

BITS = 64
#: Rows of one first block that are compared in one task; blocks with more are split.
MAX_BLOCK_ROWS = 1_000_000
#: Node pairs, and pairs of members, that are held at once.
_MAX_PAIRS = 1 << 20


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer.

    Letters A-Z are lower-cased, words are split at ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words has the fingerprint zero.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(tokens))
    spans = list(zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist()))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(spans), 1 << 16):
        part = spans[i : i + (1 << 16)]
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; null counts as an empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = [simhash(t, shingle_words) if isinstance(t, str) else 0 for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text)


def _rotated(keys: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``keys`` rotated left by so many bits."""
    by = by.astype(np.uint64)
    return (keys << by) | (keys >> (np.uint64(BITS) - by) % np.uint64(BITS))


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of a[i] and b[i]. ``label`` has the smallest member of each element's class."""
    a, b = label[a], label[b]
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label = up
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label


def trie_classes(group: np.ndarray, keys: np.ndarray, widths: np.ndarray, max_bits: int) -> np.ndarray:
    """Classes of keys linked within ``max_bits`` and within the error budget of a trie.

    ``group`` and ``keys`` are sorted by both; only keys of one group are
    compared. ``widths[i]`` has the block widths of key i, the first of which
    is equal throughout its group. Returns the smallest index of each key's class.
    """
    n = len(keys)
    label = np.arange(n)
    if n < 2:
        return label
    # Neighbours in sorted order are mostly linked inside a class; pairs of nodes that lie in one such run are skipped.
    near = (group[1:] == group[:-1]) & (np.bitwise_count(keys[1:] ^ keys[:-1]) <= max_bits)
    run = np.concatenate([[0], np.cumsum(~near)])
    label = merge(label, np.flatnonzero(near), np.flatnonzero(near) + 1)
    # Errors allowed above each depth, by group: the number of whole blocks begun, less one.
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    edges = np.cumsum(widths[first], axis=1)
    last = np.concatenate([first[1:], [n]])
    depth = int(edges[:, 0].min())
    stack = [(depth, np.stack([first, last, first, last, np.zeros_like(first), np.arange(len(first))]))]
    while stack:
        depth, pairs = stack.pop()
        lo, hi, lo2, hi2, errors, g = pairs
        pairs = pairs[:, run[np.minimum(lo, lo2)] != run[np.maximum(hi, hi2) - 1]]
        if pairs.shape[1] > _MAX_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        lo, hi, lo2, hi2, errors, g = pairs
        small = ((hi - lo) * (hi2 - lo2) <= 64) | (depth == BITS)
        for part in np.array_split(pairs[:, small], max(1, small.sum() * 64 // _MAX_PAIRS), axis=1):
            lo, hi, lo2, hi2, _, _ = part
            wide, size = hi2 - lo2, (hi - lo) * (hi2 - lo2)
            k, step = ranges(size), np.repeat(wide, size)
            a, b = np.repeat(lo, size) + k // np.maximum(step, 1), np.repeat(lo2, size) + k % np.maximum(step, 1)
            linked = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
            label = merge(label, a[linked], b[linked])
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        lo, hi, lo2, hi2, errors, g = pairs
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        apart = lo != lo2
        children = np.concatenate(
            [
                np.stack([lo, mid, lo2, mid2, errors, g]),
                np.stack([mid, hi, mid2, hi2, errors, g]),
                np.stack([lo, mid, mid2, hi2, errors + 1, g]),
                np.stack([mid, hi, lo2, mid2, errors + 1, g])[:, apart],
            ],
            axis=1,
        )
        lo, hi, lo2, hi2, errors, g = children
        allowed = (edges[g] <= depth).sum(axis=1)
        stack.append((depth + 1, children[:, (lo < hi) & (lo2 < hi2) & (errors <= allowed)]))
    return label


def link_fingerprints(fingerprints: DataFrame, max_bits: int, max_block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` differing bits.

    ``fingerprints`` has different values in its only column. Returns ``src, dst``
    with a link from each value to another of its class, from each task that found one.
    """
    (name,) = fingerprints.columns
    blocks = max_bits + 1
    widths = np.array([BITS // blocks + (i < BITS % blocks) for i in range(blocks)])
    offsets = np.concatenate([[0], np.cumsum(widths)])[:-1]
    key = F.col(name)
    turns = [
        F.struct(
            F.lit(i).alias("turn"),
            F.shiftrightunsigned(F.shiftleft(key, int(offsets[i])), BITS - int(widths[i])).alias("block"),
        )
        for i in range(blocks)
    ]
    keyed = fingerprints.select(key.alias("key"), F.explode(F.array(*turns)).alias("t")).select("key", "t.*")
    # At most blocks * 2 ** widths[0] rows, whatever the input.
    crowded = (
        keyed.groupBy("turn", "block")
        .agg(F.ceil(F.count(F.lit(1)) / max_block_rows).cast("int").alias("parts"))
        .where(F.col("parts") > 1)
    )
    # A crowded block is cut into parts, and each pair of parts is compared on its own.
    part = F.pmod(F.xxhash64("key"), "parts").cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(part, j) * F.col("parts") + F.greatest(part, j))
    dealt = (
        keyed.join(F.broadcast(crowded), ["turn", "block"], "left")
        .select("key", "turn", "block", F.explode(F.when(F.col("parts") > 1, pair).otherwise(F.array(F.lit(0)))).alias("pair"))
        .repartition("turn", "block", "pair")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"key": [], "turn": [], "block": [], "pair": []}, dtype=np.int64)])
        turn = rows["turn"].to_numpy(np.int64)
        keys = _rotated(rows["key"].to_numpy(np.int64).view(np.uint64), offsets[turn])
        order = np.lexsort([keys, rows["pair"], rows["block"], turn])
        keys, turn = keys[order], turn[order]
        names = rows[["turn", "block", "pair"]].to_numpy(np.int64)[order]
        group = np.concatenate([[0], np.cumsum((names[1:] != names[:-1]).any(axis=1))]) if len(names) else turn
        label = trie_classes(group, keys, np.stack([np.roll(widths, -i) for i in range(blocks)])[turn], max_bits)
        own = _rotated(keys, (BITS - offsets[turn]) % BITS).view(np.int64)
        member = np.flatnonzero(label != np.arange(len(label)))
        yield pd.DataFrame({"src": own[member], "dst": own[label[member]]})

    return dealt.mapInPandas(linked, "src long, dst long")


def fingerprint_classes(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``node, component`` for every fingerprint that is linked to another; ``component`` names its class."""
    return connected_components(materialize(link_fingerprints(fingerprints, max_bits)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each document's fingerprint and the smallest id of its class.

    Returns ``id_col, fingerprint (long), component_id``, one row per input row.
    Null texts count as empty, and all texts without words are linked, as they
    share the fingerprint zero. A class with null ids only has a null ``component_id``.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    firsts = rows.groupBy("fp").agg(F.min("id").alias("id"))
    classes = fingerprint_classes(firsts.select("fp"), max_bits)
    # A fingerprint without links is a class of its own, with its own smallest id.
    linked = classes.join(firsts, F.col("node") == F.col("fp"))
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    found = linked.join(smallest, "component").select("fp", "component_id")
    own = firsts.join(found, "fp", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(own, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The documents without near-duplicates: of each class the row with the smallest id stays.

    A null id sorts last, and of repeated ids one row stays. Columns are as in ``docs``.
    """
    rows = materialize(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            fingerprint(F.col(text_col), shingle_words).alias("fp"),
        )
    )
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first"))
    classes = fingerprint_classes(firsts.select("fp"), max_bits)
    kept = (
        firsts.join(classes, F.col("fp") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fp").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")
