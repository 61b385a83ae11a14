"""Documents linked by the Jaccard similarity of their word n-grams, found exactly and without comparing all pairs.

Two similar sets share an n-gram among the rarest of each. Sets are therefore
put in one order, rare n-grams first, and joined on a short prefix. How often an
n-gram occurs is counted over the whole corpus: tasks send the hashes of their
n-grams to the part of the corpus-wide table that counts them, and only n-grams
found in several documents come back. N-grams of one document alone can be in no
intersection, so documents with too many of them are settled there and then, and
the others go on with a smaller set.

Pairs are dropped where the lengths, the places of the shared n-gram, or the
number of n-grams in each range of hashes rule out the similarity. What is left
is verified, once for each pair. In a group of near copies nearly all pairs are
links, so members are first compared with a few others each; only pairs between
classes that this has not joined are still compared after that. Equal sets take
part once.

N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import SLICE_CHARS
from farebox.operators.components import connected_components
from farebox.operators.materialize import materialize

#: N-grams that one part of the corpus-wide count holds, about.
PART_NGRAMS = 1_000_000
#: Ranges of hashes whose n-grams are counted for each set.
RANGES = 32
#: Rounds in which each set is compared with a few others, at most, and with how many.
MAX_ROUNDS = 3
MEETINGS = 4

_ODD = 0x9E3779B97F4A7C15


def ngram_hashes(text: str | None, width: int) -> np.ndarray:
    """The set of hashes of a text's n-grams of ``width`` words, sorted.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text
    with fewer words is one n-gram, a text without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(width, len(found))
    mixed = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_ODD) + hashed[i : i + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(_ODD))


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with the values up to each end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _flat(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def _asked(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """The n-grams of each slice of documents, dealt out to the parts of the count.

    A row has the ``ngrams`` of one ``slice`` for one ``part``, with the place in the
    slice of the document that each is from. A slice's first row lists its documents' ids and sizes.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    shift = np.uint64(64 - max(parts.bit_length() - 1, 1))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def dealt(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
            ngrams = np.concatenate(sets)
            sizes = np.array([len(s) for s in sets])
            doc = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            part = (ngrams >> shift).astype(np.int32)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            if not len(found):
                found, starts = np.zeros(1, dtype=np.int32), np.zeros(1, dtype=int)
            ends, first = np.append(starts[1:], len(ngrams)), np.full(len(found), len(ids))
            columns = [
                pa.array(np.full(len(found), number)),
                pa.array(found),
                _lists(ngrams[order].view(np.int64), ends, pa.int64()),
                _lists(doc[order], ends, pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.append(0, first).astype(np.int32)), ids),
                _lists(sizes, first, pa.int32()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["slice", "part", "ngrams", "doc", "ids", "sizes"])

        for batch in batches:
            start, sets, chars = 0, [], 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                sets.append(ngram_hashes(text, width))
                chars += len(text or "")
                if chars >= 4 * SLICE_CHARS or i == batch.num_rows - 1:
                    yield dealt(batch.column("id").slice(start, len(sets)), sets)
                    number, start, sets, chars = number + 1, i + 1, [], 0

    schema = f"slice long, part int, ngrams array<long>, doc array<int>, ids array<{id_type}>, sizes array<int>"
    return docs.select("id", "text").mapInArrow(asked, schema)


def _shared(asked: DataFrame) -> DataFrame:
    """``asked`` with only those n-grams that several documents have, and how many, as a power of two: ``often``."""

    def counted(part: pa.Table) -> pa.Table:
        ngrams, doc = _flat(part["ngrams"]), _flat(part["doc"])
        _, where, n = np.unique(ngrams, return_inverse=True, return_counts=True)
        n = n[where]
        kept = n > 1
        lengths = part["ngrams"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(kept))[np.cumsum(lengths)]
        columns = [
            part["slice"],
            _lists(ngrams[kept], ends, pa.int64()),
            _lists(doc[kept], ends, pa.int32()),
            _lists(np.frexp(n[kept])[1], ends, pa.int32()),
            part["ids"],
            part["sizes"],
        ]
        return pa.table(columns, names=["slice", "ngrams", "doc", "often", "ids", "sizes"])

    ids = asked.schema["ids"].dataType.simpleString()
    schema = f"slice long, ngrams array<long>, doc array<int>, often array<int>, ids {ids}, sizes array<int>"
    return asked.groupBy("part").applyInArrow(counted, schema)


def _sets(shared: DataFrame, percent: int) -> DataFrame:
    """Each document's ``id``, ``size`` and, if a similar one can exist, its shared ``ngrams``, rarest first, and a ``key``.

    Documents with equal sets have equal keys.
    """
    id_type = shared.schema["ids"].dataType.elementType.simpleString()

    def collected(part: pa.Table) -> pa.Table:
        ngrams, doc, often = _flat(part["ngrams"]), _flat(part["doc"]), _flat(part["often"])
        ids, sizes = part["ids"].combine_chunks().flatten(), _flat(part["sizes"])
        order = np.lexsort([ngrams, often, doc])
        ngrams, found = ngrams[order], np.bincount(doc, minlength=len(sizes))
        possible = (100 * found >= percent * sizes) & (sizes > 0)
        ends = np.cumsum(found)
        number = part["slice"][0].as_py()
        keys = [
            (sha256(ngrams[end - n : end].tobytes()).digest()[:16] if n == size else b"%d %d" % (number, i)) if able else None
            for i, (end, n, size, able) in enumerate(zip(ends.tolist(), found.tolist(), sizes.tolist(), possible.tolist()))
        ]
        kept = np.repeat(possible, found)
        lists = _lists(ngrams[kept], np.cumsum(found * possible), pa.int64())
        at = np.sort(doc) * RANGES + (ngrams.view(np.uint64) % np.uint64(RANGES)).astype(np.int64)
        ranges = _lists(np.bincount(at, minlength=RANGES * len(sizes)), RANGES * np.arange(1, len(sizes) + 1), pa.int32())
        return pa.table([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, ranges], names=["id", "size", "key", "ngrams", "ranges"])

    schema = f"id {id_type}, size long, key binary, ngrams array<long>, ranges array<int>"
    return shared.groupBy("slice").applyInArrow(collected, schema)


def _may_link(percent: int) -> Column:
    """Whether two postings ``x`` and ``y`` of one n-gram can belong to similar sets.

    Sizes may not differ too much. And if this is the first n-gram that both sets
    have, what follows it must be long enough for the overlap that is needed.
    """
    x, y = F.col("x_size"), F.col("y_size")
    after = F.least(x - F.col("x_place"), y - F.col("y_place"))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * after >= percent * (x + y))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of different ``pairs`` of nodes ``a, b`` whose sets are similar.

    N-grams that no other set has, and different counts in a range of hashes,
    show n-grams that only one of the two has. Pairs with too many are dropped
    before their whole sets are read.
    """
    total = F.col("a_size") + F.col("b_size")
    side = lambda name, *columns: sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    known = pairs.join(side("a", "size", "alone", "ranges"), "a").join(side("b", "size", "alone", "ranges"), "b")
    apart = F.aggregate(F.zip_with("a_ranges", "b_ranges", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    possible = known.where((100 + percent) * (F.col("a_alone") + F.col("b_alone") + apart) <= (100 - percent) * total)
    whole = possible.select("a", "b", total.alias("total")).join(side("a", "ngrams"), "a").join(side("b", "ngrams"), "b")
    common = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    return whole.where((100 + percent) * common >= percent * F.col("total")).select("a", "b")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node, class``) after joining those that a link connects."""
    of = lambda name: classes.select(F.col("node").alias(name), F.col("class").alias(f"{name}_class"))
    edges = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_class").alias("src"), F.col("b_class").alias("dst"))
    found = connected_components(edges).withColumnRenamed("node", "class")
    return materialize(classes.join(found, "class", "left").select("node", F.coalesce("component", "class").alias("class")))


def _classes(sets: DataFrame, percent: int) -> DataFrame:
    """``node, class`` for each of ``sets`` (``node, size, alone, ngrams, ranges``), all different."""
    needed = F.ceil(percent * F.col("size") / 100)
    # The prefix has one place more than n-grams may be missing. Those that no other document has are the rarest and come first.
    prefix = F.slice("ngrams", F.lit(1), (F.size("ngrams") - needed + 1).cast("int"))
    postings = materialize(
        sets.select("node", "size", "alone", F.posexplode(prefix).alias("at", "ngram"))
        .select("ngram", "node", "size", (F.col("alone") + F.col("at")).alias("place"))
    )
    named = lambda rows, side, *keys: rows.select("ngram", *keys, *[F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "place", "class")])
    pair = [F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")]
    classes = materialize(sets.select("node", F.col("node").alias("class")))
    for turn in range(MAX_ROUNDS):
        # In each list the members of other classes meet some of the largest class, and each set those that it meets most often.
        members = postings.join(classes.join(classes.groupBy("class").agg(F.count(F.lit(1)).alias("n")), "class"), "node")
        leaders = [
            F.min_by(F.struct("node", "size", "place", "class"), F.struct(-F.col("n"), "class", F.xxhash64("node", F.lit(MEETINGS * turn + i))))
            for i in range(MEETINGS)
        ]
        mixed = (F.min("class") != F.max("class")).alias("mixed")
        lists = members.groupBy("ngram").agg(F.array_distinct(F.array(*leaders)).alias("leaders"), mixed).where("mixed")
        led = named(lists.select("ngram", F.explode("leaders").alias("y")).select("ngram", "y.*"), "y")
        met = named(members, "x").join(led, "ngram").where((F.col("x_class") != F.col("y_class")) & _may_link(percent))
        often = met.groupBy("x_node", "y_node").count().groupBy("x_node")
        best = often.agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "y_node")), asc=False), 1, MEETINGS).alias("y"))
        pairs = best.select("x_node", F.explode("y.y_node").alias("y_node")).select(*pair).distinct()
        links = materialize(_links(pairs, sets, percent))
        if links.isEmpty():
            break
        classes = _merged(classes, links)
    # All pairs of different classes that are left in the lists. Similar sets have sizes of the same or neighbouring levels.
    level = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent)) - 1e-9)
    members = postings.join(classes, "node").withColumn("level", level)
    near = F.explode(F.array(*[F.col("level") + i for i in (-1, 0, 1)])).alias("level")
    x = named(members.select("ngram", near, "node", "size", "place", "class"), "x", "level")
    others = members.select("ngram", "level", F.col("class").alias("y_class")).distinct()
    facing = x.join(others, ["ngram", "level"]).where(F.col("x_class") < F.col("y_class"))
    pairs = facing.join(named(members, "y", "level"), ["ngram", "level", "y_class"]).where(_may_link(percent)).select(*pair).distinct()
    return _merged(classes, materialize(_links(pairs, sets, percent)))


def similar_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's number of different n-grams and the smallest id of its class.

    Two documents are linked if at least ``percent`` of the n-grams that either has
    are in both, and a class is everything reachable over such links. Returns
    ``id_col, n_shingles, component_id``, one row for each input row. Null and
    empty texts have no n-grams and are linked with nothing. A class with null ids
    only has a null ``component_id``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    letters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 << max(1, (letters // (6 * PART_NGRAMS)).bit_length())
    found = materialize(_sets(_shared(_asked(rows, words, parts)), percent))
    able = found.where("key IS NOT NULL")
    alike = able.groupBy("key").agg(F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("size", "ngrams", "ranges")])
    alone = F.col("size") - F.size("ngrams")
    sets = materialize(alike.withColumns({"node": F.monotonically_increasing_id(), "alone": alone}))
    classes = sets.select("key", "node", "first").join(_classes(sets, percent), "node")
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    of_key = classes.join(smallest, "class").select("key", "component_id")
    linked = able.join(of_key, "key").select("id", "size", "component_id")
    others = found.where("key IS NULL").select("id", "size", F.col("id").alias("component_id"))
    return linked.unionByName(others).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")
