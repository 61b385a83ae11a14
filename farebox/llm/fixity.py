"""Finding damaged records in replicas of web archives.

The records of each archive file are hashed, and the hashes are hashed in turn,
level by level, up to one root for each file. A record's id alone decides which
nodes cover it, and offsets are not hashed, so a record that is lost or has
another length changes no node but its own. Replicas with equal roots are equal.
Where roots differ, only the children of nodes that differ are compared, down to
single records, so two sites exchange a few hashes for each damaged record
instead of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize

#: Children of a node, levels below the root, and records in an archive file: about one for each of the lowest nodes.
FANOUT = 16
DEPTH = 3
FILE_RECORDS = FANOUT**DEPTH


def warc_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", files: int = 1
) -> DataFrame:
    """Pages as WARC 1.1 resource records in ``files`` archive files: ``file, id, record``.

    Null addresses and bodies count as empty.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit(""))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    record = F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    file = F.pmod(F.xxhash64(id_col), F.lit(files)).cast("int")
    return pages.select(file.alias("file"), F.col(id_col).alias("id"), record.alias("record"))


def leaves(records: DataFrame) -> DataFrame:
    """Each record's lowest node, its range of offsets with the file in the order of ids, and its hash."""
    hashed = records.select("file", "id", F.octet_length("record").cast("long").alias("size"), F.sha2("record", 256).alias("hash"))
    order = Window.partitionBy("file").orderBy("id", "hash")  # a file has about FILE_RECORDS rows
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    node = F.pmod(F.hash("id"), F.lit(FANOUT**DEPTH))
    return hashed.select("file", node.alias("node"), (end - F.col("size")).alias("start"), end.alias("end"), "size", "hash", "id")


def _hashed(parts: DataFrame, *names: str) -> DataFrame:
    """One hash for the parts of each node, whatever their order."""
    part = F.concat_ws(":", *(F.col(name).cast("string") for name in names))
    return parts.groupBy("file", "node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list(part)), "\n"), 256).alias("hash"))


def parents(level: DataFrame) -> DataFrame:
    """The next level: a node for each ``FANOUT`` neighbours, with the hash of their numbers and hashes."""
    return _hashed(level.select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("child"), "hash"), "child", "hash")


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as ``file, id, record``.

    Returns ``file, start, end`` (the range of the record in the first replica,
    or in the second where the first has none), ``id`` and ``damage``: ``changed``,
    ``missing`` or ``added`` in the second replica. Of several records with one
    id, equal ones are matched first.
    """
    ours, theirs = materialize(leaves(first)), materialize(leaves(second))
    levels = [[_hashed(side, "id", "size", "hash") for side in (ours, theirs)]]
    for _ in range(DEPTH):
        levels.append([parents(side) for side in levels[-1]])
    differing = None
    for sides in reversed(levels):
        if differing is not None:
            above = differing.withColumnRenamed("node", "parent")
            sides = [
                side.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(above, ["file", "parent"], "left_semi") for side in sides
            ]
        a, b = (side.select("file", "node", F.col("hash").alias(name)) for side, name in zip(sides, ("ours", "theirs")))
        differing = a.join(b, ["file", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("file", "node")

    both = ours.withColumn("replica", F.lit(1)).unionByName(theirs.withColumn("replica", F.lit(2)))
    copies = Window.partitionBy("file", "id", "hash", "replica").orderBy("start")
    unequal = (
        both.join(differing, ["file", "node"], "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .groupBy("file", "id", "hash", "copy")
        .agg(F.count(F.lit(1)).alias("n"), F.first("replica").alias("replica"), F.first(F.struct("start", "end")).alias("place"))
        .where("n = 1")
    )
    nth = F.row_number().over(Window.partitionBy("file", "id", "replica").orderBy("place"))
    place = lambda replica: F.max(F.when(F.col("replica") == replica, F.col("place")))
    pairs = unequal.withColumn("nth", nth).groupBy("file", "id", "nth").agg(place(1).alias("ours"), place(2).alias("theirs"))
    found = F.coalesce("ours", "theirs")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return pairs.select("file", found["start"].alias("start"), found["end"].alias("end"), "id", damage.alias("damage"))
