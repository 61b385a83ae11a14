"""Exactly-once sinks and the readers of their current state.

* ``append_to_table`` -- Spark's file sink: each micro-batch's files are
  committed in the sink's metadata log, so a restarted batch never leaves
  duplicates behind.
* ``ChangelogWriter`` -- for update-mode aggregates: each micro-batch's updated
  rows are appended under their own ``batch_id=N`` folder, tagged with a
  fresh attempt id. A batch re-run after a failure appends an identical second
  attempt; readers keep one attempt per batch (``read_changelog``), so nothing
  is ever deleted and nothing is counted twice. The current table is the
  latest row per key (``latest_by_key``).
* ``publish`` -- for tables that other streams read: a micro-batch's rows appear
  as one whole folder, and a batch that is run again leaves it as it is.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplication keeps every record it has seen (late ones are never
    dropped), so state grows with the distinct records; the
    RocksDB provider holds it on local disk instead of the executor heap. The
    provider is recorded in each query's checkpoint, so restarts keep it.
    """
    if spark.conf.get(STATE_STORE_CONF, None) in (None, "", DEFAULT_PROVIDER):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def start_append(df: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table folder.

    With ``available_now`` the query processes what has arrived and stops
    (an incremental batch run); otherwise it keeps running on new files.
    """
    prefer_disk_state(df.sparkSession)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_dir)


def batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def append_attempt(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one attempt of a batch's rows under ``root/batch_id=N``."""
    df.withColumn("attempt", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(batch_folder(root, batch_id))


def publish(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write ``df`` as the new Parquet folder ``folder``, which appears whole or not at all.

    Nothing is done if an earlier attempt has published the folder.
    """
    spark, path = df.sparkSession, df.sparkSession._jvm.org.apache.hadoop.fs.Path
    target = path(folder)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    table = posixpath.dirname(folder)
    staged = posixpath.join(posixpath.dirname(table), "staged", uuid.uuid4().hex)
    # These tables keep whole records for good, and Zstandard takes less disk than the usual codec.
    df.write.partitionBy(*partition_by).parquet(staged, compression="zstd")
    files.mkdirs(path(table))
    if not files.rename(path(staged), target):
        raise OSError(f"could not move {staged} to {folder}")


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a changelog, one attempt per batch (attempts of a batch are identical)."""
    log = spark.read.parquet(root)
    chosen = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


class ChangelogWriter:
    """``foreachBatch`` function appending each batch's rows to ``root/batch_id=N``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        append_attempt(batch, self.root, batch_id)


def start_changelog(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``fn`` on every micro-batch of ``df`` (update mode by default).

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new input.
    """
    prefer_disk_state(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_by_key(spark: SparkSession, root: str, keys: Sequence[str], schema_df: DataFrame | None = None) -> DataFrame:
    """The newest row of every key across the batch folders of a changelog.

    A grouped ``max_by`` over the batch id -- one shuffle by key, no window.
    """
    log = read_changelog(spark, root)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
