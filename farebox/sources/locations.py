"""Where jobs keep state and write results.

Saved intermediates and streaming progress go to the shared folder the session
names in ``spark.checkpoint.dir``. Results go to the folder named in
``spark.farebox.output.dir``, or under the session's warehouse folder. A local
session that names no checkpoint folder gets one under its warehouse folder;
on a cluster that would be a folder only one machine can see, so there the
setting is required.
"""

from __future__ import annotations

import posixpath
import re
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.farebox.output.dir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _on_one_machine(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _on_one_machine(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return posixpath.join(_warehouse(spark), "_farebox_checkpoints")


def new_shared_folder(spark: SparkSession) -> str:
    """A new folder in the checkpoint folder, removed when the session's JVM ends."""
    path = posixpath.join(checkpoint_root(spark), f"saved-{uuid.uuid4().hex}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or posixpath.join(_warehouse(spark), "farebox")).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder name under the output root that no earlier run has used."""
    return posixpath.join(output_root(spark), job, f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")
