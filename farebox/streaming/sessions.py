"""Driver shifts kept current as rides stream in.

Pickups within one time bucket as wide as the gap always share a shift, and the
summaries of a bucket from any parts of its rides can be merged. So each
micro-batch only adds one summary per driver and bucket of its own rides to a
saved log, without keyed state, and the current shifts are read off the merged
summaries. A late ride can extend a shift or join two. Work per batch depends on
the batch alone, however many rides or cabs a licence has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.fleet import merge_shift_buckets, shift_buckets, shifts_of_buckets
from farebox.streaming.sinks import ChangelogWriter, read_changelog


class ShiftWriter(ChangelogWriter):
    """``foreachBatch`` function adding the shift summaries of a batch of rides to the log in ``root``."""

    def __init__(self, root: str, gap_hours: float = 6):
        super().__init__(root)
        self.gap_hours = gap_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(shift_buckets(batch, self.gap_hours), batch_id)


def current_shifts(spark: SparkSession, root: str, gap_hours: float = 6) -> DataFrame:
    """Each driver's shifts by all batches in the log of ``ShiftWriter(root, gap_hours)``."""
    return shifts_of_buckets(merge_shift_buckets(read_changelog(spark, root)), gap_hours)
