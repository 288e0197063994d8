"""Tables that a stream changes batch by batch, without rewriting what stays the same.

Each batch adds a folder of changed rows. Reading merges them into the last
whole table; once ``COMPACT_AFTER`` batches have gathered, the next batch first
writes a new whole table. A batch only ever sees what the batches before it
wrote, and its folder is versioned. So a batch that is repeated after a failure
starts from the same rows as the first time, and its new changes take the
place of the old ones. Nothing is deleted.

A log belongs to one stream and its checkpoint: batch numbers order the changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.sources import versioned

#: Batches of changes that readers merge at most, before they are made one table.
COMPACT_AFTER = 16

#: Column with the number of the batch that wrote a change.
BATCH = "changed_in"


class ChangeLog:
    """``merge(whole, changes)`` gives the table; each of the two may hold no rows."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _parts(self, before: int | None) -> tuple[list[str], list[str], int]:
        """Paths of the last whole table and of the changes since, and the last batch in them."""
        ended = lambda kind: {n: versioned.version_path(folder, done[-1])
                              for n, folder in versioned.numbered(self.spark, self.root, kind).items()
                              if (before is None or n < before)
                              and (done := versioned.complete_versions(self.spark, folder))}
        whole, changes = ended("whole"), ended("batch")
        base = max(whole, default=-1)
        since = sorted(n for n in changes if n > base)
        return [whole[base]] if whole else [], [changes[n] for n in since], max([base, *since])

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those numbered below ``before``."""
        whole, changes, _ = self._parts(before)
        return self.merge(self._read(whole, self.schema), self._read(changes, f"{self.schema}, {BATCH} long"))

    def compact(self, before: int) -> None:
        """Make one table of what the batches below ``before`` wrote, if many have gathered."""
        _, changes, last = self._parts(before)
        if len(changes) >= COMPACT_AFTER:
            versioned.publish(self.read(before), f"{self.root}/whole={last}")

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Store one batch's changes; returns them as they were written."""
        path = versioned.publish(changes.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{self.root}/batch={batch_id}")
        return self.spark.read.schema(changes.schema).parquet(path)


def newest_by(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge in which a key's newest change replaces its row."""
    def merge(whole: DataFrame, changes: DataFrame) -> DataFrame:
        row = F.struct(*whole.columns)
        newest = changes.groupBy(key).agg(F.max_by(row, BATCH).alias("row")).select("row.*")
        return whole.join(newest, key, "left_anti").select(*newest.columns).union(newest)
    return merge


def summed_by(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge in which changes are differences, added up per key."""
    def merge(whole: DataFrame, changes: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in whole.columns if c != key]
        return whole.union(changes.select(*whole.columns)).groupBy(key).agg(*sums)
    return merge
