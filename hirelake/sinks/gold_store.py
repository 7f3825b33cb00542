"""The serving table (Gold) kept in a lake folder by replay-safe keyed upserts.

Layout under the table's folder:

* ``snapshot/`` - the table as it stood at the start, with the arrival position
  of each row's message, null when unknown;
* ``changes/batch_id=N/`` - what micro-batch ``N`` upserted: the last
  accepted message per id within the batch, stamped with the batch's clock;
* ``compacted/`` - later snapshots (``sinks.snapshots``), each with a record of
  the batches that it holds.

A batch writes only its own folder, and a batch whose folder is complete is
skipped, so a replayed batch changes nothing and the write costs what the
batch costs, not what the table costs.  Reading the table keeps, per id, the
row whose message arrived last (timestamp, partition, offset); snapshot rows
without a known arrival lose to any change.  Because the choice compares
arrival positions, Gold does not depend on how the log was cut into batches
or on the order in which the batches ran.

MERGE is not available on plain Parquet, which is why the table is read as
snapshot + changes.  ``fold_changes`` writes both as a new snapshot, checks that
it reads the same, and switches to it; batches that it holds are never applied
again, and later ones go on top.  With ``fold_at`` a store does so by itself
once that many batches are waiting, so reads do not slow down as batches add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from hirelake.operators import gold as gold_ops
from hirelake.operators.dedup import latest_per_key
from hirelake.operators.parse import parse_postings
from hirelake.schemas import ARRIVAL_ORDER, GOLD_COLUMNS, GOLD_SCHEMA, GOLD_VALUE_COLUMNS
from hirelake.sinks.snapshots import Folder, Snapshots, Version, fingerprint

ARRIVAL_COL = "_arrival"
VALUES_COL = "_values"
BATCH_COL = "batch_id"
ARRIVAL_TYPE = StructType([
    StructField("timestamp", TimestampType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
])
STORED_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField(ARRIVAL_COL, ARRIVAL_TYPE)])
CHANGE_SCHEMA = StructType(STORED_SCHEMA.fields + [StructField(BATCH_COL, LongType())])


def merged_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """[first, last] ranges of whole numbers, sorted, neighbouring ones joined."""
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    return merged


class GoldStore:
    """A Gold table in a folder; ``path`` is any Hadoop URI."""

    def __init__(self, spark: SparkSession, path: str, fold_at: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fold_at = fold_at
        self.snapshot_path = f"{self.path}/snapshot"
        self.changes_path = f"{self.path}/changes"
        self.compacted = Snapshots(spark, f"{self.path}/compacted")

    # -- set-up ---------------------------------------------------------------------

    def initialise(self, start: DataFrame) -> "GoldStore":
        """Write the starting table (e.g. the current serving table) as the snapshot."""
        (start.select(*GOLD_COLUMNS, F.lit(None).cast(ARRIVAL_TYPE).alias(ARRIVAL_COL))
         .write.mode("errorifexists").parquet(self.snapshot_path))
        return self

    def exists(self) -> bool:
        return Folder(self.spark, self.snapshot_path).exists("_SUCCESS")

    # -- writes ---------------------------------------------------------------------

    def batch_done(self, batch_id: int) -> bool:
        """Whether a batch is in the table, as a change folder or within the snapshot."""
        return self._holds(self.version(), batch_id) or Folder(self.spark, self.changes_path).exists(f"{BATCH_COL}={batch_id}/_SUCCESS")

    def upsert_batch(self, messages: DataFrame, batch_id: int, clock: dt.datetime | None = None) -> bool:
        """Upsert one micro-batch of raw messages; returns False when it was skipped.

        Empty batches and batches already written are skipped.  Rows with a
        null title are kept out (they stay in Silver); a batch with no
        accepted row writes an empty change folder.
        """
        return self.upsert_candidates(self.candidates(messages), batch_id, clock)

    @staticmethod
    def candidates(messages: DataFrame) -> DataFrame:
        """One row per message: id, serving values, arrival and whether Gold accepts it.

        This needs no state, so a stream applies it once, in front of its
        batches, instead of building the same long expressions for each.
        """
        # Copies of a message need no search of their own: only the last arrival of an id is kept.
        rows = gold_ops.gold_projection(parse_postings(messages, dedup=False))
        return rows.select("id", F.struct(*GOLD_VALUE_COLUMNS).alias(VALUES_COL), F.struct(*ARRIVAL_ORDER).alias(ARRIVAL_COL),
                           (F.col("id").isNotNull() & gold_ops.accepted_flag()).alias("accepted"))

    def upsert_candidates(self, candidates: DataFrame, batch_id: int, clock: dt.datetime | None = None,
                          one_task: bool = False) -> bool:
        """As ``upsert_batch``, for the ``candidates`` of a micro-batch; with ``one_task`` a small batch is not shuffled."""
        if self.batch_done(batch_id) or candidates.isEmpty():
            return False
        accepted = (candidates.coalesce(1) if one_task else candidates).where("accepted")
        latest = accepted.groupBy("id").agg(F.max_by(VALUES_COL, ARRIVAL_COL).alias(VALUES_COL), F.max(ARRIVAL_COL).alias(ARRIVAL_COL))
        stamp = F.lit(clock or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        (latest.select("id", f"{VALUES_COL}.*", stamp.alias("updated_at"), ARRIVAL_COL)
         .write.mode("overwrite").parquet(f"{self.changes_path}/{BATCH_COL}={batch_id}"))
        if self.fold_at and len(self.waiting_batches()) >= self.fold_at:
            self.fold_changes()
        return True

    def fold_changes(self) -> Version:
        """Fold all complete change folders into a new snapshot and switch to it.

        The new snapshot is compared with the table it replaces, all columns;
        if they differ, the old one stays in use and an error is raised.
        Without waiting changes nothing is written.  Batches may arrive
        meanwhile: what is not in the snapshot's record is applied on top.
        """
        before = self.version()
        waiting = self.waiting_batches(before)
        if not waiting:
            return before
        table = self.read_with_arrival(before, waiting)
        snapshot = self.compacted.write(table)
        written = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.compacted.path}/snapshots/{snapshot}")
        if fingerprint(written) != fingerprint(table):
            raise RuntimeError(f"the compacted table {snapshot} differs from {before.path} and its changes")
        return self.compacted.use(snapshot, batches=merged_ranges(before.notes["batches"] + [[n, n] for n in waiting]))

    # -- reads ----------------------------------------------------------------------

    def version(self) -> Version:
        """The snapshot in use, with the batches that it holds as ranges."""
        return self.compacted.current() or Version(0, self.snapshot_path, {"batches": []})

    @staticmethod
    def _holds(version: Version, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in version.notes["batches"])

    def waiting_batches(self, version: Version | None = None) -> list[int]:
        """Complete batches that the snapshot does not hold."""
        version = version or self.version()
        changes = Folder(self.spark, self.changes_path)
        numbers = (int(name.split("=")[1]) for name in changes.names() if name.startswith(f"{BATCH_COL}="))
        return sorted(n for n in numbers if not self._holds(version, n) and changes.exists(f"{BATCH_COL}={n}/_SUCCESS"))

    def changes(self, batches: list[int] | None = None) -> DataFrame:
        """The change rows of some batches (default: of all that ever ran) with their batch ids."""
        if batches is None:
            batches = self.waiting_batches(Version(0, self.snapshot_path, {"batches": []}))
        if not batches:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return (self.spark.read.schema(CHANGE_SCHEMA).option("basePath", self.changes_path)
                .parquet(*[f"{self.changes_path}/{BATCH_COL}={n}" for n in batches]))

    def read(self, snapshot_only: bool = False) -> DataFrame:
        """The current table: per id, the row whose message arrived last.

        One shuffle on ``id`` with a map-side partial aggregation; ties on the
        arrival (a message written by two batches) keep the earlier batch.
        With ``snapshot_only`` the rows come from the snapshot alone, which
        leaves out what arrived since the last compaction.  What this returns
        does not change when a compaction runs meanwhile.
        """
        if snapshot_only:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.version().path).select(*GOLD_COLUMNS)
        return self.read_with_arrival().select(*GOLD_COLUMNS)

    def compact(self, new_path: str) -> "GoldStore":
        """Write the current table as the snapshot of a new store at ``new_path``."""
        snapshot = self.read_with_arrival()
        snapshot.write.mode("errorifexists").parquet(f"{new_path.rstrip('/')}/snapshot")
        return GoldStore(self.spark, new_path)

    def read_with_arrival(self, version: Version | None = None, waiting: list[int] | None = None) -> DataFrame:
        """The current table with each row's arrival position."""
        version = version or self.version()
        waiting = self.waiting_batches(version) if waiting is None else waiting
        snapshot = self.spark.read.schema(STORED_SCHEMA).parquet(version.path)
        if not waiting:
            return snapshot.select(*GOLD_COLUMNS, ARRIVAL_COL)
        both = snapshot.withColumn(BATCH_COL, F.lit(-1).cast("long")).unionByName(self.changes(waiting))
        order = F.struct(F.col(ARRIVAL_COL).alias("a"), (-F.col(BATCH_COL)).alias("b"))
        return latest_per_key(both.withColumn("_order", order), ["id"], ["_order"],
                              [*GOLD_COLUMNS[1:], ARRIVAL_COL]).select(*GOLD_COLUMNS, ARRIVAL_COL)

    def touched_ids(self) -> DataFrame:
        """Distinct ids any batch inserted or updated."""
        return self.changes().select("id").distinct()
