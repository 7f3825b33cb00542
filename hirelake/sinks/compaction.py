"""Few large files in place of the many small ones that a stream appends to a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.sinks.snapshots import Folder, Snapshots, Version, fingerprint


class CompactedFolder:
    """The Parquet rows of a folder that a stream writes to, read through compacted files.

    The stream's own files and its log stay as they are, so it goes on from its
    checkpoint.  Beside the folder, ``<folder>_compacted`` holds large files
    with the rows of the files folded so far, and a list of those.  Readers
    take the large files and whatever the stream has added since.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.snapshots = Snapshots(spark, f"{self.folder}_compacted")
        self._lists = Folder(spark, f"{self.folder}_compacted/folded")

    def _parquet(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths)

    def waiting_files(self, version: Version | None) -> list[str]:
        """Files of the stream's finished batches that the compacted files do not hold."""
        folded = set(self._lists.read_text(version.notes["files"]).splitlines()) if version else set()
        return sorted(set(self._parquet(self.folder).inputFiles()) - folded)

    def _rows(self, version: Version | None, waiting: list[str]) -> DataFrame:
        added = self._parquet(*waiting) if waiting else self.spark.createDataFrame([], self.schema)
        if version is None:
            return added
        large = self.spark.read.schema(self.schema).parquet(version.path)
        return large.unionByName(added) if waiting else large

    def read(self) -> DataFrame:
        """All rows; a compaction that runs meanwhile does not change what this returns."""
        version = self.snapshots.current()
        return self._rows(version, self.waiting_files(version))

    def compact(self) -> Version | None:
        """Write all rows into files of the size that adaptive execution aims at, and switch to them.

        The rows are compared before and after; if they differ, the old files
        stay in use and an error is raised.  Without new files nothing happens.
        """
        version = self.snapshots.current()
        waiting = self.waiting_files(version)
        if not waiting:
            return version
        rows = self._rows(version, waiting)
        name = self.snapshots.write(rows.hint("rebalance"))
        written = self.spark.read.schema(self.schema).parquet(f"{self.snapshots.path}/snapshots/{name}")
        if fingerprint(written) != fingerprint(rows):
            raise RuntimeError(f"the compacted rows {name} differ from those of {self.folder}")
        folded = self._lists.read_text(version.notes["files"]).splitlines() if version else []
        files = f"{uuid.uuid4().hex}.txt"
        self._lists.create_text(files, "\n".join([*folded, *waiting]))
        return self.snapshots.use(name, files=files)
