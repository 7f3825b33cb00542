"""Tables that are replaced as a whole, in one step.

Layout under a table's folder:

* ``snapshots/<name>/`` - one complete state of the table for each replacement;
* ``versions/<N>.json`` - the record that makes a snapshot the current one,
  with whatever notes its writer needs.

The highest readable record counts.  A record is one small file, written after
its snapshot is complete, so readers see the old or the new state and never a
mix, and a run that fails leaves the old one in use.  Older snapshots stay, for
readers that still use them; ``superseded`` lists them for a clean-up.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, the folder that holds it and its writer's notes."""

    number: int
    path: str
    notes: dict = field(default_factory=dict)


class Folder:
    """The few file operations that need the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._utils = spark._jvm.org.apache.commons.io.IOUtils
        self.path = path.rstrip("/")
        self._files = self._path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(f"{self.path}/{name}"))

    def names(self) -> list[str]:
        """Names of what the folder holds; none if it does not exist."""
        if not self._files.exists(self._path(self.path)):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._path(self.path))]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(f"{self.path}/{name}"))
        try:
            return self._utils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file; an existing one is an error."""
        stream = self._files.create(self._path(f"{self.path}/{name}"), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()


class Snapshots:
    """The states of one table in a folder; ``path`` is any Hadoop URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._records = Folder(spark, f"{self.path}/versions")

    def _numbers(self) -> list[int]:
        return sorted(int(name[:-5]) for name in self._records.names() if name.endswith(".json") and name[:-5].isdigit())

    def current(self) -> Version | None:
        """The state in use, or None before the first one."""
        for number in reversed(self._numbers()):
            try:
                record = json.loads(self._records.read_text(f"{number}.json"))
            except ValueError:
                continue  # its writer is not done, or died
            return Version(number, f"{self.path}/snapshots/{record['snapshot']}", record["notes"])
        return None

    def write(self, table: DataFrame) -> str:
        """Write a complete state without using it yet; returns its name."""
        name = uuid.uuid4().hex
        table.write.mode("errorifexists").parquet(f"{self.path}/snapshots/{name}")
        return name

    def use(self, snapshot: str, **notes) -> Version:
        """Make a written state the current one."""
        number = max(self._numbers(), default=0) + 1
        self._records.create_text(f"{number}.json", json.dumps({"snapshot": snapshot, "notes": notes}))
        return Version(number, f"{self.path}/snapshots/{snapshot}", notes)

    def replace(self, table: DataFrame, **notes) -> Version:
        """Write a state and switch to it."""
        return self.use(self.write(table), **notes)

    def read(self, version: Version | None = None) -> DataFrame:
        """The table as it is now, or as it was in a version; later replacements do not change what this returns."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.parquet(version.path)

    def superseded(self) -> list[str]:
        """Folders of states that are no longer current, unfinished ones included."""
        current = self.current()
        found = [f"{self.path}/snapshots/{name}" for name in Folder(self.spark, f"{self.path}/snapshots").names()]
        return sorted(path for path in found if current is None or path != current.path)


def fingerprint(table: DataFrame) -> tuple:
    """Row count and sums of two row hashes: equal for the same rows in any order, repeats included.

    One pass without a shuffle of rows.  Nulls have their own place in the
    hash, so (null, 'a') and ('a', null) differ.
    """
    columns = [F.col(f"`{c}`") for c in table.columns]
    row = lambda seed: F.xxhash64(F.lit(seed), *columns, *(c.isNull() for c in columns)).cast("decimal(38,0)")
    return tuple(table.agg(F.count(F.lit(1)), F.sum(row(1)), F.sum(row(2))).first())
