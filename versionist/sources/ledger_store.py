"""Tables updated by writing complete new versions, and per-batch output folders.

Plain Parquet folders cannot be updated in place, and Spark refuses to overwrite a path
that the same plan reads. A :class:`VersionedTable` therefore keeps each complete state
in its own folder, ``<root>/version=<n>/attempt=<id>``, and readers take the highest
version that has a complete attempt (one with a ``_SUCCESS`` marker). Every write goes
to a new attempt folder, so nothing is ever deleted or overwritten: a failed or
interrupted write leaves an incomplete attempt that is never read, and a retried write
simply adds another attempt. This convention assumes one writer per version;
concurrent writers need a table format with a transaction log.

:class:`BatchFolders` applies the same rule to streaming output: each micro-batch is
written to ``<root>/batch_id=<n>/attempt=<id>``, and readers take one complete attempt
per batch, so a batch that is replayed after a failure is counted once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ATTEMPT = re.compile(r"^attempt=([0-9a-f]+)$")


def _new_attempt(folder: str) -> str:
    return f"{folder}/attempt={uuid.uuid4().hex}"


class _Folders:
    """Listing of ``<root>/<name>=<n>/attempt=<id>`` folders through the Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pattern = re.compile(rf"^{name}=(\d+)$")
        self.name = name

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def complete(self, after: int | None = None, upto: int | None = None) -> dict[int, str]:
        """Number -> path of its first complete attempt (by attempt id), for numbers in
        ``(after, upto]`` if given; other folders are not looked into."""
        fs, root = self._fs(self.root)
        if not fs.exists(root):
            return {}
        jvm = self.spark.sparkContext._jvm
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            match = self.pattern.match(status.getPath().getName())
            if not match or not status.isDirectory():
                continue
            number = int(match.group(1))
            if (after is not None and number <= after) or (upto is not None and number > upto):
                continue
            attempts = sorted(
                a.getPath().getName() for a in fs.listStatus(status.getPath()) if _ATTEMPT.match(a.getPath().getName())
            )
            for attempt in attempts:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{attempt}/_SUCCESS")):
                    found[int(match.group(1))] = f"{self.root}/{self.name}={match.group(1)}/{attempt}"
                    break
        return found

    def folder(self, number: int) -> str:
        return f"{self.root}/{self.name}={number}"


class VersionedTable:
    """Complete versions of one table under ``root``.

    ``base`` optionally names an existing table that serves as the state before the
    first version is written (for example a ledger left by an earlier system).
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self._folders = _Folders(spark, self.root, "version")

    def versions(self) -> list[int]:
        """Versions with a complete attempt, oldest first."""
        return sorted(self._folders.complete())

    def path_of(self, version: int) -> str:
        """The folder holding the complete data of ``version``."""
        return self._folders.complete()[version]

    def current(self, before: int | None = None) -> DataFrame:
        """The latest complete version (below ``before`` if given), else the base table.

        Without versions or a base, asking for the state ``before`` a version gives an
        empty table, and asking for the current state is an error.
        """
        complete = self._folders.complete()
        versions = sorted(v for v in complete if before is None or v < before)
        if versions:
            path = complete[versions[-1]]
        elif self.base is not None:
            path = self.base
        elif before is not None:
            return self.spark.createDataFrame([], self.schema)
        else:
            raise FileNotFoundError(f"no complete version under {self.root} and no base table")
        return self.spark.read.schema(self.schema).parquet(path)

    def write_version(self, df: DataFrame, version: int) -> str:
        """Writes ``df`` as a new attempt at version ``version`` (used where versions follow
        an external sequence such as streaming batch ids) and returns its folder."""
        path = _new_attempt(self._folders.folder(version))
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        return path

    def commit(self, df: DataFrame) -> int:
        """Writes ``df`` as the next complete version and returns its number."""
        versions = self.versions()
        version = versions[-1] + 1 if versions else 1
        self.write_version(df, version)
        return version


class BucketedTable(VersionedTable):
    """Complete versions of a table, each kept in hash buckets of ``key``.

    A join or aggregation on the key reads the buckets as they lie, so only the other side is
    shuffled, and what comes out is written back to its own buckets. That takes at least as many
    buckets as the session has shuffle partitions; with fewer, Spark shuffles both sides. The
    versions lie in a folder named for key and number of buckets, so that they are never read as if
    they had another number. Spark knows buckets through its catalog only: a table is registered for
    the moment of a write or read, under a name of its own, and taken off again, which leaves its
    files where they are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int):
        super().__init__(spark, f"{root.rstrip('/')}/{key}-{buckets}", schema)
        self.key = key
        self.buckets = buckets

    def current(self, before: int | None = None) -> DataFrame:
        complete = {v: path for v, path in self._folders.complete().items() if before is None or v < before}
        if not complete:
            return super().current(before)
        name = f"versionist_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        location = complete[max(complete)].replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def write_version(self, df: DataFrame, version: int) -> str:
        path, name = _new_attempt(self._folders.folder(version)), f"versionist_{uuid.uuid4().hex}"
        # Rows that come from the buckets are in place already; Spark then leaves this shuffle out.
        placed = df.select(*self.schema.fieldNames()).repartition(self.buckets, self.key)
        placed.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        return path


class BatchFolders:
    """Output of work done step by step, such as a streaming query's: one folder per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders = _Folders(spark, self.root, "batch_id")

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Writes a new attempt at ``batch_id``; a replayed batch adds an attempt."""
        path = _new_attempt(self._folders.folder(batch_id))
        df.write.mode("errorifexists").parquet(path)
        return path

    def path_of(self, batch_id: int) -> str | None:
        """The folder of a complete attempt at ``batch_id``, if there is one."""
        return self._folders.complete(batch_id - 1, batch_id).get(batch_id)

    def read(self, schema: StructType, after: int | None = None, upto: int | None = None) -> DataFrame:
        """The batches written so far (with ids in ``(after, upto]`` if given), one
        complete attempt each."""
        paths = [path for _, path in sorted(self._folders.complete(after, upto).items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def read_current(spark: SparkSession, root: str, schema: StructType, base: str | None = None) -> DataFrame:
    """The current rows of a table kept as complete versions under ``root``."""
    return VersionedTable(spark, root, schema, base).current()
