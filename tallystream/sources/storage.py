"""File-backed tables with atomic replacement and replay-safe appends.

Two layouts, both plain Parquet on any Hadoop-compatible file system. Writes
never delete or overwrite anything: every write goes to a new attempt folder,
and an attempt counts only once Spark's job commit has written its
``_SUCCESS`` marker. An attempt that failed half-way is simply never read.

``SnapshotTable``
    Numbered snapshots, ``v000001-<attempt>/``, ``v000002-<attempt>/``, ...
    Each write produces a complete new snapshot. Readers read the newest
    complete one, so they see either the old table or the new one, never a
    mix, and a job never overwrites the data it reads. With an explicit
    number (one per micro-batch) a number that is already complete is not
    written again, which makes replays harmless.

``BatchLog``
    An append-only table with one folder per micro-batch and the query that
    wrote it, ``batch_id=<n>-<query>/attempt=<attempt>/``. Replaying a batch
    after a restart adds nothing; readers read one complete attempt per batch.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_dir

_SUCCESS = "_SUCCESS"
_VERSION_DIR = re.compile(r"^v(\d{6,})-([0-9a-f]+)$")
_BATCH_DIR = re.compile(r"^batch_id=(\d+)(-[0-9a-f-]+)?$")
_ATTEMPT_DIR = re.compile(r"^attempt=([0-9a-f]+)$")


def query_id(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch is being processed, which
    its checkpoint keeps over restarts; empty outside of a query."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def _attempt() -> str:
    return uuid.uuid4().hex[:12]


class TableFormatError(RuntimeError):
    """The location exists but does not hold a table of the expected layout."""


class _Fs:
    """Thin access to the Hadoop file system of a path (classic sessions)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm
        self.root = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def is_dir(self, *parts: str) -> bool:
        return bool(self.fs.getFileStatus(self.path(*parts)).isDirectory())

    def children(self, *parts: str) -> list[str]:
        folder = self.path(*parts)
        if not self.fs.exists(folder):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(folder)]

    def qualified(self, *parts: str) -> str:
        return str(self.fs.makeQualified(self.path(*parts)).toString())


class SnapshotTable:
    """A table replaced atomically by writing numbered snapshots.

    Meant for one writer at a time (a job and its restarts).
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []
        self._fs = _Fs(spark, self.path)

    def _complete(self) -> dict[int, str]:
        """Snapshot number -> folder of its first complete attempt.

        Raises :class:`TableFormatError` when the location holds something
        that is not a snapshot table.
        """
        if not self._fs.exists():
            return {}
        if not self._fs.is_dir():
            raise TableFormatError(f"{self.path} exists and is not a table folder")
        found: dict[int, str] = {}
        for name in sorted(self._fs.children()):
            m = _VERSION_DIR.match(name)
            if m:
                if self._fs.exists(name, _SUCCESS):
                    found.setdefault(int(m.group(1)), name)
            elif not name.startswith((".", "_")):
                raise TableFormatError(f"{self.path} holds {name!r}, which is not a snapshot")
        return found

    def exists(self) -> bool:
        return bool(self._complete())

    def current_version(self) -> int | None:
        versions = self._complete()
        return max(versions) if versions else None

    def has_version(self, version: int) -> bool:
        return version in self._complete()

    def read(self, version: int | None = None) -> DataFrame:
        """The newest complete snapshot, or the given one."""
        found = self._complete()
        if version is None:
            version = max(found) if found else None
        if version is None or version not in found:
            raise FileNotFoundError(f"no table at {self.path}" + ("" if version is None else f" v{version}"))
        return self.spark.read.parquet(self._fs.qualified(found[version]))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a snapshot and return its number.

        Without ``version`` the next number is taken. With an explicit
        ``version`` (for example one per micro-batch) a number that already has
        a complete snapshot is kept as it is, so replaying the write is
        harmless.
        """
        if version is None:
            version = (self.current_version() or 0) + 1
        elif self.has_version(version):
            return version
        writer = df.write.mode("errorifexists").partitionBy(*self.partition_by)
        writer.parquet(self._fs.qualified(f"v{version:06d}-{_attempt()}"))
        return version


class BatchLog:
    """Append-only table of micro-batches; replays are skipped."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []
        self._fs = _Fs(spark, self.path)

    def _committed_attempt(self, batch_folder: str) -> str | None:
        for name in sorted(self._fs.children(batch_folder)):
            if _ATTEMPT_DIR.match(name) and self._fs.exists(batch_folder, name, _SUCCESS):
                return name
        return None

    def _committed(self) -> dict[tuple[int, str], str]:
        found = {}
        for name in self._fs.children():
            m = _BATCH_DIR.match(name)
            if m:
                attempt = self._committed_attempt(name)
                if attempt is not None:
                    found[int(m.group(1)), m.group(2) or ""] = f"{name}/{attempt}"
        return found

    def committed_batches(self) -> list[int]:
        return sorted(batch for batch, _ in self._committed())

    def append(self, df: DataFrame, batch_id: int, writer: str = "") -> bool:
        """Append one batch of a writer (hex digits and dashes); returns False
        when it was already committed. The batch is then computed all the same,
        because a streaming query saves its state while it runs."""
        folder = f"batch_id={batch_id}" + (f"-{writer}" if writer else "")
        if self._committed_attempt(folder) is not None:
            df.write.format("noop").mode("overwrite").save()
            return False
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._fs.qualified(folder, f"attempt={_attempt()}"))
        return True

    def read(self, schema: str | None = None) -> DataFrame:
        """Rows of all committed batches (without the batch number)."""
        committed = self._committed()
        if not committed:
            if schema is None:
                raise FileNotFoundError(f"no committed batch at {self.path}")
            return self.spark.createDataFrame([], schema)
        paths = [self._fs.qualified(committed[b]) for b in sorted(committed)]
        df = self.spark.read.parquet(*paths)
        if schema is not None:
            names = [field.split()[0] for field in schema.split(",")]
            df = df.select(*names)
        return df


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared
    checkpoint folder and read it back.

    For a job that uses one expensive intermediate result in several
    branches: it is computed once instead of once per branch, its lineage is
    cut, and a lost executor re-reads files instead of recomputing it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
