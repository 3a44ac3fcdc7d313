"""Parquet tables with atomic replace and append.

A table is a folder of *segments*.  Every write goes to a new segment folder,
``base-<sequence>-<token>`` for a replace and ``more-<sequence>-<token>`` for an
append; Spark's file commit protocol writes ``_SUCCESS`` into it only after every
task's files are in place, and a segment without ``_SUCCESS`` is never read.
Readers take the newest base segment and the appends after it, so that one file
commits a write as what it is: a reader never sees a half-written table or a
replacement beside what it replaces, a failed or killed write leaves the table as
it was, and rerunning a write is safe.

Tables that belong together are written by one run (:meth:`TableStore.for_run`).  Its segments carry the run's name and
stay invisible until one marker file releases them all at once, so readers see either the earlier set of tables or the
new one, wherever a run stops.

Superseded segments are left in place (nothing here deletes data it did not
create in the same call); removing them is a retention decision for the
operator, like vacuuming a table format.

File-system access goes through Hadoop's ``FileSystem`` API, so the same code
works on a local disk, HDFS or an object store mounted as a Hadoop file system.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SEGMENT = re.compile(r"^(base|more)-(\d{9})-[0-9a-f]+(?:-run-(\w+))?$")


@dataclass(frozen=True)
class Segment:
    sequence: int
    path: str
    base: bool
    run: str | None = None


class OvertakenRun(RuntimeError):
    """Another load has replaced a table since the run wrote it, so releasing the run would mix the two."""


class TableStore:
    """Named Parquet tables below ``root``; with ``run``, as that run writes and sees them."""

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.run = run
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def for_run(self, run_id: str) -> TableStore:
        """The same tables as seen by one run, whose writes others see after :meth:`release`."""
        return TableStore(self.spark, self.root, hashlib.sha256(run_id.encode()).hexdigest()[:16])

    def wrote(self, name: str) -> bool:
        """Whether this run has committed the table."""
        return any(s.run == self.run for s in self.segments(name))

    def release(self, names: list[str]) -> None:
        """Show all that this run wrote to every reader, by creating one file; ``names`` are the tables it wrote."""
        if self._released(self.run):
            return
        for name in names:
            last = self.segments(name)[-1]
            if last.run != self.run:
                raise OvertakenRun(f"table {name!r} was replaced after the run wrote it; start a new run")
        self.mark(f"_released/{self.run}")

    def _released(self, run: str) -> bool:
        return self._exists(f"{self.root}/_released/{run}")

    def segments(self, name: str) -> list[Segment]:
        """Committed and visible segments of a table, oldest first."""
        folder = self._Path(self.table_dir(name))
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            if not status.isDirectory():
                continue
            m = _SEGMENT.match(status.getPath().getName())
            if not m:
                continue
            path = status.getPath().toString()
            if not self._exists(f"{path}/_SUCCESS"):
                continue
            run = m.group(3)
            if run is None or run == self.run or self._released(run):
                out.append(Segment(int(m.group(2)), path, m.group(1) == "base", run))
        return sorted(out, key=lambda s: (s.sequence, s.path))

    def live_segments(self, name: str) -> list[Segment]:
        segs = self.segments(name)
        bases = [i for i, s in enumerate(segs) if s.base]
        return segs[bases[-1]:] if bases else []

    def exists(self, name: str) -> bool:
        return bool(self.live_segments(name))

    # -- reads --------------------------------------------------------------------------
    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's current rows; fails when the table does not exist."""
        segs = self.live_segments(name)
        if not segs:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[s.path for s in segs])

    def tables_under(self, prefix: str) -> list[str]:
        """Names of the existing tables directly below ``prefix`` (for example one table per batch)."""
        folder = self._Path(self.table_dir(prefix))
        if not self._fs.exists(folder):
            return []
        names = [f"{prefix}/{s.getPath().getName()}" for s in self._fs.listStatus(folder) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    def read_all(self, prefix: str, schema: StructType | str) -> DataFrame:
        """The rows of every table below ``prefix`` together (empty with ``schema`` when there is none)."""
        paths = [s.path for n in self.tables_under(prefix) for s in self.live_segments(n)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writes -------------------------------------------------------------------------
    def _next_segment(self, name: str, kind: str) -> str:
        all_segs = []
        folder = self._Path(self.table_dir(name))
        if self._fs.exists(folder):
            for status in self._fs.listStatus(folder):
                m = _SEGMENT.match(status.getPath().getName())
                if m:
                    all_segs.append(int(m.group(2)))
        seq = max(all_segs, default=0) + 1
        owner = f"-run-{self.run}" if self.run else ""
        return f"{self.table_dir(name)}/{kind}-{seq:09d}-{uuid.uuid4().hex[:12]}{owner}"

    def _write(self, name: str, df: DataFrame, base: bool, partition_by: tuple[str, ...] = ()) -> str:
        path = self._next_segment(name, "base" if base else "more")
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Make ``df`` the whole content of the table, atomically for readers; ``partition_by`` gives its values own folders."""
        return self._write(name, df, True, partition_by)

    def append(self, name: str, df: DataFrame) -> str:
        """Add ``df``'s rows to the table (creating it when absent), with no duplicate check."""
        return self._write(name, df, base=not self.exists(name))

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Create the table from ``df`` unless it exists; True when it was created."""
        if self.exists(name):
            return False
        self.replace(name, df)
        return True

    def create_empty(self, name: str, schema: StructType | str) -> bool:
        """Create an empty table with a declared schema unless it exists."""
        return self.create_if_absent(name, self.spark.createDataFrame([], schema))

    # -- markers ------------------------------------------------------------------------
    def mark(self, relative: str, text: str = "") -> None:
        """Write a small marker file (progress records) below the root, replacing an older one."""
        out = self._fs.create(self._Path(f"{self.root}/{relative}"), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_mark(self, relative: str) -> str | None:
        path = self._Path(f"{self.root}/{relative}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
