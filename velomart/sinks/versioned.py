"""Tables replaced by writing a new version and committing it in a manifest.

Plain Parquet cannot overwrite a table the same job reads, and a failed
overwrite would leave nothing behind.  Each write therefore goes to a new
folder; only after Spark commits it is a row appended to the manifest, and
readers take the newest version listed there.  One writer at a time is
assumed.

Old versions expire on request.  They are first listed as expired, so nobody
opens them any more, and only then are their files removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from velomart.functions import utc_micros
from velomart.session import settings
from velomart.sinks.stored import read_or_empty, read_table

MANIFEST = StructType([
    StructField("version", LongType(), False),
    StructField("path", StringType(), False),
    StructField("committed_at", TimestampType(), False),
])

EXPIRED = StructType([StructField("version", LongType(), False), StructField("rows", LongType(), False)])


#: How tasks write rows as they read them.  Each open file takes some 10 MB of memory besides its rows, so it counts 16 of the
#: 128 MB that a task reads by default.  A task that still meets more than 8 partitions sorts the rest of its rows.
AS_READ = {"spark.sql.maxConcurrentOutputFileWriters": "8", "spark.sql.files.openCostInBytes": "16m"}


class Version(NamedTuple):
    """One committed version; it is the newest from ``since`` until just before ``until`` (microseconds since the epoch)."""
    number: int
    path: str
    since: int
    until: int | None
    rows: int
    kept: bool


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest"
        self._committed: tuple[int, str] | None = None
        self._made: dict[int, str] = {}

    def _manifest(self) -> DataFrame | None:
        return read_table(self.spark, self.manifest_path, MANIFEST)

    def latest(self) -> tuple[int, str] | None:
        """The newest committed (version, path); this object's own last commit is remembered."""
        if self._committed is not None:
            return self._committed
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("version").desc()).select("version", "path").first()
        return None if row is None else (int(row["version"]), row["path"])

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        current = self.latest()
        if current is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(current[1])

    def write(self, df: DataFrame, partition_col: str | None = None, grouped: bool = False) -> int:
        """Write ``df`` as the next version and commit it; return the version number.

        ``grouped`` says that ``df`` is read from files that each hold one value of ``partition_col``.  Its rows are then
        neither shuffled nor sorted, and a partition gets no more files than it is read from in pieces.

        The data goes to a folder no earlier attempt can have used, so a
        retry after a crash between the data write and the commit just writes
        again; the orphaned folder is never read.
        """
        current = self.latest()
        version = 1 if current is None else current[0] + 1
        path = f"{self.root}/versions/v{version:08d}-{uuid.uuid4().hex[:12]}"
        if partition_col and grouped:
            with settings(self.spark, AS_READ):
                df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        elif partition_col:
            df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        self._commit([(version, path, _dt.datetime.now(_dt.timezone.utc))])
        return version

    def write_history(self, df: DataFrame, moments: Sequence[_dt.datetime]) -> None:
        """Write several versions in one job and commit them together, each with the time from which it was the newest.

        ``df`` has a column ``turn``, the position in ``moments`` of the version that a row belongs to.
        """
        current = self.latest()
        first = 1 if current is None else current[0] + 1
        folder = f"{self.root}/versions/history-{uuid.uuid4().hex}"
        df.hint("rebalance", "turn").write.partitionBy("turn").parquet(folder)
        for turn in range(len(moments)):  # a version without rows needs a folder, too
            path, files = self._hadoop(f"{folder}/turn={turn}")
            files.mkdirs(path)
        self._commit([(first + turn, f"{folder}/turn={turn}", moment) for turn, moment in enumerate(moments)])

    def _commit(self, entries: Sequence[tuple[int, str, _dt.datetime]]) -> None:
        """List written versions in the manifest, all at once."""
        if entries:
            self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest_path)
            self._committed = entries[-1][:2]
            self._made |= {version: path for version, path, _ in entries}

    def _hadoop(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """Every version ever committed, oldest first, with its number of rows."""
        manifest = self._manifest()
        if manifest is None:
            return []
        listed = manifest.orderBy("version").select("version", "path", F.unix_micros("committed_at")).collect()
        expired = dict(read_or_empty(self.spark, f"{self.root}/expired", EXPIRED).collect())
        counts = expired | self._row_counts([(number, path) for number, path, _ in listed if number not in expired])
        ends = [since for _, _, since in listed[1:]] + [None]
        return [Version(number, path, since, until, counts[number], number not in expired)
                for (number, path, since), until in zip(listed, ends)]

    def _row_counts(self, versions: Sequence[tuple[int, str]]) -> dict[int, int]:
        """Rows of each of the (number, path) versions, counted in one job."""
        files = self.spark.read.schema("__none int").option("recursiveFileLookup", True).parquet(
            *[path for _, path in versions])
        folder = F.regexp_extract("_metadata.file_path", "/versions/([^/]+(/turn=[0-9]+)?)/", 1)
        counts = dict(files.groupBy(folder).count().collect())
        return {number: counts.get(path.removeprefix(f"{self.root}/versions/"), 0) for number, path in versions}

    def read_version(self, version: Version, schema: StructType) -> DataFrame:
        """The rows of one kept version."""
        if not version.kept:
            raise ValueError(f"version {version.number} has expired")
        return self.spark.read.schema(schema).parquet(version.path)

    def expire(self, moment: _dt.datetime) -> list[Version]:
        """Let the versions expire that a newer one had replaced by ``moment``; returns all versions.

        Files are removed only if this object has written them.  Those of earlier runs stay where they are, listed as
        expired, for whoever owns the storage.  A run that ends early leaves every kept version whole.
        """
        found = self.versions()
        old = [v for v in found if v.kept and v.until is not None and v.until <= utc_micros(moment)]
        if old:
            entries = self.spark.createDataFrame([(v.number, v.rows) for v in old], EXPIRED)
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/expired")
        found = [v._replace(kept=v.kept and v not in old) for v in found]
        for version in found:
            if not version.kept and version.number in self._made:
                path, files = self._hadoop(self._made.pop(version.number))
                files.delete(path, True)
        return found
