"""Tables stored by day whose days are swapped in one step.

Each write puts its rows into folders of its own, one for a day.  A listing names the folders that
make up every day now, and a new version of the listing is committed as a whole.  Readers follow
the listing, so they see a day as it was or as it is, never missing or doubled, and the files of
days that a write leaves alone stay as they are.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from velomart.sinks.versioned import VersionedTable

LISTING = StructType([StructField("day", StringType(), False), StructField("folder", StringType(), False)])
#: The name Spark gives the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DayTable:
    """A table with a ``dt`` column, stored by day under ``root``.

    Days are named by their text, ``yyyy-MM-dd``; ``NO_DAY`` holds the rows without one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.listing = VersionedTable(spark, f"{self.root}/listing")
        self._listed: dict[str, list[str]] | None = None
        self._made: set[str] = set()

    def days(self) -> dict[str, list[str]]:
        """The folders that make up each day; this object's own last commit is remembered."""
        if self._listed is not None:
            return dict(self._listed)
        found: dict[str, list[str]] = {}
        listed = self.listing.read(LISTING)
        for day, folder in sorted(listed.collect() if listed is not None else []):
            found.setdefault(day, []).append(folder)
        return found

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """The rows of all days, or of the given ones; only their folders are opened."""
        listed = self.days()
        chosen = listed if days is None else set(days) & listed.keys()
        return self.read_folders(folder for day in sorted(chosen) for folder in listed[day])

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """The rows in some folders of this table."""
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        found = StructType([*self.schema, StructField("part_of", StringType())])
        return self.spark.read.schema(found).option("basePath", f"{self.root}/data").parquet(*paths).select(self.schema.names)

    def stage(self, rows: DataFrame, label: str = "rows") -> dict[str, list[str]]:
        """Write rows without showing them to readers; returns the folder of each day, for ``commit``."""
        name = f"part_of={label}-{uuid.uuid4().hex}"
        rows.write.partitionBy("dt").parquet(f"{self.root}/data/{name}")
        staged = {day: [f"{name}/dt={day}"] for day in self._folders_in(name)}
        self._made.update(folder for folders in staged.values() for folder in folders)
        return staged

    def commit(self, changed: Mapping[str, list[str]]) -> None:
        """Let each of the ``changed`` days consist of the given folders, all at once; none removes a day."""
        if changed:
            days = {day: sorted(folders) for day, folders in sorted({**self.days(), **changed}.items()) if folders}
            rows = [(day, folder) for day, folders in days.items() for folder in folders]
            self.listing.write(self.spark.createDataFrame(rows, LISTING).coalesce(1))
            self._listed = days

    def append(self, rows: DataFrame) -> None:
        """Add rows to their days."""
        listed = self.days()
        staged = self.stage(rows.hint("rebalance", "dt"))
        self.commit({day: listed.get(day, []) + folders for day, folders in staged.items()})

    def remove_unlisted(self) -> list[str]:
        """Remove folders that this object has written and no day uses any more; returns their names.

        Folders of earlier runs are left to whoever owns the storage.
        """
        used = {folder for folders in self.days().values() for folder in folders}
        unused = sorted(self._made - used)
        for folder in unused:
            path, files = self._hadoop(folder)
            files.delete(path, True)
        self._made -= set(unused)
        return unused

    def _hadoop(self, folder: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data/{folder}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders_in(self, name: str) -> list[str]:
        path, files = self._hadoop(name)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return sorted(n.removeprefix("dt=") for n in names if n.startswith("dt="))
