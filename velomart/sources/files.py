"""Readers for landed files: JSON snapshots, CSV extracts, ZIP archives and file listings.

Everything is read under a declared schema.  ZIP archives are the only input
that needs Python on the executors: an archive is not splittable, so each one
is opened by one task, which streams its CSV members out in bounded chunks.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velomart import schemas
from velomart.functions import stamp_instant

# Rows per chunk handed from an archive member to Spark.
ARCHIVE_CHUNK_ROWS = 50_000


def read_json_documents(spark: SparkSession, path: str, schema: StructType,
                        multi_line: bool = True, strict: bool = True) -> DataFrame:
    """One row per landed JSON document, with the file name it came from.

    ``strict`` fails on a corrupt document instead of turning it into NULLs.
    """
    reader = (spark.read.schema(schema).option("multiLine", multi_line)
              .option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    df = reader.json(path)
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files with a header, every column as text, bound by header name.

    Subfolders are read too, and a file whose header names other columns
    makes the read fail instead of shifting values between columns.
    """
    schema = _text_schema(columns)
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("recursiveFileLookup", True).csv(path))


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header and guessed column types, for exploration only (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def file_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path``: path, size and modification time, without reading their content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def land_snapshots(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Raw snapshot files kept verbatim: feed, file name, poll time from the name, and payload text."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.lit(feed).alias("feed"), F.col("_metadata.file_name").alias("file_name"),
        stamp_instant(F.col("_metadata.file_name")).alias("polled_at"), F.col("value").alias("payload"))


def parse_snapshots(landed: DataFrame, schema: StructType) -> DataFrame:
    """Documents parsed from landed snapshot payloads, with their file name and poll time.

    A payload that does not parse under ``schema`` fails the read instead of
    becoming a row of NULLs.
    """
    doc = F.from_json("payload", schema, {"mode": "FAILFAST"})
    return landed.select("file_name", "polled_at", doc.alias("doc")).select("file_name", "polled_at", "doc.*")


_MEMBER = re.compile(r"(?:^|/)([^/]+?)(?:_(\d+))?\.csv$", re.IGNORECASE)


def archive_members(names: list[str], members: str = "all") -> list[str]:
    """CSV members of an archive in member order; ``first`` keeps the lowest-numbered one.

    Members with ``__MACOSX`` in their name and those that do not end in ``.csv`` are skipped.
    """
    csvs = [n for n in names if n.endswith(".csv") and "__MACOSX" not in n]

    def number(name: str) -> tuple[int, str]:
        m = _MEMBER.search(name)
        n = int(m.group(2)) if m and m.group(2) else 0
        return n, name

    ordered = sorted(csvs, key=number)
    if members == "first":
        return ordered[:1]
    if members != "all":
        raise ValueError("members must be 'all' or 'first'")
    return ordered


#: What opening or reading a damaged, encrypted or oddly packed member raises.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, UnicodeDecodeError)


def _is_whole(archive: zipfile.ZipFile, name: str) -> bool:
    """Whether a member can be read to its end, is UTF-8 and matches its checksum."""
    try:
        with archive.open(name) as member, io.TextIOWrapper(member, encoding="utf-8-sig") as text:
            while text.read(1 << 20):
                pass
        return True
    except DAMAGED:
        return False


def _member_rows(content: bytes, columns: list[str], members: str) -> Iterator[pd.DataFrame]:
    """Text rows of the CSV members of one archive, in chunks, with the member's name as ``source_file``.

    A damaged member gives no rows but one with nothing in it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in archive_members(archive.namelist(), members):
            if not _is_whole(archive, name):
                yield pd.DataFrame([[None] * (len(columns) + 1)], columns=[*columns, "source_file"])
                continue
            with archive.open(name) as handle:
                chunks = pd.read_csv(
                    io.TextIOWrapper(handle, encoding="utf-8-sig"), dtype=str,
                    keep_default_na=False, na_values=[""], chunksize=ARCHIVE_CHUNK_ROWS)
                for chunk in chunks:
                    out = pd.DataFrame({c: chunk[c] if c in chunk.columns else None
                                        for c in columns}, index=chunk.index)
                    out = out.astype(object).where(out.notna(), None)
                    out["source_file"] = name
                    yield out


def _archive_rows(columns: list[str], members: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for rows in _member_rows(content, columns, members):
                    rows["source_file"] = rows["source_file"].str.rsplit("/", n=1).str[-1]
                    yield rows.dropna(subset="source_file")
    return parse


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Every trip row of archives given as ``path`` and ``content``, every field as text.

    One task opens an archive, so its compressed bytes must fit into that task's memory.  An archive
    that is no ZIP file gives one row with nothing but its ``archive_path``, and so does each damaged
    member; the other members are still read.
    """
    columns = list(schemas.TRIP_TEXT_COLUMNS)
    names = schemas.UNPACKED_TRIPS.fieldNames()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if zipfile.is_zipfile(io.BytesIO(content)):
                    for rows in _member_rows(content, columns, "all"):
                        yield rows.assign(archive_path=path)[names]
                else:
                    yield pd.DataFrame([[path] + [None] * (len(names) - 1)], columns=names)
    return archives.select("path", "content").mapInPandas(parse, schemas.UNPACKED_TRIPS)


def read_trip_archives(spark: SparkSession, path: str, members: str = "all",
                       glob: str = "*.zip") -> DataFrame:
    """Trip rows from monthly ZIP archives, every field as text, bound by header name.

    Each archive is read by one task; members stream out in chunks, so a
    large member never sits whole in memory as rows.  The caller should
    repartition before heavy work, since parallelism so far is per archive.
    """
    columns = list(schemas.TRIP_TEXT_COLUMNS)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("content")
    return files.mapInPandas(_archive_rows(columns, members), schemas.TRIP_RECORDS)
