"""Taking in raw landed files: damaged files and values are reported by name, the rest reaches the raw tables.

A poller can break off in the middle of a file, or save an error page in place of a document.  Each
file is read on its own, so neither stops the others.  What cannot be used is kept with its path and the reason.
"""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StructType

from velomart import schemas
from velomart.plans.silver import quarantine_station_changes, station_change_checks
from velomart.session import run_folder, use_utc
from velomart.sinks.files import append_new_keys
from velomart.sinks.stored import read_table

#: The raw table that each feed of JSON documents belongs to, and where its documents hold their records.
DOCUMENTS = {"status": (schemas.STATUS_DOCUMENT, "data"), "station_information": (schemas.STATION_DOCUMENT, "data"),
             "weather": (schemas.CURRENT_WEATHER, "current")}
EXPORTS = "stations"
FILE_PATH = r"^bronze/([^/]+)/([^/]+)$"
READ = ("path string, feed string, damage string, content string, accepted long, "
        "rejected array<struct<record: string, reason: string>>")


def _typed(value, wanted: DataType):
    """A JSON value for a column: numbers stay numbers, and text columns take anything as text."""
    if value is None:
        return None
    if isinstance(wanted, (IntegerType, LongType)):
        bits = 31 if isinstance(wanted, IntegerType) else 63
        if type(value) is not int or not -(1 << bits) <= value < 1 << bits:
            raise ValueError("not a whole number")
        return value
    if isinstance(wanted, DoubleType):
        if type(value) not in (int, float) or not math.isfinite(float(value)):
            raise ValueError("not a number")
        return float(value)
    return value if isinstance(value, str) else json.dumps(value)


def _record(value, wanted: StructType) -> dict:
    if not isinstance(value, dict):
        raise ValueError("not an object")
    found = {}
    for field in wanted:
        try:
            found[field.name] = _typed(value.get(field.name), field.dataType)
        except (ValueError, OverflowError) as wrong:
            raise ValueError(f"{field.name}: {wrong}") from None
    return found


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON number")


def read_document(feed: str, payload: str) -> tuple[dict, int, list[dict]]:
    """A JSON document without its rejected records, the number of accepted ones, and the rejected ones."""
    schema, holder = DOCUMENTS[feed]
    whole = json.loads(payload, parse_constant=_no_number)
    if not isinstance(whole, dict) or not isinstance(whole.get(holder), dict):
        raise ValueError(f"no object with {holder}")
    outside = StructType([f for f in schema if f.name not in ("file_name", "region_id", holder)])
    document, rejected = _record(whole, outside), []
    if holder == "current":
        records, wanted = [whole[holder]], schema[holder].dataType
    else:
        records, wanted = whole[holder].get("stations"), schema[holder].dataType["stations"].dataType.elementType
        if not isinstance(records, list):
            raise ValueError("no list of stations")
    accepted = []
    for record in records:
        try:
            accepted.append(_record(record, wanted))
        except ValueError as wrong:
            rejected.append({"record": json.dumps(record), "reason": str(wrong)})
    document[holder] = {"stations": accepted} if holder == "data" else accepted[0] if accepted else None
    return document, len(accepted), rejected


def read_export(payload: str) -> tuple[list[dict], list[dict]]:
    """Records of an exported CSV batch as text by column, and the records that don't fit its header."""
    columns = schemas.STATION_EXPORT_TEXT.fieldNames()
    lines = csv.reader(io.StringIO(payload.removeprefix("﻿"), newline=""), strict=True)
    header = next(lines, [])
    if missing := [c for c in columns if c not in header]:
        raise ValueError(f"no column {missing[0]}")
    records, rejected = [], []
    while True:
        try:
            fields = next(lines)
        except StopIteration:
            return records, rejected
        except csv.Error as wrong:
            rejected.append({"record": None, "reason": str(wrong)})
            continue
        if len(fields) == len(header):
            found = dict(zip(header, fields))
            records.append({c: found[c] or None for c in columns})
        elif fields:
            rejected.append({"record": json.dumps(fields), "reason": f"{len(fields)} fields instead of {len(header)}"})


def read_files(landed: DataFrame) -> DataFrame:
    """One row for each landed file: its ``damage`` or its usable ``content`` as JSON, and its rejected records."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, feed, payload in zip(batch["path"], batch["feed"], batch["payload"]):
                try:
                    if feed == EXPORTS:
                        content, rejected = read_export(payload)
                        count = len(content)
                    else:
                        content, count, rejected = read_document(feed, payload)
                    rows.append((path, feed, None, json.dumps(content), count, rejected))
                except (ValueError, csv.Error, RecursionError) as damage:
                    rows.append((path, feed, str(damage) or "damaged", None, 0, []))
            yield pd.DataFrame(rows, columns=["path", "feed", "damage", "content", "accepted", "rejected"])
    feed = F.regexp_extract("path", FILE_PATH, 1)
    known = landed.select("path", feed.alias("feed"), "payload").where(F.col("feed").isin(EXPORTS, *DOCUMENTS))
    return known.mapInPandas(read, READ)


def take_in_landed_files(spark: SparkSession, landed: DataFrame, warehouse: str) -> DataFrame:
    """Take in landed files (``path``, ``payload``) that the ``warehouse`` does not have yet.

    Accepted records are added to the raw table of their feed under ``raw/``, with their path.  Damaged files and rejected records
    go to ``rejected``.  The report comes last, with one row for a file, so a run that dies is simply repeated: files
    that are already in a table are not added again.  Returns the whole report.
    """
    report_path = f"{warehouse}/report"
    known = read_table(spark, report_path)
    if known is not None:
        landed = landed.join(known.select("path"), "path", "left_anti")
    files = read_files(landed).checkpoint()
    name = F.regexp_extract("path", FILE_PATH, 2)

    for feed, (schema, _) in DOCUMENTS.items():
        inner = StructType([f for f in schema if f.name not in ("file_name", "region_id")])
        own = files.where((F.col("feed") == feed) & (F.col("accepted") > 0)).select(
            "path", name.alias("file_name"), F.from_json("content", inner).alias("document"))
        region = F.regexp_extract("file_name", rf"^{feed}_(.+)_[0-9]{{8}}_[0-9]{{6}}\.json$", 1)
        rows = own.select("path", "file_name", *[region.alias("region_id")] * ("region_id" in schema.names), "document.*")
        append_new_keys(spark, rows, f"{warehouse}/raw/{feed}", ["path"], partition_col=None)

    text = schemas.STATION_EXPORT_TEXT
    exported = (files.where(F.col("feed") == EXPORTS)
                .select("path", F.inline(F.from_json("content", f"array<{text.simpleString()}>"))))
    checked = station_change_checks(exported.withColumnRenamed("path", "file_name"))
    usable = checked.where("reason IS NULL").select(F.col("file_name").alias("path"), *text.names)
    append_new_keys(spark, usable.withColumn("file_name", name), f"{warehouse}/raw/{EXPORTS}", ["path"], partition_col=None)

    malformed = quarantine_station_changes(exported.withColumnRenamed("path", "file_name"))
    rejected = (files.where("damage IS NOT NULL").select("path", F.lit(None).cast("string").alias("record"), F.col("damage").alias("reason"))
                .unionByName(files.select("path", F.inline("rejected")))
                .unionByName(malformed.select(F.col("file_name").alias("path"), F.to_json(F.struct(*text.names)).alias("record"), "reason")))
    append_new_keys(spark, rejected, f"{warehouse}/rejected", ["path"], partition_col=None)

    wrong = malformed.groupBy(F.col("file_name").alias("path")).agg(F.count("*").alias("wrong"))
    n_wrong = F.coalesce("wrong", F.lit(0))
    report = files.join(wrong, "path", "left").select(
        "path", "feed", F.col("damage").isNotNull().alias("damaged"), (F.col("accepted") - n_wrong).alias("accepted"),
        (F.size("rejected") + n_wrong).cast("bigint").alias("rejected"))
    report.write.mode("append").parquet(report_path)
    return spark.read.schema(report.schema).parquet(report_path)


def run_take_in_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all landed payloads into a fresh warehouse folder and return the report."""
    use_utc(spark)
    return take_in_landed_files(spark, spark.read.parquet(f"{tables_dir}/landed_payloads.parquet"), run_folder(spark, "take-in"))
