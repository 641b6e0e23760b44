"""Readers for landed files and the streaming ingestion, including restarts.

Every station, ride, document and reading below is made up for the test.
"""

import json
import os
import zipfile

import pandas as pd
import pytest

from velomart import schemas
from velomart.plans import silver
from velomart.sinks.stored import read_or_empty
from velomart.sources import files
from velomart.streaming import ingest, state

HEADER = ",".join(schemas.TRIP_TEXT_COLUMNS)


def trip_line(ride, start="2024-01-01 10:00:00", end="2024-01-01 10:10:00", sid="10.10"):
    return f"{ride},classic_bike,{start},{end},Alder,{sid},Birch,20.20,40.5,-74.0,40.6,-74.1,member"


def write_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_archive_members_rule():
    names = ["a_1.csv", "sub/a_2.csv", "__MACOSX/._a_1.csv", "notes.txt"]
    assert files.archive_members(names, "all") == ["a_1.csv", "sub/a_2.csv"]
    assert files.archive_members(names, "first") == ["a_1.csv"]
    assert files.archive_members(["notes.txt"], "all") == []


def test_read_trip_archives_binds_by_header(spark, scratch):
    reordered = ",".join(reversed(schemas.TRIP_TEXT_COLUMNS))
    line = ",".join(reversed(trip_line("r2").split(",")))
    write_zip(f"{scratch}/202401-tripdata.zip", {
        "202401-tripdata_1.csv": "\ufeff" + HEADER + "\n" + trip_line("r1", sid="") + "\n",
        "sub/202401-tripdata_2.csv": reordered + "\n" + line + "\n",
        "__MACOSX/._202401-tripdata_1.csv": "junk",
        "notes.txt": "not a member"})
    write_zip(f"{scratch}/empty.zip", {"notes.txt": "nothing"})
    rows = files.read_trip_archives(spark, scratch, "all").collect()
    got = sorted((r["ride_id"], r["start_station_id"], r["source_file"]) for r in rows)
    assert got == [("r1", None, "202401-tripdata_1.csv"), ("r2", "10.10", "202401-tripdata_2.csv")]
    first = files.read_trip_archives(spark, scratch, "first").collect()
    assert [r["ride_id"] for r in first] == ["r1"]


def test_csv_scan_rejects_mismatched_header(spark, scratch):
    os.makedirs(f"{scratch}/csv/sub")
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write(HEADER + "\n" + trip_line("r1") + "\n")
    with open(f"{scratch}/csv/sub/b.csv", "w") as f:
        f.write(HEADER + "\n" + trip_line("r2") + "\n")
    rows = files.read_csv_text(spark, f"{scratch}/csv", schemas.TRIP_TEXT_COLUMNS).collect()
    assert sorted(r["ride_id"] for r in rows) == ["r1", "r2"]
    assert rows[0]["start_station_id"] == "10.10"
    with open(f"{scratch}/csv/c.csv", "w") as f:
        f.write("ride_id,other\nr3,x\n")
    with pytest.raises(Exception):
        files.read_csv_text(spark, f"{scratch}/csv", schemas.TRIP_TEXT_COLUMNS).collect()


def test_json_documents_and_manifest(spark, scratch):
    os.makedirs(f"{scratch}/status")
    doc = {"last_updated": 1704153660, "ttl": 60,
           "data": {"stations": [{"station_id": "a", "num_bikes_available": 1, "num_docks_available": 2,
                                  "is_installed": True, "is_renting": 1, "last_reported": 1704153600}]}}
    with open(f"{scratch}/status/status_20240102_000100.json", "w") as f:
        json.dump(doc, f, indent=2)
    docs = files.read_json_documents(spark, f"{scratch}/status", schemas.STATUS_DOCUMENT)
    rows = silver.clean_status(docs).collect()
    assert [(r["station_id"], r["num_bikes_available"]) for r in rows] == [("a", 1)]
    landed = files.land_snapshots(spark, f"{scratch}/status", "status")
    assert landed.count() == 1, "one row per landed file, its whole text as the payload"
    first = landed.first()
    assert first["file_name"] == "status_20240102_000100.json"
    assert first["polled_at"].isoformat() == "2024-01-02T00:01:00"
    schema = schemas.STATUS_DOCUMENT
    parsed = files.parse_snapshots(landed, type(schema)([f for f in schema.fields if f.name not in ("file_name", "region_id")]))
    assert parsed.first()["data"]["stations"][0]["station_id"] == "a"
    listing = files.file_manifest(spark, scratch, "*.json").collect()
    assert len(listing) == 1 and listing[0]["size_bytes"] > 0


def landed_polls(data_root, descending=False):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(data_root, "sf0.001", "status_polls.parquet"))
    return table.sort_by([("file_name", "descending" if descending else "ascending")])


def land(table, path):
    import pyarrow.parquet as pq
    pq.write_table(table, path)


def test_status_stream_restarts_without_duplicates(spark, data_root, scratch):
    polls = spark.read.schema(schemas.STATUS_DOCUMENT).parquet(
        os.path.join(data_root, "sf0.001", "status_polls.parquet"))
    table = landed_polls(data_root)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    silver_path, ck = f"{scratch}/silver", f"{scratch}/ck"
    half = table.num_rows // 2
    land(table.slice(half), f"{landing}/late_first.parquet")
    ingest.ingest_status(spark, landing, silver_path, ck, files_per_batch=1)
    first = read_or_empty(spark, silver_path, schemas.SILVER_STATUS).count()
    land(table.slice(0, half), f"{landing}/older_second.parquet")
    land(table.slice(0, 3), f"{landing}/replayed.parquet")
    ingest.ingest_status(spark, landing, silver_path, ck, files_per_batch=1)
    ingest.ingest_status(spark, landing, silver_path, ck, files_per_batch=1)
    final = read_or_empty(spark, silver_path, schemas.SILVER_STATUS)
    expected = silver.clean_status(polls)
    assert first > 0
    assert final.count() == expected.count()
    assert final.select("station_id", "last_updated").distinct().count() == final.count()
    assert final.exceptAll(expected.select(*final.columns)).count() == 0


def test_trip_stream_keeps_first_file_copy(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cols = list(schemas.TRIP_TEXT_COLUMNS) + ["source_file"]

    def frame(lines, source):
        rows = [line.split(",") + [source] for line in lines]
        return pd.DataFrame(rows, columns=cols)

    frame([trip_line("r1"), trip_line("r2")], "202401-tripdata_1.csv").to_parquet(f"{landing}/1.parquet")
    ingest.ingest_trips(spark, landing, f"{scratch}/silver", f"{scratch}/ck")
    frame([trip_line("r1", end="2024-01-01 10:05:00"), trip_line("r3")],
          "202401-tripdata_2.csv").to_parquet(f"{landing}/2.parquet")
    ingest.ingest_trips(spark, landing, f"{scratch}/silver", f"{scratch}/ck")
    rows = {r["ride_id"]: r["duration_sec"] for r in read_or_empty(
        spark, f"{scratch}/silver", schemas.SILVER_TRIPS).collect()}
    assert rows == {"r1": 600, "r2": 600, "r3": 600}


def test_window_and_latest_streams_count_late_rows(spark, data_root, scratch):
    polls = spark.read.schema(schemas.STATUS_DOCUMENT).parquet(
        os.path.join(data_root, "sf0.001", "status_polls.parquet"))
    table = landed_polls(data_root, descending=True)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(table.slice(0, 10), f"{landing}/part0.parquet")
    land(table.slice(10), f"{landing}/part1.parquet")
    windows = state.stream_hourly_windows(spark, landing, f"{scratch}/silver", f"{scratch}/windows",
                                          f"{scratch}/ck", files_per_batch=1)
    clean = silver.clean_status(polls)
    from pyspark.sql import functions as F
    expected = clean.groupBy("station_id", F.date_trunc("hour", "last_updated").alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.avg("num_bikes_available").alias("mean_bikes"),
        F.min("num_docks_available").alias("min_docks"))
    got = windows.select("station_id", "window_start", "reports", "mean_bikes", "min_docks")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    latest = state.stream_latest_status(spark, landing, f"{scratch}/latest", f"{scratch}/ck2", files_per_batch=1)
    assert latest.count() == clean.select("station_id").distinct().count()
    newest = clean.groupBy("station_id").agg(F.max("last_updated").alias("last_updated"))
    assert latest.select("station_id", "last_updated").exceptAll(newest).count() == 0


def test_csv_members_stream_in_file_order(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/202401-tripdata_1.csv", "w") as f:
        f.write(HEADER + "\n" + trip_line("r1") + "\n" + trip_line("r2", sid="") + "\n")
    ingest.ingest_trips(spark, landing, f"{scratch}/silver", f"{scratch}/ck", fmt="csv")
    with open(f"{landing}/202401-tripdata_2.csv", "w") as f:
        f.write(HEADER + "\n" + trip_line("r1", end="2024-01-01 10:01:00") + "\n" + trip_line("r3") + "\n")
    ingest.ingest_trips(spark, landing, f"{scratch}/silver", f"{scratch}/ck", fmt="csv")
    rows = {r["ride_id"]: r["duration_sec"] for r in read_or_empty(
        spark, f"{scratch}/silver", schemas.SILVER_TRIPS).collect()}
    assert rows == {"r1": 600, "r3": 600}


def test_json_documents_stream(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def doc(t, bikes):
        return {"last_updated": t, "ttl": 60, "data": {"stations": [
            {"station_id": "a", "num_bikes_available": bikes, "num_docks_available": 1,
             "is_installed": 1, "is_renting": True, "last_reported": t - 10}]}}
    with open(f"{landing}/status_20240102_000100.json", "w") as f:
        json.dump(doc(1704153660, 3), f, indent=1)
    ingest.ingest_status(spark, landing, f"{scratch}/silver", f"{scratch}/ck", fmt="json")
    with open(f"{landing}/status_20240102_010100.json", "w") as f:
        json.dump(doc(1704157260, 4), f, indent=1)
    with open(f"{landing}/status_20240102_010200.json", "w") as f:
        json.dump(doc(1704157260, 4), f, indent=1)
    ingest.ingest_status(spark, landing, f"{scratch}/silver", f"{scratch}/ck", fmt="json")
    rows = sorted(r["num_bikes_available"] for r in read_or_empty(
        spark, f"{scratch}/silver", schemas.SILVER_STATUS).collect())
    assert rows == [3, 4]


def test_inferring_csv_guesses_types(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write("a,b\n1,x\n2,y\n")
    df = files.read_csv_inferred(spark, f"{scratch}/t.csv")
    assert dict(df.dtypes) == {"a": "int", "b": "string"}


def test_window_stream_survives_a_crash_between_sums_and_silver(spark, data_root, scratch, monkeypatch):
    from pyspark.sql import functions as F
    polls = spark.read.schema(schemas.STATUS_DOCUMENT).parquet(
        os.path.join(data_root, "sf0.001", "status_polls.parquet"))
    table = landed_polls(data_root)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(table.slice(0, 12), f"{landing}/part0.parquet")
    land(table.slice(12), f"{landing}/part1.parquet")
    args = (spark, landing, f"{scratch}/silver", f"{scratch}/windows", f"{scratch}/ck")
    real_append = state.append_days
    calls = {"n": 0}

    def crash_once(df, path, partition_col="dt"):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the window sums were committed")
        return real_append(df, path, partition_col)
    monkeypatch.setattr(state, "append_days", crash_once)
    with pytest.raises(Exception):
        state.stream_hourly_windows(*args, files_per_batch=1)
    monkeypatch.setattr(state, "append_days", real_append)
    windows = state.stream_hourly_windows(*args, files_per_batch=1)
    clean = silver.clean_status(polls)
    expected = clean.groupBy("station_id", F.date_trunc("hour", "last_updated").alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.min("num_docks_available").alias("min_docks"))
    got = windows.select("station_id", "window_start", "reports", "min_docks")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_streams_read_tables_kept_as_folders(spark, data_root, scratch):
    polls = spark.read.schema(schemas.STATUS_DOCUMENT).parquet(
        os.path.join(data_root, "sf0.001", "status_polls.parquet"))
    polls.repartition(3).write.parquet(f"{scratch}/tables/status_polls.parquet")
    stored = ingest.run_stream_status_ingest(spark, f"{scratch}/tables")
    expected = silver.clean_status(polls)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected.select(*stored.columns)).count() == 0


def test_unpack_takes_members_by_the_exact_rule_and_survives_damage(spark, scratch):
    write_zip(f"{scratch}/good.zip", {
        "sub/a.csv": HEADER + "\n" + trip_line("r1") + "\n", "C.CSV": HEADER + "\n" + trip_line("r2") + "\n",
        "b__MACOSX.csv": HEADER + "\n" + trip_line("r3") + "\n"})
    write_zip(f"{scratch}/bad.zip", {"x_1.csv": HEADER + "\n" + trip_line("damaged") + "\n", "x_2.csv": HEADER + "\n" + trip_line("r4") + "\n"})
    with open(f"{scratch}/bad.zip", "rb") as file:
        content = file.read().replace(b"damaged", b"DAMAGED", 1)  # the member no longer matches its checksum
    with open(f"{scratch}/good.zip", "rb") as file:
        archives = spark.createDataFrame([("good", file.read()), ("bad", content), ("cut", content[:99])], schemas.TRIP_ARCHIVES)
    rows = files.unpack_archives(archives).collect()
    assert sorted((r.archive_path, r.source_file or "", r.ride_id or "") for r in rows) == [
        ("bad", "", ""), ("bad", "x_2.csv", "r4"), ("cut", "", ""), ("good", "sub/a.csv", "r1")]
