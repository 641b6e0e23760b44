"""Raw landed files, whole and damaged, made up for the tests."""

import json

from velomart.plans.intake import run_take_in_landed_files, take_in_landed_files

HEADER = "station_id,name,lat,lon,capacity,updated_at"


def status(*stations, **outside):
    return json.dumps({"last_updated": 1717205436, "ttl": 60, "data": {"stations": list(stations)}} | outside)


FILES = {
    "bronze/status/status_r0_20240601_000000.json": (status(
        {"station_id": "1.10", "num_bikes_available": 3, "is_installed": True, "is_renting": 1, "new": []}, {"station_id": "2", "num_bikes_available": "3"},
        {"num_docks_available": 3.0}, {"last_reported": True}, None), (False, 1, 4)),
    "bronze/status/status_r0_20240601_010000.json": (status({"station_id": "1"})[:-9], (True, 0, 0)),
    "bronze/status/status_r0_20240601_020000.json": (status({"station_id": "1"}, ttl="60"), (True, 0, 0)),
    "bronze/status/status_r0_20240601_030000.json": ("", (True, 0, 0)),
    "bronze/status/status_r0_20240601_040000.json": (status() + status(), (True, 0, 0)),
    "bronze/status/status_r0_20240601_050000.json": (status(), (False, 0, 0)),
    "bronze/status/status_r0_20240601_060000.json": (json.dumps({"data": {"stations": {}}}), (True, 0, 0)),
    "bronze/station_information/station_information_r0_20240601_000000.json": (status({"capacity": 1e1}, {"capacity": 9, "lat": 4}), (False, 1, 1)),
    "bronze/weather/weather_r0_20240601_000000.json": ('{"latitude": 1, "current": {"time": "2024-06-01T00:30",\n "precipitation": 0}}', (False, 1, 0)),
    "bronze/weather/weather_r0_20240601_010000.json": ('{"latitude": 1, "current": {"precipitation": NaN}}', (True, 0, 0)),
    "bronze/weather/weather_r0_20240601_020000.json": ('{"latitude": 1, "current": {"precipitation": "0"}}', (False, 0, 1)),
    "bronze/stations/stations_r0_20240601_000000.csv": (
        f'{HEADER}\r\n1,"A, ""b""\nc",1.5,2,5,2024-06-01 00:00:00+00\r\n2,B,x,2,5,\r\n3,C ,,,,\r\n4,D,1\r\n5,"E,1,2,3,', (False, 2, 3)),
    "bronze/stations/stations_r0_20240602_000000.csv": ("name,station_id,lat,lon,updated_at\nA,1,1,2,\n", (True, 0, 0)),
    "bronze/stations/stations_r0_20240603_000000.csv": ("capacity,updated_at,name,station_id,lat,lon,more\n7,,A,1,1,2,z\n", (False, 1, 0)),
    "bronze/stations/stations_r0_20240604_000000.csv": ("", (True, 0, 0)),
}


def test_every_file_is_taken_in_or_reported_once(spark, scratch):
    landed = spark.createDataFrame([(path, payload) for path, (payload, _) in FILES.items()], "path string, payload string")
    expected = {path: counts for path, (_, counts) in FILES.items()}
    take_in_landed_files(spark, landed.limit(6), scratch)
    for _ in range(2):
        report = take_in_landed_files(spark, landed, scratch).collect()
        assert {r.path: (r.damaged, r.accepted, r.rejected) for r in report} == expected and len(report) == len(expected)
    raw = {feed: spark.read.parquet(f"{scratch}/raw/{feed}").collect() for feed in ("status", "station_information", "weather", "stations")}
    first, = raw["status"]
    assert (first.file_name, first.region_id, first.ttl) == ("status_r0_20240601_000000.json", "r0", 60)
    assert tuple(first.data.stations[0]) == ("1.10", 3, None, "true", "1", None)
    assert [r.data.stations[0].capacity for r in raw["station_information"]] == [9] and raw["weather"][0].current.precipitation == 0.0
    assert sorted((r.station_id, r.name, r.capacity) for r in raw["stations"]) == [("1", "A", "7"), ("1", 'A, "b"\nc', "5"), ("3", "C ", None)]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert len(rejected) == sum(r + d for d, _, r in expected.values()) and all(r.reason for r in rejected)


def test_landed_payloads(spark, data_root):
    report = run_take_in_landed_files(spark, f"{data_root}/sf0.001")
    assert report.dtypes == [("path", "string"), ("feed", "string"), ("damaged", "boolean"), ("accepted", "bigint"), ("rejected", "bigint")]
    assert report.count() == spark.read.parquet(f"{data_root}/sf0.001/landed_payloads.parquet").count()
