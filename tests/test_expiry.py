"""Expiry of old table versions, on station exports made up for the tests."""

import datetime as dt

import pytest

from velomart import schemas
from velomart.plans import maintenance, silver
from velomart.sinks.stored import path_exists
from velomart.sinks.versioned import VersionedTable

DAY = dt.timedelta(days=1)


def change(station, name, updated_at, stamp, capacity="10"):
    return (station, name, "40.0", "-74.0", capacity, updated_at, f"stations_{stamp}.csv" if stamp else "stations.csv")


CHANGES = [
    change("z", "Z", "2024-04-20 00:00:00", "20240420_000000", "many"),  # a version without stations
    change("a", "A", "2024-05-01 00:00:00", "20240501_000000"),
    change("b", "B", "2024-05-01 00:00:00", "20240501_000000"),
    change("a", "A old", "2024-04-01 00:00:00", "20240502_000000"),   # sent late, so it changes nothing
    change("c", "C", "2024-05-03 00:00:00", "20240503_000000"),
    change("d", "D", "2024-05-03 00:00:00", "20240504_000000", "many"),  # cannot be typed, but the export counts
    change("a", "A new", "2024-05-10 00:00:00", "20240510_000000"),
    change("e", "E", "2024-05-10 00:00:00", None)]


@pytest.fixture()
def stored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/stations")
    changes = spark.createDataFrame(CHANGES, schemas.STATION_CHANGES)
    return table, changes, maintenance.replay_station_exports(table, changes)


def test_versions_of_the_last_week_stay(spark, stored):
    table, changes, last = stored
    assert last == dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc)
    days = [dt.datetime(2024, 5, d) for d in (1, 2, 3, 4, 10)]
    days.insert(0, dt.datetime(2024, 4, 20))
    # A week before the last export, the version of 3 May has just replaced that of 2 May.
    expected = list(zip(days, [0, 2, 2, 3, 3, 3], [False, False, False, True, True, True]))
    assert [tuple(r) for r in maintenance.expire_versions(table, last).orderBy("version_time").collect()] == expected
    versions = table.versions()
    for version, day in zip(versions, days):
        assert path_exists(spark, version.path) == version.kept
        if version.kept:
            up_to = changes.where(changes.file_name <= f"stations_{day:%Y%m%d}_000000.csv").where("file_name LIKE '%\\_%'")
            want = silver.clean_stations(up_to).collect()
            assert sorted(table.read_version(version, schemas.SILVER_STATIONS).collect()) == sorted(want)
    with pytest.raises(ValueError, match="expired"):
        table.read_version(versions[0], schemas.SILVER_STATIONS)
    assert [tuple(r) for r in maintenance.expire_versions(table, last).orderBy("version_time").collect()] == expected
    assert table.read(schemas.SILVER_STATIONS).count() == 3


def test_the_newest_version_never_expires(stored):
    table, _, last = stored
    assert [v.kept for v in table.expire(last + 1000 * DAY)] == [False] * 5 + [True]


def test_files_of_another_run_are_left_to_the_owner(spark, stored):
    table, _, last = stored
    later = VersionedTable(spark, table.root)
    found = later.expire(last + DAY)
    assert [v.kept for v in found] == [False] * 5 + [True]
    assert all(path_exists(spark, v.path) for v in found)
    assert not table.expire(last)[0].kept and not path_exists(spark, found[0].path)


def test_expiry_of_a_table_without_versions(spark, scratch):
    assert maintenance.expire_versions(VersionedTable(spark, f"{scratch}/none"), dt.datetime(2024, 5, 1)).count() == 0
