"""Rebalancing needs and bike balance, on stations and rides made up for the tests."""

import datetime as dt
import random

from velomart import schemas
from velomart.plans import planning

T = dt.datetime
TRIP = "ride_id string, start_station_id string, started_at timestamp, end_station_id string, ended_at timestamp"


def status_rows(spark, rows):
    return spark.createDataFrame([(sid, bikes, docks, t, t, t.date() if t else None) for sid, bikes, docks, t in rows],
                                 schemas.SILVER_STATUS)


def registry(spark, ids):
    return spark.createDataFrame([(i, i, 40.0, -74.0, 10, None) for i in ids], schemas.STATION_REGISTRY)


def test_rebalancing_needs(spark):
    status = status_rows(spark, [("1.10", 0, 5, T(2024, 2, 1, 8, 5)), ("1.10", 3, 0, T(2024, 2, 2, 8, 55)),
                                 ("1.10", None, None, T(2024, 2, 3, 8)), ("1.10", 0, 0, T(2024, 2, 3, 9)),
                                 (None, 0, 0, T(2024, 2, 1, 8)), ("1.10", 0, 0, None)])
    trips = spark.createDataFrame([("a", "1.1", T(2024, 2, 1, 8), "x", T(2024, 2, 1, 9)),
                                   ("b", "1.10", T(2024, 4, 1, 8, 59), "x", T(2024, 4, 1, 9)),
                                   ("c", "x", T(2024, 4, 1, 23), "x", T(2024, 4, 2, 9))], TRIP)
    got = {tuple(r) for r in planning.station_rebalancing_needs(status, trips, registry(spark, ["1.10"])).collect()}
    days = 29 + 30
    assert got == {("1.10", 8, 3, 1 / 3, 1 / 3, 2, 2 / days), ("1.10", 9, 1, 1.0, 1.0, 0, 0.0),
                   ("x", 23, 0, None, None, 1, 1 / days)}


def test_rebalancing_needs_without_trips(spark):
    status = status_rows(spark, [("s", 0, 5, T(2024, 2, 1, 8))])
    got = planning.station_rebalancing_needs(status, spark.createDataFrame([], TRIP), registry(spark, ["s"])).collect()
    assert [tuple(r) for r in got] == [("s", 8, 1, 1.0, 0.0, 0, 0.0)]


def test_bike_balance_matches_every_span_counted_alone(spark):
    rng = random.Random(5)

    def moment():  # coarse, so that trips and snapshots often fall together; the third day has few snapshots
        return T(2024, 3, 1) + dt.timedelta(minutes=30 * rng.randrange(5 * 48))
    snapshots = {(s, moment()): rng.choice([None, 0, 3, 9]) for s in "abc" for _ in range(25)}
    snapshots = {k: v for k, v in snapshots.items() if k[1].day != 3}
    trips = [(str(i), rng.choice("abcd"), moment(), rng.choice("abcd"), moment()) for i in range(300)]
    expected = set()
    for station in "abc":
        times = sorted(t for s, t in snapshots if s == station)
        for before, after in zip(times, times[1:]):
            out = sum(s == station and before < t <= after for _, s, t, _, _ in trips)
            back = sum(s == station and before < t <= after for _, _, _, s, t in trips)
            old, new = snapshots[station, before], snapshots[station, after]
            change = None if old is None or new is None else new - old
            expected.add((station, before, after, change, out, back, None if change is None else change - back + out))
    status = status_rows(spark, [(s, bikes, 1, t) for (s, t), bikes in snapshots.items()] + [(None, 1, 1, T(2024, 3, 1))])
    got = planning.reconcile_bike_balance(status, spark.createDataFrame(trips, TRIP), registry(spark, "abc")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_trip_ends_are_summed_before_they_are_put_in_order(spark):
    day = T(2024, 3, 1)
    snapshots = spark.createDataFrame([("a", day.replace(hour=h)) for h in (6, 12)], "station_id string, time timestamp")
    ends = [("a", day + dt.timedelta(minutes=m), m % 2, 1 - m % 2) for m in range(24 * 60)] + [("b", day, 1, 0)] * 9
    ends = spark.createDataFrame(ends, "station_id string, time timestamp, departures int, arrivals int")
    got = {tuple(r) for r in planning.sums_at_snapshots(ends, snapshots).collect()}
    assert got == {("a", day.replace(hour=6), 180, 181), ("a", day.replace(hour=12), 180, 180),
                   ("a", day.replace(hour=23, minute=59), 360, 359), ("b", day, 9, 0)}


def test_trip_ends_are_brought_to_the_snapshots_once(spark):
    day, days, hour = T(2024, 3, 1), dt.timedelta(days=1), dt.timedelta(hours=1)
    status = status_rows(spark, [("a", 5, 1, day), ("a", None, 1, day + 2 * days), ("a", 2, 1, day + 2 * days + hour), ("a", 9, 1, None)])
    trips = [("1", "a", day + hour, "a", day + days), ("2", None, day + hour, "a", None), ("3", "a", day, "a", day + 3 * days)]
    balance = planning.reconcile_bike_balance(status, spark.createDataFrame(trips, TRIP), registry(spark, "ab"))
    assert sorted(map(tuple, balance.collect())) == [
        ("a", day, day + 2 * days, None, 1, 1, None), ("a", day + 2 * days, day + 2 * days + hour, None, 0, 0, None)]
    plan = balance._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate explode") == 2  # to match station ids, and to add the trip ends up


def test_forecast_beats_a_flat_one_and_knows_nothing_of_its_week(spark):
    rng = random.Random(3)
    trips = []
    for day in range(40):
        for station, rides in (("busy", 60), ("calm", 12)):
            for _ in range(rides):
                hour = rng.choice([8, 8, 8, 17, 17, 17, rng.randrange(24)])
                trips.append((str(len(trips)), station, T(2024, 5, 1, hour, 59) + dt.timedelta(days=day), "x", T(2024, 7, 1)))
    trips.append(("new", "opened in the last week", T(2024, 6, 9, 8), "x", T(2024, 7, 1)))
    got = planning.station_demand_forecast(spark.createDataFrame(trips, TRIP)).collect()
    first = T(2024, 6, 3)
    assert {(r.station_id, r.hour) for r in got} == {(s, first + dt.timedelta(hours=h)) for s in ("busy", "calm") for h in range(168)}
    assert len(got) == 2 * 168
    for r in got:
        assert r.departures == sum(s == r.station_id and r.hour <= t < r.hour + dt.timedelta(hours=1) for _, s, t, _, _ in trips)
    flat = {"busy": 60 / 24, "calm": 12 / 24}
    assert (sum((r.predicted - r.departures) ** 2 for r in got)
            < 0.5 * sum((flat[r.station_id] - r.departures) ** 2 for r in got))
    other = [t for t in trips if t[2] < first] + [("last", "calm", T(2024, 6, 9, 3), "x", T(2024, 7, 1))]
    again = planning.station_demand_forecast(spark.createDataFrame(other, TRIP)).collect()
    assert {(r.station_id, r.hour): round(r.predicted, 9) for r in again} == {
        (r.station_id, r.hour): round(r.predicted, 9) for r in got}


def test_forecast_without_trips(spark):
    assert planning.station_demand_forecast(spark.createDataFrame([], TRIP)).count() == 0
