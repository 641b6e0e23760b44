"""Bike moves, nearest bikes and demand groups, on stations and rides made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np

from velomart import schemas
from velomart.operators.spatial import great_circle_km
from velomart.operators.transport import cheapest_moves
from velomart.plans import planning

T = dt.datetime
TRIP = "ride_id string, start_station_id string, started_at timestamp"


def haversine(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def registry(spark, places):
    rows = [(sid, sid, *(place or (None, None)), 10, None) for sid, place in places.items()]
    return spark.createDataFrame(rows, schemas.STATION_REGISTRY)


def test_cheapest_moves_equal_the_best_of_all_pairings():
    rng = np.random.default_rng(4)
    for _ in range(150):
        surplus, need = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        cost = rng.integers(0, 6, (len(surplus), len(need))).astype(float)
        moves = cheapest_moves(surplus, need, cost)
        assert (moves >= 0).all() and (moves.sum(1) <= surplus).all() and (moves.sum(0) <= need).all()
        assert moves.sum() == min(surplus.sum(), need.sum())
        givers, takers = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(need)), need)
        if len(givers) > len(takers):
            givers, takers, cost, moves = takers, givers, cost.T, moves.T
        least = {0: 0.0}  # sets of takers already served, by the cheapest way to serve them
        for giver in givers:
            after = {}
            for served, spent in least.items():
                for i, taker in enumerate(takers):
                    if not served >> i & 1:
                        key = served | 1 << i
                        after[key] = min(after.get(key, math.inf), spent + cost[giver, taker])
            least = after
        assert math.isclose((moves * cost).sum(), min(least.values()), abs_tol=1e-9)


def test_cheapest_moves_without_senders_or_receivers():
    none = np.array([], dtype=int)
    assert cheapest_moves(none, np.array([2]), np.zeros((0, 1))).shape == (0, 1)
    assert cheapest_moves(np.array([2]), none, np.zeros((1, 0))).shape == (1, 0)


def test_great_circle_over_the_date_line():
    km = great_circle_km(np.array([0.0]), np.array([179.5]), np.array([0.0, 0.0]), np.array([-179.5, 179.5]))
    assert np.allclose(km, [[math.radians(1) * 6371, 0.0]])


def poll(file_name, region, updated, stations):
    """A status document; each station is (id, bikes, docks)."""
    return (file_name, region, updated, 60, ([(sid, bikes, docks, "1", "1", 1_700_000_000) for sid, bikes, docks in stations],))


def test_moves_follow_the_newest_document_of_each_region(spark):
    places = {"a": (40.0, -74.0), "b": (40.0, -74.01), "c": (40.0, -74.02), "lost": None}
    polls = spark.createDataFrame([
        poll("1", "r1", 100, [("a", 0, 10), ("b", 10, 0)]),                      # older
        poll("2", "r1", 200, [("a", 9, 0), ("b", 4, 4), ("c", 0, 4), ("lost", 50, 0), ("new", 50, 0)]),
        poll("3", "r1", 300, []),                                                # lists nothing
        poll("2", "r2", 200, [("a", 0, 3), ("b", 5, 0), ("c", None, 9), ("c", -1, 9)]),
        poll("1", "r2", 200, [("a", 9, 0), ("b", 0, 9)]),                        # same time, lesser file name
        poll("1", "r3", None, [("a", 5, 5)])], schemas.STATUS_DOCUMENT)
    got = {tuple(r)[:4]: r.distance_km for r in planning.plan_bike_moves(polls, registry(spark, places)).collect()}
    # r1: a has 9 and wants 4, c has 0 and wants 2.  r2: b has 5 and wants 2, a has 0 and wants 1.
    assert set(got) == {("r1", "a", "c", 2), ("r2", "b", "a", 1)}
    assert math.isclose(got["r1", "a", "c", 2], haversine(places["a"], places["c"]), rel_tol=1e-9)


def test_nearest_bikes_match_a_search_of_all_stations(spark, monkeypatch):
    monkeypatch.setattr(planning, "DISTANCES_AT_ONCE", 50)
    rng = random.Random(8)
    places = {f"s{i}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(40)}
    places |= {"twin2": places["s0"], "twin1": places["s0"], "lost": None}
    times = [T(2024, 1, 1, h) for h in range(5)]
    bikes = {(s, t): rng.choice([0, 0, 3, None]) for s in [*places, "unregistered"] for t in times}
    bikes |= {("s0", times[0]): 0, ("twin1", times[0]): 2, ("twin2", times[0]): 2}
    bikes |= {(s, times[4]): 0 for s in places}                                  # nobody has a bike
    bikes |= {("s1", None): 0, ("s2", None): 4}
    status = spark.createDataFrame([(s, b, 1, t, t, None) for (s, t), b in bikes.items()], schemas.SILVER_STATUS)
    expected = {}
    for (station, time), count in bikes.items():
        if count == 0 and places.get(station):
            options = [(round(haversine(places[station], places[s]), 6), s) for (s, t), b in bikes.items()
                       if time and t == time and b and places.get(s)]
            expected[station, time] = min(options, default=(None, None))
    rows = planning.nearest_bikes_when_empty(status, registry(spark, places)).collect()
    assert len(rows) == len(expected)
    assert {(r.station_id, r.last_updated): (None if r.distance_km is None else round(r.distance_km, 6), r.nearest_station_id)
            for r in rows} == expected
    assert expected["s0", times[0]] == (0.0, "twin1") and expected["s1", times[4]] == (None, None)


def trips_of(spark, habits, rng):
    rows = []
    for station, (hours, weekend, rides) in habits.items():
        for _ in range(rides):
            day = T(2024, 6, 1 + rng.choice([0, 1])) if weekend else T(2024, 6, 3 + rng.randrange(5))
            rows.append((str(len(rows)), station, day + dt.timedelta(hours=rng.choice(hours))))
    return rows, spark.createDataFrame(rows, TRIP)


def test_demand_groups_find_stations_of_one_habit(spark):
    rng = random.Random(2)
    kinds = [([8, 9], False), ([17, 18], False), ([12, 13, 14], True), ([23, 0], True), ([11], False)]
    habits = {f"{kind}-{i}": (*kinds[kind], rng.choice([20, 50, 400])) for kind in range(5) for i in range(6)}
    rows, trips = trips_of(spark, habits, rng)
    got = planning.station_demand_groups(trips).collect()
    assert {r.station_id: r.departures for r in got} == Counter(station for _, station, _ in rows)
    assert len({(r.station_id[0], r.group_id) for r in got}) == 5 == len({r.group_id for r in got})

    def profile(stations):
        slots = Counter((t.weekday() > 4, t.hour) for _, s, t in rows if s in stations)
        return np.array([slots[end, hour] for end in (False, True) for hour in range(24)]) / slots.total()
    members = defaultdict(set)
    for r in got:
        members[r.group_id].add(r.station_id)
    centres = {g: profile(stations) for g, stations in members.items()}
    for r in got:
        away = {g: np.linalg.norm(profile({r.station_id}) - centre) for g, centre in centres.items()}
        assert math.isclose(r.distance, away[r.group_id], abs_tol=1e-9) and r.distance <= min(away.values()) + 1e-9
    again = planning.station_demand_groups(trips.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_demand_groups_of_few_stations(spark):
    assert planning.station_demand_groups(spark.createDataFrame([], TRIP)).count() == 0
    same = {str(i): ([8], False, 3) for i in range(7)}
    _, trips = trips_of(spark, same, random.Random(1))
    assert all(r.departures == 3 and r.distance == 0 for r in planning.station_demand_groups(trips).collect())
    five = {str(i): ([i], False, 1 if i else 500) for i in range(5)}
    _, trips = trips_of(spark, five, random.Random(1))
    assert {r.group_id for r in planning.station_demand_groups(trips).collect()} == set(range(5))
