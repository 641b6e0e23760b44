"""Properties: order and partitioning do not matter, increments add up to the whole, joins keep rows.

Every station, ride, document and reading below is made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velomart import schemas
from velomart.plans import marts, silver
from velomart.sinks.files import append_new_keys
from velomart.sinks.stored import read_or_empty

PROFILE = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

element = st.fixed_dictionaries({
    "station_id": st.sampled_from(["a", "b", None]),
    "num_bikes_available": st.integers(0, 3),
    "num_docks_available": st.one_of(st.none(), st.integers(0, 3)),
    "is_installed": st.sampled_from(["1", "true", "0", None]),
    "is_renting": st.sampled_from(["1", "TRUE ", "false"]),
    "last_reported": st.sampled_from([0, 86400, 1704153600, 1704153601]),
})
document = st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.sampled_from([1704153660, 1704157260]),
                     st.lists(element, max_size=4))


def frame(spark, docs):
    rows = [(name, "r000", t, 60, {"stations": stations}) for name, t, stations in docs]
    return spark.createDataFrame(rows, schemas.STATUS_DOCUMENT)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@PROFILE
@given(docs=st.lists(document, min_size=1, max_size=6), parts=st.integers(1, 5))
def test_status_cleaning_ignores_order_and_partitioning(spark, docs, parts):
    forward = silver.clean_status(frame(spark, docs))
    backward = silver.clean_status(frame(spark, list(reversed(docs))).repartition(parts))
    assert as_set(forward) == as_set(backward)


@PROFILE
@given(docs=st.lists(document, min_size=1, max_size=6), cut=st.integers(0, 6))
def test_incremental_appends_equal_the_full_clean(spark, tmp_path_factory, docs, cut):
    # every copy of a key sits in one snapshot time, so batches split by time never disagree
    path = str(tmp_path_factory.mktemp("silver"))
    times = sorted({t for _, t, _ in docs})
    first = [d for d in docs if d[1] in times[:cut % (len(times) + 1)]]
    rest = [d for d in docs if d not in first]
    keys = ["station_id", "last_updated"]
    for batch in (first, rest, first):
        if batch:
            append_new_keys(spark, silver.clean_status(frame(spark, batch)), f"{path}/s", keys, "dt",
                            schema=schemas.SILVER_STATUS)
    stored = read_or_empty(spark, f"{path}/s", schemas.SILVER_STATUS)
    assert as_set(stored) == as_set(silver.clean_status(frame(spark, docs)).select(*stored.columns))


@PROFILE
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=8))
def test_station_lookup_keeps_every_status_row(spark, rows):
    day = dt.date(2024, 1, 1)
    status = spark.createDataFrame(
        [(sid, bikes, 1, dt.datetime(2024, 1, 1, 1), day) for sid, bikes in rows],
        "station_id string, num_bikes_available int, num_docks_available int, last_reported timestamp, dt date")
    stations = spark.createDataFrame([("a", "A", 1.0, 2.0, 3, None), ("b", "B", 9.0, 9.0, 3, None)],
                                     "station_id string, station_name string, lat double, lng double, "
                                     "capacity int, updated_at timestamp")
    weather = spark.createDataFrame([(1.0, 2.0, 5.0, 0.0, 1.0, day)],
                                    "lat double, lng double, temperature double, precipitation double, "
                                    "wind_speed double, dt date")
    assert marts.int_status_enriched(status, stations, weather).count() == len(rows)
