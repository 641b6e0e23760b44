"""Operational, demand and weather reports over silver.

These feed the three dashboards (operations, weather and demand, balance
history) and the station history.  Aggregations pre-aggregate before any join
so the big trip and status tables are shuffled at most once, already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import weekday_monday_first
from velomart.operators.asof import asof_join
from velomart.operators.keyed import least_per_key
from velomart.operators.runs import flagged_runs
from velomart.operators.spatial import nearest_point
from velomart.plans import marts, silver
from velomart.session import use_utc
from velomart.sources import LandedTables

# Fallback weather point when no registry station is located (central New York City).
FALLBACK_CENTROID = (40.7128, -74.0060)

# A weather point serves a station within this many degrees in both coordinates.
WEATHER_POINT_TOLERANCE = 0.1
# A reading older than this no longer describes a snapshot.
WEATHER_MAX_AGE_SECONDS = 6 * 3600
# A report more than this many seconds older than its snapshot is stale.
STALE_AFTER_SECONDS = 3600
# Routes kept per month in the busiest-routes report.
TOP_ROUTES = 10


# ---------------------------------------------------------------- weather

def weather_centroid(registry: DataFrame) -> DataFrame:
    """Mean coordinates of located stations, or the fallback pair when either mean is NULL."""
    means = registry.where(F.col("lat").isNotNull()).agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    return means.select(
        F.when(missing, F.lit(FALLBACK_CENTROID[0])).otherwise(F.col("lat")).alias("lat"),
        F.when(missing, F.lit(FALLBACK_CENTROID[1])).otherwise(F.col("lon")).alias("lon"),
    )


def weather_asof_status(status: DataFrame, registry: DataFrame, weather: DataFrame,
                        tolerance: float = WEATHER_POINT_TOLERANCE,
                        max_age_seconds: int = WEATHER_MAX_AGE_SECONDS) -> DataFrame:
    """Each status row with the latest reading of its station's nearest weather point.

    The reading is the newest at or before the snapshot, across midnight, and
    not older than ``max_age_seconds``.  Rows without a station, point or
    reading keep NULL weather.
    """
    points = nearest_point(registry, weather, tolerance, site_key="station_id")
    readings = weather.select(
        F.col("latitude").alias("weather_lat"), F.col("longitude").alias("weather_lng"),
        "latitude", "longitude", "observation_time", "temperature", "precipitation", "wind_speed")
    probe = status.select("station_id", "last_updated", "num_bikes_available").join(
        points, "station_id", "left")
    joined = asof_join(
        probe, ["point_lat", "point_lon"], "last_updated",
        readings, ["latitude", "longitude"], "observation_time", max_age_seconds,
        ["weather_lat", "weather_lng", "observation_time", "temperature", "precipitation", "wind_speed"])
    return joined.select("station_id", "last_updated", "num_bikes_available", "weather_lat",
                         "weather_lng", "observation_time", "temperature", "precipitation", "wind_speed")


def hourly_readings(flattened: DataFrame) -> DataFrame:
    """One hourly reading per point and hour from flattened hourly documents.

    Documents overlap, so an hour can appear more than once; the least
    (temperature, precipitation, wind_speed), NULLs last, is kept.
    """
    rows = flattened.where(F.col("observation_time").isNotNull()).select(
        "latitude", "longitude", F.date_trunc("hour", "observation_time").alias("hour"),
        "temperature", "precipitation", "wind_speed")
    return least_per_key(rows, ["latitude", "longitude", "hour"], ["temperature", "precipitation", "wind_speed"])


def status_hourly_weather(status: DataFrame, registry: DataFrame, flattened: DataFrame,
                          tolerance: float = WEATHER_POINT_TOLERANCE) -> DataFrame:
    """Each status row with the hourly reading of its snapshot hour at its station's nearest hourly point.

    The point is chosen as in ``weather_asof_status``; the match is an
    equi-join on (point, hour).  Rows without a station, point or reading
    keep NULL weather.
    """
    readings = hourly_readings(flattened)
    points = nearest_point(registry, readings, tolerance, site_key="station_id")
    probe = status.select("station_id", "last_updated", "num_bikes_available",
                          F.date_trunc("hour", "last_updated").alias("hour")).join(points, "station_id", "left")
    r = readings.alias("r")
    joined = probe.alias("p").join(
        r, (F.col("p.point_lat") == F.col("r.latitude")) & (F.col("p.point_lon") == F.col("r.longitude"))
        & (F.col("p.hour") == F.col("r.hour")), "left")
    return joined.select(
        "p.station_id", "p.last_updated", "p.num_bikes_available",
        F.col("r.latitude").alias("weather_lat"), F.col("r.longitude").alias("weather_lng"),
        F.col("r.hour").alias("weather_hour"), "r.temperature", "r.precipitation", "r.wind_speed")


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Per grid point and day: readings, temperature range and mean, total rain, peak wind."""
    return weather.groupBy("latitude", "longitude", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("mean_temp"),
        F.sum("precipitation").alias("total_precipitation"),
        F.max("wind_speed").alias("max_wind"),
    )


def trips_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per hour by rain (wet, dry, unknown) and 5-degree temperature band.

    Trips are counted per hour before the join, so only one row per hour
    meets the weather.
    """
    hour_weather = weather.groupBy(F.date_trunc("hour", "observation_time").alias("hour")).agg(
        F.avg("temperature").alias("mean_temp"), F.sum("precipitation").alias("rain_mm"))
    trip_hours = trips.groupBy(F.date_trunc("hour", "started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    joined = trip_hours.join(hour_weather, "hour", "left")
    rain = (F.when(F.col("rain_mm") > 0, F.lit("wet"))
             .when(F.col("rain_mm") == 0, F.lit("dry")).otherwise(F.lit("unknown")))
    band = (F.floor(F.col("mean_temp") / 5) * 5).cast("bigint")
    return joined.groupBy(rain.alias("rain"), band.alias("temp_band")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("trips").cast("bigint").alias("trips"),
    ).withColumn("trips_per_hour", F.col("trips") / F.col("hours"))


# ---------------------------------------------------------------- status

def station_operations(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station: snapshots, latest fill ratio, and shares of empty, full and stale snapshots."""
    n = F.count(F.lit(1))
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    age = F.unix_seconds("last_updated") - F.unix_seconds("last_reported")
    per_station = status.groupBy("station_id").agg(
        n.alias("snapshots"),
        F.max("last_updated").alias("latest_time"),
        F.max_by(F.struct(bikes.alias("b"), docks.alias("d")), F.col("last_updated")).alias("latest"),
        (F.count_if(bikes == 0) / n).alias("empty_share"),
        (F.count_if(docks == 0) / n).alias("full_share"),
        (F.count_if(age > STALE_AFTER_SECONDS) / n).alias("stale_share"),
    )
    total = F.col("latest.b") + F.col("latest.d")
    names = registry.select("station_id", F.col("name").alias("station_name"))
    return per_station.join(names, "station_id", "left").select(
        "station_id", "station_name", "snapshots", "latest_time",
        F.when(total != 0, F.col("latest.b") / total).alias("latest_fill"),
        "empty_share", "full_share", "stale_share",
    )


def station_availability_hourly(status: DataFrame) -> DataFrame:
    """Bikes available per station and UTC hour: snapshots, mean, min, max, and least docks."""
    return status.groupBy("station_id", F.date_trunc("hour", "last_updated").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("num_bikes_available").alias("mean_bikes"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.min("num_docks_available").alias("min_docks"),
    )


def station_daily_utilization(status: DataFrame) -> DataFrame:
    """Per station and day: snapshots, mean fill ratio, empty and full snapshots, bike range.

    The fill ratio of a snapshot is bikes / (bikes + docks); snapshots with no
    bikes and no docks have none and are left out of the mean.
    """
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    total = bikes + docks
    return status.groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg(F.when(total != 0, bikes / total)).alias("mean_fill"),
        F.count_if(bikes == 0).alias("empty_snapshots"),
        F.count_if(docks == 0).alias("full_snapshots"),
        F.min(bikes).alias("min_bikes"),
        F.max(bikes).alias("max_bikes"),
    )


def empty_station_episodes(status: DataFrame) -> DataFrame:
    """Maximal runs of consecutive empty snapshots per station, and when bikes came back.

    Runs are found per station and day in parallel and stitched across
    midnight, so a station with a very long history is never sorted in one task.
    """
    empty = (F.col("num_bikes_available") == 0).alias("empty")
    episodes = flagged_runs(status.select("station_id", "last_updated", empty),
                            "station_id", "last_updated", "empty")
    return episodes.select("station_id", "started", "ended", "snapshots", "recovered_at")


def capacity_violations(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Status reports whose bikes plus docks exceed the registry capacity of a known station."""
    occupied = (F.col("num_bikes_available").cast("bigint")
                + F.col("num_docks_available").cast("bigint"))
    caps = registry.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    return status.join(caps, "station_id").where(occupied > F.col("capacity")).select(
        "station_id", "last_updated", occupied.alias("occupied"), "capacity")


def unknown_status_stations(status: DataFrame, dim: DataFrame) -> DataFrame:
    """Station ids reporting status that the station dimension lacks, with report counts."""
    unknown = status.join(dim.select("station_id"), "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
    )


# ---------------------------------------------------------------- trips

def _year_month(col: str = "started_at"):
    return F.year(col).alias("trip_year"), F.month(col).alias("trip_month")


def od_flows_monthly(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per start id, end id and start month, round trips included."""
    return trips.groupBy("start_station_id", "end_station_id", *_year_month()).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration_sec").alias("avg_duration_sec"))


def top_routes_monthly(flows: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` busiest routes of each month, ties by start then end id.

    The rank filter becomes a group limit applied before the shuffle as well
    as after, so each month's full route list never lands in one task.
    """
    w = Window.partitionBy("trip_year", "trip_month").orderBy(
        F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc())
    ranked = flows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trip_year", "trip_month", F.col("rank").cast("int"), "start_station_id",
                         "end_station_id", "trips")


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals, net and running net per station and day.

    Both trip ends come out of one pass as signed events and are aggregated
    once; the running total is a window over a station's days, which stay few.
    """
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    daily = ends.groupBy("station_id", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    w = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    net = F.col("arrivals") - F.col("departures")
    return daily.select("station_id", "day", "departures", "arrivals", net.alias("net"),
                        F.sum(net).over(w).alias("running_net"))


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and UTC hour, with the net change.

    Each trip is a departure in the hour of its start at its start station and
    an arrival in the hour of its end at its end station; both ends come from
    one pass over the trips and are aggregated once.
    """
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.date_trunc("hour", "started_at").alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.date_trunc("hour", "ended_at").alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    return ends.groupBy("station_id", "hour").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"),
    ).withColumn("net", F.col("arrivals") - F.col("departures"))


def hourly_departure_profile(trips: DataFrame) -> DataFrame:
    """Mean departures per start station, weekday (1 = Monday) and hour of day.

    ``days`` counts the calendar dates of that weekday in every (year, month)
    present in the trips; that table has at most seven rows.
    """
    departures = trips.groupBy(
        "start_station_id",
        weekday_monday_first("started_at").alias("weekday"),
        F.hour("started_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    first_days = trips.select(F.trunc(F.to_date("started_at"), "month").alias("m")).distinct()
    calendar = first_days.select(F.explode(F.sequence("m", F.last_day("m"))).alias("d"))
    days = calendar.groupBy(weekday_monday_first("d").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"))
    return departures.join(F.broadcast(days), "weekday").select(
        "start_station_id", "weekday", "hour", "departures", "days",
        (F.col("departures") / F.col("days")).alias("mean_departures"))


def rideable_mix_monthly(trips: DataFrame) -> DataFrame:
    """Trips and total minutes per start month, bike type and rider type."""
    return trips.groupBy(*_year_month(), "rideable_type", "member_casual").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("duration_sec") / 60.0).alias("total_minutes"))


def trip_duration_percentiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile duration per start station and month.

    Each group keeps a mergeable quantile sketch, so a hub's trips are
    summarised on the map side; ranks are within ``1 / accuracy`` of exact.
    """
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return trips.groupBy("start_station_id", *_year_month()).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q"),
    ).select("start_station_id", "trip_year", "trip_month", "trips",
             F.col("q")[0].alias("p50_sec"), F.col("q")[1].alias("p90_sec"))


def approx_active_stations_daily(trips: DataFrame) -> DataFrame:
    """Trips and approximate distinct start stations per start day (2% standard error)."""
    return trips.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("start_station_id", 0.02).alias("active_stations"))


def station_versions(changes: DataFrame) -> DataFrame:
    """Every distinct version of each station with the interval during which it was current."""
    typed = silver.typed_station_changes(changes).where(F.col("updated_at").isNotNull())
    versions = least_per_key(typed, ["station_id", "updated_at"], ["name", "lat", "lon", "capacity"])
    w = Window.partitionBy("station_id").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(w)
    return versions.select(
        "station_id", F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"),
        "name", "lat", "lon", "capacity",
    ).withColumn("is_current", F.col("valid_to").isNull())


def trips_with_station_asof(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trip with the version of its start station current at its start time.

    Trips and versions of a station and day form one sequence, in which a trip takes the last
    version before it; the first trips of a day take the last version of earlier days.  The work
    grows with trips plus versions, and no task holds more than a day of a station.
    """
    t = trips.select("ride_id", "start_station_id", "started_at")
    version = F.struct(F.col("valid_from").alias("version_from"), F.col("name").alias("station_name"), "capacity")
    changes = versions.select(F.col("station_id").alias("start_station_id"), F.col("valid_from").alias("started_at"),
                              version.alias("version"))
    events = (t.withColumn("is_trip", F.lit(True))
              .unionByName(changes.withColumn("is_trip", F.lit(False)), allowMissingColumns=True)
              .withColumn("day", F.to_date("started_at")))
    in_day = Window.partitionBy("start_station_id", "day").orderBy("started_at", "is_trip")
    same_day = events.withColumn("version", F.last("version", ignorenulls=True).over(in_day)).where("is_trip")
    by_day = Window.partitionBy("start_station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("start_station_id", "day")
            .agg(F.max_by("version", F.when(~F.col("is_trip"), F.col("started_at"))).alias("newest"))
            .withColumn("earlier", F.last("newest", ignorenulls=True).over(by_day)).where("earlier IS NOT NULL"))
    current = F.coalesce("version", F.when(F.col("started_at").isNotNull(), F.col("earlier")))
    return (same_day.join(days, ["start_station_id", "day"], "left").withColumn("current", current)
            .select("ride_id", "start_station_id", "started_at", "current.version_from", "current.station_name",
                    "current.capacity"))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str) -> LandedTables:
    use_utc(spark)
    return LandedTables(spark, tables_dir)


def run_weather_centroid(spark, tables_dir):
    return weather_centroid(_tables(spark, tables_dir).station_registry)


def run_weather_asof_status(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return weather_asof_status(silver.clean_status(t.status_polls), t.station_registry,
                               silver.clean_weather(t.weather_current))


def run_status_hourly_weather(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status_hourly_weather(silver.clean_status(t.status_polls), t.station_registry,
                                 silver.flatten_hourly_weather(t.weather_hourly))


def run_weather_daily_summary(spark, tables_dir):
    return weather_daily_summary(silver.clean_weather(_tables(spark, tables_dir).weather_current))


def run_trips_by_weather(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return trips_by_weather(silver.clean_trips(t.trip_records), silver.clean_weather(t.weather_current))


def run_station_operations(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return station_operations(silver.clean_status(t.status_polls), t.station_registry)


def run_station_daily_utilization(spark, tables_dir):
    return station_daily_utilization(silver.clean_status(_tables(spark, tables_dir).status_polls))


def run_station_hourly_flow(spark, tables_dir):
    return station_hourly_flow(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_station_availability_hourly(spark, tables_dir):
    return station_availability_hourly(silver.clean_status(_tables(spark, tables_dir).status_polls))


def run_empty_station_episodes(spark, tables_dir):
    return empty_station_episodes(silver.clean_status(_tables(spark, tables_dir).status_polls))


def run_capacity_violations(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return capacity_violations(silver.clean_status(t.status_polls), t.station_registry)


def run_unknown_status_stations(spark, tables_dir):
    t = _tables(spark, tables_dir)
    dim = marts.dim_stations(marts.stg_stations(silver.clean_stations(t.station_changes)))
    return unknown_status_stations(silver.clean_status(t.status_polls), dim)


def run_od_flows_monthly(spark, tables_dir):
    return od_flows_monthly(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_top_routes_monthly(spark, tables_dir):
    return top_routes_monthly(run_od_flows_monthly(spark, tables_dir))


def run_station_net_flow(spark, tables_dir):
    return station_net_flow(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_hourly_departure_profile(spark, tables_dir):
    return hourly_departure_profile(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_rideable_mix_monthly(spark, tables_dir):
    return rideable_mix_monthly(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_trip_duration_percentiles(spark, tables_dir):
    return trip_duration_percentiles(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_approx_active_stations_daily(spark, tables_dir):
    return approx_active_stations_daily(silver.clean_trips(_tables(spark, tables_dir).trip_records))


def run_station_versions(spark, tables_dir):
    return station_versions(_tables(spark, tables_dir).station_changes)


def run_trips_with_station_asof(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return trips_with_station_asof(silver.clean_trips(t.trip_records), station_versions(t.station_changes))
