"""Planning: where stations run short, which bikes to move, and how demand is spread over hours and stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import weekday_monday_first
from velomart.operators.clusters import groups_by_shares
from velomart.operators.keyed import first_per_key, least_per_key
from velomart.operators.spatial import great_circle_km
from velomart.operators.transport import cheapest_moves
from velomart.plans import silver
from velomart.plans.quality import trip_station_match
from velomart.session import use_utc
from velomart.sources import LandedTables


def with_registry_ids(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """``counts`` with each trip ``station_id`` replaced by the registry's spelling; unmatched ids stay."""
    ids = counts.select(F.col("station_id").alias("start_station_id"), F.lit(None).cast("string").alias("end_station_id"))
    known = (trip_station_match(ids.distinct(), registry).where("matched")
             .select(F.col("trip_station_id").alias("station_id"), "registry_id"))
    # Not more than a few spellings for each registry station, so no row of ``counts`` has to move.
    return (counts.join(F.broadcast(known), "station_id", "left")
            .withColumn("station_id", F.coalesce("registry_id", "station_id")).drop("registry_id"))


def station_rebalancing_needs(status: DataFrame, trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: shares of snapshots without bikes or docks, and mean departures.

    The mean is over all calendar dates of the months in which trips started.  Trips are counted
    by station and hour before ids are matched, so a hub's trips never meet in one task.
    """
    supply = (status.where("station_id IS NOT NULL AND last_updated IS NOT NULL")
              .groupBy("station_id", F.hour("last_updated").alias("hour"))
              .agg(F.count("*").alias("snapshots"), F.count_if(F.col("num_bikes_available") == 0).alias("empty"),
                   F.count_if(F.col("num_docks_available") == 0).alias("full")))
    starts = (trips.groupBy(F.col("start_station_id").alias("station_id"), F.hour("started_at").alias("hour"))
              .agg(F.count("*").alias("departures")))
    demand = (with_registry_ids(starts, registry).groupBy("station_id", "hour")
              .agg(F.sum("departures").alias("departures")))
    months = trips.select(F.last_day("started_at").alias("month_end")).distinct()
    days = months.agg(F.sum(F.dayofmonth("month_end"))).scalar()
    return supply.join(demand, ["station_id", "hour"], "full").select(
        "station_id", "hour", F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        (F.col("empty") / F.col("snapshots")).alias("empty_share"), (F.col("full") / F.col("snapshots")).alias("full_share"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce(F.col("departures") / days, F.lit(0.0)).alias("mean_departures"))


def sums_at_snapshots(ends: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Departures and arrivals added up at the first snapshot of their station and day that is not before them.

    Those after the last snapshot of a day are added up at the latest of their own times.
    """
    day = F.to_date("time")
    times = snapshots.groupBy("station_id", day.alias("day")).agg(F.array_sort(F.collect_list("time")).alias("times"))
    reached = F.get(F.filter("times", lambda snapshot: snapshot >= F.col("time")), F.lit(0))
    return (ends.withColumn("day", day).join(times, ["station_id", "day"], "left").withColumn("reached", reached)
            .groupBy("station_id", "day", "reached")
            .agg(F.max("time").alias("latest"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
            .select("station_id", F.coalesce("reached", "latest").alias("time"), "departures", "arrivals"))


def reconcile_bike_balance(status: DataFrame, trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Between two snapshots of a station: the change in bikes, its trips, and what the trips leave unexplained.

    A trip end belongs to the first snapshot at or after it.  Trip ends are first added up by the snapshot of
    their day that they belong to, so only sums are put in order with the snapshots.  That is done per
    station and day; one summary row per day links the days, so no task sorts a station's whole history.
    """
    ends = (trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("time"),
                 F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("time"),
                 F.lit(0).alias("departures"), F.lit(1).alias("arrivals")))).alias("end")).select("end.*"))
    # The condition on days is what joining by day asks for; stated here, all uses share one shuffle of the snapshots.
    snapshots = (status.where("station_id IS NOT NULL AND last_updated IS NOT NULL AND to_date(last_updated) IS NOT NULL")
                 .select("station_id", F.col("last_updated").alias("time"),
                         F.struct(F.col("last_updated").alias("time"),
                                  F.col("num_bikes_available").cast("bigint").alias("bikes")).alias("snapshot")))
    # Brought together once, for the summaries of days and for the spans within them.
    events = (sums_at_snapshots(with_registry_ids(ends, registry), snapshots).unionByName(snapshots, allowMissingColumns=True)
              .withColumn("day", F.to_date("time")).where("station_id IS NOT NULL AND day IS NOT NULL")
              .repartition("station_id", "day"))
    counts = ("departures", "arrivals")
    moments = events.groupBy("station_id", "day", "time").agg(
        F.max("snapshot").alias("to"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])

    # Trip ends after the last snapshot of their day wait for the first one of a later day.  ``waiting`` adds up those of all
    # days before; what had been added up by the last day with snapshots belongs to earlier spans.
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    waiting = F.struct(*[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(c) for c in counts])
    days = (moments.groupBy("station_id", "day")
            .agg(F.max("to").alias("last"), *[F.sum(F.when(F.col("to").isNull(), F.col(c))).alias(c) for c in counts])
            .select("station_id", "day", "last", waiting.alias("waiting"))
            .withColumn("linked", F.last(F.when(F.col("last").isNotNull(), F.struct("last", "waiting")), ignorenulls=True).over(earlier_days))
            .select("station_id", "day", F.col("linked.last").alias("day_before"),
                    *[(F.col(f"waiting.{c}") - F.col(f"linked.waiting.{c}")).alias(f"late_{c}") for c in counts]))

    in_day = Window.partitionBy("station_id", "day").orderBy("time")
    first_of_day = F.col("before").isNull()
    spans = (moments.where("to IS NOT NULL").withColumn("before", F.lag("to").over(in_day)).join(days, ["station_id", "day"])
             .select("station_id", "to", F.coalesce("before", "day_before").alias("from"),
                     *[(F.col(c) + F.when(first_of_day, F.col(f"late_{c}")).otherwise(0)).alias(c) for c in counts])
             .where("`from` IS NOT NULL"))
    change = F.col("to.bikes") - F.col("from.bikes")
    return spans.select("station_id", F.col("from.time").alias("from_time"), F.col("to.time").alias("to_time"),
                        change.alias("bikes_change"), "departures", "arrivals",
                        (change - F.col("arrivals") + F.col("departures")).alias("unexplained"))


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Hourly departures per station in the last seven days of ``trips``, next to a forecast from earlier trips.

    The forecast is a station's mean departures per hour, times the usual share of that hour of day
    over all stations, times how the last four weeks compare with the whole time before.  The
    latter two lean towards one where trips are few.  Every station with an earlier trip has a row
    for each of the 168 hours.
    """
    counts = (trips.groupBy(F.col("start_station_id").alias("station_id"), F.date_trunc("hour", "started_at").alias("hour"))
              .agg(F.count("*").alias("departures")))
    last_day = trips.agg(F.max(F.to_date("started_at"))).scalar()
    first_day = F.date_sub(last_day, 6)
    day = F.to_date("hour")
    past = counts.where(day < first_day)
    daily = past.groupBy(day.alias("day")).agg(F.sum("departures").alias("departures"))
    recent = F.col("day") >= F.date_sub(first_day, 28)
    mean = F.avg("departures")
    trend = (F.coalesce(F.sum(F.when(recent, F.col("departures"))), F.lit(0)) + 7 * mean) / ((F.count_if(recent) + 7) * mean)
    days, trend = daily.agg(F.count("*")).scalar(), daily.agg(trend).scalar()
    total = daily.agg(F.sum("departures")).scalar()
    usual = past.groupBy(F.hour("hour").alias("hour_of_day")).agg(
        (24 * (F.sum("departures") + 24) / (total + 24 * 24)).alias("share"))
    week = (past.groupBy("station_id").agg(F.sum("departures").alias("earlier"))
            .withColumn("hour", F.explode(F.sequence(first_day.cast("timestamp"), last_day.cast("timestamp") + F.expr("INTERVAL 23 HOURS"),
                                                     F.expr("INTERVAL 1 HOUR"))))
            .withColumn("hour_of_day", F.hour("hour")))
    share = F.coalesce("share", 24 * 24 / (total + 24 * 24))
    return (week.join(usual, "hour_of_day", "left").join(counts, ["station_id", "hour"], "left")
            .select("station_id", "hour", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
                    (F.col("earlier") / (24 * days) * share * trend).alias("predicted")))


def located(registry: DataFrame) -> DataFrame:
    """Registry stations whose place is known."""
    return registry.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id", "lat", "lon")


#: Distances computed at once; bounds the memory of a task.
DISTANCES_AT_ONCE = 2_000_000


def _nearest_with_bikes(snapshot: pd.DataFrame) -> pd.DataFrame:
    """For each empty station of one snapshot, the nearest with a bike; distances equal to the micrometre tie."""
    empty = snapshot[snapshot["bikes"] == 0]
    supplied = snapshot[(snapshot["bikes"] > 0) & snapshot["last_updated"].notna()].sort_values("station_id")
    found = empty[["station_id", "last_updated"]].assign(nearest_station_id=None, distance_km=np.nan)
    if len(supplied) and len(empty):
        ids, nearest, distance = supplied["station_id"].to_numpy(), [], []
        step = max(1, DISTANCES_AT_ONCE // len(supplied))
        for start in range(0, len(empty), step):
            block = empty.iloc[start:start + step]
            km = great_circle_km(block["lat"].to_numpy(), block["lon"].to_numpy(), supplied["lat"].to_numpy(), supplied["lon"].to_numpy())
            best = km.round(9).argmin(axis=1)
            nearest.extend(ids[best])
            distance.extend(km[np.arange(len(block)), best])
        found["nearest_station_id"], found["distance_km"] = nearest, distance
    return found


def nearest_bikes_when_empty(status: DataFrame, registry: DataFrame) -> DataFrame:
    """For each time a station had no bikes: the nearest station that had one in the same snapshot, and how far it was.

    A snapshot has one row for each station at most, so it fits into a task whatever the length of the
    history.  Its distances are compared there in blocks and never become rows.
    """
    reports = (status.select("station_id", "last_updated", F.col("num_bikes_available").alias("bikes")).where("bikes >= 0")
               .join(located(registry), "station_id"))
    return reports.groupBy("last_updated").applyInPandas(
        _nearest_with_bikes, "station_id string, last_updated timestamp, nearest_station_id string, distance_km double")


def _region_moves(stations: pd.DataFrame) -> pd.DataFrame:
    """The cheapest moves that bring the stations of one region towards their goals."""
    surplus = stations["bikes"] - (stations["bikes"] + stations["docks"]) // 2
    stations = stations.assign(surplus=surplus).sort_values("station_id")
    senders, receivers = stations[stations["surplus"] > 0], stations[stations["surplus"] < 0]
    km = great_circle_km(*(side[c].to_numpy() for side in (senders, receivers) for c in ("lat", "lon")))
    moves = cheapest_moves(senders["surplus"].to_numpy(), -receivers["surplus"].to_numpy(), km)
    giver, taker = np.nonzero(moves)
    return pd.DataFrame({
        "region_id": stations["region_id"].iloc[0], "from_station_id": senders["station_id"].to_numpy()[giver],
        "to_station_id": receivers["station_id"].to_numpy()[taker], "bikes": moves[giver, taker], "distance_km": km[giver, taker]})


def plan_bike_moves(polls: DataFrame, registry: DataFrame) -> DataFrame:
    """Bikes to drive between the stations of each region, by its newest snapshot, with the least hauling.

    A station should hold half as many bikes as it has bikes and docks.  Regions are planned
    independently, each in one task, which holds the stations of a single document.
    """
    newest = first_per_key(polls.where(F.array_size("data.stations") > 0), ["region_id"],
                           [F.col("last_updated").desc_nulls_last(), F.desc("file_name")])
    reports = least_per_key(silver.valid_status(newest, "region_id"), ["region_id", *silver.STATUS_KEY])
    counted = reports.select("region_id", "station_id", F.col("num_bikes_available").cast("bigint").alias("bikes"),
                             F.col("num_docks_available").cast("bigint").alias("docks")).where("bikes >= 0 AND docks >= 0")
    return counted.join(located(registry), "station_id").groupBy("region_id").applyInPandas(
        _region_moves, "region_id string, from_station_id string, to_station_id string, bikes long, distance_km double")


def station_demand_groups(trips: DataFrame, groups: int = 5) -> DataFrame:
    """Group stations by the hours at which their trips start, working days apart from weekends.

    Trips are counted by station and hour first, so a hub is as small as any other station from then on.
    """
    weekend = (weekday_monday_first("started_at") > 5).cast("int")
    counts = trips.groupBy(F.col("start_station_id").alias("key"), (weekend * 24 + F.hour("started_at")).alias("slot")).count()
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "count")))
    profiles = counts.groupBy("key").agg(by_slot.alias("by_slot")).select(
        "key", F.transform(F.sequence(F.lit(0), F.lit(47)), lambda slot: F.coalesce(F.col("by_slot")[slot], F.lit(0))).alias("counts"))
    return groups_by_shares(profiles, groups).select(
        F.col("key").alias("station_id"), F.col("total").alias("departures"), "group_id", "distance")


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    return silver.clean_status(t.status_polls), silver.clean_trips(t.trip_records), t.station_registry


def run_station_rebalancing_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_rebalancing_needs(*_inputs(spark, tables_dir))


def run_reconcile_bike_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_bike_balance(*_inputs(spark, tables_dir))


def run_station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return station_demand_forecast(silver.clean_trips(LandedTables(spark, tables_dir).trip_records))


def run_nearest_bikes_when_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    return nearest_bikes_when_empty(silver.clean_status(t.status_polls), t.station_registry)


def run_plan_bike_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    return plan_bike_moves(t.status_polls, t.station_registry)


def run_station_demand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return station_demand_groups(silver.clean_trips(LandedTables(spark, tables_dir).trip_records))
