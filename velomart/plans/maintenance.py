"""Upkeep of stored tables: registry catch-up, audits, compaction and refreshes of changed days.

These jobs look at what is stored and change only what has to change.  Each can be run again at any
time; a second run over the same input changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart import schemas
from velomart.functions import from_utc_micros, null_safe_equal, stamp_instant
from velomart.operators.keyed import latest_per_key, least_per_key
from velomart.operators.quality import check_suite, not_null_checks
from velomart.plans import incremental, marts, silver
from velomart.plans.quality import checked_documents
from velomart.session import run_folder, use_utc
from velomart.sinks.days import NO_DAY, DayTable
from velomart.sinks.stored import read_or_empty
from velomart.sinks.versioned import VersionedTable
from velomart.sources import LandedTables

ATTRIBUTES = ["name", "lat", "lon", "capacity"]


# ---------------------------------------------------------------- registry

def catch_up_station_registry(registry: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all station documents to the registry in order; return it and the documents left out.

    Documents count in order of ``last_updated``, then of their file name.  Those without a feed time, or
    with a repeated id, a missing id or a missing name, are left out.  A document overwrites a station only if it is
    newer than the station's ``updated_at`` and brings other attributes, so unchanged stations keep their time.
    Nothing is deleted.

    Each step depends on the state before it, so a station's documents are folded one after the other.
    Only those that can matter get there: later than the registry, and not the mere repetition of the document
    before.  Repetitions are found within a day, so no task sorts the long history of a station.
    """
    checked = checked_documents(feed)
    usable = F.col("valid") & F.col("last_updated").isNotNull()
    listed = silver.flatten_station_information(checked.where(usable)).select(
        "station_id", "last_updated", "file_name", *ATTRIBUTES)
    known = registry.select("station_id", F.col("updated_at").alias("known_at"))
    later = listed.join(known, "station_id", "left").where("known_at IS NULL OR last_updated > known_at").drop("known_at")

    in_day = Window.partitionBy("station_id", F.to_date("last_updated")).orderBy("last_updated", "file_name")
    # After a document that is newer than the one before it, the station surely has that document's attributes.
    newer = F.coalesce(F.lag("last_updated").over(in_day) < F.col("last_updated"), F.lit(True))
    steps = later.withColumn("content", F.struct(*ATTRIBUTES)).withColumn("newer", newer)
    repeats = F.lag("content").over(in_day).eqNullSafe(F.col("content")) & F.lag("newer").over(in_day)
    steps = steps.withColumn("repeats", F.coalesce(repeats, F.lit(False))).where("NOT repeats")
    folded = steps.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("last_updated", "file_name", "content"))).alias("steps"))

    state = F.struct(F.col("r.station_id").isNotNull().alias("known"), F.struct(*[F.col(f"r.{c}") for c in ATTRIBUTES]).alias("content"),
                     F.col("r.updated_at").alias("updated_at"))

    def apply(now: Column, step: Column) -> Column:
        newer = now["updated_at"].isNull() | (step["last_updated"] > now["updated_at"])
        changed = ~now["known"] | newer & ~now["content"].eqNullSafe(step["content"])
        return F.when(changed, F.struct(F.lit(True).alias("known"), step["content"].alias("content"),
                                        step["last_updated"].alias("updated_at"))).otherwise(now)
    after = registry.alias("r").join(folded.alias("f"), F.col("r.station_id") == F.col("f.station_id"), "full_outer").select(
        F.coalesce("r.station_id", "f.station_id").alias("station_id"),
        F.when(F.col("steps").isNull(), state).otherwise(F.aggregate("steps", state, apply)).alias("now"))
    caught_up = after.select("station_id", *[F.col(f"now.content.{c}") for c in ATTRIBUTES], "now.updated_at")
    skipped = checked.where(~usable).select("file_name", "region_id", "last_updated", "repeated_ids", "null_names", "null_ids")
    return caught_up, skipped


def run_catch_up_station_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the landed registry up into a new version and return it; skipped documents are written beside it."""
    use_utc(spark)
    t = LandedTables(spark, tables_dir)
    folder = run_folder(spark, "catch-up-registry")
    registry, skipped = catch_up_station_registry(t.station_registry, t.station_feed)
    skipped.write.parquet(f"{folder}/rejected_documents")
    table = VersionedTable(spark, f"{folder}/registry")
    table.write(registry)
    return table.read(schemas.STATION_REGISTRY)


# ---------------------------------------------------------------- audit

def audit_table(feed: str, landed: Column | None, raw: DataFrame, valid: DataFrame, stored: DataFrame,
                keys: Sequence[str]) -> DataFrame:
    """Audit counts of one feed: is every key of the ``valid`` landed rows ``stored``, and each only once?

    ``landed`` counts the records of a ``raw`` row, 1 unless given.  Keys of both sides are counted together in one
    shuffle, NULL equal to NULL; copies of a key collapse before it.
    """
    both = (valid.select(*keys, F.lit(1).alias("is_valid"), F.lit(0).alias("is_stored"))
            .unionByName(stored.select(*keys, F.lit(0).alias("is_valid"), F.lit(1).alias("is_stored"))))
    counted = both.groupBy(*keys).agg(F.sum("is_valid").alias("valid"), F.sum("is_stored").alias("stored")).agg(
        F.sum("valid").alias("valid"), F.sum("stored").alias("stored"),
        F.count_if((F.col("valid") > 0) & (F.col("stored") == 0)).alias("missing_keys"),
        F.count_if(F.col("stored") > 1).alias("repeated_keys"))
    total = raw.agg(F.sum(F.lit(1) if landed is None else landed).cast("bigint").alias("landed"))
    return total.unionByName(counted, allowMissingColumns=True).withColumn("feed", F.lit(feed))


def audit_silver_tables(spark: SparkSession, t: LandedTables, silver_root: str) -> DataFrame:
    """Set the silver tables stored under ``silver_root`` against the landed rows: nothing lost, nothing twice."""
    stations = VersionedTable(spark, f"{silver_root}/stations").read(schemas.SILVER_STATIONS)
    if stations is None:
        stations = spark.createDataFrame([], schemas.SILVER_STATIONS)
    reports = F.coalesce(F.array_size("data.stations"), F.lit(0))
    parts = [
        audit_table("stations", None, t.station_changes, silver.typed_station_changes(t.station_changes), stations, silver.STATION_KEY),
        audit_table("status", reports, t.status_polls, silver.valid_status(t.status_polls),
                    read_or_empty(spark, f"{silver_root}/status", schemas.SILVER_STATUS), silver.STATUS_KEY),
        audit_table("trips", None, t.trip_records, silver.valid_trips(t.trip_records),
                    read_or_empty(spark, f"{silver_root}/trips", schemas.SILVER_TRIPS), silver.TRIP_KEY),
        audit_table("weather", None, t.weather_current, silver.valid_weather(t.weather_current),
                    read_or_empty(spark, f"{silver_root}/weather", schemas.SILVER_WEATHER), silver.WEATHER_KEY)]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    names = ["landed", "valid", "stored", "missing_keys", "repeated_keys"]
    summed = counts.groupBy("feed").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    return summed.select(
        "feed", "landed", (F.col("landed") - F.col("valid")).alias("rejected"), (F.col("valid") - F.col("stored")).alias("superseded"),
        "stored", "missing_keys", "repeated_keys", ((F.col("missing_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"))


def run_audit_silver_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver tables from the landed ones and audit what was stored."""
    use_utc(spark)
    t, root = LandedTables(spark, tables_dir), f"{run_folder(spark, 'audit-silver')}/silver"
    incremental.write_silver(spark, t, root)
    return audit_silver_tables(spark, t, root)


# ---------------------------------------------------------------- compaction

TARGET_BYTES = 128 << 20
PACKED = "packed"
#: Days rewritten by one job; bounds the size of its plan.
DAYS_AT_ONCE = 200


def day_name(dt: str = "dt") -> Column:
    """The text that names a row's day in a ``DayTable``."""
    return F.coalesce(F.col(dt).cast("string"), F.lit(NO_DAY))


def day_files(table: DayTable) -> DataFrame:
    """Per day: its rows, data files and bytes, and whether compaction wrote all of it."""
    files = (table.read().select(day_name().alias("day"), "_metadata.file_path", "_metadata.file_size")
             .groupBy("day", "file_path").agg(F.count("*").alias("rows"), F.first("file_size").alias("bytes")))
    return files.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"),
        F.every(F.contains("file_path", F.lit(f"part_of={PACKED}-"))).alias("packed"))


def file_counts(table: DayTable, days: Iterable[str]) -> Counter[str]:
    """The number of data files of some days, told by the names of the files; none is opened."""
    return Counter(unquote(file).split("/")[-2].removeprefix("dt=") for file in table.read(days).inputFiles())


def merged_days(table: DayTable, days: Mapping[str, tuple[Sequence[str], int]]) -> DataFrame:
    """The rows of some days, each given by its folders and the greatest number of tasks that may read it.

    No task reads two days, and no row is shuffled.
    """
    # Spark puts a union of single partitions into one task, unless a part has another layout; this part has no rows.
    apart = table.spark.createDataFrame(table.spark.sparkContext.emptyRDD(), table.schema)
    return reduce(DataFrame.union, [table.read_folders(folders).coalesce(tasks) for folders, tasks in days.values()], apart)


def compact_days(table: DayTable, target: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the days of ``table`` that have more files than their size calls for.

    A day gets one file for every ``target`` bytes at most.  Its files are read one after the other into the new one,
    so no row is shuffled.  The new files take the place of the old ones for all days at once,
    and only then are the old ones removed, so a crash leaves the table as it was.  Returns ``dt``, ``rows``,
    ``files_before`` and ``files_after``.
    """
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target)).cast("int")
    before = [(r.day, r.rows, r.files, r.needed if r.files > r.needed and not r.packed else 0)
              for r in day_files(table).withColumn("needed", needed).collect()]
    surplus = {day: wanted for day, _, _, wanted in before if wanted}
    after = {day: files for day, _, files, _ in before}
    if surplus:
        listed, staged = table.days(), {}
        for some in batched(sorted(surplus), DAYS_AT_ONCE):
            staged |= table.stage(merged_days(table, {day: (listed[day], surplus[day]) for day in some}), PACKED)
        table.commit(staged)
        table.remove_unlisted()
        after |= file_counts(table, surplus)
    found = table.spark.createDataFrame([(day, rows, files, after[day]) for day, rows, files, _ in before],
                                        "day string, rows long, files_before long, files_after long")
    return found.select(F.col("day").try_cast("date").alias("dt"), "rows", "files_before", "files_after")


def compact_silver_tables(tables: dict[str, DayTable], target: int = TARGET_BYTES) -> DataFrame:
    """Compact several tables; one row for each table and day."""
    parts = [compact_days(table, target).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_day_tables(spark: SparkSession, root: str) -> dict[str, DayTable]:
    """The silver tables that are stored by day, under ``root``."""
    found = {"status": schemas.SILVER_STATUS, "trips": schemas.SILVER_TRIPS, "weather": schemas.SILVER_WEATHER}
    return {name: DayTable(spark, f"{root}/{name}", schema) for name, schema in found.items()}


def run_compact_silver_tables(spark: SparkSession, tables_dir: str, appends: int = 3) -> DataFrame:
    """Store silver status, trips and weather in several appends, as hourly jobs do, and compact them."""
    use_utc(spark)
    t, folder = LandedTables(spark, tables_dir), run_folder(spark, "compact-silver")
    tables = silver_day_tables(spark, f"{folder}/silver")
    cleaned = {"status": silver.clean_status(t.status_polls), "trips": silver.clean_trips(t.trip_records),
               "weather": silver.clean_weather(t.weather_current)}
    for name, rows in cleaned.items():
        keys = {"status": silver.STATUS_KEY, "trips": silver.TRIP_KEY, "weather": silver.WEATHER_KEY}[name]
        rows = rows.withColumn("turn", F.pmod(F.hash(*keys), F.lit(appends)))
        rows.write.parquet(f"{folder}/cleaned/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{folder}/cleaned/{name}")
        for turn in range(appends):
            tables[name].append(stored.where(F.col("turn") == turn).drop("turn"))
    return compact_silver_tables(tables)


# ---------------------------------------------------------------- expiry

RETENTION = _dt.timedelta(days=7)


def replay_station_exports(table: VersionedTable, changes: DataFrame) -> _dt.datetime | None:
    """Store the silver station table as it was after each export, whose time is in its file name; returns the last one's.

    A row is current from its export until the first export with a better row for the station, so all versions
    follow from one pass over each station's different rows.  Rows whose file name has no time are left out.
    """
    stamp = F.unix_micros(stamp_instant("file_name")).alias("stamp")
    stamps = [s for s, in changes.select(stamp).where("stamp IS NOT NULL").distinct().orderBy("stamp").collect()]
    if not stamps:
        return None
    turns = table.spark.createDataFrame(list(enumerate(stamps)), "turn int, stamp long")
    rows = (silver.typed_station_changes(changes, "file_name").withColumn("stamp", stamp).join(turns, "stamp")
            .groupBy(*schemas.SILVER_STATIONS.names).agg(F.min("turn").alias("first")))
    better = (Window.partitionBy("station_id")
              .orderBy(F.col("updated_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ATTRIBUTES])
              .rowsBetween(Window.unboundedPreceding, -1))
    current = rows.withColumn("end", F.coalesce(F.min("first").over(better), F.lit(len(stamps)))).where("first < end")
    moments = [from_utc_micros(s).replace(tzinfo=_dt.timezone.utc) for s in stamps]
    table.write_history(current.select(*schemas.SILVER_STATIONS.names, F.explode(F.expr("sequence(first, end - 1)")).alias("turn")), moments)
    return moments[-1]


def expire_versions(table: VersionedTable, now: _dt.datetime, retention: _dt.timedelta = RETENTION) -> DataFrame:
    """Remove versions that no reader who started within ``retention`` before ``now`` can hold.

    Returns one row per version: ``version_time``, ``stations`` (its rows) and ``kept``.
    """
    found = [(v.since, v.rows, v.kept) for v in table.expire(now - retention)]
    report = table.spark.createDataFrame(found, "since long, stations long, kept boolean")
    return report.select(F.timestamp_micros("since").alias("version_time"), "stations", "kept")


def run_expire_station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed station exports as versions of the silver station table, then let old ones expire."""
    use_utc(spark)
    table = VersionedTable(spark, f"{run_folder(spark, 'expire-stations')}/silver/stations")
    last = replay_station_exports(table, LandedTables(spark, tables_dir).station_changes)
    return expire_versions(table, last or _dt.datetime.now(_dt.timezone.utc))


# ---------------------------------------------------------------- changed days

def _days_of(rows: DataFrame) -> set[str]:
    """The days that some rows fall on; there is one for each calendar day at most."""
    return {day for day, in rows.select(day_name()).distinct().collect()}


def _merge_days(table: DayTable, fresh: DataFrame, keys: Sequence[str], by: Sequence[str] | None = None) -> set[str]:
    """Merge cleaned rows into the days they fall on, one row for each key; returns those days."""
    days = _days_of(fresh)
    if days:
        table.commit(table.stage(least_per_key(table.read(days).unionByName(fresh), keys, by).hint("rebalance", "dt")))
    return days


def _merge_stations(table: VersionedTable, fresh: DataFrame) -> DataFrame:
    """Merge cleaned station versions into the station table; returns ids of stations whose name or place changed."""
    stored = table.read(schemas.SILVER_STATIONS)
    if stored is None:
        stored = fresh.limit(0)
    table.write(latest_per_key(stored.unionByName(fresh), silver.STATION_KEY, "updated_at", ATTRIBUTES))
    shown = F.struct("name", "lat", "lon")
    before, after = (df.select("station_id", shown.alias("shown")) for df in (stored, table.read(schemas.SILVER_STATIONS)))
    return (after.alias("a").join(before.alias("b"), null_safe_equal("a", "b", ["station_id"]), "left")
            .where(~F.col("a.shown").eqNullSafe(F.col("b.shown"))).select("a.station_id"))


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Per day: the number of rows, and sums of two hashes that tell any two collections of rows apart."""
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(20, 0)"))
    return rows.groupBy(day_name().alias("day")).agg(F.count("*").alias("rows"), total(0).alias("first"), total(1).alias("second"))


def refresh_changed_days(spark: SparkSession, warehouse: str, polls: DataFrame, readings: DataFrame, changes: DataFrame
                         ) -> DataFrame:
    """Take in landed rows of the three hourly feeds and rewrite the days of the status mart that they change.

    Status and weather are merged into the silver days they fall on.  These days may change in the mart, and so
    may those on which a renamed, moved or new station reports.  They alone are computed anew, and of them only the days whose
    rows differ are swapped.  The first run on an empty warehouse builds everything.

    Returns one row for each day of the mart: ``dt``, ``rows_before``, ``rows_after`` and ``rewritten``.  Missing station ids and
    days in the mart are counted in the verdict table.
    """
    tables = silver_day_tables(spark, f"{warehouse}/silver")
    stations = VersionedTable(spark, f"{warehouse}/silver/stations")
    status, weather = tables["status"], tables["weather"]
    # Cleaned once: the days are read from what is stored here, and so are the rows.
    days = _merge_days(status, silver.clean_status(polls).checkpoint(), silver.STATUS_KEY)
    days |= _merge_days(weather, silver.clean_weather(readings).checkpoint(), silver.WEATHER_KEY,
                        ["temperature", "precipitation", "wind_speed"])
    changed = _merge_stations(stations, silver.clean_stations(changes))
    days |= _days_of(status.read().join(changed, "station_id", "left_semi"))

    enriched = marts.int_status_enriched(
        marts.stg_status(status.read(days)), marts.stg_stations(stations.read(schemas.SILVER_STATIONS)), marts.stg_weather(weather.read(days)))
    mart = DayTable(spark, f"{warehouse}/gold/fct_station_status", marts.fct_station_status(enriched).schema)
    counted = {day: n for day, n in mart.read().groupBy(day_name()).count().collect()}
    staged = mart.stage(marts.fct_station_status(enriched).hint("rebalance", "dt"))
    old = {r.day: tuple(r) for r in _fingerprints(mart.read(days)).collect()}
    new = {r.day: tuple(r) for r in _fingerprints(mart.read_folders(f for folders in staged.values() for f in folders)).collect()}
    differing = {day for day in old.keys() | new.keys() if old.get(day) != new.get(day)}
    mart.commit({day: staged.get(day, []) for day in differing})
    for table in (status, weather, mart):
        table.remove_unlisted()

    verdicts = check_suite([not_null_checks(mart.read(), "fct_station_status", ["station_id", "dt"])])
    VersionedTable(spark, f"{warehouse}/gold/check_verdicts").write(verdicts)
    after = counted | {day: new[day][1] if day in new else 0 for day in differing}
    report = spark.createDataFrame([(day, counted.get(day, 0), rows, day in differing) for day, rows in after.items()],
                                   "day string, rows_before long, rows_after long, rewritten boolean")
    return report.select(F.col("day").try_cast("date").alias("dt"), "rows_before", "rows_after", "rewritten")


def newest_day(polls: DataFrame) -> Column:
    """Whether a row's ``file_name`` is stamped on the last day on which status was polled, or later."""
    last = polls.agg(F.max(F.to_date(stamp_instant("file_name")))).first()[0]
    return F.coalesce(stamp_instant("file_name") >= F.lit(last), F.lit(False))


def run_refresh_changed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the status mart without the newest day's files, then take these in."""
    use_utc(spark)
    t, warehouse = LandedTables(spark, tables_dir), run_folder(spark, "refresh-days")
    is_new = newest_day(t.status_polls)
    feeds = t.status_polls, t.weather_current, t.station_changes
    refresh_changed_days(spark, warehouse, *(feed.where(~is_new) for feed in feeds))
    return refresh_changed_days(spark, warehouse, *(feed.where(is_new) for feed in feeds))
