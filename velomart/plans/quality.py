"""Data-quality checks and profiles of the raw feeds and the marts.

Per-document measures use higher-order array functions on the document row,
so a feed is never exploded just to count inside its arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart import schemas
from velomart.functions import blank, epoch_instant, exact_duration_seconds, parse_trip_time, service_flag, stamp_instant
from velomart.operators.keyed import first_per_key, surplus_rows
from velomart.operators.quality import check_suite, not_null_checks, repeated_values, unique_check
from velomart.plans import marts, silver
from velomart.session import use_utc
from velomart.sources import LandedTables

# Reports older than their snapshot by more than this many seconds are stale.
STALE_AFTER_SECONDS = 3600
PLACEHOLDER_EPOCH = silver.PLACEHOLDER_EPOCH
# yyyyMM-tripdata_<n>.csv, the name of a monthly archive's CSV member.
MEMBER_PATTERN = r"^([0-9]{6})-tripdata_([0-9]+)\.csv$"
# A station id printed as <digits>.<digits>.
DOTTED_ID = r"^([0-9]+)\.([0-9]+)$"


# ---------------------------------------------------------------- marts

def mart_checks(dim: DataFrame, fct_status: DataFrame, fct_trips: DataFrame) -> DataFrame:
    """The six declared mart checks, one verdict row each."""
    return check_suite([
        unique_check(dim, "dim_stations", "station_id"),
        not_null_checks(dim, "dim_stations", ["station_id"]),
        not_null_checks(fct_status, "fct_station_status", ["station_id", "dt"]),
        not_null_checks(fct_trips, "fct_trips_monthly", ["start_station_name", "total_trips"]),
    ])


# ---------------------------------------------------------------- documents

def checked_documents(feed: DataFrame) -> DataFrame:
    """Station-information documents with their size, repeated ids, NULL names and ids, and validity."""
    stations = F.col("data.stations")
    n = F.coalesce(F.array_size(stations), F.lit(0))
    null_names = F.coalesce(F.array_size(F.filter(stations, lambda s: s["name"].isNull())), F.lit(0))
    null_ids = F.coalesce(F.array_size(F.filter(stations, lambda s: s["station_id"].isNull())), F.lit(0))
    repeated = F.coalesce(repeated_values(stations["station_id"]), F.lit(0))
    checked = feed.select(
        "*", n.cast("bigint").alias("stations"),
        repeated.cast("bigint").alias("repeated_ids"), null_names.cast("bigint").alias("null_names"),
        null_ids.cast("bigint").alias("null_ids"))
    return checked.withColumn(
        "valid", (F.col("repeated_ids") == 0) & (F.col("null_names") == 0) & (F.col("null_ids") == 0))


def feed_document_checks(feed: DataFrame) -> DataFrame:
    """Per station-information document: size, repeated ids, NULL names and ids, and validity."""
    return checked_documents(feed).select("file_name", "region_id", "stations", "repeated_ids", "null_names", "null_ids", "valid")


def out_of_service_counts(polls: DataFrame) -> DataFrame:
    """Per status document: reports, reports with a flag at 0, and reports with an unknown flag."""
    stations = F.col("data.stations")

    def off(s):
        return (service_flag(s["is_installed"]) == 0) | (service_flag(s["is_renting"]) == 0)

    def unknown(s):
        return service_flag(s["is_installed"]).isNull() | service_flag(s["is_renting"]).isNull()

    per_doc = polls.select(
        "file_name", "region_id", epoch_instant("last_updated").alias("snapshot_time"),
        F.coalesce(F.array_size(stations), F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce(F.array_size(F.filter(stations, lambda s: F.coalesce(off(s), F.lit(False)))),
                   F.lit(0)).cast("bigint").alias("out_of_service"),
        F.coalesce(F.array_size(F.filter(stations, unknown)), F.lit(0)).cast("bigint").alias("unknown_flags"),
    )
    # A file landed twice is the same document: its measures collapse here, after the arrays are gone.
    return per_doc.dropDuplicates()


def feed_freshness(polls: DataFrame) -> DataFrame:
    """Per region and poll day: documents, worst feed lag, repeated documents and stale reports."""
    stations = F.col("data.stations")
    lu = F.col("last_updated")

    def stale(s):
        return (s["last_reported"] > PLACEHOLDER_EPOCH) & (lu - s["last_reported"] > STALE_AFTER_SECONDS)

    docs = polls.select(
        "file_name", "region_id", "last_updated", stamp_instant("file_name").alias("polled_at"),
        F.coalesce(F.array_size(F.filter(stations, lambda s: F.coalesce(stale(s), F.lit(False)))),
                   F.lit(0)).alias("stale"),
    ).dropDuplicates()
    # Documents without a feed time repeat none; kept out of the window, they don't pile up in one task.
    first_poll = F.min("polled_at").over(Window.partitionBy("region_id", "last_updated"))
    marked = (docs.where(lu.isNotNull()).withColumn("repeated", F.col("polled_at") > first_poll)
              .unionByName(docs.where(lu.isNull()).withColumn("repeated", F.lit(False))))
    return marked.groupBy("region_id", F.to_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.max(F.unix_seconds("polled_at") - lu).alias("max_doc_lag_sec"),
        F.count_if("repeated").alias("repeated_docs"),
        F.sum("stale").cast("bigint").alias("stale_reports"),
    )


def surplus_station_keys(changes: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows beyond the first per station_id in the station export and in all status reports."""
    reports = polls.select(F.explode("data.stations.station_id").alias("station_id"))
    return surplus_rows(changes, "station_id").select(F.lit("station_changes").alias("source"), "*") \
        .unionByName(surplus_rows(reports, "station_id").select(F.lit("status_reports").alias("source"), "*"))


def feed_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column counts of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stations

def newest_documents(feed: DataFrame) -> DataFrame:
    """Each region's newest document: greatest last_updated, then greatest file_name.

    The choice is made on a slim projection and joined back by file name, so
    whole documents are not sorted.
    """
    slim = feed.select("region_id", "last_updated", "file_name")
    newest = first_per_key(slim, ["region_id"], [F.col("last_updated").desc_nulls_last(),
                                                 F.col("file_name").desc()])
    return feed.join(newest.select("file_name"), "file_name", "left_semi")


def listed_stations(docs: DataFrame) -> DataFrame:
    """Elements of station documents with their document and position; the first listing per document."""
    elems = docs.select("file_name", "region_id", "last_updated",
                        F.posexplode("data.stations").alias("pos", "s"))
    elems = elems.select("file_name", "region_id", "last_updated", "pos", "s.*")
    return first_per_key(elems, ["file_name", "station_id"], [F.col("pos").asc()])


def registry_feed_drift(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Stations added to, missing from, or changed against each region's newest document."""
    listed = listed_stations(newest_documents(feed)).where(F.col("station_id").isNotNull())
    fed = first_per_key(listed, ["station_id"], [F.col("last_updated").desc_nulls_last(),
                                                 F.col("file_name").desc(), F.col("pos").asc()])
    f = fed.select("station_id", "name", "lat", "lon", "capacity").alias("f")
    r = registry.select("station_id", "name", "lat", "lon", "capacity").alias("r")
    joined = r.join(f, F.col("r.station_id") == F.col("f.station_id"), "full_outer")
    fields = ["name", "lat", "lon", "capacity"]
    differing = F.filter(
        F.array(*[F.when(~F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull())
    in_r, in_f = F.col("r.station_id").isNotNull(), F.col("f.station_id").isNotNull()
    change = (F.when(~in_r, F.lit("added")).when(~in_f, F.lit("missing"))
               .when(F.size(differing) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return joined.select(
        F.coalesce(F.col("r.station_id"), F.col("f.station_id")).alias("station_id"),
        change.alias("change"),
        F.when(in_r & in_f, differing).otherwise(empty).alias("changed_fields"),
    ).where(F.col("change").isNotNull())


def station_capacity_history(feed: DataFrame) -> DataFrame:
    """Capacity changes per station between successive documents listing it."""
    listed = listed_stations(feed.select(
        "file_name", "region_id", epoch_instant("last_updated").alias("last_updated"), "data"))
    listed = listed.where(F.col("station_id").isNotNull())
    w = Window.partitionBy("station_id").orderBy("last_updated", "file_name")
    marked = listed.select(
        "station_id", "last_updated", "capacity",
        F.lag("capacity").over(w).alias("old_capacity"),
        F.lag("file_name").over(w).alias("prev_file"))
    return marked.where(F.col("prev_file").isNotNull()
                        & ~F.col("capacity").eqNullSafe(F.col("old_capacity"))).select(
        "station_id", F.col("last_updated").alias("changed_at"), "old_capacity",
        F.col("capacity").alias("new_capacity"))


# ---------------------------------------------------------------- trips

def trip_profile(raw: DataFrame) -> DataFrame:
    """Raw rows, non-positive exact durations, missing start ids and missing end ids."""
    exact = exact_duration_seconds(parse_trip_time("started_at"), parse_trip_time("ended_at"))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(exact <= 0).alias("non_positive_duration"),
        F.count_if(blank("start_station_id")).alias("missing_start_id"),
        F.count_if(blank("end_station_id")).alias("missing_end_id"),
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw trip rows the cleaner drops, with the first failing rule."""
    typed = silver.type_trips(raw.select(
        *schemas.TRIP_TEXT_COLUMNS, "source_file",
        F.col("started_at").alias("started_text"), F.col("ended_at").alias("ended_text")))
    reason = (
        F.when(blank("start_station_id"), F.lit("missing_start_id"))
        .when(blank("end_station_id"), F.lit("missing_end_id"))
        .when(F.col("started_at").isNull() | F.col("ended_at").isNull(), F.lit("missing_time"))
        .when(F.col("duration_sec") <= 0, F.lit("non_positive_duration"))
    )
    return typed.select("ride_id", "source_file", F.col("started_text").alias("started_at"),
                        F.col("ended_text").alias("ended_at"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def trip_corrections(raw: DataFrame) -> DataFrame:
    """Rides landed with differing content, with their copies and source files.

    A version is told by two hashes of its content, 128 bits, so the content itself is never shuffled.
    Copies from one file collapse with partial aggregation before any shuffle, so a ride landed many
    times never sends all its copies to one task.  Rides with a single version leave before anything
    is counted.
    """
    content = [c for c in schemas.TRIP_TEXT_COLUMNS if c != "ride_id"]
    # Hashes pass over NULLs, so where these are is hashed too.
    version = [F.xxhash64(F.lit(seed), *content, *[F.isnull(c) for c in content]) for seed in (0, 1)]
    copies = (raw.select("ride_id", "source_file", version[0].alias("version"), version[1].alias("check"))
              .groupBy("ride_id", "version", "check", "source_file").agg(F.count(F.lit(1)).alias("copies")))
    ride = Window.partitionBy("ride_id")
    differs = ((F.min("version").over(ride) < F.max("version").over(ride))
               | (F.min("check").over(ride) < F.max("check").over(ride)))
    return copies.withColumn("differs", differs).where("differs").groupBy("ride_id").agg(
        F.count_distinct("version", "check").alias("versions"), F.sum("copies").cast("bigint").alias("copies"),
        F.min("source_file").alias("first_source"), F.max("source_file").alias("last_source"),
        F.count_distinct(F.substring("source_file", 1, 6)).alias("months"))


def station_name_conflicts(raw: DataFrame) -> DataFrame:
    """Trip station names used with several ids, and ids used with several names."""
    pairs = raw.select(F.col("start_station_id").alias("id"), F.col("start_station_name").alias("name")) \
        .unionByName(raw.select(F.col("end_station_id").alias("id"), F.col("end_station_name").alias("name")))
    counted = pairs.where(F.col("id").isNotNull() & F.col("name").isNotNull()).groupBy("id", "name").count()

    def conflicts(value: str, kind: str) -> DataFrame:
        return counted.groupBy(value).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("count").cast("bigint").alias("uses"),
        ).where(F.col("variants") >= 2).select(
            F.lit(kind).alias("kind"), F.col(value).alias("value"), "variants", "uses")

    return conflicts("name", "name_with_ids").unionByName(conflicts("id", "id_with_names"))


def first_member_trips(raw: DataFrame) -> DataFrame:
    """Per archive month: the first CSV member, its rows, and rows of the other members."""
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    member = F.regexp_extract("source_file", MEMBER_PATTERN, 2)
    ranked = per_file.select(
        F.substring("source_file", 1, 6).alias("month"), "source_file", "rows",
        F.when(member != "", member.cast("bigint")).alias("member"))
    first = F.min(F.when(F.col("member").isNotNull(),
                         F.struct("member", "source_file", "rows")))
    per_month = ranked.groupBy("month").agg(first.alias("first"), F.sum("rows").alias("total"))
    return per_month.select(
        "month", F.col("first.source_file").alias("first_member"),
        F.coalesce(F.col("first.rows"), F.lit(0)).cast("bigint").alias("rows"),
        (F.col("total") - F.coalesce(F.col("first.rows"), F.lit(0))).cast("bigint").alias("skipped_rows"))


def approx_distinct_rides(raw: DataFrame) -> DataFrame:
    """Raw rows and approximate distinct ride ids per archive month (1% standard error)."""
    return raw.groupBy(F.substring("source_file", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ride_id", 0.01).alias("distinct_rides"))


def trip_station_match(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Each trip station id mapped to a registry id, equal or with its fraction zero-padded.

    Ids are joined on a normal form with trailing fraction zeros removed, so
    the match is an equi-join; the padding rule is then checked exactly.
    Exact matches win over padded ones, then the least registry id.
    """
    ends = raw.select(F.col("start_station_id").alias("trip_station_id")).unionByName(
        raw.select(F.col("end_station_id").alias("trip_station_id")))
    uses = ends.where(F.col("trip_station_id").isNotNull()).groupBy("trip_station_id").agg(
        F.count(F.lit(1)).alias("uses"))

    def keyed(df: DataFrame, col: str, prefix: str) -> DataFrame:
        whole = F.regexp_extract(col, DOTTED_ID, 1)
        frac = F.regexp_extract(col, DOTTED_ID, 2)
        dotted = F.col(col).rlike(DOTTED_ID)
        key = F.when(dotted, F.concat(whole, F.lit("."), F.regexp_replace(frac, "0+$", ""))) \
            .otherwise(F.col(col))
        return df.select("*", key.alias("key"), dotted.alias(f"{prefix}_dotted"),
                         frac.alias(f"{prefix}_frac"))

    t = keyed(uses, "trip_station_id", "t")
    r = keyed(registry.select(F.col("station_id").alias("registry_id")), "registry_id", "r")
    joined = t.join(r, "key", "left")
    padded = (F.col("t_dotted") & F.col("r_dotted")
              & (F.length("t_frac") <= F.length("r_frac"))
              & (F.rpad("t_frac", F.length("r_frac"), F.lit("0")) == F.col("r_frac")))
    kind = F.when(F.col("registry_id") == F.col("trip_station_id"), F.lit(0)).when(padded, F.lit(1))
    best = joined.groupBy("trip_station_id").agg(
        F.first("uses").alias("uses"),
        F.min(F.when(kind.isNotNull(), F.struct(kind.alias("kind"), F.col("registry_id")))).alias("m"))
    return best.select(
        "trip_station_id", F.col("m.registry_id").alias("registry_id"),
        F.col("m").isNotNull().alias("matched"), F.col("uses").cast("bigint"))


# ---------------------------------------------------------------- weather

def weather_coverage(raw: DataFrame) -> DataFrame:
    """Per point and day: readings, distinct observation times, colliding times, first and last time."""
    readings = silver.current_readings(raw).where(F.col("observation_time").isNotNull())
    keys = ["latitude", "longitude", "observation_time"]
    variants = readings.groupBy(*keys, "temperature", "precipitation", "wind_speed").agg(
        F.count(F.lit(1)).alias("n"))
    per_time = variants.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    return per_time.groupBy("latitude", "longitude", F.to_date("observation_time").alias("day")).agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("variants") >= 2).alias("conflicting"),
        F.min("observation_time").alias("first_time"),
        F.max("observation_time").alias("last_time"),
    )


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str) -> LandedTables:
    use_utc(spark)
    return LandedTables(spark, tables_dir)


def run_mart_checks(spark, tables_dir):
    """The six mart checks over marts built from the landed tables (verdicts only, no raise)."""
    t = _tables(spark, tables_dir)
    staged_stations = marts.stg_stations(silver.clean_stations(t.station_changes))
    enriched = marts.int_status_enriched(
        marts.stg_status(silver.clean_status(t.status_polls)), staged_stations,
        marts.stg_weather(silver.clean_weather(t.weather_current)))
    return mart_checks(marts.dim_stations(staged_stations), marts.fct_station_status(enriched),
                       marts.fct_trips_monthly(marts.stg_trips(silver.clean_trips(t.trip_records))))


def run_feed_document_checks(spark, tables_dir):
    return feed_document_checks(_tables(spark, tables_dir).station_feed)


def run_out_of_service_counts(spark, tables_dir):
    return out_of_service_counts(_tables(spark, tables_dir).status_polls)


def run_feed_freshness(spark, tables_dir):
    return feed_freshness(_tables(spark, tables_dir).status_polls)


def run_surplus_station_keys(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return surplus_station_keys(t.station_changes, t.status_polls)


def run_feed_shapes(spark, tables_dir):
    t = _tables(spark, tables_dir)
    names = ["status_polls", "station_feed", "station_changes", "weather_current", "weather_hourly",
             "trip_records"]
    return feed_shapes({n: t.read(n) for n in names})


def run_registry_feed_drift(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return registry_feed_drift(t.station_registry, t.station_feed)


def run_station_capacity_history(spark, tables_dir):
    return station_capacity_history(_tables(spark, tables_dir).station_feed)


def run_trip_profile(spark, tables_dir):
    return trip_profile(_tables(spark, tables_dir).trip_records)


def run_rejected_trips(spark, tables_dir):
    return rejected_trips(_tables(spark, tables_dir).trip_records)


def run_trip_corrections(spark, tables_dir):
    return trip_corrections(_tables(spark, tables_dir).trip_records)


def run_station_name_conflicts(spark, tables_dir):
    return station_name_conflicts(_tables(spark, tables_dir).trip_records)


def run_first_member_trips(spark, tables_dir):
    return first_member_trips(_tables(spark, tables_dir).trip_records)


def run_approx_distinct_rides(spark, tables_dir):
    return approx_distinct_rides(_tables(spark, tables_dir).trip_records)


def run_trip_station_match(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return trip_station_match(t.trip_records, t.station_registry)


def run_weather_coverage(spark, tables_dir):
    return weather_coverage(_tables(spark, tables_dir).weather_current)
