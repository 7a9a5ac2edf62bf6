"""The object-store listing: valid object keys, submissions, admission and upload history.

A listing row is one object version seen by one poll. A submission is every valid object name
``owner/yyyymmdd/uuid/file`` with the same uuid; its ``.index`` file makes it ready.
Everything here is a filter plus a keyed aggregate, so polls that repeat rows cost nothing
beyond their scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.functions.names import INDEX_FILE, is_object_key, key_part


def valid_objects(listing: DataFrame) -> DataFrame:
    """Listing rows whose name is a valid object key, with owner, day, uuid and file parts."""
    name = F.col("name")
    return (listing.filter(is_object_key(name))
            .withColumn("owner", key_part(name, 1)).withColumn("day", key_part(name, 2))
            .withColumn("uuid", key_part(name, 3)).withColumn("file", key_part(name, 4)))


def parse_object_keys(listing: DataFrame) -> DataFrame:
    return valid_objects(listing.select("name")).select("name", "owner", "day", "uuid", "file").distinct()


def latest_versions(objects: DataFrame) -> DataFrame:
    """Each valid name at its highest generation, as its latest poll has it (one row per name)."""
    cols = [c for c in objects.columns if c != "name"]
    return (objects.groupBy("name")
            .agg(F.max_by(F.struct(*cols), F.struct("generation", "listed_at")).alias("v"))
            .select("name", "v.*"))


def group_submissions(objects: DataFrame) -> DataFrame:
    return (objects.groupBy("uuid")
            .agg(F.array_sort(F.collect_set("file")).alias("files"),
                 F.count_distinct("generation").alias("n_versions"),
                 F.count_distinct("owner").alias("n_owners"),
                 F.min("updated").alias("first_updated"),
                 F.max("updated").alias("last_updated")))


def index_rows(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("file") == INDEX_FILE)


def ready_submissions(objects: DataFrame) -> DataFrame:
    """UUIDs with an index: its name (smallest), admission time (first listing of that name)
    and the other files."""
    idx = (index_rows(objects).groupBy("uuid", "name")
           .agg(F.min("listed_at").alias("first_listed"))
           .groupBy("uuid")
           .agg(F.min_by(F.struct(F.col("name").alias("index_name"), F.col("first_listed").alias("admitted_at")),
                         "name").alias("i"))
           .select("uuid", "i.index_name", "i.admitted_at"))
    files = (objects.filter(F.col("file") != INDEX_FILE).groupBy("uuid")
             .agg(F.array_sort(F.collect_set("file")).alias("resources")))
    return (idx.join(files, "uuid", "left")
            .select("uuid", "index_name", "admitted_at",
                    F.coalesce("resources", F.array().cast("array<string>")).alias("resources")))


def new_submissions(objects: DataFrame, ledger: DataFrame, in_flight: DataFrame | None = None) -> DataFrame:
    """UUIDs neither finished (any ledger row blocks) nor in flight."""
    uuids = objects.select("uuid").distinct().join(ledger.select("uuid"), "uuid", "left_anti")
    if in_flight is not None:
        uuids = uuids.join(in_flight.select("uuid"), "uuid", "left_anti")
    return uuids


def intake_submissions(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """One admitted submission per new UUID that has an index, with its uploaded files."""
    ready = ready_submissions(objects).join(ledger.select("uuid"), "uuid", "left_anti")
    per_uuid = objects.groupBy("uuid").agg(F.count_distinct("object_id").alias("n_objects"),
                                           F.min("updated").alias("first_updated"))
    return (ready.join(per_uuid, "uuid")
            .select("uuid",
                    F.split("index_name", "/")[0].alias("owner"),
                    F.split("index_name", "/")[1].alias("day"),
                    "index_name", F.col("resources").alias("files"), "n_objects", "admitted_at", "first_updated"))


def late_files(objects: DataFrame) -> DataFrame:
    admitted = index_rows(objects).groupBy("uuid").agg(F.min("listed_at").alias("admitted_at"))
    first = objects.groupBy("uuid", "file").agg(F.min("listed_at").alias("first_listed_at"))
    late = first.join(admitted, "uuid").filter(F.col("first_listed_at") > F.col("admitted_at"))
    delay = F.floor((F.unix_micros("first_listed_at") - F.unix_micros("admitted_at")) / F.lit(1_000_000))
    return late.select("uuid", "file", "admitted_at", "first_listed_at", delay.cast("long").alias("delay_seconds"))


def reuploaded_objects(listing: DataFrame) -> DataFrame:
    named = listing.filter(F.col("name").isNotNull())
    return (named.groupBy("name")
            .agg(F.count_distinct("generation").alias("n_generations"),
                 F.min("generation").alias("first_generation"),
                 F.max("generation").alias("last_generation"),
                 (F.count_distinct("md5_hash") > 1).alias("md5_changed"),
                 F.max_by("updated", "generation").alias("last_updated"))
            .filter(F.col("n_generations") >= 2))


def submission_completeness(objects: DataFrame) -> DataFrame:
    latest = latest_versions(objects)
    return (latest.groupBy("uuid")
            .agg(F.bool_or(F.col("file") == INDEX_FILE).alias("has_index"),
                 F.bool_or(F.col("file") == "manifest.ttl").alias("has_ttl"),
                 F.bool_or(F.col("file") == "manifest.yaml").alias("has_yaml"),
                 F.count_distinct(F.when(F.col("file").endswith(".csv"), F.col("name"))).alias("n_csv"),
                 F.sum("size").cast("long").alias("total_bytes"),
                 F.count_distinct("name").alias("n_names")))


def stalled_submissions(objects: DataFrame, listing: DataFrame) -> DataFrame:
    now = listing.agg(F.max("listed_at")).scalar()
    per = (objects.groupBy("uuid")
           .agg(F.bool_or(F.col("file") == INDEX_FILE).alias("has_index"),
                F.min("listed_at").alias("first_listed_at"), F.max("listed_at").alias("last_listed_at"),
                F.count_distinct("file").alias("n_files"))
           .filter(~F.col("has_index")))
    wait = F.floor((F.unix_micros(now) - F.unix_micros("last_listed_at")) / F.lit(1_000_000)).cast("long")
    return per.select("uuid", "first_listed_at", "last_listed_at", wait.alias("waiting_seconds"), "n_files")


def intake_latency(admitted: DataFrame) -> DataFrame:
    secs = (F.unix_micros("admitted_at") - F.unix_micros("first_updated")) / F.lit(1e6)
    return (admitted.groupBy("owner")
            .agg(F.count(F.lit(1)).alias("n_submissions"), F.avg(secs).alias("mean_seconds"),
                 F.max(secs).alias("max_seconds")))


def owner_monthly_uuids_approx(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (objects.groupBy("owner", F.substring("day", 1, 6).alias("month"))
            .agg(F.approx_count_distinct("uuid", rsd).alias("n_uuids"),
                 F.count_distinct("object_id").alias("n_objects")))
