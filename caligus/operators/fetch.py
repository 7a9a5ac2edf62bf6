"""Fetching small objects (index, manifests, schema files): checksums, caching, index parsing.

Bodies are matched to the listing by object_id, i.e. by exact version. Data CSVs are never held
as bodies; their rows are scanned where they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.functions.names import INDEX_FILE, content_md5
from caligus.operators.objects import index_rows, latest_versions
from caligus.operators.stores import append_new


def content_checksums(bodies: DataFrame) -> DataFrame:
    return (bodies.filter(F.col("content").isNotNull())
            .select("object_id", content_md5(F.col("content")).alias("md5"), "md5_hash")
            .select("object_id", "md5", (F.col("md5") == F.col("md5_hash")).alias("matches")))


def changed_content(listing: DataFrame, bodies: DataFrame) -> DataFrame:
    """Listed (name, md5) pairs that the content cache lacks; changed when the name is cached
    under another checksum."""
    incoming = listing.filter(F.col("name").isNotNull()).select("name", "md5_hash").distinct()
    cached = bodies.filter(F.col("content").isNotNull()).select("name", "md5_hash").distinct()
    fresh = incoming.join(cached, (incoming.name == cached.name) & (incoming.md5_hash == cached.md5_hash), "left_anti")
    cached_names = cached.select(F.col("name").alias("cached_name")).distinct()
    return (fresh.join(cached_names, fresh.name == cached_names.cached_name, "left")
            .select("name", "md5_hash", F.col("cached_name").isNotNull().alias("changed")))


def checked_objects(objects: DataFrame, bodies: DataFrame) -> DataFrame:
    """Latest version of every valid name of a submission with an index, joined to its body."""
    ready = index_rows(objects).select("uuid").distinct()
    latest = latest_versions(objects.join(ready, "uuid", "left_semi"))
    b = bodies.select("object_id", "content", "fetch_error")
    return (latest.join(b, "object_id")
            .withColumn("ok", F.coalesce(content_md5(F.col("content")) == F.col("md5_hash"), F.lit(False)))
            .withColumn("reason", F.when(~F.col("ok"), F.coalesce(F.when(F.col("content").isNull(), F.col("fetch_error")),
                                                                  F.lit("checksum mismatch")))))


def fetch_status(objects: DataFrame, checked: DataFrame) -> DataFrame:
    ready = index_rows(objects).select("uuid").distinct()
    per = (checked.groupBy("uuid")
           .agg(F.count(F.lit(1)).alias("n_checked"),
                F.bool_and("ok").alias("all_ok"),
                F.array_sort(F.collect_list(F.when(~F.col("ok"), F.concat("name", F.lit(": "), "reason"))))
                .alias("errors")))
    return (ready.join(per, "uuid", "left")
            .select("uuid", F.coalesce("n_checked", F.lit(0)).cast("long").alias("n_checked"),
                    F.coalesce("all_ok", F.lit(True)).alias("loaded"),
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))
            .withColumn("signal", F.when(F.col("loaded"), F.lit("working")).otherwise(F.lit("fetch_failed"))))


def store_contents(checked: DataFrame, store_path: str, batch_id: str) -> DataFrame:
    """Append verified contents that are new or changed to the content store (keyed by uuid and
    path) and return what was appended. Unchanged checksums are not reloaded."""
    spark = checked.sparkSession
    incoming = (checked.filter("ok")
                .select("uuid", F.col("file").alias("path"), F.col("md5_hash").alias("md5"), "generation", "content"))
    append_new(incoming, store_path, batch_id, ["uuid", "path", "md5"])
    return spark.read.parquet(store_path).filter(F.col("batch_id") == batch_id)


def index_bodies(objects: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per UUID with an index: its smallest index name at the highest generation, with the body."""
    idx = index_rows(objects)
    first = idx.groupBy("uuid").agg(F.min("name").alias("index_name"))
    chosen = (idx.join(first, (idx.uuid == first.uuid) & (idx.name == first.index_name), "left_semi")
              .groupBy("uuid", "name").agg(F.max_by("object_id", "generation").alias("object_id")))
    return (chosen.join(bodies.select("object_id", "content"), "object_id", "left")
            .select("uuid", F.col("name").alias("index_name"), "object_id", "content"))


def read_indexes(index_docs: DataFrame) -> DataFrame:
    """Index text to YAML name, Turtle name, base prefix and manifest IRI, or a signal."""
    text = F.regexp_replace(F.col("content"), r"\n\z", "")
    lines = F.split(text, "\n", -1)
    ok = (F.size(lines) == 4) & F.forall(lines, lambda x: x != "")
    signal = (F.when(F.col("content").isNull(), F.lit("fetch_failed"))
              .when(text == "", F.lit("empty_index"))
              .when(ok, F.lit("working")).otherwise(F.lit("bad_index")))
    d = index_docs.withColumn("signal", signal).withColumn("lines", lines)

    def part(i: int):
        return F.when(F.col("signal") == "working", F.col("lines")[i])

    return d.select("uuid", "signal", part(0).alias("yaml_name"), part(1).alias("ttl_name"),
                    part(2).alias("base_prefix"), part(3).alias("manifest_iri"))


def data_resources(objects: DataFrame, bodies: DataFrame) -> DataFrame:
    """Files of each submission other than the index and the two manifests it names."""
    idx = index_rows(objects)
    chosen = idx.groupBy("uuid").agg(F.max_by("object_id", F.struct("generation", F.col("name"))).alias("object_id"))
    named = (chosen.join(bodies.select("object_id", "content"), "object_id")
             .filter(F.col("content").isNotNull())
             .select("uuid", F.split("content", "\n", -1).alias("lines")))
    files = objects.filter(F.col("file") != INDEX_FILE).select("uuid", "file").distinct()
    return (files.join(named, "uuid")
            .filter(~F.coalesce(F.col("file") == F.try_element_at("lines", F.lit(1)), F.lit(False))
                    & ~F.coalesce(F.col("file") == F.try_element_at("lines", F.lit(2)), F.lit(False)))
            .select("uuid", "file"))
