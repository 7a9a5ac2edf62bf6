"""Publishing a batch: result files, archived inputs, minted IRIs, output names and ledger rows.

Sinks are append-only tables under a store folder (see ``stores``); readers take the latest row
per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus import session
from caligus.functions.names import INDEX_FILE, content_md5, local_name
from caligus.operators.stores import append, append_new, read_store

LEDGER_KEY = ["uuid", "start_time_unix"]
STAGES = ("monitor", "fetch", "producer", "runner", "prepare")
DEFAULT_BASE = "https://data.example.net/submissions/"
DEFAULT_LINK_PREFIX = "https://results.example.net"


def extension_for(fmt):
    return (F.when(fmt == "text/json", F.lit("json")).when(fmt == "text/turtle", F.lit("ttl"))
            .when(fmt == "text/csv", F.lit("csv")).otherwise(F.lit("txt")))


def result_files(outcomes: DataFrame) -> DataFrame:
    fname = F.concat(F.col("stem"), F.lit("_"), F.substring_index(F.col("result_id"), "/", -1), F.lit("."),
                     extension_for(F.col("output_format")))
    return outcomes.withColumn("file_name", fname).withColumn("path", F.concat("uuid", F.lit("/"), "file_name"))


def publish_results(outcomes: DataFrame, contents: DataFrame, store_path: str, batch_id: str) -> DataFrame:
    """Store contents of working results whose checksum differs from the stored file at that path."""
    spark = outcomes.sparkSession
    files = result_files(outcomes).join(contents, ["uuid", "job_id"], "left")
    files = files.withColumn("md5", F.when(F.col("contents").isNotNull(), content_md5(F.col("contents"))))
    stored = read_store(spark, store_path)
    if stored is not None:
        latest = stored.groupBy("path").agg(F.max_by("md5", "written_at").alias("stored_md5"))
        files = files.join(latest, "path", "left")
    else:
        files = files.withColumn("stored_md5", F.lit(None).cast("string"))
    written = ((F.col("signal") == "working") & F.col("contents").isNotNull()
               & ~F.coalesce(F.col("stored_md5") == F.col("md5"), F.lit(False)))
    files = session.cut_lineage(files.withColumn("written", written), "published")  # judged before the store changes
    append(files.filter("written").select("uuid", "job_id", "path", "file_name", "md5", "contents"), store_path, batch_id)
    return files.select("uuid", "job_id", "signal", "file_name", "path", "written")


def archive_inputs(objects: DataFrame, runs: DataFrame, store_path: str, batch_id: str) -> DataFrame:
    """Copy references to every uploaded file of processed submissions beside the results; the
    latest copy per (uuid, path) wins. Data files are archived by name and version, not bytes."""
    spark = objects.sparkSession
    keep = runs.filter(~F.coalesce(F.col("signal") == "see_pre", F.lit(False))).select("uuid")
    order = [c for c in ("generation", "listed_at", "md5_hash", "name") if c in objects.columns]
    files = (objects.filter(F.col("file") != INDEX_FILE).join(keep, "uuid", "left_semi")
             .groupBy("uuid", "file")
             .agg(F.max(F.struct(*order)).alias("v"))
             .select("uuid", "file", F.concat("uuid", F.lit("/"), "file").alias("path"),
                     F.col("v.generation").alias("generation"), F.col("v.md5_hash").alias("md5_hash"),
                     F.col("v.name").alias("source_name")))
    append_new(files, store_path, batch_id, ["uuid", "path", "generation"])
    archived = spark.read.parquet(store_path)
    latest = (archived.groupBy("uuid", "path")
              .agg(F.max_by(F.struct("file", "generation", "md5_hash", "source_name"), F.struct("generation", "written_at")).alias("v")))
    return latest.join(files.select("uuid", "path"), ["uuid", "path"], "left_semi").select(
        "uuid", F.col("v.file").alias("file"), "path", F.col("v.generation").alias("generation"),
        F.col("v.md5_hash").alias("md5_hash"), F.col("v.source_name").alias("source_name"))


def archive_contents(archived: DataFrame, bodies: DataFrame, store_path: str, batch_id: str) -> DataFrame:
    """Store the texts of archived files and read them back: rows (uuid, file, path, content, md5, n_same).

    The archive has two tables: ``texts`` holds each distinct text once, under its SHA-256, and ``references`` says which
    text a path had at which generation. Repeating a batch adds nothing. Files without a text are left out."""
    texts = bodies.where("content is not null").groupBy(F.col("name").alias("source_name"), "generation").agg(F.max("content").alias("content"))
    held = archived.join(texts, ["source_name", "generation"]).withColumn("digest", F.sha2("content", 256))
    held = session.cut_lineage(held.select("uuid", "file", "path", "generation", "digest", "content"), "archived_texts")
    append_new(held.select("digest", "content").dropDuplicates(["digest"]), store_path + "/texts", batch_id, ["digest"])
    references = held.select("uuid", "file", "path", "generation", "digest")
    append_new(references, store_path + "/references", batch_id, ["uuid", "path", "generation", "digest"])
    spark = archived.sparkSession
    stored = read_store(spark, store_path + "/references")
    if stored is None:
        return held.select("uuid", "file", "path", "content", F.lit("").alias("md5"), F.lit(0).cast("long").alias("n_same"))
    latest = stored.groupBy("uuid", "path").agg(F.max_by(F.struct("file", "digest"), F.struct("generation", "written_at")).alias("v"))
    latest = latest.join(held.select("uuid", "path"), ["uuid", "path"], "left_semi").select("uuid", "path", "v.*")
    blobs = spark.read.parquet(store_path + "/texts").select("digest", "content").dropDuplicates(["digest"])
    same = latest.groupBy("digest").agg(F.count("*").alias("n_same")).join(blobs, "digest").withColumn("md5", content_md5(F.col("content")))
    return latest.join(same, "digest").select("uuid", "file", "path", "content", "md5", "n_same")


def mint_ids(admitted: DataFrame, indexes: DataFrame, specs: DataFrame, default_base: str = DEFAULT_BASE) -> DataFrame:
    idx = admitted.select("uuid").join(indexes.select("uuid", "signal", "base_prefix", "manifest_iri"), "uuid", "left")
    ok = F.coalesce(F.col("signal") == "working", F.lit(False))
    base = F.when(ok, F.col("base_prefix")).otherwise(F.lit(default_base))
    manifest = F.when(ok, F.concat("base_prefix", "manifest_iri", F.lit("_processed"))).otherwise(
        F.concat(F.lit(default_base), F.lit("RootManifest"), F.col("uuid"), F.lit("_processed")))
    bases = idx.select("uuid", base.alias("base"), manifest.alias("manifest_iri"))
    m = bases.select("uuid", F.lit("manifest").alias("kind"), F.lit(None).cast("string").alias("name"),
                     F.col("manifest_iri").alias("iri"))
    r = (specs.join(bases, "uuid")
         .select("uuid", F.lit("result").alias("kind"), F.col("job_id").alias("name"),
                 F.concat("base", F.lit("result_"), local_name(F.col("result_id"))).alias("iri")))
    stage_rows = F.explode(F.array(*[F.struct(F.lit("stage_" + k).alias("kind"), F.lit(s).alias("name"),
                                              F.lit(f"stage_{s}_{k}").alias("suffix"))
                                     for s in STAGES for k in ("invocation", "processing", "output")]))
    st = (bases.select("uuid", "base", stage_rows.alias("x"))
          .select("uuid", F.col("x.kind"), F.col("x.name"), F.concat("base", F.col("x.suffix")).alias("iri")))
    return m.unionByName(r).unionByName(st)


def processed_manifest_name(ttl_name, uuid, index_ok):
    renamed = F.when(ttl_name.endswith(".ttl"), F.regexp_replace(ttl_name, r"\.ttl$", ".processed.ttl")) \
        .otherwise(F.concat(ttl_name, F.lit(".processed.ttl")))
    return F.when(index_ok & ttl_name.isNotNull(), renamed).otherwise(
        F.concat(F.lit("manifest_"), uuid, F.lit(".processed.ttl")))


def output_names(admitted: DataFrame, indexes: DataFrame, published: DataFrame, archived: DataFrame,
                 prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    idx = admitted.select("uuid").join(indexes.select("uuid", "signal", "ttl_name"), "uuid", "left")
    ok = F.coalesce(F.col("signal") == "working", F.lit(False))
    m = idx.select("uuid", F.lit("manifest").alias("kind"),
                   processed_manifest_name(F.col("ttl_name"), F.col("uuid"), ok).alias("file"))
    r = published.join(admitted.select("uuid"), "uuid", "left_semi").select(
        "uuid", F.lit("result").alias("kind"), F.col("file_name").alias("file"))
    a = archived.join(admitted.select("uuid"), "uuid", "left_semi").select("uuid", F.lit("input").alias("kind"), "file")
    return (m.unionByName(r).unionByName(a)
            .withColumn("link", F.concat(F.lit(prefix + "/"), "uuid", F.lit("/"), "file")))


def ledger_rows(admitted: DataFrame, runs: DataFrame, indexes: DataFrame, resources: DataFrame,
                published: DataFrame, data_source: str = "gcp") -> DataFrame:
    """One new ledger row per finished submission of the batch, failures included."""
    idx = indexes.select("uuid", "signal", "ttl_name", "yaml_name")
    ok = F.coalesce(F.col("index_signal") == "working", F.lit(False))
    res = resources.groupBy("uuid").agg(F.array_sort(F.collect_set("file")).alias("resource_bases"))
    outs = (published.filter(F.col("signal") == "working").groupBy("uuid")
            .agg(F.array_sort(F.collect_set("file_name")).alias("result_bases")))
    now = F.current_timestamp()
    start = F.floor(F.unix_micros("admitted_at") / F.lit(1_000_000)).cast("long")
    return (admitted.select("uuid", "admitted_at")
            .join(runs.select("uuid", "signal"), "uuid", "left")
            .join(idx.withColumnRenamed("signal", "index_signal"), "uuid", "left")
            .join(res, "uuid", "left").join(outs, "uuid", "left")
            .select("uuid", F.lit(data_source).alias("data_source"), start.alias("start_time_unix"),
                    F.greatest(F.unix_seconds(now), start).alias("end_time_unix"),
                    F.when(ok, F.col("ttl_name")).alias("manifest_ttl"),
                    F.when(ok, F.col("yaml_name")).alias("manifest_yaml"),
                    processed_manifest_name(F.col("ttl_name"), F.col("uuid"), ok).alias("processed_ttl"),
                    F.coalesce("resource_bases", F.array().cast("array<string>")).alias("resource_bases"),
                    "signal", "result_bases", now.alias("recorded_at")))


def ledger_with_batches(ledger: DataFrame, store_path: str) -> DataFrame:
    spark = ledger.sparkSession
    stored = read_store(spark, store_path)
    if stored is None:
        return ledger
    return ledger.unionByName(stored.drop("batch_id", "written_at"), allowMissingColumns=True)
