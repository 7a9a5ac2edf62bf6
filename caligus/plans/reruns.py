"""Runs that follow earlier runs: a backlog in parts, failed submissions again, and what results came from.

Each public function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caligus import session
from caligus.operators import ledger as lg
from caligus.operators import objects as ob
from caligus.operators import publication as pb
from caligus.operators.stores import append_new, read_store
from caligus.plans.pipeline import Batch, process_batch
from caligus.plans.uploads import index_folders
from caligus.sources.tables import EarlierTables, Tables

CUTOFFS = (datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc))
CAUGHT_UP = "uuid string, batch int, n_files long, signal string, n_results long"


def catch_up_runs(spark: SparkSession, data_dir: str, cutoffs=CUTOFFS, store_dir: str | None = None) -> DataFrame:
    """Work through a backlog in successive runs on one store, each taking what earlier ones haven't finished.

    A run sees the objects listed before its cutoff, the last one all. Returns one row per submission
    that runs on this store have taken, with the number of the run; running them again changes nothing."""
    store = store_dir or session.fresh_dir(spark, "catch_up")
    for number, until in enumerate([*cutoffs, None], 1):
        seen = Tables(spark, data_dir) if until is None else EarlierTables(spark, data_dir, until)
        batch = Batch(spark, data_dir, store, f"catch-up-{number}", own_only=True, tables=seen)
        if batch.admitted.isEmpty():
            continue
        results = batch.outcomes.groupBy("uuid").agg(F.count_if(F.col("signal") == "working").alias("n_results"))
        taken = batch.admitted.join(batch.runs.select("uuid", "signal"), "uuid").join(results, "uuid", "left").select(
            "uuid", F.lit(number).alias("batch"), F.size("files").cast("long").alias("n_files"), "signal",
            F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"))
        append_new(taken, batch.path("caught_up"), batch.batch_id, ["uuid"])
        process_batch(batch)
    stored = read_store(spark, f"{store}/caught_up")
    return spark.createDataFrame([], CAUGHT_UP) if stored is None else stored.drop("written_at", "batch_id")


def retry_failed_runs(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run failed submissions that are still in the object store again, and show which of them recover.

    Their new ledger rows stand beside the old ones and are current from then on, so another retry
    with the same store takes only those that still fail."""
    t = Tables(spark, data_dir)
    store = store_dir or session.fresh_dir(spark, "retry")
    current = lg.ledger_current(pb.ledger_with_batches(t.run_ledger, f"{store}/ledger"))
    failed = lg.retry_candidates(current, ob.valid_objects(t.bucket_listing)).where("has_index")
    failed = session.cut_lineage(failed.select("uuid", F.col("signal").alias("old_signal")), "failed_runs")
    batch = Batch(spark, data_dir, store, only=failed, own_only=True, again=failed)
    runs = session.cut_lineage(batch.runs, "repeated_runs")
    if not batch.admitted.isEmpty():
        process_batch(batch)
    return failed.join(runs, "uuid").select("uuid", "old_signal", F.col("signal").alias("new_signal"), "n_jobs", "n_failed",
                                            (F.col("signal") == "working").alias("recovered"))


def trace_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every published result the columns, variables and exact versions of the files it came from."""
    b = Batch(spark, data_dir)
    results = pb.result_files(b.outcomes.where("signal = 'working'")).select("uuid", "job_id", "result_id", "path")
    manifests = b.g.indexes.select("uuid", "ttl_name")
    scopes = results.join(b.g.scopes, ["uuid", "job_id"]).join(index_folders(b.g), "uuid").join(manifests, "uuid", "left")
    versions = ob.latest_versions(b.t.bucket_listing.where("name is not null").select("name", "generation", "listed_at", "md5_hash"))
    versions = session.cut_lineage(versions.select("name", "generation", "md5_hash"), "versions")
    files = versions.withColumnRenamed("name", "file_object")
    named = versions.select(F.col("name").alias("manifest_object"), F.col("generation").alias("manifest_generation"))
    scopes = scopes.withColumn("file_object", F.concat("folder", "resource_name")).withColumn("manifest_object", F.concat("folder", "ttl_name"))
    return scopes.join(files, "file_object", "left").join(named, "manifest_object", "left").select(
        "uuid", "job_id", "role", F.col("rank").cast("int").alias("rank"), "result_id", "path", "column", "variable",
        F.col("resource_name").alias("file"), "generation", "md5_hash", "manifest_generation")
