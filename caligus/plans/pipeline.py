"""The whole flow on one batch: admit, fetch, check manifests, run jobs, publish, record.

A ``Batch`` derives every stage lazily from the input tables of one data folder. Stages that
feed several sinks (fits, job outcomes with their run times) are materialised once as a
table in the shared folder. Sinks live under one store folder that successive runs share, and the
ledger is written last: a finished submission isn't admitted again, and one that a failed run left
unfinished is.

Each public function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import caligus
from caligus import session
from caligus.functions.names import format_time
from caligus.operators import fetch as ft
from caligus.operators import jobs as jb
from caligus.operators import ledger as lg
from caligus.operators import manifests as mf
from caligus.operators import objects as ob
from caligus.operators import provenance as pv
from caligus.operators import publication as pb
from caligus.operators.stores import append, append_new, read_store
from caligus.plans.manifests import ManifestGraphs
from caligus.sources.tables import Tables


class Batch:
    """The steps of one batch over a data folder, each derived once.

    By default the steps cover every submission, as single steps do that are run on their own. With
    ``own_only`` everything after admission is restricted to the submissions the batch admits."""

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None,
                 only: DataFrame | None = None, own_only: bool = False, tables: Tables | None = None,
                 again: DataFrame | None = None):
        """``only``: admit just these uuids (those of a micro-batch). ``again``: uuids to admit although they
        are in the ledger; what this batch stores of them stands beside the earlier rows, and counts as the latest."""
        self.spark = spark
        self.t = tables or Tables(spark, data_dir)
        self.only = only
        self.again = again
        self.store = store_dir or session.fresh_dir(spark, "batch")
        self.batch_id = batch_id or uuid.uuid4().hex[:16]
        self.g = ManifestGraphs(spark, data_dir, only=self.admitted if own_only else None, tables=self.t)

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    @property
    def objects(self) -> DataFrame:
        return self.g.objects

    @cached_property
    def admitted(self) -> DataFrame:
        """Submissions with an index that neither the ledger table nor the store's ledger has."""
        ledger = self.t.run_ledger.select("uuid")
        stored = read_store(self.spark, self.path("ledger"))
        if stored is not None:
            ledger = ledger.unionByName(stored.select("uuid"))
        if self.again is not None:
            ledger = ledger.join(self.again.select("uuid"), "uuid", "left_anti")
        admitted = ob.intake_submissions(ob.valid_objects(self.t.bucket_listing), ledger)
        if self.only is not None:
            admitted = admitted.join(self.only.select("uuid"), "uuid", "left_semi")
        return session.cut_lineage(admitted, "admitted")  # stays the same once the ledger is written

    @cached_property
    def index_names(self) -> DataFrame:
        return self.g.index_docs.select("uuid", "index_name")

    @cached_property
    def density_jobs(self) -> DataFrame:
        return jb.density_jobs(self.g.job_specs, self.index_names)

    @cached_property
    def validation(self) -> DataFrame:
        return session.cut_lineage(jb.density_validation(self.density_jobs, self.job_histogram, self.t.density_series),
                                   "density_validation")

    @cached_property
    def job_histogram(self) -> DataFrame:
        return jb.job_histogram(self.density_jobs, self.t.cage_samples)

    @cached_property
    def outcomes(self) -> DataFrame:
        return session.cut_lineage(jb.route_jobs(self.g.job_specs, self.validation), "job_outcomes")

    @cached_property
    def runs(self) -> DataFrame:
        return session.cut_lineage(jb.run_status(self.admitted, self.g.fetch, self.g.indexes, self.g.status, self.outcomes), "run_status")

    @cached_property
    def contents(self) -> DataFrame:
        return jb.result_documents(self.validation, self.density_jobs, self.job_histogram)

    @cached_property
    def published(self) -> DataFrame:
        out = pb.publish_results(self.outcomes, self.contents, self.path("results"), self.batch_id)
        return session.cut_lineage(out)

    @cached_property
    def archived(self) -> DataFrame:
        return pb.archive_inputs(self.objects, self.runs, self.path("archive"), self.batch_id)

    @cached_property
    def resources(self) -> DataFrame:
        return ft.data_resources(self.objects, self.t.object_bodies)

    @cached_property
    def bases(self) -> DataFrame:
        idx = self.g.indexes
        ok = F.col("signal") == "working"
        return idx.select("uuid", F.when(ok, F.col("base_prefix")).otherwise(F.lit(pb.DEFAULT_BASE)).alias("base"))

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return session.cut_lineage(pb.ledger_rows(self.admitted, self.runs, self.g.indexes, self.resources,
                                                  self.published))

    def save(self, rows: DataFrame, name: str, keys: list[str]) -> None:
        """Add rows to a table of the store: those whose key it lacks, or all of them in a repeated run."""
        if self.again is None:
            append_new(rows, self.path(name), self.batch_id, keys)
        else:
            append(rows, self.path(name), self.batch_id)

    def write_ledger(self) -> DataFrame:
        self.save(self.ledger_rows, "ledger", pb.LEDGER_KEY)
        return lg.ledger_current(pb.ledger_with_batches(self.t.run_ledger, self.path("ledger")))

    def manifest_graph(self) -> DataFrame:
        working = self.g.status.filter(F.col("signal") == "working").select("uuid")
        roots = self.g.roots.join(working, "uuid", "left_semi")
        outcomes = self.outcomes.join(working, "uuid", "left_semi")
        return pv.manifest_triples(self.g.triples, roots, self.g.job_specs, outcomes, self.bases)


def _runs_of_history(t) -> tuple[DataFrame, DataFrame]:
    cur = lg.ledger_current(t.run_ledger)
    runs = cur.select("uuid", "signal", F.timestamp_seconds("start_time_unix").alias("started_at"),
                      F.timestamp_seconds("end_time_unix").alias("ended_at"))
    bases = cur.select("uuid", F.concat(F.lit(pb.DEFAULT_BASE), F.col("uuid"), F.lit("/")).alias("base"))
    return runs, bases


def _app_version(spark: SparkSession) -> str:
    return f"caligus {caligus.__version__}; spark {spark.version}; app {spark.sparkContext.applicationId}"


def density_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    v = Batch(spark, data_dir).validation
    return v.select("uuid", "job_id", "series", "signal", "n_obs", "top_bin", "exposure", "start_dist", "k_inf",
                    "k_acc", "k_fall", "dist")


def run_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Batch(spark, data_dir).outcomes.select("uuid", "job_id", "job_type", "signal", "result_id", "source_job",
                                                  "output_format", "started_at", "ended_at")


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return Batch(spark, data_dir).runs


def job_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Batch(spark, data_dir).outcomes.groupBy("job_type", "signal").agg(F.count(F.lit(1)).alias("n_jobs"),
                                               F.count_distinct("uuid").alias("n_submissions"))


def publish_results(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return Batch(spark, data_dir, store_dir).published


def archive_inputs(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return Batch(spark, data_dir, store_dir).archived.drop("source_name")


def archive_contents(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Texts of every processed submission's manifests and schemas, as the archive gives them back."""
    b = Batch(spark, data_dir, store_dir)
    return pb.archive_contents(b.archived, b.t.object_bodies, b.path("archive_texts"), b.batch_id)


def mint_ids(spark: SparkSession, data_dir: str, default_base: str = pb.DEFAULT_BASE) -> DataFrame:
    b = Batch(spark, data_dir)
    specs = b.g.job_specs.join(b.admitted.select("uuid"), "uuid", "left_semi")
    return pb.mint_ids(b.admitted, b.g.indexes, specs, default_base)


def output_names(spark: SparkSession, data_dir: str, prefix: str = pb.DEFAULT_LINK_PREFIX) -> DataFrame:
    b = Batch(spark, data_dir)
    return pb.output_names(b.admitted, b.g.indexes, b.published, b.archived, prefix)


def update_run_ledger(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    b = Batch(spark, data_dir, store_dir)
    return b.write_ledger().drop("recorded_at")


def provenance_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """PROV graph of every recorded run, from the work log and the current ledger."""
    t = ManifestGraphs(spark, data_dir).t
    runs, bases = _runs_of_history(t)
    return pv.provenance_triples(t.stage_log, runs, bases, _app_version(spark))


def manifest_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Batch(spark, data_dir).manifest_graph()


def write_processed_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One Turtle document per checked submission: its processed manifest (job specs, before
    running) and, for submissions with a recorded run, that run's provenance."""
    g = ManifestGraphs(spark, data_dir)
    working = g.status.filter(F.col("signal") == "working").select("uuid")
    idx = g.indexes.filter(F.col("signal") == "working")
    bases = idx.select("uuid", F.col("base_prefix").alias("base"))
    specs = g.job_specs.join(working, "uuid", "left_semi")
    pending = specs.select("uuid", "result_id", F.col("job").alias("source_job"), "signal", "output_format")
    graph = pv.manifest_triples(g.triples, g.roots.join(working, "uuid", "left_semi"), specs, pending, bases)
    runs, _ = _runs_of_history(g.t)
    prov = pv.provenance_triples(g.t.stage_log.join(working, "uuid", "left_semi"), runs.join(working, "uuid", "left_semi"),
                                 bases, _app_version(spark))
    docs = pv.turtle_documents(graph.unionByName(prov, allowMissingColumns=True), bases)
    names = idx.select("uuid", pb.processed_manifest_name(F.col("ttl_name"), F.col("uuid"), F.lit(True)).alias("file"))
    out = docs.join(names, "uuid").select("uuid", "file", "document")
    path = out_dir or session.fresh_dir(spark, "processed_manifests")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def submission_report(spark: SparkSession, data_dir: str, prefix: str = pb.DEFAULT_LINK_PREFIX,
                      zone: str = "GB-Eire") -> DataFrame:
    b = Batch(spark, data_dir)
    return report(b, prefix, zone)


def report(b: Batch, prefix: str = pb.DEFAULT_LINK_PREFIX, zone: str = "GB-Eire") -> DataFrame:
    """One nested row per admitted submission. Tables, jobs and results appear in full only for
    runs that reached the jobs; failed parts are shown by name and state only."""
    tz = b.spark.conf.get("spark.sql.session.timeZone")

    def link(f):
        return F.concat(F.lit(prefix + "/"), F.col("uuid"), F.lit("/"), f)

    tables = (mf.load_tables(b.g.triples, b.g.roots, b.g.ns, **b.g._walk())
              .join(b.g.resources.filter(F.col("kind") == "resource")
                    .select("uuid", F.col("table").alias("table_iri"), "extant"), ["uuid", "table_iri"], "left")
              .groupBy("uuid").agg(F.array_sort(F.collect_list(F.struct(
                  "table_id", "title", "resource_path", "schema_path_ttl", "extant"))).alias("tables")))
    files = pb.result_files(b.outcomes).join(b.published.select("uuid", "job_id", "written"), ["uuid", "job_id"], "left")
    full = F.col("signal").isin("working", "ignored")
    scopes = b.g.scopes.groupBy("uuid", "job_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "role", "column", F.col("variable_curie").alias("variable")))).alias("scopes"))
    jobs = (files.join(scopes, ["uuid", "job_id"], "left").groupBy("uuid").agg(F.array_sort(F.collect_list(F.struct(
        "job_id", "signal",
        F.when(full, F.col("job_type")).alias("job_type"),
        F.when(F.col("signal") == "working", link(F.col("file_name"))).alias("result_link"),
        F.when(full, F.col("scopes")).alias("scopes")))).alias("jobs")))
    manifest = b.g.indexes.select("uuid", pb.processed_manifest_name(
        F.col("ttl_name"), F.col("uuid"), F.col("signal") == "working").alias("manifest_file"))
    told = lg.explain(b.runs.select("uuid", "signal", "stage_signal")).select("uuid", "reason", "message")
    ended = b.ledger_rows.select("uuid", format_time(F.col("end_time_unix"), zone, tz).alias("ended"))
    runs = (b.runs.join(b.admitted.select("uuid", "owner", "admitted_at"), "uuid")
            .join(told, "uuid", "left").join(ended, "uuid", "left"))
    shown = F.col("signal").isin("working", "job_errors")
    return (runs.join(manifest, "uuid", "left").join(tables, "uuid", "left").join(jobs, "uuid", "left")
            .select("uuid", "owner", "signal", "stage_signal", "n_jobs", "n_failed",
                    format_time(F.unix_seconds("admitted_at"), zone, tz).alias("admitted"), "ended", "reason", "message",
                    link(F.col("manifest_file")).alias("manifest_link"),
                    F.when(shown, F.col("tables")).alias("tables"),
                    F.when(shown, F.col("jobs")).otherwise(F.transform("jobs", lambda j: F.struct(
                        j["job_id"].alias("job_id"), j["signal"].alias("signal"),
                        F.when(F.lit(False), j["job_type"]).alias("job_type"),
                        F.when(F.lit(False), j["result_link"]).alias("result_link"),
                        F.when(F.lit(False), j["scopes"]).alias("scopes")))).alias("jobs")))


def store_of(spark: SparkSession, data_dir: str) -> str:
    """The store that every run over a data folder uses unless it is given another."""
    return session.work_dir(spark, "stores", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16])


def process_submissions_batch(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                              batch_id: str | None = None) -> DataFrame:
    """Admit new submissions, fetch, check and run them, publish results, archive inputs, write provenance
    and the report, and write the ledger last. Returns the current ledger rows of all submissions that
    runs with this store have processed."""
    b = Batch(spark, data_dir, store_dir or store_of(spark, data_dir), batch_id, own_only=True)
    if not b.admitted.isEmpty():
        process_batch(b)
    return processed(spark, b.t.run_ledger, b.store)


def processed(spark: SparkSession, ledger: DataFrame, store: str) -> DataFrame:
    """Current ledger rows of the submissions in the store's ledger."""
    stored = read_store(spark, f"{store}/ledger")
    if stored is None:
        return ledger.drop("recorded_at").limit(0)
    current = lg.ledger_current(pb.ledger_with_batches(ledger, f"{store}/ledger"))
    return current.join(stored.select("uuid").distinct(), "uuid", "left_semi").drop("recorded_at")


def process_batch(b: Batch) -> DataFrame:
    """Every step of one batch, with the ledger written last; returns the current ledger."""
    spark, store = b.spark, b.store
    ft.store_contents(ft.checked_objects(b.objects, b.t.object_bodies), b.path("contents"), b.batch_id)
    b.published.count()
    b.archived.count()
    graph = b.manifest_graph()
    runs = b.ledger_rows.select("uuid", "signal", F.timestamp_seconds("start_time_unix").alias("started_at"),
                                F.col("recorded_at").alias("ended_at"))
    manifests = b.g.roots.join(b.g.status.filter(F.col("signal") == "working"), "uuid", "left_semi").select(
        "uuid", F.concat("root", F.lit("_processed")).alias("iri"))
    results = b.outcomes.filter(F.col("signal") == "working").join(b.bases, "uuid").select(
        "uuid", pv.result_iri(F.col("base"), F.col("result_id")).alias("iri"))
    prov = pv.provenance_triples(_batch_work(b), runs, b.bases, _app_version(spark), manifests.unionByName(results))
    docs = pv.turtle_documents(graph.unionByName(prov, allowMissingColumns=True), b.bases)
    b.save(docs, "processed_manifests", ["uuid"])
    b.save(report(b), "report", ["uuid"])
    return b.write_ledger()


def _batch_work(b: Batch) -> DataFrame:
    """The work log of this batch: one entry per stage reached, the failing stage last."""
    r = b.runs.join(b.admitted.select("uuid", "index_name", "admitted_at"), "uuid")
    r = r.join(b.g.indexes.select("uuid", "ttl_name"), "uuid", "left")
    now = F.current_timestamp()
    fetch_sig = F.when(F.col("signal") == "see_pre", F.col("stage_signal")).otherwise(F.lit("working"))
    prod_sig = F.when(F.col("signal") == "see_producer", F.col("stage_signal")).otherwise(F.lit("working"))
    run_sig = F.when(F.col("signal") == "job_errors", F.lit("job_errors")).otherwise(F.lit("working"))
    named = F.coalesce("ttl_name", F.lit("manifest.ttl"))
    ttl = F.concat(F.regexp_replace("index_name", r"[^/]*$", ""), named)
    def stage(seq: int, name: str, sig, inputs, reached):
        return F.struct(F.lit(seq).alias("seq"), F.lit(name).alias("stage"), sig.alias("sig"),
                        F.array(inputs).alias("inputs"), reached.alias("reached"))

    stages = F.array(
        stage(0, "monitor", F.lit("working"), F.col("index_name"), F.lit(True)),
        stage(1, "fetch", fetch_sig, F.col("index_name"), F.lit(True)),
        stage(2, "producer", prod_sig, ttl, F.col("signal") != "see_pre"),
        stage(3, "runner", run_sig, ttl, ~F.col("signal").isin("see_pre", "see_producer")),
        stage(4, "prepare", F.lit("working"), ttl, F.lit(True)))
    rows = r.select("uuid", "admitted_at", F.inline(stages)).filter("reached")
    return rows.select("uuid", F.col("seq").cast("int").alias("seq"), "stage", F.col("sig").alias("signal"),
                       F.col("admitted_at").alias("invoked_at"), F.col("admitted_at").alias("started_at"),
                       now.alias("ended_at"), "inputs",
                       F.array(F.concat(F.lit("stage_"), F.col("stage"), F.lit("_output"))).alias("outputs"))
