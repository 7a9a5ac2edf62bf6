"""The run ledger: one row per finished submission per write, failures included.

The current view keeps the latest row per uuid by (recorded_at, end_time_unix, signal). It is a
keyed max_by aggregate, which combines map-side, rather than a sort of each uuid's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.functions.names import format_time

LEDGER_COLUMNS = ["uuid", "data_source", "start_time_unix", "end_time_unix", "manifest_ttl", "manifest_yaml",
                  "processed_ttl", "resource_bases", "signal", "result_bases", "recorded_at"]


def ledger_current(ledger: DataFrame) -> DataFrame:
    rest = [c for c in ledger.columns if c != "uuid"]
    order = F.struct("recorded_at", "end_time_unix", "signal")
    return (ledger.groupBy("uuid").agg(F.max_by(F.struct(*rest), order).alias("r"))
            .select("uuid", *[F.col("r." + c).alias(c) for c in rest]))


def runs_since(current: DataFrame, after: int = -1) -> DataFrame:
    return (current.filter(F.col("start_time_unix") > F.lit(after))
            .select("uuid", "start_time_unix", "end_time_unix", "signal", "processed_ttl"))


def lookup_runs(current: DataFrame, uuids: DataFrame) -> DataFrame:
    return (current.join(uuids.select("uuid").distinct(), "uuid", "left_semi")
            .select("uuid", "start_time_unix", "end_time_unix", "signal", "resource_bases", "result_bases"))


def utc_month(seconds) -> F.Column:
    """yyyy-MM of Unix seconds in UTC, independent of the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")), "yyyy-MM")


def failure_breakdown(current: DataFrame) -> DataFrame:
    dur = F.when(F.col("end_time_unix").isNotNull(), F.col("end_time_unix") - F.col("start_time_unix"))
    n_res = F.when(F.col("result_bases").isNotNull(), F.size("result_bases")).otherwise(F.lit(0))
    return (current.groupBy(utc_month(F.col("start_time_unix")).alias("month"), "signal")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.avg(dur).alias("mean_seconds"),
                 F.sum(n_res).cast("long").alias("n_results")))


def retry_candidates(current: DataFrame, objects: DataFrame) -> DataFrame:
    per = (objects.groupBy("uuid")
           .agg(F.bool_or(F.col("file") == ".index").alias("has_index"),
                F.max(F.unix_micros("updated")).alias("last_updated_us")))
    failed = current.filter(~F.coalesce(F.col("signal") == "working", F.lit(False)))
    newer = F.coalesce(F.col("last_updated_us") > F.col("end_time_unix") * F.lit(1_000_000), F.lit(False))
    return failed.join(per, "uuid").select("uuid", "signal", "has_index", newer.alias("newer_upload"))


def format_run_times(current: DataFrame, zone: str = "GB-Eire") -> DataFrame:
    tz = current.sparkSession.conf.get("spark.sql.session.timeZone")
    return current.select("uuid", format_time(F.col("start_time_unix"), zone, tz).alias("started"),
                          format_time(F.col("end_time_unix"), zone, tz).alias("ended"))


# Why a run stopped, by run signal and the failing stage's signal.
_PRODUCER_REASONS = {"empty_manifest": "manifest_name", "bad_manifest_tables": "manifest_tables",
                     "bad_input_graph": "manifest_graph", "working": "manifest_handover"}
_PRE_REASONS = {"empty_index": "index_empty", "bad_index": "index_malformed", "working": "index_handover"}
_MESSAGES = {
    "ok": "Everything succeeded.",
    "jobs_failed": "At least one job failed.",
    "manifest_name": "The manifest could not be found: check its name and root IRI.",
    "manifest_tables": "The manifest graph is valid but its tables are not all uploaded.",
    "manifest_graph": "The manifest graph could not be loaded.",
    "manifest_handover": "The manifest step finished but the jobs were not handed over.",
    "manifest_unspecified": "The manifest step failed without a reason.",
    "manifest_other": "The manifest step failed: ",
    "index_empty": "The index file is empty.",
    "index_malformed": "The index file is malformed.",
    "index_handover": "The index was read but the manifest step was not reached.",
    "index_unspecified": "Reading the index failed without a reason.",
    "index_other": "Reading the index failed: ",
    "jobs_unspecified": "The jobs failed without a reason.",
    "jobs_other": "The jobs failed: ",
}


def _by_stage(stage_signal, table: dict, unspecified: str, other: str):
    expr = F.when(stage_signal.isNull(), F.lit(unspecified))
    for k, v in table.items():
        expr = expr.when(stage_signal == k, F.lit(v))
    return expr.otherwise(F.lit(other))


def status_message(current: DataFrame, work: DataFrame) -> DataFrame:
    stages = (work.filter(F.col("stage").isin("producer", "fetch"))
              .groupBy("uuid").agg(F.max_by(F.when(F.col("stage") == "producer", F.col("signal")),
                                            F.when(F.col("stage") == "producer", F.col("seq"))).alias("producer"),
                                   F.max_by(F.when(F.col("stage") == "fetch", F.col("signal")),
                                            F.when(F.col("stage") == "fetch", F.col("seq"))).alias("fetch")))
    runs = current.select("uuid", "signal").join(stages, "uuid", "left")
    sig = F.col("signal")
    stage_signal = (F.when(sig == "see_producer", F.col("producer")).when(sig == "see_pre", F.col("fetch")))
    return explain(runs.withColumn("stage_signal", stage_signal))


def explain(runs: DataFrame) -> DataFrame:
    """Runs (uuid, signal, stage_signal) with the reason for their state and a message for their owner."""
    sig = F.col("signal")
    reason = (F.when(sig.isNull(), F.lit("jobs_unspecified"))
              .when(sig == "working", F.lit("ok"))
              .when(sig == "job_errors", F.lit("jobs_failed"))
              .when(sig == "see_producer", _by_stage(F.col("stage_signal"), _PRODUCER_REASONS,
                                                     "manifest_unspecified", "manifest_other"))
              .when(sig == "see_pre", _by_stage(F.col("stage_signal"), _PRE_REASONS, "index_unspecified", "index_other"))
              .otherwise(F.lit("jobs_other")))
    quoted = (F.when(F.col("reason").isin("manifest_other", "index_other"), F.col("stage_signal"))
              .when(F.col("reason") == "jobs_other", sig))
    msg = F.create_map(*[x for k, v in _MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    message = F.concat(msg[F.col("reason")], F.coalesce(F.col("quoted"), F.lit("")))
    return (runs.withColumn("reason", reason)
            .withColumn("quoted", quoted).withColumn("message", message)
            .select("uuid", "signal", "stage_signal", "reason", "quoted", "message"))
