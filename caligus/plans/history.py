"""Run history jobs: the ledger's current view, queries over it, and the work log.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caligus.operators import ledger as lg
from caligus.operators import objects as ob
from caligus.operators import worklog as wl
from caligus.sources.tables import Tables


def current(t: Tables) -> DataFrame:
    return lg.ledger_current(t.run_ledger)


def ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(Tables(spark, data_dir))


def runs_since(spark: SparkSession, data_dir: str, after: int = -1) -> DataFrame:
    return lg.runs_since(current(Tables(spark, data_dir)), after)


def lookup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.lookup_runs(current(t), ob.valid_objects(t.bucket_listing))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.failure_breakdown(current(Tables(spark, data_dir)))


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.retry_candidates(current(t), ob.valid_objects(t.bucket_listing))


def format_time(spark: SparkSession, data_dir: str, zone: str = "GB-Eire") -> DataFrame:
    return lg.format_run_times(current(Tables(spark, data_dir)), zone)


def status_message(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.status_message(current(t), t.stage_log)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.stage_durations(Tables(spark, data_dir).stage_log)


def lineage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.lineage_chain(Tables(spark, data_dir).stage_log)


def append_work(spark: SparkSession, data_dir: str, stage: str = "compose", signal: str = "working") -> DataFrame:
    return wl.append_work(Tables(spark, data_dir).stage_log, stage, signal)
