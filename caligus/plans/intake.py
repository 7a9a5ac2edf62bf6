"""Intake and fetch jobs over the object-store listing and fetched bodies.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caligus import session
from caligus.operators import fetch as ft
from caligus.operators import objects as ob
from caligus.sources.tables import Tables


def _objects(t: Tables) -> DataFrame:
    return ob.valid_objects(t.bucket_listing)


def parse_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.parse_object_keys(Tables(spark, data_dir).bucket_listing)


def group_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.group_submissions(_objects(Tables(spark, data_dir)))


def new_submissions(spark: SparkSession, data_dir: str, in_flight: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return ob.new_submissions(_objects(t), t.run_ledger, in_flight)


def ready_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.ready_submissions(_objects(Tables(spark, data_dir)))


def admitted(t: Tables) -> DataFrame:
    return ob.intake_submissions(_objects(t), t.run_ledger)


def intake_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit every new submission that has an index and write the admitted table."""
    path = out_dir or session.fresh_dir(spark, "admitted")
    admitted(Tables(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.late_files(_objects(Tables(spark, data_dir)))


def reuploaded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.reuploaded_objects(Tables(spark, data_dir).bucket_listing)


def submission_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.submission_completeness(_objects(Tables(spark, data_dir)))


def stalled_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ob.stalled_submissions(_objects(t), t.bucket_listing)


def intake_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.intake_latency(admitted(Tables(spark, data_dir)))


def owner_monthly_uuids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.owner_monthly_uuids_approx(_objects(Tables(spark, data_dir)))


def content_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.content_checksums(Tables(spark, data_dir).object_bodies).select("object_id", "md5", "matches")


def changed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ft.changed_content(t.bucket_listing, t.object_bodies)


def fetch_status(t: Tables) -> DataFrame:
    objects = _objects(t)
    return ft.fetch_status(objects, ft.checked_objects(objects, t.object_bodies))


def fetch_submissions(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                      batch_id: str | None = None) -> DataFrame:
    """Verify every ready submission's small objects, store new or changed contents once, and
    mark each submission loaded or failed with its errors."""
    t = Tables(spark, data_dir)
    objects = _objects(t)
    checked = session.cut_lineage(ft.checked_objects(objects, t.object_bodies))
    store = store_dir or session.work_dir(spark, "content_store")
    ft.store_contents(checked, store, batch_id or session.fresh_dir(spark, "fetch").rsplit("/", 1)[-1])
    return ft.fetch_status(objects, checked)


def index_status(t: Tables) -> DataFrame:
    return ft.read_indexes(ft.index_bodies(_objects(t), t.object_bodies))


def read_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_status(Tables(spark, data_dir))


def data_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ft.data_resources(_objects(t), t.object_bodies)
