import pytest
from pyspark.sql import functions as F

import frames
from caligus.functions.names import is_object_key
from caligus.operators import ledger as lg
from caligus.plans import history, history_sql, intake, intake_sql

INTAKE_SQL = ["parse_object_keys", "group_submissions", "new_submissions", "ready_submissions",
              "intake_submissions", "late_files", "reuploaded_objects", "submission_completeness",
              "stalled_submissions", "intake_latency", "content_md5", "changed_content", "fetch_submissions",
              "read_indexes", "data_resources"]
HISTORY_SQL = ["ledger_current", "runs_since", "lookup_runs", "failure_breakdown", "retry_candidates",
               "stage_durations", "lineage_chain", "status_message", "format_time"]


@pytest.mark.parametrize("name", INTAKE_SQL)
def test_intake_matches_reference_sql(spark, data_dir, odd_dir, name):
    for d in (data_dir, odd_dir):
        frames.assert_same(getattr(intake, name)(spark, d), frames.duck(getattr(intake_sql, name.upper() + "_SQL"), d))


@pytest.mark.parametrize("name", HISTORY_SQL)
def test_history_matches_reference_sql(spark, data_dir, odd_dir, name):
    for d in (data_dir, odd_dir):
        frames.assert_same(getattr(history, name)(spark, d), frames.duck(getattr(history_sql, name.upper() + "_SQL"), d))


def test_object_keys(spark):
    u = "0d5e7a3c-91b2-4f6e-8a47-c3e2b1f09a64"
    names = {f"ops/20240315/{u}/a.csv": True, f"ops/20240315/{u}/": False, f"ops/2024031x/{u}/a.csv": False,
             f"ops/20240315/{u.upper()}/a.csv": False, f"ops/20240315/{u.replace('-', '_')}/a.csv": False,
             f"ops/x/20240315/{u}/a.csv": False, f"20240315/{u}/a.csv": False, None: False}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.ok for r in df.select("name", is_object_key(F.col("name")).alias("ok")).collect()}
    assert got == names


def test_ledger_bounds(spark):
    # Three runs started 450, 300 and 10 seconds before "now".
    now = 1_700_000_000
    rows = [(f"u{i}", now - d, now - d + 5, "working") for i, d in enumerate((450, 300, 10))]
    ledger = spark.createDataFrame(rows, "uuid string, start_time_unix long, end_time_unix long, signal string") \
        .withColumn("recorded_at", F.current_timestamp()).withColumn("processed_ttl", F.lit("m.processed.ttl"))
    cur = lg.ledger_current(ledger)
    counts = [lg.runs_since(cur, b).count() for b in (now, now - 100, now - 3000, -1)]
    assert counts == [0, 1, 3, 3]


def test_time_labels(spark):
    df = spark.createDataFrame([("a", 1704099900), ("b", 1719824400), ("c", None)], "uuid string, s long") \
        .withColumn("start_time_unix", F.col("s")).withColumn("end_time_unix", F.col("s"))
    got = {r.uuid: r.started for r in lg.format_run_times(df).collect()}
    assert got["a"] == "Monday, 1 January 2024, 09:05 (GMT)"
    assert got["b"] == "Monday, 1 July 2024, 10:00 (GMT+01:00)"
    assert got["c"] is None


def test_fetch_store_reloads_only_changes(spark, data_dir, tmp_path):
    store = str(tmp_path / "store")
    intake.fetch_submissions(spark, data_dir, store_dir=store, batch_id="b1")
    first = spark.read.parquet(store).count()
    intake.fetch_submissions(spark, data_dir, store_dir=store, batch_id="b2")
    assert first > 0 and spark.read.parquet(store).count() == first


def test_approximate_counts(spark, data_dir):
    got = {(r.owner, r.month): r.n_uuids for r in intake.owner_monthly_uuids_approx(spark, data_dir).collect()}
    exact = frames.duck(
        "SELECT split_part(name,'/',1) AS owner, substr(split_part(name,'/',2),1,6) AS month, "
        "count(DISTINCT split_part(name,'/',3)) AS n FROM bucket_listing WHERE regexp_matches(name, "
        "'^[^/]+/[0-9]{8}/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}/[^/]+$') GROUP BY ALL",
        data_dir)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[(r.owner, r.month)] - r.n) <= 0.05 * r.n
