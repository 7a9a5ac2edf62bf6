import json
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import frames
from caligus.operators import provenance, publication, stores, worklog
from caligus.plans import density, manifests, pipeline
from caligus.sources import turtle
from store import NS, T0, Store, density_job, ignore_job, manifest, samples_table, series_table

U = {k: f"{i:08x}-1111-4000-8000-{i:012x}" for i, k in enumerate(
    ["density", "ignored", "bad_count", "missing_column", "no_manifest", "finished", "late"], start=1)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Made-up submissions: one good density job, an ignore job, a malformed count cell,
    # a column that no file has, a missing manifest, one already in the ledger and a late file.
    s = Store()
    tabs = {"tab_s": "samples_1.csv", "tab_d": "density_1.csv"}
    s.submission(U["density"], manifest(U["density"], tabs, [density_job()]))
    s.submission(U["ignored"], manifest(U["ignored"], tabs, [ignore_job()]))
    s.submission(U["bad_count"], manifest(U["bad_count"], tabs, [density_job()]))
    s.submission(U["missing_column"], manifest(U["missing_column"], tabs, [density_job()]).replace('"TOTAL"', '"total"'))
    s.submission(U["no_manifest"], None)
    s.submission(U["finished"], manifest(U["finished"], tabs, [ignore_job()]))
    s.submission(U["late"], manifest(U["late"], tabs, [ignore_job()]), minute=10)
    s.put("crew", U["late"], "late_notes.csv", None, minute=30)
    counts = [0, 1, 1, 2, 2, 2, 3, 3, 4, 5, 7, 12]
    sample_rows, series_rows = [], []
    for key in ("density", "bad_count", "missing_column"):
        so = f"crew/20250301/{U[key]}/samples_1.csv"
        sample_rows += [(so, i + 2, str(c)) for i, c in enumerate(counts)]
        sample_rows.append((so, 2, "0"))  # repeated line
        fo = f"crew/20250301/{U[key]}/density_1.csv"
        series_rows += [(fo, 2, "0", "0.1"), (fo, 3, "24", "0.2"), (fo, 4, "36", "0.0"), (fo, 5, "96", "0.2"),
                        (fo, 6, "112", "0.1")]
    sample_rows.append((f"crew/20250301/{U['bad_count']}/samples_1.csv", 40, "3.0"))
    ledger = pa.Table.from_pylist([dict(uuid=U["finished"], data_source="gcp", start_time_unix=1, end_time_unix=2,
                                        manifest_ttl="manifest.ttl", manifest_yaml="manifest.yaml",
                                        processed_ttl="manifest.processed.ttl", resource_bases=[], signal="working",
                                        result_bases=None, recorded_at=T0 - timedelta(days=1))],
                                  pa.schema([("uuid", pa.string()), ("data_source", pa.string()),
                                             ("start_time_unix", pa.int64()), ("end_time_unix", pa.int64()),
                                             ("manifest_ttl", pa.string()), ("manifest_yaml", pa.string()),
                                             ("processed_ttl", pa.string()), ("resource_bases", pa.list_(pa.string())),
                                             ("signal", pa.string()), ("result_bases", pa.list_(pa.string())),
                                             ("recorded_at", pa.timestamp("us", tz="UTC"))]))
    work = pa.Table.from_pylist([], pa.schema([("uuid", pa.string()), ("seq", pa.int32()), ("stage", pa.string()),
                                               ("signal", pa.string()), ("invoked_at", pa.timestamp("us", tz="UTC")),
                                               ("started_at", pa.timestamp("us", tz="UTC")),
                                               ("ended_at", pa.timestamp("us", tz="UTC")),
                                               ("inputs", pa.list_(pa.string())), ("outputs", pa.list_(pa.string()))]))
    d = str(tmp_path_factory.mktemp("batch"))
    s.write(d, {"cage_samples": samples_table(sample_rows), "density_series": series_table(series_rows), "run_ledger": ledger,
                "stage_log": work})
    return d


def test_density_validation_laws(spark, folder):
    rows = {(r.uuid, r.series): r for r in pipeline.density_validation(spark, folder).collect()}
    ok = rows[(U["density"], "test")]
    assert ok.signal == "working" and ok.n_obs == 12 and ok.top_bin == 12 and abs(ok.exposure - 240.0) < 1e-9
    for series in ("ref", "test"):
        r = rows[(U["density"], series)]
        assert r.dist <= r.start_dist and min(r.k_inf, r.k_acc, r.k_fall) >= 0
    assert rows[(U["bad_count"], "ref")].signal == "job_failure" and rows[(U["bad_count"], "ref")].dist is None
    assert rows[(U["missing_column"], "test")].signal == "job_failure"


def test_run_signals(spark, folder):
    runs = {r.uuid: (r.signal, r.stage_signal) for r in pipeline.run_status(spark, folder).collect()}
    assert runs[U["density"]] == ("working", "working")
    assert runs[U["ignored"]] == ("working", "working")
    assert runs[U["bad_count"]][0] == "job_errors"
    assert runs[U["no_manifest"]] == ("see_producer", "bad_input_graph")
    assert U["finished"] not in runs


def test_results_published_once(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    first = {r.uuid: r for r in pipeline.publish_results(spark, folder, store_dir=store).collect()}
    assert first[U["density"]].written and first[U["density"]].file_name == "result_density_job_d_processed.json"
    assert not first[U["ignored"]].written and first[U["ignored"]].signal == "ignored"
    again = {r.uuid: r.written for r in pipeline.Batch(spark, folder, store, batch_id="second").published.collect()}
    assert again[U["density"]] is False


def test_later_steps_read_what_earlier_ones_stored(spark, folder):
    b = pipeline.Batch(spark, folder)
    for table, name in ((b.runs, "run_status-"), (b.index_names, "index_documents-")):
        assert table.inputFiles() and all(name in f for f in table.inputFiles())


def test_runs_on_one_store_go_on_from_each_other(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    run = lambda batch: {r.uuid: r.signal for r in pipeline.process_submissions_batch(spark, folder, store, batch).collect()}
    tables = ("ledger", "results", "contents", "archive", "report", "processed_manifests")
    sizes = lambda: [spark.read.parquet(f"{store}/{t}").count() for t in tables]
    one, before = run("b1"), sizes()
    assert U["finished"] not in one and one[U["no_manifest"]] == "see_producer"
    assert run("b1") == one and run("b2") == one and sizes() == before


def test_rows_of_a_repeated_batch_name_are_kept(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    stores.append_new(rows(1, 2), path, "same", ["v"])
    stores.append_new(rows(2, 3, None), path, "same", ["v"])
    stores.append_new(rows(None), path, "same", ["v"])
    assert sorted(str(r.v) for r in spark.read.parquet(path).collect()) == ["1", "2", "3", "None"]


def test_a_batch_reads_only_its_own_submissions(spark, folder, tmp_path):
    only = spark.createDataFrame([(U["ignored"],), (U["finished"],)], "uuid string")
    batch = pipeline.Batch(spark, folder, str(tmp_path / "store"), only=only, own_only=True)
    assert {r.uuid for r in batch.g.parsed.select("uuid").distinct().collect()} == {U["ignored"]}
    assert {r.uuid for r in batch.outcomes.collect()} == {U["ignored"]}


def test_results_return_to_earlier_contents(spark, tmp_path):
    path = str(tmp_path / "results")
    outcome = spark.createDataFrame([("u", "j", "working", "x/r", "text/json", "stem")],
                                    "uuid string, job_id string, signal string, result_id string, output_format string, stem string")
    written = []
    for text in ("a", "a", "b", "a", "b"):
        contents = spark.createDataFrame([("u", "j", text)], "uuid string, job_id string, contents string")
        written.append(publication.publish_results(outcome, contents, path, "same").collect()[0].written)
    assert written == [True, False, True, True, True]


def test_archive_keeps_the_highest_generation(spark, tmp_path):
    path = str(tmp_path / "archive")
    runs = spark.createDataFrame([("u", "working"), ("v", "see_pre")], "uuid string, signal string")
    for batch, rows in (("z", [("u", "f", 1, "one", "n"), ("v", "f", 1, "x", "n")]), ("a", [("u", "f", 1, "one", "n"), ("u", "f", 2, "two", "n")])):
        objects = spark.createDataFrame(rows, "uuid string, file string, generation long, md5_hash string, name string")
        got = publication.archive_inputs(objects, runs, path, batch).collect()
    assert [(r.uuid, r.generation, r.md5_hash, r.path) for r in got] == [("u", 2, "two", "u/f")]


def test_report_says_what_became_of_each_submission(spark, folder):
    rows = {r.uuid: r for r in pipeline.submission_report(spark, folder).collect()}
    good, failed, bad = rows[U["density"]], rows[U["bad_count"]], rows[U["no_manifest"]]
    assert good.reason == "ok" and good.ended and [s.column for s in good.jobs[0].scopes] != []
    assert good.jobs[0].result_link.endswith(f"{U['density']}/result_density_job_d_processed.json")
    assert failed.reason == "jobs_failed" and failed.jobs[0].signal == "job_failure" and failed.jobs[0].scopes is None
    assert bad.signal == "see_producer" and bad.reason.startswith("manifest") and bad.message and bad.tables is None


def test_processed_manifest_reads_back(spark, folder):
    batch = pipeline.Batch(spark, folder)
    graph = batch.manifest_graph().filter(F.col("uuid") == U["density"])
    rows = graph.collect()
    assert not [r for r in rows if r.s == r.o]
    base = f"https://data.example.net/submissions/{U['density']}/"
    job, result = base + "job_d_processed", base + "result_job_d_processed"
    assert (job, result) in {(r.s, r.o) for r in rows if r.p.endswith("/result")}
    scopes = [r for r in rows if "job_scope_" in r.p]
    assert len(scopes) == 3 and {r.s for r in scopes} == {job}
    document = provenance.turtle_documents(graph, batch.bases).collect()[0].document
    read = turtle.parse_turtle(document, base)
    assert len(set(map(str, read[0] if isinstance(read, tuple) else read))) == len(rows)


def test_minted_ids_and_output_names(spark, folder):
    base = f"https://data.example.net/submissions/{U['density']}/"
    ids = {(r.uuid, r.kind, r.name): r.iri for r in pipeline.mint_ids(spark, folder).collect()}
    assert ids[U["density"], "manifest", None] == base + "Root_processed"
    assert ids[U["density"], "result", "job_d"] == base + "result_job_d_processed"
    assert ids[U["density"], "stage_output", "fetch"] == base + "stage_fetch_output"
    names = {(r.kind, r.file): r.link for r in pipeline.output_names(spark, folder).filter(F.col("uuid") == U["density"]).collect()}
    assert names["manifest", "manifest.processed.ttl"] == f"https://results.example.net/{U['density']}/manifest.processed.ttl"
    assert ("result", "result_density_job_d_processed.json") in names and ("input", "samples_1.csv") in names


def test_ledger_rows_of_a_batch(spark, folder, tmp_path):
    rows = {r.uuid: r for r in pipeline.update_run_ledger(spark, folder, str(tmp_path / "store")).collect()}
    good = rows[U["density"]]
    assert (good.data_source, good.signal, good.processed_ttl) == ("gcp", "working", "manifest.processed.ttl")
    assert good.end_time_unix >= good.start_time_unix and good.result_bases == ["result_density_job_d_processed.json"]
    assert "samples_1.csv" in good.resource_bases and ".index" not in good.resource_bases
    assert rows[U["finished"]].end_time_unix == 2 and rows[U["no_manifest"]].signal == "see_producer"


def test_outcomes_cover_recorded_submissions_too(spark, folder):
    got = {(r.job_type, r.signal): (r.n_jobs, r.n_submissions) for r in pipeline.job_outcome_summary(spark, folder).collect()}
    assert got["ignore", "ignored"] == (3, 3)  # one of them is in the ledger
    assert got["density", "working"] == (1, 1) and sum(n for n, _ in got.values()) == 6


def test_loaded_manifests_and_unknown_variables(spark, folder, tmp_path):
    rows = {(r.uuid, r.table_id): r for r in manifests.load_manifests(spark, folder).collect()}
    table = rows[U["density"], "tab_s"]
    assert (table.resource_path, table.schema_path_ttl, table.title, table.local_version) == ("samples_1.csv", "samples_1.ttl", None, "1.0")
    vocabulary = [f"<{NS}{name}> <http://www.w3.org/2000/01/rdf-schema#label> \"x\" ." for name in ("time", "density", "cage_number", "fish_species")]
    both = str(tmp_path)
    for name in ("bucket_listing", "object_bodies"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{both}/{name}.parquet")
    spark.createDataFrame(list(enumerate(vocabulary)), "line_no long, line string").write.parquet(both + "/vocab_lines.parquet")
    unknown = manifests.unknown_variables(spark, both).collect()
    assert {r.variable for r in unknown} == {NS + "lice_af_total"} and U["density"] in {r.uuid for r in unknown}


def test_summary_and_charts_of_a_fit(spark, folder):
    file = f"crew/20250301/{U['density']}/samples_1.csv"
    own = lambda df: [r for r in df.collect() if r.source_object == file]
    summary = {r.series: r for r in own(density.fit_summary(spark, folder))}
    scores = own(density.compare_series_at_default_rates(spark, folder))[0]
    assert (summary["test"].k_inf, summary["test"].k_fall, summary["test"].n_in_range, summary["test"].peak_p) == (0.02, 0.01, 12, 0.25)
    assert abs(summary["test"].dist - scores.dist_test) <= 5e-5 and abs(summary["ref"].dist - scores.dist_ref) <= 5e-5
    chart = own(density.chart_series(spark, folder, k=4))
    assert [r.p * 12 for r in sorted(chart, key=lambda r: r.bin) if r.series == "obs"] == pytest.approx([1, 2, 3, 2])
    assert all(r.position == r.bin + 1 <= 4 for r in chart) and len(chart) == 12
    median = density.count_quantiles_approx(spark, folder).collect()
    assert [(r.series, r.n) for r in median] == [("s", 24)] and median[0].q50 in (2, 3) and median[0].q90 in (7, 12)


def test_work_log_entry_and_provenance(spark):
    log = spark.createDataFrame(
        [("u", i, s, "working", T0, T0, T0 + timedelta(seconds=i + 1), [f"in{i}"], [f"out{i}"]) for i, s in enumerate(("monitor", "fetch"))],
        "uuid string, seq int, stage string, signal string, invoked_at timestamp, started_at timestamp, ended_at timestamp, "
        "inputs array<string>, outputs array<string>")
    added = worklog.append_work(log, "compose", "done").filter("seq = 2").collect()
    assert [(r.stage, r.signal, r.inputs, r.outputs) for r in added] == [("compose", "done", ["out1"], ["stage_compose_output"])]
    runs = spark.createDataFrame([("u", "working", T0, T0)], "uuid string, signal string, started_at timestamp, ended_at timestamp")
    bases = spark.createDataFrame([("u", "http://ex.org/")], "uuid string, base string")
    triples = {(r.s, r.p.rsplit("#")[-1], r.o) for r in provenance.provenance_triples(log, runs, bases, "app 1").collect()}
    assert {s for s, p, _ in triples if "stage_fetch" in s} and any(p == "wasInformedBy" or p == "wasDerivedFrom" or p == "used" for _, p, _ in triples)


def test_processed_manifests_are_written(spark, folder):
    docs = {r.uuid: r for r in pipeline.write_processed_manifests(spark, folder).collect()}
    assert U["no_manifest"] not in docs and docs[U["density"]].file == "manifest.processed.ttl"
    triples, prefixes = turtle.parse_turtle(docs[U["density"]].document, None)
    assert prefixes["submission"] == f"https://data.example.net/submissions/{U['density']}/" and len(triples) > 20
