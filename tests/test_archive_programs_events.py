"""Typed values, the archive of texts, external programs, dated series and admission events on made-up submissions."""

import csv
import math
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from caligus.plans import  manifests, pipeline
from caligus.streaming.events import run_admission_events
from store import NS, T0
from test_pipeline import U, folder


def test_mistyped_values_are_set_apart(spark, folder, tmp_path, monkeypatch):
    found = {(r.uuid, r.kind, r.property.removeprefix(NS)): (r.required, r.n_values, r.n_mistyped)
             for r in manifests.check_value_types(spark, folder).collect()}
    assert found[U["density"], "table", "resource_path"] == ("uri", 2, 0)
    assert found[U["density"], "scope", "column"] == ("string", 3, 0) and found[U["density"], "job", "job_type"] == ("string", 1, 0)
    assert not any(mistyped for *_, mistyped in found.values())
    wrong = manifests.ManifestGraphs.triples.func

    def triples(g):  # a made-up path given as a number and a hash given as an IRI
        kind = F.when(F.col("p") == NS + "resource_hash", "iri").otherwise(F.col("o_kind"))
        number = F.when(F.col("p") == NS + "resource_path", "http://www.w3.org/2001/XMLSchema#integer").otherwise(F.col("datatype"))
        return wrong(g).withColumns({"o_kind": kind, "datatype": number})

    monkeypatch.setattr(manifests.ManifestGraphs, "triples", property(triples))
    out = str(tmp_path / "mistyped")
    bad = manifests.check_value_types(spark, folder, out).where("n_mistyped > 0").collect()
    assert {r.property.removeprefix(NS) for r in bad} == {"resource_hash", "resource_path"} and all(r.n_mistyped == r.n_values for r in bad)
    assert spark.read.parquet(out).count() == sum(r.n_mistyped for r in bad)


def test_archive_gives_texts_back_and_stores_equal_ones_once(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    rows = pipeline.archive_contents(spark, folder, store).collect()
    bodies = {(r["name"].split("/", 2)[2], r["content"]) for r in pq.read_table(f"{folder}/object_bodies.parquet").to_pylist()}
    assert rows and all((r.path, r.content) in bodies for r in rows)
    texts = [r.content for r in rows]
    assert all(r.n_same == texts.count(r.content) for r in rows)
    kept = lambda name: spark.read.parquet(f"{store}/archive_texts/{name}").count()
    sizes = kept("texts"), kept("references")
    assert sizes == (len(set(texts)), len(rows))
    assert sorted(pipeline.archive_contents(spark, folder, store).collect()) == sorted(rows) and (kept("texts"), kept("references")) == sizes


def density_series(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/density_series.parquet")


def test_each_submission_gives_one_event(spark, tmp_path):
    """Made-up polls: x is complete, y never gets an index, z's index is listed late and its note later still."""
    ids = {k: f"00000000-0000-4000-8000-00000000000{i}" for i, k in enumerate("xyzw")}
    polls = [(0, "x", "a.csv"), (0, "y", "a.csv"), (5, "x", ".index"), (5, "x", "b.csv"), (5, "z", "a.csv"), (10, "x", "late.csv"),
             (3, "x", "early.csv"), (15, "z", ".index"), (20, "z", "note.csv"), (20, "x", ".index"), (300, "w", ".index"), (600, "w", "a.csv")]
    source = tmp_path / "in"
    source.mkdir()
    schema = pa.schema([("name", pa.string()), ("listed_at", pa.timestamp("us", tz="UTC"))])

    def drop(number: int, rows) -> None:
        rows = [{"name": f"crew/20250301/{ids[k]}/{f}", "listed_at": T0 + timedelta(minutes=m)} for m, k, f in rows]
        pq.write_table(pa.Table.from_pylist(rows, schema), source / f"bucket_listing_{number}.parquet")

    ledger = spark.createDataFrame([], "uuid string")
    run = lambda: run_admission_events(spark, str(source), ledger, str(tmp_path / "out"), delay=timedelta(minutes=12), wait=timedelta(hours=2), max_files=1)
    drop(0, polls[:6])
    run()
    drop(1, polls[6:10])
    drop(2, polls[10:])
    rows = run().collect()  # after a restart
    run()
    found = {r.uuid: (r.event, r.files) for r in rows}
    assert len(rows) == len(found) == run().count()
    assert found == {ids["x"]: ("admitted", ["a.csv", "b.csv", "early.csv"]), ids["y"]: ("expired", ["a.csv"]),
                     ids["z"]: ("admitted", ["a.csv"]), ids["w"]: ("admitted", [])}
