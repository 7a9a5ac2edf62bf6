"""Builds a small object store (listing and fetched bodies) for tests, as Parquet tables.

All submissions, names and manifests here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NS = "https://meta.example.net/lice/schema/"
T0 = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)


def md5_b64(text: str) -> str:
    return base64.b64encode(hashlib.md5(text.encode("utf-8")).digest()).decode()


def manifest(uuid: str, tables: dict[str, str | None], jobs: list[str], extra: str = "", base=None) -> str:
    base = base or f"https://data.example.net/submissions/{uuid}/"
    lines = [f"@base <{base}> .", "@prefix dct: <http://purl.org/dc/terms/> .", f"@prefix sv: <{NS}> .",
             f"@prefix svj: <{NS}job_> .", "@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .", ""]
    tabs = ", ".join(f"<{t}>" for t in tables)
    job_ids = ", ".join(f"<{j.split()[0]}>" for j in jobs)
    lines.append(f'<Root> a sv:ManifestDesc ; dct:title "t" ; sv:local_version "1.0" ; sv:tables {tabs} ; sv:jobs {job_ids} .')
    for t, path in tables.items():
        if path is None:
            continue
        stem = path.rsplit(".", 1)[0]
        lines.append(f'<{t}> a sv:TableDesc ; sv:resource_path "{path}"^^xsd:anyURI ; '
                     f'sv:schema_path_yaml "{stem}.yaml"^^xsd:anyURI ; sv:schema_path_ttl "{stem}.ttl"^^xsd:anyURI ; '
                     f'sv:resource_hash "00" .')
    for j in jobs:
        lines.append(j.split(" ", 1)[1] if " " in j else "")
    lines.append(extra)
    return "\n".join(lines) + "\n"


def density_job(job="job_d", samples="tab_s", dens="tab_d", time_table=None):
    time_table = time_table or dens
    return (f'{job} <{job}> a sv:JobDesc ; svj:type "density" ; '
            f'svj:scope_collected [ sv:column "TOTAL" ; sv:table <{samples}> ; sv:variable sv:lice_af_total ] ; '
            f'svj:scope_modelled [ sv:column "time" ; sv:table <{time_table}> ; sv:variable sv:time ] , '
            f'[ sv:column "density" ; sv:table <{dens}> ; sv:variable sv:density ] .')


def ignore_job(job="job_i", table="tab_s"):
    return (f'{job} <{job}> a sv:JobDesc ; svj:type "ignore" ; '
            f'svj:scope_descriptive [ sv:column "Cage.Number" ; sv:table <{table}> ; sv:variable sv:cage_number ] , '
            f'[ sv:column "Fish.Species" ; sv:table <{table}> ; sv:variable sv:fish_species ] .')


class Store:
    def __init__(self):
        self.listing: list[dict] = []
        self.bodies: list[dict] = []
        self.gen = 1000

    def put(self, owner: str, uuid: str, file: str, content: str | None = None, minute: int = 0,
            body: bool = True, size: int = 10):
        self.gen += 1
        name = f"{owner}/20250301/{uuid}/{file}"
        oid = f"bucket/{name}/{self.gen}"
        md5 = md5_b64(content if content is not None else name)
        self.listing.append(dict(object_id=oid, listed_at=T0 + timedelta(minutes=minute), bucket="bucket", name=name,
                                 generation=self.gen, md5_hash=md5, size=size, content_type="text/plain",
                                 updated=T0 + timedelta(minutes=minute)))
        if body and content is not None:
            self.bodies.append(dict(object_id=oid, generation=self.gen, name=name, md5_hash=md5, content=content,
                                    fetch_error=None, fetched_at=T0 + timedelta(hours=1)))

    def submission(self, uuid: str, ttl: str | None, files=("samples_1.csv", "density_1.csv"), owner="crew",
                   index: str | None = None, minute: int = 0):
        base = f"https://data.example.net/submissions/{uuid}/"
        for f in files:
            self.put(owner, uuid, f, None, minute)
            stem = f.rsplit(".", 1)[0]
            self.put(owner, uuid, stem + ".ttl", "# schema", minute)
            self.put(owner, uuid, stem + ".yaml", "# schema", minute)
        if ttl is not None:
            self.put(owner, uuid, "manifest.ttl", ttl, minute)
        self.put(owner, uuid, "manifest.yaml", "title: t", minute)
        idx = index if index is not None else f"manifest.yaml\nmanifest.ttl\n{base}\nRoot"
        self.put(owner, uuid, ".index", idx, minute + 1)

    def write(self, folder: str, extra: dict[str, pa.Table] | None = None):
        os.makedirs(folder, exist_ok=True)
        ts = pa.timestamp("us", tz="UTC")
        listing_schema = pa.schema([("object_id", pa.string()), ("listed_at", ts), ("bucket", pa.string()),
                                    ("name", pa.string()), ("generation", pa.int64()), ("md5_hash", pa.string()),
                                    ("size", pa.int64()), ("content_type", pa.string()), ("updated", ts)])
        bodies_schema = pa.schema([("object_id", pa.string()), ("generation", pa.int64()), ("name", pa.string()),
                                   ("md5_hash", pa.string()), ("content", pa.string()), ("fetch_error", pa.string()),
                                   ("fetched_at", ts)])
        pq.write_table(pa.Table.from_pylist(self.listing, listing_schema), f"{folder}/bucket_listing.parquet")
        pq.write_table(pa.Table.from_pylist(self.bodies, bodies_schema), f"{folder}/object_bodies.parquet")
        for name, table in (extra or {}).items():
            pq.write_table(table, f"{folder}/{name}.parquet")


def samples_table(rows):
    cols = ["source_object", "line_no", "survey_series", "deployment_date", "recovery_date", "sampling_note",
            "sampled_fish_number", "cage_number", "fish_length_mm", "fish_weight_g", "fish_species", "head_oper",
            "mouth_gills", "ant_dors", "post_dors", "ant_vent", "post_vent", "dorsal", "pectoral", "pelvic", "anal",
            "adipose", "caudal", "bag", "bin", "total"]
    recs = []
    for so, line, total in rows:
        r = {c: None for c in cols}
        r.update(source_object=so, line_no=line, survey_series="s", deployment_date="2025-01-01",
                 recovery_date="2025-01-08", cage_number="1", fish_species="salmon", total=total)
        recs.append(r)
    schema = pa.schema([(c, pa.int64() if c == "line_no" else pa.string()) for c in cols])
    return pa.Table.from_pylist(recs, schema)


def series_table(rows):
    schema = pa.schema([("source_object", pa.string()), ("line_no", pa.int64()), ("time", pa.string()),
                        ("density", pa.string()), ("recorded_at", pa.string())])
    return pa.Table.from_pylist([dict(source_object=so, line_no=i, time=t, density=d, recorded_at=None)
                                 for so, i, t, d in rows], schema)
