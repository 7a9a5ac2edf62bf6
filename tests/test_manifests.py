import pytest

from caligus.plans import manifests, manifests_sql
from caligus.sources.turtle import TurtleError, parse_turtle
import frames
from store import Store, density_job, ignore_job, manifest

U = {k: f"{i:08x}-0000-4000-8000-{i:012x}" for i, k in enumerate(
    ["good", "alt_base", "undescribed", "not_uploaded", "empty", "density", "syntax", "no_variable", "bad_index",
     "split", "unknown_type"], start=1)}


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    s = Store()
    s.submission(U["good"], manifest(U["good"], {"tab_s": "samples_1.csv", "tab_d": "density_1.csv"}, [ignore_job()]))
    alt = "https://other.example.org/m/"
    s.submission(U["alt_base"], manifest(U["alt_base"], {"tab_s": "samples_1.csv"}, [ignore_job()], base=alt),
                 index=f"manifest.yaml\nmanifest.ttl\n{alt}\nRoot")
    s.submission(U["undescribed"], manifest(U["undescribed"], {"tab_s": "samples_1.csv", "tab_x": None},
                                            [ignore_job()]))
    s.submission(U["not_uploaded"], manifest(U["not_uploaded"], {"tab_s": "samples_1.csv", "tab_m": "missing.csv"},
                                             [ignore_job()]))
    s.submission(U["empty"], "@prefix sv: <https://meta.example.net/lice/schema/> .\n")
    s.submission(U["density"], manifest(U["density"], {"tab_s": "samples_1.csv", "tab_d": "density_1.csv"},
                                        [density_job()]))
    s.submission(U["syntax"], manifest(U["syntax"], {"tab_s": "samples_1.csv"}, [ignore_job()]).replace(" .\n", "\n", 1))
    s.submission(U["no_variable"], manifest(U["no_variable"], {"tab_s": "samples_1.csv"}, [ignore_job()])
                 .replace(" ; sv:variable sv:fish_species", ""))
    s.submission(U["bad_index"], manifest(U["bad_index"], {"tab_s": "samples_1.csv"}, [ignore_job()]),
                 index="manifest.yaml\nmanifest.ttl\n")
    s.submission(U["split"], manifest(U["split"], {"tab_s": "samples_1.csv", "tab_d": "density_1.csv",
                                                   "tab_t": "times.csv"}, [density_job(time_table="tab_t")]),
                 files=("samples_1.csv", "density_1.csv", "times.csv"))
    s.submission(U["unknown_type"], manifest(U["unknown_type"], {"tab_s": "samples_1.csv"},
                                             [ignore_job().replace('"ignore"', '"histogram"')]))
    folder = str(tmp_path_factory.mktemp("store"))
    s.write(folder)
    return folder


def test_manifest_signals(spark, store_dir):
    got = {r.uuid: r.signal for r in manifests.check_manifests(spark, store_dir).collect()}
    want = {"good": "working", "alt_base": "working", "undescribed": "bad_input_graph",
            "not_uploaded": "bad_manifest_tables", "empty": "empty_manifest", "density": "working",
            "syntax": "bad_input_graph", "no_variable": "bad_input_graph", "bad_index": "see_pre",
            "split": "working", "unknown_type": "working"}
    assert got == {U[k]: v for k, v in want.items()}


def test_job_specs(spark, store_dir):
    specs = {(r.uuid, r.job_id): r for r in manifests.build_job_specs(spark, store_dir).collect()}
    d = specs[(U["density"], "job_d")]
    assert (d.signal, d.count_file, d.count_column, d.forcing_file, d.time_column, d.density_column) == \
        ("working", "samples_1.csv", "TOTAL", "density_1.csv", "time", "density")
    assert d.result_id == f"https://data.example.net/submissions/{U['density']}/job_d_processed"
    assert specs[(U["split"], "job_d")].signal == "failure_prereq"
    assert specs[(U["good"], "job_i")].signal == "ignored"
    assert specs[(U["unknown_type"], "job_i")].signal == "bad_job_spec"
    assert not any(u == U["not_uploaded"] for u, _ in specs)


def test_descriptors_and_resources(spark, store_dir):
    problems = {(r.uuid, r.node.rsplit("/", 1)[-1] if r.node else None, r.property, r.problem)
                for r in manifests.check_descriptors(spark, store_dir).collect()}
    assert (U["undescribed"], "tab_x", "resource_path", "missing") in problems
    assert (U["empty"], "Root", None, "empty_manifest") in problems
    res = {(r.uuid, r.table.rsplit("/", 1)[-1], r.kind): r.extant
           for r in manifests.check_resources(spark, store_dir).collect()}
    assert res[(U["not_uploaded"], "tab_m", "resource")] is False
    assert res[(U["good"], "tab_s", "schema_ttl")] is True


def test_scopes_ranked_by_compact_variable(spark, store_dir):
    rows = sorted((r.rank, r.variable_curie, r.column) for r in manifests.resolve_scopes(spark, store_dir).collect()
                  if r.uuid == U["good"])
    assert rows == [(1, "sv:cage_number", "Cage.Number"), (2, "sv:fish_species", "Fish.Species")]


def test_turtle_syntax():
    text = ('@base <http://ex.org/a/> . @prefix p: <http://ex.org/p#> . PREFIX q: <rel/>\n'
            '<s> p:x "a\\"b" , """long\nstring"""@en-GB , 5 , 1.5 , 1e3 , true ; a q:T ; '
            'p:y [ p:z _:n1 ] , ( 1 2 ) . _:n1 p:w "x"^^p:dt . # comment\n')
    triples, prefixes = parse_turtle(text)
    objs = {(t[2].rsplit("#", 1)[-1], t[3], t[4], t[5], t[6]) for t in triples}
    assert ("x", 'a"b', "literal", "http://www.w3.org/2001/XMLSchema#string", None) in objs
    assert ("x", "long\nstring", "literal", "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en-GB") in objs
    assert ("x", "5", "literal", "http://www.w3.org/2001/XMLSchema#integer", None) in objs
    assert ("x", "true", "literal", "http://www.w3.org/2001/XMLSchema#boolean", None) in objs
    assert any(t[0] == "http://ex.org/a/s" and t[3] == "http://ex.org/a/rel/T" for t in triples)
    assert prefixes == {"p": "http://ex.org/p#", "q": "http://ex.org/a/rel/"}
    for bad in ("<s> <p> <o>", "<s> <p> .", "x:y <p> <o> .", '<s> <p> "unterminated .'):
        with pytest.raises(TurtleError):
            parse_turtle(bad)


@pytest.mark.parametrize("name", ["read_vocabulary", "normalise_name"])
def test_vocabulary_matches_reference_sql(spark, data_dir, odd_dir, name):
    for d in (data_dir, odd_dir):
        frames.assert_same(getattr(manifests, name)(spark, d),
                           frames.duck(getattr(manifests_sql, name.upper() + "_SQL"), d))


def test_names_on_real_manifests(spark, data_dir):
    names = {r.uri: r.name for r in manifests.resource_name_query(spark, data_dir).collect()}
    assert names and all(n is not None for n in names.values())
    assert all(v == k for k, v in names.items() if "/" not in k and ":" not in k)


def test_turtle_names_beyond_ascii():
    triples, _ = parse_turtle("@prefix é: <http://ex.org/é#> . @prefix e: <http://ex.org/> . e:café é:名前 _:ñ1 .", None)
    assert [(t[0], t[2]) for t in triples] == [("http://ex.org/café", "http://ex.org/é#名前")]
