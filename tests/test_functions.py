import base64
import hashlib

from pyspark.sql import functions as F

from caligus.functions.names import content_md5, local_name, normalise_dots, normalise_separators, resource_name, uncase


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.out for r in df.select("v", fn(F.col("v")).alias("out")).collect()}


def test_resource_name(spark):
    got = _apply(spark, resource_name, ["a.csv", "/d/a.csv", "/d/a.csv/", "https://h/d/a.csv", "file:///d/a.csv/",
                                        "https://h/d/a.csv?x=1#frag", "https://h", None])
    assert got == {"a.csv": "a.csv", "/d/a.csv": "/d/a.csv", "/d/a.csv/": "/d/a.csv/", "https://h/d/a.csv": "a.csv",
                   "file:///d/a.csv/": "a.csv", "https://h/d/a.csv?x=1#frag": "a.csv", "https://h": "", None: None}


def test_local_name(spark):
    got = _apply(spark, local_name, ["https://h/d/Root/", "https://h/d/ns#", "/x#/ns#", "", "Root"])
    assert got == {"https://h/d/Root/": "Root", "https://h/d/ns#": "ns#", "/x#/ns#": "ns#", "": "", "Root": "Root"}


def test_normalise_names(spark):
    assert _apply(spark, uncase, ["SimpleConsumer", "HTTPServer", "a.b.RunnerStage", "lice_af_total"]) == {
        "SimpleConsumer": "simple_consumer", "HTTPServer": "http_server", "a.b.RunnerStage": "runner_stage",
        "lice_af_total": "lice_af_total"}
    assert _apply(spark, normalise_separators, ["a-b%20c2.0"]) == {"a-b%20c2.0": "a_b_c2.0"}
    assert _apply(spark, normalise_dots, ["a.b.c"]) == {"a.b.c": "a_b_c"}


def test_content_md5(spark):
    text = "manifest.yaml\nmanifest.ttl\n"
    want = base64.b64encode(hashlib.md5(text.encode()).digest()).decode()
    assert _apply(spark, content_md5, [text]) == {text: want}
