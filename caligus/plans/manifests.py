"""Manifest jobs: parse every submission's Turtle manifest once and check all of them together.

Each public function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caligus import session
from caligus.functions.names import local_name, normalise_dots, normalise_separators, resource_name, uncase
from caligus.operators import fetch as ft
from caligus.operators import manifests as mf
from caligus.operators import objects as ob
from caligus.operators.model import spread
from caligus.sources.tables import Tables
from caligus.sources.turtle import parse_documents

NS = mf.DEFAULT_NS


class ManifestGraphs:
    """The parsed manifests of one data folder and the tables derived from them.

    The parse runs once (Python tasks, one document per row) and is checkpointed, since every
    check reads it."""

    def __init__(self, spark: SparkSession, data_dir: str, ns: str = NS, only: DataFrame | None = None,
                 tables: Tables | None = None):
        """``only``: read, parse and check just the submissions with these uuids."""
        self.t = tables or Tables(spark, data_dir)
        self.ns = ns
        self.only = only

    @cached_property
    def objects(self) -> DataFrame:
        objects = ob.valid_objects(self.t.bucket_listing)
        return objects if self.only is None else objects.join(self.only.select("uuid"), "uuid", "left_semi")

    @cached_property
    def index_docs(self) -> DataFrame:
        return session.cut_lineage(ft.index_bodies(self.objects, self.t.object_bodies), "index_documents")

    @cached_property
    def indexes(self) -> DataFrame:
        return ft.read_indexes(self.index_docs)

    @cached_property
    def docs(self) -> DataFrame:
        return mf.manifest_documents(self.objects, self.t.object_bodies, self.indexes,
                                     self.index_docs.select("uuid", "index_name"))

    @cached_property
    def parsed(self) -> DataFrame:
        return session.cut_lineage(parse_documents(spread(self.docs)), "parsed_manifests")

    @cached_property
    def triples(self) -> DataFrame:
        return mf.triples_of(self.parsed)

    @cached_property
    def prefixes(self) -> DataFrame:
        return mf.prefixes_of(self.parsed)

    @cached_property
    def roots(self) -> DataFrame:
        """Roots of readable documents."""
        return self.docs.select("uuid", "root").join(mf.unreadable(self.parsed), "uuid", "left_anti")

    @cached_property
    def nodes(self) -> dict[str, DataFrame]:
        """Root, table, job and scope nodes, walked once per batch."""
        walked = mf.graph_nodes(self.triples, self.roots, self.ns)
        return {k: session.cut_lineage(v, "nodes") for k, v in walked.items()}

    @cached_property
    def values(self) -> DataFrame:
        """Per (uuid, node): each descriptor property's smallest value and number of values."""
        return session.cut_lineage(mf.node_values(self.triples, mf._props(self.ns)), "node_values")

    def _walk(self) -> dict:
        return {"nodes": self.nodes, "vals": self.values}

    @cached_property
    def problems(self) -> DataFrame:
        return session.cut_lineage(mf.descriptor_problems(self.triples, self.roots, self.ns, **self._walk()),
                                   "problems")

    @cached_property
    def resources(self) -> DataFrame:
        return session.cut_lineage(mf.resource_checks(self.triples, self.roots, self.objects, self.ns, **self._walk()),
                                   "resources")

    @cached_property
    def scopes(self) -> DataFrame:
        return session.cut_lineage(mf.scopes(self.triples, self.roots, self.prefixes, self.ns, **self._walk()),
                                   "scopes")

    @cached_property
    def jobs(self) -> DataFrame:
        return session.cut_lineage(mf.job_defaults(self.triples, self.roots, self.ns, **self._walk()), "jobs")

    @cached_property
    def bindings(self) -> DataFrame:
        return mf.bind_job_inputs(self.scopes, self.jobs, self.ns)

    @cached_property
    def fetch(self) -> DataFrame:
        return session.cut_lineage(
            ft.fetch_status(self.objects, ft.checked_objects(self.objects, self.t.object_bodies)), "fetch")

    @cached_property
    def status(self) -> DataFrame:
        ready = ob.index_rows(self.objects).select("uuid").distinct()
        return session.cut_lineage(mf.manifest_status(ready, self.fetch, self.indexes, self.parsed, self.triples,
                                                      self.roots, self.problems, self.resources, self.ns,
                                                      **self._walk()), "manifest_status")

    @cached_property
    def job_specs(self) -> DataFrame:
        working = self.status.filter(F.col("signal") == "working").select("uuid")
        jobs = self.jobs.join(working, "uuid", "left_semi")
        b = self.bindings
        signal = (F.when(F.col("job_type") == "ignore", F.lit("ignored"))
                  .when(F.col("job_type") == "density", F.col("bind_signal"))
                  .otherwise(F.lit("bad_job_spec")))
        ok = (F.col("job_type") == "density") & (F.col("bind_signal") == "working")
        cols = ["count_file", "count_column", "forcing_file", "time_column", "density_column"]
        specs = (jobs.join(b.withColumnRenamed("signal", "bind_signal"), ["uuid", "job_id"], "left")
                 .select("uuid", "job_id", "job_type", "output_format", "extension", "stem", signal.alias("signal"),
                         F.concat("job", F.lit("_processed")).alias("result_id"),
                         *[F.when(ok, F.col(c)).alias(c) for c in cols], "job"))
        return session.cut_lineage(specs, "job_specs")


def parse_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.parse_result(ManifestGraphs(spark, data_dir).parsed)


def read_vocabulary(spark: SparkSession, data_dir: str, base: str = NS, ignore=()) -> DataFrame:
    return mf.read_vocabulary(Tables(spark, data_dir).vocab_lines, base, ignore)


def check_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).problems


def check_value_types(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per manifest and property, how many values have another type than it requires.

    Those values are written to ``out_dir`` with their node."""
    g = ManifestGraphs(spark, data_dir)
    values = session.cut_lineage(mf.typed_values(g.triples, g.nodes, g.ns), "typed_values")
    values.where("mistyped").drop("mistyped").write.mode("errorifexists").parquet(out_dir or session.fresh_dir(spark, "mistyped_values"))
    return values.groupBy("uuid", "kind", "property", "required").agg(
        F.count("*").alias("n_values"), F.count_if("mistyped").alias("n_mistyped"))


def check_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).resources


def load_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ManifestGraphs(spark, data_dir)
    return mf.load_tables(g.triples, g.roots, g.ns, **g._walk())


def compact_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ManifestGraphs(spark, data_dir)
    return mf.compact_iris(g.triples, g.prefixes)


def resolve_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).scopes.select(
        "uuid", "job_id", "role", F.col("rank").cast("int"), "column", "variable", "variable_curie", "table_id",
        "resource_name")


def job_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).jobs.drop("job")


def bind_job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).bindings


def check_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ManifestGraphs(spark, data_dir).status


def build_job_specs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked job rows of every working manifest; the job and scope tables are written keyed by uuid."""
    g = ManifestGraphs(spark, data_dir)
    path = out_dir or session.fresh_dir(spark, "job_specs")
    g.job_specs.drop("job").write.mode("errorifexists").parquet(path + "/jobs")
    g.scopes.join(g.status.filter(F.col("signal") == "working").select("uuid"), "uuid", "left_semi") \
        .drop("scope", "job").write.mode("errorifexists").parquet(path + "/scopes")
    return spark.read.parquet(path + "/jobs")


def unknown_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ManifestGraphs(spark, data_dir)
    vocab = mf.read_vocabulary(g.t.vocab_lines).select(F.col("iri").alias("variable"))
    return (g.scopes.filter(F.col("variable").isNotNull())
            .join(vocab, "variable", "left_anti")
            .select("uuid", "job_id", "role", F.col("rank").cast("int"), "variable"))


def resource_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ManifestGraphs(spark, data_dir).triples
    uris = (t.filter((F.col("o_kind") == "iri") | (F.col("datatype") == mf.XSD_ANY_URI))
            .filter(F.col("o").isNotNull()).select(F.col("o").alias("uri")).distinct())
    return uris.select("uri", resource_name(F.col("uri")).alias("name"))


def local_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ManifestGraphs(spark, data_dir).triples
    iris = (t.filter(F.col("s_kind") == "iri").select(F.col("s").alias("iri"))
            .unionByName(t.filter(F.col("o_kind") == "iri").select(F.col("o").alias("iri"))).distinct())
    return iris.select("iri", local_name(F.col("iri")).alias("name"))


def normalise_name(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = mf.read_vocabulary(Tables(spark, data_dir).vocab_lines)
    return terms.select("term", normalise_separators(F.col("term")).alias("separators"),
                        normalise_dots(F.col("term")).alias("dots"), uncase(F.col("term")).alias("uncase"))
