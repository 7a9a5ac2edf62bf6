"""Manifest graphs as tables: walking from each root to tables, jobs and scopes, and checking them.

Triples of every submission's manifest are one DataFrame keyed by uuid. Each walk step is an
equi-join on (uuid, node); per-node properties come from one conditional aggregation, so all
documents are checked together and no document is handled on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caligus.functions.names import local_name

DEFAULT_NS = "https://meta.example.net/lice/schema/"
DCT = "http://purl.org/dc/terms/"
ROLES = ("descriptive", "collected", "modelled")
XSD_ANY_URI = "http://www.w3.org/2001/XMLSchema#anyURI"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Properties each descriptor must carry exactly once, by node kind.
REQUIRED_ONCE = {
    "root": ("local_version",),
    "table": ("resource_path", "schema_path_yaml", "resource_hash"),
    "job": ("job_type",),
    "scope": ("column",),
}
# Properties the root must carry at least once.
REQUIRED_SOME = ("tables", "jobs")


def manifest_documents(objects: DataFrame, bodies: DataFrame, indexes: DataFrame, index_names: DataFrame) -> DataFrame:
    """Per UUID whose index reads as working: the Turtle manifest's body (highest generation) in
    the index's folder, null when it was never uploaded or fetched."""
    idx = (indexes.filter(F.col("signal") == "working").join(index_names, "uuid")
           .select("uuid", "base_prefix", "manifest_iri",
                   F.concat(F.regexp_replace("index_name", r"[^/]*$", ""), F.col("ttl_name")).alias("ttl_object")))
    versions = (objects.groupBy("name").agg(F.max_by("object_id", "generation").alias("object_id")))
    return (idx.join(versions, idx.ttl_object == versions.name, "left")
            .join(bodies.select("object_id", "content"), "object_id", "left")
            .select("uuid", F.concat("base_prefix", "manifest_iri").alias("root"), "content"))


def triples_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "triple").select("uuid", "s", "s_kind", "p", "o", "o_kind", "datatype",
                                                           "lang")


def prefixes_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "prefix").select("uuid", "prefix", "namespace")


def parse_result(parsed: DataFrame) -> DataFrame:
    """One row per triple (signal working) plus one row per unreadable document."""
    return (parsed.filter(F.col("kind").isin("triple", "error"))
            .select("uuid", "signal", "s", "p", "o", "o_kind", "datatype", "lang"))


def unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "error").select("uuid").distinct()


def links(triples: DataFrame, subjects: DataFrame, prop: str, subject_col: str, object_col: str) -> DataFrame:
    """Objects of ``prop`` for the given (uuid, subject) nodes."""
    t = triples.filter(F.col("p") == prop).select("uuid", F.col("s").alias(subject_col), F.col("o").alias(object_col))
    return subjects.join(t, ["uuid", subject_col])


def graph_nodes(triples: DataFrame, roots: DataFrame, ns: str = DEFAULT_NS) -> dict[str, DataFrame]:
    """Root, table, job and scope nodes of each parsed manifest."""
    r = roots.select("uuid", F.col("root"))
    tables = links(triples, r, ns + "tables", "root", "table").select("uuid", "table").distinct()
    jobs = links(triples, r, ns + "jobs", "root", "job").select("uuid", "job").distinct()
    scopes = None
    for role in ROLES:
        s = (links(triples, jobs, ns + "job_scope_" + role, "job", "scope")
             .withColumn("role", F.lit(role)))
        scopes = s if scopes is None else scopes.unionByName(s)
    return {"root": r, "table": tables, "job": jobs, "scope": scopes.distinct()}


def node_values(triples: DataFrame, props: dict[str, str]) -> DataFrame:
    """Per (uuid, node): the smallest value of each property and its number of distinct values."""
    distinct = triples.groupBy("uuid", F.col("s").alias("node"), "p", "o").agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("n_triples")]
    for name, iri in props.items():
        v = F.when(F.col("p") == iri, F.col("o"))
        aggs += [F.min(v).alias(name), F.count(v).alias(name + "__n")]
    return distinct.groupBy("uuid", "node").agg(*aggs)


def value_types(ns: str = DEFAULT_NS) -> list[tuple[str, str, str]]:
    """The type that values of each property must have, as (kind of node, property, type)."""
    typed = {
        "uri": {"table": ("resource_path", "schema_path_yaml", "schema_path_ttl")},
        "string": {"manifest": ("local_version",), "table": ("resource_hash",), "job": ("job_type",), "scope": ("column",)},
        "node": {"manifest": ("tables", "jobs"), "job": tuple("job_scope_" + role for role in ROLES), "scope": ("variable", "table")},
    }
    own = [(kind, ns + name, required) for required, kinds in typed.items() for kind, names in kinds.items() for name in names]
    return own + [(kind, DCT + name, "string") for kind in ("manifest", "table", "job") for name in ("title", "description")]


def typed_values(triples: DataFrame, nodes: dict[str, DataFrame], ns: str = DEFAULT_NS) -> DataFrame:
    """Rows (uuid, kind, node, property, required, value, mistyped), one for each value of a property with a type."""
    rules = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(p).alias("property"), F.lit(r).alias("required"))
                                for k, p, r in value_types(ns))))
    rules = triples.sparkSession.range(1).select(rules.alias("r")).select("r.*")
    kinds = [nodes[name].select("uuid", F.lit(kind).alias("kind"), F.col(name).alias("node"))
             for name, kind in (("root", "manifest"), ("table", "table"), ("job", "job"), ("scope", "scope"))]
    all_nodes = reduce(DataFrame.unionByName, kinds).distinct()
    values = triples.select("uuid", F.col("s").alias("node"), F.col("p").alias("property"), F.col("o").alias("value"), "o_kind", "datatype", "lang")
    literal = F.col("o_kind") == "literal"
    fits = (F.when(F.col("required") == "node", ~literal).when(F.col("required") == "uri", literal & (F.col("datatype") == XSD_ANY_URI))
            .otherwise(literal & (F.col("datatype") == XSD_STRING) & F.col("lang").isNull()))
    return values.distinct().join(rules, "property").join(all_nodes, ["uuid", "kind", "node"]).select(
        "uuid", "kind", "node", "property", "required", "value", (~F.coalesce(fits, F.lit(False))).alias("mistyped"))


def _props(ns: str) -> dict[str, str]:
    names = ("local_version", "tables", "jobs", "resource_path", "schema_path_yaml", "schema_path_ttl",
             "resource_hash", "job_type", "column", "variable", "table")
    out = {n: ns + n for n in names}
    out["title"] = DCT + "title"
    out["description"] = DCT + "description"
    return out


def descriptor_problems(triples: DataFrame, roots: DataFrame, ns: str = DEFAULT_NS, nodes=None, vals=None) -> DataFrame:
    """(uuid, node, property, problem): missing or repeated required properties, or empty_manifest."""
    nodes = nodes or graph_nodes(triples, roots, ns)
    vals = vals if vals is not None else node_values(triples, _props(ns))
    kinds = [nodes["root"].select("uuid", F.col("root").alias("node"), F.lit("root").alias("kind")),
             nodes["table"].select("uuid", F.col("table").alias("node"), F.lit("table").alias("kind")),
             nodes["job"].select("uuid", F.col("job").alias("node"), F.lit("job").alias("kind")),
             nodes["scope"].select("uuid", F.col("scope").alias("node"), F.lit("scope").alias("kind"))]
    all_nodes = kinds[0]
    for k in kinds[1:]:
        all_nodes = all_nodes.unionByName(k)
    all_nodes = all_nodes.distinct().join(vals, ["uuid", "node"], "left")
    rules = [(kind, prop, "once") for kind, props in REQUIRED_ONCE.items() for prop in props]
    rules += [("root", prop, "some") for prop in REQUIRED_SOME]
    rule_rows = F.explode(F.array(*[F.struct(F.lit(k).alias("rk"), F.lit(p).alias("property"), F.lit(m).alias("mode"))
                                    for k, p, m in rules]))
    checks = all_nodes.select("*", rule_rows.alias("r")).filter(F.col("r.rk") == F.col("kind"))
    count = F.coalesce(F.create_map(*[x for p in _props(ns) for x in (F.lit(p), F.col(p + "__n"))])[F.col("r.property")],
                       F.lit(0))
    empty_root = (F.col("kind") == "root") & F.col("n_triples").isNull()
    problem = (F.when(count == 0, F.lit("missing"))
               .when((F.col("r.mode") == "once") & (count > 1), F.lit("repeated")))
    regular = (checks.filter(~empty_root)
               .select("uuid", "node", F.col("r.property").alias("property"), problem.alias("problem"))
               .filter(F.col("problem").isNotNull()))
    empty = (all_nodes.filter(empty_root)
             .select("uuid", "node", F.lit(None).cast("string").alias("property"), F.lit("empty_manifest").alias("problem")))
    return regular.unionByName(empty)


def file_name_of(path):
    """A path with no scheme is kept; otherwise its last non-empty '/' segment."""
    has_scheme = path.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    return F.when(has_scheme, F.regexp_extract(path, r"([^/]+)/*$", 1)).otherwise(path)


def resource_checks(triples: DataFrame, roots: DataFrame, objects: DataFrame, ns: str = DEFAULT_NS, nodes=None,
                    vals=None) -> DataFrame:
    nodes = nodes or graph_nodes(triples, roots, ns)
    vals = vals if vals is not None else node_values(triples, _props(ns))
    v = vals.select("uuid", F.col("node").alias("table"), "resource_path", "schema_path_ttl")
    tables = nodes["table"].join(v, ["uuid", "table"], "left")
    kinds = F.explode(F.array(F.struct(F.lit("resource").alias("kind"), F.col("resource_path").alias("path")),
                              F.struct(F.lit("schema_ttl").alias("kind"), F.col("schema_path_ttl").alias("path"))))
    rows = tables.select("uuid", "table", kinds.alias("k")).select("uuid", "table", "k.kind", "k.path")
    rows = rows.withColumn("name", file_name_of(F.col("path")))
    files = objects.select("uuid", F.col("file").alias("name"), F.lit(True).alias("present")).distinct()
    return (rows.join(files, ["uuid", "name"], "left")
            .select("uuid", "table", "kind", "path", F.coalesce("present", F.lit(False)).alias("extant")))


def load_tables(triples: DataFrame, roots: DataFrame, ns: str = DEFAULT_NS, nodes=None, vals=None) -> DataFrame:
    nodes = nodes or graph_nodes(triples, roots, ns)
    vals = vals if vals is not None else node_values(triples, _props(ns))
    tv = vals.select("uuid", F.col("node").alias("table_iri"), "title", "description", "resource_path",
                     "schema_path_yaml", "schema_path_ttl", "resource_hash")
    rv = vals.select("uuid", F.col("node").alias("root"), "local_version")
    return (nodes["table"].withColumnRenamed("table", "table_iri")
            .join(tv, ["uuid", "table_iri"], "left")
            .join(roots.select("uuid", "root").join(rv, ["uuid", "root"], "left"), "uuid", "left")
            .select("uuid", "table_iri", local_name(F.col("table_iri")).alias("table_id"), "title", "description",
                    "resource_path", "schema_path_yaml", "schema_path_ttl", "resource_hash", "local_version"))


def compact(df: DataFrame, iri_col: str, prefixes: DataFrame, out_col: str = "curie") -> DataFrame:
    """Adds ``out_col``: iri as prefix:rest by the longest matching namespace of its own document."""
    keyed = df.select(F.col("uuid").alias("_u"), F.col(iri_col).alias("_iri")).distinct()
    pre = prefixes.select(F.col("uuid").alias("_u"), "prefix", "namespace")
    matches = (keyed.join(pre, "_u")
               .filter(F.col("_iri").startswith(F.col("namespace")))
               .groupBy("_u", "_iri")
               .agg(F.min_by(F.struct("prefix", "namespace"),
                             F.struct(-F.length("namespace"), F.col("prefix"))).alias("m"))
               .select("_u", "_iri",
                       F.concat(F.col("m.prefix"), F.lit(":"),
                                F.expr("substring(_iri, length(m.namespace) + 1)")).alias(out_col)))
    cond = (F.col("uuid") == F.col("_u")) & (F.col(iri_col) == F.col("_iri"))
    return df.join(matches, cond, "left").drop("_u", "_iri")


def compact_iris(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    iris = (triples.select("uuid", F.col("p").alias("iri"))
            .unionByName(triples.filter(F.col("o_kind") == "iri").select("uuid", F.col("o").alias("iri")))
            .distinct())
    return compact(iris, "iri", prefixes).select("uuid", "iri", "curie")


def scopes(triples: DataFrame, roots: DataFrame, prefixes: DataFrame, ns: str = DEFAULT_NS, nodes=None,
           vals=None) -> DataFrame:
    """Each job's scopes with role, column, variable (and its compact form), table and file, ranked."""
    nodes = nodes or graph_nodes(triples, roots, ns)
    vals = vals if vals is not None else node_values(triples, _props(ns))
    sv = vals.select("uuid", F.col("node").alias("scope"), "column", "variable", F.col("table").alias("table_iri"))
    tv = vals.select("uuid", F.col("node").alias("table_iri"), "resource_path")
    s = (nodes["scope"].join(sv, ["uuid", "scope"], "left")
         .join(tv, ["uuid", "table_iri"], "left"))
    s = compact(s, "variable", prefixes, "variable_curie")
    s = (s.withColumn("job_id", local_name(F.col("job")))
         .withColumn("table_id", local_name(F.col("table_iri")))
         .withColumn("resource_name", file_name_of(F.col("resource_path"))))
    w = Window.partitionBy("uuid", "job_id", "role").orderBy(
        F.col("variable_curie").asc_nulls_last(), F.col("table_id").asc_nulls_last(), F.col("column").asc_nulls_last())
    return s.withColumn("rank", F.row_number().over(w))


def job_defaults(triples: DataFrame, roots: DataFrame, ns: str = DEFAULT_NS, nodes=None, vals=None) -> DataFrame:
    nodes = nodes or graph_nodes(triples, roots, ns)
    vals = vals if vals is not None else node_values(triples, _props(ns))
    jobs = nodes["job"].join(vals.select("uuid", F.col("node").alias("job"), "job_type"), ["uuid", "job"], "left")
    density = F.col("job_type") == "density"
    return jobs.select(
        "uuid", "job", local_name(F.col("job")).alias("job_id"), "job_type",
        F.when(density, F.lit("text/json")).otherwise(F.lit("text/plain")).alias("output_format"),
        F.when(density, F.lit("json")).otherwise(F.lit("txt")).alias("extension"),
        F.when(density, F.lit("result_density")).otherwise(F.lit("result_misc")).alias("stem"))


def bind_job_inputs(scope_rows: DataFrame, jobs: DataFrame, ns: str = DEFAULT_NS) -> DataFrame:
    """For each density job: the count column and the forcing time and density columns, or a signal."""
    dens = jobs.filter(F.col("job_type") == "density").select("uuid", "job_id")

    def first(role: str, var: str, name: str):
        sel = scope_rows.filter((F.col("role") == role) & (F.col("variable") == ns + var))
        return (sel.groupBy("uuid", "job_id")
                .agg(F.min_by(F.struct("resource_name", "column"), "rank").alias(name)))

    b = (dens.join(first("collected", "lice_af_total", "c"), ["uuid", "job_id"], "left")
         .join(first("modelled", "time", "t"), ["uuid", "job_id"], "left")
         .join(first("modelled", "density", "d"), ["uuid", "job_id"], "left"))
    missing = F.col("c").isNull() | F.col("t").isNull() | F.col("d").isNull()
    split = ~F.col("t.resource_name").eqNullSafe(F.col("d.resource_name"))
    signal = F.when(missing, F.lit("bad_job_spec")).when(split, F.lit("failure_prereq")).otherwise(F.lit("working"))
    ok = signal == "working"
    return b.select("uuid", "job_id", signal.alias("signal"),
                    F.when(ok, F.col("c.resource_name")).alias("count_file"),
                    F.when(ok, F.col("c.column")).alias("count_column"),
                    F.when(ok, F.col("t.resource_name")).alias("forcing_file"),
                    F.when(ok, F.col("t.column")).alias("time_column"),
                    F.when(ok, F.col("d.column")).alias("density_column"))


def manifest_status(ready: DataFrame, fetch: DataFrame, indexes: DataFrame, parsed: DataFrame,
                    triples: DataFrame, roots: DataFrame, problems: DataFrame, resources: DataFrame,
                    ns: str = DEFAULT_NS, nodes=None, vals=None) -> DataFrame:
    """One manifest signal per submission with an index, by the first rule that applies."""
    nodes = nodes or graph_nodes(triples, roots, ns)
    described = triples.select("uuid", F.col("s").alias("node")).distinct().withColumn("has", F.lit(True))
    linked = (nodes["table"].select("uuid", F.col("table").alias("node"))
              .unionByName(nodes["job"].select("uuid", F.col("job").alias("node")))
              .join(described, ["uuid", "node"], "left"))
    bare_link = linked.filter(F.col("has").isNull()).select("uuid").distinct().withColumn("bare_link", F.lit(True))
    vals = vals if vals is not None else node_values(triples, _props(ns))
    sv = vals.select("uuid", F.col("node").alias("scope"), "variable__n", "table__n")
    scope_gap = (nodes["scope"].join(sv, ["uuid", "scope"], "left")
                 .filter((F.coalesce(F.col("variable__n"), F.lit(0)) == 0) | (F.coalesce(F.col("table__n"), F.lit(0)) == 0))
                 .select("uuid").distinct().withColumn("scope_gap", F.lit(True)))
    bad_parse = unreadable(parsed).withColumn("bad_parse", F.lit(True))
    empty = (problems.filter(F.col("problem") == "empty_manifest").select("uuid").distinct()
             .withColumn("empty", F.lit(True)))
    other = (problems.filter(F.col("problem") != "empty_manifest").select("uuid").distinct()
             .withColumn("other", F.lit(True)))
    absent = resources.filter(~F.col("extant")).select("uuid").distinct().withColumn("absent", F.lit(True))
    counts = (nodes["table"].groupBy("uuid").agg(F.count_distinct("table").alias("n_tables"))
              .join(nodes["job"].groupBy("uuid").agg(F.count_distinct("job").alias("n_jobs")), "uuid", "full"))
    s = (ready.select("uuid")
         .join(fetch.select("uuid", F.col("signal").alias("fetch_signal")), "uuid", "left")
         .join(indexes.select("uuid", F.col("signal").alias("index_signal")), "uuid", "left")
         .join(bad_parse, "uuid", "left").join(bare_link, "uuid", "left").join(scope_gap, "uuid", "left")
         .join(empty, "uuid", "left").join(other, "uuid", "left").join(absent, "uuid", "left")
         .join(counts, "uuid", "left"))

    def flag(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    signal = (F.when(F.coalesce(F.col("fetch_signal") == "fetch_failed", F.lit(False))
                     | ~F.coalesce(F.col("index_signal") == "working", F.lit(False)), F.lit("see_pre"))
              .when(flag("bad_parse") | flag("bare_link") | flag("scope_gap"), F.lit("bad_input_graph"))
              .when(flag("empty"), F.lit("empty_manifest"))
              .when(flag("other"), F.lit("bad_input_graph"))
              .when(flag("absent"), F.lit("bad_manifest_tables"))
              .otherwise(F.lit("working")))
    return s.select("uuid", signal.alias("signal"),
                    F.coalesce("n_tables", F.lit(0)).cast("long").alias("n_tables"),
                    F.coalesce("n_jobs", F.lit(0)).cast("long").alias("n_jobs"))


def read_vocabulary(lines: DataFrame, base: str = DEFAULT_NS, ignore=()) -> DataFrame:
    """Terms defined under ``base`` in an N-Triples file: subjects of statement lines."""
    line = F.col("line")
    stmt = lines.filter((line != "") & ~line.startswith("#") & line.rlike(r"^\s*<[^>]*>"))
    subj = F.regexp_extract(line, r"^\s*<([^>]*)>", 1)
    terms = (stmt.select(subj.alias("subject"))
             .filter(F.col("subject").startswith(base))
             .select(F.expr(f"substring(subject, {len(base) + 1})").alias("term"))
             .filter(F.col("term") != ""))
    if ignore:
        terms = terms.filter(~F.col("term").isin(*ignore))
    return terms.distinct().select("term", F.concat(F.lit(base), F.col("term")).alias("iri"))
