"""Provenance and processed-manifest graphs as triple tables, and their Turtle documents.

Triples are rows (uuid, s, p, o, o_kind, datatype). Graph building is row generation with
``inline`` over each stage or descriptor row, and serialisation is a per-uuid
``collect_list`` of rendered statements; no document is assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caligus.functions.names import local_name
from caligus.operators.manifests import DEFAULT_NS

PROV = "http://www.w3.org/ns/prov#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DCT = "http://purl.org/dc/terms/"
OWL = "http://www.w3.org/2002/07/owl#"
# The fixed prefixes of every written document; each also gets ``submission:`` for its own base.
FIXED_PREFIXES = (("rdf", RDF), ("rdfs", RDFS), ("xsd", XSD), ("owl", OWL), ("dct", DCT), ("prov", PROV),
                  ("sv", DEFAULT_NS))
TYPE = RDF + "type"
DATETIME = XSD + "dateTime"
STRING = XSD + "string"


def _iri(s, p, o):
    return F.struct(s.alias("s"), F.lit(p).alias("p"), o.alias("o"), F.lit("iri").alias("o_kind"),
                    F.lit(None).cast("string").alias("datatype"))


def _lit(s, p, o, dt=STRING):
    return F.struct(s.alias("s"), F.lit(p).alias("p"), o.cast("string").alias("o"), F.lit("literal").alias("o_kind"),
                    F.lit(dt).alias("datatype"))


def _ts(c):
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def result_iri(base: Column, result_id: Column) -> Column:
    return F.concat(base, F.lit("result_"), local_name(result_id))


def provenance_triples(work: DataFrame, runs: DataFrame, bases: DataFrame, app_version: str,
                       outputs: DataFrame | None = None) -> DataFrame:
    """PROV graph per run: the application agent and invocation, and per stage an agent, an
    invocation, a processing activity and an output entity, with times, signal, used and
    generated entities and association links. ``runs`` has uuid, signal, started_at, ended_at.
    ``outputs`` (uuid, iri) are what the runs publish; the last stage of a run generates them."""
    w = work.dropDuplicates(["uuid", "seq"]).join(bases, "uuid")
    b = F.col("base")
    stage = F.col("stage")
    agent = F.concat(b, F.lit("stage_"), stage)
    inv = F.concat(b, F.lit("stage_"), stage, F.lit("_invocation"))
    proc = F.concat(b, F.lit("stage_"), stage, F.lit("_processing"))
    out = F.concat(b, F.lit("stage_"), stage, F.lit("_output"))
    app_inv = F.concat(b, F.lit("app_invocation"))
    order = Window.partitionBy("uuid").orderBy("seq")
    w = w.withColumn("prev_stage", F.lag("stage").over(order))
    prev_out = F.concat(b, F.lit("stage_"), F.col("prev_stage"), F.lit("_output"))
    stage_rows = w.select("uuid", "base", "inputs", F.inline(F.array(
        _iri(agent, TYPE, F.lit(PROV + "SoftwareAgent")),
        _lit(agent, RDFS + "label", stage),
        _iri(inv, TYPE, F.lit(PROV + "Activity")),
        _iri(inv, PROV + "wasAssociatedWith", agent),
        _iri(inv, PROV + "wasInformedBy", app_inv),
        _lit(inv, PROV + "startedAtTime", _ts(F.col("invoked_at")), DATETIME),
        _iri(proc, TYPE, F.lit(PROV + "Activity")),
        _iri(proc, PROV + "wasAssociatedWith", agent),
        _iri(proc, PROV + "wasInformedBy", inv),
        _lit(proc, PROV + "startedAtTime", _ts(F.col("started_at")), DATETIME),
        _lit(proc, PROV + "endedAtTime", _ts(F.col("ended_at")), DATETIME),
        _lit(proc, DEFAULT_NS + "signal", F.col("signal")),
        _iri(out, TYPE, F.lit(PROV + "Entity")),
        _iri(out, PROV + "wasGeneratedBy", proc),
        _iri(proc, PROV + "generated", out),
        _iri(out, PROV + "wasDerivedFrom", F.when(F.col("prev_stage").isNotNull(), prev_out)),
    )))
    used = w.select("uuid", F.explode("inputs").alias("input"), proc.alias("s")).select(
        "uuid", "s", F.lit(PROV + "used").alias("p"),
        F.concat(F.lit("urn:object:"), F.col("input")).alias("o"), F.lit("iri").alias("o_kind"),
        F.lit(None).cast("string").alias("datatype"))
    app = runs.join(bases, "uuid").select("uuid", F.inline(F.array(
        _iri(F.concat(b, F.lit("app_agent")), TYPE, F.lit(PROV + "SoftwareAgent")),
        _lit(F.concat(b, F.lit("app_agent")), DEFAULT_NS + "version", F.lit(app_version)),
        _iri(app_inv, TYPE, F.lit(PROV + "Activity")),
        _iri(app_inv, PROV + "wasAssociatedWith", F.concat(b, F.lit("app_agent"))),
        _lit(app_inv, PROV + "startedAtTime", _ts(F.col("started_at")), DATETIME),
        _lit(app_inv, PROV + "endedAtTime", _ts(F.col("ended_at")), DATETIME),
        _lit(app_inv, DEFAULT_NS + "signal", F.col("signal")),
    )))
    cols = ["uuid", "s", "p", "o", "o_kind", "datatype"]
    triples = stage_rows.select(*cols).unionByName(used.select(*cols)).unionByName(app.select(*cols))
    if outputs is not None:
        last = w.groupBy("uuid").agg(F.max_by(proc, "seq").alias("last"))
        made = outputs.join(last, "uuid").select("uuid", F.inline(F.array(
            _iri(F.col("last"), PROV + "generated", F.col("iri")), _iri(F.col("iri"), TYPE, F.lit(PROV + "Entity")))))
        triples = triples.unionByName(made.select(*cols))
    return triples.filter(F.col("o").isNotNull()).distinct()


def manifest_triples(triples: DataFrame, roots: DataFrame, specs: DataFrame, outcomes: DataFrame,
                     bases: DataFrame, ns: str = DEFAULT_NS) -> DataFrame:
    """The processed manifest per submission: root, tables and jobs copied as ``{node}_processed``,
    each derived from its submitted form, the jobs' scopes as blank nodes, and one result node per
    job, linked to provenance."""
    tables = triples.filter(F.col("p") == ns + "tables").select("uuid", F.col("o").alias("node"))
    jobs = triples.filter(F.col("p") == ns + "jobs").select("uuid", F.col("o").alias("node"))
    nodes = roots.select("uuid", F.col("root").alias("node")).unionByName(tables).unionByName(jobs).distinct()
    scopes = (triples.filter(F.col("p").startswith(ns + "job_scope_") & (F.col("o_kind") == "bnode"))
              .join(jobs.withColumnRenamed("node", "s"), ["uuid", "s"], "left_semi").select("uuid", F.col("o").alias("node")))
    is_scope = F.col("s_kind") == "bnode"
    processed = F.when(is_scope, F.col("s")).otherwise(F.concat(F.col("s"), F.lit("_processed")))
    keep_o = F.when((F.col("o_kind") == "iri") & F.col("p").isin(ns + "tables", ns + "jobs", ns + "table"),
                    F.concat(F.col("o"), F.lit("_processed"))).otherwise(F.col("o"))
    known = F.col("p").startswith(ns + "job_scope_") | (F.col("o_kind") != "bnode")  # no other blank node is copied
    copied = (triples.join(nodes.unionByName(scopes).distinct().withColumnRenamed("node", "s"), ["uuid", "s"], "left_semi")
              .filter(known).select("uuid", processed.alias("s"), "p", keep_o.alias("o"), "o_kind", "datatype", "lang"))
    derived = nodes.select("uuid", F.concat("node", F.lit("_processed")).alias("s"),
                           F.lit(PROV + "wasDerivedFrom").alias("p"), F.col("node").alias("o"),
                           F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("datatype"))
    b = F.col("base")
    gen = (roots.join(bases, "uuid").select(
        "uuid", F.concat("root", F.lit("_processed")).alias("s"), F.lit(PROV + "wasGeneratedBy").alias("p"),
        F.concat(b, F.lit("stage_prepare_processing")).alias("o"), F.lit("iri").alias("o_kind"),
        F.lit(None).cast("string").alias("datatype")))
    job = F.concat(F.col("source_job"), F.lit("_processed"))
    res = result_iri(b, F.col("result_id"))
    results = outcomes.join(bases, "uuid").select("uuid", F.inline(F.array(
        _iri(res, TYPE, F.lit(ns + "Result")),
        _lit(res, ns + "signal", F.col("signal")),
        _lit(res, ns + "output_format", F.col("output_format")),
        _iri(res, ns + "source_job", F.col("source_job")),
        _iri(job, ns + "result", res),
        _iri(res, PROV + "wasGeneratedBy", F.concat(b, F.lit("stage_runner_processing"))),
    )))
    cols = ["uuid", "s", "p", "o", "o_kind", "datatype"]
    return (copied.unionByName(derived.unionByName(gen).unionByName(results.select(*cols)), allowMissingColumns=True)
            .filter(F.col("o").isNotNull()).distinct())


def _escape(c):
    c = F.regexp_replace(c, r"\\", r"\\\\")
    c = F.regexp_replace(c, '"', '\\\\"')
    c = F.regexp_replace(c, "\n", "\\\\n")
    c = F.regexp_replace(c, "\r", "\\\\r")
    return F.regexp_replace(c, "\t", "\\\\t")


def _term(c, base):
    """An IRI in prefixed form when a fixed or submission namespace covers it, else <iri>."""
    expr = F.when(c.startswith("_:"), c)
    safe = r"^[A-Za-z_][A-Za-z0-9_\-]*$"
    for prefix, ns in FIXED_PREFIXES + (("submission", None),):
        nsc = base if ns is None else F.lit(ns)
        rest = F.substr(c, F.length(nsc) + 1)
        expr = expr.when(c.startswith(nsc) & rest.rlike(safe), F.concat(F.lit(prefix + ":"), rest))
    return expr.otherwise(F.concat(F.lit("<"), c, F.lit(">")))


def turtle_documents(triples: DataFrame, bases: DataFrame) -> DataFrame:
    """One Turtle document per uuid: the fixed prefixes, ``submission:`` and sorted statements."""
    t = triples.join(bases, "uuid")
    s = _term(F.col("s"), F.col("base"))
    p = F.when(F.col("p") == TYPE, F.lit("a")).otherwise(_term(F.col("p"), F.col("base")))
    lit = F.concat(F.lit('"'), _escape(F.col("o")), F.lit('"'),
                   F.when(F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang")))
                   .when(F.col("datatype").isNull() | (F.col("datatype") == STRING), F.lit(""))
                   .otherwise(F.concat(F.lit("^^"), _term(F.col("datatype"), F.col("base")))))
    o = F.when(F.col("o_kind") == "literal", lit).otherwise(_term(F.col("o"), F.col("base")))
    lines = t.select("uuid", "base", F.concat_ws(" ", s, p, o, F.lit(".")).alias("line"))
    header = "".join(f"@prefix {k}: <{v}> .\n" for k, v in FIXED_PREFIXES)
    return (lines.groupBy("uuid", "base").agg(F.array_sort(F.collect_list("line")).alias("lines"))
            .select("uuid", F.concat(F.lit(header), F.lit("@prefix submission: <"), F.col("base"), F.lit("> .\n\n"),
                                     F.array_join("lines", "\n"), F.lit("\n")).alias("document")))
