"""Running checked jobs: the density job for every bound job at once, routing and signals.

Each density job names a count file and column and a forcing file and columns. Its histogram and
its forcing rows are found by a join on the file name; from there the job key takes the place of
the file key and the same distribution, exposure and fitting operators apply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus import session
from caligus.operators import distributions as dist
from caligus.operators import forcing as fc
from caligus.operators import model as mdl
from caligus.operators import samples as smp

FORCING_HEADERS = tuple(fc.FORCING_HEADERS)


def job_key(uuid, job_id):
    return F.concat_ws("|", uuid, job_id)


def density_jobs(specs: DataFrame, index_names: DataFrame) -> DataFrame:
    """Working density jobs with the full object names of their count and forcing files."""
    folder = F.regexp_replace(F.col("index_name"), r"[^/]*$", "")
    return (specs.filter((F.col("job_type") == "density") & (F.col("signal") == "working"))
            .join(index_names.select("uuid", "index_name"), "uuid")
            .select("uuid", "job_id", job_key(F.col("uuid"), F.col("job_id")).alias("key"),
                    F.concat(folder, "count_file").alias("count_object"), "count_column",
                    F.concat(folder, "forcing_file").alias("forcing_object"), "time_column", "density_column"))


def _forcing_cell(header):
    expr = None
    for h, c in fc.FORCING_HEADERS.items():
        expr = F.when(header == h, F.col(c)) if expr is None else expr.when(header == h, F.col(c))
    return expr


def job_histogram(jobs: DataFrame, samples: DataFrame) -> DataFrame:
    """(key, count, freq) of each job: its count file's histogram of the bound column.

    Sampling rows are reduced per file and column first, and only for columns and files that jobs
    name; the jobs are joined to the small histograms."""
    bound = jobs.select("key", F.col("count_object").alias("source_object"), "count_column")
    own = samples.join(bound.select("source_object").distinct(), "source_object", "left_semi")
    named = {r.count_column for r in bound.select("count_column").distinct().collect()}  # at most one per known header
    parts = [smp.cage_histogram(smp.count_lines(own, header), cage=None).withColumn("count_column", F.lit(header))
             for header in sorted(named & set(smp.SAMPLE_HEADERS))]
    if not parts:
        return bound.limit(0).select(F.col("key").alias("source_object"), F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("freq"))
    hist = reduce(DataFrame.unionByName, parts)
    joined = bound.join(hist, ["source_object", "count_column"])
    return session.cut_lineage(joined.select(F.col("key").alias("source_object"), "count", "freq"), "job_histogram")


def job_forcing(jobs: DataFrame, series: DataFrame) -> DataFrame:
    j = jobs.select("key", F.col("forcing_object").alias("source_object"), "time_column", "density_column")
    rows = series.join(j, "source_object")
    return rows.select(F.col("key").alias("source_object"), "line_no",
                       _forcing_cell(F.col("time_column")).alias("time"),
                       _forcing_cell(F.col("density_column")).alias("density"))


def density_validation(jobs: DataFrame, hist: DataFrame, series: DataFrame, max_iter: int = 800) -> DataFrame:
    """One row per (uuid, job_id, series): signal, and for working jobs the fitted rates and distance.

    ``hist`` is the jobs' histogram (see job_histogram)."""
    status = smp.strict_cast_status(hist).select(F.col("source_object").alias("key"),
                                                 F.col("signal").alias("count_signal"))
    support = dist.histogram_support(smp.working_histogram(hist))
    # a sum's last digits depend on its order, and the same job has to give the same text again
    steady = F.when(F.col("exposure").isNotNull(), F.format_string("%.12e", "exposure").cast("double"))
    expo = fc.exposure(fc.scan_forcing(job_forcing(jobs, series))).withColumn("exposure", steady)
    expo = session.cut_lineage(expo, "job_exposure")
    pairs = (dist.fitting_distribution(support)
             .join(expo, "source_object"))
    fits = mdl.fit(pairs, max_iter=max_iter).withColumnRenamed("source_object", "key")
    numbers = (pairs.select(F.col("source_object").alias("key"), "n_obs", "top_bin", "exposure")
               .join(fits, "key"))
    headers_ok = (F.col("count_column").isin(*smp.SAMPLE_HEADERS) & F.col("time_column").isin(*FORCING_HEADERS)
                  & F.col("density_column").isin(*FORCING_HEADERS))
    series_rows = F.explode(F.array(F.lit("ref"), F.lit("test")))
    base = (jobs.select("uuid", "job_id", "key", headers_ok.alias("headers_ok"))
            .join(status, "key", "left")
            .select("*", series_rows.alias("series")))
    out = base.join(numbers, ["key", "series"], "left")
    working = (F.col("headers_ok") & (F.col("count_signal") == "working") & F.col("dist").isNotNull())
    signal = F.when(working, F.lit("working")).otherwise(F.lit("job_failure"))
    num = ["n_obs", "top_bin", "exposure", "start_dist", "k_inf", "k_acc", "k_fall", "dist"]
    return out.select("uuid", "job_id", "series", signal.alias("signal"),
                      *[F.when(working, F.col(c)).alias(c) for c in num],
                      F.when(working, F.col("retained")).alias("retained"),
                      F.when(working, F.col("converged")).alias("converged"))


def result_documents(validation: DataFrame, jobs: DataFrame, hist: DataFrame) -> DataFrame:
    """The JSON result of each working density job: observed counts and probabilities and both fits."""
    support = dist.histogram_support(smp.working_histogram(hist))
    observed = dist.observed_distribution(support)
    ok = validation.filter(F.col("signal") == "working")
    keyed = ok.select(job_key(F.col("uuid"), F.col("job_id")).alias("key"), "series", "k_inf", "k_acc", "k_fall",
                      "dist", "exposure", "top_bin")
    model_rows = keyed.select("key", "series", "k_inf", "k_acc", "k_fall",
                              F.when(F.col("series") == "ref", F.lit(fc.VOLUME * fc.CONSTANT_DENSITY * fc.HORIZON_HOURS))
                              .otherwise(F.col("exposure")).alias("E"),
                              (2 * F.col("top_bin")).alias("states"))
    model = mdl.predict(model_rows.withColumnRenamed("key", "source_object")).select("source_object", "series", "p")
    totals = F.map_filter(
        F.map_from_arrays(F.transform(F.sequence(F.lit(0), F.size("p") - 1), lambda i: i.cast("string")), F.col("p")),
        lambda k, v: v > 0)
    fits = (keyed.withColumnRenamed("key", "source_object").join(model, ["source_object", "series"])
            .select("source_object", "series",
                    F.struct("k_inf", "k_acc", "k_fall", "dist", totals.alias("totals")).alias("fit")))
    per = fits.groupBy("source_object").pivot("series", ["ref", "test"]).agg(F.first("fit"))
    in_order = F.array_sort(F.collect_list(F.struct("bin", "freq", "prob")))  # the same result has the same text
    by_bin = lambda c: F.map_from_entries(F.transform(in_order, lambda x: F.struct(x["bin"].cast("string"), x[c]))).alias(c)
    counts = observed.groupBy("source_object").agg(by_bin("freq").alias("counts"), by_bin("prob").alias("probs"))
    docs = counts.join(per, "source_object").select(
        F.col("source_object").alias("key"),
        F.to_json(F.struct(F.struct("counts", "probs").alias("obs"), "ref", "test")).alias("contents"))
    return jobs.select("uuid", "job_id", "key").join(docs, "key").drop("key")


def route_jobs(specs: DataFrame, validation: DataFrame) -> DataFrame:
    """One outcome row per checked job, failures included."""
    v = validation.groupBy("uuid", "job_id").agg(F.min("signal").alias("density_signal"))
    t = F.col("job_type")
    signal = (F.when(t == "ignore", F.lit("ignored"))
              .when(t.isNull() | (t != "density"), F.lit("bad_job_spec"))
              .when(F.col("signal") != "working", F.col("signal"))
              .otherwise(F.coalesce(F.col("density_signal"), F.lit("job_failure"))))
    now = F.current_timestamp()
    return (specs.join(v, ["uuid", "job_id"], "left")
            .select("uuid", "job_id", "job_type", signal.alias("signal"), "result_id",
                    F.col("job").alias("source_job"), "output_format", "extension", "stem",
                    now.alias("started_at"), now.alias("ended_at")))


def run_status(admitted: DataFrame, fetch: DataFrame, indexes: DataFrame, manifests: DataFrame,
               outcomes: DataFrame) -> DataFrame:
    jobs = outcomes.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(~F.col("signal").isin("working", "ignored"), 1)).alias("n_failed"))
    s = (admitted.select("uuid")
         .join(fetch.select("uuid", F.col("signal").alias("fetch_signal")), "uuid", "left")
         .join(indexes.select("uuid", F.col("signal").alias("index_signal")), "uuid", "left")
         .join(manifests.select("uuid", F.col("signal").alias("manifest_signal")), "uuid", "left")
         .join(jobs, "uuid", "left"))
    fetch_failed = F.coalesce(F.col("fetch_signal") == "fetch_failed", F.lit(False))
    index_failed = ~F.coalesce(F.col("index_signal") == "working", F.lit(False))
    stage = (F.when(fetch_failed, F.col("fetch_signal")).when(index_failed, F.col("index_signal"))
             .otherwise(F.col("manifest_signal")))
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0))
    signal = (F.when(fetch_failed | index_failed, F.lit("see_pre"))
              .when(~F.coalesce(F.col("manifest_signal") == "working", F.lit(False)), F.lit("see_producer"))
              .when(n_failed > 0, F.lit("job_errors")).otherwise(F.lit("working")))
    return s.select("uuid", signal.alias("signal"), stage.alias("stage_signal"),
                    F.coalesce("n_jobs", F.lit(0)).cast("long").alias("n_jobs"), n_failed.cast("long").alias("n_failed"))
