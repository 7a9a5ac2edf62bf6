"""Density jobs over every uploaded sampling and forcing file at once.

Each function takes (spark, data_dir) and returns a DataFrame. The sampling rows are scanned
once and reduced to per-file histograms with partial aggregation; forcing files reduce to an
exposure; the model then sees one small row per file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caligus import session
from caligus.operators import distributions as dist
from caligus.operators import forcing as fc
from caligus.operators import model as mdl
from caligus.operators import numerics
from caligus.operators import samples as smp
from caligus.sources.tables import Tables

POISSON_GRID = tuple(0.25 * i for i in range(1, 81))


# ---- shared building blocks -------------------------------------------------------------

def sample_histogram(t: Tables, by_cage: bool = False) -> DataFrame:
    """(file[, cage], count, freq) with count null for malformed cells: the one reduction of the
    sampling rows, written once so that every later step reads the small table."""
    cage = "cage_number" if by_cage else None
    lines = smp.count_lines(t.cage_samples, smp.COUNT_HEADER, (cage,) if cage else ())
    return t.once(f"histogram by {cage}", lambda: session.cut_lineage(smp.cage_histogram(lines, cage), "sample_histogram"))


def working_file_histogram(t: Tables) -> DataFrame:
    return smp.working_histogram(sample_histogram(t)).select("source_object", "count", F.col("freq").cast("long"))


def file_support(t: Tables, max_count: int = -1) -> DataFrame:
    return dist.histogram_support(working_file_histogram(t), max_count)


def file_exposure(t: Tables) -> DataFrame:
    return t.once("exposure", lambda: session.cut_lineage(fc.exposure(fc.scan_forcing(t.density_series)), "exposure"))


def model_pairs(t: Tables) -> DataFrame:
    """Working sampling files paired with their folder's forcing exposure, with the fitting distribution."""
    return mdl.pair_with_forcing(dist.fitting_distribution(file_support(t)), file_exposure(t))


# ---- sampling files ---------------------------------------------------------------------

def scan_observations(spark: SparkSession, data_dir: str, column: str = smp.COUNT_HEADER) -> DataFrame:
    return smp.scan_observations(Tables(spark, data_dir).cage_samples, column)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.drop_missing(smp.scan_observations(Tables(spark, data_dir).cage_samples))


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.strict_cast(Tables(spark, data_dir).cage_samples)


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_file_histogram(Tables(spark, data_dir))


def histogram_support(spark: SparkSession, data_dir: str, max_count: int = -1) -> DataFrame:
    return file_support(Tables(spark, data_dir), max_count).drop("hist")


def observed_distribution(spark: SparkSession, data_dir: str, max_count: int = -1) -> DataFrame:
    return dist.observed_distribution(file_support(Tables(spark, data_dir), max_count))


def downsample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return dist.downsample(file_support(Tables(spark, data_dir)), n)


def cage_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.cage_count_summary(Tables(spark, data_dir).cage_samples)


def count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.count_quantiles_approx(Tables(spark, data_dir).cage_samples)


def _cage_hist(t: Tables) -> DataFrame:
    return smp.working_histogram(sample_histogram(t, by_cage=True))


def wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.cage_wasserstein(_cage_hist(Tables(spark, data_dir)))


def l2_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.cage_l2(_cage_hist(Tables(spark, data_dir)))


# ---- forcing files ----------------------------------------------------------------------

def scan_forcing(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.scan_forcing(Tables(spark, data_dir).density_series).drop("prev_max")


def forcing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forcing_quality(Tables(spark, data_dir).density_series)


def forcing_at(spark: SparkSession, data_dir: str, probes=fc.DEFAULT_PROBES) -> DataFrame:
    return fc.forcing_at(fc.scan_forcing(Tables(spark, data_dir).density_series), probes)


def elapsed_hours(spark: SparkSession, data_dir: str, fmt: str = "yyyy-MM-dd HH:mm") -> DataFrame:
    return fc.elapsed_hours(Tables(spark, data_dir).density_series, fmt)


def exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.exposure(fc.scan_forcing(Tables(spark, data_dir).density_series))


# ---- model ------------------------------------------------------------------------------

def _predicted(t: Tables, rates=mdl.DEFAULT_RATES) -> DataFrame:
    rows = mdl.with_rates(mdl.with_series(model_pairs(t)), rates)
    return mdl.predict(rows.select("source_object", "series", "E", "states", "k_inf", "k_acc", "k_fall"))


def predict_distribution(spark: SparkSession, data_dir: str, rates=mdl.DEFAULT_RATES) -> DataFrame:
    p = _predicted(Tables(spark, data_dir), rates)
    return p.select("source_object", "series", F.posexplode("p").alias("bin", "p")) \
        .select("source_object", "series", F.col("bin").cast("long"), "p")


def score_parameters(spark: SparkSession, data_dir: str, candidates=mdl.DEFAULT_CANDIDATES) -> DataFrame:
    rows = mdl.with_candidates(mdl.with_series(model_pairs(Tables(spark, data_dir))), candidates)
    scored = mdl.score(rows.select("source_object", "candidate", "series", "E", "states", *dist.FITTING,
                                   "k_inf", "k_acc", "k_fall"))
    return scored.select("source_object", "candidate", "series", "dist")


def _default_scores(t: Tables, rates=mdl.DEFAULT_RATES) -> DataFrame:
    pairs = model_pairs(t)
    rows = mdl.with_rates(mdl.with_series(pairs), rates)
    scored = mdl.score(rows.select("source_object", "series", "E", "states", *dist.FITTING, "k_inf", "k_acc", "k_fall"))
    return (scored.groupBy("source_object")
            .pivot("series", ["ref", "test"]).agg(F.first("dist"))
            .withColumnRenamed("ref", "dist_ref").withColumnRenamed("test", "dist_test")
            .join(pairs.select("source_object", "n_obs", "top_bin", "n_in_range", "exposure"), "source_object"))


def score_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per sampling file, the distance of its observed counts from the model under
    its own forcing series at the default rates."""
    s = _default_scores(Tables(spark, data_dir))
    return s.select("source_object", "n_obs", "top_bin", "exposure", F.col("dist_test").alias("dist"))


def compare_series_at_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _default_scores(Tables(spark, data_dir))
    gap = F.col("dist_test") - F.col("dist_ref")
    return s.select("source_object", F.col("exposure").alias("exposure_test"), "dist_ref", "dist_test",
                    gap.alias("gap"), (gap < 0).alias("better"))


def poisson_grid_scores(spark: SparkSession, data_dir: str, grid=POISSON_GRID) -> DataFrame:
    """Earth mover's distance to Poisson(lambda) for a grid of means, ranked per file.

    Computed natively: a fold over bins 0..M-1 carries the Poisson pmf and CDF by the
    recurrence pmf(n+1) = pmf(n) * lambda / (n+1); the tail beyond M is lambda minus the
    summed survival of the head. The fold ends where the Poisson tail vanishes for every mean of the
    grid; counts beyond are moved down to there."""
    end = int(max(grid) + 12 * max(grid) ** 0.5 + 100)
    support = dist.fitting_distribution(file_support(Tables(spark, data_dir)))
    far = F.aggregate(F.arrays_zip("bins", "shares"), F.lit(0.0), lambda acc, x: acc + x["shares"] * F.greatest(x["bins"] - F.lit(end), F.lit(0)))
    head = F.transform(F.sequence(F.lit(0).cast("long"), F.least("top_bin", F.lit(end))),
                       lambda b: F.try_divide(F.coalesce(F.try_element_at("hist", b), F.lit(0)).cast("double"), F.col("n_in_range")))
    rows = support.select("source_object", head.alias("p_fit"), F.least("top_bin", F.lit(end)).alias("top_bin"), far.alias("far"),
                          F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("lambda"))
    lam = F.col("lambda")
    init = F.struct(F.exp(-lam).alias("pmf"), F.exp(-lam).alias("cdf"), F.lit(0.0).alias("pobs"),
                    F.lit(0.0).alias("head"), F.lit(0.0).alias("surv"))

    def step(acc, n):
        pobs = acc["pobs"] + F.element_at(F.col("p_fit"), (n + 1).cast("int"))
        pmf = acc["pmf"] * lam / (n + 1)
        return F.struct(pmf.alias("pmf"), (acc["cdf"] + pmf).alias("cdf"), pobs.alias("pobs"),
                        (acc["head"] + F.abs(pobs - acc["cdf"])).alias("head"),
                        (acc["surv"] + (F.lit(1.0) - acc["cdf"])).alias("surv"))

    folded = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("top_bin") - 1), init, step)
    scored = rows.withColumn("f", folded).select(
        "source_object", "lambda", (F.col("f.head") + F.greatest(lam - F.col("f.surv"), F.lit(0.0)) + F.col("far")).alias("dist"))
    w = Window.partitionBy("source_object").orderBy("dist", "lambda")
    return scored.withColumn("rank", F.row_number().over(w))


FIT_POISSON_SCHEMA = T.StructType([
    T.StructField("source_object", T.StringType()), T.StructField("n_obs", T.LongType()),
    T.StructField("lambda_hat", T.DoubleType()), T.StructField("min_dist", T.DoubleType())])


def fit_poisson_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the Poisson mean closest to the observed distribution in earth mover's distance.

    Null for a file with a count beyond ``numerics.MOST_POISSON_BINS``."""
    support = dist.fitting_distribution(file_support(Tables(spark, data_dir))).select("source_object", "n_obs", "top_bin", *dist.FITTING)

    def run(batches):
        for pdf in batches:
            res = [numerics.fit_poisson(*mdl.observed(r), int(r.top_bin)) for r in pdf.itertuples(index=False)]
            yield pd.DataFrame({"source_object": pdf["source_object"], "n_obs": pdf["n_obs"],
                                "lambda_hat": [r[0] for r in res], "min_dist": [r[1] for r in res]})

    return mdl.spread(support).mapInPandas(run, FIT_POISSON_SCHEMA)


def fitted(t: Tables) -> DataFrame:
    return mdl.fit(model_pairs(t))


def fit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted(Tables(spark, data_dir))


def _model_arrays(t: Tables, rates=mdl.DEFAULT_RATES) -> DataFrame:
    """Per pair: model arrays p_ref and p_test at fixed rates."""
    p = _predicted(t, rates)
    return (p.groupBy("source_object").pivot("series", ["ref", "test"]).agg(F.first("p"))
            .withColumnRenamed("ref", "p_ref").withColumnRenamed("test", "p_test"))


def _positive_at(arr: str, b):
    v = F.when((b >= 0) & (b < F.size(arr)), F.try_element_at(F.col(arr), (b + 1).cast("int")))
    return F.when(v > 0, v).otherwise(F.lit(0.0))


def compare_distributions(spark: SparkSession, data_dir: str, rates=mdl.DEFAULT_RATES) -> DataFrame:
    return _comparison(Tables(spark, data_dir), rates)


def _comparison(t: Tables, rates) -> DataFrame:
    obs = dist.observed_distribution(file_support(t))
    return (obs.join(_model_arrays(t, rates), "source_object")
            .select("source_object", "bin", F.col("prob").alias("obs"),
                    _positive_at("p_ref", F.col("bin")).alias("ref"),
                    _positive_at("p_test", F.col("bin")).alias("test")))


def fit_summary(spark: SparkSession, data_dir: str, rates=mdl.DEFAULT_RATES) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = model_pairs(t)
    rows = mdl.with_rates(mdl.with_series(pairs), rates)
    scored = mdl.score(rows.select("source_object", "series", "E", "states", *dist.FITTING, "k_inf", "k_acc", "k_fall",
                                   "n_in_range"))
    peak = F.array_max("shares")
    peaks = pairs.select("source_object", peak.alias("peak_p"))
    return (scored.join(peaks, "source_object")
            .select("source_object", "series", *[F.round(c, 4).alias(c) for c in ("k_inf", "k_acc", "k_fall", "dist")],
                    "n_in_range", "peak_p"))


def chart_series(spark: SparkSession, data_dir: str, k: int | None = None, rates=mdl.DEFAULT_RATES) -> DataFrame:
    t = Tables(spark, data_dir)
    obs = dist.observed_distribution(file_support(t)).where("bin >= 0").select(
        "source_object", F.lit("obs").alias("series"), "bin", F.col("p_fit").alias("p"))
    obs = obs.join(model_pairs(t).select("source_object"), "source_object", "left_semi")
    model = _predicted(t, rates).select("source_object", "series", F.posexplode("p").alias("bin", "p"))
    out = obs.unionByName(model).select("source_object", "series", F.col("bin").cast("long").alias("bin"),
                                        F.try_add("bin", F.lit(1)).try_cast("int").alias("position"), "p")
    if k is not None:
        out = out.filter(F.col("position") <= k)
    return out


def _json_doc(obs_rows: DataFrame, fits: DataFrame, model: DataFrame) -> DataFrame:
    counts = obs_rows.groupBy("source_object").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("bin").cast("string"), F.col("freq")))).alias("counts"),
        F.map_from_entries(F.collect_list(F.struct(F.col("bin").cast("string"), F.col("prob")))).alias("probs"))
    totals = F.map_filter(
        F.map_from_arrays(F.transform(F.sequence(F.lit(0), F.size("p") - 1), lambda i: i.cast("string")), F.col("p")),
        lambda k, v: v > 0)
    series = (fits.join(model, ["source_object", "series"])
              .select("source_object", "series",
                      F.struct("k_inf", "k_acc", "k_fall", "dist", totals.alias("totals")).alias("fit")))
    per = series.groupBy("source_object").pivot("series", ["ref", "test"]).agg(F.first("fit"))
    return (counts.join(per, "source_object")
            .select("source_object",
                    F.to_json(F.struct(F.struct("counts", "probs").alias("obs"), "ref", "test")).alias("doc")))


def export_fit_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per density job, written as one text file per job and read back."""
    t = Tables(spark, data_dir)
    fits = session.cut_lineage(fitted(t))
    model_rows = fits.join(model_pairs(t).select("source_object", "states", "exposure", "exposure_const"),
                           "source_object") \
        .withColumn("E", F.when(F.col("series") == "ref", F.col("exposure_const")).otherwise(F.col("exposure")))
    model = mdl.predict(model_rows.select("source_object", "series", "E", "states", "k_inf", "k_acc", "k_fall"))
    obs = dist.observed_distribution(file_support(t)).join(fits.select("source_object").distinct(), "source_object",
                                                            "left_semi")
    docs = _json_doc(obs, fits, model.select("source_object", "series", "p"))
    path = out_dir or session.fresh_dir(spark, "fit_json")
    mdl.spread(docs).select("source_object", F.col("doc").alias("value")).write.mode("errorifexists") \
        .partitionBy("source_object").text(path)
    return spark.read.text(path).select("source_object", F.col("value").alias("doc"))


def export_fit_csv(spark: SparkSession, data_dir: str, sep: str = "\t", rates=mdl.DEFAULT_RATES,
                   out_dir: str | None = None) -> DataFrame:
    """The comparison table (count, obs, ref, test) and the rates table, both written with a header."""
    t = Tables(spark, data_dir)
    table = _comparison(t, rates).select(
        "source_object", F.col("bin").alias("count"), "obs", "ref", "test")
    pairs = model_pairs(t)
    rows = mdl.with_rates(mdl.with_series(pairs), rates)
    rates_tbl = mdl.score(rows.select("source_object", "series", "E", "states", *dist.FITTING, "k_inf", "k_acc", "k_fall")) \
        .select("source_object", "series", "k_inf", "k_acc", "k_fall", "dist")
    path = out_dir or session.fresh_dir(spark, "fit_csv")
    table.repartition("source_object").sortWithinPartitions("source_object", "count") \
        .write.mode("errorifexists").option("header", True).option("sep", sep).csv(path + "/comparison")
    rates_tbl.repartition("source_object").sortWithinPartitions("source_object", "series") \
        .write.mode("errorifexists").option("header", True).option("sep", sep).csv(path + "/rates")
    schema = "source_object string, count long, obs double, ref double, test double"
    return spark.read.option("header", True).option("sep", sep).schema(schema).csv(path + "/comparison")
