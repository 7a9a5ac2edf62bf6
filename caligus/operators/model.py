"""The accumulation model on Spark: predict, score and calibrate every file's model at once.

Each sampling file reduces to one row (the counts that occur and their shares, its number of
states and its exposures) on the JVM side. Python workers then see one small row per group
through Arrow batches (``mapInPandas``); the models and the searches run there in NumPy, for
many files side by side. Rows are spread over tasks first so the fits run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caligus.operators import batches, numerics
from caligus.operators.distributions import FITTING

DEFAULT_RATES = (0.02, 0.02, 0.01)
FORCING_FILE = "density_1.csv"
# Candidate rate sets (id, k_inf, k_acc, k_fall) scored by default.
DEFAULT_CANDIDATES = (
    (1, 0.02, 0.02, 0.01),
    (2, 0.05, 0.05, 0.01),
    (3, 0.01, 0.03, 0.0),
    (4, 0.02, -0.01, 0.01),
)


def folder_of(path):
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def pair_with_forcing(support: DataFrame, expo: DataFrame, forcing_file: str = FORCING_FILE) -> DataFrame:
    """Each sampling file with the exposure of the forcing file of that name in its folder."""
    e = expo.select(F.col("source_object").alias("forcing_object"), "exposure", "exposure_const")
    return (support.withColumn("forcing_object", F.concat(folder_of(F.col("source_object")), F.lit("/" + forcing_file)))
            .join(e, "forcing_object"))


def with_series(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: series ``ref`` at the constant-density exposure, ``test`` at the file's own."""
    s = F.explode(F.array(
        F.struct(F.lit("ref").alias("series"), F.col("exposure_const").alias("E")),
        F.struct(F.lit("test").alias("series"), F.col("exposure").alias("E"))))
    return pairs.select("*", s.alias("_s")).select("*", "_s.series", "_s.E").drop("_s")


def with_rates(df: DataFrame, rates=DEFAULT_RATES) -> DataFrame:
    return (df.withColumn("k_inf", F.lit(float(rates[0]))).withColumn("k_acc", F.lit(float(rates[1])))
            .withColumn("k_fall", F.lit(float(rates[2]))))


def with_candidates(df: DataFrame, candidates=DEFAULT_CANDIDATES) -> DataFrame:
    c = F.explode(F.array(*[
        F.struct(F.lit(int(i)).alias("candidate"), F.lit(float(a)).alias("k_inf"),
                 F.lit(float(b)).alias("k_acc"), F.lit(float(k)).alias("k_fall"))
        for i, a, b, k in candidates]))
    return df.select("*", c.alias("_c")).select("*", "_c.*").drop("_c")


def busy_partitions(spark: SparkSession) -> int:
    """Number of partitions for work whose time doesn't follow from the size of its rows; some for every task slot."""
    # with dynamic allocation the slots of the moment say little
    return max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame) -> DataFrame:
    """Spread one-row-per-group inputs over all task slots before the Python stage.

    Round-robin on purpose: a hash repartition on the group key is dropped when the previous
    aggregate already has that partitioning, and adaptive execution then packs the few small
    rows of that aggregate into one task, which would run every fit serially."""
    return df.repartition(busy_partitions(df.sparkSession))


def _map(df: DataFrame, fn, fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType(df.schema.fields + fields)

    def run(parts):
        for pdf in parts:
            out = fn(pdf)
            for name, values in out.items():
                pdf[name] = values
            yield pdf

    return spread(df).mapInPandas(run, schema)


def _numbers(pdf: pd.DataFrame, *names: str) -> np.ndarray:
    return np.stack([pdf[c].to_numpy(float) for c in names])


def _predict_rows(pdf: pd.DataFrame) -> dict:
    p = batches.model_distributions(_numbers(pdf, "k_inf", "k_acc", "k_fall"), pdf["E"].to_numpy(float), pdf["states"].to_numpy(float))
    return {"p": [x.tolist() for x in p]}


def observed(row) -> tuple[np.ndarray, np.ndarray]:
    """The bins and shares of a row's fitting distribution."""
    return np.asarray(row.bins, dtype=np.int64), np.asarray(row.shares, dtype=float)


def _observed_all(pdf: pd.DataFrame) -> tuple[list, list]:
    pairs = [observed(r) for r in pdf[list(FITTING)].itertuples(index=False)]
    return [b for b, _ in pairs], [s for _, s in pairs]


def _score_rows(pdf: pd.DataFrame) -> dict:
    return {"dist": batches.scores(*_observed_all(pdf), _numbers(pdf, "k_inf", "k_acc", "k_fall"), pdf["E"].to_numpy(float), pdf["states"].to_numpy(float))}


def predict(df: DataFrame) -> DataFrame:
    """Adds ``p`` (array<double>): F(bin)/100 for bins 0..states-1 at the row's rates and E."""
    cols = [c for c in df.columns if c not in (*FITTING, "hist")]
    return _map(df.select(*cols), _predict_rows, [T.StructField("p", T.ArrayType(T.DoubleType()))])


def score(df: DataFrame) -> DataFrame:
    """Adds ``dist``: distance of the fitting distribution from the clipped, renormalised model at the row's rates."""
    cols = [c for c in df.columns if c != "hist"]
    return _map(df.select(*cols), _score_rows, [T.StructField("dist", T.DoubleType())])


FIT_SCHEMA = T.StructType([
    T.StructField("source_object", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("start_dist", T.DoubleType()),
    T.StructField("k_inf", T.DoubleType()),
    T.StructField("k_acc", T.DoubleType()),
    T.StructField("k_fall", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("retained", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])


def fit(pairs: DataFrame, start=DEFAULT_RATES, max_iter: int = 800) -> DataFrame:
    """Calibrate the rates of every pair for series ``ref`` and ``test``, many files side by side (see batches.fit_rates).

    A pair whose fit breaks off has null rates and distance."""
    rows = pairs.select("source_object", *FITTING, "states", "exposure_const", "exposure")
    start = tuple(float(x) for x in start)

    def run(parts):
        for pdf in parts:
            out = []
            together = batches.fit_rates(*_observed_all(pdf), pdf["states"].to_numpy(float), _numbers(pdf, "exposure_const", "exposure"), start, max_iter)
            for r, res in zip(pdf.itertuples(index=False), together):
                try:
                    res = res or numerics.fit_rates(*observed(r), int(r.states),
                                                    [float(r.exposure_const), float(r.exposure)], start, max_iter)
                except (ArithmeticError, ValueError, MemoryError, np.linalg.LinAlgError):
                    res = [{}, {}]  # without a distance the job counts as failed, and the others go on
                for series, v in zip(("ref", "test"), res):
                    out.append({"source_object": r.source_object, "series": series, **v})
            yield pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    return spread(rows).mapInPandas(run, FIT_SCHEMA)
