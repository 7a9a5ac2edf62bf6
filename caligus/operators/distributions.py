"""Count distributions per file: support, zero-filled bins, coarsening, distances.

The inputs are histograms (file, count, freq), a few rows per file, so every step here is a
small per-file aggregate or a per-row array expression; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_TOP_BIN = 10
#: Bins up to this one are listed even where no line has that count; beyond it only counts that occur are.
ZERO_FILLED = 1_000_000
#: The columns of a fitting distribution: the bins that occur, in order, and their shares.
FITTING = ("bins", "shares")


def top_bin(largest, max_count: int = -1):
    """M: the greater of 10 and the largest count, unless max_count >= 10 is given."""
    if max_count < MIN_TOP_BIN:
        return F.greatest(F.lit(MIN_TOP_BIN).cast("long"), largest)
    return F.lit(max_count).cast("long")


def histogram_support(hist: DataFrame, max_count: int = -1) -> DataFrame:
    """Per file: n_obs, largest count, top bin M, lines in 0..M, model states 2M, and the
    histogram as a map (count -> freq) for per-row array work downstream."""
    agg = (hist.groupBy("source_object")
           .agg(F.sum("freq").cast("long").alias("n_obs"),
                F.max("count").cast("long").alias("largest"),
                F.map_from_entries(F.collect_list(F.struct(F.col("count").cast("long"), F.col("freq").cast("long"))))
                .alias("hist")))
    m = top_bin(F.col("largest"), max_count)
    in_range = F.aggregate(
        F.map_entries("hist"), F.lit(0).cast("long"),
        lambda acc, e: acc + F.when((e["key"] >= 0) & (e["key"] <= F.col("top_bin")), e["value"]).otherwise(0))
    return (agg.withColumn("top_bin", m)
            .withColumn("n_in_range", in_range)
            .withColumn("states", 2 * F.col("top_bin"))
            .select("source_object", "n_obs", "largest", "top_bin", "n_in_range", "states", "hist"))


def fitting_distribution(support: DataFrame) -> DataFrame:
    """Adds ``bins`` and ``shares``: the bins of 0..M that occur and their shares of the lines there.

    Their number is that of different counts, however large a count is. Both are empty without such lines."""
    bins = F.array_sort(F.filter(F.map_keys("hist"), lambda b: (b >= 0) & (b <= F.col("top_bin"))))
    return support.withColumn("bins", bins).withColumn(
        "shares", F.transform("bins", lambda b: F.element_at("hist", b).cast("double") / F.col("n_in_range")))


def observed_distribution(support: DataFrame) -> DataFrame:
    """Zero-filled bins 0..M plus observed negative counts, with reported and fitting probability.

    A file whose counts go beyond ``ZERO_FILLED`` has no rows for the empty bins there."""
    filled = F.sequence(F.lit(0).cast("long"), F.least("top_bin", F.lit(ZERO_FILLED)))
    others = F.filter(F.map_keys("hist"), lambda k: (k < 0) | ((k > ZERO_FILLED) & (k <= F.col("top_bin"))))
    bins = F.concat(others, filled)
    freq = F.coalesce(F.try_element_at(F.col("hist"), F.col("bin")), F.lit(0)).cast("long")
    return (support.select("source_object", "n_obs", "n_in_range", "top_bin", "hist", F.explode(bins).alias("bin"))
            .withColumn("freq", freq)
            .withColumn("prob", F.try_divide(F.col("freq").cast("double"), F.col("n_obs")))
            .withColumn("p_fit", F.when(F.col("bin") < 0, F.lit(0.0))
                        .otherwise(F.try_divide(F.col("freq").cast("double"), F.col("n_in_range"))))
            .select("source_object", "bin", "freq", "prob", "p_fit"))


def downsample(support: DataFrame, n: int = 5) -> DataFrame:
    """Bin 0 plus n buckets of size floor((M+1)/n); bins above size*n are dropped."""
    length = F.col("top_bin") + 1
    size = F.floor(length / F.lit(n))
    bucket = lambda b: F.when(b == 0, F.lit(0)).otherwise(F.floor((b - 1) / size) + 1).cast("long")
    counts = F.filter(F.map_entries("hist"), lambda e: (e["key"] >= 0) & (e["key"] <= F.col("top_bin")))
    none = F.transform(F.sequence(F.lit(0), F.lit(n)), lambda j: F.struct(j.cast("long").alias("bucket"), F.lit(0).cast("long").alias("freq")))
    found = F.transform(counts, lambda e: F.struct(bucket(e["key"]).alias("bucket"), e["value"].alias("freq")))
    rows = support.filter(F.lit(n) <= length).select("source_object", F.inline(F.concat(none, found)))
    return rows.filter(F.col("bucket") <= n).groupBy("source_object", "bucket").agg(F.sum("freq").cast("long").alias("freq"))


def cage_vs_file(cage_hist: DataFrame) -> DataFrame:
    """Per (file, cage): n_obs and ``support``, the file's counts in order with the cage's share p and the file's q."""
    cages = cage_hist.groupBy("source_object", "cage_number").agg(
        F.sum("freq").cast("long").alias("n_obs"), F.map_from_entries(F.collect_list(F.struct("count", "freq"))).alias("own"))
    files = cage_hist.groupBy("source_object", "count").agg(F.sum("freq").alias("freq")).groupBy("source_object").agg(
        F.sum("freq").alias("n_file"), F.sort_array(F.collect_list(F.struct("count", "freq"))).alias("all"))
    share = F.transform("all", lambda x: F.struct(
        x["count"].alias("count"), (F.coalesce(F.try_element_at("own", x["count"]), F.lit(0)) / F.col("n_obs")).alias("p"),
        (x["freq"] / F.col("n_file")).alias("q")))
    return cages.join(files, "source_object").select("source_object", F.col("cage_number").alias("cage"), "n_obs", share.alias("support"))


def cage_wasserstein(cage_hist: DataFrame) -> DataFrame:
    """Earth mover's distance of each cage from its file: between neighbouring counts, the difference of
    the shares up to there has to be moved."""
    start = F.struct(F.col("support")[0]["count"].alias("at"), F.lit(0.0).alias("ahead"), F.lit(0.0).alias("dist"))
    moved = F.aggregate("support", start, lambda acc, x: F.struct(
        x["count"].alias("at"), (acc["ahead"] + x["p"] - x["q"]).alias("ahead"),
        (acc["dist"] + F.abs(acc["ahead"]) * (x["count"] - acc["at"])).alias("dist")))
    return cage_vs_file(cage_hist).select("source_object", "cage", "n_obs", moved["dist"].alias("dist"))


def cage_l2(cage_hist: DataFrame) -> DataFrame:
    squares = F.aggregate("support", F.lit(0.0), lambda acc, x: acc + F.pow(x["p"] - x["q"], 2))
    return cage_vs_file(cage_hist).select("source_object", "cage", F.sqrt(squares).alias("dist"))
