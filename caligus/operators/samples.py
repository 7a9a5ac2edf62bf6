"""Operators on uploaded sampling files: one row per sampled fish, cells still text.

Lines repeated verbatim are counted once: a line is a distinct (source_object, line_no).
All per-file results come from a histogram keyed by (file, cage, count). It is built with
partial (map-side) aggregation, so the one very large file never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caligus.functions.cells import is_missing, parse_integer

# CSV header of each cage_samples column.
SAMPLE_HEADERS = {
    "Survey.series": "survey_series",
    "Deployment.date": "deployment_date",
    "Recovery.date": "recovery_date",
    "Sampling.Note": "sampling_note",
    "Sampled.Fish.Number": "sampled_fish_number",
    "Cage.Number": "cage_number",
    "Fish.Length.mm": "fish_length_mm",
    "Fish.Weight.g": "fish_weight_g",
    "Fish.Species": "fish_species",
    "HEAD_OPER": "head_oper",
    "MOUTH_GILLS": "mouth_gills",
    "ANT.DORS": "ant_dors",
    "POST.DORS": "post_dors",
    "ANT.VENT": "ant_vent",
    "POST.VENT": "post_vent",
    "DORSAL": "dorsal",
    "PECTORAL": "pectoral",
    "PELVIC": "pelvic",
    "ANAL": "anal",
    "ADIPOSE": "adipose",
    "CAUDAL": "caudal",
    "BAG": "bag",
    "BIN": "bin",
    "TOTAL": "total",
}

COUNT_HEADER = "TOTAL"
LINE_KEY = ["source_object", "line_no"]


def header_column(header: str) -> str:
    """The column holding a CSV header's cells; headers match exactly, case included."""
    if header not in SAMPLE_HEADERS:
        raise ValueError(f"no sampling column has the CSV header {header!r}")
    return SAMPLE_HEADERS[header]


def scan_observations(samples: DataFrame, header: str = COUNT_HEADER) -> DataFrame:
    """One row per distinct line of each sampling file with the raw text of one column."""
    col = header_column(header)
    return (samples.select("source_object", "line_no", F.col(col).alias("value"))
            .dropDuplicates(LINE_KEY))


def drop_missing(cells: DataFrame, value: str = "value") -> DataFrame:
    """Lines whose cell is neither null nor a missing-value token."""
    return cells.filter(~is_missing(F.col(value)))


def parsed_lines(samples: DataFrame, header: str = COUNT_HEADER, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines with ``missing`` and the parsed count (null when missing or malformed).

    Cells are parsed first, so that numbers are shuffled and not texts."""
    cell = F.col(header_column(header))
    missing = is_missing(cell)
    return (samples.select("source_object", "line_no", missing.alias("missing"),
                           F.when(~missing, parse_integer(cell)).alias("count"), *extra)
            .dropDuplicates(LINE_KEY))


def count_lines(samples: DataFrame, header: str = COUNT_HEADER, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-missing lines with their parsed count (null when malformed)."""
    return parsed_lines(samples, header, extra).filter("not missing").drop("missing")


def cage_histogram(lines: DataFrame, cage: str | None = "cage_number") -> DataFrame:
    """Frequency of each parsed count (null = malformed) per file and cage."""
    keys = ["source_object"] + ([cage] if cage else [])
    return lines.groupBy(*keys, "count").agg(F.count(F.lit(1)).alias("freq"))


def strict_cast_status(hist: DataFrame) -> DataFrame:
    """Per file: non-missing cells, malformed cells and the job signal."""
    return (hist.groupBy("source_object")
            .agg(F.sum("freq").alias("n_rows"),
                 F.coalesce(F.sum(F.when(F.col("count").isNull(), F.col("freq"))), F.lit(0)).cast("long").alias("n_bad"))
            .withColumn("signal", F.when((F.col("n_bad") == 0) & (F.col("n_rows") > 0), F.lit("working"))
                        .otherwise(F.lit("job_failure"))))


def strict_cast(samples: DataFrame, header: str = COUNT_HEADER) -> DataFrame:
    """Per file with any line: its non-missing and malformed cells. A malformed cell fails the file, as
    does having no cell at all."""
    files = parsed_lines(samples, header).groupBy("source_object").agg(
        F.count(F.when(~F.col("missing"), 1)).alias("n_rows"),
        F.count(F.when(~F.col("missing") & F.col("count").isNull(), 1)).alias("n_bad"))
    working = (F.col("n_bad") == 0) & (F.col("n_rows") > 0)
    return files.withColumn("signal", F.when(working, F.lit("working")).otherwise(F.lit("job_failure")))


def working_histogram(hist: DataFrame) -> DataFrame:
    """Keep histogram rows of files without malformed cells (the small status table is joined back)."""
    status = strict_cast_status(hist.groupBy("source_object", "count").agg(F.sum("freq").alias("freq")))
    good = status.filter(F.col("signal") == "working").select("source_object")
    return hist.join(good, "source_object", "left_semi").filter(F.col("count").isNotNull())


def count_histogram(samples: DataFrame, header: str = COUNT_HEADER) -> DataFrame:
    """Frequency of each count per working file, negative counts included."""
    hist = working_histogram(cage_histogram(count_lines(samples, header), cage=None))
    return hist.select("source_object", "count", F.col("freq").cast("long"))


def cage_count_summary(samples: DataFrame, header: str = COUNT_HEADER) -> DataFrame:
    """Per file and cage: fish, mean and largest count, and share of fish with lice."""
    hist = working_histogram(cage_histogram(count_lines(samples, header, ("cage_number",))))
    return (hist.groupBy("source_object", F.col("cage_number").alias("cage"))
            .agg(F.sum("freq").cast("long").alias("n_fish"),
                 (F.sum(F.col("count") * F.col("freq")) / F.sum("freq")).alias("mean_count"),
                 F.max("count").alias("max_count"),
                 (F.sum(F.when(F.col("count") > 0, F.col("freq")).otherwise(0)) / F.sum("freq")).alias("prevalence")))


def working_lines(samples: DataFrame, header: str = COUNT_HEADER, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines of working files."""
    lines = count_lines(samples, header, extra)
    status = strict_cast_status(cage_histogram(lines, cage=None))
    good = status.filter(F.col("signal") == "working").select("source_object")
    return lines.join(good, "source_object", "left_semi")


def count_quantiles_approx(samples: DataFrame, header: str = COUNT_HEADER, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of counts per survey series (mergeable sketches)."""
    lines = working_lines(samples, header, ("survey_series",))
    return (lines.groupBy(F.col("survey_series").alias("series"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("count", [0.5, 0.9], accuracy).alias("q"))
            .select("series", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90")))
