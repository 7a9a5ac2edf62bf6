"""Forcing series: density over time from uploaded CSV rows, used as a step function.

The step function of a file is f(t) = density of the first row in file order whose time is
>= t, else of the file's last row. Only "records", rows whose time exceeds every earlier
row's time, can ever match; record i holds on (previous record time, time_i]. A running max
over file order finds them, so a file's series reduces to a handful of intervals. It is taken in
two passes, within blocks of lines and over the blocks, so that one huge series spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caligus.functions.cells import is_missing, parse_decimal

HORIZON_HOURS = 168.0
VOLUME = 10.0
CONSTANT_DENSITY = 0.1
DEFAULT_PROBES = (-1.0, 0.0, 1.0, 24.0, 30.0, 36.0, 50.0, 100.0, 168.0)
FORCING_HEADERS = {"time": "time", "density": "density", "recorded_at": "recorded_at"}
LINE_KEY = ["source_object", "line_no"]
#: Lines of a file that are scanned in one piece.
BLOCK_LINES = 65_536
BLOCK = ["source_object", "block"]


def forcing_lines(series: DataFrame, time_col: str = "time", density_col: str = "density") -> DataFrame:
    """Distinct lines with skip flag (missing cell), parsed time and density and a bad flag.

    Lines lie together by file and block of neighbouring lines, so a huge file spreads over tasks."""
    kept = ~(is_missing(F.col(time_col)) | is_missing(F.col(density_col)))
    lines = series.select("source_object", F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("block"), "line_no", kept.alias("kept"),
                          F.when(kept, parse_decimal(F.col(time_col))).alias("time"),
                          F.when(kept, parse_decimal(F.col(density_col))).alias("density"))
    return (lines.repartition(*BLOCK).dropDuplicates([*BLOCK, "line_no"])  # parsed before, so that no text is shuffled
            .withColumn("bad", F.col("kept") & (F.col("time").isNull() | F.col("density").isNull())))


def with_earlier(lines: DataFrame, value: Column) -> DataFrame:
    """``lines`` (source_object, block, line_no, bad, ...) with the number ``seq`` in the file, ``earlier``, the largest
    value of the lines before, and ``bad_file``, whether any line of the file is bad.

    Both come from within a block and from what the blocks before it carry over, so no window holds a file."""
    lines = lines.withColumn("value", value)
    before = Window.partitionBy("source_object").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy(*BLOCK).agg(F.count("*").alias("n"), F.max("value").alias("most"), F.max("bad").alias("bad_block")).select(
        *BLOCK, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_carried"), F.max("most").over(before).alias("carried"),
        F.max("bad_block").over(Window.partitionBy("source_object")).alias("bad_file"))
    here = Window.partitionBy(*BLOCK).orderBy("line_no")
    numbered = lines.withColumn("place", F.row_number().over(here)).withColumn(
        "within", F.max("value").over(here.rowsBetween(Window.unboundedPreceding, -1)))
    return numbered.join(carried, BLOCK).withColumn("seq", F.col("n_carried") + F.col("place")).withColumn(
        "earlier", F.greatest("carried", "within")).drop("value", "place", "within", "n_carried", "carried")


def not_nan(time: str) -> Column:
    """The time, or null if it is NaN: such a time never compares to any other."""
    return F.when(~F.isnan(time), F.col(time))


def scan_forcing(series: DataFrame, time_col: str = "time", density_col: str = "density") -> DataFrame:
    """Kept lines of files with no malformed kept cell, numbered 1.. in file order.

    ``prev_max`` is the largest time before the line in its file."""
    kept = with_earlier(forcing_lines(series, time_col, density_col).filter("kept"), not_nan("time"))
    return kept.filter("not bad_file").select("source_object", "seq", "line_no", "time", "density",
                                              F.coalesce("earlier", F.lit(float("-inf"))).alias("prev_max"))


def forcing_quality(series: DataFrame, time_col: str = "time", density_col: str = "density") -> DataFrame:
    """Per file: lines, kept lines, malformed kept lines, never-matching rows and largest time."""
    lines = forcing_lines(series, time_col, density_col)
    parsed = with_earlier(lines.filter(F.col("kept") & ~F.col("bad")), F.col("time"))
    shadow = parsed.select("source_object", "time", (F.col("earlier").isNotNull() & (F.isnan("time") | ~(F.col("time") > F.col("earlier")))).alias("shadowed"))
    per_parsed = shadow.groupBy("source_object").agg(
        F.sum(F.col("shadowed").cast("long")).alias("n_shadowed"), F.max("time").alias("max_time"))
    counts = lines.groupBy("source_object").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("kept").cast("long")).alias("n_kept"),
        F.sum(F.col("bad").cast("long")).alias("n_bad"))
    return (counts.join(per_parsed, "source_object", "left")
            .select("source_object", "n_lines", "n_kept", "n_bad",
                    F.coalesce("n_shadowed", F.lit(0)).cast("long").alias("n_shadowed"), "max_time"))


def exposure(forcing: DataFrame, horizon: float = HORIZON_HOURS, volume: float = VOLUME,
             constant_density: float = CONSTANT_DENSITY) -> DataFrame:
    """V times the integral of the step function over [0, horizon], per file.

    Steps of no width within the horizon count nothing, whatever their density."""
    width = F.least(F.col("t"), F.lit(horizon)) - F.greatest(F.col("prev_max"), F.lit(0.0))
    files = forcing.withColumn("t", not_nan("time")).groupBy("source_object").agg(
        F.sum(F.when(width > 0, width * F.col("density"))).alias("body"),
        F.coalesce(F.max("t"), F.lit(0.0)).alias("max_time"), F.max_by("density", "seq").alias("last_density"))
    rest = F.lit(horizon) - F.greatest(F.col("max_time"), F.lit(0.0))
    total = F.coalesce("body", F.lit(0.0)) + F.when(rest > 0, rest * F.col("last_density")).otherwise(0.0)
    return files.select("source_object", (F.lit(volume) * total).alias("exposure"),
                        F.lit(volume * constant_density * horizon).alias("exposure_const"))


def forcing_at(forcing: DataFrame, probes=DEFAULT_PROBES) -> DataFrame:
    """Forward as-of lookup: the density of the earliest record at or after each probe time,
    else the file's last row. All probes are looked up in one pass over each file."""
    def found(probe: float):
        here = (F.col("t") >= probe) & (F.col("prev_max") < probe) & (F.col("t") > F.col("prev_max"))
        return F.coalesce(F.max(F.when(here, F.col("density"))), F.max_by("density", "seq"))

    looked = forcing.withColumn("t", not_nan("time")).groupBy("source_object").agg(
        F.array(*(F.struct(F.lit(float(p)).alias("probe"), found(float(p)).alias("density")) for p in probes)).alias("found"))
    return looked.select("source_object", F.inline("found"))


def forcing_as_of(forcing: DataFrame, probes: DataFrame) -> DataFrame:
    """Forward as-of join: rows (source_object, probe, density) for a table of (source_object, probe).

    Each probe gets what ``forcing_at`` gives it; probes of files without a series have no row, and equal
    probes of a file have one. A null or NaN probe finds no time, so it gets the file's last row.

    Records rise in time, so those of a file are cut into spans of about BLOCK_LINES by time. A probe takes
    the next record of its own span, or else the first of the spans after it. No window holds a file."""
    rows = forcing.withColumn("t", not_nan("time"))
    records = rows.filter(F.col("t") > F.col("prev_max")).select("source_object", "t", "density")
    files = rows.groupBy("source_object").agg(
        F.max_by("density", "seq").alias("last"), F.min("t").alias("low"), F.max("t").alias("high"), F.count("*").alias("n"))
    files = files.withColumn("width", F.greatest((F.col("high") - F.col("low")) / F.ceil(F.col("n") / F.lit(BLOCK_LINES)), F.lit(1e-9)))
    span = lambda time: F.floor((F.greatest(F.least(time, F.col("high")), F.col("low")) - F.col("low")) / F.col("width"))
    placed = records.join(files, "source_object").select("source_object", span(F.col("t")).alias("span"), "t", "density", F.lit(True).alias("record"))
    asked = probes.select("source_object", F.col("probe").cast("double").alias("probe")).distinct().join(files, "source_object")
    asked = asked.select("source_object", span(F.col("probe")).alias("span"), "probe", "last")
    # Records come after the probes of the same time, which they answer.
    both = placed.unionByName(asked.select("source_object", "span", F.col("probe").alias("t"), F.lit(None).cast("double").alias("density"),
                                           F.lit(False).alias("record"), "last"), allowMissingColumns=True)
    after = Window.partitionBy("source_object", "span").orderBy("t", "record").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    firsts = placed.groupBy("source_object", "span").agg(F.min_by("density", "t").alias("opening"))
    spans = firsts.select("source_object", "span").union(asked.select("source_object", "span")).distinct().join(firsts, ["source_object", "span"], "left")
    later = Window.partitionBy("source_object").orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    spans = spans.select("source_object", "span", F.first("opening", ignorenulls=True).over(later).alias("next"))
    found = both.withColumn("own", F.first("density", ignorenulls=True).over(after)).filter("not record").join(spans, ["source_object", "span"])
    timeless = F.col("t").isNull() | F.isnan("t")
    return found.select("source_object", F.col("t").alias("probe"),
                        F.when(timeless, F.col("last")).otherwise(F.coalesce("own", "next", "last")).alias("density"))


def timestamp_of(stamp: Column, fmt: str) -> Column:
    """The time that a text of this format names, in UTC in any session; null for other texts."""
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(fmt + " xx"))


def scan_dated(series: DataFrame, fmt: str = "yyyy-MM-dd HH:mm", time_col: str = "recorded_at") -> DataFrame:
    """As ``scan_forcing``, with times in hours since 1970 from formatted ones; lines without such a time are skipped."""
    hours = F.unix_micros(timestamp_of(F.col(time_col), fmt)) / F.lit(3.6e9)
    return scan_forcing(series.withColumn("hours", hours.cast("string")), "hours")


def exposure_between(forcing: DataFrame, spans: DataFrame, volume: float = VOLUME) -> DataFrame:
    """``spans`` (source_object, low, high, ...) with ``exposure``: V times the integral of the file's step function there.

    Spans of files without a series are left out; equal ones count once."""
    steps = forcing.select("source_object", "prev_max", not_nan("time").alias("t"), "density")
    width = F.least("t", "high") - F.greatest("prev_max", "low")
    files = forcing.groupBy("source_object").agg(F.max_by("density", "seq").alias("last"), F.max(not_nan("time")).alias("end"))
    covered = spans.join(steps, "source_object").where(width > 0).groupBy(*spans.columns).agg(F.sum(width * F.col("density")).alias("body"))
    rest = F.col("high") - F.greatest("end", "low")
    total = F.coalesce("body", F.lit(0.0)) + F.when(rest > 0, rest * F.col("last")).otherwise(0.0)
    return spans.distinct().join(files, "source_object").join(covered, spans.columns, "left").select(*spans.columns, (F.lit(volume) * total).alias("exposure"))


def elapsed_hours(series: DataFrame, fmt: str = "yyyy-MM-dd HH:mm", time_col: str = "recorded_at",
                  density_col: str = "density") -> DataFrame:
    """Hours since the file's first kept line, from formatted timestamps (whole days included)."""
    lines = (series.select("source_object", "line_no", F.col(time_col).alias("stamp"), F.col(density_col).alias("d"))
             .dropDuplicates(LINE_KEY))
    ts = timestamp_of(F.col("stamp"), fmt)
    kept = (lines.filter(~is_missing(F.col("d")) & F.col("stamp").isNotNull())
            .withColumn("ts", ts).filter(F.col("ts").isNotNull())
            .withColumn("us", F.unix_micros("ts")))
    first = kept.groupBy("source_object").agg(F.min_by("us", "line_no").alias("us0"))
    return (kept.join(first, "source_object")
            .select("source_object", "line_no", ((F.col("us") - F.col("us0")) / F.lit(3.6e9)).alias("elapsed_hours")))
