"""How alike values measured at places are, by the distance between the places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caligus import session

EARTH_KM = 6371.0
BANDS_KM = (0, 5, 10, 20, 50, 100)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points given in degrees, on a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def space_time_cell(lat: Column, lon: Column, at: Column, km: float, days: int) -> list[Column]:
    """Numbers of the cube of ``km`` that holds a point of the globe, and of its span of ``days``.

    Points closer than ``km`` lie in the same cube or in neighbouring ones, near the poles and the date line too."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(EARTH_KM * x / F.lit(km)) for x in axes] + [F.floor(F.unix_micros(at) / F.lit(days * 86_400_000_000))]


def semivariances(values: DataFrame, bands: tuple[int, ...] = BANDS_KM, days: int = 30) -> DataFrame:
    """Rows (from_km, to_km, n_pairs, mean_km, semivariance, ratio) for each distance band with a pair.

    ``values`` has (station, latitude, longitude, at, value). Pairs are values of two stations taken at most ``days``
    apart. ``ratio`` compares the semivariance with the variance of all values; it is null if they are all equal.
    Values of one station and time are summed up first, and only neighbouring cells of space and time meet."""
    values = session.cut_lineage(values, "placed_values")
    total = values.agg(F.avg("value").alias("mean"), F.var_pop("value").alias("variance"), F.min("value").alias("low"), F.max("value").alias("high")).first()
    x = F.col("value") - F.lit(total["mean"])
    visits = values.groupBy("station", "latitude", "longitude", "at").agg(F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss"))
    cell = F.array(*space_time_cell(F.col("latitude"), F.col("longitude"), F.col("at"), 1.001 * bands[-1], days))
    here = visits.select(F.struct(*visits.columns).alias("a"), cell.alias("cell"))
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    there = visits.select(F.struct(*visits.columns).alias("b"), cell.alias("cell"))
    for axis in range(4):
        there = there.withColumn("step", F.explode(steps)).select(
            "b", F.transform("cell", lambda c, i: F.when(i == axis, c + F.col("step")).otherwise(c)).alias("cell"))
    apart = F.abs(F.unix_micros("a.at") - F.unix_micros("b.at"))
    pairs = here.join(there, "cell").where((F.col("a.station") < F.col("b.station")) & (apart <= days * 86_400_000_000))
    pairs = pairs.withColumn("km", great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")))
    band = F.array_max(F.filter(F.array(*map(F.lit, bands)), lambda k: k <= F.col("km")))
    n = F.col("a.n") * F.col("b.n")
    squares = F.col("a.n") * F.col("b.ss") + F.col("b.n") * F.col("a.ss") - 2 * F.col("a.s") * F.col("b.s")
    found = pairs.where(F.col("km") < bands[-1]).groupBy(band.alias("from_km")).agg(
        F.sum(n).alias("n_pairs"), (F.sum(n * F.col("km")) / F.sum(n)).alias("mean_km"),
        F.greatest(F.sum(squares) / F.sum(n) / 2, F.lit(0.0)).alias("semivariance"))
    upper = F.array_min(F.filter(F.array(*map(F.lit, bands)), lambda k: k > F.col("from_km")))
    variance = total["variance"] if total["low"] != total["high"] else None
    return found.select("from_km", upper.alias("to_km"), "n_pairs", "mean_km", "semivariance",
                        (F.col("semivariance") / F.lit(variance).cast("double")).alias("ratio"))
