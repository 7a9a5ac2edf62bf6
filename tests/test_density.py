import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import frames
from caligus.functions.cells import parse_decimal, parse_integer
from caligus.operators import distributions as dist
from caligus.operators import forcing as fc
from caligus.operators import batches
from caligus.operators import samples as smp
from caligus.plans import density, density_sql

SQL_CHECKED = [
    "scan_observations", "drop_missing", "strict_cast", "count_histogram", "histogram_support",
    "observed_distribution", "downsample", "cage_count_summary", "wasserstein", "l2_distance",
    "scan_forcing", "forcing_quality", "forcing_at", "elapsed_hours", "exposure", "poisson_grid_scores",
    "score_default_rates", "compare_series_at_default_rates",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, data_dir, odd_dir, name):
    sql = getattr(density_sql, name.upper() + "_SQL")
    for d in (data_dir, odd_dir):
        frames.assert_same(getattr(density, name)(spark, d), frames.duck(sql, d))


def _samples(spark, rows):
    """Sampling lines (file, line, cage, TOTAL cell); other columns are irrelevant here."""
    cols = list(smp.SAMPLE_HEADERS.values())
    data = []
    for so, line, cage, total in rows:
        rec = {c: None for c in cols}
        rec.update(source_object=so, line_no=line, cage_number=cage, total=total, survey_series="s")
        data.append(rec)
    schema = "source_object string, line_no long, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


def test_cell_parsing(spark):
    cells = ["2", " 2 ", "+3", "-1", "1_000", "７", "3.0", "1e1", "  ", "na", "1__0", "_1", "x"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r.c: r.v for r in df.select("c", parse_integer(F.col("c")).alias("v")).collect()}
    assert got == {"2": 2, " 2 ": 2, "+3": 3, "-1": -1, "1_000": 1000, "７": 7, "3.0": None, "1e1": None,
                   "  ": None, "na": None, "1__0": None, "_1": None, "x": None}
    decs = ["0.5", " 24 ", ".5", "5.", "1e-3", "inf", "-Infinity", "NaN", "1,5", "high", "1d", "--"]
    df = spark.createDataFrame([(c,) for c in decs], "c string")
    got = {r.c: r.v for r in df.select("c", parse_decimal(F.col("c")).alias("v")).collect()}
    assert got["0.5"] == 0.5 and got[" 24 "] == 24.0 and got[".5"] == 0.5 and got["5."] == 5.0
    assert got["1e-3"] == 0.001 and got["inf"] == math.inf and got["-Infinity"] == -math.inf
    assert math.isnan(got["NaN"])
    assert got["1,5"] is None and got["high"] is None and got["1d"] is None and got["--"] is None


def test_histogram_support_and_downsample(spark):
    # A 20-fish file with this histogram of TOTAL: counts 0..14.
    freq = [1, 5, 1, 2, 1, 3, 2, 1, 0, 1, 1, 0, 0, 0, 2]
    rows, line = [], 2
    for count, n in enumerate(freq):
        for _ in range(n):
            rows.append(("o/20240101/u/a.csv", line, "1", str(count)))
            line += 1
    rows.append(("o/20240101/u/a.csv", 2, "1", "0"))  # a repeated line counts once
    rows.append(("o/20240101/u/a.csv", 99, "1", "NA"))  # missing
    hist = smp.count_histogram(_samples(spark, rows))
    sup = dist.histogram_support(hist).collect()[0]
    assert (sup.n_obs, sup.largest, sup.top_bin, sup.n_in_range, sup.states) == (20, 14, 14, 20, 28)
    sup10 = dist.histogram_support(hist, max_count=10).collect()[0]
    assert (sup10.top_bin, sup10.n_in_range) == (10, 18)
    obs10 = dist.observed_distribution(dist.histogram_support(hist, max_count=10)).collect()
    assert abs(sum(r.prob for r in obs10) - 0.9) < 1e-12 and abs(sum(r.p_fit for r in obs10) - 1) < 1e-12
    ds = sorted((r.bucket, r.freq) for r in dist.downsample(dist.histogram_support(hist), 5).collect())
    assert [f for _, f in ds] == [1, 8, 6, 2, 1, 2]
    ds10 = dist.downsample(dist.histogram_support(hist), 10).collect()
    assert sorted(r.bucket for r in ds10) == list(range(11)) and sum(r.freq for r in ds10) == 18


def test_bad_cell_fails_file(spark):
    rows = [("o/20240101/u/a.csv", 2, "1", "3"), ("o/20240101/u/a.csv", 3, "1", "3.0"),
            ("o/20240101/u/b.csv", 2, "1", "4"), ("o/20240101/u/c.csv", 2, "1", "NA")]
    status = {r.source_object: (r.n_rows, r.n_bad, r.signal) for r in smp.strict_cast(_samples(spark, rows)).collect()}
    assert status == {"o/20240101/u/a.csv": (2, 1, "job_failure"), "o/20240101/u/b.csv": (1, 0, "working"),
                      "o/20240101/u/c.csv": (0, 0, "job_failure")}  # a file of missing cells only has a row too
    assert {r.source_object for r in smp.count_histogram(_samples(spark, rows)).collect()} == {"o/20240101/u/b.csv"}


def _forcing(spark, rows, so="o/20240101/u/density_1.csv"):
    return spark.createDataFrame([(so, i + 2, str(t), str(d), None) for i, (t, d) in enumerate(rows)],
                                 "source_object string, line_no long, time string, density string, recorded_at string")


def test_infinite_density_outside_the_horizon_counts_nothing(spark):
    e = fc.exposure(fc.scan_forcing(_forcing(spark, [(0, "inf"), (168, 0.1), (200, "inf")]))).collect()[0]
    assert abs(e.exposure - 168.0) < 1e-9


def test_step_function_takes_next_value(spark):
    series = fc.scan_forcing(_forcing(spark, [(0, 0.1), (24, 0.2), (36, 0.0), (96, 0.2), (112, 0.1)]))
    e = fc.exposure(series).collect()[0]
    assert abs(e.exposure - 240.0) < 1e-9 and abs(e.exposure_const - 168.0) < 1e-9
    at = {r.probe: r.density for r in fc.forcing_at(series).collect()}
    assert at == {-1.0: 0.1, 0.0: 0.1, 1.0: 0.2, 24.0: 0.2, 30.0: 0.0, 36.0: 0.0, 50.0: 0.2, 100.0: 0.1, 168.0: 0.1}


def test_out_of_order_rows_never_match(spark):
    series = fc.scan_forcing(_forcing(spark, [(10, 1.0), (5, 9.0), (20, 2.0), (20, 7.0)]))
    at = {r.probe: r.density for r in fc.forcing_at(series, (0.0, 5.0, 10.0, 15.0, 20.0, 25.0)).collect()}
    assert at == {0.0: 1.0, 5.0: 1.0, 10.0: 1.0, 15.0: 2.0, 20.0: 2.0, 25.0: 7.0}
    e = fc.exposure(series).collect()[0].exposure
    assert abs(e - 10 * (10 * 1.0 + 10 * 2.0 + 148 * 7.0)) < 1e-9


def _made_counts(n: int) -> tuple[list, list, np.ndarray, np.ndarray]:
    """Counts of 40 fish for each of ``n`` made-up files, some with a long tail."""
    rng = np.random.default_rng(5)
    files = [np.unique(np.minimum(rng.negative_binomial(1 + i % 5, 0.2 + 0.1 * (i % 4), 40), 60), return_counts=True) for i in range(n)]
    states = np.array([2.0 * max(10, bins.max()) for bins, _ in files])
    return [b for b, _ in files], [k / k.sum() for _, k in files], states, np.stack([np.full(n, 168.0), 100.0 + 9 * np.arange(n)])


def test_fits_do_not_depend_on_the_files_beside_them():
    bins, shares, states, exposures = _made_counts(12)
    together = batches.fit_rates(bins, shares, states, exposures, (0.02, 0.02, 0.01), 800)
    for i, fit in enumerate(together):
        assert batches.fit_rates([bins[i]], [shares[i]], states[[i]], exposures[:, [i]], (0.02, 0.02, 0.01), 800) == [fit]


def test_searches_that_end_make_room_for_others(monkeypatch):
    bins, shares, states, exposures = _made_counts(40)
    whole = batches.fit_rates(bins, shares, states, exposures, (0.02, 0.02, 0.01), 800)
    widths, step = [], batches.best_step
    monkeypatch.setattr(batches, "best_step", lambda gap, *a: widths.append(gap.shape[1]) or step(gap, *a))
    monkeypatch.setattr(batches, "SEARCHES", 8)
    assert batches.fit_rates(bins, shares, states, exposures, (0.02, 0.02, 0.01), 800) == whole
    assert max(widths) == 8 and np.mean(widths) > 5


def test_one_huge_count_leaves_other_files_alone(spark, data_dir, monkeypatch):
    """A made-up fish with three billion lice joins the sampling files of a folder."""
    t = density.Tables(spark, data_dir)
    name = density.score_default_rates(spark, data_dir).first().source_object
    line = t.cage_samples.where(F.col("source_object") == name).limit(1)
    huge = name.rsplit("/", 1)[0] + "/samples_huge.csv"
    line = line.withColumns({"source_object": F.lit(huge), "total": F.lit("3000000000")})
    wider = t.cage_samples.unionByName(line).unionByName(line.withColumns({"line_no": F.lit(-5).cast("long"), "total": F.lit("2")}))
    queries = [density.observed_distribution, density.downsample, density.score_default_rates, density.poisson_grid_scores,
               density.fit_poisson_rate, density.compare_distributions]
    same = lambda r: tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r)  # sums may come in another order
    before = [set(map(same, f(spark, data_dir).collect())) for f in queries]
    monkeypatch.setattr(density.Tables, "cage_samples", wider, raising=False)
    monkeypatch.setattr(dist, "ZERO_FILLED", 1000)
    found = [f(spark, data_dir).collect() for f in queries]
    for old, new in zip(before, found):
        assert {same(r) for r in new if r.source_object != huge} == old
    own = [[r for r in rows if r.source_object == huge] for rows in found]
    assert sorted((r.bin, r.prob) for r in own[0] if r.freq) == [(2, 0.5), (3_000_000_000, 0.5)]
    assert {r.bucket: r.freq for r in own[1]} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    assert own[2][0].dist == pytest.approx(1.5e9, rel=1e-6)
    fit = density.fitted(density.Tables(spark, data_dir)).where(F.col("source_object") == huge).collect() if own[2] else []
    assert all(r.dist <= r.start_dist for r in fit)


def test_series_scans_and_lookups_do_not_depend_on_blocks(spark, odd_dir, monkeypatch):
    """Blocks of three lines against whole files, and a table of probes against brute force."""
    series = density.Tables(spark, odd_dir).density_series
    exposures = lambda forcing: fc.exposure(forcing).withColumn("exposure", F.round("exposure", 6))
    whole = [f(series) for f in (lambda s: exposures(fc.scan_forcing(s)), fc.forcing_quality, fc.scan_forcing)]
    want = [sorted(map(str, x.collect())) for x in whole]
    monkeypatch.setattr(fc, "BLOCK_LINES", 3)
    forcing = fc.scan_forcing(series)
    assert [sorted(map(str, x.collect())) for x in (exposures(forcing), fc.forcing_quality(series), forcing)] == want
    lines = {}
    for r in forcing.orderBy("seq").collect():
        lines.setdefault(r.source_object, []).append((r.time, r.density))
    times = [-5.0, 0.0, 0.5, 24.0, 24.0, 36.0, 99.5, 1e6, math.nan, None]
    own = [(f, t) for f, rows in lines.items() for t in times + [rows[len(rows) // 2][0]]] + [("no such file", 1.0)]
    probes = spark.createDataFrame(own, "source_object string, probe double")
    found = {(r.source_object, str(r.probe)): r.density for r in fc.forcing_as_of(forcing, probes).collect()}
    assert found.keys() == {(f, str(t)) for f, t in own if f in lines}
    for (name, probe), density_ in found.items():
        rows = lines[name]
        at = float(probe) if probe != "None" else math.nan
        assert density_ == next((d for t, d in rows if t >= at), rows[-1][1]), (name, probe)


def test_fit_rates_laws(spark, data_dir):
    rows = density.fit_rates(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert r.dist <= r.start_dist and min(r.k_inf, r.k_acc, r.k_fall) >= 0


def test_fit_poisson_rate_against_grid(spark, data_dir):
    fits = {r.source_object: r.min_dist for r in density.fit_poisson_rate(spark, data_dir).collect()}
    grid = density.poisson_grid_scores(spark, data_dir).filter("rank = 1").collect()
    assert fits and all(fits[g.source_object] <= g.dist + 1e-9 for g in grid)


def test_many_tasks_write_the_documents(spark, data_dir, tmp_path):
    docs = density.export_fit_json(spark, data_dir, str(tmp_path / "docs"))
    files = [f.name for f in (tmp_path / "docs").glob("source_object=*/part-*")]
    assert len(files) == docs.count() > 2 and len({f[:10] for f in files}) > 1


def test_exports_round_trip(spark, data_dir):
    import json

    docs = density.export_fit_json(spark, data_dir).collect()
    fits = {(r.source_object, r.series): r for r in density.fit_rates(spark, data_dir).collect()}
    assert docs
    for d in docs:
        doc = json.loads(d.doc)
        assert set(doc) == {"obs", "ref", "test"}
        assert abs(sum(doc["obs"]["probs"].values()) - 1.0) < 1e-9 or sum(doc["obs"]["probs"].values()) < 1.0
        assert abs(doc["test"]["dist"] - fits[(d.source_object, "test")].dist) < 1e-9
    table = density.export_fit_csv(spark, data_dir)
    frames.assert_same(table, frames.spark_pandas(density.compare_distributions(spark, data_dir)
                                                   .withColumnRenamed("bin", "count")))
