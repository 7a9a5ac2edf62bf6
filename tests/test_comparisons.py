from datetime import datetime, timedelta, timezone
from itertools import combinations
from math import acos, cos, radians, sin

import numpy as np
import pytest

from caligus.operators import confidence, spatial
from caligus.plans import density
from frames import assert_same, duck


def test_gap_draws_match_binomial():
    # Two bins and models at either end: the gap depends on the share in bin 0 alone.
    gaps = confidence.gap_draws(np.array([0, 1]), np.array([0.5, 0.5]), np.array([1.0, 0.0]), np.array([0.0, 1.0]), fish=3, seed=1)
    assert set(np.round(gaps, 9)) == {-1.0, round(-1 / 3, 9), round(1 / 3, 9), 1.0}
    assert abs((gaps < 0).mean() - 0.5) < 0.02 and abs((gaps == gaps.min()).mean() - 1 / 8) < 0.01


def test_semivariances_of_every_pair(spark):
    # Made-up places around a pole, the date line and the origin, each with several values at one or two times.
    rng, start = np.random.default_rng(5), datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(120):
        lat, lon = [(89.7, 360 * rng.random() - 180), (10 + rng.random(), 179.8 if i % 2 else -179.8), (rng.random() - 0.5, rng.random() - 0.5)][i % 3]
        for days in rng.choice([0, 30, 31, 61], 2):
            rows.append((i, float(lat), float(lon), start + timedelta(days=int(days)), float(rng.integers(0, 9))))
    found = {}
    for a, b in combinations(rows, 2):
        if a[0] != b[0] and abs(a[3] - b[3]) <= timedelta(days=30):
            p, q, turn = radians(a[1]), radians(b[1]), radians(a[2] - b[2])
            km = 6371 * acos(min(1, sin(p) * sin(q) + cos(p) * cos(q) * cos(turn)))
            band = max(k for k in spatial.BANDS_KM if k <= km)
            if km < 100:
                found.setdefault(band, []).append((km, (a[4] - b[4]) ** 2 / 2))
    values = spark.createDataFrame(rows, "station int, latitude double, longitude double, at timestamp, value double")
    got = {r.from_km: r for r in spatial.semivariances(values).collect()}
    variance = np.var([r[4] for r in rows])
    assert got.keys() == found.keys() and len(got) == 5
    for band, pairs in found.items():
        km, half = np.mean(pairs, axis=0)
        assert got[band].n_pairs == len(pairs)
        assert (got[band].mean_km, got[band].semivariance, got[band].ratio) == pytest.approx((km, half, half / variance), rel=1e-6)
    equal = spatial.semivariances(values.selectExpr("station", "latitude", "longitude", "at", "0.1D AS value")).collect()
    assert {(r.semivariance < 1e-12, r.ratio) for r in equal} == {(True, None)}
    assert spatial.semivariances(values.limit(0)).collect() == []


def test_gap_draws_looked_up_equal_those_summed_bin_by_bin(monkeypatch):
    seen, shares = np.array([0, 3, 4, 9, 30]), np.array([0.4, 0.2, 0.2, 0.1, 0.1])
    ref, test = np.full(12, 1 / 12), np.arange(20) / 190
    looked_up = confidence.gap_draws(seen, shares, ref, test, fish=10, seed=3, draws=300)
    monkeypatch.setattr(confidence, "CELLS", 1)
    assert np.allclose(looked_up, confidence.gap_draws(seen, shares, ref, test, fish=10, seed=3, draws=300), rtol=0, atol=1e-12)
