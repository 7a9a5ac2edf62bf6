"""How far sampling chance alone moves the comparison of two model distributions.

A file's observed distribution comes from a limited number of fish. Drawing as many fish again and
again from it shows how often the supplied density series would still beat the constant reference.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from caligus.operators import numerics
from caligus.operators.distributions import FITTING
from caligus.operators.model import observed, spread

DRAWS = 20_000
#: Cells of the table of draws that a task holds at once.
CELLS = 1 << 21
#: Gaps closer to zero than this are ties.
TIE = 1e-9


def gap_draws(seen: np.ndarray, shares: np.ndarray, ref: np.ndarray, test: np.ndarray, fish: int, seed: int, draws: int = DRAWS) -> np.ndarray:
    """Distance to ``test`` less distance to ``ref`` of ``fish`` counts drawn from the bins ``seen``, per draw.

    Counts beyond both models have the same way to either, so they are drawn as the first bin after them. The share of
    fish up to a bin only changes at the bins ``seen``. So what all bins from one of these to the next add is looked up by the
    number of fish so far, unless there are more fish than draws."""
    bins = max(len(ref), len(test)) + 1
    below = [np.cumsum(np.pad(q, (0, bins - len(q))))[:-1] for q in (ref, test)]
    seen, place = np.unique(np.minimum(seen, bins - 1), return_inverse=True)
    weights = np.bincount(place, shares / shares.sum())
    random, found = np.random.default_rng(seed), []
    if fish < draws and (fish + 1) * bins <= CELLS:
        so_far = np.arange(fish + 1)[:, None] / fish
        added = np.cumsum(np.pad(np.abs(so_far - below[1]) - np.abs(so_far - below[0]), ((0, 0), (1, 0))), axis=1)
        lookup = np.diff(added[:, np.append(seen, bins - 1)], axis=1).T.ravel()
        for at in range(0, draws, block := max(1, CELLS // bins)):
            number = np.cumsum(random.multinomial(fish, weights, min(block, draws - at)), axis=1)
            found.append(added[0, seen[0]] + lookup[number + np.arange(len(seen)) * (fish + 1)].sum(axis=1))
        return np.concatenate(found)
    for at in range(0, draws, block := max(1, CELLS // bins)):
        drawn = np.zeros((min(block, draws - at), bins))
        drawn[:, seen] = random.multinomial(fish, weights, len(drawn)) / fish
        shares = np.cumsum(drawn, axis=1)[:, :-1]
        found.append(np.abs(shares - below[1]).sum(axis=1) - np.abs(shares - below[0]).sum(axis=1))
    return np.concatenate(found)


def series_confidence(pairs: DataFrame, rates: tuple[float, float, float]) -> DataFrame:
    """Rows (source_object, n_fish, gap, p_better, gap_low, gap_high) for ``pairs`` (see plans.density.model_pairs).

    ``gap`` is negative where the supplied series is closer to the observed counts than the constant
    one. ``p_better`` is the chance of that, and 95 % of gaps lie from ``gap_low`` to ``gap_high``. They are null
    if the exposure is negative or not finite. Draws depend on the file's name only, so runs repeat.
    """
    rows = pairs.where("n_in_range > 0").select("source_object", "n_in_range", "states", *FITTING, "exposure", "exposure_const")

    def judge(r) -> tuple:
        if not (np.isfinite(r.exposure) and r.exposure >= 0):
            return r.source_object, r.n_in_range, None, None, None, None
        counts = observed(r)
        ref, test = (numerics.clip_normalise(numerics.model_distribution(*rates, e, int(r.states))) for e in (r.exposure_const, r.exposure))
        gap = numerics.score(*counts, rates, r.exposure, int(r.states)) - numerics.score(*counts, rates, r.exposure_const, int(r.states))
        gaps = gap_draws(*counts, ref, test, int(r.n_in_range), crc32(r.source_object.encode()))
        low, high = np.quantile(gaps, [0.025, 0.975], method="inverted_cdf")
        return r.source_object, r.n_in_range, gap, float((gaps < -TIE).mean()), float(low), float(high)

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame([judge(r) for r in pdf.itertuples(index=False)],
                               columns=["source_object", "n_fish", "gap", "p_better", "gap_low", "gap_high"])

    return spread(rows).mapInPandas(
        run, "source_object string, n_fish long, gap double, p_better double, gap_low double, gap_high double")
